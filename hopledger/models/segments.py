"""Cluster channels with similar traffic into segments that serve as tag suggestions."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopledger.functions.amounts import MSAT_PER_SAT, sum_msat, ratio
from hopledger.models import training
from hopledger.plans.forwarding import explode_sides
from hopledger.session import cut_lineage

NUM_SEGMENTS = 4

_MIN_TASKS, _CHANNELS_PER_TASK = 8, 100_000


def build_channel_profiles(forwards: DataFrame) -> DataFrame:
    """Compute the forward count (``uses``), outgoing share and mean amount for each channel with traffic."""
    forward_count = F.count("*")
    return (
        explode_sides(forwards)
        .groupBy("chan_id")
        .agg(
            forward_count.alias("uses"),
            ratio(F.count_if("is_out"), forward_count).alias("out_share"),
            (ratio(sum_msat("amount_msat"), forward_count) / MSAT_PER_SAT).alias(
                "mean_sat"
            ),
        )
    )


def _with_log_features(profiles: DataFrame) -> DataFrame:
    return profiles.withColumns(
        {"log_uses": F.log1p("uses"), "log_mean_sat": F.log1p("mean_sat")}
    )


def train(profiles: DataFrame, path: str) -> None:
    """Fit the scaler and k-means pipeline, and save it under ``path``.

    Segments are numbered by centroid activity, starting at 0 for the least active.
    """
    # Initial centroids are sampled per partition, so partitioning and row order must depend only on the data.
    num_partitions = max(_MIN_TASKS, profiles.count() // _CHANNELS_PER_TASK)
    train_df = cut_lineage(
        _with_log_features(profiles)
        .repartition(num_partitions, "chan_id")
        .sortWithinPartitions("chan_id")
    )
    stages = [
        VectorAssembler(
            inputCols=["log_uses", "out_share", "log_mean_sat"], outputCol="raw"
        ),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        KMeans(k=NUM_SEGMENTS, seed=0, maxIter=200, tol=1e-4),
    ]
    fitted_stages = Pipeline(stages=stages).fit(train_df).stages
    centroids = [tuple(centroid) for centroid in fitted_stages[-1].clusterCenters()]
    segment_ids = ", ".join(
        str(sorted(centroids).index(centroid)) for centroid in centroids
    )
    segment_mapper = SQLTransformer(
        statement=f"SELECT *, array({segment_ids})[prediction] AS segment FROM __THIS__"
    )
    PipelineModel([*fitted_stages, segment_mapper]).save(f"{path}/pipeline")


def assign_segments(profiles: DataFrame, path: str) -> DataFrame:
    """Add the ``segment`` of the nearest saved centroid. Also works for channels not seen in training."""
    return training.apply_saved_model(path, _with_log_features(profiles)).select(
        *profiles.columns, "segment"
    )


def segment_channels(forwards: DataFrame, path: str) -> DataFrame:
    """Cluster all channels with traffic, save the model under ``path``, and return each channel's segment."""
    profiles = cut_lineage(build_channel_profiles(forwards))
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    train(profiles, path)
    return assign_segments(profiles, path)
