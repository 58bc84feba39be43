"""Shared helpers for fitting and saving models and evaluating them on held-out data.

Each model has its own directory containing the Spark ML pipeline in ``pipeline``, any lookup tables,
and a one-row JSON report in ``quality``. Scoring always loads from that directory.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopledger.functions.amounts import ratio, sum_or_zero
from hopledger.operators.ordered import OrderedRows
from hopledger.session import cut_lineage

logger = logging.getLogger(__name__)


def fit_and_save(
    estimator: Estimator, train_df: DataFrame, feature_cols: Sequence[str], path: str
) -> None:
    """Fit ``estimator`` on ``train_df`` using its ``label`` and ``weight`` columns, and save the pipeline.

    Two rows with all-zero features, labelled 0 and 1, act as a weak prior. They keep the fit well defined
    when the training data is empty or contains only one class.
    """
    zeros = (F.lit(0.0).alias(name) for name in feature_cols)
    prior_df = train_df.sparkSession.range(2, numPartitions=1).select(
        *zeros, F.col("id").cast("double"), F.lit(1.0)
    )
    numeric_df = train_df.select(
        *(F.col(name).cast("double") for name in (*feature_cols, "label", "weight"))
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
            estimator,
        ]
    )
    pipeline.fit(cut_lineage(numeric_df.union(prior_df))).save(f"{path}/pipeline")


def fit_classifier(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    path: str,
    shrinkage: float,
) -> None:
    """Fit and save a logistic regression for the boolean column ``label_col``."""
    labelled_df = train_df.withColumns({"label": F.col(label_col), "weight": F.lit(1)})
    fit_and_save(
        LogisticRegression(regParam=shrinkage, tol=1e-4, weightCol="weight"),
        labelled_df,
        feature_cols,
        path,
    )


def apply_saved_model(path: str, df: DataFrame) -> DataFrame:
    """Transform ``df`` with the pipeline saved under ``path``."""
    return PipelineModel.load(f"{path}/pipeline").transform(df)


def with_probability(path: str, df: DataFrame, output_col: str) -> DataFrame:
    """Add the saved classifier's positive-class probability as ``output_col``."""
    return apply_saved_model(path, df).select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )


def evaluate_classifier(
    scored: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return one row with the positive and negative counts, the exact ROC AUC and the Brier score."""
    is_positive = F.col(label_col)
    histogram = scored.groupBy(F.col(probability_col).alias("p")).agg(
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
    )
    positives = F.col("positives")
    negatives = F.col("negatives")
    p = F.col("p")
    ranked = (
        OrderedRows.checkpointed(histogram, [], ["p"])
        .running_sum(negatives_so_far="negatives")
        .rows
    )
    concordant_pairs = F.sum(positives * (F.col("negatives_so_far") - negatives / 2))
    return ranked.agg(
        sum_or_zero(positives).alias("positives"),
        sum_or_zero(negatives).alias("negatives"),
        ratio(
            concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("roc_auc"),
        ratio(
            F.sum(positives * (1 - p) ** 2 + negatives * p**2),
            F.sum(positives + negatives),
        ).alias("brier_score"),
    )


def save_quality_report(report: DataFrame, path: str) -> None:
    """Write the one-row quality report to the model directory, and log it."""
    report.write.json(f"{path}/quality", ignoreNullFields=False)
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "held-out quality of %s: %s",
            path,
            read_quality_report(report.sparkSession, path),
        )


def read_quality_report(spark: SparkSession, path: str) -> dict[str, float | None]:
    """Read the quality report of the model saved under ``path``."""
    return spark.read.json(f"{path}/quality").first().asDict()
