"""Tests that models are accurate on held-out data and that it does not leak into training."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hopledger.functions.times import instant
from hopledger.models import channel_close, forecast, htlc_failure, jobs, segments
from hopledger.models.training import read_quality_report
from hopledger.schemas import ATTEMPT_KEY
from hopledger.sources.data_folder import load_tables
from tests.compare import assert_same_rows, query
from tests.made_up import TIMESTAMPS, make_forward, to_epoch_nanos, write_tables


def roc_auc(rows, label_col, probability_col):
    positive_scores = np.array([row[probability_col] for row in rows if row[label_col]])
    negative_scores = np.sort(
        [row[probability_col] for row in rows if not row[label_col]]
    )
    doubled_ranks = np.searchsorted(
        negative_scores, positive_scores, "left"
    ) + np.searchsorted(negative_scores, positive_scores, "right")
    return doubled_ranks.sum() / (2 * len(positive_scores) * len(negative_scores))


def assert_same_predictions(expected_df, actual_df):
    """Assert that predictions (the last column) match for every key present in both DataFrames."""
    expected, actual = (
        {tuple(row[:-1]): row[-1] for row in df.collect()}
        for df in (expected_df, actual_df)
    )
    common_keys = sorted(expected.keys() & actual.keys())
    assert common_keys
    assert [actual[key] for key in common_keys] == pytest.approx(
        [expected[key] for key in common_keys], abs=1e-9
    )


def test_htlc_failure_model_meets_auc_threshold(spark, sample_data, tmp_path):
    rows = jobs.predict_htlc_failure(spark, sample_data, str(tmp_path)).collect()
    holdout_sql = f"""
        SELECT {", ".join(ATTEMPT_KEY)}, NOT bool_or(kind = 'settle') FROM htlc_feed WHERE event_type = 3 GROUP BY ALL
        HAVING min(timestamp_ns) >= {to_epoch_nanos(jobs.HTLC_CUTOFF)} AND (
            bool_or(kind = 'link_fail') OR bool_or(kind = 'offer') AND bool_or(kind IN ('settle', 'forward_fail')))"""
    assert_same_rows([row[:-1] for row in rows], query(sample_data, holdout_sql)[1])
    assert roc_auc(rows, "failed", "p_fail") >= 0.7
    assert read_quality_report(spark, str(tmp_path))["roc_auc"] == pytest.approx(
        roc_auc(rows, "failed", "p_fail")
    )


def test_htlc_predictions_ignore_outcomes_after_cutoff(spark, awkward_data, tmp_path):
    (feed_df,) = load_tables(spark, awkward_data, "htlc_feed")
    is_holdout = F.col("timestamp_ns") >= to_epoch_nanos(jobs.HTLC_CUTOFF)
    relabeled_df = feed_df.withColumn(
        "kind", F.when(is_holdout, "link_fail").otherwise(F.col("kind"))
    )
    assert_same_predictions(
        htlc_failure.backtest(feed_df, jobs.HTLC_CUTOFF, f"{tmp_path}/a").drop(
            "failed"
        ),
        htlc_failure.backtest(relabeled_df, jobs.HTLC_CUTOFF, f"{tmp_path}/b").drop(
            "failed"
        ),
    )


def test_failure_probability_defaults_to_half_without_training_data(
    spark, awkward_data
):
    predictions_df = jobs.predict_htlc_failure(
        spark, awkward_data, cutoff=TIMESTAMPS[0].replace(year=2020)
    )
    assert_same_rows(predictions_df.select("p_fail").distinct(), [(0.5,)])


def test_channel_close_model_meets_auc_threshold(spark, large_data):
    rows = jobs.predict_channel_close(spark, large_data).collect()
    open_at_cutoff_sql = """
        SELECT chan_point, chan_id, chan_point IN (
            SELECT chan_point FROM channel_event WHERE event_type = 1 AND ts >= '2024-05-01' AND ts < '2024-06-30')
        FROM channel_event WHERE event_type IN (0, 1) AND ts < '2024-05-01'
        QUALIFY row_number() OVER (PARTITION BY chan_point ORDER BY ts DESC, seq DESC) = 1 AND event_type = 0"""
    assert_same_rows(
        [row[:-1] for row in rows], query(large_data, open_at_cutoff_sql)[1]
    )
    assert roc_auc(rows, "did_close", "p_close") >= 0.62


def test_close_predictions_ignore_rows_after_cutoff(spark, awkward_data, tmp_path):
    tables = load_tables(spark, awkward_data, "channel_event", "forwards")
    pre_cutoff_tables = [
        df.where(F.col("ts") < instant(jobs.CLOSE_CUTOFF)) for df in tables
    ]
    assert_same_predictions(
        channel_close.backtest(*tables, jobs.CLOSE_CUTOFF, f"{tmp_path}/a").drop(
            "did_close"
        ),
        channel_close.backtest(
            *pre_cutoff_tables, jobs.CLOSE_CUTOFF, f"{tmp_path}/b"
        ).drop("did_close"),
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, large_data, tmp_path):
    rows = jobs.forecast_channel_forwards(spark, large_data, str(tmp_path)).collect()
    baseline_sql = """
        WITH days AS (SELECT outgoing_channel_id AS id, ts::DATE AS d, count(*) AS n FROM forwards GROUP BY ALL),
             wanted AS (SELECT DISTINCT id, (SELECT max(d) FROM days) - unnest([0, 1, 2, 3, 4, 5, 6]) AS d
                        FROM days WHERE days.d < (SELECT max(d) FROM days) - 6)
        SELECT w.id, w.d, coalesce(a.n, 0), coalesce(b.n, 0) FROM wanted w
        LEFT JOIN days a ON a.id = w.id AND a.d = w.d LEFT JOIN days b ON b.id = w.id AND b.d = w.d - 7"""
    assert_same_rows([row[:-1] for row in rows], query(large_data, baseline_sql)[1])
    actual, baseline, predicted = np.array([row[2:] for row in rows]).T
    error_ratio = ((predicted - actual) ** 2).sum() / ((baseline - actual) ** 2).sum()
    assert predicted.min() >= 0 and error_ratio <= 0.9
    assert read_quality_report(spark, str(tmp_path))["error_ratio"] == pytest.approx(
        error_ratio
    )


def test_forecast_ignores_holdout_week(spark, awkward_data, tmp_path):
    (forwards_df,) = load_tables(spark, awkward_data, "forwards")
    inflated_df = forwards_df.union(
        forwards_df.where(F.col("ts") > instant(TIMESTAMPS[-2].replace(day=20)))
    )
    columns = ("chan_id", "utc_date", "predicted_count")
    assert_same_predictions(
        forecast.backtest(forwards_df, f"{tmp_path}/a").select(*columns),
        forecast.backtest(inflated_df, f"{tmp_path}/b").select(*columns),
    )


def test_segments_are_compact_deterministic_and_assignable_to_new_channels(
    spark, sample_data, tmp_path
):
    rows = jobs.segment_channels(spark, sample_data, f"{tmp_path}/a").collect()
    profiles_sql = """
        SELECT id, count(*), avg(is_out), avg(amount) / 1000
        FROM (SELECT unnest([incoming_channel_id, outgoing_channel_id]) AS id, unnest([0, 1]) AS is_out,
                     unnest([incoming_amount_msat, outgoing_amount_msat]) AS amount FROM forwards) GROUP BY id"""
    assert_same_rows([row[:-1] for row in rows], query(sample_data, profiles_sql)[1])

    features = np.array(
        [(np.log1p(row.uses), row.out_share, np.log1p(row.mean_sat)) for row in rows]
    )
    scaled_features = (features - features.mean(0)) / features.std(0)
    labels = np.array([row.segment for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [scaled_features[labels == segment].mean(0) for segment in range(4)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == labels).mean() >= 0.98
    assert ((scaled_features - centroids[labels]) ** 2).sum() <= (
        scaled_features**2
    ).sum() / 2
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])

    (forwards_df,) = load_tables(spark, sample_data, "forwards")
    assert_same_rows(
        segments.segment_channels(forwards_df.repartition(7), f"{tmp_path}/b"), rows
    )
    new_data_dir = write_tables(
        tmp_path, forwards=[make_forward(0, 1, 2, amount_msat=5_000, fee_msat=1)]
    )
    assert (
        segments.assign_segments(
            segments.build_channel_profiles(
                *load_tables(spark, new_data_dir, "forwards")
            ),
            f"{tmp_path}/a",
        ).count()
        == 2
    )
