"""Test that sketch estimates stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from hopledger.plans import jobs, sketches
from hopledger.sources.data_folder import load_tables
from tests.compare import query

EXACT_ROUTES_SQL = """
    SELECT period, count(*), count(DISTINCT (incoming_channel_id, outgoing_channel_id))
    FROM (SELECT *, unnest([strftime(ts, '%Y-%m-%d'), strftime(ts, '%Y-%m'), 'all']) AS period FROM forwards)
    GROUP BY period"""


def assert_routes_are_close(estimates_df, data_dir):
    estimates_by_period = {row.period_key: row for row in estimates_df.collect()}
    exact_counts = query(data_dir, EXACT_ROUTES_SQL)[1]
    assert set(estimates_by_period) == {period for period, _, _ in exact_counts}
    for period, forward_count, route_count in exact_counts:
        assert estimates_by_period[period].forward_count == forward_count
        assert abs(estimates_by_period[period].routes - route_count) <= max(
            2, 0.05 * route_count
        )


def test_quantiles_are_observed_amounts_within_one_percent_rank_error(
    spark, large_data, awkward_data
):
    for data_dir in (large_data, awkward_data):
        sql = "SELECT outgoing_channel_id, list_sort(list(outgoing_amount_msat)) FROM forwards GROUP BY 1"
        amounts_by_channel = dict(query(data_dir, sql)[1])
        size_stats = jobs.approx_forward_sizes(spark, data_dir).collect()
        assert len(size_stats) == len(amounts_by_channel)
        for row in size_stats:
            sorted_amounts = amounts_by_channel[row.chan_id]
            count = len(sorted_amounts)
            tolerance = 0.01 * len(sorted_amounts) + 1
            assert (row.forward_count, row.min_msat, row.max_msat) == (
                count,
                sorted_amounts[0],
                sorted_amounts[-1],
            )
            for quantile, estimate in (
                (0.5, row.p50_msat),
                (0.9, row.p90_msat),
                (0.99, row.p99_msat),
            ):
                min_rank = bisect_left(sorted_amounts, estimate) + 1
                max_rank = bisect_right(sorted_amounts, estimate)
                assert (
                    min_rank <= max_rank
                    and min_rank - tolerance <= quantile * count <= max_rank + tolerance
                )


def test_distinct_routes_are_within_five_percent(spark, large_data):
    assert_routes_are_close(jobs.approx_distinct_routes(spark, large_data), large_data)


def test_sketches_from_separate_loads_can_be_merged(spark, awkward_data, tmp_path):
    (forwards_df,) = load_tables(spark, awkward_data, "forwards")
    table = sketches.route_sketches_table(spark, str(tmp_path))
    table.append(
        sketches.build_daily_route_sketches(forwards_df.where("fee_msat = 0")), "free"
    )
    table.append(
        sketches.build_daily_route_sketches(forwards_df.where("fee_msat > 0")), "paid"
    )
    assert_routes_are_close(
        sketches.estimate_distinct_routes(table.read()), awkward_data
    )
