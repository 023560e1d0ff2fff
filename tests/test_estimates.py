"""Tests that sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from daybook.reports import estimates
from tests.support import query_duckdb, values


@pytest.fixture(params=["awkward_dir", "large_sample_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_customers_within_five_percent(spark, data_dir):
    batches = query_duckdb(
        data_dir,
        """SELECT date_str, count(*) AS bookings, list(DISTINCT customer_id) AS ids
           FROM booking_feed GROUP BY 1 ORDER BY 1""",
    ).to_pylist()

    def expected_count(first, last):
        ids = {
            cust_id
            for batch in batches[max(first, 0) : last + 1]
            for cust_id in batch["ids"]
        }
        return pytest.approx(len(ids - {None}), rel=0.05)

    actual = sorted(
        map(tuple, estimates.approx_distinct_customers(spark, data_dir).collect())
    )
    assert actual == [
        (
            batch["date_str"],
            batch["bookings"],
            expected_count(i, i),
            expected_count(i - 6, i),
            expected_count(0, i),
        )
        for i, batch in enumerate(batches)
    ]


def test_batch_with_only_null_customer_ids_counts_zero_customers(spark):
    bookings_df = spark.sql(
        "SELECT 'a' AS date_str, CAST(NULL AS BIGINT) AS customer_id"
    )
    assert estimates.estimate_customers(bookings_df).collect() == [("a", 1, 0, 0, 0)]


def test_approx_quantiles_are_observed_costs_within_rank_error_bound(spark, data_dir):
    groups = query_duckdb(
        data_dir,
        """SELECT booking_type, date_trunc('month', booking_date)::DATE AS month,
                  list_sort(list(amount - discount)) AS costs
           FROM booking_feed
           WHERE quantity > 0 AND booking_type IS NOT NULL AND month IS NOT NULL
             AND amount - discount IS NOT NULL
           GROUP BY 1, 2 ORDER BY 1, 2""",
    ).to_pylist()
    actual = sorted(estimates.approx_cost_quantiles(spark, data_dir).collect())
    for row, group in zip(actual, groups, strict=True):
        costs = group["costs"]
        assert row[:3] == (group["booking_type"], group["month"], len(costs))
        assert row.p50 <= row.p90 <= row.p99
        for name, quantile in estimates.QUANTILES.items():
            lower_rank = bisect_left(costs, row[name])
            upper_rank = bisect_right(costs, row[name])
            assert lower_rank < upper_rank
            assert lower_rank <= (quantile + 0.002) * len(costs) and upper_rank >= (
                quantile - 0.002
            ) * len(costs)


def assert_heavy_hitters(estimated_counts: dict, exact_counts: dict) -> None:
    total_rows = sum(exact_counts.values())
    assert {
        value for value, count in exact_counts.items() if count > 0.002 * total_rows
    } <= estimated_counts.keys()
    for value, estimate in estimated_counts.items():
        assert exact_counts[value] >= 0.001 * total_rows
        assert abs(estimate - exact_counts[value]) <= 0.001 * total_rows


def test_booking_feed_heavy_hitters_within_error_bounds(spark, data_dir):
    actual = estimates.approx_heavy_hitters(spark, data_dir).collect()
    for column in estimates.HEAVY_HITTER_COLUMNS:
        sql = f"SELECT {column}::VARCHAR, count(*) FROM booking_feed WHERE {column} IS NOT NULL GROUP BY 1"
        exact_counts = dict(
            tuple(row.values()) for row in query_duckdb(data_dir, sql).to_pylist()
        )
        estimated_counts = {
            row.value: row.estimated_rows for row in actual if row.column_name == column
        }
        assert_heavy_hitters(estimated_counts, exact_counts)


def test_heavy_hitters_when_cardinality_far_exceeds_sketch_size(spark):
    # Generate 100 values just above the frequency at which they must be reported, and 100 just
    # below the minimum reportable frequency. All other values are unique.
    value_expr = "CASE WHEN id < 210000 THEN id % 100 WHEN id < 300000 THEN 100 + id % 100 ELSE id END"
    df = spark.range(1_000_000).repartition(8).selectExpr(f"{value_expr} AS number")
    estimated_counts = dict(
        values(
            estimates.estimate_heavy_hitters(df, ["number"]), "value", "estimated_rows"
        )
    )
    assert estimated_counts == {
        str(value): pytest.approx(2100, abs=1000) for value in range(100)
    }
