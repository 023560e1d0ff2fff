"""Tests for Spark query plans with automatic broadcast joins disabled to simulate large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from daybook.operators.partitioning import (
    rebalance_by_batch,
    ensure_min_parallelism,
    salted_join,
    skew_join,
)
from daybook.operators.scd2 import merge_open_rows
from daybook.plans import facts
from daybook.reports import (
    anomalies,
    anomalies_sql,
    reconciliation,
    reconciliation_sql,
    versions,
    versions_sql,
)
from daybook.schemas import BOOKINGS, CUSTOMERS
from daybook.sources.landing import FeedTableSource
from daybook.sources.warehouse import OPEN
from tests.support import assert_matches_sql, to_multiset, settings

# Broadcast and partition-splitting thresholds, scaled down to suit the test data.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "sha(string(id))"
    )


def test_skew_join_splits_hot_key_between_aggregations(skewed, plan_of):
    counts_df = skewed.groupBy("key").count()
    result_df = (
        skew_join(skewed, counts_df, ["key"], "left")
        .groupBy("key")
        .agg(F.max(skewed[1]), F.max("count"))
    )
    assert len(result_df.collect()) == 40_001
    assert "skew=true" in plan_of(result_df)


def test_salted_join_distributes_two_sided_skew_and_matches_plain_join(spark):
    def create_skewed_df(num_rows, column):
        return spark.range(num_rows).selectExpr(
            "IF(id < 5, nullif(id, 0), -1) AS key", f"id AS {column}"
        )

    left_df = create_skewed_df(25, "a")
    right_df = create_skewed_df(4005, "b")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        joined = (
            salted_join(left_df, right_df, ["key"])
            .withColumn("task", F.spark_partition_id())
            .toArrow()
        )
    assert to_multiset(joined.drop("task")) == to_multiset(
        left_df.join(right_df, "key")
    )
    assert max(to_multiset(joined.select(["task"])).values()) < joined.num_rows / 4


def test_rebalance_splits_large_batch_across_partitions(skewed):
    rebalanced_df = rebalance_by_batch(skewed.withColumnRenamed("key", "date_str"))
    rows = rebalanced_df.withColumn("task", F.spark_partition_id()).collect()
    assert len({row.task for row in rows if row.date_str == 0}) > 1


def test_repartitions_only_below_default_parallelism(spark, plan_of):
    parallelism = spark.sparkContext.defaultParallelism
    assert (
        ensure_min_parallelism(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == parallelism
    )
    assert "Exchange" not in plan_of(
        ensure_min_parallelism(spark.range(100, numPartitions=parallelism))
    )


def test_fact_aggregate_prunes_columns_pushes_filter_and_aggregates_before_join(
    spark, sample_dir, plan_of
):
    plan = plan_of(facts.fact_aggregate(spark, sample_dir))
    assert [
        re.findall(r"(\w+):", columns)
        for columns in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ] == [
        ["customer_id", "amount", "booking_type", "quantity", "discount", "date_str"],
        ["customer_id", "date_str"],
    ]
    assert "GreaterThan(quantity,0)" in plan
    assert plan.index("Join") < plan.index("partial_sum")


def test_merge_scans_and_shuffles_open_rows_once(spark, sample_dir, warehouse, plan_of):
    history = warehouse.adopt_tables(sample_dir).history()
    incoming_df = FeedTableSource(spark, sample_dir).records(CUSTOMERS, ["2025-03-07"])
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = plan_of(merge_open_rows(history.read([OPEN]), incoming_df))
    assert (
        len(re.findall(r"FileScan.*stored_customers.*IsNotNull\(customer_id\)", plan))
        == 1
    )


def test_batch_filter_is_pushed_down_to_scan(spark, sample_dir, plan_of):
    records_df = FeedTableSource(spark, sample_dir).records(BOOKINGS, ["2025-03-07"])
    assert "EqualTo(date_str,2025-03-07)" in plan_of(records_df)


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (versions.bookings_point_in_time, versions_sql.BOOKINGS_POINT_IN_TIME),
        (reconciliation.orphan_bookings, reconciliation_sql.ORPHAN_BOOKINGS),
        (anomalies.amount_distribution_drift, anomalies_sql.AMOUNT_DISTRIBUTION_DRIFT),
        (anomalies.amount_outliers, anomalies_sql.AMOUNT_OUTLIERS),
    ],
    ids=lambda parameter: getattr(parameter, "__name__", ""),
)
def test_lookups_avoid_broadcasts_cross_joins_and_python_udfs(
    spark, awkward_dir, plan_of, job, expected
):
    result_df = job(spark, awkward_dir)
    assert not re.search("Broadcast|Cartesian|Python", plan_of(result_df))
    assert_matches_sql(result_df, awkward_dir, expected)
