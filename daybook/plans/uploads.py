"""Jobs that process the raw CSV files uploaded by branch offices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.operators.alerts import build_alert_events
from daybook.operators.batches import (
    ALREADY_PROCESSED,
    READY,
    filter_office_files,
    pair_files,
    pair_version,
    with_status,
)
from daybook.operators.csv_records import (
    infer_column_types,
    audit_records,
    parse_all_feed_records,
    parse_feed_records,
)
from daybook.operators.facts import build_fact_rows
from daybook.operators.partitioning import (
    rebalance_by_batch,
    ensure_min_parallelism,
    skew_join,
)
from daybook.operators.quality import QualityValidator
from daybook.plans.table_updates import write_upsert
from daybook.schemas import (
    BOOKINGS,
    CUSTOMERS,
    FACT_SCHEMA,
    FACT_KEY,
    FEEDS,
    TEXT,
    TIMESTAMP,
    Feed,
    build_schema,
)
from daybook.session import run_concurrently
from daybook.sources.datasets import list_batches, create_dataframe, read_table
from daybook.sources.scratch import interim_results, materialize
from daybook.sources.warehouse import Warehouse

# Each office sends its own file pair, so the batch key includes the office.
OFFICE_BATCH_SCHEMA = build_schema(office=TEXT, date_str=TEXT)
OFFICE_REJECTION_SCHEMA = build_schema(office=TEXT, date_str=TEXT, stamp=TEXT)
OFFICE_FACT_SCHEMA = StructType([OFFICE_BATCH_SCHEMA["office"], *FACT_SCHEMA])


def ingest(uploads: DataFrame, feed: Feed, warehouse: Warehouse) -> DataFrame:
    """Parse a feed's office files into the ``office_FEED`` table, partitioned by batch, and return it."""
    records = parse_feed_records(
        rebalance_by_batch(filter_office_files(uploads)),
        feed,
        ["object_key", "date_str"],
    )
    return (
        warehouse.table(f"office_{feed.name}", partition_by="date_str")
        .overwrite(records)
        .read()
    )


def booking_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse office booking files into a typed table, tagging each record with its source file and batch."""
    return ingest(
        read_table(spark, data_dir, "csv_uploads"),
        BOOKINGS,
        Warehouse.at(spark, output_dir),
    )


def customer_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse office customer files into a typed table, tagging each record with its source file and batch."""
    return ingest(
        read_table(spark, data_dir, "csv_uploads"),
        CUSTOMERS,
        Warehouse.at(spark, output_dir),
    )


def find_pending_pairs(
    uploads: DataFrame, ledger: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Return pending office batches and their ``status``, using only object keys and arrival times.

    Excludes batches that are in the ledger, or that were ``rejected`` and whose files haven't changed since.
    """
    key = OFFICE_BATCH_SCHEMA.names
    pairs = with_status(pair_files(filter_office_files(uploads), key), ledger, key)
    unprocessed = pairs.filter(F.col("status") != ALREADY_PROCESSED).withColumn(
        "stamp", pair_version()
    )
    return materialize(
        unprocessed.join(rejected, OFFICE_REJECTION_SCHEMA.names, "left_anti")
    )


def validate_office_batches(
    uploads: DataFrame, pending: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the bookings, customers and validation results for the batches from ``find_pending_pairs``.

    File contents are scanned once, starting at the oldest pending file, and only complete pairs are parsed.
    """
    key = OFFICE_BATCH_SCHEMA.names
    ready = pending.filter(F.col("status") == READY)
    (earliest_arrival,) = ready.agg(
        F.min(F.least("bookings_at", "customers_at")).cast(TEXT)
    ).first()
    recent = ensure_min_parallelism(
        uploads.filter(F.col("arrived_at") >= F.lit(earliest_arrival).cast(TIMESTAMP))
    )
    records = materialize(
        parse_all_feed_records(
            filter_office_files(recent).join(ready, key, "left_semi"), key
        )
    )
    bookings, customers = (
        records.filter(F.col("kind") == feed.name).select(*key, *feed.file_schema.names)
        for feed in FEEDS
    )
    return (
        bookings,
        customers,
        QualityValidator(batch_key=key).verdicts(pending, bookings, customers),
    )


def csv_pair_refusals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first failed check of each office batch that would be rejected, so the office can fix it."""
    uploads = read_table(spark, data_dir, "csv_uploads")
    empty_df = create_dataframe(spark, [], OFFICE_REJECTION_SCHEMA)
    _, _, results = validate_office_batches(
        uploads, find_pending_pairs(uploads, empty_df, empty_df)
    )
    return results.filter("error IS NOT NULL")


def load_office_batches(uploads: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load new office file pairs into ``office_fact``, alert on rejected pairs, and return the fact table.

    The number of pairs grows with the number of offices, so validation results, rejections and the ledger
    are kept as tables, and no step loops over pairs. Rejections and the ledger are published last, so a
    run interrupted before then is safe to retry.
    """
    key = OFFICE_BATCH_SCHEMA.names
    ledger = warehouse.table("office_ledger", schema=OFFICE_BATCH_SCHEMA)
    rejections = warehouse.table("office_refusals", schema=OFFICE_REJECTION_SCHEMA)
    fact = warehouse.table(
        "office_fact", schema=OFFICE_FACT_SCHEMA, partition_by="date_str"
    )
    with interim_results():
        pending = find_pending_pairs(uploads, ledger.read(), rejections.read())
        bookings, customers, results = validate_office_batches(uploads, pending)
        results = materialize(results)
        accepted = results.filter("error IS NULL").select(key)
        rejected = results.filter("error IS NOT NULL")
        totals = build_fact_rows(
            bookings, skew_join(customers, accepted, key, "left_semi"), key
        )
        _, *staged_writes = run_concurrently(
            warehouse.spark,
            lambda: write_upsert(
                fact, totals, list_batches(accepted), ["office", *FACT_KEY]
            ),
            lambda: warehouse.alerts().draft(
                build_alert_events(rejected, "office_load")
            ),
            lambda: rejections.draft(
                pending.join(rejected, key, "left_semi").select(
                    OFFICE_REJECTION_SCHEMA.names
                )
            ),
            lambda: ledger.draft(accepted),
        )
    for staged in staged_writes:
        staged.table.publish(staged)
    return fact.read()


def csv_pairs_to_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the daily load for all offices at once: pair, parse, validate and aggregate their files."""
    return load_office_batches(
        read_table(spark, data_dir, "csv_uploads"), Warehouse.at(spark, output_dir)
    )


def quarantine_malformed_records(uploads: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write malformed records from the office files to ``csv_quarantine`` and return per-file counts.

    Files are parsed once for both outputs: each malformed record keeps its own row, while a file's
    valid records are aggregated into one.
    """
    is_malformed = F.expr("surplus_fields != 0 OR bad_values > 0")
    file_columns = ["object_key", "kind", "missing_columns", "extra_columns"]
    audit_df = materialize(
        audit_records(filter_office_files(ensure_min_parallelism(uploads)))
        .groupBy(
            *file_columns,
            "surplus_fields",
            "bad_values",
            *(
                F.when(is_malformed, F.col(name)).alias(name)
                for name in ("record_no", "record")
            ),
        )
        .agg(F.count("record").alias("records"))
    )
    malformed_df = audit_df.filter(is_malformed).drop(
        "missing_columns", "extra_columns", "records"
    )
    warehouse.table("csv_quarantine").overwrite(malformed_df)
    count_exprs = {
        "records": "records",
        "short_records": "IF(surplus_fields < 0, records, 0)",
        "long_records": "IF(surplus_fields > 0, records, 0)",
        "bad_values": "bad_values",
    }
    return (
        audit_df.groupBy(file_columns)
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in count_exprs.items()))
        .select("object_key", "kind", *count_exprs, "missing_columns", "extra_columns")
    )


def csv_damage_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the errors per file that permissive parsing masks as nulls, and quarantine those records."""
    return quarantine_malformed_records(
        read_table(spark, data_dir, "csv_uploads"), Warehouse.at(spark, output_dir)
    )


def find_type_drift(uploads: DataFrame) -> DataFrame:
    """Return the inferred type, usual type and a drift flag for each column of each office file.

    The usual type is the most frequent one among files of the same kind; ties are broken alphabetically.
    """
    inferred_types = materialize(
        infer_column_types(filter_office_files(ensure_min_parallelism(uploads)))
    )
    most_common_types = inferred_types.groupBy("kind", "column_name").agg(
        F.mode("inferred_type", deterministic=True).alias("usual_type")
    )
    return (
        skew_join(inferred_types, most_common_types, ["column_name", "kind"], "inner")
        .select("object_key", "column_no", "column_name", "inferred_type", "usual_type")
        .withColumn("drifted", F.expr("inferred_type != usual_type"))
    )


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types and flag those that differ from the column's most common type."""
    return find_type_drift(read_table(spark, data_dir, "csv_uploads"))
