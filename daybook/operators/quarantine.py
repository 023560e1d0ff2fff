"""Row-level data quality rules for quarantining invalid rows instead of rejecting the whole batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.values import all_not_null
from daybook.operators.quality import NON_NEGATIVE_COLUMNS, REQUIRED_COLUMNS
from daybook.schemas import CUSTOMERS, Feed
from daybook.sources.scratch import materialize


def find_duplicate_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Return the non-null ids that are duplicated within a batch, with their ``row_count``.

    Only the ids are shuffled. The result is usually small, and materializing it gives Spark the size
    statistics to broadcast it instead of shuffling the feed.
    """
    id_counts = (
        df.filter(all_not_null(id_column)).groupBy("date_str", id_column).count()
    )
    return materialize(
        id_counts.filter("count > 1").withColumnRenamed("count", "row_count")
    )


def split_valid_invalid(df: DataFrame, feed: Feed) -> tuple[DataFrame, DataFrame]:
    """Split a feed into valid and invalid rows, listing failed rules in a comma-separated ``reasons``.

    A customer with a null id passes batch validation but is invalid here: every merge would reinsert it.
    """
    required_columns = (
        (feed.id_column, *REQUIRED_COLUMNS[feed])
        if feed is CUSTOMERS
        else REQUIRED_COLUMNS[feed]
    )
    violations = {
        f"repeated:{feed.id_column}": "row_count > 1",
        **{f"null:{column}": f"{column} IS NULL" for column in required_columns},
        **{
            f"negative:{column}": f"{column} < 0"
            for column in NON_NEGATIVE_COLUMNS[feed]
        },
    }
    is_invalid = " OR ".join(violations.values())
    reasons = F.concat_ws(
        ",",
        *(
            F.when(F.expr(condition), reason)
            for reason, condition in violations.items()
        ),
    )
    joined_df = df.join(
        find_duplicate_ids(df, feed.id_column), [feed.id_column, "date_str"], "left"
    )
    valid_df = joined_df.filter(f"({is_invalid}) IS NOT TRUE").select(df.columns)
    return valid_df, joined_df.filter(is_invalid).select(
        *df.columns, reasons.alias("reasons")
    )
