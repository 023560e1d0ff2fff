"""Train/holdout split that reserves the latest batches for model evaluation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.sources.datasets import list_batches

HELD_OUT_BATCHES = 12


def split_by_batch(bookings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split bookings into a training set and a holdout set of the last twelve batches by ``date_str``."""
    is_holdout = F.col("date_str").isin(list_batches(bookings)[-HELD_OUT_BATCHES:])
    return bookings.filter(~is_holdout), bookings.filter(is_holdout)
