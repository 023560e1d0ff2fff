"""Column expressions shared by all text operators."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from daybook.llm.words import text_slices

ROW_KEY_TYPE = "struct<doc_id:long, variant:int>"


def text_column(name: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def id_column(name: str = "doc_id") -> Column:
    """Cast an ID column to long, preserving its name."""
    return F.col(name).cast("long").alias(name)


def row_key() -> Column:
    """Build the join key that matches results back to documents, even with null or duplicate IDs.

    Null struct fields compare equal in joins, and the hash distinguishes different texts with the same ID.
    The cast matches the key's type when read from Parquet, so joins preserve the existing partitioning.
    """
    return F.struct(id_column(), F.hash(text_column())).cast(ROW_KEY_TYPE)


def batched_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to texts in batches of bounded size."""

    @F.arrow_udf(return_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[batch]) for batch in text_slices(texts)])

    return apply_in_batches
