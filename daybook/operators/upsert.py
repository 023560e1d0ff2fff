"""Update-or-insert by key, for tables whose format has no MERGE."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """The target after the source's rows have replaced those with equal key or been added.

    ``action`` says which: 'updated', 'inserted' or 'kept'. A replacement is whole, nulls included.
    A column that only one side has is null in the rows of the other. A key that occurs twice on
    one side has no defined outcome and fails the job that computes the result.

    Both sides go through one hash aggregate, which needs no sort and finds repeated keys for free.
    """
    rows = target.withColumn("_new", F.lit(False)).unionByName(
        source.withColumn("_new", F.lit(True)), allowMissingColumns=True
    )
    columns = [name for name in rows.columns if name != "_new"]
    merged = rows.groupBy(*key).agg(
        F.expr("count_if(_new) AS _incoming"),
        F.expr("count_if(NOT _new) AS _stored"),
        *(F.max_by(name, "_new").alias(name) for name in columns if name not in key),
    )
    refusal = F.concat(
        F.lit("upsert refused, key occurs twice: "), F.to_json(F.struct(*key))
    )
    unique = F.assert_true(F.expr("_incoming <= 1 AND _stored <= 1"), refusal).isNull()
    action = "CASE WHEN _incoming = 0 THEN 'kept' WHEN _stored = 0 THEN 'inserted' ELSE 'updated' END"
    return merged.filter(unique).select(*columns, F.expr(action).alias("action"))
