"""Small test corpora and reference implementations of the operators. All texts are synthetic."""

import os
import random
import re
from collections.abc import Hashable, Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_NAMES = """anchors bucket copies copy digest draw grade host key links matches node noise origin
place rank root row score shard size spans target toxic weight _route""".split()

# Nulls, empty strings, assorted whitespace, a duplicate row and one id with two different texts.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "one\x00 two three\x1cfour five \U0001f334"),
    (904, "said twice in the very same way"),
    (904, "said twice in the very same way"),
    (905, "a first text"),
    (905, "another text under the same id"),
    (None, "a text that has no id at all"),
    (None, None),
]


def table(
    spark: SparkSession, rows: Sequence[Sequence], **column_types: pa.DataType
) -> DataFrame:
    """Create a three-partition DataFrame with an extra column for each conflicting name."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
    )
    conflicting_columns = {
        name: F.lit("mine") for name in CONFLICTING_NAMES if name not in column_types
    }
    return (
        spark.createDataFrame(arrow_table)
        .repartition(3)
        .withColumns(conflicting_columns)
    )


def documents(spark: SparkSession, rows: Sequence[Sequence]) -> DataFrame:
    """Create a documents DataFrame from rows of id, text and optional source."""
    return table(spark, rows, doc_id=pa.int64(), text=pa.string(), source=pa.string())


def read_sample_columns(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    arrow_table = pq.read_table(
        os.path.join(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def random_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words that are unlikely to repeat."""
    return [
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(3, 11)))
        for _ in range(count)
    ]


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, set]:
    """Map each node to its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return components


def min_non_null_id(ids: Iterable[int | None]) -> int | None:
    """Return the smallest non-null id, or None if there is none."""
    return min((value for value in ids if value is not None), default=None)
