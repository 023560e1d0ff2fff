"""Finding the documents that hold a benchmark item, word for word or lightly edited.

Tasks index the items by their CGK embeddings (see ``cgk``) and the index goes to the documents, which are
read once and never shuffled. A benchmark too large for one index is indexed in blocks. Tasks then read these
in turn from the shared folder, through Arrow's file systems, for each batch of documents.
"""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.arrays import portions
from daybook.llm.cgk import ItemIndex
from daybook.llm.columns import id_of, text_of
from daybook.llm.words import plain_words, text_slices
from daybook.sources.scratch import materialize

EDIT_SHARE = 0.2
RECALL = 0.99

# Bounds the index that a task builds or searches at a time. It takes about 100 bytes per character.
BLOCK_CHARACTERS = 1 << 19
BLOCKS_PER_TASK = 4

# An index is stored in parts, because Parquet's writer and reader buffer many rows.
PART_BYTES = 1 << 18

_Block = tuple[list[int | None], ItemIndex]
_MATCH = pa.struct([("item_id", pa.int64()), ("edits", pa.int32())])
_MATCHES = "array<struct<item_id:long, edits:int>>"


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_share: float = EDIT_SHARE,
    recall: float = RECALL,
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """One row per input row: ``doc_id`` and ``matches``, the ``item_id`` and ``edits`` of each item it holds.

    A document holds an item if some passage becomes it by replacing, inserting or deleting at most
    ``edit_share`` of the item's words. Case and punctuation don't count. A verbatim item is always found,
    one with all the edits allowed at random places with probability ``recall``, and no match is false.

    Null and empty texts hold nothing, and items without words are in nothing. Rows are searched one by one,
    so ids may be null or repeat; a repeated item is listed once. Other columns are ignored.
    """
    matches = _matches(benchmark, edit_share, recall, block_characters)
    return docs.select(
        "doc_id", F.sort_array(F.array_distinct(matches)).alias("matches")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_share: float = EDIT_SHARE,
    recall: float = RECALL,
) -> DataFrame:
    """The documents in which ``find_benchmark_items`` finds nothing, with all their columns."""
    return docs.filter(
        F.size(_matches(benchmark, edit_share, recall, BLOCK_CHARACTERS)) == 0
    )


def _matches(
    benchmark: DataFrame, edit_share: float, recall: float, block_characters: int
) -> Column:
    """The column that lists the items in ``text``."""
    if not (0 <= edit_share < 1 and 0 < recall < 1):
        raise ValueError("the edit share must be in [0, 1) and the recall in (0, 1)")
    blocks = _block_source(
        _stored_blocks(benchmark, edit_share, recall, block_characters)
    )

    @F.arrow_udf(_MATCHES)
    def matches_of(texts: pa.Array) -> pa.Array:
        matches = [[] for _ in range(len(texts))]
        for item_ids, index in blocks():
            for part in text_slices(texts):
                for (text, item), edits in index.search(
                    plain_words(texts[part])
                ).items():
                    matches[part.start + text].append((item_ids[item], edits))
        return pa.array(matches, pa.list_(_MATCH))

    return matches_of(text_of())


def _stored_blocks(
    benchmark: DataFrame, edit_share: float, recall: float, block_characters: int
) -> DataFrame:
    """The item ids and index of each block, pickled, as rows of one ``part`` each up to the ``last``."""

    def embed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in portions(
                pc.utf8_length(batch["text"]).to_numpy() + 1, block_characters
            ):
                index = ItemIndex(plain_words(batch["text"][block]), edit_share, recall)
                data = cloudpickle.dumps((batch["item_id"][block].to_pylist(), index))
                for start in range(0, len(data), PART_BYTES):
                    end = start + PART_BYTES
                    yield pa.record_batch(
                        {"part": [data[start:end]], "last": [end >= len(data)]}
                    )

    items = benchmark.select(id_of("item_id"), text_of().alias("text"))
    size = items.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    dealt = items.repartition(size // (BLOCKS_PER_TASK * block_characters) + 1)
    return materialize(dealt.mapInArrow(embed, "part binary, last boolean"))


def _block_source(stored: DataFrame) -> Callable[[], Iterable[_Block]]:
    """How a task gets the blocks: a single one is sent along, and more are read one at a time."""
    if stored.filter(F.col("last")).count() <= 1:
        parts = stored.toArrow().to_batches()
        return lambda: _unpickled(parts)
    files = sorted(stored.inputFiles())
    return lambda: _unpickled(
        batch for address in files for batch in _read_parts(address)
    )


def _read_parts(address: str) -> Iterator[pa.RecordBatch]:
    system, path = fs.FileSystem.from_uri(address.replace("s3a://", "s3://", 1))
    with system.open_input_file(path) as file:
        yield from pq.ParquetFile(file, buffer_size=PART_BYTES).iter_batches(
            batch_size=16
        )


def _unpickled(batches: Iterable[pa.RecordBatch]) -> Iterator[_Block]:
    data = bytearray()
    for row in (row for batch in batches for row in batch.to_pylist()):
        data += row["part"]
        if row["last"]:
            block, data = cloudpickle.loads(data), bytearray()
            yield block
