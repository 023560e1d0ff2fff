"""Store a corpus as raw token IDs, with constant-time document lookup through a minimal perfect hash.

A store is a directory containing:

- ``ids-*.bin``: shards of little-endian token IDs (2 bytes each if they fit, otherwise 4), in ascending
  ``doc_id`` order within and across shards. Every document ends with the end-of-document token.
- ``index-*.bin``: one file per hash partition of the keys, holding the length of its perfect hash function
  (8 bytes), the serialized function, and one ``SLOT_DTYPE`` record per key. Each record has a fingerprint
  used to reject keys that were never stored.
- ``keys``: a Parquet dataset of the stored keys. A key consists of ``doc_id`` and ``copy``, the zero-based
  row number among rows with that ID.
- ``manifest.json``: the shards and index partitions. It is written last, so a partial store is never visible.

Every task attempt writes to a unique file name, and only the names that Spark commits reach the manifest,
so executor loss or speculative execution cannot corrupt a store.
"""

import json
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain, pairwise
from pathlib import Path
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from xxhash import xxh64_digest

from daybook.errors import DaybookError
from daybook.llm.arrays import counts_to_offsets, run_bounds
from daybook.llm.columns import id_column, text_column
from daybook.llm.perfect_hash import PerfectHash, hash_keys
from daybook.llm.tokenizing import Encoder
from daybook.llm.words import rebatch_by_text_size
from daybook.sources.datasets import create_dataframe
from daybook.sources.files import Folder
from daybook.sources.scratch import materialize

MANIFEST_FILE = "manifest.json"
SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<u4")]
)
MAX_KEYS_PER_PARTITION = 500_000
TEXT_BYTES_PER_BATCH = 6 << 20
IDS_PER_READ = 2 << 20
SPARK_HASH_SEED = 42

# Rows with the same ID are range-partitioned across shards by a text prefix of this length, preserving order.
SPLITTING_CHARACTERS = 32

_LOCATIONS_SCHEMA = "doc_id long, copy long, shard int, offset long, n_tokens long"


def write_token_store(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int
) -> "TokenStore":
    """Tokenize the ``text`` column into a new store at ``path``, which must be accessible to all executors.

    Null and empty texts are stored as just ``end_id``. Rows with the same ``doc_id`` are all stored, ordered
    by text. Null IDs sort first. Empty input produces an empty store. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = Folder(docs.sparkSession, path)
    if folder.names():
        raise DaybookError(f"{path} is not empty")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    id_type = (
        "<u2"
        if max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) < 2**16
        else "<u4"
    )
    folder.create_text("_STARTED", "")
    root = folder.locate()

    # Sort before tokenizing, because range partitioning evaluates its input twice.
    texts = docs.select(id_column(), text_column().alias("text"))
    text_prefix = F.substring("text", 1, SPLITTING_CHARACTERS)
    sorted_texts = texts.repartitionByRange("doc_id", text_prefix).sortWithinPartitions(
        "doc_id", "text"
    )
    tokenizer = spark.sparkContext.broadcast({"definition": definition})
    write_shard = partial(
        _write_shard, root=root, tokenizer=tokenizer, end_id=end_id, id_type=id_type
    )
    shard_locations = materialize(
        sorted_texts.mapInArrow(write_shard, f"{_LOCATIONS_SCHEMA}, file string")
    )

    shards = _list_shards(shard_locations)
    _renumber_copies_across_shards(shard_locations, shards).write.parquet(
        f"{root}/keys"
    )
    locations = spark.read.schema(_LOCATIONS_SCHEMA).parquet(f"{root}/keys")
    n_partitions = max(
        len(shards),
        sum(shard.documents for shard in shards) // MAX_KEYS_PER_PARTITION + 1,
    )
    by_partition = locations.withColumn(
        "part", _index_partition_id(n_partitions)
    ).groupBy("part")
    index_files = dict(
        by_partition.applyInArrow(
            lambda table: _write_index(table, root), "part long, file string"
        ).collect()
    )

    starts = accumulate((shard.ids for shard in shards), initial=0)
    manifest = {
        "id_type": id_type,
        "end_id": end_id,
        "shards": [
            shard.asDict() | {"start": start} for shard, start in zip(shards, starts)
        ],
        "index": [
            index_files.get(partition_id) for partition_id in range(n_partitions)
        ],
    }
    folder.create_text(MANIFEST_FILE, json.dumps(manifest))
    return TokenStore.open(root)


@dataclass(frozen=True)
class TokenStore:
    """Reader for a token store. ``shards`` maps each shard number to its file and global token offset."""

    root: str
    id_type: np.dtype
    shards: dict[int, tuple[str, int]]
    index: list[str | None]

    @classmethod
    def open(cls, path: str) -> "TokenStore":
        """Open the store at a fully qualified URI or an absolute local path."""
        with _open_input(path, MANIFEST_FILE) as file:
            manifest = json.loads(file.read())
        shards = {
            shard["shard"]: (shard["file"], shard["start"])
            for shard in manifest["shards"]
        }
        return cls(path, np.dtype(manifest["id_type"]), shards, manifest["index"])

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token IDs, or None if not found. Uses four small reads and no Spark job."""
        key = _keys(pa.array([doc_id], pa.int64()), np.array([copy]))
        for slot in self._look_up(_spark_hash(doc_id, copy) % len(self.index), key)[1]:
            return self._read_ids(slot["shard"], slot["offset"], slot["n_tokens"])
        return None

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` and ``copy`` of every stored document."""
        return spark.read.schema("doc_id long, copy long").parquet(f"{self.root}/keys")

    def read(self, keys: DataFrame) -> DataFrame:
        """Look up ``keys`` in the index and read the matching documents from the shards.

        Returns ``doc_id``, ``copy``, ``start`` (the token count of all preceding documents), ``n_tokens``
        and ``ids`` as little-endian unsigned 32-bit integers.
        """
        lookup_keys = keys.select(id_column(), id_column("copy")).dropna(subset="copy")
        by_partition = lookup_keys.withColumn(
            "part", _index_partition_id(len(self.index))
        ).hint("rebalance", "part")
        locations = by_partition.sortWithinPartitions("part").mapInArrow(
            self._locate, _LOCATIONS_SCHEMA
        )
        by_shard = locations.repartition(
            "shard", F.floor(F.col("offset") / IDS_PER_READ)
        )
        return by_shard.sortWithinPartitions("shard", "offset").mapInArrow(
            self._fetch, "doc_id long, copy long, start long, n_tokens long, ids binary"
        )

    def _look_up(
        self, partition_id: int, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the keys found in one index partition, and their slots."""
        empty_result = np.empty(0, np.int64), np.empty(0, SLOT_DTYPE)
        if self.index[partition_id] is None:
            return empty_result
        with _open_input(self.root, self.index[partition_id]) as file:
            header_size = int.from_bytes(file.read(8), "little")
            slot_indices = PerfectHash.from_bytes(file.read(header_size)).slots(keys)
            candidates = np.flatnonzero(slot_indices >= 0)
            if not len(candidates):
                return empty_result
            low = slot_indices[candidates].min()
            high = slot_indices.max()
            slot_bytes = file.read_at(
                (high + 1 - low) * SLOT_DTYPE.itemsize,
                8 + header_size + low * SLOT_DTYPE.itemsize,
            )
        slots = np.frombuffer(slot_bytes, SLOT_DTYPE)[slot_indices[candidates] - low]
        is_match = slots["fingerprint"] == _fingerprints(keys[candidates])
        return candidates[is_match], slots[is_match]

    def _read_ids(self, shard: int, offset: int, count: int) -> np.ndarray:
        itemsize = self.id_type.itemsize
        with _open_input(self.root, self.shards[shard][0]) as file:
            return np.frombuffer(
                file.read_at(int(count) * itemsize, offset * itemsize),
                self.id_type,
                count,
            )

    def _locate(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partition_ids = batch["part"].to_numpy()
            for start, end in pairwise(run_bounds(partition_ids)):
                rows = batch[start:end]
                matches, slots = self._look_up(
                    partition_ids[start], _keys(rows["doc_id"], rows["copy"].to_numpy())
                )
                location_cols = [
                    slots["shard"],
                    slots["offset"],
                    slots["n_tokens"].astype(np.int64),
                ]
                key_cols = [rows["doc_id"].take(matches), rows["copy"].take(matches)]
                yield pa.record_batch(
                    [*key_cols, *location_cols],
                    ["doc_id", "copy", "shard", "offset", "n_tokens"],
                )

    def _fetch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Fetch the token IDs at each location, coalescing adjacent documents into a single read."""
        for batch in batches:
            shard, offset, n_tokens = (
                batch[name].to_numpy() for name in ("shard", "offset", "n_tokens")
            )
            cumulative_gap = offset - counts_to_offsets(n_tokens)[:-1]
            for start, end in pairwise(
                run_bounds(shard, cumulative_gap, offset // IDS_PER_READ)
            ):
                rows = batch[start:end]
                bounds = counts_to_offsets(n_tokens[start:end])
                ids = self._read_ids(shard[start], offset[start], bounds[-1]).astype(
                    "<u4"
                )
                buffers = [None, pa.py_buffer(4 * bounds), pa.py_buffer(ids)]
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "copy": rows["copy"],
                        "start": self.shards[shard[start]][1] + offset[start:end],
                        "n_tokens": rows["n_tokens"],
                        "ids": pa.Array.from_buffers(
                            pa.large_binary(), len(rows), buffers
                        ).cast(pa.binary()),
                    }
                )


def _write_shard(
    batches: Iterable[pa.RecordBatch],
    root: str,
    tokenizer: Broadcast,
    end_id: int,
    id_type: str,
) -> Iterator[pa.RecordBatch]:
    """Tokenize a sorted partition, write it as one shard, and yield the location of each document."""
    chunks = rebatch_by_text_size(batches, TEXT_BYTES_PER_BATCH)
    if (first_chunk := next(chunks, None)) is None:
        return
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its token cache.
    if "encoder" not in tokenizer.value:
        tokenizer.value["encoder"] = Encoder(tokenizer.value["definition"])
    shard = TaskContext.get().partitionId()
    file_name = f"ids-{shard:06d}-{uuid4().hex}.bin"
    tokens_written = 0
    last_id = None
    copy = -1
    with _open_output(root, file_name) as file:
        for chunk in chain([first_chunk], chunks):
            ids, bounds = tokenizer.value["encoder"].encode(chunk["text"])
            file.write(np.insert(ids.astype(id_type), bounds[1:], end_id))
            offsets, copies = tokens_written + bounds + np.arange(len(bounds)), []
            for doc_id in chunk["doc_id"].to_pylist():
                last_id, copy = doc_id, copy + 1 if doc_id == last_id else 0
                copies.append(copy)
            tokens_written = offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "copy": copies,
                    "shard": np.full(len(chunk), shard, np.int32),
                    "offset": offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "file": pa.repeat(file_name, len(chunk)),
                }
            )
    # The worker outlives this task and would otherwise hold unused Arrow memory while other stages run.
    pa.default_memory_pool().release_unused()


def _list_shards(locations: DataFrame) -> list[Row]:
    """Return one row per shard, in order, with its file, size, and first and last document IDs."""
    shards = locations.groupBy("shard", "file").agg(
        F.sum("n_tokens").alias("ids"),
        F.count("*").alias("documents"),
        F.min_by("doc_id", "offset").alias("first_id"),
        F.max_by("doc_id", "offset").alias("last_id"),
        (F.max_by("copy", "offset") + 1).alias("last_id_rows"),
    )
    return sorted(shards.collect())


def _renumber_copies_across_shards(
    locations: DataFrame, shards: list[Row]
) -> DataFrame:
    """Offset each shard's zero-based ``copy`` numbers so they stay consecutive when an ID spans shards."""
    rows_per_id, copy_offsets = Counter(), []
    for shard in shards:
        copy_offsets.append((shard.shard, shard.first_id, rows_per_id[shard.first_id]))
        rows_per_id[shard.last_id] += shard.last_id_rows
    schema = StructType.fromDDL("shard int, first_id long, earlier long")
    joined = locations.join(
        F.broadcast(create_dataframe(locations.sparkSession, copy_offsets, schema)),
        "shard",
    )
    copy_expr = "copy + IF(doc_id <=> first_id, earlier, 0) AS copy"
    return joined.selectExpr("doc_id", copy_expr, "shard", "offset", "n_tokens")


def _write_index(locations: pa.Table, root: str) -> pa.Table:
    partition_id = locations["part"][0].as_py()
    keys = _keys(locations["doc_id"].combine_chunks(), locations["copy"].to_numpy())
    perfect_hash = PerfectHash.build(keys)
    slot_indices = perfect_hash.slots(keys)
    slots = np.empty(len(keys), SLOT_DTYPE)
    slots["fingerprint"][slot_indices] = _fingerprints(keys)
    for field in ("shard", "offset", "n_tokens"):
        slots[field][slot_indices] = locations[field].to_numpy()
    file_name = f"index-{partition_id:06d}-{uuid4().hex}.bin"
    header = perfect_hash.to_bytes()
    with _open_output(root, file_name) as file:
        file.write(len(header).to_bytes(8, "little") + header + slots.tobytes())
    return pa.table({"part": [partition_id], "file": [file_name]})


def _index_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", "copy"), F.lit(n_partitions))


def _spark_hash(*values: int | None) -> int:
    """Reproduce Spark's ``xxhash64`` for longs: hash each non-null value, seeded with the previous hash."""
    digest = SPARK_HASH_SEED.to_bytes(8, "big")
    for value in values:
        if value is not None:
            digest = xxh64_digest(
                value.to_bytes(8, "little", signed=True), int.from_bytes(digest, "big")
            )
    return int.from_bytes(digest, "big", signed=True)


def _keys(doc_ids: pa.Array, copies: np.ndarray) -> np.ndarray:
    """Encode each key as two integers. The lowest bit of the second distinguishes a null ID from ID 0."""
    is_null = doc_ids.is_null().to_numpy(zero_copy_only=False)
    return np.column_stack([doc_ids.fill_null(0).to_numpy(), 2 * copies + is_null])


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return hash_keys(keys, seed=0)


def _resolve_path(root: str, file_name: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop URI, which is unescaped and may use ``s3a`` for S3."""
    uri = quote(f"{root}/{file_name}", safe="/:@")
    if uri.startswith("s3a:"):
        uri = "s3:" + uri.removeprefix("s3a:")
    return fs.FileSystem.from_uri(f"file:{uri}" if uri.startswith("/") else uri)


def _open_input(root: str, file_name: str) -> pa.NativeFile:
    filesystem, path = _resolve_path(root, file_name)
    return filesystem.open_input_file(path)


def _open_output(root: str, file_name: str) -> pa.NativeFile:
    filesystem, path = _resolve_path(root, file_name)
    return filesystem.open_output_stream(path)
