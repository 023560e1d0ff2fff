"""Licence detection by hashing canonicalized text.

Canonicalization removes differences that don't affect meaning: case, punctuation, comment and list markers,
copyright lines, titles, articles and spelling variants. The resulting digests are hash-joined to those of the
known licences. A licence file matches on its full text. Prose is more likely to contain a short notice, so
each paragraph and line is also looked up on its own. Matching is exact: neither a text with a changed word
nor a sentence that only mentions a licence will match.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from daybook.llm.columns import ROW_KEY_TYPE, row_key, batched_text_udf, text_column
from daybook.llm.known_licences import FULL_TEXT_DIGESTS, known_licences
from daybook.llm.words import rebatch_by_text_size
from daybook.operators.partitioning import skew_join
from daybook.sources.scratch import materialize

# Broadcast threshold for the known digests (about 50 MB). Larger catalogues use a shuffle join.
MOST_BROADCAST_DIGESTS = 500_000

# Maps spelling variants to their canonical form. Stop words map to an empty string and are dropped.
SPELLING_VARIANTS = {
    "a": "",
    "acknowledgement": "acknowledgment",
    "an": "",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "behaviour": "behavior",
    "centre": "center",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "licencing": "licensing",
    "merchantibility": "merchantability",
    "noderivatives": "no derivatives",
    "noderivs": "no derivatives",
    "noncommercial": "non commercial",
    "noninfringement": "non infringement",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "programme": "program",
    "sharealike": "share alike",
    "sublicence": "sub license",
    "sublicense": "sub license",
    "the": "",
    "v": "",
    "version": "",
    "whilst": "while",
    "&": "and",
}

_WORD = re.compile(r"[^\W_]+|&")
_LIST_MARKER = re.compile(r"\W*+(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)]\s")
_COPYRIGHT_LINE = re.compile(
    r"[^\w(©]*+(?:©|(?:copyright|\(c\))[\s:]*+(?:©|\(c\)|\d{4}|[<\[{]))"
)
_DIGIT = re.compile("[0-9]")
_VERSION_MARKS = re.compile(r"v(?=[0-9])|(?<=[0-9])\.0\b")
_TITLE = re.compile(r"(?:\w+ ){1,4}license(?: \w+)?")
_RIGHTS_RESERVED = "all rights reserved"

_UNITS_SCHEMA = (
    f"key {ROW_KEY_TYPE}, unit string, first_line int, last_line int, digest binary"
)


def scan_licences(
    docs: DataFrame, custom_licences: DataFrame | None = None
) -> DataFrame:
    """Return one row per document with ``doc_id``, the ``digest`` of its canonical text and its ``matches``.

    Each match has ``first_line`` and ``last_line`` (1-based), ``unit`` (text, paragraph or line) and
    ``licence``. If the full text matches, paragraph and line matches are omitted.

    ``custom_licences`` replaces the built-in catalogue and needs ``licence`` and ``text`` columns, as returned
    by ``read_licence_folder``. Null and empty texts never match. Ids may be null or duplicated; rows with the
    same id and text are treated as one document. Other columns are ignored.
    """
    catalogue = (
        _built_in_digests(docs.sparkSession)
        if custom_licences is None
        else _hash_licences(custom_licences)
    )
    digests = materialize(catalogue.distinct()).filter(
        F.col("digest") != F.lit(text_digest(""))
    )

    units = docs.select(row_key().alias("key"), text_column().alias("text")).mapInArrow(
        _hash_text_units, _UNITS_SCHEMA
    )
    if digests.count() <= MOST_BROADCAST_DIGESTS:
        joined = units.join(F.broadcast(digests), "digest", "left")
    else:
        joined = skew_join(units, digests, ["digest"], "left")
    match = F.when(
        F.col("licence").isNotNull(),
        F.struct("first_line", "last_line", "unit", "licence"),
    )
    return (
        joined.filter("unit = 'text' OR licence IS NOT NULL")
        .groupBy("key")
        .agg(
            F.expr("max(IF(unit = 'text', digest, NULL)) AS digest"),
            F.sort_array(F.collect_set(match)).alias("matches"),
        )
        .withColumn("is_licence", F.array_contains("matches.unit", "text"))
        .selectExpr(
            "key.doc_id",
            "digest",
            "filter(matches, m -> m.unit = 'text' OR NOT is_licence) AS matches",
        )
    )


def read_licence_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a licence catalogue in the SPDX list layout: one ``IDENTIFIER.txt`` file per licence."""
    files = spark.read.text(path, wholetext=True, pathGlobFilter="*.txt")
    # File names are URI-encoded, where "+" is literal. Escape it so url_decode doesn't turn it into a space.
    name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    return files.select(
        F.regexp_replace(name, r"\.txt$", "").alias("licence"),
        F.col("value").alias("text"),
    )


def text_digest(text: str) -> bytes:
    """Return the 128-bit digest of the canonicalized text."""
    return next(_iter_text_units(text))[-1]


def _built_in_digests(spark: SparkSession) -> DataFrame:
    licences, texts = zip(*known_licences())
    short_licences = spark.createDataFrame(
        pa.table({"licence": licences, "text": texts})
    )
    precomputed = pa.table(
        {
            "licence": list(FULL_TEXT_DIGESTS),
            "digests": list(FULL_TEXT_DIGESTS.values()),
        }
    )
    digest = F.explode(F.transform("digests", F.unhex))
    return _hash_licences(short_licences).union(
        spark.createDataFrame(precomputed).select("licence", digest)
    )


def _hash_licences(licences: DataFrame) -> DataFrame:
    digest_udf = batched_text_udf(
        lambda texts: pa.array(map(text_digest, texts.to_pylist()), pa.binary()),
        "binary",
    )
    return licences.select("licence", digest_udf(text_column()).alias("digest"))


def _hash_text_units(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        units = [
            (i, *unit)
            for i, text in enumerate(batch["text"].to_pylist())
            for unit in _iter_text_units(text)
        ]
        row_indices, unit_types, first_lines, last_lines, digests = zip(*units)
        yield pa.record_batch(
            {
                "key": batch["key"].take(pa.array(row_indices)),
                "unit": unit_types,
                "first_line": pa.array(first_lines, pa.int32()),
                "last_line": pa.array(last_lines, pa.int32()),
                "digest": digests,
            }
        )


def _iter_text_units(text: str) -> Iterator[tuple[str, int, int, bytes]]:
    """Yield (unit, first_line, last_line, digest) for the full text, then for its paragraphs and lines.

    A paragraph or line that makes up its entire parent unit is skipped.
    """
    lines = [_canonicalize_line(line) for line in text.lower().splitlines()]
    yield "text", 1, len(lines), _hash_lines(lines)
    runs = groupby(range(len(lines)), lambda i: lines[i] is not None)
    paragraphs = [list(indices) for has_words, indices in runs if has_words]
    for indices in paragraphs:
        if len(paragraphs) > 1:
            yield "paragraph", indices[0] + 1, indices[-1] + 1, _hash_lines(
                lines[indices[0] : indices[-1] + 1]
            )
        if len(indices) > 1:
            yield from (
                ("line", i + 1, i + 1, _hash_lines([lines[i]])) for i in indices
            )


def _canonicalize_line(line: str) -> str | None:
    """Return the canonical form of a lowercase line, or None if it is blank or only punctuation."""
    if _COPYRIGHT_LINE.match(line):
        return _RIGHTS_RESERVED if _RIGHTS_RESERVED in line else ""
    if marker := _LIST_MARKER.match(line):
        line = line[marker.end() :]
    words = _WORD.findall(
        _VERSION_MARKS.sub(" ", line) if _DIGIT.search(line) else line
    )
    return (
        " ".join(filter(None, map(SPELLING_VARIANTS.get, words, words)))
        if words
        else None
    )


def _hash_lines(lines: list[str | None]) -> bytes:
    """Hash canonical lines, ignoring boilerplate.

    "All rights reserved" is kept only if there is no other content. A title is dropped if two or more lines follow.
    """
    non_empty = list(filter(None, lines))
    body = [line for line in non_empty if line != _RIGHTS_RESERVED] or non_empty[:1]
    if len(body) > 2 and _TITLE.fullmatch(body[0]) and " under " not in body[0]:
        del body[0]
    return xxh3_128_digest(" ".join(body).encode())
