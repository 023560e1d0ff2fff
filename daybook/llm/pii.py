"""PII detection: regexes find candidate spans, validators check them, and context words adjust the score.

Only built-in column expressions are used, so a scan is a single pass in the JVM with no shuffle. The patterns
use possessive quantifiers and match only from the start of a character run. This doesn't change the matches,
but keeps time linear and stack depth constant on a million consecutive digits or letters.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.columns import text_column

CHARACTERS_BEFORE, CHARACTERS_AFTER = 40, 20
SUPPORT, DOUBT = 0.3, 0.2
MIN_SCORE = 0.5

# Context words suggesting that a nearby number is not a personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "dummy",
    "example",
    "invoice",
    "isbn",
    "order",
    "sample",
    "serial",
    "test",
    "version",
)

# Lookup table: entry d is the digit sum of 2 * d.
LUHN_DOUBLED_DIGITS = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]

_SUMS_PER_BLOCK = 256


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    Matches of ``pattern``, a Java regex, that pass the ``confirms`` validator get ``score`` as their base
    score. ``clue`` is a cheap prefilter regex that lets most texts skip the full search, so every match
    must contain it.
    """

    kind: str
    clue: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    supporting_words: tuple[str, ...]


def passes_luhn(digits: Column) -> Column:
    """Check whether a string of digits has a valid Luhn check digit."""
    values = F.transform(
        F.split(F.reverse(digits), ""), lambda digit: digit.cast("int")
    )
    weighted = F.transform(
        values,
        lambda value, i: F.when(i % 2 == 0, value).otherwise(
            F.lit(LUHN_DOUBLED_DIGITS)[value]
        ),
    )
    return _array_sum(weighted) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Check whether an uppercase alphanumeric IBAN has valid check digits."""
    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    values = F.transform(
        F.split(rotated, ""), lambda character: F.conv(character, 36, 10).cast("int")
    )
    remainder = F.aggregate(
        values,
        F.lit(0),
        lambda acc, value: (acc * F.when(value < 10, 10).otherwise(100) + value) % 97,
    )
    return remainder == 1


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ipv4_address(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(14, 19) & passes_luhn(
        _extract_digits(match)
    )


def _is_iban(match: Column) -> Column:
    iban = F.replace(match, F.lit(" "))
    return (F.length(iban) >= 15) & passes_mod_97(iban)


_PHONE_CONTEXT_WORDS = ("call", "cell", "fax", "mobile", "phone", "tel", "telephone")

# The format alone is sufficient evidence for these: negative context can't push them below MIN_SCORE.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
        0.85,
        ("contact", "email", "mail", "mailto", "write"),
    ),
    Recognizer(
        "ip",
        "[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ipv4_address,
        0.7,
        ("address", "client", "host", "ip", "login", "server"),
    ),
    Recognizer(
        "card",
        "[0-9]",
        r"[0-9](?:[ -]?[0-9])++",
        _is_card_number,
        0.8,
        ("amex", "card", "credit", "debit", "mastercard", "payment", "visa"),
    ),
    Recognizer(
        "phone",
        "[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(10, 15),
        0.7,
        _PHONE_CONTEXT_WORDS,
    ),
)

RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        "[0-9]",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        _is_iban,
        0.85,
        ("account", "bank", "iban", "sepa", "transfer"),
    ),
    # The last two have no checksum, so they reach MIN_SCORE only with a supporting context word.
    Recognizer(
        "ssn",
        "[0-9]",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda match: ~match.rlike("^(000|666|9)|-00-|-0000$"),
        0.3,
        ("social security", "ssn", "taxpayer"),
    ),
    Recognizer(
        "local_number",
        "[0-9]",
        r"(?<![0-9+(])(?<![0-9)][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
        lambda match: _extract_digits(match).rlike("^[2-9]"),
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
)


def detect_pii(
    docs_df: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id``, PII ``spans`` (see ``find_pii_spans``) and ``masked`` text for each input row.

    Null and empty texts yield no spans and an empty masked text. Rows are scanned independently, so ids may
    be null or duplicated. Other columns are ignored.
    """
    texts_df = docs_df.select("doc_id", text_column().alias("text"))
    spans_df = texts_df.withColumn(
        "spans", find_pii_spans(F.col("text"), recognizers, min_score)
    )
    return spans_df.select(
        "doc_id", "spans", mask_spans(F.col("text"), F.col("spans")).alias("masked")
    )


def find_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the ``kind``, ``start``, ``end`` and ``score`` of each PII span in a non-null text.

    Offsets are zero-based, in code points, and end-exclusive. Matches of one kind are leftmost and
    non-overlapping, and substrings of a match that fails validation are not retried. Spans are sorted by
    start offset, then by recognizer order.
    """
    empty_spans = F.array().cast(
        "array<struct<start:int, rank:int, end:int, score:double>>"
    )
    by_prefilter: dict[str, list[Column]] = {}
    for rank, recognizer in enumerate(recognizers):
        by_prefilter.setdefault(recognizer.clue, []).append(
            F.coalesce(_find_scored_matches(text, recognizer, rank), empty_spans)
        )
    candidates = F.concat(
        *(
            F.when(text.rlike(prefilter), F.concat(*spans)).otherwise(empty_spans)
            for prefilter, spans in by_prefilter.items()
        )
    )
    kinds = F.lit([recognizer.kind for recognizer in recognizers])
    return F.transform(
        F.sort_array(F.filter(candidates, lambda span: span["score"] >= min_score)),
        lambda span: F.struct(
            kinds[span["rank"]].alias("kind"),
            *(span[name].alias(name) for name in ("start", "end", "score")),
        ),
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a ``<kind>`` placeholder. Overlapping spans are merged into the first one."""

    def mask_span(acc: Column, span: Column) -> Column:
        gap = F.substr(text, acc["done"] + 1, span["start"] - acc["done"])
        with_placeholder = F.concat(
            acc["text"], gap, F.lit("<"), span["kind"], F.lit(">")
        )
        masked_text = F.when(span["start"] >= acc["done"], with_placeholder).otherwise(
            acc["text"]
        )
        return F.struct(
            masked_text.alias("text"),
            F.greatest(acc["done"], span["end"]).alias("done"),
        )

    initial = F.struct(F.lit("").alias("text"), F.lit(0).alias("done"))
    return F.aggregate(
        spans,
        initial,
        mask_span,
        lambda acc: F.concat(acc["text"], F.substr(text, acc["done"] + 1)),
    )


def _find_scored_matches(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return one recognizer's matches, or null if there are none. Invalid matches have a null score.

    Spark doesn't report match offsets, so they are derived from the cumulative lengths of the matches and
    the gaps before them.
    """

    def build_span(
        match: Column, end: Column, text_before: Column, text_after: Column
    ) -> Column:
        score = F.when(
            recognizer.confirms(match),
            _score_match(recognizer, text_before, text_after),
        )
        start = end - F.length(match)
        return F.struct(
            start.alias("start"),
            F.lit(rank).alias("rank"),
            end.alias("end"),
            score.alias("score"),
        )

    def build_spans(matches: Column, gaps: Column) -> Column:
        lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(
            _let(lengths, _prefix_sums),
            lambda end, i: build_span(matches[i], end, gaps[i], gaps[i + 1]),
        )

    def build_spans_or_null(matches: Column) -> Column:
        return F.when(
            F.size(matches) > 0,
            _let(
                F.split(text, recognizer.pattern),
                lambda gaps: build_spans(matches, gaps),
            ),
        )

    return _let(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), build_spans_or_null
    )


def _score_match(
    recognizer: Recognizer, text_before: Column, text_after: Column
) -> Column:
    context = F.concat_ws(
        " ",
        F.right(text_before, F.lit(CHARACTERS_BEFORE)),
        F.left(text_after, F.lit(CHARACTERS_AFTER)),
    )

    def contains_any(words: Sequence[str]) -> Column:
        return (
            context.rlike(rf"(?i)\b(?:{'|'.join(words)})\b").cast("int")
            if words
            else F.lit(0)
        )

    score = (
        recognizer.score
        + SUPPORT * contains_any(recognizer.supporting_words)
        - DOUBT * contains_any(NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(F.least(score, F.lit(1.0)), 2)


def _prefix_sums(values: Column) -> Column:
    """Compute the prefix sums of a non-empty array in blocks, since each append copies the whole array."""
    block_starts = F.sequence(F.lit(0), F.size(values) - 1, F.lit(_SUMS_PER_BLOCK))

    def get_block(start: Column) -> Column:
        return F.slice(values, start + 1, _SUMS_PER_BLOCK)

    def cumsum(initial: Column, increments: Column) -> Column:
        return F.aggregate(
            increments,
            F.array(initial),
            lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)),
        )

    def cumsum_blocks(offsets: Column) -> Column:
        return F.transform(
            block_starts,
            lambda start, i: F.slice(
                cumsum(offsets[i], get_block(start)), 2, _SUMS_PER_BLOCK
            ),
        )

    block_totals = F.transform(block_starts, lambda start: _array_sum(get_block(start)))
    return F.flatten(_let(cumsum(F.lit(0), block_totals), cumsum_blocks))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda acc, value: acc + value)


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. In a lambda, Spark would re-evaluate it per use."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]
