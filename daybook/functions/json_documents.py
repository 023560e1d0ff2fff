"""JSON parsing for S3 event notifications, event bus messages and the ledger."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Fallback key for notifications that specify no object, such as manually sent test events.
DEFAULT_OBJECT_KEY = "source/customer-data/customers_2024-07-25.csv"

_OBJECT_KEY_PATH = "$.Records[0].s3.object.key"
# Maps each JSON path leading to the object key to the path of its parent object.
_NOTIFICATION_PARENT_PATHS = {
    "$.Records": "$",
    "$.Records[0].s3": "$.Records[0]",
    "$.Records[0].s3.object": "$.Records[0].s3",
    _OBJECT_KEY_PATH: "$.Records[0].s3.object",
}


def parse_json_strict(text: Column | str) -> Column:
    """Parse JSON into a variant, returning null unless the entire text is one well-formed value.

    Spark's parser stops after the first value. To detect trailing content, the text is wrapped in an array
    with its own hash as the second element, a sentinel that the input can't forge. For duplicate keys, the
    last value is used. Spark only exposes that as a session setting, which this function enables.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sentinel = F.xxhash64(text)
    parsed = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )

    def unwrap_if_valid(items: Column) -> Column:
        return F.when(F.get(items, 1).try_cast("long") == sentinel, F.get(items, 0))

    return F.transform(F.array(parsed.try_cast("array<variant>")), unwrap_if_valid)[0]


def parse_json_once(text: Column | str) -> Column:
    """Wrap ``parse_json_strict`` in a generator so Spark can't inline it into each downstream filter."""
    return F.explode(F.array(parse_json_strict(text)))


def get_json_field(
    document: Column | str, name: str, data_type: str = "string"
) -> Column:
    """Extract a top-level field aliased to its name, or null if it is missing or can't be cast."""
    return F.try_variant_get(document, f"$.{name}", data_type).alias(name)


def _is_string(value: Column) -> Column:
    return F.schema_of_variant(value) == "STRING"


def extract_object_key(notification: Column | str) -> Column:
    """Return the object key from a parsed notification's first record, or null if missing or not a string."""
    key = F.try_variant_get(notification, _OBJECT_KEY_PATH, "variant")
    return F.when(_is_string(key), key.cast("string"))


def extract_object_key_or_default(notification: Column | str) -> Column:
    """Like ``extract_object_key``, but use the default key if an otherwise valid notification omits a field.

    Returns null if a field is null or has the wrong type, or if the record list is empty.
    """
    key = extract_object_key(notification)
    for path, parent_path in _NOTIFICATION_PARENT_PATHS.items():
        parent_type = F.schema_of_variant(
            F.try_variant_get(notification, parent_path, "variant")
        )
        is_missing = F.try_variant_get(notification, path, "variant").isNull()
        key = F.coalesce(
            key,
            F.when(is_missing & parent_type.startswith("OBJECT"), DEFAULT_OBJECT_KEY),
        )
    return key


def parse_processed_batches(ledger_body: Column | str) -> Column:
    """Return the strings in a ledger's ``processed_dates`` in order, or an empty array if parsing fails."""
    entries = F.try_variant_get(
        parse_json_strict(ledger_body), "$.processed_dates", "array<variant>"
    )
    batches = F.filter(entries, _is_string).cast("array<string>")
    return F.coalesce(batches, F.array().cast("array<string>"))
