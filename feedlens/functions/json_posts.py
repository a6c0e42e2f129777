"""JSON serialisation, permissive parsing and strict validation of post messages."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat,
    from_json,
    is_variant_null,
    json_array_length,
    json_object_keys,
    lit,
    octet_length,
    schema_of_variant,
    struct,
    to_json,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import StructField, StructType

from feedlens.schemas import POST, POST_FIELDS

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_TEXT_FIELDS = ("text", "subreddit", "ingest_time")

# Matches one pair of braces with no nested braces, arrays, control characters or invalid escapes.
_FLAT_OBJECT_PATTERN = (
    r'\A\{(?:[^{}\[\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+\}\z'
)

# Requires double-quoted strings without control characters, which Spark's scan does not enforce.
_STRICT_STRINGS_PATTERN = r"""\A(?:[^"']++|"(?:[^"\\\x00-\x1f]++|\\[^'])*+")*+\z"""

# Matches an array, object, boolean or number that has been coerced to a string.
_NON_STRING_VALUE_PATTERN = r"\A([\[{]|(true|false|[-+.eE\d]+)\z)"


def wire_name(field: str) -> str:
    """Return the JSON key for a post field. Messages carry `ingest_time` as `timestamp`."""
    return "timestamp" if field == "ingest_time" else field


def encode_json(fields: Sequence[str] = POST_FIELDS) -> Column:
    """Serialise the given columns as a single-line UTF-8 JSON object with explicit nulls."""
    post = struct(*(F.col(field).alias(wire_name(field)) for field in fields))
    return to_json(post, {"ignoreNullFields": "false"}).cast("binary")


def decode_payload(value: Column) -> Column:
    """Decode a message payload to a string, or null if it is not valid UTF-8."""
    return try_validate_utf8(value.cast("string"))


def _well_formed_text(value: Column) -> Column:
    """Return the payload as a string, or null if it has a syntax error Spark's parser would miss.

    The parser ignores content after the first object, and continues after an error inside a field
    that it reads. Most messages are flat objects where neither can occur, so only the rest need a
    full scan.
    """
    text = value.cast("string")
    pair_array = concat(lit("["), text, lit(","), text, lit("]"))
    passes_full_scan = (json_array_length(pair_array) == 2) & text.rlike(
        _STRICT_STRINGS_PATTERN
    )
    return when(text.rlike(_FLAT_OBJECT_PATTERN) | passes_full_scan, text)


def parse_json(value: Column, fields: Sequence[str] = POST_FIELDS) -> Column:
    """Parse a message into a struct of the given post fields, using their wire names.

    A missing or mistyped field is null and does not affect the others. All fields are null unless
    the message is exactly one complete object. The parser skips fields that are not requested.
    """
    schema = StructType(
        [StructField(wire_name(field), POST[field].dataType) for field in fields]
    )
    text = decode_payload(_well_formed_text(value))
    return from_json(text, schema, _STRICT_JSON_OPTIONS)


def field_names(value: Column) -> Column:
    """Return a message's distinct top-level keys, or null if it is not one complete JSON object."""
    return array_distinct(json_object_keys(decode_payload(_well_formed_text(value))))


def has_unambiguous_types() -> Column:
    """Check that all six parsed post fields are non-null and cannot have been type-coerced.

    The parser coerces any JSON value to a string, so strings that look like another JSON type fail
    the check.
    """
    all_non_null = reduce(and_, (F.col(field).isNotNull() for field in POST_FIELDS))
    return reduce(
        and_,
        (~F.col(field).rlike(_NON_STRING_VALUE_PATTERN) for field in _TEXT_FIELDS),
        all_non_null,
    )


def parse_as_variants(value: Column) -> Column:
    """Parse a message into a struct of variants, preserving the JSON type of each post field.

    The corrupt record field `unreadable` is populated if the message is not a JSON object.
    """
    fields = [
        *(f"`{wire_name(field)}` variant" for field in POST_FIELDS),
        "unreadable string",
    ]
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "unreadable"}
    return from_json(_well_formed_text(value), ", ".join(fields), options)


def first_format_error(value: Column, variants: Column) -> Column:
    """Return a message's first format error, or null. Requires the six parsed post columns."""
    raw_fields = {field: variants[wire_name(field)] for field in POST_FIELDS}
    presence_checks = [
        col.isNotNull() & ~is_variant_null(col) for col in raw_fields.values()
    ]
    type_checks = [F.col(field).isNotNull() for field in POST_FIELDS]
    type_checks += [
        schema_of_variant(raw_fields[field]) == "STRING" for field in _TEXT_FIELDS
    ]
    return (
        when(value.isNull() | (octet_length(value) == 0), "empty")
        .when(decode_payload(value).isNull(), "not_utf8")
        .when(variants.isNull() | variants["unreadable"].isNotNull(), "not_object")
        .when(~reduce(and_, presence_checks), "missing_field")
        .when(~reduce(and_, type_checks), "wrong_type")
    )
