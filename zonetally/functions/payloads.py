"""Strict parsing of audit log JSON payloads into Spark's variant type."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonetally.functions import json_text
from zonetally.functions.columns import computed_once

MIN_FAILURE_STATUS = 400

# Payloads below this size cannot exceed Spark's parser limits on nesting depth or on the
# length of numbers, keys and strings.
_LONG_PAYLOAD_BYTES = 1000
# Matches numbers with an exponent or too many digits for a decimal, and surrogate escapes.
_INEXACT_PATTERN = r"(?<![^\[:,\s])-?(?:[\d.]++[eE]|[\d.]{38})|\\u[dD][89a-fA-F]"


def with_json(log: DataFrame) -> DataFrame:
    """Parse ``payload`` into a ``json`` variant column, null unless it is exactly one JSON value.

    ``try_parse_json`` rejects malformed text and duplicate keys but ignores trailing content.
    To detect it, the payload is wrapped in an array and followed by its own checksum, which
    is the second element only if there is no trailing content.

    A long payload may be rejected only because it exceeds a parser limit, so it is revalidated
    in Python. If it is valid, ``json`` holds a truncated version that retains all the fields.
    """
    parsed_df = computed_once(log, "sealed", _parse_with_checksum())
    json = F.when(
        _has_valid_checksum(F.col("sealed")), F.variant_get("sealed", "$[0]", "variant")
    )
    unparsed_payload = F.when(F.isnull("sealed") & _is_long_payload(), F.col("payload"))
    fallback_json = F.try_parse_json(
        F.arrow_udf(_truncate_payloads, "string")(unparsed_payload)
    )
    return computed_once(parsed_df, "json", F.coalesce(json, fallback_json)).drop(
        "sealed"
    )


def payload_if_inexact() -> Column:
    """Return a valid ``payload`` as is if parsing it to a variant may be lossy, else null."""
    payload = F.col("payload")
    return F.when(
        payload.rlike(_INEXACT_PATTERN)
        | _is_long_payload() & _parse_with_checksum().isNull(),
        payload,
    )


def kind(text: Column | str) -> Column:
    """Return the type of valid JSON text: object, array, string, boolean, null or number."""
    first_char = F.substring(F.ltrim(text, F.lit(" \t\r\n")), 1, 1)
    return (
        F.when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char == '"', "string")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "n", "null")
        .when(first_char.isNotNull(), "number")
    )


def text(field_path: str) -> Column:
    """Return the field of ``json`` at a dotted path if it is a JSON string, else null."""
    return _get_typed_field(field_path, "STRING")


def get_integer_field(field_path: str) -> Column:
    """Return the field if it is a 64-bit integer with no decimal point or exponent, else null."""
    return _get_typed_field(field_path, "BIGINT")


def get_array_length(field_path: str) -> Column:
    """Return the length of the field if it is a JSON array, else null."""
    return F.array_size(F.try_variant_get("json", f"$.{field_path}", "array<variant>"))


def is_failure() -> Column:
    """Check whether the call returned an error status; null if the status is missing."""
    return get_integer_field("status") >= MIN_FAILURE_STATUS


def shape(text: Column | str) -> Column:
    """Normalize valid JSON text by emptying strings and zeroing numbers, keeping structure and keys."""
    string_pattern = r'(?:[^"\\]++|\\.)*+'
    number_pattern = r"[-\d][-+.eE\d]*+"
    masked = F.regexp_replace(
        text, rf'("{string_pattern}"\s*+:)|("){string_pattern}(")', "$1$2$3"
    )
    number_run_pattern = rf'\G(?<before>(?:"{string_pattern}"|[^-"\d]++)*+){number_pattern}(?:\s*+,\s*+{number_pattern})*+'
    return F.regexp_replace(masked, number_run_pattern, "${before}0")


def _parse_with_checksum() -> Column:
    return F.expr(
        "try_parse_json('[' || payload || ',' || string(xxhash64(payload)) || ']')"
    )


def _has_valid_checksum(wrapped_payload: Column) -> Column:
    return F.try_variant_get(wrapped_payload, "$[1]", "bigint") == F.xxhash64("payload")


def _is_long_payload() -> Column:
    return F.octet_length("payload") >= _LONG_PAYLOAD_BYTES


def _truncate_payloads(texts: pa.Array) -> pa.Array:
    if texts.null_count == len(texts):
        return texts
    return pa.array(
        [text and json_text.truncate_json(text) for text in texts.to_pylist()],
        pa.string(),
    )


def _get_typed_field(field_path: str, data_type: str) -> Column:
    actual_type = F.schema_of_variant(
        F.try_variant_get("json", f"$.{field_path}", "variant")
    )
    return F.when(
        actual_type == data_type,
        F.try_variant_get("json", f"$.{field_path}", data_type),
    )
