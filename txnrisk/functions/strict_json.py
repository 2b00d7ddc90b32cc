"""Strict JSON parsing.

`from_json` accepts single quotes, trailing text and mismatched types, all of which a wire format must
reject, so syntax and types are validated with Spark's variant parser. Values still come from
`from_json`, because a variant decodes its strings using the JVM's default charset, which may not be
UTF-8. Each field reader converts a `JsonField` to a typed value, or to null on a type mismatch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    lit,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    struct,
    substring,
    timestamp_micros,
    to_json,
    try_parse_json,
    try_variant_get,
    unix_micros,
    when,
    xxhash64,
)

from txnrisk.functions.clock import DATE_PATTERN, MINUTE, TIME_PATTERN, parse_utc
from txnrisk.functions.text import DECIMAL_PATTERN, matches_fully

_UTC_OFFSET_PATTERN = r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)"
_LOCAL_DATETIME_PATTERN = rf"{DATE_PATTERN}T{TIME_PATTERN}(?:\.\d{{1,6}})?"
_STRING_OR_NUMBER_PATTERN = r'"((?:[^"\\]++|\\.)*+)"|(-?\d[\d.eE+-]*+)'
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


class JsonField(NamedTuple):
    """A JSON field's decoded `text` (null for a JSON null) and SQL type name (`kind`). Both are null if it is missing."""

    text: Column
    kind: Column

    @classmethod
    def of(cls, texts: Column, variants: Column, name: str) -> JsonField:
        """Look up a field by name in the outputs of `parse_fields_as_text` and `parse_fields_as_variants`."""
        return cls(texts[name], schema_of_variant(variants[name]))


FieldReader = Callable[[JsonField], Column]


def parse_with_sentinel(text: Column) -> Column:
    """Parse JSON text with an appended sentinel, for use with `extract_verified_value`.

    Spark stops parsing after the first value. To detect trailing content, the text is wrapped in an
    array and followed by its own hash, which is the second element only if nothing follows the value.
    """
    return try_parse_json(
        concat(lit("["), text, lit(","), xxhash64(text).cast("string"), lit("]"))
    )


def extract_verified_value(
    parsed: Column, text: Column, data_type: str = "variant"
) -> Column:
    """Extract the parsed value as `data_type`, or null unless `text` is exactly one JSON value of that type."""
    sentinel_matches = try_variant_get(parsed, "$[1]", "bigint") == xxhash64(text)
    return when(sentinel_matches, try_variant_get(parsed, "$[0]", data_type))


def parse_fields_as_text(text: Column) -> Column:
    """Parse a JSON object into a map of field names to string values."""
    return from_json(text, "map<string, string>")


def parse_fields_as_variants(
    parsed: Column, text: Column, field_names: Sequence[str]
) -> Column:
    """Extract the given fields as a struct of variants, or null unless `text` is exactly one valid JSON object."""
    return extract_verified_value(
        parsed, text, f"struct<{', '.join(f'{name} variant' for name in field_names)}>"
    )


def quote_numbers(text: Column) -> Column:
    """Convert each number in valid JSON text to a string, preserving its original formatting."""
    return regexp_replace(text, _STRING_OR_NUMBER_PATTERN, '"$1$2"')


def serialize(*fields: Column | str) -> Column:
    """Serialize columns to a JSON object, keeping nulls and writing UTC timestamps with microsecond precision."""
    return to_json(struct(*fields), _WRITE_OPTIONS)


def string(field: JsonField) -> Column:
    return when(field.kind == "STRING", field.text)


def number(field: JsonField) -> Column:
    """Parse a JSON number or a plain decimal string as a double."""
    return when(
        (field.kind != "STRING") | matches_fully(field.text, DECIMAL_PATTERN),
        field.text,
    ).try_cast("double")


def whole_number(field: JsonField) -> Column:
    """Parse an integer that fits in a BIGINT, in any notation that `number` accepts."""
    double_value = field.text.try_cast("double")
    bigint_from_double = when(
        (double_value % 1 == 0) & (double_value < 2.0**63), double_value
    ).try_cast("bigint")
    digits = regexp_extract(field.text, r"\A(-?\d++)(?:\.0++)?\z", 1)
    return when(digits != "", digits.try_cast("bigint")).when(
        field.kind != "STRING", bigint_from_double
    )


def flag(field: JsonField) -> Column:
    """Parse an unquoted true, false, 1 or 0 as a boolean."""
    is_boolean = (field.kind != "STRING") & field.text.isin("true", "false", "1", "0")
    return when(is_boolean, field.text.isin("true", "1"))


def make_timestamp_reader(*, needs_offset: bool) -> FieldReader:
    """Build a reader for ISO 8601 timestamps with up to six fractional digits.

    If `needs_offset` is false, timestamps without an offset are interpreted as UTC.
    """
    pattern = rf"\A({_LOCAL_DATETIME_PATTERN}){_UTC_OFFSET_PATTERN}{'' if needs_offset else '?'}\z"

    def read_timestamp(field: JsonField) -> Column:
        text = field.text
        local_time = parse_utc(regexp_extract(text, pattern, 1))
        sign = substring(text, -6, 1)
        abs_offset_minutes = substring(text, -5, 2).try_cast("bigint") * 60 + substring(
            text, -2, 2
        ).try_cast("int")
        offset_minutes = coalesce(
            when(sign == "+", 1).when(sign == "-", -1) * abs_offset_minutes, lit(0)
        )
        return timestamp_micros(unix_micros(local_time) - offset_minutes * MINUTE)

    return read_timestamp
