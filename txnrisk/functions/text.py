"""String helpers for full regex matching, CSV parsing and pseudonymization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_replace,
    replace,
    sha2,
    split,
    substr,
    substring,
    when,
)

DECIMAL_PATTERN = r"-?\d++(?:\.\d++)?"

# Matches a comma and the following field, capturing the text inside any enclosing quotes. Possessive
# quantifiers keep matching linear and prevent stack overflows on long fields.
_CSV_FIELD_PATTERN = r',"?+((?<=")(?:[^"]++|"")*+|[^,]*+)[^,]*+'


def matches_fully(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches `pattern`. Unlike `$`, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def split_csv_line(line: Column) -> Column:
    """Split a CSV line with any number of fields into an array of unquoted values."""
    # Fields never contain newlines, so a newline is safe to use as a temporary delimiter.
    newline_delimited = substr(
        regexp_replace(concat(lit(","), line), _CSV_FIELD_PATTERN, "\n$1"), lit(2)
    )
    unquoted_fields = split(replace(newline_delimited, lit('""'), lit('"')), "\n")
    return when(line.contains('"'), unquoted_fields).otherwise(split(line, ","))


def pseudonymize(value: Column, namespace: str, salt: str) -> Column:
    """Return a deterministic pseudonym: the namespace plus the first 20 hex digits of a salted SHA-256 hash."""
    digest = sha2(concat(lit(f"{salt}:{namespace}:"), value), 256)
    return concat(lit(f"{namespace}_"), substring(digest, 1, 20))
