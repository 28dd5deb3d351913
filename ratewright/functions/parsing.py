"""Expressions for parsing text into fields and typed values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    when,
)

from ratewright.functions.columns import finite_or_null

# Strings that represent a missing value in source files.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "null")

# The only formats that `parse_strict` accepts for each type.
STRICT_TYPE_PATTERNS = {
    "int": r"\A-?[0-9]+\z",
    "bigint": r"\A-?[0-9]+\z",
    "double": r"\A-?[0-9]+(\.[0-9]+)?\z",
    "date": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "boolean": r"(?i)\A(true|false)\z",
}

# The quantifiers are possessive so that a field of any length is matched without backtracking.
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED_FIELD}|(?!"))[^,]*+'


def nullify_missing_markers(text: Column) -> Column:
    return when(~text.isin(*MISSING_MARKERS), text)


def parse_strict(text: Column, data_type: str) -> Column:
    """Cast `text` to `data_type`, returning null unless it matches that type's strict format."""
    if data_type == "string":
        return text
    value = text.try_cast(data_type)
    return when(
        text.rlike(STRICT_TYPE_PATTERNS[data_type]),
        finite_or_null(value) if data_type == "double" else value,
    )


def parse_lenient(text: Column, data_type: str) -> Column:
    """Cast `text` to `data_type`, accepting common export formats (35.0, 1e3, True). Invalid values become null."""
    if data_type in ("int", "bigint", "boolean"):
        text = regexp_replace(text, r"\.0+\z", "")
    value = text.try_cast(data_type)
    return finite_or_null(value) if data_type == "double" else value


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into unquoted fields, returning null if a quote is unterminated."""

    def unquote(field: Column) -> Column:
        content = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"') & field.endswith('"'), content).otherwise(
            field
        )

    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    has_balanced_quotes = line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
    return when(~line.contains('"'), split(line, ",")).when(
        has_balanced_quotes, transform(fields, unquote)
    )
