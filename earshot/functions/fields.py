"""Column expressions that parse raw text into fields, ids, dates and timestamps.

Malformed input yields null and never raises, regardless of ANSI mode or session time zone. Patterns
are anchored with ``\\A`` and ``\\z`` because Java's ``$`` also matches before a trailing line
separator.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a comma and the following field, which is either fully double-quoted or has no commas.
_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces."""
    return F.ltrim(line) == ""


def split_fields(line: Column) -> Column:
    """Split a CSV line on commas outside double quotes, preserving empty fields and quotes."""
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def get_field_text(fields: Column, index: int) -> Column:
    """Return one field from `split_fields`, unquoted, or null if it is empty or missing."""
    field = F.get(fields, index)
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(F.when(is_quoted, unquoted).otherwise(field), F.lit(""))


def parse_id(text: Column) -> Column:
    """Parse ASCII digits in the signed 32-bit range, allowing a sign and surrounding spaces."""
    return F.when(text.rlike(r"\A *+[+-]?[0-9]++ *+\z"), text.try_cast("int")).cast(
        "bigint"
    )


def parse_day(text: Column) -> Column:
    """Parse exactly eight ASCII digits as a valid yyyyMMdd date."""
    iso_date = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))


def parse_epoch_seconds(text: Column) -> Column:
    """Parse 1 to 10 ASCII digits as epoch seconds, rejecting milliseconds, signs and exponents."""
    return F.when(text.rlike(r"\A[0-9]{1,10}\z"), text.try_cast("bigint"))
