"""CSV line parsing and string cleaning."""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    length,
    lit,
    overlay,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    split,
    substring,
    transform,
    translate,
    when,
)

# All characters up to and including U+0020 (the one before "!") are trimmed.
_TRIMMED_TEXT_PATTERN = r"(?s)[^\x00-\x20](?:.*[^\x00-\x20])?"

# Matches a comma and the following field. An unclosed quote extends to the end of the line. The quantifiers are
# possessive, so lines of any length are matched in one pass without backtracking.
_CSV_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"?+)*+)'


def trim(text: Column) -> Column:
    """Remove spaces and control characters from both ends."""
    is_trimmed = (text >= "!") & (substring(text, -1, 1) >= "!")
    return when(is_trimmed, text).otherwise(
        regexp_extract(text, _TRIMMED_TEXT_PATTERN, 0)
    )


def null_if_empty(text: Column) -> Column:
    return when(text != "", text)


def split_strictly(line: Column) -> Column:
    """Split on unquoted commas (those preceded by an even number of double quotes), then trim and unquote fields."""
    fields = regexp_extract_all(concat(lit(","), line), lit(_CSV_FIELD_PATTERN), 1)
    unquoted = transform(transform(fields, trim), unquote)
    return when(line.contains('"'), unquoted).otherwise(split_leniently(line))


def split_leniently(line: Column) -> Column:
    """Split on every comma and trim each field, treating quotes as literal characters."""
    return transform(split(line, ","), trim)


def unquote(field: Column) -> Column:
    """Strip enclosing quotes from a trimmed field, unescape doubled quotes and trim the result."""
    content = field.substr(lit(2), length(field) - 2)
    return when(
        field.like('"%"'), trim(replace(content, lit('""'), lit('"')))
    ).otherwise(field)


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def match_allowed_value(text: Column, allowed_values: Sequence[str]) -> Column:
    """Return the allowed value matching ``text``, or null. Ignores ASCII case but not accents or whitespace."""
    lowercased = lower_ascii(text)
    return when(text.isin(*allowed_values), text).when(
        lowercased.isin(*allowed_values), lowercased
    )


def parse_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse an optionally signed integer as ``sql_type``; null on overflow or invalid input, including ``7.0``."""
    return when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast(sql_type))


def replace_line_breaks(text: Column) -> Column:
    """Replace each carriage return and line feed with one space."""
    return regexp_replace(text, r"[\r\n]", " ")


def join_notes(*notes: Column) -> Column:
    """Concatenate the non-null notes with `` ; ``, returning null if there are none."""
    return null_if_empty(concat_ws(" ; ", *notes))


def deterministic_uuid(namespace: str, source: Column) -> Column:
    """Hash ``namespace`` and ``source`` into a UUID-formatted id that is stable across task retries and reruns."""
    digest = sha2(concat(lit(f"{namespace}|"), source.cast("string")), 256).substr(
        1, 32
    )
    for position in (9, 14, 19, 24):
        digest = overlay(digest, lit("-"), position, 0)
    return digest
