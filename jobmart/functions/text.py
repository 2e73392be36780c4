"""Unicode-aware text helpers. Spark's built-in ``trim`` and ``\\d`` only handle ASCII."""

import json
import unicodedata
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    collate,
    from_json,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    translate,
    when,
)

# The characters with the Unicode property White_Space.
_UNICODE_SPACE_CODE_POINTS = (
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE_CHARS = "\t\n\v\f\r \x85\xa0" + "".join(map(chr, _UNICODE_SPACE_CODE_POINTS))

# Regex fragments. Numbers match only from their first digit and nothing backtracks, so matching takes linear time.
WHITESPACE_PATTERN = r"\p{IsWhite_Space}*+"
NUMBER_PATTERN = r"\p{Nd}(?<!\p{Nd}{2})\p{Nd}*+"
ASCII_NUMBER_PATTERN = r"[0-9](?<![0-9]{2})[0-9]*+"


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace."""
    return btrim(text, lit(WHITESPACE_CHARS))


def lower(text: Column | str) -> Column:
    """Lowercase using Unicode rules. Spark's built-in ``lower`` uses the JVM locale, which may map I to a dotless i."""
    return collate(F.lower(collate(text, "UNICODE")), "UTF8_BINARY")


def fold(text: Column) -> Column:
    """Trim and lowercase the text."""
    return lower(strip(text))


def is_non_empty(text: Column) -> Column:
    """Check whether the text is neither null nor empty. Whitespace-only text counts as non-empty."""
    return text.isNotNull() & (text != "")


def default_if_empty(text: Column, default: str | None) -> Column:
    """Replace nulls and empty strings with ``default``."""
    return when(text != "", text).otherwise(default)


def slugify(text: Column, separator: str) -> Column:
    """Lowercase the text and join its runs of a-z and 0-9 with ``separator``."""
    return btrim(regexp_replace(lower(text), "[^a-z0-9]+", separator), lit(separator))


def extract_first_match(text: Column, *patterns: str) -> Column:
    """Return the leftmost match of the first matching pattern, or null if none match."""
    return coalesce(
        *[get(regexp_extract_all(text, lit(pattern), 0), 0) for pattern in patterns]
    )


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal in one JVM call, whereas ``lit`` makes one call per value."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def to_ascii_digits(text: Column) -> Column:
    """Convert Unicode decimal digits to ASCII 0-9."""
    return translate(text, *_build_digit_translation())


@cache
def _build_digit_translation() -> tuple[str, str]:
    digits = "".join(filter(str.isdecimal, map(chr, range(0x80, 0x20000))))
    return digits, "".join(str(unicodedata.decimal(digit)) for digit in digits)
