"""Normalise experience text to standard labels, and derive year ranges and seniority levels from those labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    regexp_replace,
    substring_index,
    when,
)

from jobmart.functions.text import (
    ASCII_NUMBER_PATTERN,
    NUMBER_PATTERN,
    WHITESPACE_PATTERN,
    to_ascii_digits,
    extract_first_match,
    lower,
)

NOT_SPECIFIED = "Not specified"
UNKNOWN_LEVEL = "unknown"

# Labels seeded into every warehouse, grouped by level and without the " years" suffix.
STANDARD_YEARS_BY_LEVEL = {
    "entry": ("0-1", "0-2", "0-3", "1", "1-2", "1-3", "1+", "2"),
    "mid": (
        "2-3",
        "2-4",
        "2-5",
        "2+",
        "3",
        "3-5",
        "3-7",
        "3+",
        "4",
        "4-6",
        "4+",
        "1-7",
    ),
    "senior": ("5", "5-7", "5-10", "5+", "6", "6-8", "6+", "7"),
    "lead": ("8+", "10+"),
}
STANDARD_LABELS = (
    NOT_SPECIFIED,
    *(
        f"{years} years"
        for year_ranges in STANDARD_YEARS_BY_LEVEL.values()
        for years in year_ranges
    ),
)

# Fallback for non-standard labels: the minimum years of experience for each level.
MIN_YEARS_BY_LEVEL = {"entry": 0, "mid": 2, "senior": 5, "lead": 8}
SENIORITY_LEVELS = tuple(MIN_YEARS_BY_LEVEL)


def normalize_unspecified(text: Column) -> Column:
    """The text, with every way of stating nothing turned into "Not specified"."""
    is_unspecified = text.isNull() | lower(text).isin(
        "", "unknown", NOT_SPECIFIED.lower()
    )
    return when(is_unspecified, NOT_SPECIFIED).otherwise(text)


def experience_label(text: Column) -> Column:
    """Normalise scraped text to a label like "2-4 years", "8+ years" or "3 years".

    Text without a number falls back to ``normalize_unspecified``.
    """
    years = extract_first_match(
        text,
        f"{NUMBER_PATTERN}{WHITESPACE_PATTERN}-{WHITESPACE_PATTERN}{NUMBER_PATTERN}",
        rf"{NUMBER_PATTERN}\+",
        NUMBER_PATTERN,
    )
    spaces_and_leading_zeros = r"\p{IsWhite_Space}|(?<![0-9])0+(?=[0-9])"
    normalized_years = regexp_replace(
        to_ascii_digits(years), spaces_and_leading_zeros, ""
    )
    return coalesce(
        concat(normalized_years, lit(" years")), normalize_unspecified(text)
    )


def extract_years_range(label: Column) -> Column:
    """Extract the years range ("2-4", "8+" or "3") from a label, or null if it has none."""
    return extract_first_match(
        label,
        f"{ASCII_NUMBER_PATTERN}-[0-9]++",
        rf"{ASCII_NUMBER_PATTERN}\+",
        rf"\A[0-9]++(?={WHITESPACE_PATTERN}years?\z)",
    )


def min_years(years_range: Column) -> Column:
    """Parse the lower bound of an ``extract_years_range`` result; null if it overflows an int."""
    return btrim(substring_index(years_range, "-", 1), lit("+")).try_cast("int")


def parse_max_years(years_range: Column) -> Column:
    """Parse the upper bound of an ``extract_years_range`` result; null if it is open-ended or overflows an int."""
    return when(
        ~years_range.endswith("+"),
        substring_index(years_range, "-", -1).try_cast("int"),
    )


def infer_seniority_level(min_years: Column) -> Column:
    """Infer the seniority level from the minimum years of experience."""
    level_cases = [
        when(min_years >= threshold, level)
        for level, threshold in reversed(MIN_YEARS_BY_LEVEL.items())
    ]
    return coalesce(*level_cases, lit(UNKNOWN_LEVEL))


def resolve_seniority_level(label: Column, min_years: Column) -> Column:
    """Return the predefined level for a standard label, falling back to the inferred level."""
    standard_cases = [
        when(label.isin(*[f"{years} years" for years in year_ranges]), level)
        for level, year_ranges in STANDARD_YEARS_BY_LEVEL.items()
    ]
    return coalesce(*standard_cases, infer_seniority_level(min_years))
