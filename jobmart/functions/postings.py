"""Field-level cleaning rules for postings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    create_map,
    least,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    transform,
    try_element_at,
    when,
)

from jobmart.functions.text import (
    NUMBER_PATTERN,
    WHITESPACE_PATTERN,
    to_ascii_digits,
    fold,
    lower,
    default_if_empty,
    slugify,
    strip,
)

UNKNOWN = "Unknown"
UNKNOWN_KEYWORD = "unknown"
HOME_COUNTRY = "Egypt"
BULLET = "·"

# Multipliers for converting a posting's age to days.
DAYS_PER_UNIT = {"hour": 0, "day": 1, "week": 7, "month": 30}


def city(location: Column) -> Column:
    """Extract the city as the last part of "District, City, Country" that is not the home country.

    For foreign locations, this returns the country.
    """
    parts = transform(split(location, ","), strip)
    last_part = try_element_at(
        F.filter(parts, lambda part: lower(part) != HOME_COUNTRY.lower()), lit(-1)
    )
    return (
        when(lower(default_if_empty(location, UNKNOWN)) == UNKNOWN.lower(), UNKNOWN)
        .when(fold(location).startswith("remote"), "Remote")
        .otherwise(coalesce(last_part, strip(location)))
    )


def skill_names(tags: Column) -> Column:
    """Trim, lowercase and deduplicate tags, preserving their order. Never returns null."""
    names = array_distinct(F.filter(transform(tags, fold), lambda name: name != ""))
    return coalesce(names, array().cast("array<string>"))


def strip_skill_bullets(tag: Column) -> Column:
    """Normalise a skill name and remove the leading list bullets left by scraping."""
    return regexp_replace(fold(tag), rf"\A(?:{BULLET}{WHITESPACE_PATTERN})++", "")


def days_ago(posted_date: Column) -> Column:
    """Convert the first age in the text, such as "3 weeks", to days; null if there is none or it overflows an int."""
    age_pattern = (
        rf"({NUMBER_PATTERN}){WHITESPACE_PATTERN}((?iu:{'|'.join(DAYS_PER_UNIT)}))"
    )
    digits = to_ascii_digits(regexp_extract(posted_date, age_pattern, 1))
    amount = least(concat(lit("0"), digits).try_cast("double"), lit(2.0**31))
    unit_days = create_map(
        *[lit(part) for entry in DAYS_PER_UNIT.items() for part in entry]
    )
    return (
        try_element_at(unit_days, lower(regexp_extract(posted_date, age_pattern, 2)))
        * amount
    ).try_cast("int")


def keyword_or_unknown(keyword: Column) -> Column:
    """Return the search keyword used to group a posting, or "unknown" if it is null or empty."""
    return default_if_empty(keyword, UNKNOWN_KEYWORD)


def keyword_slug(keyword: Column) -> Column:
    """Build the storage key for a keyword's postings. It may be empty, and different keywords may collide."""
    return slugify(keyword_or_unknown(keyword), "_")


def posting_slug(title: Column, company: Column, location: Column) -> Column:
    """Build a natural key for a job opening that ignores job id, case and punctuation."""
    return slugify(concat_ws("-", title, company, location), "-")


def is_missing(text: Column) -> Column:
    """Check whether a scraped text field is null, empty or the scraper's placeholder."""
    return text.isNull() | text.isin("", UNKNOWN)
