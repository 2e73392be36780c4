"""Typed access to parsed JSON.

``from_json`` cannot distinguish a missing field from null, and it coerces numbers to strings. Fields are therefore
parsed as VARIANT values, which are SQL null only when missing, and converted here.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import schema_of_variant, transform, when

from jobmart.schemas import RAW_POSTING


def build_posting_fields_ddl(fields: Iterable[str] = RAW_POSTING) -> str:
    """Build the struct field DDL for parsing a posting. Only the given fields are extracted from the document."""
    return ", ".join(
        f"{name}: {RAW_POSTING[name].replace('string', 'variant')}" for name in fields
    )


def json_string(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def parse_json_integer(value: Column) -> Column:
    """Return the value if it is a JSON integer that fits in a bigint, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def parse_json_as_type(value: Column, data_type: str) -> Column:
    """The value as a "string", an "int" or an "array<string>"; null where it, or an element, is something else."""
    if data_type == "array<string>":
        return transform(value.try_cast("array<variant>"), json_string)
    return (
        parse_json_integer(value).try_cast(data_type)
        if data_type == "int"
        else json_string(value)
    )


def parse_json_text_field(value: Column, default: str = "") -> Column:
    """Like ``json_string``, but return ``default`` if the field is missing."""
    return when(value.isNull(), default).otherwise(json_string(value))


def extract_posting_fields(
    posting: Column, fields: Iterable[str], defaults: Mapping[str, str] | None = None
) -> list[Column]:
    """Extract typed columns from a struct parsed with ``build_posting_fields_ddl``.

    Missing text fields default to '' unless overridden in ``defaults``.
    """

    def convert_field(name: str) -> Column:
        if name == "skills":
            return transform(posting[name], json_string)
        return parse_json_text_field(posting[name], (defaults or {}).get(name, ""))

    return [convert_field(name).alias(name) for name in fields]
