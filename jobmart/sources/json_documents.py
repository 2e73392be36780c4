"""Strict parsing of a column of JSON documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get,
    isnull,
    lit,
    regexp_replace,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from jobmart.session import set_defaults

JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

_UNLIMITED = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
    "maxNumLen": _UNLIMITED,
    "maxStringLen": _UNLIMITED,
}

# Numbers that may lose precision in a VARIANT: those with an exponent or with many digits.
_EXTREME_NUMBER = r"-?(?=[0-9.]{19}|[0-9.]++[eE])(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+(?=\s*+[,\]}])"
_UP_TO_EXTREME_NUMBER = (
    rf'(?s)\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|(?!{_EXTREME_NUMBER})[-+.0-9eE]++)*+)'
)
_NUMBER_MARKER = "verbatim-number-5f0c1a7e9b3d4c26:"


def with_json_object(
    df: DataFrame, text_column: str, output_column: str, fields_ddl: str, in_pieces: str
) -> DataFrame:
    """Parse ``text_column`` into the struct ``output_column``, which is null unless the text is exactly one JSON object.

    A field that does not match its type in ``fields_ddl`` is null and does not affect other fields. A VARIANT is limited
    to 128 MiB and cannot hold very long numbers, so rejected documents are reparsed with the fallback schema
    ``in_pieces``: the same field names, each typed as ``variant`` or ``array<variant>``.
    """
    set_defaults(df.sparkSession, JSON_SETTINGS)
    # Spark ignores trailing content after the first value. Parse "[<text>, <checksum>]" and check that the checksum is
    # the second element to verify that the text contains exactly one value.
    checksum = xxhash64(text_column).cast("string")
    wrapped_json = concat(
        lit('{"pair":['), text_column, lit(',{"_checksum":"'), checksum, lit('"}]}')
    )

    def parse(*field_ddls: str) -> Column:
        element_ddl = ", ".join(["_checksum: string", *field_ddls])
        return from_json(
            wrapped_json,
            f"pair array<struct<{element_ddl}>>, malformed string",
            _STRICT_JSON_OPTIONS,
        )

    # A type mismatch also marks a record as malformed, so validate the syntax without declaring any data fields.
    parsed_df = df.withColumn("_whole", try_parse_json(wrapped_json))
    parsed_df = parsed_df.withColumn("_syntax", when(isnull("_whole"), parse()))

    schema = f"struct<{fields_ddl}>"
    is_variant_valid = (
        try_variant_get("_whole", "$.pair[1]._checksum", "string") == checksum
    )
    is_fallback_valid = isnull("_syntax.malformed") & (
        get("_syntax.pair", 1)["_checksum"] == checksum
    )
    fallback_pair = transform(
        parse(in_pieces)["pair"],
        lambda element: element.dropFields("_checksum").try_cast(schema),
    )
    document = when(is_variant_valid, try_variant_get("_whole", "$.pair[0]", schema))
    document = document.when(is_fallback_valid, get(fallback_pair, 0))
    # The explode blocks predicate pushdown, which would otherwise reparse the text for every field reference.
    return parsed_df.withColumn(output_column, explode(array(document))).drop(
        "_whole", "_syntax"
    )


def escape_numbers(json_text: Column) -> Column:
    """Replace numbers that could lose precision during parsing with marker-prefixed strings."""
    escaped = regexp_replace(
        json_text,
        f"{_UP_TO_EXTREME_NUMBER}({_EXTREME_NUMBER})",
        f'$1"{_NUMBER_MARKER}$2"',
    )
    return when(json_text.rlike(rf"[:,\[]\s*+{_EXTREME_NUMBER}"), escaped).otherwise(
        json_text
    )


def is_escaped_number(text: Column) -> Column:
    """Return whether a parsed string is an escaped number."""
    return text.startswith(_NUMBER_MARKER)


def unescape_numbers(json_text: Column) -> Column:
    """Reverse ``escape_numbers`` in JSON serialized from the parsed values."""
    return regexp_replace(json_text, f'"{_NUMBER_MARKER}([^"]++)"', "$1")
