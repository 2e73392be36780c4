"""Remove boilerplate lines shared by many sites, using only DataFrame functions.

Lines are counted by distinct site, so repetition within one site does not make a line boilerplate.
HyperLogLog sketches estimate all site counts in one aggregation, and only lines near the threshold are counted exactly.
Lines are split on line feeds, trimmed of surrounding whitespace and compared by a 64-bit hash.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from jobmart.llm.row_keys import DOCUMENT_KEY_COLUMNS, document_hashes
from jobmart.operators.joins import join_lookup
from jobmart.operators.key_filter import KeyBloomFilter
from jobmart.sources.scratch import materialize

MIN_SITES = 5
# Sketches have up to 2^12 registers and a 1.6% standard error. The margin around the threshold is twelve times that.
_HLL_PRECISION = 12
_HLL_ERROR_MARGIN = 0.2
_WHITESPACE_CHARS = " \t\r\f\v"


def extract_line_occurrences(
    docs_df: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
) -> DataFrame:
    """Return one narrow row per non-blank line, with its ``line`` hash, ``site``, ``line_no`` and document key."""
    # Hash in a separate select; alongside posexplode, the text would be rehashed for every line.
    hashed_df = docs_df.select(
        *document_hashes(key_col, text_col),
        col(site_col).cast("string").alias("site"),
        col(text_col).alias("text")
    )
    lines_df = hashed_df.select(
        *DOCUMENT_KEY_COLUMNS,
        "site",
        posexplode(split("text", "\n")).alias("line_no", "content")
    )
    content = btrim("content", lit(_WHITESPACE_CHARS))
    return lines_df.filter(content != "").select(
        *DOCUMENT_KEY_COLUMNS, "site", "line_no", xxhash64(content).alias("line")
    )


def build_site_sketches(occurrences_df: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the sites for each ``line`` by merging per-task partial sketches."""
    sketch = hll_sketch_agg(xxhash64("site"), _HLL_PRECISION)
    return (
        occurrences_df.filter(col("site").isNotNull())
        .groupBy("line")
        .agg(sketch.alias("sketch"))
    )


def merge_sketches(sketches_df: DataFrame) -> DataFrame:
    """Merge the unioned ``build_site_sketches`` output of several crawls into one sketch per line."""
    return sketches_df.groupBy("line").agg(hll_union_agg("sketch").alias("sketch"))


def find_boilerplate_lines(
    sketches_df: DataFrame, occurrences_df: DataFrame, min_sites: int = MIN_SITES
) -> DataFrame:
    """Return the ``line`` hashes that appear on at least ``min_sites`` distinct sites."""
    estimates_df = sketches_df.select(
        "line", hll_sketch_estimate("sketch").alias("sites")
    )
    candidates_df = materialize(
        estimates_df.filter(col("sites") >= min_sites * (1 - _HLL_ERROR_MARGIN))
    )
    is_above_margin = col("sites") > min_sites * (1 + _HLL_ERROR_MARGIN)

    borderline_df = candidates_df.filter(~is_above_margin).select("line")
    borderline_occurrences_df = KeyBloomFilter(borderline_df).hits(
        occurrences_df, "line"
    )
    exact_counts_df = borderline_occurrences_df.groupBy("line").agg(
        count_distinct("site").alias("sites")
    )
    confirmed_df = exact_counts_df.filter(col("sites") >= min_sites).join(
        borderline_df, "line", "left_semi"
    )
    return materialize(
        candidates_df.filter(is_above_margin).union(confirmed_df).select("line")
    )


def remove_boilerplate(
    docs_df: DataFrame,
    min_sites: int = MIN_SITES,
    key_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` sites from ``text_col`` and add a ``lines_removed`` count.

    Other lines, including blank ones, are preserved in order; if every line is removed, the text becomes empty. Null
    and empty texts are unchanged. Documents with a null site are cleaned but do not affect site counts. Duplicate rows
    are preserved and do not increase site counts. Other columns are kept, but an existing ``lines_removed`` is
    overwritten. Only documents with lines to remove are shuffled.
    """
    occurrences_df = materialize(
        extract_line_occurrences(docs_df, key_col, text_col, site_col)
    )
    boilerplate_df = find_boilerplate_lines(
        build_site_sketches(occurrences_df), occurrences_df, min_sites
    )
    candidates_df = KeyBloomFilter(boilerplate_df).hits(
        occurrences_df.drop("site"), "line"
    )
    matched_lines_df = join_lookup(
        candidates_df, boilerplate_df, ["line"], spread_by="key_hash"
    )
    removals_df = materialize(
        matched_lines_df.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
            collect_set("line_no").alias("removed")
        )
    )

    packed_df = docs_df.select(
        struct("*").alias("row"), *document_hashes(key_col, text_col)
    )
    affected_filter = KeyBloomFilter(removals_df.select("key_hash"))
    affected_df = affected_filter.hits(packed_df, "key_hash").join(
        removals_df, list(DOCUMENT_KEY_COLUMNS), "left"
    )
    annotated_df = affected_df.unionByName(
        affected_filter.misses(packed_df, "key_hash"), allowMissingColumns=True
    )

    original_text = col("row")[text_col]
    has_removals = col("removed").isNotNull()
    lines = when(has_removals, split(original_text, "\n")).alias("lines")
    retained_indices = array_except(sequence(lit(0), size("lines") - 1), "removed")
    cleaned_text = when(
        has_removals,
        array_join(transform(retained_indices, lambda idx: col("lines")[idx]), "\n"),
    )
    cleaned_row = col("row").withField(text_col, cleaned_text.otherwise(original_text))
    output_row = cleaned_row.withField(
        "lines_removed", when(has_removals, size("removed")).otherwise(0).cast("bigint")
    )
    # Use inline because star expansion would recompute the struct for every field.
    return annotated_df.select("row", "removed", lines).select(
        inline(array(output_row))
    )
