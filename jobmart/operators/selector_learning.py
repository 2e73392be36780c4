"""Learn CSS selectors for new layouts from values extracted with known layouts.

A redesign changes the markup, but the board still lists the same jobs, employers, locations and skills. An element whose
text matches a known field value is therefore a positive example of that field. The outermost element that links to exactly
one job, and whose parent also links to others, is a positive example of a card. Selectors are scored against the examples.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    desc,
    explode,
    flatten,
    get,
    inline,
    lit,
    map_entries,
    md5,
    nullif,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

from jobmart.functions import cards
from jobmart.functions.selectors import BOARD_LAYOUT, Layout, text_of
from jobmart.functions.text import (
    extract_first_match,
    lower,
    default_if_empty,
    string_array_literal,
)
from jobmart.operators.joins import join_lookup
from jobmart.operators.key_filter import KeyBloomFilter
from jobmart.operators.ordering import top_per_group
from jobmart.operators.pages import CARD_FIELDS, only_cards, read_cards
from jobmart.sources.html import with_elements
from jobmart.sources.scratch import materialize

LAYOUT_FIELDS = ("card", "title", *CARD_FIELDS)
# Noise thresholds: the minimum ratio of examples to a selector's matches, and to the number of cards.
MIN_PRECISION = 0.2
MIN_CARD_COVERAGE = 0.1


def propose_selectors(
    new_pages: DataFrame, known_pages: DataFrame, layout: Layout = BOARD_LAYOUT
) -> DataFrame:
    """Return the best CSS ``selector`` per ``front_end`` and ``field`` of the new pages, or null if none qualifies.

    ``known_pages`` are parsed with ``layout``. ``precision`` is the fraction of a selector's matches that are examples,
    ``coverage`` is its example count relative to the highest of any selector, and ``score`` is their harmonic mean.
    """
    known_values = materialize(
        _extract_known_values(known_pages.select("html"), layout)
    )
    elements = materialize(
        _count_elements(
            new_pages.select("front_end", "html"),
            layout,
            KeyBloomFilter(known_values.select("value")),
        )
    )
    labeled = join_lookup(
        elements.filter(col("value").isNotNull()),
        known_values,
        ["value"],
        spread_by="markup",
    )
    field_examples = labeled.withColumn("field", explode("fields")).filter(
        (col("field") == "title") == col("is_job_link")
    )
    card_examples = elements.filter("is_card").withColumn("field", lit("card"))
    examples = field_examples.unionByName(card_examples, allowMissingColumns=True)

    def count_by_selector(
        df: DataFrame, output_column: str, *extra_keys: str
    ) -> DataFrame:
        markup_counts = df.groupBy("front_end", "markup", *extra_keys).agg(
            F.sum("count").alias("count")
        )
        candidates = markup_counts.withColumn(
            "selector", explode(_candidate_selectors(col("markup")))
        )
        return candidates.groupBy("front_end", "selector", *extra_keys).agg(
            F.sum("count").alias(output_column)
        )

    example_counts = materialize(count_by_selector(examples, "examples", "field"))
    max_example_counts = example_counts.groupBy("front_end", "field").agg(
        F.max("examples").alias("most_examples")
    )
    card_counts = elements.groupBy("front_end").agg(
        F.sum(col("count") * col("is_card").cast("int")).alias("cards")
    )
    precision = col("examples") / col("matches")
    coverage = col("examples") / col("most_examples")
    scored = (
        example_counts.join(
            count_by_selector(elements, "matches"), ["front_end", "selector"]
        )
        .join(max_example_counts, ["front_end", "field"])
        .join(card_counts, "front_end")
        .filter(
            (precision >= MIN_PRECISION)
            & (col("examples") >= MIN_CARD_COVERAGE * col("cards"))
        )
        .withColumns(
            {
                "precision": precision,
                "coverage": coverage,
                "score": 2 / (1 / precision + 1 / coverage),
            }
        )
    )
    sort_order = [
        desc("score"),
        col("selector").contains(" "),
        ~col("selector").rlike(r"[.\[]"),
        "selector",
    ]
    best_selectors = top_per_group(scored, ["front_end", "field"], sort_order, 1)
    expected_fields = (
        new_pages.select("front_end")
        .distinct()
        .withColumn("field", explode(string_array_literal(LAYOUT_FIELDS)))
    )
    return expected_fields.join(best_selectors, ["front_end", "field"], "left").select(
        "front_end",
        "field",
        "selector",
        "examples",
        "matches",
        "precision",
        "coverage",
        "score",
    )


def _hash_normalized_text(text: Column) -> Column:
    """Hash the layout-independent part of a field's text: lowercase letters and digits, without work terms."""
    cleaned_text = when(
        cards.may_end_in_work_term(text), cards.location(text)
    ).otherwise(text)
    return md5(
        nullif(regexp_replace(lower(cleaned_text), r"[^\p{L}\p{N}]+", ""), lit(""))
    )


def _extract_known_values(pages: DataFrame, layout: Layout) -> DataFrame:
    """Return the hash of each value parsed from markup and the ``fields`` it appears in, excluding guessed values."""

    def parsed_texts(field: str) -> Column:
        return when(
            ~col(f"{field}_guessed"), col(field) if field == "skills" else array(field)
        ).alias(field)

    return (
        only_cards(read_cards(pages, layout))
        .select(array("title").alias("title"), *map(parsed_texts, CARD_FIELDS))
        .unpivot([], None, "field", "texts")
        .select("field", explode("texts").alias("text"))
        .distinct()
        .groupBy(_hash_normalized_text(col("text")).alias("value"))
        .agg(collect_set("field").alias("fields"))
    )


def _element_features(element: Column) -> Column:
    """Return the element features used to build candidate selectors."""
    path = regexp_replace(element["href"], r"\Ahttps?://[^/]*", "")
    return struct(
        element["tag"].alias("tag"),
        element["classes"].alias("classes"),
        when(
            element["href"].isNotNull(),
            extract_first_match(path, r"\A/[^?#']+/", r"(?<=\?)[^=&']+"),
        ).alias("path"),
        element["job_id"].isNotNull().alias("has_job_id"),
        map_entries(element["other_attributes"]).alias("attributes"),
    )


def _candidate_selectors(markup: Column) -> Column:
    """Build the selectors matching an element from its ``own``, ``parent`` and ``previous`` sibling features."""
    own_features = markup["own"]

    def combinator_selectors(relation: str, combinator: str) -> Column:
        return transform(
            _compound_selectors(markup[relation]),
            lambda prefix: concat_ws(combinator, prefix, own_features["tag"]),
        )

    return concat(
        _compound_selectors(own_features),
        combinator_selectors("parent", " > "),
        combinator_selectors("previous", " + "),
    )


def _compound_selectors(element: Column) -> Column:
    """Build an element's compound selectors (no combinators) from its features. A null element yields none."""

    def attribute_selector(name: Column, operator: str, value: Column) -> Column:
        safe_value = when(~value.contains("'"), default_if_empty(value, None))
        return concat(
            element["tag"], lit("["), name, lit(f"{operator}'"), safe_value, lit("']")
        )

    path_selector = attribute_selector(lit("href"), "*=", element["path"])
    job_id_selector = when(
        element["has_job_id"], concat(element["tag"], lit("[data-jobid]"))
    )
    class_names = regexp_extract_all(element["classes"], lit(r"(?<!\S)[\w-]+(?!\S)"), 0)
    attributes = F.filter(
        element["attributes"], lambda entry: entry["key"].rlike(r"\A[\w:-]+\z")
    )
    selector_arrays = [
        array(element["tag"], path_selector, job_id_selector),
        transform(class_names, lambda name: concat_ws(".", element["tag"], name)),
        transform(
            attributes,
            lambda entry: attribute_selector(entry["key"], "=", entry["value"]),
        ),
    ]
    return array_distinct(
        array_compact(flatten(array_compact(array(*selector_arrays))))
    )


def _count_elements(
    pages: DataFrame, layout: Layout, known_values_filter: KeyBloomFilter
) -> DataFrame:
    """Count elements by front end, ``markup``, card and job link flags, and value.

    Most texts are unique and match no field, so values ruled out by ``known_values_filter`` are grouped under null.
    """
    elements = col("elements")
    features = col("traits")
    job_counts = col("jobs_inside")

    def extract_job_id(element: Column) -> Column:
        is_job_link = (element["tag"] == "a") & element["href"].contains(
            layout.job_path
        )
        return when(is_job_link, cards.job_id(lit(""), element["href"], layout))

    def count_subtree_jobs(element: Column, index: Column) -> Column:
        subtree_job_ids = array_distinct(
            F.slice("jobs", index + 1, element["size"] + 1)
        )
        leaf_job_count = col("jobs")[index].isNotNull().cast("int")
        return when(element["size"] == 0, leaf_job_count).otherwise(
            size(array_compact(subtree_job_ids))
        )

    def build_element_row(element: Column, index: Column) -> Column:
        neighbour_features = [
            get(features, element[name]).alias(name) for name in ("parent", "previous")
        ]
        is_card = (job_counts[index] == 1) & (
            coalesce(get(job_counts, element["parent"]), lit(0)) > 1
        )
        return struct(
            struct(features[index].alias("own"), *neighbour_features).alias("markup"),
            is_card.alias("is_card"),
            col("jobs")[index].isNotNull().alias("is_job_link"),
            text_of(element, col("texts")).alias("text"),
        )

    element_rows = (
        with_elements(pages)
        .withColumns(
            {
                "traits": transform(elements, _element_features),
                "jobs": transform(elements, extract_job_id),
            }
        )
        .withColumn("jobs_inside", transform(elements, count_subtree_jobs))
        .select("front_end", inline(transform(elements, build_element_row)))
        .withColumn("value", _hash_normalized_text(col("text")))
    )
    return (
        known_values_filter.mark(element_rows, "may_be_known", "value")
        .withColumn("value", when(col("may_be_known"), col("value")))
        .groupBy("front_end", "markup", "is_card", "is_job_link", "value")
        .count()
    )
