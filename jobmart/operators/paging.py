"""Pagination rules that determine which pages of a search to keep and which of their cards are new."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    max_by,
    size,
    struct,
    when,
)

DEFAULT_PAGE_LIMIT = 5


def is_within_page_limit(page_limit: int) -> Column:
    """Return whether a page is among the first ``page_limit`` pages of its search."""
    return col("page_no").between(1, page_limit)


def apply_pagination_rules(card_rows: DataFrame, page_limit: int) -> DataFrame:
    """Compute ``outcome`` and ``new_job_ids`` for the latest fetch of each page, from ``read_cards`` output.

    A search stops at the first page that is empty or contains only known jobs. All pages before that one count, so a
    job is known if it appears on any earlier page, and a single window replaces page-by-page iteration. Refetches are
    deduplicated first and each page past the limit gets its own window partition, so a partition holds at most
    ``page_limit`` rows.
    """
    job_ids = collect_list(when(col("card_no").isNotNull(), col("job_id")))
    latest_fetches = (
        card_rows.groupBy("scrape_id", "page_no", "page_id", "status")
        .agg(job_ids.alias("job_ids"))
        .groupBy("scrape_id", "page_no")
        .agg(max_by(struct("page_id", "status", "job_ids"), "page_id").alias("fetch"))
        .select("scrape_id", "page_no", "fetch.*")
    )
    preceding_pages_window = (
        Window.partitionBy(
            "scrape_id", when(~is_within_page_limit(page_limit), col("page_no"))
        )
        .orderBy("page_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    base_outcome = (
        when(col("status").isin("failed", "empty"), col("status"))
        .when((size("job_ids") > 0) & (size("new_job_ids") == 0), "exhausted")
        .otherwise("kept")
    )
    outcome = (
        when(~is_within_page_limit(page_limit), "over_limit")
        .when(
            bool_or(base_outcome.isin("empty", "exhausted")).over(
                preceding_pages_window
            ),
            "after_stop",
        )
        .otherwise(base_outcome)
    )
    return (
        latest_fetches.withColumn(
            "known", flatten(collect_list("job_ids").over(preceding_pages_window))
        )
        .withColumn(
            "new_job_ids",
            F.filter("job_ids", lambda job_id: ~array_contains("known", job_id)),
        )
        .select("page_id", outcome.alias("outcome"), "new_job_ids")
    )


def get_page_outcomes(
    pages: DataFrame, card_rows: DataFrame, page_limit: int
) -> DataFrame:
    """Return every page with its outcome and new card count."""
    return pages.join(
        apply_pagination_rules(card_rows, page_limit), "page_id", "left"
    ).select(
        "page_id",
        "scrape_id",
        "page_no",
        coalesce("outcome", lit("refetched")).alias("outcome"),
        when(col("outcome") == "kept", size("new_job_ids"))
        .otherwise(0)
        .alias("new_cards"),
    )


def select_new_cards(card_rows: DataFrame, page_limit: int) -> DataFrame:
    """Return the new cards from kept pages. Duplicates within a page are preserved."""
    kept_pages = apply_pagination_rules(card_rows, page_limit).filter(
        col("outcome") == "kept"
    )
    is_new = col("card_no").isNotNull() & array_contains("new_job_ids", col("job_id"))
    return (
        card_rows.join(kept_pages, "page_id").filter(is_new).select(*card_rows.columns)
    )
