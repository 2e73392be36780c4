"""Jobs that extract raw postings from stored search pages."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from jobmart.functions.arrival import card_arrival_key
from jobmart.functions.selectors import BOARD_LAYOUT, Layout
from jobmart.operators.pages import only_cards, page_problems, read_cards
from jobmart.operators.paging import (
    DEFAULT_PAGE_LIMIT,
    select_new_cards,
    get_page_outcomes,
    is_within_page_limit,
)
from jobmart.schemas import RAW_POSTING
from jobmart.session import run_concurrently
from jobmart.sizing import spread
from jobmart.sources.keyword_store import UpsertResult, raw_store
from jobmart.sources.scratch import materialize
from jobmart.sources.tables import save, save_report


def extract_archive(
    pages: DataFrame, output_dir: str, layout: Layout = BOARD_LAYOUT
) -> DataFrame:
    """Parse every page, ignoring pagination rules, and return one raw posting per card.

    Cards are written to ``cards``. Unparseable or unrecognised pages, and pages with untitled cards, are reported in
    ``page_problems`` without failing the job.
    """
    card_rows = save(
        read_cards(spread(pages, "page_id"), layout), f"{output_dir}/cards"
    )
    save_report(page_problems(card_rows), f"{output_dir}/page_problems")
    return only_cards(card_rows).select("page_id", "card_no", *RAW_POSTING)


def explain_paging(
    pages: DataFrame,
    page_limit: int = DEFAULT_PAGE_LIMIT,
    layout: Layout = BOARD_LAYOUT,
) -> DataFrame:
    """What the paging rules make of every page. Pages past the limit are not parsed."""
    html = when(is_within_page_limit(page_limit), col("html")).alias("html")
    page_keys = ["page_id", "scrape_id", "page_no"]
    card_rows = read_cards(
        spread(pages.select(*page_keys, html), "page_id"), layout, fields=()
    )
    return get_page_outcomes(pages.select(*page_keys), card_rows, page_limit)


def scrape_to_raw_store(
    pages: DataFrame,
    raw_dir: str,
    page_limit: int = DEFAULT_PAGE_LIMIT,
    layout: Layout = BOARD_LAYOUT,
    batch_id: str | None = None,
) -> UpsertResult:
    """Upsert the cards selected by the pagination rules into the raw store. Keywords with no cards are unchanged."""
    spark = pages.sparkSession
    card_rows = materialize(
        read_cards(
            spread(pages.filter(is_within_page_limit(page_limit)), "page_id"), layout
        )
    )
    new_cards, _ = run_concurrently(
        spark,
        lambda: materialize(
            select_new_cards(card_rows, page_limit).select(
                card_arrival_key(), *RAW_POSTING
            )
        ),
        lambda: save_report(page_problems(card_rows), f"{raw_dir}/page_problems"),
    )
    metadata = {"pages_scraped": str(page_limit), "source": layout.site}
    return raw_store(spark, raw_dir).upsert(new_cards, batch_id, metadata=metadata)
