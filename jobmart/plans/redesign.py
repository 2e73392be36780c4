"""Configurable page layouts for adapting the scraper to a site redesign.

A layout file contains one JSON object with a ``front_end`` and an ordered list of CSS selectors for the card and any
of its fields. Omitted entries default to ``BOARD_LAYOUT``. For example::

    {"front_end": "web-8", "card": ["li.offer"], "title": ["h3 > a"], "skills": ["li.chip", "a[href*='/tags/']"]}
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, when

from jobmart.functions.selectors import BOARD_LAYOUT, Layout
from jobmart.operators.pages import only_cards, page_problems, read_cards
from jobmart.operators.selector_learning import LAYOUT_FIELDS
from jobmart.schemas import RAW_POSTING, to_ddl
from jobmart.sizing import spread
from jobmart.sources.tables import save, save_report

_LAYOUT_FILE_COLUMNS = {
    "front_end": "string",
    **dict.fromkeys(LAYOUT_FIELDS, "array<string>"),
}


def write_layouts(proposals: DataFrame, output_dir: str) -> None:
    """Write the result of ``propose_selectors`` to a new directory, with one layout file per front end."""
    selector_lists = [
        collect_list(when(col("field") == name, col("selector"))).alias(name)
        for name in LAYOUT_FIELDS
    ]
    proposals.groupBy("front_end").agg(*selector_lists).write.options(
        maxRecordsPerFile=1, pretty=True
    ).json(output_dir)


def read_layouts(spark: SparkSession, path: str) -> dict[str | None, Layout]:
    """Read layouts from a file or directory, keyed by front end."""
    configs = (
        spark.read.json(
            path, to_ddl(_LAYOUT_FILE_COLUMNS), multiLine=True, mode="FAILFAST"
        )
        .toArrow()
        .to_pylist()
    )
    return {
        config.pop("front_end"): BOARD_LAYOUT.with_selectors(config)
        for config in configs
    }


def extract_by_front_end(
    pages: DataFrame, layouts: Mapping[str | None, Layout], output_dir: str
) -> DataFrame:
    """Extract a raw posting from every card, parsing each page with the layout for its ``front_end``.

    Unmatched pages fall back to the layout keyed by ``None``, or to ``BOARD_LAYOUT`` if there is none. Cards are written
    to ``cards``. Unparseable or unrecognised pages, and pages with untitled cards, are reported in ``page_problems``.
    """
    layout_key = when(
        col("front_end").isin([name for name in layouts if name is not None]),
        col("front_end"),
    )
    cards_per_layout = [
        read_cards(spread(pages.filter(layout_key.eqNullSafe(name)), "page_id"), layout)
        for name, layout in {None: BOARD_LAYOUT, **layouts}.items()
    ]
    card_rows = save(reduce(DataFrame.union, cards_per_layout), f"{output_dir}/cards")
    save_report(page_problems(card_rows), f"{output_dir}/page_problems")
    return only_cards(card_rows).select("page_id", "card_no", "front_end", *RAW_POSTING)
