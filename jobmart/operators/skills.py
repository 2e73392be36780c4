"""Skill co-occurrence analysis: pairs, frequent itemsets and category propagation."""

import math
from fractions import Fraction
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, min_by, size, sort_array, stack

from jobmart.functions.numbers import percent
from jobmart.operators.cooccurrence import (
    find_frequent_itemsets,
    count_item_pairs,
    to_baskets,
)
from jobmart.operators.ordering import top_per_group
from jobmart.sources.scratch import discard, materialize, materialize_and_count


def _count_skill_pairs(links: DataFrame) -> tuple[DataFrame, int]:
    baskets, posting_count = materialize_and_count(
        to_baskets(links, "posting_id", "skill_name").select("items")
    )
    return (
        count_item_pairs(baskets).toDF(
            "skill_a", "skill_b", "both_count", "count_a", "count_b"
        ),
        posting_count,
    )


def skill_pairs(links: DataFrame, min_postings: int = 5) -> DataFrame:
    """Return the skill pairs that co-occur in at least ``min_postings`` postings, with their lift."""
    pairs, posting_count = _count_skill_pairs(links)
    lift = (
        col("both_count").cast("double")
        * posting_count
        / (col("count_a").cast("double") * col("count_b"))
    )
    return pairs.filter(col("both_count") >= min_postings).withColumn("lift", lift)


def find_frequent_skill_sets(
    links: DataFrame,
    sizes: range = range(3, 6),
    min_postings: int = 5,
    min_support: Fraction = Fraction(2, 1000),
) -> DataFrame:
    """Find the skill sets contained in at least ``min_postings`` postings and a ``min_support`` fraction of all postings."""
    posting_count = links.select("posting_id").distinct().count()
    min_support_count = max(min_postings, math.ceil(min_support * posting_count))
    return (
        find_frequent_itemsets(
            links, "posting_id", "skill_name", min_support_count, max(sizes)
        )
        .filter(size("itemset") >= min(sizes))
        .select(
            sort_array("itemset").alias("skills"),
            size("itemset").alias("bundle_size"),
            col("owners").alias("job_count"),
            percent(col("owners"), lit(posting_count)).alias("pct"),
        )
    )


def nearest_skills(links: DataFrame, limit: int) -> DataFrame:
    """Return each skill's nearest neighbours by Jaccard similarity of their postings, with ``rank_no``."""
    similarity = col("both_count") / (
        col("count_a") + col("count_b") - col("both_count")
    )
    symmetric_pairs = stack(lit(2), "skill_a", "skill_b", "skill_b", "skill_a").alias(
        "skill_name", "neighbour"
    )
    pairs, _ = _count_skill_pairs(links)
    neighbours = pairs.select(symmetric_pairs, similarity.alias("closeness"))
    return top_per_group(
        neighbours, ["skill_name"], [desc("closeness"), "neighbour"], limit
    )


def propagate_categories(
    links: DataFrame, skills: DataFrame, num_neighbours: int = 5
) -> DataFrame:
    """Assign each uncategorised skill the category of its nearest categorised neighbour, iterating to convergence.

    ``round_no`` is the number of hops from a manually categorised skill.
    """
    neighbours = materialize(nearest_skills(links, num_neighbours))
    existing_categories = skills.groupBy("skill_name").agg(
        F.min("category").alias("category")
    )
    labeled, labeled_count = materialize_and_count(
        existing_categories.dropna(subset="category").withColumn("round_no", lit(0))
    )
    for iteration in count(1):
        newly_labeled = (
            neighbours.join(labeled, "skill_name", "left_anti")
            .join(labeled.withColumnRenamed("skill_name", "neighbour"), "neighbour")
            .groupBy("skill_name")
            .agg(
                min_by("category", "rank_no").alias("category"),
                lit(iteration).alias("round_no"),
            )
        )
        previous_labeled = labeled
        previous_count = labeled_count
        labeled, labeled_count = materialize_and_count(
            labeled.unionByName(newly_labeled)
        )
        discard(previous_labeled)
        if labeled_count == previous_count:
            break
    return existing_categories.select("skill_name").join(labeled, "skill_name", "left")
