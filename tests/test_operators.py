"""Test the generic operators against brute-force results on skewed inputs."""

import itertools
import random
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, sort_array, spark_partition_id, when

from jobmart.operators.components import connected_components
from jobmart.operators.cooccurrence import (
    find_frequent_itemsets,
    count_item_pairs,
    to_baskets,
)
from jobmart.operators.joins import join_lookup
from jobmart.operators.ordering import (
    sort_with_position,
    with_group_row_number,
    with_surrogate_keys,
)
from jobmart.operators.skills import propagate_categories
from jobmart.operators.versions import build_change_history
from jobmart.queries import dashboard, dashboard_sql
from jobmart.sources.scratch import materialize
from tests.support import make_df, settings, measure_shuffle_sizes, collect_tuples


def make_links_df(spark, baskets):
    rows = [
        {"owner": owner, "item": item}
        for owner, items in enumerate(baskets)
        for item in items
    ]
    return make_df(spark, {"owner": "bigint", "item": "bigint"}, rows)


@pytest.fixture
def skewed(spark):
    return spark.range(6000).withColumn(
        "key", when(col("id") % 2 == 0, 0).otherwise(col("id") % 7)
    )


def test_group_row_number_is_consecutive_across_partitions(skewed):
    numbered_df = with_group_row_number(
        materialize(sort_with_position(skewed, "key", "id")), "key", "no"
    )
    groups = itertools.groupby(
        collect_tuples(skewed, "key", "id"), key=lambda row: row[0]
    )
    assert collect_tuples(numbered_df, "key", "id", "no") == [
        (*row, i) for _, rows in groups for i, row in enumerate(rows, 1)
    ]


def test_group_row_number_does_not_shuffle_input_above_broadcast_threshold(
    spark, skewed
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        numbered_df = with_group_row_number(
            materialize(sort_with_position(skewed, "key", "id")), "key", "no"
        )
        assert sum(measure_shuffle_sizes(numbered_df)) < 100


def test_surrogate_keys_are_unique_and_nearly_dense(skewed):
    ids = [
        new_id
        for (new_id,) in collect_tuples(
            with_surrogate_keys(skewed.repartition(50), ["id"], "new", lit(100)), "new"
        )
    ]
    assert len(set(ids)) == 6000 and min(ids) > 100 and max(ids) < 100 + 2 * 6000


def test_surrogate_keys_are_deterministic_across_task_retries(skewed):
    def fail_first_attempt(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.attemptNumber() == 0 and task_context.partitionId() % 2 == 0:
            raise RuntimeError("staged task failure")

    keyed_df = with_surrogate_keys(skewed.repartition(4, "id"), ["id"], "new", lit(0))
    assert collect_tuples(
        materialize(keyed_df.mapInArrow(fail_first_attempt, keyed_df.schema))
    ) == collect_tuples(keyed_df)


def test_join_lookup_distributes_hot_key_without_broadcast(spark, skewed):
    lookup_df = spark.range(6).select(
        col("id").alias("key"), (col("id") * 10).alias("value")
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        joined_rows = collect_tuples(
            join_lookup(skewed, lookup_df, ["key"], "id", "left"),
            "id",
            "value",
            spark_partition_id(),
        )

    assert [row[:2] for row in joined_rows] == [
        (row_id, key * 10 if key < 6 else None)
        for row_id, key in collect_tuples(skewed)
    ]
    assert (
        max(Counter(partition_id for _, _, partition_id in joined_rows).values()) < 2000
    )


def test_change_history_handles_job_spanning_many_slices(spark):
    rng = random.Random(3)
    rows, title = [], "a"
    for arrival_id in range(3000):
        changes_often = arrival_id < 1000
        title = (
            rng.choice([None, "a", "A"])
            if rng.random() < (0.6 if changes_often else 0.004)
            else title
        )
        job_id = rng.choice(["hot"] * 9 + ["x", "y"])
        rows.append({"arrival_id": arrival_id * 3, "job_id": job_id, "title": title})
    expected = []
    for job_id in ("hot", "x", "y"):
        job_rows = [row for row in rows if row["job_id"] == job_id]
        versions = [
            list(version_rows)
            for _, version_rows in itertools.groupby(
                job_rows, key=lambda row: row["title"]
            )
        ]
        start_ids = [version_rows[0]["arrival_id"] for version_rows in versions] + [
            None
        ]
        for i, version_rows in enumerate(versions):
            expected.append(
                (
                    job_id,
                    i + 1,
                    version_rows[0]["title"],
                    start_ids[i],
                    start_ids[i + 1],
                    len(version_rows),
                )
            )

    history_df = build_change_history(
        make_df(spark, "raw_postings", [*rows, {"arrival_id": 1, "job_id": ""}])
    )

    assert (
        collect_tuples(history_df.drop("company", "location", "job_type", "experience"))
        == expected
    )


def test_connected_components_handles_long_chain_large_clique_and_star(spark):
    chain = [(i, i + 1) for i in range(600)]
    clique = [range(1000, 3000), range(1000, 3000)]
    star = [(5000, i) for i in range(5001, 5200)]
    components = {}
    memberships_df = make_links_df(spark, [*chain, *clique, *star, [9, 9], [7000]])
    for node, component in collect_tuples(
        connected_components(memberships_df, "item", "owner")
    ):
        components.setdefault(component, []).append(node)
    assert list(components.values()) == [
        list(range(601)),
        list(range(1000, 3000)),
        list(range(5000, 5200)),
    ]


def test_connected_components_excludes_isolated_nodes(spark):
    assert (
        collect_tuples(
            connected_components(make_links_df(spark, [[1], [2, 2]]), "item", "owner")
        )
        == []
    )


def test_count_item_pairs_counts_all_pairs_in_large_baskets(spark):
    rng = random.Random(5)
    baskets = [
        range(200),
        range(64, 200),
        [1],
        [2, 2],
        *(rng.choices(range(12), k=5) for _ in range(200)),
    ]
    item_counts = Counter(item for basket in baskets for item in set(basket))
    pair_counts = Counter(
        pair
        for basket in baskets
        for pair in itertools.combinations(sorted(set(basket)), 2)
    )
    pairs_df = count_item_pairs(
        to_baskets(make_links_df(spark, baskets), "owner", "item")
    )
    assert collect_tuples(pairs_df) == [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in sorted(pair_counts.items())
    ]


def test_frequent_itemsets_respect_max_size(spark):
    rng = random.Random(6)
    baskets = [range(18)] * 3 + [rng.choices(range(25), k=7) for _ in range(150)]
    deduped_baskets = [sorted(set(basket)) for basket in baskets]
    counts = Counter(
        itemset
        for items in deduped_baskets
        for size in (2, 3, 4)
        for itemset in itertools.combinations(items, size)
    )
    itemsets_df = find_frequent_itemsets(
        make_links_df(spark, baskets), "owner", "item", min_owners=4, max_size=4
    )
    assert collect_tuples(itemsets_df, sort_array("itemset"), "owners") == sorted(
        (list(s), n) for s, n in counts.items() if n >= 4
    )


def test_categories_propagate_only_to_connected_skills(spark):
    names = ["a", "b", "c", "d", "island", "unused"]
    skills = [{"skill_id": i, "skill_name": name} for i, name in enumerate(names)]
    skills[0]["category"] = "x"
    bridge_df = make_links_df(spark, [[0, 1], [1, 2], [2, 3], [4, 99], [3, 99]]).toDF(
        "posting_id", "skill_id"
    )
    dim_skill_df = make_df(spark, "dim_skill", skills)
    assert collect_tuples(
        propagate_categories(bridge_df.join(dim_skill_df, "skill_id"), dim_skill_df)
    ) == [
        *[(name, "x", step) for step, name in enumerate("abcd")],
        ("island", None, None),
        ("unused", None, None),
    ]


def test_spread_skill_categories_matches_brute_force(spark, data_dir, database):
    neighbors_by_skill = dict(database.sql(dashboard_sql.NEAREST_SKILLS).fetchall())
    stored_categories = dict(
        database.sql("SELECT skill_name, category FROM dim_skill").fetchall()
    )
    labeled = frontier = {
        name: (category, 0)
        for name, category in stored_categories.items()
        if category is not None
    }
    for step in itertools.takewhile(lambda _: frontier, itertools.count(1)):
        candidates = {
            name: [labeled[n][0] for n in neighbors if n in labeled]
            for name, neighbors in neighbors_by_skill.items()
        }
        frontier = {
            name: (categories[0], step)
            for name, categories in candidates.items()
            if categories and name not in labeled
        }
        labeled = labeled | frontier

    expected = [
        (name, *labeled.get(name, (None, None))) for name in sorted(stored_categories)
    ]
    assert (
        collect_tuples(dashboard.spread_skill_categories(spark, data_dir)) == expected
    )
