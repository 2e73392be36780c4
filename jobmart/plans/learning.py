"""Classification and clustering jobs that infer missing posting attributes from warehouse data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    flatten,
    get,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
)

from jobmart.functions.experience import SENIORITY_LEVELS
from jobmart.functions.numbers import grand_total
from jobmart.functions.postings import UNKNOWN_KEYWORD
from jobmart.functions.text import lower, default_if_empty
from jobmart.operators.models import k_means, predict_held_out
from jobmart.operators.ordering import top_per_group
from jobmart.operators.star_joins import (
    join_dimensions,
    get_named_skill_links,
    collect_skill_sets,
)
from jobmart.schemas import EXPERIENCE, FACT
from jobmart.sources.tables import save
from jobmart.sources.warehouse import Warehouse

# The title is more predictive than any single skill, so title terms are weighted by this factor.
TITLE_WEIGHT = 4
DEFAULT_LEVEL = "mid"


def predict_levels(warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Predict each posting's seniority from its title, job type and skills; write ``predictions`` and ``accuracy``."""
    facts = join_dimensions(warehouse, {EXPERIENCE: ["level"]})
    known_level = when(col("level").isin(*SENIORITY_LEVELS), col("level"))
    features = _build_features(
        facts, warehouse, known_level, concat_ws(":", lit("type"), "job_type")
    )
    return _write_predictions(
        predict_held_out(features, "posting_id", DEFAULT_LEVEL), "level", output_dir
    )


def predict_keywords(warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Predict each posting's search keyword from its title and skills; write ``predictions`` and ``accuracy``."""
    features = _build_features(
        warehouse.table(FACT), warehouse, default_if_empty(col("keyword"), None)
    )
    return _write_predictions(
        predict_held_out(features, "posting_id", UNKNOWN_KEYWORD), "keyword", output_dir
    )


def _build_features(
    facts: DataFrame, warehouse: Warehouse, label: Column, *extra_terms: Column
) -> DataFrame:
    skill_terms = transform(
        "skill_ids", lambda skill_id: concat_ws(":", lit("skill"), skill_id)
    )
    words = col("words")
    bigrams = transform(
        words, lambda word, index: concat(word, lit(" "), get(words, index + 1))
    )
    title_terms = flatten(
        array_repeat(concat(words, array_compact(bigrams)), TITLE_WEIGHT)
    )
    terms = concat(title_terms, coalesce(skill_terms, array()), array(*extra_terms))
    return (
        facts.join(collect_skill_sets(warehouse), "posting_id", "left")
        .withColumn(
            "words", regexp_extract_all(lower("title"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
        )
        .select("posting_id", label.alias("label"), terms.alias("terms"))
    )


def _write_predictions(scored: DataFrame, target: str, output_dir: str) -> DataFrame:
    label_col = f"known_{target}"
    prediction_col = f"predicted_{target}"
    predictions = save(
        scored.toDF("posting_id", label_col, prediction_col, "confidence"),
        f"{output_dir}/predictions",
    )
    total_examples = F.sum("examples")
    accuracy = (
        predictions.dropna(subset=label_col)
        .groupBy(label_col)
        .agg(
            count("*").alias("examples"),
            count_if(col(label_col) == col(prediction_col)).alias("correct"),
        )
        .agg(
            coalesce(total_examples, lit(0)).alias("examples"),
            (F.sum("correct") / total_examples).alias("held_out_accuracy"),
            (F.max("examples") / total_examples).alias("majority_share"),
        )
    )
    save(accuracy, f"{output_dir}/accuracy")
    return predictions


def segment_roles(
    warehouse: Warehouse,
    output_dir: str,
    num_segments: int = 24,
    num_top_skills: int = 10,
) -> DataFrame:
    """Cluster postings by required skills and return each posting's ``segment``.

    The ``segments`` table lists each segment's size and the skills whose share in it most exceeds their overall share.
    """
    links = get_named_skill_links(warehouse)
    postings = links.groupBy("posting_id").agg(collect_set("skill_name").alias("terms"))
    clustered = k_means(postings, "posting_id", num_segments).withColumnsRenamed(
        {"cluster": "segment", "terms": "skills"}
    )
    members = save(clustered, f"{output_dir}/members")

    sizes = members.groupBy("segment").agg(count("*").alias("postings"))
    skill_counts = (
        members.select("segment", explode("skills").alias("skill_name"))
        .groupBy("segment", "skill_name")
        .count()
    )
    overall_share = F.sum("count").over(Window.partitionBy("skill_name")) / grand_total(
        sizes, "postings"
    )
    skill_scores = skill_counts.join(sizes, "segment").withColumn(
        "excess", col("count") / col("postings") - overall_share
    )
    top_skills = sort_array(collect_list(struct("rank_no", "skill_name")))["skill_name"]
    ranked = top_per_group(
        skill_scores, ["segment"], [desc("excess"), "skill_name"], num_top_skills
    )
    save(
        ranked.groupBy("segment", "postings").agg(top_skills.alias("typical_skills")),
        f"{output_dir}/segments",
    )
    return members.select("posting_id", "segment")
