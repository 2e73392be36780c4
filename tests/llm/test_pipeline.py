from collections import Counter

import pytest

import corpus_pipeline
from jobmart.sources.damage import SPARK_EXCEPTIONS
from jobmart.sources.tables import save, table_path
from tests.llm.corpus import make_documents_df, generate_prose
from tests.support import collect_tuples


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    directory = str(tmp_path_factory.mktemp("corpus"))
    clean_rows = [(i, generate_prose(i), "abc"[i % 3]) for i in range(300)]
    # Deliberately corrupted prose, duplicates and edge cases.
    corrupted_rows = [
        (1000 + i, generate_prose(-i).replace(" ", "### "), "a") for i in range(60)
    ]
    duplicate_rows = [
        (2000, generate_prose(1), "a"),
        (2001, generate_prose(2) + " More.", "a"),
        clean_rows[3],
    ]
    edge_case_rows = [
        (2002, None, "a"),
        (2003, "", "a"),
        (None, generate_prose("nameless"), None),
    ]
    docs = make_documents_df(
        spark, clean_rows + corrupted_rows + duplicate_rows + edge_case_rows
    ).selectExpr("*", "map('a', 1) AS `crawl.headers`")
    docs.write.parquet(table_path(directory, "documents"))
    spark.range(250).selectExpr("id AS doc_id", "1 AS quality").write.parquet(
        table_path(directory, "labels")
    )
    return directory


def test_each_stage_consumes_previous_stage_output(spark, corpus_dir, monkeypatch):
    outputs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "save",
        lambda df, path: outputs.append(save(df, path)) or outputs[-1],
    )
    tokens = corpus_pipeline.run(spark, corpus_dir)
    input_dtypes = spark.read.parquet(table_path(corpus_dir, "documents")).dtypes
    assert all(output.dtypes == input_dtypes for output in outputs[:-1])

    filtered, exact_deduped, near_deduped, mixed, encoded = (
        Counter(doc_id for (doc_id,) in collect_tuples(df, "doc_id")) for df in outputs
    )
    assert filtered == Counter([*range(300), 3, 2000, 2001, None])
    assert exact_deduped == filtered - Counter(
        [1, 3]
    ) and near_deduped == exact_deduped - Counter([2001])
    assert (
        set(mixed) < set(near_deduped)
        and max(mixed.values()) == mixed[None] == 3
        and encoded == mixed
    )
    sequence = collect_tuples(
        tokens.selectExpr(
            "sequence_no", "n_tokens > 0 AND n_tokens = size(split(decoded, ' '))"
        )
    )
    assert sequence == [(i, True) for i in range(mixed.total())]


def test_failed_run_resumes_after_last_completed_stage(
    spark, corpus_dir, tmp_path, monkeypatch
):
    calls = []

    def make_stage(name, condition):
        return name, lambda spark, docs, sf_dir: calls.append(name) or docs.filter(
            condition
        )

    first_stage = make_stage("first", "doc_id < 3")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, make_stage("second", "assert_true(doc_id != 1) IS NULL")],
    )
    with pytest.raises(SPARK_EXCEPTIONS):
        corpus_pipeline.run_resumable(spark, corpus_dir, str(tmp_path))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, make_stage("second", "doc_id != 1")]
    )
    for _ in range(2):
        assert collect_tuples(
            corpus_pipeline.run_resumable(spark, corpus_dir, str(tmp_path)), "doc_id"
        ) == [(0,), (2,)]
    assert calls == ["first", "second", "second"]
    with pytest.raises(ValueError, match="holds the results for"):
        corpus_pipeline.run_resumable(spark, f"{corpus_dir}/other", str(tmp_path))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_and_all_null_input(spark, corpus_dir, name, stage):
    assert stage(spark, make_documents_df(spark, []), corpus_dir).count() == 0
    expected = {"quality": 0, "exact_dedup": 1, "near_dedup": 2, "mixing": 0, "bpe": 2}
    assert (
        len(
            collect_tuples(
                stage(
                    spark,
                    make_documents_df(spark, [(None, None, None)] * 2),
                    corpus_dir,
                )
            )
        )
        == expected[name]
    )
