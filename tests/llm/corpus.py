"""Small test corpora. All texts in this directory are synthetic, including the names, numbers and secrets in them."""

import os
import random
import string

import duckdb
import pyarrow.parquet as pq

from jobmart.sources.tables import table_path
from tests.support import make_df

DOCUMENT_COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "id row digest count size score kept keep_id group_size component_id spans features trusted token_ids "
    "name slice lot target taken positions line lines removed site rank_no key_hash pivot _salt _utf8 _filter_word"
).split()


def read_table_rows(data_dir, table):
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def run_duckdb_query(data_dir, sql, table="documents"):
    """Run a DuckDB query against one Parquet table and return the result as an Arrow table."""
    path = table_path(data_dir, table)
    with duckdb.connect() as connection:
        connection.read_parquet(
            f"{path}/*.parquet" if os.path.isdir(path) else path
        ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def make_documents_df(spark, rows):
    """Build documents from ``(doc_id, text[, source])`` tuples, adding a wrongly typed column per conflicting name."""
    records = [
        dict(zip(("doc_id", "text", "source"), row))
        | dict.fromkeys(CONFLICTING_COLUMNS, "x")
        for row in rows
    ]
    return make_df(
        spark, DOCUMENT_COLUMNS | dict.fromkeys(CONFLICTING_COLUMNS, "string"), records
    )


def words(count, seed):
    """Generate random words that are distinct with very high probability."""
    rng = random.Random(seed)
    return ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(count)]


def generate_prose(seed, num_sentences=12):
    """Generate random text that statistically resembles prose."""
    rng = random.Random(seed)
    vocabulary = words(400, "vocabulary") + "the of and to in is it that a".split() * 20
    sentences = (
        rng.choices(vocabulary, k=rng.randint(5, 15)) for _ in range(num_sentences)
    )
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


def reference_connected_components(node_ids, edges):
    """Map each node id to its connected component using naive label propagation."""
    labels = {node_id: node_id for node_id in node_ids}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
