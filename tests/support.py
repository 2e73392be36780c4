"""Helpers for building small inputs and comparing results."""

import io
import json
import os
import re
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta, timezone

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobmart.schemas import TABLES, to_ddl
from jobmart.sources.tables import table_path

BASE_DATE = date(2026, 1, 11)
BASE_TIMESTAMP = datetime(2026, 1, 11, tzinfo=timezone.utc)


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for every table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = table_path(data_dir, table)
        connection.read_parquet(
            f"{path}/*.parquet" if os.path.isdir(path) else path
        ).create_view(table)
    return connection


def _normalize_value(value):
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables or lists of dicts have the same columns and rows, ignoring row order."""

    def count_rows(rows):
        records = rows.to_pylist() if isinstance(rows, pa.Table) else rows
        return Counter(
            tuple((name, _normalize_value(value)) for name, value in row.items())
            for row in records
        )

    actual_rows = count_rows(actual)
    expected_rows = count_rows(expected)
    extra = list((actual_rows - expected_rows).elements())
    missing = list((expected_rows - actual_rows).elements())
    assert (
        not extra and not missing
    ), f"{len(extra)} extra: {extra[:1]}; {len(missing)} lacking: {missing[:1]}"


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts, filling missing columns with null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(to_ddl(schema)))
    )


def make_df(spark, schema, rows):
    """Build a DataFrame from dicts. ``schema`` is a column-to-type mapping or a table name."""
    return spark.createDataFrame(
        make_arrow_table(TABLES[schema] if isinstance(schema, str) else schema, rows)
    )


def append_parquet_file(directory, table, rows):
    """Write rows to a new Parquet file, setting its mtime so that a file stream reads the files in write order."""
    directory.mkdir(parents=True, exist_ok=True)
    file_index = len(list(directory.iterdir()))
    path = directory / f"part-{file_index}.parquet"
    pq.write_table(make_arrow_table(TABLES[table], rows), path)
    os.utime(path, (BASE_TIMESTAMP.timestamp() + file_index,) * 2)


def collect_dicts(df):
    """Collect a DataFrame's rows as dicts."""
    return df.toArrow().to_pylist()


def collect_tuples(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in collect_dicts(selected_df)),
        key=lambda row: [(v is None, v) for v in row],
    )


def measure_shuffle_sizes(df):
    """Execute a DataFrame and return the row count of each shuffle stage, to three significant digits."""
    df.collect()
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return [
        float(size)
        for size in re.findall(
            r"ShuffleQueryStage .*rowCount=([0-9.E+]+)", plan.getvalue()
        )
    ]


def get_pushed_filters(df):
    """Return the location and pushed-down filters of each Parquet scan in a DataFrame's plan."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    scans = [node for node in plan.getvalue().split("\n\n") if "Location: " in node]
    return [
        (
            re.search("Location: (.*)", scan)[1],
            "".join(re.findall("PushedFilters: (.*)", scan)),
        )
        for scan in scans
    ]


def record_calls(monkeypatch, target, name):
    """Spy on a function and return a list that records the positional arguments of each subsequent call."""
    original, calls = getattr(target, name), []

    def spy(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return calls


@contextmanager
def settings(spark, values):
    """Temporarily override Spark runtime settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


def make_posting(job_id, **fields):
    """Build a complete synthetic raw posting, with optional field overrides."""
    return {
        "job_id": job_id,
        "title": "Data Engineer",
        "company": "Acme",
        "location": "Maadi, Cairo, Egypt",
        "job_type": "Full Time",
        "experience": "2 - 4 Yrs of Exp",
        "skills": ["Python", "SQL"],
        "posted_date": "3 days ago",
        "url": f"https://jobs.example.com/jobs/p/{job_id}",
        "scraped_at": "2026-01-11T06:00:00+00:00",
        "keyword": "data engineer",
    } | fields


def make_staged_posting(staged_id, job_id, **fields):
    """Build a complete synthetic staged posting, with optional field overrides."""
    return {
        "staged_id": staged_id,
        "job_id": job_id,
        "url": f"https://jobs.example.com/jobs/p/{job_id}",
        "keyword": "data engineer",
        "title": "Data Engineer",
        "company": "Acme",
        "job_type": "Full Time",
        "location_raw": "Maadi, Cairo, Egypt",
        "location_city": "Cairo",
        "skills": ["python", "sql"],
        "skills_count": 2,
        "experience_label": "2-4 years",
        "experience_min": 2,
        "experience_max": 4,
        "days_ago": 3,
        "posted_date_raw": "3 days ago",
        "scraped_at": "2026-01-11T06:00:00+00:00",
        "cleaned_at": "2026-01-11T08:00:00+00:00",
    } | fields


def make_raw_file(file_name, jobs, day=0, **metadata):
    """Build a ``raw_files`` row containing the given jobs."""
    body = json.dumps(
        {"metadata": metadata, "jobs": jobs}, indent=2, ensure_ascii=False
    )
    return {
        "file_name": file_name,
        "run_date": BASE_DATE + timedelta(days=day),
        "body": body,
    }


def make_message(offset, payload, partition=0, minute=None):
    """Build a ``topic_messages`` row. Dicts are serialized as JSON; by default the timestamp increases with offset."""
    return {
        "message_offset": offset,
        "topic_partition": partition,
        "appended_at": BASE_TIMESTAMP
        + timedelta(minutes=offset if minute is None else minute),
        "message_key": None,
        "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
    }


def make_card(job_id, title="Data Engineer", company="Acme"):
    """Build the HTML for a synthetic job card in the job board's first layout."""
    return (
        f'<article data-jobid="{job_id}"><h2><a href="/jobs/p/{job_id}">{title}</a></h2>'
        f'<a href="/jobs/c/1">{company}</a><span class="job-location">Maadi, Cairo, Egypt, Hybrid</span>'
        '<a href="/search?filters[type]=1">Full Time</a><span class="job-exp">2 - 4 Yrs of Exp</span>'
        '<a href="/skills/1">Python</a><a href="/skills/2">SQL</a><time>3 days ago</time></article>'
    )


def make_page(page_id, html, page_no=1, scrape_id=1, keyword="data engineer", day=0):
    """Build a ``result_pages`` row."""
    return {
        "page_id": page_id,
        "scrape_id": scrape_id,
        "run_date": BASE_DATE + timedelta(days=day),
        "keyword": keyword,
        "page_no": page_no,
        "scraped_at": "2026-01-11T06:00:00+00:00",
        "html": html,
    }


def fail_once(
    monkeypatch, target, name, after=False, when=lambda *args, **kwargs: True
):
    """Patch a function to raise on the first matching call, either before or after the original runs."""
    original = getattr(target, name)

    def inject_failure(*args, **kwargs):
        if not when(*args, **kwargs):
            return original(*args, **kwargs)
        monkeypatch.setattr(target, name, original)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("staged crash")

    monkeypatch.setattr(target, name, inject_failure)
