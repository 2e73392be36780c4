"""Load staged postings into the star schema.

A load writes several tables and Parquet has no transactions, so it uses a write-ahead journal. The prepare phase inserts
dimension members and writes the new jobs, with their ids and skills, to ``loads/load_no=<n>/new_jobs``. The load is then
committed: fact and bridge rows are derived from the journal alone, and if it is interrupted, the next load completes it
first.
"""

from dataclasses import dataclass
from datetime import datetime, timezone
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct

from jobmart.functions.arrival import ARRIVAL_KEY_TYPE
from jobmart.functions.postings import skill_names
from jobmart.operators import star_rows
from jobmart.operators.market import denormalize_postings
from jobmart.operators.ordering import with_surrogate_keys
from jobmart.operators.star_rows import LoadRules
from jobmart.plans.dimensions import add_members, init_warehouse, with_dimension_keys
from jobmart.schemas import BRIDGE, FACT, FACT_DIMENSIONS, SKILL, STAGED_POSTING
from jobmart.session import run_concurrently
from jobmart.sources import folders
from jobmart.sources.keyword_store import staging_store
from jobmart.sources.ledger import CommitLog
from jobmart.sources.scratch import materialize
from jobmart.sources.tables import save
from jobmart.sources.warehouse import RecentPostings, Warehouse


@dataclass(frozen=True)
class Load:
    """A single warehouse load and its persisted artifacts."""

    warehouse: Warehouse
    number: int

    @classmethod
    def latest(cls, warehouse: Warehouse) -> "Load":
        """Return the most recently started load, or load number 0 if there is none."""
        return cls(
            warehouse,
            folders.max_partition_number(
                warehouse.spark, f"{warehouse.folder}/loads", "load_no"
            )
            or 0,
        )

    def path(self, name: str) -> str:
        """Return the path of the named load artifact."""
        return (
            folders.numbered_partition_path(
                f"{self.warehouse.folder}/loads", "load_no", self.number
            )
            + f"/{name}"
        )

    @cached_property
    def new_jobs(self) -> DataFrame:
        """The write-ahead journal, with one row per job to insert."""
        return self.warehouse.spark.read.parquet(self.path("new_jobs"))

    def counters(self) -> DataFrame:
        """Return inserted, skipped and rejected row counts per keyword slug."""
        return self.warehouse.spark.read.parquet(self.path("counters"))

    def quarantine(self) -> DataFrame:
        """Return the full rejected rows, with their validation errors in ``problems``."""
        return self.warehouse.spark.read.parquet(self.path("quarantine"))

    @property
    def ledger(self) -> CommitLog:
        """The commit log that tracks the load's progress."""
        return CommitLog(self.warehouse.spark, self.path("ledger"))

    @cached_property
    def decided_at(self) -> str:
        """The journal's commit timestamp in UTC, used as ``loaded_at`` on the fact rows."""
        return self.ledger.latest()["decided_at"]

    @cached_property
    def part(self) -> str:
        """The target partition for fact and bridge rows, determined by the load date."""
        return self.warehouse.part_of_day(self.decided_at.partition("T")[0])

    def is_decided(self) -> bool:
        """Return whether the journal has been committed."""
        return "decided_at" in self.ledger.latest()

    def is_complete(self) -> bool:
        """Return whether all fact and bridge rows for the journal have been written."""
        return "complete" in self.ledger.latest()


def manual_run_id() -> str:
    """Generate a timestamp-based run id for a run without a scheduler-assigned id."""
    return datetime.now(timezone.utc).strftime("manual_%Y%m%d_%H%M%S")


def load_staging_folder(
    warehouse: Warehouse,
    staging_dir: str,
    run_id: str | None = None,
    rules: LoadRules | None = None,
) -> Load:
    """Load an entire staging store into the warehouse."""
    store = staging_store(warehouse.spark, staging_dir)
    if not store.exists():
        raise FileNotFoundError(f"Nothing is staged in {staging_dir}.")
    return load_warehouse(
        warehouse, with_load_order(store.read()), run_id or manual_run_id(), rules
    )


def with_load_order(records: DataFrame) -> DataFrame:
    """Select staging columns for loading, using first arrival so a job under several keywords gets the earliest one."""
    return records.select(col("first_arrival").alias("arrival"), *STAGED_POSTING)


def load_warehouse(
    warehouse: Warehouse,
    staged: DataFrame,
    run_id: str | Column,
    rules: LoadRules | None = None,
) -> Load:
    """Initialize the warehouse and insert the earliest row by ``arrival`` for each job not already loaded.

    The load is insert-only and idempotent. New fact rows are tagged with ``run_id``, which may be a column of
    ``staged``.
    """
    rules = rules or LoadRules()
    _, checked = run_concurrently(
        warehouse.spark,
        lambda: init_warehouse(warehouse, rules),
        lambda: validate_rows(staged),
    )
    return complete_load(prepare_load(warehouse, checked, run_id, rules))


def validate_rows(staged: DataFrame) -> DataFrame:
    """Add validation errors as ``problems`` and materialize the result for reuse across load steps."""
    return materialize(star_rows.with_validation_errors(staged))


def quarantine_rows(checked: DataFrame, path: str) -> DataFrame:
    """Write the rejected rows, with all their columns, to ``path`` and return them."""
    return save(checked.filter(star_rows.is_rejected()), path)


def prepare_load(
    warehouse: Warehouse, checked: DataFrame, run_id: str | Column, rules: LoadRules
) -> Load:
    """Run the first load phase: write quarantined rows, dimension members, the journal of new jobs and load metrics.

    Dimension members are inserted before deduplication, so skipped duplicates also contribute members.
    """
    load = Load(warehouse, recover_latest_load(warehouse).number + 1)
    valid_rows = checked.filter(~star_rows.is_rejected()).drop("problems")
    natural_keys = [
        key.alias(name) for name, key in star_rows.dimension_natural_keys(rules).items()
    ]

    def write_journal() -> None:
        new_jobs = star_rows.select_new_jobs(valid_rows, warehouse.table(FACT)).select(
            "job_id",
            "keyword",
            "arrival",
            *natural_keys,
            skill_names(col("skills")).alias("skills"),
            struct(*star_rows.fact_attributes(), lit(run_id).alias("run_id")).alias(
                "fact"
            ),
        )
        previous_max_id = warehouse.highest_id(FACT)
        observation = Observation()
        keyed_jobs = with_surrogate_keys(
            new_jobs, ["job_id"], "posting_id", previous_max_id
        )
        journal = save(
            keyed_jobs.observe(observation, F.max("posting_id").alias("highest")),
            load.path("new_jobs"),
        )
        warehouse.use_ids(FACT, observation.get["highest"] or previous_max_id)
        save(star_rows.compute_load_metrics(checked, journal), load.path("counters"))

    members = valid_rows.select(*natural_keys)
    run_concurrently(
        warehouse.spark,
        write_journal,
        partial(quarantine_rows, checked, load.path("quarantine")),
        *[
            partial(add_members, warehouse, dimension, members, rules)
            for dimension in FACT_DIMENSIONS
        ],
    )
    load.ledger.update(decided_at=datetime.now(timezone.utc).isoformat())
    return load


def recover_latest_load(warehouse: Warehouse) -> Load:
    """Return the latest load, completing it first if it was interrupted after committing its journal."""
    latest = Load.latest(warehouse)
    return (
        complete_load(latest, resumed=True)
        if latest.is_decided() and not latest.is_complete()
        else latest
    )


def complete_load(load: Load, resumed: bool = False) -> Load:
    """Run the second load phase: write fact, skill and bridge rows. If ``resumed``, skip rows already written."""
    if not load.new_jobs.isEmpty():
        run_concurrently(
            load.warehouse.spark,
            lambda: write_facts(load, resumed),
            lambda: insert_new_skills(load),
        )
        write_skill_links(load, resumed)
    load.ledger.update(complete=True)
    return load


def write_facts(load: Load, resumed: bool = False) -> None:
    """Append a fact row for each job in the journal."""
    keyed_jobs = with_dimension_keys(load.new_jobs, load.warehouse, *FACT_DIMENSIONS)
    foreign_keys = [dimension.foreign_key for dimension in FACT_DIMENSIONS]
    facts = keyed_jobs.select(
        "posting_id",
        "job_id",
        *foreign_keys,
        "fact.*",
        lit(load.decided_at).alias("loaded_at"),
    )
    if resumed:
        facts = facts.join(
            load.warehouse.table(FACT, [load.part]), "posting_id", "left_anti"
        )
    load.warehouse.append(FACT, facts, load.part)


def insert_new_skills(load: Load) -> None:
    """Insert skills from the journal that are missing from the skill dimension."""
    add_members(load.warehouse, SKILL, _explode_skills(load), LoadRules())


def write_skill_links(load: Load, resumed: bool = False) -> None:
    """Append a bridge row for each job-skill pair in the journal."""
    links = with_dimension_keys(_explode_skills(load), load.warehouse, SKILL)
    if resumed:
        links = links.join(
            load.warehouse.table(BRIDGE, [load.part]),
            ["posting_id", SKILL.id],
            "left_anti",
        )
    load.warehouse.append(BRIDGE, links, load.part)


def _explode_skills(load: Load) -> DataFrame:
    return load.new_jobs.select("posting_id", explode("skills").alias("skill_name"))


def inserted_postings(warehouse: Warehouse, from_load: int = 1) -> DataFrame:
    """Return the ``denormalize_postings`` rows inserted by load ``from_load`` or later, with their ``arrival``."""
    loads = [
        Load(warehouse, number)
        for number in range(from_load, Load.latest(warehouse).number + 1)
    ]
    paths = [load.path("new_jobs") for load in loads if load.is_decided()]
    journals = warehouse.spark.read.schema(
        f"posting_id bigint, arrival {ARRIVAL_KEY_TYPE}"
    ).parquet(*paths)
    # Ids increase across loads, so this lower bound lets scans skip all files from earlier loads. Apply it to the source
    # tables, since a post-join filter would not be pushed down to the second scan of a salted lookup.
    lowest_id = journals.agg(F.min("posting_id")).first()[0]
    recent = RecentPostings(warehouse.spark, warehouse.folder, lowest_id=lowest_id)
    return denormalize_postings(recent).join(journals, "posting_id")
