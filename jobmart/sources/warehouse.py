"""The star schema, stored as a directory of Parquet tables and optionally registered in the Spark catalog.

::

    <folder>/<table>.parquet          a dimension, or the initial partition of the fact or bridge table
    <folder>/parts/<part>/<table>/    fact and bridge rows loaded on one UTC day, or retained by a purge
    <folder>/ledgers/                 commit logs for the active partitions and each table's maximum id
"""

import secrets
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from jobmart.schemas import BRIDGE, DIMENSIONS, FACT, STAR_TABLES, to_ddl
from jobmart.session import run_concurrently
from jobmart.sources import folders
from jobmart.sources.ledger import CommitLog
from jobmart.sources.tables import (
    conform_to_schema,
    create_database,
    empty_table,
    table_path,
)

PARTITIONED_TABLES = (FACT, BRIDGE)
INITIAL_PARTITION = "initial"

# The columns that hold each table's ids. Orphaned foreign keys count too: a new row reusing the id would match them.
_ID_COLUMNS = {
    FACT: [(FACT, "posting_id"), (BRIDGE, "posting_id")],
    **{
        dim.table: [(dim.table, dim.id), (dim.used_by, dim.foreign_key)]
        for dim in DIMENSIONS
    },
}


def get_partition_date(partition: str) -> str | None:
    """Return a partition's ISO load date, or None if it may span several days."""
    return partition.rpartition("_")[0] or None


@dataclass(frozen=True)
class Warehouse:
    """The fact table, skill bridge table and five dimensions in ``folder``. Supports only one writer at a time.

    If ``database`` is set, the tables and dashboard views are exposed to SQL clients under that name.
    """

    spark: SparkSession
    folder: str
    database: str | None = None

    def table(self, name: str, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read a snapshot of a table or of the given partitions. Rows appended later are not included."""
        selected = partitions or (
            self.parts() if name in PARTITIONED_TABLES else [INITIAL_PARTITION]
        )
        return self.spark.read.schema(to_ddl(STAR_TABLES[name])).parquet(
            *[self.path(name, partition) for partition in selected]
        )

    def path(self, name: str, partition: str = INITIAL_PARTITION) -> str:
        """Return the path of a table or of one of its partitions."""
        return (
            table_path(self.folder, name)
            if partition == INITIAL_PARTITION
            else f"{self.folder}/parts/{partition}/{name}"
        )

    def has(self, name: str) -> bool:
        """Return whether a table has been created."""
        return folders.has_data_files(self.spark, self.path(name))

    def parts(self) -> list[str]:
        """Return the active partitions of the fact and bridge tables."""
        return self._ledger("parts").latest().get("parts", [INITIAL_PARTITION])

    def part_of_day(self, load_date: str) -> str:
        """Get or create the partition for an ISO load date. Names of purged partitions are never reused."""
        if not any(
            get_partition_date(partition) == load_date for partition in self.parts()
        ):
            self.set_parts([*self.parts(), f"{load_date}_{secrets.token_hex(4)}"])
        return next(
            partition
            for partition in self.parts()
            if get_partition_date(partition) == load_date
        )

    def set_parts(self, partitions: Sequence[str]) -> None:
        """Set the active partitions of the fact and bridge tables in a single commit."""
        for partition in set(partitions) - set(self.parts()):
            for table in PARTITIONED_TABLES:
                folders.create(self.spark, self.path(table, partition))
        self._ledger("parts").update(parts=list(partitions))
        self._register_parts()

    def create_tables(
        self, copy_from: "Warehouse | None" = None, tables: Iterable[str] = STAR_TABLES
    ) -> None:
        """Create any missing ``tables``, either empty or copied from another warehouse."""

        def create_table(name: str) -> None:
            self.append(
                name,
                (
                    copy_from.table(name)
                    if copy_from
                    else empty_table(self.spark, STAR_TABLES[name])
                ),
            )

        run_concurrently(
            self.spark,
            *[partial(create_table, name) for name in tables if not self.has(name)],
        )

    def append(
        self, name: str, df: DataFrame, partition: str = INITIAL_PARTITION
    ) -> None:
        """Append rows to a table. New ids must already be reserved with ``use_ids``."""
        conformed = conform_to_schema(df, STAR_TABLES[name])
        # With the default attempt id, this write would also commit task output left by an earlier crashed write.
        write_options = {
            "mapreduce.job.application.attempt.id": secrets.randbelow(2**31)
        }
        conformed.write.mode("append").options(**write_options).parquet(
            self.path(name, partition)
        )
        if self._is_registered(name):
            self.spark.catalog.refreshTable(self._catalog_name(name))

    def highest_id(self, table: str) -> int:
        """Return the high-water mark above which a table's new ids are assigned. Only the first lookup scans data."""
        self.note_highest_ids([table])
        return self._ledger(table).latest()["highest_id"]

    def note_highest_ids(self, tables: Iterable[str] = _ID_COLUMNS) -> None:
        """Initialize ``highest_id`` for any ``tables`` that lack one, scanning each table that holds their ids once.

        No other thread may append to ``tables`` while this runs.
        """
        id_columns = defaultdict(list)
        for table in tables:
            if "highest_id" not in self._ledger(table).latest():
                for name, key in _ID_COLUMNS[table]:
                    id_columns[name].append(col(key).alias(table))
        if scans := [
            self.table(name).select(*columns)
            for name, columns in id_columns.items()
            if self.has(name)
        ]:
            ids = reduce(
                partial(DataFrame.unionByName, allowMissingColumns=True), scans
            )
            for table, max_id in zip(
                ids.columns, ids.agg(*map(F.max, ids.columns)).first(), strict=True
            ):
                self.use_ids(table, max(max_id or 0, 0))

    def use_ids(self, table: str, max_id: int) -> None:
        """Reserve a table's ids up to ``max_id``. Call this before appending rows that use them."""
        self._ledger(table).update(highest_id=max_id)

    def register(self, views: Mapping[str, str]) -> None:
        """Register the tables and ``views`` in the catalog. View SQL references tables as ``{table}``."""
        create_database(self.spark, self.database, self.folder)
        catalog_names = {table: self._catalog_name(table) for table in STAR_TABLES}
        for table, name in catalog_names.items():
            partitioning = (
                "PARTITIONED BY (part string)" if table in PARTITIONED_TABLES else ""
            )
            statement = f"CREATE TABLE IF NOT EXISTS {name} ({to_ddl(STAR_TABLES[table])}) USING parquet {partitioning}"
            self.spark.sql(
                f"{statement} LOCATION :path",
                {"path": folders.qualify_path(self.spark, self.path(table))},
            )
        self._register_parts()
        for view, query in views.items():
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self._catalog_name(view)} AS {query.format(**catalog_names)}"
            )

    def _register_parts(self) -> None:
        """Sync the catalog's partitions with the commit log. The tables are external, so no files are modified."""
        active = set(self.parts())
        for table in filter(self._is_registered, PARTITIONED_TABLES):
            name = self._catalog_name(table)
            registered = {
                row[0].removeprefix("part=")
                for row in self.spark.sql(f"SHOW PARTITIONS {name}").collect()
            }
            for partition in registered - active:
                self.spark.sql(
                    f"ALTER TABLE {name} DROP PARTITION (part = '{partition}')"
                )
            for partition in active - registered:
                location = {
                    "path": folders.qualify_path(
                        self.spark, self.path(table, partition)
                    )
                }
                self.spark.sql(
                    f"ALTER TABLE {name} ADD PARTITION (part = '{partition}') LOCATION :path",
                    location,
                )

    def _is_registered(self, table: str) -> bool:
        return bool(self.database) and self.spark.catalog.tableExists(
            self._catalog_name(table)
        )

    def _catalog_name(self, table: str) -> str:
        return f"`{self.database}`.{table}"

    def _ledger(self, log_name: str) -> CommitLog:
        return CommitLog(self.spark, f"{self.folder}/ledgers/{log_name}")


@dataclass(frozen=True, kw_only=True)
class RecentPostings(Warehouse):
    """A reporting view that keeps fact and bridge rows with ``posting_id >= lowest_id``, or none if that is None."""

    lowest_id: int | None

    def table(self, name: str, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read a full dimension, or only the recent rows of the fact or bridge table."""
        df = super().table(name, partitions)
        return (
            df.filter(col("posting_id") >= self.lowest_id)
            if name in PARTITIONED_TABLES
            else df
        )
