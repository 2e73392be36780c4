"""Helpers for reading and writing Parquet tables."""

from collections.abc import Sequence
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from jobmart.schemas import TABLES, Columns, to_ddl
from jobmart.sources import folders


def table_path(base_dir: str, table_name: str) -> str:
    """Return the path of a table, which may be a single file or a directory."""
    return f"{base_dir.rstrip('/')}/{table_name}.parquet"


def partition_path(table_dir: str, column: str, value: object) -> str:
    """Return the path of a partition directory under ``table_dir``."""
    return f"{table_dir}/{column}={quote(str(value), safe='')}"


def read_table(spark: SparkSession, base_dir: str, table_name: str) -> DataFrame:
    """Read a table using its schema from ``TABLES``."""
    return read_parquet(spark, table_path(base_dir, table_name), TABLES[table_name])


def read_parquet(spark: SparkSession, path: str, schema: Columns) -> DataFrame:
    """Read the Parquet files at ``path`` with an explicit schema, avoiding a schema inference job."""
    return spark.read.schema(to_ddl(schema)).parquet(path)


def empty_table(spark: SparkSession, schema: Columns) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    return (
        spark.range(1)
        .selectExpr(
            *[f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()]
        )
        .limit(0)
    )


def create_string_df(
    spark: SparkSession, column: str, values: Sequence[str]
) -> DataFrame:
    """Create a single-column DataFrame from a small list of strings."""
    return spark.createDataFrame(pa.table({column: pa.array(values, pa.string())}))


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file of ``df``, including zero-byte files. The list stays in the JVM."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    java_dataset = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(java_dataset.toDF(), spark).toDF("path")


def create_database(spark: SparkSession, name: str, base_dir: str) -> None:
    """Create a catalog database for external tables in ``base_dir`` if it does not exist. Dropping it deletes no data."""
    location = folders.qualify_path(spark, f"{base_dir}/_database")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION :location",
        {"location": location},
    )


def conform_to_schema(df: DataFrame, schema: Columns) -> DataFrame:
    """Select only the columns in ``schema``, in order, and cast them to their declared types."""
    return df.selectExpr(
        *[f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in schema.items()]
    )


def save(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a new table and read it back. Fails if ``path`` already exists."""
    df.write.partitionBy(*partition_by).parquet(path)
    return _read_back(df, path)


def save_report(df: DataFrame, path: str) -> DataFrame:
    """Write and return the next ``edition`` partition of a small report table. Earlier editions are kept as history."""
    return save(df, folders.next_partition_path(df.sparkSession, path, "edition"))


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a table or partition whose path is managed by this library, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return _read_back(df, path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Like ``overwrite_table``, but use dynamic partition overwrite to replace only the partitions present in ``df``."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        partition_by
    ).parquet(path)


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path)
