"""Lookup joins that handle skewed join keys."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from jobmart.sizing import fits_broadcast, parallelism


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup table that has one row per join key.

    A table within the session's broadcast threshold is joined directly, and Spark broadcasts it. Otherwise ``df`` is
    salted by ``spread_by``, a column that varies within a key, and each lookup row is replicated only for the salts
    that occur with its key. Finding those salts reads the keys of ``df`` twice, so ``df`` should be a plain scan.
    """
    return join_lookups(df, [(lookup_df, on)], spread_by, how)


def join_lookups(
    df: DataFrame,
    lookups: Iterable[tuple[DataFrame, Sequence[str]]],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join several lookup tables as in ``join_lookup``. All join keys must be columns of ``df``."""
    salt = pmod(xxhash64(spread_by), lit(parallelism(df.sparkSession))).alias("_salt")
    joined = df
    for lookup_df, on in lookups:
        if fits_broadcast(lookup_df):
            joined = joined.join(lookup_df, list(on), how)
        else:
            salted_lookup = df.select(*on, salt).distinct().join(lookup_df, list(on))
            joined = (
                joined.select("*", salt)
                .join(salted_lookup, [*on, "_salt"], how)
                .drop("_salt")
            )
    return joined
