"""Joins and group aggregates for skewed data, where one key, such as a withheld name, accounts for most rows.

Only the `MAX_HOT_KEYS` most frequent keys are salted. That list is small enough to broadcast, and no other key
can account for more than 1 / `MAX_HOT_KEYS` of the rows. `spread_by` must be a column that varies within a key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

NUM_SALTS = 256
MAX_HOT_KEYS = 4096
ROWS_PER_SALT = 2000


def salt(*spread_by: Column | str) -> Column:
    """Return a salt in [0, `NUM_SALTS`). It is hash-based, so it is deterministic across task retries."""
    return pmod(xxhash64(*spread_by), lit(NUM_SALTS))


def _find_hot_keys(rows: DataFrame, keys: Sequence[str], *figures: Column) -> DataFrame:
    counts = rows.groupBy(*keys).agg(count("*").alias("_rows"), *figures)
    return broadcast(
        counts.filter(col("_rows") > ROWS_PER_SALT)
        .orderBy(desc("_rows"), *keys)
        .limit(MAX_HOT_KEYS)
    )


def salt_hot_keys(rows: DataFrame, keys: Sequence[str], spread_by: str) -> DataFrame:
    """Add a salt column, `part`, null except for hot keys. Partitioning by `keys` and `part` splits only hot keys."""
    flagged = rows.join(_find_hot_keys(rows, keys), list(keys), "left")
    return flagged.select(
        *rows.columns, when(isnotnull("_rows"), F.hash(spread_by)).alias("part")
    )


def drop_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop the most frequent keys without shuffling the rows, as a prefilter for jobs that need only unique keys.

    Only one salt bucket is counted, since a hot key whose rows differ in any column repeats even within a bucket.
    Keys that occur once are never dropped. Some duplicate keys may remain, so the caller must still exclude them.
    """
    duplicates = (
        rows.filter(salt(*rows.columns) == 0).groupBy(*keys).count().filter("count > 1")
    )
    return rows.join(
        broadcast(duplicates.orderBy(desc("count"), *keys).limit(MAX_HOT_KEYS)),
        list(keys),
        "left_anti",
    )


def salted_left_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join `rows` to a lookup table with one row per key. Join key types must match on both sides.

    Rows with a hot key are salted across tasks, and the matching lookup row is replicated for each salt.
    """
    key_hash = xxhash64(*keys).alias("_key")
    hot_keys = _find_hot_keys(rows.select(key_hash), ["_key"])
    salt_count = least(
        coalesce(ceil(col("_rows") / ROWS_PER_SALT), lit(1)), lit(NUM_SALTS)
    )

    def add_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        return (
            df.select("*", key_hash)
            .join(hot_keys, "_key", "left")
            .select(*df.columns, salt_expr.alias("_salt"))
        )

    salted = add_salt(rows, pmod(xxhash64(spread_by), salt_count))
    replicated = add_salt(lookup, explode(sequence(lit(0), salt_count - 1)))
    return salted.join(replicated, [*keys, "_salt"], "left").drop("_salt")


def with_group_figures(
    rows: DataFrame, keys: Sequence[str], /, spread_by: str, **figures: Column
) -> DataFrame:
    """Add the named group aggregates in `figures` to each row. Grouping keys must not be null.

    Regular groups use a window function. Hot groups use partial aggregation and a join instead; their rows
    are salted across window partitions and ignore the window result.
    """
    hot_keys = _find_hot_keys(
        rows,
        keys,
        *(agg_expr.alias(f"_hot_{name}") for name, agg_expr in figures.items()),
    )
    is_hot = isnotnull("_rows")
    window = Window.partitionBy(*keys, "_part")
    salted = rows.join(hot_keys, list(keys), "left").withColumn(
        "_part", when(is_hot, col(spread_by))
    )
    agg_cols = [
        when(is_hot, col(f"_hot_{name}")).otherwise(agg_expr.over(window)).alias(name)
        for name, agg_expr in figures.items()
    ]
    return salted.select(*rows.columns, *agg_cols)
