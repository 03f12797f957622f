"""Exact distributed ranking that avoids sorting an entire group in one task.

A window partitioned by department sends all of a department's rows to one task. These operators instead
range-partition the amounts, rank each range independently and offset it by the row count of the preceding ranges.
Group columns and amounts must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    monotonically_increasing_id,
    rank,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from wagemill.functions.money import or_zero
from wagemill.operators.frames import broadcast_if_small, checkpoint
from wagemill.operators.skew import MAX_HOT_KEYS, ROWS_PER_SALT, salt

# Block widths in bits, innermost first. A money block spans 2**16 = 65,536 cents.
MONEY_BLOCKS = (16,)
ID_BLOCKS = (21, 21)
# Sample one in this many rows to detect hot keys. Sampling affects only the partitioning, never the ranks.
_SAMPLE_STEP = 64


def to_cents(amount_col: str) -> Column:
    """Convert an amount to integer cents. The result is non-nullable, so no null filters are added to the plan."""
    return or_zero((col(amount_col) * 100).cast("long"))


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    position: Column,
    weight_col: str,
    block_bits: Sequence[int] = (),
) -> DataFrame:
    """Add `below`, the group's cumulative weight at smaller integer positions, and `size`, its total weight.

    Without `block_bits`, each group is a single window partition, which is only suitable for groups known to be small.
    """

    def sum_preceding(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy("_position")
        return or_zero(
            F.sum(weight_col).over(window.rangeBetween(Window.unboundedPreceding, -1))
        )

    positioned = df.withColumn("_position", position)
    if not block_bits:
        total_weight = F.sum(weight_col).over(Window.partitionBy(*group_cols))
        return positioned.select(
            *df.columns,
            sum_preceding(*group_cols).alias("below"),
            total_weight.alias("size"),
        )

    block_col = f"_block{len(block_bits)}"
    positioned = positioned.withColumn(
        block_col, shiftright("_position", block_bits[0])
    )
    block_weights = positioned.groupBy(*group_cols, block_col).agg(
        F.sum(weight_col).alias(weight_col)
    )
    offsets = with_running_total(
        block_weights, group_cols, col(block_col), weight_col, block_bits[1:]
    )
    return (
        positioned.withColumn("_within", sum_preceding(*group_cols, block_col))
        .join(offsets.drop(weight_col), [*group_cols, block_col])
        .select(*df.columns, (col("below") + col("_within")).alias("below"), "size")
    )


def compute_value_ranks(
    rows: DataFrame, amount_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the distribution of `amount_col`, with one row per group and distinct `value`.

    `ties` counts the rows with that value, `below` the rows with a smaller value, and `size` all rows in the group.
    """
    counts = rows.groupBy(*group_cols, col(amount_col).alias("value")).agg(
        count("*").alias("ties")
    )
    return with_running_total(
        counts, group_cols, to_cents("value"), "ties", MONEY_BLOCKS
    )


class Ranking:
    """Sorts rows by group and ascending value in a single shuffle, and derives ranks from the sort order.

    Tied rows stay in one partition and take the position of the first tied row. Only hot values are split across
    partitions by `spread_by`, and their position comes from the small offsets table. The input is scanned three
    times, so checkpoint it if it is expensive to compute.
    """

    def __init__(
        self,
        rows: DataFrame,
        value: Column,
        group_cols: Sequence[str] = (),
        spread_by: str = "fact_id",
    ):
        self._columns = rows.columns
        self._group = list(group_cols)
        keyed = rows.withColumn("_value", value).withColumn(
            "_key", xxhash64(*group_cols, "_value")
        )
        counts = (
            keyed.filter(xxhash64(spread_by) % _SAMPLE_STEP == 0)
            .groupBy("_key")
            .agg(count("*").alias("_seen"))
        )
        hot_keys = (
            counts.filter(col("_seen") * _SAMPLE_STEP > ROWS_PER_SALT)
            .orderBy(desc("_seen"), "_key")
            .limit(MAX_HOT_KEYS)
        )
        is_hot = isnotnull("_seen")
        sort_cols = [*group_cols, "_value", "_spread"]
        sorted_rows = (
            keyed.join(broadcast(hot_keys), "_key", "left")
            .withColumn("_spread", when(is_hot, col(spread_by)))
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols, spread_by)
            .withColumns(
                {"_task": spark_partition_id(), "_place": monotonically_increasing_id()}
            )
        )
        first_tie = (
            F.min("_place").over(Window.partitionBy(*sort_cols)).alias("_first_tie")
        )
        hot_value = struct(when(is_hot, col("_value"))).alias("_hot")
        self._sorted = checkpoint(
            sorted_rows.select(*rows.columns, "_task", "_place", first_tie, hot_value)
        )

    def in_order(self) -> DataFrame:
        return self._sorted.select(*self._columns)

    def with_standing(self) -> DataFrame:
        """Add `below`, the number of rows in the group with a smaller value, and `size`, the group's row count."""
        keys = ["_task", *self._group, "_hot"]
        group_window = Window.partitionBy(*self._group)
        stats = self._sorted.groupBy(*keys).agg(
            count("*").alias("rows"), F.min("_place").alias("first")
        )
        task_window = Window.orderBy("_task")
        preceding_rows = or_zero(
            F.sum("rows").over(task_window.rangeBetween(Window.unboundedPreceding, -1))
        )
        stats = stats.withColumn(
            "shift",
            preceding_rows - F.min("first").over(task_window.rangeBetween(0, 0)),
        )
        start = F.min(col("first") + col("shift"))
        below_hot = start.over(Window.partitionBy(*self._group, "_hot")) - start.over(
            group_window
        )
        offsets = stats.select(
            *keys,
            when(isnotnull("_hot.col1"), below_hot).alias("_below_hot"),
            (col("shift") - start.over(group_window)).alias("_shift"),
            F.sum("rows").over(group_window).alias("size"),
        )
        below = coalesce("_below_hot", col("_first_tie") + col("_shift")).alias("below")
        return self._sorted.join(broadcast_if_small(offsets), keys).select(
            *self._columns, below, "size"
        )

    def with_rank(self, rank_col: str) -> DataFrame:
        """Add a 1-based rank column. Tied rows get the same rank."""
        return self.with_standing().select(
            *self._columns, (col("below") + 1).alias(rank_col)
        )


def with_pay_rank(
    rows: DataFrame,
    amount_col: str,
    group_cols: Sequence[str] = (),
    spread_by: str = "fact_id",
) -> DataFrame:
    """Add `pay_rank`: 1 plus the number of rows in the group with a larger amount."""
    return Ranking(rows, -col(amount_col), group_cols, spread_by).with_rank("pay_rank")


def top_k_per_group(
    rows: DataFrame,
    amount_col: str,
    group_cols: Sequence[str],
    k: int,
    spread_by: str = "fact_id",
) -> DataFrame:
    """Return the rows whose `pay_rank` within their group is at most `k`, including all ties.

    A row in its group's top `k` is also in the top `k` of any subset that contains it. Groups are bucketed by
    input partition, so each task shuffles only its local top `k`, and the final window sees at most `k`
    distinct amounts per bucket and salt, regardless of the number of ties.
    """
    local_window = Window.partitionBy(*group_cols, "_share").orderBy(desc(amount_col))
    candidates = checkpoint(
        rows.withColumn("_share", salt(spark_partition_id()))
        .withColumn("_rank", rank().over(local_window))
        .filter(col("_rank") <= k)
        .select(*rows.columns, salt(spread_by).alias("_salt"))
    )
    group_window = Window.partitionBy(*group_cols).orderBy(desc(amount_col))
    n_larger = F.sum("count").over(group_window) - F.sum("count").over(
        group_window.rangeBetween(0, 0)
    )
    join_keys = [*group_cols, amount_col, "_salt"]
    ranks = candidates.groupBy(*join_keys).count().withColumn("pay_rank", n_larger + 1)
    return candidates.join(ranks.filter(col("pay_rank") <= k), join_keys).select(
        *rows.columns, "pay_rank"
    )
