"""Iterative removal of box plot (IQR) outliers across all groups at once."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wagemill.functions.money import safe_divide
from wagemill.operators.frames import (
    broadcast_if_small,
    broadcast_if_within_limit,
    checkpoint,
    checkpoint_and_measure,
    size_in_bytes,
    union_all,
)
from wagemill.operators.quantiles import (
    fences,
    inside_fences,
    midpoint_position,
    quantile_columns,
)
from wagemill.operators.ranking import compute_value_ranks


def trim_outliers(df: DataFrame, amount_col: str, keys: Sequence[str]) -> DataFrame:
    """Trim each group until no value is outside its recomputed IQR fences, then summarize the remaining values.

    Distinct values are ranked once and the input is never rescanned. The remaining values always form a
    contiguous rank range of length `kept` beginning at `start`, so each iteration only updates its bounds.
    `rounds` counts the iterations that changed them.
    """
    keys = list(keys)
    ranks = checkpoint(compute_value_ranks(df, amount_col, keys))
    in_range = (col("below") - col("start")).between(0, col("kept") - 1)
    relative_ranks = {"below": col("below") - col("start"), "size": col("kept")}
    quartiles = quantile_columns({"q1": 0.25, "q3": 0.75}, midpoint_position)
    fence_cols = fences()
    range_aggs = [F.min("below").alias("start"), F.sum("ties").alias("kept")]

    ranges = ranks.groupBy(*keys).agg(*range_aggs, lit(True).alias("moved"))
    converged = []
    for iteration in count(-1):
        ranges, metrics = checkpoint_and_measure(
            ranges, F.max("moved").alias("moved"), size_in_bytes(ranges)
        )
        converged.append(
            ranges.filter("NOT moved").withColumn("rounds", lit(iteration))
        )
        if not metrics["moved"]:
            return _summarize_trimming(
                ranks.join(broadcast_if_small(union_all(converged)), keys).filter(
                    in_range
                ),
                keys,
            )
        remaining = ranks.join(
            broadcast_if_within_limit(ranges.filter("moved"), metrics["bytes"]), keys
        ).filter(in_range)
        box_stats = (
            remaining.withColumns(relative_ranks)
            .groupBy(*keys, "start", "kept")
            .agg(*quartiles)
            .withColumns(fence_cols)
        )
        ranges = (
            ranks.join(broadcast_if_within_limit(box_stats, 2 * metrics["bytes"]), keys)
            .filter(in_range & inside_fences("value"))
            .groupBy(*keys)
            .agg(*range_aggs, (F.sum("ties") < F.max("kept")).alias("moved"))
        )


def _summarize_trimming(remaining: DataFrame, keys: Sequence[str]) -> DataFrame:
    return remaining.groupBy(*keys, "rounds").agg(
        F.sum("ties").alias("rows_kept"),
        (F.max("size") - F.sum("ties")).alias("rows_removed"),
        F.min("value").alias("min_kept"),
        F.max("value").alias("max_kept"),
        safe_divide(F.sum(col("value") * col("ties")), F.sum("ties")).alias("avg_kept"),
    )
