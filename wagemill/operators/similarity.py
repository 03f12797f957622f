"""Find all string pairs at edit distance 1 without an all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    least,
    length,
    lit,
    overlay,
    posexplode,
    sequence,
    split,
    xxhash64,
)

from wagemill.operators.frames import checkpoint
from wagemill.operators.skew import salt_hot_keys
from wagemill.session import get_shuffle_partitions

# Must be even so that no segment spans the midpoint of a string.
_SEGMENTS = 4
# Maximum length of the prefix or suffix used as a shuffle key. Does not affect the final results.
_END_LETTERS = 6


def _explode_blocking_keys(
    df: DataFrame, text_col: str, block: Sequence[str]
) -> DataFrame:
    """Emit one row per blocking key (`outline`), a hash of the text before and after a `segment`.

    A single edit affects only one segment of the longer string, so matching strings share a blocking key.
    Keys are generated for each string as both the longer and the shorter side of a pair.
    """
    start, end = (
        expr(f"INT(longer * {boundary} DIV {_SEGMENTS})")
        for boundary in ("segment", "(segment + 1)")
    )
    key = xxhash64(
        *block,
        "longer",
        "segment",
        F.left(text_col, start),
        F.right(text_col, col("longer") - end),
    )
    return (
        df.withColumn("longer", explode(array(length(text_col), length(text_col) + 1)))
        .withColumn("segment", explode(lit(list(range(_SEGMENTS)))))
        .withColumn("outline", key)
    )


def prefilter_by_prefix_suffix(
    df: DataFrame, text_col: str, block: Sequence[str]
) -> DataFrame:
    """Drop each `id` whose string cannot be within edit distance 1 of another string in its block.

    An edit in one half of a string leaves the opposite prefix or suffix unchanged. Each string is therefore
    shuffled once per affix instead of once per blocking key, and the keys are compared within each partition.
    Strings whose affix is a hot key are all kept, so they need not be compared in a single task.
    """
    # An affix must not extend past the midpoint of the longer string, which may be either side of the pair.
    length_bounds = [
        least(floor((length(text_col) + extra) / 2), lit(_END_LETTERS))
        for extra in (0, 1)
    ]
    hashes = [
        xxhash64(*block, half, fn(text_col, "reach"))
        for half, fn in ((lit(0), F.right), (lit(1), F.left))
    ]
    affixes = df.withColumn("reach", explode(sequence(*length_bounds))).select(
        "id", text_col, posexplode(array(*hashes)).alias("edited_half", "end")
    )
    salted = salt_hot_keys(affixes, ["end"], spread_by="id").repartition(
        get_shuffle_partitions(df.sparkSession), "end", "part"
    )
    candidate_ids = (
        _explode_blocking_keys(salted, text_col, block=[])
        .filter(f"2 * segment DIV {_SEGMENTS} = edited_half")
        .withColumn(
            "texts", count("*").over(Window.partitionBy("outline", "end", "part"))
        )
        .filter("texts > 1 OR part IS NOT NULL")
        .select(col("id").alias("kept_id"))
    )
    return df.join(candidate_ids, col("id").eqNullSafe(col("kept_id")), "left_semi")


def _prefilter_by_blocking_keys(
    spellings: DataFrame, text_col: str, block: Sequence[str]
) -> DataFrame:
    """Drop strings that share no blocking key with another string, even if their prefix or suffix is common."""
    unmatched = (
        _explode_blocking_keys(spellings, text_col, block)
        .groupBy("outline")
        .agg(count("*").alias("texts"), F.min("spelling").alias("spelling"))
        .filter("texts = 1")
        .groupBy("spelling")
        .count()
        .filter(col("count") == 2 * _SEGMENTS)
    )
    return spellings.join(unmatched, "spelling", "left_anti")


def _build_edit_signatures(
    spellings: DataFrame, text_col: str, block: Sequence[str]
) -> DataFrame:
    """Hash each string three ways per position: `whole`, with that character `masked`, and with it `deleted`.

    Uses Zobrist hashing (Zobrist, 1970): a string's hash is the XOR of its (character, position) hashes.
    Every variant is derived from cumulative XORs, so the cost is linear in the string length.
    """
    pos = col("place")
    chars = spellings.repartition(
        get_shuffle_partitions(spellings.sparkSession), "spelling"
    ).select(
        "spelling",
        xxhash64(*block).alias("block"),
        posexplode(split(text_col, "")).alias("place", "letter"),
    )
    char_hash = xxhash64("letter", pos)
    shifted_hash = xxhash64("letter", pos - 1)
    hashed = chars.select(
        "spelling",
        "block",
        pos,
        char_hash.alias("here"),
        char_hash.bitwiseXOR(shifted_hash).alias("move"),
    )

    desc_window = Window.partitionBy("spelling").orderBy(pos.desc())
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    suffix_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    with_xors = hashed.withColumns(
        {
            "whole": bit_xor("here").over(full_window).bitwiseXOR(col("block")),
            "close_gap": coalesce(bit_xor("move").over(suffix_window), lit(0)),
        }
    )
    masked = col("whole").bitwiseXOR(col("here"))
    return with_xors.select(
        "spelling",
        pos,
        "whole",
        masked.alias("masked"),
        masked.bitwiseXOR(col("close_gap")).alias("deleted"),
    )


def find_one_edit_pairs(
    spellings: DataFrame, text_col: str, block: Sequence[str]
) -> DataFrame:
    """Return pairs (`a`, `b`) of `spelling` ids in the same block whose strings differ by exactly one code point.

    Strings must be non-empty and distinct within a block. For a substitution the `masked` hashes match; for an
    insertion one string's `deleted` hash matches the other's `whole` hash. The join therefore produces only true
    matches regardless of block size. A final string comparison rules out hash collisions.
    """
    spellings = checkpoint(
        _prefilter_by_blocking_keys(
            spellings.select("spelling", text_col, *block), text_col, block
        )
    )
    signatures = _build_edit_signatures(spellings, text_col, block)
    left = signatures.selectExpr(
        "spelling AS a",
        "place",
        "posexplode(array(masked, deleted)) AS (shorter, hash)",
    )
    right = signatures.selectExpr(
        "spelling AS b",
        "posexplode(array(masked, IF(place = 0, whole, NULL))) AS (shorter, hash)",
    )
    # Spark estimates the size of exploded rows from their source and would broadcast them without the hint.
    matches = left.join(right.hint("merge"), ["hash", "shorter"]).filter(
        "shorter = 1 OR a < b"
    )
    pairs = matches.groupBy("a", "b").agg(F.min("place").alias("place"))
    for side in "ab":
        pairs = pairs.join(
            spellings.select(
                col("spelling").alias(side), col(text_col).alias(f"text_{side}")
            ),
            side,
        )
    rest_a, rest_b = (
        overlay(f"text_{side}", lit(""), col("place") + 1, lit(1)) for side in "ab"
    )
    return pairs.filter((rest_a == rest_b) | (rest_a == col("text_b"))).select("a", "b")
