"""Link strings at edit distance one without pairwise comparison."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patchfirst.functions.hashing import digest
from patchfirst.operators.shaping import repartition_for_compute

BLOCK_LENGTH = 128


def find_single_edit_links(df: DataFrame, column: str) -> DataFrame:
    """Return edges (``a``, ``b``) between the digests of strings that differ by one code point.

    Each string is split at every code point and every gap to form (prefix, suffix) match keys. Two
    distinct strings share a key if and only if they differ by one insertion, deletion or
    substitution. Strings sharing a key are linked to the smallest digest among them, which gives
    the same connected components as linking all pairs. They differ at a single position, so the
    alphabet size bounds the group size.

    Keys are hashed by block: the text outside a block once, and only the block for each split.
    """
    text = F.col(column)
    block_index = F.col("block")
    block_text = F.col("piece")
    # A split at a gap omits nothing; a split at a code point omits that code point.
    num_omitted = F.col("left_out")
    offset = F.col("at")
    block_start = block_index * BLOCK_LENGTH + 1
    outside_text = F.concat(
        F.left(text, block_start - 1),
        F.substr(text, block_start + BLOCK_LENGTH + num_omitted),
    )
    last_block = F.floor(F.length(text) / BLOCK_LENGTH)
    blocks = (
        df.select(text, digest(text).alias("a"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), last_block)))
        .withColumn("left_out", F.explode(F.lit([0, 1])))
        .select(
            "a",
            num_omitted,
            F.sha2(F.concat_ws(":", block_index, outside_text), 256).alias("outside"),
            F.substr(text, block_start, BLOCK_LENGTH + num_omitted).alias("piece"),
        )
        .filter(F.length(block_text) >= num_omitted)
    )
    max_offset = F.least(F.length(block_text) - num_omitted, F.lit(BLOCK_LENGTH - 1))
    match_key = F.concat_ws(
        ":",
        "outside",
        offset,
        F.left(block_text, offset),
        F.substr(block_text, offset + num_omitted + 1),
    )
    return (
        repartition_for_compute(blocks, "a", "outside")
        .withColumn("at", F.explode(F.sequence(F.lit(0), max_offset)))
        .select("a", digest(match_key).alias("cut"))
        .select("a", F.min("a").over(Window.partitionBy("cut")).alias("b"))
        .filter(F.col("a") != F.col("b"))
    )
