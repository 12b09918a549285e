"""Reports on the weakness types (CWEs) of exploited vulnerabilities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchfirst.functions.parsing import strip_white_space
from patchfirst.operators.lookup import lookup_join
from patchfirst.operators.shaping import repartition_for_compute
from patchfirst.plans import gold
from patchfirst.runtime.scratch import materialize

_ITEMS_PER_BLOCK = 64


def normalize_weakness_ids() -> Column:
    """Trim and deduplicate an entry's CWE IDs, dropping empty values and preserving order."""
    return F.array_distinct(F.array_remove(F.transform("cwes", strip_white_space), ""))


def summarize_weaknesses(entries: DataFrame) -> DataFrame:
    """Aggregate entries by CWE. Entries with no CWE are grouped under a null ``cwe``."""
    return (
        entries.withColumn("cwe", F.explode_outer(normalize_weakness_ids()))
        .groupBy("cwe")
        .agg(
            F.count("*").alias("entry_count"),
            F.count_distinct("vendor_project").alias("vendor_count"),
            F.count_if("known_ransomware_use").alias("ransomware_count"),
            F.avg("epss_score").alias("avg_epss_score"),
            gold.most_urgent_id().alias("top_cve_id"),
        )
    )


def compute_co_occurrence(catalog: DataFrame) -> DataFrame:
    """Compute the count and lift of each pair of CWEs that occur in the same entry.

    To avoid a self-join, pairs are generated once per distinct CWE set and weighted by its entry
    count. Every generated pair appears in the result.
    """
    cwe_sets = materialize(
        catalog.groupBy(F.array_sort(normalize_weakness_ids()).alias("cwes"))
        .agg(F.count("*").alias("entries"))
        .filter(F.size("cwes") > 0)
    )
    counts = materialize(
        cwe_sets.select(F.explode("cwes").alias("cwe"), "entries")
        .groupBy("cwe")
        .agg(F.sum("entries"))
    )
    pair_count = F.sum("entries").alias("pair_count")
    pairs = explode_cwe_pairs(cwe_sets).groupBy("cwe_a", "cwe_b").agg(pair_count)
    for side in "ab":
        pairs = lookup_join(
            pairs, counts.toDF(f"cwe_{side}", f"count_{side}"), [f"cwe_{side}"]
        )
    total_count = cwe_sets.agg(F.sum("entries").cast("double")).scalar()
    lift = (
        F.col("pair_count")
        * total_count
        / (F.col("count_a").cast("double") * F.col("count_b"))
    )
    return pairs.select(
        "cwe_a", "cwe_b", "pair_count", "count_a", "count_b", lift.alias("lift")
    )


def explode_cwe_pairs(cwe_sets: DataFrame) -> DataFrame:
    """Explode ``cwes`` into pairwise combinations, spreading long arrays across tasks in blocks."""
    block_starts = F.sequence(F.lit(1), F.size("cwes"), F.lit(_ITEMS_PER_BLOCK))
    suffixes = cwe_sets.withColumn("start", F.explode(block_starts)).select(
        F.slice("cwes", F.col("start"), F.size("cwes")).alias("cwes"), "entries"
    )
    remaining_cwes = F.slice("cwes", F.col("index") + 2, F.size("cwes"))
    return (
        repartition_for_compute(suffixes, "cwes")
        .select(
            "*",
            F.posexplode(F.slice("cwes", 1, _ITEMS_PER_BLOCK)).alias("index", "cwe_a"),
        )
        .select("cwe_a", F.explode(remaining_cwes).alias("cwe_b"), "entries")
    )
