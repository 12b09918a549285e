"""Exploit chains: catalog entries whose notes refer to one another."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchfirst.functions.parsing import CVE_ID_PATTERN
from patchfirst.operators.graph import find_nearest_origins, with_component
from patchfirst.operators.lookup import lookup_join
from patchfirst.plans import gold
from patchfirst.runtime.scratch import materialize
from patchfirst.runtime.threads import run_concurrently


def extract_note_edges(catalog: DataFrame) -> DataFrame:
    """Return one undirected edge (``a``, ``b``) per entry pair linked by a mention in the notes."""
    mentioned_ids = F.regexp_extract_all("notes", F.lit(f"(?i){CVE_ID_PATTERN}"), 0)
    mentions = catalog.select(
        "cve_id", F.explode(mentioned_ids).alias("named")
    ).withColumn("named", F.upper("named"))
    return (
        lookup_join(mentions, catalog.selectExpr("cve_id AS named"), ["named"])
        .filter(F.col("cve_id") != F.col("named"))
        .select(
            F.least("cve_id", "named").alias("a"),
            F.greatest("cve_id", "named").alias("b"),
        )
        .distinct()
    )


def group_related_entries(catalog: DataFrame, scores: DataFrame) -> DataFrame:
    """Return each entry's connected component, with the component's size and best risk rank."""
    catalog = materialize(catalog.select("cve_id", "date_added", "notes"))

    def find_components() -> DataFrame:
        edges = materialize(extract_note_edges(catalog))
        endpoints = edges.select(F.explode(F.array("a", "b")).alias("cve_id"))
        degrees = endpoints.groupBy("cve_id").agg(F.count("*").alias("link_count"))
        return with_component(degrees, "cve_id", edges, "group_id")

    components, ranking = run_concurrently(
        catalog.sparkSession,
        find_components,
        lambda: gold.with_risk_rank(gold.with_scores(catalog.drop("notes"), scores)),
    )
    members = materialize(
        ranking.join(components, "cve_id", "left").select(
            "cve_id",
            "risk_rank",
            F.coalesce("group_id", "cve_id").alias("group_id"),
            F.coalesce("link_count", F.lit(0)).alias("link_count"),
        )
    )
    group_stats = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.min("risk_rank").alias("group_best_rank")
    )
    return lookup_join(members, materialize(group_stats), ["group_id"]).select(
        "cve_id", "group_id", "group_size", "link_count", "group_best_rank"
    )


def compute_ransomware_distances(catalog: DataFrame) -> DataFrame:
    """Return each entry's nearest ransomware CVE and the hop count, or nulls if no path exists."""
    catalog = materialize(catalog.select("cve_id", "known_ransomware_use", "notes"))
    ransomware_cves = catalog.filter("known_ransomware_use").select("cve_id")
    distances = find_nearest_origins(
        extract_note_edges(catalog), ransomware_cves
    ).selectExpr(
        "node AS cve_id", "int(hops) AS hops", "origin AS nearest_ransomware_cve"
    )
    return catalog.select("cve_id").join(distances, "cve_id", "left")
