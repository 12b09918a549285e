"""Audits that trace raw records through the pipeline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchfirst.functions.dates import utc_date
from patchfirst.functions.hashing import short_key
from patchfirst.functions.parsing import normalize_cve_id
from patchfirst.operators.crowds import reduce_in_one_shuffle
from patchfirst.operators.latest import latest_per_key
from patchfirst.operators.rules import passes
from patchfirst.operators.shaping import evaluate_once
from patchfirst.plans import gold
from patchfirst.plans.feeds import KEV, VALID_CVE_ID, Feed
from patchfirst.runtime.scratch import materialize


def count_id_variants(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Return each distinct raw ID with its normalized CVE ID and record count."""
    return (
        raw_df.groupBy(F.col(feed.raw_id).alias("raw_id"))
        .agg(F.count("*").alias("record_count"))
        .withColumn("cve_id", normalize_cve_id(F.col("raw_id")))
        .select(
            "raw_id", "cve_id", passes([VALID_CVE_ID]).alias("is_valid"), "record_count"
        )
    )


def find_key_conflicts(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Find CVE IDs with conflicting raw values in one file, where recency cannot break the tie."""
    value_cols = [name for name in feed.files.fields if name != feed.raw_id]
    return (
        evaluate_once(raw_df, {"cve_id": normalize_cve_id(F.col(feed.raw_id))})
        .filter(F.col("cve_id").isNotNull())
        .groupBy("source_file", "cve_id", *value_cols)
        .count()
        .groupBy("source_file", "cve_id")
        .agg(F.sum("count").alias("record_count"), F.count("*").alias("variant_count"))
        .filter(F.col("variant_count") > 1)
    )


def find_duplicate_loads(raw_df: DataFrame) -> DataFrame:
    """Find files ingested more than once and count the extra records from the reloads."""
    first_load_count = F.min_by("count", "ingested_at")
    return (
        raw_df.groupBy("source_file", "ingested_at")
        .count()
        .groupBy("source_file")
        .agg(
            F.count("*").alias("load_count"),
            F.min("ingested_at").alias("first_loaded_at"),
            F.max("ingested_at").alias("last_loaded_at"),
            F.sum("count").alias("record_count"),
            (F.sum("count") - first_load_count).alias("surplus_count"),
        )
        .filter(F.col("load_count") > 1)
    )


def count_new_records_per_file(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Count each file's distinct records and how many of them appear in no earlier file.

    Records are equal if they have the same ID and raw values. An EPSS file with no new records is
    a stale copy with a new date; a KEV file with only new records indicates a format change.
    """
    value_cols = [name for name in feed.files.fields if name != feed.raw_id]
    key_cols = ["cve_id", "content"]

    def fingerprint_records(df: DataFrame) -> DataFrame:
        return df.select(
            feed.normalized_id.alias("cve_id"),
            short_key(F.to_json(F.array(*value_cols))).alias("content"),
            "source_file",
            F.col("file_modified_at").alias("stated_at"),
        )

    def deduplicate_per_file(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_cols, "source_file").agg(
            F.min("stated_at").alias("stated_at")
        )

    # After deduplication, each window partition has at most one row per file.
    # CVE IDs share a prefix and sort slowly, so the partition key starts with a hash.
    record_window = Window.partitionBy(F.hash(*key_cols), *key_cols).orderBy(
        "stated_at", "source_file"
    )
    distinct_count = F.count("*")
    new_count = F.count_if("is_new")
    return (
        reduce_in_one_shuffle(
            raw_df,
            feed.normalized_id,
            fingerprint_records,
            deduplicate_per_file,
            key_cols,
        )
        .withColumn("is_new", F.row_number().over(record_window) == 1)
        .groupBy("source_file")
        .agg(
            distinct_count.alias("distinct_count"),
            new_count.alias("new_count"),
            (new_count / distinct_count).alias("new_share"),
        )
    )


def reconcile_files(raw_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Count the valid, quarantined and superseded records in each file.

    ``latest_df`` contains the latest record per CVE with its ``is_valid`` flag.
    """
    latest_status_df = latest_df.select("source_file", "is_valid")
    # After the union, is_valid is null only for raw records, so one aggregation counts both inputs.
    raw_count = F.count_if(F.isnull("is_valid"))
    return (
        latest_status_df.unionByName(
            raw_df.select("source_file"), allowMissingColumns=True
        )
        .groupBy("source_file")
        .agg(
            raw_count.alias("raw_rows"),
            F.count_if("is_valid").alias("valid_rows"),
            F.count_if(~F.col("is_valid")).alias("quarantined_rows"),
            (raw_count - F.count("is_valid")).alias("superseded_rows"),
        )
    )


def get_latest_valid_records(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Return the latest typed record that passes the drop rules for each CVE that has one.

    ``is_masked`` is true if a newer invalid record exists. ``newest_file`` is the source of the
    CVE's latest record, valid or not, and ``good_record_count`` counts its valid records.
    """
    typed_df = feed.with_values(feed.with_keys(raw_df), keep=feed.precedence)
    latest_record = F.max(F.struct(*feed.precedence, "is_valid"))
    return latest_per_key(
        evaluate_once(typed_df, {"is_valid": feed.is_valid}),
        ["cve_id"],
        ["is_valid", *feed.precedence],
        is_masked=~latest_record["is_valid"],
        newest_file=latest_record["source_file"],
        good_record_count=F.count_if("is_valid"),
    ).filter("is_valid")


def find_masked_records(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Find CVEs whose latest record is invalid, with their latest valid record as a fallback."""
    is_kev = feed.name == KEV.name
    fallback_date = F.col("date_added" if is_kev else "score_date")
    fallback_score = F.lit(None).cast("double") if is_kev else F.col("epss_score")
    masked_df = get_latest_valid_records(feed.only("source_file"), raw_df).filter(
        "is_masked"
    )
    return masked_df.select(
        "cve_id",
        F.col("newest_file").alias("bad_source_file"),
        "good_record_count",
        F.col("source_file").alias("good_source_file"),
        fallback_date.alias("good_date"),
        fallback_score.alias("good_score"),
    )


def build_fallback_ranking(
    valid_entries_df: DataFrame, valid_scores_df: DataFrame
) -> DataFrame:
    """Build the risk ranking from ``get_latest_valid_records`` for both feeds, masked or not.

    A typo in its latest record does not make an exploited vulnerability less urgent. This shows
    what the published ranking omits or ranks last until the quarantined records are resolved.
    """
    entries_df = valid_entries_df.selectExpr(
        "cve_id", "vendor_project", "date_added", "is_masked AS entry_is_fallback"
    )
    scores_df = valid_scores_df.selectExpr(
        "cve_id", "epss_score", "score_date AS epss_score_date", "is_masked"
    )
    return gold.with_risk_rank(entries_df.join(scores_df, "cve_id", "left")).selectExpr(
        "risk_rank",
        "cve_id",
        "vendor_project",
        "date_added",
        "epss_score",
        "epss_score_date",
        "entry_is_fallback",
        "is_masked IS TRUE AS score_is_fallback",
    )


def find_coverage_gaps(
    catalog_df: DataFrame, latest_scores_df: DataFrame, kev_raw_df: DataFrame
) -> DataFrame:
    """Return one row per ranked entry and type of missing or stale data.

    ``latest_scores_df`` contains the latest score record per CVE with its ``is_valid`` flag.
    """
    scores_df = materialize(latest_scores_df.withColumnRenamed("is_valid", "is_scored"))
    valid_score = F.when(F.col("is_scored"), F.col("epss_score"))
    ranked_df = gold.with_risk_rank(
        catalog_df.join(scores_df, "cve_id", "left").withColumn(
            "epss_score", valid_score
        )
    ).withColumns(
        {
            "newest_dump": kev_raw_df.agg(F.max("file_modified_at")).scalar(),
            "newest_day": scores_df.filter("is_scored")
            .agg(F.max("score_date"))
            .scalar(),
        }
    )

    def build_gap(name: str, days_behind: Column | None = None) -> Column:
        days = F.lit(days_behind).cast("int")
        return F.struct(F.lit(name).alias("gap"), days.alias("days_behind"))

    last_seen_at = F.col("file_modified_at")
    latest_snapshot_at = F.col("newest_dump")
    score_age = F.datediff("newest_day", "score_date")
    catalog_gap = F.when(
        last_seen_at < latest_snapshot_at,
        build_gap(
            "not_in_newest_catalog",
            F.datediff(utc_date(latest_snapshot_at), utc_date(last_seen_at)),
        ),
    )
    score_gap = (
        F.when(F.isnull("is_scored"), build_gap("never_scored"))
        .when(~F.col("is_scored"), build_gap("score_quarantined"))
        .when(F.isnull("score_date"), build_gap("score_undated"))
        .when(score_age > 0, build_gap("score_stale", score_age))
    )
    gaps_df = ranked_df.select(
        "*", F.inline(F.array_compact(F.array(catalog_gap, score_gap)))
    )
    return gaps_df.select("cve_id", "gap", "risk_rank", "vendor_project", "days_behind")
