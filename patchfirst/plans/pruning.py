"""Prune raw records that cannot affect the result at scan time, before any sort or shuffle.

Each filter broadcasts a set of ids. If that set is too large it keeps all records, so results
never depend on the pruning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchfirst.functions.parsing import normalize_cve_id
from patchfirst.operators.lookup import could_broadcast, fits_broadcast
from patchfirst.operators.shaping import evaluate_once, is_small
from patchfirst.plans.feeds import Feed
from patchfirst.runtime.scratch import materialize

_MIN_ROWS = 10_000_000


def should_prune(scan: DataFrame) -> bool:
    """Return whether a Parquet scan has enough rows to justify the extra jobs pruning requires."""
    return not is_small(scan) and scan.count() >= _MIN_ROWS


def filter_by_cve_ids(feed: Feed, raw_df: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter raw records to the ``cve_id`` values in ``ids``, which must be cheap to read twice."""
    ids = ids.select("cve_id")
    if not fits_broadcast(ids):
        return raw_df
    return (
        _with_cve_id(feed, raw_df)
        .join(F.broadcast(ids), "cve_id", "left_semi")
        .drop("cve_id")
    )


def prune_superseded_records(feed: Feed, scan: DataFrame) -> DataFrame:
    """Keep the latest dump, plus at least the latest records of the few ids missing from it."""
    (recency_field,) = (field for field in feed.fields if field.name == feed.recency[0])
    dump = F.col(recency_field.source)
    time = recency_field.convert(dump) if recency_field.convert else dump
    latest_dump = scan.select(dump).distinct().agg(F.max_by(dump, time)).scalar()
    current_ids = _with_cve_id(feed, scan.filter(dump == latest_dump)).select(
        "cve_id", dump.alias("newest")
    )
    # An approximate count avoids shuffling the ids when there are far too many to broadcast.
    if not could_broadcast(
        current_ids.agg(F.approx_count_distinct("cve_id")).first()[0], fields=2
    ):
        return _filter_to_latest_dumps(feed, scan, dump, time)
    current_ids = materialize(current_ids.distinct())
    if not fits_broadcast(current_ids):
        return _filter_to_latest_dumps(feed, scan, dump, time)
    joined = _with_cve_id(feed, scan).join(F.broadcast(current_ids), "cve_id", "left")
    return joined.filter(F.isnull("newest") | (dump == F.col("newest"))).drop(
        *current_ids.columns
    )


def _filter_to_latest_dumps(
    feed: Feed, scan: DataFrame, dump: Column, time: Column
) -> DataFrame:
    """Keep each id's records from its last dump by broadcasting ids missing from the latest dump.

    Only ids and times are shuffled. Broadcasting hashes is safe: a collision only keeps extra rows.
    """
    latest_time = scan.select(dump).distinct().agg(F.max(time)).scalar()
    keyed_df = evaluate_once(scan, {"cve_id": feed.normalized_id, "time": time})
    is_latest = F.col("time").eqNullSafe(latest_time)
    key_hash = F.xxhash64("cve_id", "time")
    last_seen = keyed_df.groupBy("cve_id").agg(F.max("time").alias("time"))
    missing_hashes = materialize(
        last_seen.filter(~is_latest).select(key_hash.alias("mark")).distinct()
    )
    if not fits_broadcast(missing_hashes):
        return scan
    joined = keyed_df.join(
        F.broadcast(missing_hashes), key_hash == F.col("mark"), "left"
    )
    return joined.filter(is_latest | F.isnotnull("mark")).select(*scan.columns)


def _with_cve_id(feed: Feed, raw_df: DataFrame) -> DataFrame:
    return evaluate_once(raw_df, {"cve_id": normalize_cve_id(F.col(feed.raw_id))})
