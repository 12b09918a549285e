"""CLI command handlers. Each returns a DataFrame for the caller to print or write."""

from argparse import Namespace
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patchfirst.cli.parameters import parse_parameters
from patchfirst.datasets import is_lakehouse
from patchfirst.functions.dates import to_utc_date
from patchfirst.history.refresh import HISTORIES, refresh_histories
from patchfirst.plans import gold, repair, tables
from patchfirst.plans.feeds import EPSS, KEV, Feed
from patchfirst.plans.refresh import get_published_tables, run_refresh
from patchfirst.quality import landing as landing_audits
from patchfirst.registry import discover_queries
from patchfirst.sinks import governance
from patchfirst.sinks.lakehouse import Lakehouse
from patchfirst.sources.files import Folder
from patchfirst.sources.landing import list_everything
from patchfirst.streaming import current, ledgers
from patchfirst.streaming.ingest import refresh_incrementally
from patchfirst.streaming.runner import read_raw_stream

AUDITS: dict[str, Callable[[Folder], DataFrame]] = {
    "files": lambda landing: landing_audits.file_manifest(
        landing, list_everything(landing)
    ),
    "layouts": landing_audits.layout_drift,
    "preambles": landing_audits.score_preambles,
}

METADATA_REPORTS: dict[str, Callable[[Lakehouse], DataFrame]] = {
    "schemas": Lakehouse.schemas,
    "tables": lambda lakehouse: governance.table_inventory(
        lakehouse, get_published_tables(lakehouse)
    ),
    "columns": lambda lakehouse: governance.data_dictionary(
        lakehouse, tables.GOLD_TABLES
    ),
    "table-tags": lambda lakehouse: governance.table_tags(
        lakehouse, tables.GOLD_TABLES
    ),
    "column-tags": lambda lakehouse: governance.column_tags(
        lakehouse, tables.GOLD_TABLES
    ),
    "rules": lambda lakehouse: lakehouse.read(tables.RULE_METRICS),
}

# Each job takes the lakehouse, a function that opens a feed's stream, and the run date.
STREAM_JOBS: dict[
    str, Callable[[Lakehouse, Callable[[Feed], DataFrame], date], DataFrame]
] = {
    "latest-scores": lambda lakehouse, read, _: current.update_latest_scores(
        lakehouse, read(EPSS)
    ),
    "daily-stats": lambda lakehouse, read, _: ledgers.update_daily_stats(
        lakehouse, read(EPSS)
    ),
    "routing": lambda lakehouse, read, _: ledgers.route_scores(lakehouse, read(EPSS)),
    "entry-history": lambda lakehouse, read, _: ledgers.update_entry_history(
        lakehouse, read(KEV)
    ),
    "alerts": lambda lakehouse, read, _: current.update_alerts(
        lakehouse, read(EPSS), lakehouse.read(KEV.silver)
    ),
    "vendor-summary": lambda lakehouse, read, as_of: current.update_vendor_summary(
        lakehouse, read(KEV), read(EPSS), as_of
    ),
}

_HISTORY_TABLES = [stored_history.table for stored_history in HISTORIES]


def refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    lakehouse = Lakehouse(spark, args.namespace, args.lakehouse)
    if args.incremental:
        refresh_incrementally(lakehouse, args.landing, args.run_time)
    else:
        run_refresh(
            lakehouse, args.landing, args.run_time, args.layers, args.keep_unknown
        )
    return lakehouse.read(tables.RULE_METRICS)


def history(spark: SparkSession, args: Namespace) -> DataFrame:
    lakehouse = _open_existing_lakehouse(spark, args)
    refresh_histories(lakehouse)
    return governance.table_inventory(lakehouse, _HISTORY_TABLES)


def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    def read_feed_stream(feed: Feed) -> DataFrame:
        return read_raw_stream(spark, feed, f"{args.inbox}/{feed.name}")

    lakehouse = Lakehouse(spark, args.namespace, args.lakehouse)
    return STREAM_JOBS[args.job](
        lakehouse, read_feed_stream, to_utc_date(args.run_time)
    )


def replay_fixes(spark: SparkSession, args: Namespace) -> DataFrame:
    lakehouse = _open_existing_lakehouse(spark, args)
    outcomes_df = repair.replay_fixes(
        lakehouse, spark.read.parquet(args.fixes), args.run_time
    )
    gold.publish(lakehouse, to_utc_date(args.run_time))
    return outcomes_df


def describe(spark: SparkSession, args: Namespace) -> DataFrame:
    return METADATA_REPORTS[args.subject](_open_existing_lakehouse(spark, args))


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    lakehouse = _open_existing_lakehouse(spark, args)
    optional_tables = (
        tables.RULE_METRICS,
        tables.UNKNOWN_FIELDS,
        tables.KEV_FIXES,
        *_HISTORY_TABLES,
    )
    lakehouse.create(
        *(
            table
            for table in optional_tables
            if lakehouse.folder.exists(table.subfolder)
        )
    )
    return spark.sql(args.statement)


def audit(spark: SparkSession, args: Namespace) -> DataFrame:
    return AUDITS[args.subject](Folder(spark, args.landing))


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    query_fn = discover_queries()[args.name]
    return query_fn(spark, args.data, **parse_parameters(query_fn, dict(args.set)))


def _open_existing_lakehouse(spark: SparkSession, args: Namespace) -> Lakehouse:
    if not is_lakehouse(spark, args.lakehouse):
        raise SystemExit(f"No refresh has run in {args.lakehouse}")
    lakehouse = Lakehouse(spark, args.namespace, args.lakehouse)
    lakehouse.create(*get_published_tables(lakehouse))
    return lakehouse


COMMANDS: dict[str, Callable[[SparkSession, Namespace], DataFrame]] = {
    "refresh": refresh,
    "history": history,
    "stream": stream,
    "replay-fixes": replay_fixes,
    "describe": describe,
    "sql": sql,
    "audit": audit,
    "query": query,
}
