"""Daily refresh job that publishes and tags eight tables from a landing folder."""

from collections.abc import Collection
from datetime import datetime
from functools import partial

from patchfirst.functions.dates import to_utc_date
from patchfirst.plans import bronze, gold, pruning, silver, tables
from patchfirst.plans.feeds import FEEDS, Feed, with_custom_rules
from patchfirst.runtime.threads import run_concurrently
from patchfirst.sinks.lakehouse import Lakehouse
from patchfirst.sinks.table import Table
from patchfirst.sources.files import Folder

LAYERS = ("bronze", "silver", "gold")


def run_refresh(
    lakehouse: Lakehouse,
    landing_path: str,
    run_time: datetime,
    layers: Collection[str] = LAYERS,
    keep_unknown: bool = False,
) -> None:
    """Overwrite the tables in the given layers, building each from the stored upstream layer.

    Invalid rows are quarantined and never fail the job. No table depends on its previous contents,
    so an interrupted run can be retried without cleanup. ``run_time`` is the timestamp for ingested
    and quarantined rows, and its UTC date is the as-of date for ages and due dates.
    ``keep_unknown`` also writes the values of unexpected columns to ``bronze.unknown_fields``.
    """
    unknown_layers = set(layers) - set(LAYERS)
    if unknown_layers:
        raise ValueError(
            f"Unknown layers {sorted(unknown_layers)}; choose from {LAYERS}"
        )
    landing = Folder(lakehouse.spark, landing_path)

    def refresh_feed(feed: Feed) -> None:
        if "bronze" in layers:
            bronze.ingest(lakehouse, feed, landing, run_time, keep_unknown)
        if "silver" in layers:
            raw_df = lakehouse.read(bronze.resolve_bronze_table(lakehouse, feed))
            if pruning.should_prune(raw_df):
                raw_df = pruning.prune_superseded_records(feed, raw_df)
            silver.refresh(
                lakehouse, with_custom_rules(feed, lakehouse.folder), raw_df, run_time
            )

    run_concurrently(lakehouse.spark, *(partial(refresh_feed, feed) for feed in FEEDS))
    if "gold" in layers:
        gold.publish(lakehouse, to_utc_date(run_time))


def get_published_tables(lakehouse: Lakehouse) -> list[Table]:
    """Return the eight published tables, with bronze definitions resolved for this lakehouse."""
    bronze_tables = {
        feed.bronze: bronze.resolve_bronze_table(lakehouse, feed) for feed in FEEDS
    }
    return [bronze_tables.get(table, table) for table in tables.PUBLISHED_TABLES]
