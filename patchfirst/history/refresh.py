"""Keep the entry and score history tables in sync with the bronze tables.

A completed refresh writes a marker with the bronze load and a hash of the rules it used. Readers
use the marker to check freshness, and the next run uses it to process only the records added to
an append-only bronze table since then.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from patchfirst.history import entry_store, score_store
from patchfirst.history.entries import ENTRY_HISTORY
from patchfirst.plans import bronze
from patchfirst.plans.feeds import EPSS, KEV, Feed, with_custom_rules
from patchfirst.runtime.session import small_splits
from patchfirst.runtime.threads import run_concurrently
from patchfirst.sinks.copies import read_marker, write_marker
from patchfirst.sinks.lakehouse import Lakehouse
from patchfirst.sinks.table import Table
from patchfirst.sources.files import Folder


@dataclass(frozen=True)
class StoredHistory:
    """A history table, its source feed, and its full and incremental refresh jobs."""

    feed: Feed
    table: Table
    publish: Callable[[Lakehouse, DataFrame], None]
    take_in: Callable[[Lakehouse, DataFrame, DataFrame], None]

    def _rules_mark(self, folder: Folder) -> str:
        rules = with_custom_rules(self.feed, folder).drop_rules
        return hashlib.sha256(
            repr([rule.condition for rule in rules]).encode()
        ).hexdigest()

    def _made_from(self, folder: Folder) -> str | None:
        """Return the last processed load, or None if the table is incomplete or rules changed."""
        rules_hash, _, load_marker = (read_marker(folder, self.table) or "").partition(
            " "
        )
        return load_marker if rules_hash == self._rules_mark(folder) else None

    def is_current(self, folder: Folder) -> bool:
        """Return whether the history covers all records loaded into the lakehouse at ``folder``."""
        checkpoint = self._made_from(folder)
        return checkpoint is not None and checkpoint == bronze.get_last_load_marker(
            folder, self.feed
        )

    def refresh(self, lakehouse: Lakehouse) -> None:
        """Refresh the history if it is stale, incrementally when possible."""
        if self.is_current(lakehouse.folder):
            return
        checkpoint = self._made_from(lakehouse.folder)
        latest_load = bronze.get_last_load_marker(lakehouse.folder, self.feed)
        source_table = bronze.resolve_bronze_table(lakehouse, self.feed)
        raw_df = lakehouse.read(source_table)
        if checkpoint and source_table == bronze.get_append_only_table(self.feed):
            self.take_in(
                lakehouse,
                raw_df,
                bronze.read_appended_since(lakehouse, self.feed, checkpoint),
            )
        else:
            self.publish(lakehouse, raw_df)
        if latest_load:
            write_marker(
                lakehouse.folder,
                self.table,
                f"{self._rules_mark(lakehouse.folder)} {latest_load}",
            )


KEV_HISTORY = StoredHistory(
    KEV, ENTRY_HISTORY, entry_store.publish, entry_store.take_in
)
EPSS_HISTORY = StoredHistory(
    EPSS, score_store.SCORE_HISTORY, score_store.publish, score_store.take_in
)
HISTORIES = (KEV_HISTORY, EPSS_HISTORY)


def refresh_histories(lakehouse: Lakehouse) -> None:
    """Refresh both history tables. Safe to rerun after a failure."""
    with small_splits(lakehouse.spark):
        run_concurrently(
            lakehouse.spark,
            *(partial(history.refresh, lakehouse) for history in HISTORIES),
        )
