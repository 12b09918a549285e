"""Input datasets for named queries: a lakehouse maintained by the refresh job, or a data extract.

Both expose the same views. A lakehouse reads them from its stored silver, gold and history tables,
whereas an extract has only raw records and computes the views on demand.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchfirst.history import refresh as histories
from patchfirst.history.entries import build_entry_versions
from patchfirst.history.scores import get_daily_scores
from patchfirst.operators.shaping import repartition_small_scan, union_by_name
from patchfirst.plans import gold, pruning, tables
from patchfirst.plans.feeds import EPSS, FEEDS, KEV, Feed, with_custom_rules
from patchfirst.runtime.scratch import materialize, create_scratch_folder
from patchfirst.runtime.session import read_in_small_splits
from patchfirst.sinks.copies import TablePaths
from patchfirst.sinks.table import Table
from patchfirst.sources.archive import LandingArchive
from patchfirst.sources.files import Folder, escape_glob

# Evaluate extracts as of their extraction time, not the current time, so results are reproducible.
RUN_TIME = datetime(2026, 2, 5, 13, tzinfo=timezone.utc)
AS_OF = RUN_TIME.date()

EXTRACT_SCHEMAS = {
    **{feed.bronze.name: feed.bronze.ddl for feed in FEEDS},
    "kev_fixes": tables.KEV_FIXES.ddl,
    "landing_files": "source_file string, file_modified_at timestamp",
    "landing_lines": "source_file string, line_no bigint, line_text string",
}


class Dataset(ABC):
    """Base class providing both feeds' raw records and the views that most queries build on.

    Views take the typed columns to include in addition to the id, dates and score, and read only
    the source columns required. Ages and deadlines are evaluated against the ``as_of`` date.
    """

    def __init__(self, spark: SparkSession, folder: str, as_of: date):
        self.spark = spark
        self.folder = folder
        self.as_of = as_of

    @abstractmethod
    def records(self, feed: Feed) -> DataFrame:
        """Return a feed's raw records with its bronze table schema."""

    def feed(self, base_feed: Feed) -> Feed:
        """Return the feed with all validation rules that apply to this dataset."""
        return base_feed

    def per_feed(self, report_fn: Callable[[Feed], DataFrame]) -> DataFrame:
        """Union the reports for both feeds, with the feed name in a leading ``source`` column."""
        return union_by_name(
            report_fn(self.feed(feed)).select(F.lit(feed.name).alias("source"), "*")
            for feed in FEEDS
        )

    def raw(self, feed: Feed) -> DataFrame:
        """Return ``records``, repartitioned as needed to parallelize a full sort or parse."""
        return _repartition_feed(feed, self.records(feed))

    def raw_in_small_splits(self, feed: Feed) -> DataFrame:
        """Read ``raw`` in small splits for full shuffles, where a task buffers its whole split."""
        return _repartition_feed(feed, self._records_in_small_splits(feed))

    def _records_in_small_splits(self, feed: Feed) -> DataFrame:
        return read_in_small_splits(
            self.spark,
            lambda session: type(self)(session, self.folder, self.as_of).records(feed),
        )

    def contenders(self, feed: Feed) -> DataFrame:
        """Return raw candidates for each id's latest record; superseded records may be pruned."""
        raw_df = self.records(feed)
        if pruning.should_prune(raw_df):
            return pruning.prune_superseded_records(feed, raw_df)
        return _repartition_feed(feed, raw_df)

    def latest(self, feed: Feed, *columns: str) -> DataFrame:
        """Return the latest record for each id, with an ``is_valid`` flag."""
        latest_df = feed.only(*columns).latest(self.contenders(feed))
        return latest_df.withColumn("is_valid", feed.is_valid)

    def trusted(self, feed: Feed, *columns: str) -> DataFrame:
        """Return the latest records that pass the feed's drop rules."""
        return feed.only(*columns).trusted(self.contenders(feed))

    def quarantined(self, feed: Feed, *columns: str) -> DataFrame:
        """Return the latest records that fail drop rules, with rule names in ``failed_rules``."""
        return feed.rejected(feed.only(*columns).latest(self.contenders(feed)))

    def catalog(self, *columns: str) -> DataFrame:
        """Return the valid KEV catalog entries."""
        return self.trusted(KEV, *columns)

    def scores(self, *columns: str) -> DataFrame:
        """Return the latest EPSS score for each id, if that score is valid."""
        return self.trusted(EPSS, *columns)

    def points(self, *columns: str, until: date | None = None) -> DataFrame:
        """Return the valid score per id and day, optionally up to and including ``until``."""
        raw_df = self.raw_in_small_splits(EPSS)
        if until:
            # Valid dates sort lexicographically, and comparing strings allows predicate pushdown.
            raw_df = raw_df.filter(raw_df.score_date <= until.isoformat())
        return get_daily_scores(raw_df, columns, self.feed(EPSS)).select(
            EPSS.only(*columns).columns
        )

    def versions(self) -> DataFrame:
        """Return every version of each catalog entry with its validity interval."""
        return build_entry_versions(self.raw_in_small_splits(KEV), self.feed(KEV))

    def listed_scores(self, *columns: str) -> DataFrame:
        """Return ``scores`` for joining to the catalog; ids not in the catalog may be pruned."""
        return self.scores(*columns)

    def listed_points(self) -> DataFrame:
        """Return ``points`` for joining to the catalog; ids not in the catalog may be pruned."""
        return self.points()

    def entries(self, *columns: str) -> DataFrame:
        """Return the valid catalog entries with their latest scores and ``epss_score_date``."""
        catalog_columns = [name for name in columns if name in KEV.columns]
        score_columns = [name for name in columns if name not in KEV.columns]
        return gold.with_scores(
            self.catalog(*catalog_columns), self.listed_scores(*score_columns)
        )

    def aged_entries(self, *columns: str) -> DataFrame:
        """Return ``entries`` with their deadlines, ages and overdue flags."""
        return gold.with_ages(self.entries("due_date", *columns), self.as_of)

    def ranking(self, *columns: str) -> DataFrame:
        """Return ``aged_entries`` with ``risk_rank``. Accepts columns of the published ranking."""
        return gold.with_risk_rank(self.aged_entries(*columns))


class ExtractDataset(Dataset):
    """A dataset backed by one directory of Parquet tables, suitable for test runs of any job.

    It holds the records loaded so far (``kev_raw``, ``epss_raw``), analysts' corrections
    (``kev_fixes``) and an archive of the landing directory (``landing_files``, ``landing_lines``).
    """

    def __init__(self, spark: SparkSession, folder: str, as_of: date | None = None):
        super().__init__(spark, folder, as_of or AS_OF)

    def path_of(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def table(self, name: str) -> DataFrame:
        path = escape_glob(self.path_of(name))
        return self.spark.read.schema(EXTRACT_SCHEMAS[name]).parquet(path)

    def records(self, feed: Feed) -> DataFrame:
        return self.table(feed.bronze.name)

    def _listed_records(
        self, read_records: Callable[[Feed], DataFrame]
    ) -> DataFrame | None:
        """Return raw scores for catalog ids, or None if the input is too small to justify pruning."""
        raw_df = read_records(EPSS)
        if not pruning.should_prune(raw_df):
            return None
        catalog_ids_df = materialize(
            KEV.with_keys(self.records(KEV)).select("cve_id").distinct()
        )
        return pruning.filter_by_cve_ids(EPSS, raw_df, catalog_ids_df)

    def listed_scores(self, *columns: str) -> DataFrame:
        raw_df = self._listed_records(self.records)
        if raw_df is None:
            return self.scores(*columns)
        return EPSS.only(*columns).trusted(
            pruning.prune_superseded_records(EPSS, raw_df)
        )

    def listed_points(self) -> DataFrame:
        raw_df = self._listed_records(self._records_in_small_splits)
        return self.points() if raw_df is None else get_daily_scores(raw_df, details=())

    def archive(self, feed: Feed | None = None) -> LandingArchive:
        """Return the archived landing files, optionally filtered to one feed's subdirectory."""
        files, lines = self.table("landing_files"), self.table("landing_lines")
        if feed:
            prefix = f"{feed.files.folder}/"
            files, lines = (
                df.filter(df.source_file.startswith(prefix)) for df in (files, lines)
            )
        return LandingArchive(files, lines)

    def landing(self, feed: Feed | None = None) -> Folder:
        """Restore the archived landing files to scratch space, optionally for a single feed."""
        landing_folder = create_scratch_folder(self.spark, "landing")
        self.archive(feed).deliver(landing_folder)
        return landing_folder


class LakehouseDataset(Dataset):
    """A dataset backed by a lakehouse's published tables. ``as_of`` defaults to today in UTC.

    If a history table is missing or stale, its view is computed from the bronze table instead.
    """

    def __init__(self, spark: SparkSession, folder: str, as_of: date | None = None):
        super().__init__(spark, folder, as_of or datetime.now(timezone.utc).date())

    def _read(self, table: Table, columns: list[str]) -> DataFrame:
        folder = Folder(self.spark, self.folder)
        path = escape_glob(folder.path_of(TablePaths(folder, table).live))
        return (
            self.spark.read.schema(table.ddl)
            .parquet(path)
            .select(*dict.fromkeys(columns))
        )

    def feed(self, base_feed: Feed) -> Feed:
        return with_custom_rules(base_feed, Folder(self.spark, self.folder))

    def records(self, feed: Feed) -> DataFrame:
        return self._read(feed.bronze, feed.bronze.column_names)

    def latest(self, feed: Feed, *columns: str) -> DataFrame:
        latest_df = union_by_name(
            [self.trusted(feed, *columns), self.quarantined(feed, *columns)]
        )
        return latest_df.withColumn("is_valid", F.isnull("failed_rules")).drop(
            "failed_rules"
        )

    def trusted(self, feed: Feed, *columns: str) -> DataFrame:
        return self._read(feed.silver, feed.only(*columns).columns)

    def quarantined(self, feed: Feed, *columns: str) -> DataFrame:
        return self._read(
            feed.quarantine, [*feed.only(*columns).columns, "failed_rules"]
        )

    def points(self, *columns: str, until: date | None = None) -> DataFrame:
        if not histories.EPSS_HISTORY.is_current(Folder(self.spark, self.folder)):
            return super().points(*columns, until=until)
        scores_df = self._read(
            histories.EPSS_HISTORY.table, EPSS.only(*columns).columns
        )
        return scores_df.filter(scores_df.score_date <= until) if until else scores_df

    def versions(self) -> DataFrame:
        if not histories.KEV_HISTORY.is_current(Folder(self.spark, self.folder)):
            return super().versions()
        return self._read(
            histories.KEV_HISTORY.table, histories.KEV_HISTORY.table.column_names
        )

    def entries(self, *columns: str) -> DataFrame:
        if not set(columns) <= set(tables.RISK_RANKING.column_names):
            return super().entries(*columns)
        base_columns = ["cve_id", "date_added", "epss_score", "epss_score_date"]
        return self._read(tables.RISK_RANKING, [*base_columns, *columns])

    def ranking(self, *columns: str) -> DataFrame:
        return self.aged_entries("risk_rank", *columns)


def _repartition_feed(feed: Feed, df: DataFrame) -> DataFrame:
    # Catalog records are few and wide, so shuffling them would cost as much as it saves.
    return (
        repartition_small_scan(df, "cve", "score_date")
        if feed.name == EPSS.name
        else df
    )


def is_lakehouse(spark: SparkSession, folder: str) -> bool:
    return Folder(spark, folder).exists(KEV.bronze.subfolder)


def open_dataset(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> Dataset:
    """Open a directory as a lakehouse or an extract, depending on its contents."""
    return (LakehouseDataset if is_lakehouse(spark, folder) else ExtractDataset)(
        spark, folder, as_of
    )
