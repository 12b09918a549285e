"""Declarative KEV and EPSS feed definitions: files, fields, precedence and data-quality rules."""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchfirst.functions.parsing import (
    CVE_ID_PATTERN,
    clean_text,
    normalize_cve_id,
    parse_date,
    parse_flag,
    parse_list,
    parse_number,
)
from patchfirst.operators.latest import latest_per_key
from patchfirst.operators.rules import DROP, WARN, Rule, failed_rules, passes
from patchfirst.operators.shaping import evaluate_once
from patchfirst.plans import tables
from patchfirst.sinks.table import Table
from patchfirst.sources.files import Folder
from patchfirst.sources.layouts import FileFormat

# Scores at or above this threshold count as high in every report.
HIGH_SCORE_THRESHOLD = 0.5


@dataclass(frozen=True)
class Field:
    """A typed column and its raw source column.

    Key fields are used for deduplication, so they are converted for every record. Other fields are
    converted after deduplication. Essential fields are part of every view, regardless of the rules.
    """

    name: str
    source: str
    convert: Callable[[Column], Column] | None = None
    is_key: bool = False
    is_essential: bool = False


@dataclass(frozen=True)
class Feed:
    """Defines how a feed's raw records are parsed, deduplicated and validated.

    For each id, the record with the greatest ``recency`` columns is kept; ties go to the greatest
    raw ``tie_breakers`` values. Rules are applied after deduplication, so an invalid latest record
    still supersedes valid older ones, which prevents stale values from being reported as current.
    """

    name: str
    files: FileFormat
    fields: tuple[Field, ...]
    recency: tuple[str, ...]
    tie_breakers: tuple[str, ...]
    rules: tuple[Rule, ...]
    bronze: Table
    silver: Table
    quarantine: Table
    fixes: Table | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def raw_id(self) -> str:
        return self.fields[0].source

    @property
    def normalized_id(self) -> Column:
        """The ``cve_id`` of a raw record."""
        return normalize_cve_id(F.col(self.raw_id))

    @property
    def precedence(self) -> list[str]:
        return [*self.recency, *self.tie_breakers]

    @property
    def drop_rules(self) -> tuple[Rule, ...]:
        return tuple(rule for rule in self.rules if rule.severity == DROP)

    @property
    def judged_columns(self) -> list[str]:
        """The typed columns referenced by any rule."""
        return [
            name
            for name in self.columns
            if any(rule.mentions(name) for rule in self.rules)
        ]

    @property
    def is_valid(self) -> Column:
        return passes(self.drop_rules)

    def with_rules(self, *rules: Rule) -> "Feed":
        """Return a copy with additional rules, which may reference any of its typed columns."""
        names = [rule.name for rule in (*self.rules, *rules)]
        if len(set(names)) < len(names):
            raise ValueError(f"The rules of feed {self.name} repeat a name: {names}")
        return replace(self, rules=(*self.rules, *rules))

    def only(self, *columns: str) -> "Feed":
        """Return a copy limited to ``columns``, key and essential fields, and drop rule columns.

        Spark cannot prune columns used for ordering. However, tie-breakers after the last selected
        one only choose among records with identical output, so they need not be read.
        """
        unknown_columns = set(columns) - set(self.columns)
        if unknown_columns:
            raise ValueError(
                f"Feed {self.name} has no columns {sorted(unknown_columns)}"
            )
        drop_rules_feed = replace(self, rules=self.drop_rules)
        required = {*columns, *drop_rules_feed.judged_columns}
        fields = tuple(
            f for f in self.fields if f.is_key or f.is_essential or f.name in required
        )
        sources = {field.source for field in fields}
        positions = [
            i for i, name in enumerate(self.tie_breakers, start=1) if name in sources
        ]
        tie_breakers = self.tie_breakers[: max(positions, default=0)]
        return replace(drop_rules_feed, fields=fields, tie_breakers=tie_breakers)

    def with_keys(self, raw_df: DataFrame) -> DataFrame:
        """Convert the key fields of raw records, placing the id and ``precedence`` columns first."""
        keys = {f.name: f.convert(F.col(f.source)) for f in self.fields if f.is_key}
        non_key_columns = [field.source for field in self.fields if not field.is_key]
        columns = dict.fromkeys(["cve_id", *self.precedence, *keys, *non_key_columns])
        return evaluate_once(raw_df, keys).selectExpr(*columns)

    def with_values(self, keyed_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Finish converting rows from ``with_keys``, dropping raw columns not named in ``keep``."""
        values = {
            f.name: f.convert(F.col(f.source))
            for f in self.fields
            if f.convert and not f.is_key
        }
        return evaluate_once(keyed_df, values).selectExpr(
            *dict.fromkeys([*self.columns, *keep])
        )

    def typed(self, raw_df: DataFrame) -> DataFrame:
        """Return every record with normalized column names and types."""
        return self.with_values(self.with_keys(raw_df))

    def winners(self, keyed_df: DataFrame, per: Sequence[str] = ()) -> DataFrame:
        """Deduplicate keyed rows by id and any ``per`` columns, keeping the latest."""
        return latest_per_key(keyed_df, ["cve_id", *per], self.precedence)

    def latest(self, raw_df: DataFrame) -> DataFrame:
        """Return the latest typed record per id, valid or not. Null ids form a single group."""
        return self.with_values(self.winners(self.with_keys(raw_df)))

    def trusted(self, raw_df: DataFrame) -> DataFrame:
        """Return the latest records, filtered by the drop rules, for the silver table."""
        return self.latest(raw_df).filter(self.is_valid)

    def rejected(self, typed_df: DataFrame) -> DataFrame:
        """Return the typed rows that fail drop rules, with the rule names in ``failed_rules``."""
        return typed_df.filter(~self.is_valid).withColumn(
            "failed_rules", failed_rules(self.drop_rules)
        )


# Use \z because $ would accept an id with a trailing newline, which would never match in a join.
VALID_CVE_ID = Rule("valid_cve_id", rf"cve_id RLIKE r'^{CVE_ID_PATTERN}\z'")

_LINEAGE = tuple(Field(column.name, column.name) for column in tables.LINEAGE_COLUMNS)
_KEV_RAW_NAMES = tuple(column.name for column in tables.KEV_RAW_FIELDS)
_EPSS_RAW_NAMES = tuple(column.name for column in tables.EPSS_RAW_FIELDS)

KEV = Feed(
    name="kev",
    files=FileFormat("kev", "*.csv", _KEV_RAW_NAMES),
    fields=(
        Field("cve_id", "cveid", normalize_cve_id, is_key=True),
        Field("vendor_project", "vendorproject", clean_text),
        Field("product", "product", clean_text),
        Field("vulnerability_name", "vulnerabilityname", clean_text),
        Field("date_added", "dateadded", parse_date, is_essential=True),
        Field("short_description", "shortdescription", clean_text),
        Field("required_action", "requiredaction", clean_text),
        Field("due_date", "duedate", parse_date),
        Field(
            "known_ransomware_use",
            "knownransomwarecampaignuse",
            partial(parse_flag, true_word="known"),
        ),
        Field(
            "forensic_triage_required",
            "forensictriage",
            partial(parse_flag, true_word="yes"),
        ),
        Field("notes", "notes", clean_text),
        Field("cwes", "cwes", parse_list),
        *_LINEAGE,
    ),
    recency=("file_modified_at", "ingested_at", "source_file"),
    tie_breakers=_KEV_RAW_NAMES[1:],
    rules=(
        VALID_CVE_ID,
        Rule("date_added_not_null", "date_added IS NOT NULL"),
        Rule("vendor_not_null", "vendor_project IS NOT NULL", WARN),
        Rule("due_date_after_added", "(due_date >= date_added) IS NOT FALSE", WARN),
    ),
    bronze=tables.KEV_RAW,
    silver=tables.KEV_SILVER,
    quarantine=tables.KEV_QUARANTINE,
    fixes=tables.KEV_FIXES,
)

EPSS = Feed(
    name="epss",
    files=FileFormat("epss", "*.csv*", _EPSS_RAW_NAMES, has_preamble=True),
    fields=(
        Field("cve_id", "cve", normalize_cve_id, is_key=True),
        Field("epss_score", "epss", parse_number, is_essential=True),
        Field("epss_percentile", "percentile", parse_number),
        Field("score_date", "score_date", parse_date, is_key=True),
        Field("model_version", "model_version"),
        *_LINEAGE,
    ),
    recency=("score_date", "file_modified_at", "source_file"),
    tie_breakers=("epss", "percentile", "model_version", "ingested_at"),
    rules=(
        VALID_CVE_ID,
        Rule("epss_between_0_and_1", "epss_score BETWEEN 0 AND 1"),
        Rule(
            "percentile_between_0_and_1",
            "(epss_percentile BETWEEN 0 AND 1) IS NOT FALSE",
            WARN,
        ),
        Rule("score_date_not_null", "score_date IS NOT NULL", WARN),
    ),
    bronze=tables.EPSS_RAW,
    silver=tables.EPSS_SILVER,
    quarantine=tables.EPSS_QUARANTINE,
)

FEEDS = (KEV, EPSS)

RULES_FILE = "rules.json"
_KEEP_BUILT_IN_KEY = "built_in"


def with_custom_rules(feed: Feed, folder: Folder) -> Feed:
    """Return the feed with its custom rules from ``RULES_FILE`` in the lakehouse folder.

    The file maps each feed name to a list of objects with the fields of a ``Rule``. These are
    appended to the built-in rules, or replace them if ``built_in`` is false. Storing the file with
    the tables ensures that every job validates their records against the same rules.
    """
    return _with_parsed_rules(feed, json.loads(folder.read_text(RULES_FILE) or "{}"))


def replace_rules(folder: Folder, rules: Mapping[str, Sequence[Rule]]) -> None:
    """Replace all of a lakehouse's rules, including built-ins; ``rules`` is keyed by feed name."""
    config = {
        name: [asdict(rule) for rule in feed_rules]
        for name, feed_rules in rules.items()
    }
    config[_KEEP_BUILT_IN_KEY] = False
    for feed in FEEDS:
        _with_parsed_rules(feed, config)
    folder.write_text(RULES_FILE, json.dumps(config, indent=2))


def _with_parsed_rules(feed: Feed, config: Mapping) -> Feed:
    unknown_feeds = set(config) - {
        _KEEP_BUILT_IN_KEY,
        *(known_feed.name for known_feed in FEEDS),
    }
    if unknown_feeds:
        raise ValueError(
            f"{RULES_FILE} names the unknown feeds {sorted(unknown_feeds)}"
        )
    base = feed if config.get(_KEEP_BUILT_IN_KEY, True) else replace(feed, rules=())
    configured_feed = base.with_rules(
        *(Rule(**fields) for fields in config.get(feed.name, ()))
    )
    if not configured_feed.rules:
        raise ValueError(f"{RULES_FILE} leaves feed {feed.name} without any rule")
    return configured_feed
