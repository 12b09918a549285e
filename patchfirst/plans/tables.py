"""Table definitions for the daily refresh: schemas, comments and tags."""

from patchfirst.sinks.governance import Tags
from patchfirst.sinks.table import ColumnSpec, Table

SOURCE = ColumnSpec("source", "string", "The feed: kev or epss.")
SOURCE_FILE = ColumnSpec(
    "source_file", "string", "The record's file, below the landing folder."
)
FILE_MODIFIED_AT = ColumnSpec(
    "file_modified_at", "timestamp", "When that file was last modified."
)
INGESTED_AT = ColumnSpec(
    "ingested_at", "timestamp", "Run time of the job that loaded the file."
)
LINEAGE_COLUMNS = (SOURCE_FILE, FILE_MODIFIED_AT, INGESTED_AT)

CVE_ID = ColumnSpec(
    "cve_id", "string", "The vulnerability's id: upper case, with plain hyphens."
)
VENDOR = ColumnSpec(
    "vendor_project", "string", "Maker of the product, spelled as in the catalog."
)
PRODUCT = ColumnSpec("product", "string", "The software or device to patch.")
VULNERABILITY_NAME = ColumnSpec("vulnerability_name", "string", "The entry's headline.")
DATE_ADDED = ColumnSpec("date_added", "date", "The day the catalog listed the entry.")
DUE_DATE = ColumnSpec("due_date", "date", "The catalog's deadline for patching.")
RANSOMWARE = ColumnSpec(
    "known_ransomware_use",
    "boolean",
    "Whether ransomware uses it; null if the feed doesn't say.",
)
CWES = ColumnSpec("cwes", "array<string>", "Weakness types, in the catalog's order.")
SCORE = ColumnSpec("epss_score", "double", "Chance of being exploited within 30 days.")
PERCENTILE = ColumnSpec(
    "epss_percentile", "double", "The publisher's percentile for the score."
)
SCORE_DATE = ColumnSpec("score_date", "date", "The day that the score describes.")
MODEL_VERSION = ColumnSpec(
    "model_version", "string", "The scoring model named in the file."
)
FAILED_RULES = ColumnSpec(
    "failed_rules", "array<string>", "The drop rules that the row breaks."
)
QUARANTINED_AT = ColumnSpec(
    "quarantined_at", "timestamp", "Run time of the job that rejected it."
)
RESCUED_FIELDS = ColumnSpec(
    "rescued_fields",
    "array<string>",
    "name=value for each filled column that is not expected.",
)

# Append-only tables are partitioned by batch. A batch retried after a failure overwrites its own
# partition, so every record is stored exactly once.
BATCH_ID = ColumnSpec("batch_id", "bigint", "The micro-batch that stored the row.")

# Source column names for both feeds, lowercased and in their usual file order.
KEV_RAW_FIELDS = tuple(
    ColumnSpec(name, "string", f"Field {name} of the record, as delivered.")
    for name in (
        "cveid",
        "vendorproject",
        "product",
        "vulnerabilityname",
        "dateadded",
        "shortdescription",
        "requiredaction",
        "duedate",
        "knownransomwarecampaignuse",
        "forensictriage",
        "notes",
        "cwes",
    )
)
EPSS_RAW_FIELDS = tuple(
    ColumnSpec(name, "string", f"Field {name} of the record, as delivered.")
    for name in ("cve", "epss", "percentile")
)
EPSS_PREAMBLE_FIELDS = (MODEL_VERSION, SCORE_DATE._replace(data_type="string"))

KEV_ATTRIBUTES = (
    VENDOR,
    PRODUCT,
    VULNERABILITY_NAME,
    DATE_ADDED,
    ColumnSpec("short_description", "string", "What the flaw is and what it allows."),
    ColumnSpec("required_action", "string", "What owners must do about it."),
    DUE_DATE,
    RANSOMWARE,
    ColumnSpec(
        "forensic_triage_required",
        "boolean",
        "Whether owners must look for a break-in.",
    ),
    ColumnSpec(
        "notes", "string", "Links and remarks, which may name other vulnerabilities."
    ),
    CWES,
)
EPSS_ATTRIBUTES = (SCORE, PERCENTILE, SCORE_DATE, MODEL_VERSION)

KEV_RAW = Table(
    "bronze",
    "kev_raw",
    "Every record of every landed catalog dump, as text, with the file it came from.",
    (*KEV_RAW_FIELDS, *LINEAGE_COLUMNS),
)
EPSS_RAW = Table(
    "bronze",
    "epss_raw",
    "Every record of every landed score dump, as text, with its file's model version and date.",
    (*EPSS_RAW_FIELDS, *EPSS_PREAMBLE_FIELDS, *LINEAGE_COLUMNS),
)
KEV_SILVER = Table(
    "silver",
    "kev",
    "The trusted catalog: each vulnerability's newest record, if it passes the drop rules.",
    (CVE_ID, *KEV_ATTRIBUTES, *LINEAGE_COLUMNS),
)
EPSS_SILVER = Table(
    "silver",
    "epss",
    "The trusted scores: each vulnerability's newest score, if it passes the drop rules.",
    (CVE_ID, *EPSS_ATTRIBUTES, *LINEAGE_COLUMNS),
)
KEV_QUARANTINE = Table(
    "silver",
    "kev_quarantine",
    "Newest catalog records that break a drop rule, kept for inspection and repair.",
    (*KEV_SILVER.columns, FAILED_RULES, QUARANTINED_AT),
    is_quarantine=True,
)
EPSS_QUARANTINE = Table(
    "silver",
    "epss_quarantine",
    "Newest score records that break a drop rule, kept for inspection.",
    (*EPSS_SILVER.columns, FAILED_RULES, QUARANTINED_AT),
    is_quarantine=True,
)
RISK_RANKING = Table(
    "gold",
    "kev_risk_ranked",
    "The patch order: every trusted catalog entry with its latest score, most urgent first.",
    (
        ColumnSpec(
            "risk_rank", "int", "Place in the patch order; unscored entries come last."
        ),
        CVE_ID,
        VENDOR,
        PRODUCT,
        VULNERABILITY_NAME,
        DATE_ADDED,
        DUE_DATE,
        ColumnSpec(
            "days_since_added", "int", "The entry's age on the day of the refresh."
        ),
        ColumnSpec(
            "is_past_due", "boolean", "Whether the deadline had passed by that day."
        ),
        RANSOMWARE,
        SCORE,
        PERCENTILE,
        SCORE_DATE._replace(name="epss_score_date"),
        CWES,
    ),
)
VENDOR_SUMMARY = Table(
    "gold",
    "vendor_summary",
    "Each vendor's exposure, summed up from the patch order.",
    (
        VENDOR,
        ColumnSpec(
            "exploited_vuln_count", "bigint", "How many ranked entries the vendor has."
        ),
        ColumnSpec("avg_epss_score", "double", "Mean of their scores, to five places."),
        ColumnSpec("max_epss_score", "double", "The greatest of their scores."),
        ColumnSpec(
            "ransomware_vuln_count",
            "bigint",
            "Those used by ransomware; null if unknown.",
        ),
        ColumnSpec("past_due_count", "bigint", "Those whose deadline has passed."),
        ColumnSpec(
            "latest_date_added", "date", "The day the vendor's newest entry was listed."
        ),
    ),
)
RULE_METRICS = Table(
    "ops",
    "rule_metrics",
    "Passes and failures of every quality rule over each feed's newest records.",
    (
        SOURCE,
        ColumnSpec("rule", "string", "The rule's name."),
        ColumnSpec(
            "severity",
            "string",
            "drop if failing rows are quarantined, otherwise warn.",
        ),
        ColumnSpec("passed", "bigint", "Rows that meet the rule."),
        ColumnSpec("failed", "bigint", "Rows that break it."),
    ),
    partitioned_by=("source",),
)
KEV_FIXES = Table(
    "ops",
    "kev_fixes",
    "Every correction that analysts have submitted for quarantined catalog records.",
    (
        ColumnSpec("fix_id", "bigint", "The ticket's number."),
        ColumnSpec(
            "cveid", "string", "The id of the record to correct, in any spelling."
        ),
        ColumnSpec("new_cveid", "string", "The id to give it; null for no change."),
        ColumnSpec(
            "new_dateadded", "string", "The added date to give it; null for no change."
        ),
        ColumnSpec(
            "submitted_at",
            "timestamp",
            "When it was submitted; a record's latest counts.",
        ),
    ),
)
UNKNOWN_FIELDS = Table(
    "bronze",
    "unknown_fields",
    "The filled values of the columns that the last full load found but did not expect.",
    (
        SOURCE,
        SOURCE_FILE,
        ColumnSpec("raw_id", "string", "The record's id, as delivered."),
        ColumnSpec(
            "column_name",
            "string",
            "The column's name, as its file's header spells it.",
        ),
        ColumnSpec("column_value", "string", "The value, as delivered."),
    ),
    partitioned_by=("source",),
)

GOLD_TABLES = (RISK_RANKING, VENDOR_SUMMARY)
PUBLISHED_TABLES = (
    KEV_RAW,
    EPSS_RAW,
    KEV_SILVER,
    EPSS_SILVER,
    KEV_QUARANTINE,
    EPSS_QUARANTINE,
    *GOLD_TABLES,
)

# Governance tags for the gold tables and their most important columns.
GOLD_TAGS = (
    Tags(
        RISK_RANKING,
        {
            "layer": "gold",
            "domain": "vulnerability_management",
            "source": "cisa_kev_and_first_epss",
        },
        {
            "epss_score": {"data_source": "first_epss", "metric_type": "probability"},
            "known_ransomware_use": {
                "data_source": "cisa_kev",
                "sensitivity": "threat_intel",
            },
        },
    ),
    Tags(VENDOR_SUMMARY, {"layer": "gold", "domain": "vulnerability_management"}),
)
