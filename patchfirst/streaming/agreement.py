"""Reconcile the outputs of a lakehouse's batch, history and streaming jobs by vendor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchfirst.history.entries import ENTRY_HISTORY
from patchfirst.history.score_store import SCORE_HISTORY
from patchfirst.operators.shaping import union_by_name
from patchfirst.plans import tables
from patchfirst.sinks.lakehouse import Lakehouse
from patchfirst.sinks.table import Table
from patchfirst.streaming.current import LIVE_VENDOR_SUMMARY


def reconcile_by_vendor(lakehouse: Lakehouse) -> DataFrame:
    """Return each vendor's batch and streaming metrics and its entry and score history counts."""
    vendors_df = lakehouse.read(tables.RISK_RANKING).select("cve_id", "vendor_project")

    def count_rows_per_entry(history_table: Table, count_col: str) -> DataFrame:
        counts_df = (
            lakehouse.read(history_table)
            .groupBy("cve_id")
            .agg(F.count("*").alias(count_col))
        )
        return counts_df.join(vendors_df, "cve_id")

    summary_cols = ("vendor_project", "exploited_vuln_count", "avg_epss_score")
    streaming_cols = ("vendor_project", "streamed_vuln_count", "streamed_avg_score")
    history_tables = {"version_count": ENTRY_HISTORY, "point_count": SCORE_HISTORY}
    metric_dfs = [
        lakehouse.read(tables.VENDOR_SUMMARY).select(*summary_cols),
        lakehouse.read(LIVE_VENDOR_SUMMARY).select(*summary_cols).toDF(*streaming_cols),
        *(count_rows_per_entry(table, name) for name, table in history_tables.items()),
    ]
    max_exprs = [
        F.max(name).alias(name) for name in (*summary_cols[1:], *streaming_cols[1:])
    ]
    sum_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in history_tables
    ]
    return (
        union_by_name(metric_dfs).groupBy("vendor_project").agg(*max_exprs, *sum_exprs)
    )
