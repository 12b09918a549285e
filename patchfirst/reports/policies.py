"""Compare patch prioritization policies by exposure and missed deadlines."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchfirst.operators.ranking import with_rank
from patchfirst.plans import gold
from patchfirst.plans.feeds import HIGH_SCORE_THRESHOLD

# Sort key for each policy. Entries are patched in ascending order, nulls last.
POLICIES = {
    "highest_score": "-epss_score",
    "earliest_deadline": "unix_date(due_date)",
    "oldest_listing": "unix_date(date_added)",
    "ransomware_first": "if(known_ransomware_use, 0, 1)",
}


def compare_policies(
    entries: DataFrame,
    as_of: date,
    days: int = 30,
    threshold: float = HIGH_SCORE_THRESHOLD,
) -> DataFrame:
    """Simulate patching all entries at a constant rate over ``days``; return one row per policy.

    ``exposure`` is the sum of score times wait in days. ``missed_deadlines`` counts entries not yet
    overdue on ``as_of`` that are patched late. Ties are broken by the default patch order.
    """
    stack_args = ", ".join(
        f"'{name}', double({expr})" for name, expr in POLICIES.items()
    )
    queues = with_rank(
        entries.selectExpr(
            "*", f"stack({len(POLICIES)}, {stack_args}) AS (policy, priority)"
        ),
        [F.asc_nulls_last("priority"), *gold.patch_order()],
        "place",
        within=["policy"],
    )
    queue_length = queues.agg(F.max("place")).scalar()
    wait_days = F.col("wait")
    days_until_due = F.datediff("due_date", F.lit(as_of))
    return (
        queues.withColumn("wait", F.floor((F.col("place") - 1) * days / queue_length))
        .groupBy("policy")
        .agg(
            F.count("*").alias("entry_count"),
            F.sum(F.col("epss_score") * wait_days).alias("exposure"),
            F.avg(F.when(F.col("epss_score") >= threshold, wait_days)).alias(
                "high_score_wait"
            ),
            F.avg(F.when(F.col("known_ransomware_use"), wait_days)).alias(
                "ransomware_wait"
            ),
            F.count_if((days_until_due >= 0) & (wait_days > days_until_due)).alias(
                "missed_deadlines"
            ),
        )
    )
