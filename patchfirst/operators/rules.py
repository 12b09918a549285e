"""Named data-quality rules for filtering rows, flagging them and counting failures."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DROP = "drop"
WARN = "warn"


@dataclass(frozen=True)
class Rule:
    """A SQL condition that each row must satisfy; both false and null count as failures."""

    name: str
    condition: str
    severity: str = DROP

    def __post_init__(self) -> None:
        if self.severity not in (DROP, WARN):
            raise ValueError(
                f"Rule {self.name} has the unknown severity {self.severity!r}"
            )

    def mentions(self, column: str) -> bool:
        return (
            re.search(rf"\b{re.escape(column)}\b", self.condition, re.IGNORECASE)
            is not None
        )

    @property
    def broken(self) -> Column:
        return ~F.expr(self.condition).eqNullSafe(True)


def passes(rules: Sequence[Rule]) -> Column:
    """Return a boolean column that is true if a row passes every rule; never null."""
    return reduce(
        and_, (F.expr(rule.condition) for rule in rules), F.lit(True)
    ).eqNullSafe(True)


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Return an array column naming the rules a row fails, in the given order; never null."""
    names = F.array(*(F.when(rule.broken, rule.name) for rule in rules))
    return F.array_compact(names).cast("array<string>")


def count_failures(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per ``by`` group and rule, with its severity and passed and failed counts.

    All rules are counted in one pass. Without groups, empty input gives counts of zero.
    """
    rule_counts = [
        F.struct(
            F.lit(rule.name).alias("rule"),
            F.lit(rule.severity).alias("severity"),
            (F.count("*") - F.count_if(rule.broken)).alias("passed"),
            F.count_if(rule.broken).alias("failed"),
        )
        for rule in rules
    ]
    aggregated = df.groupBy(*by).agg(F.array(*rule_counts).alias("tallies"))
    return aggregated.select(*by, F.inline("tallies"))
