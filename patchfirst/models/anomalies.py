"""Distinguish score feed errors from real changes in threat level.

Both appear as a jump far larger than the CVE's typical score change, but a real change persists
and is reflected in the published percentile. Changes are measured in log-odds, so going from 0.001
to 0.01 is comparable to going from 0.1 to 0.5.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchfirst.functions.features import from_log_odds, log_odds
from patchfirst.history.scores import score_series_window

# Prior for a CVE with no observed changes, and the cap on each change used in the baseline.
_PRIOR_CHANGE = 0.15
_MAX_NORMAL_CHANGE = 1.0
# Minimum expected ratio of percentile change to score change.
_MIN_PERCENTILE_RESPONSE = 0.1


def detect_score_anomalies(points: DataFrame, min_deviation: float = 5) -> DataFrame:
    """Return unconfirmed score jumps of at least ``min_deviation`` times the CVE's ``normal_move``.

    ``is_undone`` flags a jump that reverts at the next point. ``is_contradicted`` flags a jump away
    from the CVE's baseline with no matching percentile change under the same model version, which
    is detectable on the same day. ``expected_score`` is estimated from the neighbouring points.
    """
    level = F.col("level")
    change = F.col("arrival")
    next_change = F.col("departure")
    threshold = min_deviation * F.col("normal_move")
    reversal_size = F.least(F.abs(change), F.abs(next_change))
    is_undone = (F.abs(change + next_change) < reversal_size / 2) & (
        reversal_size >= threshold
    )
    residual = level - F.col("usual_level")
    is_diverging = F.abs(residual) > F.abs(residual - change)
    is_contradicted = is_diverging & (
        F.try_divide("echo", change) < _MIN_PERCENTILE_RESPONSE
    )
    drift = F.when(F.col("is_undone"), (change + next_change) / 2).otherwise(0)
    return (
        _with_baselines(_with_score_changes(points))
        .filter(F.abs(change) >= threshold)
        .withColumns({"is_undone": is_undone, "is_contradicted": is_contradicted})
        .fillna(False, ["is_undone", "is_contradicted"])
        .filter("is_undone OR is_contradicted")
        .select(
            "cve_id",
            "score_date",
            "epss_score",
            from_log_odds(level - change + drift).alias("expected_score"),
            F.when(change > 0, "spike").otherwise("dip").alias("kind"),
            "is_undone",
            "is_contradicted",
            "normal_move",
            (F.abs(change) / F.col("normal_move")).alias("deviation"),
            "source_file",
        )
    )


def _with_score_changes(points: DataFrame) -> DataFrame:
    """Add the score in log-odds (``level``) and the changes between consecutive points.

    ``arrival`` is the change from the previous point and ``departure`` the change to the next.
    ``echo`` is the change in the percentile's log-odds, or null if the model version changed.
    """
    level = F.col("level")
    percentile_level = F.col("standing")
    percentile = F.col("epss_percentile")
    is_same_model = F.col("model_version").eqNullSafe(
        F.lag("model_version").over(score_series_window())
    )
    return points.withColumns(
        {
            "level": log_odds(F.col("epss_score")),
            "standing": F.when(percentile.between(0, 1), log_odds(percentile)),
        }
    ).withColumns(
        {
            "arrival": level - F.lag(level).over(score_series_window()),
            "departure": F.lead(level).over(score_series_window()) - level,
            "echo": F.when(
                is_same_model,
                percentile_level - F.lag(percentile_level).over(score_series_window()),
            ),
        }
    )


def _with_baselines(changes_df: DataFrame) -> DataFrame:
    """Add the CVE's mean log-odds (``usual_level``) and typical change size (``normal_move``).

    ``normal_move`` excludes the changes to and from the current point.
    """
    full_window = score_series_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def capped_abs(col_name: str) -> Column:
        return F.least(F.abs(F.zeroifnull(col_name)), F.lit(_MAX_NORMAL_CHANGE))

    def sum_excluding_current(change: Column, next_change: Column) -> Column:
        return F.sum(change).over(full_window) - change - next_change

    magnitudes = capped_abs("arrival"), capped_abs("departure")
    typical_change = (sum_excluding_current(*magnitudes) + _PRIOR_CHANGE) / (
        sum_excluding_current(*map(F.signum, magnitudes)) + 1
    )
    return changes_df.withColumns(
        {"usual_level": F.avg("level").over(full_window), "normal_move": typical_change}
    )
