"""Feature drift, measured as the exact Kolmogorov-Smirnov (KS) distance between each period and a baseline."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc

from riskframe.operators.aggregate import aggregate
from riskframe.operators.joins import join_lookup
from riskframe.operators.ordered import with_running_totals
from riskframe.session import checkpoint


def compute_drift_by_period(current_df: DataFrame, baseline_df: DataFrame) -> DataFrame:
    """Compare `current_df` (period, feature, value) with `baseline_df` (feature, value). Periods must not be NULL.

    For each period and feature, return `n_rows`, the NULL rate of both inputs and the KS `distance` of non-NULL values.

    A period's empirical CDF only steps at its own values, so the largest difference is at or just before one of them.
    The baseline CDF is therefore computed once and looked up at those values, instead of being replicated per period.
    """
    unioned_df = current_df.unionByName(baseline_df, allowMissingColumns=True)
    counts_df = checkpoint(
        aggregate(unioned_df, ["feature", "value", "period"], {"n": "count(1)"})
    )

    per_value_exprs = {
        "n_baseline": "sum(if(period IS NULL, n, 0))",
        "periods": "collect_list(struct(period, n)) FILTER (WHERE period IS NOT NULL)",
    }
    values_df = aggregate(
        counts_df.filter("value IS NOT NULL"), ["feature", "value"], per_value_exprs
    )
    cumulative_df = with_running_totals(
        values_df, ["feature"], asc("value"), {"baseline": "n_baseline"}
    )
    cumulative_df = cumulative_df.selectExpr("*", "inline(periods)").drop("periods")
    cumulative_df = with_running_totals(
        cumulative_df, ["feature", "period"], asc("value"), {"own": "n"}
    )
    cdf_diff_at = "own / own_total - try_divide(baseline, baseline_total)"
    cdf_diff_before = (
        "(own - n) / own_total - try_divide(baseline - n_baseline, baseline_total)"
    )
    ks_distance_expr = f"max(greatest(abs({cdf_diff_at}), abs({cdf_diff_before})))"
    distances_df = aggregate(
        cumulative_df, ["period", "feature"], {"distance": ks_distance_expr}
    )

    stats_exprs = {
        "n_rows": "sum(n)",
        "missing_share": "sum(if(value IS NULL, n, 0)) / sum(n)",
    }
    stats_df = aggregate(counts_df, ["period", "feature"], stats_exprs)
    baseline_stats_df = stats_df.filter("period IS NULL").selectExpr(
        "feature", "missing_share AS baseline_missing_share"
    )
    stats_df = join_lookup(
        stats_df.filter("period IS NOT NULL"), baseline_stats_df, ["feature"]
    )
    return join_lookup(stats_df, distances_df, ["period", "feature"])
