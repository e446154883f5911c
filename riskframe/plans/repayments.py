"""Repayment features for previous loans at this lender: point-of-sale (POS) and cash loans, instalments and cards."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskframe.functions.numeric import difference, nan_to_null, positive_part, ratio
from riskframe.functions.sql import array, struct
from riskframe.operators.aggregate import (
    FIVE_STATISTICS,
    AggregationSpec,
    indicator_statistic_exprs,
    row_count_expr,
    build_numeric_spec,
    statistic_exprs,
    summarize,
)
from riskframe.operators.columns import (
    drop_columns,
    select_columns,
    with_columns,
    replace_nan_with_null,
)
from riskframe.operators.encode import Vocabulary
from riskframe.operators.skew import join_summary
from riskframe.plans.schema import APPLICANT_ID, LOAN_ID

# Statistics computed per applicant for each column of the monthly POS and cash loan balances.
POS_CASH_STATISTICS = {
    "months_balance": ("max", "mean", "size"),
    "sk_dpd": ("max", "mean"),
    "sk_dpd_def": ("max", "mean"),
}

# Derived columns per payment: fraction paid, shortfall, days past due (dpd) and days before due (dbd).
PAYMENT_MEASURES = {
    "payment_perc": ratio("amt_payment", "amt_instalment"),
    "payment_diff": difference("amt_instalment", "amt_payment"),
    "dpd": positive_part(difference("days_entry_payment", "days_instalment")),
    "dbd": positive_part(difference("days_instalment", "days_entry_payment")),
}

# Statistics computed per applicant for each raw and derived payment column.
PAYMENT_STATISTICS = {
    "num_instalment_version": ("nunique",),
    "dpd": ("max", "mean", "sum"),
    "dbd": ("max", "mean", "sum"),
    "payment_perc": ("max", "mean", "sum", "var"),
    "payment_diff": ("max", "mean", "sum", "var"),
    "amt_instalment": ("max", "mean", "sum"),
    "amt_payment": ("min", "max", "mean", "sum"),
    "days_entry_payment": ("max", "mean", "sum"),
}

RECENT_STATISTICS = {
    "dpd": ("max", "mean", "sum"),
    "payment_diff": ("mean", "var"),
    "amt_payment": ("sum",),
}
BASELINE_STATISTICS = {"dpd": ("mean", "var"), "amt_payment": ("mean",)}


def pos_cash_features(months: DataFrame, levels: Vocabulary) -> DataFrame:
    """Build one row of POS and cash loan features per applicant. `pos_count` counts monthly records, not loans."""
    feature_exprs = (
        statistic_exprs(POS_CASH_STATISTICS, "pos")
        | indicator_statistic_exprs(levels, "pos")
        | row_count_expr("pos")
    )
    return summarize(months, APPLICANT_ID, feature_exprs)


def with_payment_measures(payments: DataFrame) -> DataFrame:
    return with_columns(payments, PAYMENT_MEASURES)


def installment_features(payments: DataFrame, levels: Vocabulary) -> DataFrame:
    """Build one row of instalment features per applicant.

    Partial payments of an instalment count as separate payments, and unpaid instalments are treated as not late.
    """
    feature_exprs = (
        statistic_exprs(PAYMENT_STATISTICS, "instal")
        | indicator_statistic_exprs(levels, "instal")
        | row_count_expr("instal")
    )
    # A distinct count needs two shuffles. Compute it separately so that the many other aggregates need only one.
    distinct_exprs = statistic_exprs({"num_instalment_version": ("nunique",)}, "instal")
    non_distinct_exprs = {
        name: expr for name, expr in feature_exprs.items() if name not in distinct_exprs
    }
    summary = summarize(
        with_payment_measures(payments), APPLICANT_ID, non_distinct_exprs
    )
    summary = summary.join(
        summarize(payments, APPLICANT_ID, distinct_exprs).hint("shuffle_hash"),
        APPLICANT_ID,
    )
    return select_columns(summary, [APPLICANT_ID, *feature_exprs])


def aggregate_recent_payments(
    payments: DataFrame, lookback_days: Sequence[int]
) -> DataFrame:
    """Aggregate each applicant's instalments due within each lookback window before the application.

    The windows overlap, but each payment is read once: a single conditional aggregation computes all windows, and
    the result is then exploded to one row per applicant and window.
    """

    def build_lookback_struct(days: int) -> str:
        in_window = f"days_instalment BETWEEN {-days} AND 0"
        base_fields = {
            "span_days": str(days),
            "n_rows": f"sum(if({in_window}, 1, NULL))",
        }
        return struct(base_fields | statistic_exprs(RECENT_STATISTICS, where=in_window))

    summary = summarize(
        with_payment_measures(payments),
        APPLICANT_ID,
        {"segments": array(map(build_lookback_struct, lookback_days))},
    )
    return summary.selectExpr(APPLICANT_ID, "inline(segments)")


def with_payment_baseline(payments: DataFrame) -> DataFrame:
    """Return each payment with its applicant's baseline statistics and its days-past-due z-score against them."""
    measures_df = replace_nan_with_null(with_payment_measures(payments))
    baseline_df = summarize(
        measures_df,
        APPLICANT_ID,
        statistic_exprs(BASELINE_STATISTICS, "instal") | row_count_expr("instal"),
    )
    detail_df = measures_df.select(
        LOAN_ID, APPLICANT_ID, "num_instalment_number", *BASELINE_STATISTICS
    )
    z_score = nan_to_null("try_divide(dpd - instal_dpd_mean, sqrt(instal_dpd_var))")
    return with_columns(
        join_summary(detail_df, baseline_df, APPLICANT_ID), {"dpd_deviation": z_score}
    )


def build_card_aggregation_spec(statements: DataFrame) -> AggregationSpec:
    """Build a spec that applies all five statistics to every numeric statement column except the IDs."""
    return build_numeric_spec(
        drop_columns(statements, [LOAN_ID]), without=[APPLICANT_ID]
    )


def card_features(statements: DataFrame, levels: Vocabulary) -> DataFrame:
    """Build one row of credit card features per applicant, aggregated across all their cards and months."""
    feature_exprs = statistic_exprs(
        build_card_aggregation_spec(statements), "cc"
    ) | indicator_statistic_exprs(levels, "cc", FIVE_STATISTICS)
    return summarize(statements, APPLICANT_ID, feature_exprs | row_count_expr("cc"))
