"""Audits of the loan tables: join key integrity, ratio quality, history coverage and predictive power."""

from pyspark.sql import DataFrame

from riskframe.functions.sql import named
from riskframe.operators.aggregate import aggregate, statistic_exprs, summarize
from riskframe.operators.columns import (
    union_with_source,
    union_by_name,
    replace_sentinel_with_null,
)
from riskframe.operators.joins import join_summaries
from riskframe.operators.metrics import outcomes_by_score_name
from riskframe.operators.profile import (
    profile_finite_values,
    check_referential_integrity,
)
from riskframe.operators.ranking import compute_classification_metrics
from riskframe.plans import applications, previous
from riskframe.plans.applications import union_applications
from riskframe.plans.repayments import PAYMENT_MEASURES, with_payment_measures
from riskframe.plans.schema import (
    APPLICANT_ID,
    CREDIT_ID,
    MISSING_DATE_SENTINEL,
    ORIGIN,
    TARGET,
    LoanTables,
)

# Maps each history table keyed by applicant to the flag column marking that an applicant has rows in it.
HISTORY_FLAGS = {
    "bureau": "has_bureau",
    "previous_application": "has_previous",
    "pos_cash_balance": "has_pos",
    "installments_payments": "has_installments",
    "credit_card_balance": "has_card",
}


def audit_join_keys(tables: LoanTables) -> DataFrame:
    """Report NULL keys, orphan keys, duplicate rows and the maximum rows per key for each history table."""
    applications_df = union_applications(tables)
    audits = {
        name: check_referential_integrity(tables[name], applications_df, APPLICANT_ID)
        for name in HISTORY_FLAGS
    }
    audits["bureau_balance"] = check_referential_integrity(
        tables["bureau_balance"], tables["bureau"], CREDIT_ID
    )
    return union_with_source(audits, "table_name")


def audit_ratio_features(tables: LoanTables) -> DataFrame:
    """Report missing and infinite value counts for each ratio feature."""
    ratio_specs = [
        (
            replace_sentinel_with_null(
                union_applications(tables), ["days_employed"], MISSING_DATE_SENTINEL
            ),
            applications.RATIOS,
        ),
        (tables["previous_application"], previous.RATIOS),
        (
            tables["installments_payments"],
            {"payment_perc": PAYMENT_MEASURES["payment_perc"]},
        ),
    ]
    return union_by_name(
        profile_finite_values(df, exprs, "ratio") for df, exprs in ratio_specs
    )


def audit_history_coverage(tables: LoanTables) -> DataFrame:
    """Count applications and defaults by origin and by which history tables contain the applicant."""
    history_bits = union_by_name(
        tables[name].selectExpr(APPLICANT_ID, f"{1 << bit} AS kind")
        for bit, name in enumerate(HISTORY_FLAGS)
    )
    history_bitmasks = summarize(history_bits, APPLICANT_ID, {"kinds": "bit_or(kind)"})
    flags = {
        flag: f"getbit(kinds, {bit}) <=> 1"
        for bit, flag in enumerate(HISTORY_FLAGS.values())
    }
    applications_df = union_applications(tables).select(APPLICANT_ID, ORIGIN, TARGET)
    flagged_df = join_summaries(
        applications_df, [history_bitmasks], APPLICANT_ID
    ).selectExpr(ORIGIN, TARGET, *named(flags))
    n_labelled = f"count({TARGET})"
    n_defaults = f"count_if({TARGET} = 1)"
    count_exprs = {
        "n_applications": "count(1)",
        "n_labelled": n_labelled,
        "n_defaults": n_defaults,
    }
    return aggregate(
        flagged_df,
        [ORIGIN, *flags],
        count_exprs | {"default_rate": f"try_divide({n_defaults}, {n_labelled})"},
    )


def compute_history_feature_auc(tables: LoanTables) -> DataFrame:
    """Compute the ROC AUC of one representative feature per history table, over applicants who have that feature."""
    feature_specs = [
        (tables["bureau"], statistic_exprs({"days_credit": ["mean"]}, "buro")),
        (
            tables["previous_application"],
            {"prev_refused_mean": f"avg(int({previous.SEGMENTS['refused']}))"},
        ),
        (tables["pos_cash_balance"], statistic_exprs({"sk_dpd": ["mean"]}, "pos")),
        (
            with_payment_measures(tables["installments_payments"]),
            statistic_exprs({"dpd": ["mean"]}, "instal"),
        ),
        (
            tables["credit_card_balance"],
            statistic_exprs({"amt_balance": ["mean"]}, "cc"),
        ),
    ]
    summaries = [
        summarize(history_df, APPLICANT_ID, exprs)
        for history_df, exprs in feature_specs
    ]
    joined_df = join_summaries(
        tables["application_train"].select(APPLICANT_ID, TARGET),
        summaries,
        APPLICANT_ID,
    )
    scores = {name: name for _, exprs in feature_specs for name in exprs}
    return compute_classification_metrics(
        outcomes_by_score_name(joined_df, scores, TARGET, "feature")
    )
