"""Credit bureau features for credits at other lenders, aggregated first by credit and then by applicant."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from riskframe.operators.aggregate import (
    aggregate,
    indicator_statistic_exprs,
    statistic_exprs,
    summarize,
)
from riskframe.operators.columns import has_level, string_columns
from riskframe.operators.encode import Vocabulary, aggregate_by_level
from riskframe.operators.joins import join_lookup
from riskframe.operators.levels import compute_level_shares, with_share
from riskframe.operators.skew import join_summary
from riskframe.plans.schema import APPLICANT_ID, CREDIT_ID

# Month range and row count of a credit's monthly balances.
BALANCE_SPAN = {
    "months_balance_min": "min(months_balance)",
    "months_balance_max": "max(months_balance)",
    "months_balance_size": "count(1)",
}

# Statistics computed per applicant for each credit column.
CREDIT_STATISTICS = {
    "days_credit": ("min", "max", "mean", "var"),
    "days_credit_enddate": ("min", "max", "mean"),
    "days_credit_update": ("mean",),
    "credit_day_overdue": ("max", "mean"),
    "amt_credit_max_overdue": ("mean",),
    "amt_credit_sum": ("max", "mean", "sum"),
    "amt_credit_sum_debt": ("max", "mean", "sum"),
    "amt_credit_sum_overdue": ("mean",),
    "amt_credit_sum_limit": ("mean", "sum"),
    "amt_annuity": ("max", "mean"),
    "cnt_credit_prolong": ("sum",),
    "months_balance_min": ("min",),
    "months_balance_max": ("max",),
    "months_balance_size": ("mean", "sum"),
}

# Segment filters, keyed by feature prefix. CREDIT_STATISTICS is also computed for each segment.
SEGMENTS = {
    "active": has_level("credit_active", "Active"),
    "closed": has_level("credit_active", "Closed"),
}


def with_balance_aggregates(
    credits: DataFrame, balances: DataFrame, agg_exprs: Mapping[str, str] = BALANCE_SPAN
) -> DataFrame:
    """Add monthly balance aggregates to each credit. They are NULL for credits with no balances."""
    return join_summary(credits, summarize(balances, CREDIT_ID, agg_exprs), CREDIT_ID)


def with_status_shares(
    credits: DataFrame, balances: DataFrame, balance_levels: Vocabulary
) -> DataFrame:
    """Add the `BALANCE_SPAN` aggregates and the share of months in each status to each credit."""
    return with_balance_aggregates(
        credits, balances, BALANCE_SPAN | indicator_statistic_exprs(balance_levels)
    )


def build_bureau_features(
    credits: DataFrame,
    balances: DataFrame,
    credit_levels: Vocabulary,
    balance_levels: Vocabulary,
) -> DataFrame:
    """Build one row of bureau features per applicant.

    Monthly status shares are averaged over credits, so each credit has equal weight regardless of its duration.
    """
    return aggregate_credits_by_applicant(
        with_status_shares(credits, balances, balance_levels),
        credit_levels,
        balance_levels,
    )


def aggregate_credits_by_applicant(
    credits: DataFrame, credit_levels: Vocabulary, balance_levels: Vocabulary
) -> DataFrame:
    """Build bureau features from credits that already have the columns added by `with_status_shares`."""
    status_shares = indicator_statistic_exprs(balance_levels)
    feature_exprs = (
        statistic_exprs(CREDIT_STATISTICS, "buro")
        | indicator_statistic_exprs(credit_levels, "buro")
        | statistic_exprs(dict.fromkeys(status_shares, ["mean"]), "buro")
    )
    for prefix, condition in SEGMENTS.items():
        feature_exprs |= statistic_exprs(CREDIT_STATISTICS, prefix, where=condition)
    return summarize(credits, APPLICANT_ID, feature_exprs)


def compute_category_shares(credits: DataFrame, balances: DataFrame) -> DataFrame:
    """Return the category shares of `build_bureau_features` in long format, omitting zeros."""
    valid_credits = credits.filter(f"{APPLICANT_ID} IS NOT NULL")
    credit_weights = aggregate_by_level(
        valid_credits,
        string_columns(credits),
        by=[APPLICANT_ID],
        totals={"weight": "double(count(1))"},
    )
    balance_shares = join_lookup(
        valid_credits.select(CREDIT_ID, APPLICANT_ID),
        compute_level_shares(balances, CREDIT_ID),
        [CREDIT_ID],
        "inner",
    )
    # Each credit's shares sum to 1, so an applicant's weights sum to their number of credits with balances.
    balance_weights = aggregate(
        balance_shares, [APPLICANT_ID, "column_name", "level"], {"weight": "sum(share)"}
    )
    return with_share(
        credit_weights.unionByName(balance_weights),
        "weight",
        [APPLICANT_ID, "column_name"],
    ).drop("weight")
