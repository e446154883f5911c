"""Data quality jobs that audit the loan tables before feature engineering."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import profile
from riskframe.operators.columns import (
    numeric_columns,
    union_with_source,
    replace_sentinel_with_null,
)
from riskframe.operators.correlation import pairwise_correlations
from riskframe.operators.prune import DEFAULT_MAX_MISSING
from riskframe.operators.quantiles import finite_value_exprs, compute_bin_edges
from riskframe.plans import audits
from riskframe.plans.schema import (
    APPLICANT_ID,
    APPLICATION_TABLES,
    LOAN_ID,
    MISSING_DATE_SENTINEL,
    TARGET,
    read_loan_table,
    read_loan_tables,
)


def null_profile(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_MAX_MISSING
) -> DataFrame:
    """Count missing values and date sentinels per column, and flag columns whose missing rate exceeds `threshold`."""

    def profile_table(df: DataFrame) -> DataFrame:
        day_columns = [name for name in numeric_columns(df) if name.startswith("days_")]
        return profile.profile_missing_values(
            df, MISSING_DATE_SENTINEL, day_columns, threshold
        )

    return union_with_source(
        {
            name: profile_table(df)
            for name, df in read_loan_tables(spark, data_dir).items()
        },
        "table_name",
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to detect constant columns and ID-like strings before encoding."""
    tables = read_loan_tables(spark, data_dir)
    return union_with_source(
        {name: profile.estimate_distinct_counts(df) for name, df in tables.items()},
        "table_name",
    )


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, n_bins: int = 32
) -> DataFrame:
    """Estimate equal-frequency bin edges for the numeric application and payment columns to check for outliers."""
    tables = dict(
        read_loan_tables(spark, data_dir, "application_train", "installments_payments")
    )
    tables["application_train"] = replace_sentinel_with_null(
        tables["application_train"], ["days_employed"], MISSING_DATE_SENTINEL
    )
    excluded_cols = [APPLICANT_ID, LOAN_ID, TARGET]
    bin_edges = {
        name: compute_bin_edges(
            df, finite_value_exprs(numeric_columns(df, excluded_cols)), n_bins
        )
        for name, df in tables.items()
    }
    return union_with_source(bin_edges, "table_name")


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate numeric application columns with the target and with each other to find redundant features."""
    train_df = replace_sentinel_with_null(
        read_loan_table(spark, data_dir, "application_train"),
        ["days_employed"],
        MISSING_DATE_SENTINEL,
    )
    return pairwise_correlations(
        train_df, numeric_columns(train_df, without=[APPLICANT_ID])
    )


def key_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit join keys for history rows that the feature joins would drop or double-count."""
    return audits.audit_join_keys(read_loan_tables(spark, data_dir))


def ratio_health_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and infinite values in each ratio feature, since pruning does not detect infinities."""
    table_names = [*APPLICATION_TABLES, "previous_application", "installments_payments"]
    return audits.audit_ratio_features(read_loan_tables(spark, data_dir, *table_names))


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applications and defaults by available history tables to show where features will be missing."""
    return audits.audit_history_coverage(
        read_loan_tables(spark, data_dir, *APPLICATION_TABLES, *audits.HISTORY_FLAGS)
    )


def history_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC of one feature from each history table as a predictor of default."""
    auc_df = audits.compute_history_feature_auc(
        read_loan_tables(spark, data_dir, "application_train", *audits.HISTORY_FLAGS)
    )
    return auc_df.select("feature", "n_negative", "n_positive", "auc")
