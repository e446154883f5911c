"""Jobs that build features from individual loan tables or from all of them.

`num_rows` limits each input to its first rows for a trial run and avoids reading more than needed.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.numeric import count_true
from riskframe.functions.sql import ident
from riskframe.operators.aggregate import aggregate, statistic_exprs
from riskframe.operators.columns import select_columns
from riskframe.operators.encode import Vocabulary
from riskframe.operators.levels import build_indicator_table, compute_level_shares
from riskframe.plans import applications, bureau, previous, repayments
from riskframe.plans.csv_tables import read_csv_tables
from riskframe.plans.feature_table import FeatureBuilder
from riskframe.plans.schema import (
    APPLICANT_ID,
    APPLICATION_TABLES,
    CREDIT_ID,
    LOAN_ID,
    ORIGIN,
    TARGET,
    LoanTables,
    read_loan_table,
    read_loan_tables,
)
from riskframe.session import parallel_map
from riskframe.sources.folders import Folder, publish

# The subset of features that jobs return as a preview of the full table.
HEADLINE_FEATURES = (
    "payment_rate",
    "buro_days_credit_mean",
    "buro_months_balance_size_sum",
    "active_amt_credit_sum_debt_sum",
    "prev_amt_credit_mean",
    "refused_cnt_payment_sum",
    "pos_sk_dpd_max",
    "pos_count",
    "instal_dpd_mean",
    "instal_amt_payment_sum",
    "instal_count",
    "cc_amt_balance_mean",
    "cc_count",
)


def application_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    null_indicator: bool = False,
    num_rows: int | None = None,
) -> DataFrame:
    """Union train and test applications, encode categorical columns, add five ratios and write the wide table.

    Also writes the category levels and each input's row count. The returned DataFrame summarises the one-hot columns
    as two counts, `n_indicators` and `n_set`.
    """
    union_df = applications.union_applications(
        read_loan_tables(spark, data_dir, *APPLICATION_TABLES, num_rows=num_rows)
    )
    encoder = applications.ApplicationEncoder.fit(union_df, null_indicator)
    with publish(spark, output) as run:
        run.write_json("levels.json", asdict(encoder))
        features_df = run.write_table("features", encoder.encode(union_df))
        count_exprs = {
            f"n_{origin}": f"count_if({ORIGIN} = '{origin}')"
            for origin in ("train", "test")
        }
        run.write_table("row_counts", aggregate(features_df, [], count_exprs))
    is_set_exprs = [
        f"{ident(indicator.name())} = 1" for indicator in encoder.vocabulary.indicators
    ]
    return features_df.selectExpr(
        ORIGIN,
        APPLICANT_ID,
        TARGET,
        *applications.LABEL_ENCODED_COLUMNS,
        f"{len(is_set_exprs)} AS n_indicators",
        f"{count_true(is_set_exprs)} AS n_set",
        "days_employed",
        *applications.RATIOS,
    )


def bureau_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    null_indicator: bool = True,
    num_rows: int | None = None,
) -> DataFrame:
    """Aggregate each applicant's credits at other lenders (all, active, closed) and write the wide table.

    Returns the numeric features; the category shares are only in the written table.
    """
    tables = read_loan_tables(
        spark, data_dir, "bureau", "bureau_balance", num_rows=num_rows
    )
    vocabularies = parallel_map(
        spark,
        lambda df: Vocabulary.fit(df, null_indicator=null_indicator),
        tables.values(),
    )
    with publish(spark, output) as run:
        run.write_json("levels.json", dict(zip(tables, map(asdict, vocabularies))))
        features_df = run.write_table(
            "features", bureau.build_bureau_features(*tables.values(), *vocabularies)
        )
    numeric_columns = [
        name
        for prefix in ("buro", *bureau.SEGMENTS)
        for name in statistic_exprs(bureau.CREDIT_STATISTICS, prefix)
    ]
    return features_df.select(APPLICANT_ID, *numeric_columns)


def bureau_credit_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the month range and count of monthly balances to each bureau record, keeping credits without balances."""
    credits_df, balances_df = read_loan_tables(
        spark, data_dir, "bureau", "bureau_balance"
    ).values()
    return bureau.with_balance_aggregates(
        credits_df.select(CREDIT_ID, APPLICANT_ID, "credit_active"), balances_df
    )


def bureau_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's share of credits per category, and monthly status shares averaged over credits."""
    return bureau.compute_category_shares(
        *read_loan_tables(spark, data_dir, "bureau", "bureau_balance").values()
    )


def clean_previous_applications(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write previous applications with sentinel days set to null and the requested-to-offered credit ratio added."""
    cleaned_df = previous.clean_previous(
        read_loan_table(spark, data_dir, "previous_application")
    )
    with publish(spark, output) as run:
        written_df = run.write_table("previous_application", cleaned_df)
    return written_df.select(
        LOAN_ID, APPLICANT_ID, *previous.DAY_COLUMNS, "n_replaced", *previous.RATIOS
    )


def previous_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    null_indicator: bool = True,
    num_rows: int | None = None,
) -> DataFrame:
    """Aggregate each applicant's previous applications (all, approved, refused) and write the wide table."""
    history_df = read_loan_table(spark, data_dir, "previous_application", num_rows)
    return _write_summary(
        history_df, previous.previous_features, output, null_indicator
    )


def previous_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's share of previous applications per category for every string column."""
    return compute_level_shares(
        read_loan_table(spark, data_dir, "previous_application"), APPLICANT_ID
    )


def pos_cash_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    null_indicator: bool = True,
    num_rows: int | None = None,
) -> DataFrame:
    """Aggregate the monthly status of each applicant's point-of-sale and cash loans and write the wide table."""
    history_df = read_loan_table(spark, data_dir, "pos_cash_balance", num_rows)
    return _write_summary(
        history_df, repayments.pos_cash_features, output, null_indicator
    )


def installment_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    null_indicator: bool = True,
    num_rows: int | None = None,
) -> DataFrame:
    """Aggregate each applicant's late, early and partial payments and write the feature table."""
    history_df = read_loan_table(spark, data_dir, "installments_payments", num_rows)
    return _write_summary(
        history_df, repayments.installment_features, output, null_indicator
    )


def payments_against_habit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each payment's days past due and amount with the applicant's baseline to detect behaviour changes."""
    return repayments.with_payment_baseline(
        read_loan_table(spark, data_dir, "installments_payments")
    )


def installment_recent_segments(
    spark: SparkSession, data_dir: str, spans: Sequence[int] = (90, 365, 730)
) -> DataFrame:
    """Compute payment statistics over overlapping lookback windows of `spans` days before the application."""
    return repayments.aggregate_recent_payments(
        read_loan_table(spark, data_dir, "installments_payments"), spans
    )


def credit_card_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    null_indicator: bool = True,
    num_rows: int | None = None,
) -> DataFrame:
    """Compute the min, max, mean, sum and variance of every card column per applicant and write the wide table."""
    history_df = read_loan_table(spark, data_dir, "credit_card_balance", num_rows)
    return _write_summary(history_df, repayments.card_features, output, null_indicator)


def card_indicator_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate every card status indicator per applicant, including statuses the applicant never had."""
    statements_df = read_loan_table(spark, data_dir, "credit_card_balance")
    return build_indicator_table(
        statements_df, APPLICANT_ID, "name_contract_status"
    ).selectExpr(
        APPLICANT_ID,
        "level",
        "int(indicator_min) AS indicator_min",
        "int(indicator_max) AS indicator_max",
        "indicator_mean",
        "bigint(indicator_sum) AS indicator_sum",
        "indicator_var",
    )


def assemble_feature_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    num_rows: int | None = None,
) -> DataFrame:
    """Build and write the full feature table: every application joined to aggregates of the five history tables."""
    with publish(spark, output) as run:
        return preview(
            write_feature_table(
                read_loan_tables(spark, data_dir, num_rows=num_rows), run
            )
        )


def trial_feature_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    num_rows: int = 10_000,
) -> DataFrame:
    """Run the full feature job on the first `num_rows` rows of each table, at a cost independent of table size."""
    return assemble_feature_table(spark, data_dir, output, num_rows)


def features_from_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    types: Mapping[str, Mapping[str, str]] | None = None,
    num_rows: int | None = None,
    show_texts: Sequence[str] = (),
) -> DataFrame:
    """Build and write the full feature table directly from eight `<name>.csv` files, allowing multiline records.

    `row_no` is an application's position in its file and sets the label encoding order. `types` declares additional
    column types per table; undeclared types are inferred. The result includes the label-encoded columns and the raw
    values of the columns in `show_texts`.
    """
    tables = read_csv_tables(spark, data_dir, types, num_rows, row_no="row_no")
    with publish(spark, output) as run:
        tables = run.child("loaded").write_tables(tables)
        features_df = write_feature_table(tables, run, entry_order="row_no")
    n_indicators = len(FeatureBuilder.load(run).applications.vocabulary.indicators)
    raw_values_df = select_columns(
        applications.union_applications(tables), [ORIGIN, "row_no", *show_texts]
    )
    base_columns = [
        ORIGIN,
        APPLICANT_ID,
        "row_no",
        TARGET,
        *map(ident, show_texts),
        *applications.LABEL_ENCODED_COLUMNS,
    ]
    select_exprs = [
        *base_columns,
        f"{n_indicators} AS n_indicators",
        *_available_headline_features(features_df),
    ]
    return features_df.join(raw_values_df, [ORIGIN, "row_no"]).selectExpr(*select_exprs)


def write_feature_table(
    tables: LoanTables, run: Folder, entry_order: str = APPLICANT_ID
) -> DataFrame:
    """Write the features and category levels to `run`, so downstream steps read only the columns and rows they need."""
    builder = FeatureBuilder.fit(tables, entry_order)
    builder.save(run)
    return run.write_table("features", builder.build(tables))


def preview(features_df: DataFrame) -> DataFrame:
    """Select a few features from each source for every application in the feature table."""
    return features_df.select(
        ORIGIN, APPLICANT_ID, TARGET, *_available_headline_features(features_df)
    )


def _available_headline_features(features_df: DataFrame) -> list[str]:
    return [name for name in HEADLINE_FEATURES if name in features_df.columns]


def _write_summary(
    history_df: DataFrame,
    feature_fn: Callable[[DataFrame, Vocabulary], DataFrame],
    output: str | None,
    null_indicator: bool,
) -> DataFrame:
    """Write the fitted vocabulary and the output of `feature_fn`. Return the columns independent of observed levels."""
    vocabulary = Vocabulary.fit(history_df, null_indicator=null_indicator)
    with publish(history_df.sparkSession, output) as run:
        run.write_json("levels.json", asdict(vocabulary))
        features_df = run.write_table("features", feature_fn(history_df, vocabulary))
    empty_vocabulary = Vocabulary(
        {column: [] for column in vocabulary.levels},
        null_indicator,
        vocabulary.reserved_names,
    )
    return select_columns(features_df, feature_fn(history_df, empty_vocabulary).columns)
