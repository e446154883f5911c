"""Jobs that prepare features for model training: pruning, imputation and train/test splitting.

`num_rows` limits each input to its first rows for a trial run. Training and holdout rows are written in one pass, as
the partitions `sets/split=train` and `sets/split=test` of a single table.
"""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from riskframe.jobs.features import write_feature_table
from riskframe.operators.columns import (
    select_features_and_label,
    select_columns,
    numeric_columns,
    sanitize_names,
)
from riskframe.operators.impute import MedianImputer
from riskframe.operators.prune import (
    DEFAULT_MAX_MISSING,
    Pruning,
    drop_unlabelled,
    missing_in_row,
    sweep_pruning,
)
from riskframe.operators.redundancy import (
    FEATURE_SELECTION_SCHEMA,
    evaluate_feature_redundancy,
)
from riskframe.operators.split import (
    DEFAULT_SEED,
    DEFAULT_TEST_SIZE,
    SET_NAMES,
    SPLIT,
    HoldoutSplit,
)
from riskframe.plans.applications import union_applications, with_ratios
from riskframe.plans.feature_table import FeatureBuilder, Selection
from riskframe.plans.schema import (
    APPLICANT_ID,
    APPLICATION_TABLES,
    ORIGIN,
    TARGET,
    read_loan_table,
    read_loan_tables,
)
from riskframe.session import run_concurrently
from riskframe.sources.folders import Folder, publish
from riskframe.sources.tables import create_small_dataframe


def prune_missing(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    column_threshold: float = DEFAULT_MAX_MISSING,
    row_threshold: float = DEFAULT_MAX_MISSING,
) -> DataFrame:
    """Drop marker columns, unlabelled rows, sparse columns and sparse rows from the applications and write a report.

    Returns each retained application with the number of retained columns and its count of missing values in them.
    """
    applications = union_applications(
        read_loan_tables(spark, data_dir, *APPLICATION_TABLES)
    ).drop(ORIGIN)
    pruning = Pruning.fit(applications, TARGET, column_threshold, row_threshold)
    with publish(spark, output) as run:
        pruned = run.write_table("pruned", pruning.apply(applications))
        run.write_table("pruning_report", pruning.report(pruned))
    n_missing = missing_in_row(pruned, pruned.columns)
    return pruned.selectExpr(
        APPLICANT_ID,
        TARGET,
        f"{len(pruned.columns)} AS n_columns",
        f"{n_missing} AS n_missing",
    )


def pruning_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    percentages: Sequence[int] = (10, 20, 40, 60, 80),
) -> DataFrame:
    """Count the columns, rows and loan defaults that remain after pruning with each pair of thresholds."""
    return sweep_pruning(
        read_loan_table(spark, data_dir, "application_train"), TARGET, percentages
    )


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_size: float | int = DEFAULT_TEST_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split labelled applications into shuffled training and holdout sets; `test_size` is a fraction or a row count."""
    labelled = drop_unlabelled(
        read_loan_table(spark, data_dir, "application_train"), TARGET
    )
    dataset = select_features_and_label(labelled, APPLICANT_ID, TARGET)
    holdout = HoldoutSplit.fit(dataset, APPLICANT_ID, test_size, seed)
    with publish(spark, output) as run:
        return _write_splits(run, dataset, holdout).select(APPLICANT_ID, TARGET, SPLIT)


def fill_model_inputs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute numeric inputs for all applications with medians of the labelled rows; write the result and medians."""
    applications = with_ratios(
        union_applications(read_loan_tables(spark, data_dir, *APPLICATION_TABLES))
    )
    features = numeric_columns(applications, without=[APPLICANT_ID, TARGET])
    imputer = MedianImputer.fit(drop_unlabelled(applications, TARGET), features)
    with publish(spark, output) as run:
        run.write_json("medians.json", asdict(imputer))
        run.write_json("feature_names.json", features)
        return run.write_table(
            "filled",
            imputer.apply(applications.select(ORIGIN, APPLICANT_ID, TARGET, *features)),
        )


def build_training_set(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    column_threshold: float = DEFAULT_MAX_MISSING,
    row_threshold: float = DEFAULT_MAX_MISSING,
    test_size: float | int = DEFAULT_TEST_SIZE,
    num_rows: int | None = None,
) -> DataFrame:
    """Build pruned `train` and `test` sets with sanitized column names from the eight loan tables.

    Also writes all features, the pruning report and the feature list. Returns each retained application with its split.
    One scan of the features determines the columns, rows and split, and a second scan writes both sets.
    """
    with publish(spark, output) as run:
        features = write_feature_table(
            read_loan_tables(spark, data_dir, num_rows=num_rows), run
        )
        selection, retained_df = Selection.fit_and_judge(
            features, column_threshold, row_threshold, test_size
        )
        selection.save(run)
        reports = {
            "pruning_report": selection.pruning.report(retained_df),
            "kept_rows": retained_df,
        }
        _, written_reports = run_concurrently(
            spark,
            lambda: _write_splits(
                run, selection.kept_rows(features), selection.holdout
            ),
            lambda: run.write_tables(reports),
        )
    count_exprs = [
        f"{len(selection.pruning.kept_columns)} AS n_columns",
        "n_missing AS n_null",
    ]
    return written_reports["kept_rows"].selectExpr(
        APPLICANT_ID, TARGET, *count_exprs, SPLIT
    )


def drop_redundant_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_correlation: float = 0.95,
    column_threshold: float = DEFAULT_MAX_MISSING,
    row_threshold: float = DEFAULT_MAX_MISSING,
    test_size: float | int = DEFAULT_TEST_SIZE,
    num_rows: int | None = None,
) -> DataFrame:
    """Build the training set without constant or highly correlated features, and report why each was dropped.

    When two features correlate above `max_correlation`, the one with fewer missing values is kept. Writes `train` and
    `test` with the selected features under their sanitized names, and lists them in order in `feature_names.json`.
    """
    with publish(spark, output) as run:
        features = write_feature_table(
            read_loan_tables(spark, data_dir, num_rows=num_rows), run
        )
        selection = Selection.fit(features, column_threshold, row_threshold, test_size)
        pruned = run.write_table(
            "pruned", sanitize_names(selection.pruning.apply(features))
        )
        raw_to_display = FeatureBuilder.load(run).spelled_names()
        display_names = {
            sanitized: raw_to_display.get(raw, raw)
            for sanitized, raw in selection.feature_names.items()
        }
        results = evaluate_feature_redundancy(pruned, display_names, max_correlation)
        selection = selection.without(
            name for name, result in results.items() if result.status != "kept"
        )
        selection.save(run)
        dataset = select_features_and_label(
            select_columns(pruned, [APPLICANT_ID, TARGET, *selection.feature_names]),
            APPLICANT_ID,
            TARGET,
        )
        _write_splits(run, dataset, selection.holdout)
        return run.write_table(
            "judgements",
            create_small_dataframe(spark, results.values(), FEATURE_SELECTION_SCHEMA),
        )


def _write_splits(run: Folder, df: DataFrame, holdout: HoldoutSplit) -> DataFrame:
    return run.write_partitioned("sets", holdout.assign(df), SPLIT, SET_NAMES)
