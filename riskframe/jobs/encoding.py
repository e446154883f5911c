"""Jobs for encoding categorical columns and auditing the resulting feature names."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.sql import literal
from riskframe.operators.columns import string_columns, union_by_name
from riskframe.operators.encode import INDICATOR_LABEL, Vocabulary
from riskframe.operators.levels import (
    count_all_levels,
    audit_names,
    compare_level_distributions,
    build_vocabulary_table,
)
from riskframe.plans.applications import union_applications
from riskframe.plans.feature_table import HISTORY_TABLES
from riskframe.plans.schema import (
    APPLICANT_ID,
    APPLICATION_TABLES,
    LOAN_ID,
    ORIGIN,
    read_loan_tables,
)
from riskframe.sources.code_table import EncodedRowsTable
from riskframe.sources.folders import resolve_output_folder, publish
from riskframe.sources.tables import read_table


def category_vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and save the loan tables' category vocabulary, with each level's index, indicator name and row count."""
    tables = read_loan_tables(spark, data_dir)
    sources = {"application": union_applications(tables).drop(ORIGIN)} | {
        name: tables[name] for name in HISTORY_TABLES
    }
    with publish(spark, output) as run:
        return run.write_table("vocabulary", build_vocabulary_table(sources))


def one_hot_saved_vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """One-hot encode test applications with the saved training vocabulary, so that both sets have the same columns.

    Writes the wide table and returns the active indicator for each application and string column.
    """
    train_df, test_df = read_loan_tables(spark, data_dir, *APPLICATION_TABLES).values()
    with publish(spark, output) as run:
        run.write_json("vocabulary.json", asdict(Vocabulary.fit(train_df)))
        vocabulary = Vocabulary(**run.read_json("vocabulary.json"))
        run.write_table("encoded", vocabulary.encode(test_df))
    return vocabulary.locate(test_df, APPLICANT_ID)


def sanitize_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanitize feature names derived from category levels, and flag those that collide or would be pruned."""
    templates = {
        "application_train": "%s",
        "bureau": "buro_%s_mean",
        "previous_application": "prev_%s_mean",
    }
    raw_name_dfs = [
        count_all_levels(df).selectExpr(
            f"format_string({literal(templates[name])}, {INDICATOR_LABEL}) AS raw_name"
        )
        for name, df in read_loan_tables(spark, data_dir, *templates).items()
    ]
    return audit_names(union_by_name(raw_name_dfs))


def train_test_level_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare category distributions between train and test applications, and find levels seen in only one set."""
    train_df, test_df = read_loan_tables(spark, data_dir, *APPLICATION_TABLES).values()
    return compare_level_distributions({"train": train_df, "test": test_df})


def code_next_load(
    spark: SparkSession,
    data_dir: str,
    load_id: str,
    output: str | None = None,
    table: str = "previous_application",
    columns: Sequence[str] = (),
    order_by: str = LOAN_ID,
) -> DataFrame:
    """Label-encode an incremental load using an append-only code table that adds new levels in first-seen order.

    `columns` may have any cardinality and defaults to the applicant ID and all string columns. The job is idempotent
    per `load_id`. Returns the encoded rows from all loads so far.
    """
    df = read_table(spark, data_dir, table)
    store = EncodedRowsTable(
        resolve_output_folder(spark, output),
        columns or [APPLICANT_ID, *string_columns(df)],
        order_by,
    )
    store.apply(str(load_id), df)
    return store.table.read()
