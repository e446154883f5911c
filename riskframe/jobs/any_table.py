"""Jobs that apply a single operator to any table, for prototyping features that are not yet in a feature plan."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.aggregate import (
    FIVE_STATISTICS,
    AggregationSpec,
    aggregate,
    summarize_spec,
)
from riskframe.operators.columns import (
    filter_level,
    require_columns,
    sanitize_names,
    union_with_source,
    replace_nan_with_null,
)
from riskframe.operators.encode import CategoryCodes, Vocabulary
from riskframe.plans.applications import LABEL_ENCODED_COLUMNS
from riskframe.plans.schema import APPLICANT_ID, LOAN_TABLES, TARGET
from riskframe.sources.tables import read_table, read_tables

_LOAN_TERMS_SPEC = dict.fromkeys(
    ["cnt_instalment", "cnt_instalment_future"], (*FIVE_STATISTICS, "size", "nunique")
)


def aggregate_spec(
    spark: SparkSession,
    data_dir: str,
    table: str = "pos_cash_balance",
    key: str = APPLICANT_ID,
    spec: AggregationSpec | None = None,
    prefix: str = "",
    only: Sequence[str | None] = (),
) -> DataFrame:
    """Aggregate a table by key using a column-to-statistics mapping. Defaults to POS and cash loan terms.

    `only` is a (column, level) pair that filters the input to one category before aggregating.
    """
    df = read_table(spark, data_dir, table)
    spec = spec or _LOAN_TERMS_SPEC
    require_columns(df, [key, *spec, *only[:1]], table)
    return summarize_spec(filter_level(df, *only) if only else df, key, spec, prefix)


def one_hot(
    spark: SparkSession,
    data_dir: str,
    table: str = "bureau",
    null_indicator: bool = True,
) -> DataFrame:
    """One-hot encode all string columns of a table, then sanitize and deduplicate the column names."""
    df = replace_nan_with_null(read_table(spark, data_dir, table))
    return sanitize_names(Vocabulary.fit(df, null_indicator=null_indicator).encode(df))


def factorize(
    spark: SparkSession,
    data_dir: str,
    table: str = "application_train",
    columns: Sequence[str] = LABEL_ENCODED_COLUMNS,
    order_by: Sequence[str] = (APPLICANT_ID,),
) -> DataFrame:
    """Label-encode the given columns as 0, 1, 2, ... in order of first appearance, with -1 for NULL."""
    df = replace_nan_with_null(read_table(spark, data_dir, table))
    require_columns(df, [*columns, *order_by], table)
    return CategoryCodes.fit(df, columns, order_by).encode(df)


def row_counts(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = LOAN_TABLES
) -> DataFrame:
    """Count the rows in each table, and the defaults in tables that have a target column."""

    def count_rows(df: DataFrame) -> DataFrame:
        n_defaults = (
            f"count_if({TARGET} = 1)" if TARGET in df.columns else "bigint(NULL)"
        )
        return aggregate(df, [], {"n_rows": "count(1)", "n_defaults": n_defaults})

    return union_with_source(
        {
            name: count_rows(df)
            for name, df in read_tables(spark, data_dir, tables).items()
        },
        "table_name",
    )
