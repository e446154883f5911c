"""Loan table names, keys and the columns required by the feature pipelines."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.columns import require_columns
from riskframe.sources.tables import read_table, read_tables

APPLICANT_ID = "sk_id_curr"
CREDIT_ID = "sk_id_bureau"
LOAN_ID = "sk_id_prev"
TARGET = "target"
ORIGIN = "origin"
MONTH = "months_balance"

# Marks a missing date in day-offset columns.
MISSING_DATE_SENTINEL = 365243

_APPLICATION_COLUMN_TYPES = {
    "name_contract_type": "string",
    "code_gender": "string",
    "flag_own_car": "string",
    "flag_own_realty": "string",
    "days_birth": "bigint",
    "days_employed": "bigint",
    "amt_income_total": "double",
    "amt_credit": "double",
    "amt_annuity": "double",
    "cnt_fam_members": "double",
}

# Extra columns are allowed: additional string columns are one-hot encoded and all numeric card columns are aggregated.
REQUIRED_COLUMNS: dict[str, dict[str, str]] = {
    "application_train": {
        APPLICANT_ID: "bigint",
        TARGET: "int",
        **_APPLICATION_COLUMN_TYPES,
    },
    "application_test": {APPLICANT_ID: "bigint", **_APPLICATION_COLUMN_TYPES},
    "bureau": {
        CREDIT_ID: "bigint",
        APPLICANT_ID: "bigint",
        "credit_active": "string",
        "days_credit": "bigint",
        "days_credit_enddate": "double",
        "days_credit_update": "bigint",
        "credit_day_overdue": "bigint",
        "amt_credit_max_overdue": "double",
        "amt_credit_sum": "double",
        "amt_credit_sum_debt": "double",
        "amt_credit_sum_overdue": "double",
        "amt_credit_sum_limit": "double",
        "amt_annuity": "double",
        "cnt_credit_prolong": "bigint",
    },
    "bureau_balance": {CREDIT_ID: "bigint", "months_balance": "bigint"},
    "previous_application": {
        LOAN_ID: "bigint",
        APPLICANT_ID: "bigint",
        "name_contract_status": "string",
        "amt_annuity": "double",
        "amt_application": "double",
        "amt_credit": "double",
        "amt_down_payment": "double",
        "amt_goods_price": "double",
        "hour_appr_process_start": "bigint",
        "rate_down_payment": "double",
        "days_decision": "bigint",
        "cnt_payment": "double",
        "days_first_drawing": "double",
        "days_first_due": "double",
        "days_last_due_1st_version": "double",
        "days_last_due": "double",
        "days_termination": "double",
    },
    "pos_cash_balance": {
        APPLICANT_ID: "bigint",
        "months_balance": "bigint",
        "sk_dpd": "bigint",
        "sk_dpd_def": "bigint",
    },
    "installments_payments": {
        APPLICANT_ID: "bigint",
        "num_instalment_version": "double",
        "days_instalment": "double",
        "days_entry_payment": "double",
        "amt_instalment": "double",
        "amt_payment": "double",
    },
    "credit_card_balance": {LOAN_ID: "bigint", APPLICANT_ID: "bigint"},
}

LOAN_TABLES = tuple(REQUIRED_COLUMNS)
APPLICATION_TABLES = ("application_train", "application_test")

LoanTables = Mapping[str, DataFrame]


def validate_required_columns(tables: LoanTables) -> LoanTables:
    """Fail fast if a table is missing a required column."""
    for name, df in tables.items():
        require_columns(df, REQUIRED_COLUMNS[name], name)
    return tables


def read_loan_table(
    spark: SparkSession, data_dir: str, name: str, num_rows: int | None = None
) -> DataFrame:
    return validate_required_columns(
        {name: read_table(spark, data_dir, name, num_rows)}
    )[name]


def read_loan_tables(
    spark: SparkSession, data_dir: str, *names: str, num_rows: int | None = None
) -> LoanTables:
    """Read the named loan tables (all eight by default), optionally limiting each to its first `num_rows` rows."""
    return validate_required_columns(
        read_tables(spark, data_dir, names or LOAN_TABLES, num_rows)
    )
