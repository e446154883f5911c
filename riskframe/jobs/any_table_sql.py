"""DuckDB reference queries for the single-operator jobs with their default parameters."""

from riskframe.jobs.common_sql import (
    APPLICATION_NUMERIC_COLUMNS,
    LABEL_ENCODED_COLUMNS,
    LOAN_TABLES,
    GROUP_BY_APPLICANT,
    aggregates,
    comma_join,
    number,
    union_all,
)
from riskframe.jobs.features_sql import APPLICATION_FEATURES

_ALL_AGGREGATES = "min max mean sum var size nunique"

LOAN_TERMS = f"""
SELECT sk_id_curr, {aggregates("", cnt_instalment=_ALL_AGGREGATES, cnt_instalment_future=_ALL_AGGREGATES)}
FROM pos_cash_balance {GROUP_BY_APPLICANT}
"""

_INTEGER_COLUMNS = (
    "cnt_children",
    "days_birth",
    "days_employed",
    "region_rating",
    "flag_work_phone",
)

ENCODED_APPLICATIONS = f"""
SELECT form.* REPLACE (
    {comma_join(f"coded.{name} AS {name}" for name in LABEL_ENCODED_COLUMNS)},
    {comma_join(f"{number(name)} AS {name}" for name in APPLICATION_NUMERIC_COLUMNS if name not in _INTEGER_COLUMNS)}
)
FROM application_train AS form JOIN ({APPLICATION_FEATURES}) AS coded USING (sk_id_curr) WHERE origin = 'train'
"""

ROW_COUNTS = union_all(f"""SELECT '{table}' AS table_name, count(*) AS n_rows,
               {"count(*) FILTER (WHERE target = 1)" if table == "application_train" else "NULL"} AS n_defaults
        FROM {table}""" for table in LOAN_TABLES)
