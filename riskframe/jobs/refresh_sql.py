"""DuckDB reference queries for the results of the refresh jobs, computed as a full rebuild."""

from riskframe.jobs.common_sql import (
    CARD_NUMERIC_COLUMNS,
    CREDITS,
    GROUP_BY_APPLICANT,
    aggregates,
    comma_join,
    number,
    union_all,
)
from riskframe.jobs.features_sql import APPLICATIONS_WITH_HISTORIES

REBUILT_CARD_FEATURES = f"""
SELECT sk_id_curr,
       CASE count(*) FILTER (WHERE months_balance >= 0) WHEN 0 THEN 'kept' WHEN count(*) THEN 'inserted'
            ELSE 'updated' END AS outcome,
       {aggregates("cc_", **dict.fromkeys(CARD_NUMERIC_COLUMNS, "min max mean sum var"))}, count(*) AS cc_count
FROM credit_card_balance {GROUP_BY_APPLICANT}
"""

REBUILT_BUREAU_ROLLUP = f"""
SELECT sk_id_curr, coalesce(max(months_balance_max) >= 0, false) AS touched,
       {aggregates("buro_", months_balance_min="min", months_balance_max="max")},
       {aggregates("buro_", months_balance_size="mean sum", status_nan_mean="mean")}
FROM {CREDITS} {GROUP_BY_APPLICANT}
"""

_MONTHS = dict.fromkeys(
    ["bureau_balance", "pos_cash_balance", "credit_card_balance"], "months_balance"
)
_MONTHS["installments_payments"] = f"ceil({number('days_instalment')} / 30)"


def _after_load(load_no: int) -> str:
    def subquery(table: str, operator: str) -> str:
        month = _MONTHS[table]
        load_expr = f"CASE WHEN {month} >= 0 THEN 3 WHEN {month} = -1 THEN 2 WHEN {month} = -2 THEN 1 ELSE 0 END"
        return f"(SELECT * FROM main.{table} WHERE {load_expr} {operator} {load_no})"

    sources = (
        subquery(name, "=")
        + " JOIN bureau USING (sk_id_bureau)" * (name == "bureau_balance")
        for name in _MONTHS
    )
    return f"""
        WITH {comma_join(f"{table} AS {subquery(table, '<=')}" for table in _MONTHS)}
        SELECT {load_no} AS load_no, origin, sk_id_curr, buro_months_balance_size_sum, prev_amt_credit_mean,
               pos_sk_dpd_max, pos_count, instal_num_instalment_version_nunique, instal_dpd_mean,
               instal_payment_diff_var, instal_amt_payment_sum, instal_count, cc_amt_balance_mean, cc_count
        FROM {APPLICATIONS_WITH_HISTORIES}
        WHERE {load_no} = 0 OR sk_id_curr IN ({union_all(f"SELECT sk_id_curr FROM {source}" for source in sources)})"""


REBUILT_AFTER_EACH_LOAD = union_all(map(_after_load, range(4)))
