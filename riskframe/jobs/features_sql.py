"""DuckDB reference queries for the expected output of the feature jobs."""

from riskframe.jobs.common_sql import (
    APPLICATION_RATIOS,
    APPLICATIONS,
    BUREAU_CATEGORICAL_COLUMNS,
    CARD_NUMERIC_COLUMNS,
    LABEL_ENCODED_COLUMNS,
    CREDITS,
    LOAN_TABLES,
    OTHER_CATEGORICAL_COLUMNS,
    PAYMENTS,
    GROUP_BY_APPLICANT,
    PREVIOUS,
    PREVIOUS_CATEGORICAL_COLUMNS,
    aggregates,
    levels,
    comma_join,
    number,
)

# Aggregate functions to apply to each column, per history table.
_CREDIT_AGGREGATES = dict(
    days_credit="min max mean var",
    days_credit_enddate="min max mean",
    days_credit_update="mean",
    credit_day_overdue="max mean",
    amt_credit_max_overdue="mean",
    amt_credit_sum="max mean sum",
    amt_credit_sum_debt="max mean sum",
    amt_credit_sum_overdue="mean",
    amt_credit_sum_limit="mean sum",
    amt_annuity="max mean",
    cnt_credit_prolong="sum",
    months_balance_min="min",
    months_balance_max="max",
    months_balance_size="mean sum",
)
_PREVIOUS_AGGREGATES = dict(
    amt_annuity="min max mean",
    amt_application="min max mean",
    amt_credit="min max mean",
    app_credit_perc="min max mean var",
    amt_down_payment="min max mean",
    amt_goods_price="min max mean",
    hour_appr_process_start="min max mean",
    rate_down_payment="min max mean",
    days_decision="min max mean",
    cnt_payment="mean sum",
)
_POS_CASH_AGGREGATES = dict(
    months_balance="max mean size", sk_dpd="max mean", sk_dpd_def="max mean"
)
_PAYMENT_AGGREGATES = dict(
    num_instalment_version="nunique",
    dpd="max mean sum",
    dbd="max mean sum",
    payment_perc="max mean sum var",
    payment_diff="max mean sum var",
    amt_instalment="max mean sum",
    amt_payment="min max mean sum",
    days_entry_payment="max mean sum",
)

_DAY_COLUMNS = "days_first_drawing days_first_due days_last_due_1st_version days_last_due days_termination".split()


def _segments(table: str, agg_spec: dict[str, str], **segment_filters: str) -> str:
    base_query, *other_queries = (
        f"(SELECT sk_id_curr, {aggregates(f'{prefix}_', **agg_spec)} FROM (FROM {table} WHERE {predicate}) {GROUP_BY_APPLICANT})"
        for prefix, predicate in segment_filters.items()
    )
    return f"SELECT * FROM {base_query}" + "".join(
        f" LEFT JOIN {query} USING (sk_id_curr)" for query in other_queries
    )


def _with_null_indicators(table: str, columns: list[str]) -> str:
    return f"(SELECT *, {comma_join(f'({name} IS NULL)::INT AS {name}_nan' for name in columns)} FROM {table})"


def _code(name: str) -> str:
    return f"if({name} IS NULL, -1, dense_rank() OVER (ORDER BY {name} IS NULL, first_{name}) - 1)::INT AS {name}"


APPLICATION_FEATURES = f"""
WITH entered AS (SELECT *, row_number() OVER (ORDER BY origin DESC, sk_id_curr) AS entry FROM {APPLICATIONS}),
seen AS (
    SELECT *, {comma_join(f"min(entry) OVER (PARTITION BY {name}) AS first_{name}" for name in LABEL_ENCODED_COLUMNS)} FROM entered
)
SELECT origin, sk_id_curr, target, {comma_join(map(_code, LABEL_ENCODED_COLUMNS))},
       (SELECT {" + ".join(f"count(DISTINCT {name})" for name in OTHER_CATEGORICAL_COLUMNS)} FROM entered)::INT AS n_indicators,
       {" + ".join(f"({name} IS NOT NULL)::INT" for name in OTHER_CATEGORICAL_COLUMNS)} AS n_set,
       nullif(days_employed, 365243) AS days_employed, {comma_join(APPLICATION_RATIOS)}
FROM seen
"""

BUREAU_FEATURES = _segments(
    CREDITS,
    _CREDIT_AGGREGATES,
    buro="true",
    active="credit_active = 'Active'",
    closed="credit_active = 'Closed'",
)

BUREAU_CREDIT_BALANCES = f"""
SELECT sk_id_bureau, sk_id_curr, credit_active, months_balance_min, months_balance_max, months_balance_size
FROM {CREDITS}
"""

BUREAU_CATEGORY_SHARES = f"""
WITH held AS (
    SELECT *, count(*) OVER applicant AS n_credits, count(months_balance_size) OVER applicant AS n_with_balances
    FROM {CREDITS} WHERE sk_id_curr IS NOT NULL WINDOW applicant AS (PARTITION BY sk_id_curr)
)
SELECT sk_id_curr, column_name, level, sum(1 / n_credits) AS share FROM {levels("held", BUREAU_CATEGORICAL_COLUMNS)} GROUP BY ALL
UNION ALL
SELECT sk_id_curr, 'status', status, sum(1 / months_balance_size / n_with_balances)
FROM held JOIN bureau_balance USING (sk_id_bureau) GROUP BY ALL
"""

CLEAN_PREVIOUS_APPLICATIONS = f"""
SELECT sk_id_prev, sk_id_curr, {comma_join(f"nullif({number(name)}, 365243) AS {name}" for name in _DAY_COLUMNS)},
       {" + ".join(f"({name} IS NOT DISTINCT FROM 365243)::INT" for name in _DAY_COLUMNS)} AS n_replaced, app_credit_perc
FROM {PREVIOUS}
"""

_PREVIOUS_SEGMENTS = _segments(
    PREVIOUS,
    _PREVIOUS_AGGREGATES,
    prev="true",
    approved="name_contract_status = 'Approved'",
    refused="name_contract_status = 'Refused'",
)

PREVIOUS_FEATURES = f"""
SELECT sk_id_curr, COLUMNS('^prev_'), COLUMNS('^(approved|refused)_')
FROM ({_PREVIOUS_SEGMENTS}) JOIN (
    SELECT sk_id_curr, {aggregates("prev_", **{f"{name}_nan": "mean" for name in PREVIOUS_CATEGORICAL_COLUMNS})}
    FROM {_with_null_indicators("previous_application", PREVIOUS_CATEGORICAL_COLUMNS)} {GROUP_BY_APPLICANT}
) USING (sk_id_curr)
"""

PREVIOUS_CATEGORY_SHARES = f"""
SELECT sk_id_curr, column_name, level, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY sk_id_curr, column_name) AS share
FROM {levels("previous_application", PREVIOUS_CATEGORICAL_COLUMNS)} {GROUP_BY_APPLICANT}, column_name, level
"""

POS_CASH_FEATURES = f"""
SELECT sk_id_curr, {aggregates("pos_", **_POS_CASH_AGGREGATES, name_contract_status_nan="mean")}, count(*) AS pos_count
FROM {_with_null_indicators("pos_cash_balance", ["name_contract_status"])} {GROUP_BY_APPLICANT}
"""

INSTALLMENT_FEATURES = f"""
SELECT sk_id_curr, {aggregates("instal_", **_PAYMENT_AGGREGATES)}, count(*) AS instal_count
FROM {PAYMENTS} {GROUP_BY_APPLICANT}
"""

PAYMENTS_AGAINST_HABIT = f"""
SELECT sk_id_prev, sk_id_curr, num_instalment_number, dpd, {number("amt_payment")} AS amt_payment,
       instal_dpd_mean, instal_dpd_var, instal_amt_payment_mean, instal_count,
       {number("(dpd - instal_dpd_mean) / nullif(sqrt(instal_dpd_var), 0)")} AS dpd_deviation
FROM {PAYMENTS} LEFT JOIN (
    SELECT sk_id_curr, {aggregates("instal_", dpd="mean var", amt_payment="mean")}, count(*) AS instal_count
    FROM {PAYMENTS} {GROUP_BY_APPLICANT}
) USING (sk_id_curr)
"""

INSTALLMENT_RECENT_SEGMENTS = f"""
WITH spanned AS (SELECT *, unnest([90, 365, 730]) AS span_days FROM {PAYMENTS} WHERE sk_id_curr IS NOT NULL)
SELECT * FROM (SELECT DISTINCT sk_id_curr, span_days FROM spanned) LEFT JOIN (
    SELECT sk_id_curr, span_days, count(*) AS n_rows,
           {aggregates("", dpd="max mean sum", payment_diff="mean var", amt_payment="sum")}
    FROM spanned WHERE days_instalment BETWEEN -span_days AND 0 GROUP BY ALL
) USING (sk_id_curr, span_days)
"""

CREDIT_CARD_FEATURES = f"""
SELECT sk_id_curr,
       {aggregates("cc_", **dict.fromkeys([*CARD_NUMERIC_COLUMNS, "name_contract_status_nan"], "min max mean sum var"))},
       count(*) AS cc_count
FROM {_with_null_indicators("credit_card_balance", ["name_contract_status"])} {GROUP_BY_APPLICANT}
"""

CARD_INDICATOR_STATS = f"""
WITH paired AS (
    SELECT *, unnest((SELECT list(level) FROM (SELECT name_contract_status AS level FROM credit_card_balance
                                               UNION SELECT NULL))) AS level
    FROM credit_card_balance
)
SELECT sk_id_curr, level, min(x) AS indicator_min, max(x) AS indicator_max, avg(x) AS indicator_mean,
       sum(x)::BIGINT AS indicator_sum, var_samp(x) AS indicator_var
FROM (SELECT *, (name_contract_status IS NOT DISTINCT FROM level)::INT AS x FROM paired) {GROUP_BY_APPLICANT}, level
"""

APPLICATIONS_WITH_HISTORIES = f"""{APPLICATIONS}
LEFT JOIN ({BUREAU_FEATURES}) USING (sk_id_curr)
LEFT JOIN ({PREVIOUS_FEATURES}) USING (sk_id_curr)
LEFT JOIN ({POS_CASH_FEATURES}) USING (sk_id_curr)
LEFT JOIN ({INSTALLMENT_FEATURES}) USING (sk_id_curr)
LEFT JOIN ({CREDIT_CARD_FEATURES}) USING (sk_id_curr)
"""

HEADLINE_FEATURES = f"""
SELECT origin, sk_id_curr, target, payment_rate, buro_days_credit_mean, buro_months_balance_size_sum,
       active_amt_credit_sum_debt_sum, prev_amt_credit_mean, refused_cnt_payment_sum, pos_sk_dpd_max, pos_count,
       instal_dpd_mean, instal_amt_payment_sum, instal_count, cc_amt_balance_mean, cc_count
FROM {APPLICATIONS_WITH_HISTORIES}
"""

# DuckDB preserves file and row order, so LIMIT returns the first rows.
FEATURES_OF_FIRST_ROWS = f"""
WITH {comma_join(f"{table} AS MATERIALIZED (FROM main.{table} LIMIT 10000)" for table in LOAN_TABLES)}
{HEADLINE_FEATURES}
"""
