"""DuckDB reference queries for the audit jobs."""

from riskframe.jobs.common_sql import (
    APPLICATION_RATIOS,
    APPLICATIONS,
    AUC,
    LOAN_TABLES,
    N_NEGATIVE,
    N_POSITIVE,
    PAYMENTS,
    PREVIOUS,
    cells,
    comma_join,
    number,
    union_all,
    with_midrank,
)

NULL_PROFILE = union_all(
    f"""SELECT '{table}' AS table_name, column_name, count(missing) AS n_rows,
               count(*) FILTER (WHERE missing) AS n_missing, n_missing / nullif(n_rows, 0) AS missing_share,
               coalesce(missing_share > 0.6, false) AS too_sparse,
               count(*) FILTER (WHERE column_name ^@ 'days_' AND try_cast(text AS DOUBLE) = 365243) AS n_sentinel
        FROM (DESCRIBE {table}) LEFT JOIN {cells(table)} USING (column_name) GROUP BY column_name"""
    for table in LOAN_TABLES
)

FEATURE_CORRELATIONS = f"""
WITH numbers AS (
    SELECT row_sk_id_curr, column_name, try_cast(text AS DOUBLE) AS raw,
           CASE WHEN isfinite(raw) AND NOT (column_name = 'days_employed' AND raw = 365243) THEN raw END AS x
    FROM {cells("application_train", "sk_id_curr")} WHERE NOT is_text AND column_name <> 'sk_id_curr'
    UNION ALL BY NAME
    SELECT column_name FROM (DESCRIBE application_train) WHERE column_type <> 'VARCHAR' AND column_name <> 'sk_id_curr'
)
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.x + b.x) AS n_rows,
       {number("corr(a.x, b.x)")} AS correlation
FROM numbers AS a JOIN numbers AS b
  ON a.row_sk_id_curr IS NOT DISTINCT FROM b.row_sk_id_curr AND a.column_name < b.column_name
GROUP BY ALL
"""


def _key_integrity(table: str, key: str, parent_table: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, count(*) AS n_rows, count(*) - count({key}) AS n_null_key,
               count(DISTINCT {key}) AS n_keys, count(DISTINCT {key}) FILTER (WHERE stray) AS n_unknown_keys,
               count({key}) FILTER (WHERE stray) AS n_unknown_rows, coalesce(max(n), 0) AS max_rows_per_key,
               count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS n_repeats
        FROM (SELECT {key}, {key} NOT IN (SELECT {key} FROM {parent_table}) AS stray,
                     count({key}) OVER (PARTITION BY {key}) AS n FROM {table})"""


_HISTORY_TABLES = {
    "has_bureau": "bureau",
    "has_previous": "previous_application",
    "has_pos": "pos_cash_balance",
    "has_installments": "installments_payments",
    "has_card": "credit_card_balance",
}

KEY_INTEGRITY = union_all(
    [
        _key_integrity(table, "sk_id_curr", APPLICATIONS)
        for table in _HISTORY_TABLES.values()
    ]
    + [_key_integrity("bureau_balance", "sk_id_bureau", "bureau")]
)

_RATIO_SOURCES = dict.fromkeys(APPLICATION_RATIOS, APPLICATIONS) | {
    "app_credit_perc": PREVIOUS,
    "payment_perc": PAYMENTS,
}

RATIO_HEALTH = union_all(
    f"""SELECT '{name}' AS ratio, count(*) - count({name}) AS n_null, count({name}) - count(x) AS n_infinite,
               count(x) AS n_finite, min(x) AS finite_min, max(x) AS finite_max, avg(x) AS finite_mean
        FROM (SELECT {name}, CASE WHEN isfinite({name}) THEN {name} END AS x FROM {table})"""
    for name, table in _RATIO_SOURCES.items()
)

HISTORY_COVERAGE = f"""
SELECT origin, {comma_join(_HISTORY_TABLES)}, count(*) AS n_applications, count(target) AS n_labelled,
       {N_POSITIVE} AS n_defaults, n_defaults / nullif(n_labelled, 0) AS default_rate
FROM (SELECT *, {comma_join(f"EXISTS (FROM {table} WHERE sk_id_curr = a.sk_id_curr) AS {flag}" for flag, table in _HISTORY_TABLES.items())}
      FROM {APPLICATIONS} AS a)
GROUP BY origin, {comma_join(_HISTORY_TABLES)}
"""


def _mean_as_score(table: str, expr: str) -> str:
    return f"""(SELECT target, avg({number(expr)}) AS score
                FROM (SELECT sk_id_curr, target FROM application_train) JOIN {table} USING (sk_id_curr)
                WHERE target IN (0, 1) GROUP BY sk_id_curr, target HAVING NOT isnan(score))"""


HISTORY_FEATURE_AUC = union_all(
    f"""SELECT '{name}' AS feature, {N_NEGATIVE} AS n_negative, {N_POSITIVE} AS n_positive, {AUC} AS auc
        FROM {with_midrank(_mean_as_score(table, expr), "true")}"""
    for name, table, expr in [
        ("buro_days_credit_mean", "bureau", "days_credit"),
        (
            "prev_refused_mean",
            "previous_application",
            "name_contract_status IS NOT DISTINCT FROM 'Refused'",
        ),
        ("pos_sk_dpd_mean", "pos_cash_balance", "sk_dpd"),
        ("instal_dpd_mean", PAYMENTS, "dpd"),
        ("cc_amt_balance_mean", "credit_card_balance", "amt_balance"),
    ]
)
