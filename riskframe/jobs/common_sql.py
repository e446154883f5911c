"""Shared SQL fragments for the `*_sql` modules, which define DuckDB reference queries for the corresponding jobs.

The queries read each table from a view of the same name. They share no code with the jobs, and tests compare the
results of the two.
"""

from collections.abc import Iterable

LOAN_TABLES = """application_train application_test bureau bureau_balance previous_application pos_cash_balance
                 installments_payments credit_card_balance""".split()

APPLICATION_NUMERIC_COLUMNS = """cnt_children cnt_fam_members amt_income_total amt_credit amt_annuity amt_goods_price days_birth
                         days_employed days_registration region_rating flag_work_phone own_car_age cnt_enquiries_year
                         ext_risk_1 ext_risk_2 ext_risk_3 home_area home_floors home_common_area""".split()
LABEL_ENCODED_COLUMNS = (
    "code_gender flag_own_car flag_own_realty name_contract_type".split()
)
OTHER_CATEGORICAL_COLUMNS = "income_type education_type family_status occupation_type employer_sector wall_material".split()
APPLICATION_CATEGORICAL_COLUMNS = LABEL_ENCODED_COLUMNS + OTHER_CATEGORICAL_COLUMNS
BUREAU_CATEGORICAL_COLUMNS = "credit_active credit_currency credit_type".split()
PREVIOUS_CATEGORICAL_COLUMNS = (
    """name_contract_type name_contract_status loan_purpose reject_reason sales_channel
                    goods_category""".split()
)
CARD_NUMERIC_COLUMNS = """months_balance amt_balance amt_credit_limit amt_drawings_atm amt_drawings_total amt_min_payment
                  amt_payment_total cnt_drawings sk_dpd sk_dpd_def""".split()

APPLICATION_RATIOS = {
    "days_employed_perc": ("nullif(days_employed, 365243)", "days_birth"),
    "income_credit_perc": ("amt_income_total", "amt_credit"),
    "income_per_person": ("amt_income_total", "cnt_fam_members"),
    "annuity_income_perc": ("amt_annuity", "amt_income_total"),
    "payment_rate": ("amt_annuity", "amt_credit"),
}


def comma_join(parts: Iterable[str]) -> str:
    return ", ".join(parts)


def union_all(queries: Iterable[str]) -> str:
    return " UNION ALL ".join(f"({query})" for query in queries)


def number(value: str) -> str:
    """Cast to double, replacing NaN with NULL. A comparison with NaN would be optimised away by Parquet statistics."""
    return f"if(isnan(({value})::DOUBLE), NULL, ({value})::DOUBLE)"


def divide(dividend: str, divisor: str) -> str:
    return number(f"{dividend}::DOUBLE / {divisor}::DOUBLE")


def aggregates(prefix: str, **spec: str) -> str:
    """Build aggregate expressions: `aggregates("pos_", sk_dpd="max mean")` selects pos_sk_dpd_{max,mean}."""

    def build_agg_expr(column: str, stat: str) -> str:
        x = number(f'"{column}"')
        return {
            "min": f"min({x})",
            "max": f"max({x})",
            "mean": number(f"sum({x}) / count({x})"),
            "sum": number(f"coalesce(sum({x}), 0)"),
            "var": f"CASE WHEN NOT bool_or(isinf({x})) THEN var_samp(CASE WHEN isfinite({x}) THEN {x} END) END",
            "size": "count(*)",
            "nunique": f"count(DISTINCT {x})",
        }[stat] + f' AS "{prefix}{column}_{stat}"'

    return comma_join(
        build_agg_expr(column, stat)
        for column, stats in spec.items()
        for stat in stats.split()
    )


def levels(table: str, columns: Iterable[str]) -> str:
    """Unpivot categorical columns into `column_name` and `level`, keeping all original columns."""
    return (
        "("
        + union_all(
            f"SELECT *, '{name}' AS column_name, {name} AS level FROM {table}"
            for name in columns
        )
        + ")"
    )


def cells(table: str, *id_columns: str) -> str:
    """Unpivot a table to one row per cell, with `column_name`, the value as `text`, and a `missing` flag."""
    cell_struct = (
        "{'text': COLUMNS(*)::VARCHAR, 'is_text': typeof(COLUMNS(*)) = 'VARCHAR'}"
    )
    aliases = [f"row_{name}" for name in id_columns]
    id_projection = "".join(
        f"{name} AS {alias}, " for name, alias in zip(id_columns, aliases)
    )
    return f"""(
        SELECT * EXCLUDE (cell), cell.text, cell.is_text,
               cell.text IS NULL OR (NOT cell.is_text AND cell.text IN ('nan', '-nan')) AS missing
        FROM (SELECT {id_projection}0 AS row_mark, {cell_struct} FROM {table})
        UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE ({comma_join(["row_mark", *aliases])}))))
    )"""


def confusion_counts(reject_condition: str) -> str:
    return comma_join(
        f"count(*) FILTER (WHERE target = {target} AND {negation}({reject_condition})) AS {alias}"
        for alias, target, negation in [
            ("tn", 0, "NOT "),
            ("fp", 0, ""),
            ("fn", 1, "NOT "),
            ("tp", 1, ""),
        ]
    )


def with_midrank(table: str, group_by: str) -> str:
    n_ties = f"count(*) OVER (PARTITION BY {group_by}, score)"
    return f"(SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score) + ({n_ties} - 1) / 2 AS midrank FROM {table})"


N_NEGATIVE = "count(*) FILTER (WHERE target = 0)"
N_POSITIVE = "count(*) FILTER (WHERE target = 1)"

# ROC AUC computed from the Mann-Whitney U statistic.
AUC = f"""(sum(midrank) FILTER (WHERE target = 1) - {N_POSITIVE} * ({N_POSITIVE} + 1) / 2)
          / nullif({N_POSITIVE} * {N_NEGATIVE}, 0)"""

PROFIT = "(tn - 10 * fn) / nullif(fn + tp, 0)"

APPLICATIONS = f"""(
    SELECT *, {comma_join(f"{divide(*operands)} AS {name}" for name, operands in APPLICATION_RATIOS.items())}
    FROM (SELECT 'train' AS origin, * FROM application_train
          UNION ALL BY NAME SELECT 'test' AS origin, * FROM application_test)
)"""

PREVIOUS = f"(SELECT *, {divide('amt_application', 'amt_credit')} AS app_credit_perc FROM previous_application)"

PAYMENTS = f"""(
    SELECT *, {divide("amt_payment", "amt_instalment")} AS payment_perc,
           {number("amt_instalment - amt_payment")} AS payment_diff,
           greatest({number("days_entry_payment - days_instalment")}, 0) AS dpd,
           greatest({number("days_instalment - days_entry_payment")}, 0) AS dbd
    FROM installments_payments
)"""

CREDITS = """(
    SELECT * FROM bureau LEFT JOIN (
        SELECT sk_id_bureau, min(months_balance) AS months_balance_min, max(months_balance) AS months_balance_max,
               count(*) AS months_balance_size, avg((status IS NULL)::INT) AS status_nan_mean
        FROM bureau_balance GROUP BY ALL
    ) USING (sk_id_bureau)
)"""

GROUP_BY_APPLICANT = "WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr"
