"""DuckDB reference queries for the encoding jobs."""

from riskframe.jobs.common_sql import (
    APPLICATION_CATEGORICAL_COLUMNS,
    APPLICATIONS,
    BUREAU_CATEGORICAL_COLUMNS,
    PREVIOUS_CATEGORICAL_COLUMNS,
    levels,
    union_all,
)


def _vocabulary(table: str, columns: list[str]) -> str:
    return f"""(
        SELECT column_name,
               (row_number() OVER (PARTITION BY column_name ORDER BY level NULLS LAST) - 1)::INT AS level_no,
               level, column_name || '_' || coalesce(level, 'nan') AS indicator, sum(n)::BIGINT AS n_rows
        FROM (SELECT column_name, level, 1 AS n FROM {levels(table, columns)}
              UNION ALL SELECT unnest({columns}), NULL, 0)
        GROUP BY column_name, level
    )"""


CATEGORY_VOCABULARY = union_all(
    f"SELECT '{name}' AS table_name, * FROM {_vocabulary(APPLICATIONS if name == 'application' else name, columns)}"
    for name, columns in {
        "application": APPLICATION_CATEGORICAL_COLUMNS,
        "bureau": BUREAU_CATEGORICAL_COLUMNS,
        "bureau_balance": ["status"],
        "previous_application": PREVIOUS_CATEGORICAL_COLUMNS,
        "pos_cash_balance": ["name_contract_status"],
        "credit_card_balance": ["name_contract_status"],
    }.items()
)

ACTIVE_INDICATORS = f"""
SELECT sk_id_curr, given.column_name, indicator, level_no
FROM {levels("application_test", APPLICATION_CATEGORICAL_COLUMNS)} AS given
LEFT JOIN {_vocabulary("application_train", APPLICATION_CATEGORICAL_COLUMNS)} AS known
  ON given.column_name = known.column_name AND given.level IS NOT DISTINCT FROM known.level
"""

CLEAN_FEATURE_NAMES = rf"""
WITH raw AS (
    SELECT indicator AS raw_name FROM {_vocabulary("application_train", APPLICATION_CATEGORICAL_COLUMNS)}
    UNION SELECT 'buro_' || indicator || '_mean' FROM {_vocabulary("bureau", BUREAU_CATEGORICAL_COLUMNS)}
    UNION SELECT 'prev_' || indicator || '_mean' FROM {_vocabulary("previous_application", PREVIOUS_CATEGORICAL_COLUMNS)}
), clean AS (SELECT raw_name, array_to_string(regexp_extract_all(raw_name, '[\pL\pN]+'), '_') AS clean_name FROM raw),
placed AS (
    SELECT *, count(*) OVER namesakes AS n, row_number() OVER (namesakes ORDER BY raw_name) AS place
    FROM clean WINDOW namesakes AS (PARTITION BY lower(clean_name))
)
SELECT raw_name, clean_name, regexp_matches(raw_name, '_nan_|_XDA_') AS is_marker, n > 1 AS collides,
       CASE WHEN place = 1 THEN clean_name
            WHEN lower(clean_name || '_' || place) IN (SELECT lower(clean_name) FROM clean)
            THEN clean_name || '__' || place ELSE clean_name || '_' || place END AS final_name
FROM placed
"""

LEVEL_SHIFT = f"""
SELECT column_name, level,
       count(*) FILTER (WHERE origin = 'train') AS n_train, count(*) FILTER (WHERE origin = 'test') AS n_test,
       n_train / (SELECT nullif(count(*), 0) FROM application_train) AS share_train,
       n_test / (SELECT nullif(count(*), 0) FROM application_test) AS share_test,
       if(count(DISTINCT origin) = 2, 'both', min(origin)) AS seen_in
FROM {levels(APPLICATIONS, APPLICATION_CATEGORICAL_COLUMNS)} GROUP BY column_name, level
"""
