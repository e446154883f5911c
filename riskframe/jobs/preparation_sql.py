"""DuckDB reference queries for the results of the preparation jobs."""

from riskframe.jobs.common_sql import (
    APPLICATION_NUMERIC_COLUMNS,
    APPLICATION_RATIOS,
    APPLICATIONS,
    cells,
    comma_join,
)

_LABELLED_CELLS = f"""(
    SELECT *, count(*) OVER same_column AS n_rows, sum(missing::INT) OVER same_column AS n_gaps
    FROM {cells("(FROM application_train WHERE target IS NOT NULL)", "sk_id_curr", "target")}
    WINDOW same_column AS (PARTITION BY column_name)
)"""

PRUNED_APPLICATIONS = f"""
SELECT row_sk_id_curr AS sk_id_curr, row_target AS target, count(*)::INT AS n_columns,
       sum(missing::INT)::INT AS n_missing
FROM {_LABELLED_CELLS} WHERE 100 * n_gaps <= 60 * n_rows GROUP BY ALL HAVING 100 * n_missing <= 60 * n_columns
"""

PRUNING_THRESHOLD_SWEEP = f"""
WITH grid AS (SELECT unnest([10, 20, 40, 60, 80]) AS pct),
judged AS (SELECT *, 100 * n_gaps > pct * n_rows AS dropped FROM {_LABELLED_CELLS} JOIN grid ON true),
dropped AS (
    SELECT pct, list(DISTINCT column_name ORDER BY column_name) AS names FROM judged WHERE dropped GROUP BY pct
), per_row AS (
    SELECT pct, row_target AS target, count(*) AS n_kept, sum(missing::INT) AS n_missing
    FROM judged WHERE NOT dropped GROUP BY pct, row_sk_id_curr, row_target
)
SELECT column_pct, row_pct,
       ((SELECT count(*) FROM (DESCRIBE application_train)) - coalesce(len(names), 0))::INT AS n_columns,
       count(target) AS n_rows, count(*) FILTER (WHERE target = 1) AS n_defaults,
       coalesce(array_to_string(names, ','), '') AS dropped_columns
FROM (SELECT pct AS column_pct, unnest([10, 20, 40, 60, 80]) AS row_pct FROM grid)
LEFT JOIN dropped ON dropped.pct = column_pct
LEFT JOIN per_row ON per_row.pct = column_pct AND 100 * n_missing <= row_pct * n_kept
GROUP BY column_pct, row_pct, names
"""

_FEATURES = [*APPLICATION_NUMERIC_COLUMNS, *APPLICATION_RATIOS]

FILLED_MODEL_INPUTS = f"""
WITH gappy AS (
    SELECT origin, sk_id_curr, target,
           {comma_join(f"if(isfinite({x}::DOUBLE), {x}::DOUBLE, NULL) AS {x}" for x in _FEATURES)}
    FROM (SELECT * REPLACE (nullif(days_employed, 365243) AS days_employed) FROM {APPLICATIONS})
), medians AS (
    SELECT {comma_join(f"list({x} ORDER BY {x} NULLS LAST)[(count({x}) + 1) // 2] AS {x}" for x in _FEATURES)}
    FROM gappy WHERE target IS NOT NULL
)
SELECT origin, sk_id_curr, target, {comma_join(f"coalesce(gappy.{x}, medians.{x}, 0) AS {x}" for x in _FEATURES)},
       {" + ".join(f"(gappy.{x} IS NULL)::INT" for x in _FEATURES)} AS n_filled
FROM gappy JOIN medians ON true
"""
