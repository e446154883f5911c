"""DuckDB reference queries for the expected output of the evaluation jobs."""

from riskframe.jobs.common_sql import (
    AUC,
    N_NEGATIVE,
    N_POSITIVE,
    PROFIT,
    confusion_counts,
    levels,
    union_all,
    with_midrank,
)


def _scored(score_column: str = "ext_risk_2") -> str:
    return f"(SELECT *, {score_column} AS score FROM application_train WHERE target IN (0, 1) AND NOT isnan({score_column}))"


CLASSIFICATION_REPORT = f"""
WITH decided AS (SELECT target, (score > 0.5)::INT AS decision FROM {_scored()}),
classes AS (
    SELECT class, count(*) FILTER (WHERE target = class AND decision = class) AS correct,
           count(*) FILTER (WHERE target = class) AS support,
           correct / greatest(count(*) FILTER (WHERE decision = class), 1) AS p,
           correct / greatest(support, 1) AS r, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (VALUES (0), (1)) AS labels(class) LEFT JOIN decided ON true GROUP BY class
)
SELECT class::VARCHAR AS label, p AS precision_score, r AS recall_score, f AS f1_score, support,
       if(class = 0, correct, support - correct) AS decided_0, if(class = 1, correct, support - correct) AS decided_1
FROM classes
UNION ALL SELECT 'accuracy', NULL, NULL, sum(correct) / greatest(sum(support), 1), sum(support)::BIGINT, NULL, NULL
FROM classes
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT, NULL, NULL FROM classes
UNION ALL SELECT 'weighted avg', sum(COLUMNS('^[prf]$') * support) / greatest(sum(support), 1), sum(support)::BIGINT,
                 NULL, NULL
FROM classes
"""

PROFIT_SCORE = f"""
SELECT {confusion_counts("score > 0.5")}, tn - 10 * fn AS gain, {PROFIT} AS profit_score,
       gain / nullif(tn + fp, 0) AS share_of_best
FROM {_scored()}
"""

ROC_CURVE = f"""
WITH points AS (
    SELECT DISTINCT dense_rank() OVER down AS point_no, score AS threshold,
           {N_NEGATIVE} OVER down AS fp, {N_POSITIVE} OVER down AS tp
    FROM {_scored()} WINDOW down AS (ORDER BY score DESC)
    UNION ALL SELECT 0, NULL, 0, 0
)
SELECT *, fp / nullif(max(fp) OVER (), 0) AS fpr, tp / nullif(max(tp) OVER (), 0) AS tpr FROM points
"""

ROC_AREAS = union_all(
    f"""SELECT '{name}' AS score_name, {N_NEGATIVE} AS n_negative, {N_POSITIVE} AS n_positive, {AUC} AS auc,
               (SELECT {AUC} FROM {with_midrank(f"(SELECT target, score > 0.5 AS score FROM {_scored(name)})", "true")})
               AS decision_auc
        FROM {with_midrank(_scored(name), "true")}"""
    for name in ("ext_risk_1", "ext_risk_2", "ext_risk_3")
)

THRESHOLD_SWEEP = f"""
SELECT *, {PROFIT} AS profit_score, row_number() OVER (ORDER BY tn - 10 * fn DESC, threshold_pct) = 1 AS is_best
FROM (SELECT pct::INT AS threshold_pct, {confusion_counts("score > pct / 100")}
      FROM range(101) AS grid(pct) LEFT JOIN {_scored()} ON true GROUP BY pct)
"""

BEST_THRESHOLD_BY_COST = f"""
WITH candidates AS (
    SELECT DISTINCT score AS threshold, {N_NEGATIVE} OVER up AS tn, {N_POSITIVE} OVER up AS fn,
           {N_POSITIVE} OVER () AS n_positive, count(*) OVER () AS n
    FROM {_scored()} WINDOW up AS (ORDER BY score)
)
SELECT cost_lost, threshold, tn, fn, tn + cost_lost * fn AS gain, gain / nullif(n_positive, 0) AS profit_score,
       (tn + fn) / n AS accept_rate
FROM (SELECT *, unnest([-2, -5, -10, -20, -50]) AS cost_lost FROM candidates)
QUALIFY row_number() OVER (PARTITION BY cost_lost ORDER BY gain DESC, threshold) = 1
"""

CROSS_VALIDATED_THRESHOLD = f"""
WITH tried AS (
    SELECT fold::INT AS fold, pct::INT AS threshold_pct, {confusion_counts("score > pct / 100")}
    FROM (SELECT fold, unnest(range(101)) AS pct FROM range(5) AS folds(fold))
    LEFT JOIN {_scored()} ON (sk_id_curr % 5 + 5) % 5 = fold GROUP BY ALL
), tuned AS (
    SELECT *, (SELECT sum(tn - 10 * fn) FROM tried WHERE threshold_pct = own.threshold_pct AND fold <> own.fold) AS gain
    FROM tried AS own
)
SELECT * EXCLUDE (gain), {PROFIT} AS profit_score FROM tuned
QUALIFY row_number() OVER (PARTITION BY fold ORDER BY gain DESC, threshold_pct) = 1
"""

_SEGMENT_LEVELS = levels(
    _scored(), ["code_gender", "name_contract_type", "income_type", "education_type"]
)

EVALUATION_BY_SEGMENT = f"""
SELECT column_name, level, {confusion_counts("score > 0.5")}, {PROFIT} AS profit_score, {AUC} AS auc
FROM {with_midrank(_SEGMENT_LEVELS, "column_name, level")} GROUP BY column_name, level
"""
