"""DuckDB reference queries for the results of the scoring jobs."""

from riskframe.jobs.common_sql import (
    APPLICATION_NUMERIC_COLUMNS,
    APPLICATION_RATIOS,
    APPLICATIONS,
    AUC,
    PROFIT,
    confusion_counts,
    comma_join,
    number,
    with_midrank,
)

# CTEs for the deduplicated `requests` and the `members` of bodies that are JSON objects.
# A duplicate key keeps its first position and its last value.
REQUEST_MEMBERS = r"""
requests AS MATERIALIZED (
    SELECT DISTINCT *, regexp_replace(body, '"([^"\\]|\\.)*"|true|false|null|[^-]NaN', '', 'g') AS skeleton,
           if(json_valid(body) AND regexp_full_match(skeleton, '\s*\{[^nN]*'), body, NULL) AS object
    FROM scoring_requests
), members AS MATERIALIZED (
    SELECT request_id, key, row_number() OVER (PARTITION BY request_id ORDER BY min(id)) AS place,
           arg_max(type, id) AS kind, last(value ->> '$' ORDER BY id) AS text,
           kind NOT IN ('ARRAY', 'OBJECT', 'VARCHAR')
               OR regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS usable,
           nullif(if(kind = 'BOOLEAN', (text = 'true')::DOUBLE, try_cast(text AS DOUBLE)), 'NaN'::DOUBLE) AS x
    FROM requests, json_each(object) GROUP BY request_id, key
)"""

_POSITIONAL_INPUTS_CTE = """
inputs AS MATERIALIZED (SELECT request_id AS id, feature, x FROM members JOIN model_inputs ON place = input_no),
statuses AS (
    SELECT request_id,
           CASE WHEN object IS NULL THEN 'malformed'
                WHEN count(key) <> (SELECT count(*) FROM model_inputs) THEN 'wrong_length'
                WHEN bool_or(NOT usable) THEN 'bad_value' ELSE 'ok' END AS status
    FROM requests LEFT JOIN members USING (request_id) GROUP BY request_id, object
)"""

# Traverses every tree for each id in `inputs` (id, feature, x).
_TREE_TRAVERSAL_CTE = """
walk AS (
    SELECT id, unnest((SELECT list(DISTINCT tree_no) FROM model_nodes)) AS tree_no, 1::BIGINT AS node_no
    FROM (SELECT DISTINCT id FROM inputs)
    UNION ALL
    SELECT id, tree_no, 2 * node_no + (NOT coalesce(x <= split_at, missing_left))::INT
    FROM walk JOIN model_nodes USING (tree_no, node_no) LEFT JOIN inputs USING (id, feature) WHERE NOT is_leaf
), leaves AS (SELECT id, tree_no, leaf_value FROM walk JOIN model_nodes USING (tree_no, node_no) WHERE is_leaf),
scores AS (SELECT id, 1 / (1 + exp(-sum(leaf_value))) AS p1 FROM leaves GROUP BY id)"""

# All columns except `reply`, whose number formatting is unspecified.
RESPONSES_BY_POSITION = f"""
WITH RECURSIVE {REQUEST_MEMBERS}, {_POSITIONAL_INPUTS_CTE}, {_TREE_TRAVERSAL_CTE}
SELECT request_id, status, 1 - p1 AS p0, p1 FROM statuses LEFT JOIN scores ON id = request_id AND status = 'ok'
"""

RESPONSES_BY_NAME = f"""
WITH RECURSIVE {REQUEST_MEMBERS},
inputs AS MATERIALIZED (
    SELECT requests.request_id AS id, object IS NULL AS malformed, feature, input_no, usable, x
    FROM requests JOIN model_inputs ON true
    LEFT JOIN members ON members.request_id = requests.request_id AND key = feature
), statuses AS (
    SELECT id, arg_min(feature, input_no) FILTER (WHERE usable IS NULL AND NOT malformed) AS absent,
           arg_min(feature, input_no) FILTER (WHERE NOT usable) AS unusable,
           CASE WHEN malformed THEN 'malformed' WHEN absent IS NOT NULL THEN 'missing_feature'
                WHEN unusable IS NOT NULL THEN 'bad_value' ELSE 'ok' END AS status
    FROM inputs GROUP BY id, malformed
), {_TREE_TRAVERSAL_CTE}
SELECT id AS request_id, status, coalesce(absent, unusable) AS bad_feature, if(status = 'ok', p1, NULL) AS p1
FROM statuses LEFT JOIN scores USING (id)
"""

KEY_ORDER_BY_CALLER = f"""
WITH {REQUEST_MEMBERS}, listed AS (
    SELECT caller, object IS NULL AS malformed, list(key ORDER BY place) AS given,
           (SELECT list(feature ORDER BY input_no) FROM model_inputs) AS expected
    FROM requests LEFT JOIN members USING (request_id) GROUP BY request_id, caller, malformed
)
SELECT caller, count(*) AS n_requests, count(*) FILTER (WHERE malformed) AS n_malformed,
       count(*) FILTER (WHERE given = expected) AS n_in_order,
       count(*) FILTER (WHERE list_sort(given) = list_sort(expected)) - n_in_order AS n_reordered,
       n_requests - n_malformed - n_in_order - n_reordered AS n_other_keys
FROM listed GROUP BY caller
"""


def _application_inputs(origins: str, key: str = "sk_id_curr") -> str:
    features = [*APPLICATION_NUMERIC_COLUMNS, *APPLICATION_RATIOS]
    return f"""inputs AS MATERIALIZED (
        SELECT {key} AS id, unnest({features}) AS feature, unnest([{comma_join(map(number, features))}]) AS x
        FROM (SELECT * REPLACE (nullif(days_employed, 365243) AS days_employed) FROM {APPLICATIONS})
        WHERE origin IN {origins.split()}
    )"""


APPLICATION_SCORES = f"""
WITH RECURSIVE {_application_inputs("test")}, {_TREE_TRAVERSAL_CTE}
SELECT id AS sk_id_curr, 1 - p1 AS p0, p1, (p1 > 0.5)::INT AS decision FROM scores
"""

SCORE_OUTPUTS = """
SELECT sk_id_curr, (p1 > 0.5)::INT AS decision, 1 - p1 AS p0, p1,
       if(p0 = 0, '-inf'::DOUBLE, ln(nullif(p0, 0))) AS log_p0, if(p1 = 0, '-inf'::DOUBLE, ln(nullif(p1, 0))) AS log_p1
FROM (SELECT sk_id_curr, ext_risk_2 AS x, if(x BETWEEN 0 AND 1 AND NOT isnan(x), x, NULL) AS p1 FROM application_test)
"""

BACKTEST = f"""
WITH RECURSIVE {_application_inputs("train")}, {_TREE_TRAVERSAL_CTE},
stages AS (SELECT unnest([10, 25, 50, 100]) AS n_trees),
staged AS (
    SELECT n_trees, target, 1 / (1 + exp(-sum(leaf_value))) AS score
    FROM leaves JOIN stages ON tree_no <= n_trees JOIN application_train ON id = sk_id_curr
    WHERE target IN (0, 1) GROUP BY n_trees, id, target
)
SELECT n_trees, tn, fn, {PROFIT} AS profit_score, auc
FROM (SELECT n_trees, {confusion_counts("score > 0.5")}, {AUC} AS auc
      FROM stages LEFT JOIN {with_midrank("staged", "n_trees")} USING (n_trees) GROUP BY n_trees)
"""

CONTRIBUTIONS = f"""
WITH RECURSIVE {_application_inputs("train test", "struct_pack(origin, sk_id_curr)")}, {_TREE_TRAVERSAL_CTE},
means AS (
    SELECT tree_no, node_no, avg(coalesce(leaf_value, 0)) AS mean
    FROM walk LEFT JOIN leaves USING (id, tree_no) WHERE id.origin = 'train' GROUP BY ALL
), paths AS (
    SELECT id, tree_no, node_no, feature,
           if(is_leaf IS FALSE, coalesce(last_value(mean IGNORE NULLS) OVER path, 0), coalesce(leaf_value, 0)) AS worth
    FROM walk LEFT JOIN model_nodes USING (tree_no, node_no) LEFT JOIN means USING (tree_no, node_no)
    WHERE id.origin = 'test' WINDOW path AS (PARTITION BY id, tree_no ORDER BY node_no)
), steps AS (SELECT *, lead(worth) OVER (PARTITION BY id, tree_no ORDER BY node_no) - worth AS credit FROM paths)
SELECT id.sk_id_curr, feature, x AS feature_value, coalesce(total, 0) AS contribution, base
FROM inputs JOIN model_inputs USING (feature)
JOIN (SELECT id, sum(worth) AS base FROM paths WHERE node_no = 1 GROUP BY id) USING (id)
LEFT JOIN (SELECT id, feature, sum(credit) AS total FROM steps GROUP BY ALL) USING (id, feature)
"""

INPUT_DRIFT = f"""
WITH baseline AS (WITH {_application_inputs("train")} SELECT feature, x FROM inputs),
asked AS (
    WITH {REQUEST_MEMBERS}, {_POSITIONAL_INPUTS_CTE}
    SELECT received_at::DATE AS request_day, feature, x
    FROM statuses JOIN requests USING (request_id) JOIN inputs ON id = request_id WHERE status = 'ok'
), both_sides AS (
    SELECT *, true AS is_asked FROM asked
    UNION ALL
    SELECT request_day, feature, x, false FROM (SELECT DISTINCT request_day, feature FROM asked) NATURAL JOIN baseline
), gaps AS (
    SELECT *, count(x) FILTER (is_asked) OVER up_to / nullif(count(x) FILTER (is_asked) OVER whole, 0)
              - count(x) FILTER (NOT is_asked) OVER up_to / nullif(count(x) FILTER (NOT is_asked) OVER whole, 0) AS gap
    FROM both_sides WINDOW whole AS (PARTITION BY request_day, feature), up_to AS (whole ORDER BY x)
)
SELECT request_day, feature, count(*) FILTER (is_asked) AS n_requests,
       avg((x IS NULL)::INT) FILTER (is_asked) AS missing_share,
       avg((x IS NULL)::INT) FILTER (NOT is_asked) AS baseline_missing_share, max(abs(gap)) AS distance
FROM gaps GROUP BY ALL
"""
