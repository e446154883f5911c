"""DuckDB reference queries for the stored results of the streaming jobs after all input has been processed."""

from riskframe.jobs.common_sql import GROUP_BY_APPLICANT
from riskframe.jobs.features_sql import BUREAU_FEATURES, INSTALLMENT_FEATURES
from riskframe.jobs.scoring_sql import RESPONSES_BY_POSITION, REQUEST_MEMBERS

PAYMENT_FEATURES = f"""
SELECT sk_id_curr, COLUMNS('^instal_(num_instalment_version|dpd|dbd|payment_diff|amt_payment)_'),
       instal_days_entry_payment_max, instal_count
FROM ({INSTALLMENT_FEATURES})
"""

STATUS_SHARES = f"""
SELECT sk_id_curr, name_contract_status AS level, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY sk_id_curr) AS share
FROM pos_cash_balance {GROUP_BY_APPLICANT}, level
"""

RESPONSES_PER_REQUEST = f"""
SELECT request_id, count(*) AS n_replies, status, p0, p1
FROM ({RESPONSES_BY_POSITION}) JOIN scoring_requests USING (request_id) GROUP BY ALL
"""

LATEST_SCORES = f"""
SELECT sk_id_curr, request_id, received_at, p1, (p1 > 0.5)::INT AS decision
FROM ({RESPONSES_BY_POSITION}) JOIN scoring_requests USING (request_id) WHERE status = 'ok' AND sk_id_curr IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY received_at DESC, request_id DESC) = 1
"""

HOURLY_REQUEST_COUNTS = f"""
WITH {REQUEST_MEMBERS},
sized AS (
    SELECT request_id, if(object IS NULL, NULL, count(key)) AS n_keys
    FROM requests LEFT JOIN members USING (request_id) GROUP BY request_id, object
)
SELECT date_trunc('hour', received_at) AS hour_start, caller, count(*) AS n_deliveries,
       count(DISTINCT request_id) AS n_requests,
       count(DISTINCT request_id) FILTER (WHERE n_keys IS NULL) AS n_malformed,
       count(DISTINCT request_id) FILTER (WHERE n_keys <> (SELECT count(*) FROM model_inputs)) AS n_wrong_length
FROM scoring_requests JOIN sized USING (request_id) GROUP BY hour_start, caller
"""

REQUESTS_WITH_HISTORY = f"""
SELECT request_id, sk_id_curr, buro_days_credit_mean, active_amt_credit_sum_debt_sum, instal_count, instal_dpd_mean,
       instal_dpd_max
FROM (SELECT DISTINCT request_id, sk_id_curr FROM scoring_requests)
LEFT JOIN ({BUREAU_FEATURES}) USING (sk_id_curr) LEFT JOIN ({INSTALLMENT_FEATURES}) USING (sk_id_curr)
"""
