"""DuckDB SQL reference for the lexical search job: scores every document against every benchmark item."""

from string import ascii_lowercase, ascii_uppercase

_TERMS = rf"""unnest(regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'),
                                        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term"""

TOP_DOCUMENTS_PER_ITEM = f"""
WITH counts AS (SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERMS} FROM documents) GROUP BY ALL),
postings AS (
    SELECT *, sum(tf) OVER (PARTITION BY doc_id) AS n, count(*) OVER (PARTITION BY term) AS df,
           (SELECT count(DISTINCT doc_id) FROM counts) AS n_docs, (SELECT sum(tf) FROM counts) AS n_terms
    FROM counts
),
scores AS (
    SELECT item_id, doc_id,
           sum(floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * n * n_docs // n_terms))))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, {_TERMS} FROM benchmark) JOIN postings USING (term) GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""
