"""DuckDB reference queries for the expected output of the delivery ingestion jobs."""

from riskframe.jobs.common_sql import comma_join, number

_COLUMN_TYPES = {
    "sk_id_curr": "BIGINT",
    "target": "INT",
    "name_contract_type": "VARCHAR",
    "code_gender": "VARCHAR",
    "flag_own_car": "VARCHAR",
    "flag_own_realty": "VARCHAR",
    "days_birth": "BIGINT",
    "days_employed": "BIGINT",
    "amt_income_total": "DOUBLE",
    "amt_credit": "DOUBLE",
    "amt_annuity": "DOUBLE",
    "cnt_fam_members": "DOUBLE",
    "education_type": "VARCHAR",
    "occupation_type": "VARCHAR",
}
_APPLICATION_COLUMNS = list(_COLUMN_TYPES)[2:]
_IS_INTEGER = r"regexp_full_match(text, '[+-]?\d+')"
_IS_DECIMAL = r"regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"

# Explode the CSV lines into one row per line and header column.
_CELLS_CTE = r"""
split AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
           regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*[^,]*|[^,]*)', 1) AS raw
    FROM application_csv_lines
), lines AS (
    SELECT *, regexp_full_match(raw[-1], '"([^"]|"")*') AS unclosed,
           [replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"') || regexp_replace(f, '^"([^"]|"")*"?', '')
            FOR f IN raw] AS fields
    FROM split
), headers AS (
    SELECT file_name, len(fields) AS width, unnest(fields) AS column_name, generate_subscripts(fields, 1) AS column_no
    FROM lines WHERE is_header
), cells AS (
    SELECT file_name, line_no, column_no, column_name, NOT is_header AND line_text <> '' AS is_record,
           unclosed OR len(fields) > width AS bad_shape,
           if(fields[column_no] IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null'), NULL, fields[column_no]) AS text
    FROM lines JOIN headers USING (file_name)
)"""

FIRST_RECORDS = """
SELECT file_name, (row_number() OVER (PARTITION BY file_name ORDER BY line_no))::INT AS row_no, line_no, line_text
FROM application_csv_lines AS line
WHERE line_text <> '' AND line_no > (SELECT min(line_no) FROM application_csv_lines WHERE file_name = line.file_name)
QUALIFY row_no <= 100
"""

FILE_SCHEMAS = f"""
WITH {_CELLS_CTE}
SELECT file_name, column_no::INT AS column_no, column_name,
       CASE WHEN bool_or(NOT {_IS_DECIMAL}) FILTER (WHERE counts) THEN 'string'
            WHEN bool_and(coalesce({_IS_INTEGER}, false)) FILTER (WHERE counts) THEN 'bigint'
            ELSE 'double' END AS inferred_type,
       count(*) FILTER (WHERE counts) AS n_rows, count(*) FILTER (WHERE counts AND text IS NULL) AS n_missing
FROM (SELECT *, is_record AND NOT bad_shape AS counts FROM cells) GROUP BY ALL
"""


def _matches_type(data_type: str) -> str:
    integer_check = f"{_IS_INTEGER} AND try_cast(text AS {data_type}) IS NOT NULL"
    return {"VARCHAR": "true", "DOUBLE": _IS_DECIMAL}.get(data_type, integer_check)


def _typed_value(name: str) -> str:
    return (
        f"try_cast(max(text) FILTER (WHERE name = '{name}') AS {_COLUMN_TYPES[name]})"
    )


DELIVERED_APPLICATIONS = f"""
WITH {_CELLS_CTE}, bound AS (
    SELECT *, lower(column_name) AS name FROM cells WHERE is_record
    QUALIFY column_no = min(column_no) OVER (PARTITION BY file_name, name)
)
SELECT file_name, line_no,
       CASE WHEN bool_or(bad_shape) THEN 'bad_shape'
            WHEN bool_or(text IS NOT NULL AND NOT CASE name
                         {" ".join(f"WHEN '{name}' THEN {_matches_type(data_type)}" for name, data_type in _COLUMN_TYPES.items())} END)
            THEN 'bad_number'
            WHEN {_typed_value("sk_id_curr")} IS NULL THEN 'no_key' ELSE 'ok' END AS status,
       {comma_join(f"if(status = 'ok', {_typed_value(name)}, NULL) AS {name}" for name in _COLUMN_TYPES)}
FROM bound GROUP BY file_name, line_no
"""

MERGED_APPLICATIONS = f"""
WITH winners AS (
    FROM ({DELIVERED_APPLICATIONS}) WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT sk_id_curr, if(sk_id_curr IN (SELECT sk_id_curr FROM application_test), 'updated', 'inserted') AS outcome,
       file_name AS source_file, line_no AS source_line, {comma_join(_APPLICATION_COLUMNS)}
FROM winners
UNION ALL
SELECT sk_id_curr, 'kept', NULL, NULL, {comma_join(number(name) if _COLUMN_TYPES[name] == "DOUBLE" else name for name in _APPLICATION_COLUMNS)}
FROM application_test ANTI JOIN winners USING (sk_id_curr)
"""
