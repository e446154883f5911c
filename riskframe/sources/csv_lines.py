"""Read and parse raw CSV files as a table of lines: (file_name, line_no, line_text).

A file's lowest-numbered line is its header, and headers may differ between files. Records never span lines, so each
line can be parsed in any partition and even a very large file is split across many tasks.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.csv_syntax import fields_of, is_unclosed, unquoted
from riskframe.functions.numeric import count_true
from riskframe.functions.sql import ident, literal_array, named, pushdown_barrier
from riskframe.functions.text import inferred_type, missing_to_null, parse
from riskframe.operators.aggregate import aggregate
from riskframe.operators.joins import broadcast_if_small, join_lookup
from riskframe.operators.ordered import top_n_per_group
from riskframe.session import checkpoint

# Only the last field needs checking, because an unclosed quote consumes the rest of the line.
_BAD_SHAPE_CONDITION = (
    f"size(fields) > width OR {is_unclosed('element_at(fields, -1)')}"
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at `path` with line numbers. File names must be unique. Large files stay split across tasks."""
    raw_df = checkpoint(
        spark.read.text(path).selectExpr(
            "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS serial",
            "value AS line_text",
        )
    )
    blocks_df = aggregate(
        raw_df, ["file_name", "block"], {"n": "count(1)", "last": "max(serial)"}
    )
    last_line_no = "sum(n) OVER (PARTITION BY file_name ORDER BY block)"
    offsets_df = blocks_df.selectExpr(
        "file_name", "block", f"{last_line_no} - last AS shift"
    )
    joined_df = join_lookup(
        raw_df, broadcast_if_small(offsets_df), ["file_name", "block"]
    )
    return joined_df.selectExpr("file_name", "serial + shift AS line_no", "line_text")


def _with_header(lines_df: DataFrame, header_exprs: Mapping[str, str]) -> DataFrame:
    """Add `is_record`, the header's field count `width`, and `header_exprs` evaluated over the header's `names`."""
    header_df = top_n_per_group(lines_df, 1, ["line_no"], per=["file_name"]).selectExpr(
        "file_name",
        "line_no AS header_no",
        f"transform({fields_of('line_text')}, name -> {unquoted('name')}) AS names",
    )
    header_df = header_df.selectExpr(
        "file_name", "header_no", "size(names) AS width", *named(header_exprs)
    )
    joined_df = join_lookup(
        lines_df, broadcast_if_small(header_df), ["file_name"], "inner"
    )
    return joined_df.selectExpr(
        "*", "line_no > header_no AND line_text <> '' AS is_record"
    )


def head_records(lines_df: DataFrame, n: int) -> DataFrame:
    """Return the first `n` records of each file, numbered in `row_no`, skipping the header and empty lines."""
    # The header may itself be empty, so keep the first empty and non-empty lines until it is identified.
    flagged_df = lines_df.selectExpr("*", "line_text = '' AS is_empty")
    candidates_df = top_n_per_group(
        flagged_df, n + 1, ["line_no"], per=["file_name", "is_empty"]
    )
    records_df = candidates_df.selectExpr(
        "*", "min(line_no) OVER (PARTITION BY file_name) AS header_no"
    ).filter("line_no > header_no AND NOT is_empty")
    return top_n_per_group(records_df, n, ["line_no"], per=["file_name"]).select(
        "file_name", "row_no", "line_no", "line_text"
    )


def infer_file_schemas(lines_df: DataFrame) -> DataFrame:
    """Infer the type and count the missing values of each column in each file, using all well-formed records."""
    fields_df = _with_header(lines_df, {"names": "names"}).selectExpr(
        "*", f"{pushdown_barrier(fields_of('line_text'))} AS fields"
    )
    # Keep the header line but exclude it from the counts, so that a file with no records still lists its columns.
    cells_df = (
        fields_df.selectExpr(
            "*", f"is_record AND NOT ({_BAD_SHAPE_CONDITION}) AS counts"
        )
        .selectExpr(
            "file_name", "counts", "fields", "posexplode(names) AS (place, column_name)"
        )
        .selectExpr(
            "*",
            "place + 1 AS column_no",
            "if(counts, get(fields, place), NULL) AS field",
        )
        .selectExpr("*", f"{unquoted('field')} AS unquoted")
        .selectExpr("*", f"{missing_to_null('unquoted')} AS text")
    )
    n_rows = "count_if(counts)"
    n_missing = "count_if(counts) - count(text)"
    agg_exprs = {
        "inferred_type": inferred_type("text", f"{n_missing} > 0"),
        "n_rows": n_rows,
        "n_missing": n_missing,
    }
    return aggregate(cells_df, ["file_name", "column_no", "column_name"], agg_exprs)


def parse_records(
    lines_df: DataFrame, column_types: Mapping[str, str], key: str
) -> DataFrame:
    """Return each record's line with a `status` and the columns in `column_types`, matching headers case-insensitively.

    The status is the first match among `bad_shape` (too many fields or an unclosed quote), `bad_number`, `no_key`
    and `ok`. Only `ok` records have values. Unknown columns are ignored and missing columns are NULL.
    """
    line_columns = ["file_name", "line_no", "line_text"]
    index_expr = (
        "int(array_position(transform(names, name -> lower(name)), lower(wanted))) - 1"
    )
    indices_expr = f"transform({literal_array(column_types)}, wanted -> {index_expr})"
    records_df = _with_header(lines_df, {"places": indices_expr}).filter("is_record")

    strings_expr = "transform(places, place -> get(fields, place))"
    for clean in (unquoted, missing_to_null):
        strings_expr = f"transform({strings_expr}, text -> {clean('text')})"
    value_exprs = {
        name: parse(f"get(texts, {index})", column_types[name])
        for index, name in enumerate(column_types)
    }
    n_parse_errors = f"size(array_compact(texts)) - {count_true(f'{ident(name)} IS NOT NULL' for name in column_types)}"
    status = f"""CASE WHEN bad_shape THEN 'bad_shape' WHEN {n_parse_errors} > 0 THEN 'bad_number'
                      WHEN {ident(key)} IS NULL THEN 'no_key' ELSE 'ok' END"""
    return (
        records_df.selectExpr("*", f"{fields_of('line_text')} AS fields")
        .selectExpr(
            *line_columns,
            f"{_BAD_SHAPE_CONDITION} AS bad_shape",
            f"{strings_expr} AS texts",
        )
        .selectExpr("*", *named(value_exprs))
        .selectExpr("*", f"{pushdown_barrier(status)} AS status")
        .selectExpr(
            *line_columns,
            "status",
            *named(
                {
                    name: f"if(status = 'ok', {ident(name)}, NULL)"
                    for name in column_types
                }
            ),
        )
    )
