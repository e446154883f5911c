"""CSV ingestion jobs."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.columns import union_with_source, union_by_name, with_columns
from riskframe.operators.profile import control_totals
from riskframe.plans.csv_tables import read_csv_tables
from riskframe.plans.deliveries import (
    DELIVERY_COLUMN_TYPES,
    FORM_COLUMNS,
    OpenApplicationsTable,
    parse_delivered_applications,
)
from riskframe.plans.schema import APPLICANT_ID, read_loan_table
from riskframe.session import checkpoint, parallel_map
from riskframe.sources import csv_lines
from riskframe.sources.folders import resolve_output_folder, publish
from riskframe.sources.tables import read_table

_CSV_LINES_TABLE = "application_csv_lines"


def load_csv_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    types: Mapping[str, Mapping[str, str]] | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Load the eight loan inputs from `<name>.csv` files or folders into typed tables for downstream jobs.

    `types` declares additional column types per table; undeclared types are inferred. `max_rows` limits each table to
    its first rows for a trial run. Returns control totals per column.
    """
    tables = read_csv_tables(spark, data_dir, types, max_rows)
    with publish(spark, output) as run:
        written_tables = parallel_map(
            spark, lambda name: run.write_table(f"{name}.parquet", tables[name]), tables
        )
    return union_with_source(
        dict(zip(tables, map(control_totals, written_tables))), "table_name"
    )


def load_delivered_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load a folder of delivered application files into the staging table of numbered lines read by delivery jobs."""
    with publish(spark, output) as run:
        return run.write_table(
            f"{_CSV_LINES_TABLE}.parquet", csv_lines.read_lines(spark, data_dir)
        )


def ingest_application_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse delivered files with differing headers into one typed table; quarantine invalid lines with the reason."""
    records_df = parse_delivered_applications(
        read_table(spark, data_dir, _CSV_LINES_TABLE)
    )
    records_df = checkpoint(
        with_columns(records_df, {"line_text": "if(status = 'ok', NULL, line_text)"})
    )
    valid_df = records_df.filter("status = 'ok'").select(
        "file_name", "line_no", "status", *DELIVERY_COLUMN_TYPES
    )
    invalid_df = records_df.filter("status <> 'ok'").select(
        "file_name", "line_no", "status", "line_text"
    )
    with publish(spark, output) as run:
        written_tables = run.write_tables(
            {"applications": valid_df, "quarantine": invalid_df}
        )
    return union_by_name(written_tables.values()).drop("line_text")


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered file's schema from all its lines to detect numeric columns that would load as strings."""
    return csv_lines.infer_file_schemas(read_table(spark, data_dir, _CSV_LINES_TABLE))


def csv_head_rows(spark: SparkSession, data_dir: str, n_rows: int = 100) -> DataFrame:
    """Return the first `n_rows` records of each delivered file for a quick trial run."""
    return csv_lines.head_records(read_table(spark, data_dir, _CSV_LINES_TABLE), n_rows)


def upsert_application_deliveries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Upsert delivered files into the open applications table, keeping the latest valid record per applicant.

    The upsert is idempotent: a record never overwrites itself or a later one. If `load_id` has already been applied to
    the table, the input lines are not read.
    """
    store = OpenApplicationsTable(resolve_output_folder(spark, output))
    store.start_from(read_loan_table(spark, data_dir, "application_test"))
    store.apply(
        load_id or uuid.uuid4().hex, read_table(spark, data_dir, _CSV_LINES_TABLE)
    )
    return store.table.read().select(
        APPLICANT_ID, "outcome", "source_file", "source_line", *FORM_COLUMNS
    )
