"""Parse application files from branches and partners, and upsert them into the open applications table."""

from pyspark.sql import DataFrame

from riskframe.operators.columns import (
    select_columns,
    columns_except,
    with_columns,
    replace_nan_with_null,
)
from riskframe.operators.ordered import top_n_per_group
from riskframe.plans.schema import APPLICANT_ID, REQUIRED_COLUMNS, TARGET
from riskframe.sources.csv_lines import parse_records
from riskframe.sources.folders import Folder
from riskframe.sources.stored import UpsertTable

# Application columns that a delivered file may contain.
DELIVERY_COLUMN_TYPES = REQUIRED_COLUMNS["application_train"] | {
    "education_type": "string",
    "occupation_type": "string",
}
FORM_COLUMNS = [
    name for name in DELIVERY_COLUMN_TYPES if name not in (APPLICANT_ID, TARGET)
]


def parse_delivered_applications(lines: DataFrame) -> DataFrame:
    """Return every delivered record with its parse status and, if the status is `ok`, its typed values."""
    return parse_records(lines, DELIVERY_COLUMN_TYPES, APPLICANT_ID)


def get_latest_applications(lines: DataFrame) -> DataFrame:
    """Return the latest valid record for each applicant, determined by file name and then line number."""
    valid_df = parse_delivered_applications(lines).filter("status = 'ok'")
    applications = valid_df.selectExpr(
        APPLICANT_ID,
        "file_name AS source_file",
        "line_no AS source_line",
        *FORM_COLUMNS
    )
    return top_n_per_group(
        applications,
        1,
        ["source_file", "source_line"],
        per=[APPLICANT_ID],
        descending=True,
    ).drop("row_no")


class OpenApplicationsTable:
    """Persisted open applications. `outcome`, `source_file` and `source_line` record each row's latest change."""

    def __init__(self, root: Folder):
        self.table = UpsertTable(root.child("applications"), [APPLICANT_ID])

    def start_from(self, applications: DataFrame) -> None:
        audit_defaults = {
            "outcome": "'kept'",
            "source_file": "string(NULL)",
            "source_line": "bigint(NULL)",
        }
        self.table.upsert(
            "initial", with_columns(replace_nan_with_null(applications), audit_defaults)
        )

    def apply(self, load_id: str, lines: DataFrame) -> None:
        """Upsert delivered records.

        Columns outside the delivery schema are preserved, as are stored rows from a later file or line.
        """
        if not self.table.exists:
            raise ValueError(
                "Start the table from existing applications before merging deliveries into it."
            )
        if not self.table.has(load_id):
            self.table.upsert(
                load_id, get_latest_applications(lines), _update_applications
            )


def _update_applications(stored: DataFrame, forms: DataFrame) -> DataFrame:
    existing_df = with_columns(
        stored, {"stored_source": "struct(source_file, source_line)"}
    )
    existing_df = select_columns(
        existing_df, [APPLICANT_ID, *columns_except(existing_df, forms.columns)]
    )
    merged_df = forms.join(existing_df, APPLICANT_ID, "left")
    newer_df = merged_df.filter(
        "stored_source IS NULL OR struct(source_file, source_line) > stored_source"
    )
    upserts_df = with_columns(
        newer_df, {"outcome": "if(stored_source IS NULL, 'inserted', 'updated')"}
    )
    return select_columns(upserts_df, stored.columns)
