"""Ordinal encoding of high-cardinality columns via a lookup table, with codes assigned in first-seen order.

`CategoryCodes` embeds its levels in the query plan, which suits low cardinality. Here levels are never collected to
the driver, and the table is append-only: later loads add codes but never change existing ones.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from riskframe.functions.sql import ident, literal
from riskframe.operators.aggregate import aggregate
from riskframe.operators.columns import (
    nan_to_null_exprs,
    project,
    require_columns,
    with_columns,
)
from riskframe.operators.encode import aggregate_by_level
from riskframe.operators.joins import (
    MAX_BROADCAST_BYTES,
    SIZE_IN_BYTES_EXPR,
    hint_by_size,
    join_lookup,
)
from riskframe.operators.ordered import with_running_totals
from riskframe.session import cached, checkpoint
from riskframe.sources.folders import Folder
from riskframe.sources.stored import AppendTable

UNKNOWN_CODE = -1


class CodeTable:
    """Lookup table of (column_name, level, code). Each column's codes are contiguous from 0, and levels are strings."""

    def __init__(self, root: Folder):
        self.table = AppendTable(root, ["column_name", "level"])

    def extend(
        self, load_id: str, df: DataFrame, columns: Sequence[str], order_by: str
    ) -> None:
        """Assign the next codes to unseen levels in `df`, ordered by minimum `order_by` value, then by level."""
        if self.table.has(load_id):
            return
        require_columns(df, [*columns, order_by])
        level_counts = (
            dict(self.table.read().groupBy("column_name").count().collect())
            if self.table.exists
            else {}
        )
        next_code_expr = f"map({', '.join(f'{literal(name)}, {level_counts.get(name, 0)}L' for name in columns)})[column_name]"
        with cached(_get_distinct_levels(df, columns, ident(order_by))) as levels_df:
            new_levels_df = with_running_totals(
                self.table.unseen(levels_df),
                ["column_name"],
                struct("first", "level"),
                {"place": "1"},
            )
        self.table.append(
            load_id,
            new_levels_df.selectExpr(
                "column_name", "level", f"{next_code_expr} + place - 1 AS code"
            ),
        )

    def encode(
        self,
        df: DataFrame,
        columns: Sequence[str],
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> DataFrame:
        """Add `<column>_code` for each of `columns`, using -1 for missing values and unknown levels.

        Only codes for levels present in `df` are joined. A column's codes are broadcast if they are small enough.
        """
        require_columns(df, columns)
        with cached(_get_distinct_levels(df, columns, "0")) as levels_df:
            codes_df = checkpoint(self.table.rows_for(levels_df))
        bytes_by_column = dict(
            aggregate(
                codes_df, ["column_name"], {"n_bytes": SIZE_IN_BYTES_EXPR}
            ).collect()
        )
        for name, level_expr in _string_cast_exprs(df, columns).items():
            lookup_df = codes_df.filter(f"column_name = {literal(name)}").selectExpr(
                "level AS _level", "code AS _code"
            )
            lookup_df = hint_by_size(
                lookup_df, bytes_by_column.get(name, 0), max_broadcast_bytes
            )
            joined_df = join_lookup(
                with_columns(df, {"_level": level_expr}), lookup_df, ["_level"]
            )
            df = with_columns(
                joined_df, {f"{name}_code": f"coalesce(_code, {UNKNOWN_CODE})"}
            ).drop("_level", "_code")
        return df


class EncodedRowsTable:
    """Append-only table of encoded rows. Each load extends the code table, then is encoded and written once."""

    def __init__(self, root: Folder, columns: Sequence[str], order_by: str):
        self.codes = CodeTable(root.child("codes"))
        self.table = AppendTable(root.child("coded"), [order_by])
        self._columns, self._order_by = columns, order_by

    def apply(self, load_id: str, df: DataFrame) -> None:
        if not self.table.has(load_id):
            self.codes.extend(load_id, df, self._columns, self._order_by)
            self.table.append(load_id, self.codes.encode(df, self._columns))


def _string_cast_exprs(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    value_exprs = nan_to_null_exprs(df)
    return {name: f"string({value_exprs[name]})" for name in columns}


def _get_distinct_levels(
    df: DataFrame, columns: Sequence[str], order_expr: str
) -> DataFrame:
    strings_df = project(df, _string_cast_exprs(df, columns) | {"_order": order_expr})
    return aggregate_by_level(
        strings_df, columns, totals={"first": "min(_order)"}
    ).filter("level IS NOT NULL")
