"""Operations that depend on a global sort order, computed without moving a table to a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    expr,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from riskframe.functions.sql import idents
from riskframe.operators.joins import join_lookup
from riskframe.session import checkpoint

RANGE_COL = "_range"


def with_range_ids(df: DataFrame, by: Sequence[str], order: Column) -> DataFrame:
    """Range-partition by `by` and `order` into roughly equal partitions, and add the partition ID as `RANGE_COL`.

    Range boundaries are resampled on each evaluation, so read the result only once or checkpoint it.
    """
    return df.repartitionByRange(*idents(by), order).withColumn(
        RANGE_COL, spark_partition_id()
    )


def with_running_totals(
    df: DataFrame, by: Sequence[str], order: Column, value_exprs: Mapping[str, str]
) -> DataFrame:
    """Add an inclusive running total `<name>` and a group total `<name>_total` for each entry in `value_exprs`.

    `order` must be unique within a group, so aggregate ties first. Each range partition is summed independently and
    then offset by the totals of the group's other ranges.
    """
    # A struct join key matches NULL group values, and the constant field provides a key when `by` is empty.
    partitioned_df = checkpoint(
        with_range_ids(df, by, order).withColumn("_group", struct(lit(0), *idents(by)))
    )
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy(RANGE_COL).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy("_group", RANGE_COL)
        .agg(
            *(
                expr(f"sum({value_expr})").alias(name)
                for name, value_expr in value_exprs.items()
            )
        )
        .select(
            "_group",
            RANGE_COL,
            count("*").over(group_window).alias("_n_ranges"),
            struct(
                *(
                    F.sum(name).over(preceding_window).alias(name)
                    for name in value_exprs
                )
            ).alias("_earlier"),
            struct(
                *(
                    (F.sum(name).over(group_window) - col(name)).alias(name)
                    for name in value_exprs
                )
            ).alias("_elsewhere"),
        )
        .filter("_n_ranges > 1")
    )
    range_window = Window.partitionBy("_group", RANGE_COL).orderBy(order)
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_range_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for name, value_expr in value_exprs.items():
        local_sum = expr(f"sum({value_expr})")
        totals[name] = local_sum.over(running_window) + expr(
            f"coalesce(_earlier.{name}, 0)"
        )
        totals[f"{name}_total"] = local_sum.over(full_range_window) + expr(
            f"coalesce(_elsewhere.{name}, 0)"
        )
    # Safe to broadcast: only a range's first and last groups can span ranges, so there are at most two rows per range.
    joined_df = join_lookup(
        partitioned_df, broadcast(offsets_df), ["_group", RANGE_COL]
    )
    return joined_df.withColumns(totals).select(*idents(df.columns), *totals)


def top_n_per_group(
    df: DataFrame,
    n: int,
    order_by: Sequence[str],
    per: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Return the top `n` rows of each group, numbered from 1 in `row_no`."""
    sort_columns = [(desc if descending else asc)(name) for name in idents(order_by)]

    def take_top_n(input_df: DataFrame, *partition_columns: str | Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_columns).orderBy(*sort_columns)
        )
        return input_df.withColumn("row_no", row_number).filter(f"row_no <= {int(n)}")

    # Up to this threshold, Spark limits each group before the shuffle. Above it, pre-filter with a salted pass.
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_n(df, *idents(per), pmod(xxhash64(*idents(order_by)), lit(256)))
    return take_top_n(df, *idents(per))


def flag_best_candidates(candidates_df: DataFrame, metric_expr: str) -> DataFrame:
    """Add an `is_best` flag marking the rows that maximize `metric_expr`. Intended for a fixed-size parameter grid."""
    return (
        candidates_df.selectExpr("struct(*) AS candidate", f"{metric_expr} AS merit")
        .selectExpr(
            "collect_list(struct(candidate, merit)) AS grid", "max(merit) AS top"
        )
        .selectExpr("inline(grid)", "top")
        .selectExpr("candidate.*", "merit <=> top AS is_best")
    )
