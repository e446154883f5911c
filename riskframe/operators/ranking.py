"""Exact ROC curves and AUC for default risk scores, computed without rounding, binning or sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc_nulls_first

from riskframe.functions.decisions import DEFAULT_THRESHOLD
from riskframe.functions.sql import idents, inline, literal
from riskframe.operators.aggregate import aggregate
from riskframe.operators.metrics import (
    CELLS,
    CLASS_TOTALS,
    confusion_matrix_exprs,
    get_group_columns,
)
from riskframe.operators.ordered import RANGE_COL, with_running_totals, with_range_ids


def count_by_score(predictions: DataFrame) -> DataFrame:
    """Return class counts per group and distinct score, so that frequent scores do not cause data skew."""
    return aggregate(
        predictions, [*get_group_columns(predictions), "score"], CLASS_TOTALS
    )


def roc_points(predictions: DataFrame) -> DataFrame:
    """Return the ROC curve: the origin, then one point per distinct score, used as an inclusive threshold."""
    group_cols = get_group_columns(predictions)
    score_counts = count_by_score(predictions)
    groups_df = (
        score_counts.select(*idents(group_cols)).distinct()
        if group_cols
        else predictions.sparkSession.range(1, numPartitions=1)
    )
    origins = groups_df.selectExpr(
        *idents(group_cols),
        inline([{"score": "NULL", "negatives": "0", "positives": "0"}]),
    )
    increments = {"place": "1", "fp": "negatives", "tp": "positives"}
    return with_running_totals(
        score_counts.unionByName(origins),
        group_cols,
        desc_nulls_first("score"),
        increments,
    ).selectExpr(
        *idents(group_cols),
        "place - 1 AS point_no",
        "score AS threshold",
        "fp",
        "tp",
        "try_divide(fp, fp_total) AS fpr",
        "try_divide(tp, tp_total) AS tpr",
    )


def compute_classification_metrics(
    predictions: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute class counts, the confusion matrix at `threshold`, and the ROC AUC of raw and thresholded scores.

    AUC is the fraction of concordant (default, repaid) pairs, with ties counting half. Pairs are counted without
    being materialized: first within each score range, then across ranges.
    """
    group_cols = get_group_columns(predictions)

    def with_negatives_below(
        df: DataFrame, partition_cols: list[str], order_col: str
    ) -> DataFrame:
        window = (
            Window.partitionBy(*idents(partition_cols))
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return df.withColumn(
            "below", (F.sum("negatives").over(window) - col("negatives")).cast("double")
        )

    score_counts = with_range_ids(count_by_score(predictions), group_cols, asc("score"))
    range_totals = aggregate(
        with_negatives_below(score_counts, [*group_cols, RANGE_COL], "score"),
        [*group_cols, RANGE_COL],
        CLASS_TOTALS
        | confusion_matrix_exprs(f"score > {literal(float(threshold))}")
        | {"ordered_pairs": "sum(positives * (below + negatives / 2))"},
    )
    totals = aggregate(
        with_negatives_below(range_totals, group_cols, RANGE_COL),
        group_cols,
        {cell: f"coalesce(sum({cell}), 0)" for cell in CELLS}
        | {"ordered_pairs": "sum(ordered_pairs + positives * below)"},
    )
    return totals.selectExpr(
        *idents(group_cols),
        "tn + fp AS n_negative",
        "fn + tp AS n_positive",
        *CELLS,
        "try_divide(ordered_pairs, double(tn + fp) * (fn + tp)) AS auc",
        "(try_divide(tn, tn + fp) + try_divide(tp, fn + tp)) / 2 AS decision_auc",
    )
