"""Classification metrics: confusion matrix, classification report and profit.

Evaluation starts from `outcomes`, which returns a narrow table of `score`, `negatives` and `positives`. Any other
column is a grouping column, and every operator in this module, `ranking` and `thresholds` works per group.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame

from riskframe.functions.decisions import DEFAULT_THRESHOLD
from riskframe.functions.sql import (
    Scalar,
    ident,
    idents,
    inline,
    literal,
    identity_projection,
)
from riskframe.operators.aggregate import aggregate
from riskframe.operators.columns import (
    columns_except,
    project,
    require_columns,
    with_columns,
)

CLASS_TOTALS = {"negatives": "sum(negatives)", "positives": "sum(positives)"}
CELLS = ("tn", "fp", "fn", "tp")

COST_LOST = -10
GAIN_WIN = 1


@dataclass(frozen=True)
class Payoff:
    """The lender's payoff on an approved loan: `cost_lost` if it defaults, `gain_win` if it is repaid."""

    cost_lost: int | float = COST_LOST
    gain_win: int | float = GAIN_WIN

    @property
    def gain(self) -> str:
        return f"(tn * {literal(self.gain_win)} + fn * {literal(self.cost_lost)})"


DEFAULT_PAYOFF = Payoff()


def outcomes(
    df: DataFrame, score: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Build the outcomes table from rows with a valid score and a 0/1 label. Binary decisions also work as scores."""
    require_columns(df, [score, label, *by])
    class_exprs = {
        "negatives": f"int({ident(label)} = 0)",
        "positives": f"int({ident(label)} = 1)",
    }
    labelled_df = df.filter(f"{ident(label)} IN (0, 1) AND {ident(score)} IS NOT NULL")
    return project(
        labelled_df,
        identity_projection(by) | {"score": f"double({ident(score)})"} | class_exprs,
    ).filter("NOT isnan(score)")


def outcomes_by_score_name(
    df: DataFrame, score_exprs: Mapping[Scalar, str], label: str, name_column: str
) -> DataFrame:
    """Compute `outcomes` for several score expressions in one scan, grouped by score name."""
    rows = [
        {name_column: literal(name), "_score": f"double({score})"}
        for name, score in score_exprs.items()
    ]
    outcomes_df = outcomes(
        df.selectExpr(ident(label), inline(rows)), "_score", label, by=[name_column]
    )
    return add_empty_groups(outcomes_df, {name_column: score_exprs})


def add_empty_groups(
    outcomes_df: DataFrame, group_values: Mapping[str, Iterable[Scalar]]
) -> DataFrame:
    """Add a zero-weight row per combination of group values, so that empty groups still appear in results."""
    zero_weight_exprs = {"score": "0D", "negatives": "0", "positives": "0"}
    rows = [
        dict(zip(group_values, map(literal, group))) | zero_weight_exprs
        for group in product(*group_values.values())
    ]
    return outcomes_df.unionByName(
        outcomes_df.sparkSession.range(1, numPartitions=1).selectExpr(inline(rows))
    )


def get_group_columns(outcomes_df: DataFrame) -> list[str]:
    return columns_except(outcomes_df, ["score", *CLASS_TOTALS])


def confusion_matrix_exprs(reject_condition: str) -> dict[str, str]:
    """Build aggregate expressions for tn, fp, fn and tp. Rows matching `reject_condition` are predicted positive."""
    return {
        "tn": f"coalesce(sum(if({reject_condition}, 0, negatives)), 0)",
        "fp": f"coalesce(sum(if({reject_condition}, negatives, 0)), 0)",
        "fn": f"coalesce(sum(if({reject_condition}, 0, positives)), 0)",
        "tp": f"coalesce(sum(if({reject_condition}, positives, 0)), 0)",
    }


def confusion_matrix(
    outcomes_df: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute tn, fp, fn and tp, treating scores strictly above the threshold as rejected (predicted positive)."""
    return aggregate(
        outcomes_df,
        get_group_columns(outcomes_df),
        confusion_matrix_exprs(f"score > {literal(float(threshold))}"),
    )


def with_profit(confusion_df: DataFrame, payoff: Payoff = DEFAULT_PAYOFF) -> DataFrame:
    """Add `gain`, `profit_score` (gain per default) and `share_of_best` (1 for perfect decisions)."""
    return with_columns(
        confusion_df,
        {
            "gain": payoff.gain,
            "profit_score": f"try_divide({payoff.gain}, fn + tp)",
            "share_of_best": f"try_divide({payoff.gain}, (tn + fp) * {literal(payoff.gain_win)})",
        },
    )


def classification_report(confusion_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report precision, recall, F1 and confusion counts per class, plus accuracy and macro and weighted averages.

    Metrics with a zero denominator are reported as 0.
    """
    total_expr = "(tn + fp + fn + tp)"

    def safe_divide(numerator: str, denominator: str) -> str:
        return f"coalesce(try_divide({numerator}, {denominator}), 0D)"

    def class_metric_exprs(
        true_positives: str, false_positives: str, false_negatives: str
    ) -> list[str]:
        return [
            safe_divide(true_positives, f"{true_positives} + {false_positives}"),
            safe_divide(true_positives, f"{true_positives} + {false_negatives}"),
            safe_divide(
                f"2 * {true_positives}",
                f"2 * {true_positives} + {false_positives} + {false_negatives}",
            ),
        ]

    negative_metrics = class_metric_exprs("tn", "fn", "fp")
    positive_metrics = class_metric_exprs("tp", "fp", "fn")
    macro_avg = [f"({a} + {b}) / 2" for a, b in zip(negative_metrics, positive_metrics)]
    weighted_avg = [
        safe_divide(f"{a} * (tn + fp) + {b} * (fn + tp)", total_expr)
        for a, b in zip(negative_metrics, positive_metrics)
    ]
    columns = [
        "label",
        "precision_score",
        "recall_score",
        "f1_score",
        "support",
        "decided_0",
        "decided_1",
    ]
    rows = [
        ["'0'", *negative_metrics, "tn + fp", "tn", "fp"],
        ["'1'", *positive_metrics, "fn + tp", "fn", "tp"],
        [
            "'accuracy'",
            "NULL",
            "NULL",
            safe_divide("tn + tp", total_expr),
            total_expr,
            "NULL",
            "NULL",
        ],
        ["'macro avg'", *macro_avg, total_expr, "NULL", "NULL"],
        ["'weighted avg'", *weighted_avg, total_expr, "NULL", "NULL"],
    ]
    return confusion_df.selectExpr(
        *idents(by), inline(dict(zip(columns, row)) for row in rows)
    )


def compute_decision_roc(confusion_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ROC curve for binary decisions: the origin, plus one point per observed decision value."""
    columns = ["point_no", "threshold", "false_alarms", "hits", "occurs"]
    points = [
        ["0L", "NULL", "0L", "0L", "true"],
        ["1L", "1D", "fp", "tp", "fp + tp > 0"],
        ["1L + int(fp + tp > 0)", "0D", "tn + fp", "fn + tp", "tn + fn > 0"],
    ]
    return (
        confusion_df.selectExpr(
            *idents(by), *CELLS, inline(dict(zip(columns, point)) for point in points)
        )
        .filter("occurs")
        .selectExpr(
            *idents(by),
            "point_no",
            "threshold",
            "false_alarms AS fp",
            "hits AS tp",
            "try_divide(false_alarms, tn + fp) AS fpr",
            "try_divide(hits, fn + tp) AS tpr",
        )
    )
