"""Jobs that evaluate a risk score against the observed outcomes of labelled applications.

Profit adds `gain_win` for each accepted loan that is repaid and `cost_lost` for each that defaults.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.decisions import DEFAULT_THRESHOLD
from riskframe.functions.sql import ident, inline, literal
from riskframe.operators import metrics, ranking, thresholds
from riskframe.operators.metrics import CELLS, COST_LOST, GAIN_WIN, Payoff
from riskframe.operators.ordered import flag_best_candidates
from riskframe.plans.schema import APPLICANT_ID, TARGET, read_loan_table
from riskframe.sources.folders import Folder, publish

# Default risk scores from three external agencies. The second covers nearly all applicants.
AGENCY_SCORES = ("ext_risk_1", "ext_risk_2", "ext_risk_3")
MAIN_SCORE = "ext_risk_2"
APPLICANT_GROUPS = (
    "code_gender",
    "name_contract_type",
    "income_type",
    "education_type",
)


def _read_outcomes(spark: SparkSession, data_dir: str, score: str) -> DataFrame:
    return metrics.outcomes(
        read_loan_table(spark, data_dir, "application_train"), score, TARGET
    )


def write_evaluation(
    outcomes: DataFrame, threshold: float, payoff: Payoff, run: Folder
) -> DataFrame:
    """Write the confusion matrix with profit, the ROC points and the classification report; return the report."""
    confusion_df = metrics.with_profit(
        metrics.confusion_matrix(outcomes, threshold), payoff
    )
    confusion_df = run.write_table("confusion_matrix", confusion_df)
    run.write_table("roc_points", metrics.compute_decision_roc(confusion_df))
    return run.write_table(
        "classification_report", metrics.classification_report(confusion_df)
    )


def evaluation_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    score: str = MAIN_SCORE,
    threshold: float = DEFAULT_THRESHOLD,
    cost_lost: float = COST_LOST,
    gain_win: float = GAIN_WIN,
) -> DataFrame:
    """Return per-class and average precision, recall and F1; also write the confusion matrix and ROC points."""
    with publish(spark, output) as run:
        return write_evaluation(
            _read_outcomes(spark, data_dir, score),
            threshold,
            Payoff(cost_lost, gain_win),
            run,
        )


def profit_score(
    spark: SparkSession,
    data_dir: str,
    score: str = MAIN_SCORE,
    threshold: float = DEFAULT_THRESHOLD,
    cost_lost: float = COST_LOST,
    gain_win: float = GAIN_WIN,
) -> DataFrame:
    """Compute the lender's profit at the given decision threshold."""
    confusion_df = metrics.confusion_matrix(
        _read_outcomes(spark, data_dir, score), threshold
    )
    return metrics.with_profit(confusion_df, Payoff(cost_lost, gain_win))


def roc_curve(spark: SparkSession, data_dir: str, score: str = MAIN_SCORE) -> DataFrame:
    """Compute the full ROC curve, with one point per distinct score."""
    return ranking.roc_points(_read_outcomes(spark, data_dir, score))


def approx_roc_curve(
    spark: SparkSession,
    data_dir: str,
    score: str = MAIN_SCORE,
    cost_lost: float = COST_LOST,
    gain_win: float = GAIN_WIN,
) -> DataFrame:
    """Compute a 99-point ROC and profit curve, spaced by acceptance rate, regardless of score cardinality."""
    curve_df = thresholds.acceptance_curve(
        _read_outcomes(spark, data_dir, score), Payoff(cost_lost, gain_win)
    )
    return curve_df.select("accept_pct", "n_rows", "threshold", "fpr", "tpr", "gain")


def roc_auc(
    spark: SparkSession,
    data_dir: str,
    scores: Sequence[str] = AGENCY_SCORES,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute the exact ROC AUC of each score column and of its binary decisions at `threshold`."""
    labelled_df = read_loan_table(spark, data_dir, "application_train")
    outcomes = metrics.outcomes_by_score_name(
        labelled_df, {name: ident(name) for name in scores}, TARGET, "score_name"
    )
    metrics_df = ranking.compute_classification_metrics(outcomes, threshold)
    return metrics_df.select(
        "score_name", "n_negative", "n_positive", "auc", "decision_auc"
    )


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    score: str = MAIN_SCORE,
    cost_lost: float = COST_LOST,
    gain_win: float = GAIN_WIN,
) -> DataFrame:
    """Evaluate decision thresholds in 1% steps and flag the most profitable one."""
    sweep_df = thresholds.sweep_thresholds(
        _read_outcomes(spark, data_dir, score), payoff=Payoff(cost_lost, gain_win)
    )
    return flag_best_candidates(sweep_df, "struct(gain, -threshold)").select(
        "threshold_pct", *CELLS, "profit_score", "is_best"
    )


def best_threshold_by_cost(
    spark: SparkSession,
    data_dir: str,
    score: str = MAIN_SCORE,
    costs: Sequence[int] = (-2, -5, -10, -20, -50),
    gain_win: float = GAIN_WIN,
) -> DataFrame:
    """Find the exact profit-maximising threshold for each cost of default in `costs`."""
    payoffs = [Payoff(cost, gain_win) for cost in costs]
    best_thresholds_df = thresholds.exact_best_thresholds(
        _read_outcomes(spark, data_dir, score), payoffs
    )
    return best_thresholds_df.select(
        "cost_lost", "threshold", "tn", "fn", "gain", "profit_score", "accept_rate"
    )


def cross_validated_threshold(
    spark: SparkSession,
    data_dir: str,
    score: str = MAIN_SCORE,
    n_folds: int = 5,
    cost_lost: float = COST_LOST,
    gain_win: float = GAIN_WIN,
) -> DataFrame:
    """Estimate out-of-sample profit by evaluating each fold at the threshold tuned on the other folds."""
    labelled_df = read_loan_table(spark, data_dir, "application_train")
    folds_df = labelled_df.selectExpr(
        "*", f"int(pmod({APPLICANT_ID}, {int(n_folds)})) AS fold"
    )
    outcomes = metrics.add_empty_groups(
        metrics.outcomes(folds_df, score, TARGET, by=["fold"]), {"fold": range(n_folds)}
    )
    cv_results_df = thresholds.cross_validate_threshold(
        outcomes, "fold", Payoff(cost_lost, gain_win)
    )
    return cv_results_df.select("fold", "threshold_pct", *CELLS, "profit_score")


def evaluation_by_segment(
    spark: SparkSession,
    data_dir: str,
    score: str = MAIN_SCORE,
    columns: Sequence[str] = APPLICANT_GROUPS,
    threshold: float = DEFAULT_THRESHOLD,
    cost_lost: float = COST_LOST,
    gain_win: float = GAIN_WIN,
) -> DataFrame:
    """Compute the confusion matrix, profit and ROC AUC per applicant segment to show where a score underperforms."""
    labelled_df = read_loan_table(spark, data_dir, "application_train")
    unpivot_expr = inline(
        {"column_name": literal(name), "level": f"string({ident(name)})"}
        for name in columns
    )
    outcomes = metrics.outcomes(
        labelled_df.selectExpr("*", unpivot_expr),
        score,
        TARGET,
        by=["column_name", "level"],
    )
    metrics_df = metrics.with_profit(
        ranking.compute_classification_metrics(outcomes, threshold),
        Payoff(cost_lost, gain_win),
    )
    return metrics_df.select("column_name", "level", *CELLS, "profit_score", "auc")
