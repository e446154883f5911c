"""Jobs that tune and apply a Spark ML `PipelineModel` covering pruning, encoding, scoring and thresholding."""

import json
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.sql import array, literal, named
from riskframe.jobs.training import THRESHOLD_PCTS
from riskframe.models.pipelines import TuningResult, tune_pipeline
from riskframe.operators.aggregate import compute_measures
from riskframe.operators.columns import union_with_source
from riskframe.operators.metrics import COST_LOST, GAIN_WIN, Payoff
from riskframe.plans.schema import APPLICANT_ID, TARGET, read_loan_table
from riskframe.plans.scorer import build_scoring_pipeline, preparation_measures
from riskframe.sources.folders import Folder, publish, get_published_folder
from riskframe.sources.tables import read_table

_SCORER = "scorer"


def tune_preparation_with_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    column_pcts: Sequence[int] = (10, 60, 80),
    n_trees: Sequence[int] = (10, 30),
    threshold_pcts: Sequence[int] = THRESHOLD_PCTS,
    n_folds: int = 3,
    cost_lost: float = COST_LOST,
    gain_win: float = GAIN_WIN,
    **grid: Sequence,
) -> DataFrame:
    """Jointly tune column pruning, tree count and threshold, save the best pipeline, and score open applications.

    Each pipeline drops the inputs that are missing in more than `column_pct` percent of its training rows. `grid`
    gives candidate values for any other stage parameter, such as n_leaves, null_indicator or family. Returns each
    candidate's result on each fold; `n_unseen` counts the fold's rows with a category not seen during fitting.
    """
    labelled = read_loan_table(spark, data_dir, "application_train").filter(
        f"{TARGET} IN (0, 1)"
    )
    missing_fractions, thresholds = (
        [pct / 100 for pct in pcts] for pcts in (column_pcts, threshold_pcts)
    )
    param_grid = {
        "max_missing": missing_fractions,
        "n_trees": n_trees,
        **grid,
        "threshold": thresholds,
    }
    payoff = Payoff(cost_lost, gain_win)
    tuning = tune_pipeline(
        build_scoring_pipeline(),
        param_grid,
        labelled,
        APPLICANT_ID,
        TARGET,
        n_folds,
        payoff,
    )

    def compute_preparation_stats(fold: int) -> DataFrame:
        measures = dict(enumerate(map(preparation_measures, tuning.trials[fold])))
        return compute_measures(
            labelled.filter(f"pmod({APPLICANT_ID}, {n_folds}) = {fold}"),
            "candidate_no",
            measures,
        )

    param_exprs = {
        "column_pct": f"int(round(100 * {_param_value(tuning, 'max_missing')}))"
    }
    param_exprs |= {name: _param_value(tuning, name) for name in ["n_trees", *grid]}
    param_exprs["threshold_pct"] = (
        f"int(round(100 * {_param_value(tuning, 'threshold')}))"
    )
    count_exprs = [
        "n_kept",
        "n_indicators",
        "n_unseen",
        "tn + fp AS n_negative",
        "fn + tp AS n_positive",
        "tn",
        "fn",
    ]
    preparation_stats = union_with_source(
        {fold: compute_preparation_stats(fold) for fold in range(n_folds)}, "fold"
    )
    report = tuning.scores.join(preparation_stats, ["candidate_no", "fold"])
    report = report.selectExpr(
        *named(param_exprs), "fold", *count_exprs, "profit_score", "is_best"
    )
    with publish(spark, output) as run:
        tuning.best.save(run.locate(_SCORER))
        return run.write_tables(
            {
                "candidates": report,
                "open_scores": _score_open_applications(run, data_dir),
            }
        )["candidates"]


def apply_saved_scorer(
    spark: SparkSession, data_dir: str, model_dir: str, output: str | None = None
) -> DataFrame:
    """Score raw open applications with the pipeline that `tune_preparation_with_model` saved in `model_dir`."""
    with publish(spark, output) as run:
        return run.write_table(
            "open_scores",
            _score_open_applications(get_published_folder(spark, model_dir), data_dir),
        )


def _score_open_applications(model_folder: Folder, data_dir: str) -> DataFrame:
    scorer = PipelineModel.load(model_folder.locate(_SCORER))
    predictions = scorer.transform(
        read_table(model_folder.spark, data_dir, "application_test")
    )
    return predictions.select(APPLICANT_ID, "p0", "p1", "decision")


def _param_value(tuning: TuningResult, name: str) -> str:
    """Return a SQL expression that looks up a parameter by `candidate_no`. Lists and dicts are serialized as JSON."""
    values = (candidate[name] for candidate in tuning.candidates)
    literals = (
        literal(json.dumps(value) if isinstance(value, list | dict) else value)
        for value in values
    )
    return f"{array(literals)}[candidate_no]"
