"""Hyperparameter tuning for whole pipelines, evaluating preprocessing and model together on held-out data."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import Any

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.param import Param, Params
from pyspark.sql import DataFrame

from riskframe.functions.sql import ident
from riskframe.operators.aggregate import compute_measures
from riskframe.operators.columns import union_by_name, with_columns
from riskframe.operators.metrics import (
    DEFAULT_PAYOFF,
    Payoff,
    confusion_matrix_exprs,
    outcomes,
    with_profit,
)
from riskframe.operators.ordered import flag_best_candidates
from riskframe.session import checkpoint, configured, parallel_map

ParamMap = Mapping[Param, Any]

# The JVM does not JIT-compile larger methods, such as those whole-stage codegen emits for dozens of indicators.
_MAX_COMPILED_METHOD_BYTES = 8000


class SharedStagePipeline(Pipeline):
    """A pipeline that fits each stage once for all candidates with identical parameters up to that stage.

    A grid of three pruning limits, two tree counts and four thresholds thus takes three fits instead of 24. Spark's
    built-in tuners also benefit, since they request all candidates at once.
    """

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[ParamMap]
    ) -> Iterator[tuple[int, PipelineModel]]:
        fitted = _fit_stages(self.getStages(), dataset, dict(enumerate(paramMaps)))
        return iter(
            [(index, PipelineModel(stages)) for index, stages in fitted.items()]
        )

    def with_settings(self, settings: Mapping[str, Any]) -> ParamMap:
        """Build a param map that applies each setting to every stage with a parameter of that name."""
        stages = self.getStages()
        if unknown := [
            name
            for name in settings
            if not any(stage.hasParam(name) for stage in stages)
        ]:
            raise ValueError(f"No stage has a parameter named {', '.join(unknown)}.")
        return {
            stage.getParam(name): settings[name]
            for stage in stages
            for name in settings
            if stage.hasParam(name)
        }


def _fit_stages(
    stages: Sequence[Params], df: DataFrame, candidates: Mapping[int, ParamMap]
) -> dict[int, list[Transformer]]:
    if not any(isinstance(stage, Estimator) for stage in stages):
        return {
            index: [stage.copy(dict(params)) for stage in stages]
            for index, params in candidates.items()
        }
    stage, *remaining_stages = stages
    stage_params = {
        index: {
            param: value for param, value in params.items() if param.parent == stage.uid
        }
        for index, params in candidates.items()
    }
    variants = list({repr(params): params for params in stage_params.values()}.values())
    fitted = (
        stage.fit(df, variants)
        if isinstance(stage, Estimator)
        else [stage.copy(params) for params in variants]
    )

    def fit_branch(variant_index: int) -> dict[int, list[Transformer]]:
        matching = {
            index: params
            for index, params in candidates.items()
            if stage_params[index] == variants[variant_index]
        }
        downstream = _fit_stages(
            remaining_stages, fitted[variant_index].transform(df), matching
        )
        return {
            index: [fitted[variant_index], *transformers]
            for index, transformers in downstream.items()
        }

    branches = parallel_map(df.sparkSession, fit_branch, range(len(variants)))
    return {
        index: transformers
        for branch in branches
        for index, transformers in branch.items()
    }


@dataclass(frozen=True)
class TuningResult:
    """Tuning output. `scores` has one row per `candidate_no` and `fold`, produced by `trials[fold][candidate_no]`."""

    candidates: list[dict[str, Any]]
    trials: list[list[PipelineModel]]
    scores: DataFrame
    best: PipelineModel


def tune_pipeline(
    pipeline: SharedStagePipeline,
    grid: Mapping[str, Sequence[Any]],
    df: DataFrame,
    key: str,
    label: str,
    n_folds: int = 3,
    payoff: Payoff = DEFAULT_PAYOFF,
) -> TuningResult:
    """Cross-validate every combination in `grid`, which is keyed by stage parameter name, and refit the best.

    The pipeline must end in a `ThresholdDecision`. Folds are assigned by `key` modulo `n_folds`. Unlike
    `CrossValidator`, this keeps each trial's confusion matrix and evaluates all thresholds of a model in one scan. The
    best candidate has the highest mean profit score; ties go to the earliest.
    """
    spark = df.sparkSession
    labelled_df = df.filter(f"{ident(label)} IN (0, 1)")
    candidates = [dict(zip(grid, values)) for values in product(*grid.values())]
    param_maps = [pipeline.with_settings(params) for params in candidates]
    fold_sql = f"pmod({ident(key)}, {n_folds})"

    def fit_fold(fold: int) -> list[PipelineModel]:
        return pipeline.fit(labelled_df.filter(f"{fold_sql} <> {fold}"), param_maps)

    def evaluate_fold(fold: int) -> DataFrame:
        matrices = _compute_confusion_matrices(
            trials[fold], labelled_df.filter(f"{fold_sql} = {fold}"), label
        )
        return with_columns(matrices, {"fold": str(fold)})

    with configured(
        spark, "spark.sql.codegen.hugeMethodLimit", _MAX_COMPILED_METHOD_BYTES
    ):
        trials = parallel_map(spark, fit_fold, range(n_folds))
        scores = with_profit(
            union_by_name(parallel_map(spark, evaluate_fold, range(n_folds))), payoff
        )
        scores = with_columns(
            scores, {"mean_score": "avg(profit_score) OVER (PARTITION BY candidate_no)"}
        )
        scores = checkpoint(
            flag_best_candidates(scores, "struct(mean_score, -candidate_no)")
        )
        best_params = param_maps[scores.filter("is_best").first().candidate_no]
        return TuningResult(
            candidates, trials, scores, pipeline.fit(labelled_df, dict(best_params))
        )


def _compute_confusion_matrices(
    models: Sequence[PipelineModel], validation_df: DataFrame, label: str
) -> DataFrame:
    measures_by_stages: dict[tuple[Transformer, ...], dict[int, dict[str, str]]] = {}
    for index, model in enumerate(models):
        *stages, decision_stage = model.stages
        measures_by_stages.setdefault(tuple(stages), {})[index] = (
            confusion_matrix_exprs(f"{decision_stage.decision} = 1")
        )

    def evaluate(stages: tuple[Transformer, ...]) -> DataFrame:
        outcomes_df = outcomes(
            PipelineModel(list(stages)).transform(validation_df), "p1", label, by=["p1"]
        )
        return checkpoint(
            compute_measures(outcomes_df, "candidate_no", measures_by_stages[stages])
        )

    return union_by_name(
        parallel_map(validation_df.sparkSession, evaluate, measures_by_stages)
    )
