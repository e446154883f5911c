"""End-to-end Spark ML pipeline from raw applications to decisions."""

from collections.abc import Sequence
from typing import TypeVar

from pyspark.ml import PipelineModel

from riskframe.models.pipelines import SharedStagePipeline
from riskframe.models.stages import (
    PlaceholderNullifier,
    ColumnPruner,
    ColumnPrunerModel,
    IndicatorEncoder,
    IndicatorEncoderModel,
    OrdinalEncoder,
    LevelCoderModel,
    ThresholdDecision,
    TreeClassifier,
)
from riskframe.plans.applications import LABEL_ENCODED_COLUMNS, ApplicationEncoder
from riskframe.plans.schema import APPLICANT_ID, MISSING_DATE_SENTINEL, TARGET

Stage = TypeVar("Stage")


def build_scoring_pipeline(excluded_columns: Sequence[str] = ()) -> SharedStagePipeline:
    """Build a pipeline that nulls out sentinels, prunes columns, encodes categories, classifies and applies a threshold.

    All columns except the key, the target and `excluded_columns` are input features.
    """
    passthrough_columns = [APPLICANT_ID, TARGET, *excluded_columns]
    return SharedStagePipeline(
        stages=[
            PlaceholderNullifier(placeholders={"days_employed": MISSING_DATE_SENTINEL}),
            ColumnPruner(label=TARGET, not_inputs=passthrough_columns),
            OrdinalEncoder(
                coded_columns=list(LABEL_ENCODED_COLUMNS), order_by=[APPLICANT_ID]
            ),
            IndicatorEncoder(not_inputs=passthrough_columns),
            TreeClassifier(
                key=APPLICANT_ID, label=TARGET, not_inputs=passthrough_columns
            ),
            ThresholdDecision(),
        ]
    )


def preparation_measures(scorer: PipelineModel) -> dict[str, str]:
    """Return aggregate expressions over raw rows that count a scorer's inputs, indicators and rows with unseen levels."""
    codes = _find_stage(scorer, LevelCoderModel).codes
    vocabulary = _find_stage(scorer, IndicatorEncoderModel).vocabulary
    return {
        "n_kept": str(len(_find_stage(scorer, ColumnPrunerModel)["kept"])),
        "n_indicators": str(len(vocabulary.indicators)),
        "n_unseen": f"count_if({ApplicationEncoder(codes, vocabulary).n_unseen} > 0)",
    }


def _find_stage(scorer: PipelineModel, stage_type: type[Stage]) -> Stage:
    return next(stage for stage in scorer.stages if isinstance(stage, stage_type))
