"""Training without imputing missing values, so that an absent credit history is not scored like an average one."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.numeric import finite_or_null
from riskframe.functions.sql import ident, literal
from riskframe.models.learners import BoostedTrees
from riskframe.models.trained import deploy, train
from riskframe.operators.aggregate import aggregate
from riskframe.operators.columns import (
    select_columns,
    numeric_columns,
    columns_except,
    with_columns,
    replace_sentinel_with_null,
)
from riskframe.operators.encode import Vocabulary
from riskframe.operators.joins import join_summaries
from riskframe.operators.metrics import (
    COST_LOST,
    DEFAULT_PAYOFF,
    GAIN_WIN,
    Payoff,
    outcomes,
    with_profit,
)
from riskframe.operators.prune import missing_in_row
from riskframe.operators.ranking import compute_classification_metrics
from riskframe.operators.split import SPLIT
from riskframe.plans.bureau import build_bureau_features
from riskframe.plans.schema import (
    APPLICANT_ID,
    MISSING_DATE_SENTINEL,
    TARGET,
    LoanTables,
    read_loan_tables,
)
from riskframe.session import run_concurrently
from riskframe.sources.folders import Folder, publish

INPUT_TABLES = ("application_train", "bureau", "bureau_balance")

_METADATA_COLUMNS = [APPLICANT_ID, TARGET, SPLIT, "has_history"]


def train_with_gaps(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cost_lost: float = COST_LOST,
    gain_win: float = GAIN_WIN,
    **hyperparams,
) -> DataFrame:
    """Train boosted trees on numeric application and bureau features, learning the split direction for missing values.

    Writes `model_inputs`, `model_nodes`, the scores, and the ROC AUC and profit on a holdout set of applicants whose ID
    is divisible by five. In addition to `p1`, the result includes `p1_stored`, scored from the saved model tables, and
    `p1_filled`, scored after imputing missing bureau features with the training means.
    """
    tables = read_loan_tables(spark, data_dir, *INPUT_TABLES)
    with publish(spark, output) as run:
        return write_gap_model(
            tables, run, BoostedTrees(**hyperparams), Payoff(cost_lost, gain_win)
        )


def write_gap_model(
    tables: LoanTables,
    run: Folder,
    learner: BoostedTrees = BoostedTrees(),
    payoff: Payoff = DEFAULT_PAYOFF,
) -> DataFrame:
    """Run the `train_with_gaps` pipeline on tables that are already loaded."""
    history_df = build_bureau_features(
        tables["bureau"], tables["bureau_balance"], Vocabulary({}), Vocabulary({})
    )
    features_df = run.write_table(
        "features", _with_history(tables["application_train"], history_df)
    )
    train_df = features_df.filter(f"{SPLIT} = 'train'").drop(SPLIT, "has_history")
    means = {
        name: f"avg({finite_or_null(ident(name))})"
        for name in columns_except(history_df, [APPLICANT_ID])
    }
    model, means = run_concurrently(
        run.spark,
        lambda: train(train_df, APPLICANT_ID, TARGET, learner),
        aggregate(train_df, [], means).first,
    )

    scored_df = with_columns(
        features_df,
        {
            "n_gaps": missing_in_row(
                features_df, columns_except(features_df, _METADATA_COLUMNS)
            )
        },
    )
    scored_df = deploy(model, run).score(scored_df).withColumnRenamed("p1", "p1_stored")
    impute_exprs = {
        name: f"coalesce({ident(name)}, {literal(mean)})"
        for name, mean in means.asDict().items()
    }
    scored_df = model.score(
        with_columns(model.score(scored_df), impute_exprs), "p1_filled"
    )
    predictions_df = run.write_table(
        "scores",
        scored_df.select(*_METADATA_COLUMNS, "n_gaps", "p1", "p1_stored", "p1_filled"),
    )
    test_outcomes = outcomes(
        predictions_df.filter(f"{SPLIT} = 'test'"), "p1_stored", TARGET
    )
    run.write_table(
        "evaluation",
        with_profit(
            compute_classification_metrics(test_outcomes, learner.threshold), payoff
        ),
    )
    return predictions_df


def _with_history(applications_df: DataFrame, history_df: DataFrame) -> DataFrame:
    labelled_df = select_columns(
        applications_df, numeric_columns(applications_df)
    ).filter(f"{TARGET} IN (0, 1)")
    labelled_df = replace_sentinel_with_null(
        labelled_df, ["days_employed"], MISSING_DATE_SENTINEL
    )
    joined_df = join_summaries(
        labelled_df, [with_columns(history_df, {"has_history": "true"})], APPLICANT_ID
    )
    split_expr = f"if({APPLICANT_ID} % 5 = 0, 'test', 'train')"
    return with_columns(
        joined_df, {SPLIT: split_expr, "has_history": "has_history IS NOT NULL"}
    )
