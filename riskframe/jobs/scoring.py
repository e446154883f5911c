"""Jobs that apply the deployed model. Model tables are read from `model_dir`, which defaults to `data_dir`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.decisions import (
    DEFAULT_THRESHOLD,
    OUTPUT_METHODS,
    select_score_outputs,
    decision,
    json_response,
)
from riskframe.functions.sql import ident, literal_array, named
from riskframe.jobs.evaluation import MAIN_SCORE
from riskframe.models.ensemble import (
    TreeEnsemble,
    get_input_features,
    numeric_column_exprs,
)
from riskframe.models.explanation import compute_contributions
from riskframe.models.trained import TrainedModel
from riskframe.operators.columns import unpivot, with_columns
from riskframe.operators.drift import compute_drift_by_period
from riskframe.operators.metrics import (
    COST_LOST,
    GAIN_WIN,
    Payoff,
    outcomes_by_score_name,
    with_profit,
)
from riskframe.operators.ranking import compute_classification_metrics
from riskframe.plans.applications import with_ratios
from riskframe.plans.requests import (
    REQUEST_ID,
    Scorer,
    score_requests_as_applications,
    audit_request_key_order,
)
from riskframe.plans.schema import (
    APPLICANT_ID,
    APPLICATION_TABLES,
    TARGET,
    read_loan_table,
    read_loan_tables,
)
from riskframe.session import checkpoint
from riskframe.sources.folders import Folder, publish, get_published_folder
from riskframe.sources.json_bodies import bind_values
from riskframe.sources.tables import read_table

_REQUESTS_TABLE = "scoring_requests"


def score_requests_batch(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute class probabilities for JSON requests, binding their values to the model's inputs by position.

    Writes the responses as JSON Lines and quarantines invalid requests with their body and error status.
    """
    responses = Scorer.load(spark, model_dir or data_dir).answer(
        read_table(spark, data_dir, _REQUESTS_TABLE)
    )
    with publish(spark, output) as run:
        responses = _write_responses(
            responses.select(REQUEST_ID, "status", "p1", "body"), run
        )
    return responses.selectExpr(
        REQUEST_ID, "status", "1 - p1 AS p0", "p1", f"{json_response('p1')} AS reply"
    )


def answer_with_trained_model(
    spark: SparkSession, data_dir: str, model_dir: str, output: str | None = None
) -> DataFrame:
    """Score JSON requests with the random forest or boosted trees that a training job saved to `model_dir`.

    Values are bound by name, and omitted fields fall back to the request's open application. Writes the responses as
    JSON Lines and quarantines invalid requests. Returns each request with its main agency score and missing value count.
    """
    model = TrainedModel.load(get_published_folder(spark, model_dir).child("model"))
    requests = read_table(spark, data_dir, _REQUESTS_TABLE)
    applications = read_loan_table(spark, data_dir, "application_test")
    responses = score_requests_as_applications(
        model, requests, applications, shown=[MAIN_SCORE]
    )
    with publish(spark, output) as run:
        return _write_responses(responses, run)


def _write_responses(responses: DataFrame, run: Folder) -> DataFrame:
    # Deduplicate redeliveries after scoring, so that only the bodies of invalid requests are shuffled.
    responses = checkpoint(
        with_columns(responses, {"body": "if(status = 'ok', NULL, body)"}).distinct()
    )
    predictions = responses.filter("status = 'ok'").selectExpr(
        REQUEST_ID, "array(1 - p1, p1) AS prediction"
    )
    predictions.write.json(run.locate("replies"))
    run.write_table(
        "quarantine",
        responses.filter("status <> 'ok'").select(REQUEST_ID, "status", "body"),
    )
    return responses.drop("body")


def score_requests_by_name(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score JSON requests, binding values by feature name so that key order and extra keys are ignored."""
    responses = Scorer.load(spark, model_dir or data_dir).answer(
        read_table(spark, data_dir, _REQUESTS_TABLE), bind_by="name"
    )
    return responses.select(REQUEST_ID, "status", "bad_feature", "p1").distinct()


def request_features(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Parse each JSON request into a row with one column per model input, to inspect the values the model received."""
    features = get_input_features(
        read_table(spark, model_dir or data_dir, "model_inputs")
    )
    parsed_requests = bind_values(
        read_table(spark, data_dir, _REQUESTS_TABLE), features
    )
    feature_exprs = {
        name: f"get(`values`, {index})" for index, name in enumerate(features)
    }
    return parsed_requests.selectExpr(
        REQUEST_ID, "status", *named(feature_exprs)
    ).distinct()


def request_binding_audit(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Find callers whose key order differs from the model's; positional binding silently gives them wrong scores."""
    features = get_input_features(
        read_table(spark, model_dir or data_dir, "model_inputs")
    )
    return audit_request_key_order(
        read_table(spark, data_dir, _REQUESTS_TABLE), features
    )


def score_applications_saved_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Score every open application from its raw columns and write the decisions."""
    model = TreeEnsemble.from_table(
        read_table(spark, model_dir or data_dir, "model_nodes")
    )
    scored = model.score(
        with_ratios(read_loan_table(spark, data_dir, "application_test"))
    )
    predictions = with_columns(
        scored, {"p0": "1 - p1", "decision": decision("p1", threshold)}
    )
    with publish(spark, output) as run:
        return run.write_table(
            "scores", predictions.select(APPLICANT_ID, "p0", "p1", "decision")
        )


def score_output_methods(
    spark: SparkSession,
    data_dir: str,
    methods: str | Sequence[str] = OUTPUT_METHODS,
    score: str = MAIN_SCORE,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return each open application's score as a decision, probabilities and log-probabilities."""
    output_exprs = named(select_score_outputs(ident(score), methods, threshold))
    return read_loan_table(spark, data_dir, "application_test").selectExpr(
        APPLICANT_ID, *output_exprs
    )


def saved_model_backtest(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    tree_counts: Sequence[int] = (10, 25, 50, 100),
    threshold: float = DEFAULT_THRESHOLD,
    cost_lost: float = COST_LOST,
    gain_win: float = GAIN_WIN,
) -> DataFrame:
    """Score all training applications and compute AUC and profit at each tree count."""
    model = TreeEnsemble.from_table(
        read_table(spark, model_dir or data_dir, "model_nodes")
    )
    scored = model.score_stages(
        with_ratios(read_loan_table(spark, data_dir, "application_train")), tree_counts
    )
    outcomes = outcomes_by_score_name(
        scored, {n: f"p1_{n}" for n in tree_counts}, TARGET, "n_trees"
    )
    metrics = with_profit(
        compute_classification_metrics(outcomes, threshold), Payoff(cost_lost, gain_win)
    )
    return metrics.select("n_trees", "tn", "fn", "profit_score", "auc")


def explain_decisions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Decompose each open application's log-odds into feature contributions, with the training data as the baseline."""
    scorer = Scorer.load(spark, model_dir or data_dir)
    baseline, open_applications = map(
        with_ratios, read_loan_tables(spark, data_dir, *APPLICATION_TABLES).values()
    )
    return compute_contributions(
        scorer.model, baseline, open_applications, APPLICANT_ID, scorer.features
    )


def model_input_drift(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the daily drift of each model input in valid requests, with the training data as the baseline."""
    features = get_input_features(
        read_table(spark, model_dir or data_dir, "model_inputs")
    )
    valid_requests = bind_values(
        read_table(spark, data_dir, _REQUESTS_TABLE), features
    ).filter("status = 'ok'")
    valid_requests = valid_requests.selectExpr(
        REQUEST_ID, "date(received_at) AS period", "`values`"
    ).distinct()
    baseline = with_ratios(read_loan_table(spark, data_dir, "application_train"))
    column_exprs = numeric_column_exprs(baseline)
    drift = compute_drift_by_period(
        valid_requests.selectExpr("period", "posexplode(`values`) AS (feature, value)"),
        unpivot(
            baseline, (f"double({column_exprs.get(name, 'NULL')})" for name in features)
        ).toDF("feature", "value"),
    )
    drift = with_columns(drift, {"feature": f"{literal_array(features)}[feature]"})
    return drift.withColumnsRenamed({"period": "request_day", "n_rows": "n_requests"})
