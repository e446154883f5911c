"""Jobs that read a table as a file stream and incrementally update a stored result.

Each job processes the available files and returns the stored result or, given an `interval`, runs continuously.
Rerunning with the same `output` processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.decisions import DEFAULT_THRESHOLD
from riskframe.models.ensemble import get_input_features
from riskframe.operators.aggregate import aggregate, statistic_exprs
from riskframe.plans.refresh import PaymentFeatures, StatusShares
from riskframe.plans.repayments import PAYMENT_STATISTICS
from riskframe.plans.requests import (
    REQUEST_ID,
    REQUEST_SCHEMA,
    EnrichedRequestsTable,
    LatestScoresTable,
    RequestMetricsTable,
    Scorer,
    build_request_history_features,
)
from riskframe.plans.schema import APPLICANT_ID, REQUIRED_COLUMNS, read_loan_tables
from riskframe.sources.folders import resolve_output_folder
from riskframe.sources.stored import UpsertTable
from riskframe.sources.tables import read_table, stream_table
from riskframe.streaming.runner import stream_to_sink, stream_to_json

PAYMENT_SCHEMA = ", ".join(
    map(" ".join, REQUIRED_COLUMNS["installments_payments"].items())
)
STATUS_SCHEMA = f"{APPLICANT_ID} bigint, name_contract_status string"


def _read_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "scoring_requests", REQUEST_SCHEMA)


def stream_installment_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update each applicant's payment features. Returns the timeliness and underpayment features."""
    root = resolve_output_folder(spark, output)
    features = PaymentFeatures(root)
    stream_to_sink(
        stream_table(spark, data_dir, "installments_payments", PAYMENT_SCHEMA),
        features,
        root,
        interval,
    )
    measures = ("num_instalment_version", "dpd", "dbd", "payment_diff", "amt_payment")
    output_stats = {name: PAYMENT_STATISTICS[name] for name in measures} | {
        "days_entry_payment": ["max"]
    }
    return features.table.read().select(
        APPLICANT_ID, *statistic_exprs(output_stats, "instal"), "instal_count"
    )


def stream_pos_status_shares(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update each applicant's loan status shares, including previously unseen statuses."""
    root = resolve_output_folder(spark, output)
    shares = StatusShares(root)
    stream_to_sink(
        stream_table(spark, data_dir, "pos_cash_balance", STATUS_SCHEMA),
        shares,
        root,
        interval,
    )
    return shares.table.read()


def score_requests_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write exactly one response per delivery of a JSON request, with its prediction or error status.

    Returns each request with the number of responses written for it.
    """
    scored = Scorer.load(spark, model_dir or data_dir).answer(
        _read_request_stream(spark, data_dir)
    )
    responses = scored.selectExpr(
        REQUEST_ID, "status", "if(status = 'ok', array(p0, p1), NULL) AS prediction"
    )
    written_responses = stream_to_json(
        responses, "replies", resolve_output_folder(spark, output), interval
    )
    flat_df = written_responses.selectExpr(
        REQUEST_ID, "status", "prediction[0] AS p0", "prediction[1] AS p1"
    )
    return aggregate(flat_df, flat_df.columns, {"n_replies": "count(1)"}).select(
        REQUEST_ID, "n_replies", "status", "p0", "p1"
    )


def stream_latest_score(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
    model_dir: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Maintain a table of each applicant's latest score. A late-arriving request never overwrites a newer one."""
    root = resolve_output_folder(spark, output)
    scores = LatestScoresTable(
        root, Scorer.load(spark, model_dir or data_dir), threshold
    )
    stream_to_sink(_read_request_stream(spark, data_dir), scores, root, interval)
    return scores.table.read()


def stream_request_health(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Monitor scoring traffic by hour and caller: volume, redeliveries, and malformed or wrong-length requests."""
    root = resolve_output_folder(spark, output)
    metrics = RequestMetricsTable(
        root,
        len(
            get_input_features(read_table(spark, model_dir or data_dir, "model_inputs"))
        ),
    )
    stream_to_sink(_read_request_stream(spark, data_dir), metrics, root, interval)
    return metrics.table.read()


def stream_requests_with_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Enrich incoming requests with history features, which are materialized once before the stream first starts."""
    root = resolve_output_folder(spark, output)
    history = UpsertTable(root.child("history"), [APPLICANT_ID])
    if not history.exists:
        tables = read_loan_tables(spark, data_dir, "bureau", "installments_payments")
        history.replace("initial", build_request_history_features(*tables.values()))
    enriched = EnrichedRequestsTable(root, history)
    stream_to_sink(_read_request_stream(spark, data_dir), enriched, root, interval)
    return enriched.table.read().select(REQUEST_ID, *history.read().columns)
