"""Score and monitor requests. A redelivered request is an exact duplicate of the original row."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.decisions import DEFAULT_THRESHOLD, decision, json_response
from riskframe.functions.sql import ident, literal, named, struct, identity_projection
from riskframe.models.ensemble import TreeEnsemble, get_input_features
from riskframe.models.trained import TrainedModel
from riskframe.operators.aggregate import (
    aggregate,
    row_count_expr,
    statistic_exprs,
    summarize,
)
from riskframe.operators.columns import project, union_by_name, with_columns
from riskframe.operators.joins import join_lookup
from riskframe.operators.ordered import top_n_per_group
from riskframe.operators.prune import missing_in_row
from riskframe.plans import bureau
from riskframe.plans.applications import RATIOS, with_ratios
from riskframe.plans.repayments import with_payment_measures
from riskframe.plans.schema import APPLICANT_ID
from riskframe.session import cached, run_concurrently
from riskframe.sources.folders import Folder
from riskframe.sources.json_bodies import (
    KEY_ORDERS,
    bind_record,
    bind_values,
    key_order_expr,
    with_json_members,
)
from riskframe.sources.stored import AppendTable, UpsertTable
from riskframe.sources.tables import read_table

REQUEST_ID = "request_id"
REQUEST_SCHEMA = f"{REQUEST_ID} bigint, received_at timestamp_ntz, {APPLICANT_ID} bigint, caller string, body string"

# The request ID is unique on its own. The date is part of the key so that deduplication can skip all other dates.
_RECEIVED_DATE_EXPRS = {"received_on": "date(received_at)"}
_DATED_REQUEST_KEY = [*_RECEIVED_DATE_EXPRS, REQUEST_ID]


@dataclass(frozen=True)
class Scorer:
    """The deployed model and its ordered input features, loaded once for both batch and streaming scoring."""

    features: list[str]
    model: TreeEnsemble

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        return cls(
            *run_concurrently(
                spark,
                lambda: get_input_features(
                    read_table(spark, model_dir, "model_inputs")
                ),
                lambda: TreeEnsemble.from_table(
                    read_table(spark, model_dir, "model_nodes")
                ),
            )
        )

    def answer(self, requests: DataFrame, bind_by: str = "position") -> DataFrame:
        """Add `status` and `bad_feature`, plus `p0`, `p1` and the JSON `reply` for `ok` requests."""
        scored_df = self.score_bound(bind_values(requests, self.features, bind_by))
        masked_df = with_columns(scored_df, {"p1": "if(status = 'ok', p1, NULL)"})
        return with_columns(masked_df, {"p0": "1 - p1", "reply": json_response("p1")})

    def score_bound(self, bound_df: DataFrame) -> DataFrame:
        """Score the bound feature array `values` and replace it with `p1`."""
        feature_exprs = {
            name: f"get(`values`, {index})" for index, name in enumerate(self.features)
        }
        return self.model.score(bound_df, feature_exprs).drop("values")


def score_requests_as_applications(
    model: TrainedModel,
    requests: DataFrame,
    applications: DataFrame,
    shown: Sequence[str] = (),
) -> DataFrame:
    """Score each request's application, overriding stored values with those in the request body.

    Return the request ID and `status`. Requests that are `ok` also get the `shown` inputs, the missing value count
    `n_missing` and `p1`; the others retain their `body`.
    """
    numeric_columns = [name for name in model.inputs.fills if name not in RATIOS]
    string_columns = list(model.inputs.vocabulary.levels)
    stored_exprs = {
        name: ident(name)
        for name in (*numeric_columns, *string_columns)
        if name in applications.columns
    }
    bound_df = bind_record(
        requests.select(REQUEST_ID, APPLICANT_ID, "body"),
        numeric_columns,
        string_columns,
    )
    bound_df = with_columns(bound_df, {"body": "if(status = 'ok', NULL, body)"})
    bound_df = join_lookup(
        bound_df,
        applications.selectExpr(APPLICANT_ID, f"{struct(stored_exprs)} AS stored"),
        [APPLICANT_ID],
    )
    fallback_exprs = {name: f"stored.{column}" for name, column in stored_exprs.items()}
    input_exprs = {
        name: f"if(array_contains(keys, {literal(name)}), {array_column}[{index}], {fallback_exprs.get(name, 'NULL')})"
        for array_column, names in (
            ("numbers", numeric_columns),
            ("texts", string_columns),
        )
        for index, name in enumerate(names)
    }
    features_df = with_ratios(
        project(
            bound_df, identity_projection([REQUEST_ID, "status", "body"]) | input_exprs
        )
    )
    output_exprs = identity_projection(shown) | {
        "n_missing": missing_in_row(features_df, input_exprs),
        "p1": "p1",
    }
    masked_exprs = {
        name: f"if(status = 'ok', {expr}, NULL)" for name, expr in output_exprs.items()
    }
    return model.score(features_df).selectExpr(
        REQUEST_ID, "status", *named(masked_exprs), "body"
    )


def audit_request_key_order(requests: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count each caller's distinct requests by how their JSON keys compare with the model's feature order."""
    key_orders_df = (
        with_json_members(requests)
        .selectExpr(REQUEST_ID, "caller", f"{key_order_expr(features)} AS kind")
        .distinct()
    )
    count_exprs = {
        f"n_{key_order}": f"count_if(kind = '{key_order}')" for key_order in KEY_ORDERS
    }
    return aggregate(
        key_orders_df, ["caller"], {"n_requests": "count(1)"} | count_exprs
    )


def build_request_history_features(
    credits: DataFrame, payments: DataFrame
) -> DataFrame:
    """Build the history features used to enrich requests, one row per applicant."""
    credit_aggs = statistic_exprs({"days_credit": ["mean"]}, "buro")
    credit_aggs |= statistic_exprs(
        {"amt_credit_sum_debt": ["sum"]}, "active", where=bureau.SEGMENTS["active"]
    )
    payment_aggs = row_count_expr("instal") | statistic_exprs(
        {"dpd": ["mean", "max"]}, "instal"
    )
    payment_features_df = summarize(
        with_payment_measures(payments), APPLICANT_ID, payment_aggs
    )
    return summarize(credits, APPLICANT_ID, credit_aggs).join(
        payment_features_df, APPLICANT_ID, "full"
    )


class LatestScoresTable:
    """The score of each applicant's latest valid request by `received_at`, even if requests arrive out of order."""

    def __init__(
        self, root: Folder, scorer: Scorer, threshold: float = DEFAULT_THRESHOLD
    ):
        self.table = UpsertTable(root.child("latest_scores"), [APPLICANT_ID])
        self._scorer, self._threshold = scorer, threshold

    def apply(self, load_id: str, requests: DataFrame) -> None:
        def get_latest_records(df: DataFrame) -> DataFrame:
            return top_n_per_group(
                df, 1, ["received_at", REQUEST_ID], per=[APPLICANT_ID], descending=True
            ).drop("row_no")

        valid_df = bind_values(
            requests.filter(f"{APPLICANT_ID} IS NOT NULL"), self._scorer.features
        ).filter("status = 'ok'")
        updates_df = self._scorer.score_bound(
            get_latest_records(
                valid_df.select(APPLICANT_ID, REQUEST_ID, "received_at", "values")
            )
        )
        updates_df = with_columns(
            updates_df, {"decision": decision("p1", self._threshold)}
        )
        self.table.upsert(
            load_id,
            updates_df,
            lambda existing_df, new_df: get_latest_records(
                existing_df.unionByName(new_df)
            ),
        )


class RequestMetricsTable:
    """Counts of deliveries, distinct requests and invalid requests per hour and caller.

    All request IDs are stored in a second table, so duplicates are detected however late they arrive.
    """

    _COUNTS = ("n_deliveries", "n_requests", "n_malformed", "n_wrong_length")

    def __init__(self, root: Folder, n_features: int):
        self.table = UpsertTable(
            root.child("hourly_counts"), ["hour_start", "caller"], day_key="hour_start"
        )
        self._seen = AppendTable(
            root.child("request_ids"), _DATED_REQUEST_KEY, day_key="received_on"
        )
        self._n_features = n_features

    def apply(self, load_id: str, deliveries: DataFrame) -> None:
        if self._seen.has(load_id):
            return
        # date_trunc would convert through the session time zone and shift an hour that falls in a DST gap.
        hour_expr = "make_timestamp_ntz(year(received_at), month(received_at), day(received_at), hour(received_at), 0, 0)"
        parsed_df = with_columns(
            with_json_members(deliveries),
            _RECEIVED_DATE_EXPRS
            | {"hour_start": hour_expr, "n_keys": "array_size(keys)"},
        )
        group_keys = [*_DATED_REQUEST_KEY, *self.table.keys, "n_keys"]
        new_request_exprs = {
            "n_requests": "1",
            "n_malformed": "int(n_keys IS NULL)",
            "n_wrong_length": f"int(n_keys <> {self._n_features})",
        }
        with cached(
            aggregate(parsed_df, group_keys, {"n_deliveries": "count(1)"})
        ) as requests:
            new_df = self._seen.unseen(requests)
            counts_df = self._add_up(
                requests, with_columns(new_df.drop("n_deliveries"), new_request_exprs)
            )
            # Upsert the counts first: once the IDs are stored, a retried load would treat every request as a duplicate.
            self.table.upsert(load_id, counts_df, self._add_up)
            self._seen.append(load_id, new_df.select(*_DATED_REQUEST_KEY))

    def _add_up(self, *dfs: DataFrame) -> DataFrame:
        sum_exprs = {name: f"coalesce(sum({name}), 0)" for name in self._COUNTS}
        return aggregate(union_by_name(dfs), self.table.keys, sum_exprs)


class EnrichedRequestsTable:
    """Deduplicated requests enriched with each applicant's stored history features."""

    def __init__(self, root: Folder, history: UpsertTable):
        self.table = AppendTable(
            root.child("enriched_requests"), _DATED_REQUEST_KEY, day_key="received_on"
        )
        self._history = history

    def apply(self, load_id: str, deliveries: DataFrame) -> None:
        if self.table.has(load_id):
            return
        with cached(
            with_columns(deliveries.distinct(), _RECEIVED_DATE_EXPRS)
        ) as requests:
            history_df = self._history.rows_for(requests)
            self.table.append(
                load_id,
                join_lookup(self.table.unseen(requests), history_df, [APPLICANT_ID]),
            )
