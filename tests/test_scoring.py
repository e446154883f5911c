"""Tests for request binding and scoring with the deployed model, using synthetic request bodies."""

import json
import math
import random
from datetime import datetime

import pytest

from riskframe.jobs import scoring, scoring_sql
from riskframe.models.ensemble import Node, TreeEnsemble
from riskframe.plans.requests import (
    REQUEST_SCHEMA,
    RequestMetricsTable,
    audit_request_key_order,
)
from riskframe.sources.folders import Folder, get_published_folder
from riskframe.sources.json_bodies import bind_record, bind_values
from riskframe.sources.tables import read_table
from tests.helpers import assert_matches_sql, assert_rows

# (body, expected by position, expected by name). Each expected result is either [a, b] or an error status.
BODY_BINDING_CASES = [
    ('{"a": 1, "b": "2.5"}', [1, 2.5], [1, 2.5]),
    ('{"b": 2, "a": 1}', [2, 1], [1, 2]),
    ('{"a": true, "b": null}', [1, None], [1, None]),
    ('{"a": false,\n "b": NaN}', [0, None], [0, None]),
    ('{"a": "x", "b": 2, "a": 3}', [3, 2], [3, 2]),
    ('{"\\u0061": 1e400, "b": -0}', [math.inf, 0], [math.inf, 0]),
    ('{"A": 1, "b": 2}', [1, 2], "missing_feature"),
    ('{"c": [], "a": 1, "b": 2}', "wrong_length", [1, 2]),
    ("{}", "wrong_length", "missing_feature"),
    ('{"a": "true", "b": 2}', "bad_value", "bad_value"),
    ('{"a": 1, "b": {"b": 2}}', "bad_value", "bad_value"),
    ('{"a": 1, "b": 2} and more', "malformed", "malformed"),
    ('{"a":Infinity,"b":1}', "malformed", "malformed"),
    ('{"a":-Infinity,"b":1}', "malformed", "malformed"),
    ('{"a":+INF,"b":1}', "malformed", "malformed"),
    ('{"a":-NaN,"b":1}', "malformed", "malformed"),
    ('{"a":1,"b":2},{"end of request":0}] junk', "malformed", "malformed"),
    ('{"a":1,"b":2},{"end":"0"}] junk', "malformed", "malformed"),
    (r'{"a":"\"NaN\"","b":1}', "bad_value", "bad_value"),
    (r'{"a":"\"Infinity\"","b":1}', "bad_value", "bad_value"),
    (r'{"a":"\u0074rue","b":1}', "bad_value", "bad_value"),
    ('{"a":"NaN","b":1}', "bad_value", "bad_value"),
    (r'{"a:":"1","\\\": NaN":NaN}', [1, None], "missing_feature"),
    ('{"a":"1", "c":[' + '"x:",NaN,' * 20_000 + '0], "b":"2"}', "wrong_length", [1, 2]),
    ("[1, 2]", "malformed", "malformed"),
    ("{bad", "malformed", "malformed"),
    ('{"a": ' + "[" * 5000, "malformed", "malformed"),
    (None, "malformed", "malformed"),
]


@pytest.mark.parametrize("by, column", [("position", 1), ("name", 2)])
def test_binds_values_by_position_or_name(spark, by, column):
    bound_df = bind_values(
        spark.createDataFrame([case[:1] for case in BODY_BINDING_CASES], "body string"),
        ["a", "b"],
        by,
    )
    actual = {row.body: row["values"] or row.status for row in bound_df.collect()}
    assert actual == {case[0]: case[column] for case in BODY_BINDING_CASES}


def test_key_order_audit_and_metrics_count_malformed_bodies(spark, tmp_path):
    rows = [
        (request_id, datetime(2024, 1, 1), 1, "web", case[0])
        for request_id, case in enumerate(BODY_BINDING_CASES)
    ]
    requests = spark.createDataFrame(rows, REQUEST_SCHEMA)
    metrics = RequestMetricsTable(Folder(spark, str(tmp_path)), 2)
    metrics.apply("all", requests)
    assert (
        audit_request_key_order(requests, ["a", "b"]).first().n_malformed
        == metrics.table.read().first().n_malformed
        == 11
    )


def test_bind_record_rejects_non_string_text_inputs(spark):
    cases = {
        '{"t": "true", "n": "1e1", "other": []}': ("ok", [10], ["true"]),
        '{"t": 1, "t": "\\"é"}': ("ok", [None], ['"é']),
        '{"t": NaN, "n": false}': ("ok", [0], [None]),
        '{"t": 1}': ("bad_value",),
        '{"t": true}': ("bad_value",),
        '{"t": ["a"]}': ("bad_value",),
        '{"n": "x", "t": null}': ("bad_value",),
        '{"n": Infinity}': ("malformed",),
    }
    for row in bind_record(
        spark.createDataFrame([[body] for body in cases], "body string"), ["n"], ["t"]
    ).collect():
        assert (row.status, row.numbers, row.texts)[: len(cases[row.body])] == cases[
            row.body
        ]


def test_accepts_single_output_method_as_string(spark, tiny_data):
    assert scoring.score_output_methods(spark, tiny_data, "probability").columns == [
        "sk_id_curr",
        "p0",
        "p1",
    ]


def test_rejects_unknown_binding_mode(spark):
    with pytest.raises(ValueError, match="Unknown binding"):
        bind_values(spark.sql("SELECT '{}' AS body"), ["a"], by="guess")


def random_tree(rng, tree_no, depth, node_no=1):
    if depth == 0 or (node_no > 7 and rng.random() < 0.1):
        # Omit about 10% of leaves so that some traversals reach a missing node.
        return [Node(tree_no, node_no, True, leaf_value=rng.uniform(-1, 1))] * (
            rng.random() < 0.9
        )
    feature = rng.choice(["x", "y", "absent"])
    split = Node(
        tree_no,
        node_no,
        False,
        feature,
        rng.randint(-2, 2) / 2,
        missing_left=rng.random() < 0.5,
    )
    return [
        split,
        *(
            node
            for side in (0, 1)
            for node in random_tree(rng, tree_no, depth - 1, 2 * node_no + side)
        ),
    ]


def walk(tree, record):
    node = tree.get(1)
    while node and not node.is_leaf:
        value = record.get(node.feature)
        goes_left = (
            node.missing_left
            if value is None or math.isnan(value)
            else value <= node.split_at
        )
        node = tree.get(2 * node.node_no + (not goes_left))
    return node.leaf_value if node else 0


def test_scores_match_reference_tree_traversal(spark):
    rng = random.Random(9)
    depths = {1: 0, 2: 1, 3: 3, 4: 11, 5: 5}
    model = TreeEnsemble.of(
        node
        for tree_no, depth in depths.items()
        for node in random_tree(rng, tree_no, depth)
    )
    assert max(map(len, model.trees.values())) > 600
    assert TreeEnsemble.from_table(model.to_table(spark)) == model
    x_values = [None, math.nan, math.inf, -math.inf, -1.0, -0.5, 0.0, 0.25, 0.5, 1.0]
    df = spark.createDataFrame(
        [(x, y) for x in x_values for y in (None, -1, 0, 1, 2)], "x double, y bigint"
    )
    for row in model.score_stages(model.score(df), [1, 3, 99]).collect():
        for column, last_tree in [("p1", 5), ("p1_1", 1), ("p1_3", 3), ("p1_99", 5)]:
            margin = sum(
                walk(tree, row.asDict())
                for tree_no, tree in model.trees.items()
                if tree_no <= last_tree
            )
            assert row[column] == pytest.approx(1 / (1 + math.exp(-margin)), abs=1e-12)


def test_rejects_model_exceeding_row_limit(spark, tiny_data, settings):
    settings({"spark.riskframe.maxModelRows": "100"})
    with pytest.raises(ValueError, match="more than 100 rows"):
        TreeEnsemble.from_table(read_table(spark, tiny_data, "model_nodes"))


@pytest.mark.parametrize("data", ["small_data", "awkward_data", "empty_data"])
def test_batch_scoring_writes_responses_and_quarantines_invalid_requests(
    spark, request, data, tmp_path
):
    data_dir = request.getfixturevalue(data)
    responses_df = scoring.score_requests_batch(spark, data_dir, str(tmp_path))
    assert_matches_sql(
        responses_df.drop("reply"), scoring_sql.RESPONSES_BY_POSITION, data_dir
    )
    rows = responses_df.collect()
    run = get_published_folder(spark, str(tmp_path))
    predictions = {
        row.request_id: [row.p0, row.p1] for row in rows if row.status == "ok"
    }
    assert {
        row.request_id: json.loads(row.reply)["prediction"] for row in rows if row.reply
    } == predictions
    assert (
        dict(
            spark.read.json(
                run.locate("replies"), "request_id bigint, prediction array<double>"
            ).collect()
        )
        == predictions
    )
    bodies = dict(
        read_table(spark, data_dir, "scoring_requests")
        .select("request_id", "body")
        .collect()
    )
    invalid_rows = [
        (row.request_id, row.status, bodies[row.request_id])
        for row in rows
        if row.status != "ok"
    ]
    assert_rows(run.read_table("quarantine"), invalid_rows)


def test_bound_features_reproduce_request_scores(spark, awkward_data):
    model = TreeEnsemble.from_table(read_table(spark, awkward_data, "model_nodes"))
    rescored_df = model.score(scoring.request_features(spark, awkward_data)).selectExpr(
        "request_id",
        "status",
        "if(status = 'ok', 1 - p1, NULL) AS p0",
        "if(status = 'ok', p1, NULL) AS p1",
    )
    assert_matches_sql(rescored_df, scoring_sql.RESPONSES_BY_POSITION, awkward_data)


def test_rerun_with_new_threshold_replaces_decisions(spark, tiny_data, tmp_path):
    initial_scores = scoring.score_applications_saved_model(
        spark, tiny_data, str(tmp_path)
    ).collect()
    scoring.score_applications_saved_model(
        spark, tiny_data, str(tmp_path), threshold=0.1
    )
    expected = [
        (row.sk_id_curr, row.p0, row.p1, int(row.p1 > 0.1)) for row in initial_scores
    ]
    assert_rows(
        get_published_folder(spark, str(tmp_path)).read_table("scores"), expected
    )
