"""Tests for the log loss after each boosting iteration, using synthetic trees and data."""

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from riskframe.models.ensemble import Node, TreeEnsemble


def make_single_leaf_ensemble(*values):
    return TreeEnsemble.of(
        Node(tree_no, 1, is_leaf=True, leaf_value=value)
        for tree_no, value in enumerate(values, 1)
    )


@pytest.fixture
def rows(spark):
    return spark.range(4001, numPartitions=1).selectExpr("int(id % 4 = 0) AS y")


def test_log_losses_are_accurate_for_zero_and_extreme_margins(rows):
    leaf_values = [0.0, 0.3, 900.0, -1800.0]
    margins = np.cumsum(leaf_values)
    expected = (
        1001 * np.logaddexp(0, -margins) + 3000 * np.logaddexp(0, margins)
    ) / 4001
    assert make_single_leaf_ensemble(*leaf_values).log_losses(
        rows, "y", {}
    ) == pytest.approx(expected, rel=1e-12)


def test_input_projection_is_excluded_from_whole_stage_codegen(rows):
    with patch.object(
        DataFrame, "mapInArrow", autospec=True, side_effect=DataFrame.mapInArrow
    ) as map_in_arrow_spy:
        make_single_leaf_ensemble(0.5).log_losses(rows, "y", {})
    assert (
        map_in_arrow_spy.call_args.args[0]
        ._jdf.queryExecution()
        .executedPlan()
        .nodeName()
        == "Project"
    )
