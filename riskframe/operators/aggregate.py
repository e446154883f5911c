"""Per-key aggregations of history tables.

A summary is a mapping of feature name to aggregate expression. `statistic_exprs`, `indicator_statistic_exprs` and
`row_count_expr` each build such a mapping; combine them with `|`, and `summarize` computes them all in one scan. Every
aggregate has a fixed-size buffer, so partial aggregation reduces skewed keys before the shuffle.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.names import feature_name
from riskframe.functions.sql import array, ident, idents, literal, named, struct
from riskframe.operators.columns import (
    numeric_columns,
    project,
    union_by_name,
    replace_nan_with_null,
)
from riskframe.operators.encode import Vocabulary

AggregationSpec = Mapping[str, Sequence[str]]

FIVE_STATISTICS = ("min", "max", "mean", "sum", "var")

# Missing values are skipped, an empty sum is 0, and an undefined result (inf - inf) is NULL.
_STATISTIC_TEMPLATES = {
    "min": "double(min({value}))",
    "max": "double(max({value}))",
    "mean": "nanvl(avg(double({value})), NULL)",
    "sum": "nanvl(coalesce(sum(double({value})), 0D), NULL)",
    # Force 0 when all values are equal, since merging partial variances leaves floating-point error.
    "var": "nanvl(var_samp({value}) * int(min({value}) < max({value})), NULL)",
    "count": "count({value})",
    "nunique": "count(DISTINCT {value})",
    "size": "count({row})",
}
_ZERO_WHEN_EMPTY = ("sum", "count", "nunique", "size")

# The statistics of an indicator that is 1 in k of n rows can be derived from those two counts alone.
INDICATOR_STATISTICS = {
    "min": "double({k} = {n})",
    "max": "double({k} > 0)",
    "mean": "{k} / {n}",
    "sum": "double({k})",
    "var": "try_divide({k} / {n} * ({n} - {k}), {n} - 1)",
}

_MERGE_GROUPS = 256


def _get_template(templates: Mapping[str, str], statistic: str) -> str:
    if statistic not in templates:
        raise ValueError(
            f"Unknown statistic {statistic!r}; choose from {', '.join(templates)}."
        )
    return templates[statistic]


def statistic_exprs(
    spec: AggregationSpec, prefix: str = "", where: str | None = None
) -> dict[str, str]:
    """Build aggregate expressions named `<prefix>_<column>_<statistic>` from a mapping of column to statistics.

    With `where`, only matching rows are aggregated, and a group with no matching rows gets NULL for every statistic.
    This is equivalent to filtering, grouping and left-joining, without the extra scan and shuffle.
    """
    row_expr = f"if({where}, 1, NULL)" if where else "1"
    features = {}
    for column, names in spec.items():
        value_expr = f"if({where}, {ident(column)}, NULL)" if where else ident(column)
        for name in names:
            expression = _get_template(_STATISTIC_TEMPLATES, name).format(
                value=value_expr, row=row_expr
            )
            if where and name in _ZERO_WHEN_EMPTY:
                expression = f"if(count({row_expr}) > 0, {expression}, NULL)"
            features[feature_name(prefix, column, name)] = expression
    return features


def indicator_statistic_exprs(
    vocabulary: Vocabulary, prefix: str = "", names: Sequence[str] = ("mean",)
) -> dict[str, str]:
    """Build aggregates for each one-hot indicator without materializing it. Defaults to each level's share of rows."""
    return {
        indicator.name(prefix, name): _get_template(INDICATOR_STATISTICS, name).format(
            k=f"count_if({indicator.is_set})", n="count(1)"
        )
        for indicator in vocabulary.indicators
        for name in names
    }


def row_count_expr(prefix: str = "") -> dict[str, str]:
    return {feature_name(prefix, "count"): "count(1)"}


def build_numeric_spec(
    df: DataFrame, without: Sequence[str], names: Sequence[str] = FIVE_STATISTICS
) -> AggregationSpec:
    """Build a spec that applies the same statistics to every numeric column not in `without`."""
    return dict.fromkeys(numeric_columns(df, without), names)


def aggregate(
    df: DataFrame, keys: Iterable[str], agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Group by `keys`, which may be empty, and compute a mapping of output name to aggregate expression."""
    return df.groupBy(*idents(keys)).agg(*map(F.expr, named(agg_exprs)))


def summarize(df: DataFrame, key: str, features: Mapping[str, str]) -> DataFrame:
    """Aggregate to one row of features per key. Rows with a NULL key are dropped, and NaN is treated as NULL."""
    return aggregate(
        replace_nan_with_null(df).filter(f"{ident(key)} IS NOT NULL"), [key], features
    )


def summarize_spec(
    df: DataFrame, key: str, spec: AggregationSpec, prefix: str = ""
) -> DataFrame:
    """Compute the statistics in `spec` per key, using a separate column-pruned scan for each distinct count.

    In a single aggregation, Spark would duplicate the buffers of all other statistics for each distinct value per key.
    """
    features = statistic_exprs(spec, prefix)
    distinct_exprs = statistic_exprs(
        {column: ["nunique"] for column, names in spec.items() if "nunique" in names},
        prefix,
    )
    other_exprs = {
        name: expression
        for name, expression in features.items()
        if name not in distinct_exprs
    }
    expr_groups = [
        exprs
        for exprs in (
            other_exprs,
            *({name: expr} for name, expr in distinct_exprs.items()),
        )
        if exprs
    ]
    if len(expr_groups) < 2:
        return summarize(df, key, features)
    unioned_df = union_by_name(summarize(df, key, exprs) for exprs in expr_groups)
    return aggregate(
        unioned_df, [key], {name: f"max({ident(name)})" for name in features}
    )


def compute_measures(
    df: DataFrame, name_column: str, measures: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Compute global aggregates in a single scan and return one row per entry in `measures`."""
    rows_expr = array(
        struct({name_column: literal(name), **fields})
        for name, fields in measures.items()
    )
    return aggregate(df, [], {"measured": rows_expr}).selectExpr("inline(measured)")


def compute_partial_sketches(
    df: DataFrame, value_exprs: Mapping[str, str], sketch_exprs: Mapping[str, str]
) -> DataFrame:
    """Aggregate `value_exprs` into at most 256 rows of partial sketches for the caller to merge.

    A global aggregate would send every partition's sketches to one task, and their total size grows with the table.
    """
    bucketed_df = project(
        df, {"_merge_group": f"spark_partition_id() % {_MERGE_GROUPS}", **value_exprs}
    )
    return aggregate(bucketed_df, ["_merge_group"], sketch_exprs)
