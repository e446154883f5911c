"""Join helpers that handle skewed keys."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from riskframe.functions.sql import array, ident, identity_projection
from riskframe.operators.columns import project
from riskframe.session import checkpoint

MAX_BROADCAST_BYTES = 64 * 2**20

# Aggregate expression that estimates a table's size from its JSON-serialized rows.
SIZE_IN_BYTES_EXPR = "coalesce(sum(octet_length(to_json(struct(*)))), 0)"


def hint_by_size(
    df: DataFrame, n_bytes: int, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Hint a broadcast join if `n_bytes`, an upper bound on the size of `df`, fits in `max_bytes`; else sort-merge."""
    return df.hint("broadcast" if n_bytes <= max_bytes else "merge")


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Checkpoint `df` and hint a broadcast join if it fits in `max_bytes`, or a sort-merge join otherwise."""
    df = checkpoint(df)
    return hint_by_size(df, df.selectExpr(SIZE_IN_BYTES_EXPR).first()[0], max_bytes)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join `df`, whose keys may be heavily skewed, to a lookup table with few rows per key.

    Adaptive query execution only splits a skewed partition if the join does not share a shuffle with an upstream or
    downstream aggregation. Join keys are therefore compared as `greatest(key, key)`, which has the same value but
    which Spark treats as a different partitioning.
    """
    aliases = {key: f"_lookup_key_{position}" for position, key in enumerate(join_keys)}
    lookup_df = lookup_df.toDF(*(aliases.get(name, name) for name in lookup_df.columns))
    equality_op = "<=>" if match_nulls else "="
    condition = " AND ".join(
        f"greatest({ident(key)}, {ident(key)}) {equality_op} greatest({alias}, {alias})"
        for key, alias in aliases.items()
    )
    return df.join(lookup_df, expr(condition), how).drop(*aliases.values())


def join_summaries(
    base_df: DataFrame, summary_dfs: Iterable[DataFrame], key: str
) -> DataFrame:
    """Left-join summaries with one row per key, reusing each aggregation's partitioning to avoid another shuffle.

    Every join copies each accumulated column individually, so columns are packed into one array per table and data
    type. Spark cannot prune array elements, so pass only the columns you need.
    """
    joined_df, output_exprs = None, {}
    for index, df in enumerate([base_df, *summary_dfs]):
        packed_df, unpack_exprs = _pack(df, key, f"_packed_{index}")
        if duplicate_columns := sorted(
            unpack_exprs.keys() & output_exprs.keys() - {key}
        ):
            raise ValueError(
                f"More than one of the joined tables has the columns {', '.join(duplicate_columns)}."
            )
        # Spark estimates an array's size as one element, so without the hint it would broadcast a large summary.
        joined_df = (
            packed_df
            if joined_df is None
            else joined_df.join(packed_df.hint("merge"), key, "left")
        )
        output_exprs |= unpack_exprs
    return project(joined_df, output_exprs)


def _pack(df: DataFrame, key: str, prefix: str) -> tuple[DataFrame, dict[str, str]]:
    """Pack non-key columns into one array per data type. Return the DataFrame and the expressions to unpack it."""
    columns_by_type: dict[str, list[str]] = {}
    for name, data_type in df.dtypes:
        if name != key:
            columns_by_type.setdefault(data_type, []).append(name)
    arrays = {
        f"{prefix}_{index}": names
        for index, names in enumerate(columns_by_type.values())
    }
    unpack_exprs = {
        name: f"get({alias}, {index})"
        for alias, names in arrays.items()
        for index, name in enumerate(names)
    }
    pack_exprs = {alias: array(map(ident, names)) for alias, names in arrays.items()}
    return (
        project(df, identity_projection([key]) | pack_exprs),
        identity_projection(df.columns) | unpack_exprs,
    )
