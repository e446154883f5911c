"""Jobs that bucket the loan tables by applicant once, so that features can be built without a shuffle.

This is useful when features are rebuilt repeatedly from the same tables, such as during feature development.
"""

from pyspark.sql import DataFrame, SparkSession

from riskframe.jobs.features import preview
from riskframe.operators.aggregate import aggregate
from riskframe.operators.columns import union_with_source, union_by_name
from riskframe.plans.feature_table import FeatureBuilder
from riskframe.plans.schema import APPLICANT_ID, read_loan_tables
from riskframe.session import parallel_map, resolve_output_path
from riskframe.sources.bucketed import BucketLayout
from riskframe.sources.folders import publish, get_published_folder


def bucket_loan_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_buckets: int | None = None,
) -> DataFrame:
    """Write the application and history tables co-bucketed by applicant ID, storing skewed keys separately.

    Monthly bureau balances have no applicant ID, so they are aggregated per credit and stored with that credit.
    Returns the row count for each `part` of each table.
    """
    tables = read_loan_tables(spark, data_dir)
    builder = FeatureBuilder.fit(tables)
    with publish(spark, output) as run:
        builder.save(run)
        layout = BucketLayout.write(
            run, builder.by_applicant(tables), APPLICANT_ID, n_buckets
        )
    row_counts = {
        part: union_with_source(
            {
                name: aggregate(df, [], {"n_rows": "count(1)"})
                for name, df in part_tables.items()
            },
            "table_name",
        )
        for part, part_tables in layout.read(run).items()
    }
    return union_with_source(row_counts, "part")


def features_from_buckets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and write the full feature table from the output of `bucket_loan_tables`, using one task per bucket."""
    source = get_published_folder(spark, data_dir)
    builder = FeatureBuilder.load(source)
    parts = BucketLayout.load(source).read(source)
    with publish(spark, output) as run:
        builder.save(run)
        return preview(
            run.write_table(
                "features",
                union_by_name(parallel_map(spark, builder.assemble, parts.values())),
            )
        )


def bucketed_feature_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_buckets: int | None = None,
) -> DataFrame:
    """Bucket the loan tables and build the feature table from the buckets, writing both results under `output`."""
    output = resolve_output_path(spark, output)
    bucket_loan_tables(spark, data_dir, f"{output}/buckets", n_buckets)
    return features_from_buckets(spark, f"{output}/buckets", f"{output}/features")
