"""Clustering of crash circumstances into typical profiles to support prevention work."""

from pyspark.sql import DataFrame, SparkSession

from crashmart.operators.clustering import assign_clusters, fit_profiles
from crashmart.operators.columns import create_small_dataframe, sum_measures
from crashmart.operators.duplicates import count_occurrences
from crashmart.plans.measures import with_standardized_labels
from crashmart.schema import CIRCUMSTANCE_COLUMNS, WHOLE, build_schema
from crashmart.sources.tables import read_input, store
from crashmart.sources.workspace import checkpoint, new_temp_path


def crash_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None, num_clusters: int = 8
) -> DataFrame:
    """Assign each typed report a ``cluster`` by circumstances and count its ``mismatches`` with that profile.

    Also writes the ``profiles`` table with the report count per cluster.
    """
    output = output or new_temp_path(spark, "profiles")
    columns = CIRCUMSTANCE_COLUMNS
    reports = with_standardized_labels(read_input(spark, data_dir, "typed_accidents"))
    patterns = checkpoint(count_occurrences(reports, columns, "reports"))
    profiles = fit_profiles(patterns, columns, "reports", num_clusters)
    cluster_sizes = (
        assign_clusters(patterns, columns, profiles)
        .groupBy("cluster")
        .agg(*sum_measures("reports"))
    )
    rows = [(*values, cluster) for cluster, values in profiles.items()]
    profiles_df = create_small_dataframe(
        spark, rows, build_schema(columns).add("cluster", WHOLE)
    )
    store(cluster_sizes.join(profiles_df, "cluster", "left"), f"{output}/profiles")
    return assign_clusters(reports, columns, profiles).select(
        "id", "cluster", "mismatches"
    )
