"""Approximate distinct counts of DOIs, keywords and persons, using HyperLogLog sketches mergeable across harvests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.catalog.integrity import join_projects
from gleanery.functions.text import folded
from gleanery.operators.joins import union_all

# 2 ** 14 buckets give a standard error below 1% and use at most 16 kB.
_SKETCH_PRECISION = 14


def value_sketches(
    projects: DataFrame, keywords: DataFrame, persons: DataFrame
) -> DataFrame:
    """Return the count and a HyperLogLog sketch of the non-blank values per repository and measure."""
    dfs_by_measure = {
        "doi": projects,
        "keyword": join_projects(keywords, projects, "repository_id"),
        "name": join_projects(persons, projects, "repository_id"),
    }
    values = union_all(
        df.select(
            "repository_id", F.lit(name).alias("measure"), folded(name).alias("value")
        )
        for name, df in dfs_by_measure.items()
    )
    return (
        values.filter("value != ''")
        .groupBy("repository_id", "measure")
        .agg(
            F.count("*").alias("occurrences"),
            F.hll_sketch_agg("value", _SKETCH_PRECISION).alias("sketch"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge ``value_sketches`` outputs into distinct count estimates per repository and overall (scope 'all')."""
    scopes = F.array(F.col("repository_id").cast("string"), F.lit("all"))
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        sketches.withColumn("scope", F.explode(scopes))
        .groupBy("scope", "measure")
        .agg(F.sum("occurrences").alias("occurrences"), estimate.alias("estimate"))
    )
