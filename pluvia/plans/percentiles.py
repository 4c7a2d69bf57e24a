"""Temperature percentiles that are kept current year by year.

A store holds a quantile sketch of each station, month and year, below ``year=<y>``.  Adding a
year reads and writes that year alone; percentiles over all years come from merging the sketches,
never from the days they were made of.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvia.sinks import write_table

# Values a sketch keeps.  The share of days below a percentile is off by under 0.5 % with a probability of 99 %.
SKETCH_SIZE = 600
STORE = "station string, month int, days long, sketch binary, year int"


def add_years(daily: DataFrame, store: str) -> None:
    """Store a summary of each station, month and year of ``daily``, in place of one already there."""
    years = daily.groupBy("station", F.month("obs_date").alias("month"), F.year("obs_date").alias("year")).agg(
        F.count(F.lit(1)).alias("days"), F.kll_sketch_agg_double("avg_temp", F.lit(SKETCH_SIZE)).alias("sketch")
    )
    write_table(years.hint("rebalance", "year"), store, partition_by=["year"], replace_all=False)


def temperature_percentiles(spark: SparkSession, store: str, shares: tuple[float, ...] = (0.1, 0.5, 0.9)) -> DataFrame:
    """``station, month, days`` over all stored years, and ``p10``, ``p50``, ``p90`` of the daily means."""
    merged = (
        spark.read.schema(STORE)
        .parquet(store)
        .groupBy("station", "month")
        .agg(F.sum("days").alias("days"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    )
    percentile = lambda p: F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(f"p{round(100 * p)}")
    return merged.select("station", "month", "days", *map(percentile, shares))
