"""Distributed ranking.

A window with no ``partitionBy`` moves every row into one task.  The global
rank here never does: rank = 1 + (rows with a strictly greater value), and
that count is assembled from

* the distinct values with their multiplicities (a map-side combined
  aggregation, so a value shared by a third of all rows costs nothing extra),
* a fixed number of value buckets cut at approximate quantiles, whose
  per-bucket totals form a tiny table (at most ``buckets`` rows), and
* a window within each bucket over distinct values only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def greater_count_rank(df: DataFrame, value: str, out: str, buckets: int = 256) -> DataFrame:
    """Add ``out`` = 1 + number of rows of ``df`` with strictly greater ``value``.

    Rows with NULL ``value`` must be removed by the caller.  Equal values share
    a rank and the next rank skips, like SQL ``RANK() OVER (ORDER BY value DESC)``.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    probs = [i / buckets for i in range(1, buckets)]
    # Split points: a bounded list (buckets - 1 values) from a quantile sketch.
    splits = sorted(set(v for v in counts.approxQuantile(value, probs, 0.001) if v is not None))
    if splits:
        split_arr = F.array(*[F.lit(s) for s in splits])
        # Bucket 0 holds the greatest values; the id grows as values shrink.
        bucket = F.size(F.filter(split_arr, lambda s: s > F.col(value)))
    else:
        bucket = F.lit(0)
    counts = counts.withColumn("_bucket", bucket)
    per_bucket = counts.groupBy("_bucket").agg(F.sum("_n").alias("_bn"))
    # At most ``buckets`` rows: a window without partitioning is fine here.
    offsets = per_bucket.select(
        "_bucket",
        F.coalesce(F.sum("_bn").over(Window.orderBy("_bucket").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(F.col(value).desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked_values = (counts
                     .withColumn("_greater_in_bucket", F.coalesce(F.sum("_n").over(within), F.lit(0)))
                     .join(F.broadcast(offsets), "_bucket")
                     .select(value, (F.lit(1) + F.col("_offset") + F.col("_greater_in_bucket"))
                             .cast("int").alias(out)))
    return df.join(ranked_values, value)
