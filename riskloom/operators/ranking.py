"""Exact ordered prefix sums without a single-partition window.

A window with an ORDER BY and no PARTITION BY sends every row to one task. Ranks, percentiles,
positions and curve points instead go through ``exclusive_prefix_sum``:

1. approximate quantiles of the leading order column give at most ``buckets - 1`` boundaries,
   collected once (a bounded, small list);
2. every row gets the range bucket its value falls in, so equal values share a bucket and bucket
   order agrees with value order;
3. a running sum inside each bucket is a window partitioned by bucket;
4. bucket totals (one row per bucket and group) give each bucket's offset.

The result is exact whatever the quality of the boundaries; approximate boundaries only change
how evenly rows spread over buckets. Inputs are expected to be distinct in the order columns
(aggregate ties to one weighted row first), so no bucket holds a hot value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.session import cut_lineage

BUCKET_COL = "_rank_bucket"


def default_buckets(df: DataFrame) -> int:
    """One bucket per shuffle partition: bucket sizes then track partition sizes at any scale."""
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return max(int(conf), 2)


def range_buckets(df: DataFrame, column: str, buckets: int) -> DataFrame:
    """Add BUCKET_COL: the index of the quantile range ``column`` falls in (nulls in bucket 0)."""
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.approxQuantile(column, probs, 1.0 / (4 * buckets)) if probs else []
    splits = [float("-inf")] + sorted({b for b in bounds if b == b}) + [float("inf")]
    if len(splits) < 3:
        return df.withColumn(BUCKET_COL, F.lit(0))
    tmp = "_rank_value"
    bucketed = Bucketizer(splits=splits, inputCol=tmp, outputCol=BUCKET_COL,
                          handleInvalid="keep").transform(
        df.withColumn(tmp, F.col(column).cast("double")))
    return (bucketed.withColumn(BUCKET_COL, F.coalesce(F.col(BUCKET_COL).cast("int"), F.lit(0)))
            .drop(tmp))


def exclusive_prefix_sum(df: DataFrame, order_cols: Sequence[str],
                         weights: dict[str, str | None],
                         groups: Sequence[str] = (), buckets: int | None = None,
                         materialize: bool = True,
                         maxima: dict[str, str] | None = None) -> DataFrame:
    """For each row add, per ``weights`` entry ``out -> weight column``, the sum of that weight
    over the rows of the same group that come strictly before it in ascending ``order_cols``
    order. A weight of None counts rows, which yields a 0-based position. ``maxima`` likewise names
    columns whose largest value before the row is added (null before the first).

    The leading order column must be numeric; later ones only break ties inside a bucket.
    """
    groups = list(groups)
    order_cols = list(order_cols)
    buckets = buckets or default_buckets(df)
    # The input feeds the quantile pass, the in-bucket windows and the bucket totals; one
    # materialised copy keeps its upstream shuffles from running three times.
    staged = cut_lineage(df) if materialize else df
    tmp_names = {}
    for i, (out, w) in enumerate(weights.items()):
        name = f"_rank_w{i}"
        staged = staged.withColumn(name, F.col(w) if w else F.lit(1).cast("long"))
        tmp_names[out] = name
    staged = range_buckets(staged, order_cols[0], buckets)

    in_bucket = (Window.partitionBy(*groups, BUCKET_COL).orderBy(*order_cols)
                 .rowsBetween(Window.unboundedPreceding, -1))
    for out, name in tmp_names.items():
        staged = staged.withColumn(f"_rank_local_{name}",
                                   F.coalesce(F.sum(name).over(in_bucket), F.lit(0)))

    maxima = maxima or {}
    for i, column in enumerate(maxima.values()):
        staged = staged.withColumn(f"_rank_most_{i}", F.max(column).over(in_bucket))

    totals = staged.groupBy(*groups, BUCKET_COL).agg(
        *[F.sum(name).alias(f"_rank_total_{name}") for name in tmp_names.values()],
        *[F.max(column).alias(f"_rank_top_{i}") for i, column in enumerate(maxima.values())])
    earlier = (Window.partitionBy(*groups).orderBy(BUCKET_COL)
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        *groups, BUCKET_COL,
        *[F.coalesce(F.sum(f"_rank_total_{name}").over(earlier), F.lit(0))
          .alias(f"_rank_offset_{name}") for name in tmp_names.values()],
        *[F.max(f"_rank_top_{i}").over(earlier).alias(f"_rank_before_{i}")
          for i in range(len(maxima))])
    if not groups:
        # One row per bucket: the bucket count bounds this side, so it is safe to broadcast.
        offsets = F.broadcast(offsets)
    joined = staged.join(offsets, [*groups, BUCKET_COL], "inner")
    for out, name in tmp_names.items():
        joined = joined.withColumn(out, F.col(f"_rank_offset_{name}") + F.col(f"_rank_local_{name}"))
    for i, out in enumerate(maxima):
        joined = joined.withColumn(out, F.greatest(f"_rank_most_{i}", f"_rank_before_{i}"))
    drop = [BUCKET_COL] + [c for c in joined.columns if c.startswith("_rank_")]
    return joined.drop(*drop)


def positions(df: DataFrame, order_cols: Sequence[str], out: str = "position",
              groups: Sequence[str] = (), buckets: int | None = None,
              materialize: bool = True) -> DataFrame:
    """0-based position of each row in ascending ``order_cols`` order (within ``groups``)."""
    return exclusive_prefix_sum(df, order_cols, {out: None}, groups=groups, buckets=buckets,
                                materialize=materialize)
