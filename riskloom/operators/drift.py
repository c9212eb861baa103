"""How far the values of later periods have moved from those of the first one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import no_nan
from riskloom.operators.ranking import exclusive_prefix_sum
from riskloom.session import cut_lineage


def drift(rows: DataFrame, period: str, numbers: list[str], texts: list[str]) -> DataFrame:
    """One row per period after the first (1) and column: rows, missing_share (null or NaN) and drift.

    For ``numbers``, drift is the largest distance between the two shares of values up to any x; for
    ``texts``, half the summed differences between the shares of each value. It is null when either
    side has no values. Values are counted first; the running sums of all columns and periods then come
    from one distributed prefix sum."""
    def entry(name, number, text):
        return F.struct(F.lit(name).alias("feature"), number.alias("number"), text.alias("text"))

    entries = F.array(*[entry(c, no_nan(c), F.lit(None).cast("string")) for c in numbers],
                      *[entry(c, F.lit(None).cast("double"), F.col(c).cast("string")) for c in texts])
    counts = cut_lineage(rows.select(F.col(period).alias("period"), F.inline(entries))
                         .groupBy("period", "feature", "number", "text").agg(F.count(F.lit(1)).alias("n")))
    known = F.col("number").isNotNull() | F.col("text").isNotNull()
    sizes = counts.groupBy("period", "feature").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).alias("held"))
    later = sizes.filter("period > 1")
    first = sizes.filter("period = 1").select("feature", F.col("held").alias("first_held"))

    # The first period's values stand beside those of each later one.
    values = counts.filter(known)
    beside = (values.filter("period = 1").drop("period").join(later.select("period", "feature"), "feature")
              .select("period", "feature", "number", "text", F.lit(0).cast("long").alias("new"), F.col("n").alias("old")))
    pairs = (values.filter("period > 1").select("period", "feature", "number", "text", F.col("n").alias("new"),
                                                F.lit(0).cast("long").alias("old")).union(beside)
             .groupBy("period", "feature", "number", "text").agg(F.sum("new").alias("new"), F.sum("old").alias("old")))
    keys = ["period", "feature"]
    below = exclusive_prefix_sum(pairs.filter("number is not null"), ["number"],
                                 {"new_below": "new", "old_below": "old"}, groups=keys)
    sides = later.join(first, "feature", "left").filter("held > 0 and first_held > 0")
    new, old = F.col("held").cast("double"), F.col("first_held").cast("double")
    moved = below.join(sides, keys).groupBy(*keys).agg(F.max(F.abs(
        (F.col("new_below") + F.col("new")) / new - (F.col("old_below") + F.col("old")) / old)).alias("drift"))
    shifted = pairs.filter("text is not null").join(sides, keys).groupBy(*keys).agg(
        (F.sum(F.abs(F.col("new") / new - F.col("old") / old)) / 2).alias("drift"))
    return later.join(moved.union(shifted), keys, "left").select(
        "period", "feature", "rows", (1 - F.col("held") / F.col("rows")).alias("missing_share"), "drift")
