"""SMOTE oversampling of the fraud class, with an exact k-nearest-neighbour search that never
holds all pairs.

Neighbours. Every fraud row is projected on one unit vector (weighted by each feature's spread),
numbered in projection order with the distributed prefix sum and put in cells of equally many rows.
The k-th nearest row of its own cell bounds how far away a row's neighbours can be. A projection onto
a unit vector never lengthens a distance, so only cells whose projections lie within that bound can
hold nearer rows. Two cells are compared in one task, which passes on each row's k nearest (and ties)
only, so neither memory nor shuffles hold all pairs.

Synthetic rows. Their number is the class gap; their indices come from ``spark.range``, so the
generation is spread over the cluster however few fraud rows there are. Index g uses fraud row
g mod m, one of its k neighbours and an interpolation factor, both drawn from seeded hashes of g.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.ranking import positions
from riskloom.session import cut_lineage

SMOTE_FEATURES = ("step", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest",
                  "newbalanceDest")
NEIGHBOURS = 5
# Below this many fraud rows their table (features and neighbour lists, a few hundred bytes a
# row) is broadcast to the generator; above it each generator row joins its source by shuffle,
# and each source then feeds only a few synthetic rows.
BROADCAST_SOURCE_ROWS = 100_000
#: Rows of one cell of the neighbour search.
CELL_ROWS = 2048
#: Distances that differ by less than this share count as equal.
SAME_DISTANCE = 1e-9
UNIT = float(2 ** 53)


def coerce_features(df: DataFrame, features=SMOTE_FEATURES) -> DataFrame:
    """Features as double with null or NaN as 0."""
    return df.withColumns({c: F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")),
                                         F.lit(0.0)) for c in features})


def _by_distance(id_col: str) -> Window:
    return Window.partitionBy("a_" + id_col).orderBy("_d", "b_" + id_col)


def _nearest_in_cells(a: np.ndarray, b: np.ndarray, reach: np.ndarray, k: int, same: bool, ties: bool):
    """(row of a, row of b, distance) of each row's k nearest of ``b``, no farther than the row's ``reach``.
    With ``ties``, all that are as far as the k-th of them come too, else the first in order. With ``same``,
    a row is no neighbour of itself."""
    found = []
    for first in range(0, len(a), 256):
        part = a[first:first + 256]
        total = np.zeros((len(part), len(b)))
        for j in range(a.shape[1]):
            total += (part[:, j, None] - b[None, :, j]) ** 2
        d = np.sqrt(total)
        if same:
            d[np.arange(len(part)), first + np.arange(len(part))] = np.inf
        kth = np.partition(d, k - 1, axis=1)[:, k - 1] if len(b) > k else np.full(len(part), np.inf)
        most = np.minimum(kth, reach[first:first + 256]) * (1 + 2 * SAME_DISTANCE)
        i, j = np.nonzero((d <= most[:, None]) & (d < np.inf))
        far = d[i, j]
        if not ties:
            order = np.lexsort((j, far, i))
            i, j, far = i[order], j[order], far[order]
            kept = np.arange(len(i)) - np.searchsorted(i, i) < k
            i, j, far = i[kept], j[kept], far[kept]
        found.append((i + first, j, far))
    return [np.concatenate(x) for x in zip(*found)]


def _near_pairs(points: DataFrame, id_col: str, features: list[str], k: int, ties: bool,
                cell_rows: int) -> DataFrame:
    """Pairs of rows (a_<id>, b_<id>, b_<feature>..., _d) that hold each row's k nearest other rows and, with
    ``ties``, all that are as far as the k-th, besides some others.

    Distances are worked out between two cells at a time. Only pairs that may count leave a task."""
    spread = points.select(*[F.stddev_pop(c).alias(c) for c in features]).first()
    weights = [float(spread[c] or 0.0) for c in features]
    norm = sum(w * w for w in weights) ** 0.5 or 1.0
    proj = sum(F.col(c) * F.lit(w / norm) for c, w in zip(features, weights))
    placed = positions(points.select(F.col(id_col).cast("long").alias("id"), *features).withColumn("p", proj),
                       ["p", "id"], out="_pos")
    base = cut_lineage(placed.withColumn("cell", F.expr(f"_pos div {cell_rows}")).drop("_pos"))
    schema = f"a_{id_col} long, b_{id_col} long, {', '.join(f'b_{c} double' for c in features)}, _d double"

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        side = table.column("side").to_numpy()
        # Rows of both sides of a pair of cells; a cell meets itself with one side only.
        a = table.filter(pa.array(side == 0))
        same = not (side == 1).any()
        b = a if same else table.filter(pa.array(side == 1))
        if not len(a):
            return pa.table({f.name: pa.array([], f.type) for f in out_type}, schema=out_type)
        x, y = (np.column_stack([t.column(c).to_numpy() for c in features]) for t in (a, b))
        i, j, d = _nearest_in_cells(x, y, a.column("reach").to_numpy(), k, same, ties)
        return pa.table([pa.array(a.column("id").to_numpy()[i]), pa.array(b.column("id").to_numpy()[j]),
                         *[pa.array(y[j, n]) for n in range(len(features))], pa.array(d)], schema=out_type)

    out_type = pa.schema([(f"a_{id_col}", pa.int64()), (f"b_{id_col}", pa.int64()),
                          *[(f"b_{c}", pa.float64()) for c in features], ("_d", pa.float64())])
    own = cut_lineage(base.withColumns({"side": F.lit(0), "reach": F.lit(float("inf"))})
                      .groupBy("cell").applyInArrow(compare, schema))
    # The k-th nearest row of its own cell bounds how far a row has to look.
    ranked = own.withColumn("_r", F.row_number().over(_by_distance(id_col))).filter(F.col("_r") <= k)
    bounds = ranked.groupBy(F.col("a_" + id_col).alias("id")).agg(
        F.when(F.count(F.lit(1)) == k, F.max("_d")).alias("reach"))
    reach = F.coalesce("reach", F.lit(float("inf")))
    rows = cut_lineage(base.join(bounds, "id", "left").withColumn("reach", reach))
    margin = F.col("reach") * (1 + 1e-6) + F.abs("p") * 1e-12
    cells = rows.groupBy("cell").agg(F.min("p").alias("low"), F.max("p").alias("high"),
                                     F.min(F.col("p") - margin).alias("from"), F.max(F.col("p") + margin).alias("to"))
    other = cells.select(F.col("cell").alias("target"), F.col("low").alias("target_low"),
                         F.col("high").alias("target_high"))
    meets = (F.col("from") <= F.col("target_high")) & (F.col("to") >= F.col("target_low"))
    pairs = cut_lineage(cells.select("cell", "from", "to").join(other, meets & (F.col("cell") != F.col("target")))
                        .select("cell", "target", "target_low", "target_high"))
    asking = rows.join(pairs, "cell").filter(
        (F.col("p") - margin <= F.col("target_high")) & (F.col("p") + margin >= F.col("target_low")))
    asked = rows.join(pairs.select(F.col("cell").alias("source"), F.col("target").alias("cell")), "cell")
    columns = ["id", *features, "reach"]
    both = asking.select("cell", "target", F.lit(0).alias("side"), *columns).unionByName(
        asked.select(F.col("source").alias("cell"), F.col("cell").alias("target"), F.lit(1).alias("side"), *columns))
    return own.unionByName(both.groupBy("cell", "target").applyInArrow(compare, schema))


def nearest_neighbours(points: DataFrame, id_col: str = "seq", features=SMOTE_FEATURES,
                       k: int = NEIGHBOURS, cell_rows: int = CELL_ROWS) -> DataFrame:
    """(id, neighbours): each row's k nearest other rows by Euclidean distance, nearest first,
    as an array of structs (id, distance, features...). Exact; fewer when fewer rows exist."""
    features = list(features)
    pairs = _near_pairs(points, id_col, features, k, ties=False, cell_rows=cell_rows)
    ranked = pairs.withColumn("_r", F.row_number().over(_by_distance(id_col))).filter(F.col("_r") <= k)
    entry = F.struct(F.col("_d").alias("distance"), F.col("b_" + id_col).alias("id"),
                     *[F.col(f"b_{c}").alias(c) for c in features])
    return ranked.groupBy(F.col("a_" + id_col).alias(id_col)).agg(
        F.array_sort(F.collect_list(entry)).alias("neighbours"))


def possible_neighbours(points: DataFrame, id_col: str = "seq", features=SMOTE_FEATURES,
                        k: int = NEIGHBOURS, cell_rows: int = CELL_ROWS) -> DataFrame:
    """(id, nearer, tied) for every row: the ids closer than its k-th nearest other row, and those as far
    as that one, up to a relative ``SAME_DISTANCE``. Any k of them with all of ``nearer`` are k nearest
    neighbours. With k other rows or fewer, the farthest counts as the k-th."""
    mine, d = "a_" + id_col, F.col("_d")
    ranked = _near_pairs(points, id_col, list(features), k, True, cell_rows).withColumn(
        "_r", F.row_number().over(_by_distance(id_col)))
    kth = F.max(F.when(F.col("_r") <= k, d)).over(Window.partitionBy(mine))
    near = ranked.withColumn("_kth", kth).filter(d <= F.col("_kth") * (1 + SAME_DISTANCE))
    closer = d < F.col("_kth") * (1 - SAME_DISTANCE)
    lists = near.groupBy(F.col(mine).alias(id_col)).agg(
        F.array_sort(F.collect_list(F.when(closer, F.col("b_" + id_col)))).alias("nearer"),
        F.array_sort(F.collect_list(F.when(~closer, F.col("b_" + id_col)))).alias("tied"))
    none = F.array().cast("array<bigint>")
    return points.select(id_col).join(lists, id_col, "left").select(
        id_col, F.coalesce("nearer", none).alias("nearer"), F.coalesce("tied", none).alias("tied"))


def _uniform(seed: int, g, salt: int):
    """A reproducible uniform number in [0, 1) from a seeded hash of index g."""
    return F.pmod(F.xxhash64(F.lit(seed), g, F.lit(salt)), F.lit(2 ** 53)).cast("double") / UNIT


def smote(train: DataFrame, label: str = "isFraud", id_col: str = "seq",
          features=SMOTE_FEATURES, k: int = NEIGHBOURS, seed: int = 42,
          keep_sources: bool = False) -> DataFrame:
    """Every input row (synthetic false) plus synthetic fraud rows (synthetic true, null id)
    until both labels have equally many rows. With fewer than two fraud rows, or no gap, the
    output is the input. ``keep_sources`` adds the ids of the two rows each synthetic row lies
    between (src_id, nb_id) and its factor u."""
    features = list(features)
    rows = coerce_features(train, features).select(id_col, label, *features)
    counts = rows.groupBy(label).count().collect()
    by_label = {r[label]: r["count"] for r in counts}
    m, n_neg = by_label.get(1, 0), sum(v for y, v in by_label.items() if y != 1)
    out = rows.withColumn("synthetic", F.lit(False))
    if keep_sources:
        out = out.withColumns({"src_id": F.lit(None).cast("long"), "nb_id": F.lit(None).cast("long"),
                               "u": F.lit(None).cast("double")})
    gap = n_neg - m
    if m < 2 or gap <= 0:
        return out
    fraud = rows.filter(F.col(label) == 1).select(id_col, *features)
    numbered = positions(fraud, [id_col], out="_i")
    sources = cut_lineage(numbered.join(nearest_neighbours(fraud, id_col, features, k), id_col))
    sources = F.broadcast(sources) if m <= BROADCAST_SOURCE_ROWS else sources
    g = F.col("id")
    gen = (train.sparkSession.range(gap)
           .withColumn("_i", F.pmod(g, F.lit(m)))
           .withColumn("_pick", _uniform(seed, g, 1))
           .withColumn("u", _uniform(seed, g, 2)))
    joined = gen.join(sources, "_i")
    nb = F.element_at("neighbours", (F.floor(F.col("_pick") * F.size("neighbours")) + 1).cast("int"))
    joined = joined.withColumn("_nb", nb)
    synth = joined.select(
        F.lit(None).cast(rows.schema[id_col].dataType).alias(id_col),
        F.lit(1).cast(rows.schema[label].dataType).alias(label),
        *[(F.col(c) + F.col("u") * (F.col(f"_nb.{c}") - F.col(c))).alias(c) for c in features],
        F.lit(True).alias("synthetic"),
        *([F.col(id_col).cast("long").alias("src_id"), F.col("_nb.id").cast("long").alias("nb_id"),
           "u"] if keep_sources else []))
    return out.unionByName(synth)
