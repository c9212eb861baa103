"""A manifest of a table as hash trees: every row's leaf, its proof, and the root over all rows.

Each group of rows (say, a language) has a tree of its own, and the groups' roots are the leaves of
a last tree. Rows are numbered in order and laid in blocks. A block hashes its own subtree; from
there on blocks exchange roots as in a butterfly: in each round, aligned sets of blocks whose
subtrees lie side by side swap their roots, and each block of a set hashes the common ancestors for
itself. So after a few rounds, each over a small table, every block knows all that its rows' proofs
need from above, and nothing has to be sent down the tree again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.ranking import positions
from riskloom.session import cut_lineage

#: Leaves of a block, and blocks that swap roots in one round, at most.
BLOCK_LEAVES, SWAPPED = 1024, 16
PROOF = "array<struct<left:string,right:string>>"


def leaf_digest(*fields: Column) -> Column:
    """The SHA-256 of a row: each field as its length in bytes, a colon and its text; ``-`` for
    null."""
    def part(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, fields)).cast("binary"), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(
        F.concat(run["left"], node, run["right"]).cast("binary"), 256))


def _levels(row: list[str], nodes: int, fanout: int, most: int) -> list[list[str]]:
    """An aligned stretch of a tree level that has ``nodes`` nodes in all, and up to ``most``
    levels above it."""
    levels = [row]
    while nodes > 1 and len(levels) <= most:
        row = [hashlib.sha256("".join(row[i:i + fanout]).encode()).hexdigest()
               for i in range(0, len(row), fanout)]
        nodes = -(-nodes // fanout)
        levels.append(row)
    return levels


def _siblings(levels: list[list[str]], at: int, fanout: int) -> list[dict]:
    """What stands beside node ``at`` and beside its ancestors."""
    found = []
    for row in levels[:-1]:
        first = at - at % fanout
        found.append({"left": "".join(row[first:at]), "right": "".join(row[at + 1:first + fanout])})
        at //= fanout
    return found


def _height(most: int, fanout: int) -> int:
    """The levels that a full tree of at most ``most`` leaves has above them, one at least."""
    levels = 1
    while fanout ** (levels + 1) <= most:
        levels += 1
    return levels


def _swap(blocks: DataFrame, span: int, fanout: int, levels: int) -> DataFrame:
    """One round: blocks know the roots of subtrees of ``span`` blocks, then of larger ones.

    A block's partners have its place in the neighbouring subtrees. The last subtree can lack
    places; its blocks then stand in for them."""
    width = fanout ** levels
    place, own = F.col("block") % span, F.expr(f"block div {span}")
    last = F.expr(f"(blocks - 1) div {span}")
    stands_for = F.when((own == last) & (last > 0), F.sequence(
        place, F.lit(span - 1).cast("long"), F.col("blocks") - last * span)).otherwise(F.array(place))
    partners = Window.partitionBy("tree", "place", F.expr(f"block div {span * width}"))

    def climb(roots, at, nodes):
        above = _levels(roots, nodes, fanout, levels)
        return _siblings(above, at, fanout), above[-1][0]

    climbed = F.udf(climb, f"struct<siblings:{PROOF},root:string>", useArrow=True)
    met = blocks.withColumn("place", F.explode(stands_for)).withColumn("roots", F.transform(
        F.sort_array(F.collect_list(F.struct(own.alias("at"), "root")).over(partners)),
        lambda x: x["root"]))
    new = climbed("roots", own % width, F.ceil(F.col("blocks") / span))
    return (met.filter(F.col("place") == place).withColumn("new", new)
            .select("tree", "block", "blocks", F.col("new.root").alias("root"),
                    F.concat("above", "new.siblings").alias("above")))


def _trees(leaves: DataFrame, fanout: int) -> DataFrame:
    """Blocks of leaves (tree, at, digest, row), with the siblings above each block and the root
    of its tree."""
    levels = _height(BLOCK_LEAVES, fanout)
    size = fanout ** levels
    nodes = leaves.groupBy("tree").agg((F.max("at") + 1).alias("nodes"))
    packed = cut_lineage(
        leaves.groupBy("tree", F.expr(f"at div {size}").alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct("at", "digest", "row"))).alias("leaves"))
        .join(nodes, "tree"))
    root = F.udf(lambda row, nodes: _levels(row, nodes, fanout, levels)[-1][0], "string", useArrow=True)
    tops = packed.select(
        "tree", "block", F.ceil(F.col("nodes") / size).alias("blocks"),
        root(F.col("leaves.digest"), "nodes").alias("root"), F.array().cast(PROOF).alias("above"))
    span, most = 1, packed.agg(F.max("block") + 1).first()[0] or 0
    steps = _height(SWAPPED, fanout)
    while span < most:
        tops = cut_lineage(_swap(tops, span, fanout, steps))
        span *= fanout ** steps
    return packed.join(tops, ["tree", "block"])


def _rows(blocks: DataFrame, fanout: int) -> DataFrame:
    """Every leaf of the blocks, with its proof up to the root."""
    def inside(row, nodes):
        levels = _levels(row, nodes, fanout, _height(BLOCK_LEAVES, fanout))
        return [_siblings(levels, i, fanout) for i in range(len(row))]

    proofs = F.udf(inside, f"array<{PROOF}>", useArrow=True)
    return (blocks.withColumn("leaf", F.explode(F.arrays_zip("leaves", proofs("leaves.digest", "nodes")
                                                             .alias("proofs"))))
            .withColumn("proof", F.concat("leaf.proofs", "above"))
            .drop("leaves", "above", "block", "blocks", "nodes")
            .withColumn("leaf", F.col("leaf.leaves")))


def build_manifest(docs: DataFrame, id_col: str = "doc_id", group_col: str = "lang",
                   columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
                   carry: Sequence[str] = (), fanout: int = 2) -> DataFrame:
    """One row per row of ``docs``: id, the columns that ``carry`` names, leaf, subroot (of the row's
    group), root (of the whole table) and proof, the digests beside the leaf and its ancestors.

    A leaf is the ``leaf_digest`` of ``columns``. Leaves ascend by the numeric id, groups by their
    text, null first; ``fanout`` neighbours, or the fewer at the end, become the digest of their
    digests, one after the other, until one is left. So ``fold_proof`` of a leaf and its proof is
    the root, and any change to the row shows. Rows that repeat an id ascend by digest, and a null
    id comes first. An empty table gives an empty result; other columns are not read.

    Texts are read once; only ids, digests and carried columns are shuffled."""
    leaves = docs.select(
        # A sign before the text keeps null apart from the empty text, and in front.
        F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("tree"),
        F.col(id_col).alias("id"), leaf_digest(*map(F.col, columns)).alias("digest"),
        F.struct(F.col(id_col), *carry).alias("row"))
    blocks = _trees(positions(leaves, ["id", "digest"], "at", ["tree"]), fanout)

    groups = blocks.filter("block = 0").select(
        F.lit("").alias("tree"), F.col("tree").alias("row"), F.col("root").alias("digest"),
        F.conv(F.rpad(F.hex("tree"), 12, "0"), 16, 10).cast("long").alias("head"))
    upper = _rows(_trees(positions(groups, ["head", "row"], "at"), fanout), fanout).select(
        F.col("leaf.row").alias("tree"), F.col("root").alias("whole"), F.col("proof").alias("upper"))
    joined = blocks.join(upper, "tree").withColumn("above", F.concat("above", "upper")).drop("upper")
    return _rows(joined, fanout).select(
        "leaf.row.*", F.col("leaf.digest").alias("leaf"), F.col("root").alias("subroot"),
        F.col("whole").alias("root"), "proof")
