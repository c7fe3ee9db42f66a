"""A Merkle manifest of a dataset: one hash that stands for every row, and short proofs for single rows.

Each group of rows (a source, say) has a tree of its own: its rows in order are the
leaves, and every ``FAN`` consecutive nodes have the hash of their joined digests as their
parent, until one node is left. The roots of the groups are the leaves of one more tree, whose
root stands for the whole dataset.

Only every second level (``STEP``) is stored. To prove rows, the levels between are
computed again for one aligned subtree at a time from its stored descendants; the
siblings on each row's way up are read off, and the rest is forgotten. So neither
building nor proving brings more than ``FAN ** STEP`` nodes of a tree together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurespark.llm.frames import stored
from procurespark.plans.positions import with_positions

FAN = 16
STEP = 2
PROOF = "array<struct<before: string, after: string>>"


def digest(text: Column) -> Column:
    """Lowercase hex SHA-256 of the text in UTF-8."""
    return F.sha2(text.cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """The leaf of a row: each value with its length in bytes before it, so that no two rows give the same input; null is a dash."""
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)))


def _parents(nodes: Column) -> Column:
    """One level up: the hash of every ``FAN`` consecutive digests, the last run as short as it comes."""
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FAN).cast("int"))
    return F.transform(runs, lambda i: digest(F.array_join(F.slice(nodes, i * FAN + 1, FAN), "")))


def _climb() -> Column:
    """The levels above a stored level up to the next stored one: fewer than ``STEP`` where the root comes first."""
    levels = F.array(*(F.struct(F.lit(k).alias("level"), F.lit(FAN ** k).alias("width")) for k in range(STEP)))
    return F.filter(levels, lambda s: F.col("total") > s["width"])


def _subtrees(nodes: DataFrame, carried: list[str]) -> DataFrame:
    """One row per aligned subtree with its stored nodes in order."""
    block = F.floor(F.col("position") / FAN ** STEP).cast("long").alias("block")
    return nodes.groupBy("tree", "total", block).agg(
        F.sort_array(F.collect_list(F.struct("position", "hash", *carried))).alias("nodes"))


@dataclass
class Forest:
    """Stored levels of the trees, leaves first. Rows: tree, position, total (nodes of the tree in this level) and hash."""

    levels: list[DataFrame]
    carried: list[str]

    def roots(self) -> DataFrame:
        """The root of every tree: (tree, hash)."""
        return self.levels[-1].select("tree", "hash")


def build(leaves: DataFrame, order: list[str], carried: list[str]) -> Forest:
    """The trees over ``leaves`` (columns tree, hash, those of ``order`` and ``carried``).

    Leaves of a tree stand in the order of ``order``, nulls first, then of their hash.
    The columns of ``carried`` stay with their leaf and return with its proof.
    """
    placed = with_positions(leaves, [*order, "hash"], within=["tree"], name="position", total="total")
    levels = [placed.select("tree", "position", "total", "hash", *carried)]
    most = levels[0].agg(F.max("total")).first()[0] or 0
    while most > 1:
        up = _subtrees(levels[-1], []).select(
            "tree", F.col("block").alias("position"), F.ceil(F.col("total") / FAN ** STEP).cast("long").alias("left"),
            F.aggregate(_climb(), F.col("nodes.hash"), lambda nodes, _: _parents(nodes))[0].alias("hash")).withColumnRenamed("left", "total")
        levels.append(stored(up, "manifest-level"))
        most = -(-most // FAN ** STEP)
    return Forest(levels, carried)


def proofs(forest: Forest, above: DataFrame | None = None) -> DataFrame:
    """Every leaf with its proof: the carried columns, hash, tree, proof and the columns of ``above``.

    A proof lists, level by level up to the root, the joined digests before and after the node in its run.
    ``above`` continues the proofs beyond the roots: columns tree, proof and any others to attach.
    """
    if above is None:
        above = forest.roots().select("tree", F.array().cast(PROOF).alias("proof"), F.col("hash").alias("root"))
    rest = [c for c in above.columns if c not in ("tree", "proof")]
    upper = above.withColumn("position", F.lit(0).cast("long"))
    for depth in reversed(range(len(forest.levels))):
        if depth == len(forest.levels) - 1 and depth > 0:
            continue  # this level holds the roots
        carried = forest.carried if depth == 0 else []
        blocks = _subtrees(forest.levels[depth], carried)
        between = blocks.withColumn("hashes", F.aggregate(
            _climb(), F.array("nodes.hash"), lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1))))))
        joined = between.alias("b").join(
            upper.alias("u"), F.col("b.tree").eqNullSafe(F.col("u.tree")) & (F.col("b.block") == F.col("u.position"))).select(
            "b.*", F.col("u.proof").alias("upper"), *(F.col(f"u.{c}").alias(c) for c in rest))

        def siblings(i: Column) -> Column:
            def at(step: Column) -> Column:
                nodes, place = F.col("hashes")[step["level"]], F.floor(i / step["width"]).cast("int")
                start = place - place % FAN
                return F.struct(F.array_join(F.slice(nodes, start + 1, place - start), "").alias("before"),
                                F.array_join(F.slice(nodes, place + 2, start + FAN - 1 - place), "").alias("after"))
            return F.transform(_climb(), at)

        rows = joined.select("tree", "upper", *rest, F.explode(F.transform(
            "nodes", lambda node, i: F.struct(node.alias("node"), siblings(i).alias("own")))).alias("leaf"))
        upper = rows.select("tree", F.col("leaf.node.position").alias("position"), F.col("leaf.node.hash").alias("hash"), *rest,
                            F.concat("leaf.own", "upper").alias("proof"), *(F.col(f"leaf.node.{c}").alias(c) for c in carried))
        if depth:
            upper = upper.drop("hash")
    return upper.drop("position")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda h, s: digest(F.concat(s["before"], h, s["after"])))


def proof_digest(proof: Column) -> Column:
    """One hash over all siblings of a proof."""
    return digest(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""))


def dataset_proofs(docs: DataFrame, group_col: str, id_col: str, value_cols: list[str], carried: dict[str, Column] | None = None) -> DataFrame:
    """One row per row of ``docs``: id, leaf, subroot (of its group), root (of the dataset) and proof.

    Leaves cover the values of ``value_cols`` in that order. Groups stand in order, null first. ``carried`` names further
    expressions over ``docs`` to return. Rows that share an id are ordered by their digest, and equal rows are
    leaves of their own. An empty table gives an empty result.
    """
    carried = carried or {}
    leaves = stored(docs.select(
        F.col(group_col).alias("tree"), F.col(id_col).alias("id"), row_digest(*map(F.col, value_cols)).alias("hash"),
        *(c.alias(f"carried_{n}") for n, c in carried.items())), "manifest-leaves")
    groups = build(leaves, ["id"], ["id", *(f"carried_{n}" for n in carried)])
    # One tree over the roots of all groups; its leaves remember their group.
    top = build(groups.roots().select(F.lit(0).alias("tree"), F.col("tree").alias("group"), "hash"), ["group"], ["group"])
    above = stored(proofs(top).select(F.col("group").alias("tree"), "proof", F.col("hash").alias("subroot"), "root"), "manifest-groups")
    return proofs(groups, above).select(
        F.col("id").alias(id_col), F.col("hash").alias("leaf"), "subroot", "root", "proof",
        *(F.col(f"carried_{n}").alias(n) for n in carried))
