"""Merkle manifest of a dataset: one digest for all documents, and a proof for each.

Every document is a leaf. The leaves of a source form a tree in which every
``FAN`` neighbours share a parent, and the roots of all sources form one more
such tree. Whoever knows only the dataset's root can check a document by its
proof, the digests beside its way up.

A tree is built from its leaves' ranks, written to base ``FAN``. Blocks of
``FAN ** LEVELS`` neighbours are grouped by one rank digit less at a time, and
every grouping nests the children's structs in their parent's. The blocks'
digests are the leaves of the next tier. On the way back the nested structs
unfold into the proofs, so leaves are never joined with digests above them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.ranks import with_ranks
from churnlens.sources.storage import work_path, write_snapshot

FAN = 3
LEVELS = 5
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<left: string, right: string>>"


def leaf_digest(*fields: str | Column) -> Column:
    """SHA-256 of some fields, each with its length in bytes, so that no two rows read the same; null is ``-``."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: str | Column, path: str | Column) -> Column:
    """The root that a leaf's digest leads to along its proof."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def path_digest(path: str | Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf's level up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def _digests(children: str) -> Column:
    return F.transform(children, lambda child: child["digest"])


def nest(nodes: DataFrame) -> DataFrame:
    """Blocks of neighbouring nodes: ``tree``, ``total``, ``rank`` (the block's) and ``node``.

    ``nodes`` have the columns ``tree``, ``total`` (nodes in this tree),
    ``rank`` and ``node``, a struct with a ``digest``. In the result ``node``
    has the block's digest and the nested ``children``. A node that is all
    that remains of its tree keeps its digest.
    """
    digits = [f"digit_{k}" for k in range(LEVELS)]
    ranks = {d: F.expr(f"rank div {FAN ** k} % {FAN}") for k, d in enumerate(digits)}
    block = F.expr(f"rank div {FAN ** LEVELS}")
    rows = nodes.select("tree", "total", block.alias("block"), *[r.alias(d) for d, r in ranks.items()], "node")
    # Dealt out by block once; all groupings below then find their rows together.
    rows = rows.repartition("tree", "total", "block")
    for k, digit in enumerate(digits):
        rows = rows.groupBy("tree", "total", "block", *digits[k + 1 :]).agg(F.sort_array(F.collect_list(F.struct(digit, "node"))).alias("run"))
        rows = rows.withColumn("run", F.transform("run", lambda child: child["node"]))
        digest = F.when(F.col("total") > FAN**k, F.sha2(F.array_join(_digests("run"), ""), 256)).otherwise(F.col("run")[0]["digest"])
        rows = rows.withColumn("node", F.struct(digest.alias("digest"), F.col("run").alias("children"))).drop("run")
    total = F.expr(f"(total + {FAN**LEVELS - 1}) div {FAN**LEVELS}")
    return rows.select("tree", total.alias("total"), F.col("block").alias("rank"), "node")


def build_tiers(spark: SparkSession, nodes: DataFrame) -> list[DataFrame]:
    """Written tiers of blocks over ``nodes`` (as in :func:`nest`); the last has one row per tree, its root."""
    tiers = []
    while True:
        tiers.append(write_snapshot(nest(nodes), work_path(spark, "manifest-tier")))
        if (tiers[-1].agg(F.max("total")).first()[0] or 1) == 1:
            return tiers
        nodes = tiers[-1].withColumn("node", F.struct("node.digest"))


def unfold(tier: DataFrame, above: DataFrame, found: Sequence[str]) -> DataFrame:
    """Nodes that were nested in a tier's blocks: ``tree``, ``rank``, ``node``, ``path`` and the columns ``found``.

    ``above`` has each block's own ``path`` and what was ``found`` on it.
    Blocks and paths meet by grouping, in which null is a tree like any other.
    """
    none = [F.lit(None).cast(above.schema[c].dataType).alias(c) for c in ("path", *found)]
    blocks = tier.select("tree", "rank", "node", *none)
    paths = above.select("tree", "rank", F.lit(None).cast(tier.schema["node"].dataType).alias("node"), "path", *found)
    rows = blocks.union(paths).groupBy("tree", "rank").agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("node", "path", *found)])
    for _ in range(LEVELS):
        rows = rows.withColumn("run", _digests("node.children"))

        def step(child: Column, i: Column) -> Column:
            left, right = F.slice("run", 1, i), F.slice("run", i + 2, FAN)
            beside = F.struct(F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right"))
            # Where the parent took over the digest of a tree's only node, the way up has no step.
            path = F.when(child["digest"] == F.col("node.digest"), F.col("path")).otherwise(F.concat(F.array(beside), F.col("path")))
            return F.struct((F.col("rank") * FAN + i).alias("rank"), child.alias("node"), path.alias("path"))

        rows = rows.select("tree", *found, F.inline(F.transform("node.children", step)))
    return rows


def document_proofs(spark: SparkSession, docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Per document ``doc_id``, ``leaf``, ``subroot``, ``root``, its proof ``path`` and the columns ``keep``.

    The leaf covers ``doc_id``, ``source``, ``lang``, ``n_chars`` and
    ``text``. Within a source, leaves ascend by ``doc_id``, null first, and
    by digest where it repeats; sources ascend bytewise, null first. The path
    runs from the leaf to ``root`` by way of the source's ``subroot``; each
    step has the joined digests to the ``left`` and ``right``. Every row gets
    a proof: equal rows have equal leaves side by side. An empty table has
    neither root nor proofs.
    """
    leaves = docs.select(F.col("source").alias("tree"), F.col("doc_id").alias("id"), leaf_digest(*FIELDS).alias("digest"), *[F.col(c).alias(f"kept_{c}") for c in keep])
    leaves = write_snapshot(leaves, work_path(spark, "manifest-leaves"))
    nodes = with_ranks(spark, leaves, ["tree"], [F.asc_nulls_first("id"), F.asc("digest")])
    tiers = build_tiers(spark, nodes.withColumn("node", F.struct("digest", "id", *[f"kept_{c}" for c in keep])))

    subroots = tiers[-1].select(F.lit(0).alias("tree"), F.struct("node.digest", F.col("tree").alias("source")).alias("node"))
    subroots = with_ranks(spark, subroots, ["tree"], [F.asc_nulls_first("node.source")])
    top = build_tiers(spark, subroots)

    above = top[-1].select("tree", "rank", F.array().cast(PATH).alias("path"), F.col("node.digest").alias("root"))
    for tier in reversed(top):
        above = unfold(tier, above, ["root"])
    above = above.select(F.col("node.source").alias("tree"), F.lit(0).cast("long").alias("rank"), "path", F.col("node.digest").alias("subroot"), "root")
    for tier in reversed(tiers):
        above = unfold(tier, above, ["subroot", "root"])
    kept = [F.col(f"node.kept_{c}").alias(c) for c in keep]
    return above.select(F.col("node.id").alias("doc_id"), F.col("node.digest").alias("leaf"), "subroot", "root", "path", *kept)
