"""Near duplicates among embedding vectors, found through an inverted multi-index.

Each half of the vectors has a small codebook of its own; the pairs of codes
form a grid of cells. A vector is stored in the cell of its nearest codes and
looks for partners in the nearest cells, taken in order of the two halves'
summed distances. How many cells that takes for the wanted recall is measured
by comparing some vectors with all others of their label. Partners are then
confirmed by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.components import connected_components

MIN_COSINE = 0.93
SAMPLE = 10_000
QUERIES = 4_000
RECALL = 0.995
CELL_VECTORS = 500
BLOCK = 2_000
MAX_CODES = 256
LEAST_CELLS = 4


def unit(values: np.ndarray) -> np.ndarray:
    values = values.astype(np.float64)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _squared(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1)


def codebook(points: np.ndarray, codes: int, passes: int = 15) -> np.ndarray:
    """Centres of a k-means clustering of a bounded sample."""
    centres = points[np.random.default_rng(7).permutation(len(points))[:codes]]
    for _ in range(passes):
        nearest = _squared(points, centres).argmin(1)
        size = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return centres


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks of both halves, and the number of cells to visit."""

    left: np.ndarray
    right: np.ndarray
    visits: int = 1

    def distances(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = points.shape[1] // 2
        return _squared(points[:, :half], self.left), _squared(points[:, half:], self.right)

    def cells(self, points: np.ndarray) -> np.ndarray:
        """The cell in which each vector is stored."""
        a, b = self.distances(points)
        return a.argmin(1) * len(self.right) + b.argmin(1)

    def nearest(self, points: np.ndarray, visits: int | None = None) -> np.ndarray:
        """The nearest cells of each vector.

        Among the first n cells of the traversal, the i-th code of one half
        meets the j-th of the other only if i * j <= n, so only these pairs
        are summed and sorted.
        """
        a, b = self.distances(points)
        visits = min(visits or self.visits, a.shape[1] * b.shape[1])
        i, j = np.indices((min(visits, a.shape[1]), min(visits, b.shape[1]))).reshape(2, -1)
        i, j = (x[(i + 1) * (j + 1) <= visits] for x in (i, j))
        left, right = a.argsort(1), b.argsort(1)
        sums = np.take_along_axis(a, left, 1)[:, i] + np.take_along_axis(b, right, 1)[:, j]
        order = sums.argsort(1, kind="stable")[:, :visits]
        return np.take_along_axis(left[:, i] * b.shape[1] + right[:, j], order, 1)


def fit_index(sample: np.ndarray, n_labels: int, n_vectors: int) -> MultiIndex:
    """Codebooks for ``n_vectors`` vectors."""
    codes = int(np.clip(round((n_vectors / n_labels / CELL_VECTORS) ** 0.5), 1, min(MAX_CODES, len(sample))))
    half = sample.shape[1] // 2
    return MultiIndex(codebook(sample[:, :half], codes), codebook(sample[:, half:], codes))


def _partner_cells(index: MultiIndex, vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, labels: np.ndarray, min_cosine: float) -> np.ndarray:
    """Rows of query, cell and number of its partners stored there, among all ``vectors``."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                part = batch.slice(start, BLOCK)
                points, own = unit(np.array(part.column("embedding").to_pylist())), np.array(part.column("label").to_pylist())
                close = (queries @ points.T >= min_cosine) & (labels[:, None] == own) & (ids[:, None] != part.column("first").to_numpy())
                query, row = close.nonzero()
                found, n = np.unique(np.stack([query, index.cells(points)[row]]), axis=1, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (*found, n)], ["query", "cell", "n"])

    found = vectors.select("first", "label", "embedding").mapInArrow(search, "query long, cell long, n long")
    table = found.groupBy("query", "cell").agg(F.sum("n").alias("n")).toArrow()
    return np.stack([c.to_numpy() for c in table.columns], axis=1)


def _cells_until(index: MultiIndex, queries: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """How many cells each query visits until it has seen the given one."""
    a, b = index.distances(queries)
    i, j = np.divmod(cells, b.shape[1])
    return np.array([(x[:, None] + y <= x[k] + y[m]).sum() for x, y, k, m in zip(a, b, i, j, strict=True)], int)


def with_visits(index: MultiIndex, vectors: DataFrame, sample: pa.Table, min_cosine: float, recall: float = RECALL) -> MultiIndex:
    """``index`` with the visits that find ``recall`` of the partners of sampled vectors.

    Every query counts the same, however many partners it has. Where too few
    have any to tell, partners at just ``min_cosine`` are made up as well.
    """
    n_cells = len(index.left) * len(index.right)
    if n_cells == 1:
        return index
    sample = sample.slice(0, QUERIES)
    queries, labels = unit(np.array(sample.column("embedding").to_pylist())), np.array(sample.column("label").to_pylist())
    query, cell, n = _partner_cells(index, vectors, sample.column("first").to_numpy(), queries, labels, min_cosine).T
    needed, share = _cells_until(index, queries[query], cell), n / np.bincount(query, n)[query]
    order = needed.argsort()
    reached = share[order].cumsum() >= recall * share.sum()
    visits = needed[order][reached.argmax()] if len(needed) else 1
    if share.sum() * (1 - recall) < 1:
        aside = np.random.default_rng(7).normal(size=queries.shape)
        aside = unit(aside - (aside * queries).sum(1, keepdims=True) * queries)
        partners = min_cosine * queries + (1 - min_cosine**2) ** 0.5 * aside
        visits = max(visits, np.quantile(_cells_until(index, queries, index.cells(partners)), recall, method="higher"))
    return replace(index, visits=int(min(n_cells, max(LEAST_CELLS, visits))))


def _local_groups(close: np.ndarray, seekers: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that links within a block lead to, for each of its rows and columns."""
    top = np.iinfo(np.int64).max
    while True:
        a = np.minimum(seekers, np.where(close, members, top).min(1, initial=top))
        b = np.minimum(members, np.where(close, a[:, None], top).min(0, initial=top))
        if (a == seekers).all() and (b == members).all():
            return a, b
        seekers, members = a, b


def near_vectors(spark: SparkSession, vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors of one label are linked from a cosine of ``min_cosine``.
    ``component_id`` is the smallest ``vec_id`` that links lead to; that vector
    is kept. Only vectors of one length are compared, and every length with
    more than ``CELL_VECTORS`` of them has an index of its own. Vectors that
    are null, zero, or with null or non-finite parts are linked with nothing,
    as are those without a label. Equal vectors are compared once. Larger cells are compared block by
    block, and a block returns sums and groups, never its pairs. Rows with a
    null ``vec_id`` are left out.
    """
    rows = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long"), "label", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = rows.where(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    sound = sound.withColumn("width", F.size("embedding"))
    distinct = sound.groupBy("width", "label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")).checkpoint()
    indexes = {}
    for width, n in distinct.groupBy("width").count().where(F.col("count") > CELL_VECTORS).collect():
        alike = distinct.where(F.col("width") == width)
        sample = alike.orderBy(F.xxhash64("first")).limit(QUERIES + SAMPLE).toArrow()
        # The codebooks fit their own vectors best, so the queries are others where there are enough.
        points = unit(np.array(sample.column("embedding").to_pylist()))[-SAMPLE:]
        index = fit_index(points, len(set(sample.column("label").to_pylist())), n)
        indexes[width] = with_visits(index, alike, sample, min_cosine)

    def place(batches):
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for width in np.unique(widths).tolist():
                part, index = batch.filter(pa.array(widths == width)), indexes.get(width)
                home, cells = np.zeros(part.num_rows, np.int64), np.zeros((part.num_rows, 1), np.int64)
                if index:
                    points = unit(np.array(part.column("embedding").to_pylist()))
                    home, cells = index.cells(points), index.nearest(points)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(home), pa.array(cells.tolist())], [*part.schema.names, "home", "visits"])

    schema = distinct.schema
    placed = distinct.mapInArrow(place, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema) + ", home long, visits array<long>")
    placed = placed.checkpoint()
    stored = placed.select("width", "label", F.col("home").alias("cell"), "first", "copies", "embedding")
    seeking = placed.select("width", "label", F.explode("visits").alias("cell"), "first", "copies", "embedding")
    blocks = stored.groupBy("width", "label", "cell").agg(F.ceil(F.count("*") / BLOCK).alias("stored_blocks"))
    blocks = blocks.join(seeking.groupBy("width", "label", "cell").agg(F.ceil(F.count("*") / BLOCK).alias("seeking_blocks")), ["width", "label", "cell"])

    def dealt(side: DataFrame, own: str, other: str, seeks: bool) -> DataFrame:
        """Each row in a block of its own side, once for every block of the other."""
        side = side.join(blocks, ["width", "label", "cell"]).withColumn("own", F.pmod(F.xxhash64("first"), own))
        side = side.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
        pair = ["own", "other"] if seeks else ["other", "own"]
        return side.select("width", "label", "cell", F.col(pair[0]).alias("a"), F.col(pair[1]).alias("b"), F.lit(seeks).alias("seeks"), "first", "copies", "embedding")

    def compare(group: pa.Table) -> pa.Table:
        seeks = group.column("seeks").to_numpy()
        ids, copies = group.column("first").to_numpy(), group.column("copies").to_numpy()
        points = unit(np.array(group.column("embedding").to_pylist()))
        close = (points[seeks] @ points[~seeks].T >= min_cosine) & (ids[seeks][:, None] < ids[~seeks])
        a, b = _local_groups(close, ids[seeks], ids[~seeks])
        columns = [np.concatenate([ids[seeks], ids[~seeks]]), np.concatenate([close @ copies[~seeks], copies[seeks] @ close]), np.concatenate([a, b])]
        table = pa.table([pa.array(c, pa.int64()) for c in columns], ["first", "n_links", "low"])
        return table.filter(pa.array(columns[1] > 0))

    pairs = dealt(seeking, "seeking_blocks", "stored_blocks", True).union(dealt(stored, "stored_blocks", "seeking_blocks", False))
    found = pairs.groupBy("width", "label", "cell", "a", "b").applyInArrow(compare, "first long, n_links long, low long").checkpoint()
    groups = connected_components(found.select("first", "low")).withColumnsRenamed({"node": "first", "component": "group"})
    links = found.groupBy("first").agg(F.sum("n_links").alias("others"))
    known = distinct.join(links, "first", "left").join(groups, "first", "left")
    known = known.select("label", "embedding", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("group", "first").alias("group"))
    linked = sound.join(known, ["label", "embedding"]).select("vec_id", "n_links", "group")
    alone = F.coalesce("group", "vec_id")
    return rows.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), alone.alias("component_id"), (alone == F.col("vec_id")).alias("kept")
    )
