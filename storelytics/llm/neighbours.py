"""Approximate nearest neighbours: graphs built by NN-descent, searched greedily.

The vectors are dealt into shards, and each shard gets a graph that joins every
vector to its nearest ones. It begins with random links; then, round by round, every
vector meets the neighbours of its neighbours and keeps the nearest, until few links
change. A query walks the graph of every shard towards ever nearer vectors, and the
nearest of all shards are its answer. So vectors are shuffled once, not in every round
or step. How widely a query must look depends on the data, so the answers to some
queries are compared with all vectors, and the search is widened until nearly all true
neighbours are found. Equal vectors are one node, so that a vector with very many copies
does not fill the neighbour lists."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelytics.runtime import materialize

#: Vectors in a shard of a small table, the number of shards from which on they grow
#: instead, and the most vectors that one may hold.
_SHARD, _SHARDS, _LARGEST = 8192, 64, 1 << 18
#: A graph is done when a round changes a smaller share of its links.
_SETTLED = 0.05
#: Queries that are compared with all vectors, and the share of their true
#: neighbours to find: a little above 0.9, as the others may fare worse.
_SAMPLE, _RECALL = 100, 0.95
#: Vectors or queries that are handled together, and queries that meet a shard at once.
_BATCH, _ASKING = 256, 1 << 16


def distinct_vectors(rows: DataFrame, copies: int) -> DataFrame:
    """The distinct usable vectors of ``rows`` (vec_id, embedding).

    Returns node (the smallest vec_id that has the vector), vector (doubles) and
    members (the ``copies`` smallest vec_ids). Vectors that are NULL, empty, zero
    or hold a NULL or non-finite number are left out, as are rows without a
    vec_id and vectors of another length than most. Rows that repeat a vec_id
    and vector count once."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (rows.where("vec_id IS NOT NULL")
              .select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
              .where(finite & F.exists("vector", lambda x: x != 0))
              .select("vec_id", F.transform("vector", lambda x: x + F.lit(0.0)).alias("vector")))
    length = usable.agg(F.mode(F.size("vector"), True).alias("n")).select("n").scalar()
    usable = usable.where(F.size("vector") == length)
    # Of many copies only the smallest ids travel on: first within parts, then over all.
    part = Window.partitionBy("vector", F.pmod(F.xxhash64("vec_id"), F.lit(64))).orderBy("vec_id")
    few = usable.withColumn("nth", F.row_number().over(part)).where(F.col("nth") <= copies)
    return (few.groupBy("vector")
            .agg(F.slice(F.array_sort(F.collect_set("vec_id")), 1, copies).alias("members"))
            .select(F.col("members")[0].alias("node"), "vector", "members"))


def neighbour_graph(vectors: DataFrame, degree: int = 16, seed: int = 0) -> DataFrame:
    """shard, node, vector and neighbours (up to ``degree`` nodes of the shard, nearest first).

    ``vectors`` has node and vector."""
    n = vectors.count()
    shards = max(1, min(-(-n // _SHARD), _SHARDS), -(-n // _LARGEST))
    dealt = vectors.select(F.pmod(F.xxhash64("node"), F.lit(shards)).alias("shard"), "node", "vector")

    def link(group: pa.Table) -> pa.Table:
        nodes = group["node"].to_numpy()
        near = _descend(_scaled(_matrix(group["vector"]))[0], degree, np.random.default_rng(seed))
        lists = pa.ListArray.from_arrays(np.arange(len(nodes) + 1, dtype=np.int32) * near.shape[1],
                                         nodes[near].ravel())
        return group.append_column("neighbours", lists)

    return materialize(dealt.groupBy("shard").applyInArrow(
        link, "shard long, node long, vector array<double>, neighbours array<long>"), "neighbour-graph")


def search(queries: DataFrame, graph: DataFrame, width: int = 32, k: int = 11) -> DataFrame:
    """query_id, node and distance of the ``k`` nearest nodes that greedy walks find.

    ``queries`` has query_id, vector and entry (a node to begin at, in its shard). In
    every step a query looks at the neighbours of the nearest nodes that it has not
    looked at, among the ``width`` nearest found; it ends when none is left."""
    parts = -(-queries.count() // _ASKING)
    if not parts:
        return queries.select("query_id", F.col("entry").alias("node"), F.lit(0.0).alias("distance"))
    shards = graph.select(F.col("shard").alias("place")).distinct()
    asking = (queries.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(parts)))
              .crossJoin(F.broadcast(shards)).groupBy("place", "part"))
    asked = graph.withColumn("part", F.explode(F.array(*[F.lit(i).cast("long") for i in range(parts)])))

    def walk(asking: pa.Table, shard: pa.Table) -> pa.Table:
        nodes, ids = shard["node"].to_numpy(), asking["query_id"].to_numpy()
        if not len(ids):
            return pa.table({"query_id": ids, "node": ids, "distance": np.empty(0)})
        order = np.argsort(nodes)

        def places(names: np.ndarray) -> np.ndarray:
            return order[np.minimum(np.searchsorted(nodes, names, sorter=order), len(nodes) - 1)]

        m, x = _matrix(shard["vector"]), _matrix(asking["vector"])
        near = places(shard["neighbours"].combine_chunks().flatten().to_numpy()).reshape(len(nodes), -1)
        found = _walk(m, near, x, places(asking["entry"].to_numpy()), width)
        # Summed in the order of the components, in double precision.
        distance = np.concatenate([np.sqrt(np.cumsum((m[found[i:i + _BATCH]] - x[i:i + _BATCH, None]) ** 2, axis=2)[..., -1])
                                   for i in range(0, len(x), _BATCH)])
        best = np.lexsort((nodes[found], distance))[:, :k]
        return pa.table({"query_id": np.repeat(ids, best.shape[1]),
                         "node": nodes[np.take_along_axis(found, best, 1)].ravel(),
                         "distance": np.take_along_axis(distance, best, 1).ravel()})

    nearest = Window.partitionBy("query_id").orderBy("distance", "node")
    return materialize(
        asking.cogroup(asked.groupBy("shard", "part"))
        .applyInArrow(walk, "query_id long, node long, distance double")
        .withColumn("nth", F.row_number().over(nearest)).where(F.col("nth") <= k).drop("nth"), "search")


def nearest_neighbours(rows: DataFrame, every: int = 100, k: int = 10) -> DataFrame:
    """The ``k`` nearest other rows of each row whose vec_id is divisible by ``every``.

    ``rows`` has vec_id and embedding; see ``distinct_vectors`` for vectors that
    take no part. Returns query_id, rank (from 1), vec_id and score (Euclidean
    distance in double precision); equal scores rank by vec_id. At least nine tenths
    of the true neighbours are found, as measured on a sample of the queries; with
    few vectors all are."""
    vectors = materialize(distinct_vectors(rows, k + 1), "distinct-vectors")
    graph = neighbour_graph(vectors.select("node", "vector"))
    # Every copy of a vector may ask, not only the members that are kept.
    asking = (rows.where(F.col("vec_id") % every == 0).select(
        F.col("vec_id").alias("query_id"), F.transform(
            F.col("embedding").cast("array<double>"), lambda x: x + F.lit(0.0)).alias("vector"))
        .dropDuplicates(["query_id"]).join(vectors.select("vector", F.col("node").alias("entry")), "vector"))
    asking = materialize(asking, "queries")
    truth = materialize(_true_distances(asking, vectors, k), "true-distances")
    sample = materialize(asking.join(truth, "query_id", "left_semi"), "queries")
    width, n = 32, vectors.count()
    while width < n and _recall(search(sample, graph, width, k + 1), truth) < _RECALL:
        width *= 2
    found = search(asking, graph, width, k + 1)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.join(vectors.select("node", "members"), "node")
            .select("query_id", F.explode("members").alias("vec_id"), F.col("distance").alias("score"))
            .where("vec_id != query_id").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def _true_distances(asking: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """query_id and near: the distances of a sample of the queries to their own
    vector and the ``k`` nearest others, from a comparison with all vectors."""
    sample = asking.select("query_id", "vector").orderBy(F.xxhash64("query_id"), "query_id").limit(_SAMPLE).collect()
    ids, asked = [r.query_id for r in sample], np.array([r.vector for r in sample])

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.full((len(ids), k + 1), np.inf)
        for batch in batches if ids else ():
            m = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
            d = np.stack([((m - row) ** 2).sum(axis=1) for row in asked])
            best = np.partition(np.concatenate([best, d], axis=1), k, axis=1)[:, :k + 1]
        yield pa.record_batch([pa.array(np.repeat(np.array(ids, np.int64), k + 1)), pa.array(np.sqrt(best).ravel())],
                              names=["query_id", "distance"])

    return (vectors.select("vector").mapInArrow(nearest, "query_id long, distance double")
            .where(F.col("distance") < float("inf")).groupBy("query_id")
            .agg(F.slice(F.array_sort(F.collect_list("distance")), 1, k + 1).alias("near")))


def _recall(found: DataFrame, truth: DataFrame) -> float:
    """Share of the true neighbours in ``truth`` that ``found`` has, or others as near."""
    near = F.col("distance") <= F.element_at("near", -1) * (1 + 1e-9)
    share = (found.join(truth, "query_id").groupBy("query_id", F.size("near").alias("n"))
             .agg(F.count_if(near).alias("hits"))
             .agg(F.sum(F.least("hits", "n") - 1) / F.nullif(F.sum(F.col("n") - 1), F.lit(0)))).first()[0]
    return 1.0 if share is None else share


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _scaled(m: np.ndarray, *others: np.ndarray) -> list[np.ndarray]:
    """``m`` and ``others`` moved and scaled alike, so that single precision tells near from far."""
    centre = m.mean(axis=0)
    size = np.abs(m - centre).max() or 1.0
    return [((x - centre) / size).astype(np.float32) for x in (m, *others)]


def _descend(m: np.ndarray, degree: int, rng: np.random.Generator) -> np.ndarray:
    """The numbers of up to ``degree`` near rows of each row of ``m``, by NN-descent."""
    n = len(m)
    degree = min(degree, n - 1)
    if not degree:
        return np.empty((n, 0), np.int64)
    half = (m ** 2).sum(axis=1) / 2
    # Different steps from a row lead to different others.
    near = (np.arange(n)[:, None] + rng.choice(n - 1, degree, replace=False) + 1) % n
    reach = half[near] - np.matmul(m[near], m[:, :, None])[:, :, 0]
    changed = 1.0
    while changed > _SETTLED:
        links, before = _both_ways(near, degree // 2), near.copy()
        for i in range(0, n, _BATCH):
            own = np.arange(i, min(n, i + _BATCH))
            met = before[links[own]].reshape(len(own), -1)
            far = half[met] - np.matmul(m[met], m[own, :, None])[:, :, 0]
            far[met == own[:, None]] = np.inf
            near[own], reach[own] = _closest(degree, np.hstack([near[own], met]), np.hstack([reach[own], far]))
        changed = 1 - (near[:, :, None] == before[:, None, :]).any(axis=2).mean()
    return near


def _both_ways(near: np.ndarray, most: int) -> np.ndarray:
    """``near`` and for each row up to ``most`` rows that have it in their lists, those
    first that have it in front; rows with fewer have themselves instead."""
    n, degree = near.shape
    order = np.argsort(near.T.ravel(), kind="stable")
    to, source = near.T.ravel()[order], order % n
    nth = np.arange(len(to)) - np.searchsorted(to, np.arange(n))[to]
    back = np.repeat(np.arange(n)[:, None], most, axis=1)
    back[to[nth < most], nth[nth < most]] = source[nth < most]
    return np.hstack([near, back])


def _closest(k: int, rows: np.ndarray, far: np.ndarray, *more: np.ndarray) -> list[np.ndarray]:
    """The ``k`` nearest different ``rows`` of each line, nearest first, with their other values."""
    order = np.argsort(rows, axis=1, kind="stable")
    values = [np.take_along_axis(v, order, 1) for v in (rows, far, *more)]
    values[1][:, 1:][values[0][:, 1:] == values[0][:, :-1]] = np.inf
    order = np.argpartition(values[1], k - 1, axis=1)[:, :k]
    order = np.take_along_axis(order, np.argsort(np.take_along_axis(values[1], order, 1), axis=1), 1)
    return [np.take_along_axis(v, order, 1) for v in values]


def _walk(m: np.ndarray, near: np.ndarray, asked: np.ndarray, entry: np.ndarray, width: int,
          ahead: int = 4) -> np.ndarray:
    """The numbers of the ``width`` nearest rows of ``m`` that each of ``asked`` finds."""
    m, asked = _scaled(m, asked)
    n = len(m)
    width, half, links = min(width, n), (m ** 2).sum(axis=1) / 2, _both_ways(near, near.shape[1])
    starts = np.random.default_rng(0).permutation(n)[:width]
    out = []
    for i in range(0, len(asked), _BATCH):
        x = asked[i:i + _BATCH]

        def far(rows: np.ndarray, x: np.ndarray) -> np.ndarray:
            return half[rows] - np.matmul(m[rows], x[:, :, None])[:, :, 0]

        rows = np.hstack([np.repeat(starts[None], len(x), axis=0), entry[i:i + _BATCH, None]])
        found = _closest(width, rows, far(rows, x), np.zeros(rows.shape, bool))
        active = np.arange(len(x))
        while len(active):
            rows, distance, seen = (v[active] for v in found)
            nearest = np.argsort(seen, axis=1, kind="stable")[:, :ahead]
            np.put_along_axis(seen, nearest, True, 1)
            met = links[np.take_along_axis(rows, nearest, 1)].reshape(len(active), -1)
            better = _closest(width, np.hstack([rows, met]), np.hstack([distance, far(met, x[active])]),
                              np.hstack([seen, np.zeros(met.shape, bool)]))
            for v, new in zip(found, better, strict=True):
                v[active] = new
            active = active[~better[2].all(axis=1)]
        out.append(found[0])
    return np.concatenate(out)
