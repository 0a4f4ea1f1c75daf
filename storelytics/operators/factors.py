"""The best products of every user from factors that a recommendation model learned."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelytics.runtime import materialize

#: Products that share one upper bound of their scores.
GROUP = 64
#: Products with the longest vectors, from which each user's first k scores come.
HEAD = 4096
#: Scores that a task keeps before it drops those outside a user's best k.
KEPT = 1 << 20


def squared_length() -> Column:
    return F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x)


def factor_blocks(factors: DataFrame) -> DataFrame:
    """Factors (id, features) as few rows: many ids, and their vectors end to end.
    Within a partition longer vectors come first, so that neighbours score alike."""
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = batch.column(0), batch.column(1).flatten()
                yield pa.record_batch([pa.ListArray.from_arrays([0, len(c)], c) for c in columns],
                                      names=["ids", "vectors"])

    return (factors.select("id", "features").sortWithinPartitions(squared_length().desc())
            .mapInArrow(blocks, "ids array<int>, vectors array<float>"))


def vectors(values: pa.ListScalar, count: int) -> np.ndarray:
    return values.values.to_numpy().reshape(count, -1)


def promising_scores(users: np.ndarray, products: np.ndarray,
                     floor: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Scores by groups of products: positions of users, the group's first product, and
    a score for each of these users and products.

    No factor is negative, so a user's product with the largest value of each factor in
    a group is at least the user's best score there. Users whose ``floor`` is higher are
    left out. ``floor`` may rise between groups."""
    for first in range(0, len(products), GROUP):
        group = products[first:first + GROUP]
        # Bounds and scores are rounded differently, by far less than this.
        near = np.flatnonzero(users @ group.max(axis=0) * np.float32(1.00001) >= floor)
        if len(near):
            yield near, first, users[near] @ group.T


def best_of_block(users: np.ndarray, products: np.ndarray, ids: np.ndarray, floor: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of users, product ids and scores: each user's best k that reach ``floor``."""
    def best(parts: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        user, product, score = (np.concatenate(column) for column in zip(*parts, strict=True))
        order = np.lexsort((product, -score, user))
        user, product, score = user[order], product[order], score[order]
        rank = np.arange(len(user)) - np.searchsorted(user, user)
        last = rank == k - 1
        floor[user[last]] = np.maximum(floor[user[last]], score[last])
        return user[rank < k], product[rank < k], score[rank < k]

    floor = floor.copy()
    parts, size = [(np.empty(0, np.int64), np.empty(0, ids.dtype), np.empty(0, np.float32))], 0
    for near, first, scores in promising_scores(users, products, floor):
        row, column = np.nonzero(scores >= floor[near, None])
        parts.append((near[row], ids[first + column], scores[row, column]))
        size += len(row)
        if size > KEPT:
            parts, size = [best(parts)], 0
    return best(parts)


def best_products(user_factors: DataFrame, product_factors: DataFrame, k: int) -> DataFrame:
    """The k products with the highest scores (dot products of factors that are not
    negative) for every user: user_id, rank, product_id, score; equal scores by product.

    The result is that of scoring all pairs, but few are scored. The products with the
    longest vectors give each user a k-th best score; of the others, only groups that
    can reach it are scored."""
    def with_floor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, of_users, head_ids, of_head in zip(*batch.columns, strict=True):
                users, head = vectors(of_users, len(ids)), vectors(of_head, len(head_ids))
                floor = np.zeros(len(users), np.float32)
                for i in range(0, len(users) if len(head) >= k else 0, 1000):
                    floor[i:i + 1000] = np.partition(users[i:i + 1000] @ head.T, -k)[:, -k]
                yield pa.record_batch([pa.ListArray.from_arrays([0, len(c)], c) for c in (
                    ids.values, of_users.values, pa.array(floor * np.float32(0.99999)))],
                    names=["users", "of_users", "floor"])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, of_users, floor, product_ids, of_products in zip(*batch.columns, strict=True):
                user, product, score = best_of_block(
                    vectors(of_users, len(ids)), vectors(of_products, len(product_ids)),
                    product_ids.values.to_numpy(), floor.values.to_numpy(), k)
                yield pa.record_batch([ids.values.to_numpy()[user], product, score],
                                      names=["user_id", "product_id", "score"])

    products = materialize(factor_blocks(product_factors), "product_factors")
    head = (factor_blocks(product_factors.orderBy(squared_length().desc(), "id").limit(HEAD))
            .agg(F.first("ids").alias("head"), F.first("vectors").alias("of_head")).filter("head IS NOT NULL"))
    users = materialize(
        factor_blocks(user_factors).crossJoin(F.broadcast(head))
        .mapInArrow(with_floor, "users array<int>, of_users array<float>, floor array<float>"), "user_factors")
    found = users.crossJoin(products).mapInArrow(scored, "user_id int, product_id int, score float")
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("user_id", "rank", "product_id", "score"))
