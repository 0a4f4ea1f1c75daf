"""The best products by learned factors: right, and without scoring every pair."""

from __future__ import annotations

import numpy as np
import pytest

from storelytics.operators import factors


def made_up_factors(users: int, products: int) -> tuple[np.ndarray, np.ndarray]:
    """Random factors of users and products, of which few products are popular."""
    random = np.random.default_rng(5)
    of_products = random.random((products, 8)) * (1 / (1 + np.arange(products) / 50))[:, None]
    return random.random((users, 8)).astype("float32"), random.permutation(of_products).astype("float32")


@pytest.mark.parametrize(("products", "batch"), [(3000, 10000), (3000, 170), (4, 10000)])
def test_best_products_equal_scoring_all_pairs(spark, monkeypatch, products, batch):
    monkeypatch.setattr(factors, "HEAD", 100)
    users, of_products = made_up_factors(300, products)
    of_products[products // 2:] = of_products[:products // 2]  # equal scores
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        tables = [spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(m)], "id int, features array<float>")
                  .repartition(3) for m in (users, of_products)]
        found = factors.best_products(*tables, k=10).orderBy("user_id", "rank").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    k = min(10, products)
    assert [(r.user_id, r["rank"]) for r in found] == [(u, i + 1) for u in range(300) for i in range(k)]
    assert len({(r.user_id, r.product_id) for r in found}) == len(found)
    scores = users @ of_products.T
    np.testing.assert_allclose([r.score for r in found], -np.sort(-scores, axis=1)[:, :k].ravel(), rtol=1e-5)
    np.testing.assert_allclose([r.score for r in found], [scores[r.user_id, r.product_id] for r in found], rtol=1e-5)


def test_few_pairs_are_scored():
    users, products = made_up_factors(500, 20000)
    products = products[np.argsort(-np.linalg.norm(products, axis=1))]
    floor = np.partition(users @ products[:1000].T, -10)[:, -10]
    scored = sum(scores.size for _, _, scores in factors.promising_scores(users, products, floor))
    assert 0 < scored < 0.05 * len(users) * len(products)


def test_kept_scores_are_bounded_and_right(monkeypatch):
    monkeypatch.setattr(factors, "KEPT", 1000)
    users, products = made_up_factors(50, 2000)
    user, product, score = factors.best_of_block(users, products, np.arange(2000), np.zeros(50, "float32"), 10)
    assert user.tolist() == [u for u in range(50) for _ in range(10)]
    np.testing.assert_allclose(score, -np.sort(-(users @ products.T), axis=1)[:, :10].ravel(), rtol=1e-5)
