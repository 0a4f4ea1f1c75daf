"""Connected components, and jobs that see tables as they are at each call."""

from __future__ import annotations

import shutil
from collections import defaultdict
from pathlib import Path

from storelytics.operators.components import connected_components
from storelytics.operators.graph import purchase_components
from storelytics.plans import analytics, questions


def test_long_paths_and_odd_edges(spark):
    """Paths whose ids rise, fall and jump, with loops and NULL ends."""
    n = 300
    orders = [range(n), range(n, 0, -1), [(k * 97) % n for k in range(n)]]
    edges = [(1000 * p + a, 1000 * p + b) for p, order in enumerate(orders)
             for a, b in zip(list(order), list(order)[1:], strict=False)]
    table = spark.createDataFrame([*edges, (7777, 7777), (None, 5), (6, None)], "src long, dst long")
    members = defaultdict(set)
    for row in connected_components(table, max_rounds=20).collect():
        members[row.component].add(row.node)
    assert members == {min(g): g for g in ({1000 * p + k for k in order} for p, order in enumerate(orders))}


def test_purchase_path_is_one_component(spark):
    """User k buys products 300 - k and 299 - k: one path away from the smallest product."""
    rows = [(k, p) for k in range(300) for p in (300 - k, 299 - k)]
    found = purchase_components(spark.createDataFrame(rows, "user_id long, product_id long"))
    assert found.count() == 601 and {r.component_id for r in found.collect()} == {0}


def test_changed_tables_are_read_again(spark, small_dir, tmp_path):
    folder = tmp_path / "store"
    folder.mkdir()
    for source in Path(small_dir).glob("*.parquet"):
        shutil.copyfile(source, folder / source.name)  # without the modes of read-only data
    before = (questions.order_history(spark, str(folder)).count(),
              analytics.category_paths(spark, str(folder)).count())
    assert all(before)
    for name in ("store_orders", "categories"):
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        table.limit(0).coalesce(1).write.parquet(str(tmp_path / name))
        part = next((tmp_path / name).glob("part-*"))
        shutil.copyfile(part, folder / f"{name}.parquet")
    spark.catalog.refreshByPath(str(folder))
    assert questions.order_history(spark, str(folder)).count() == 0
    assert analytics.category_paths(spark, str(folder)).count() == 0
