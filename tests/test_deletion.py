"""Bulk deletes against a walk over single rows."""

from __future__ import annotations

import random

import pytest

from storelytics.operators import deletion
from storelytics.sources.model import ADDRESS_KEYS, CASCADES, FOREIGN_KEYS, PRIMARY_KEYS, UNLINKS, schema


def walk(tables, requested):
    """The report of a delete, found by dropping one impossible delete after the other.

    ``tables``: lists of dicts; ``requested``: sets of keys."""
    links = [fk for fk in (*FOREIGN_KEYS, *ADDRESS_KEYS) if fk[0] in tables and fk[2] in tables]
    ids = {t: [r[PRIMARY_KEYS[t]] for r in rows] for t, rows in tables.items()}
    gone = {t: set(requested.get(t, ())) & set(ids[t]) for t in tables}
    for child, column, parent, _ in links:
        if (child, column) in CASCADES:
            gone[child] |= {r[PRIMARY_KEYS[child]] for r in tables[child] if r[column] in gone[parent]}
    changed = True
    while changed:
        changed = False
        for child, column, parent, _ in links:
            if (child, column) in UNLINKS:
                continue
            for row in tables[child]:
                key, target = row[PRIMARY_KEYS[child]], row[column]
                if key not in gone[child] and target in gone[parent]:
                    gone[parent].remove(target)
                    changed = True
        for t, keys in gone.items():
            for key in keys - set(requested.get(t, ())):
                if not any(r[c] in gone[p] for child, c, p, _ in links if child == t and (t, c) in CASCADES
                           for r in tables[t] if r[PRIMARY_KEYS[t]] == key):
                    gone[t] = gone[t] - {key}
                    changed = True
    return {t: (len(rows), sum(i in gone[t] for i in ids[t]),
                sum(i in requested.get(t, ()) and i not in gone[t] for i in ids[t]),
                sum(r[c] in gone[p] for child, c, p, _ in links if child == t and (t, c) in UNLINKS
                    for r in rows if r[PRIMARY_KEYS[t]] not in gone[t]))
            for t, rows in tables.items()}


@pytest.mark.parametrize("seed", range(3))
def test_deletes_as_much_as_keys_allow(spark, tmp_path, seed):
    rng = random.Random(seed)
    names = ("categories", "users", "addresses", "products", "sessions", "carts", "cart_items", "store_orders",
             "order_items", "payments", "return_lines")
    links = {(child, column): parent for child, column, parent, _ in (*FOREIGN_KEYS, *ADDRESS_KEYS)}
    tables, requested = {}, {}
    for t in names:
        key = PRIMARY_KEYS[t]
        tables[t] = []
        for n in range(12):
            row = dict.fromkeys(schema(t).names) | {key: str(n) if t == "sessions" else n}
            for (child, column), parent in links.items():
                if child == t and rng.random() < 0.5:
                    target = rng.randrange(15)  # some rows do not exist
                    row[column] = str(target) if parent == "sessions" else target
            tables[t].append(row)
        requested[t] = {r[key] for r in tables[t] if rng.random() < 0.85}
    tables["cart_items"] += tables["cart_items"][:3]  # repeated rows
    frames = {t: spark.createDataFrame([tuple(r.values()) for r in rows], schema(t)) for t, rows in tables.items()}
    wanted = {t: frames[t].where(frames[t][PRIMARY_KEYS[t]].isin(list(keys))) for t, keys in requested.items() if keys}
    report = deletion.delete_records(frames, wanted, str(tmp_path / "out")).collect()
    expected = walk(tables, requested)
    assert {r.table_name: tuple(r)[1:] for r in report} == expected
    assert all(sum(e[k] for e in expected.values()) for k in (1, 2))
    for t in names:
        assert spark.read.parquet(str(tmp_path / "out" / t)).count() == expected[t][0] - expected[t][1]
    assert spark.read.parquet(str(tmp_path / "out" / "blocked")).count() <= sum(e[2] for e in expected.values())
