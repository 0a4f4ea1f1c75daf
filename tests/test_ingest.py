"""Loads, exports and audits against the SQL statement of their answer and round-trip laws."""

from __future__ import annotations

import pytest

from storelytics.plans import ingest as j
from tests.compare import assert_same_rows, duck_rows, spark_rows

CASES = [
    (j.check_rows, j.CHECK_ROWS_SQL),
    (j.check_unique, j.CHECK_UNIQUE_SQL),
    (j.check_foreign_keys, j.CHECK_FOREIGN_KEYS_SQL),
    (j.check_documents, j.CHECK_DOCUMENTS_SQL),
    (j.catalog_consistency, j.CATALOG_CONSISTENCY_SQL),
    (j.table_row_counts, j.TABLE_ROW_COUNTS_SQL),
    (j.load_store_tables, j.LOAD_STORE_TABLES_SQL),
    (j.load_user_events, j.LOAD_USER_EVENTS_SQL),
    (j.export_store_tables, j.EXPORT_STORE_TABLES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, sf_dir, job, sql):
    actual = spark_rows(job(spark, sf_dir))
    expected = duck_rows(duck, sql)
    assert expected
    assert_same_rows(actual, expected, context=job.__name__)


def test_load_product_catalog_accepts_unique_valid_documents(spark, duck, sf_dir):
    table = j.load_product_catalog(spark, sf_dir)
    got = {r["product_id"]: r["variant_count"] for r in table.collect()}
    valid = duck.execute("""
        SELECT product_id, coalesce(len(variants), 0) FROM product_catalog
        WHERE product_id IS NOT NULL AND category IS NOT NULL AND attributes IS NOT NULL
          AND CASE WHEN json_valid(attributes) THEN json_type(attributes) = 'OBJECT'
              ELSE false END""").fetchall()
    counts = {}
    for pid, _ in valid:
        counts[pid] = counts.get(pid, 0) + 1
    expected = {pid: n for pid, n in valid if counts[pid] == 1}
    assert got == expected
    assert table.schema["attributes"].dataType.typeName() == "variant"
    # A second load gives the same table.
    assert sorted(map(tuple, j.load_product_catalog(spark, sf_dir)
                      .select("product_id", "variant_count").collect())) == \
        sorted(expected.items())
