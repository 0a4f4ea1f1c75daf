"""Result tables of streaming jobs: repeated batches, newest rows, increments, compaction."""

from __future__ import annotations

from storelytics.streaming.sinks import (
    append_batch,
    compact,
    create_table,
    every_batch,
    newest,
    newest_sets,
)


def _rows(df):
    return sorted(tuple(r) for r in df.drop("batch_id").collect())


def test_repeated_batches_change_nothing(spark, tmp_path):
    path, anew = str(tmp_path / "t"), str(tmp_path / "new")
    schema = spark.createDataFrame([], "k long, v long").schema
    create_table(spark, path, schema)
    assert spark.read.parquet(path).count() == 0
    batches = [[(1, 10), (2, 20), (None, 5)], [(1, 11), (1, 12)], [(2, 21), (3, 30)]]
    for batch_id, rows in enumerate(batches[:2]):
        append_batch(spark.createDataFrame(rows, schema), batch_id, path)
    append_batch(spark.createDataFrame(batches[1][:1], schema), 1, path)  # a part of a batch that failed
    create_table(spark, path, schema)  # a restart
    assert _rows(newest_sets(spark.read.parquet(path), ["k"]).where("k > 0")) == [(1, 11), (1, 12), (2, 20)]
    compact(spark, path, anew, ["k"], newest_sets)
    append_batch(spark.createDataFrame(batches[2], schema), 2, anew)
    table = spark.read.parquet(anew)
    assert _rows(newest_sets(table, ["k"]).where("k > 0")) == [(1, 11), (1, 12), (2, 21), (3, 30)]
    assert _rows(newest_sets(table, ["k"]).where("k IS NULL")) == [(None, 5)]
    assert [r for r in _rows(newest(table, ["k"]).where("k > 1"))] == [(2, 21), (3, 30)]


def test_increments_count_once(spark, tmp_path):
    path, anew = str(tmp_path / "s"), str(tmp_path / "new")
    schema = "a long, b long, n long"
    for i in (0, 1, 1, 2):
        append_batch(spark.createDataFrame([(1, 2, 1), (2, 1, i)], schema), i, path)
    compact(spark, path, anew, ["a", "b"], every_batch)
    append_batch(spark.createDataFrame([(1, 2, 5)], schema), 3, anew)
    totals = every_batch(spark.read.parquet(anew), ["a", "b"]).groupBy("a", "b").sum("n")
    assert _rows(totals) == [(1, 2, 8), (2, 1, 3)]
