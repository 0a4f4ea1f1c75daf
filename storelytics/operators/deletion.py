"""Bulk deletes under the store's foreign keys."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelytics.runtime import materialize
from storelytics.sources.model import ADDRESS_KEYS, CASCADES, FOREIGN_KEYS, PRIMARY_KEYS, UNLINKS

_NODE = ["table_name", "key"]


def _keys(rows: DataFrame, table: str, column: str | None = None) -> DataFrame:
    return rows.select(F.lit(table).alias("table_name"),
                       F.col(column or PRIMARY_KEYS[table]).cast("string").alias("key"))


def deletable(tables: Mapping[str, DataFrame], requested: Mapping[str, DataFrame]) -> DataFrame:
    """Which rows of ``tables`` can go if the ``requested`` ones (table name ->
    rows with its key) are to be deleted.

    With a deleted row go the rows that refer to it through a cascading key. A
    row that stays keeps every row that it refers to, except for keys that are
    set to NULL instead. The result is the largest set of rows that obeys this
    and holds nothing but requested rows and rows that go with a deleted one.

    Returns table_name, key (as text), requested and deleted for every requested
    row and every row that might have gone with one. It is found from the other
    end: rows that nobody wants to delete keep what they refer to, and in each
    round the rows kept so far keep more, until nothing changes. Only references
    to rows in question take part."""
    links = [fk for fk in (*FOREIGN_KEYS, *ADDRESS_KEYS)
             if fk[0] in tables and fk[2] in tables and (fk[0], fk[1]) not in UNLINKS]
    wanted = {table: _keys(rows, table).where("key IS NOT NULL").distinct() for table, rows in requested.items()}
    candidates = {table: rows.withColumn("requested", F.lit(True)) for table, rows in wanted.items()}
    for child, column, parent, _ in links:
        if (child, column) in CASCADES and parent in wanted:  # no cascade starts from another one's children
            gone = wanted[parent].select(F.col("key").alias("parent_key"))
            rows = tables[child].select(PRIMARY_KEYS[child], F.col(column).cast("string").alias("parent_key"))
            along = _keys(rows.join(gone, "parent_key", "left_semi"), child).withColumn("requested", F.lit(False))
            candidates[child] = candidates[child].unionByName(along) if child in candidates else along
    nodes = materialize(reduce(DataFrame.unionByName, candidates.values()).groupBy(*_NODE)
                        .agg(F.max("requested").alias("requested")), "delete-candidates")

    references = reduce(DataFrame.unionByName, [
        tables[child].where(F.col(column).isNotNull()).select(
            F.lit(parent).alias("table_name"), F.col(column).cast("string").alias("key"),
            F.lit(child).alias("child_table"), F.col(PRIMARY_KEYS[child]).cast("string").alias("child_key"),
            F.lit((child, column) in CASCADES).alias("cascades"))
        for child, column, parent, _ in links])
    children = nodes.select(F.col("table_name").alias("child_table"), F.col("key").alias("child_key"),
                            F.col("requested").alias("child_requested"))
    references = materialize(
        references.join(nodes.select(*_NODE), _NODE, "left_semi")
        .join(children, ["child_table", "child_key"], "left"), "delete-references")
    # If the first of two rows stays, so does the second: what a child refers to,
    # and a child that could only go along.
    known = references.where("child_requested IS NOT NULL")
    columns = ["from_table", "from_key", *_NODE]
    edges = materialize(
        known.select("child_table", "child_key", *_NODE).toDF(*columns)
        .unionByName(known.where("cascades AND NOT child_requested")
                     .select(*_NODE, "child_table", "child_key").toDF(*columns)).distinct(), "delete-edges")
    kept = new = materialize(references.where("child_requested IS NULL").select(*_NODE).distinct(), "kept-rows")
    while not new.isEmpty():
        reached = edges.join(new.toDF("from_table", "from_key"), ["from_table", "from_key"], "left_semi")
        new = materialize(reached.select(*_NODE).distinct().join(kept, _NODE, "left_anti"), "kept-rows")
        kept = kept.unionByName(new)
    kept = kept.withColumn("kept", F.lit(True))
    return nodes.join(kept, _NODE, "left").select(*_NODE, "requested", F.col("kept").isNull().alias("deleted"))


def delete_records(tables: Mapping[str, DataFrame], requested: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Delete the ``requested`` rows as far as the foreign keys allow (see ``deletable``).

    Every table is written to ``{out_dir}/{table}`` without its deleted rows and
    links to them, and the keys of requested rows that stay to
    ``{out_dir}/blocked``. Returns one row per table: rows_before, deleted, blocked
    (requested rows that stay) and nulled (links set to NULL)."""
    decided = materialize(deletable(tables, requested), "delete-decisions")
    decided.where("requested AND NOT deleted").select(*_NODE).write.parquet(f"{out_dir}/blocked")
    gone = decided.where("deleted").select(*_NODE)
    reports = []
    for table, rows in tables.items():
        key = PRIMARY_KEYS[table]
        mine = decided.where(F.col("table_name") == table).select(F.col("key").alias("_key"), "requested", "deleted")
        marked = rows.join(mine, rows[key].cast("string") == mine["_key"], "left")
        nulled = F.lit(False)
        for child, column, parent, _ in FOREIGN_KEYS:
            if child == table and (child, column) in UNLINKS:
                targets = gone.where(F.col("table_name") == parent).select(F.col("key").alias(f"_{column}"))
                marked = marked.join(targets, F.col(column).cast("string") == F.col(f"_{column}"), "left")
                nulled = F.col(f"_{column}").isNotNull()
                marked = marked.withColumn(column, F.when(~nulled, F.col(column)))
        stays = ~F.coalesce("deleted", F.lit(False))
        marked.where(stays).select(*rows.columns).write.parquet(f"{out_dir}/{table}")
        reports.append(marked.agg(
            F.count("*").alias("rows_before"), F.count_if(~stays).alias("deleted"),
            F.count_if(stays & F.coalesce("requested", F.lit(False))).alias("blocked"),
            F.count_if(stays & nulled).alias("nulled")).select(F.lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, reports)
