"""Data-quality audits: the store schema's declared rules, checked on files.

Parquet files enforce no constraints, so each declared rule becomes an audit
that returns the violating rows or keys. Every audit is one pass per table
(rules are evaluated together into an array of failed rule names), or one
aggregation or anti-join per key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelytics.operators.catalog import parsed_attributes
from storelytics.sources.model import (
    AUDIT_NOT_NULL,
    DOMAINS,
    EXACT_LENGTHS,
    FOREIGN_KEYS,
    MAX_LENGTHS,
    POSITIVE_QUANTITY_TABLES,
    PRIMARY_KEYS,
)


def row_rules(table: str, columns: list[str],
              not_null: Mapping[str, tuple[str, ...]] = AUDIT_NOT_NULL,
              lengths: bool = True) -> list[tuple[str, Column]]:
    """(rule name, failure condition) pairs for one table. A NULL value passes
    every rule except not_null."""
    rules: list[tuple[str, Column]] = []
    for (t, col), values in DOMAINS.items():
        if t == table and col in columns:
            rules.append((f"domain:{col}", F.col(col).isNotNull() & ~F.col(col).isin(list(values))))
    if table in POSITIVE_QUANTITY_TABLES and "quantity" in columns:
        rules.append(("positive:quantity", F.col("quantity").isNotNull() & (F.col("quantity") <= 0)))
    if lengths:
        for (t, col), limit in MAX_LENGTHS.items():
            if t == table and col in columns:
                rules.append((f"length:{col}", F.char_length(col) > limit))
        for (t, col), size in EXACT_LENGTHS.items():
            if t == table and col in columns:
                rules.append((f"length:{col}", F.char_length(col) != size))
    for col in not_null.get(table, ()):
        if col in columns:
            rules.append((f"not_null:{col}", F.col(col).isNull()))
    return rules


def failed_rules(rules: list[tuple[str, Column]]) -> Column:
    """Sorted array of the names of the rules a row fails (empty if none)."""
    if not rules:
        return F.array().cast("array<string>")
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]
    return F.array_sort(F.array_compact(F.array(*flags)))


def check_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per input row failing any rule: table_name, row_key (first
    column as text) and the sorted failed rule names."""
    parts = []
    for name, df in tables.items():
        rules = row_rules(name, df.columns)
        if not rules:
            continue
        parts.append(df.select(F.lit(name).alias("table_name"),
                               F.col(df.columns[0]).cast("string").alias("row_key"),
                               failed_rules(rules).alias("failed_rules"))
                     .filter(F.size("failed_rules") > 0))
    return _union(parts, "table_name string, row_key string, failed_rules array<string>",
                  tables)


UNIQUE_KEYS_EXTRA = (("users", "username"), ("users", "email"), ("categories", "category_name"))


def check_unique(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Key values held by more than one row (NULLs ignored): each table's first
    column, plus the declared unique columns."""
    keys = [(name, df.columns[0]) for name, df in tables.items()]
    keys += [(t, c) for t, c in UNIQUE_KEYS_EXTRA if t in tables]
    parts = []
    for name, col in keys:
        df = tables[name]
        parts.append(df.filter(F.col(col).isNotNull()).groupBy(col)
                     .agg(F.count(F.lit(1)).alias("occurrences"))
                     .filter(F.col("occurrences") > 1)
                     .select(F.lit(name).alias("table_name"), F.lit(col).alias("key_column"),
                             F.col(col).cast("string").alias("key_value"),
                             F.col("occurrences").cast("bigint").alias("occurrences")))
    return _union(parts, "table_name string, key_column string, key_value string, "
                         "occurrences bigint", tables)


def check_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Orphan references for every declared foreign key (NULL passes): one row
    per (child table, column, value) with the number of child rows holding it.
    Child rows are counted per key before the keys are looked up among the
    parent's, so no raw rows are shuffled."""
    parts = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        if child not in tables or parent not in tables:
            continue
        parents = tables[parent].select(F.col(pcol).alias("__k")).distinct()
        refs = (tables[child].filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("__k"))
                .agg(F.count(F.lit(1)).cast("bigint").alias("orphan_rows")))
        parts.append(refs.join(parents, "__k", "left_anti")
                     .select(F.lit(child).alias("child_table"), F.lit(col).alias("fk_column"),
                             F.col("__k").cast("string").alias("orphan_value"), "orphan_rows"))
    return _union(parts, "child_table string, fk_column string, orphan_value string, "
                         "orphan_rows bigint", tables)


def document_rules() -> list[tuple[str, Column]]:
    """Envelope rules of a product document."""
    attrs_ok = parsed_attributes("attributes").isNotNull()
    return [
        ("required:product_id", F.col("product_id").isNull()),
        ("required:category", F.col("category").isNull()),
        ("required:attributes", F.col("attributes").isNull()),
        ("type:attributes", F.col("attributes").isNotNull() & ~attrs_ok),
    ]


def check_documents(catalog: DataFrame) -> DataFrame:
    """One row per product document failing an envelope rule, with the sorted
    names of the rules it fails."""
    return (catalog.select("product_id", failed_rules(document_rules()).alias("failed_rules"))
            .filter(F.size("failed_rules") > 0))


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of every table as stored, repeated rows included."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("cnt"))
             .select(F.lit(name).alias("tbl"), "cnt") for name, df in tables.items()]
    return _union(parts, "tbl string, cnt bigint", tables)


def cascade_delete_users(users: DataFrame, sessions: DataFrame, blockers: Mapping[str, DataFrame],
                         delete_keys: DataFrame) -> dict[str, DataFrame]:
    """Apply a bulk delete of users under the schema's referential actions.

    A requested user still referenced by any ``blockers`` table (carts, orders,
    returns: restrict) stays and is reported as blocked; the others are
    deleted. Their sessions are deleted (cascade), and surviving sessions whose
    restored_from_session_id named a deleted session get NULL there (set null).
    Returns the new ``users`` and ``sessions``, the ``blocked`` keys and the
    ``removed_sessions``."""
    requested = delete_keys.select("user_id").distinct()
    referenced = None
    for df in blockers.values():
        ids = df.filter(F.col("user_id").isNotNull()).select("user_id").distinct()
        referenced = ids if referenced is None else referenced.unionByName(ids)
    blocked = requested.join(referenced.distinct(), "user_id", "left_semi")
    doomed = requested.join(blocked, "user_id", "left_anti")
    new_users = users.join(doomed, "user_id", "left_anti")
    removed = sessions.join(doomed, "user_id", "left_semi").select(
        F.col("session_id").alias("removed_id"))
    kept = sessions.join(doomed, "user_id", "left_anti")
    relinked = kept.join(removed, kept["restored_from_session_id"] == removed["removed_id"], "left")
    new_sessions = relinked.select(
        *[F.when(F.col("removed_id").isNotNull(), F.lit(None).cast("string"))
          .otherwise(F.col(c)).alias(c) if c == "restored_from_session_id" else F.col(c)
          for c in sessions.columns],
        F.col("removed_id").isNotNull().alias("__nulled"))
    return {"users": new_users, "sessions": new_sessions, "blocked": blocked,
            "removed_sessions": removed}


def _union(parts: list[DataFrame], ddl: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    if not parts:
        spark = next(iter(tables.values())).sparkSession
        return spark.createDataFrame([], ddl)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = ["PRIMARY_KEYS", "check_documents", "check_foreign_keys", "check_rows",
           "check_unique", "cascade_delete_users", "failed_rules", "row_rules",
           "table_row_counts"]


def catalog_consistency(products: DataFrame, categories: DataFrame,
                        catalog: DataFrame) -> DataFrame:
    """Products and documents that do not agree, with the names of their issues.

    no_document: a product without a document; no_product: a document whose
    product does not exist (documents without a product_id are one such row);
    several_documents: more than one document; category_differs: a document
    with another category than its product."""
    owned = (products.join(categories.select("category_id", "category_name"), "category_id", "left")
             .select("product_id", F.struct("category_name").alias("product")))
    documents = catalog.groupBy("product_id", "category").agg(F.count("*").alias("n"))
    differs = F.col("product").isNotNull() & F.col("n").isNotNull() & ~F.col("category").eqNullSafe(
        F.col("product.category_name"))
    per_product = (owned.join(documents, "product_id", "full").groupBy("product_id")
                   .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("documents"),
                        F.max(F.col("product").isNotNull()).alias("known"),
                        F.max(differs).alias("differs")))
    issues = F.array_compact(F.array(
        F.when(F.col("differs"), "category_differs"),
        F.when(F.col("documents") == 0, "no_document"),
        F.when(~F.col("known"), "no_product"),
        F.when((F.col("documents") > 1) & F.col("product_id").isNotNull(), "several_documents")))
    return (per_product.select("product_id", F.col("documents").cast("bigint"), issues.alias("issues"))
            .filter(F.size("issues") > 0))
