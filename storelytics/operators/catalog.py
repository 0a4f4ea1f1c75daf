"""Product and catalog-document questions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelytics.functions.columns import attach_one_row, matches_ci_ai


def categories_named(categories: DataFrame, category: str) -> DataFrame:
    """Ids of categories whose name equals ``category`` ignoring case and accents."""
    return categories.filter(matches_ci_ai("category_name", category)).select("category_id")


def products_in_category(products: DataFrame, categories: DataFrame,
                         category: str = "fashion") -> DataFrame:
    """Id, name, price, stock and description of the products directly in a
    category (children of it are not included)."""
    return (products.join(categories_named(categories, category), "category_id", "left_semi")
            .select("product_id", "product_name", "base_price", "stock_quantity", "description"))


def low_stock(products: DataFrame, categories: DataFrame, threshold: int = 5) -> DataFrame:
    """Products with stock below ``threshold`` and a known category, lowest first."""
    return (products.filter(F.col("stock_quantity") < threshold)
            .join(categories.select("category_id", "category_name"), "category_id")
            .select("product_id", "product_name", "category_name", "stock_quantity")
            .orderBy("stock_quantity", "product_id"))


def parsed_attributes(attributes: Column | str) -> Column:
    """The attributes text parsed to a VARIANT when it is a JSON object, else NULL."""
    v = F.try_parse_json(F.col(attributes) if isinstance(attributes, str) else attributes)
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), v)


def string_attribute(parsed: Column, key: str) -> Column:
    """A top-level attribute as text when its value is a JSON string, else NULL."""
    path = f"$.{key}"
    sub = F.try_variant_get(parsed, path, "variant")
    return F.when(F.schema_of_variant(sub) == "STRING",
                  F.try_variant_get(parsed, path, "string"))


def catalog_attributes(catalog: DataFrame, category: str = "fashion",
                       keys: Sequence[str] = ("size", "color", "material")) -> DataFrame:
    """Chosen top-level attribute values and the variants of a category's
    documents; a missing or non-string attribute is NULL."""
    docs = catalog.filter(F.col("category") == category)
    parsed = parsed_attributes("attributes")
    out = docs.select("product_id", *[string_attribute(parsed, k).alias(k) for k in keys],
                      "variants")
    return attach_one_row(out, docs.agg(F.count(F.lit(1)).alias("match_count")))


def products_with_attributes(products: DataFrame, categories: DataFrame, catalog: DataFrame,
                             category: str = "fashion",
                             keys: Sequence[str] = ("material", "style")) -> DataFrame:
    """A category's products merged with their documents' attributes; products
    without a valid document keep NULL attributes, and a product with two valid
    documents gets a row for each."""
    parsed = parsed_attributes("attributes")
    docs = (catalog.filter(F.col("product_id").isNotNull())
            .select("product_id", parsed.alias("attrs"))
            .filter(F.col("attrs").isNotNull())
            .select("product_id", *[string_attribute(F.col("attrs"), k).alias(k) for k in keys]))
    core = products_in_category(products, categories, category)
    return (core.join(docs, "product_id", "left")
            .select("product_id", "product_name", "base_price", "stock_quantity", *keys))


def variant_filter(colors: Sequence[str], sizes: Sequence[str]) -> Column:
    """True when any variant has a listed colour or any has a listed size
    (exact, case-sensitive); never true for NULL or empty variants."""
    return F.coalesce(
        F.exists("variants", lambda v: v["color"].isin(list(colors)) | v["size"].isin(list(sizes))),
        F.lit(False))


def catalog_by_variant(catalog: DataFrame, category: str = "fashion",
                       colors: Sequence[str] = ("blue", "aqua-blue"),
                       sizes: Sequence[str] = ("L",)) -> DataFrame:
    """Documents of a category with a variant in a listed colour or size, one
    row per document with its whole variants array and attribute text."""
    hits = catalog.filter((F.col("category") == category) & variant_filter(colors, sizes))
    out = hits.select("product_id", "variants", "attributes")
    return attach_one_row(out, hits.agg(F.count(F.lit(1)).alias("match_count")))


def products_by_variant(products: DataFrame, categories: DataFrame, catalog: DataFrame,
                        category: str = "fashion",
                        colors: Sequence[str] = ("blue", "aqua-blue"),
                        sizes: Sequence[str] = ("L",)) -> DataFrame:
    """Id, name and price of a category's products whose documents pass the
    variant filter; one row per product however many documents qualify."""
    hits = (catalog.filter((F.col("category") == category) & variant_filter(colors, sizes))
            .select("product_id"))
    return (products_in_category(products, categories, category)
            .join(hits, "product_id", "left_semi")
            .select("product_id", "product_name", "base_price"))
