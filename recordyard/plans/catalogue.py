"""Product catalogue: listings, lookups, pricing, checks and exports."""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordyard.functions import rules
from recordyard.functions.ids import consecutive_ids
from recordyard.operators import pricing, reads
from recordyard.session import run_folder
from recordyard.sources.files import write_json_records
from recordyard.sources.tables import load

PRODUCT_COLS = ["id", "title", "price", "stock"]


def _products(spark, tables_dir):
    return load(spark, tables_dir, "products")


def products_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue in insertion (id) order with a gap-free 1-based position."""
    out = consecutive_ids(_products(spark, tables_dir), "id", "position")
    return out.select("position", *PRODUCT_COLS).orderBy("id")


PRODUCTS_ALL_SQL = "SELECT row_number() OVER (ORDER BY id) AS position, * FROM products ORDER BY id"

def product_id_batch(products: DataFrame) -> DataFrame:
    """A batch of ids to look up, built from the catalogue itself so that it
    grows with it: every stored id, each asked for twice, plus 0 (a valid
    id), the first id above the largest, and a null, which must match
    nothing."""
    ids = products.select(F.col("id").alias("requested_id"))
    edges = products.agg(F.array(F.lit(0).cast("bigint"), (F.max("id") + 1).cast("bigint"),
                                 F.lit(None).cast("bigint")).alias("_e"))
    return ids.unionByName(ids).unionByName(edges.select(F.explode("_e").alias("requested_id")))


def products_by_id(spark: SparkSession, tables_dir: str, ids: Iterable | DataFrame | None = None) -> DataFrame:
    """Products whose id is among ``ids`` (a list, or a DataFrame whose first
    column holds the ids); by default the batch of :func:`product_id_batch`."""
    products = _products(spark, tables_dir)
    return reads.lookup(products, "id", product_id_batch(products) if ids is None else ids)


PRODUCTS_BY_ID_SQL = """
SELECT * FROM products
WHERE id IN (SELECT id FROM products UNION ALL SELECT 0 UNION ALL SELECT max(id) + 1 FROM products)"""


def products_by_name(spark: SparkSession, tables_dir: str, s: str = "Tv") -> DataFrame:
    """Products whose title contains ``s`` exactly ('Tv' does not find 'TV')."""
    return reads.contains_text(_products(spark, tables_dir), "title", s)


PRODUCTS_BY_NAME_SQL = "SELECT * FROM products WHERE contains(title, 'Tv')"


def products_by_price(spark: SparkSession, tables_dir: str, lo=Decimal("3000"), hi=Decimal("6000")) -> DataFrame:
    """Products priced within [lo, hi]; null prices never match."""
    return reads.between_inclusive(_products(spark, tables_dir), "price", lo, hi)


PRODUCTS_BY_PRICE_SQL = "SELECT * FROM products WHERE price >= 3000 AND price <= 6000"


def override_fields(spark: SparkSession, tables_dir: str, overrides: dict | None = None) -> DataFrame:
    """Each product as it is and as a copy with some fields replaced
    (stock set to 0 unless other overrides are given)."""
    overrides = {"stock": 0} if overrides is None else overrides
    return reads.with_overrides(_products(spark, tables_dir), "id", PRODUCT_COLS, overrides)


OVERRIDE_FIELDS_SQL = """
SELECT id, {'id': id, 'title': title, 'price': price, 'stock': stock} AS original,
       {'id': id, 'title': title, 'price': price, 'stock': CAST(0 AS BIGINT)} AS copy
FROM products"""


PRODUCT_LABELS = {"title": "Product name", "price": "Unit price"}


def project_fields(spark: SparkSession, tables_dir: str, names: dict[str, str] | None = None) -> DataFrame:
    """The catalogue's ids and some of its fields under other names, which may
    hold spaces. Only the chosen columns are read."""
    names = PRODUCT_LABELS if names is None else names
    return _products(spark, tables_dir).select("id", *(F.col(old).alias(new) for old, new in names.items()))


PROJECT_FIELDS_SQL = 'SELECT id, title AS "Product name", price AS "Unit price" FROM products'


def price_with_vat(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _products(spark, tables_dir)
    return p.select("id", "price", pricing.with_vat(F.col("price")).alias("price_with_vat"))


PRICE_WITH_VAT_SQL = "SELECT id, price, CAST(price * 1.21 AS DECIMAL(38,4)) AS price_with_vat FROM products"


def vat_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tax alone summed over the catalogue's prices."""
    return pricing.total_tax(_products(spark, tables_dir))


VAT_TOTAL_SQL = """SELECT count(price) AS n_prices,
  CAST(coalesce(sum(price * 0.21), 0) AS DECIMAL(38,4)) AS total_vat FROM products"""


def validate_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored catalogue rows against the product creation rules."""
    err = rules.product_error(F.col("title"), F.col("price"), F.col("stock"))
    return _products(spark, tables_dir).select("id", err.alias("error_code"), err.isNull().alias("ok"))


# UTF-16 length in SQL: code points plus one more for each character outside
# the basic multilingual plane.
VALIDATE_PRODUCT_SQL = """
SELECT id, code AS error_code, code IS NULL AS ok FROM (
  SELECT id, CASE
    WHEN title IS NULL OR length(title) + length(regexp_replace(title, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) < 4
      THEN 'title.invalid'
    WHEN price IS NULL OR NOT price > 0 THEN 'price.invalid'
    WHEN stock IS NULL OR NOT stock > 0 THEN 'stock.invalid' END AS code
  FROM products)"""


def build_json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product serialised as one JSON object, null fields kept."""
    p = _products(spark, tables_dir)
    return p.select("id", F.to_json(F.struct(*PRODUCT_COLS), {"ignoreNullFields": "false"}).alias("json"))


def catalogue_with_vat(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _products(spark, tables_dir)
    return p.select(*PRODUCT_COLS, pricing.with_vat(F.col("price")).alias("price_with_vat"))


def catalogue_with_vat_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the VAT-inclusive catalogue as JSON records (nulls kept) and
    return the records read back from the folder."""
    out_dir = out_dir or run_folder(spark, "catalogue_with_vat_export")
    df = catalogue_with_vat(spark, tables_dir)
    return write_json_records(df, out_dir)


CATALOGUE_WITH_VAT_EXPORT_SQL = """
SELECT id, title, price, stock, CAST(price * 1.21 AS DECIMAL(38,4)) AS price_with_vat FROM products"""
