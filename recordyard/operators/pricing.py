"""VAT arithmetic in exact decimals."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The VAT rate applied to catalogue and invoice prices.
VAT_RATE = Decimal("0.21")


def rate() -> Column:
    return F.lit(VAT_RATE).cast("decimal(3,2)")


def with_vat(price: Column) -> Column:
    """price x 1.21, unrounded (four decimals)."""
    return (price * (F.lit(1).cast("decimal(3,2)") + rate())).cast("decimal(38,4)")


def tax(price: Column) -> Column:
    return (price * rate()).cast("decimal(38,4)")


def total_tax(df: DataFrame, price_col: str = "price") -> DataFrame:
    """Sum of the tax alone over non-null prices; zero (not null) for none."""
    return df.agg(F.count(price_col).alias("n_prices"),
                  F.coalesce(F.sum(tax(F.col(price_col))), F.lit(0)).cast("decimal(38,4)").alias("total_vat"))


def invoice_vat(invoices: DataFrame) -> DataFrame:
    """VAT by invoice type: A shows the tax beside the price, B also adds it
    to the price, any other type keeps the price and has no tax."""
    t = F.col("invoice_type")
    p = F.col("price")
    taxed = t.isin("A", "B")
    tx = F.when(taxed, tax(p))
    result = F.when(t == "B", p + tax(p)).otherwise(p).cast("decimal(38,4)")
    return invoices.select("id", "invoice_type", p.alias("original_price"), tx.alias("tax"),
                           result.alias("result_price"))
