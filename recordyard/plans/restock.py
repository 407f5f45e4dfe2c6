"""What stores should buy after sales that they had to refuse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordyard.operators import inventory as inv
from recordyard.plans.inventory import ledger_run, store_log
from recordyard.session import run_folder
from recordyard.sources.tables import load


def cheapest_offers(wanted: DataFrame, offers: DataFrame) -> DataFrame:
    """For every distinct (``name``, ``qty``) of ``wanted``, the ``offer`` of that
    name with the lowest price, then ``seq``, whose stock is open (null) or
    suffices; null if there is none.

    Offers and wishes of a name are put in one order by falling stock. The best
    offer up to a wish is then a running minimum, so they are never paired.
    """
    price = F.struct(F.col("price").isNull().alias("unpriced"), "price", "seq", "supplier_id")
    stocked = (offers.groupBy("name", "stock").agg(F.min(price).alias("offer"))
               .select("name", F.col("stock").alias("qty"), F.col("stock").isNull().alias("open"), "offer", F.lit(0).alias("wish")))
    wishes = wanted.select("name", "qty").distinct().withColumns({"open": F.lit(False), "wish": F.lit(1)})
    falling = (Window.partitionBy("name").orderBy(F.desc("open"), F.desc("qty"), "wish")
               .rowsBetween(Window.unboundedPreceding, 0))
    return (stocked.unionByName(wishes, allowMissingColumns=True).filter("name is not null")
            .withColumn("offer", F.min("offer").over(falling)).filter("wish = 1").select("name", "qty", "offer"))


def plan_restock(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per store and item, the quantity that it could not sell for lack of stock,
    with the cheapest supplier able to deliver it and whether the store's closing
    cash would pay for it. Every row is judged alone."""
    replay = ledger_run(spark, tables_dir, out_dir or run_folder(spark, "plan_restock"))
    refused = replay.filter("kind = 'op' and op = 'sell' and outcome = 'insufficient_stock'").select("seq", "name")
    sales = store_log(spark, tables_dir, "sell").filter("qty > 0").select("seq", "store_id", "item_id", "qty")
    missed = (sales.join(refused, "seq").groupBy("store_id", "item_id")
              .agg(F.max_by("name", "seq").alias("name"), F.sum("qty").alias("qty")))
    catalogue = inv.first_per_key(load(spark, tables_dir, "supplier_items"), ["supplier_id", "item_id"], "seq",
                                  ["name", "price", "stock"])
    cash = replay.filter("kind = 'cash'").select("store_id", F.col("cash_after").alias("cash"))
    cost = (F.col("offer.price") * F.col("qty")).cast("decimal(38,2)")
    return (missed.join(cheapest_offers(missed, catalogue), ["name", "qty"], "left").join(cash, "store_id", "left")
            .select("store_id", "item_id", "name", F.col("qty").alias("missed_qty"), F.col("offer.seq").alias("offer_seq"),
                    F.col("offer.supplier_id").alias("supplier_id"), F.col("offer.price").alias("unit_price"),
                    cost.alias("cost"), (cost <= F.col("cash")).alias("affordable")))
