"""Store and supplier jobs: lookups, lot edits and ordered replays.

Operation logs may hold retried deliveries (identical rows with one seq);
every job applies each seq once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordyard.functions.text import decimal_text, text_or_null, utc_day
from recordyard.operators import aggregates, busy_stores, folds
from recordyard.operators import inventory as inv
from recordyard.session import run_folder
from recordyard.sources.files import read_text_lines, write_text_lines
from recordyard.sources.tables import distinct_records, load

LOT_FIELDS = ["item_id", "name", "description", "price", "stock", "margin"]


def store_log(spark: SparkSession, tables_dir: str, *ops: str) -> DataFrame:
    """The log's operations, each once; all of them or only those named."""
    df = load(spark, tables_dir, "store_ops")
    if ops:
        df = df.filter(F.col("op").isin(*ops))
    return distinct_records(df, "store_ops")


# -- lookups -----------------------------------------------------------------

def store_item_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each operation, the store's first opening lot of the item, or nulls."""
    lots = load(spark, tables_dir, "store_items")
    first = inv.first_per_key(lots, ["store_id", "item_id"], "seq", ["name", "price", "stock", "margin"])
    ops = store_log(spark, tables_dir).select("seq", "store_id", "item_id")
    return (ops.join(first.withColumnRenamed("seq", "lot_seq"), ["store_id", "item_id"], "left")
            .select("seq", "store_id", "item_id", "lot_seq", "name", "price", "stock", "margin"))


STORE_ITEM_LOOKUP_SQL = """
WITH first AS (SELECT store_id, item_id, arg_min_null(seq, seq) AS lot_seq, arg_min_null(name, seq) AS name,
                      arg_min_null(price, seq) AS price, arg_min_null(stock, seq) AS stock, arg_min_null(margin, seq) AS margin
               FROM store_items GROUP BY store_id, item_id)
SELECT o.seq, o.store_id, o.item_id, f.lot_seq, f.name, f.price, f.stock, f.margin
FROM (SELECT DISTINCT seq, store_id, item_id FROM store_ops) o
LEFT JOIN first f ON o.store_id = f.store_id AND o.item_id = f.item_id"""


def _first_entries(spark, tables_dir):
    entries = load(spark, tables_dir, "supplier_items")
    return inv.first_per_key(entries, ["supplier_id", "item_id"], "seq", ["name", "price", "stock"])


def supplier_item_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each supplier order, the supplier's first catalogue entry of the item."""
    orders = load(spark, tables_dir, "supplier_orders").select("seq", "supplier_id", "item_id")
    first = _first_entries(spark, tables_dir).withColumnRenamed("seq", "entry_seq")
    return (orders.join(first, ["supplier_id", "item_id"], "left")
            .select("seq", "supplier_id", "item_id", "entry_seq", "name", "price", "stock"))


SUPPLIER_ITEM_LOOKUP_SQL = """
WITH first AS (SELECT supplier_id, item_id, min(seq) AS entry_seq, arg_min_null(name, seq) AS name,
                      arg_min_null(price, seq) AS price, arg_min_null(stock, seq) AS stock
               FROM supplier_items GROUP BY supplier_id, item_id)
SELECT o.seq, o.supplier_id, o.item_id, f.entry_seq, f.name, f.price, f.stock
FROM supplier_orders o LEFT JOIN first f ON o.supplier_id = f.supplier_id AND o.item_id = f.item_id"""


def supplier_quote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price x quantity from the first catalogue entry, stock ignored."""
    orders = load(spark, tables_dir, "supplier_orders")
    first = _first_entries(spark, tables_dir)
    q = orders.join(first.select("supplier_id", "item_id", F.col("name").alias("item_name"),
                                 F.col("price").alias("unit_price")), ["supplier_id", "item_id"], "left")
    return q.select("seq", "supplier_id", "item_id", "qty", "item_name", "unit_price",
                    (F.col("unit_price") * F.col("qty")).cast("decimal(38,2)").alias("total"))


SUPPLIER_QUOTE_SQL = """
WITH first AS (SELECT supplier_id, item_id, arg_min_null(name, seq) AS item_name, arg_min_null(price, seq) AS unit_price
               FROM supplier_items GROUP BY supplier_id, item_id)
SELECT o.seq, o.supplier_id, o.item_id, o.qty, f.item_name, f.unit_price,
       CAST(f.unit_price * o.qty AS DECIMAL(38,2)) AS total
FROM supplier_orders o LEFT JOIN first f ON o.supplier_id = f.supplier_id AND o.item_id = f.item_id"""


# -- lot edits -----------------------------------------------------------------

def store_items_add(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Opening lots plus one new lot per valid 'add' operation, never merged."""
    lots = load(spark, tables_dir, "store_items")
    adds = (store_log(spark, tables_dir, "add")
            .filter(F.col("qty").isNotNull() & F.col("price").isNotNull() & F.col("margin").isNotNull())
            .select("seq", "store_id", "item_id", "name", "description", "price",
                    F.col("qty").alias("stock"), "margin"))
    return lots.unionByName(adds)


STORE_ITEMS_ADD_SQL = """
SELECT * FROM store_items UNION ALL
SELECT DISTINCT seq, store_id, item_id, name, description, price, qty AS stock, margin FROM store_ops
WHERE op = 'add' AND qty IS NOT NULL AND price IS NOT NULL AND margin IS NOT NULL"""


def store_items_set_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each first lot's stock becomes the latest requested value for its item."""
    lots = load(spark, tables_dir, "store_items")
    reqs = store_log(spark, tables_dir, "set_stock").filter(F.col("qty").isNotNull())
    latest = inv.latest_per_key(reqs, ["store_id", "item_id"], "seq", "qty", "_new")
    first = inv.first_per_key(lots, ["store_id", "item_id"], "seq", []).select(
        F.col("seq").alias("_first_seq"), F.lit(True).alias("_is_first"))
    out = (lots.join(first, lots["seq"] == first["_first_seq"], "left")
           .join(latest, ["store_id", "item_id"], "left"))
    new = F.when(F.col("_is_first") & F.col("_new").isNotNull(), F.col("_new")).otherwise(F.col("stock"))
    return out.select("seq", "store_id", "item_id", F.col("stock").alias("old_stock"), new.alias("new_stock"))


STORE_ITEMS_SET_STOCK_SQL = """
WITH latest AS (SELECT store_id, item_id, arg_max(qty, seq) AS new_qty
                FROM (SELECT DISTINCT * FROM store_ops) WHERE op = 'set_stock' AND qty IS NOT NULL
                GROUP BY store_id, item_id),
     first AS (SELECT min(seq) AS first_seq FROM store_items GROUP BY store_id, item_id)
SELECT l.seq, l.store_id, l.item_id, l.stock AS old_stock,
       CASE WHEN f.first_seq IS NOT NULL AND t.new_qty IS NOT NULL THEN t.new_qty ELSE l.stock END AS new_stock
FROM store_items l LEFT JOIN first f ON l.seq = f.first_seq
LEFT JOIN latest t ON l.store_id = t.store_id AND l.item_id = t.item_id"""


def store_items_delete(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """k delete requests for an item remove its k lots with the smallest seq
    (all of them when there are fewer). Writes the remaining lots to
    ``out_dir/remaining`` and returns the removed lots."""
    lots = load(spark, tables_dir, "store_items")
    k = store_log(spark, tables_dir, "delete").groupBy("store_id", "item_id").agg(F.count(F.lit(1)).alias("_k"))
    ranked = inv.rank_within(lots, ["store_id", "item_id"], "seq", "_rank").join(k, ["store_id", "item_id"], "left")
    removed_flag = F.col("_rank") <= F.coalesce(F.col("_k"), F.lit(0))
    out_dir = out_dir or run_folder(spark, "store_items_delete")
    ranked.withColumn("_removed", removed_flag).write.parquet(f"{out_dir}/ranked")
    judged = spark.read.parquet(f"{out_dir}/ranked")
    judged.filter(~F.col("_removed")).select(*lots.columns).write.parquet(f"{out_dir}/remaining")
    return judged.filter(F.col("_removed")).select("seq", "store_id", "item_id", "name", "stock")


STORE_ITEMS_DELETE_SQL = """
WITH k AS (SELECT store_id, item_id, count(*) AS k FROM (SELECT DISTINCT * FROM store_ops)
           WHERE op = 'delete' GROUP BY store_id, item_id),
     r AS (SELECT *, row_number() OVER (PARTITION BY store_id, item_id ORDER BY seq) AS rk FROM store_items)
SELECT r.seq, r.store_id, r.item_id, r.name, r.stock FROM r
JOIN k ON r.store_id = k.store_id AND r.item_id = k.item_id WHERE r.rk <= k.k"""


# -- replays ---------------------------------------------------------------------

def _split_busy(ops: DataFrame, most: int, *tables: DataFrame) -> tuple[list[DataFrame], list[DataFrame]]:
    """``tables`` without and with the rows of stores that have more than ``most``
    operations; the second list is empty when there are none."""
    busy = ops.groupBy("store_id").count().filter(F.col("count") > most).select("store_id")
    if busy.isEmpty():
        return list(tables), []
    return [t.join(busy, "store_id", "left_anti") for t in tables], [t.join(busy, "store_id", "left_semi") for t in tables]


def replay_ledger(stores: DataFrame, lots: DataFrame, ops: DataFrame, folder: str,
                  busy: int = busy_stores.RANGE_ROWS) -> DataFrame:
    """Replay every store's operations in seq order; one row per operation
    (kind 'op') plus the closing lots (kind 'lot') and cash (kind 'cash').

    A store is replayed in one task unless it has more than ``busy``
    operations; then its items are replayed apart from each other.
    """
    usual, large = _split_busy(ops, busy, stores, lots, ops)
    replay = folds.sorted_fold(inv.store_events(*usual), ["store_id"], ["kind", "seq"], inv.LedgerReplay, inv.LEDGER_SCHEMA)
    return replay.unionByName(busy_stores.replay_by_item(*large, folder, busy)) if large else replay


def ledger_run(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """The full replay of the log, written to ``out_dir/replay``."""
    stores = load(spark, tables_dir, "stores")
    lots = load(spark, tables_dir, "store_items")
    replay = replay_ledger(stores, lots, store_log(spark, tables_dir), f"{out_dir}/busy")
    replay.write.partitionBy("kind").parquet(f"{out_dir}/replay")
    return spark.read.parquet(f"{out_dir}/replay")


def store_ledger(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Outcome and cash after each store operation. Closing cash and lots are
    written under ``out_dir/replay`` (kind=cash, kind=lot)."""
    out_dir = out_dir or run_folder(spark, "store_ledger")
    replay = ledger_run(spark, tables_dir, out_dir)
    return replay.filter(F.col("kind") == "op").select("seq", "store_id", "op", "outcome", "cash_after", "lot_stock")


def store_closing_lots(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lots each store holds after its whole log, with the closing cash."""
    out_dir = out_dir or run_folder(spark, "store_closing_lots")
    replay = ledger_run(spark, tables_dir, out_dir)
    return replay.filter(F.col("kind") == "lot").select(
        "store_id", F.col("seq").alias("lot_seq"), "item_id", "name", "price", "stock", "margin",
        F.col("cash_after").alias("closing_cash"))


def store_revenue_by_day(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Revenue of accepted sales per store and UTC day of the operation time,
    from the full ledger replay (so a sale refused for stock, or made
    possible by an earlier purchase, counts as it did in the replay)."""
    out_dir = out_dir or run_folder(spark, "store_revenue_by_day")
    replay = ledger_run(spark, tables_dir, out_dir)
    sales = replay.filter((F.col("kind") == "op") & (F.col("op") == "sell") & (F.col("outcome") == "ok"))
    times = store_log(spark, tables_dir, "sell").select("seq", "op_time")
    return (sales.select("seq", "store_id", "revenue").join(times, "seq")
            .groupBy("store_id", utc_day(F.col("op_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_sales"), F.sum("revenue").cast("decimal(38,6)").alias("revenue")))


def stock_decrement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decrements against each item's first opening lot, refused when short."""
    lots = load(spark, tables_dir, "store_items")
    events = inv.store_events(None, lots, store_log(spark, tables_dir, "decrement"))
    return folds.sorted_fold(events, ["store_id", "item_id"], ["kind", "seq"], inv.DecrementReplay,
                             inv.DECREMENT_SCHEMA)


# Reference SQL: the decrements replayed one by one per (store, item) by recursion.
STOCK_DECREMENT_SQL = """
WITH RECURSIVE
lot AS (SELECT store_id, item_id, arg_min_null(stock, seq) AS stock FROM store_items GROUP BY store_id, item_id),
ops AS (SELECT seq, store_id, item_id, qty,
               row_number() OVER (PARTITION BY store_id, item_id ORDER BY seq) AS rn
        FROM (SELECT DISTINCT seq, store_id, item_id, qty FROM store_ops WHERE op = 'decrement')),
r AS (
  SELECT o.seq, o.store_id, o.item_id, o.rn, l.stock IS NOT NULL AS has_lot,
         CASE WHEN l.stock IS NULL THEN 'not_found' WHEN o.qty IS NULL THEN 'invalid'
              WHEN l.stock >= o.qty THEN 'ok' ELSE 'insufficient_stock' END AS outcome,
         CASE WHEN l.stock IS NOT NULL AND o.qty IS NOT NULL AND l.stock >= o.qty THEN l.stock - o.qty
              ELSE l.stock END AS stock_after
  FROM ops o LEFT JOIN lot l ON o.store_id = l.store_id AND o.item_id = l.item_id WHERE o.rn = 1
  UNION ALL
  SELECT o.seq, o.store_id, o.item_id, o.rn, r.has_lot,
         CASE WHEN NOT r.has_lot THEN 'not_found' WHEN o.qty IS NULL THEN 'invalid'
              WHEN r.stock_after >= o.qty THEN 'ok' ELSE 'insufficient_stock' END,
         CASE WHEN r.has_lot AND o.qty IS NOT NULL AND r.stock_after >= o.qty THEN r.stock_after - o.qty
              ELSE r.stock_after END
  FROM r JOIN ops o ON o.store_id = r.store_id AND o.item_id = r.item_id AND o.rn = r.rn + 1)
SELECT seq, store_id, item_id, outcome, stock_after FROM r"""


def replay_purchases(stores: DataFrame, buys: DataFrame, folder: str, busy: int = busy_stores.RANGE_ROWS) -> DataFrame:
    """Purchases in seq order per store against its opening cash. Those of a
    store with more than ``busy`` of them are replayed in ranges."""
    usual, large = _split_busy(buys, busy, stores, buys)
    events = inv.store_events(usual[0], None, usual[1])
    replay = folds.sorted_fold(events, ["store_id"], ["kind", "seq"], inv.PurchaseReplay, inv.PURCHASE_SCHEMA)
    return replay.unionByName(busy_stores.replay_purchases(*large, folder, busy)) if large else replay


def store_purchase(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Purchases against opening cash; writes the bought lots to ``out_dir/lots``."""
    out_dir = out_dir or run_folder(spark, "store_purchase")
    replay = replay_purchases(load(spark, tables_dir, "stores"), store_log(spark, tables_dir, "buy"), f"{out_dir}/busy")
    replay.write.parquet(f"{out_dir}/purchases")
    done = spark.read.parquet(f"{out_dir}/purchases")
    (done.filter(F.col("outcome") == "ok")
     .select("seq", "store_id", "item_id", "name", "description", "price", "stock", "margin")
     .write.parquet(f"{out_dir}/lots"))
    return done.select("seq", "store_id", "outcome", "cost", "cash_after")


# Reference SQL: each store's purchases replayed one by one by recursion.
STORE_PURCHASE_SQL = """
WITH RECURSIVE
ops AS (SELECT o.seq, o.store_id, o.qty, o.price, o.margin, s.cash AS opening, s.store_id IS NOT NULL AS known,
               o.qty IS NOT NULL AND o.price IS NOT NULL AND o.margin IS NOT NULL AS valid,
               row_number() OVER (PARTITION BY o.store_id ORDER BY o.seq) AS rn
        FROM (SELECT DISTINCT seq, store_id, qty, price, margin FROM store_ops WHERE op = 'buy') o
        LEFT JOIN stores s ON o.store_id = s.store_id),
r AS (
  SELECT seq, store_id, rn, qty, price, known, valid, CAST(opening AS DECIMAL(38,6)) AS before FROM ops WHERE rn = 1
  UNION ALL
  SELECT o.seq, o.store_id, o.rn, o.qty, o.price, o.known, o.valid,
         CAST(CASE WHEN r.valid AND r.known AND r.price * r.qty <= r.before THEN r.before - r.price * r.qty
                   ELSE r.before END AS DECIMAL(38,6))
  FROM r JOIN ops o ON o.store_id = r.store_id AND o.rn = r.rn + 1)
SELECT seq, store_id,
       CASE WHEN NOT valid THEN 'invalid' WHEN NOT known THEN 'no_store'
            WHEN price * qty > before THEN 'insufficient_cash' ELSE 'ok' END AS outcome,
       CASE WHEN valid THEN CAST(price * qty AS DECIMAL(38,2)) END AS cost,
       CAST(CASE WHEN NOT known THEN NULL
                 WHEN valid AND price * qty <= before THEN before - price * qty ELSE before END AS DECIMAL(38,6))
         AS cash_after
FROM r"""


def store_sale(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sales against opening lots and cash, in seq order per store.

    A sale's outcome depends only on its item's first lot, so the sales are
    folded per (store, item), spreading a busy store over its items; the
    cash after each sale is the opening cash plus the running sum of the
    store's revenue, computed in seq-range chunks."""
    out_dir = out_dir or run_folder(spark, "store_sale")
    events = inv.store_events(None, load(spark, tables_dir, "store_items"), store_log(spark, tables_dir, "sell"))
    (folds.sorted_fold(events, ["store_id", "item_id"], ["kind", "seq"], inv.ItemSaleReplay,
                       inv.ITEM_SALE_SCHEMA).write.parquet(f"{out_dir}/sales"))
    sales = spark.read.parquet(f"{out_dir}/sales")
    earned = folds.running_sum(sales, ["store_id"], "seq", F.col("revenue"), "_earned")
    cash = load(spark, tables_dir, "stores").select("store_id", "cash")
    return (earned.join(cash, "store_id", "left")
            .select("seq", "store_id", "item_id", "outcome", "revenue",
                    (F.col("cash") + F.col("_earned")).cast("decimal(38,6)").alias("cash_after"),
                    "stock_after"))


# Reference SQL: sales replayed one by one per (store, item) by recursion,
# cash as the opening cash plus the running revenue of the store.
STORE_SALE_SQL = """
WITH RECURSIVE
lot AS (SELECT store_id, item_id, arg_min_null(stock, seq) AS stock, arg_min_null(price, seq) AS price,
               arg_min_null(margin, seq) AS margin
        FROM store_items GROUP BY store_id, item_id),
ops AS (SELECT o.seq, o.store_id, o.item_id, o.qty, l.price, l.margin, l.stock AS opening,
               l.store_id IS NOT NULL AS has_lot,
               row_number() OVER (PARTITION BY o.store_id, o.item_id ORDER BY o.seq) AS rn
        FROM (SELECT DISTINCT seq, store_id, item_id, qty FROM store_ops WHERE op = 'sell') o
        LEFT JOIN lot l ON o.store_id = l.store_id AND o.item_id = l.item_id),
r AS (
  SELECT seq, store_id, item_id, rn, qty, price, margin, has_lot, opening AS before FROM ops WHERE rn = 1
  UNION ALL
  SELECT o.seq, o.store_id, o.item_id, o.rn, o.qty, o.price, o.margin, o.has_lot,
         CASE WHEN r.has_lot AND r.qty IS NOT NULL AND r.before >= r.qty THEN r.before - r.qty ELSE r.before END
  FROM r JOIN ops o ON o.store_id = r.store_id AND o.item_id = r.item_id AND o.rn = r.rn + 1),
s AS (
  SELECT seq, store_id, item_id,
         CASE WHEN NOT has_lot THEN 'not_found' WHEN qty IS NULL THEN 'invalid'
              WHEN before < qty THEN 'insufficient_stock' ELSE 'ok' END AS outcome,
         CAST(CASE WHEN has_lot AND qty IS NOT NULL AND before >= qty THEN price * margin * qty ELSE 0 END
              AS DECIMAL(38,6)) AS revenue,
         CASE WHEN has_lot AND qty IS NOT NULL AND before >= qty THEN before - qty ELSE before END AS stock_after
  FROM r)
SELECT s.seq, s.store_id, s.item_id, s.outcome, s.revenue,
       CAST(st.cash + sum(s.revenue) OVER (PARTITION BY s.store_id ORDER BY s.seq) AS DECIMAL(38,6)) AS cash_after,
       s.stock_after
FROM s LEFT JOIN stores st ON s.store_id = st.store_id"""


def supplier_fulfil(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fill supplier orders in seq order from the first catalogue entry,
    checking and reducing stock where the entry has one. Writes the closing
    stock per entry to ``out_dir/replay`` (kind=entry)."""
    out_dir = out_dir or run_folder(spark, "supplier_fulfil")
    entries = inv.as_events(load(spark, tables_dir, "supplier_items"), 1, key="supplier_id")
    orders = inv.as_events(load(spark, tables_dir, "supplier_orders"), 2, key="supplier_id")
    events = entries.unionByName(orders).withColumnRenamed("store_id", "supplier_id")
    (folds.sorted_fold(events, ["supplier_id", "item_id"], ["kind", "seq"], inv.SupplierReplay,
                       inv.SUPPLIER_SCHEMA).write.partitionBy("kind").parquet(f"{out_dir}/replay"))
    replay = spark.read.parquet(f"{out_dir}/replay")
    return replay.filter(F.col("kind") == "order").select("seq", "supplier_id", "item_id", "outcome", "total",
                                                          "stock_after")


# Reference SQL: orders replayed one by one per (supplier, item) by recursion.
SUPPLIER_FULFIL_SQL = """
WITH RECURSIVE
entry AS (SELECT supplier_id, item_id, arg_min_null(price, seq) AS price, arg_min_null(stock, seq) AS stock
          FROM supplier_items GROUP BY supplier_id, item_id),
ord AS (SELECT o.seq, o.supplier_id, o.item_id, o.qty, e.price, e.supplier_id IS NOT NULL AS has_entry,
               e.stock IS NOT NULL AS has_stock, e.stock AS opening,
               row_number() OVER (PARTITION BY o.supplier_id, o.item_id ORDER BY o.seq) AS rn
        FROM supplier_orders o LEFT JOIN entry e ON o.supplier_id = e.supplier_id AND o.item_id = e.item_id),
r AS (
  SELECT seq, supplier_id, item_id, rn, qty, price, has_entry, has_stock, opening AS before FROM ord WHERE rn = 1
  UNION ALL
  SELECT o.seq, o.supplier_id, o.item_id, o.rn, o.qty, o.price, o.has_entry, o.has_stock,
         CASE WHEN r.has_stock AND r.qty IS NOT NULL AND r.before >= r.qty THEN r.before - r.qty ELSE r.before END
  FROM r JOIN ord o ON o.supplier_id = r.supplier_id AND o.item_id = r.item_id AND o.rn = r.rn + 1)
SELECT seq, supplier_id, item_id,
       CASE WHEN qty IS NULL THEN 'invalid' WHEN NOT has_entry THEN 'not_found'
            WHEN NOT has_stock OR before >= qty THEN 'ok' ELSE 'insufficient_stock' END AS outcome,
       CASE WHEN qty IS NOT NULL AND has_entry AND (NOT has_stock OR before >= qty)
            THEN CAST(price * qty AS DECIMAL(38,2)) END AS total,
       CASE WHEN has_stock AND qty IS NOT NULL AND before >= qty THEN before - qty ELSE before END AS stock_after
FROM r"""


WRITE_TEXT_SQL = """
SELECT store_id, rtrim(rtrim(CAST(cash AS VARCHAR), '0'), '.') AS text FROM stores"""


def floored_balance(log: DataFrame, start: int = 100) -> DataFrame:
    """Balance per account from ``start``, lowered by each amount, never below 0.

    ``log`` has account_id, seq and amount."""
    return folds.floored_balance(log.select("seq", "account_id", "amount"), ["account_id"], "seq", "amount",
                                 start)


# -- lists and labels ---------------------------------------------------------------

def nest_items(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each store with its opening lots as a list ordered by seq.

    Writes the nested stores to ``out_dir/stores`` and the lists unnested
    again to ``out_dir/lots`` (one row per listed lot, as stored), and
    returns the nested stores read back."""
    out_dir = out_dir or run_folder(spark, "nest_items")
    stores = load(spark, tables_dir, "stores")
    lots = load(spark, tables_dir, "store_items")
    aggregates.nest(stores, lots, "store_id", "seq", LOT_FIELDS, "items").select(
        "store_id", "name", "cash", "items").write.parquet(f"{out_dir}/stores")
    nested = spark.read.parquet(f"{out_dir}/stores")
    unnest_items(nested).write.parquet(f"{out_dir}/lots")
    return nested


NEST_ITEMS_SQL = """
SELECT s.store_id, s.name, s.cash,
       coalesce((SELECT list({'seq': i.seq, 'item_id': i.item_id, 'name': i.name, 'description': i.description,
                              'price': i.price, 'stock': i.stock, 'margin': i.margin} ORDER BY i.seq)
                 FROM store_items i WHERE i.store_id = s.store_id), []) AS items
FROM stores s"""


def unnest_items(nested: DataFrame) -> DataFrame:
    """Back to one row per lot, with the store_items columns."""
    return aggregates.unnest(nested, "store_id", "items").select(
        "seq", "store_id", "item_id", "name", "description", "price", "stock", "margin")


def lot_lists(spark: SparkSession, tables_dir: str, field: str, out: str) -> DataFrame:
    """Per store with lots: one field of its lots as a list ordered by seq."""
    lots = load(spark, tables_dir, "store_items")
    ordered = lots.groupBy("store_id").agg(F.sort_array(F.collect_list(F.struct("seq", field))).alias("_l"))
    return ordered.select("store_id", F.col(f"_l.{field}").alias(out))


def format_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One display sentence per opening lot: '<name> es <description> y cuesta $<price>rupias'."""
    lots = load(spark, tables_dir, "store_items")
    label = F.concat(text_or_null(F.col("name")), F.lit(" es "), text_or_null(F.col("description")),
                     F.lit(" y cuesta $"), text_or_null(decimal_text(F.col("price"))), F.lit("rupias"))
    return lots.select("seq", label.alias("label"))


FORMAT_LABELS_SQL = """
SELECT seq, coalesce(name, 'null') || ' es ' || coalesce(description, 'null') || ' y cuesta $'
            || rtrim(rtrim(CAST(price AS VARCHAR), '0'), '.') || 'rupias' AS label
FROM store_items"""


def clamp_non_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative quantities become 0; nulls stay null."""
    ops = store_log(spark, tables_dir)
    q = F.col("qty")
    return ops.select("seq", "qty", F.when(q < 0, F.lit(0).cast("bigint")).otherwise(q).alias("clamped"))


CLAMP_NON_NEGATIVE_SQL = """
SELECT DISTINCT seq, qty, CASE WHEN qty < 0 THEN 0 ELSE qty END AS clamped FROM store_ops"""


def write_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each store's cash as shortest decimal text, one value per line, in
    place of what ``out_dir/cash`` held; return (store_id, text)."""
    out_dir = out_dir or run_folder(spark, "write_text")
    stores = load(spark, tables_dir, "stores").select("store_id", decimal_text(F.col("cash")).alias("text"))
    write_text_lines(stores, "text", f"{out_dir}/cash")
    return stores


def read_back_text(spark: SparkSession, folder: str) -> DataFrame:
    return read_text_lines(spark, folder)


def register_supplier_items(entries: DataFrame, batch: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Append a batch of catalogue entries with no duplicate check.

    New entries get seq = (largest existing seq) + their rank by ``pos``; the
    new catalogue is written to ``out_dir`` when given and returned."""
    from recordyard.functions.ids import consecutive_ids
    top = entries.agg(F.max("seq")).first()[0] or 0
    numbered = consecutive_ids(batch, "pos", "seq", top + 1).drop("pos")
    catalogue = entries.unionByName(numbered.select(*entries.columns))
    if out_dir:
        catalogue.write.parquet(out_dir)
        return entries.sparkSession.read.parquet(out_dir)
    return catalogue
