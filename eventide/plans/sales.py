"""Sales transactions: the constrained sales table, its rejects, incremental reads, summaries.

The sales table holds ``transaction_id`` and ``product_id`` as VARCHAR(50),
``category`` as VARCHAR(100), ``quantity`` INT and ``price`` DECIMAL(10,2),
all NOT NULL, and a ``timestamp`` defaulting to the load time, with primary
key ``(transaction_id, timestamp)``. A record is refused, with the first
failing rule, when a column is null, text is too long, the price is not a
finite number within DECIMAL(10,2), or its primary key is already taken by
an earlier record (lowest partition and offset wins) or by the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import run_dir, stored, unless_missing
from eventide.sinks.tables import Column as TableColumn
from eventide.sinks.tables import ParquetTable, TableSpec
from eventide.sources.log import distinct_records
from eventide.sources.offsets import NamedReader
from eventide.sources.tables import read_table

SALES_TABLE = TableSpec("sales_transactions", (
    TableColumn("transaction_id", "STRING", False, 50),
    TableColumn("product_id", "STRING", False, 50),
    TableColumn("category", "STRING", False, 100),
    TableColumn("quantity", "INT", False),
    TableColumn("price", "DECIMAL(10,2)", False),
    TableColumn("timestamp", "TIMESTAMP", False),
), ("transaction_id", "timestamp"))
SALES_COLUMNS = ["transaction_id", "product_id", "category", "quantity", "price", "timestamp"]

NULL_FIELD = "null_field"
TOO_LONG = "too_long"
BAD_PRICE = "bad_price"
DUPLICATE_KEY = "duplicate_key"


def price_cents(price: str = "price") -> Column:
    """The float's exact value rounded half up to cents; null if NaN, infinite or out of range."""
    return F.expr(f"try_cast(round(try_cast({price} AS DECIMAL(38, 18)), 2) AS DECIMAL(10,2))")


def checked_sales(records: DataFrame, load_time: Column | None = None) -> DataFrame:
    """Records with their load values and the first failing row rule (before keys)."""
    ts = load_time if load_time is not None else F.date_trunc("second", F.col("timestamp"))
    rows = records.select("topic", "partition", "offset", "transaction_id", "product_id", "category",
                          "quantity", price_cents().alias("price"), F.col("price").alias("_raw_price"),
                          ts.alias("timestamp"))
    null = (F.col("transaction_id").isNull() | F.col("product_id").isNull() | F.col("category").isNull()
            | F.col("quantity").isNull() | F.col("_raw_price").isNull() | F.col("timestamp").isNull())
    long_ = ((F.char_length("transaction_id") > 50) | (F.char_length("product_id") > 50)
             | (F.char_length("category") > 100))
    reason = (F.when(null, F.lit(NULL_FIELD)).when(long_, F.lit(TOO_LONG))
              .when(F.col("price").isNull(), F.lit(BAD_PRICE)))
    return rows.withColumn("reason", reason).drop("_raw_price")


def resolve_keys(checked: DataFrame, existing_keys: DataFrame | None = None) -> DataFrame:
    """Mark rows whose primary key is taken as ``duplicate_key``.

    The earliest record by (partition, offset) of each key wins, unless the
    target already holds the key. Winners are found with a grouped minimum
    (partial aggregation before the shuffle, so a repeated key cannot skew
    it) and joined back on the key.
    """
    pk = ["transaction_id", "timestamp"]
    ok = checked.filter(F.col("reason").isNull())
    winners = (ok.groupBy(*pk).agg(F.min(F.struct("partition", "offset")).alias("_win")))
    if existing_keys is not None:
        winners = winners.join(existing_keys.select(*pk).distinct(), pk, "left_anti")
    marked = (checked.join(winners, pk, "left")
              .withColumn("reason", F.when(F.col("reason").isNotNull(), F.col("reason"))
                          .when(F.col("_win").isNull() | (F.col("_win") != F.struct("partition", "offset")),
                                F.lit(DUPLICATE_KEY))))
    return marked.drop("_win")


def sales_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_records(read_table(spark, data_dir, "transaction_records"))


def sales_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_keys(checked_sales(sales_records(spark, data_dir)))


def sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all sales records into a new sales table, and return it (record time cut to seconds as load time)."""
    folder = run_dir(spark, "sales_load")
    return load_sales(spark, sales_records(spark, data_dir), f"{folder}/table", f"{folder}/quarantine")


def sales_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records the constrained load refuses, each with its first failing rule."""
    return (sales_checked(spark, data_dir).filter(F.col("reason").isNotNull())
            .select("partition", "offset", "transaction_id", "reason"))


def load_sales(spark: SparkSession, records: DataFrame, location: str, quarantine: str,
               load_time: Column | None = None) -> DataFrame:
    """Load records into the sales table at ``location``; return the table.

    Creates the table if missing, refuses keys the table already holds, and
    appends rejects with their reason to ``quarantine``. Rows keep their record's
    topic, partition and offset in both places. Records found there are skipped,
    so loading them again adds nothing, also after a load that broke off.
    """
    table = ParquetTable(spark, location)
    table.create_if_missing(SALES_TABLE)
    position = ["topic", "partition", "offset"]
    new = records
    for seen in (table.sources(position), unless_missing(lambda: spark.read.parquet(quarantine))):
        new = new if seen is None else new.join(seen.select(*position), position, "left_anti")
    # Stored once: appending to the table would otherwise change what a later read of it classifies.
    classified = f"{run_dir(spark, 'load_sales')}/classified"
    resolve_keys(checked_sales(new, load_time), table.read()).write.parquet(classified)
    marked = spark.read.parquet(classified)
    table.append(marked.filter(F.col("reason").isNull()), position)
    (marked.filter(F.col("reason").isNotNull()).select(*position, "transaction_id", "reason")
     .write.mode("append").parquet(quarantine))
    return table.read()


def incremental_of(table_rows: DataFrame, last, bound) -> DataFrame:
    """Rows with ``last < timestamp <= bound``, keyed by transaction id for a topic."""
    ts = F.col("timestamp")
    picked = table_rows.filter((ts > F.lit(last).cast("timestamp")) & (ts <= F.lit(bound).cast("timestamp")))
    return picked.select(F.col("transaction_id").alias("key"), *SALES_COLUMNS)


def read_new_sales(table_rows: DataFrame, reader: NamedReader, bound: str, first: str = "1970-01-01 00:00:00") -> DataFrame:
    """Rows stamped after the reader's last bound (at first ``first``) up to ``bound``, which becomes its last."""
    moment = lambda text: F.to_timestamp(F.lit(text))
    return reader.run(lambda last: incremental_of(table_rows, moment(last or first), moment(bound)),
                      lambda last, delivered: max(last or first, bound))


def incremental_sales_read(spark: SparkSession, data_dir: str, last: str = "2026-03-10 00:00:00",
                           bound: str = "2026-03-11 00:00:00", readers: str | None = None) -> DataFrame:
    """Sales table rows stamped after ``last`` up to and including ``bound`` (UTC).

    The bound is kept in the folder ``readers`` (by default a new one) as the start of the next run there.
    """
    reader = NamedReader(spark, readers or run_dir(spark, "incremental_sales_read"), "sales")
    return read_new_sales(sales_load(spark, data_dir), reader, bound, last)


def summary_of(table_rows: DataFrame, size: str = "1 hour") -> DataFrame:
    """Transactions, units and exact revenue per category per tumbling window."""
    w = F.window("timestamp", size)
    return (table_rows.groupBy("category", w.alias("w"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.sum(F.col("quantity").cast("bigint")).alias("units"),
                 F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("price")).cast("decimal(20,2)")
                 .alias("revenue"))
            .select("category", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "transactions", "units", "revenue"))


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly sales per category from the loaded sales table, written as a table of their own."""
    return stored(summary_of(sales_load(spark, data_dir)), f"{run_dir(spark, 'sales_summary')}/summary")
