"""Structured Streaming jobs over arriving shop files.

Sources are Parquet files read in file order (``maxFilesPerTrigger`` sets
the micro-batch size). Every query keeps its progress in a checkpoint folder,
and every sink is either Spark's exactly-once file sink or a ``foreachBatch``
writer that stores each batch as the write-once version numbered by its
batch id, so a batch run again after a failure adds nothing twice. Keyed state (every order and
item id seen, both join sides) lives in the RocksDB state store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderlens.functions import (moment, net_amount, parse_customer_id, with_order_date)
from orderlens.plans.quality import clean_status_events
from orderlens.plans.status import OrderStatusTable
from orderlens.sources.files import Versions, write_parquet
from orderlens.sources.schemas import (CLEAN_ORDER_ITEMS, CLEAN_ORDERS,
                                       RAW_ORDER_ITEMS, RAW_ORDERS,
                                       RAW_STATUS_LOG)

ROCKSDB_PROVIDER = ("org.apache.spark.sql.execution.streaming.state."
                    "RocksDBStateStoreProvider")
ROCKSDB = "spark.sql.streaming.stateStore.rocksdb"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB: the de-duplication and join state
    grows with every key ever seen and must not live on the JVM heap.

    A batch saves what it changed instead of all state, and keys are not counted:
    that would look up every key once more before it is written.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    spark.conf.set(f"{ROCKSDB}.changelogCheckpointing.enabled", True)
    spark.conf.set(f"{ROCKSDB}.trackTotalNumberOfRows", False)


def file_stream(spark: SparkSession, path: str, schema: StructType,
                files_per_batch: int | None = None) -> DataFrame:
    """A stream over the Parquet files of ``path`` (a folder or one file)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if path.endswith(".parquet"):
        # A single file is addressed as a glob matching only itself, since a
        # plain file path cannot serve as the base folder of a stream.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def clean_order_rows(raw: DataFrame) -> DataFrame:
    """Row-level cleaning of raw orders, the same as ``clean_orders``."""
    typed = raw.select("order_id",
                       parse_customer_id("customer_id").alias("customer_id"),
                       "order_date", "status", "region_code")
    return with_order_date(typed)


def _to_files(df: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    return (df.writeStream.format("parquet").outputMode("append")
            .option("path", output).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def _per_batch(df: DataFrame, output: str, checkpoint: str, fn) -> StreamingQuery:
    """Write ``fn(batch)`` of every micro-batch as version ``batch_id`` of
    ``output``; a replayed batch finds its version complete and adds nothing."""
    spark = df.sparkSession
    versions = Versions(spark, output)

    def write(batch: DataFrame, batch_id: int) -> None:
        versions.write(batch_id, lambda p: write_parquet(fn(batch), p))
    return (df.writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def ingest_orders(spark: SparkSession, source: str, output: str, checkpoint: str,
                  files_per_batch: int | None = None) -> StreamingQuery:
    """Clean arriving orders into a table keyed by order_id, each order once."""
    use_rocksdb_state(spark)
    stream = file_stream(spark, source, RAW_ORDERS, files_per_batch)
    cleaned = clean_order_rows(stream).dropDuplicates(["order_id"])
    return _to_files(cleaned, output, checkpoint)


def ingest_order_items(spark: SparkSession, source: str, output: str,
                       checkpoint: str, files_per_batch: int | None = None
                       ) -> StreamingQuery:
    """Append arriving order lines to a table keyed by item_id, each once."""
    use_rocksdb_state(spark)
    stream = file_stream(spark, source, RAW_ORDER_ITEMS, files_per_batch)
    return _to_files(stream.dropDuplicates(["item_id"]), output, checkpoint)


def read_orders_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CLEAN_ORDERS).parquet(path)


def read_items_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CLEAN_ORDER_ITEMS).parquet(path)


def merge_status_stream(spark: SparkSession, log_source: str, orders: DataFrame,
                        table_root: str, checkpoint: str,
                        files_per_batch: int | None = None) -> StreamingQuery:
    """Merge every micro-batch of status events into the status table.

    Batch ``b`` appends version ``b + 1``, so a batch that runs again after a
    failure finds it complete or writes it anew.
    """
    events = file_stream(spark, log_source, RAW_STATUS_LOG, files_per_batch)

    def merge(batch: DataFrame, batch_id: int) -> None:
        OrderStatusTable(spark, table_root).merge(orders, batch, batch_id + 1, may_repeat=False)
    return (events.writeStream.foreachBatch(merge)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def status_event_stream(spark: SparkSession, log_source: str, output: str, checkpoint: str,
                        files_per_batch: int | None = None) -> StreamingQuery:
    """Keep every micro-batch of status events, each event once per batch.

    Alerts are made from all events kept so far (``read_status_events``), so a
    late event changes or withdraws one.
    """
    events = file_stream(spark, log_source, RAW_STATUS_LOG, files_per_batch)
    return _per_batch(events, output, checkpoint, clean_status_events)


def read_status_events(spark: SparkSession, output: str) -> DataFrame:
    versions = Versions(spark, output)
    return versions.read_parquet(versions.versions(), RAW_STATUS_LOG)


def _joined_lines(spark: SparkSession, orders_source: str, items_source: str,
                  files_per_batch: int | None) -> DataFrame:
    """Distinct lines joined to distinct orders, whichever arrives first.

    The join keeps all it has seen, so a line is only its order and net amount.
    """
    use_rocksdb_state(spark)
    orders = clean_order_rows(file_stream(spark, orders_source, RAW_ORDERS,
                                          files_per_batch)).dropDuplicates(["order_id"])
    items = file_stream(spark, items_source, RAW_ORDER_ITEMS,
                        files_per_batch).dropDuplicates(["item_id"])
    return (items.select("order_id", net_amount().alias("net"))
            .join(orders.select("order_id", "order_date", "region_code"), "order_id"))


def regional_daily_revenue_stream(spark: SparkSession, orders_source: str,
                                  items_source: str, output: str, checkpoint: str,
                                  files_per_batch: int | None = None
                                  ) -> StreamingQuery:
    """Partial daily revenue per region from every micro-batch of joined lines."""
    joined = _joined_lines(spark, orders_source, items_source, files_per_batch)

    def partial(batch: DataFrame) -> DataFrame:
        return (batch.groupBy("region_code", F.to_date("order_date").alias("order_date"))
                .agg(F.sum("net").alias("daily_revenue")))
    return _per_batch(joined, output, checkpoint, partial)


def read_regional_daily_revenue(spark: SparkSession, output: str) -> DataFrame:
    """Combine the partial sums written so far."""
    versions = Versions(spark, output)
    partials = versions.read_parquet(
        versions.versions(), "region_code STRING, order_date DATE, daily_revenue DECIMAL(38,6)")
    return (partials.groupBy("region_code", "order_date")
            .agg(F.sum("daily_revenue").cast("decimal(38,6)").alias("daily_revenue")))


def issue_count_streams(spark: SparkSession, orders_source: str, items_source: str,
                        output: str, checkpoint: str, as_of=None,
                        files_per_batch: int | None = None) -> list[StreamingQuery]:
    """Running per-check counts over arriving orders and lines.

    Five queries, each writing one partial count row per micro-batch: raw
    rows of each source (for repeated rows), flags of distinct orders,
    flags of distinct lines, and distinct lines that found their order (so
    a line whose order arrives later stops being an orphan).
    """
    use_rocksdb_state(spark)
    cutoff = moment(as_of)
    raw_orders = file_stream(spark, orders_source, RAW_ORDERS, files_per_batch)
    raw_items = file_stream(spark, items_source, RAW_ORDER_ITEMS, files_per_batch)
    orders = clean_order_rows(raw_orders).dropDuplicates(["order_id"])
    items = raw_items.dropDuplicates(["item_id"])
    d = F.col("discount_percent")

    def measures(**named: Column):
        def fn(batch: DataFrame) -> DataFrame:
            row = batch.agg(*[c.alias(k) for k, c in named.items()])
            pairs = [F.struct(F.lit(k).alias("measure"),
                              F.col(k).cast("long").alias("n")) for k in named]
            return row.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")
        return fn

    rows = F.count(F.lit(1))
    matched = items.select("order_id").join(orders.select("order_id"), "order_id")
    return [
        _per_batch(raw_orders, f"{output}/raw_orders", f"{checkpoint}/raw_orders",
                   measures(raw_orders=rows)),
        _per_batch(raw_items, f"{output}/raw_items", f"{checkpoint}/raw_items",
                   measures(raw_items=rows)),
        _per_batch(orders, f"{output}/orders", f"{checkpoint}/orders", measures(
            distinct_orders=rows,
            missing_customer_id=F.count_if(F.col("customer_id").isNull()),
            unparseable_order_date=F.count_if(F.col("order_date").isNull()),
            future_order=F.count_if(F.col("order_date") > cutoff))),
        _per_batch(items, f"{output}/items", f"{checkpoint}/items", measures(
            distinct_items=rows,
            invalid_discount=F.count_if((d < 0) | (d > 100)),
            zero_quantity=F.count_if(F.col("quantity") == 0))),
        _per_batch(matched, f"{output}/matched", f"{checkpoint}/matched",
                   measures(matched=rows)),
    ]


ISSUE_STREAM_PARTS = ["raw_orders", "raw_items", "orders", "items", "matched"]

ISSUE_STREAM_CHECKS = [
    ("missing_customer_id", "shop_orders", "missing_customer_id", None),
    ("unparseable_order_date", "shop_orders", "unparseable_order_date", None),
    ("future_order", "shop_orders", "future_order", None),
    ("repeated_row", "shop_orders", "raw_orders", "distinct_orders"),
    ("orphan_order_item", "shop_order_items", "distinct_items", "matched"),
    ("invalid_discount", "shop_order_items", "invalid_discount", None),
    ("zero_quantity", "shop_order_items", "zero_quantity", None),
    ("repeated_row", "shop_order_items", "raw_items", "distinct_items"),
]


def read_issue_counts(spark: SparkSession, output: str) -> DataFrame:
    """Combine the partial counts into one row per check."""
    parts = None
    for part in ISSUE_STREAM_PARTS:
        versions = Versions(spark, f"{output}/{part}")
        found = versions.read_parquet(versions.versions(), "measure STRING, n BIGINT")
        parts = found if parts is None else parts.unionByName(found)
    names = sorted({m for _, _, a, b in ISSUE_STREAM_CHECKS for m in (a, b) if m})
    totals = parts.agg(*[F.coalesce(F.sum(F.when(F.col("measure") == m, F.col("n"))),
                                    F.lit(0)).alias(m) for m in names])
    rows = []
    for check, table, plus, minus in ISSUE_STREAM_CHECKS:
        value = F.col(plus) - F.col(minus) if minus else F.col(plus)
        rows.append(F.struct(F.lit(check).alias("check"), F.lit(table).alias("table_name"),
                             value.cast("long").alias("issue_count")))
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def hourly_orders_stream(spark: SparkSession, source: str, output: str,
                         checkpoint: str, lateness: str = "2 hours",
                         files_per_batch: int | None = None,
                         as_of: str | Column | None = None) -> StreamingQuery:
    """Orders per event-time hour; rows later than the watermark are dropped.

    Orders dated after ``as_of`` (the run's clock by default) are left out: one
    of them would move the watermark past all orders of the days between.

    Repeated orders within the watermark count once. An hour is written
    once the watermark has passed its end (append mode).
    """
    use_rocksdb_state(spark)
    # Watermarks need a zoned timestamp: the wall-clock order time is read in
    # the session time zone (UTC by default).
    event_time = F.col("order_date").cast("timestamp")
    orders = (clean_order_rows(file_stream(spark, source, RAW_ORDERS, files_per_batch))
              .filter(F.col("order_date") <= moment(as_of))
              .withColumn("event_time", event_time)
              .withWatermark("event_time", lateness)
              .dropDuplicatesWithinWatermark(["order_id"]))
    hourly = (orders.groupBy(F.window("event_time", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("orders"))
              .select(F.col("w.start").alias("hour_start"),
                      F.col("w.end").alias("hour_end"), "orders"))
    return _to_files(hourly, output, checkpoint)
