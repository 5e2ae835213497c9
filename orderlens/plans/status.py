"""Order status events: current status per order and delivery lead times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions import month_text
from orderlens.plans.quality import clean_status_events
from orderlens.session import checkpoint_dir
from orderlens.sources.files import Versions, write_parquet


def known_events(status_log: DataFrame, orders: DataFrame) -> DataFrame:
    """Normalized, de-duplicated events of orders that exist."""
    return clean_status_events(status_log).join(
        orders.select("order_id").distinct(), "order_id", "left_semi")


def status_per_order(events: DataFrame) -> DataFrame:
    """Latest status, its time and the number of events of each order.

    An order's events share a changed_at only when they are copies, so the
    latest event is unique.
    """
    return events.groupBy("order_id").agg(
        F.max_by("status", "changed_at").alias("latest_status"),
        F.max("changed_at").alias("latest_at"),
        F.count(F.lit(1)).alias("events"))


def order_status(orders: DataFrame, status_log: DataFrame) -> DataFrame:
    """Current status of every order: the latest event wins; orders without
    events keep their exported status."""
    per_order = status_per_order(known_events(status_log, orders))
    base = orders.select("order_id", "status")
    return (base.join(per_order, "order_id", "left")
            .select("order_id",
                    F.coalesce("latest_status", "status").alias("current_status"),
                    F.col("latest_at").alias("status_changed_at"),
                    F.coalesce("events", F.lit(0)).cast("long").alias("event_count")))


def delivery_lead_times(orders: DataFrame, status_log: DataFrame) -> DataFrame:
    """Hours from the first PLACED to the first DELIVERED event, by region and
    month of ordering."""
    events = known_events(status_log, orders)
    s = F.col("status")
    per_order = events.groupBy("order_id").agg(
        F.min(F.when(s == "PLACED", F.col("changed_at"))).alias("_placed"),
        F.min(F.when(s == "DELIVERED", F.col("changed_at"))).alias("_delivered"))
    hours = (F.timestamp_diff("SECOND", F.col("_placed"), F.col("_delivered"))
             / F.lit(3600.0))
    lead = (per_order.filter(F.col("_placed").isNotNull()
                             & F.col("_delivered").isNotNull())
            .select("order_id", hours.alias("lead_hours")))
    return (lead.join(orders.select("order_id", "region_code", "order_date"), "order_id")
            .groupBy("region_code", month_text("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("delivered_orders"),
                 F.avg("lead_hours").alias("avg_lead_hours"),
                 F.max("lead_hours").alias("max_lead_hours")))


def daily_order_backlog(orders: DataFrame, status_log: DataFrame) -> DataFrame:
    """Orders standing in each status at the end of every day.

    An order adds one to the status it ends a day in and takes one from the
    status it stood in before, on the day of its change only. These daily
    changes, a few rows per day, are summed over a calendar without gaps.
    """
    day = F.to_date("changed_at")
    ends = (known_events(status_log, orders).groupBy("order_id", day.alias("day"))
            .agg(F.max_by("status", "changed_at").alias("status")))
    before = F.lag("status").over(Window.partitionBy("order_id").orderBy("day"))
    moves = F.array(F.struct(F.col("status"), F.lit(1).alias("n")),
                    F.struct(F.col("_before").alias("status"), F.lit(-1).alias("n")))
    changes = (ends.withColumn("_before", before)
               .select("day", F.explode(moves).alias("_m")).select("day", "_m.*")
               .filter(F.col("status").isNotNull())
               .groupBy("day", "status").agg(F.sum("n").alias("_change")))
    checkpoint_dir(orders.sparkSession)
    changes = changes.checkpoint()
    first, last = changes.agg(F.min("day"), F.max("day")).first()
    calendar = changes.select("status").distinct().withColumn(
        "day", F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))))
    so_far = Window.partitionBy("status").orderBy("day")
    return (calendar.join(changes, ["day", "status"], "left")
            .select("day", "status", F.sum(F.coalesce("_change", F.lit(0))).over(so_far)
                    .cast("long").alias("order_count")))


def overdue_orders(events: DataFrame, orders: DataFrame, days: float = 7) -> DataFrame:
    """Orders that waited more than ``days`` after being placed.

    The wait runs from an order's first PLACED event to its next event of
    another status, or to the end of the log if there is none.
    """
    end = F.lit(events.agg(F.max("changed_at")).first()[0]).cast("timestamp_ntz")
    known = known_events(events, orders)
    placed = (known.filter(F.col("status") == "PLACED").groupBy("order_id")
              .agg(F.min("changed_at").alias("placed_at")))
    others = known.filter(F.col("status") != "PLACED").select("order_id", "changed_at")
    waits = (placed.join(others, "order_id", "left").groupBy("order_id", "placed_at")
             .agg(F.min(F.when(F.col("changed_at") > F.col("placed_at"), F.col("changed_at")))
                  .alias("moved_at")))
    waited = F.timestamp_diff("MICROSECOND", F.col("placed_at"), F.coalesce("moved_at", end))
    return (waits.withColumn("waited_hours", waited / F.lit(3.6e9))
            .filter(F.col("waited_hours") > 24 * days))


#: A row of the status table: a status event, or, where ``changed_at`` is null,
#: the status an order was exported with, as of merge ``merged``.
STATUS_CHANGES_DDL = "order_id BIGINT, changed_at TIMESTAMP_NTZ, status STRING, merged BIGINT"

#: Merges after which a status table's changes are written together again.
COMPACT_AFTER = 16


class OrderStatusTable:
    """The current status of every order, kept as changes under a folder.

    A merge appends the events and exported orders the table does not hold yet
    and never rewrites earlier ones. Reading puts them together: copies of an
    event count once and the latest one wins, however late it came. Every
    ``COMPACT_AFTER`` merges, all changes are written together, which readers
    then start from.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.changes = Versions(spark, f"{root}/changes")
        self.compacted = Versions(spark, f"{root}/compacted")

    def rows(self) -> DataFrame:
        """All events and exported statuses, copies included."""
        base = self.compacted.latest()
        newer = [v for v in self.changes.versions() if base is None or v > base]
        rows = self.changes.read_parquet(newer, STATUS_CHANGES_DDL)
        return rows if base is None else rows.union(
            self.compacted.read_parquet([base], STATUS_CHANGES_DDL))

    def _exported(self) -> DataFrame:
        return (self.rows().filter(F.col("changed_at").isNull()).groupBy("order_id")
                .agg(F.max_by("status", "merged").alias("_exported")))

    def merge(self, orders: DataFrame, events: DataFrame, version: int | None = None,
              may_repeat: bool = True) -> int:
        """Append what ``events`` and ``orders`` say that the table does not hold.

        Events that name no order wait in the table until their order arrives.
        ``may_repeat=False`` skips the comparison with earlier events, for
        callers whose batches hold few of them. A version that is complete is
        not written again, so a merge cut short or replayed changes nothing.
        Returns the version.
        """
        if version is None:
            version = self.changes.next_version()
        elif self.changes.path(version):
            return version
        new = clean_status_events(events)
        if may_repeat and self.changes.versions():
            new = new.join(self.rows().select("order_id", "changed_at"),
                           ["order_id", "changed_at"], "left_anti")
        exported = (orders.select("order_id", "status").dropDuplicates(["order_id"])
                    .join(self._exported(), "order_id", "left")
                    .filter(F.col("_exported").isNull() | (F.col("_exported") != F.col("status"))))
        rows = new.select("order_id", "changed_at", "status").union(
            exported.select("order_id", F.lit(None).cast("timestamp_ntz"), "status"))
        self.changes.write(version, lambda p: write_parquet(
            rows.withColumn("merged", F.lit(version).cast("long")), p))
        if version - (self.compacted.latest() or 0) >= COMPACT_AFTER:
            self.compact()
        return version

    def compact(self) -> None:
        """Write all changes up to now together, each event once."""
        latest = self.changes.latest()
        rows = (self.rows().groupBy("order_id", "changed_at")
                .agg(F.max_by("status", "merged").alias("status"), F.max("merged").alias("merged"))
                .select("order_id", "changed_at", "status", "merged"))
        self.compacted.write(latest, lambda p: write_parquet(rows, p))

    def read(self) -> DataFrame:
        """order_id, current_status, status_changed_at and event_count of every
        exported order; one without events has its exported status."""
        return (self.rows().groupBy("order_id", "changed_at")
                .agg(F.max_by("status", "merged").alias("status"))
                .groupBy("order_id").agg(
                    F.max_by("status", "changed_at").alias("_latest"),
                    F.max("changed_at").alias("status_changed_at"),
                    F.count("changed_at").alias("event_count"),
                    F.max(F.when(F.col("changed_at").isNull(), F.col("status"))).alias("_exported"))
                .filter(F.col("_exported").isNotNull())
                .select("order_id", F.when(F.col("event_count") > 0, F.col("_latest"))
                        .otherwise(F.col("_exported")).alias("current_status"),
                        "status_changed_at", "event_count"))
