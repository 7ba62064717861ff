"""The message queue through the whole warehouse: validate, quarantine, decode, stage and load.

Each daily load takes the messages that landed since the load before. Invalid ones are quarantined, and a payload that
came before, in this load or an earlier one, is dropped as a redelivery. The rest are decoded into feed tables, from
which the warehouse is loaded like from any other feeds. Every step writes tables under its load id, so a run that
broke off anywhere is started again and neither loses nor repeats a message.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedhouse import schemas
from feedhouse.functions.time import DEFAULT_CLOCK, LoadClock
from feedhouse.operators.asof import asof_join
from feedhouse.plans.daily import FEEDS, DailyRun
from feedhouse.plans.warehouse import HISTORY_PARTITION
from feedhouse.session import run_folder
from feedhouse.sources import storage
from feedhouse.sources.feeds import Feeds, feed_path
from feedhouse.sources.messages import MESSAGE_ID, decode_messages, validate_messages

LOAD = ["batch_id"]
JUDGED = "topic string, kafka_partition int, kafka_offset bigint, reason string, value string, digest string, fate string, batch_id bigint"


class QueueRun:
    """Takes the queue's messages, load by load or many loads at once, into the warehouse under ``root``."""

    def __init__(self, spark: SparkSession, root: str, clock: LoadClock = DEFAULT_CLOCK):
        self.spark, self.root, self.clock = spark, root.rstrip("/"), clock
        self.feeds = Feeds(spark, f"{self.root}/feeds")
        self.run = DailyRun(spark, self.feeds, f"{self.root}/warehouse", clock)
        self.judged_path = f"{self.root}/messages"

    def judged(self) -> DataFrame:
        """Every message taken so far with its load and ``fate``: quarantined (with reason and value), redelivered or accepted."""
        return self.spark.read.schema(JUDGED).parquet(self.judged_path)

    def _judge(self, messages: DataFrame, after: int, through: int) -> None:
        """Decide on the messages of loads ``after < b <= through`` and store them by load.

        The first delivery of a payload is found by its digest, with a minimum that is taken before the exchange, so that a
        payload sent over and over is no hot key.
        """
        due = self.clock.next_load(F.col("landed_at").cast("timestamp"))
        rows = messages.withColumn("batch_id", due).where((F.col("batch_id") > after) & (F.col("batch_id") <= through))
        order = F.struct("landed_at", "kafka_partition", "kafka_offset")
        checked = validate_messages(rows, keep=["landed_at", "batch_id"]).withColumn("digest", F.sha2("value", 256)).checkpoint()
        first = checked.where("valid").groupBy("topic", "digest").agg(F.min(order).alias("_first"))
        if after:
            known = self.judged().where((F.col("batch_id") <= after) & (F.col("fate") == "accepted")).select("topic", "digest")
            first = first.join(known, ["topic", "digest"], "left_anti")
        chosen = first.select("topic", "_first.kafka_partition", "_first.kafka_offset", F.lit(True).alias("_chosen"))
        fate = F.when(~F.col("valid"), "quarantined").when(F.col("_chosen"), "accepted").otherwise("redelivered")
        judged = checked.join(chosen, MESSAGE_ID, "left").withColumn("fate", fate)
        storage.write_partition(judged.select(*schemas.names(JUDGED)), self.judged_path, LOAD)

    def _decode(self, after: int, through: int) -> None:
        accepted = self.judged().where((F.col("batch_id") > after) & (F.col("batch_id") <= through) & (F.col("fate") == "accepted"))
        for feed in FEEDS:
            path = feed_path(self.feeds.feed_dir, f"{feed}_feed")
            records = decode_messages(accepted.withColumn("valid", F.lit(True)), feed, keep=LOAD)
            storage.write_partition(records, path, LOAD)
            if not storage.exists(self.spark, path) or not storage.list_folders(self.spark, path):
                storage.replace_partition(records.limit(0), path, {"batch_id": through})

    def load_through(self, messages: DataFrame, through: int) -> None:
        """Take all messages up to load ``through``, except those of loads that are complete."""
        done = [int(name.split("=")[1]) for name in storage.list_folders(self.spark, f"{self.root}/complete")]
        after = max(done, default=0)
        if after >= through:
            return
        self._judge(messages, after, through)
        self._decode(after, through)
        self.run.catch_up(through, publish=False)
        storage.replace_partition(self.spark.range(0), f"{self.root}/complete", {"batch_id": through})

    def final_rows(self) -> DataFrame:
        """(topic, batch_id, final_rows): rows of each topic's final table after every load that changed it."""
        wh = self.run.warehouse
        day = F.make_date(*HISTORY_PARTITION)
        snapshots = wh.read_history().groupBy(day.alias("day")).agg(F.count("*").alias("final_rows"))
        origin = self.clock.load_date(0)
        counts = [snapshots.select(F.lit("business").alias("topic"), F.date_diff("day", origin).cast("long").alias("batch_id"), "final_rows")]
        added = {"user": wh.user_dim.read().select(self.clock.load_of(F.col("scd_start_date")).cast("long").alias("batch_id"))}
        added |= {feed: wh.read_fact(feed).select("batch_id") for feed in FEEDS[2:]}
        so_far = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)  # one row a load
        counts += [rows.groupBy("batch_id").count().select(F.lit(topic).alias("topic"), "batch_id", F.sum("count").over(so_far).alias("final_rows"))
                   for topic, rows in added.items()]
        return reduce(DataFrame.unionByName, counts)

    def staged_rows(self) -> DataFrame:
        """(topic, batch_id, staged_rows): what each load staged."""
        wh = self.run.warehouse
        opened = wh.user_dim.read().select(self.clock.load_of(F.col("scd_start_date")).cast("long").alias("batch_id"))
        written = wh.read_history().where(F.col("upd_ts") == self.clock.load_time(F.date_diff(F.make_date(*HISTORY_PARTITION), self.clock.load_date(0))))
        stages = {"business": written.select(self.clock.load_of(F.col("upd_ts")).cast("long").alias("batch_id")), "user": opened}
        stages |= {feed: wh.read_fact(feed).select("batch_id") for feed in FEEDS[2:]}
        return reduce(DataFrame.unionByName, [rows.groupBy("batch_id").agg(F.count("*").alias("staged_rows"))
                                              .select(F.lit(topic).alias("topic"), "batch_id", "staged_rows") for topic, rows in stages.items()])

    def counts(self) -> DataFrame:
        """What became of the messages of each load and topic, and the rows that they led to."""
        fates = ("quarantined", "redelivered", "accepted")
        taken = self.judged().groupBy("batch_id", "topic").agg(
            F.count("*").alias("messages"), *[F.count_if(F.col("fate") == fate).alias(fate) for fate in fates])
        known = asof_join(taken.join(self.staged_rows(), ["topic", "batch_id"], "left"), self.final_rows(), ["topic"], "batch_id")
        return known.select("batch_id", "topic", "messages", *fates, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("staged_rows", "final_rows")])


def queue_load_run_job(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Take the whole queue into a new warehouse; the counts of every load and topic."""
    messages = Feeds(spark, feed_dir).messages
    queue = QueueRun(spark, run_folder(spark, "queue-run"))
    last = messages.agg(F.max(queue.clock.next_load(F.col("landed_at").cast("timestamp")))).first()[0]
    queue.load_through(messages, last or 1)
    return queue.counts()
