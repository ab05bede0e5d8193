"""Streaming visit deduplication and running aggregates over visits and spend.

* :func:`dedup_visit_stream` emits each distinct visit row once, at its first
  arrival, to an append-only Parquet sink. Repeats are recognised however late
  they come, so the deduplication state holds a 32-byte digest of every distinct
  row seen (in the state store, spread over the shuffle partitions). No watermark is
  set on purpose: one would forget old rows and let late repeats through.
* :func:`paid_visits_hourly_stream` and :func:`daily_ad_spend_stream` keep
  running counts and sums keyed by hour or day. Late rows update their old
  hour or day; the result is rewritten whole after every micro-batch, which is
  idempotent under replay and small (one row per hour or day and source).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.config import PAID_MEDIUMS
from clickcredit.functions.dates import calendar_day, hour_start
from clickcredit.functions.digests import row_digest
from clickcredit.functions.predicates import is_paid
from clickcredit.sources.sinks import write_table


def dedup_visit_stream(sessions_stream: DataFrame, out_path: str, checkpoint: str) -> None:
    """Append each distinct visit row (NULLs compare equal) to ``out_path`` once; stop when caught up."""
    query = (
        sessions_stream.withColumn("_digest", row_digest(sessions_stream))
        .dropDuplicates(["_digest"])
        .drop("_digest")
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _rewrite_each_batch(result: DataFrame, out_path: str, checkpoint: str) -> None:
    """Run a complete-mode aggregate and store its full result after every micro-batch."""

    def store(batch_df: DataFrame, batch_id: int) -> None:
        write_table(batch_df, out_path)

    query = (
        result.writeStream.outputMode("complete")
        .foreachBatch(store)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def paid_visits_hourly(sessions: DataFrame, paid=PAID_MEDIUMS) -> DataFrame:
    """Paid visits per clock hour and source (works on a stream or a table)."""
    return (
        sessions.where(F.col("visit_date").isNotNull() & is_paid("medium", paid))
        .groupBy(hour_start("visit_date").alias("hour_start"), "source")
        .agg(F.count(F.lit(1)).alias("visits"))
    )


def paid_visits_hourly_stream(sessions_stream: DataFrame, out_path: str, checkpoint: str, paid=PAID_MEDIUMS) -> None:
    _rewrite_each_batch(paid_visits_hourly(sessions_stream, paid), out_path, checkpoint)


def daily_feed_spend(feeds: dict[str, DataFrame]) -> DataFrame:
    """Spend per feed, calendar day and source (works on streams or tables)."""
    tagged = [df.select(F.lit(name).alias("feed"), "campaign_date", "utm_source", "daily_spent") for name, df in feeds.items()]
    stacked = tagged[0]
    for df in tagged[1:]:
        stacked = stacked.unionByName(df)
    return stacked.groupBy("feed", calendar_day("campaign_date").alias("spend_day"), "utm_source").agg(
        F.sum("daily_spent").alias("total_spent")
    )


def daily_ad_spend_stream(feed_streams: dict[str, DataFrame], out_path: str, checkpoint: str) -> None:
    _rewrite_each_batch(daily_feed_spend(feed_streams), out_path, checkpoint)


def read_result(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
