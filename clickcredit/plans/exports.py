"""Tables and lists for others to work with: repaired tags, audiences for the next campaign.

Like all publishing jobs, each run writes to a folder of its own
(:mod:`clickcredit.sources.published`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from clickcredit.config import AD_PLATFORMS, PAID_MEDIUMS
from clickcredit.functions.dates import calendar_day
from clickcredit.functions.digests import row_digest
from clickcredit.functions.predicates import is_paid, is_platform, is_purchase
from clickcredit.functions.tags import repaired_tag
from clickcredit.operators.asof import latest_event_at_or_before
from clickcredit.operators.attribution import VISIT_TAGS, last_paid_click
from clickcredit.operators.funnel import UTM, campaign_funnel
from clickcredit.operators.history import MEASURES
from clickcredit.operators.touches import one_row_per_lead
from clickcredit.plans.audits import crawler_visitor_detection_of
from clickcredit.sources.ingest import unique_feed_rows
from clickcredit.sources.published import complete_runs, published_run
from clickcredit.sources.sinks import read_csv_report, write_csv_report, write_table
from clickcredit.sources.tables import scan_ad_feeds, scan_leads, scan_sessions, scan_whole_tables, table_path

AUDIENCE = StructType(
    [
        StructField("visitor_id", StringType()),
        StructField("last_paid_visit", TimestampNTZType()),
        StructField("platform", StringType()),
    ]
)

CLAIMS = StructType(
    [
        StructField("campaign_date", DateType()),
        *[StructField(tag, StringType()) for tag in UTM],
        *[StructField(count, LongType()) for count in ("clicks", "crawler_clicks", "total_cost")],
        StructField("claim", DoubleType()),
        StructField("feed", StringType()),
    ]
)

CONVERSIONS = StructType(
    [
        StructField("lead_id", StringType()),
        StructField("visitor_id", StringType()),
        StructField("click_time", TimestampNTZType()),
        StructField("conversion_time", TimestampNTZType()),
        StructField("value", LongType()),
        StructField("platform", StringType()),
    ]
)

INACTIVE_SINCE = "2024-06-01 00:00:00"


def with_repaired_tags(table: DataFrame, tags) -> DataFrame:
    """Every row and column of ``table`` with its ``tags`` repaired."""
    return table.withColumns({tag: repaired_tag(tag) for tag in tags})


def tag_repairs_of(sessions: DataFrame, feeds) -> DataFrame:
    """Each set of tags that the repair changes, with the visits and the spend that carried it."""
    visits = sessions.groupBy(*[F.col(c).alias(u) for c, u in zip(VISIT_TAGS, UTM, strict=True)])
    carried = [visits.agg(F.count(F.lit(1)).alias("visits"), F.lit(0).cast("long").alias("spend"))]
    for feed in feeds:
        carried.append(feed.groupBy(*UTM).agg(F.lit(0).cast("long").alias("visits"), F.sum("daily_spent").alias("spend")))
    sets = reduce(DataFrame.unionByName, carried).groupBy(*UTM).agg(
        F.sum("visits").alias("visits"), F.coalesce(F.sum("spend"), F.lit(0)).alias("spend")
    )
    repaired = [repaired_tag(u).alias(f"repaired_{c}") for c, u in zip(VISIT_TAGS, UTM, strict=True)]
    changed: Column = reduce(lambda a, b: a | b, [~repaired_tag(u).eqNullSafe(F.col(u)) for u in UTM])
    return sets.where(changed).select(*UTM, *repaired, "visits", "spend")


def campaign_tag_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write visits and spend with tags free of case and white-space variants; return what was repaired.

    The run's folder holds the tables ``sessions`` and ``ad_spend``. The latter has the rows of
    all feeds and a column ``feed``. Both keep every row and column, so reports built from them find the
    spend of visits that a stray capital or space had cut off.
    """
    sessions, feeds = scan_whole_tables(spark, data_dir)
    with published_run(spark, "campaign_tag_repair", data_dir) as run:
        write_table(with_repaired_tags(sessions, VISIT_TAGS), f"{run}/sessions")
        spend = [with_repaired_tags(feed, UTM).withColumn("feed", F.lit(name)) for name, feed in feeds.items()]
        write_table(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), spend), f"{run}/ad_spend")
        repairs = write_table(tag_repairs_of(sessions, feeds.values()), f"{run}/repairs")
    return spark.read.parquet(repairs)


def retargeting_audience_of(sessions: DataFrame, leads: DataFrame, platforms=AD_PLATFORMS, paid=PAID_MEDIUMS) -> DataFrame:
    """Visitors whom a platform's paid clicks brought and who never became a lead, with their latest such click.

    Visits shrink to one row per platform and visitor before the shuffle.
    """
    brought = sessions.where(is_platform("source", platforms) & is_paid("medium", paid) & F.col("visitor_id").isNotNull())
    brought = brought.groupBy(F.col("source").alias("platform"), "visitor_id").agg(F.max("visit_date").alias("last_paid_visit"))
    return brought.join(leads.select("visitor_id"), "visitor_id", "left_anti").select("platform", "visitor_id", "last_paid_visit")


def retargeting_audience_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one CSV audience list per ad platform (a folder each) and return them as read back."""
    audience = retargeting_audience_of(scan_sessions(spark, data_dir), scan_leads(spark, data_dir))
    with published_run(spark, "retargeting_audience_export", data_dir) as run:
        path = write_csv_report(audience, f"{run}/audiences", partition_by=["platform"])
    return read_csv_report(spark, path, AUDIENCE).select("platform", "visitor_id", "last_paid_visit")


def crawler_spend_claim_of(sessions: DataFrame, feeds: dict[str, DataFrame], paid=PAID_MEDIUMS) -> DataFrame:
    """The part of each feed's daily campaign spend that went on clicks of crawlers, by their share of the clicks.

    Repeated visits and spend rows count once, so nothing is claimed twice.
    """
    # Each crawler holds at least a hundredth of all visits, so there are a hundred at most.
    crawlers = F.broadcast(crawler_visitor_detection_of(sessions).select(F.col("visitor_id").alias("crawler_id")))
    clicks = sessions.where(is_paid("medium", paid) & F.col("visit_date").isNotNull())
    clicks = clicks.select("visitor_id", "visit_date", *VISIT_TAGS, row_digest(sessions).alias("_digest")).distinct()
    clicks = clicks.join(crawlers, F.col("visitor_id") == F.col("crawler_id"), "left").groupBy(
        calendar_day("visit_date").alias("campaign_date"), *[F.col(c).alias(u) for c, u in zip(VISIT_TAGS, UTM, strict=True)]
    )
    clicks = clicks.agg(F.count(F.lit(1)).alias("clicks"), F.count("crawler_id").alias("crawler_clicks")).where("crawler_clicks > 0")
    spend = unique_feed_rows(feeds).groupBy("feed", calendar_day("campaign_date").alias("campaign_date"), *UTM)
    claimed = spend.agg(F.sum("daily_spent").alias("total_cost")).join(clicks, ["campaign_date", *UTM])
    claim = F.col("total_cost").cast("double") * F.col("crawler_clicks") / F.col("clicks")
    return claimed.select("feed", "campaign_date", *UTM, "clicks", "crawler_clicks", "total_cost", claim.alias("claim"))


def crawler_spend_claim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one CSV list of claims per spend feed (a folder each) and return them as read back."""
    claims = crawler_spend_claim_of(scan_sessions(spark, data_dir), scan_ad_feeds(spark, data_dir))
    with published_run(spark, "crawler_spend_claim", data_dir) as run:
        path = write_csv_report(claims, f"{run}/claims", partition_by=["feed"])
    return read_csv_report(spark, path, CLAIMS).select(*claims.columns)


def offline_conversions_of(sessions: DataFrame, leads: DataFrame, platforms=AD_PLATFORMS, paid=PAID_MEDIUMS) -> DataFrame:
    """Each purchase once per platform that had a paid click of its visitor before it, with the latest such click.

    Clicks and purchases are matched by platform and visitor in one sorted search, so a visitor with
    many of both is spread over many tasks.
    """
    clicks = sessions.where(is_platform("source", platforms) & is_paid("medium", paid))
    clicks = clicks.select(F.struct(F.col("source").alias("platform"), "visitor_id").alias("who"), "visitor_id", "visit_date")
    purchases = one_row_per_lead(leads.where(is_purchase())).withColumn("platform", F.explode(F.array(*map(F.lit, platforms))))
    purchases = purchases.select(
        F.struct("platform", "visitor_id").alias("who"), "lead_id", F.col("created_at").alias("conversion_time"), F.col("amount").alias("value")
    )
    found = latest_event_at_or_before(
        clicks.where(F.col("visitor_id").isNotNull()), purchases, "who", "visit_date", "conversion_time", "click_time"
    )
    return found.where(F.col("click_time").isNotNull()).select(
        "who.platform", "lead_id", "who.visitor_id", "click_time", "conversion_time", "value"
    )


def offline_conversion_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one CSV upload list per ad platform with the purchases not uploaded to it yet; return all purchases to report.

    The run's folder holds the lists (``uploads``, a folder per platform) and all purchases
    (``conversions``). Lists of complete runs count as uploaded. Runs over the same
    tables must follow one another.
    """
    uploads = [f"{run}/uploads" for run in complete_runs(spark, "offline_conversion_export", data_dir)]
    conversions = offline_conversions_of(scan_sessions(spark, data_dir), scan_leads(spark, data_dir))
    with published_run(spark, "offline_conversion_export", data_dir) as run:
        found = spark.read.parquet(write_table(conversions, f"{run}/conversions"))
        new = found
        if uploads:
            sent = reduce(DataFrame.unionByName, [read_csv_report(spark, path, CONVERSIONS) for path in uploads])
            known = (F.col("platform") == F.col("sent_to")) & F.col("lead_id").eqNullSafe(F.col("sent_lead"))
            new = found.join(sent.select(F.col("platform").alias("sent_to"), F.col("lead_id").alias("sent_lead")), known, "left_anti")
        write_csv_report(new, f"{run}/uploads", partition_by=["platform"])
    return found


def inactive_visitors_of(sessions: DataFrame, leads: DataFrame, inactive_since: str) -> DataFrame:
    """Ids of the visitors whose visits and leads all have a time before ``inactive_since``."""
    seen = sessions.select("visitor_id", F.col("visit_date").alias("seen")).unionByName(
        leads.select("visitor_id", F.col("created_at").alias("seen"))
    )
    before = F.coalesce(F.col("seen") < F.lit(inactive_since).cast("timestamp_ntz"), F.lit(False))
    inactive = seen.where(F.col("visitor_id").isNotNull()).groupBy("visitor_id").agg(F.bool_and(before).alias("inactive"))
    return inactive.where("inactive").select("visitor_id")


def inactive_visitor_purge(
    spark: SparkSession, data_dir: str, inactive_since: str = INACTIVE_SINCE, archive: str | None = None
) -> DataFrame:
    """Write visits and leads without the visitors inactive since a given time; return their archived daily totals.

    The run's folder holds ``sessions.parquet`` and ``leads.parquet``, which keep every column and all other
    rows, and ``archive``: the erased visitors' campaign funnel. To purge such a folder again later, give its
    ``archive`` too; the new totals are added to it. All three tables are published together, so
    a run that stops half-way neither loses nor doubles totals. The tables under ``data_dir`` are left for
    their owner to delete.
    """
    sessions, leads = scan_sessions(spark, data_dir), scan_leads(spark, data_dir)
    inactive = inactive_visitors_of(sessions, leads, inactive_since)
    erased = [table.join(inactive, "visitor_id", "left_semi") for table in (sessions, leads)]
    totals = campaign_funnel(last_paid_click(*erased))
    if archive is not None:
        keys = ("visit_date", *UTM)
        totals = totals.unionByName(spark.read.parquet(archive)).groupBy(*keys).agg(*[F.sum(m).alias(m) for m in MEASURES])
    with published_run(spark, "inactive_visitor_purge", data_dir) as run:
        for name in ("sessions", "leads"):
            whole = spark.read.parquet(table_path(data_dir, name))
            write_table(whole.join(inactive, "visitor_id", "left_anti").select(*whole.columns), table_path(run, name))
        archived = write_table(totals, f"{run}/archive")
    return spark.read.parquet(archived)
