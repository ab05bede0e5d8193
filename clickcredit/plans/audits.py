"""Data-quality checks and attribution gap reports.

The quality reports count known defects of the raw tables; the gap reports
list what the attribution leaves out (spend with no credited visitor, leads
no click credits, visitors the two last-click models disagree on) so that a
reader of the dashboards knows what the numbers exclude.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcredit.config import AD_PLATFORMS, PAID_MEDIUMS, WON_STATUS
from clickcredit.functions.dates import calendar_day
from clickcredit.functions.predicates import is_paid, is_paid_flag, is_platform, normalized_paid_variant
from clickcredit.operators import attribution, funnel, history
from clickcredit.operators.asof import latest_event_at_or_before
from clickcredit.plans import reports
from clickcredit.sources.ingest import together
from clickcredit.sources.tables import load_tables, scan_ad_feeds, scan_leads, scan_sessions

UTM = ["utm_source", "utm_medium", "utm_campaign"]


def _checks(counts: DataFrame, names) -> DataFrame:
    """Turn a one-row frame of counts into (check_name, row_count) rows."""
    return counts.unpivot([], list(names), "check_name", "row_count").select(
        "check_name", F.col("row_count").cast("long").alias("row_count")
    )


def _tag_key_equal(left: str, right: str):
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{c}") == F.col(f"{right}.{c}") for c in UTM])


# ---------------------------------------------------------------- DataFrame functions


def sessions_quality_report_of(sessions: DataFrame, paid=PAID_MEDIUMS) -> DataFrame:
    """Counts of all rows, exact repeats, NULL ids and times, near-miss paid mediums and paid rows.

    One pass: equal rows are brought together and grouped by all their columns,
    and every count is a sum over those groups.
    """
    grouped = together(sessions).groupBy(*sessions.columns).agg(F.count(F.lit(1)).alias("_n"))

    def rows_where(cond):
        return F.sum(F.when(cond, F.col("_n")).otherwise(0))

    counts = grouped.agg(
        F.sum("_n").alias("rows"),
        (F.sum("_n") - F.count(F.lit(1))).alias("repeated_rows"),
        rows_where(F.col("visitor_id").isNull()).alias("null_visitor_id"),
        rows_where(F.col("visit_date").isNull()).alias("null_visit_date"),
        rows_where(normalized_paid_variant("medium", paid).isNotNull()).alias("medium_variant"),
        rows_where(is_paid_flag("medium", paid)).alias("paid"),
    ).fillna(0)
    return _checks(counts, ["rows", "repeated_rows", "null_visitor_id", "null_visit_date", "medium_variant", "paid"])


def leads_quality_report_of(leads: DataFrame, sessions: DataFrame, won: int = WON_STATUS) -> DataFrame:
    """Counts of repeats, leads without or with unknown visitors, status/field disagreements, early leads."""
    rows = leads.select(F.count(F.lit(1))).scalar()
    one_per_lead = leads.dropDuplicates(["lead_id"])
    visitors = (
        sessions.where(F.col("visitor_id").isNotNull())
        .groupBy("visitor_id")
        .agg(F.min("visit_date").alias("first_visit"))
        .withColumn("_seen", F.lit(True))
    )
    joined = one_per_lead.join(visitors, "visitor_id", "left")
    counts = joined.agg(
        F.count(F.lit(1)).alias("_leads"),
        F.count(F.when(F.col("visitor_id").isNull(), 1)).alias("null_visitor_id"),
        F.count(F.when(F.col("visitor_id").isNotNull() & F.col("_seen").isNull(), 1)).alias("unknown_visitor"),
        F.count(F.when((F.col("status_id") == won) & F.col("closing_reason").isNull(), 1)).alias("won_without_reason"),
        F.count(
            F.when(F.col("amount").isNotNull() & (F.col("status_id").isNull() | (F.col("status_id") != won)), 1)
        ).alias("amount_not_won"),
        F.count(F.when(F.col("created_at") < F.col("first_visit"), 1)).alias("before_any_visit"),
    ).select(
        F.lit(rows).alias("rows"),
        (F.lit(rows) - F.col("_leads")).alias("repeated_rows"),
        "null_visitor_id",
        "unknown_visitor",
        "won_without_reason",
        "amount_not_won",
        "before_any_visit",
    )
    names = ["rows", "repeated_rows", "null_visitor_id", "unknown_visitor", "won_without_reason", "amount_not_won", "before_any_visit"]
    return _checks(counts, names)


def medium_variant_audit_of(sessions: DataFrame, paid=PAID_MEDIUMS) -> DataFrame:
    """Tag values that miss the paid list only by case or white space, with the visits they lose."""
    variants = sessions.withColumn("normalized_medium", normalized_paid_variant("medium", paid)).where(
        F.col("normalized_medium").isNotNull()
    )
    return variants.groupBy("source", "medium", "normalized_medium").agg(
        F.count(F.lit(1)).alias("visits"), F.countDistinct("visitor_id").alias("visitors")
    )


def feed_overlap_check_of(ya: DataFrame, vk: DataFrame) -> DataFrame:
    """Day and UTM keys both feeds report (exact match; NULL tags never match)."""
    a = funnel.feed_spend(ya).withColumnRenamed("total_cost", "ya_cost").alias("a")
    b = funnel.feed_spend(vk).withColumnRenamed("total_cost", "vk_cost").alias("b")
    cond = (F.col("a.campaign_date") == F.col("b.campaign_date")) & _tag_key_equal("a", "b")
    return a.join(b, cond, "inner").select(
        F.col("a.campaign_date").alias("campaign_date"), *[F.col(f"a.{c}").alias(c) for c in UTM], "ya_cost", "vk_cost"
    )


def lead_outcome_anomalies_of(leads: DataFrame, won: int = WON_STATUS) -> DataFrame:
    """Leads whose status and fields disagree (won without a reason, or an amount on a lead not won)."""
    anomaly = (
        F.when((F.col("status_id") == won) & F.col("closing_reason").isNull(), F.lit("won_without_reason"))
        .when(F.col("amount").isNotNull() & (F.col("status_id").isNull() | (F.col("status_id") != won)), F.lit("amount_not_won"))
    )
    return (
        leads.dropDuplicates(["lead_id"])
        .select("lead_id", anomaly.alias("anomaly"), "status_id", "amount")
        .where(F.col("anomaly").isNotNull())
    )


def crawler_visitor_detection_of(sessions: DataFrame, share: float = 0.01) -> DataFrame:
    """Visitor ids holding at least ``share`` of all visit rows, with their busiest day."""
    total = sessions.select(F.count(F.lit(1))).scalar()
    per_visitor = sessions.where(F.col("visitor_id").isNotNull()).groupBy("visitor_id").agg(F.count(F.lit(1)).alias("visits"))
    heavy = per_visitor.where(F.col("visits") >= F.lit(share) * total)
    daily = (
        sessions.join(heavy.select("visitor_id"), "visitor_id", "left_semi")
        .where(F.col("visit_date").isNotNull())
        .groupBy("visitor_id", calendar_day("visit_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("visitor_id")
        .agg(F.max("n").alias("busiest_day_visits"))
    )
    return heavy.join(daily, "visitor_id", "left").select(
        "visitor_id", "visits", (F.col("visits") / total.cast("double")).alias("visit_share"), "busiest_day_visits"
    )


def unattributed_spend_of(spark: SparkSession, feeds, mart: DataFrame, platforms=AD_PLATFORMS) -> DataFrame:
    """Per platform, feed spend, the part the attributed reports keep, and the part they leave out."""
    spend = reduce(DataFrame.unionByName, [f.select("utm_source", "daily_spent") for f in feeds])
    feed_spend = spend.where(is_platform("utm_source", platforms)).groupBy("utm_source").agg(
        F.sum("daily_spent").alias("feed_spend")
    )
    attributed = reports.channel_profit(mart, platforms).select("utm_source", F.col("total_cost").alias("attributed_cost"))
    platform_rows = spark.createDataFrame([(p,) for p in platforms], "utm_source string")
    joined = platform_rows.join(feed_spend, "utm_source", "left").join(attributed, "utm_source", "left")
    unattributed = F.when(
        F.col("feed_spend").isNotNull() | F.col("attributed_cost").isNotNull(),
        F.coalesce(F.col("feed_spend"), F.lit(0)) - F.coalesce(F.col("attributed_cost"), F.lit(0)),
    )
    return joined.select("utm_source", "feed_spend", "attributed_cost", unattributed.alias("unattributed_cost"))


def spend_without_visitors_of(spend: DataFrame, funnel_rows: DataFrame) -> DataFrame:
    """Spend rows that pair with no funnel row on day and exact tags."""
    s, f = spend.alias("s"), funnel_rows.alias("f")
    cond = (F.col("s.campaign_date") == F.col("f.visit_date")) & _tag_key_equal("s", "f")
    return s.join(f, cond, "left_anti")


def paid_visits_without_spend_of(funnel_rows: DataFrame, spend: DataFrame) -> DataFrame:
    """Funnel rows that pair with no spend row, so their cost is unknown."""
    f, s = funnel_rows.alias("f"), spend.alias("s")
    cond = (F.col("f.visit_date") == F.col("s.campaign_date")) & _tag_key_equal("f", "s")
    return f.join(s, cond, "left_anti")


def leads_before_last_paid_click_of(sessions: DataFrame, leads: DataFrame, attributed: DataFrame, paid=PAID_MEDIUMS) -> DataFrame:
    """Leads created before the credited visit but after an earlier paid visit of the same visitor.

    The latest earlier paid visit is found by an as-of search over visits and
    leads sorted together across the cluster, so a visitor with very many
    visits and leads is neither paired visit by lead nor held in one task.
    """
    credited = attributed.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull()).select(
        "visitor_id", F.col("visit_date").alias("attributed_visit_date")
    )
    candidates = (
        leads.dropDuplicates(["lead_id"])
        .select("lead_id", "visitor_id", "created_at")
        .join(credited, "visitor_id")
        .where(F.col("created_at") < F.col("attributed_visit_date"))
    )
    paid_times = sessions.where(is_paid("medium", paid)).select("visitor_id", "visit_date")
    return latest_event_at_or_before(
        paid_times,
        candidates,
        key="visitor_id",
        event_time="visit_date",
        probe_time="created_at",
        name="preceding_paid_visit_date",
    ).where(F.col("preceding_paid_visit_date").isNotNull()).select(
        "lead_id", "visitor_id", "created_at", "attributed_visit_date", "preceding_paid_visit_date"
    )


def unattributed_leads_of(leads: DataFrame, attributed: DataFrame) -> DataFrame:
    """Every lead no last paid click credits, with the first reason that applies."""
    credited_ids = attributed.where(F.col("lead_id").isNotNull()).select("lead_id")
    uncredited = leads.dropDuplicates(["lead_id"]).join(credited_ids, "lead_id", "left_anti")
    visit = attributed.where(F.col("visitor_id").isNotNull()).select(
        "visitor_id", F.col("visit_date").alias("_credited_visit"), F.lit(True).alias("_has_paid")
    )
    joined = uncredited.join(visit, "visitor_id", "left")
    reason = (
        F.when(F.col("visitor_id").isNull(), F.lit("no_visitor"))
        .when(F.col("_has_paid").isNull(), F.lit("no_paid_visit"))
        .when(F.col("_credited_visit").isNull(), F.lit("no_visit_time"))
        .when(F.col("created_at") < F.col("_credited_visit"), F.lit("before_last_paid_click"))
        .otherwise(F.lit("other_lead_credited"))
    )
    return joined.select("lead_id", reason.alias("reason"), "status_id", "amount")


def organic_after_paid_visitors_of(sessions: DataFrame, paid=PAID_MEDIUMS) -> DataFrame:
    """Visitors whose latest paid visit is credited but whose very latest visit was unpaid.

    Present in last-paid-click and absent from last-click-if-paid exactly when
    the visitor has a paid visit and their latest visit is not paid, so no
    lead join is needed.
    """
    paid_visit = attribution.pick_visit(
        sessions.select("visitor_id", "visit_date", "source", "medium", "campaign").where(is_paid("medium", paid))
    ).select(F.col("visitor_id").alias("paid_visitor_id"), F.col("visit_date").alias("paid_visit_date"))
    last = attribution.latest_visit(sessions).where(~is_paid_flag("medium", paid))
    joined = paid_visit.join(last, paid_visit.paid_visitor_id.eqNullSafe(last.visitor_id), "inner")
    return joined.select(
        F.col("paid_visitor_id").alias("visitor_id"),
        "paid_visit_date",
        F.col("visit_date").alias("last_visit_date"),
        F.col("source").alias("last_source"),
        F.col("medium").alias("last_medium"),
    )


def attribution_snapshot_diff_of(old: DataFrame, new: DataFrame) -> DataFrame:
    """Visitors added, removed or changed between two attribution runs (NULLs compare equal)."""
    cols = [c for c in old.columns if c != "visitor_id"]
    o = old.select(F.col("visitor_id").alias("o_id"), *[F.col(c).alias(f"o_{c}") for c in cols], F.lit(True).alias("o_in"))
    n = new.select(F.col("visitor_id").alias("n_id"), *[F.col(c).alias(f"n_{c}") for c in cols], F.lit(True).alias("n_in"))
    joined = o.join(n, o.o_id.eqNullSafe(n.n_id), "full_outer")
    same = reduce(lambda a, b: a & b, [F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")) for c in cols])
    change = (
        F.when(F.col("o_in").isNull(), F.lit("added"))
        .when(F.col("n_in").isNull(), F.lit("removed"))
        .when(~same, F.lit("changed"))
    )
    return (
        joined.select(
            F.when(F.col("o_in"), F.col("o_id")).otherwise(F.col("n_id")).alias("visitor_id"),
            change.alias("change"),
            F.col("o_visit_date").alias("old_visit_date"),
            F.col("o_lead_id").alias("old_lead_id"),
            F.col("n_visit_date").alias("new_visit_date"),
            F.col("n_lead_id").alias("new_lead_id"),
        )
        .where(F.col("change").isNotNull())
    )


def report_restatement_log_of(sessions: DataFrame, leads: DataFrame, platforms=AD_PLATFORMS) -> DataFrame:
    """Every change of a visit day's figures per platform, on the day that brought it, with the new figures.

    The figures of a day are those of the funnel built from what had arrived by its end. They are
    running sums of daily changes, so no report is ever rebuilt. Rows without a time are left out.
    """
    timed = sessions.where(F.col("visit_date").isNotNull())
    # No visit lacks a time, so there is no first day to book such visits on.
    changes = history.funnel_changes(history.credited_spans(timed, leads.where(F.col("created_at").isNotNull()), None))
    daily = changes.where(is_platform("utm_source", platforms)).groupBy(F.col("day").alias("report_day"), "visit_date", "utm_source")
    daily = daily.agg(*[F.sum(m).alias(m) for m in history.MEASURES])
    so_far = Window.partitionBy("visit_date", "utm_source").orderBy("report_day").rowsBetween(Window.unboundedPreceding, 0)
    changed = daily.where(reduce(lambda a, b: a | b, [F.col(m) != 0 for m in history.MEASURES]))
    return changed.select("report_day", "visit_date", "utm_source", *[F.sum(m).over(so_far).alias(m) for m in history.MEASURES])


# ---------------------------------------------------------------- runners (spark, data_dir)


def sessions_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of known defects in the raw visits table."""
    return sessions_quality_report_of(scan_sessions(spark, data_dir))


def leads_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of known defects in the raw leads table."""
    return leads_quality_report_of(scan_leads(spark, data_dir), scan_sessions(spark, data_dir))


def medium_variant_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Medium values that miss the paid list only by case or white space."""
    return medium_variant_audit_of(scan_sessions(spark, data_dir))


def feed_overlap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day and campaign keys reported by both spend feeds."""
    feeds = scan_ad_feeds(spark, data_dir)
    return feed_overlap_check_of(feeds["ya_ads"], feeds["vk_ads"])


def lead_outcome_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads whose status and fields disagree."""
    return lead_outcome_anomalies_of(scan_leads(spark, data_dir))


def crawler_visitor_detection(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Visitor ids holding an outsized share of all visits."""
    return crawler_visitor_detection_of(scan_sessions(spark, data_dir), share)


def unattributed_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per platform, spend the attributed reports leave out."""
    t = load_tables(spark, data_dir)
    mart = funnel.build_mart(attribution.last_paid_click(t.sessions, t.leads), t.feed_list)
    return unattributed_spend_of(spark, t.feed_list, mart)


def spend_without_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend rows for days and campaigns no credited visitor came through."""
    t = load_tables(spark, data_dir)
    f = funnel.campaign_funnel(attribution.last_paid_click(t.sessions, t.leads))
    return spend_without_visitors_of(funnel.campaign_spend(t.feed_list), f)


def paid_visits_without_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credited campaign-days with no spend row."""
    t = load_tables(spark, data_dir)
    f = funnel.campaign_funnel(attribution.last_paid_click(t.sessions, t.leads))
    return paid_visits_without_spend_of(f, funnel.campaign_spend(t.feed_list))


def leads_before_last_paid_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads lost because a later paid visit displaced the click that preceded them."""
    sessions, leads = scan_sessions(spark, data_dir), scan_leads(spark, data_dir)
    return leads_before_last_paid_click_of(sessions, leads, attribution.last_paid_click(sessions, leads))


def unattributed_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lead no last paid click credits, with the reason."""
    sessions, leads = scan_sessions(spark, data_dir), scan_leads(spark, data_dir)
    return unattributed_leads_of(leads, attribution.last_paid_click(sessions, leads))


def organic_after_paid_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors who came back unpaid after their last paid click."""
    return organic_after_paid_visitors_of(scan_sessions(spark, data_dir))


def attribution_snapshot_diff(spark: SparkSession, data_dir: str, cutoff: str = "2024-06-01") -> DataFrame:
    """Visitors whose credited click or lead differs between a run before ``cutoff`` and a run over everything."""
    sessions, leads = scan_sessions(spark, data_dir), scan_leads(spark, data_dir)
    limit = F.lit(cutoff).cast("timestamp_ntz")
    old = attribution.last_paid_click(sessions.where(F.col("visit_date") < limit), leads.where(F.col("created_at") < limit))
    return attribution_snapshot_diff_of(old, attribution.last_paid_click(sessions, leads))


def report_restatement_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each day's published funnel figures changed afterwards, to show when a day has settled."""
    return report_restatement_log_of(scan_sessions(spark, data_dir), scan_leads(spark, data_dir))
