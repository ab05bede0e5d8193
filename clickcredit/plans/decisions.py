"""Statistics behind spending decisions: what a rouble brings, what is off, which creative works.

* ``spend_response_model``: leads a day per extra rouble of daily spend, by least squares.
* ``campaign_anomaly_alerts``: campaign-days far off their own recent level.
* ``creative_conversion_test``: each ad creative against the rest of its campaign.
* ``campaign_profit_verdict``: campaigns that surely earn or lose money, and those with too few sales to tell.
* ``lead_arrival_curve``: the chance of a lead within so many days of the first click.
* ``campaign_audience_overlap``: campaigns that reach the same people.
* ``budget_reallocation``: next week's budget, split so that it brings the most leads.

Raw rows are only summed, per day or per campaign. Sums of squares are exact
integers, so a comparison with a threshold never depends on rounding.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickcredit.config import AD_PLATFORMS, PAID_MEDIUMS
from clickcredit.functions.dates import calendar_day, whole_days_between
from clickcredit.functions.predicates import is_paid, is_platform
from clickcredit.operators import attribution
from clickcredit.operators.funnel import UTM, build_mart, campaign_funnel
from clickcredit.sources.tables import load_tables, scan_ad_feeds, scan_leads, scan_sessions

SPEND_DAYS = 7  # daily spend is smoothed over so many days
BASELINE_DAYS = 14
DEVIATIONS = 3
CLEAR_Z = 1.96  # two-sided test at five percent
LEAST_EXPECTED = 5  # leads, and visitors without one, that both sides must be expected to have

ELASTICITIES = tuple(k / 20 for k in range(2, 17))  # leads may grow with the 0.1st to the 0.8th power of spend


def _exact(column: str):
    """A sum or product of whole numbers that may pass 64 bits."""
    return F.col(column).cast("decimal(19,0)")


def spend_response_sums(leads: DataFrame, feeds, platforms=AD_PLATFORMS, days: int = SPEND_DAYS) -> DataFrame:
    """One row: the number of observed days and all sums of products of a day's leads and trailing spends.

    Columns ``n``, ``s_i`` and ``s_i_j`` where 0 is the number of leads and 1, 2, ... are the
    platforms' spends over ``days`` days.
    """
    spend = reduce(DataFrame.unionByName, [f.select("campaign_date", "utm_source", "daily_spent") for f in feeds])
    spent = [F.sum(F.when(F.col("utm_source") == p, F.col("daily_spent"))).alias(f"spent_{k}") for k, p in enumerate(platforms, 1)]
    daily = spend.groupBy(calendar_day("campaign_date").alias("day")).agg(*spent)
    created = leads.groupBy(calendar_day("created_at").alias("day")).agg(F.countDistinct("lead_id").alias("x_0"))
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    calendar = span.select("first", F.explode(F.sequence("first", "last")).alias("day"))
    # One row per calendar day from here on.
    trailing = Window.orderBy("day").rowsBetween(1 - days, 0)
    values = [f"x_{k}" for k in range(len(platforms) + 1)]
    observed = (
        calendar.join(daily, "day", "left")
        .withColumns({f"x_{k}": F.coalesce(F.sum(f"spent_{k}").over(trailing), F.lit(0)) for k in range(1, len(values))})
        .where(F.datediff("day", "first") >= days - 1)
        .join(created, "day", "left")
        .fillna(0, ["x_0"])
    )
    sums = [F.sum(_exact(x)).alias(f"s_{i}") for i, x in enumerate(values)]
    products = [
        F.sum(_exact(x) * _exact(y)).alias(f"s_{i}_{j}") for i, x in enumerate(values) for j, y in enumerate(values) if i <= j
    ]
    return observed.agg(F.count(F.lit(1)).alias("n"), *sums, *products)


def _inverse(matrix: list[list[Fraction]]) -> list[list[Fraction]] | None:
    """The exact inverse, None if there is none."""
    size = len(matrix)
    rows = [[*row, *(Fraction(i == j) for j in range(size))] for i, row in enumerate(matrix)]
    for k in range(size):
        pivot = next((i for i in range(k, size) if rows[i][k]), None)
        if pivot is None:
            return None
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [x / rows[k][k] for x in rows[k]]
        rows = [row if i == k else [x - row[k] * y for x, y in zip(row, rows[k], strict=True)] for i, row in enumerate(rows)]
    return [row[size:] for row in rows]


def least_squares(n: int, sums: list[int], products: list[list[int]]) -> list[tuple[float | None, float | None]]:
    """Coefficient and standard error of each predictor, from exact sums over ``n`` observations.

    Entry 0 of ``sums`` and ``products`` is the outcome. Coefficients are None if the data
    leaves one of them or the constant open; errors also if no observation is left over.
    """
    x = range(1, len(sums))
    normal = [[Fraction(n), *(Fraction(sums[j]) for j in x)], *([Fraction(sums[i]), *(Fraction(products[i][j]) for j in x)] for i in x)]
    inverse = _inverse(normal)
    if inverse is None:
        return [(None, None) for _ in x]
    target = [Fraction(sums[0]), *(Fraction(products[0][j]) for j in x)]
    fitted = [sum(a * b for a, b in zip(row, target, strict=True)) for row in inverse]
    spare = n - len(fitted)
    rest = products[0][0] - sum(a * b for a, b in zip(fitted, target, strict=True))
    return [(float(fitted[k]), float(rest / spare * inverse[k][k]) ** 0.5 if spare > 0 else None) for k in x]


def spend_response_model_of(leads: DataFrame, feeds, platforms=AD_PLATFORMS, days: int = SPEND_DAYS) -> DataFrame:
    """Leads a day per rouble of mean daily spend, with standard errors, one row per platform.

    Days count from the ``days``-th day with spend data to the last. Spark sums; the driver
    solves a system of one equation per platform and one for the constant.
    """
    found = spend_response_sums(leads, feeds, platforms, days).first()
    size = range(len(platforms) + 1)
    products = [[int(found[f"s_{min(i, j)}_{max(i, j)}"] or 0) for j in size] for i in size]
    solved = least_squares(found.n, [int(found[f"s_{i}"] or 0) for i in size], products)
    # Predictors were summed over the trailing days; their means are a factor smaller.
    rows = [
        (p, None if b is None else b * days, None if e is None else e * days, found.n)
        for p, (b, e) in zip(platforms, solved, strict=True)
    ]
    return leads.sparkSession.createDataFrame(rows, "utm_source string, leads_per_rouble double, std_error double, days long")


def campaign_anomaly_alerts_of(
    sessions: DataFrame, feeds, paid=PAID_MEDIUMS, baseline_days: int = BASELINE_DAYS, deviations: int = DEVIATIONS
) -> DataFrame:
    """Days on which a campaign's spend or paid visits are far off the ``baseline_days`` days before.

    A campaign is watched from its first day with a row to the last day with a row of any
    campaign, so a campaign that falls silent is reported. Far off means more than
    ``deviations`` standard deviations from the mean; after equal days, any change.
    """
    visits = sessions.where(is_paid("medium", paid) & F.col("visit_date").isNotNull()).groupBy(
        F.lit("visits").alias("metric"), calendar_day("visit_date").alias("day"),
        F.col("source").alias("utm_source"), F.col("medium").alias("utm_medium"), F.col("campaign").alias("utm_campaign"),
    )
    spend = reduce(DataFrame.unionByName, [f.select("campaign_date", *UTM, "daily_spent") for f in feeds]).groupBy(
        F.lit("spend").alias("metric"), calendar_day("campaign_date").alias("day"), *UTM
    )
    daily = visits.agg(F.count(F.lit(1)).alias("value")).unionByName(spend.agg(F.sum("daily_spent").alias("value")))

    # Days without a row become zeros: each row is followed by the gap up to the campaign's next row, or to the end.
    campaign = Window.partitionBy("metric", *UTM).orderBy("day")
    last = F.broadcast(daily.groupBy("metric").agg(F.date_add(F.max("day"), 1).alias("end")))  # a row per metric
    until = F.date_sub(F.coalesce(F.lead("day").over(campaign), F.col("end")), 1)
    series = daily.join(last, "metric").withColumn("until", until).select(
        "metric", *UTM, F.explode(F.sequence("day", "until")).alias("date"), "day", "value"
    )
    series = series.select("metric", F.col("date").alias("day"), *UTM, F.when(F.col("date") == F.col("day"), F.col("value")).otherwise(0).alias("value"))

    before = campaign.rowsBetween(-baseline_days, -1)
    series = series.withColumns(
        {
            "_days": F.count(F.lit(1)).over(before),
            "_sum": F.sum(_exact("value")).over(before).cast("decimal(18,0)"),
            "_squares": F.sum(_exact("value") * _exact("value")).over(before).cast("decimal(36,0)"),
        }
    ).where(F.col("_days") == baseline_days)
    # Both sides of |value - mean| > deviations * deviation, squared and multiplied by the squared number of days.
    off = F.col("value").cast("decimal(18,0)") * baseline_days - F.col("_sum")
    off = off.cast("decimal(19,0)")
    spread = F.col("_squares") * baseline_days - F.col("_sum") * F.col("_sum")
    return series.where(off * off > spread * deviations**2).select(
        "metric", "day", *UTM, "value", (F.col("_sum").cast("double") / baseline_days).alias("baseline_mean")
    )


def creative_conversion_test_of(attributed: DataFrame) -> DataFrame:
    """Each creative's lead rate against that of its campaign's other creatives.

    ``attributed`` has the attribution columns and ``content``. The statistic compares two
    proportions with the campaign's common rate. Small groups stay ``unclear``.
    """
    counts = [F.count(F.lit(1)).alias("visitors"), F.count("lead_id").alias("leads")]
    creatives = attributed.where(F.col("visitor_id").isNotNull()).groupBy(*UTM, "content").agg(*counts)
    campaigns = creatives.groupBy(*[F.col(c).alias(f"of_{c}") for c in UTM]).agg(
        F.sum("visitors").alias("n"), F.sum("leads").alias("k"), F.count(F.lit(1)).alias("contents")
    )
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in UTM])
    both = creatives.join(campaigns.where("contents > 1"), same).withColumns(
        {"other_visitors": F.col("n") - F.col("visitors"), "other_leads": F.col("k") - F.col("leads")}
    )
    rate = F.col("k") / F.col("n")
    gap = F.col("leads") / F.col("visitors") - F.col("other_leads") / F.col("other_visitors")
    z = F.when(
        (F.col("k") > 0) & (F.col("k") < F.col("n")),
        gap / F.sqrt(rate * (1 - rate) * (1 / F.col("visitors") + 1 / F.col("other_visitors"))),
    )
    rarer, smaller = F.least("k", F.col("n") - F.col("k")), F.least("visitors", "other_visitors")
    enough = rarer * smaller >= LEAST_EXPECTED * F.col("n")
    verdict = F.when(enough & (F.col("z") > CLEAR_Z), "better").when(enough & (F.col("z") < -CLEAR_Z), "worse").otherwise("unclear")
    return both.withColumn("z", z).select(
        *UTM, "content", "visitors", "leads", "other_visitors", "other_leads", "z", verdict.alias("verdict")
    )


def campaign_profit_verdict_of(attributed: DataFrame, mart: DataFrame) -> DataFrame:
    """Profit of each campaign with ad cost, against what chance alone may do to it.

    A visitor is worth the amount of their credited lead. The margin is that of a sum of as many
    visitors, drawn from all campaigns, that 95 of 100 such sums keep.
    """
    worth = attributed.where(F.col("visitor_id").isNotNull()).withColumn("worth", F.coalesce("amount", F.lit(0)))
    # Sums of whole numbers are exact in any order, so reruns agree on campaigns at the edge of the margin.
    amount = F.col("worth").cast("decimal(19,0)")
    totals = worth.agg(F.count(F.lit(1)).cast("decimal(19,0)").alias("n"), F.sum(amount).alias("total"), F.sum(amount * amount).alias("squares"))
    variance = F.expr("double(n * squares - total * total) / double(n * (n - 1))")
    spread = F.broadcast(totals.select(F.when(F.col("n") > 1, F.sqrt(variance)).alias("spread")))  # one row
    costs = mart.groupBy(*UTM).agg(F.sum("total_cost").alias("total_cost")).where("total_cost > 0")
    sums = worth.groupBy(*UTM).agg(F.count(F.lit(1)).alias("visitors"), F.sum("worth").alias("revenue"))
    # Tags with a NULL have no cost, so they need no match.
    found = sums.join(costs, list(UTM)).crossJoin(spread).withColumns(
        {"profit": F.col("revenue") - F.col("total_cost"), "margin": CLEAR_Z * F.col("spread") * F.sqrt("visitors")}
    )
    verdict = F.when(F.col("profit") > F.col("margin"), "gain").when(F.col("profit") < -F.col("margin"), "loss").otherwise("unclear")
    return found.select(*UTM, "visitors", "revenue", "total_cost", "profit", "margin", verdict.alias("verdict"))


def lead_arrival_curve_of(first_clicks: DataFrame, leads: DataFrame, platforms=AD_PLATFORMS) -> DataFrame:
    """Share of visitors who have become a lead by each number of days after their first paid click.

    Visitors without a lead count for as long as they could be watched, up to the latest lead of all.
    """
    latest = F.broadcast(leads.agg(F.max("created_at").alias("latest")))  # one row
    visitors = first_clicks.where(F.col("visitor_id").isNotNull() & is_platform("utm_source", platforms)).crossJoin(latest)
    until = F.coalesce("created_at", "latest")
    watched = visitors.where(until >= F.col("visit_date")).groupBy("utm_source", whole_days_between("visit_date", until).alias("days"))
    # One row per platform and day from here on.
    daily = watched.agg(F.count("created_at").alias("new_leads"), F.count(F.lit(1)).alias("watched"))
    longer = Window.partitionBy("utm_source").orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    so_far = Window.partitionBy("utm_source").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    daily = daily.withColumn("at_risk", F.sum("watched").over(longer)).where("new_leads > 0")
    none_yet = F.product(1 - F.col("new_leads") / F.col("at_risk")).over(so_far)
    return daily.select("utm_source", "days", "at_risk", "new_leads", (1 - none_yet).alias("lead_share"))


def campaign_audience_overlap_of(sessions: DataFrame, paid=PAID_MEDIUMS) -> DataFrame:
    """Pairs of paid campaigns with common visitors, and their share in the smaller audience.

    Visitors are first counted per set of campaigns, so a pair is formed once for all visitors with the
    same set. A set is no longer than the list of campaigns.
    """
    # Flags before the values put NULLs last.
    order = F.struct(*[part for c in attribution.VISIT_TAGS for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    clicks = sessions.where(is_paid("medium", paid) & F.col("visitor_id").isNotNull()).select("visitor_id", order.alias("campaign"))
    reached = clicks.groupBy("visitor_id").agg(F.sort_array(F.collect_set("campaign")).alias("campaigns"))
    sets = reached.groupBy("campaigns").agg(F.count(F.lit(1)).alias("visitors"))
    # Each campaign is paired with itself, which gives its audience, and with those after it.
    first = sets.select("visitors", "campaigns", F.posexplode("campaigns").alias("at", "a"))
    pairs = first.select("visitors", "a", F.explode(F.expr("slice(campaigns, at + 1, size(campaigns))")).alias("b"))
    shared = pairs.groupBy("a", "b").agg(F.sum("visitors").alias("shared_visitors"))
    size = shared.where("a = b")
    found = (
        shared.where("a != b")
        .join(size.select("a", F.col("shared_visitors").alias("a_visitors")), "a")
        .join(size.select("b", F.col("shared_visitors").alias("b_visitors")), "b")
    )
    return found.select(
        *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("a", "b") for c in attribution.VISIT_TAGS],
        "a_visitors",
        "b_visitors",
        "shared_visitors",
        (F.col("shared_visitors") / F.least("a_visitors", "b_visitors")).alias("overlap"),
    )


def budget_reallocation_of(funnel: DataFrame, feeds, elasticities=ELASTICITIES) -> DataFrame:
    """The last week's spend of each campaign, and next week's split of the same total that brings the most leads.

    A campaign's weekly leads are taken to be ``rate * spend ** elasticity``. The elasticity, common to all, is
    the one that best explains how each campaign's leads are spread over its own weeks. A rate is that of all
    the campaign's weeks, with one more lead at the average rate, so a campaign without leads so far isn't written
    off. The best split then gives every campaign the same number of leads per further rouble. Without any
    leads, spend stays as it is. Leads of weeks without spend are left out.
    """
    spend = reduce(DataFrame.unionByName, [f.select("campaign_date", *UTM, "daily_spent") for f in feeds])
    spend = spend.groupBy(calendar_day("campaign_date").alias("day"), *UTM).agg(F.sum("daily_spent").alias("spent"))
    last = F.broadcast(spend.agg(F.max("day").alias("last")))  # one row
    daily = spend.withColumn("leads", F.lit(0).cast("long")).unionByName(
        funnel.select(F.col("visit_date").alias("day"), *UTM, F.lit(0).cast("long").alias("spent"), F.col("leads_count").alias("leads"))
    )
    # Week 0 is the last one. One row per campaign and week from here on.
    week = F.floor(F.datediff("last", "day") / 7).alias("week")
    known = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in UTM])
    weekly = daily.crossJoin(last).where(known & (F.col("day") <= F.col("last"))).groupBy(*UTM, week)
    weekly = weekly.agg(F.sum("spent").alias("spent"), F.sum("leads").alias("leads")).where("spent > 0")

    tried = weekly.withColumn("power", F.explode(F.array(*map(F.lit, elasticities))))
    effect = F.pow("spent", "power")
    tried = tried.groupBy(*UTM, "power").agg(
        F.sum(F.when(F.col("week") == 0, F.col("spent"))).alias("current_spend"),
        F.sum("leads").alias("leads"),
        F.sum(effect).alias("effect"),
        F.sum(F.col("leads") * F.log(effect)).alias("fit"),
    )
    totals = tried.groupBy("power").agg(
        F.sum(F.col("fit") - F.col("leads") * F.log("effect")).alias("fit"), (F.sum("leads") / F.sum("effect")).alias("average")
    )
    # One row. Among equally good ones the lowest elasticity moves the least money.
    best = totals.agg(F.max(F.struct(F.round("fit", 6).alias("fit"), (-F.col("power")).alias("low"), "average")).alias("best"))
    best = best.select((-F.col("best.low")).alias("power"), F.col("best.average").alias("average"))

    # Rates relative to the average one; all are 0 without any leads.
    relative = (F.col("leads") + 1) / (F.col("average") * F.col("effect") + 1)
    campaigns = tried.join(F.broadcast(best), "power").where("current_spend > 0")
    campaigns = campaigns.withColumn("rate", relative * F.col("average")).withColumn("pull", F.pow(relative, 1 / (1 - F.col("power"))))
    sums = F.broadcast(campaigns.agg(F.sum("current_spend").alias("budget"), F.sum("pull").alias("pulls")))  # one row
    share = F.col("budget") * F.col("pull") / F.col("pulls")
    planned = campaigns.crossJoin(sums).withColumn("planned_spend", F.when(F.col("average") > 0, share).otherwise(F.col("current_spend")))
    return planned.select(
        *UTM,
        "current_spend",
        "planned_spend",
        (F.col("rate") * F.pow("current_spend", "power")).alias("current_leads"),
        (F.col("rate") * F.pow("planned_spend", "power")).alias("planned_leads"),
        (F.col("rate") * F.col("power") * F.pow("planned_spend", F.col("power") - 1)).alias("marginal_leads"),
    )


def spend_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many more leads a day each extra rouble of daily spend brings, per ad platform."""
    return spend_response_model_of(scan_leads(spark, data_dir), scan_ad_feeds(spark, data_dir).values())


def campaign_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign-days whose spend or paid visits are far off their recent level."""
    t = load_tables(spark, data_dir)
    return campaign_anomaly_alerts_of(t.sessions, t.feed_list)


def creative_conversion_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether an ad creative turns visitors into leads better or worse than its campaign's others."""
    sessions, leads = scan_sessions(spark, data_dir), scan_leads(spark, data_dir)
    return creative_conversion_test_of(
        attribution.last_paid_click(sessions, leads, keep=("content",), extra_tiebreak=("content",))
    )


def campaign_profit_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which campaigns surely earn back their ad cost, which surely lose money, and which are open."""
    t = load_tables(spark, data_dir)
    attributed = attribution.last_paid_click(t.sessions, t.leads)
    return campaign_profit_verdict_of(attributed, build_mart(attributed, t.feed_list))


def lead_arrival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that a visitor becomes a lead within so many days of their first paid click, per ad platform."""
    sessions, leads = scan_sessions(spark, data_dir), scan_leads(spark, data_dir)
    return lead_arrival_curve_of(attribution.first_paid_click(sessions, leads), leads)


def campaign_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid campaigns that reach the same people, so that one can leave the other's audience out."""
    return campaign_audience_overlap_of(scan_sessions(spark, data_dir))


def budget_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next week's ad budget per campaign, split so that it brings the most leads."""
    t = load_tables(spark, data_dir)
    return budget_reallocation_of(campaign_funnel(attribution.last_paid_click(t.sessions, t.leads)), t.feed_list)
