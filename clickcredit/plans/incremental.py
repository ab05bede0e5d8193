"""Day-by-day processing: a rolling backfill of the mart and a daily merge into a persisted mart.

Both take the tables one calendar day at a time (by ``visit_date``,
``created_at`` and ``campaign_date``; rows without a time go with the first
day). After the last day the mart equals the batch mart over the whole tables.

``rolling_mart_backfill`` carries each visitor's best paid visit, every lead and the
spend seen so far. A day's step adds what its own rows come to; days are merged each
time their number has doubled (:class:`~clickcredit.streaming.state.GrowingState`), so
the work of all steps grows with the rows and not with the rows times the days.

``mart_daily_upsert`` first works out, for all days at once, what each day
changes in the campaign funnel (:mod:`clickcredit.operators.history`). A day's
step then adds up the changes of those visit days that it touches and rewrites
only them in the mart, which is partitioned by visit_date. A step reads no mart
rows and is recorded after its merge, so one stopped half-way is redone in full.
A key that vanished stays as a row without counts, so that a visit day that lost
all its rows is rewritten too; readers drop such rows.

When an input file is added or replaced, the next run of ``mart_daily_upsert`` works
out the changes again, compares what they say of the finished days with the mart,
rewrites the visit days that differ (late rows cause such days) and goes on with
the days not yet merged. Progress of ``rolling_mart_backfill`` belongs to one version of the
input files; it starts over on a new one.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from clickcredit.config import FEEDS
from clickcredit.functions.dates import calendar_day
from clickcredit.functions.predicates import is_paid
from clickcredit.operators import attribution, funnel, history
from clickcredit.session import source_dir
from clickcredit.sources.schemas import CAMPAIGN_MART, MART_COLUMNS
from clickcredit.sources.sinks import write_table
from clickcredit.sources.tables import Tables, load_tables, table_path
from clickcredit.streaming.attribution import LEAD_STATE, VISIT_STATE
from clickcredit.streaming.state import CarriedState, GrowingState

SPEND_STATE = StructType(
    [
        StructField("feed", StringType()),
        StructField("campaign_date", DateType()),
        StructField("utm_source", StringType()),
        StructField("utm_medium", StringType()),
        StructField("utm_campaign", StringType()),
        StructField("total_cost", LongType()),
    ]
)
# Tables that a daily step carries on.
CARRIED = {"visits": VISIT_STATE, "leads": LEAD_STATE, "spend": SPEND_STATE}
CHANGES = StructType(
    [
        StructField("day", DateType()),
        StructField("visit_date", DateType()),
        *[StructField(c, StringType()) for c in funnel.UTM],
        *[StructField(c, LongType()) for c in ("credits", "amounts", *history.MEASURES)],
    ]
)


def input_version(spark: SparkSession, data_dir: str) -> int:
    """A number that stands for the present files of the raw tables."""
    names = ["sessions", "leads", *FEEDS]
    files = [spark.read.format("binaryFile").load(table_path(data_dir, name)) for name in names]
    # Only names, times and sizes are listed; no file is read.
    listed = reduce(DataFrame.unionByName, [f.select("path", "modificationTime", "length") for f in files])
    return listed.agg(F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first()[0]


def _batch(day: datetime.date) -> int:
    return (day - datetime.date(1970, 1, 1)).days


def batch_days(tables: Tables) -> list[datetime.date]:
    """The calendar days on which any visit, lead or spend row falls, ascending.

    One row per distinct day reaches the driver: the schedule, bounded by the
    time span, not by the data volume.
    """
    days = [tables.sessions.select(calendar_day("visit_date").alias("d")), tables.leads.select(calendar_day("created_at").alias("d"))]
    days += [f.select(calendar_day("campaign_date").alias("d")) for f in tables.feed_list]
    union = reduce(DataFrame.unionByName, days).where(F.col("d").isNotNull()).distinct()
    return sorted(r["d"] for r in union.collect())


def stage_by_day(spark: SparkSession, tables: Tables, first_day: datetime.date, folder: str) -> Tables:
    """Write each table once, partitioned by the day its rows arrive on, and read it back.

    Rows without a time arrive on ``first_day``. Each daily step then reads
    only its own partition, so a backfill over many days reads every row once
    instead of scanning the whole tables every day.
    """

    def staged(df: DataFrame, column: str, name: str) -> DataFrame:
        day = F.coalesce(calendar_day(column), F.lit(first_day))
        # Range-partitioned by day, then by row position: each task holds a contiguous run of
        # days and writes a file for each of those only (not one for every day it happens to
        # read), and a very large day, even one made of identical rows, spans several tasks.
        rows = (
            df.withColumn("batch_day", day)
            .withColumn("_position", F.monotonically_increasing_id())
            .repartitionByRange("batch_day", "_position")
            .drop("_position")
        )
        write_table(rows, f"{folder}/{name}", partition_by=("batch_day",))
        return read_staged(spark, df, f"{folder}/{name}")

    feeds = {name: staged(df, "campaign_date", name) for name, df in tables.feeds.items()}
    return Tables(staged(tables.sessions, "visit_date", "sessions"), staged(tables.leads, "created_at", "leads"), feeds)


def read_staged(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """A table staged by :func:`stage_by_day`, read with its known schema (so an empty one reads too)."""
    return spark.read.schema(StructType(raw.schema.fields + [StructField("batch_day", DateType())])).parquet(path)


def _on_day(df: DataFrame, day: datetime.date) -> DataFrame:
    return df.where(F.col("batch_day") == F.lit(day)).drop("batch_day")


def _spend_rows(feeds: dict[str, DataFrame]) -> DataFrame:
    per_feed = [funnel.feed_spend(df).select(F.lit(name).alias("feed"), "*") for name, df in feeds.items()]
    return reduce(DataFrame.unionByName, per_feed)


def _merged(rows: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """What rows of the carried tables come to: one visit per visitor, one row per lead, one total per spend key."""
    spend_key = [c for c in SPEND_STATE.fieldNames() if c != "total_cost"]
    return {
        "visits": attribution.pick_visit(rows["visits"]),
        "leads": rows["leads"].dropDuplicates(["lead_id"]),
        "spend": rows["spend"].groupBy(*spend_key).agg(F.sum("total_cost").alias("total_cost")),
    }


def _day_step(state: GrowingState, staged: Tables, day: datetime.date) -> dict[str, DataFrame]:
    added = {
        "visits": attribution.pick_visit(_on_day(staged.sessions, day).where(is_paid("medium"))),
        "leads": _on_day(staged.leads, day).dropDuplicates(["lead_id"]),
        "spend": _spend_rows({name: _on_day(df, day) for name, df in staged.feeds.items()}),
    }
    if not state.merges:
        return added
    return _merged({name: state.read(name, CARRIED[name]).unionByName(df) for name, df in added.items()})


def daily_steps(spark: SparkSession, tables: Tables, root: str):
    """The carried state and, for each day not yet applied, (batch number, step tables).

    The inputs are staged by day before the first step; a restart after any
    recorded step reuses the staged copy.
    """
    state = GrowingState(spark, f"{root.rstrip('/')}/state")
    days = batch_days(tables)
    # Only the columns that the state keeps are staged.
    tables = Tables(tables.sessions.select(*VISIT_STATE.names), tables.leads.select(*LEAD_STATE.names), tables.feeds)
    if not days:
        return state, []
    if not state.steps():
        staged = stage_by_day(spark, tables, days[0], f"{root.rstrip('/')}/arrivals")
    else:
        staged = Tables(
            read_staged(spark, tables.sessions, f"{root}/arrivals/sessions"),
            read_staged(spark, tables.leads, f"{root}/arrivals/leads"),
            {name: read_staged(spark, df, f"{root}/arrivals/{name}") for name, df in tables.feeds.items()},
        )

    def pending():
        for day in days:
            batch = _batch(day)
            last = state.last_batch()
            if last is None or batch > last:
                yield batch, _day_step(state, staged, day)

    return state, pending()


def mart_from(state: GrowingState) -> DataFrame:
    """The campaign mart built from the visits, leads and spend carried so far."""
    carried = _merged({name: state.read(name, schema) for name, schema in CARRIED.items()})
    credited = attribution.credit_leads(carried["visits"], carried["leads"])
    return funnel.campaign_mart(funnel.campaign_funnel(credited), carried["spend"].drop("feed"))


def run_daily(spark: SparkSession, tables: Tables, root: str) -> GrowingState:
    """Apply every day not yet applied, in order, and return the carried state."""
    state, steps = daily_steps(spark, tables, root)
    for batch, step in steps:
        state.write(batch, step)
    return state


def rolling_mart_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the campaign mart day by day, carrying attribution state; resumes after a stop."""
    root = f"{source_dir(spark, 'rolling_mart_backfill', data_dir)}/input={input_version(spark, data_dir)}"
    state = run_daily(spark, load_tables(spark, data_dir), root)
    if not state.steps():
        return spark.createDataFrame([], CAMPAIGN_MART)
    return mart_from(state).select(*MART_COLUMNS)


def _in_days(column: str, days) -> Column:
    known = F.col(column).isin([d for d in days if d is not None])
    return known | F.col(column).isNull() if None in days else known


def _merge(rows: DataFrame, mart: str) -> None:
    """Replace the visit days that ``rows`` have, and no others."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("visit_date").parquet(mart)


def outdated_days(stored: DataFrame, expected: DataFrame) -> list[datetime.date | None]:
    """Visit days whose rows differ between two marts: bounded by the time span, not by the data volume."""
    signed = [rows.select(*MART_COLUMNS, F.lit(sign).alias("sign")) for rows, sign in ((stored, -1), (expected, 1))]
    different = signed[0].unionByName(signed[1]).groupBy(*MART_COLUMNS).agg(F.sum("sign").alias("sign")).where("sign != 0")
    return [row.visit_date for row in different.select("visit_date").distinct().collect()]


def mart_daily_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each day's recomputed campaign rows into the persisted mart; returns the mart after the last day."""
    root = source_dir(spark, "mart_daily_upsert", data_dir)
    mart, version = f"{root}/mart", input_version(spark, data_dir)
    tables = load_tables(spark, data_dir)
    days = batch_days(tables)
    state, merged = CarriedState(spark, f"{root}/progress"), CarriedState(spark, f"{root}/merged_version")

    def changes_until(day: datetime.date) -> DataFrame:
        return spark.read.schema(CHANGES).parquet(f"{root}/changes").where(F.col("day") <= F.lit(day))

    def with_spend(changes: DataFrame) -> DataFrame:
        return funnel.campaign_mart(history.funnel_from(changes), spark.read.schema(SPEND_STATE).parquet(f"{root}/spend").drop("feed"))

    def read_mart() -> DataFrame:
        return spark.read.schema(CAMPAIGN_MART).parquet(mart).where("visitors_count is not null").select(*MART_COLUMNS)

    if merged.last_batch() != version:
        # Until the finished days agree with the new files, the mart belongs to no version.
        merged.write(0, {})
        found = history.funnel_changes(history.credited_spans(tables.sessions, tables.leads, days[0] if days else None))
        write_table(found.repartition("visit_date"), f"{root}/changes", partition_by=("visit_date",))
        write_table(funnel.campaign_spend(tables.feed_list), f"{root}/spend")
        if state.last() is None:
            write_table(spark.createDataFrame([], CAMPAIGN_MART), mart, partition_by=("visit_date",))
        else:
            finished = datetime.date(1970, 1, 1) + datetime.timedelta(days=state.last_batch())
            expected = with_spend(changes_until(finished)).where("visitors_count is not null")
            outdated = outdated_days(read_mart(), expected)
            if outdated:
                # A row without counts per day, so that a day that lost all its rows is rewritten too.
                blank = spark.createDataFrame([(day,) for day in outdated], "visit_date date")
                _merge(expected.where(_in_days("visit_date", outdated)).unionByName(blank, allowMissingColumns=True), mart)
        merged.write(version, {})

    # The visit days that each day touches: bounded by the time span, not by the data volume.
    touched: dict[datetime.date, list] = {}
    if days:
        for row in changes_until(days[-1]).select("day", "visit_date").distinct().collect():
            touched.setdefault(row.day, []).append(row.visit_date)
    for day in days:
        if state.last_batch() is not None and _batch(day) <= state.last_batch():
            continue
        if day in touched:
            # One task per visit day adds up and writes that day's rows: aggregates, one per campaign and day of change.
            _merge(with_spend(changes_until(day).where(_in_days("visit_date", touched[day])).repartition("visit_date")), mart)
        state.write(_batch(day), {})
    return read_mart()
