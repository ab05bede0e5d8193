"""Incremental last-paid-click attribution for visits and leads that arrive late and out of order.

The carried state is small per visitor and exact:

* ``visits``: each visitor's best paid visit so far (the one the attribution
  would pick). A new batch can only replace it with a better one, so the new
  state is the best of (old best, batch's paid visits) - the same window pick
  the batch attribution uses.
* ``leads``: every lead seen so far, one row per lead_id. All of them are
  kept, because a later paid visit can move the credit point and make a
  different lead the first one after it.

After each step the attribution is ``credit_leads(visits, leads)`` and the
funnel its daily aggregate, so a visitor whose later paid click arrives
leaves the old day and key. Whatever the arrival order, after the last batch
the tables equal the batch results over all rows.

Streams are driven by ``foreachBatch`` with a checkpoint; every step runs
through :class:`~clickcredit.streaming.state.CarriedState`, so a replayed
micro-batch is skipped and a stopped one is redone from the previous state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampNTZType

from clickcredit.config import PAID_MEDIUMS, WON_STATUS
from clickcredit.functions.predicates import is_paid
from clickcredit.operators import attribution, funnel
from clickcredit.sources.schemas import ATTRIBUTION, LEADS
from clickcredit.streaming.sources import stream_table
from clickcredit.streaming.state import CarriedState

VISIT_STATE = StructType(
    [
        StructField("visitor_id", StringType()),
        StructField("visit_date", TimestampNTZType()),
        StructField("source", StringType()),
        StructField("medium", StringType()),
        StructField("campaign", StringType()),
    ]
)
LEAD_STATE = StructType([f for f in LEADS.fields if f.name != "learning_format"])
FUNNEL = StructType(
    [
        StructField("visit_date", DateType()),
        StructField("utm_source", StringType()),
        StructField("utm_medium", StringType()),
        StructField("utm_campaign", StringType()),
        StructField("visitors_count", LongType()),
        StructField("leads_count", LongType()),
        StructField("purchases_count", LongType()),
        StructField("revenue", LongType()),
    ]
)


def advance_visits(best_so_far: DataFrame, new_sessions: DataFrame, paid=PAID_MEDIUMS) -> DataFrame:
    """Best paid visit per visitor after adding ``new_sessions``."""
    fresh = new_sessions.where(is_paid("medium", paid)).select(*VISIT_STATE.fieldNames())
    return attribution.pick_visit(best_so_far.select(*VISIT_STATE.fieldNames()).unionByName(fresh))


def advance_leads(leads_so_far: DataFrame, new_leads: DataFrame) -> DataFrame:
    """All leads seen so far, one row per lead_id."""
    return leads_so_far.select(*LEAD_STATE.fieldNames()).unionByName(new_leads.select(*LEAD_STATE.fieldNames())).dropDuplicates(
        ["lead_id"]
    )


def attributed_from(written) -> DataFrame:
    """Attribution built from a step's stored visit and lead state."""
    return attribution.credit_leads(written("visits", VISIT_STATE), written("leads", LEAD_STATE))


def step_tables(state: CarriedState, new_sessions: DataFrame, new_leads: DataFrame, paid=PAID_MEDIUMS, won=WON_STATUS) -> dict:
    """The tables of the next step: the state, then attribution and funnel built from it."""
    return {
        "visits": advance_visits(state.read("visits", VISIT_STATE), new_sessions, paid),
        "leads": advance_leads(state.read("leads", LEAD_STATE), new_leads),
        "attribution": attributed_from,
        "funnel": lambda written: funnel.campaign_funnel(written("attribution", ATTRIBUTION), won),
    }


class IncrementalAttribution:
    """Last-paid-click attribution and funnel kept current as visits and leads arrive."""

    def __init__(self, spark: SparkSession, root: str, paid=PAID_MEDIUMS, won=WON_STATUS):
        self.spark = spark
        self.state = CarriedState(spark, f"{root.rstrip('/')}/state")
        self.paid = paid
        self.won = won

    def apply(self, batch: int, new_sessions: DataFrame, new_leads: DataFrame) -> bool:
        """Add one batch of rows; False when the batch was already applied."""
        last = self.state.last_batch()
        if last is not None and batch <= last:
            return False
        self.state.write(batch, step_tables(self.state, new_sessions, new_leads, self.paid, self.won))
        return True

    def attribution(self) -> DataFrame:
        return self.state.read("attribution", ATTRIBUTION)

    def funnel(self) -> DataFrame:
        return self.state.read("funnel", FUNNEL)

    def visits(self) -> DataFrame:
        return self.state.read("visits", VISIT_STATE)

    def leads(self) -> DataFrame:
        return self.state.read("leads", LEAD_STATE)


def _as_events(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Visits and leads in one stream, so one checkpoint orders both."""
    visit_rows = sessions.select(F.lit("visit").alias("kind"), *[F.col(c) for c in VISIT_STATE.fieldNames()])
    lead_rows = leads.select(
        F.lit("lead").alias("kind"),
        *[F.col(c).alias("lead_visitor_id" if c == "visitor_id" else c) for c in LEAD_STATE.fieldNames()],
    )
    return visit_rows.unionByName(lead_rows, allowMissingColumns=True)


def _split_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    visits = events.where(F.col("kind") == "visit").select(*VISIT_STATE.fieldNames())
    leads = events.where(F.col("kind") == "lead").select(
        *[F.col("lead_visitor_id").alias(c) if c == "visitor_id" else F.col(c) for c in LEAD_STATE.fieldNames()]
    )
    return visits, leads


def run_attribution_stream(
    spark: SparkSession,
    sessions_stream: DataFrame,
    leads_stream: DataFrame,
    root: str,
    paid=PAID_MEDIUMS,
    won=WON_STATUS,
) -> IncrementalAttribution:
    """Process every row available in both streams (then stop) and return the maintained tables.

    Progress lives in ``root/checkpoint`` and the state in ``root/state``; run
    it again after a stop, or when more files have arrived, to continue.
    """
    job = IncrementalAttribution(spark, root, paid, won)

    def apply(batch_df: DataFrame, batch_id: int) -> None:
        visits, leads = _split_events(batch_df)
        job.apply(batch_id, visits, leads)

    query = (
        _as_events(sessions_stream, leads_stream)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{root.rstrip('/')}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return job


def stream_attribution_from(spark: SparkSession, data_dir: str, root: str, max_files_per_trigger: int | None = None):
    """Stream the sessions and leads tables under ``data_dir`` through the incremental attribution."""
    sessions = stream_table(spark, data_dir, "sessions", max_files_per_trigger)
    leads = stream_table(spark, data_dir, "leads", max_files_per_trigger)
    return run_attribution_stream(spark, sessions, leads, root)

