"""Streaming and day-by-day jobs: late and out-of-order rows, restarts, replays and merges
all end in the batch results."""

from __future__ import annotations

import datetime
from itertools import islice

from fixture_tables import LEAD_ROWS, SESSION_ROWS, fixture_tables, leads_df, sessions_df, write_tables

from clickcredit.operators import attribution, funnel, history
from clickcredit.plans import incremental, streams
from clickcredit.session import source_dir
from clickcredit.sources.schemas import LEADS, SESSIONS
from clickcredit.streaming.aggregates import row_digest
from clickcredit.streaming.attribution import run_attribution_stream
from clickcredit.streaming.sources import stream_files
from clickcredit.streaming.state import CarriedState


def multiset(df):
    return sorted(map(tuple, df.collect()), key=repr)


def drop_files(spark, frames, folder):
    """Write each frame as its own file in ``folder`` (one arrival each)."""
    for i, df in enumerate(frames):
        df.coalesce(1).write.mode("append").parquet(folder)


def test_attribution_stream_late_rows_and_restart(spark, scratch):
    # Arrival order is deliberately scrambled: later visits first, the visit that
    # should win for v01 last, and leads before the visits they belong to.
    arrivals_s = [SESSION_ROWS[8:], SESSION_ROWS[2:8], SESSION_ROWS[:1], SESSION_ROWS[1:2]]
    arrivals_l = [LEAD_ROWS[5:], LEAD_ROWS[:5]]
    landing_s, landing_l, root = f"{scratch}/in/sessions", f"{scratch}/in/leads", f"{scratch}/job"

    def run():
        s = stream_files(spark, landing_s, SESSIONS, max_files_per_trigger=1)
        l = stream_files(spark, landing_l, LEADS, max_files_per_trigger=1)
        return run_attribution_stream(spark, s, l, root)

    drop_files(spark, [sessions_df(spark, r) for r in arrivals_s[:2]], landing_s)
    drop_files(spark, [leads_df(spark, arrivals_l[0])], landing_l)
    first = run()
    partial = {r["visitor_id"]: r for r in first.attribution().collect()}
    assert partial["v05"]["lead_id"] == "L06"  # only the later lead has arrived so far

    drop_files(spark, [sessions_df(spark, r) for r in arrivals_s[2:]], landing_s)
    drop_files(spark, [leads_df(spark, arrivals_l[1])], landing_l)
    job = run()  # restart: continues from the checkpoint and the carried state

    t = fixture_tables(spark)
    expected = attribution.last_paid_click(t.sessions, t.leads)
    assert multiset(job.attribution()) == multiset(expected)
    assert multiset(job.funnel()) == multiset(funnel.campaign_funnel(expected))
    assert multiset(run().attribution()) == multiset(expected)  # nothing new: nothing changes


def test_registered_streams_on_many_small_files(spark, scratch):
    data_dir = write_tables(fixture_tables(spark), f"{scratch}/tables")
    t = fixture_tables(spark)
    lpc = attribution.last_paid_click(t.sessions, t.leads)
    got = streams.streaming_last_paid_click(spark, data_dir, max_files_per_trigger=1)
    assert multiset(got) == multiset(lpc)
    got = streams.streaming_campaign_funnel(spark, data_dir, max_files_per_trigger=1)
    assert multiset(got) == multiset(funnel.campaign_funnel(lpc))
    doubled = f"{scratch}/doubled"
    write_tables(fixture_tables(spark, sessions=SESSION_ROWS + SESSION_ROWS[:5]), doubled)
    dedup = streams.streaming_session_dedup(spark, doubled, max_files_per_trigger=1)
    assert multiset(dedup) == multiset(t.sessions.distinct())
    spend = streams.streaming_daily_ad_spend(spark, data_dir, max_files_per_trigger=1)
    assert sorted(map(tuple, spend.collect())) == sorted(
        [(datetime.date(2024, 3, d), s, v) for d, s, v in [(1, "vk", 1600), (1, "yandex", 100), (2, "vk", 0), (2, "yandex", 80), (3, "yandex", 30), (4, "yandex", 70)]]
    )


def test_daily_backfill_and_upsert_equal_the_batch_mart(spark, scratch):
    data_dir = write_tables(fixture_tables(spark), f"{scratch}/tables")
    t = fixture_tables(spark)
    expected = multiset(funnel.build_mart(attribution.last_paid_click(t.sessions, t.leads), t.feed_list))
    assert multiset(incremental.rolling_mart_backfill(spark, data_dir)) == expected
    assert multiset(incremental.mart_daily_upsert(spark, data_dir)) == expected
    assert multiset(incremental.mart_daily_upsert(spark, data_dir)) == expected  # rerun changes nothing


def test_upsert_removes_a_day_whose_visitor_moved(spark, scratch):
    # Made-up visitor whose only visit on day one is displaced by a paid visit on day two.
    sessions = [("w1", "2024-04-01 10:00:00", "yandex", "cpc", "alpha"), ("w1", "2024-04-02 10:00:00", "vk", "cpc", "beta")]
    data_dir = write_tables(fixture_tables(spark, sessions=sessions, leads=[], ya=[], vk=[]), f"{scratch}/tables")
    mart = incremental.mart_daily_upsert(spark, data_dir)
    assert [(r["visit_date"], r["utm_source"]) for r in mart.collect()] == [(datetime.date(2024, 4, 2), "vk")]


def test_carried_state_survives_a_stop_mid_step(spark, scratch):
    state = CarriedState(spark, f"{scratch}/state")
    schema = "n long"
    state.write(10, {"t": spark.createDataFrame([(1,)], schema)})
    state.write(11, {"t": spark.createDataFrame([(2,)], schema)})
    # A stop after the tables of step 12 were written but before it was recorded:
    spark.createDataFrame([(3, "t")], "t__n long, _table string").write.mode("overwrite").partitionBy("_table").parquet(
        f"{scratch}/state/slot=0/_tables"
    )
    reopened = CarriedState(spark, f"{scratch}/state")
    assert reopened.last_batch() == 11
    assert [r["n"] for r in reopened.read("t", schema).collect()] == [2]


def test_carried_state_keeps_empty_and_derived_tables(spark, scratch):
    state = CarriedState(spark, f"{scratch}/state")
    # Two tables stored together, one of them empty, and one table derived from the stored ones.
    state.write(
        1,
        {
            "full": spark.createDataFrame([(1, "x"), (2, None)], "n long, s string"),
            "empty": spark.createDataFrame([], "n long, s string"),
            "derived": lambda written: written("full", "n long, s string").where("n > 1"),
        },
    )
    reopened = CarriedState(spark, f"{scratch}/state")
    assert reopened.last_batch() == 1
    assert sorted(tuple(r) for r in reopened.read("full", "n long, s string").collect()) == [(1, "x"), (2, None)]
    assert reopened.read("empty", "n long, s string").collect() == []
    assert [tuple(r) for r in reopened.read("derived", "n long, s string").collect()] == [(2, None)]
    # The next step reads the previous one while writing the other slot.
    reopened.write(2, {"full": reopened.read("full", "n long, s string").where("n = 2")})
    assert [tuple(r) for r in CarriedState(spark, f"{scratch}/state").read("full", "n long, s string").collect()] == [(2, None)]


def test_later_days_and_late_rows_reach_the_mart(spark, scratch):
    # Made-up visitors: the second file brings a new day and a late row for the first one.
    first = [("w1", "2024-04-01 10:00:00", "yandex", "cpc", "alpha")]
    more = [("w2", "2024-04-03 10:00:00", "vk", "cpc", "beta"), ("w3", "2024-04-01 09:00:00", "vk", "cpc", "beta")]
    data_dir = write_tables(fixture_tables(spark, sessions=first, leads=[], ya=[], vk=[]), f"{scratch}/tables")
    assert incremental.mart_daily_upsert(spark, data_dir).count() == 1
    sessions_df(spark, more).write.mode("append").parquet(f"{data_dir}/sessions.parquet")
    t = fixture_tables(spark, sessions=first + more, leads=[], ya=[], vk=[])
    expected = multiset(funnel.build_mart(attribution.last_paid_click(t.sessions, t.leads), t.feed_list))
    assert multiset(incremental.mart_daily_upsert(spark, data_dir)) == expected
    assert multiset(incremental.rolling_mart_backfill(spark, data_dir)) == expected


def test_upsert_without_paid_visits_is_empty(spark, scratch):
    sessions = [("w1", "2024-04-01 10:00:00", "direct", "organic", None)]
    data_dir = write_tables(fixture_tables(spark, sessions=sessions, leads=[], ya=[], vk=[]), f"{scratch}/tables")
    assert incremental.mart_daily_upsert(spark, data_dir).collect() == []


def test_streams_read_folder_tables_on_uri_paths(spark, scratch):
    data_dir = "file:" + write_tables(fixture_tables(spark), f"{scratch}/tables")
    t = fixture_tables(spark)
    assert multiset(streams.streaming_session_dedup(spark, data_dir)) == multiset(t.sessions.distinct())
    assert streams.streaming_paid_visits_hourly(spark, data_dir).count() > 0


def test_row_digests_tell_similar_rows_apart(spark):
    # Made-up rows that a careless encoding would mix up; the last one repeats the first.
    rows = [("ab", "c", None), ("a", "bc", None), ("ab", "c", ""), ("ab", "c", "-"), ("", "3:abc", None), (None, "3:abc", None), ("ab", "c", None)]
    times = ["2024-03-01 09:00:00.000001"] * 7 + ["2024-03-01 09:00:00.000002"]
    df = spark.createDataFrame([(*r, t) for r, t in zip([*rows, rows[0]], times)], "a string, b string, c string, t string")
    df = df.withColumn("t", df.t.cast("timestamp_ntz"))
    assert df.select(row_digest(df)).distinct().count() == df.distinct().count() == 7


def test_changes_add_up_to_the_funnel_of_every_day(spark):
    # Made-up visitors: replaced clicks, a lead that comes after the replacement, rows without visitor, time or amount.
    visits = [
        ("w1", "2024-04-01 10:00:00", "yandex", "cpc", "alpha"),
        ("w1", "2024-04-03 10:00:00", "vk", "cpc", "beta"),
        ("w2", "2024-04-01 11:00:00", "vk", "cpc", "beta"),
        ("w3", None, "vk", "cpc", "beta"),
        ("w3", "2024-04-02 10:00:00", "yandex", "cpc", "alpha"),
        (None, "2024-04-02 12:00:00", "yandex", "cpc", None),
    ]
    created = [
        ("w1", "L1", 100, "2024-04-01 12:00:00", "paid", 142),
        ("w1", "L2", 200, "2024-04-03 09:00:00", "paid", 142),
        ("w2", "L3", None, "2024-04-02 09:00:00", None, 142),
        ("w3", "L4", 50, "2024-04-04 09:00:00", "paid", 142),
    ]
    days = [datetime.date(2024, 4, d) for d in (1, 2, 3, 4)]
    sessions, leads = sessions_df(spark, visits), leads_df(spark, created)
    changes = history.funnel_changes(history.credited_spans(sessions, leads, days[0]))
    for day in days:
        so_far = history.funnel_from(changes.where(changes.day <= day)).where("visitors_count is not null")
        known = sessions.where(f"visit_date is null or to_date(visit_date) <= '{day}'")
        expected = funnel.campaign_funnel(attribution.last_paid_click(known, leads.where(f"to_date(created_at) <= '{day}'")))
        assert multiset(so_far.select(expected.columns)) == multiset(expected)


def test_new_files_cause_few_steps_and_rewrite_few_days(spark, scratch):
    # Made-up visitors. The second file brings a new day, a late row for the first day, and moves w3 from the third day to the new one.
    first = [
        ("w1", "2024-04-01 10:00:00", "yandex", "cpc", "alpha"), ("w2", "2024-04-02 10:00:00", "vk", "cpc", "beta"),
        ("w3", "2024-04-03 10:00:00", "vk", "cpc", "beta"),
    ]
    more = [("w3", "2024-04-04 10:00:00", "vk", "cpc", "beta"), ("w4", "2024-04-01 09:00:00", "vk", "cpc", "beta")]
    data_dir = write_tables(fixture_tables(spark, sessions=first, leads=[], ya=[], vk=[]), f"{scratch}/tables")
    root = source_dir(spark, "mart_daily_upsert", data_dir)

    def files():
        stored = spark.read.parquet(f"{root}/mart").select("visit_date", "_metadata.file_path").distinct().collect()
        return {(r.visit_date.day, r.file_path) for r in stored}

    def steps():
        return CarriedState(spark, f"{root}/progress").last()[0] + 1

    def check(sessions):
        t = fixture_tables(spark, sessions=sessions, leads=[], ya=[], vk=[])
        expected = funnel.build_mart(attribution.last_paid_click(t.sessions, t.leads), t.feed_list)
        assert multiset(incremental.mart_daily_upsert(spark, data_dir)) == multiset(expected)

    check(first)
    before = files()
    assert steps() == 3
    sessions_df(spark, more).write.mode("append").parquet(f"{data_dir}/sessions.parquet")
    check(first + more)
    assert steps() == 4
    assert {day for day, _ in before & files()} == {2}

    # All rows of the first day are taken back.
    sessions_df(spark, first[1:]).write.mode("overwrite").parquet(f"{data_dir}/sessions.parquet")
    check(first[1:])
    assert steps() == 4


def test_backfill_stores_what_each_day_adds_and_goes_on_after_a_stop(spark, scratch):
    # Made-up visitors: a new one every day, and the first one comes back on the fifth day.
    visits = [(f"w{d}", f"2024-04-0{d} 10:00:00", "vk", "cpc", "beta") for d in range(1, 8)]
    visits.append(("w1", "2024-04-05 12:00:00", "yandex", "cpc", "alpha"))
    t = fixture_tables(spark, sessions=visits)
    t = type(t)(t.sessions, t.leads.where("false"), {name: feed.where("false") for name, feed in t.feeds.items()})
    tables = f"{scratch}/state/_tables"

    def stored():
        rows = spark.read.parquet(tables).where("_table = 'visits'").groupBy("_step").count()
        return {row["_step"]: row["count"] for row in rows.collect()}

    state, steps = incremental.daily_steps(spark, t, scratch)
    for batch, step in islice(steps, 5):
        state.write(batch, step)
    assert stored() == {1: 1, 2: 2, 3: 1, 4: 4, 5: 2}
    # A stop after tables of the sixth day were written but before it was recorded:
    spark.read.parquet(f"{tables}/_step=5").write.partitionBy("_table").parquet(f"{tables}/_step=6")
    state = incremental.run_daily(spark, t, scratch)
    assert stored() == {1: 1, 2: 2, 3: 1, 4: 4, 5: 2, 6: 1, 7: 1}
    expected = funnel.build_mart(attribution.last_paid_click(t.sessions, t.leads), t.feed_list)
    assert multiset(incremental.mart_from(state)) == multiset(expected)
