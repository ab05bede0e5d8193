"""Schema checks on read, CSV export round trips and the ingest jobs."""

from __future__ import annotations

import datetime
import glob
import os
import shutil

import pytest
from fixture_tables import fixture_tables, write_tables
from pyspark.sql import functions as F

from clickcredit.plans import jobs
from clickcredit.sources import ingest
from clickcredit.sources.schemas import ATTRIBUTION, SESSIONS
from clickcredit.sources.sinks import read_csv_report, write_csv_report
from clickcredit.sources.tables import SchemaMismatch, read_table, scan_sessions


def test_missing_column_fails(spark, scratch):
    spark.createDataFrame([("v1", "cpc")], "visitor_id string, medium string").write.parquet(f"{scratch}/sessions.parquet")
    with pytest.raises(SchemaMismatch, match="sessions.visit_date is missing"):
        scan_sessions(spark, scratch)


def _files(spark, parts, folder: str) -> None:
    """Store each DataFrame as one file of the table ``folder``, in the order of their names."""
    os.makedirs(folder)
    for k, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{folder}.{k}")
        shutil.copy(glob.glob(f"{folder}.{k}/part-*.parquet")[0], f"{folder}/{k} of many.parquet")


@pytest.mark.parametrize("complete_first", [True, False])
def test_one_file_that_lacks_a_column_fails(spark, tables, scratch, complete_first):
    write_tables(fixture_tables(spark), f"{scratch}/whole")
    for name in ["leads", "ya_ads", "vk_ads"]:
        shutil.copytree(f"{scratch}/whole/{name}.parquet", f"{scratch}/{name}.parquet")
    parts = [tables.sessions, tables.sessions.drop("medium")]
    _files(spark, parts if complete_first else parts[::-1], f"{scratch}/sessions.parquet")
    with pytest.raises(SchemaMismatch, match="sessions.medium is missing"):
        scan_sessions(spark, scratch)
    with pytest.raises(SchemaMismatch, match="sessions.medium is missing"):
        jobs.nightly_attribution_job(spark, scratch)


def test_complete_files_with_edge_values_pass(spark, tables, scratch):
    # Made-up medium at the very end of all texts, which the search for incomplete files looks for.
    edge = tables.sessions.withColumn("medium", F.lit("\U0010ffff"))
    _files(spark, [tables.sessions, edge, tables.sessions.limit(0)], f"{scratch}/sessions.parquet")
    assert scan_sessions(spark, scratch).count() == 2 * tables.sessions.count()


def test_mistyped_column_fails(spark, scratch):
    bad = spark.createDataFrame([("v1", "yesterday")], "visitor_id string, visit_date string")
    for c in ["landing_page", "source", "medium", "campaign", "content"]:
        bad = bad.withColumn(c, F.lit(None).cast("string"))
    bad.write.parquet(f"{scratch}/sessions.parquet")
    with pytest.raises(SchemaMismatch, match="visit_date is string"):
        scan_sessions(spark, scratch)


def test_narrow_integers_and_dates_are_widened(spark, scratch):
    df = spark.createDataFrame([(1, datetime.date(2024, 3, 1), 5)], "ad_id int, campaign_date date, daily_spent int")
    for c in ["campaign_id"]:
        df = df.withColumn(c, F.lit(7))
    for c in ["campaign_name", "utm_source", "utm_medium", "utm_campaign", "utm_content"]:
        df = df.withColumn(c, F.lit("x"))
    df.write.parquet(f"{scratch}/ya_ads.parquet")
    from clickcredit.sources.schemas import AD_FEED

    row = read_table(spark, f"{scratch}/ya_ads.parquet", AD_FEED, "ya_ads").first()
    assert row["campaign_date"] == datetime.datetime(2024, 3, 1) and row["daily_spent"] == 5


def test_extra_columns_are_dropped_and_order_fixed(spark, scratch):
    # Made-up visit with an extra column and the columns in another order.
    df = spark.createDataFrame(
        [("x", "cpc", "v1", datetime.datetime(2024, 3, 1, 9), "p", "s", "c", "t")],
        "extra string, medium string, visitor_id string, visit_date timestamp_ntz, landing_page string, source string, campaign string, content string",
    )
    df.write.parquet(f"{scratch}/sessions.parquet")
    assert scan_sessions(spark, scratch).columns == SESSIONS.fieldNames()


def test_csv_round_trip_keeps_every_value(spark, scratch):
    # Made-up rows covering NULL versus empty text, Cyrillic, spaces, quotes, commas, new lines,
    # leading zeros and microseconds.
    rows = [
        ("0001", datetime.datetime(2024, 3, 1, 9, 0, 0, 123456), "Лето скидки ", "cpc", "", "0012", None, None, "Оплата, \"получена\"\nдалее", 142),
        (None, None, None, None, None, None, datetime.datetime(2024, 3, 2), 0, "", None),
        (" v3", datetime.datetime(2024, 3, 3), "a" * 186 + " ", "tg", "x", "L", datetime.datetime(2024, 3, 3, 1), -5, "ok", 143),
    ]
    df = spark.createDataFrame(rows, ATTRIBUTION)
    path = write_csv_report(df, f"{scratch}/csv")
    back = read_csv_report(spark, path, ATTRIBUTION)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_single_file_export_keeps_order(spark, scratch):
    df = spark.range(0, 50).selectExpr("cast(49 - id as long) as amount").orderBy("amount")
    path = write_csv_report(df, f"{scratch}/ordered", single_file=True)
    parts = [p for p in spark.sparkContext.wholeTextFiles(path).collect() if p[0].endswith(".csv")]
    assert len(parts) == 1
    lines = parts[0][1].strip().split("\n")
    assert lines[0] == "amount" and [int(x) for x in lines[1:]] == list(range(50))


def test_ingest_sessions_splits_and_dedups(spark, tables):
    # Made-up repeats and incomplete rows on top of the hand-made visits.
    extra = spark.createDataFrame(
        [
            ("v01", datetime.datetime(2024, 3, 1, 9), "https://school.test/v01", "vk", "cpc", "beta", None),
            (None, datetime.datetime(2024, 3, 1, 9), "p", "vk", "cpc", "beta", None),
            ("v99", None, "p", "vk", "cpc", "beta", None),
        ],
        SESSIONS,
    )
    clean, quarantine = ingest.split_sessions(tables.sessions.unionByName(extra))
    assert clean.count() == tables.sessions.count()
    assert quarantine.count() == 2


def test_ingest_gathers_no_rows_before_equal_ones_are_together(spark, tables, capsys):
    ingest.split_sessions(tables.sessions)[0].explain()
    plan = capsys.readouterr().out
    assert "Aggregate" in plan and "Aggregate" not in plan.split("hashpartitioning")[-1]


def test_unique_feed_rows_keep_one_copy_per_ad_and_day(spark, tables):
    ya = tables.feeds["ya_ads"]
    doubled = {"ya_ads": ya.unionByName(ya), "vk_ads": tables.feeds["vk_ads"]}
    out = ingest.unique_feed_rows(doubled)
    assert out.count() == ya.count() + tables.feeds["vk_ads"].count()
    assert out.columns[0] == "feed"
