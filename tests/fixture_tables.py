"""A small hand-made set of the four tables, with the cases the attribution must get right.

All ids, tags, amounts and texts are made up for the tests. Each visitor
exercises one rule; the expected report rows in the tests were worked out by
hand from the rules, not produced by running the code.
"""

from __future__ import annotations

import datetime

from clickcredit.sources.schemas import AD_FEED, LEADS, SESSIONS
from clickcredit.sources.tables import Tables


def ts(text: str | None):
    return None if text is None else datetime.datetime.fromisoformat(text)


# visitor_id, visit_date, source, medium, campaign
SESSION_ROWS = [
    ("v01", "2024-03-01 09:00:00", "vk", "cpc", "beta"),  # loses to a later paid visit the same day
    ("v01", "2024-03-01 10:00:00", "yandex", "cpc", "alpha"),
    ("v02", "2024-03-01 11:00:00", "yandex", "cpc", "alpha"),
    ("v02", "2024-03-02 08:00:00", "search", "organic", None),  # later organic visit
    ("v03", "2024-03-01 08:00:00", "vk", "cpc", "beta"),  # precedes the lead but is not the last paid visit
    ("v03", "2024-03-01 12:00:00", "yandex", "cpc", "alpha"),
    ("v04", "2024-03-01 13:00:00", "vk", "cpc", "beta"),
    ("v05", "2024-03-01 23:00:00", "vk", "cpc", "beta"),
    ("v06", "2024-03-02 09:00:00", "vk", "cpm", "beta"),
    ("v07", "2024-03-02 10:00:00", "yandex", "cpc", "alpha"),  # cost but no lead
    ("v08", "2024-03-03 10:00:00", "yandex", "cpc", None),  # NULL campaign
    ("v09", "2024-03-03 11:00:00", "telegram", "tg", "gamma"),  # tied visits
    ("v09", "2024-03-03 11:00:00", "telegram", "cpp", "gamma"),  # wins the tie
    ("v10", "2024-03-03 12:00:00", "search", "organic", None),  # never paid
    ("v11", "2024-03-03 13:00:00", "vk", "CPC", "beta"),  # upper case is not paid
    ("v12", "2024-03-03 14:00:00", None, None, None),  # NULL medium is not paid
]

# visitor_id, lead_id, amount, created_at, closing_reason, status_id
LEAD_ROWS = [
    ("v01", "L01", 1000, "2024-03-03 09:00:00", "won", 142),  # 47 hours is 1 day
    ("v02", "L02", 500, "2024-03-04 11:00:00", "won", 142),
    ("v03", "L03", 700, "2024-03-01 11:59:00", "won", 142),  # before the last paid visit
    ("v04", "L04", 50, "2024-03-01 13:00:00", "lost", 143),  # revenue but no purchase; same instant as the visit
    ("v05", "L05", 300, "2024-03-02 01:00:00", "won", 142),  # the earlier of two leads
    ("v05", "L06", 900, "2024-03-11 22:00:00", "won", 142),  # counted only by the lag report
    ("v06", "L07", 200, "2024-03-04 09:00:00", None, 142),  # won but not a purchase
    ("v08", "L08", None, "2024-03-03 15:00:00", None, 1),  # open lead
    ("v09", "L09", 400, "2024-03-08 11:00:00", "won", 142),  # counted twice by the lag report
    ("v10", "L10", 800, "2024-03-04 12:00:00", "won", 142),  # never attributed
]

# campaign_date, utm_source, utm_medium, utm_campaign, daily_spent
YA_ROWS = [
    ("2024-03-01 00:00:00", "yandex", "cpc", "alpha", 60),
    ("2024-03-01 12:00:00", "yandex", "cpc", "alpha", 40),  # second row for one day
    ("2024-03-02 00:00:00", "yandex", "cpc", "alpha", 80),
    ("2024-03-03 00:00:00", "yandex", "cpc", None, 30),  # NULL campaign never joins
    ("2024-03-04 00:00:00", "yandex", "cpc", "alpha", 70),  # no visitor that day
]
VK_ROWS = [
    ("2024-03-01 00:00:00", "vk", "cpc", "beta", 1600),  # ROI is exactly -78.125
    ("2024-03-02 00:00:00", "vk", "cpm", "beta", 0),  # zero cost
]


def sessions_df(spark, rows=SESSION_ROWS):
    data = [(v, ts(t), f"https://school.test/{v}", s, m, c, None) for v, t, s, m, c in rows]
    return spark.createDataFrame(data, SESSIONS)


def leads_df(spark, rows=LEAD_ROWS):
    data = [(lid, v, ts(t), amt, reason, status, None) for v, lid, amt, t, reason, status in rows]
    return spark.createDataFrame(data, LEADS)


def feed_df(spark, rows, first_ad: int):
    data = [(first_ad + i, 7, f"{c} campaign", s, m, c, "banner", ts(t), spent) for i, (t, s, m, c, spent) in enumerate(rows)]
    return spark.createDataFrame(data, AD_FEED)


def fixture_tables(spark, sessions=SESSION_ROWS, leads=LEAD_ROWS, ya=YA_ROWS, vk=VK_ROWS) -> Tables:
    return Tables(
        sessions_df(spark, sessions),
        leads_df(spark, leads),
        {"ya_ads": feed_df(spark, ya, 100), "vk_ads": feed_df(spark, vk, 200)},
    )


def write_tables(tables: Tables, folder: str) -> str:
    """Store the tables as Parquet under ``folder`` in the layout the (spark, data_dir) jobs read."""
    tables.sessions.write.mode("overwrite").parquet(f"{folder}/sessions.parquet")
    tables.leads.write.mode("overwrite").parquet(f"{folder}/leads.parquet")
    for name, df in tables.feeds.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
