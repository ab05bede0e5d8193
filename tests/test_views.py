"""SQL over the registered views gives the same rows as the DataFrame functions."""

from __future__ import annotations

from collections import Counter

import pytest

from clickcredit.plans import core
from clickcredit.plans.views import register_views


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_views_answer_sql(spark, test_data_dir, folder):
    data_dir = f"{test_data_dir}/{folder}"
    names = register_views(spark, data_dir, prefix="t_")
    assert set(names) == {
        "t_sessions", "t_leads", "t_ya_ads", "t_vk_ads", "t_last_paid_click", "t_last_click_if_paid",
        "t_campaign_funnel", "t_campaign_spend", "t_campaign_mart",
    }
    assert multiset(spark.sql("SELECT * FROM t_campaign_mart")) == multiset(core.campaign_mart(spark, data_dir))
    assert multiset(spark.sql("SELECT * FROM t_last_click_if_paid")) == multiset(
        core.attribute_last_click_if_paid(spark, data_dir)
    )
    profit = spark.sql(
        """
        SELECT utm_source, sum(total_cost) AS total_cost, sum(revenue) AS total_revenue,
               sum(revenue) - sum(total_cost) AS profit
        FROM t_campaign_mart WHERE utm_source IN ('yandex', 'vk')
        GROUP BY utm_source ORDER BY utm_source DESC NULLS LAST
        """
    )
    assert profit.collect() == core.channel_profit(spark, data_dir).collect()


def test_view_queries_prune_the_scan(spark, test_data_dir):
    register_views(spark, f"{test_data_dir}/sf0.01", prefix="p_")
    plan = spark.sql("SELECT visit_date, count(*) FROM p_sessions WHERE medium = 'cpc' GROUP BY visit_date")
    text = plan._jdf.queryExecution().executedPlan().toString()
    # Only the two columns the statement uses are read, and the filter reaches the Parquet scan.
    assert "ReadSchema: struct<visit_date:timestamp_ntz,medium:string>" in text
    assert "EqualTo(medium,cpc)" in text
