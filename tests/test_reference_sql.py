"""Every query with reference SQL returns the same rows as that SQL run by DuckDB over the same tables.

The reference SQL is written independently of the DataFrame plans (joins
first, ranks afterwards; integer arithmetic for the exact ratios), so the
comparison checks both the semantics and the plan rewrites.
"""

from __future__ import annotations

import importlib

import pytest
from oracle import assert_matches_sql

MODULES = ["core", "kpis", "audits", "traffic", "jobs", "streams", "assists", "credit", "cohorts", "decisions", "exports"]
# Day-by-day jobs replay every calendar day; they are checked on the small tables in test_incremental.
SLOW = {"mart_daily_upsert", "rolling_mart_backfill"}
ORDERED = {"last_paid_click_top", "campaign_daily_top", "top_campaign_days_by_roi", "campaign_daily_full"}


def _cases():
    for module in MODULES:
        sql = importlib.import_module(f"clickcredit.plans.{module}_sql").REFERENCE_SQL
        for name, text in sql.items():
            if name not in SLOW:
                yield pytest.param(module, name, text, id=name)


@pytest.mark.parametrize("module,name,sql", list(_cases()))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, test_data_dir, folder, module, name, sql):
    data_dir = f"{test_data_dir}/{folder}"
    query = getattr(importlib.import_module(f"clickcredit.plans.{module}"), name)
    assert_matches_sql(query(spark, data_dir), data_dir, sql, ordered=name in ORDERED)
