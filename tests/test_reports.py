"""Reports against their reference SQL."""

from __future__ import annotations

import os

import pytest

from resale_analytics.plans import reports, reports_sql

from .conftest import data_root
from .frames import assert_same_rows, run_sql


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("job, sql", [
    (reports.seller_concentration, reports_sql.SELLER_CONCENTRATION_SQL),
    (reports.monthly_price_trend, reports_sql.MONTHLY_PRICE_TREND_SQL),
    (reports.late_arrival_report, reports_sql.LATE_ARRIVAL_REPORT_SQL),
])
def test_report_equals_its_sql(spark, job, sql, tables):
    folder = os.path.join(data_root(), tables)
    assert_same_rows(job(spark, folder), run_sql(folder, sql))
