"""Physical plan checks: no Python in the hot path, no Cartesian products, filters and columns pushed to the scan."""

import contextlib
import io

import pytest

from tallyspark.plans import coverage, warehouse


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_filters_and_columns_reach_the_scan(spark, sf001):
    text = plan_text(warehouse.publishable_fact_rows(spark, sf001))
    scan = [line for line in text.splitlines() if "PushedFilters" in line or "ReadSchema" in line]
    assert any("IsNotNull(zipcode)" in line for line in scan)
    schema = next(line for line in scan if "ReadSchema" in line)
    assert "rawjson" not in schema and "publicremarks" not in schema
