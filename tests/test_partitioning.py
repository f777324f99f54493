"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

import pytest

from deedflow.jobs import params as P
from deedflow.operators import trends
from deedflow.plans import extract
from deedflow.plans.analysis import market_trend
from deedflow.sources.tables import read_release_lines, read_sale_extract


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_clean_extract_independent_of_partitions(spark, sf001, parts):
    lines = read_release_lines(spark, sf001)
    base = extract.clean_sales(lines, P.RUN_DATE, P.EARLIEST)
    other = extract.clean_sales(lines.repartition(parts), P.RUN_DATE, P.EARLIEST)
    assert base.exceptAll(other).count() == 0 and other.exceptAll(base).count() == 0


@pytest.mark.parametrize("parts", [1, 5])
def test_trends_independent_of_partitions(spark, sf001, parts):
    sales = read_sale_extract(spark, sf001)
    shuffled = sales.repartition(parts)
    a = market_trend(sales, P.EXAMPLE_SEARCH, P.RUN_DATE)
    b = market_trend(shuffled, P.EXAMPLE_SEARCH, P.RUN_DATE)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    filled = sales.fillna(0.0, subset=["purchase_price"])
    c = trends.rolling_mean_price(filled, block=100)
    d = trends.rolling_mean_price(filled.repartition(parts), block=1000)
    assert c.exceptAll(d).count() == 0 and d.exceptAll(c).count() == 0
