"""Approximate reports within their stated error, and small hand-made series."""

from __future__ import annotations

import collections
import datetime as dt

from pyspark.sql import functions as F

from deedflow.jobs import analysis as jobs
from deedflow.operators import stats, trends
from deedflow.schema import CLEAN_SALES, SALE_COLUMNS
from deedflow.sources.tables import read_sale_extract


def _prices_by(spark, data_dir, key):
    rows = read_sale_extract(spark, data_dir).where(
        "contract_date IS NOT NULL AND purchase_price IS NOT NULL").collect()
    groups = collections.defaultdict(list)
    for r in rows:
        groups[key(r)].append(r.purchase_price)
    return groups


def _rank_ok(values, v, q, err=0.01):
    n = len(values)
    below = sum(1 for x in values if x < v)
    above = sum(1 for x in values if x > v)
    return v in values and below <= (q + err) * n and above <= (1 - q + err) * n


def test_approx_monthly_median_rank_error(spark, sf001):
    groups = _prices_by(spark, sf001, lambda r: (r.contract_date.replace(day=1)))
    got = jobs.approx_monthly_median_price(spark, sf001).collect()
    exact = {r.month_end: r.median_price for r in jobs.monthly_median_price(spark, sf001).collect()}
    assert {r.month_end for r in got} == set(exact)
    for r in got:
        values = groups.get(r.month_end.replace(day=1), [])
        if not values:
            assert r.approx_median_price is None
        else:
            assert _rank_ok(values, r.approx_median_price, 0.5)


def test_approx_deciles_rank_error(spark, sf001):
    groups = _prices_by(spark, sf001, lambda r: r.contract_date.year)
    for r in jobs.approx_price_deciles(spark, sf001).collect():
        values = groups[r.contract_year]
        assert r.sales == len(values) and len(r.deciles) == 9
        assert r.deciles == sorted(r.deciles)
        for i, v in enumerate(r.deciles, start=1):
            assert _rank_ok(values, v, i / 10)


def test_approx_distinct_within_five_percent(spark, sf001):
    rows = read_sale_extract(spark, sf001).where("locality IS NOT NULL AND property_id IS NOT NULL").collect()
    exact = collections.defaultdict(set)
    for r in rows:
        exact[r.locality].add(r.property_id)
    got = {r.locality: r.approx_properties for r in jobs.approx_distinct_properties(spark, sf001).collect()}
    assert set(got) == set(exact)
    for loc, ids in exact.items():
        assert abs(got[loc] - len(ids)) <= 0.05 * len(ids)


def _sales(spark, rows):
    """Rows of (contract_date, purchase_price, area) as clean-sales rows."""
    full = []
    for i, (d, p, a) in enumerate(rows):
        rec = dict.fromkeys(SALE_COLUMNS)
        rec.update(property_id=str(i), contract_date=d, purchase_price=p, area=a, locality="Dun Ridge")
        full.append(tuple(rec[c] for c in SALE_COLUMNS))
    return spark.createDataFrame(full, CLEAN_SALES)


def test_monthly_series_with_gap(spark):
    prices = {1: [100, 300], 2: [400], 4: [500], 5: [600], 6: [700], 7: [800], 8: [900], 9: [1000]}
    rows = [(dt.date(2023, m, 10), float(p), 500.0) for m, ps in prices.items() for p in ps]
    sales = _sales(spark, rows)
    med = trends.rolling_median_price(trends.monthly_median_price(sales)).orderBy("month_end").collect()
    assert [r.median_price for r in med] == [200, 400, None, 500, 600, 700, 800, 900, 1000]
    assert [r.rolling_median_price for r in med] == [None] * 8 + [750]
    vol = trends.rolling_median_volume(trends.monthly_sales_volume(sales)).orderBy("month_end").collect()
    assert [r.sales for r in vol] == [2, 1, 0, 1, 1, 1, 1, 1, 1]
    assert [r.rolling_median_sales for r in vol] == [None] * 5 + [1, 1, 1, 1]


def test_rolling_mean_of_46_sales(spark):
    rows = [(dt.date(2020, 1, 1) + dt.timedelta(days=i), float(i + 1), 500.0) for i in range(46)]
    for block in (45, 50, 1 << 16):
        got = trends.rolling_mean_price(_sales(spark, rows), block=block).orderBy("contract_date").collect()
        assert [r.rolling_mean_price for r in got] == [None] * 44 + [23.0, 24.0]


def test_blocked_rolling_mean_equals_plain_window(spark, sf001):
    sales = read_sale_extract(spark, sf001).fillna(0.0, subset=["purchase_price"])
    small_blocks = trends.rolling_mean_price(sales, block=64)
    big_block = trends.rolling_mean_price(sales)
    assert small_blocks.exceptAll(big_block).count() == 0


def test_outliers_histogram_and_scaling(spark):
    prices = [100.0] * 9 + [250.0, 1200.0]
    sales = _sales(spark, [(dt.date(2023, 1, 1), p, 500.0) for p in prices])
    out = stats.price_outliers(sales).collect()
    assert [r.purchase_price for r in out] == [1200.0] and abs(out[0].z_score - 3.133) < 1e-3
    same = _sales(spark, [(dt.date(2023, 1, 1), 5.0, 1.0)] * 4)
    assert stats.price_outliers(same).count() == 0 and stats.drop_price_outliers(same).count() == 0
    hist = _sales(spark, [(dt.date(2023, 1, 1), p, 1.0) for p in (0.0, 49999.0, 50000.0, 160000.0)])
    assert sorted(tuple(r) for r in stats.price_histogram(hist).collect()) == [
        (0.0, 2), (50000.0, 1), (150000.0, 1)]
    areas = _sales(spark, [(dt.date(2023, 1, 1), 1.0, a) for a in (100.0, 500.0, 2500.0)])
    scaled = sorted(r.scaled_area for r in stats.scale_area(areas).collect())
    assert [round(x, 6) for x in scaled] == [499.6, 500.0, 502.0]
    cal = trends.flag_provisional(trends.monthly_calendar(areas), dt.date(2024, 6, 12)).collect()
    assert cal[0].cutoff == dt.date(2024, 3, 5) and cal[0].provisional is False


def test_top_sales_by_locality_uses_partial_limit(spark, sf001):
    plan = jobs.top_sales_by_locality(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    ranks = jobs.top_sales_by_locality(spark, sf001).groupBy("locality").agg(F.max("rank").alias("m"))
    assert ranks.where("m > 5").count() == 0


def test_fill_calendar_and_union_operator(spark):
    from deedflow.operators import records

    monthly = spark.createDataFrame(
        [(dt.date(2023, 1, 31), 2), (dt.date(2023, 4, 30), 1)], "month_end date, sales bigint")
    filled = trends.fill_calendar(monthly, "month", fill={"sales": 0}).orderBy("month_end").collect()
    assert [(r.month_end.month, r.sales) for r in filled] == [(1, 2), (2, 0), (3, 0), (4, 1)]
    daily = spark.createDataFrame([(dt.date(2024, 2, 28), 1.0), (dt.date(2024, 3, 1), 2.0)],
                                  "contract_date date, median_price double")
    assert trends.fill_calendar(daily, "day").count() == 3
    current = spark.createDataFrame([("1", "a")], "property_id string, sale_counter string")
    archived = spark.createDataFrame([("2",)], "property_id string")
    stacked = sorted(tuple(r) for r in records.union_layouts(current, archived).collect())
    assert stacked == [("1", "a", "current"), ("2", None, "archived")]


def test_previous_row_across_small_blocks(spark, sf001):
    sales = read_sale_extract(spark, sf001)
    small = trends.resale_intervals(sales)
    import deedflow.operators.trends as t

    rows = sales.where("property_id IS NOT NULL AND contract_date IS NOT NULL").select(
        "property_id", "contract_date", "purchase_price").distinct()
    order = [F.col("property_id"), F.col("contract_date"), F.col("purchase_price").asc_nulls_first()]
    tiny_blocks = t.previous_row(rows, order, ["property_id"], ["contract_date"], block=2)
    assert tiny_blocks.where("previous_contract_date IS NOT NULL").count() == small.count()


def test_trailing_mean_matches_python_for_random_blocks(spark):
    import random

    rng = random.Random(7)
    for _ in range(4):
        n = rng.randint(40, 260)
        block = rng.choice([45, 46, 50, 64, 97, 300])
        rows = 3 if n < 45 else 45
        values = [float(rng.randint(0, 9)) for _ in range(n)]
        df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k int, v double")
        got = trends.trailing_mean(df, "v", [F.col("k")], rows=rows, block=block, out="m")
        by_key = {r.k: r.m for r in got.collect()}
        for i in range(n):
            want = None if i < rows - 1 else sum(values[i - rows + 1:i + 1]) / rows
            assert (by_key[i] is None) == (want is None)
            if want is not None:
                assert abs(by_key[i] - want) < 1e-9
