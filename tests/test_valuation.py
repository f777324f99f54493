"""Comparable sales, price index, price model, turning points and land, against plain versions."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from statistics import median

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from deedflow.jobs import valuation as jobs
from deedflow.operators import addresses, comparables, land, price_index, price_model, turning_points
from deedflow.schema import CLEAN_SALES, SALE_COLUMNS
from tests.frames import assert_same_rows, duck_rows, spark_rows

RNG = random.Random(5)


def sales_table(spark, rows):
    """A clean sales table from dicts; columns that are not named are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in SALE_COLUMNS) for r in rows], CLEAN_SALES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_comparable_sales_match_a_plain_join(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(spark_rows(jobs.comparable_sales(spark, data_dir)), duck_rows(data_dir, jobs.COMPARABLE_SALES_SQL))


def test_comparables_in_crowded_cells_and_at_the_bounds(spark, monkeypatch):
    monkeypatch.setattr(comparables, "BUCKET_ROWS", 40)
    day = dt.date(2020, 1, 1)
    rows = [{"property_id": str(i), "locality": "Hot", "contract_date": day + dt.timedelta(RNG.randrange(900)),
             "area": RNG.choice([0.0, 255.9, 256.0, 400.0, 512.0, 1024.0, 128.0, None, math.inf, -5.0]),
             "purchase_price": RNG.choice([None, 0.0, 1.0, 5.0, 7.5, 900.0]),
             "primary_purpose": RNG.choice([None, "Residence"])} for i in range(900)]
    rows += rows[:50] + [{"property_id": "x"}, {"property_id": "y", "locality": "Hot"}]

    def like(a, b):
        return (a["contract_date"] and b["contract_date"] and None not in (a["area"], b["area"])
                and math.isfinite(a["area"]) and a["primary_purpose"] == b["primary_purpose"]
                and a["area"] / 2 <= b["area"] <= a["area"] * 2
                and 1 <= (a["contract_date"] - b["contract_date"]).days <= 365 and (b["purchase_price"] or 0) > 0)

    want = []
    for a in rows:
        prices = [b["purchase_price"] for b in rows if "area" in a and "area" in b and like(a, b)]
        want.append((a["property_id"], None, a.get("locality"), a.get("contract_date"), a.get("purchase_price"),
                     len(prices), median(prices) if prices else None))
    got = spark_rows(comparables.comparable_sales(sales_table(spark, rows)))
    assert_same_rows(got, (got[0], want))


def test_price_index_equals_least_squares_over_all_levels(spark):
    rows = []
    for p in range(60):
        for year in RNG.sample(range(2000, 2012), RNG.choice([1, 2, 3, 5])):
            rows += [{"property_id": f"p{p}", "contract_date": dt.date(year, 3, 1 + k),
                      "purchase_price": math.exp(RNG.gauss(13 + (year - 2000) / 20, 0.3))} for k in range(RNG.choice([1, 1, 2]))]
    island = [{"property_id": "far", "contract_date": dt.date(y, 1, 1), "purchase_price": 100.0} for y in (2030, 2031)]
    odd = [{"property_id": None, "contract_date": dt.date(2001, 1, 1), "purchase_price": 5.0}, {"property_id": "p1"},
           {"property_id": "p1", "contract_date": dt.date(2001, 1, 1), "purchase_price": 0.0}]
    got = {r.contract_year: r for r in price_index.repeat_sale_index(
        sales_table(spark, rows + rows[:9] + island + odd)).collect()}

    years_of = {}
    for r in rows:
        years_of.setdefault(r["property_id"], set()).add(r["contract_date"].year)
    resold = [r for r in rows if len(years_of[r["property_id"]]) > 1]
    properties, years = sorted({r["property_id"] for r in resold}), sorted({r["contract_date"].year for r in resold})
    design = np.zeros((len(resold), len(properties) + len(years)))
    for i, r in enumerate(resold):
        design[i, properties.index(r["property_id"])] = design[i, len(properties) + years.index(r["contract_date"].year)] = 1
    levels = np.linalg.lstsq(design, np.log([r["purchase_price"] for r in resold]), rcond=None)[0][len(properties):]
    assert sorted(got) == years + [2030, 2031]
    for year, level in zip(years, levels):
        assert math.isclose(got[year].price_index, 100 * math.exp(level - levels[0]), rel_tol=1e-9)
        assert got[year].sales == sum(r["contract_date"].year == year for r in resold)
    assert got[2030].price_index is None and got[2031].sales == 1
    assert price_index.repeat_sale_index(sales_table(spark, odd)).collect() == []


def test_price_model_beats_last_years_median_and_ignores_new_prices(spark, data_root, scratch):
    sales = spark.read.schema(CLEAN_SALES).parquet(f"{data_root}/sf0.1/sale_extract.parquet")
    split = dt.date(2023, 1, 1)
    model = price_model.fit_price_model(sales, split)
    model.write().save(f"{scratch}/model")
    estimated = price_model.estimate_prices(sales, PipelineModel.load(f"{scratch}/model"), split)
    assert estimated.count() == sales.where(F.col("contract_date") >= split).count()
    assert estimated.where("estimated_price IS NULL OR estimated_price <= 0").isEmpty()
    last_year = sales.where("year(contract_date) = 2022 AND purchase_price > 0").agg(F.median("purchase_price")).first()[0]
    mine, simple = estimated.where("purchase_price > 0").agg(
        F.avg(F.abs(F.log(F.col("estimated_price") / F.col("purchase_price")))),
        F.avg(F.abs(F.log(F.lit(last_year) / F.col("purchase_price"))))).first()
    assert mine < 0.95 * simple
    errors = price_model.valuation_error(estimated).collect()
    assert {r.contract_year for r in errors} == {2023, 2024} and all(r.mean_log_error < 0.5 for r in errors)

    dearer = sales.withColumn("purchase_price", F.when(F.col("contract_date") >= split, 1.0).otherwise(F.col("purchase_price")))
    again = price_model.estimate_prices(dearer, model, split)
    total = F.sum("estimated_price")
    assert math.isclose(again.agg(total).first()[0], estimated.agg(total).first()[0], rel_tol=1e-12)
    assert price_model.fit_price_model(sales.limit(0), split) is None
    assert price_model.estimate_prices(sales, None, split).first().estimated_price == 1.0


def every_cut(n, shortest):
    for count in range(n // shortest):
        for cuts in itertools.combinations(range(shortest, n), count):
            edges = [0, *cuts, n]
            if all(b - a >= shortest for a, b in zip(edges, edges[1:])):
                yield edges


def test_turning_points_equal_an_exhaustive_search():
    rng = np.random.default_rng(7)
    turned = 0
    for _ in range(150):
        n, shortest = int(rng.integers(1, 19)), int(rng.integers(2, 5))
        x = np.sort(rng.choice(40, n, replace=False)).astype(float)
        y = np.interp(x, [0, 15, 40], rng.normal(0, 3, 3)) + rng.normal(0, 0.1, n)
        got = turning_points.cut_series(x, y, shortest)
        if n < 2 * shortest:
            assert got == [0]
            continue
        price = 3 * np.mean(np.diff(y) ** 2) / 2 * math.log(n)

        def cost(edges):
            fits = [np.polynomial.Polynomial.fit(x[a:b], y[a:b], 1) for a, b in zip(edges, edges[1:])]
            return sum(np.sum((y[a:b] - fit(x[a:b])) ** 2) + price for fit, a, b in zip(fits, edges, edges[1:]))

        assert math.isclose(cost([*got, n]), min(map(cost, every_cut(n, shortest))), rel_tol=1e-9, abs_tol=1e-12)
        turned += len(got) > 1
    assert turned > 20


def test_turning_points_of_localities(spark):
    def month(i):
        return dt.date(2000 + i // 12, i % 12 + 1, 15)

    rows = [{"locality": "Bend", "contract_date": month(i), "purchase_price": 1000 * math.exp(0.02 * min(i, 35))}
            for i in range(60) for _ in range(2)]
    rows += [{"locality": "Flat", "contract_date": month(i), "purchase_price": 500.0} for i in range(0, 80, 2)]
    rows += [{"locality": "Once", "contract_date": month(3), "purchase_price": 5.0}, {"locality": "Once"}, {}]
    rows += [{"locality": "Once", "contract_date": month(9), "purchase_price": 0.0}]
    got = {(r.locality, r.points): r for r in turning_points.trend_turning_points(sales_table(spark, rows)).collect()}
    once, flat = got["Once", 1], got["Flat", 40]
    assert once.yearly_growth is None and once.first_month == once.last_month == dt.date(2000, 4, 30)
    assert math.isclose(flat.yearly_growth, 0, abs_tol=1e-9) and flat.last_month == dt.date(2006, 7, 31)
    bend = sorted((r for r in got.values() if r.locality == "Bend"), key=lambda r: r.first_month)
    assert len(bend) == 2 and bend[0].points + bend[1].points == 60
    assert math.isclose(bend[0].yearly_growth, math.expm1(0.24), rel_tol=1e-6) and abs(bend[1].yearly_growth) < 1e-6


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_address_links_equal_comparing_all_pairs(spark):
    streets = ["High St", "High Rd", "Hugh St", "O'Dwyer Rd", "Quarry Ave", "Quary Ave", "X", "", "Éire Way"]
    places = ["Dun Ridge", "Dun Ridgee", "Kestrel Downs", "Ash Bay", "A"]

    def misspell(text):
        for _ in range(RNG.randrange(4)):
            at = RNG.randrange(len(text) + 1)
            text = text[:at] + RNG.choice(["", "e", "x", " "]) + text[at + RNG.randrange(2):]
        return text

    known = [(RNG.choice("12"), RNG.choice(streets), RNG.choice(places)) for _ in range(60)]
    unsure = [(h, misspell(s), misspell(p)) for h, s, p in known * 4]
    odd = [(None, "High St", "Ash Bay"), ("1", None, "Ash Bay"), ("3", "High St", "Ash Bay")]
    want = set()
    for house, street, place in set(unsure) | {odd[2]}:
        away = {k: edit_distance(f"{street}, {place}".lower(), f"{k[1]}, {k[2]}".lower()) for k in set(known) if k[0] == house}
        nearest = min(away.values(), default=9)
        want |= {(house, street, place, k[1], k[2], d) for k, d in away.items() if d == nearest <= 2}
    schema = "house_number string, street_name string, locality string"
    got = addresses.link_addresses(
        spark.createDataFrame(unsure + odd, schema), spark.createDataFrame(known + known[:5] + odd[:2], schema)).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == want and len(want) > 100


def test_single_edits_are_looked_up_by_few_segments(spark):
    text = F.lit("quarry ave, kestrel downs")
    row = spark.createDataFrame([("1",)], "house_number string").select(
        F.size(addresses.own_segments(text, 1)), F.size(addresses.possible_segments(text, 1))).first()
    assert row[0] == 2 and row[1] <= 6


def test_parcels_in_any_way_of_writing(spark):
    written = ["LOT 3 SEC 4 DP 44", "3/4/dp44", "3 4 DP 44,5//SP9", "DP 44", "LOT DP 44", "lot 3 dp44x", "3-4 DP 44", "", None,
               "LOTS 1 DP 2 , 7/DP 007"]
    df = spark.createDataFrame([(i, w) for i, w in enumerate(written)], "i int, w string")
    got = {r.i: r.p for r in df.select("i", land.parcels(F.col("w")).alias("p")).collect()}
    assert [got[i] for i in range(len(written))] == [
        ["3 4 DP 44"], ["3 4 DP 44"], ["3 4 DP 44", "5 SP 9"], [], [], [], [], [], None, ["LOTS 1 DP 2", "7 DP 007"]]


def test_same_land_through_long_chains_and_crowds(spark):
    chain = [{"property_id": f"c{i:03d}", "legal_description": f"{i} DP 1, LOT {i + 1} DP1"} for i in range(150)]
    crowd = [{"property_id": f"h{i}", "legal_description": "9/SP77"} for i in range(300)]
    rows = chain + crowd + chain[:7] + [{"property_id": "alone"}, {"property_id": "odd", "legal_description": "unknown"}, {}]
    got = {r.property_id: (r.land_id, r.properties) for r in land.same_land_properties(sales_table(spark, rows)).collect()}
    want = {r["property_id"]: ("c000", 150) for r in chain} | {r["property_id"]: ("h0", 300) for r in crowd}
    assert got == want | {"alone": ("alone", 1), "odd": ("odd", 1)}
    assert land.same_land_properties(sales_table(spark, [{}])).collect() == []
