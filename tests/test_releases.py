"""Reports on releases: stored summaries, trailers, changes and expected volumes."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from deedflow.jobs import params as P
from deedflow.jobs import releases as jobs
from deedflow.plans import releases
from deedflow.plans.extract import sale_outcomes
from deedflow.schema import RELEASE_LINES
from deedflow.sources.tables import read_release_lines, read_sale_extract
from tests.frames import assert_same_rows, duck_rows, spark_rows

RNG = random.Random(3)


def month_of(day):
    return day.year * 12 + day.month - 1


def month_end(month):
    return dt.date(month // 12 + (month % 12 == 11), (month + 1) % 12 + 1, 1) - dt.timedelta(1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_completeness_matches_duckdb_statement(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(spark_rows(jobs.release_completeness(spark, data_dir)), duck_rows(data_dir, jobs.RELEASE_COMPLETENESS_SQL))


def test_completeness_of_cut_off_and_odd_files(spark):
    files = {
        "whole": ["A;x", "B;1", "", "Z;4;1;"], "no trailer": ["A;x", "B;1"], "cut": ["A;x", "Z;4;1"],
        "not a number": ["B;1", "Z;2;+1"], "blanks": ["B;1", "Z; 2 ;1 ;9"], "short": ["B;1", "Z;2"],
        "two": ["Z;1;0", "B;1", "Z;3;1", "after"], "huge": ["Z;99999999999999999999;0"],
    }
    landed = dt.datetime(2024, 1, 1)
    rows = [("a.zip", m, i, line, landed) for m, lines in files.items() for i, line in enumerate(lines, 1)]
    got = releases.release_completeness(spark.createDataFrame(rows + rows[:5], RELEASE_LINES)).collect()
    assert {r.member: (r.stated_lines, r.stated_sales, r.found_lines, r.found_sales, r.complete) for r in got} == {
        "whole": (4, 1, 4, 1, True), "no trailer": (None, None, 2, 1, False), "cut": (4, 1, 2, 0, False),
        "not a number": (2, None, 2, 1, False), "blanks": (2, 1, 2, 1, True), "short": (2, None, 2, 1, False),
        "two": (3, 1, 3, 1, True), "huge": (None, 0, 1, 0, False)}


def test_summaries_give_the_trend_in_any_order_and_read_no_release_twice(spark, sf001, scratch):
    lines = read_release_lines(spark, sf001)
    prices = {}
    for r in sale_outcomes(lines, P.RUN_DATE, P.EARLIEST).where("reason IS NULL").select("contract_date", "purchase_price").collect():
        prices.setdefault(month_of(r.contract_date), []).append(r.purchase_price)
    store = f"{scratch}/store"
    for ending in RNG.sample(["1.zip", "2.zip", "3.zip", "zip"], 4):
        releases.add_release_summaries(spark, lines.where(F.col("archive").endswith(ending)), store, P.RUN_DATE, P.EARLIEST)
    # releases that are known are not read again, even if nothing but damaged lines is left of them
    releases.add_release_summaries(spark, lines.withColumn("line", F.lit("B;")), store, P.RUN_DATE, P.EARLIEST)
    got = releases.summary_trend(spark, store).collect()
    assert sorted(r.month_end for r in got) == [month_end(m) for m in range(min(prices), max(prices) + 1)]
    for r in got:
        known = [p for p in prices.get(month_of(r.month_end), []) if p is not None]
        assert r.sales == len(known) and (r.approx_median_price is None) == (not known)
        if known:
            assert r.approx_median_price in known
            assert sum(p < r.approx_median_price for p in known) <= 0.51 * len(known)
            assert sum(p > r.approx_median_price for p in known) <= 0.51 * len(known)


def test_changes_between_releases_count_copies(spark, sf0001):
    sales = read_sale_extract(spark, sf0001)
    gone, new = sales.limit(5), sales.limit(9).withColumn("purchase_price", F.lit(123.0))
    later = sales.exceptAll(gone).unionAll(new).unionAll(new)
    before, after = (Counter(map(tuple, df.collect())) for df in (sales, later))
    got = {tuple(r)[:-2]: tuple(r)[-2:] for r in releases.release_changes(sales, later).collect()}
    assert got == {k: (before[k], after[k]) for k in before | after if before[k] != after[k]}
    assert releases.release_changes(sales, sales).isEmpty()


def test_expected_volume_matches_plain_python(spark):
    # Made-up current-layout sale lines; sales land up to eight months late and land again later.
    rows, first = [], {}
    for i in range(3000):
        contract = dt.date(2022, 1, 1) + dt.timedelta(RNG.randrange(920))
        for again in range(RNG.choice([1, 1, 2])):
            landed = dt.datetime.combine(contract, dt.time()) + dt.timedelta(int(RNG.expovariate(1 / 40)) + 90 * again)
            line = f"B;042;{i};1;x;;;1;HIGH ST;LAWSON;2783;500;M;{contract:%Y%m%d};;5000;R2;R;RESIDENCE;;;;;AT1;"
            rows.append(("2023.zip", "m.DAT", len(rows), line, landed))
            if landed.date() <= P.VOLUME_DATE and contract <= P.VOLUME_DATE:
                first[i] = min(first.get(i, (landed, contract)), (landed, contract))
    sales = [(month_of(contract), month_of(landed)) for landed, contract in first.values()]
    last, start = month_of(P.VOLUME_DATE), min(landed for _, landed in sales)

    def known(age, later):
        return sum(start <= m + age < last and landed <= m + age + later for m, landed in sales)

    want = {}
    for month in range(last - 11, last + 1):
        expected = reported = sum(m == month for m, _ in sales)
        for age in range(last - month, 12):
            expected *= known(age, 1) / known(age, 0) if known(age, 0) else 1
        want[month_end(month)] = (reported, expected)
    got = releases.expected_monthly_volume(spark.createDataFrame(rows + rows[:99], RELEASE_LINES), P.VOLUME_DATE, P.EARLIEST)
    found = {r.month_end: (r.reported_sales, r.expected_sales) for r in got.collect()}
    assert found == {k: (n, pytest.approx(e)) for k, (n, e) in want.items()} and want[month_end(last)][1] > want[month_end(last)][0]
    empty = releases.expected_monthly_volume(spark.createDataFrame([], RELEASE_LINES), P.VOLUME_DATE, P.EARLIEST)
    assert empty.collect() == []
