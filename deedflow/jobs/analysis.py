"""Analysis jobs over the published clean sales table (``sale_extract``).

Each job takes a Spark session and the folder holding the tables and returns a lazy
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.jobs import params as P
from deedflow.operators import search, stats, trends
from deedflow.plans import analysis as plans
from deedflow.sources.tables import read_sale_extract, read_zone_codes


def _searched(spark: SparkSession, data_dir: str) -> DataFrame:
    return plans.searched_sales(read_sale_extract(spark, data_dir), P.EXAMPLE_SEARCH)


def filter_include(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales in the example localities, matched exactly."""
    return search.filter_include(read_sale_extract(spark, data_dir), "locality", P.EXAMPLE_LOCALITIES)


def filter_exclude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales whose zoning is not in the excluded list; sales without zoning stay."""
    return search.filter_exclude(read_sale_extract(spark, data_dir), "zoning", P.EXAMPLE_EXCLUDED_ZONINGS)


def filter_numeric_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales with a post code in the example range; null post codes drop."""
    lo, hi = P.EXAMPLE_POST_CODES
    return search.filter_numeric_range(read_sale_extract(spark, data_dir), "post_code", lo, hi)


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales contracted within the example date range."""
    start, end = P.EXAMPLE_DATE_RANGE
    return search.filter_date_range(read_sale_extract(spark, data_dir), start, end)


def search_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """The example buyer's search area, all criteria combined."""
    return search.search_area(read_sale_extract(spark, data_dir), P.EXAMPLE_SEARCH)


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole table with missing zoning, area and price filled."""
    return stats.fill_missing(read_sale_extract(spark, data_dir))


def zero_price_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searched sales recorded at a price of zero."""
    return stats.zero_price_sales(_searched(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searched sales three or more population deviations from the mean price."""
    return stats.price_outliers(_searched(spark, data_dir), z=3.0)


def drop_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searched sales within three population deviations of the mean price."""
    return stats.drop_price_outliers(_searched(spark, data_dir), z=3.0)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct purposes and zonings of the search area, null included."""
    searched = search.search_area(read_sale_extract(spark, data_dir), P.EXAMPLE_SEARCH)
    return stats.distinct_values(searched, ("primary_purpose", "zoning"))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns, types, row count and cell count of the sales table."""
    return stats.table_profile(read_sale_extract(spark, data_dir))


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searched sales per 50,000 dollar price bin."""
    return stats.price_histogram(_searched(spark, data_dir), width=50000.0)


def median_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median land area of the searched sales."""
    return stats.median_area(_searched(spark, data_dir))


def scale_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searched sales with their area pulled towards the median for plotting."""
    return stats.scale_area(_searched(spark, data_dir))


def address_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """A one-line address for every sale."""
    sales = read_sale_extract(spark, data_dir)
    return stats.with_address(sales).select(
        "property_id", "sale_counter", "house_number", "street_name", "locality", "address"
    )


def top_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most expensive searched sales."""
    return stats.top_sales(_searched(spark, data_dir), k=5)


def top_sales_by_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most expensive sales of every locality."""
    return stats.top_sales_by_locality(read_sale_extract(spark, data_dir), k=5)


def locality_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced sales, median, lowest and highest price per locality and year."""
    return stats.locality_price_summary(read_sale_extract(spark, data_dir))


def sales_by_zone_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced sales and median price per zone class and year."""
    return stats.sales_by_zone_class(read_sale_extract(spark, data_dir), read_zone_codes(spark, data_dir))


def zoning_mix_by_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sales of each locality and year divide among the zone classes."""
    return stats.zoning_mix_by_locality(read_sale_extract(spark, data_dir), read_zone_codes(spark, data_dir))


def strata_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly gap between the median prices of strata lots and other sales per locality."""
    return trends.strata_price_gap(read_sale_extract(spark, data_dir)).select(
        "locality", "month_end", "strata_sales", "strata_median_price", "other_sales",
        "other_median_price", "price_gap")


def duplicate_sale_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale rows that occur more than once, with their copy count."""
    return stats.duplicate_sale_report(read_sale_extract(spark, data_dir))


def approx_distinct_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct properties sold per locality."""
    return stats.approx_distinct_properties(read_sale_extract(spark, data_dir))


def approx_price_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price deciles per contract year from a quantile sketch."""
    return stats.approx_price_deciles(read_sale_extract(spark, data_dir), accuracy=10000)


def approx_monthly_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate monthly median price over a gap-free calendar."""
    sales = read_sale_extract(spark, data_dir)
    return trends.monthly_aggregate(
        sales,
        [F.percentile_approx("purchase_price", 0.5, 10000).alias("approx_median_price")],
    ).select("month_end", "approx_median_price")


def daily_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median searched price per contract date."""
    return trends.daily_median_price(_searched(spark, data_dir))


def daily_median_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily median searched price with empty days present."""
    return trends.daily_median_calendar(_searched(spark, data_dir))


def data_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest searched contract date and the date 90 days before it."""
    return trends.data_horizon(_searched(spark, data_dir), days=90)


def rolling_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing mean price of the last 45 searched sales."""
    return trends.rolling_mean_price(_searched(spark, data_dir), rows=45).select(
        "property_id", "sale_counter", "contract_date", "purchase_price", "rolling_mean_price"
    )


def monthly_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month spanned by the table's contract dates."""
    return trends.monthly_calendar(read_sale_extract(spark, data_dir))


def monthly_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact monthly median price, empty months null."""
    return trends.monthly_median_price(read_sale_extract(spark, data_dir))


def monthly_sales_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced sales per month, empty months zero."""
    return trends.monthly_sales_volume(read_sale_extract(spark, data_dir))


def monthly_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly median and mean price side by side."""
    return trends.monthly_price_stats(read_sale_extract(spark, data_dir))


def rolling_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-month rolling median of the monthly medians."""
    return trends.rolling_median_price(monthly_median_price(spark, data_dir), months=6)


def rolling_median_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-month rolling median of the monthly sales counts."""
    return trends.rolling_median_volume(monthly_sales_volume(spark, data_dir), months=6)


def flag_provisional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months ending after the run date's provisional cutoff."""
    return trends.flag_provisional(monthly_calendar(spark, data_dir), P.RUN_DATE).select(
        "month_end", "cutoff", "provisional"
    )


def market_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trend of the example search area (the flagship report)."""
    return plans.market_trend(read_sale_extract(spark, data_dir), P.EXAMPLE_SEARCH, P.RUN_DATE)


def market_trend_by_locality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly trend of every locality at once."""
    return plans.market_trend_by_locality(read_sale_extract(spark, data_dir), P.RUN_DATE)


def price_per_sqm_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly median price per square metre of the search area."""
    return plans.price_per_sqm_trend(read_sale_extract(spark, data_dir), P.EXAMPLE_SEARCH)


def resale_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days and price change between consecutive sales of each property."""
    return trends.resale_intervals(read_sale_extract(spark, data_dir))


def sale_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per searched sale: plotting values and the 45-sale trend price."""
    return plans.sale_points(read_sale_extract(spark, data_dir), P.EXAMPLE_SEARCH, rows=45)


# DuckDB statements of what the jobs above return, over the same tables registered as
# views under their names; the tests compare each job with its statement.

_SEARCH_WHERE = """
    locality IN ('Kestrel Downs', 'Dun Ridge', 'Nettle Park', 'Rushfield', 'Copper Flat',
                 'Kestrelfield', 'Wickvale', 'Elderbrook')
    AND area >= 100
    AND post_code BETWEEN 2000 AND 2300
    AND purchase_price <= 5000000
    AND contract_date BETWEEN DATE '1990-01-01' AND DATE '2100-01-01'
    AND coalesce(zoning NOT IN ('IN1', 'IN2', 'I', 'B', 'B1', 'B2', 'B7'), TRUE)
    AND coalesce(primary_purpose NOT IN ('Service stations', 'Service stati', 'Service statio',
                                         'Shop', 'Hall', 'Commercial'), TRUE)
"""

_SEARCHED = f"""
    searched AS (
      SELECT * REPLACE (coalesce(zoning, 'None') AS zoning, coalesce(area, 0) AS area,
                        coalesce(purchase_price, 0) AS purchase_price)
      FROM sale_extract WHERE {_SEARCH_WHERE}
    )
"""

SEARCH_AREA_SQL = f"SELECT * FROM sale_extract WHERE {_SEARCH_WHERE}"

FILTER_INCLUDE_SQL = """
SELECT * FROM sale_extract
WHERE locality IN ('Kestrel Downs', 'Dun Ridge', 'Nettle Park', 'Rushfield', 'Copper Flat',
                   'Kestrelfield', 'Wickvale', 'Elderbrook')
"""

FILTER_EXCLUDE_SQL = """
SELECT * FROM sale_extract
WHERE coalesce(zoning NOT IN ('IN1', 'IN2', 'I', 'B', 'B1', 'B2', 'B7'), TRUE)
"""

FILTER_NUMERIC_RANGE_SQL = "SELECT * FROM sale_extract WHERE post_code BETWEEN 2000 AND 2300"

FILTER_DATE_RANGE_SQL = """
SELECT * FROM sale_extract WHERE contract_date BETWEEN DATE '2020-01-01' AND DATE '2023-12-31'
"""

FILL_MISSING_SQL = """
SELECT * REPLACE (coalesce(zoning, 'None') AS zoning, coalesce(area, 0) AS area,
                  coalesce(purchase_price, 0) AS purchase_price)
FROM sale_extract
"""

ZERO_PRICE_SALES_SQL = f"WITH {_SEARCHED} SELECT * FROM searched WHERE purchase_price = 0"

PRICE_OUTLIERS_SQL = f"""
WITH {_SEARCHED},
m AS (SELECT avg(purchase_price) AS mu, stddev_pop(purchase_price) AS sd FROM searched),
z AS (SELECT searched.*, CASE WHEN sd <> 0 THEN (purchase_price - mu) / sd END AS z_score
      FROM searched, m)
SELECT * FROM z WHERE abs(z_score) >= 3
"""

DROP_PRICE_OUTLIERS_SQL = f"""
WITH {_SEARCHED},
m AS (SELECT avg(purchase_price) AS mu, stddev_pop(purchase_price) AS sd FROM searched)
SELECT searched.* FROM searched, m
WHERE sd <> 0 AND abs((purchase_price - mu) / sd) < 3
"""

DISTINCT_VALUES_SQL = f"""
WITH s AS (SELECT * FROM sale_extract WHERE {_SEARCH_WHERE})
SELECT DISTINCT 'primary_purpose' AS column_name, primary_purpose AS value FROM s
UNION
SELECT DISTINCT 'zoning', zoning FROM s
"""

PRICE_HISTOGRAM_SQL = f"""
WITH {_SEARCHED}
SELECT CAST(floor(purchase_price / 50000) * 50000 AS DOUBLE) AS bin_start,
       CAST(count(*) AS BIGINT) AS sales
FROM searched GROUP BY 1
"""

MEDIAN_AREA_SQL = f"WITH {_SEARCHED} SELECT CAST(median(area) AS DOUBLE) AS median_area FROM searched"

SCALE_AREA_SQL = f"""
WITH {_SEARCHED}, m AS (SELECT median(area) AS m FROM searched)
SELECT searched.*, (area - m) / 1000 + m AS scaled_area FROM searched, m
"""

ADDRESS_LABEL_SQL = """
SELECT property_id, sale_counter, house_number, street_name, locality,
       house_number || ' ' || street_name || ', ' || locality AS address
FROM sale_extract
"""

TOP_SALES_SQL = f"""
WITH {_SEARCHED}
SELECT * FROM searched
ORDER BY purchase_price DESC NULLS LAST, property_id NULLS FIRST, sale_counter NULLS FIRST,
  download_datetime NULLS FIRST, property_name NULLS FIRST, unit_number NULLS FIRST,
  house_number NULLS FIRST, street_name NULLS FIRST, locality NULLS FIRST, post_code NULLS FIRST,
  area NULLS FIRST, area_type NULLS FIRST, contract_date NULLS FIRST, settlement_date NULLS FIRST,
  zoning NULLS FIRST, nature_of_property NULLS FIRST, primary_purpose NULLS FIRST,
  strata_lot_number NULLS FIRST, dealing_number NULLS FIRST, legal_description NULLS FIRST
LIMIT 5
"""

TOP_SALES_BY_LOCALITY_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (
    PARTITION BY locality
    ORDER BY purchase_price DESC, property_id NULLS FIRST, sale_counter NULLS FIRST,
      download_datetime NULLS FIRST, property_name NULLS FIRST, unit_number NULLS FIRST,
      house_number NULLS FIRST, street_name NULLS FIRST, post_code NULLS FIRST,
      area NULLS FIRST, area_type NULLS FIRST, contract_date NULLS FIRST,
      settlement_date NULLS FIRST, zoning NULLS FIRST, nature_of_property NULLS FIRST,
      primary_purpose NULLS FIRST, strata_lot_number NULLS FIRST, dealing_number NULLS FIRST,
      legal_description NULLS FIRST) AS rank
  FROM sale_extract WHERE locality IS NOT NULL AND purchase_price IS NOT NULL
)
SELECT locality, CAST(rank AS INTEGER) AS rank, property_id, sale_counter, contract_date,
       purchase_price
FROM r WHERE rank <= 5
"""

LOCALITY_PRICE_SUMMARY_SQL = """
SELECT locality, CAST(year(contract_date) AS INTEGER) AS contract_year,
       CAST(count(*) AS BIGINT) AS sales, CAST(median(purchase_price) AS DOUBLE) AS median_price,
       min(purchase_price) AS min_price, max(purchase_price) AS max_price
FROM sale_extract
WHERE locality IS NOT NULL AND contract_date IS NOT NULL AND purchase_price IS NOT NULL
GROUP BY 1, 2
"""

SALES_BY_ZONE_CLASS_SQL = """
SELECT z.zone_class, CAST(year(s.contract_date) AS INTEGER) AS contract_year,
       CAST(count(*) AS BIGINT) AS sales, CAST(median(s.purchase_price) AS DOUBLE) AS median_price
FROM sale_extract s LEFT JOIN zone_codes z ON s.zoning = z.zone_code
WHERE s.contract_date IS NOT NULL AND s.purchase_price IS NOT NULL
GROUP BY 1, 2
"""

ZONING_MIX_BY_LOCALITY_SQL = """
WITH c AS (
  SELECT s.locality, CAST(year(s.contract_date) AS INTEGER) AS contract_year, z.zone_class, count(*) AS sales
  FROM sale_extract s LEFT JOIN zone_codes z ON s.zoning = z.zone_code
  WHERE s.locality IS NOT NULL AND s.contract_date IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT *, sales / CAST(sum(sales) OVER (PARTITION BY locality, contract_year) AS DOUBLE) AS share FROM c
"""

STRATA_PRICE_GAP_SQL = """
WITH s AS (
  SELECT locality, last_day(contract_date) AS month_end, purchase_price AS price,
         coalesce(strata_lot_number, '') <> '' AS strata
  FROM sale_extract
  WHERE locality IS NOT NULL AND contract_date IS NOT NULL AND purchase_price IS NOT NULL
),
cal AS (
  SELECT locality, last_day(CAST(unnest(generate_series(
    date_trunc('month', min(month_end)), date_trunc('month', max(month_end)), INTERVAL 1 MONTH)) AS DATE)) AS month_end
  FROM s GROUP BY locality
),
m AS (
  SELECT c.locality, c.month_end,
         count(price) FILTER (strata) AS strata_sales, median(price) FILTER (strata) AS strata_median_price,
         count(price) FILTER (NOT strata) AS other_sales, median(price) FILTER (NOT strata) AS other_median_price
  FROM cal c LEFT JOIN s USING (locality, month_end) GROUP BY 1, 2
)
SELECT *, other_median_price - strata_median_price AS price_gap FROM m
"""

DUPLICATE_SALE_REPORT_SQL = """
SELECT *, CAST(count(*) AS BIGINT) AS copies FROM sale_extract GROUP BY ALL HAVING count(*) > 1
"""

TABLE_PROFILE_SQL = """
WITH c AS (SELECT CAST(count(*) AS BIGINT) AS n FROM sale_extract),
cols AS (
  SELECT * FROM (VALUES
    (1, 'property_id', 'string'), (2, 'sale_counter', 'string'),
    (3, 'download_datetime', 'string'), (4, 'property_name', 'string'),
    (5, 'unit_number', 'string'), (6, 'house_number', 'string'),
    (7, 'street_name', 'string'), (8, 'locality', 'string'), (9, 'post_code', 'int'),
    (10, 'area', 'double'), (11, 'area_type', 'string'), (12, 'contract_date', 'date'),
    (13, 'settlement_date', 'date'), (14, 'purchase_price', 'double'),
    (15, 'zoning', 'string'), (16, 'nature_of_property', 'string'),
    (17, 'primary_purpose', 'string'), (18, 'strata_lot_number', 'string'),
    (19, 'dealing_number', 'string'), (20, 'legal_description', 'string')
  ) t(position, column_name, data_type)
)
SELECT CAST(position AS INTEGER) AS position, column_name, data_type, n AS row_count,
       n * 20 AS cell_count
FROM cols, c
"""

DAILY_MEDIAN_PRICE_SQL = f"""
WITH {_SEARCHED}
SELECT contract_date, CAST(median(purchase_price) AS DOUBLE) AS median_price,
       CAST(count(*) AS BIGINT) AS sales
FROM searched GROUP BY 1
"""

DAILY_MEDIAN_CALENDAR_SQL = f"""
WITH {_SEARCHED},
d AS (SELECT contract_date, median(purchase_price) AS median_price, count(*) AS sales
      FROM searched GROUP BY 1),
b AS (SELECT min(contract_date) AS lo, max(contract_date) AS hi FROM searched),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS contract_date
        FROM b WHERE lo IS NOT NULL)
SELECT cal.contract_date, CAST(d.median_price AS DOUBLE) AS median_price,
       CAST(coalesce(d.sales, 0) AS BIGINT) AS sales
FROM cal LEFT JOIN d USING (contract_date)
"""

DATA_HORIZON_SQL = f"""
WITH {_SEARCHED}
SELECT max(contract_date) AS latest_contract_date,
       CAST(max(contract_date) - INTERVAL 90 DAY AS DATE) AS horizon_date
FROM searched
"""

_MONTHS_OF_SALES = """
    b AS (SELECT min(contract_date) AS lo, max(contract_date) AS hi
          FROM sale_extract WHERE contract_date IS NOT NULL),
    cal AS (
      SELECT CAST(g AS DATE) AS month_start, last_day(CAST(g AS DATE)) AS month_end
      FROM (SELECT unnest(generate_series(CAST(date_trunc('month', lo) AS DATE),
                                          CAST(date_trunc('month', hi) AS DATE),
                                          INTERVAL 1 MONTH)) AS g
            FROM b WHERE lo IS NOT NULL)
    )
"""

MONTHLY_CALENDAR_SQL = f"WITH {_MONTHS_OF_SALES} SELECT month_start, month_end FROM cal"

MONTHLY_MEDIAN_PRICE_SQL = f"""
WITH {_MONTHS_OF_SALES},
m AS (SELECT last_day(contract_date) AS month_end, median(purchase_price) AS median_price
      FROM sale_extract WHERE contract_date IS NOT NULL GROUP BY 1)
SELECT cal.month_end, CAST(m.median_price AS DOUBLE) AS median_price
FROM cal LEFT JOIN m USING (month_end)
"""

MONTHLY_SALES_VOLUME_SQL = f"""
WITH {_MONTHS_OF_SALES},
m AS (SELECT last_day(contract_date) AS month_end, count(purchase_price) AS sales
      FROM sale_extract WHERE contract_date IS NOT NULL GROUP BY 1)
SELECT cal.month_end, CAST(coalesce(m.sales, 0) AS BIGINT) AS sales
FROM cal LEFT JOIN m USING (month_end)
"""

MONTHLY_PRICE_STATS_SQL = f"""
WITH {_MONTHS_OF_SALES},
m AS (SELECT last_day(contract_date) AS month_end, median(purchase_price) AS median_price,
             avg(purchase_price) AS mean_price
      FROM sale_extract WHERE contract_date IS NOT NULL GROUP BY 1)
SELECT cal.month_end, CAST(m.median_price AS DOUBLE) AS median_price, m.mean_price
FROM cal LEFT JOIN m USING (month_end)
"""

ROLLING_MEDIAN_PRICE_SQL = f"""
WITH monthly AS ({MONTHLY_MEDIAN_PRICE_SQL})
SELECT month_end, median_price,
       CASE WHEN count(median_price) OVER w = 6
            THEN CAST(median(median_price) OVER w AS DOUBLE) END AS rolling_median_price
FROM monthly
WINDOW w AS (ORDER BY month_end ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
"""

ROLLING_MEDIAN_VOLUME_SQL = f"""
WITH monthly AS ({MONTHLY_SALES_VOLUME_SQL})
SELECT month_end, sales,
       CASE WHEN count(*) OVER w = 6
            THEN CAST(median(sales) OVER w AS DOUBLE) END AS rolling_median_sales
FROM monthly
WINDOW w AS (ORDER BY month_end ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
"""

FLAG_PROVISIONAL_SQL = f"""
WITH {_MONTHS_OF_SALES}
SELECT month_end, DATE '2024-03-05' AS cutoff, month_end > DATE '2024-03-05' AS provisional
FROM cal
"""

_TREND_TAIL = """
SELECT {keys}month_end, median_price, sales,
       CASE WHEN count(median_price) OVER w = 6
            THEN CAST(median(median_price) OVER w AS DOUBLE) END AS rolling_median_price,
       CASE WHEN count(*) OVER w = 6
            THEN CAST(median(sales) OVER w AS DOUBLE) END AS rolling_median_sales,
       month_end > DATE '2024-03-05' AS provisional
FROM j
WINDOW w AS ({partition}ORDER BY month_end ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
"""

MARKET_TREND_SQL = f"""
WITH {_SEARCHED},
m AS (SELECT last_day(contract_date) AS month_end, median(purchase_price) AS median_price,
             count(*) AS sales
      FROM searched GROUP BY 1),
b AS (SELECT min(contract_date) AS lo, max(contract_date) AS hi FROM searched),
cal AS (
  SELECT last_day(CAST(g AS DATE)) AS month_end
  FROM (SELECT unnest(generate_series(CAST(date_trunc('month', lo) AS DATE),
                                      CAST(date_trunc('month', hi) AS DATE),
                                      INTERVAL 1 MONTH)) AS g
        FROM b WHERE lo IS NOT NULL)
),
j AS (SELECT cal.month_end, CAST(m.median_price AS DOUBLE) AS median_price,
             CAST(coalesce(m.sales, 0) AS BIGINT) AS sales
      FROM cal LEFT JOIN m USING (month_end))
""" + _TREND_TAIL.format(keys="", partition="")

MARKET_TREND_BY_LOCALITY_SQL = """
WITH s AS (
  SELECT * REPLACE (coalesce(zoning, 'None') AS zoning, coalesce(area, 0) AS area,
                    coalesce(purchase_price, 0) AS purchase_price)
  FROM sale_extract WHERE locality IS NOT NULL AND contract_date IS NOT NULL
),
m AS (SELECT locality, last_day(contract_date) AS month_end,
             median(purchase_price) AS median_price, count(*) AS sales
      FROM s GROUP BY 1, 2),
b AS (SELECT locality, min(contract_date) AS lo, max(contract_date) AS hi FROM s GROUP BY 1),
cal AS (
  SELECT locality, last_day(CAST(g AS DATE)) AS month_end
  FROM (SELECT locality, unnest(generate_series(CAST(date_trunc('month', lo) AS DATE),
                                                CAST(date_trunc('month', hi) AS DATE),
                                                INTERVAL 1 MONTH)) AS g
        FROM b)
),
j AS (SELECT cal.locality, cal.month_end, CAST(m.median_price AS DOUBLE) AS median_price,
             CAST(coalesce(m.sales, 0) AS BIGINT) AS sales
      FROM cal LEFT JOIN m USING (locality, month_end))
""" + _TREND_TAIL.format(keys="locality, ", partition="PARTITION BY locality ")

ROLLING_MEAN_PRICE_SQL = f"""
WITH {_SEARCHED},
o AS (
  SELECT *, row_number() OVER (
    ORDER BY contract_date NULLS FIRST, property_id NULLS FIRST, sale_counter NULLS FIRST,
      download_datetime NULLS FIRST, property_name NULLS FIRST, unit_number NULLS FIRST,
      house_number NULLS FIRST, street_name NULLS FIRST, locality NULLS FIRST,
      post_code NULLS FIRST, area NULLS FIRST, area_type NULLS FIRST,
      settlement_date NULLS FIRST, purchase_price NULLS FIRST, zoning NULLS FIRST,
      nature_of_property NULLS FIRST, primary_purpose NULLS FIRST,
      strata_lot_number NULLS FIRST, dealing_number NULLS FIRST,
      legal_description NULLS FIRST) AS pos
  FROM searched
)
SELECT property_id, sale_counter, contract_date, purchase_price,
       CASE WHEN count(*) OVER w = 45 THEN avg(purchase_price) OVER w END AS rolling_mean_price
FROM o
WINDOW w AS (ORDER BY pos ROWS BETWEEN 44 PRECEDING AND CURRENT ROW)
"""

SALE_POINTS_SQL = f"""
WITH {_SEARCHED},
md AS (SELECT median(area) AS m FROM searched),
o AS (
  SELECT *, row_number() OVER (
    ORDER BY contract_date NULLS FIRST, property_id NULLS FIRST, sale_counter NULLS FIRST,
      download_datetime NULLS FIRST, property_name NULLS FIRST, unit_number NULLS FIRST,
      house_number NULLS FIRST, street_name NULLS FIRST, locality NULLS FIRST,
      post_code NULLS FIRST, area NULLS FIRST, area_type NULLS FIRST,
      settlement_date NULLS FIRST, purchase_price NULLS FIRST, zoning NULLS FIRST,
      nature_of_property NULLS FIRST, primary_purpose NULLS FIRST,
      strata_lot_number NULLS FIRST, dealing_number NULLS FIRST,
      legal_description NULLS FIRST) AS pos
  FROM searched
)
SELECT property_id, sale_counter, contract_date, purchase_price, zoning, area,
       (area - m) / 1000 + m AS scaled_area,
       house_number || ' ' || street_name || ', ' || locality AS address,
       CASE WHEN count(*) OVER w = 45 THEN avg(purchase_price) OVER w END AS trend_price
FROM o, md
WINDOW w AS (ORDER BY pos ROWS BETWEEN 44 PRECEDING AND CURRENT ROW)
"""

APPROX_DISTINCT_PROPERTIES_SQL = """
SELECT locality, CAST(count(DISTINCT property_id) AS BIGINT) AS approx_properties
FROM sale_extract WHERE locality IS NOT NULL AND property_id IS NOT NULL
GROUP BY 1
"""

PRICE_PER_SQM_TREND_SQL = f"""
WITH {_SEARCHED},
p AS (SELECT contract_date, purchase_price / area AS psm FROM searched
      WHERE area > 0 AND purchase_price > 0),
m AS (SELECT last_day(contract_date) AS month_end, count(*) AS sales, median(psm) AS med
      FROM p GROUP BY 1),
b AS (SELECT min(contract_date) AS lo, max(contract_date) AS hi FROM p),
cal AS (
  SELECT last_day(CAST(g AS DATE)) AS month_end
  FROM (SELECT unnest(generate_series(CAST(date_trunc('month', lo) AS DATE),
                                      CAST(date_trunc('month', hi) AS DATE),
                                      INTERVAL 1 MONTH)) AS g
        FROM b WHERE lo IS NOT NULL)
),
j AS (SELECT cal.month_end, CAST(coalesce(m.sales, 0) AS BIGINT) AS sales,
             CAST(m.med AS DOUBLE) AS median_price_per_sqm
      FROM cal LEFT JOIN m USING (month_end))
SELECT month_end, sales, median_price_per_sqm,
       CASE WHEN count(median_price_per_sqm) OVER w = 6
            THEN CAST(median(median_price_per_sqm) OVER w AS DOUBLE) END
         AS rolling_median_price_per_sqm
FROM j
WINDOW w AS (ORDER BY month_end ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
"""

RESALE_INTERVALS_SQL = """
WITH s AS (
  SELECT DISTINCT property_id, contract_date, purchase_price FROM sale_extract
  WHERE property_id IS NOT NULL AND contract_date IS NOT NULL AND purchase_price > 0
),
o AS (
  SELECT *, lag(contract_date) OVER w AS previous_contract_date,
         lag(purchase_price) OVER w AS previous_price,
         row_number() OVER w AS n
  FROM s
  WINDOW w AS (PARTITION BY property_id ORDER BY contract_date, purchase_price NULLS FIRST)
)
SELECT property_id, contract_date, purchase_price, previous_contract_date, previous_price,
       CAST(contract_date - previous_contract_date AS INTEGER) AS days_since_previous,
       purchase_price - previous_price AS price_change
FROM o WHERE n > 1
"""
