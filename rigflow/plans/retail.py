"""Retail order jobs over ``retail_orders`` (every cell text), and the gzip CSV profile.

Each ``(spark, data_dir)`` job reads the Parquet table ``retail_orders`` from
``data_dir``. ``profile_orders_csv`` and the CSV scans take the path of gzip CSV
files instead, the form in which order histories are usually delivered.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigflow.operators import baskets, cluster, features, profile, retail
from rigflow.session import work_dir
from rigflow.sources.retail_csv import RETAIL_COLUMNS, read_retail_csv, read_retail_csv_typed, stage_exports
from rigflow.sources.tables import read_table

log = logging.getLogger(__name__)

TABLE = "retail_orders"


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def retail_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of invoice lines, repeats included."""
    return profile.row_count(_orders(spark, data_dir))


def distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct CustomerID values, a missing customer counting as one value."""
    return profile.distinct_count(_orders(spark, data_dir), "CustomerID", "customers")


def customers_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct known customers per country (the column keeps its historical name)."""
    return profile.distinct_by(_orders(spark, data_dir), "Country", "CustomerID", "country_count")


def approx_customers_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct known customers per country from a HyperLogLog++ sketch (1% relative error)."""
    counts = profile.approx_distinct_by(_orders(spark, data_dir), "Country", "CustomerID", "country_count")
    return counts.select("Country", counts["country_count"].cast("long").alias("country_count"))


def preview_retail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five lines, all eight columns untruncated."""
    return profile.preview(_orders(spark, data_dir).select(*RETAIL_COLUMNS), 5)


def retail_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: non-null lines, null lines and distinct non-null texts."""
    return profile.column_profile(_orders(spark, data_dir), RETAIL_COLUMNS)


def cancelled_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled invoices with customer, country, lines, units and value."""
    return retail.cancelled_invoices(_orders(spark, data_dir))


def most_returned_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten product codes with the most returned units."""
    return retail.most_returned(_orders(spark, data_dir), 10)


def uk_revenue_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """United Kingdom sales value per week, month and quarter."""
    return retail.revenue_by_period(_orders(spark, data_dir))


def order_size_uk_vs_abroad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean order size at home and abroad with Welch's t statistic."""
    return retail.welch_uk_vs_abroad(_orders(spark, data_dir))


@dataclass
class RetailProfile:
    preview: DataFrame
    rows: int
    customers: int
    customers_per_country: DataFrame


def profile_orders(orders: DataFrame) -> RetailProfile:
    """Preview, row count, distinct customers and customers per country of order lines.

    The two counts are computed (they are single numbers); the preview and the
    per-country table stay lazy.
    """
    rows = profile.row_count(orders).first()[0]
    customers = profile.distinct_count(orders, "CustomerID", "customers").first()[0]
    return RetailProfile(
        preview=profile.preview(orders, 5), rows=rows, customers=customers,
        customers_per_country=profile.distinct_by(orders, "Country", "CustomerID", "country_count"))


def profile_orders_csv(spark: SparkSession, csv_path: str, show: bool = True) -> DataFrame:
    """Read gzip retail CSV (all text) and profile it; returns customers per country.

    With ``show`` the first five rows are displayed untruncated and the row count
    and distinct customer count (a missing customer counting once) are printed;
    the counts also go to the log.
    """
    report = profile_orders(read_retail_csv(spark, csv_path))
    if show:
        report.preview.show(5, truncate=False)
        print(f"lines: {report.rows}  distinct customers: {report.customers}")
    log.info("retail lines: %d; distinct customers (missing counts once): %d",
             report.rows, report.customers)
    return report.customers_per_country


def scan_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Gzip retail CSV with every column as text."""
    return read_retail_csv(spark, csv_path)


def scan_csv_typed(spark: SparkSession, csv_path: str) -> DataFrame:
    """Gzip retail CSV with typed columns."""
    return read_retail_csv_typed(spark, csv_path)


def load_exports(spark: SparkSession, csv_path: str) -> DataFrame:
    """Monthly CSV exports with differing columns as one table, which is written and returned.

    ``month`` is that of the invoice date, or ``unknown``. Files that lack a column are
    refused, listed in a table beside it, and named in the log.
    """
    out = work_dir(spark, "retail_exports")
    lines = stage_exports(spark, csv_path, out)
    month = F.coalesce(F.date_format(retail.invoice_day(lines), "yyyy-MM"), F.lit("unknown"))
    lines.select(month.alias("month"), *RETAIL_COLUMNS).write.mode("error").parquet(f"{out}/orders")
    refused = spark.read.parquet(f"{out}/refused")
    log.info("%d files refused; see %s/refused", refused.count(), out)
    return spark.read.parquet(f"{out}/orders")


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products on at least 1% of all invoices, with support, confidence and lift."""
    out = work_dir(spark, "baskets")
    baskets.baskets(_orders(spark, data_dir)).write.mode("error").parquet(out)
    return baskets.bought_together(spark.read.parquet(out))


def match_returns_to_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned units with the purchases they came from, and how many days they were kept."""
    return retail.returns_by_purchase(_orders(spark, data_dir))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's new customers and the share of them that buys in every later month."""
    return retail.retention(_orders(spark, data_dir))


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers in segments of similar recency, frequency and value.

    The number of segments, 2 to 9, is the one with the greatest silhouette; the silhouettes
    of all are written as a table. Customers that can't be told apart are one segment.
    """
    out = work_dir(spark, "customer_segments")
    names = list(retail.CUSTOMER_FEATURES)
    features.standardize(retail.customer_features(_orders(spark, data_dir)), names).write.mode("error").parquet(f"{out}/features")
    customers, scaled = spark.read.parquet(f"{out}/features"), [f"{c}_std" for c in names]
    fit, scores = cluster.best_fit(customers, scaled, range(2, 10))
    spark.createDataFrame(scores, "k int, silhouette double").coalesce(1).write.mode("error").parquet(f"{out}/silhouettes")
    if fit is None:
        return customers.select("CustomerID", *names, F.lit(0).alias("segment"))
    assigned = cluster.assign(customers, fit)
    used = F.array(*[F.lit(r.cluster) for r in assigned.select("cluster").distinct().orderBy("cluster").collect()])
    return assigned.select("CustomerID", *names, (F.array_position(used, F.col("cluster")) - 1).cast("int").alias("segment"))


# Reference SQL (DuckDB dialect) over a view ``retail_orders``, stating what the
# jobs above return. Tests compare each job with its statement.

INTEGER_TEXT = r"'^\s*[+-]?[0-9]+\s*$'"
NUMBER_TEXT = r"'^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$'"

RETAIL_ROW_COUNT_SQL = "SELECT count(*) AS rows FROM retail_orders"

DISTINCT_CUSTOMERS_SQL = """
SELECT count(*) AS customers FROM (SELECT DISTINCT CustomerID FROM retail_orders)
"""

CUSTOMERS_PER_COUNTRY_SQL = """
SELECT Country, count(DISTINCT CustomerID) AS country_count
FROM retail_orders GROUP BY Country
"""

RETAIL_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null, count(*) - count({c}) AS nulls, "
    f"count(DISTINCT {c}) AS distinct_values FROM retail_orders"
    for c in RETAIL_COLUMNS)

CANCELLED_INVOICES_SQL = f"""
SELECT InvoiceNo, min(CustomerID) AS customer_id, min(Country) AS country, count(*) AS lines,
       sum(q) AS units, sum(q * p) AS value
FROM (SELECT *,
        CASE WHEN regexp_matches(Quantity, {INTEGER_TEXT}) THEN CAST(trim(Quantity) AS BIGINT) END AS q,
        CASE WHEN regexp_matches(UnitPrice, {NUMBER_TEXT}) THEN CAST(trim(UnitPrice) AS DOUBLE) END AS p
      FROM retail_orders)
WHERE upper(substr(trim(InvoiceNo, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), 1, 1)) = 'C'
GROUP BY InvoiceNo
"""

MOST_RETURNED_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY returned_units DESC, StockCode) AS INTEGER) AS rank,
       StockCode, returned_units, return_lines
FROM (
  SELECT StockCode, CAST(sum(-q) AS BIGINT) AS returned_units, count(*) AS return_lines
  FROM (SELECT StockCode,
          CASE WHEN regexp_matches(Quantity, {INTEGER_TEXT}) THEN CAST(trim(Quantity) AS BIGINT) END AS q
        FROM retail_orders)
  WHERE q < 0 GROUP BY StockCode)
ORDER BY returned_units DESC, StockCode LIMIT 10
"""

UK_REVENUE_BY_PERIOD_SQL = f"""
WITH lines AS (
  SELECT CAST(strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') AS DATE) AS day,
         CASE WHEN regexp_matches(Quantity, {NUMBER_TEXT}) THEN CAST(trim(Quantity) AS DOUBLE) END
       * CASE WHEN regexp_matches(UnitPrice, {NUMBER_TEXT}) THEN CAST(trim(UnitPrice) AS DOUBLE) END AS value
  FROM retail_orders WHERE Country = 'United Kingdom'),
ok AS (SELECT * FROM lines WHERE value IS NOT NULL AND day IS NOT NULL)
SELECT 'week' AS period, CAST(date_trunc('week', day) AS DATE) AS period_start, sum(value) AS revenue, count(*) AS lines FROM ok GROUP BY 2
UNION ALL
SELECT 'month', CAST(date_trunc('month', day) AS DATE), sum(value), count(*) FROM ok GROUP BY 2
UNION ALL
SELECT 'quarter', CAST(date_trunc('quarter', day) AS DATE), sum(value), count(*) FROM ok GROUP BY 2
"""

ORDER_SIZE_UK_VS_ABROAD_SQL = f"""
WITH inv AS (
  SELECT InvoiceNo, sum(CASE WHEN regexp_matches(Quantity, {INTEGER_TEXT}) THEN CAST(trim(Quantity) AS BIGINT) END) AS size,
         min(Country) AS country
  FROM retail_orders
  WHERE upper(substr(trim(InvoiceNo, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), 1, 1)) <> 'C'
  GROUP BY InvoiceNo),
g AS (
  SELECT count(*) FILTER (WHERE country = 'United Kingdom') AS n_uk,
         count(*) FILTER (WHERE country IS DISTINCT FROM 'United Kingdom') AS n_abroad,
         avg(size) FILTER (WHERE country = 'United Kingdom') AS mean_uk,
         avg(size) FILTER (WHERE country IS DISTINCT FROM 'United Kingdom') AS mean_abroad,
         stddev_samp(size) FILTER (WHERE country = 'United Kingdom') AS sd_uk,
         stddev_samp(size) FILTER (WHERE country IS DISTINCT FROM 'United Kingdom') AS sd_abroad
  FROM inv)
SELECT n_uk, n_abroad, mean_uk, mean_abroad, sd_uk, sd_abroad,
       (mean_abroad - mean_uk) / sqrt(sd_abroad^2 / n_abroad + sd_uk^2 / n_uk) AS t,
       (sd_abroad^2 / n_abroad + sd_uk^2 / n_uk)^2
         / ((sd_abroad^2 / n_abroad)^2 / (n_abroad - 1) + (sd_uk^2 / n_uk)^2 / (n_uk - 1)) AS dof
FROM g
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = r"""
WITH b AS (
  SELECT DISTINCT InvoiceNo, StockCode FROM retail_orders
  WHERE NOT regexp_matches(InvoiceNo, '^\s*[Cc]') AND regexp_matches(StockCode, '^[0-9]')),
n AS (SELECT count(DISTINCT InvoiceNo) AS n FROM b),
p AS (SELECT StockCode, count(*) AS c FROM b GROUP BY StockCode),
t AS (SELECT x.StockCode AS product_a, y.StockCode AS product_b, count(*) AS baskets
      FROM b x JOIN b y ON x.InvoiceNo = y.InvoiceNo AND x.StockCode < y.StockCode GROUP BY ALL)
SELECT product_a, product_b, baskets, baskets / n AS support, baskets / a.c AS confidence_ab, baskets / z.c AS confidence_ba,
       baskets / n / (a.c / n * (z.c / n)) AS lift
FROM t JOIN p a ON a.StockCode = product_a JOIN p z ON z.StockCode = product_b, n
WHERE 100 * baskets >= n
"""

CUSTOMER_FEATURES_SQL = f"""
WITH l AS (
  SELECT CustomerID, InvoiceNo, CAST(try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') AS DATE) AS day,
         CAST(trim(Quantity) AS DOUBLE) * CAST(trim(UnitPrice) AS DOUBLE) AS value
  FROM retail_orders
  WHERE trim(CustomerID) != '' AND regexp_matches(Quantity, {NUMBER_TEXT}) AND regexp_matches(UnitPrice, {NUMBER_TEXT})
    AND try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
SELECT CustomerID, date_diff('day', max(day) FILTER (WHERE NOT regexp_matches(InvoiceNo, '^\\s*[Cc]')), (SELECT max(day) FROM l)) AS recency_days,
       count(DISTINCT InvoiceNo) FILTER (WHERE NOT regexp_matches(InvoiceNo, '^\\s*[Cc]')) AS frequency, round(sum(value), 2) AS monetary
FROM l GROUP BY CustomerID HAVING frequency > 0
"""

CUSTOMER_RETENTION_SQL = r"""
WITH m AS (
  SELECT DISTINCT CustomerID, date_trunc('month', try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S')) AS month FROM retail_orders
  WHERE trim(CustomerID) != '' AND NOT regexp_matches(InvoiceNo, '^\s*[Cc]') AND try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
f AS (SELECT CustomerID, min(month) AS first FROM m GROUP BY CustomerID),
c AS (SELECT first, count(*) AS n FROM f GROUP BY first),
g AS (SELECT first, n, unnest(generate_series(first, (SELECT max(month) FROM m), INTERVAL 1 MONTH)) AS month FROM c),
a AS (SELECT first, month, count(*) AS active FROM m JOIN f USING (CustomerID) GROUP BY first, month)
SELECT CAST(first AS DATE) AS cohort, CAST(date_diff('month', first, month) AS INTEGER) AS months_later, n AS cohort_size,
       coalesce(active, 0) AS active, coalesce(active, 0) / n AS retention
FROM g LEFT JOIN a USING (first, month)
"""
