"""Retail order-line analyses over the text table (every cell a string).

Numbers are parsed where they are used; a cell that does not read as a number is
null and drops out of sums and means. An invoice is a distinct ``InvoiceNo`` text;
it is cancelled when that text, trimmed, starts with ``C`` or ``c``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigflow.functions.text import strip_ws, to_long, to_number

UK = "United Kingdom"


def is_cancelled(invoice: Column) -> Column:
    return F.upper(F.substring(strip_ws(invoice), 1, 1)) == "C"


def quantity(df: DataFrame) -> Column:
    return to_long(F.col("Quantity"))


def cancelled_invoices(df: DataFrame) -> DataFrame:
    """One row per cancelled invoice: customer, country, lines, units and value."""
    q = quantity(df)
    p = to_number(F.col("UnitPrice"))
    return df.where(is_cancelled(F.col("InvoiceNo"))).groupBy("InvoiceNo").agg(
        F.min("CustomerID").alias("customer_id"),
        F.min("Country").alias("country"),
        F.count("*").alias("lines"),
        F.sum(q).alias("units"),
        F.sum(q * p).alias("value"))


def most_returned(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` product codes with the most returned units (negative quantities).

    ``orderBy(...).limit(n)`` plans as a per-partition top-n followed by a merge of
    those few rows, so only ``n`` rows per task cross the network.
    """
    q = quantity(df)
    returns = df.select("StockCode", q.alias("q")).where(F.col("q") < 0)
    per_code = returns.groupBy("StockCode").agg(
        F.sum(-F.col("q")).alias("returned_units"), F.count("*").alias("return_lines"))
    top = per_code.orderBy(F.desc("returned_units"), F.asc("StockCode")).limit(n)
    # Ranking the ``n`` remaining rows in one window is bounded by ``n``.
    rank = F.row_number().over(Window.orderBy(F.desc("returned_units"), F.asc("StockCode")))
    return top.select(rank.cast("int").alias("rank"), "StockCode", "returned_units", "return_lines")


def revenue_by_period(df: DataFrame, country: str = UK,
                      time_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Sales value and lines per week (from Monday), month and quarter for one country.

    Each line is tagged with its three period starts and the tags are exploded, so
    one aggregation (one shuffle) produces all three granularities.
    """
    value = to_number(F.col("Quantity")) * to_number(F.col("UnitPrice"))
    lines = df.where(F.col("Country") == country).select(value.alias("value"), invoice_day(df, time_format).alias("day"))
    lines = lines.where(F.col("value").isNotNull() & F.col("day").isNotNull())
    periods = F.array(
        F.struct(F.lit("week").alias("period"), F.date_trunc("week", "day").cast("date").alias("start")),
        F.struct(F.lit("month").alias("period"), F.trunc("day", "month").alias("start")),
        F.struct(F.lit("quarter").alias("period"), F.trunc("day", "quarter").alias("start")))
    tagged = lines.select("value", F.inline(periods))
    return tagged.groupBy("period", F.col("start").alias("period_start")).agg(
        F.sum("value").alias("revenue"), F.count("*").alias("lines"))


def order_sizes(df: DataFrame) -> DataFrame:
    """Units per invoice (cancelled invoices left out) and the invoice's country.

    Lines are first summed per invoice and country (a hash aggregation over all
    lines); only those few rows per invoice then reach the final step, whose
    smallest-country text needs a sort-based aggregation.
    """
    live = df.where(~is_cancelled(F.col("InvoiceNo")))
    per_country = live.groupBy("InvoiceNo", "Country").agg(F.sum(quantity(live)).alias("_units"))
    return per_country.groupBy("InvoiceNo").agg(
        F.sum("_units").alias("size"), F.min("Country").alias("country"))


def welch_uk_vs_abroad(df: DataFrame, country: str = UK) -> DataFrame:
    """Mean order size at home and abroad, with Welch's t statistic and its degrees of freedom."""
    sizes = order_sizes(df)
    home = F.col("country") == country
    abroad = ~home | F.col("country").isNull()
    s = sizes.agg(
        F.count(F.when(home, F.col("InvoiceNo"))).alias("n_uk"),
        F.count(F.when(abroad, F.col("InvoiceNo"))).alias("n_abroad"),
        F.avg(F.when(home, F.col("size"))).alias("mean_uk"),
        F.avg(F.when(abroad, F.col("size"))).alias("mean_abroad"),
        F.stddev_samp(F.when(home, F.col("size"))).alias("sd_uk"),
        F.stddev_samp(F.when(abroad, F.col("size"))).alias("sd_abroad"))
    va = F.try_divide(F.col("sd_abroad") ** 2, F.col("n_abroad"))
    vu = F.try_divide(F.col("sd_uk") ** 2, F.col("n_uk"))
    t = F.try_divide(F.col("mean_abroad") - F.col("mean_uk"), F.sqrt(va + vu))
    dof = F.try_divide((va + vu) ** 2, F.try_divide(va ** 2, F.col("n_abroad") - 1) + F.try_divide(vu ** 2, F.col("n_uk") - 1))
    return s.select("n_uk", "n_abroad", "mean_uk", "mean_abroad", "sd_uk", "sd_abroad",
                    t.alias("t"), dof.alias("dof"))


def invoice_time(time_format: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """InvoiceDate as a UTC instant, null if it doesn't read as a whole time stamp."""
    return F.try_to_timestamp(F.concat(F.col("InvoiceDate"), F.lit(" +0000")), F.lit(time_format + " Z"))


def invoice_day(df: DataFrame, time_format: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """The calendar date of InvoiceDate, null if it doesn't read as a whole time stamp.

    The date is taken from the text itself, so the session time zone cannot move a line
    to another day.
    """
    return F.when(invoice_time(time_format).isNotNull(), F.to_date(F.substring("InvoiceDate", 1, 10), "yyyy-MM-dd"))


CUSTOMER_FEATURES = ("recency_days", "frequency", "monetary")


def customer_features(df: DataFrame) -> DataFrame:
    """One row per customer with a purchase: how recently, how often and for how much.

    ``recency_days`` runs from the last purchase to the latest day of all lines,
    ``frequency`` counts purchase invoices, and ``monetary`` sums all lines, so that
    returns count against purchases. Lines without a customer, a readable number or date
    are left out. Lines are summed per invoice first, which spreads a customer with many.
    """
    lines = df.select("CustomerID", "InvoiceNo", invoice_day(df).alias("day"),
                      (to_number(F.col("Quantity")) * to_number(F.col("UnitPrice"))).alias("value"))
    lines = lines.where((strip_ws("CustomerID") != "") & F.col("day").isNotNull() & F.col("value").isNotNull())
    invoices = lines.groupBy("CustomerID", "InvoiceNo").agg(F.max("day").alias("day"), F.sum("value").alias("value"))
    bought = ~is_cancelled(F.col("InvoiceNo"))
    customers = invoices.groupBy("CustomerID").agg(
        F.max(F.when(bought, F.col("day"))).alias("last"), F.count_if(bought).alias("frequency"),
        F.round(F.sum("value"), 2).alias("monetary")).where("frequency > 0")
    latest = F.lit(lines.agg(F.max("day")).first()[0]).cast("date")
    return customers.select(
        "CustomerID", F.datediff(latest, "last").cast("long").alias("recency_days"), "frequency", "monetary")


def retention(df: DataFrame) -> DataFrame:
    """How many of each month's new customers buy again in the later months.

    One row per month with new customers (``cohort``, its first day) and month up to the
    latest one: ``months_later``, ``cohort_size``, ``active`` and ``retention``, their share.
    Customers are reduced to the months in which they bought before anything else.
    """
    lines = df.select("CustomerID", "InvoiceNo", invoice_day(df).alias("day")).where(~is_cancelled(F.col("InvoiceNo")))
    lines = lines.where((strip_ws("CustomerID") != "") & F.col("day").isNotNull())
    months = lines.select("CustomerID", (F.year("day") * 12 + F.month("day") - 1).alias("month")).distinct()
    seen = months.groupBy("CustomerID").agg(F.min("month").alias("first"), F.collect_list("month").alias("months"))
    active = seen.select("first", F.explode("months").alias("month")).groupBy("first", "month").agg(F.count("*").alias("active"))
    latest = F.max("month").over(Window.partitionBy())  # a row for each two months, so one task is enough
    size = active.withColumn("latest", latest).where("first = month").select("first", F.col("active").alias("cohort_size"), "latest")
    grid = size.select("first", "cohort_size", F.explode(F.sequence("first", "latest")).alias("month"))
    return grid.join(active, ["first", "month"], "left").select(
        F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("cohort"),
        (F.col("month") - F.col("first")).cast("int").alias("months_later"), "cohort_size",
        F.coalesce("active", F.lit(0)).alias("active"), (F.coalesce("active", F.lit(0)) / F.col("cohort_size")).alias("retention"))


def returns_by_purchase(df: DataFrame) -> DataFrame:
    """Which purchase each returned unit came from: one row per return and purchase that share units.

    A return takes back units that the same customer bought of the same product at an earlier
    time and hasn't returned yet, oldest first. Units without such a purchase form a row with
    ``purchase_invoice``, ``purchased_at`` and ``days_kept`` null. Lines without a customer, a
    product code starting with a digit, a whole quantity or a readable date are left out.

    No return is paired with purchases that it doesn't touch. Bought units are numbered in
    order of purchase. The units matched after each return follow from running totals: at most
    those bought before it, and at most what was matched before plus the return. So returns and
    purchases are both stretches of the same numbers, and every stretch between two ends
    belongs to one of each. Lines are summed per invoice first; the invoices of one customer
    and product are then ordered in one task.
    """
    q, second = quantity(df), F.unix_seconds(invoice_time())
    lines = df.select("CustomerID", "StockCode", "InvoiceNo", second.alias("at"), q.alias("q")).where(
        (strip_ws("CustomerID") != "") & F.col("StockCode").rlike("^[0-9]") & F.col("at").isNotNull() & F.col("q").isNotNull())
    invoices = lines.groupBy("CustomerID", "StockCode", "InvoiceNo", "at").agg(
        F.sum(F.greatest("q", F.lit(0))).alias("bought"), F.sum(F.greatest(-F.col("q"), F.lit(0))).alias("returned"))
    group = Window.partitionBy("CustomerID", "StockCode")
    upto = group.orderBy("at", F.col("InvoiceNo").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = group.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    invoices = (invoices.withColumn("last_bought", F.sum("bought").over(upto)).withColumn("all_returned", F.sum("returned").over(upto))
                .withColumn("spare", F.coalesce(F.sum("bought").over(before), F.lit(0)) - F.col("all_returned"))
                .withColumn("last_matched", F.col("all_returned") + F.least(F.min("spare").over(upto), F.lit(0))))
    previous = F.lag("last_matched", 1, 0).over(group.orderBy("at", F.col("InvoiceNo").asc_nulls_first()))
    invoices = invoices.withColumn("matched", F.col("last_matched") - previous)

    invoice, none = F.struct("InvoiceNo", "at"), F.lit(None).cast("struct<InvoiceNo: string, at: bigint>")
    ends = F.array(F.when(F.col("bought") > 0, F.struct(F.col("last_bought").alias("end"), invoice.alias("purchase"), none.alias("back"))),
                   F.when(F.col("matched") > 0, F.struct(F.col("last_matched").alias("end"), none.alias("purchase"), invoice.alias("back"))))
    ends = invoices.select("CustomerID", "StockCode", F.explode(ends).alias("e")).where("e is not null").select("CustomerID", "StockCode", "e.*")
    ends = ends.groupBy("CustomerID", "StockCode", "end").agg(F.max("purchase").alias("purchase"), F.max("back").alias("back"))
    onwards = group.orderBy("end").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    pieces = ends.select("CustomerID", "StockCode", F.first("back", ignorenulls=True).over(onwards).alias("back"),
                         F.first("purchase", ignorenulls=True).over(onwards).alias("purchase"),
                         (F.col("end") - F.lag("end", 1, 0).over(group.orderBy("end"))).alias("units")).where("back is not null")
    rest = invoices.where("returned > matched").select("CustomerID", "StockCode", invoice.alias("back"), none.alias("purchase"),
                                                       (F.col("returned") - F.col("matched")).alias("units"))
    day = lambda at: F.floor(F.col(at) / 86400)
    return pieces.unionByName(rest).select(
        "CustomerID", "StockCode", F.col("back.InvoiceNo").alias("return_invoice"), F.timestamp_seconds("back.at").alias("returned_at"),
        F.col("purchase.InvoiceNo").alias("purchase_invoice"), F.timestamp_seconds("purchase.at").alias("purchased_at"),
        F.col("units").cast("long").alias("units"), (day("back.at") - day("purchase.at")).cast("long").alias("days_kept"))


PRODUCT_FEATURES = ("total_quantity", "mean_unit_price", "line_count")


def product_features(df: DataFrame) -> DataFrame:
    """One row per product code (codes starting with a digit): total quantity,
    mean unit price and line count, repeats and cancellations included."""
    products = df.where(F.col("StockCode").rlike("^[0-9]"))
    return products.groupBy("StockCode").agg(
        F.sum(quantity(products)).alias("total_quantity"),
        F.avg(to_number(F.col("UnitPrice"))).alias("mean_unit_price"),
        F.count("*").alias("line_count"))
