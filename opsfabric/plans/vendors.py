"""Vendor reports over the ledger: expected amounts and overdue entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from opsfabric.operators.filters import keep_positive
from opsfabric.sources.tables import read_table


def forecast_amounts(entries: DataFrame, months_ahead: int = 3) -> DataFrame:
    """Each vendor's expected total for the months after the last one, from a straight line through its monthly totals.

    A vendor's series starts with its own first month, and months without
    entries count as zero.  They add nothing to the sums of the fit, so one
    aggregation over the entries is all it takes.  No forecast is below zero.
    """
    # Months are numbered from the start of year 1970.
    month = (F.year("posting_date") - 1970) * 12 + F.month("posting_date") - 1
    paid = keep_positive(entries, "closed_by_amount").select("vendor_no", month.alias("at"), F.col("closed_by_amount").alias("amount"))
    vendors = paid.groupBy("vendor_no").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.sum("amount").alias("total"),
                                            F.sum(F.col("at") * F.col("amount")).alias("moment"))
    end = vendors.agg(F.max("last").alias("end"))
    n = F.col("end") - F.col("first") + 1
    middle = (n - 1) / 2
    slope = F.when(n > 1, (F.col("moment") - (F.col("first") + middle) * F.col("total")) / (n * (n * n - 1) / 12)).otherwise(0.0)
    lines = vendors.crossJoin(F.broadcast(end)).select("vendor_no", "end", n.alias("months"), slope.alias("b"), (F.col("total") / n - slope * middle).alias("a"))
    ahead = lines.select("*", F.explode(F.sequence(F.lit(1), F.lit(months_ahead))).alias("h"))
    return ahead.select("vendor_no", F.add_months(F.lit("1970-01-01").cast("date"), F.col("end") + F.col("h")).alias("month"), "months",
                        F.greatest(F.col("a") + F.col("b") * (F.col("months") - 1 + F.col("h")), F.lit(0.0)).alias("forecast_amount"))


def vendor_amount_forecast(spark: SparkSession, folder: str, months_ahead: int = 3) -> DataFrame:
    """Forecast of every vendor's closed amounts for the coming months."""
    return forecast_amounts(read_table(spark, folder, "vendor_ledger", ["vendor_no", "posting_date", "closed_by_amount"]), months_ahead)


VENDOR_AMOUNT_FORECAST_SQL = """
WITH p AS (SELECT vendor_no, CAST(date_trunc('month', posting_date) AS DATE) AS month, sum(closed_by_amount) AS total
           FROM vendor_ledger WHERE closed_by_amount > 0 AND NOT isnan(closed_by_amount) GROUP BY 1, 2),
e AS (SELECT max(month) AS ending FROM p),
s AS (SELECT vendor_no, CAST(unnest(generate_series(min(month), any_value(ending), INTERVAL 1 MONTH)) AS DATE) AS month FROM p, e GROUP BY vendor_no),
k AS (SELECT s.vendor_no, date_diff('month', min(s.month) OVER (PARTITION BY s.vendor_no), s.month) AS k, coalesce(total, 0) AS total
      FROM s LEFT JOIN p USING (vendor_no, month)),
g AS (SELECT vendor_no, count(*) AS n, CASE WHEN count(*) > 1 THEN regr_slope(total, k) ELSE 0 END AS b, avg(total) AS y, avg(k) AS x FROM k GROUP BY 1),
f AS (SELECT *, y - b * x AS a FROM g)
SELECT vendor_no, CAST(ending + to_months(CAST(h AS INT)) AS DATE) AS month, CAST(n AS INT) AS months, greatest(a + b * (n - 1 + h), 0) AS forecast_amount
FROM f, e, range(1, 4) r(h)"""


def age_entries(entries: DataFrame) -> DataFrame:
    """Unsettled entries of each vendor at every month end, by how long they were overdue.

    Entries alike in vendor, dates of settling and due date are added up before
    they are counted at each month end at which they were open.
    """
    # The last month end before the day of closing is the end of the month before it.
    closed_after = F.last_day(F.add_months(F.to_date("closed_at_date"), -1))
    alike = entries.select("vendor_no", F.last_day(F.to_date("posting_date")).alias("first"), closed_after.alias("last"), F.to_date("due_date").alias("due"),
                           F.when(~F.isnan("closed_by_amount"), F.col("closed_by_amount")).alias("amount")).groupBy(
        "vendor_no", "first", "last", "due").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    end = alike.agg(F.max("first").alias("end"))
    last = F.least("end", F.coalesce("last", "end"))
    months = F.when(last >= F.col("first"), F.sequence(F.trunc("first", "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH")))
    aged = (alike.crossJoin(F.broadcast(end)).select("vendor_no", "due", "n", "amount", F.explode(months).alias("month"))
            .withColumn("month_end", F.last_day("month")))
    late = F.datediff("month_end", "due")
    bucket = (F.when(late.isNull(), "no due date").when(late <= 0, "not due").when(late <= 30, "1-30")
              .when(late <= 60, "31-60").when(late <= 90, "61-90").otherwise("over 90"))
    return aged.groupBy("vendor_no", "month_end", bucket.alias("bucket")).agg(
        F.sum("n").alias("entries"), F.round(F.coalesce(F.sum("amount"), F.lit(0.0)), 2).alias("settled_amount"))


def payables_ageing(spark: SparkSession, folder: str) -> DataFrame:
    """How overdue each vendor's open entries were at every month end."""
    return age_entries(read_table(spark, folder, "vendor_ledger", ["vendor_no", "posting_date", "closed_at_date", "due_date", "closed_by_amount"]))


PAYABLES_AGEING_SQL = """
WITH m AS (SELECT last_day(CAST(unnest(generate_series(date_trunc('month', min(posting_date)), max(posting_date), INTERVAL 1 MONTH)) AS DATE)) AS month_end FROM vendor_ledger),
u AS (SELECT vendor_no, month_end, date_diff('day', CAST(due_date AS DATE), month_end) AS late, CASE WHEN NOT isnan(closed_by_amount) THEN closed_by_amount END AS amount
      FROM vendor_ledger JOIN m ON CAST(posting_date AS DATE) <= month_end AND (closed_at_date IS NULL OR CAST(closed_at_date AS DATE) > month_end))
SELECT vendor_no, month_end, CASE WHEN late IS NULL THEN 'no due date' WHEN late <= 0 THEN 'not due' WHEN late <= 30 THEN '1-30' WHEN late <= 60 THEN '31-60'
       WHEN late <= 90 THEN '61-90' ELSE 'over 90' END AS bucket, count(*) AS entries, round(coalesce(sum(amount), 0), 2) AS settled_amount
FROM u GROUP BY 1, 2, 3"""
