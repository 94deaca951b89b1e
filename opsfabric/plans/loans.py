"""Loans feed: a small, repeatable preview of loan applications as JSON.

Loans are read from ``orders`` (one row per order: ``o_orderkey`` is the loan
id, ``o_orderdate`` the application date and ``o_orderpriority`` the loan
product).  The feed is a top-n by loan id, so the same ten loans come back on
every call, each also rendered as a JSON object with the keys the feed's
consumers expect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from opsfabric.sources.tables import read_table


def loans_feed(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` loans with the smallest ids, with ``Application Date`` and ``Product`` as JSON."""
    loans = read_table(spark, folder, "orders", ["o_orderkey", "o_orderdate", "o_orderpriority"]).select(
        F.col("o_orderkey").alias("loan_id"), F.col("o_orderdate").alias("Application Date"),
        F.col("o_orderpriority").alias("Product"))
    top = loans.orderBy("loan_id").limit(n)
    return top.withColumn("json", F.to_json(F.struct("Application Date", "Product"),
                                            {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
                                             "ignoreNullFields": "false"}))


LOANS_FEED_SQL = """
SELECT o_orderkey AS loan_id, o_orderdate AS "Application Date", o_orderpriority AS "Product",
       json_object('Application Date', strftime(o_orderdate, '%Y-%m-%dT%H:%M:%S'), 'Product', o_orderpriority)::VARCHAR
         AS json
FROM orders ORDER BY o_orderkey LIMIT 10"""
