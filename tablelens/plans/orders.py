"""Jobs over customers and their orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelens.sources.tables import read_table


def customer_order_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer with each of their orders; one row without an order for those who never ordered."""
    customers = read_table(spark, folder, "customer").select("c_custkey", "c_name")
    orders = read_table(spark, folder, "orders").select("o_custkey", "o_orderkey", "o_totalprice")
    return customers.join(orders, customers["c_custkey"] == orders["o_custkey"], "left").drop("o_custkey")


CUSTOMER_ORDER_MERGE_SQL = """
SELECT c_custkey, c_name, o_orderkey, o_totalprice FROM customer LEFT JOIN orders ON c_custkey = o_custkey
"""
