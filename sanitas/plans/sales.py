"""Integrity rules of a sales dataset: orders, their lines, customers, parts and suppliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sanitas.operators.rule_repairs import repair_job
from sanitas.operators.rules import Rule, count_violations, tables_of
from sanitas.session import work_dir
from sanitas.sources.tables import table_path

SALES_RULES = [
    Rule("line_unique", "lineitem", unique=("l_orderkey", "l_linenumber"), newest_by="l_shipdate"),
    Rule("line_order", "lineitem", column="l_orderkey", references="orders.o_orderkey"),
    Rule("line_part", "lineitem", column="l_partkey", references="part.p_partkey"),
    Rule("line_supplier", "lineitem", column="l_suppkey", references="supplier.s_suppkey"),
    Rule("order_customer", "orders", column="o_custkey", references="customer.c_custkey"),
    Rule("customer_nation", "customer", column="c_nationkey", references="nation.n_nationkey"),
    Rule("supplier_nation", "supplier", column="s_nationkey", references="nation.n_nationkey"),
    Rule("ship_order", "lineitem", column="l_orderkey", references="orders.o_orderkey",
         holds="orders.o_orderdate <= lineitem.l_shipdate"),
]


def sales_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(table_path(data_dir, name)) for name in tables_of(SALES_RULES)}


def check_sales_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows break each of the sales rules."""
    return count_violations(SALES_RULES, sales_tables(spark, data_dir))


def repair_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order lines that remain once no sales rule is broken."""
    return repair_job(spark, SALES_RULES, sales_tables(spark, data_dir), work_dir(spark, "repaired-sales")).remaining["lineitem"]


# Reference SQL (DuckDB), with which the tests compare ``check_sales_rules``.
SALES_RULES_SQL = " UNION ALL ".join([
    """SELECT 'line_unique' AS rule, CAST(coalesce(sum(n), 0) AS BIGINT) AS violations
       FROM (SELECT count(*) AS n FROM lineitem GROUP BY l_orderkey, l_linenumber) WHERE n > 1""",
    *[f"SELECT '{rule}', count(*) FROM {child} WHERE NOT EXISTS (SELECT 1 FROM {parent} WHERE {key} = {column})"
      for rule, child, column, parent, key in [
          ("line_order", "lineitem", "l_orderkey", "orders", "o_orderkey"),
          ("line_part", "lineitem", "l_partkey", "part", "p_partkey"),
          ("line_supplier", "lineitem", "l_suppkey", "supplier", "s_suppkey"),
          ("order_customer", "orders", "o_custkey", "customer", "c_custkey"),
          ("customer_nation", "customer", "c_nationkey", "nation", "n_nationkey"),
          ("supplier_nation", "supplier", "s_nationkey", "nation", "n_nationkey")]],
    """SELECT 'ship_order', count(*) FROM lineitem JOIN orders ON o_orderkey = l_orderkey
       WHERE NOT coalesce(o_orderdate <= l_shipdate, false)"""])

# Reference SQL (DuckDB), with which the tests compare ``repair_sales``.
_LINE_COLUMNS = ("l_orderkey", "l_partkey", "l_suppkey", "l_linenumber", "l_quantity", "l_extendedprice", "l_discount", "l_tax",
                 "l_returnflag", "l_linestatus", "l_shipdate")
REPAIRED_LINES_SQL = f"""
SELECT lineitem.* FROM lineitem
JOIN orders ON o_orderkey = l_orderkey AND o_orderdate <= l_shipdate
JOIN customer ON c_custkey = o_custkey JOIN nation AS home ON home.n_nationkey = c_nationkey
JOIN part ON p_partkey = l_partkey
JOIN supplier ON s_suppkey = l_suppkey JOIN nation AS seat ON seat.n_nationkey = s_nationkey
QUALIFY row_number() OVER (PARTITION BY l_orderkey, l_linenumber
                           ORDER BY l_shipdate DESC NULLS LAST, {", ".join(f"{c} DESC NULLS LAST" for c in _LINE_COLUMNS)}) = 1"""
