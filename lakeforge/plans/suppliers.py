"""Supplier invoices against the prices agreed in contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.operators.periods import best_valid
from lakeforge.session import new_work_path, read_table

COLUMNS = ("invoice_id", "line_no", "supplier_id", "product_id", "invoice_date", "quantity", "unit_cost")


def check_contracts(invoices: DataFrame, terms: DataFrame) -> DataFrame:
    """Each billed line with the term that holds for its supplier, product and
    day, and how much more than agreed it bills.

    Of several terms the one that began last counts, then the greatest id.
    Credits count with their sign; no tolerance is applied.
    """
    priced = terms.where(F.col("unit_price").isNotNull()).withColumnRenamed("unit_price", "agreed_price")
    lines = best_valid(invoices.select(*COLUMNS), priced, ["supplier_id", "product_id"], "invoice_date", "valid_from", "valid_to",
                       ["valid_from", "term_id"], ["term_id", "agreed_price"])
    over = F.col("unit_cost") - F.col("agreed_price")
    status = (F.when(F.col("term_id").isNull(), "no_terms").when(F.col("unit_cost").isNull(), "no_cost")
              .when(over == 0, "match").when(over > 0, "overbilled").otherwise("underbilled"))
    return lines.select("*", (F.col("quantity") * over).cast("decimal(24,2)").alias("difference"), status.alias("status"))


def difference_by_supplier(checked: DataFrame) -> DataFrame:
    """Billed lines, those that break a contract, and the total difference of
    each supplier."""
    return checked.groupBy("supplier_id").agg(
        F.count("*").alias("lines"), F.count_if(F.col("status").isin("overbilled", "underbilled")).alias("off_contract"),
        F.coalesce(F.sum("difference"), F.lit(0)).cast("decimal(28,2)").alias("difference"))


def supplier_contract_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Writes the checked invoice lines and, beside them, lines and total
    difference per supplier; returns the lines."""
    out = new_work_path(spark, "supplier_contracts")
    check_contracts(read_table(spark, root, "supplier_invoices"), read_table(spark, root, "supplier_terms")).write.parquet(f"{out}/lines")
    lines = spark.read.parquet(f"{out}/lines")
    difference_by_supplier(lines).write.parquet(f"{out}/suppliers")
    return lines


# ------------------------------------------------------------ reference SQL (DuckDB)

SUPPLIER_CONTRACT_CHECK_SQL = """
WITH i AS (SELECT DISTINCT invoice_id, line_no, supplier_id, product_id, invoice_date, quantity, unit_cost FROM supplier_invoices),
t AS (SELECT * FROM (
  SELECT i.*, t.term_id, t.unit_price AS agreed_price, row_number() OVER (PARTITION BY i.invoice_id, i.line_no
         ORDER BY t.valid_from DESC NULLS LAST, t.term_id DESC NULLS LAST) AS rn
  FROM i LEFT JOIN supplier_terms t ON t.supplier_id = i.supplier_id AND t.product_id = i.product_id AND t.unit_price IS NOT NULL
   AND t.valid_from <= i.invoice_date AND (t.valid_to IS NULL OR i.invoice_date <= t.valid_to)) WHERE rn = 1)
SELECT * EXCLUDE (rn), (quantity * (unit_cost - agreed_price))::DECIMAL(24,2) AS difference,
       CASE WHEN term_id IS NULL THEN 'no_terms' WHEN unit_cost IS NULL THEN 'no_cost' WHEN unit_cost = agreed_price THEN 'match'
            WHEN unit_cost > agreed_price THEN 'overbilled' ELSE 'underbilled' END AS status FROM t"""
