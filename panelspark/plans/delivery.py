"""Check a vendor delivery before it is merged: what each row does to the data on file, and which rows must wait.

A row is held back if its security or ticker is unknown, or if the delivery contradicts itself, with differing rows for
one key. The others add a record, correct one, or repeat what is there. Held rows are written to a quarantine
table with the reason, the rest once each to a table that is ready to merge.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.session import fresh_dir
from panelspark.sources.tables import NATURAL_KEYS, SCHEMAS, VendorTables, conform, nan_to_null

#: Updated table: the file with its updates, the id column, the column with the row's period, and the table of known ids.
DELIVERED = {
    "stock_daily": ("stock_daily_updates", "permno", "date", "security_names"),
    "actuals": ("actuals_updates", "ticker", "pends", "ticker_names"),
    "forecasts": ("forecasts_updates", "ticker", "fpedats", "ticker_names"),
}
AUDIT_COLUMNS = ["table", "id", "period", "outcome", "changed", "copies"]


def audit_rows(new: DataFrame, current: DataFrame, known: DataFrame, id_column: str, key: tuple[str, ...]) -> DataFrame:
    """The distinct rows of ``new`` with ``copies``, ``outcome``, ``changed`` columns and the ``reason`` of held ones.

    ``known`` holds the valid ids. Several rows on file for one key count as the one that differs least. Only
    rows on file that share a key with the delivery are compared, and the delivery is the small side.
    """
    columns = new.columns
    rows = new.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    rows = rows.withColumn("_rivals", F.count(F.lit(1)).over(Window.partitionBy(*key)))
    rows = rows.join(known.select(F.col(id_column).alias("_known")).distinct(), F.col(id_column) == F.col("_known"), "left")
    on_file = current.select(*(F.col(c).alias(f"_{c}") for c in columns))
    same_key = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key))
    differs = reduce(lambda a, b: a + b, ((~F.col(c).eqNullSafe(F.col(f"_{c}"))).cast("int") for c in columns))
    compared = rows.join(on_file.withColumn("_there", F.lit(True)), same_key, "left").groupBy(*columns, "copies", "_rivals", "_known").agg(
        F.min(F.when(F.col("_there"), differs)).alias("_changed"))
    reason = F.when(F.col("_known").isNull(), f"unknown {id_column}").when(F.col("_rivals") > 1, "differing rows for one key")
    outcome = F.when(reason.isNotNull(), "held").when(F.col("_changed").isNull(), "added").when(F.col("_changed") > 0, "corrected").otherwise("repeated")
    audited = compared.select(*columns, "copies", reason.alias("reason"), outcome.alias("outcome"), "_changed")
    return audited.withColumn("changed", F.when(F.col("outcome") == "corrected", F.col("_changed")).otherwise(0)).drop("_changed")


def vendor_delivery_audit(spark: SparkSession, path: str) -> DataFrame:
    """What each row of the second delivery does to the tables on file; held and mergeable rows are written apart."""
    tables, target = VendorTables(spark, path), fresh_dir(spark, "delivery")
    out = []
    for name, (update, id_column, period, ids) in DELIVERED.items():
        new = nan_to_null(conform(spark.read.parquet(f"{path}/{update}.parquet"), SCHEMAS[name]))
        key = NATURAL_KEYS.get(name, tuple(new.columns))
        audit_rows(new, tables.table(name), tables.table(ids), id_column, key).write.parquet(f"{target}/audited/{name}")
        audited = spark.read.parquet(f"{target}/audited/{name}")
        audited.where("outcome = 'held'").select(*new.columns, "copies", "reason").write.parquet(f"{target}/quarantine/{name}")
        audited.where("outcome <> 'held'").select(*new.columns).write.parquet(f"{target}/ready/{name}")
        out.append(audited.select(F.lit(name).alias("table"), F.col(id_column).cast("string").alias("id"), F.col(period).alias("period"), *AUDIT_COLUMNS[3:]))
    return reduce(DataFrame.unionByName, out)


def _audit_sql(name: str) -> str:
    update, id_column, period, ids = DELIVERED[name]
    columns = SCHEMAS[name].names
    key = NATURAL_KEYS.get(name, tuple(columns))
    changed = " + ".join(f"(n.{c} IS DISTINCT FROM b.{c})::INT" for c in columns)
    on_key = " AND ".join(f"n.{c} IS NOT DISTINCT FROM b.{c}" for c in key)
    return f"""
SELECT '{name}' AS "table", id, period, outcome, CASE WHEN outcome = 'corrected' THEN c ELSE 0 END AS changed, copies FROM (
  SELECT {id_column}::VARCHAR AS id, {period} AS period, copies, c,
         CASE WHEN {id_column} NOT IN (SELECT {id_column} FROM {ids}) OR rivals > 1 THEN 'held'
              WHEN c IS NULL THEN 'added' WHEN c > 0 THEN 'corrected' ELSE 'repeated' END AS outcome
  FROM (SELECT *, (SELECT min({changed}) FROM {name} b WHERE {on_key}) AS c
        FROM (SELECT *, count(*) OVER (PARTITION BY {', '.join(key)}) AS rivals FROM (SELECT {', '.join(columns)}, count(*) AS copies FROM {update} GROUP BY ALL)) n))"""


#: Expected result (DuckDB).
VENDOR_DELIVERY_AUDIT_SQL = "\nUNION ALL\n".join(_audit_sql(name) for name in DELIVERED)
