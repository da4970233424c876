"""Land vendor tables from a source (a database over JDBC, or Parquet extracts) and validate them.

Landing reads each table with its declared schema, turns NaN into NULL and appends the rows as a
new ``snapshot=<id>`` partition of the landed table. A snapshot becomes visible only when Spark's
commit protocol finishes the write of every table and a record of the snapshot is added; readers take the
newest recorded snapshot, so a failed or stopped landing never replaces the previous tables and nothing
is ever deleted.
"""

from __future__ import annotations

import math
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.session import output_root
from panelspark.sources.tables import SCHEMAS, VENDOR_TABLES, conform, nan_to_null

#: Column used to split a table into parallel range reads over JDBC (numeric keys only).
RANGE_COLUMNS = {
    "security_names": "permno", "company_links": "lpermno", "delistings": "permno", "stock_daily": "permno",
    "listings": "permno", "forecasts": "estimator",
}


#: Folder of a landing area with one record for each snapshot that has all its tables.
COMMITS = "snapshots"


def read_jdbc_table(spark: SparkSession, url: str, table: str, name: str, properties: dict | None = None,
                    num_partitions: int = 64) -> DataFrame:
    """Read one vendor table over JDBC with its declared schema.

    Tables with a numeric key are split into ``num_partitions`` parallel range reads between the
    key's minimum and maximum (found with one small query); the rest are read in one pass.
    """
    def load(options: dict) -> DataFrame:
        # A reader keeps its options, and Spark refuses a query beside a table: each load has its own.
        return spark.read.format("jdbc").options(url=url, **(properties or {}), **options).load()

    col = RANGE_COLUMNS.get(name)
    bounds = load({"query": f"SELECT MIN({col}) AS lo, MAX({col}) AS hi FROM {table}"}).collect()[0] if col else None
    return nan_to_null(conform(load(table_options(table, col, bounds, num_partitions)), SCHEMAS[name]))


def table_options(table: str, column: str | None, bounds, num_partitions: int) -> dict:
    """Reader options for one table: split by ``column`` between its ``bounds`` (lowest, highest) if it has any."""
    if bounds is None or bounds[0] is None:
        return {"dbtable": table}
    return {"dbtable": table, "partitionColumn": column, "lowerBound": int(bounds[0]), "upperBound": int(bounds[1]) + 1,
            "numPartitions": num_partitions}


def read_parquet_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet extract ``{folder}/{name}.parquet`` with the declared schema (Parquet files are
    split into parallel reads by row group)."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return nan_to_null(df)


def new_snapshot_id() -> str:
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:8]


def land_table(df: DataFrame, landing: str, name: str, snapshot: str) -> None:
    """Append ``df`` as snapshot ``snapshot`` of the landed table ``name``."""
    (df.withColumn("snapshot", F.lit(snapshot)).write.mode("append").partitionBy("snapshot")
     .option("compression", "gzip").parquet(f"{landing.rstrip('/')}/{name}"))


def read_landed(spark: SparkSession, landing: str, name: str) -> DataFrame:
    """A landed table of the newest recorded snapshot (partition pruning keeps the scan to it)."""
    latest = spark.read.schema("snapshot string").json(f"{landing.rstrip('/')}/{COMMITS}").agg(F.max("snapshot")).first()[0]
    return _landed(spark, landing, name, latest)


def _landed(spark: SparkSession, landing: str, name: str, snapshot: str) -> DataFrame:
    """One snapshot of a table, by its declared schema: an empty table has no files to infer one from."""
    schema = T.StructType([*SCHEMAS[name].fields, T.StructField("snapshot", T.StringType())])
    return spark.read.schema(schema).parquet(f"{landing.rstrip('/')}/{name}").where(F.col("snapshot") == snapshot).drop("snapshot")


def snapshot_tables(spark: SparkSession, read, landing: str, tables=VENDOR_TABLES) -> DataFrame:
    """Land every table read by ``read(name)`` under ``landing``; one row per table with the rows read
    and the rows found in the landed snapshot (they must agree: nothing is filtered)."""
    snap = new_snapshot_id()
    out = []
    for name in tables:
        df = read(name)
        rows_read = df.count()
        land_table(df, landing, name, snap)
        out.append((name, int(rows_read), int(_landed(spark, landing, name, snap).count())))
    spark.createDataFrame([(snap,)], "snapshot string").write.mode("append").json(f"{landing.rstrip('/')}/{COMMITS}")
    schema = T.StructType([T.StructField("table", T.StringType()), T.StructField("rows_read", T.LongType()),
                           T.StructField("rows_written", T.LongType())])
    return spark.createDataFrame(out, schema)


#: Span checks: table -> (start column, end column, both must be present).
SPANS = {"security_names": ("namedt", "nameenddt"), "listings": ("namedt", "nameendt"),
         "company_links": ("linkdt", "linkenddt")}


#: Rows whose distinct values one task counts, so that its memory does not grow with the table.
ROWS_A_TASK = 500_000


def distinct_rows(df: DataFrame) -> DataFrame:
    """The distinct rows of ``df``, dealt by their values over as many tasks as their number asks for.

    Nearly all rows of a vendor table differ, so a task holds all the rows it gets.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / ROWS_A_TASK))
    return df.repartition(tasks, *df.columns).distinct()


def table_checks(name: str, df: DataFrame, known_permnos: DataFrame | None) -> DataFrame:
    """Rule violations of one table: rows, repeated rows, NULL (or NaN) cells per column, broken
    spans and security ids unknown to the name history. Zero counts are reported too."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for field in df.schema.fields:
        miss = F.col(field.name).isNull()
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            miss = miss | F.isnan(F.col(field.name))
        aggs.append(F.count(F.when(miss, 1)).alias(f"null:{field.name}"))
    if name in SPANS:
        a, b = SPANS[name]
        aggs.append(F.count(F.when(F.col(b) < F.col(a), 1)).alias("bad_span"))
    base = df.agg(*aggs)
    base = base.withColumn("repeated_rows", F.col("rows") - distinct_rows(df).select(F.count(F.lit(1))).scalar())
    if known_permnos is not None and name in ("stock_daily", "delistings"):
        # Securities are few next to their days: only their row counts are joined.
        per_security = df.groupBy("permno").agg(F.count(F.lit(1)).alias("n"))
        unknown = per_security.join(known_permnos, "permno", "left_anti").select(F.coalesce(F.sum("n"), F.lit(0))).scalar()
        base = base.withColumn("unknown_permno", unknown)
    cols = [c for c in base.columns]
    pairs = [F.struct(F.lit(c).alias("check"), F.col(f"`{c}`").cast("long").alias("violations")) for c in cols]
    return base.select(F.explode(F.array(*pairs)).alias("r")).select(F.lit(name).alias("table"), "r.check", "r.violations")


def validate_tables(read, tables=VENDOR_TABLES) -> DataFrame:
    """Violation counts for every table returned by ``read(name)``."""
    known = read("security_names").select("permno").distinct()
    out = None
    for name in tables:
        part = table_checks(name, read(name), known)
        out = part if out is None else out.unionByName(part)
    return out


# ------------------------------------------------------------------------------------------------
# Jobs: (spark, path) -> DataFrame
# ------------------------------------------------------------------------------------------------

def snapshot_source_tables(spark: SparkSession, path: str) -> DataFrame:
    """Land the ten vendor tables of a folder of extracts into a landing area under the output root."""
    landing = f"{output_root(spark).rstrip('/')}/landing-{uuid.uuid4().hex[:12]}"
    return snapshot_tables(spark, lambda name: read_parquet_extract(spark, path, name), landing)


def validate_source_tables(spark: SparkSession, path: str) -> DataFrame:
    """Land the vendor tables of a folder, count rule violations in the landed tables (a landed NaN is
    missing), and write the counts beside them as the table ``violations``."""
    landing = f"{output_root(spark).rstrip('/')}/landing-{uuid.uuid4().hex[:12]}"
    snapshot_tables(spark, lambda name: read_parquet_extract(spark, path, name), landing)
    validate_tables(lambda name: read_landed(spark, landing, name)).write.parquet(f"{landing}/violations")
    return spark.read.parquet(f"{landing}/violations")


def _validate_sql() -> str:
    """Expected-result SQL (DuckDB) for the violation counts, built from the declared schemas."""
    parts = []
    for name in VENDOR_TABLES:
        fields = SCHEMAS[name].fields
        checks = [("rows", "count(*)"), ("repeated_rows", f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name}))")]
        for f in fields:
            cond = f"{f.name} IS NULL" + (f" OR isnan({f.name})" if isinstance(f.dataType, T.DoubleType) else "")
            checks.append((f"null:{f.name}", f"count(*) FILTER (WHERE {cond})"))
        if name in SPANS:
            a, b = SPANS[name]
            checks.append(("bad_span", f"count(*) FILTER (WHERE {b} < {a})"))
        if name in ("stock_daily", "delistings"):
            checks.append(("unknown_permno", f"count(*) FILTER (WHERE permno NOT IN (SELECT permno FROM security_names WHERE permno IS NOT NULL))"))
        for check, expr in checks:
            parts.append(f"SELECT '{name}' AS \"table\", '{check}' AS \"check\", CAST({expr} AS BIGINT) AS violations FROM {name}")
    return "\nUNION ALL\n".join(parts)


VALIDATE_SOURCE_TABLES_SQL = _validate_sql()
