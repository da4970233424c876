"""Declared schemas of the vendor tables and a typed, lazy loader.

Every table is read with its declared schema (no inference), and floating NaN becomes NULL on the
way in: in Spark NaN is not NULL and compares above every number, so a NaN left in place would
survive NULL filters and win every ``max``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _D, _L, _I, _F = T.StringType(), T.DateType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


#: Column names and types of the vendor tables, in their stored order.
SCHEMAS: dict[str, T.StructType] = {
    "ticker_names": _schema(("ticker", _S), ("cusip", _S), ("cname", _S), ("sdates", _D), ("usfirm", _I)),
    "security_names": _schema(("permno", _L), ("ncusip", _S), ("comnam", _S), ("namedt", _D), ("nameenddt", _D)),
    "company_links": _schema(
        ("gvkey", _S), ("lpermno", _L), ("liid", _S), ("linktype", _S), ("linkprim", _S),
        ("usedflag", _I), ("linkdt", _D), ("linkenddt", _D),
    ),
    "delistings": _schema(("permno", _L), ("dlstdt", _D), ("dlret", _F)),
    "stock_daily": _schema(
        ("permno", _L), ("date", _D), ("prc", _F), ("ret", _F), ("shrout", _F), ("cfacshr", _F),
    ),
    "market_index": _schema(("date", _D), ("vwretd", _F)),
    "listings": _schema(
        ("permno", _L), ("namedt", _D), ("nameendt", _D), ("shrcd", _I), ("exchcd", _I),
        ("primexch", _S), ("siccd", _I),
    ),
    "fundamentals": _schema(
        ("gvkey", _S), ("conm", _S), ("datadate", _D), ("rdq", _D), ("ceqq", _F), ("indfmt", _S),
        ("datafmt", _S), ("popsrc", _S), ("consol", _S),
    ),
    "actuals": _schema(
        ("ticker", _S), ("cname", _S), ("pends", _D), ("anndats", _D), ("value", _F), ("measure", _S),
        ("pdicity", _S), ("curr_act", _S),
    ),
    "forecasts": _schema(
        ("ticker", _S), ("fpedats", _D), ("estimator", _L), ("anndats", _D), ("anntims", _I),
        ("value", _F), ("pdf", _S), ("fpi", _S), ("measure", _S), ("usfirm", _I), ("report_curr", _S),
    ),
    "sampler_draws": _schema(("chain", _I), ("iteration", _I), ("variable", _S), ("value", _F)),
}

#: The ten tables the event sample is built from.
VENDOR_TABLES = (
    "ticker_names", "security_names", "company_links", "delistings", "stock_daily",
    "market_index", "listings", "fundamentals", "actuals", "forecasts",
)

#: Natural keys: rows equal on these columns are copies of one record.
NATURAL_KEYS: dict[str, tuple[str, ...]] = {
    "stock_daily": ("permno", "date"),
    "security_names": ("permno", "namedt"),
    "listings": ("permno", "namedt"),
    "ticker_names": ("ticker", "sdates"),
    "fundamentals": ("gvkey", "datadate", "indfmt", "datafmt", "popsrc", "consol"),
    "actuals": ("ticker", "measure", "pdicity", "pends"),
    "sampler_draws": ("chain", "iteration", "variable"),
    "market_index": ("date",),
    "delistings": ("permno",),
}


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating column (JVM-side ``nanvl``, no UDF)."""
    cols: list[Column] = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(F.col(field.name), F.lit(None).cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(cols)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df`` to ``schema`` by column name, failing on a missing column."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; found {df.columns}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one table stored as ``{path}/{name}.parquet`` with its declared schema, NaN as NULL."""
    location = f"{path.rstrip('/')}/{name}.parquet"
    if name in SCHEMAS:
        return nan_to_null(conform(spark.read.parquet(location), SCHEMAS[name]))
    return nan_to_null(spark.read.parquet(location))


class VendorTables:
    """Lazy, typed access to the tables of one folder: ``VendorTables(spark, path).stock_daily``.

    Nothing is read until a plan runs; each attribute is a DataFrame over the Parquet scan, so
    Catalyst pushes filters and column pruning into the reader.
    """

    def __init__(self, spark: SparkSession, path: str | None, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.path = path
        self.frames = dict(frames or {})

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame], fallback: str | None = None) -> "VendorTables":
        """Tables given as DataFrames (conformed to the declared schemas); others read from ``fallback``."""
        return cls(spark, fallback, frames)

    def table(self, name: str) -> DataFrame:
        if name in self.frames:
            df = self.frames[name]
            return nan_to_null(conform(df, SCHEMAS[name])) if name in SCHEMAS else df
        if self.path is None:
            raise KeyError(f"no table {name}")
        return read_table(self.spark, self.path, name)

    @cached_property
    def ticker_names(self) -> DataFrame:
        return self.table("ticker_names")

    @cached_property
    def security_names(self) -> DataFrame:
        return self.table("security_names")

    @cached_property
    def company_links(self) -> DataFrame:
        return self.table("company_links")

    @cached_property
    def delistings(self) -> DataFrame:
        return self.table("delistings")

    @cached_property
    def stock_daily(self) -> DataFrame:
        return self.table("stock_daily")

    @cached_property
    def market_index(self) -> DataFrame:
        return self.table("market_index")

    @cached_property
    def listings(self) -> DataFrame:
        return self.table("listings")

    @cached_property
    def fundamentals(self) -> DataFrame:
        return self.table("fundamentals")

    @cached_property
    def actuals(self) -> DataFrame:
        return self.table("actuals")

    @cached_property
    def forecasts(self) -> DataFrame:
        return self.table("forecasts")

    @cached_property
    def sampler_draws(self) -> DataFrame:
        return self.table("sampler_draws")
