"""Link analyst tickers to exchange securities (through CUSIPs) and to accounting firm keys.

1. :func:`match_cusips` collapses each vendor's name history to one span per identifier pair and
   matches on CUSIP, scoring 0 (spans overlap), 1 (disjoint, same name) or 2 (disjoint, different
   name); scores 0 and 1 are kept.
2. :func:`clean_links` drops special tickers (a '/' followed by a digit), collapses to one span per
   (ticker, security), and drops a span nested in the previous one of the same ticker.
3. :func:`chain_links` attaches accounting firm keys from the company link table, keeping a link
   valid at either vendor's last date (or with an unknown start).

All steps are aggregations and equi-joins with residual date predicates; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.plans.sqltext import with_ctes
from panelspark.session import materialize
from panelspark.sources.tables import VendorTables

#: Tickers with a slash followed by a digit denote special share classes and are excluded.
SPECIAL_TICKER = r"/[0-9]"
#: End date given to links that are still open.
OPEN_LINK_END = "2030-06-30"


def ticker_spans(ticker_names: DataFrame) -> DataFrame:
    """US tickers with a CUSIP: first and last snapshot date and the largest name per (ticker, cusip)."""
    return (
        ticker_names.where((F.col("usfirm") == 1) & F.col("cusip").isNotNull())
        .groupBy("ticker", "cusip")
        .agg(F.min("sdates").alias("fdate_i"), F.max("sdates").alias("ldate_i"), F.max("cname").alias("lname_i"))
    )


def security_spans(security_names: DataFrame) -> DataFrame:
    """Per (permno, ncusip): first name date, last name end date, largest company name."""
    return (
        security_names.where(F.col("ncusip").isNotNull())
        .groupBy("permno", "ncusip")
        .agg(F.min("namedt").alias("fdate_c"), F.max("nameenddt").alias("ldate_c"), F.max("comnam").alias("lname_c"))
    )


def scored_cusip_pairs(ticker_names: DataFrame, security_names: DataFrame) -> DataFrame:
    """All CUSIP-matched (ticker, cusip, permno) span pairs with their score 0, 1 or 2."""
    left = ticker_spans(ticker_names)
    right = security_spans(security_names)
    pairs = left.join(right, left["cusip"] == right["ncusip"], "inner")
    overlap = (F.col("ldate_i") >= F.col("fdate_c")) & (F.col("ldate_c") >= F.col("fdate_i"))
    score = F.when(overlap, F.lit(0)).when(F.col("lname_i") == F.col("lname_c"), F.lit(1)).otherwise(F.lit(2))
    return pairs.select(
        "ticker", "cusip", "permno", "fdate_i", "ldate_i", "lname_i", "fdate_c", "ldate_c", "lname_c",
        score.cast("int").alias("score"),
    )


def match_cusips(ticker_names: DataFrame, security_names: DataFrame, max_score: int = 1) -> DataFrame:
    """CUSIP matches with score at most ``max_score``."""
    return scored_cusip_pairs(ticker_names, security_names).where(F.col("score") <= max_score)


def clean_links(cusip_links: DataFrame, exclude: str = SPECIAL_TICKER) -> DataFrame:
    """One span per (ticker, permno), without special tickers or spans nested in the previous row.

    Rows of a ticker are ordered by (permno, fdate_i, fdate_c, ldate_i, ldate_c); a row is dropped
    when its analyst span lies inside the previous row's analyst span. Every row is compared with
    its predecessor before any row is removed. The window is per ticker, whose rows are the few
    securities that ticker ever matched.
    """
    collapsed = (
        cusip_links.where(~F.col("ticker").rlike(exclude))
        .groupBy("ticker", "permno")
        .agg(
            F.min("fdate_i").alias("fdate_i"), F.max("ldate_i").alias("ldate_i"),
            F.min("fdate_c").alias("fdate_c"), F.max("ldate_c").alias("ldate_c"),
            F.max("lname_i").alias("lname_i"), F.max("lname_c").alias("lname_c"),
        )
    )
    w = Window.partitionBy("ticker").orderBy("permno", "fdate_i", "fdate_c", "ldate_i", "ldate_c")
    nested = (
        F.lag("fdate_i").over(w).isNotNull()
        & (F.col("fdate_i") >= F.lag("fdate_i").over(w))
        & (F.col("ldate_i") <= F.lag("ldate_i").over(w))
    )
    return (
        collapsed.withColumn("_nested", nested)
        .where(~F.col("_nested"))
        .select("ticker", "permno", "fdate_i", "ldate_i", "fdate_c", "ldate_c", "lname_i", "lname_c")
    )


def usable_company_links(company_links: DataFrame, open_end: str = OPEN_LINK_END) -> DataFrame:
    """Used, primary research links (usedflag 0/1, type LU/LC, primary P/C); open ends closed."""
    return company_links.where(
        F.col("usedflag").isin(0, 1) & F.col("linktype").isin("LU", "LC") & F.col("linkprim").isin("P", "C")
    ).withColumn("linkenddt", F.coalesce(F.col("linkenddt"), F.to_date(F.lit(open_end))))


def chain_links(company_links: DataFrame, clean: DataFrame, open_end: str = OPEN_LINK_END) -> DataFrame:
    """Attach firm keys: pair each usable link with the clean spans of its security and keep the pair
    when the link start is unknown or either vendor's last date falls inside the link span."""
    links = usable_company_links(company_links, open_end).withColumnRenamed("lpermno", "permno")
    pairs = links.join(clean.select("ticker", "permno", "fdate_i", "ldate_i", "fdate_c", "ldate_c"), "permno")
    keep = (
        F.col("linkdt").isNull()
        | ((F.col("linkdt") <= F.col("ldate_i")) & (F.col("ldate_i") <= F.col("linkenddt")))
        | ((F.col("linkdt") <= F.col("ldate_c")) & (F.col("ldate_c") <= F.col("linkenddt")))
    )
    return pairs.where(keep).select(
        "gvkey", "permno", "liid", "linktype", "linkprim", "usedflag", "linkdt", "linkenddt",
        "ticker", "fdate_i", "ldate_i", "fdate_c", "ldate_c",
    )


class LinkTables:
    """The linking stages over one set of vendor tables, built lazily and shared by later steps."""

    def __init__(self, tables: VendorTables):
        self.tables = tables
        self.scored = scored_cusip_pairs(tables.ticker_names, tables.security_names)
        self.cusip = self.scored.where(F.col("score") <= 1)
        self.clean = clean_links(self.cusip)
        # Small (one row per usable link and ticker) and read by every later step: written once.
        self.chained = materialize(chain_links(tables.company_links, self.clean), "ticker_links")

    def link_tickers(self) -> DataFrame:
        """Distinct tickers that reach a firm key."""
        return self.chained.select("ticker").distinct()

    def security_spans(self) -> DataFrame:
        """Distinct ticker-security spans with their link span, used to date-match quarters."""
        return self.chained.select(
            "ticker", "permno", "fdate_i", "ldate_i", "fdate_c", "ldate_c", "linkdt", "linkenddt"
        ).distinct()


def reused_tickers(clean: DataFrame) -> DataFrame:
    """Tickers that point to two or more securities, with the spans deciding which applies when."""
    # (ticker, permno) is unique in the clean links, so the row count per ticker is its securities.
    counted = clean.withColumn("n_securities", F.count(F.lit(1)).over(Window.partitionBy("ticker")))
    multi = counted.where(F.col("n_securities") >= 2)
    w = Window.partitionBy("ticker").orderBy("fdate_i", "permno")
    return multi.select(
        "ticker", "permno", "fdate_i", "ldate_i", "fdate_c", "ldate_c", "n_securities",
        F.row_number().over(w).cast("int").alias("seq"),
    )


def link_stage_counts(links: LinkTables) -> DataFrame:
    """Rows and distinct tickers kept by each linking stage, in pipeline order."""
    scored = links.scored
    special = links.cusip.where(F.col("ticker").rlike(SPECIAL_TICKER))
    reused = reused_tickers(links.clean).select("ticker").distinct()

    def stage(name: str, df: DataFrame, order: int) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("pairs"), F.countDistinct("ticker").alias("tickers")).select(
            F.lit(order).alias("_o"), F.lit(name).alias("stage"), "pairs", "tickers"
        )

    by_score = []
    for s in (0, 1, 2):
        by_score.append(stage(f"score_{s}", scored.where(F.col("score") == s), s))
    parts = by_score + [
        stage("special_ticker", special, 3),
        stage("clean", links.clean, 4),
        stage("chained", links.chained, 5),
    ]
    reused_row = reused.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(6).alias("_o"), F.lit("reused_ticker").alias("stage"), F.col("n").alias("pairs"), F.col("n").alias("tickers")
    )
    out = parts[0]
    for p in parts[1:] + [reused_row]:
        out = out.unionByName(p)
    return out.orderBy("_o").drop("_o")


# ------------------------------------------------------------------------------------------------
# Jobs over a folder of vendor tables: (spark, path) -> DataFrame
# ------------------------------------------------------------------------------------------------

def cusip_ticker_links(spark: SparkSession, path: str) -> DataFrame:
    """CUSIP-matched ticker-security pairs with score 0 or 1."""
    t = VendorTables(spark, path)
    return match_cusips(t.ticker_names, t.security_names)


def clean_ticker_links(spark: SparkSession, path: str) -> DataFrame:
    """One cleaned span per (ticker, permno)."""
    return LinkTables(VendorTables(spark, path)).clean


def ticker_permno_gvkey_links(spark: SparkSession, path: str) -> DataFrame:
    """Ticker-security links chained to accounting firm keys."""
    return LinkTables(VendorTables(spark, path)).chained


def link_match_summary(spark: SparkSession, path: str) -> DataFrame:
    """How many candidates each linking stage keeps."""
    return link_stage_counts(LinkTables(VendorTables(spark, path)))


def reused_ticker_report(spark: SparkSession, path: str) -> DataFrame:
    """Tickers mapped to more than one security over time."""
    return reused_tickers(LinkTables(VendorTables(spark, path)).clean)


# ------------------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB, over the tables registered as views under their names)
# ------------------------------------------------------------------------------------------------

#: The linking stages as SQL common table expressions.
LINK_CTES = """
ticker_spans AS (
  SELECT ticker, cusip, min(sdates) AS fdate_i, max(sdates) AS ldate_i, max(cname) AS lname_i
  FROM ticker_names WHERE usfirm = 1 AND cusip IS NOT NULL GROUP BY ticker, cusip),
security_spans AS (
  SELECT permno, ncusip, min(namedt) AS fdate_c, max(nameenddt) AS ldate_c, max(comnam) AS lname_c
  FROM security_names WHERE ncusip IS NOT NULL GROUP BY permno, ncusip),
scored_pairs AS (
  SELECT t.ticker, t.cusip, s.permno, t.fdate_i, t.ldate_i, t.lname_i, s.fdate_c, s.ldate_c, s.lname_c,
         CAST(CASE WHEN t.ldate_i >= s.fdate_c AND s.ldate_c >= t.fdate_i THEN 0
                   WHEN t.lname_i = s.lname_c THEN 1 ELSE 2 END AS INTEGER) AS score
  FROM ticker_spans t JOIN security_spans s ON t.cusip = s.ncusip),
cusip_links AS (SELECT * FROM scored_pairs WHERE score <= 1),
collapsed_links AS (
  SELECT ticker, permno, min(fdate_i) AS fdate_i, max(ldate_i) AS ldate_i, min(fdate_c) AS fdate_c,
         max(ldate_c) AS ldate_c, max(lname_i) AS lname_i, max(lname_c) AS lname_c
  FROM cusip_links WHERE NOT regexp_matches(ticker, '/[0-9]') GROUP BY ticker, permno),
clean_links AS (
  SELECT ticker, permno, fdate_i, ldate_i, fdate_c, ldate_c, lname_i, lname_c FROM (
    SELECT *, lag(fdate_i) OVER w AS prev_f, lag(ldate_i) OVER w AS prev_l FROM collapsed_links
    WINDOW w AS (PARTITION BY ticker ORDER BY permno, fdate_i, fdate_c, ldate_i, ldate_c))
  WHERE prev_f IS NULL OR NOT (fdate_i >= prev_f AND ldate_i <= prev_l)),
usable_links AS (
  SELECT gvkey, lpermno AS permno, liid, linktype, linkprim, usedflag, linkdt,
         coalesce(linkenddt, DATE '2030-06-30') AS linkenddt
  FROM company_links WHERE usedflag IN (0, 1) AND linktype IN ('LU', 'LC') AND linkprim IN ('P', 'C')),
chained_links AS (
  SELECT l.gvkey, l.permno, l.liid, l.linktype, l.linkprim, l.usedflag, l.linkdt, l.linkenddt,
         c.ticker, c.fdate_i, c.ldate_i, c.fdate_c, c.ldate_c
  FROM usable_links l JOIN clean_links c ON l.permno = c.permno
  WHERE l.linkdt IS NULL OR (l.linkdt <= c.ldate_i AND c.ldate_i <= l.linkenddt)
     OR (l.linkdt <= c.ldate_c AND c.ldate_c <= l.linkenddt))
"""

CUSIP_TICKER_LINKS_SQL = with_ctes([LINK_CTES], "SELECT * FROM cusip_links")
CLEAN_TICKER_LINKS_SQL = with_ctes([LINK_CTES], "SELECT * FROM clean_links")
TICKER_PERMNO_GVKEY_LINKS_SQL = with_ctes([LINK_CTES], "SELECT * FROM chained_links")
LINK_MATCH_SUMMARY_SQL = with_ctes([LINK_CTES], """
SELECT stage, pairs, tickers FROM (
  SELECT 0 AS o, 'score_0' AS stage, count(*) AS pairs, count(DISTINCT ticker) AS tickers FROM scored_pairs WHERE score = 0
  UNION ALL SELECT 1, 'score_1', count(*), count(DISTINCT ticker) FROM scored_pairs WHERE score = 1
  UNION ALL SELECT 2, 'score_2', count(*), count(DISTINCT ticker) FROM scored_pairs WHERE score = 2
  UNION ALL SELECT 3, 'special_ticker', count(*), count(DISTINCT ticker) FROM cusip_links WHERE regexp_matches(ticker, '/[0-9]')
  UNION ALL SELECT 4, 'clean', count(*), count(DISTINCT ticker) FROM clean_links
  UNION ALL SELECT 5, 'chained', count(*), count(DISTINCT ticker) FROM chained_links
  UNION ALL SELECT 6, 'reused_ticker', n, n FROM (
    SELECT count(*) AS n FROM (SELECT ticker FROM clean_links GROUP BY ticker HAVING count(DISTINCT permno) >= 2))
) ORDER BY o""")
REUSED_TICKER_REPORT_SQL = with_ctes([LINK_CTES], """
SELECT ticker, permno, fdate_i, ldate_i, fdate_c, ldate_c, n_securities,
       CAST(row_number() OVER (PARTITION BY ticker ORDER BY fdate_i, permno) AS INTEGER) AS seq
FROM (SELECT *, count(*) OVER (PARTITION BY ticker) AS n_securities FROM clean_links) WHERE n_securities >= 2""")
