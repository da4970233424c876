"""Allow and block rules for urls, matched by a sorted sweep over intervals of keys.

A rule names a host and the beginning of a path; it fits the host and its subdomains. Reversing the
host's labels (``www.example.net/en/`` becomes ``net.example.www//en/``) turns "begins with" into an
interval of keys, and intervals of rules are nested or apart, never crossing.

1. Each rule opens at its key and closes after the last key that begins with it. The rule in force after
   a close is the last one opened at the same depth: a stack, kept by windows over the rules.
2. Each distinct url has one key for each part of its host that rules may name. Keys and rule bounds are
   sorted together over all tasks, and each key takes the rule in force at the bound before it. Bounds
   before a task's first one come from a table with one row a task.
3. The longest rule of a url's keys decides.

Only DataFrame functions run. Nulls and odd rows: a null url and one without ``://`` have an empty host and
path and fit no rule; repeated rows are each judged; rules with a null host are ignored, a null path is
empty; of two rules for the same host and path, block wins. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.tables import broadcast_if_small
from panelspark.session import materialize

#: Host, path and verdict of the rules applied to crawled pages.
PAGE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
#: Verdict of a url that fits no rule.
DEFAULT = "allow"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?``, ``#`` or end, with A-Z in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, _ADDRESS, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Text between the host and the next ``?``, ``#`` or end."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def _key(labels: Column, path: Column) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit("/"), path).cast("binary")


def rule_bounds(rules: DataFrame) -> DataFrame:
    """(key, bound): from each key on, ``bound.rule`` is in force (null: none), up to the next bound."""
    labels = F.reverse(F.split(F.translate("host", _UPPER, _LOWER), r"\."))
    rule = F.struct(F.concat("host", "path").alias("rule"), "verdict")
    opened = (
        rules.where("host is not null").withColumn("path", F.coalesce("path", F.lit("")))
        .select(_key(labels, F.col("path")).alias("key"), labels[0].alias("top"), rule.alias("rule"))
        .groupBy("key", "top").agg(F.max_by("rule", F.struct(F.col("rule.verdict") == "block", "rule")).alias("rule"))
    )
    after_last = F.expr("X'FF'")  # no UTF-8 text holds this byte
    closed = opened.select(F.concat("key", after_last).alias("key"), "top", F.lit(None).cast(opened.schema["rule"].dataType).alias("rule"))
    step = F.when(F.col("rule").isNotNull(), 1).otherwise(-1)
    events = opened.unionByName(closed).withColumn("depth", F.sum(step).over(Window.partitionBy("top").orderBy("key")))
    force = F.last("rule", ignorenulls=True).over(Window.partitionBy("top", "depth").orderBy("key"))
    return events.select("key", F.struct(F.when(F.col("depth") > 0, force).alias("rule")).alias("bound"))


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, rule, verdict) of the distinct ``urls(url)`` that fit a rule."""
    deepest = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0
    labels = F.reverse(F.split(url_host(F.col("url")), r"\."))
    keys = urls.select("url", F.slice(labels, 1, max(deepest, 1)).alias("labels"), url_path(F.col("url")).alias("path")).select(
        "url", "path", F.explode(F.transform("labels", lambda _, i: F.slice("labels", F.lit(1), i + 1))).alias("part"))
    bounds = rule_bounds(rules)
    events = keys.select(_key(F.col("part"), F.col("path")).alias("key"), "url").unionByName(bounds, allowMissingColumns=True)
    parts = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    events = materialize(events.repartitionByRange(parts, "key").withColumn("task", F.spark_partition_id()), "url-sweep")

    last = events.groupBy("task").agg(F.max_by("bound", F.when(F.col("bound").isNotNull(), F.col("key"))).alias("bound"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)  # one row a task
    carried = last.select("task", F.last("bound", ignorenulls=True).over(earlier).alias("carried"))
    sweep = Window.partitionBy("task").orderBy("key", F.col("url").isNotNull())
    in_force = F.coalesce(F.last("bound", ignorenulls=True).over(sweep), "carried")["rule"]
    found = events.join(F.broadcast(carried), "task").select("url", in_force.alias("rule")).where("url is not null and rule is not null")
    best = found.groupBy("url").agg(F.max_by("rule", F.struct(F.char_length("rule.rule"), F.col("rule.verdict") == "block", "rule.rule")).alias("rule"))
    return best.select("url", "rule.*")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every row of ``pages(page_id, url)``."""
    pages = pages.select("page_id", "url")
    found = materialize(fitting_rules(pages.select("url").where("url is not null").distinct(), rules), "judged-urls")
    return pages.join(broadcast_if_small(found), "url", "left").select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


def judged_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge the url of every crawled page by ``PAGE_RULES``."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), rules)
