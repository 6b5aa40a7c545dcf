"""Judges urls by nested allow and block rules with sorted sweeps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adverselens.llm.tables import ascii_lower, packed, read_table

#: (host, path, verdict) of the rules that the page report applies.
PAGE_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
              ("net", "/es/", "block"), ("net", "/fr/", "block")]
#: Sorts after every character that a key can hold.
_LAST = "\U0010FFFF"


def url_host(url: Column) -> Column:
    """Host after the first ``://``, A-Z in lower case; empty without one."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """Path between the host and a query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """Labels in reverse order, each closed by a slash, which no host holds: a host's subdomains are the keys it is a prefix of."""
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "/"), F.lit("/")))


def innermost_prefix(points: DataFrame, prefixes: DataFrame, scope: list[str], key: str, found: str) -> DataFrame:
    """``points`` with ``found``: the longest of ``prefixes(scope, key)`` that begins the point's key.

    A prefix is the interval of all keys that it begins, and intervals nest.
    A sweep over the sorted interval borders and points carries the innermost
    open interval: where one opens it is that one, where one closes it is the
    next outer one again.  The points are dealt out to salted groups, so a hot
    host does not end in one task; the borders, which are few beside them, go
    to every group.
    """
    groups = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prefixes = prefixes.select(*scope, key).distinct()
    shorter = prefixes.select("*", F.explode_outer(F.expr(
        f"transform(sequence(1, length({key})), i -> substring({key}, 1, i - 1))")).alias("outer"))
    known = prefixes.select(*scope, F.col(key).alias("outer"), F.length(key).alias("size"))
    outer = shorter.join(known, [*scope, "outer"], "left").groupBy(*scope, key).agg(F.max_by("outer", "size").alias("outer"))
    swept = points.select(*scope, F.col(key).alias("at"), F.lit(True).alias("is_point"), F.lit(None).cast("string").alias("open"),
                          F.pmod(F.xxhash64(*points.columns), F.lit(groups)).cast("int").alias("group"),
                          F.struct("*").alias("point"))
    no_point = F.lit(None).cast(swept.schema["point"].dataType).alias("point")
    group = F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group")
    begins = outer.select(*scope, F.col(key).alias("at"), F.lit(False).alias("is_point"), F.col(key).alias("open"), group, no_point)
    ends = outer.select(*scope, F.concat(key, F.lit(_LAST)).alias("at"), F.lit(False).alias("is_point"),
                        F.coalesce("outer", F.lit(_LAST)).alias("open"), group, no_point)
    sweep = Window.partitionBy("group", *scope).orderBy("at", "is_point").rowsBetween(Window.unboundedPreceding, 0)
    return (begins.unionByName(ends).unionByName(swept)
            .withColumn("open", F.last("open", ignorenulls=True).over(sweep)).where("is_point")
            .select("point.*", F.when(F.col("open") != _LAST, F.col("open")).alias(found)))


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Pages with the longest rule that fits their url, and its verdict.

    A rule ``host, path, verdict`` fits its host and all subdomains where the
    url's path starts with the rule's path; an empty host fits every host.
    Host and path together decide which rule is longest, then the host alone.
    Of rules that repeat host and path, the greatest verdict counts (block
    before allow).  Rules without a host or verdict are left out, and a null
    path is empty.  Returns ``row`` (all columns as they came), ``host``,
    ``path``, ``rule`` (null if none fits) and ``verdict``.

    Both parts are prefixes: of the path and of the host with its labels in
    reverse order.  One sweep finds the innermost rule path of each url, and
    a second one the innermost host under each rule path that begins it.
    Null urls and those without ``://`` have an empty host and path.
    """
    url = F.col("row").getField(url_col)
    rows = packed(pages).select("row", url_host(url).alias("host"), url_path(url).alias("path"))
    rules = (rules.select(ascii_lower(F.col("host")).alias("host"), F.coalesce("path", F.lit("")).alias("rule_path"), "verdict")
             .dropna().groupBy("host", "rule_path").agg(F.max("verdict").alias("verdict"))
             .withColumn("rule_host", host_key(F.col("host"))).withColumn("rule", F.concat("host", "rule_path")).drop("host"))
    paths = rules.select(F.col("rule_path").alias("path")).distinct()
    around = (paths.select(F.col("path").alias("inner_path"),
                           F.explode(F.expr("transform(sequence(0, length(path)), i -> substring(path, 1, i))")).alias("path"))
              .join(paths, "path").withColumnRenamed("path", "rule_path"))
    urls = rows.select("host", "path").distinct()
    fitting = innermost_prefix(urls, paths, [], "path", "inner_path").join(around, "inner_path")
    fitting = innermost_prefix(fitting.select("host", "path", "rule_path", host_key(F.col("host")).alias("host_key")),
                               rules.select("rule_path", F.col("rule_host").alias("host_key")), ["rule_path"], "host_key", "rule_host")
    best = (fitting.join(rules, ["rule_path", "rule_host"]).groupBy("host", "path")
            .agg(F.max_by(F.struct("rule", "verdict"), F.struct(F.length("rule"), F.length("rule_host"))).alias("best")))
    return (rows.join(best, ["host", "path"], "left")
            .select("row", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per page: host and path of its url, the rule that decides, and the verdict."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("row.page_id", "host", "path", "rule", "verdict")
