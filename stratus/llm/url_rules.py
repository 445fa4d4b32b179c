"""Allow or block URLs by host and path rules, with a sorted sweep instead of a lookup per rule.

A host's labels in reverse order, each with a dot after it, make a key under which
a domain and all its subdomains are one interval: `com.example.` starts the keys of
everything below example.com. URLs and rules are sorted by key together and swept
once. At any point, the last rule host seen of each depth is the stack of rules that
may still be open; those whose key starts the URL's key really are. Of these, the
longest rule whose path starts the URL's path wins.

The sweep runs in range partitions. Each starts with the stack that the partitions
before it leave behind, and a very common host spreads over several of them.

A URL that is null or has no `://` has an empty host and path and fits no rule.
URLs without a rule get the default verdict. Repeated pages are judged alike. Among
rules of one length, the one with the longer host wins, then the greater text.
A host's rules are held together, so a rule list may be long but is meant to be
written for a crawl, not derived from one.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stratus.llm.staging import staged

CRAWL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
DEFAULT = "allow"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The text between `://` and the path, in lower case, and the path up to a query or fragment."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def reversed_key(host: Column) -> Column:
    """`www.example.com` as `com.example.www.`"""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def judged(
    pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = DEFAULT
) -> DataFrame:
    """One row per page: its host and path, the rule that decides, and the verdict.

    `rules` has the columns host, path and verdict.
    """
    host, path = host_and_path(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    entry = F.struct(
        (F.length("host") + F.length("path")).alias("size"), F.length("host").alias("host_size"),
        F.concat("host", "path").alias("rule"), "verdict", "path",
    )
    hosts = rules.groupBy(reversed_key(F.col("host")).alias("key")).agg(F.collect_list(entry).alias("rules"))
    hosts = hosts.withColumn("depth", F.size(F.split("key", r"\.")))
    depths = sorted(r["depth"] for r in hosts.select("depth").distinct().collect())  # at most the labels of a host name
    if not depths:
        return urls.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})

    order = ["key", "is_url", "page_id"]
    lines = urls.select("page_id", "host", "path", reversed_key(F.col("host")).alias("key"), F.lit(True).alias("is_url"))
    lines = lines.unionByName(hosts.withColumn("is_url", F.lit(False)), allowMissingColumns=True)
    lines = staged(lines.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))

    opened = {f"open_{d}": F.when(F.col("depth") == d, F.struct("key", "rules")) for d in depths}
    left = lines.where("not is_url").groupBy("part").agg(
        *(F.max_by(value, F.when(value.isNotNull(), F.col("key"))).alias(name) for name, value in opened.items())
    )
    parts = lines.select("part").distinct().join(left, "part", "left")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    carried = parts.select("part", *(F.last(name, True).over(earlier).alias(f"carried_{name}") for name in opened))

    so_far = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = lines.select("part", "is_url", "page_id", "host", "path", "key", *(F.last(v, True).over(so_far).alias(k) for k, v in opened.items()))
    swept = swept.where("is_url").join(carried, "part", "left")

    def fitting(name: str) -> Column:
        top = F.coalesce(name, f"carried_{name}")
        rules_here = F.when(F.startswith("key", top["key"]), top["rules"])
        return F.array_max(F.filter(rules_here, lambda r: F.startswith(F.col("path"), r["path"])))

    best = F.greatest(*map(fitting, opened)) if len(opened) > 1 else fitting(next(iter(opened)))
    return swept.select("page_id", "host", "path", best.alias("best")).select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )


def judged_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The verdict of the crawl rules on every URL of the `pages` table."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return judged(spark.read.parquet(f"{source_dir}/pages.parquet"), rules)
