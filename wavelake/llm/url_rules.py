"""URL filtering by host and path rules, as a distributed sort-merge range join.

A host is written with its labels reversed, so that a domain and all its
subdomains are one interval of keys. URLs are dealt out by key range, each rule
goes to the ranges that its interval meets, and in each range one sorted sweep
keeps the rules whose interval is open on a stack: the rules of a domain lie
under those of its subdomains. Hot hosts spread over ranges by path and row.
"""

from __future__ import annotations

from bisect import bisect_right

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ROWS_PER_RANGE, SAMPLE_PER_RANGE = 200_000, 20

RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def with_address_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """pages plus host (A-Z lower-cased) and path; both are empty without ``://``."""
    at = F.instr(F.col(url), "://")
    rest = F.when(at > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"\A[^/?#]*", 0)
    path = F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)
    return pages.withColumns({"host": F.translate(host, UPPER, LOWER), "path": path})


def sweep(urls: pd.DataFrame, rules: pd.DataFrame) -> pd.DataFrame:
    """The longest fitting rule of each URL, both given with their reversed-host keys."""
    urls = urls.sort_values("key", kind="stable")
    by_host: dict[str, list] = {}
    for key, path, rule, verdict in rules[["key", "path", "rule", "verdict"]].itertuples(index=False):
        by_host.setdefault(key, []).append((path, rule, verdict))
    waiting = sorted(by_host, reverse=True)
    stack: list[str] = []
    found, verdicts = [], []
    for key, path in zip(urls["key"], urls["path"]):
        while waiting and waiting[-1] <= key:
            opened = waiting.pop()
            while stack and not opened.startswith(stack[-1]):
                stack.pop()
            stack.append(opened)
        while stack and not key.startswith(stack[-1]):
            stack.pop()
        best = max(((len(rule), len(host), verdict == "block", rule, verdict) for host in stack
                    for start, rule, verdict in by_host[host] if path.startswith(start)), default=None)
        found.append(best and best[3])
        verdicts.append(best and best[4])
    return urls.drop(columns="key").assign(rule=found, verdict=verdicts)


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url: str = "url",
               default: str = "allow") -> DataFrame:
    """One row per page: its id, host, path, the rule that decides and the verdict.

    rules has host, path and verdict (allow or block). A rule fits its host and
    all subdomains if the URL's path starts with the rule's; the longest rule
    wins, then the longer host, then block. Where none fits, rule is null and
    the verdict is ``default``. A null or malformed URL has an empty host and
    path, which no rule fits; repeated rows are judged alike, each one kept.
    """
    spark = pages.sparkSession
    reversed_host = F.concat(F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit("."))
    keyed = with_address_parts(pages.select(F.col(id_column), F.col(url).alias("url"))).select(
        id_column, "host", "path",
        F.concat_ws("\x00", F.concat(reversed_host, "path"),
                    F.hex(F.xxhash64(id_column, "url"))).alias("key"))
    total = keyed.count()
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // ROWS_PER_RANGE)
    share = min(1.0, ranges * SAMPLE_PER_RANGE / max(total, 1))
    sampled = sorted(r.key for r in keyed.select("key").sample(share, seed=7).collect())
    cuts = sampled[SAMPLE_PER_RANGE::SAMPLE_PER_RANGE]

    @F.pandas_udf("int")
    def range_of(key: pd.Series) -> pd.Series:
        return key.map(lambda k: bisect_right(cuts, k)).astype("int32")

    @F.pandas_udf("array<int>")
    def ranges_of(key: pd.Series) -> pd.Series:
        # the interval of a host key "org.example." ends before "org.example/"
        return key.map(lambda k: list(range(bisect_right(cuts, k), bisect_right(cuts, k[:-1] + "/") + 1)))

    opened = rules.select(reversed_host.alias("key"), "path", "verdict",
                          F.concat("host", "path").alias("rule")).dropna()
    opened = opened.select(F.explode(ranges_of("key")).alias("range"), "*")
    kind = pages.schema[id_column].dataType.simpleString()
    judged = keyed.withColumn("range", range_of("key")).groupBy("range").cogroup(
        opened.groupBy("range")).applyInPandas(
        lambda urls, open_rules: sweep(urls.drop(columns="range"), open_rules),
        f"`{id_column}` {kind}, host string, path string, rule string, verdict string")
    return judged.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every crawled page judged by the rules above."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages"), rules)
