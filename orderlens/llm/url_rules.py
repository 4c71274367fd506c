"""Allow and block rules for URLs, by a sort-merge range join.

A rule names a host and a path prefix. With the labels of a host reversed (``a.example.net`` becomes
``net.example.a.``), a host and all its subdomains are one interval of keys, and the intervals of rules
nest or are apart. URLs and rules are sorted together by key in ranges; a sweep over each range keeps
the stack of rules whose interval is open.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Keys looked at for each range to place the bounds between ranges.
_SAMPLED_PER_RANGE = 100
# Sorts after every character of a host.
_LAST = "\U0010ffff"


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", 2), F.lit(""))


def reversed_host(host: Column) -> Column:
    """The host's labels from last to first, each with a dot after it."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "."), F.lit("."))


def _sweep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Match the URLs of sorted ranges; rules come before the URLs that they fit."""
    place, open_rules = None, []
    for frame in frames:
        rules, verdicts = [], []
        for bucket, key, path, verdict in zip(frame["bucket"], frame["sort_key"], frame["path"], frame["verdict"], strict=True):
            if bucket != place:
                place, open_rules = bucket, []
            while open_rules and not key.startswith(open_rules[-1][0]):
                open_rules.pop()
            if verdict is not None:
                if not open_rules or open_rules[-1][0] != key:
                    open_rules.append((key, {}, set()))
                # Of repeated rules with different verdicts, block holds.
                open_rules[-1][1][path] = max(verdict, open_rules[-1][1].get(path, ""))
                open_rules[-1][2].add(len(path))
                continue
            best = (0, 0, None, None)
            for host_key, paths, sizes in open_rules:
                for size in sizes:
                    if (found := paths.get(path[:size])) and (len(host_key) + size, len(host_key)) > best[:2]:
                        host = ".".join(reversed(host_key[:-1].split(".")))
                        best = (len(host_key) + size, len(host_key), host + path[:size], found)
            rules.append(best[2])
            verdicts.append(best[3])
        # Several rules in a row can fill a batch.
        if not rules:
            continue
        urls = frame[frame["verdict"].isna()]
        yield pd.DataFrame({"row": urls["row"], "rule": rules, "verdict": verdicts})


def judge_urls(
    pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", otherwise: str = "allow"
) -> DataFrame:
    """The verdict on each page's URL, one row per row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule fits its host and
    all subdomains where the URL's path starts with the rule's path; the longest rule that fits wins,
    then the one with the longer host. Returns the key, ``host``, ``path``, ``rule`` (host and path of
    the winner, else NULL) and ``verdict`` (``otherwise`` where no rule fits). A NULL URL, or one
    without ``://``, has an empty host and path and fits no rule.

    Ranges are cut by a sample of the keys. A host with very many pages spans several ranges, over which
    its pages are dealt; rules go to every range that their interval meets.
    """
    spark = pages.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parsed = pages.select(F.col(key).alias("id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    parsed = parsed.withColumn("sort_key", reversed_host(F.col("host")))
    share = min(1.0, ranges * _SAMPLED_PER_RANGE / max(pages.count(), 1))
    sampled = [x[0] for x in parsed.select("sort_key").sample(share, seed=1).limit(4 * ranges * _SAMPLED_PER_RANGE).collect()]
    # Spark orders strings by their UTF-8 bytes, which is the order of code points.
    sampled.sort()
    bounds = np.array(sampled[_SAMPLED_PER_RANGE::_SAMPLED_PER_RANGE], dtype=object)

    @F.pandas_udf("first int, last int")
    def ranges_of(low: pd.Series, high: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"first": np.searchsorted(bounds, low, "left"), "last": np.searchsorted(bounds, high, "right")})

    row = F.struct("id", "host", F.col("path").alias("url_path"))
    dealt = parsed.withColumn("span", ranges_of("sort_key", "sort_key"))
    urls = dealt.select(
        (F.col("span.first") + F.pmod(F.xxhash64("id", "path"), F.col("span.last") - F.col("span.first") + 1)).cast("int").alias("bucket"),
        "sort_key", "path", F.lit(None).cast("string").alias("verdict"), row.alias("row"),
    )
    keyed = rules.select(reversed_host(F.translate("host", _UPPER, _LOWER)).alias("sort_key"), "path", "verdict")
    spread = keyed.withColumn("span", ranges_of("sort_key", F.concat("sort_key", F.lit(_LAST))))
    openers = spread.select(
        F.explode(F.sequence("span.first", "span.last")).alias("bucket"),
        "sort_key", "path", "verdict", F.lit(None).cast(urls.schema["row"].dataType).alias("row"),
    )
    kind = urls.schema["row"].dataType.simpleString()
    swept = (
        urls.unionByName(openers)
        .repartition(ranges, "bucket")
        .sortWithinPartitions("bucket", "sort_key", F.col("verdict").isNull())
        .mapInPandas(_sweep, f"row {kind}, rule string, verdict string")
    )
    return swept.select(
        F.col("row.id").alias(key), "row.host", F.col("row.url_path").alias("path"), "rule",
        F.coalesce("verdict", F.lit(otherwise)).alias("verdict"),
    )
