"""URL filtering with a sorted array of 64-bit digests.

A rule is a host and a path prefix. The list is kept as files: the sorted
XXH64 digests of the rules, and the rules themselves in the same order. Tasks
memory-map the digests, so all workers of a machine share one copy, and look up
the possible rules of a whole batch of urls by vectorised binary search. A hit
counts only if the stored string equals the one looked for.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table


class Rule(NamedTuple):
    """Holds for ``host``, all its subdomains and every path that starts with ``path``."""

    verdict: str
    host: str
    path: str


#: The rules of the page crawl.
PAGE_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


class DigestList:
    """The files of one rule list, written on the driver and sent to every executor."""

    def __init__(self, spark: SparkSession, rules: Iterable[Rule]):
        entries = sorted((xxhash.xxh64_intdigest(r.host + r.path), r.host + r.path, r.verdict) for r in set(rules))
        folder = tempfile.mkdtemp(prefix="url-rules-")
        self.name = os.path.basename(folder)
        # The lengths that paths of rules have: only these prefixes of a url's path can match.
        self.lengths = sorted({len(r.path) for r in rules})
        text = "".join(f"{verdict}\t{rule}\n" for _, rule, verdict in entries).encode()
        for kind, data in (("keys", np.array([e[0] for e in entries], "<u8").tobytes()), ("rules", text)):
            path = os.path.join(folder, f"{self.name}.{kind}")
            with open(path, "wb") as f:
                f.write(data)
            spark.sparkContext.addFile(path)

    def opened(self) -> tuple[np.ndarray, list[list[str]]]:
        """The memory-mapped digests and the rules beside them, on an executor."""
        path = SparkFiles.get(f"{self.name}.keys")
        keys = np.memmap(path, "<u8", "r") if os.path.getsize(path) else np.empty(0, "<u8")
        with open(SparkFiles.get(f"{self.name}.rules"), encoding="utf-8") as f:
            return keys, [x.split("\t", 1) for x in f.read().split("\n")[:-1]]


def candidates(host: str, path: str, lengths: list[int]) -> list[str]:
    """The rules that could fit, longest first: every parent domain with every path prefix."""
    found = []
    while host:
        found += [host + path[:n] for n in lengths if n <= len(path)]
        host = host.partition(".")[2]
    return sorted(found, key=len, reverse=True)


def judge_urls(urls: DataFrame, rules: Iterable[Rule], id_col: str, url_col: str, default: str = "allow") -> DataFrame:
    """The verdict of the longest rule that fits each url, or ``default``.

    Returns ``id_col``, ``host``, ``path``, ``rule`` and ``verdict``. A null
    url, or one without ``://``, has an empty host and path and fits no rule.
    Of two rules of one length the one with the longer host holds, and of two
    for the same host and path the one that blocks.
    """
    strictest: dict[tuple[str, str], Rule] = {}
    for rule in sorted(rules, key=lambda r: r.verdict == "block"):
        strictest[rule.host, rule.path] = rule
    listed = DigestList(urls.sparkSession, strictest.values())

    @F.pandas_udf("rule string, verdict string")
    def judged(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        keys, entries = listed.opened()
        for hosts, paths in batches:
            tried = [(i, c) for i, (h, p) in enumerate(zip(hosts, paths)) for c in candidates(h, p, listed.lengths)]
            digests = np.fromiter((xxhash.xxh64_intdigest(c) for _, c in tried), "<u8", len(tried))
            at = np.searchsorted(keys, digests)
            found = np.flatnonzero(keys[np.minimum(at, len(keys) - 1)] == digests) if len(keys) else []
            rule, verdict = [None] * len(hosts), [default] * len(hosts)
            for k in found:
                row, wanted = tried[k]
                first = at[k]
                # Rules with one digest stand side by side.
                while rule[row] is None and first < len(keys) and keys[first] == digests[k]:
                    if entries[first][1] == wanted:
                        verdict[row], rule[row] = entries[first]
                    first += 1
            yield pd.DataFrame({"rule": rule, "verdict": verdict})

    return (
        urls.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
        .withColumn("judged", judged("host", "path"))
        .select(id_col, "host", "path", "judged.rule", "judged.verdict")
    )


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Judge the url of every page by ``PAGE_RULES``; other urls are allowed."""
    return judge_urls(read_table(spark, base, "pages"), PAGE_RULES, "page_id", "url")
