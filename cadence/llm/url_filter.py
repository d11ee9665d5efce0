"""URL filtering: host and path rules first, then a list of blocked pages.

The list may be too large to send to every executor. A blocked Bloom filter of
fixed size answers "certainly not listed" for most pages; only the few possible
hits are joined with the list itself, which removes the filter's false alarms.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Blocks of 64 bits in the filter: 8 MB, whatever the length of the list.
BLOCKS = 1 << 20
_BITS_PER_URL = 5
#: Query parameters that say where a visitor came from, not which page it is.
_TRACKING = r"(?:utm_\w+|ref|gclid|fbclid)"


@dataclass(frozen=True)
class Rule:
    """Allow or block a host and its subdomains below a path."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def url_host(url: Column) -> Column:
    """The part from the first ``://`` to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One spelling for the addresses of a page: host without www. or default port, path without
    closing slash or .html, and a sorted query without tracking parameters. Null where there is no host."""
    host = F.regexp_replace(url_host(url), r"^www\.|:(?:80|443)$", "")
    path = F.regexp_replace(url_path(url), r"(?:\.html?|/)$", "")
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    wanted = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(rf"^{_TRACKING}(?:=|$)")))
    tail = F.when(F.size(wanted) > 0, F.concat(F.lit("?"), F.array_join(wanted, "&"))).otherwise("")
    return F.when(host != "", F.concat(host, path, tail))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> tuple[Column, Column]:
    """Name and verdict of the longest rule that fits, or nulls."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        name = F.when(fits, rule.name).otherwise(name)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def _block_and_bits(url: Column) -> tuple[Column, Column]:
    """The block of a URL and its bits in that block."""
    hashed, spread = F.xxhash64(url), F.xxhash64(F.lit(1), url)
    bits = F.lit(0).cast("long")
    for k in range(_BITS_PER_URL):
        place = F.shiftright(spread, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return F.pmod(hashed, F.lit(BLOCKS)), bits


def build_filter(urls: DataFrame) -> np.ndarray:
    """The filter of all ``url`` in ``urls``; at most ``BLOCKS`` rows reach the driver."""
    block, bits = _block_and_bits(F.col("url"))
    rows = urls.select(block.alias("block"), bits.alias("bits")).groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(BLOCKS, np.int64)
    words[rows["block"].to_numpy()] = rows["bits"].to_numpy()
    return words


def _possible_hits(pages: DataFrame, words: np.ndarray) -> DataFrame:
    """Add ``possible``: whether the filter holds the page's ``canonical`` URL."""
    shared = pages.sparkSession.sparkContext.broadcast(words)
    block, bits = _block_and_bits(F.col("canonical"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema)

    def probe(batches):
        for batch in batches:
            at, wanted = (batch[c].to_numpy(zero_copy_only=False) for c in ("_block", "_bits"))
            possible = pa.array(shared.value[at] & wanted == wanted)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], possible], [*batch.schema.names[:-2], "possible"])

    return pages.select("*", block.alias("_block"), bits.alias("_bits")).mapInArrow(probe, f"{fields}, possible boolean")


def judge_urls(pages: DataFrame, listed: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """page_id, host, path, rule, verdict and ``listed`` for every row of ``pages`` (page_id, url).

    The longest fitting rule decides. Without one, a page is blocked if its
    canonical URL is among the ``url`` of ``listed`` (spelt in any way), else
    allowed. Null URLs and URLs without a host are allowed.
    """
    url = F.col("url").cast("string")
    host, path = url_host(url), url_path(url)
    rule, verdict = matching_rule(host, path, rules)
    judged = pages.select(
        "page_id", host.alias("host"), path.alias("path"), rule.alias("rule"), verdict.alias("ruled"), canonical_url(url).alias("canonical")
    )
    blocked = listed.select(canonical_url(F.col("url").cast("string")).alias("url")).where("url is not null").distinct()
    probed = _possible_hits(judged, build_filter(blocked))
    hits = probed.where("possible").join(blocked.withColumn("found", F.lit(True)), F.col("canonical") == F.col("url"), "left")
    rest = probed.where("not possible").withColumn("found", F.lit(False))
    columns = ["page_id", "host", "path", "rule", "ruled", F.coalesce("found", F.lit(False)).alias("listed")]
    return hits.select(*columns).unionByName(rest.select(*columns)).select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"), "listed"
    )
