"""I-Match fingerprints: documents are alike if they use the same informative terms.

Very rare terms (typing errors, names) and very common ones say little about a
document, so only terms within a band of document frequency count. One hash over
all of them would change with any edit. Therefore the lexicon is dealt at random
to many subsets, from dense to sparse, and each subset has its own hash over the
document's sorted terms in it. An edit changes only the subsets it touches, and
the share of equal hashes estimates how many terms two documents share.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

#: Share of documents that a term must at least and may at most occur in.
LEAST_SHARE, MOST_SHARE = 1 / 2000, 1 / 5
#: Each level keeps a quarter of the terms of the level before, and deals them to this many subsets.
LEVELS, SUBSETS = 5, 16
#: Subsets with more terms than this on average change with any edit; their level is left out.
_MOST_TERMS = 6
#: Slots of the lexicon's table, four to a byte so that each byte is an ASCII character. With
#: 20,000 terms, one in fifty other terms counts as one of them, the same ones in every text.
SLOTS = 1 << 20


@dataclass(frozen=True)
class Lexicon:
    """The informative terms as a table of bits, addressed by a term's hash.

    Looking a term up is part of a text's own expression, so no term ever
    leaves its row to meet the lexicon.
    """

    table: bytes

    def holds(self, term: Column) -> Column:
        slot = term.bitwiseAND(F.lit(SLOTS - 1)).cast("int")
        byte = F.ascii(F.substring(F.lit(self.table), F.shiftright(slot, 2) + 1, F.lit(1)).cast("string"))
        return F.call_function("shiftright", byte, slot.bitwiseAND(F.lit(3))).bitwiseAND(F.lit(1)) == 1


def distinct_terms(text: Column) -> Column:
    """The 64-bit hashes of the distinct lower-case words of a text; a null text has none."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.array_distinct(F.transform(F.array_remove(words, ""), lambda w: F.xxhash64(w)))


def build_lexicon(docs: DataFrame, least_share: float = LEAST_SHARE, most_share: float = MOST_SHARE) -> Lexicon:
    """The terms of ``docs`` (text) whose document frequency lies in the band, counted over all rows.

    At most (mean distinct terms per document) / ``least_share`` terms can reach
    the lower limit, however many documents there are; only these reach the
    driver. In a small corpus a term must still occur in two documents.
    """
    n = docs.count()
    counted = docs.select(F.explode(distinct_terms(F.col("text"))).alias("term")).groupBy("term").count()
    band = F.col("count").between(max(2, least_share * n), max(2, most_share * n))
    found = counted.where(band).select(F.col("term").bitwiseAND(F.lit(SLOTS - 1)).alias("slot")).toArrow()["slot"].to_numpy()
    table = np.zeros(SLOTS // 4, np.uint8)
    np.bitwise_or.at(table, found // 4, (1 << found % 4).astype(np.uint8))
    return Lexicon(table.tobytes())


def add_fingerprint(df: DataFrame, text: str, name: str, lexicon: Lexicon) -> DataFrame:
    """Add column ``name``, the fingerprint of column ``text``.

    It has one field of six hex digits per subset, empty where the text has no
    term of the subset, and a last field over all its terms, which keeps texts
    without informative terms apart. Fields are joined by dots. Equal texts have
    equal fingerprints; a null text counts as empty.
    """
    terms = f"_{name}_terms"
    short = lambda hashed: F.substring(F.lpad(F.hex(hashed), 16, "0"), 11, 6)
    df = df.withColumn(terms, F.sort_array(distinct_terms(F.col(text))))

    # Each step hands its array on as a lambda's argument, so that it is computed once.
    def level(hashes: Column, mask: Column) -> Column:
        thinned = F.filter(hashes, lambda h: F.shiftright(h, 24).bitwiseAND(mask) == 0)
        return F.transform(F.array(thinned), subset_hashes)[0]

    def subset_hashes(hashes: Column) -> Column:
        own = lambda k: F.filter(hashes, lambda h: F.shiftright(h, 40).bitwiseAND(F.lit(SUBSETS - 1)) == k)
        each = F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), lambda k: subset_hash(own(k)))
        return F.when(F.size(hashes) <= _MOST_TERMS * SUBSETS, each).otherwise(F.array_repeat(F.lit(""), SUBSETS))

    def subset_hash(hashes: Column) -> Column:
        return F.transform(F.array(hashes), lambda own: F.when(F.size(own) > 0, short(F.xxhash64(own))).otherwise(""))[0]

    masks = F.array(*(F.lit(4**k - 1).cast("long") for k in range(LEVELS)))
    informative = F.array(F.filter(terms, lexicon.holds))
    fields = F.transform(informative, lambda hashes: F.flatten(F.transform(masks, lambda mask: level(hashes, mask))))[0]
    return df.withColumn(name, F.concat_ws(".", fields, short(F.xxhash64(terms)))).drop(terms)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal fields among those that either fingerprint has, from 0 to 1."""
    pairs = F.zip_with(F.split(a, r"\."), F.split(b, r"\."), lambda x, y: F.when((x != "") | (y != ""), x == y))
    return F.transform(F.array(pairs), lambda p: F.size(F.filter(p, lambda v: v)) / F.size(F.filter(p, lambda v: v.isNotNull())))[0]
