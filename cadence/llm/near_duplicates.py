"""SimHash near-duplicates: documents linked by fingerprints that differ in few bits.

Fingerprints that differ in at most two bits are found by fuzzy hashing. A
fingerprint is cut into two 23-bit words and a rest of 18 bits. Two errors leave
at least one part untouched, so pairs share that part exactly and, in one of the
23-bit words, a nearby Golay codeword. Keys shared by just two fingerprints are
verified directly; fuller keys belong to crowds of near copies, whose members
are linked through common neighbours instead of pair by pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cadence.llm.components import connected_components
from cadence.llm.golay import near_codewords
from cadence.llm.storage import saved
from cadence.sources.tables import read_table

#: The largest distance at which the keys below find every pair.
MAX_BITS = 2
_LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """64 majority bits over the XXH64 hashes (seed 42) of all word shingles, repeats included.

    A to Z are lower-cased and words end at ASCII white space. A text with fewer
    words than a shingle is one shingle; one without words gives 0.
    """
    import xxhash

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(len(words) - shingle_words + 1, 1)
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)))) if n > 1 or len(words) == shingle_words else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, 42) for s in shingles), np.uint64, n)
    # Each byte of a hash becomes eight counters of one byte, so up to 255 hashes add up in place.
    counters = _LANES[hashes.view(np.uint8).reshape(-1, 8)]
    set_bits = np.add.reduceat(counters, np.arange(0, n, 255), axis=0).view(np.uint8).reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, bits) for every row of ``docs`` (doc_id, text), over whole texts."""

    def scan(batches):
        for batch in batches:
            bits = [simhash(t, shingle_words) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.array(bits, np.uint64).view(np.int64))], ["doc_id", "bits"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, "doc_id long, bits long")


def _keys(bits: np.ndarray) -> np.ndarray:
    """All keys of each fingerprint; two that differ in at most two bits share one."""
    u = bits.view(np.uint64)
    first, second, rest = ((u >> np.uint64(s) & np.uint64((1 << n) - 1)).astype(np.int64) for s, n in ((0, 23), (23, 23), (46, 18)))
    near_first, near_second = near_codewords(first), near_codewords(second)
    exact = lambda kind, part: (np.int64(kind) << 36 | part << 12)[:, None]
    return np.concatenate([exact(1, first) | near_second, exact(2, second) | near_first, exact(3, rest) | near_first], axis=1)


def _keyed(prints: DataFrame) -> DataFrame:
    def scan(batches):
        for batch in batches:
            bits = batch["bits"].to_numpy(zero_copy_only=False)
            keys = np.sort(_keys(bits), axis=1)
            new = np.ones(keys.shape, bool)
            new[:, 1:] = keys[:, 1:] != keys[:, :-1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[new]), pa.array(np.repeat(bits, new.sum(1)))], ["key", "bits"]
            )

    return prints.select("bits").mapInArrow(scan, "key long, bits long")


def links(prints: DataFrame) -> DataFrame:
    """Edges (a, b) between the distinct ``bits`` of ``prints`` that connect all within ``MAX_BITS``.

    Every edge is a true link; of a crowd, only enough edges to keep it connected.
    """
    keyed = _keyed(prints)
    shared = keyed.groupBy("key").agg(F.count("*").alias("n"), F.min("bits").alias("a"), F.max("bits").alias("b")).where("n > 1")
    shared = saved(shared, "shared-keys")
    pairs = shared.where("n = 2").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS).select("a", "b")
    crowd = keyed.join(shared.where("n > 2").select("key"), "key", "left_semi").select("bits").distinct()
    # Two fingerprints are within two bits exactly if some value is within one bit of both,
    # and no value is within one bit of more than 65.
    flips = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda k: F.col("bits").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), k)))
    middles = crowd.select("bits", F.explode(F.concat(F.array("bits"), flips)).alias("middle"))
    around = middles.groupBy("middle").agg(F.collect_set("bits").alias("near")).where(F.size("near") > 1)
    stars = around.select(F.array_min("near").alias("a"), F.explode("near").alias("b")).where("a <> b")
    return pairs.unionByName(stars).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """Each document's fingerprint and the smallest doc_id it is linked to, directly or through others.

    Returns doc_id, fingerprint (16 hex digits) and component_id, one row per
    row of ``docs``. Null and empty texts share fingerprint zero and are linked
    like any others. Only ``max_bits`` = 2 is supported: the keys guarantee it.
    """
    if max_bits != MAX_BITS:
        raise ValueError(f"the keys find pairs within {MAX_BITS} bits, not {max_bits}")
    prints = saved(fingerprints(docs, shingle_words), "fingerprints")
    distinct = saved(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(links(distinct)).withColumnRenamed("node", "bits")
    rooted = distinct.join(groups, "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    owned = saved(rooted.join(least, "root").select("bits", "component_id"), "components")
    return prints.join(owned, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the folder's ``documents``."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
