"""Exact removal of long byte strings that occur more than once in a corpus.

A suffix array of the whole corpus would need one machine to hold it. Instead,
every ``width``-byte string is filed under the smallest hash among the short
grams inside it, so equal strings always meet under one key. Neighbouring
strings mostly share their key and travel together as one segment. Keys that
occur once are settled without moving text. For the others, each distinct
segment is fetched once, and the segments of a key are compared by sorting
their suffixes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from cadence.llm.storage import saved
from cadence.llm.suffixes import repeated_starts
from cadence.sources.tables import read_table

WIDTH = 400
_GRAM = 32
_MIX = [np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0xFF51AFD7ED558CCD)]
#: Bytes of text whose grams are hashed at once, and bytes of segments sorted at once.
_SCAN_BYTES, _SORT_BYTES = 1 << 20, 1 << 18


def _window_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` neighbouring values."""
    span, out = 1, values
    while 2 * span <= size:
        out, span = np.minimum(out[:-span], out[span:]), 2 * span
    return out if span == size else np.minimum(out[: len(values) - size + 1], out[size - span :])


def _segments(data: np.ndarray, ends: np.ndarray, width: int):
    """Runs of neighbouring strings under one key, for texts that lie end to end in ``data``.

    Returns arrays: text number, first start, last start (both in ``data``),
    key, 128-bit digest (two columns) of all bytes from the first string to the
    last, and whether the run may hold the same string twice.
    """
    import xxhash

    begins = np.concatenate([[0], ends[:-1]])
    long = ends - begins >= width
    if not long.any():
        return None
    words = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), strides=(1,))
    grams = words[: len(data) - _GRAM + 1] * _MIX[0]
    for k in (1, 2, 3):
        grams += words[8 * k : len(data) - _GRAM + 1 + 8 * k] * _MIX[k]
    grams ^= grams >> np.uint64(32)
    grams *= _MIX[4]
    count = width - _GRAM + 1
    keys = _window_minimum(grams, count)
    valid = np.zeros(len(data) + 2, np.int8)
    np.add.at(valid, begins[long], 1)
    np.add.at(valid, ends[long] - width + 1, -1)
    valid = np.cumsum(valid, dtype=np.int8)[: len(keys)].astype(bool)
    joined = valid[1:] & valid[:-1] & (keys[1:] == keys[:-1])
    first = np.flatnonzero(valid & ~np.append(False, joined))
    last = np.flatnonzero(valid & ~np.append(joined, False))
    # Only if the smallest gram is left behind while the key stays can a string recur inside the run.
    again = np.add.reduceat(np.append(joined & (grams[: len(joined)] == keys[:-1]), False).astype(np.int32), first) > 0
    source, digest = memoryview(data), xxhash.xxh3_128_digest
    digests = b"".join([digest(source[a:b]) for a, b in zip(first.tolist(), (last + width).tolist())])
    content = np.frombuffer(digests, np.int64).reshape(-1, 2)
    return np.searchsorted(ends, first, "right"), first, last, keys[first].view(np.int64), content, again


def _with_text_id(docs: DataFrame) -> DataFrame:
    """doc_id, text as bytes (null: empty) and a 128-bit identity of the text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.withColumns({"id_a": F.xxhash64(text), "id_b": F.xxhash64(F.lit(7), text), "text": text.cast("binary")})


def _filed(docs: DataFrame, width: int) -> DataFrame:
    """All segments of all texts, without their bytes."""
    names = ["id_a", "id_b", "owner", "start", "size", "key", "content_a", "content_b", "again"]

    def scan(batches):
        for batch in batches:
            column = batch["text"]
            offsets = np.frombuffer(column.buffers()[1], np.int64 if pa.types.is_large_binary(column.type) else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
            data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
            row = 0
            while row < len(column):
                stop = max(int(np.searchsorted(offsets, offsets[row] + _SCAN_BYTES, "right")) - 1, row + 1)
                found = _segments(data[offsets[row] : offsets[stop]], offsets[row + 1 : stop + 1] - offsets[row], width)
                if found:
                    text, first, last, key, content, again = found
                    rows = text + row
                    ids = [batch[c].take(pa.array(rows)) for c in names[:3]]
                    start = first + offsets[row] - offsets[rows]
                    size = last - first + width
                    yield pa.RecordBatch.from_arrays(
                        [*ids, *map(pa.array, (start.astype(np.int32), size.astype(np.int32), key, content[:, 0], content[:, 1], again))], names
                    )
                row = stop

    return docs.select("id_a", "id_b", "owner", "text").mapInArrow(
        scan, "id_a long, id_b long, owner long, start int, size int, key long, content_a long, content_b long, again boolean"
    )


def _cut_out(texts: DataFrame) -> DataFrame:
    """The bytes of the segments listed in ``parts``."""

    def scan(batches):
        for batch in batches:
            out = []
            for text, parts in zip(batch["text"], batch["parts"].to_pylist()):
                text = text.as_buffer()
                for p in parts:
                    out.append((p["key"], p["content_a"], p["content_b"], p["copies"], text[p["start"] : p["start"] + p["size"]].to_pybytes()))
                    if len(out) == 5000:
                        yield _rows(out)
                        out = []
            if out:
                yield _rows(out)

    def _rows(out):
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], ["key", "content_a", "content_b", "copies", "bytes"])

    return texts.mapInArrow(scan, "key long, content_a long, content_b long, copies long, bytes binary")


def _compared(segments: DataFrame, width: int) -> DataFrame:
    """For each distinct segment, the spans of its bytes that repeat; ``segments`` is sorted by key."""

    def judge(held):
        *names, copies, texts = zip(*held)
        rows = []
        for *name, mask in zip(*names, repeated_starts(list(texts), list(copies), width)):
            edges = np.flatnonzero(np.diff(np.concatenate([[0], mask.view(np.int8), [0]])))
            if len(edges):
                spans = [{"from": int(a), "to": int(b) + width - 1} for a, b in edges.reshape(-1, 2)]
                rows.append((*name, spans))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())])))
        columns = zip(*rows) if rows else ([], [], [], [])
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, kinds)], ["key", "content_a", "content_b", "spans"])

    def scan(batches):
        held, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size > _SORT_BYTES and row[0] != held[-1][0]:
                    yield judge(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[-1])
        if held:
            yield judge(held)

    return segments.mapInArrow(scan, "key long, content_a long, content_b long, spans array<struct<from:int,to:int>>")


def repeated_spans(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """(id_a, id_b, spans) for each distinct text that shares a ``width``-byte string with any other place."""
    docs = docs.withColumn("owner", F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)))
    filed = saved(_filed(docs, width), "segments")
    distinct = filed.groupBy("key", "content_a", "content_b").agg(
        F.count("*").alias("copies"),
        F.max("again").alias("again"),
        F.min(F.struct("owner", "id_a", "id_b", "start", "size")).alias("at"),
    )
    distinct = saved(distinct, "distinct-segments")
    shared = distinct.groupBy("key").agg(F.sum("copies").alias("n"), F.max("again").alias("again")).where("n > 1 or again")
    wanted = distinct.join(shared.select("key"), "key", "left_semi")
    parts = wanted.groupBy("at.owner", "at.id_a", "at.id_b").agg(
        F.collect_list(F.struct("key", "content_a", "content_b", "copies", "at.start", "at.size")).alias("parts")
    )
    fetched = _cut_out(docs.join(parts, ["owner", "id_a", "id_b"]).select("text", "parts"))
    spans = saved(_compared(fetched.repartition("key").sortWithinPartitions("key"), width), "repeated-segments")
    found = filed.join(spans, ["key", "content_a", "content_b"]).select(
        "id_a", "id_b", F.transform("spans", lambda s: F.struct((F.col("start") + s["from"]).alias("from"), (F.col("start") + s["to"]).alias("to"))).alias("spans")
    )
    return saved(found.groupBy("id_a", "id_b").agg(F.flatten(F.collect_set("spans")).alias("spans")), "repeated-spans")


def remove_repeats(docs: DataFrame, width: int = WIDTH, carried: tuple[str, ...] = (), whole_characters: bool = False) -> DataFrame:
    """Remove every byte covered by a ``width``-byte string that also starts anywhere else.

    ``docs`` needs doc_id and text. Texts are taken as UTF-8 bytes (null:
    empty) and strings are judged on the input, within and across documents.
    Returns doc_id, n_bytes, n_removed, n_spans and the remaining bytes as
    ``kept``, one row per row of ``docs``, and its ``carried`` columns in a
    struct of that name. With ``whole_characters``, what a cut leaves of a
    character goes too, so that the rest is UTF-8 again.
    """
    rows = _with_text_id(docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *carried).alias("carried")))
    spans = repeated_spans(rows.drop("carried"), width)

    def cut(batches):
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
                kept, at, runs = [], 0, 0
                for span in sorted(spans or (), key=lambda s: s["from"]):
                    if not runs or span["from"] > at:
                        kept.append(text[at : span["from"]])
                        runs += 1
                    at = max(at, span["to"])
                kept.append(text[at:])
                if whole_characters and runs:
                    kept = [part.decode(errors="ignore").encode() for part in kept]
                kept = b"".join(kept)
                rows.append((len(text), len(text) - len(kept), runs, kept))
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], *(pa.array(c, t) for c, t in zip(zip(*rows), kinds)), batch["carried"]],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "carried"],
                )

    joined = rows.select(F.col("doc_id").cast("long"), "id_a", "id_b", "text", "carried").join(spans, ["id_a", "id_b"], "left")
    kind = rows.schema["carried"].dataType.simpleString()
    return joined.select("doc_id", "text", "spans", "carried").mapInArrow(
        cut, f"doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, carried {kind}"
    )


def find_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated 400-byte strings leaves of each of the folder's ``documents``."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
