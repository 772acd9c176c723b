"""Removal of long repeated byte strings with suffix order and longest-previous-factor arrays.

A byte string of ``length`` bytes is repeated when it starts at more than one place of the corpus. The
suffixes of a whole corpus can't be sorted in one place, so they are first dealt out by content:

* In every ``length``-byte window the smallest hash of a short string marks an anchor. Equal windows
  have equal anchors, so only suffixes around one anchor string ever need comparing. Consecutive
  windows with one anchor form a stretch.
* Stretches that are equal as a whole are settled by counting.
* Different stretches around one anchor string meet in one task, which sorts their suffixes. In
  suffix order the nearest smaller text positions before and after a suffix hold its longest
  earlier match (its longest previous factor); the later positions give the other direction.
* An anchor string with very many different stretches, such as the edge of a passage that a large
  share of all documents quotes, is settled by counting single windows instead.

The bytes compared and removed are UTF-8; matches never cross documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.stored import stored
from cohortlens.llm.text_arrays import byte_span_hashes, slices, text_bytes

LENGTH = 200
ANCHOR = 32
MANY_STRETCHES = 2000
TASK_BYTES = 3 << 19
_STRETCH = "anchor long, content long, doc_id long, place long"


def _running_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` values, from minima running both ways through blocks."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    table = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(table, 1).ravel()
    back = np.minimum.accumulate(table[:, ::-1], 1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(back[:count], ahead[width - 1:width - 1 + count])


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First window, number of windows, anchor hash, content hash and text of each stretch."""
    none = np.empty(0, np.int64)
    if len(data) < length:
        return none, none, none, none, none
    at = np.arange(len(data) - ANCHOR + 1)
    gram = byte_span_hashes(data, at, at + ANCHOR)
    high = np.uint64(0xFFFFFFFF00000000)
    anchor = (_running_minimum((gram & high) | at.astype(np.uint64), length - ANCHOR + 1) & ~high).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(anchor)]
    inside = np.flatnonzero(np.arange(len(anchor)) + length <= offsets[text + 1])
    if not len(inside):
        return none, none, none, none, none
    new = np.append(True, (anchor[inside[1:]] != anchor[inside[:-1]]) | (text[inside[1:]] != text[inside[:-1]]))
    start = inside[new]
    windows = np.diff(np.append(np.flatnonzero(new), len(inside)))
    content = byte_span_hashes(data, start, start + windows + length - 1)
    return start, windows, gram[anchor[start]], content, text[start]


def _anchored(docs: DataFrame, length: int) -> DataFrame:
    """All stretches; ``place`` holds the first byte and, in its low ten bits, the windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, offsets = text_bytes(part.column("text"))
                start, windows, anchor, content, text = stretches(data, offsets, length)
                if len(start):
                    place = (start - offsets[text]) << 10 | windows
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)),
                         part.column("doc_id").take(pa.array(text)), pa.array(place)],
                        names=["anchor", "content", "doc_id", "place"])

    return docs.mapInArrow(run, _STRETCH)


def _cut_out(docs: DataFrame, places: DataFrame, length: int, single: bool) -> DataFrame:
    """Bytes of the given stretches, or with ``single`` a hash for each of their windows."""
    wanted = places.groupBy("doc_id").agg(F.collect_list(F.struct("place", "anchor")).alias("wanted"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = []
                for doc_id, text, places in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "wanted"))):
                    raw = text.encode("utf-8", "surrogatepass")
                    for p in places:
                        start, windows = p["place"] >> 10, p["place"] & 1023
                        rows.append((p["anchor"], doc_id, p["place"], raw[start:start + windows + length - 1]))
                if single and rows:
                    rows = _single_windows(rows, length)
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                        names=["anchor", "doc_id", "place", "bytes"])

    return docs.join(wanted, "doc_id").select("doc_id", "text", "wanted").mapInArrow(
        run, "anchor long, doc_id long, place long, bytes binary")


def _single_windows(rows: list[tuple], length: int) -> list[tuple]:
    out = []
    for _, doc_id, place, raw in rows:
        data, at = np.frombuffer(raw, np.uint8), np.arange((place & 1023))
        one, two = byte_span_hashes(data, at, at + length), byte_span_hashes(data ^ np.uint8(0x5A), at, at + length)
        out += [(k, doc_id, (place >> 10) + i << 10 | 1, check.tobytes())
                for i, k, check in zip(at.tolist(), one.view(np.int64).tolist(), two)]
    return out


def suffix_ranks(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Rank of the suffixes at ``starts`` by their first ``length`` bytes; equal ones share a rank.

    Ranks for 8 bytes are combined to 16, 32 and so on (prefix doubling), then two overlapping
    halves give the wanted length.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    word = np.zeros(len(data), np.uint64)
    for i in range(8):
        word = word << np.uint64(8) | padded[i:i + len(data)]
    rank, reach = np.unique(word, return_inverse=True)[1].astype(np.uint64), 8
    while reach * 2 < length:
        ahead = np.zeros_like(rank)
        ahead[:-reach] = rank[reach:]
        rank = np.unique(rank << np.uint64(32) | ahead, return_inverse=True)[1].astype(np.uint64)
        reach *= 2
    pair = rank[starts] << np.uint64(32) | rank[starts + length - reach]
    return np.unique(pair, return_inverse=True)[1]


def previous_factors(rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For suffixes in text order: does an earlier, and does a later one match to the full depth?

    In suffix order, ties by text position, the previous smaller position of a suffix that matches
    to the full depth is its neighbour before it, and the next larger one its neighbour after it.
    """
    order = np.argsort(rank, kind="stable")
    same = rank[order[1:]] == rank[order[:-1]]
    earlier, later = np.zeros(len(rank), bool), np.zeros(len(rank), bool)
    earlier[order[1:]], later[order[:-1]] = same, same
    return earlier, later


def _sort_suffixes(length: int, keep_first: bool):
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("place", "ascending")])
        place = group.column("place").to_numpy()
        windows = place & 1023
        raw = group.column("bytes").to_pylist()
        base = np.cumsum([0] + [len(b) for b in raw])[:-1]
        inner = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        earlier, later = previous_factors(suffix_ranks(
            np.frombuffer(b"".join(raw), np.uint8), np.repeat(base, windows) + inner, length))
        hit = np.flatnonzero(earlier if keep_first else earlier | later)
        row = np.repeat(np.arange(len(place)), windows)[hit]
        at = (place >> 10)[row] + inner[hit]
        new = np.append(True, (np.diff(at) != 1) | (np.diff(row) != 0))[:len(at)]
        last = np.append(new[1:], True)[:len(at)]
        return pa.table({"doc_id": group.column("doc_id").combine_chunks().take(pa.array(row[new])),
                         "start": at[new], "stop": at[last] + length})

    return run


def repeated_spans(docs: DataFrame, length: int = LENGTH, keep_first: bool = False) -> DataFrame:
    """Byte spans (doc_id, start, stop) covered by ``length``-byte strings that occur elsewhere.

    With ``keep_first`` the first occurrence by document id and position is left out. Spans may
    overlap. ``length`` may be from 64 to 1000.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text is not null")
    found = _anchored(docs, length)
    repeated = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    shared = stored(found.join(repeated, "anchor"), "shared-anchors")
    kinds = shared.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_doc"))
    variety = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"))
    places = shared.join(kinds, ["anchor", "content"])
    first = (places.where("doc_id <=> first_doc").groupBy("anchor", "content", "copies", "doc_id")
             .agg(F.min("place").alias("place")))
    stop = (F.shiftright("place", 10) + F.col("place").bitwiseAND(1023) + length - 1).alias("stop")
    span = "doc_id", F.shiftright("place", 10).alias("start"), stop
    whole = places.where("copies > 1")
    if keep_first:
        kept = first.select("content", "doc_id", "place").withColumn("kept", F.lit(True))
        whole = whole.join(kept, ["content", "doc_id", "place"], "left").where("kept is null")
    compared = stored(first.join(variety.where("kinds > 1"), "anchor"), "compared-stretches")
    few = compared.where(F.col("kinds") <= MANY_STRETCHES)
    size = few.agg(F.sum(F.col("place").bitwiseAND(1023) + length)).first()[0] or 0
    tasks = max(1, math.ceil(size / TASK_BYTES))
    sorted_ = (_cut_out(docs, few, length, single=False)
               .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(tasks)).alias("_task"))
               .applyInArrow(_sort_suffixes(length, keep_first), "doc_id long, start long, stop long"))
    spans = whole.select(*span).union(sorted_)
    many = compared.where(F.col("kinds") > MANY_STRETCHES)
    if many.limit(1).count():
        single = stored(_cut_out(docs, many, length, single=True), "single-windows")
        counts = single.groupBy("anchor", "bytes").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_doc"))
        again = single.join(counts.where("n > 1"), ["anchor", "bytes"])
        if keep_first:
            start = again.where("doc_id <=> first_doc").groupBy("anchor", "bytes").agg(F.min("place").alias("_place"))
            again = (again.join(start, ["anchor", "bytes"])
                     .where("not (doc_id <=> first_doc and place = _place)"))
        spans = spans.union(again.select(*span))
    return spans


def without_repeats(docs: DataFrame, length: int = LENGTH, keep_first: bool = False) -> DataFrame:
    """Each document with its repeated bytes removed.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (longest removed runs) and ``kept``
    (binary: the remaining bytes). A null text is empty; texts shorter than ``length`` stay whole.
    Repeated rows count as occurrences of each other. Rows without a ``doc_id`` are compared with but
    keep their own text.
    """
    spans = stored(repeated_spans(docs, length, keep_first), "repeated-spans")
    cuts = spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("cuts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sizes = []
                for text, cuts in zip(part.column("text").to_pylist(), part.column("cuts").to_pylist()):
                    raw = (text or "").encode("utf-8", "surrogatepass")
                    kept, at, runs = [], 0, 0
                    end = -1
                    for start, stop in sorted((c["start"], c["stop"]) for c in cuts or ()):
                        runs += start > end
                        kept.append(raw[at:start] if start > at else b"")
                        at = end = max(at, stop)
                    left = b"".join([*kept, raw[at:]])
                    sizes.append((len(raw), len(raw) - len(left), runs, left))
                columns = zip(zip(*sizes), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(c, t) for c, t in columns)],
                                                 names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(cuts, "doc_id", "left")
    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
