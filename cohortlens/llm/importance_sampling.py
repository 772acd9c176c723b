"""Draws documents so that their word sequences resemble those of a target text collection.

Features are runs of up to ``longest`` consecutive words, hashed by CRC-32 into buckets. A bucket gains by
how much more often the target uses it than the corpus does, a document's weight is the sum over its
features, and adding Gumbel noise to the weight and keeping the highest scores samples without replacement.

CRCs of all sequences come from one scan. The words of a text, joined by single spaces, are read once, and
the running CRC is kept at the start and end of each word. CRCs are linear over GF(2): shifting the one
before a sequence by the sequence's length and cancelling it from the one behind leaves the CRC of the
sequence itself, whatever stood before it.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.numbering import running_total
from cohortlens.llm.stored import stored
from cohortlens.llm.text_arrays import slices

POLYNOMIAL = 0xEDB88320
# Lower-cases A-Z and turns every ASCII character that is no letter or digit into a space.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).translate(
    bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123))))


def _byte_steps() -> np.ndarray:
    """CRC register after one more zero byte, by its lowest byte."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = (steps >> np.uint32(1)) ^ np.where(steps & np.uint32(1), np.uint32(POLYNOMIAL), np.uint32(0))
    return steps


class CrcShift:
    """Appends zero bytes to CRC registers: one lookup table for each power of two of the length."""

    def __init__(self) -> None:
        step = _byte_steps()
        unit = np.arange(256, dtype=np.uint32)
        registers = np.stack([unit << np.uint32(8 * k) for k in range(4)])
        self.tables = [step[registers & np.uint32(255)] ^ (registers >> np.uint32(8))]

    @staticmethod
    def _apply(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
        low = crcs.astype("<u4").view(np.uint8).reshape(-1, 4)
        return table[0][low[:, 0]] ^ table[1][low[:, 1]] ^ table[2][low[:, 2]] ^ table[3][low[:, 3]]

    def __call__(self, crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        crcs, bit = crcs.copy(), 0
        while len(lengths) and int(lengths.max()) >> bit:
            if bit == len(self.tables):  # twice the last shift
                last = self.tables[-1]
                self.tables.append(self._apply(last, last.ravel()).reshape(4, 256))
            some = np.flatnonzero(lengths >> bit & 1)
            crcs[some] = self._apply(self.tables[bit], crcs[some])
            bit += 1
        return crcs


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


class SequenceHashes:
    """CRC-32 of all runs of 1 to ``longest`` words, joined by one space."""

    def __init__(self, longest: int):
        self.longest, self.shift = longest, CrcShift()

    def __call__(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """CRCs of the runs of all texts, and the number of the text that holds each."""
        running, starts, stops = 0, [], []
        crc = zlib.crc32
        for words in texts:
            for word in words:
                starts.append(running)
                running = crc(word, running)
                stops.append(running)
                running = crc(b" ", running)
        start, stop = np.array(starts, np.uint32), np.array(stops, np.uint32)
        owner = np.repeat(np.arange(len(texts)), [len(words) for words in texts])
        ends = np.cumsum([len(word) + 1 for words in texts for word in words]).astype(np.int64)
        begins = ends - np.diff(ends, prepend=0)
        crcs, owners = [], []
        for n in range(1, self.longest + 1):
            first = np.flatnonzero(owner[:len(owner) - n + 1] == owner[n - 1:])
            last = first + n - 1
            crcs.append(stop[last] ^ self.shift(start[first], ends[last] - 1 - begins[first]))
            owners.append(owner[first])
        return np.concatenate(crcs), np.concatenate(owners)


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of a table's ``text`` fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held = SequenceHashes(longest), np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch):
                crcs, _ = hashes([_words(t) for t in part.column("text").to_pylist()])
                held += np.bincount(crcs % np.uint32(buckets), minlength=buckets)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], names=["bucket", "n"])

    # One row for each bucket, however many texts there are.
    total = texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).toPandas()
    held = np.zeros(buckets, np.int64)
    held[total.iloc[:, 0].to_numpy(np.int64)] = total.iloc[:, 1].to_numpy(np.int64)
    return held


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in target and corpus."""
    buckets = len(corpus)
    s_all, t_all = float(corpus.sum() + buckets), float(target.sum() + buckets)
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weighted_documents(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of every document."""
    buckets = np.uint32(len(gains))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = SequenceHashes(longest)
        for batch in batches:
            for part in slices(batch):
                words = [_words(t) for t in part.column("text").to_pylist()]
                crcs, owner = hashes(words)
                weight = np.zeros(len(words), np.int64)
                np.add.at(weight, owner, gains[crcs % buckets])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(w) for w in words], pa.int64()),
                     pa.array(np.bincount(owner, minlength=len(words)).astype(np.int64)), pa.array(weight)],
                    names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def resampled_documents(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000,
                        percent: int = 10, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Every document with its weight, its score and, if drawn, its rank:
    (doc_id, n_features, weight, score, rank).

    ``docs`` has ``doc_id`` and ``text``; ``target`` has ``text``. Of the N documents with at least
    ``least_words`` words, the floor(percent * N / 100) highest scores are drawn, ties to the smaller
    ``doc_id``. The noise depends on ``seed`` and ``doc_id`` alone, so reruns agree. A null or empty text
    has no features and weight 0. Repeated rows each count; a null ``doc_id`` is drawn as an empty one
    and comes first among ties. An empty target makes common features lose most.
    """
    docs = docs.select("doc_id", "text")
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = stored(weighted_documents(docs, gains, longest).withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(draw)))), "scored-documents")
    fit = scored.where(F.col("n_words") >= least_words)
    drawn = fit.count() * percent // 100
    # Number the fit documents from the highest score down, spread over tasks.
    order = fit.select((-F.col("score")).alias("lack"), F.col("doc_id").isNotNull().alias("named"), "doc_id",
                       "n_features", "weight", "score", F.monotonically_increasing_id().alias("row"), F.lit(1).cast("long").alias("one"))
    ranked = running_total(order, ["lack", "named", "doc_id", "row"], "one", "ahead")
    rank = F.when(F.col("ahead") < drawn, F.col("ahead") + 1)
    columns = ["doc_id", "n_features", "weight", "score"]
    rest = scored.where(F.col("n_words") < least_words).select(*columns, F.lit(None).cast("long").alias("rank"))
    return ranked.select(*columns, rank.alias("rank")).unionByName(rest)
