"""Aligns the tokens that two tokenizers make of the same texts: a byte-level BPE and a SentencePiece model.

Tokens are rows of sparse matrices over the bytes that they cover. The product of one tokenizer's matrix
with the other's transpose links the tokens that overlap. Bytes where tokens of both end cut a text into
groups, and the products of the token-group matrices tell which tokens share a group.

Neither tokenizer joins anything across a space that follows a word, so the matrices are built for the
distinct pieces between such spaces, and a text's tokens, groups and links are those of its pieces.

How often an id pair is linked is known only after all texts are read. Each task therefore numbers the id
pairs of a block of texts and leaves every text's links as such numbers. The pairs alone are counted across
the corpus; their counts come back to their block and are added up for its texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.bpe_codec import SPACE_AFTER_WORD, Encoder, Numbers, gather, shipped_file
from cohortlens.llm.stored import stored
from cohortlens.llm.text_arrays import slices

BLOCK_BYTES = 32 << 20
SLICE_BYTES = 1 << 20
MAX_REMEMBERED = 100_000
_SPACE_AFTER_BLANK = re.compile(r"\s |^ ")
_COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_shared"]


class Csr(NamedTuple):
    """Sparse matrix of zeros and ones: row ``i`` has ones in ``columns[starts[i]:starts[i + 1]]``."""
    starts: np.ndarray
    columns: np.ndarray

    def transposed(self, width: int) -> Csr:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        order = np.argsort(self.columns, kind="stable")
        return Csr(np.searchsorted(self.columns[order], np.arange(width + 1)), rows[order])

    def times(self, right: Csr) -> tuple[np.ndarray, np.ndarray]:
        """Row and column of every entry of the product that isn't zero, by row (Gustavson's method:
        row ``i`` of the product gathers the right rows named by row ``i``)."""
        columns, each = gather(right.columns, np.diff(right.starts), self.columns)
        rows = np.repeat(np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts)), each)
        width = int(right.columns.max(initial=0)) + 1
        cells = np.sort(rows * width + columns, kind="stable")
        cells = cells[np.diff(cells, prepend=-1) > 0]
        return cells // width, cells % width

    def times_vector(self, vector: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(vector[self.columns]))[self.starts])


def _starts(lengths: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(lengths))


class PieceModel:
    """Ids and bytes of a SentencePiece model's tokens."""

    def __init__(self, definition: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=definition)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("a token with a space behind a word is not supported")
        self.space = self.model.piece_to_id("▁")
        self.token_bytes = [bytes([int(name[3:5], 16)]) if self.model.is_byte(i) else name.replace("▁", " ").encode()
                            for i, name in enumerate(names)]

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each piece behind a space, end to end, and the number of ids of each."""
        ids = [found or [self.space] for found in self.model.encode(pieces, num_threads=1)]
        return np.array([i for found in ids for i in found], np.int32), np.array([len(found) for found in ids], np.int64)


class Aligner:
    """Tokens, groups and links of texts; remembers the pieces between spaces that it has seen."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        self.bytewise, self.piecewise = Encoder(byte_vocabulary), PieceModel(piece_model)
        self.lengths_a = np.zeros(max(self.bytewise.merges.token_bytes) + 1, np.int64)
        for i, token in self.bytewise.merges.token_bytes.items():
            self.lengths_a[i] = len(token)
        self.lengths_b = np.array([len(token) for token in self.piecewise.token_bytes], np.int64)
        self.forget()

    def forget(self) -> None:
        self.number = Numbers()
        self.groups: list[str | None] = []  # None: the tokens don't spell the piece
        self.sizes = np.empty((0, len(_COUNTS)), np.int64)
        self.pairs = np.empty(0, np.int64)  # linked ids as a << 32 | b, piece by piece

    def _align(self, pieces: list[str]) -> None:
        """Learn new pieces; each is read with the space before it."""
        b, count_b = self.piecewise.encode(pieces)
        spelt = self.piecewise.token_bytes
        ends, ids = np.cumsum(count_b).tolist(), b.tolist()
        right = np.array([b"".join([spelt[i] for i in ids[stop - n:stop]]) == b" " + piece.encode("utf-8", "replace")
                          for piece, stop, n in zip(pieces, ends, count_b.tolist())], bool)
        b, count_b = b[np.repeat(right, count_b)], np.where(right, count_b, 0)
        a, count_a = self.bytewise.encode_units(pieces)
        a, count_a = a[np.repeat(right, count_a)], np.where(right, count_a, 0)

        end_a, end_b = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])
        width = int(end_a[-1]) if len(end_a) else 0
        over_a = Csr(np.append(0, end_a), np.arange(width))
        over_b = Csr(np.append(0, end_b), np.arange(width))
        row, column = over_a.times(over_b.transposed(width))

        both = end_a[np.isin(end_a, end_b, assume_unique=True)]
        group_a, group_b = np.searchsorted(both, end_a), np.searchsorted(both, end_b)
        in_group_a, in_group_b = Csr(np.arange(len(a) + 1), group_a), Csr(np.arange(len(b) + 1), group_b)
        # Links within a group are counted by multiplying with ones, as a long group has very many.
        partners = in_group_b.transposed(len(both)).times_vector(np.ones(len(b), np.int64))
        shared = in_group_a.times_vector(partners)

        at_a, at_b = _starts(count_a), _starts(count_b)
        first_group = np.append(group_a, len(both))[at_a]
        first_link = np.searchsorted(row, at_a)
        sizes = [count_a, count_b, np.diff(first_group), np.diff(first_link), np.diff(_starts(shared)[at_a])]
        self.sizes = np.concatenate([self.sizes, np.stack(sizes, 1)])
        self.pairs = np.concatenate([self.pairs, a[row].astype(np.int64) << 32 | b[column]])

        cuts_a, cuts_b = np.searchsorted(group_a, np.arange(len(both) + 1)).tolist(), np.searchsorted(group_b, np.arange(len(both) + 1)).tolist()
        names_a, names_b = list(map(str, a.tolist())), list(map(str, b.tolist()))
        texts = [f"{','.join(names_a[i:j])}|{','.join(names_b[k:m])}"
                 for i, j, k, m in zip(cuts_a, cuts_a[1:], cuts_b, cuts_b[1:])]
        bounds = first_group.tolist()
        self.groups += [";".join(texts[i:j]) if ok else None for i, j, ok in zip(bounds, bounds[1:], right.tolist())]

    def align(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Groups of each text, its row of counts, and all linked id pairs end to end."""
        numbers = []
        for text in texts:
            pieces = [] if not text else SPACE_AFTER_WORD.split(text) if _SPACE_AFTER_BLANK.search(text) else text.split(" ")
            numbers.append(np.fromiter(map(self.number.__getitem__, pieces), np.int64, len(pieces)))
        new, self.number.new = self.number.new, []
        if new:
            self._align(new)
        groups = []
        for i, found in enumerate(numbers):
            parts = list(map(self.groups.__getitem__, found.tolist()))
            if None in parts:
                parts, numbers[i] = [], found[:0]
            groups.append(";".join(parts))
        every = np.concatenate([*numbers, np.empty(0, np.int64)])
        at = _starts(np.array([len(n) for n in numbers], np.int64))
        totals = np.concatenate([np.zeros((1, len(_COUNTS)), np.int64), np.cumsum(self.sizes[every], 0)])
        pairs, _ = gather(self.pairs, self.sizes[:, 3], every)
        return groups, np.diff(totals[at], axis=0), pairs


_ALIGNED = pa.schema([("block", pa.int64()), ("doc_id", pa.int64()), *((name, pa.int64()) for name in _COUNTS),
                      ("groups", pa.string()), ("links", pa.list_(pa.int32())),
                      ("pair", pa.int32()), ("a", pa.int32()), ("b", pa.int32()), ("times", pa.int64())])
_ALIGNED_SQL = ("block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, n_shared long, "
                "groups string, links array<int>, pair int, a int, b int, times long")


def _rows(columns: dict[str, pa.Array]) -> pa.RecordBatch:
    size = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(size, f.type)) for f in _ALIGNED], schema=_ALIGNED)


def aligned_texts(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """Tokens, groups and links of every text, in blocks.

    ``docs`` has ``doc_id`` and ``text``; the other two are paths of a byte-level BPE vocabulary for the
    ``tokenizers`` library (A) and of a SentencePiece model (B). Rows with ``links`` stand for texts:
    numbers of tokens, groups, overlapping tokens (``n_links``) and tokens that share a group
    (``n_shared``), the groups as ``a1,a2|b1;a3|b2,b3``, and the id pair behind each link, numbered
    within the block. The other rows tell what ids a ``pair`` of the block has and how ``times`` it is linked.

    Texts are read behind one space. Null and empty texts, and those whose tokens don't spell them, have
    no tokens. Strings of special tokens are plain text. Repeated rows stay.
    """
    vocabulary, model = shipped_file(docs, byte_vocabulary), shipped_file(docs, piece_model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(vocabulary.value.decode(), model.value)
        block = TaskContext.get().partitionId() << 32
        known, times, size = np.empty(0, np.int64), np.empty(0, np.int64), 0

        def pair_rows() -> pa.RecordBatch:
            return _rows({"block": pa.array(np.full(len(known), block)), "pair": pa.array(np.arange(len(known), dtype=np.int32)),
                          "a": pa.array((known >> 32).astype(np.int32)), "b": pa.array((known & 0xFFFFFFFF).astype(np.int32)),
                          "times": pa.array(times)})

        numbers = np.empty(0, np.int32)  # of the sorted pairs
        for batch in batches:
            for part in slices(batch, max_bytes=SLICE_BYTES):
                groups, counts, pairs = aligner.align(part.column("text").to_pylist())
                order = np.argsort(known)
                found, back, held = np.unique(pairs, return_inverse=True, return_counts=True)
                at = np.minimum(np.searchsorted(known[order], found), max(0, len(known) - 1))
                old = known[order][at] == found if len(known) else np.zeros(len(found), bool)
                numbers = np.empty(len(found), np.int32)
                numbers[old] = order[at[old]]
                numbers[~old] = len(known) + np.arange((~old).sum())
                known = np.concatenate([known, found[~old]])
                times = np.concatenate([times, np.zeros((~old).sum(), np.int64)])
                times[numbers] += held
                lists = pa.ListArray.from_arrays(_starts(counts[:, 3]).astype(np.int32), pa.array(numbers[back]))
                yield _rows({"block": pa.array(np.full(len(part), block)), "doc_id": part.column("doc_id").cast(pa.int64()),
                             "groups": pa.array(groups, pa.string()), "links": lists,
                             **{name: pa.array(counts[:, i]) for i, name in enumerate(_COUNTS)}})
                size += part.column("text").nbytes
                if size > BLOCK_BYTES:
                    yield pair_rows()
                    block, known, times, size = block + 1, known[:0], times[:0], 0
                if len(aligner.groups) > MAX_REMEMBERED:
                    aligner.forget()
        yield pair_rows()

    return docs.select("doc_id", "text").mapInArrow(run, _ALIGNED_SQL)


def alignment_strength(docs: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """How well the tokens of each text match those that they usually stand beside.

    (doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256, n_shared). An id pair's count
    is its number of links in all texts. ``count_sum`` adds it up over a text's links, and ``n_best`` are
    the links whose count is the highest of their B id, ties included. The digest is that of the groups
    of ``aligned_texts``, or '' without tokens. Null, empty and repeated rows are treated as there.
    """
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = stored(aligned_texts(docs, byte_vocabulary, piece_model)
                     .withColumn("groups", digest).withColumnRenamed("groups", "groups_sha256"), "aligned-texts")
    pairs = aligned.where("pair is not null").select("block", "pair", "a", "b", "times")
    count = stored(pairs.groupBy("a", "b").agg(F.sum("times").alias("count")), "pair-counts")
    highest = F.max("count").over(Window.partitionBy("b"))  # as many rows as ids of A at most
    ranked = stored(count.withColumn("best", F.col("count") == highest), "ranked-pairs")
    scores = pairs.join(ranked, ["a", "b"]).select(F.col("block").alias("home"), "pair", "count", "best")
    texts = aligned.where("links is not null").select("block", "doc_id", *_COUNTS, "groups_sha256", "links")

    def add_up(texts: pa.Table, scores: pa.Table) -> pa.Table:
        size = scores.num_rows
        count, best = np.zeros(size, np.int64), np.zeros(size, np.int64)
        pair = scores.column("pair").to_numpy()
        count[pair], best[pair] = scores.column("count").to_numpy(), scores.column("best").to_numpy()
        links = texts.column("links").combine_chunks()
        picked, at = links.flatten().to_numpy(), _starts(texts.column("n_links").to_numpy())
        sums = [pa.array(np.diff(_starts(values[picked])[at])) for values in (best, count)]
        kept = [texts.column(name) for name in ("doc_id", *_COUNTS[:4])]
        return pa.table([*kept, *sums, texts.column("groups_sha256"), texts.column("n_shared")],
                        names=["doc_id", *_COUNTS[:4], "n_best", "count_sum", "groups_sha256", "n_shared"])

    return texts.groupBy("block").cogroup(scores.groupBy("home")).applyInArrow(
        add_up, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                "groups_sha256 string, n_shared long")
