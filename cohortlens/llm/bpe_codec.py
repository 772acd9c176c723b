"""Byte-level BPE encoding and decoding of whole texts.

The words of many texts are encoded together. An index maps every pair of neighbouring symbols that can
merge, by its rank, to all positions where it stands. Ranks are taken in ascending order; each merges at
its positions, and the pairs that this makes join the lists of their own ranks. The work follows the
number of merges, however long a word is. Words are remembered, so each is encoded about once a task.

Ids and texts equal those of the ``tokenizers`` library for vocabularies with the byte-level
pre-tokenizer and no normalizer. Letters that Unicode has added since the Python version in use count
as other characters.
"""

from __future__ import annotations

import heapq
import json
import re
import sys
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.text_arrays import slices
from cohortlens.llm.token_counts import byte_characters


SLICE_BYTES = 4 << 20


def word_pattern() -> re.Pattern:
    """Splits a text as byte-level vocabularies do: words with their leading space, numbers, punctuation,
    white space and English contractions."""
    blank = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
    kinds = "".join(unicodedata.category(chr(c))[0] for c in range(sys.maxunicode + 1))
    spans = lambda kind: "".join(f"\\U{m.start():08x}-\\U{m.end() - 1:08x}" for m in re.finditer(f"{kind}+", kinds))
    letters, numbers, blanks = spans("L"), spans("N"), "".join(f"\\U{c:08x}" for c in blank)
    return re.compile(f" ?[{letters}]+|'(?:s|t|re|ve|m|ll|d)| ?[{numbers}]+| ?[^{blanks}{letters}{numbers}]+"
                      f"|[{blanks}]+(?![^{blanks}])|[{blanks}]+")


class PairMerges:
    """Merges of a byte-level BPE vocabulary, applied to many words at once."""

    def __init__(self, spec: dict):
        pre, model = spec.get("pre_tokenizer") or {}, spec["model"]
        if model["type"] != "BPE" or model.get("ignore_merges") or spec.get("normalizer") or \
                pre.get("type") != "ByteLevel" or pre.get("add_prefix_space"):
            raise ValueError("only byte-level BPE without normalizer or prefix space is supported")
        byte_of, vocabulary = byte_characters(), model["vocab"]
        self.byte_ids = np.zeros(256, np.int64)
        for character, byte in byte_of.items():
            self.byte_ids[byte] = vocabulary[character]
        made = set(self.byte_ids.tolist())
        pairs = []
        for pair in model["merges"]:
            parts = pair if isinstance(pair, list) else pair.split(" ")
            left, right, whole = (vocabulary[t] for t in (*parts, "".join(parts)))
            if left not in made or right not in made:
                raise ValueError("a merge uses a token that only a later merge makes")
            made.add(whole)
            pairs.append((left, right, whole))
        self.pairs = np.array(pairs, np.int64).reshape(-1, 3)  # by rank: left, right and merged token
        size = max(vocabulary.values()) + 1
        self.with_next = _Partners(self.pairs[:, 0], self.pairs[:, 1], size)
        self.with_last = _Partners(self.pairs[:, 1], self.pairs[:, 0], size)
        self.first_ranks = np.array([self.with_next.ranks(a, self.byte_ids) for a in self.byte_ids.tolist()])
        self.token_bytes = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items()
                            if all(c in byte_of for c in token)}

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and the number of ids of each. No word is empty."""
        stream = np.frombuffer(b"\0".join([*words, b""]), np.uint8)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        symbols = self.byte_ids[stream]
        symbols[ends] = -1
        following, previous = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def enter(at: np.ndarray, ranks: np.ndarray) -> None:
            """List positions under the ranks of the pairs that stand there; -1 is no pair."""
            at, ranks = at[ranks >= 0], ranks[ranks >= 0]
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            starts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
            for rank, a, b in zip(ranks[starts].tolist(), starts, [*starts[1:], len(at)]):
                if rank not in places:
                    places[rank] = []
                    heapq.heappush(active, rank)
                places[rank].append(at[a:b])

        ranks = self.first_ranks[stream[:-1], stream[1:]]
        ranks[ends[:-1]] = ranks[ends - 1] = -1  # no pair reaches into the next word
        enter(np.arange(len(ranks)), ranks)
        while active:
            rank = heapq.heappop(active)
            left, right, whole = self.pairs[rank].tolist()
            at = np.sort(np.concatenate(places.pop(rank)))
            at = at[np.diff(at, prepend=-1) > 0]
            second = following[at]
            # An earlier merge may have used up either half.
            live = (symbols[at] == left) & (symbols[second] == right)
            at, second = at[live], second[live]
            if left == right:  # in a run of equal tokens every other pair merges, from the left
                place = np.arange(len(at))
                run = np.append(True, second[:-1] != at[1:])[:len(at)]
                odd = (place - np.maximum.accumulate(np.where(run, place, 0))) % 2 == 1
                at, second = at[~odd], second[~odd]
            third = following[second]
            symbols[at], symbols[second] = whole, -2
            following[at], previous[third] = third, at
            first = previous[at]
            enter(np.concatenate([at, first]), np.concatenate([
                self.with_next.ranks(whole, symbols[third]), self.with_last.ranks(whole, symbols[first])]))
        kept = symbols >= 0
        return symbols[kept].astype(np.int32), np.diff(np.cumsum(kept)[ends], prepend=0)


class _Partners:
    """Ranks of the merges of each token with its possible neighbours on one side."""

    def __init__(self, tokens: np.ndarray, neighbours: np.ndarray, size: int):
        self.order = np.lexsort((neighbours, tokens))
        self.neighbours = neighbours[self.order]
        self.bounds = np.searchsorted(tokens[self.order], np.arange(size + 1)).tolist()

    def ranks(self, token: int, neighbours: np.ndarray) -> np.ndarray:
        a, b = self.bounds[token], self.bounds[token + 1]
        if a == b:
            return np.full(len(neighbours), -1)
        at = a + np.minimum(np.searchsorted(self.neighbours[a:b], neighbours), b - a - 1)
        return np.where(self.neighbours[at] == neighbours, self.order[at], -1)


class Numbers(dict):
    """Numbers things in the order in which they are first asked for; ``new`` lists the latest."""

    def __init__(self):
        super().__init__()
        self.new: list = []

    def __missing__(self, thing) -> int:
        number = self[thing] = len(self)
        self.new.append(thing)
        return number


# A space within white space: what follows it may belong to the same token.
_INNER_SPACE = re.compile(r"\s (?:\s|$)")
SPACE_AFTER_WORD = re.compile(r"(?<=\S) ")


def space_units(text: str) -> list[str]:
    """Pieces of a text cut at single spaces, which are left out, where tokens always end."""
    return SPACE_AFTER_WORD.split(text) if _INNER_SPACE.search(text) else text.split(" ")


class Encoder:
    """Token ids of texts; remembers the pieces between spaces that it has seen."""

    MAX_REMEMBERED = 4_000_000

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self.merges, self.words = PairMerges(spec), word_pattern().findall
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.split = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")").split
        self._forget()

    def _forget(self) -> None:
        self.number, self.ids, self.counts = Numbers(), np.empty(0, np.int32), np.empty(0, np.int64)

    def _units(self, text: str) -> list:
        """Pieces after a space as they are; the first one as a tuple, and an added token as its id."""
        if any(content in text for content in self.added):
            parts = self.split(text)
            return [u for i, part in enumerate(parts) if part
                    for u in ([self.added[part]] if i % 2 else self._units(part))]
        units: list = space_units(text)
        units[0] = (units[0],)
        return units

    def encode_units(self, units: list) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all units end to end, and the number of ids of each."""
        words = [[] if isinstance(u, int) else self.words(u[0] if isinstance(u, tuple) else " " + u) for u in units]
        every = [w.encode("utf-8", "replace") for found in words for w in found]
        ids, counts = self.merges.encode(every) if every else (np.empty(0, np.int32), np.empty(0, np.int64))
        bounds = np.append(0, np.cumsum(counts))[np.cumsum([0, *map(len, words)])]
        added = [i for i, u in enumerate(units) if isinstance(u, int)]
        each = np.diff(bounds)
        each[added] = 1
        return np.insert(ids, bounds[added], [units[i] for i in added]), each

    def encode(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the number of ids of each."""
        if len(self.ids) > self.MAX_REMEMBERED:
            self._forget()
        numbers, sizes = [], []
        for text in texts:
            units = self._units(text)
            numbers.append(np.fromiter(map(self.number.__getitem__, units), np.int64, len(units)))
            sizes.append(len(units))
        new, self.number.new = self.number.new, []
        if new:
            ids, counts = self.encode_units(new)
            self.ids, self.counts = np.concatenate([self.ids, ids]), np.concatenate([self.counts, counts])
        flat, each = gather(self.ids, self.counts, np.concatenate([*numbers, np.empty(0, np.int64)]))
        bounds = np.append(0, np.cumsum(each))[np.cumsum([0, *sizes])]
        return flat, np.diff(bounds)


def gather(values: np.ndarray, counts: np.ndarray, picked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists numbered ``picked`` end to end, and the length of each; ``counts`` cuts ``values`` in lists."""
    each = counts[picked]
    stops = np.cumsum(each)
    starts = (np.cumsum(counts) - counts)[picked]
    return values[np.arange(stops[-1] if len(stops) else 0) + np.repeat(starts - stops + each, each)], each


def shipped_file(docs: DataFrame, path: str):
    """Broadcast of a vocabulary file (a few MB at most) of the submitting machine."""
    with open(path, "rb") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def with_token_ids(docs: DataFrame, tokenizer_file: str, text: str = "text", into: str = "ids") -> DataFrame:
    """``docs`` with ``into``: the token ids of the whole text, without begin or end tokens.

    A null or empty text has an empty list. Strings of added tokens inside a text stand for those tokens.
    A column already called ``into`` is replaced; repeated rows stay.
    """
    vocabulary = shipped_file(docs, tokenizer_file)
    docs = docs.drop(into)
    schema = docs.withColumn(into, F.array().cast("array<int>")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary.value.decode())
        for batch in batches:
            for part in slices(batch, text, SLICE_BYTES):
                ids, counts = encoder.encode(t or "" for t in part.column(text).to_pylist())
                lists = pa.ListArray.from_arrays(np.cumsum([0, *counts]).astype(np.int32), pa.array(ids))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=[*part.schema.names, into])

    return docs.mapInArrow(run, schema)


def with_decoded_text(encoded: DataFrame, tokenizer_file: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """``encoded`` with ``into``: the text that the token ids stand for, added tokens included.

    A null or empty list gives an empty text. Ids outside the vocabulary are passed over, and bytes that
    are no UTF-8 become U+FFFD. A column already called ``into`` is replaced; repeated rows stay.
    """
    vocabulary = shipped_file(encoded, tokenizer_file)
    encoded = encoded.drop(into)
    schema = encoded.withColumn(into, F.lit("").cast("string")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spec = json.loads(vocabulary.value)
        token_bytes = PairMerges(spec).token_bytes
        token_bytes |= {t["id"]: t["content"].encode() for t in spec.get("added_tokens", [])}
        table = [token_bytes.get(i, b"") for i in range(max(token_bytes) + 1)]
        for batch in batches:
            lists = batch.column(ids)
            texts = []
            for i in range(len(batch)):
                row = lists[i].values
                known = [] if row is None else row.drop_null().to_numpy()
                if len(known) and not 0 <= known.min() <= known.max() < len(table):
                    known = known[(known >= 0) & (known < len(table))]
                texts.append(b"".join(map(table.__getitem__, np.asarray(known, np.int64).tolist())).decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             names=[*batch.schema.names, into])

    return encoded.mapInArrow(run, schema)
