"""Token counts of texts under a byte-level BPE vocabulary, by finite-state transducers.

Two transducers stand for the tokenizer:

* The **splitter** reads character classes and marks where each pre-token (word with its leading
  space, number, punctuation run, white space, English contraction) begins. It has eight states.
  A text stream is cut into equal chunks; every chunk is run from all eight states at once, which
  gives its map from entry to exit state, and the maps are composed by a parallel prefix scan.
  Every chunk then knows its true entry state, wherever the cut fell.
* The **counter** reads the bytes of one pre-token and adds up the tokens annotated on its
  transitions. It is compiled on demand and only distinct pre-tokens are run through it.

The counts equal those of the ``tokenizers`` library for vocabularies with the byte-level
pre-tokenizer and no normalizer. Added tokens (such as an end-of-text mark) inside a text count as
one token each, as the library treats them by default.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.text_arrays import mix, slices, span_hashes

# Character classes. A space or other white space is classed by what follows it.
END, LETTER, NUMBER, OTHER, LEADING_SPACE, INNER_BLANK, LAST_BLANK, SHORT, LONG = range(9)
# Splitter states. TAIL2 and TAIL1: so many letters of a contraction are still to come.
FRESH, IN_LETTERS, IN_NUMBER, IN_OTHER, AFTER_SPACE, IN_BLANKS, TAIL1, TAIL2 = range(8)
CHUNK = 512
_BLANKS = [9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
           0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def _splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether a pre-token begins, by state and character class."""
    step = np.zeros((8, 9), np.uint8)
    begins = np.ones((8, 9), bool)
    step[:, LETTER], step[:, NUMBER], step[:, OTHER] = IN_LETTERS, IN_NUMBER, IN_OTHER
    step[:, LEADING_SPACE], step[:, INNER_BLANK] = AFTER_SPACE, IN_BLANKS
    step[:, SHORT], step[:, LONG] = TAIL1, TAIL2
    begins[:, END] = False
    begins[[IN_LETTERS, AFTER_SPACE, TAIL1, TAIL2], LETTER] = False
    step[TAIL1, LETTER], step[TAIL2, LETTER] = FRESH, TAIL1
    begins[[IN_NUMBER, AFTER_SPACE], NUMBER] = False
    begins[IN_BLANKS, INNER_BLANK] = False
    for state in (IN_OTHER, AFTER_SPACE):  # an apostrophe inside a run is plain punctuation
        step[state, [SHORT, LONG]] = IN_OTHER
        begins[state, [OTHER, SHORT, LONG]] = False
    return step, begins


_STEP, _BEGINS = _splitter()


def character_classes() -> np.ndarray:
    """Class of every code point: letter, number, white space (as INNER_BLANK) or other."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER)
                         for c in range(sys.maxunicode + 1)), np.uint8, sys.maxunicode + 1)
    table[_BLANKS] = INNER_BLANK
    return table


def pre_token_starts(codes: np.ndarray, table: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Positions at which pre-tokens begin in a stream of code points.

    ``ends`` are the positions of the separators between texts (one after each text).
    """
    kind = table[codes]
    kind[ends] = END
    following = np.empty_like(kind)
    following[:-1], following[-1] = kind[1:], END
    blank = kind == INNER_BLANK
    last = blank & (following != INNER_BLANK) & (following != END)
    kind[last] = LAST_BLANK
    kind[last & (codes == 32)] = LEADING_SPACE
    marks = np.flatnonzero((codes == 39) & (following == LETTER))
    if len(marks):
        padded = np.append(codes[:], [0, 0])
        one, two = padded[marks + 1], padded[marks + 2]
        kind[marks[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        pairs = [(ord(a), ord(b)) for a, b in ("re", "ve", "ll")]
        kind[marks[np.logical_or.reduce([(one == a) & (two == b) for a, b in pairs])]] = LONG

    chunks = -(-len(kind) // CHUNK)
    lanes = np.full(chunks * CHUNK, END, np.uint8)
    lanes[:len(kind)] = kind
    lanes = np.ascontiguousarray(lanes.reshape(chunks, CHUNK).T)
    flat = _STEP.ravel()
    maps = np.repeat(np.arange(8, dtype=np.uint8)[:, None], chunks, 1)
    for symbols in lanes:
        maps = flat[maps * np.uint8(9) + symbols]
    # Prefix scan: after each step a map covers twice as many chunks before its own.
    reach = 1
    while reach < chunks:
        later, earlier = maps[:, reach:], maps[:, :-reach]
        maps = np.concatenate([maps[:, :reach], np.take_along_axis(later, earlier, 0)], 1)
        reach *= 2
    state = np.concatenate([[FRESH], maps[FRESH, :-1]]).astype(np.uint8)
    begins, flags = np.empty(lanes.shape, bool), _BEGINS.ravel()
    for i, symbols in enumerate(lanes):
        at = state * np.uint8(9) + symbols
        begins[i], state = flags[at], flat[at]
    return np.flatnonzero(begins.T.ravel()[:len(kind)])


class TokenCounter:
    """Transducer from the bytes of a pre-token to its number of tokens, compiled on demand.

    A state lists the places behind which a vocabulary entry may still be under way: how far that
    entry has been read (a node of the vocabulary's prefix tree), the last token before the place,
    and the token count there less the count at the end.
    """

    MAX_STATES = 150_000

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        code = byte_characters()
        number = {bytes([b]): b for b in range(256)}
        self.rank: dict[int, int] = {}
        self.parts: list[tuple[int, int, int]] = [(-1, 0, 0)] * 256
        for i, pair in enumerate(merges):
            left, right = (bytes(code[c] for c in part) for part in pair)
            self.rank[number[left] << 32 | number[right]] = i
            if left + right not in number:
                number[left + right] = len(self.parts)
                self.parts.append((i, number[left], number[right]))
        self.child: dict[int, int] = {}
        self.token_at = [-1]
        for token, n in number.items():
            node = 0
            for byte in token:
                key = node << 8 | byte
                if key not in self.child:
                    self.child[key] = len(self.token_at)
                    self.token_at.append(-1)
                node = self.child[key]
            self.token_at[node] = n
        self.pairs: dict[int, bool] = {}
        self._reset()

    def _reset(self) -> None:
        self.states = [((0, -1, 0),)]
        self.number = {self.states[0]: 0}
        self.moves: dict[int, tuple[int, int]] = {}
        self.pairs.clear()

    def _adjoin(self, left: int, right: int) -> bool:
        """Whether BPE leaves two tokens side by side: undoing their merges, latest first, no pair
        across the border may merge before the merge that was undone."""
        border = len(self.rank)
        while True:
            if self.rank.get(left << 32 | right, border) < border:
                return False
            a, b = self.parts[left], self.parts[right]
            if a[0] < 0 and b[0] < 0:
                return True
            # Of equal merges the one further right comes later.
            if a[0] > b[0]:
                border, left = a[0], a[2]
            else:
                border, right = b[0] + 1, b[1]

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        reading, last = [], -1
        for node, before, count in self.states[state]:  # longest first
            node = self.child.get(node << 8 | byte)
            if node is None:
                continue
            reading.append((node, before, count))
            token = self.token_at[node]
            if last < 0 and token >= 0:
                if before >= 0:
                    pair = before << 32 | token
                    fits = self.pairs.get(pair)
                    if fits is None:
                        fits = self.pairs[pair] = self._adjoin(before, token)
                    if not fits:
                        continue
                last, added = token, count + 1
        target = (*((n, b, c - added) for n, b, c in reading), (0, last, 0))
        if target not in self.number:
            self.number[target] = len(self.states)
            self.states.append(target)
        return self.number[target], added

    def count(self, word: bytes) -> int:
        if len(self.states) > self.MAX_STATES:
            self._reset()
        state = total = 0
        moves = self.moves
        for byte in word:
            move = moves.get(state << 8 | byte)
            if move is None:
                move = moves[state << 8 | byte] = self._compile(state, byte)
            state = move[0]
            total += move[1]
        return total


def byte_characters() -> dict[str, int]:
    """Byte behind each printable character of a byte-level vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Tokenizer:
    """Counts tokens of many texts with one vocabulary; remembers the words it has seen."""

    MAX_WORDS = 1_000_000

    def __init__(self, definition: str):
        spec = json.loads(definition)
        pre = spec.get("pre_tokenizer") or {}
        if spec["model"]["type"] != "BPE" or spec.get("normalizer") or \
                pre.get("type") != "ByteLevel" or pre.get("add_prefix_space"):
            raise ValueError("only byte-level BPE without normalizer or prefix space is supported")
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.counter = TokenCounter(spec["model"]["vocab"], pairs)
        added = [t["content"] for t in spec.get("added_tokens", [])]
        self.added = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True)))) \
            if added else None
        self.table = character_classes()
        self.seen = np.empty(0, np.uint64), np.empty(0, np.int64)

    def counts(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text."""
        whole = np.zeros(len(texts), np.int64)
        pieces, owner = texts, np.arange(len(texts))
        if self.added and any(self.added.search(t) for t in texts):
            split = [self.added.split(t) for t in texts]
            whole += [len(s) - 1 for s in split]
            pieces = [p for s in split for p in s]
            owner = np.repeat(owner, [len(s) for s in split])
        stream = "\0".join([*pieces, ""])
        if not stream:
            return whole
        codes = np.frombuffer(stream.encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.cumsum([len(p) + 1 for p in pieces]) - 1
        starts = pre_token_starts(codes, self.table, ends)
        if not len(starts):
            return whole
        piece = np.searchsorted(ends, starts)
        stops = np.minimum(np.append(starts[1:], len(codes)), ends[piece])
        hashes = span_hashes(mix(codes.astype(np.uint64) + np.uint64(1)), starts, stops)
        distinct, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        known, tokens = self.seen
        at = np.minimum(np.searchsorted(known, distinct), max(0, len(known) - 1))
        found = known[at] == distinct if len(known) else np.zeros(len(distinct), bool)
        each = np.zeros(len(distinct), np.int64)
        each[found] = tokens[at[found]]
        new = np.flatnonzero(~found)
        each[new] = [self.counter.count(stream[a:b].encode("utf-8", "replace"))
                     for a, b in zip(starts[first[new]].tolist(), stops[first[new]].tolist())]
        if len(new):
            if len(known) + len(new) > self.MAX_WORDS:
                known, tokens = known[:0], tokens[:0]
            known = np.concatenate([known, distinct[new]])
            order = np.argsort(known)
            self.seen = known[order], np.concatenate([tokens, each[new]])[order]
        return whole + np.bincount(owner[piece], each[back], len(texts)).astype(np.int64)


def with_token_counts(docs: DataFrame, tokenizer_file: str, text: str = "text",
                      count: str = "n_tokens") -> DataFrame:
    """``docs`` with a column ``count``: tokens of the whole text; a null or empty text has 0.

    ``tokenizer_file`` is the path of a ``tokenizers`` JSON file on the submitting machine; Spark
    ships it to the executors. A column already called ``count`` is replaced. Repeated rows stay.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    shared = spark.sparkContext.broadcast(definition)  # one vocabulary file, a few MB at most
    docs = docs.drop(count)
    schema = docs.withColumn(count, F.lit(0).cast("long")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(shared.value)
        for batch in batches:
            for part in slices(batch, text):
                texts = [t or "" for t in part.column(text).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(tokenizer.counts(texts), pa.int64())],
                    names=[*part.schema.names, count])

    return docs.mapInArrow(run, schema)
