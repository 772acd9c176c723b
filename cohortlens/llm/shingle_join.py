"""Exact Jaccard join of documents on word shingles, as a blocked sparse matrix product.

The documents' shingle sets form a sparse 0/1 matrix. Its product with its own transpose counts
the shingles that two documents share, and only pairs with a large enough count are wanted. The
work is kept small and complete by bounds:

* Of each set only the first shingles in one global order are needed: two sets with Jaccard
  similarity ``t`` or more share one of their first ``n - ceil(t n) + 1``. Shingles that a
  noticeable share of all documents holds come last in that order, so common passages hardly ever
  meet.
* Columns (shingles) are cut into blocks; a task multiplies one block. Equal sets are one row.
* A pair whose sizes differ too much is dropped. So is one whose parity sketches differ in too many
  bits: each differing bit needs an element that only one of the sets has, so this never drops a
  link.
* Inside a block, pairs are emitted only as a spanning forest, which keeps groups of thousands of near
  copies linear in size. Sets with pairs left out are marked; once the forest's pairs have been compared,
  a second product over the marked sets, with longer sketches, gives the pairs between those that are
  not connected yet.

Emitted pairs are compared exactly on their whole sets. Sets are of 64-bit shingle hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.components import components
from cohortlens.llm.stored import stored
from cohortlens.llm.text_arrays import (SLICE_BYTES, byte_span_hashes, lower_ascii, mix, slices, span_hashes,
                                        text_bytes, word_bounds)

WORDS = 5
PERCENT = 75
COMMON_SHARE = 1 / 500
SHINGLES_A_BLOCK = 8_000_000
LEAST_BLOCKS = 16
SMALL_COLUMN = 48
CLEAR = 0.6
FINE = 8  # how much longer sketches are in the second product


def shingle_sets(texts: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, in order of text and hash, and each text's number.

    A text with fewer words is one shingle; one without words has none.
    """
    data, offsets = text_bytes(texts)
    data = lower_ascii(data)
    starts, ends, text = word_bounds(data, offsets)
    word = byte_span_hashes(data, starts, ends)
    n = np.bincount(text, minlength=len(texts))
    first = np.cumsum(n) - n
    full = np.flatnonzero(text[:-(words - 1)] == text[words - 1:]) if len(text) >= words else np.empty(0, int)
    short = np.flatnonzero((n > 0) & (n < words))
    begin = np.concatenate([full, first[short]])
    end = np.concatenate([full + words, first[short] + n[short]])
    shingle, owner = span_hashes(word, begin, end), text[begin]
    order = np.lexsort((shingle, owner))
    shingle, owner = shingle[order], owner[order]
    new = np.ones(len(shingle), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (owner[1:] != owner[:-1])
    return shingle[new], owner[new]


def _set_signatures(shingle: np.ndarray, size: np.ndarray) -> np.ndarray:
    """One hash for each whole set; 0 for an empty one."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingle ^ np.uint64(0x5DEECE66D)), dtype=np.uint64)])
    end = np.cumsum(size)
    return np.where(size > 0, mix(sums[end] - sums[end - size] + size.astype(np.uint64)), np.uint64(0))


def set_profiles(docs: DataFrame) -> DataFrame:
    """Per document its set's size and signature; and with a null ``doc_id`` and ``common`` true,
    shingles that many documents of one batch hold, with their number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gathered = []
            for part in slices(batch, max_bytes=SLICE_BYTES // 2):
                shingle, owner = shingle_sets(part.column("text"))
                size = np.bincount(owner, minlength=len(part))
                gathered.append(shingle)
                yield _profile(part.column("doc_id"), size, _set_signatures(shingle, size), False)
            if gathered:
                held, count = np.unique(np.concatenate(gathered), return_counts=True)
                often = count >= max(8, len(batch) * COMMON_SHARE / 2)
                yield _profile(pa.nulls(int(often.sum()), pa.int64()), count[often], held[often], True)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, signature long, common boolean")


def _profile(ids: pa.Array, n: np.ndarray, signature: np.ndarray, common: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(n, pa.int64()), pa.array(signature.view(np.int64)),
         pa.array(np.full(len(n), common))], names=["doc_id", "n_shingles", "signature", "common"])


def _sketch_bits(size: np.ndarray, detail: int) -> np.ndarray:
    return detail << np.ceil(np.log2(np.maximum(size, 64))).astype(np.int64)


def _parity_sketches(shingle: np.ndarray, owner: np.ndarray, size: np.ndarray, detail: int
                     ) -> tuple[np.ndarray, np.ndarray]:
    """A bit array per set, each bit the parity of the elements hashed to it; and byte offsets."""
    bits = _sketch_bits(size, detail)
    start = np.concatenate([[0], np.cumsum(bits)])
    place = start[owner] + (shingle & (bits[owner] - 1).astype(np.uint64)).astype(np.int64)
    odd = (np.bincount(place, minlength=start[-1]) & 1).astype(np.uint8)
    return np.packbits(odd), start // 8


def _leading_columns(docs: DataFrame, common: np.ndarray, blocks: int, detail: int) -> DataFrame:
    """Each block's share of the leading shingles of ``docs`` (``text`` and the ``component`` that it is
    known to belong to, or null), packed for a run of documents at a time."""
    spark = docs.sparkSession
    order = np.argsort(common)
    late = spark.sparkContext.broadcast((common[order], order))  # at most ~2 / COMMON_SHARE sets' worth

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, place = late.value
        for batch in batches:
            for part in slices(batch, max_bytes=SLICE_BYTES // 2):
                shingle, owner = shingle_sets(part.column("text"))
                if not len(shingle):
                    continue
                size = np.bincount(owner, minlength=len(part))
                signature = _set_signatures(shingle, size)
                group = part.column("component")
                group = np.where(group.is_valid().to_numpy(False), group.fill_null(0).to_numpy(), signature.view(np.int64))
                sketch, at = _parity_sketches(shingle, owner, size, detail)
                rank = shingle >> np.uint64(1)
                if len(known):
                    hit = np.minimum(np.searchsorted(known, shingle), len(known) - 1)
                    often = known[hit] == shingle
                    rank[often] = np.uint64(1 << 63) + place[hit[often]].astype(np.uint64)
                seen = np.lexsort((rank, owner))
                need = size - -(-size * PERCENT // 100) + 1
                leading = np.arange(len(seen)) - np.repeat(np.cumsum(size) - size, size) < need[owner]
                first, second = np.unique(signature, return_index=True)
                single = np.zeros(len(part), bool)
                single[second] = True  # of equal sets in this run one is enough
                chosen = seen[leading & single[owner]]
                block = (mix(shingle[chosen]) % np.uint64(blocks)).astype(np.int64)
                chosen = chosen[np.argsort(block, kind="stable")]
                cuts = np.concatenate([[0], np.cumsum(np.bincount(block, minlength=blocks))])
                rows = []
                for b in range(blocks):
                    mine = chosen[cuts[b]:cuts[b + 1]]
                    if len(mine):
                        docs_here, local = np.unique(owner[mine], return_inverse=True)
                        rows.append((b, shingle[mine].tobytes(), local.astype(np.uint32).tobytes(),
                                     signature[docs_here].tobytes(), size[docs_here].astype(np.uint32).tobytes(),
                                     b"".join(sketch[at[d]:at[d + 1]].tobytes() for d in docs_here),
                                     group[docs_here].tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32()] + [pa.binary()] * 6)],
                    names=["block", "shingles", "owners", "signatures", "sizes", "sketches", "groups"])

    return docs.select("text", "component").mapInArrow(run, "block int, shingles binary, owners binary, "
                                               "signatures binary, sizes binary, sketches binary, groups binary")


class _Sketches:
    """Parity sketches of one block's sets, comparable across neighbouring lengths."""

    def __init__(self, raw: np.ndarray, start: np.ndarray, size: np.ndarray, detail: int):
        self.size, self.bits = size.astype(np.int64), _sketch_bits(size, detail)
        self.row = {}
        self.table = {}
        for bits in np.unique(self.bits).tolist():
            for level in (bits, bits // 2):  # folding a sketch in half gives the shorter one
                nodes = np.flatnonzero(self.bits == bits)
                rows = raw[start[nodes][:, None] + np.arange(bits // 8)].view(np.uint64)
                if level < bits:
                    if level < 64:
                        continue
                    rows = rows[:, :bits // 128] ^ rows[:, bits // 128:]
                row = self.row.setdefault(level, np.zeros(len(size), np.int64))
                before = self.table.get(level)
                row[nodes] = np.arange(len(nodes)) + (0 if before is None else len(before))
                self.table[level] = rows if before is None else np.concatenate([before, rows])

    def compare(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each pair can be a link, whether it clearly seems to be one, and how far apart it
        seems, as a share of what a link allows."""
        both = self.size[a] + self.size[b]
        small, large = np.minimum(self.size[a], self.size[b]), np.maximum(self.size[a], self.size[b])
        may = small * 100 >= large * PERCENT
        level, part = np.minimum(self.bits[a], self.bits[b]), np.full(len(a), np.inf)
        for bits in np.unique(level[may]).tolist():
            for pairs in np.array_split(at := np.flatnonzero(may & (level == bits)), 1 + len(at) * bits // 2**28):
                row, table = self.row[bits], self.table[bits]
                apart = np.bitwise_count(table[row[a[pairs]]] ^ table[row[b[pairs]]]).sum(1, dtype=np.int64)
                # Similarity t needs at most (1 - t) / (1 + t) of both sizes as difference.
                most = both[pairs] * (100 - PERCENT) / (100 + PERCENT)
                may[pairs] = apart <= most
                share = np.minimum(2 * apart / bits, 0.999)
                part[pairs] = -bits / 2 * np.log1p(-share) / most
        return may, may & (part <= CLEAR), part


def _block_pairs(shingle: np.ndarray, node: np.ndarray, sketches: _Sketches, group: np.ndarray, forest: bool
                 ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of nodes of different groups that share a column and can be links: (a, b, clear).

    With ``forest`` only pairs enough to connect what all of them could connect; a node with further
    pairs is then listed with itself.
    """
    parent = list(range(len(sketches.size)))

    def find(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    order = np.lexsort((node, shingle))
    shingle, node = shingle[order], node[order]
    new = np.ones(len(node), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (node[1:] != node[:-1])
    shingle, node = shingle[new], node[new]
    start = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1])) if len(node) else np.empty(0, int)
    width = np.diff(np.append(start, len(node)))
    found = [np.empty(0, np.int64)]
    for w in range(2, SMALL_COLUMN + 1):
        columns = start[width == w]
        i, j = np.triu_indices(w, 1)
        for some in np.array_split(columns, 1 + len(columns) * len(i) // 2**22):
            members = node[some[:, None] + np.arange(w)]
            found.append(np.unique(members[:, i].ravel() << 32 | members[:, j].ravel()))
    pairs = np.unique(np.concatenate(found))
    a, b = pairs >> 32, pairs & 0xFFFFFFFF
    a, b = a[(apart := group[a] != group[b])], b[apart]
    may, clear, part = sketches.compare(a, b)
    open_a, open_b, open_part = [a[may & ~clear]], [b[may & ~clear]], [part[may & ~clear]]
    sure: list[tuple[int, int]] = []
    for x, y in zip(a[clear].tolist(), b[clear].tolist()):
        if (rx := find(x)) != (ry := find(y)):
            parent[max(rx, ry)] = min(rx, ry)
            sure.append((x, y))
        elif not forest:
            sure.append((x, y))
    for s, w in zip(start[width > SMALL_COLUMN].tolist(), width[width > SMALL_COLUMN].tolist()):
        members = node[s:s + w]
        label = np.array([find(x) for x in members.tolist()])
        for i in range(w - 1):
            known = label if forest else group[members]
            others = np.flatnonzero(known[i + 1:] != known[i]) + i + 1
            if not len(others):
                continue
            may, clear, part = sketches.compare(np.full(len(others), members[i]), members[others])
            open_part.append(part[may & ~clear])
            open_b.append(members[others[may & ~clear]])
            open_a.append(np.full(len(open_b[-1]), members[i]))
            for other in others[clear].tolist():
                if label[other] != label[i] or not forest:
                    sure.append((int(members[i]), int(members[other])))
                    parent[find(int(label[other]))] = find(int(label[i]))
                    label[label == label[other]] = label[i]
    a, b, part = np.concatenate(open_a), np.concatenate(open_b), np.concatenate(open_part)
    if forest and len(a):
        root = np.array([find(x) for x in range(len(parent))])
        apart = root[a] != root[b]
        a, b, part = a[apart], b[apart], part[apart]
    pairs, first = np.unique(np.minimum(a, b) << 32 | np.maximum(a, b), return_index=True)
    a, b = pairs >> 32, pairs & 0xFFFFFFFF
    leading = np.full(len(pairs), not forest)
    for k in np.argsort(part[first], kind="stable").tolist() if forest else []:  # closest first
        if (x := find(int(a[k]))) != (y := find(int(b[k]))):
            parent[max(x, y)] = min(x, y)
            leading[k] = True
    sure_a, sure_b = (np.array([p[k] for p in sure], np.int64) for k in (0, 1))
    more = np.unique(np.concatenate([a[~leading], b[~leading]]))
    a, b = np.concatenate([a[leading], more, sure_a]), np.concatenate([b[leading], more, sure_b])
    return a, b, np.arange(len(a)) >= len(a) - len(sure)


def _multiply(forest: bool, detail: int):
    def run(block: pa.Table) -> pa.Table:
        read = lambda name, kind: [np.frombuffer(x, kind) for x in block.column(name).to_pylist()]
        signatures, owners = read("signatures", np.uint64), read("owners", np.uint32)
        base = np.cumsum([0] + [len(s) for s in signatures])
        owner = np.concatenate([o + np.int64(b) for o, b in zip(owners, base)])
        size = np.concatenate(read("sizes", np.uint32)).astype(np.int64)
        raw = np.concatenate(read("sketches", np.uint8))
        begin = np.concatenate([[0], np.cumsum(_sketch_bits(size, detail) // 8)])[:-1]
        distinct, first, back = np.unique(np.concatenate(signatures), return_index=True, return_inverse=True)
        a, b, clear = _block_pairs(np.concatenate(read("shingles", np.uint64)), back[owner],
                                   _Sketches(raw, begin[first], size[first], detail),
                                   np.concatenate(read("groups", np.int64))[first], forest)
        name = distinct.view(np.int64)
        return pa.table({"a": np.minimum(name[a], name[b]), "b": np.maximum(name[a], name[b]),
                         "clear": clear})

    return run


def _candidate_pairs(docs: DataFrame, common: np.ndarray, blocks: int, forest: bool) -> DataFrame:
    """Pairs of set signatures that can be links, see :func:`_block_pairs`."""
    detail = 1 if forest else FINE
    pairs = _leading_columns(docs, common, blocks, detail).groupBy("block").applyInArrow(
        _multiply(forest, detail), "a long, b long, clear boolean")
    return stored(pairs.groupBy("a", "b").agg(F.max("clear").alias("clear")), "candidate-pairs")


def _texts_of(docs: DataFrame, sets: DataFrame, signatures: DataFrame) -> DataFrame:
    """A text for each of the distinct ``signatures``; where ids repeat, other texts as well."""
    one = sets.join(signatures, "signature").groupBy("signature").agg(F.min("doc_id").alias("doc_id"))
    return docs.join(one, "doc_id", "left_semi").select("text")


def _with_signature(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, max_bytes=SLICE_BYTES // 2):
                shingle, owner = shingle_sets(part.column("text"))
                signature = _set_signatures(shingle, np.bincount(owner, minlength=len(part)))
                yield pa.RecordBatch.from_arrays([pa.array(signature.view(np.int64)), part.column("text")],
                                                 names=["signature", "text"])

    return texts.mapInArrow(run, "signature long, text string")


def _checked(pairs: DataFrame, docs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` with ``linked``: the exact similarity of the whole sets is high enough."""
    wanted = pairs.select(F.col("a").alias("signature")).union(pairs.select("b")).distinct()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, max_bytes=SLICE_BYTES // 2):
                shingle, owner = shingle_sets(part.column("text"))
                size = np.bincount(owner, minlength=len(part))
                end = np.cumsum(size)
                whole = [shingle[b - n:b].tobytes() for b, n in zip(end.tolist(), size.tolist())]
                signature = _set_signatures(shingle, size).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(signature), pa.array(whole, pa.binary())],
                                                 names=["signature", "shingles"])

    def overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                shared = int((y[at] == x).sum())
                linked.append(100 * shared >= PERCENT * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("a", "b", "clear")), pa.array(linked, pa.bool_())],
                names=["a", "b", "clear", "linked"])

    whole = _texts_of(docs, sets, wanted).mapInArrow(pack, "signature long, shingles binary").dropDuplicates(["signature"])
    sides = (pairs.join(whole.select(F.col("signature").alias("a"), F.col("shingles").alias("x")), "a")
             .join(whole.select(F.col("signature").alias("b"), F.col("shingles").alias("y")), "b"))
    return stored(sides.select("a", "b", "clear", "x", "y").mapInArrow(
        overlap, "a long, b long, clear boolean, linked boolean"), "checked-pairs")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (``doc_id``, ``text``).

    Documents link when their sets of five-word shingles have a Jaccard similarity of at least
    0.75; ``component_id`` is the smallest id reachable over links. Words are longest runs without
    ASCII white space, with A-Z in lower case. A document without words (or a null text) has
    ``n_shingles`` 0 and stands alone. Repeated rows stay; other columns are ignored. Rows without a
    ``doc_id`` link nothing by themselves.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = stored(set_profiles(docs), "set-profiles")
    sets = profiles.where("not common").drop("common")
    n, total = sets.agg(F.count("*"), F.sum("n_shingles")).first()
    least = max(8, n * COMMON_SHARE / 2)
    late = (profiles.where("common").groupBy("signature").agg(F.sum("n_shingles").alias("n"))
            .where(F.col("n") >= least).orderBy("n", "signature").select("signature").toPandas())
    common = late["signature"].to_numpy(np.int64).view(np.uint64)
    blocks = max(LEAST_BLOCKS, math.ceil((total or 0) / SHINGLES_A_BLOCK))
    return _grouped(docs, sets, common, blocks)


def _grouped(docs: DataFrame, sets: DataFrame, common: np.ndarray, blocks: int) -> DataFrame:
    alone = docs.select("text", F.lit(None).cast("long").alias("component"))
    pairs = _candidate_pairs(alone, common, blocks, forest=True)
    checked = _checked(pairs.where("a != b"), docs, sets)
    links = checked.where("linked").select("a", "b")
    again = pairs.where("a = b").select(F.col("a").alias("node"))
    wrong = checked.where("clear and not linked")
    if wrong.limit(1).count():
        # A forest with a broken branch may hide links: look again at the groups it touches.
        clear = components(checked.where("clear").select("a", "b"))
        hit = clear.join(wrong.select(F.col("a").alias("node")), "node").select("component").distinct()
        again = again.union(clear.join(hit, "component").select("node"))
    again = again.distinct().join(components(links), "node", "left").withColumnRenamed("node", "signature")
    texts = _with_signature(_texts_of(docs, sets, again.select("signature"))).dropDuplicates(["signature"])
    rest = _candidate_pairs(texts.join(again, "signature"), common, blocks, forest=False)
    links = links.union(_checked(rest, docs, sets).where("linked").select("a", "b"))
    group = components(links)
    first = sets.where("n_shingles > 0").groupBy("signature").agg(F.min("doc_id").alias("first_id"))
    owner = first.join(group, first["signature"] == group["node"], "left").withColumn(
        "component", F.coalesce("component", "signature"))
    smallest = owner.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = owner.join(smallest, "component").select("signature", "component_id")
    return sets.join(ids, "signature", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
        .otherwise(F.col("doc_id")).alias("component_id"))
