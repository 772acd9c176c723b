"""Token encoding, token alignment and importance resampling against plain versions of the same rules.

All texts below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from cohortlens.llm import bpe_codec, importance_sampling, token_alignment

SCHEMA = "doc_id long, text string, ids string, block long, score string"
PIECES = ["a", "b", "the", "ing", " ", "  ", "   ", "\n", "\t", "\r", "'s", "'re", "'", "1", "23", "é", "中文", "🙂", "aaaa",
          "<|endoftext|>", "<|", "<s>", "　", "\xa0", ",", "...", "Straße", "\x1c", "\x00"]


def _texts() -> list[str | None]:
    draw = random.Random(5)
    mixed = ["".join(draw.choice(PIECES) for _ in range(draw.randint(1, 40))) for _ in range(400)]
    return [None, "", " ", "  ", "a ", " a", "a▁b", "x" * 20_000, " " * 5_000, "abab" * 3_000, "ab " * 9_000, *mixed, *mixed[:5]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "kept", 7, "kept") for i, t in enumerate(_texts())], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def byte_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_the_library_and_decode_to_the_text(docs, nothing, byte_vocabulary):
    library = Tokenizer.from_file(byte_vocabulary)
    encoded = bpe_codec.with_token_ids(docs, byte_vocabulary, into="tokens")
    assert encoded.columns == [*docs.columns, "tokens"]
    decoded = bpe_codec.with_decoded_text(encoded, byte_vocabulary, ids="tokens")
    for row in decoded.collect():
        assert row["tokens"] == library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["decoded"] == (row["text"] or "")
    assert bpe_codec.with_decoded_text(bpe_codec.with_token_ids(nothing, byte_vocabulary), byte_vocabulary).count() == 0


def test_decoding_passes_over_unknown_ids(spark, byte_vocabulary):
    rows = spark.createDataFrame([([64, None, 10**6, -1, 65],), ([],), (None,)], "ids array<int>")
    assert [r["decoded"] for r in bpe_codec.with_decoded_text(rows, byte_vocabulary).collect()] == ["ab", "", ""]


def _tokens(text: str | None, byte_level: Tokenizer, byte_of: dict, pieces) -> tuple[list, list]:
    """Ids and bytes of both tokenizers' tokens; none if they don't spell the text."""
    if not text:
        return [], []
    named = byte_level.encode(" " + text, add_special_tokens=False)
    a = [(i, bytes(byte_of[c] for c in t)) for i, t in zip(named.ids, named.tokens)]
    b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode())
         for i in pieces.encode(text) for p in [pieces.id_to_piece(i)]]
    whole = (" " + text).encode()
    return (a, b) if b"".join(t for _, t in a) == whole == b"".join(t for _, t in b) else ([], [])


def test_alignment_equals_a_walk_over_both_token_lists(docs, nothing, byte_vocabulary, piece_model):
    from cohortlens.llm.token_counts import byte_characters
    library = Tokenizer.from_file(byte_vocabulary)
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=piece_model)
    wanted, count = {}, Counter()
    for i, text in enumerate(_texts()):
        a, b = _tokens(text, library, byte_characters(), pieces)
        spans = [np.cumsum([0, *(len(t) for _, t in side)]).tolist() for side in (a, b)]
        cuts = sorted(set(spans[0]) & set(spans[1]))
        groups = [[[side[k][0] for k in range(len(side)) if start <= ends[k] < stop] for side, ends in zip((a, b), spans)]
                  for start, stop in zip(cuts, cuts[1:])] if len(a) < 3_000 else None
        links, k = [], 0
        for m, (name, _) in enumerate(a):
            while spans[1][k + 1] <= spans[0][m]:
                k += 1
            for n in range(k, len(b)):
                if spans[1][n] >= spans[0][m + 1]:
                    break
                links.append((name, b[n][0]))
        count.update(links)
        wanted[i] = len(a), len(b), groups, links
    best = {}
    for (_, name), n in count.items():
        best[name] = max(n, best.get(name, 0))
    found = {r["doc_id"]: r for r in token_alignment.alignment_strength(docs, byte_vocabulary, piece_model).collect()}
    assert set(found) == set(wanted)
    for i, (n_a, n_b, groups, links) in wanted.items():
        row = found[i]
        assert (row["n_a"], row["n_b"], row["n_links"]) == (n_a, n_b, len(links))
        assert row["count_sum"] == sum(count[x] for x in links)
        assert row["n_best"] == sum(count[x] == best[x[1]] for x in links)
        if groups is not None:
            text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
            assert row["groups_sha256"] == (hashlib.sha256(text.encode()).hexdigest() if groups else "")
            assert row["n_groups"] == len(groups) and row["n_shared"] == sum(len(x) * len(y) for x, y in groups)
    assert token_alignment.alignment_strength(nothing, byte_vocabulary, piece_model).count() == 0


def test_sparse_product_equals_the_dense_one():
    draw = np.random.default_rng(3)
    for _ in range(20):
        left, right = draw.random((7, 9)) < 0.3, draw.random((9, 5)) < 0.3
        made = [token_alignment.Csr(np.append(0, np.cumsum(m.sum(1))), np.nonzero(m)[1]) for m in (left, right)]
        rows, columns = made[0].times(made[1])
        assert np.array_equal(np.stack([rows, columns]), np.stack(np.nonzero(left.astype(int) @ right)))
        back = made[0].transposed(9).transposed(7)
        assert np.array_equal(back.columns, made[0].columns) and np.array_equal(back.starts, made[0].starts)


def _features(text: str | None, longest: int) -> tuple[int, list[int]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 50
                        for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_hashing_every_sequence(spark, docs, longest):
    target = spark.createDataFrame([("the ing a",), (None,), ("bé The",)], "text string")
    rows = [_features(t, longest) for t in _texts()]
    s = Counter(b for _, f in rows for b in f)
    t = Counter(b for r in target.collect() for b in _features(r["text"], longest)[1])
    s_all, t_all = sum(s.values()) + 50, sum(t.values()) + 50
    gain = [math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all))) for b in range(50)]
    wanted = {}
    for i, (_, features) in enumerate(rows):
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in features)
        wanted[i] = len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
    fit = sorted((-wanted[i][2], i) for i, (n, _) in enumerate(rows) if n >= 10)
    rank = {i: k + 1 for k, (_, i) in enumerate(fit[:len(fit) * 30 // 100])}
    found = importance_sampling.resampled_documents(docs, target, longest, buckets=50, percent=30, least_words=10)
    assert len(rank) > 3 and {r[0]: tuple(r)[1:] for r in found.collect()} == {i: (*w, rank.get(i)) for i, w in wanted.items()}


def test_resampling_of_missing_ids_and_empty_tables(spark, docs, nothing):
    rows = spark.createDataFrame([(None, "word " * 30)] * 4 + [(3, "word " * 30)] * 6 + [(None, None)], "doc_id long, text string")
    found = importance_sampling.resampled_documents(rows, nothing, percent=50).collect()
    assert len(found) == 11 and sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3, 4, 5]
    assert importance_sampling.resampled_documents(nothing, docs).count() == 0


def test_crc_of_a_part_comes_from_two_prefixes():
    words = [os.urandom(n) for n in (1, 2, 7, 300, 70_000, 1)]
    words = [w.replace(b" ", b"_") for w in words]
    crcs, owner = importance_sampling.SequenceHashes(4)([words[:4], [], words[4:]])
    parts = [words[:4], words[4:]]
    wanted = [(zlib.crc32(b" ".join(p[i:i + n])), 2 * k) for n in range(1, 5) for k, p in enumerate(parts)
              for i in range(len(p) - n + 1)]
    assert list(zip(crcs.tolist(), owner.tolist())) == wanted
