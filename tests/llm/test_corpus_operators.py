"""Corpus operators against plain versions of the same rules, on small rows built here.

All names, numbers and texts below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import (chat_roles, curve_sharding, decontamination, language_id, personal_data,
                            repeated_passages, shingle_join, source_mixing, token_counts, vector_search)

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
# A column that clashes with a name used inside the operators stands beside the real ones.
SCHEMA = "doc_id long, text string, source string, lang string, component long"


def _sentence(draw: random.Random, n: int) -> str:
    return " ".join("".join(draw.choice(["ka", "lo", "mi", "ter", "su", "É", "n"]) for _ in range(draw.randint(1, 4)))
                    for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    draw = random.Random(11)
    base = [_sentence(draw, n) for n in (1, 3, 5, 60, 90, 200, 900)]
    texts = [None, "", " \n\t", "4 111", *base, *base[3:6]]
    for text in base[3:6] * 4:
        words = text.split()
        for _ in range(draw.randint(1, 3)):
            words[draw.randrange(len(words))] = "edited"
        texts.append(" ".join(words))
    texts += [base[0] + " " + base[4] + " end", "x" * 3000, "abc " * 900]
    return [(i * 3, t, draw.choice(["a", "b", None]), "en", 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _groups(rows) -> dict[int, tuple[int, int]]:
    sets = {}
    for doc_id, text, *_ in rows:
        words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {d: d for d in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = {d: low if x == high else x for d, x in label.items()}
    return {d: (len(s), label[d]) for d, s in sets.items()}


def test_near_duplicates_equal_all_pairs(docs, rows, nothing):
    found = shingle_join.near_duplicate_groups(docs).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == _groups(rows)
    assert shingle_join.near_duplicate_groups(nothing).count() == 0


def test_unclear_pairs_do_not_change_the_groups(docs, rows, monkeypatch):
    for clear in (0.0, 3.0):  # nothing seems clear; everything does, wrongly too
        monkeypatch.setattr(shingle_join, "CLEAR", clear)
        monkeypatch.setattr(shingle_join, "SMALL_COLUMN", 3)
        found = shingle_join.near_duplicate_groups(docs).collect()
        assert {r[0]: (r[1], r[2]) for r in found} == _groups(rows)


@pytest.mark.parametrize("keep_first", [False, True])
@pytest.mark.parametrize("many", [2000, 1])
def test_repeated_bytes_equal_a_count_of_all_windows(docs, rows, monkeypatch, keep_first, many):
    monkeypatch.setattr(repeated_passages, "MANY_STRETCHES", many)
    seen, first, wanted = Counter(), {}, {}
    raws = {d: (t or "").encode() for d, t, *_ in rows}
    for d, raw in sorted(raws.items()):
        for i in range(len(raw) - 199):
            seen[raw[i:i + 200]] += 1
            first.setdefault(raw[i:i + 200], (d, i))
    for d, raw in raws.items():
        gone = bytearray(len(raw))
        for i in range(len(raw) - 199):
            if seen[raw[i:i + 200]] > 1 and not (keep_first and first[raw[i:i + 200]] == (d, i)):
                gone[i:i + 200] = b"\1" * 200
        wanted[d] = len(raw), sum(gone), bytes(b for b, g in zip(raw, gone) if not g)
    found = repeated_passages.without_repeats(docs, keep_first=keep_first).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], bytes(r["kept"])) for r in found} == wanted


def test_repeated_bytes_of_no_documents(nothing):
    assert repeated_passages.without_repeats(nothing).count() == 0


def test_strict_personal_data_equals_plain_patterns(spark, nothing):
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind: str, value: str) -> bool:
        digits = re.sub("[^0-9]", "", value)
        luhn = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits)))
        return {"email": True, "ip": all(int(x) < 256 for x in value.split(".") if kind == "ip"),
                "card": 14 <= len(digits) <= 19 and luhn % 10 == 0, "phone": 10 <= len(digits) <= 15}[kind]

    draw = random.Random(5)  # invented fragments of addresses and test card numbers
    bits = ["4111 1111 1111 1111", "4", "1", "-", " ", ".", "@", "a.b", "c_d", "é", "😀", "10.0.", "255", "256", "+1 ", "(", ")", "x@y.z"]
    texts = [None, "", "7" * 20000, "a." * 9000, *("".join(draw.choices(bits, k=draw.randint(0, 25))) for _ in range(1500))]
    found = {r["doc_id"]: r for r in personal_data.personal_spans(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        spans = sorted((m.start(), k, m.end(), kind) for k, (kind, p) in enumerate(plain.items())
                       for m in re.finditer(p, text or "") if valid(kind, m[0]))
        assert found[i]["base_text"] == ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in spans)
    assert personal_data.personal_spans(nothing).count() == 0


def test_loose_personal_data_is_added_and_masked(spark):
    rows = [(i, f"write to user{i}@host{i}.example.com or call +1 (555) 555-01{i:02}") for i in range(30)]
    rows += [(90, "please call 555-555-0199 today"), (91, "the year 2019 had 365 days")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = personal_data.personal_spans(docs).join(docs, "doc_id")
    masked = {r[0]: r[1] for r in found.select("doc_id", personal_data.masked(found["text"], found["spans"])).collect()}
    assert masked[90] == "please call <phone> today" and masked[91] == rows[-1][1]
    assert masked[3] == "write to <email> or call <phone>"


def test_secrets_and_unusual_forms_are_added(spark):
    # Keys, addresses and numbers are made up for the test.
    key = "9f3c1b7e5a2d4c6f8e0b1a3d5c7e9f20"
    wanted = {
        f'set api_key = "{key}" here': f'set api_key = "<secret>" here',
        f"DB_PASSWORD: {key}": "DB_PASSWORD: <secret>",
        "login from server 2001:db8:0:0:1:0:0:1 failed": "login from server <ip> failed",
        "the host 2001:db8::1f answers": "the host <ip> answers",
        "call 0049 30 5550 1234 now": "call <phone> now",
        "mail jo [at] host [dot] org": "mail <email>",
        # Not personal: an ordinary value, a placeholder, a time, a word, a link and a plain sentence.
        **{text: text for text in (
            f"commit = {key}", "token = xxxxxxxxxxxxxxxxxxxxxxxx", "at 12:30:45 on 2024-01-01", "std::vector and a::b",
            "see https://host.example/path/to/page1", "token: the smallest unit of a text", "call 000-000-0000")},
    }
    rows = [(i, text) for i, text in enumerate(wanted)]
    rows += [(100 + i, f"write to u{i}@host.example.com or call +1 (555) 555-01{i:02}") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = personal_data.personal_spans(docs).join(docs, "doc_id").where("doc_id < 100")
    masked = {r[0]: r[1] for r in found.select("text", personal_data.masked(found["text"], found["spans"])).collect()}
    assert masked == wanted


def test_very_many_matches_in_one_text(spark):
    # Made-up addresses; the last match is a loose one inside no other.
    text = " ".join(f"u{i}@h.org, +1 555 555 {i % 10000:04}" for i in range(30000)) + " or call 555-555-0199"
    docs = spark.createDataFrame([(1, text), (2, "nothing here")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in personal_data.personal_spans(docs).collect()}
    assert [b["start"] for b in found[1]["base"]] == [m.start() for m in re.finditer(r"u\d+@|\+1", text)]
    assert set(found[1]["base"]) <= set(found[1]["spans"]) and found[2]["spans"] == []


def test_long_vectors_are_scored_exactly(spark):
    draw = np.random.default_rng(3)
    vectors = [[float(round(x)) for x in v] for v in draw.normal(size=(400, 5)) * np.repeat([1, 1e3, 1e6, 3e7], 100)[:, None]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = vector_search.top_inner_products(table, F.col("vec_id") % 20 == 0, k=9, scale=8.0).collect()
    whole = [[8 * int(x) for x in v] for v in vectors]
    wanted = []
    for q in range(0, 400, 20):
        ranked = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in enumerate(whole) if i != q)[:9]
        wanted += [(q, n + 1, i, -s) for n, (s, i) in enumerate(ranked)]
    assert sorted(map(tuple, found)) == sorted(wanted)


def test_top_scores_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = [v.tolist() for v in draw.normal(size=(300, 6)).astype(np.float32)]
    rows = [*enumerate(vectors), *((300 + i, vectors[0]) for i in range(40)),  # ties
            (900, None), (920, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (940, [float("nan")] * 6), (960, [float("inf")] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_search.top_inner_products(table, F.col("vec_id") % 20 == 0, k=7).collect()
    good = {i: np.floor(64 * np.array(v)) for i, v in rows if i < 900}
    wanted = []
    for q in (i for i in good if i % 20 == 0):
        ranked = sorted((-int(good[q] @ v), i) for i, v in good.items() if i != q)[:7]
        wanted += [(q, n + 1, i, -s) for n, (s, i) in enumerate(ranked)]
    assert sorted(map(tuple, found)) == sorted(wanted)
    assert vector_search.top_inner_products(table.where("vec_id >= 900"), F.col("vec_id") > 0).count() == 0


def test_token_counts_equal_the_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    draw = random.Random(2)
    bits = ["a", "the", " ", "  ", "\n", "'", "'s", "'re", "1", "!", "é", "中", "　", "<|endoftext|>", "😀", "ing", "\0"]
    texts = ["".join(draw.choices(bits, k=draw.randint(0, 40))) for _ in range(3000)] + ["", None, "=-" * 4000, "b" * 9000]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    found = token_counts.with_token_counts(spark.createDataFrame(rows, "doc_id long, text string, n_tokens string"), path)
    wanted = tokenizers.Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert {r["doc_id"]: r["n_tokens"] for r in found.collect()} == {i: len(e.ids) for i, e in enumerate(wanted)}


def test_benchmark_items_are_found_whole_and_edited(spark, nothing):
    draw = random.Random(8)
    items = [(i, f"{_sentence(draw, 20)}. {_sentence(draw, n)}.") for i, n in enumerate([1, 6, 9])] + [(9, None), (10, " ")]
    clean = _sentence(draw, 500)
    edited = items[1][1].upper().replace(" ", ", ", 3)
    docs = spark.createDataFrame([(0, f"{clean} {items[0][1]} {clean}"), (1, clean), (2, edited), (3, None), (4, ""),
                                  (5, items[2][1].split(".")[0])], "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.contaminated_passages(docs, bench).collect()}
    assert found == {(0, 0), (2, 1)}  # the last document has a question without its answer
    assert {r[0] for r in decontamination.clean_documents(docs, bench).collect()} == {1, 3, 4, 5}
    assert decontamination.clean_documents(nothing, bench).count() == 0


def test_nearly_whole_benchmark_items_are_found_without_their_last_words(spark):
    draw = random.Random(12)
    items = [(n, f"{_sentence(draw, 40)}. {_sentence(draw, n)}.") for n in (1, 2, 3, 4)]
    around = _sentence(draw, 200)
    cut = [(n, f"{around} {text.rsplit(' ', 1)[0]}") for n, text in items]
    changed = [(10 + n, f"{text.rsplit(' ', n)[0]} other {around}") for n, text in items]
    partly = [(20 + n, f"{around} {' '.join(text.split()[:26])}") for n, text in items]  # too little of the item
    docs = spark.createDataFrame(cut + changed + partly, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.contaminated_passages(docs, bench).collect()}
    assert found == {(k + n, n) for n, _ in items for k in (0, 10)}
    assert {r[0] for r in decontamination.clean_documents(docs, bench).collect()} == {d for d, _ in partly}


def test_matches_do_not_depend_on_other_items(spark, monkeypatch):
    draw = random.Random(21)
    short, long = _sentence(draw, 12), _sentence(draw, 3000)
    words, noise = short.split(), _sentence(draw, 600).split()
    pairs = [" ".join(words[i:i + 2]) for i in range(0, 12, 2)] + [" ".join(words[i:i + 2]) for i in range(1, 11, 2)]
    scattered = " ".join(" ".join([*noise[40 * i:40 * i + 40], pair]) for i, pair in enumerate([*pairs, ""]))
    docs = spark.createDataFrame([(1, scattered), (2, f"{scattered} {short}"), (3, f"{scattered} {long}")], "doc_id long, text string")
    items = [(1, short), *((i, _sentence(draw, 15)) for i in range(10, 40)), (2, long)]

    def found(some: list) -> dict:
        table = spark.createDataFrame(some, "item_id long, text string")
        return {(r["doc_id"], r["item_id"]): r["word"] for r in decontamination.contaminated_passages(docs, table).collect()}

    place = len(scattered.split())
    assert found(items[:-1]) == {(2, 1): place}
    whole = found(items)
    assert set(whole) == {(2, 1), (3, 2)} and whole[2, 1] == place
    monkeypatch.setattr(decontamination, "ITEM_BYTES_AT_ONCE", 6000)
    assert found(items) == whole


def test_figures_of_parts_are_those_of_the_whole_benchmark(spark, monkeypatch):
    draw = random.Random(22)
    texts = [" ".join(draw.choices("abcdef", k=14)) for _ in range(60)]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    weights = decontamination.ItemIndex(list(range(60)), texts).weights
    monkeypatch.setattr(decontamination, "ITEM_BYTES_AT_ONCE", 400)
    seen = 0
    for ids, part, figures in decontamination._item_parts(items):
        for i, own in zip(ids, decontamination.ItemIndex(ids, part, figures).weights):
            assert own == pytest.approx(weights[i])
            seen += 1
    assert seen == 60


def test_wand_equals_scoring_every_item():
    draw = random.Random(4)
    texts = [" ".join(draw.choices("abcdefgh", k=12)) for _ in range(150)]
    index = decontamination.ItemIndex(list(range(150)), texts)
    for _ in range(50):
        query = draw.sample(index.terms.tolist(), 30)
        scores = Counter()
        for term in query:
            for item, score in index.postings[term]:
                scores[item] += score
        assert {i for i, _ in index.search(query, 0.5)} == {i for i, s in scores.items() if s >= 0.5}


def test_sources_reach_their_targets(spark, nothing):
    draw = random.Random(6)
    rows = [(i, s, draw.randint(0, 400)) for i, s in enumerate(["a"] * 500 + ["b"] * 300 + ["c"] * 40 + [None] * 200)]
    mix = source_mixing.balanced_copies(spark.createDataFrame(rows, "doc_id long, source string, size long"), block=64).collect()
    size, taken, target = Counter(), Counter(), {}
    for r in mix:
        size[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]] = r["target"]
    assert len(mix) == len(rows) and max(r["copies"] for r in mix) <= 2
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    open_ = {s: target[s] / w for s, w in zip(["a", "b", "c", None], [5, 2, 1, 5]) if target[s] < 2 * size[s] - 1}
    assert max(open_.values()) == pytest.approx(min(open_.values()))
    assert all(abs(taken[s] - target[s]) < 0.01 * target[s] + 50 for s in target)
    assert source_mixing.mixed_documents(nothing).count() == 0


def test_languages_of_held_out_and_mixed_texts(spark, nothing):
    draw = random.Random(9)
    sound = {"xa": ["ka", "lo", "mi"], "xb": ["the", "ing", "wh"], "xc": ["ê", "oi", "eau"]}
    say = lambda lang, n: " ".join("".join(draw.choices(sound[lang], k=3)) for _ in range(n))
    rows = [(i, say(lang, draw.randint(5, 300)), lang) for i, lang in enumerate(list(sound) * 60)]
    model = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = [(i, say(lang, 40), lang) for i, lang in enumerate(list(sound) * 20)]
    tests += [(100, None, "und"), (101, "12 34 !", "und"), (102, "", "und"), (103, say("xa", 400) + " " + say("xc", 100), "xa")]
    found = language_id.with_language(spark.createDataFrame(tests, "doc_id long, text string, score string"), model).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {i: lang for i, _, lang in tests}
    assert next(r["score"] for r in found if r["doc_id"] == 103) == pytest.approx(0.8, abs=0.05)
    assert language_id.with_language(nothing, language_id.fit(nothing)).count() == 0


def test_every_language_that_occurs_is_learned(spark):
    draw = random.Random(13)
    sound = {f"x{i:03}": [f"{chr(97 + i % 26)}{chr(97 + i // 26)}{c}" for c in "aeiou"] for i in range(110)}
    say = lambda lang: " ".join("".join(draw.choices(sound[lang], k=2)) for _ in range(6))
    rows = [(i, say(lang), lang) for i, lang in enumerate([*list(sound) * 6, *list(sound)[:100]])]
    model = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = [(i, say(lang)) for i, lang in enumerate(sound)]
    found = language_id.with_language(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == dict(enumerate(sound))


@pytest.mark.parametrize("few", [16, 1])
def test_forward_backward_equals_all_labellings(monkeypatch, few):
    monkeypatch.setattr(language_id, "FEW_LABELS", few)
    monkeypatch.setattr(language_id, "LANE", 3)  # several lanes in one text
    draw = np.random.default_rng(0)
    scores, move = draw.normal(size=(7, 2)), draw.normal(size=(2, 2))
    found, _ = language_id.word_probabilities(scores, np.zeros(7, int), move)
    total = np.zeros((7, 2))
    for path in itertools.product((0, 1), repeat=7):
        weight = np.exp(sum(scores[i, y] for i, y in enumerate(path)) + sum(move[a, b] for a, b in zip(path, path[1:])))
        weight *= np.exp(move[:, path[0]]).sum()
        total[range(7), path] += weight
    assert found == pytest.approx(total / total.sum(1, keepdims=True))


def test_shards_are_even_and_keep_copies_together(spark, nothing):
    draw = random.Random(3)
    rows = [(i, "w" * draw.randint(0, 900) if i % 7 else None, draw.choice(["a", "b", None]), "en") for i in range(4000)]
    rows += [(5000 + i, "copied text", "a", "en") for i in range(9)]
    found = curve_sharding.hilbert_shards(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string"), 4).collect()
    load, slots = Counter(), {}
    for r in found:
        load[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert max(load.values()) < 1.1 * min(load.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(found) == len(rows)
    assert len({r["shard"] for r in found if r["doc_id"] >= 5000}) == 1
    assert curve_sharding.hilbert_shards(nothing).count() == 0


def test_hilbert_curve_moves_one_cell_at_a_time():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    index = curve_sharding.hilbert_index(cells, 3)
    path = cells[np.argsort(index)]
    assert sorted(index) == list(range(512)) and (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_chat_repair_costs_least_across_parts(spark):
    draw = random.Random(2)
    roles = ["user", "assistant", "system", "tool", "Human", "odd", None]
    rows = [(7 if i < 400 else i // 4, i, draw.choice(roles), f"t{i}") for i in range(900)]
    rows += [(None, 1, "assistant", "alone"), (None, 2, "user", None), rows[5], (800, None, "user", "<|end|>")]
    found = sorted(chat_roles.repaired_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect(),
                   key=lambda r: r["position"])
    assert len(found) == len(rows) and sum(r["action"] == "repeat" for r in found) == 1
    for conv in {r["conv_id"] for r in found} - {None}:
        turns = [r for r in found if r["conv_id"] == conv]
        numbers = [chat_roles.role_number(r["role"]) for r in turns if r["action"] != "repeat"]
        assert sum(r["cost"] for r in turns) == chat_roles.best_path(numbers, chat_roles.START, None)[1]
        chat = re.findall(r"<\|(\w+)\|>", "".join(r["rendered"] for r in turns))
        walk = [chat_roles.START, *(chat_roles.ROLES.index(r) for r in chat if r != "end")]
        assert set(zip(walk, walk[1:])) <= chat_roles.LEGAL and walk[-1] in chat_roles.ENDS


def test_best_path_equals_all_labellings():
    draw = random.Random(1)
    for _ in range(100):
        turns = [draw.randint(-1, 3) for _ in range(draw.randint(1, 5))]
        cost = lambda path: sum(int(chat_roles._TURNS[r][a, b]) for r, a, b in zip(turns, (chat_roles.START, *path), path))
        wanted = min(cost(p) for p in itertools.product(range(4), repeat=len(turns)) if p[-1] in chat_roles.ENDS)
        assert chat_roles.best_path(turns, chat_roles.START, None)[1] == wanted


def test_digest_of_kept_bytes_is_stable(docs):
    one, two = (sorted((r["doc_id"], hashlib.sha256(bytes(r["kept"])).hexdigest()) for r in
                       repeated_passages.without_repeats(d).collect()) for d in (docs, docs.repartition(7)))
    assert one == two
