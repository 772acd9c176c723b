"""Stages of the corpus pipeline on rows with repeated, shared and missing values.

All texts below are made up for the tests.
"""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, lang string"


def _text(name: str, n: int = 60) -> str:
    return " ".join(f"{name}{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(n))


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rows = [(1, _text("ka"), "a", "en")] * 3  # repeated rows
    rows += [(None, _text("lo"), "a", "en")] * 2 + [(None, _text("mi"), None, None)]
    rows += [(2, _text("su"), "a", "en"), (5, _text("su") + " end", "a", "en"), (5, _text("ter"), "b", "en")]  # a shared id
    rows += [(None, _text("wo"), "a", "en"), (9, _text("wo"), "b", "en"), (8, _text("wo") + " end", "a", None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert found.columns == docs.columns
    wanted = [rows[0], rows[3], rows[5], rows[6], rows[8], rows[11]]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(wanted, key=str)


def test_texts_with_letters_stay_whatever_their_label(spark):
    texts = [_text("ka"), _text("lo"), "É", "中", None, "", " \n", "12 34 !"]
    for labels in ([None], ["und"], ["und", "en"]):
        rows = [(i, t, "a", labels[i % len(labels)]) for i, t in enumerate(texts)]
        found = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, SCHEMA), "")
        assert sorted(map(tuple, found.collect()), key=str) == rows[:4]


def test_every_stage_keeps_columns_that_share_a_name_with_a_helper(spark, tmp_path):
    names = ["_lang", "found_lang", "lang_score", "_score", "_row", "row_key", "_time", "_id", "_source", "copies",
             "component_id", "size", "target", "chance", "_block", "keep", "n_tokens"]
    schema = f"{SCHEMA}, {', '.join(f'{n} string' for n in names)}"
    item = _text("exam", 40)
    texts = [_text(name, 80) for name in ("ka", "lo", "mi", "su", "ter", "wo", "ni", "pa")]
    rows = [(i, t, "a" if i % 2 else None, "en" if i < 4 else None, *(f"{n}{i}" for n in names)) for i, t in enumerate(texts)]
    rows += [(20, texts[0] + " end", "a", "en", *names), (21, item, "a", "en", *names), (22, None, "b", "en", *names)]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, sent = spark.createDataFrame(rows, schema), {r[0]: r for r in rows}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), name.replace(" ", "-"))
        assert docs.columns == schema.replace(",", "").replace(" string", "").replace(" long", "").split()
        for row in docs.collect():
            assert tuple(row)[4:] == sent[row["doc_id"]][4:] and row["lang"] == "en", name
    assert {r["doc_id"] for r in docs.collect()} <= set(range(8))
    placed = corpus_pipeline.shards(spark, docs, str(tmp_path)).collect()
    assert len(placed) == docs.count() > 8  # one and a half times the words


def test_all_stages_take_an_empty_table_and_texts_without_words(spark, tmp_path):
    spark.createDataFrame([(1, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for rows in ([], [(None, None, None, None), (1, "", "a", None), (2, " \n", "a", "en"), (3, "", None, None)]):
        spark.createDataFrame(rows, SCHEMA).write.mode("overwrite").parquet(f"{tmp_path}/documents.parquet")
        assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
        assert corpus_pipeline.weighted_mix(spark, spark.createDataFrame(rows, SCHEMA), "").count() == 0
