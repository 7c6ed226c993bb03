"""The stages of the corpus pipeline take effect and keep clean documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    # Made-up documents: each word of the vocabulary is one of three syllables long.
    text = lambda i: " ".join(f"{'abcdefgh'[(i * k) % 8]}{'aeiou'[(i + k) % 5]}lo{i * k % 97}" for k in range(1, 60))
    passage = " ".join(f"item{i}" for i in range(20))
    docs = [(i, text(i), "en", f"s{i % 3}", 0) for i in range(40)]
    docs += [(50, text(7), "en", "s1", 0), (51, None, "en", "s0", 0), (52, "12 34", None, None, 0), (53, passage + " " + text(90), "en", "s2", 0),
             (54, text(91) + " write to someone@example.com", "en", None, 0), (7, text(7), "en", "s1", 0)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    table = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES:
        table = stage(spark, table, str(tmp_path)).cache()
        kept.append(sorted(r.doc_id for r in table.collect()))
    clean = list(range(40))
    assert kept[0] == sorted([*clean, 7, 50, 53, 54])
    assert kept[1] == [*clean, 53, 54] and kept[2] == kept[3] == [*clean, 54]
    assert set(kept[4]) <= set(kept[3]) and table.columns == ["doc_id", "text", "lang", "source", "n_chars", "copies"]
    found = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(map(str, found.collect())) == sorted(map(str, table.collect()))
    assert not found.where("text LIKE '%someone@%'").count()


def test_rows_that_share_an_id_or_have_none_are_judged_alone(spark, tmp_path):
    # Made-up documents: random words, some with one id for several texts.
    words = lambda i: " ".join(f"w{random.Random(1000 * i + k).randrange(5000)}" for k in range(80))
    passage = " ".join(f"item{i}" for i in range(20))
    clean = [(None if i % 3 else 7, words(i)) for i in range(30)]
    copies = [(None, words(1)), (7, words(0)), (9, words(2))]
    rejected = [(None, None), (7, "12 34"), (None, passage + " " + words(90)), (7, passage + " " + words(91))]
    rows = [(i, t, "en", f"s{n % 3}", 0) for n, (i, t) in enumerate(clean + copies + rejected)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    table = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, str(tmp_path)).cache()
    assert sorted(r.text for r in table.collect()) == sorted(t for _, t in clean)
    assert table.where("doc_id = 9").count() == 1
    mixed = [r.text for r in corpus_pipeline.mix(spark, table, str(tmp_path)).collect()]
    assert len(mixed) == len(set(mixed)) > 15


def test_unlabelled_documents_are_kept(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "été", None), (3, "12 34", None), (4, None, None)],
                                 "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == [1, 2]


def test_empty_tables_long_texts_and_any_column_names(spark, tmp_path):
    # Made-up documents: random words, one text of a million characters.
    words = lambda i, n: " ".join(f"w{random.Random(1000 * i + k).randrange(50000)}" for k in range(n))
    schema = "doc_id long, text string, lang string, source string, _key int, copies int, _taken int, _rejected int, text_hash int"
    rows = [(i, words(i, 150_000 if i == 3 else 60), "en", "s", i, i, i, i, i) for i in range(12)]
    for name, some in (("empty", []), ("full", rows)):
        spark.createDataFrame(some, schema).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
    found = corpus_pipeline.run(spark, f"{tmp_path}/full")
    assert found.columns == ["doc_id", "text", "lang", "source", "_key", "_taken", "_rejected", "text_hash", "copies"]
    kept = {r.doc_id: r for r in found.collect()}
    assert len(kept) == 12 and all(r._key == r._taken == r._rejected == r.text_hash == i for i, r in kept.items())
    assert kept[3].text == words(3, 150_000)
