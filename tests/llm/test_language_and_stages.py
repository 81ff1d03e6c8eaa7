"""Languages known only from short texts, and each stage of the corpus pipeline on odd rows.

All texts here are made up for the tests.
"""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm import language

WORDS = {"en": "the river was calm and they walked along its banks until evening came with a light wind".split(),
         "de": "der fluss war ruhig und sie gingen an seinem ufer entlang bis der abend mit leichtem wind kam".split()}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def text(lang: str, seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS[lang]) + pick.choice(["", "", "", ",", "."]) for _ in range(words))


def rows(lang_known: bool = True):
    made = [(i, text(lang, i, 12 if lang == "de" else 400), lang) for i in range(60) for lang in [("en", "de")[i % 2]]]
    made += [(100, None, "en"), (101, "", None), (102, "12 34", "en"), (103, made[0][1], "en"), (103, made[0][1], "en"),
             (104, text("en", 5, 60_000), None), (105, "Write to ann@example.org. " + text("en", 6, 90), "en")]
    return [(i, t, lang if lang_known else None, None, None if t is None else len(t)) for i, t, lang in made]


def test_a_language_with_short_texts_only_is_learnt(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    learned = language.learn_dictionaries(docs, F.lit(True), dictionary_bytes=4000)
    assert sorted(learned) == ["de", "en"] and len(learned["en"]) > 3000
    fresh = spark.createDataFrame([(text(lang, 900 + i, 30), lang) for i in range(20) for lang in WORDS], "text string, lang string")
    assert language.identify(fresh, learned).where("lang_pred <> lang").count() == 0


def test_even_share():
    assert language.even_share([10, 100, 1000], 300) == 190
    assert language.even_share([10, 20], 300) == 20 and language.even_share([], 5) == 1 and language.even_share([50] * 4, 100) == 25


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_clean_documents(spark, name, stage):
    docs = spark.createDataFrame(rows(), SCHEMA).repartition(3)
    got = stage(spark, docs, "")
    assert got.columns == docs.columns
    kept = {r.doc_id: r.text for r in got.collect()}
    clean = {i: t for i, t, *_ in rows() if i < 60 and (name != "repeats" or i % 2)}
    assert clean.items() <= kept.items() or name in ("near_duplicates", "repeats") and len(kept) > 30
    if name == "language":
        assert not {100, 101, 102} & set(kept) and {103, 104, 105} <= set(kept)
    if name == "near_duplicates":
        assert 0 in kept and 103 not in kept
    if name == "personal_data":
        assert kept[105].startswith("Write to <email>. ")
    assert stage(spark, docs.limit(0), "").count() == 0


def test_unlabelled_documents_stay(spark):
    docs = spark.createDataFrame(rows(lang_known=False), SCHEMA)
    assert corpus_pipeline.known_language(spark, docs, "").count() == docs.count()


def test_packing_holds_every_token_once(spark):
    packed = corpus_pipeline.packed(spark, spark.createDataFrame(rows(), SCHEMA), "")
    spans = packed.groupBy("sequence_id").agg(F.sum("length").alias("used"), F.max(F.col("offset") + F.col("length")).alias("last"))
    assert spans.where("used <> last or used > 4096").count() == 0
    assert packed.select("doc_id").distinct().count() == len({r[0] for r in rows()})
