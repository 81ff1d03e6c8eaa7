"""Training sequences from raw documents: filter, deduplicate, mask and pack.

``STAGES`` lists the steps in order.  Each takes (session, documents, tables
folder) and returns the documents it keeps, with the columns it was given; the
last returns packed pieces.  ``run`` writes what each step returns and hands
the stored rows to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import language, packing, personal_data, repeats, simhash
from tillroll.llm.batches import stored
from tillroll.llm.queries import DOCUMENT_END, documents, vocabulary


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose language is clear; texts without a letter and undecided ones go.

    Languages are learnt from the documents' own labels.  Without any label no
    language can be told, and all documents stay.
    """
    learned = language.learn_dictionaries(docs, F.lit(True))
    if not learned:
        return docs
    return language.identify(docs, learned).where("accepted").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Repeated rows with the kept id leave one row.  Documents without an id are
    in no group and stay.
    """
    groups = simhash.group_near_duplicates(docs)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id IS NULL")).select(docs.columns)


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with another text, and its length where they have one."""
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else changed


def without_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Texts without strings of 100 bytes that occur earlier; documents of which nothing is left go."""
    cut = repeats.remove_repeats(docs, whole_characters=True).where("length(kept) > 0")
    return with_text(cut, F.col("kept").cast("string")).select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Texts with personal data and credentials replaced by their kind, such as <email>."""
    found = personal_data.find_personal_data(docs, personal_data.train(docs))
    return with_text(found, personal_data.mask(F.col("text"), F.col("spans"))).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Every document's token ids and place in training sequences of 4,096 tokens."""
    return packing.pack(docs, vocabulary(), DOCUMENT_END)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("repeats", without_repeats),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = documents(spark, tables)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, tables)
