"""The operators of this subpackage applied to a folder of tables.

Each function takes the session and the folder, and returns one result with
compact columns: counts and checksums in place of long texts and token lists.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, collocations, language, language_model, neighbours, packing, periodic_runs, personal_data, pieces, quality, repeats, secret_scan, simhash
from tillroll.sources.storage import new_run_dir

#: The vocabulary's file name below TOKENIZER_DIR, and the id that ends a document.
WORD_VOCABULARY, DOCUMENT_END = "word_bpe_49k.json", 1
PIECE_MODEL = "piece_bpe_32k.model"


def documents(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet").select(*columns or "*")


def vocabulary(name: str = WORD_VOCABULARY) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int) -> Column:
    """A document's part, 0 to ``parts`` - 1, by the checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def repeated_strings(spark: SparkSession, tables: str) -> DataFrame:
    """What removing strings of 100 bytes that also start earlier takes from and leaves of every document."""
    cut = repeats.remove_repeats(documents(spark, tables, "doc_id", "text"))
    taken = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                      taken.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def language_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document; a quarter of them is held out from learning."""
    docs = documents(spark, tables, "doc_id", "text", "lang")
    learned = language.learn_dictionaries(docs, fold(4) != 2)
    return language.identify(docs.drop("lang"), learned).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "accepted")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash of every document and the smallest id of its group, linked at 3 differing bits or fewer."""
    found = simhash.group_near_duplicates(documents(spark, tables, "doc_id", "text"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 2,048 tokens."""
    return bpe.count_tokens(documents(spark, tables, "doc_id", "text"), vocabulary()).drop("text")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in training sequences of 4,096 tokens, with a checksum of its ids."""
    packed = packing.pack(documents(spark, tables, "doc_id", "text"), vocabulary(), DOCUMENT_END)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data and credentials of every document: counts, and spans as ``kind:start:end``."""
    docs = documents(spark, tables, "doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.train(docs)).select("doc_id", "spans")
    kinds = personal_data.KINDS[:4]
    names = F.array(*map(F.lit, personal_data.KINDS))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    counts = [quality.times(F.col("spans.kind"), i).cast("long").alias(f"n_{k}") for i, k in enumerate(kinds)]
    base = joined(F.filter("spans", lambda s: s["kind"] < len(kinds)))
    return found.select("doc_id", *counts, F.sha2(base.cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one, by cosine."""
    rows = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding")
    return neighbours.nearest(rows, F.coalesce(F.col("vec_id") % 50 == 0, F.lit(False)))


def piece_encoding(spark: SparkSession, tables: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to the same text."""
    path = vocabulary(PIECE_MODEL)
    found = pieces.decode_pieces(pieces.encode_pieces(documents(spark, tables, "doc_id", "text"), path), path)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return found.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids", same.alias("round_trip"))


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """log10 probability of every document; a fifth of them is held out from the model."""
    docs = documents(spark, tables, "doc_id", "text")
    return language_model.score(docs, fold(5) != 1, [F.col("doc_id"), (fold(5) == 1).alias("held_out")])


def text_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Words, symbols and repeats of every document, and whether its make-up is that of its language."""
    return quality.judge(documents(spark, tables, "doc_id", "text", "lang")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "character_distance", "word_distance")


def secret_spans(spark: SparkSession, tables: str, ledger: str | None = None) -> DataFrame:
    """Secrets of every document: counts, and spans as ``kind:start:end``; ``ledger`` holds what earlier runs have scanned."""
    docs = documents(spark, tables, "doc_id", "text")
    found = secret_scan.find_secrets(docs, ledger or new_run_dir(spark, "secret-ledger"))
    kinds = [rule.kind for rule in secret_scan.RULES]
    names = F.array(*map(F.lit, kinds))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    counts = [quality.times(F.col("secrets.kind"), i).cast("long").alias(f"n_{k}") for i, k in enumerate(kinds[:3])]
    base = joined(F.filter("secrets", lambda s: s["kind"] < 3))
    return found.select("doc_id", *counts, F.sha2(base.cast("binary"), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def run_summary(docs: DataFrame) -> DataFrame:
    """Periodic runs of every text: their number, the one with most repetitions, and checksums of all and of what collapsing leaves."""
    found = periodic_runs.collapse_runs(docs)
    # Most repetitions first, then the smaller start and period.
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("repeats"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    listed = F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")
    return found.withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("most.start")).alias("start"), F.col("most.length").alias("length"),
        (-F.col("most.period")).alias("period"), F.expr("1000 * most.length div -most.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def phrases_of_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(documents(spark, tables, "text", "lang"))
