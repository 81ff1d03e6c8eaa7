"""Phrases whose words occur together more often than apart, mined by set operations.

Words are first counted one by one.  A relation then holds every occurrence of
a frequent phrase: its text, position and phrase, in order of position.  To
extend the phrases by a word, the relation is merged with itself where one
occurrence follows another by one position in the same piece of text, the
pairs are counted in groups, and only occurrences of frequent groups form the
next relation.  Each relation is a stored table.

Occurrences are dropped by a bit set of the frequent phrases, whose size is
bounded.  It may let others pass, which costs time but is harmless, as groups
are always counted in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField
from pyspark.sql.window import Window

from tillroll.llm.batches import add_columns, split_words, stored
from tillroll.llm.periodic_runs import combined

#: Characters that end a piece; no phrase spans two pieces.
PIECE_END = r"[.,;:!?\n\v\f\r]+"
UNDETERMINED = "und"
OCCURRENCES = "at array<int>, phrase array<long>"
#: Bits for each frequent phrase in the set that drops occurrences, and its largest size (128 MB).
BITS_EACH, MOST_BITS = 16, 1 << 30
#: Bytes of text, and occurrences, that a task works on at once; a longer text comes alone.
TEXT_BYTES, AT_ONCE = 1 << 22, 1 << 19


def portions(batches: Iterator[pa.RecordBatch], size: Callable[[pa.Array], pa.Array], most: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces, cut whenever ``size`` of the first column adds up to ``most``."""
    for batch in batches:
        total = np.cumsum(pc.fill_null(size(batch.column(0)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        starts = np.flatnonzero(np.diff(total // most, prepend=-1))
        for start, stop in zip(starts, np.append(starts[1:], batch.num_rows), strict=True):
            yield batch.slice(start, stop - start)


def hashes_of(values: pa.Array) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(v) for v in values.to_pylist()), np.uint64, len(values))


def words_of_pieces(texts: pa.Array, langs: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, pa.Array, pa.Array]:
    """Tokens of a batch: offsets per text, a code for each (language, word), and what the codes stand for.

    The ends of pieces are tokens too, with code -1.
    """
    marked = pc.replace_substring_regex(pc.fill_null(texts, ""), PIECE_END, " . ")
    offsets, codes, words = split_words(marked, lower=True)
    langs = pc.fill_null(langs, UNDETERMINED).dictionary_encode()
    lang = np.repeat(langs.indices.to_numpy(), np.diff(offsets))
    end = pc.index(words, pa.scalar(".", words.type)).as_py()
    pairs, own = np.unique(lang.astype(np.int64) * len(words) + codes, return_inverse=True)
    own[codes == end] = -1
    return offsets, own, pairs // max(1, len(words)), pairs % max(1, len(words)), langs.dictionary, words


def keys_of(lang: np.ndarray, word: np.ndarray, langs: pa.Array, words: pa.Array) -> np.ndarray:
    """A 64-bit key for each pair of language and word."""
    return combined(hashes_of(langs)[lang], hashes_of(words)[word]).view(np.int64)


def count_words(texts: DataFrame) -> DataFrame:
    """``phrase, lang, word, n`` for every word of every language, and all words together under a null word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, pc.binary_length, TEXT_BYTES):
            _, own, lang, word, langs, words = words_of_pieces(*batch.columns)
            n = np.bincount(own[own >= 0], minlength=len(lang))
            used = np.flatnonzero(n)
            keys = keys_of(lang[used], word[used], langs, words)
            whole = np.bincount(lang[used], n[used], len(langs)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.append(keys, np.zeros(len(langs), np.int64))), pa.concat_arrays([langs.take(pa.array(lang[used])), langs]),
                pa.concat_arrays([words.take(pa.array(word[used])), pa.nulls(len(langs), words.type)]), pa.array(np.append(n[used], whole))],
                names=["phrase", "lang", "word", "n"])

    return texts.mapInArrow(run, "phrase long, lang string, word string, n long").groupBy("phrase", "lang", "word").agg(F.sum("n").alias("n"))


def members(frequent: DataFrame, count: int) -> Broadcast[np.ndarray]:
    """A bit set of the phrases of a table with ``count`` rows."""
    bits = min(MOST_BITS, max(1 << 16, 1 << (BITS_EACH * count - 1).bit_length())) if count else 1 << 16
    slot = F.col("phrase").bitwiseAND(F.lit(bits - 1))
    filled = (frequent.groupBy(F.shiftright(slot, 6).alias("place"))
              .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int"))).alias("bits")).toArrow())
    held = np.zeros(bits // 64, np.int64)
    held[filled["place"].to_numpy()] = filled["bits"].to_numpy()
    return frequent.sparkSession.sparkContext.broadcast(held)


def contains(held: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    slot = phrases & (64 * len(held) - 1)
    return (held[slot >> 6] >> (slot & 63) & 1).astype(bool)


def relation(offsets: np.ndarray, kept: np.ndarray, at: np.ndarray, phrase: np.ndarray) -> pa.RecordBatch:
    """Occurrences where ``kept`` holds, one row per text."""
    ends = pa.array(np.concatenate([[0], np.cumsum(kept)])[offsets].astype(np.int32))
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, pa.array(at[kept].astype(np.int32))),
                                       pa.ListArray.from_arrays(ends, pa.array(phrase[kept]))], names=["at", "phrase"])


def word_occurrences(texts: DataFrame, frequent: Broadcast[np.ndarray]) -> DataFrame:
    """The relation of frequent words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, pc.binary_length, TEXT_BYTES):
            offsets, own, lang, word, langs, words = words_of_pieces(*batch.columns)
            keys = keys_of(lang, word, langs, words)
            kept = np.append(contains(frequent.value, keys), False)[own]
            at = np.arange(len(own)) - np.repeat(offsets[:-1], np.diff(offsets))
            yield relation(offsets, kept, at, np.append(keys, 0)[own])

    return texts.mapInArrow(run, OCCURRENCES)


def neighbours(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Merge a batch of the relation with itself: offsets, positions, and each two phrases one position apart."""
    at, phrase = (c.flatten().to_numpy() for c in batch.columns)
    offsets = batch.column(0).offsets.to_numpy().astype(np.int64)
    offsets = offsets - offsets[0]
    next_to = np.append(at[1:] == at[:-1] + 1, False)[:len(at)]
    # The last occurrence of a text has none after it, even if the next text goes on in step.
    next_to[offsets[1:][np.diff(offsets) > 0] - 1] = False
    first = np.flatnonzero(next_to)
    return np.searchsorted(first, offsets), at[first], phrase[first], phrase[np.minimum(first + 1, len(phrase) - 1)]


def joint_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return combined(first.view(np.uint64), second.view(np.uint64)).view(np.int64)


def count_neighbours(occurrences: DataFrame, least: int) -> DataFrame:
    """``phrase, first, second, n`` for phrases one word longer, from all pairs of neighbouring occurrences, if frequent."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, pc.list_value_length, AT_ONCE):
            _, _, first, second = neighbours(batch)
            _, at, n = np.unique(joint_keys(first, second), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (first[at], second[at], n)], names=["first", "second", "n"])

    pairs = occurrences.mapInArrow(run, "first long, second long, n long").groupBy("first", "second").agg(F.sum("n").alias("n"))
    key = lambda: lambda first, second: [joint_keys(first.to_numpy(), second.to_numpy())]
    return add_columns(pairs.where(F.col("n") >= least), ["first", "second"], [StructField("phrase", LongType())], key)


def extended(occurrences: DataFrame, frequent: Broadcast[np.ndarray]) -> DataFrame:
    """The relation of frequent phrases one word longer."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, pc.list_value_length, AT_ONCE):
            offsets, at, first, second = neighbours(batch)
            keys = joint_keys(first, second)
            yield relation(offsets, contains(frequent.value, keys), at, keys)

    return occurrences.mapInArrow(run, OCCURRENCES).where(F.size("at") > 1)


def frequent_phrases(texts: DataFrame, longest: int, least: int) -> tuple[DataFrame, list[DataFrame]]:
    """All words per language (``lang, n``), and the frequent phrases of 1, 2 ... ``longest`` words.

    Each table has ``phrase, first, second`` (the phrase without its last and
    without its first word), ``lang, text, last`` word, ``n``, and in ``heads``
    and ``tails`` the counts of its beginnings and endings, shortest first.
    """
    counts = stored(count_words(texts).where((F.col("n") >= least) | F.col("word").isNull()), "word-counts")
    none = F.lit(None).cast("long")
    single = counts.where("word IS NOT NULL").select(
        "phrase", none.alias("first"), none.alias("second"), "lang", F.col("word").alias("text"), F.col("word").alias("last"), "n",
        F.array("n").alias("heads"), F.array("n").alias("tails"))
    levels, occurrences = [single], None
    for _ in range(longest - 1):
        held = members(levels[-1], levels[-1].count())
        occurrences = stored(word_occurrences(texts, held) if occurrences is None else extended(occurrences, held), "occurrences")
        found = count_neighbours(occurrences, least)
        head = levels[-1].select(F.col("phrase").alias("first"), "lang", F.col("text").alias("_head"), "heads")
        tail = levels[-1].select(F.col("phrase").alias("second"), "last", "tails")
        levels.append(stored(found.join(head, "first").join(tail, "second").select(
            "phrase", "first", "second", "lang", F.concat_ws(" ", "_head", "last").alias("text"), "last", "n",
            F.concat("heads", F.array("n")).alias("heads"), F.concat("tails", F.array("n")).alias("tails")), "phrases"))
    return counts.where("word IS NULL").select("lang", "n"), levels


def weakest_cut(size: int) -> Column:
    """The cut with the lowest score, then the earliest: ``score, cut, l, r``."""
    def cut(k: int) -> Column:
        left, right = F.col("heads")[k - 1], F.col("tails")[size - k - 1]
        # Twice the phrase's count over those of its parts, in millionths, exactly.
        twice = F.col("n").cast("decimal(20,0)") * F.lit(2_000_000).cast("decimal(7,0)")
        score = F.call_function("div", twice, (left + right).cast("decimal(20,0)"))
        return F.struct(score.alias("score"), F.lit(k).alias("cut"), left.alias("l"), right.alias("r"))

    return F.array_min(F.array(*map(cut, range(1, size))))


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, top: int = 2000, covered: int = 80,
                 text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase occurs ``a`` times, at least ``least``.  Cut in two where that
    explains it best, its parts occur ``l`` and ``r`` times, and the score is
    2 a / (l + r) in millionths.  Phrases that lie inside a longer one in
    ``covered`` percent of cases are left out.  ``n`` counts the language's words.
    Only A-Z are lower-cased, and punctuation ends a piece.  Null texts have no
    words, and texts without a language count as ``und``.
    """
    texts = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    totals, levels = frequent_phrases(texts, longest, least)
    found = []
    for size, level in enumerate(levels[1:], start=2):
        if size < longest:
            # What covers a phrase with two more words also covers it with one more.
            inside = levels[size].select(F.explode(F.array("first", "second")).alias("phrase"), F.col("n").alias("longer"))
            level = level.join(inside.groupBy("phrase").agg(F.max("longer").alias("longer")), "phrase", "left").where(
                F.coalesce(F.col("longer").cast("decimal(20,0)") * 100 < F.col("n").cast("decimal(20,0)") * covered, F.lit(True)))
        found.append(level.select("lang", F.col("text").alias("phrase"), F.col("n").alias("a"), weakest_cut(size).alias("w")))
    every = found[0]
    for other in found[1:]:
        every = every.unionAll(other)
    order = Window.partitionBy("lang").orderBy(F.desc("w.score"), F.desc("a"), "phrase")
    ranked = every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "w.l", "w.r", "n", "w.score")
