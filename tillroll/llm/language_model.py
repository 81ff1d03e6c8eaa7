"""Word-pair language model in compact tries, and the probability of whole texts under it.

The probability of a word after another is ``(pair + PRIOR * alone) / (context +
PRIOR)``: how often the learning texts have the pair and its first word, and the
word's add-half share of all their tokens.  After any word these sum to one.

Pairs of two frequent words are counted first.  Their trie is bounded by the
number of frequent words, so every task holds it.  All other pairs travel once,
to the part of a word in them that isn't frequent, so no part gets crowded.  A
part holds every occurrence of its pairs: it counts them into a trie of its own
and scores them there, so no table of pairs is stored and none is left out.
Pairs travel packed, many in a row, with 32 bits for the context of a rare word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import split_words, stored, sums

#: Stand for the end and the start of a text among word hashes.
END, START = 0, 1
#: So many imagined words after every word, shared out as words are in all texts.
PRIOR = 100.0
#: Tokens whose pairs one part may hold, and the fewest parts.
PART_TOKENS, FEWEST_PARTS = 2_000_000, 32
#: Texts whose pairs a task holds at a time.
TEXTS_AT_ONCE = 1000


class MonotoneSequence:
    """Elias-Fano code of a rising sequence: low bits packed side by side, high bits as gaps in a bit string.

    All parts are flat arrays, so they may be views of a mapped file.
    """

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        top = int(values[-1]) if self.size else 0
        self.width = max(0, int(np.log2(max(1, top / max(1, self.size)))))
        bits = np.empty((self.size, self.width), np.uint8)
        for i in range(self.width):
            bits[:, i] = values >> i & 1
        self.low = np.concatenate([np.packbits(bits.ravel(), bitorder="little"), np.zeros(8, np.uint8)])
        marks = np.zeros((self.size + (top >> self.width) + 64) // 64 * 64, np.uint8)
        marks[(values >> self.width) + np.arange(self.size)] = 1
        self.high = np.packbits(marks, bitorder="little").view("<u8")
        self.ones = np.concatenate([[0], np.cumsum(np.bitwise_count(self.high), dtype=np.int64)]).astype(np.uint32)

    def low_bits(self, at: np.ndarray) -> np.ndarray:
        place = at * self.width
        found = np.zeros(len(at), np.int64)
        for i in range(7):
            found |= self.low[np.minimum((place >> 3) + i, len(self.low) - 1)].astype(np.int64) << 8 * i
        return found >> (place & 7) & (1 << self.width) - 1

    def select(self, rank: np.ndarray, ones: bool) -> np.ndarray:
        """Place of the one (or zero) number ``rank`` in the high bits."""
        before = self.ones.astype(np.int64) if ones else 64 * np.arange(len(self.ones)) - self.ones
        word = np.minimum(np.searchsorted(before, rank, side="right") - 1, len(self.high) - 1)
        rest, bits, place = rank - before[word], self.high[word] if ones else ~self.high[word], word * 64
        for half in (32, 16, 8, 4, 2, 1):  # halve the word until one bit is left
            lower = np.bitwise_count(bits & np.uint64((1 << half) - 1)).astype(np.int64)
            up = rest >= lower
            rest, place = rest - lower * up, place + half * up
            bits = np.where(up, bits >> np.uint64(half), bits)
        return place

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        return (self.select(at, True) - at) << self.width | self.low_bits(at)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Place of each value, or -1."""
        high, found = values >> self.width, np.full(len(values), -1)
        start = np.where(high > 0, self.select(np.maximum(high - 1, 0), False) - high + 1, 0)
        stop = self.select(high, False) - high
        start, stop = np.minimum(start, self.size), np.minimum(stop, self.size)
        open_ = np.flatnonzero(start < stop)
        while len(open_):
            hit = self.low_bits(start[open_]) == (values[open_] & (1 << self.width) - 1)
            found[open_[hit]] = start[open_[hit]]
            open_ = open_[~hit]
            start[open_] += 1
            open_ = open_[start[open_] < stop[open_]]
        return found


def places(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The place of each hash among the sorted ``words``, or -1."""
    if not len(words):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    return np.where(words[at] == hashes, at, -1)


class PairTrie:
    """Counts of pairs of numbers: pointers to each context's successors, and these relative to their context.

    A count is kept as a logarithm of 16 bits, within 0.04 % of its value.
    """

    def __init__(self, pairs: np.ndarray, counts: np.ndarray, contexts: int, size: int):
        """``pairs`` are ``context * size + successor``, rising; contexts lie below ``contexts``."""
        first, second = pairs // max(1, size), pairs % max(1, size)
        begin = np.searchsorted(first, np.arange(contexts + 1))
        # Each context's successors go on from where those of the context before ended.
        last = np.where(np.diff(begin) > 0, second[np.maximum(begin[1:] - 1, 0)] + 1 if len(second) else 0, 0)
        self.offsets = np.concatenate([[0], np.cumsum(last)])
        self.pointers, self.successors = MonotoneSequence(begin), MonotoneSequence(second + self.offsets[first])
        self.codes = np.rint(1024 * np.log2(counts)).astype(np.uint16)

    def counts(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """How often ``second`` follows ``first``."""
        if not len(self.codes):
            return np.zeros(len(first))
        place = self.successors.find(second + self.offsets[first])
        inside = (place >= self.pointers[first]) & (place < self.pointers[first + 1])
        return np.where(inside, np.exp2(self.codes[place] / 1024), 0.0)


@dataclass
class FrequentWords:
    """Counts of all tokens, and of the most frequent words and their pairs.

    The ids after those of the words are the end and the start of a text.
    """

    words: np.ndarray  # sorted hashes
    counts: np.ndarray
    tokens: int
    distinct: int
    pairs: PairTrie | None = None

    def alone(self, counts: np.ndarray) -> np.ndarray:
        """log10 probability of words with these counts, whatever precedes them."""
        return np.log10(counts + 0.5) - np.log10(self.tokens + 0.5 * (self.distinct + 1))

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """Ids of word hashes, or -1."""
        found = places(self.words, hashes)
        found[hashes == END], found[hashes == START] = len(self.words), len(self.words) + 1
        return found


def word_hashes(words: pa.Array) -> np.ndarray:
    return np.fromiter((max(xxhash.xxh64_intdigest(w), START + 1) for w in words.to_pylist()), np.uint64, len(words)).view(np.int64)


def with_ends(ids: np.ndarray, offsets: np.ndarray, end: int, start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens with the end of each text, the token before each, and the new offsets."""
    tokens = np.insert(ids, offsets[1:], end)
    offsets = offsets + np.arange(len(offsets))
    before = np.concatenate([[start], tokens[:-1]])
    before[offsets[:-1]] = start
    return tokens, before, offsets


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n, uses`` for the hash of every word and the end of a text: its count in the learning texts and in all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, codes, words = split_words(batch["text"], lower=True)
            learns = batch["learns"].to_numpy(zero_copy_only=False)
            n = np.bincount(codes[np.repeat(learns, np.diff(offsets))], minlength=len(words))
            uses = np.bincount(codes, minlength=len(words))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                np.append(word_hashes(words), END), np.append(n, learns.sum()), np.append(uses, len(learns)))], names=["word", "n", "uses"])

    return texts.mapInArrow(run, "word long, n long, uses long").where("uses > 0").groupBy("word").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))


def few_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, TEXTS_AT_ONCE))


def count_frequent_pairs(texts: DataFrame, known: FrequentWords) -> DataFrame:
    """``pair, n`` for neighbouring frequent words in ``texts``; each task sends a pair once."""
    size = len(known.words) + 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for batch in few_texts(batches):
            offsets, codes, words = split_words(batch["text"], lower=True)
            second, first, _ = with_ends(known.ids(word_hashes(words))[codes], offsets, size - 2, size - 1)
            total += np.bincount((first * size + second)[(first >= 0) & (second >= 0)], minlength=size * size)
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total[pairs])], names=["pair", "n"])

    return texts.mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def learn_frequent(texts: DataFrame, common: int) -> FrequentWords:
    """The ``common`` words with most uses in ``texts``, and all their pairs in the learning ones."""
    counts = stored(count_words(texts), "word-counts")
    number = lambda c: F.coalesce(F.sum(c), F.lit(0))
    tokens, distinct, ends = counts.agg(number("n"), F.count_if(F.col("n") > 0), number(F.when(F.col("word") == END, F.col("n")))).first()
    top = counts.where(F.col("word") != END).orderBy(F.desc("uses"), "word").limit(common).toArrow().sort_by("word")
    words, n = (top[c].to_numpy().astype(np.int64) for c in ("word", "n"))
    # As many texts start as end.
    known = FrequentWords(words, np.append(n, [ends, ends]), tokens, distinct)
    pairs = count_frequent_pairs(texts.where("learns"), known).toArrow().sort_by("pair")
    size = len(words) + 2
    known.pairs = PairTrie(pairs["pair"].to_numpy(), pairs["n"].to_numpy(), size, size)
    return known


def packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of ``values`` between each two of ``bounds``."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def score_pairs(known: FrequentWords, ahead: bool, word: np.ndarray, other: np.ndarray, learns: np.ndarray) -> tuple[np.ndarray, ...]:
    """What each pair adds to the known words and both scores of its text.

    All occurrences of each ``word`` are given, which isn't frequent.  It comes
    second if ``ahead``, and ``other`` is the context.  Else it comes first, and
    ``other`` is the id of a frequent word.
    """
    words, w = np.unique(word, return_inverse=True)
    others, o = np.unique(other, return_inverse=True)
    first, second, contexts, size = (o, w, len(others), len(words)) if ahead else (w, o, len(words), len(others))
    pairs, p = np.unique(first * size + second, return_inverse=True)
    n = np.bincount(p[learns], minlength=len(pairs))
    trie = PairTrie(pairs[n > 0], n[n > 0], contexts, size)
    counts = np.bincount(w[learns], minlength=size) if ahead else known.counts[others]
    alone = known.alone(counts)
    after = np.log10(trie.counts(pairs // size, pairs % size) + PRIOR * 10 ** alone[pairs % size])[p]
    if not ahead:  # the row of the text has what a frequent word adds by itself
        return np.zeros(len(p)), np.zeros(len(p)), after
    return (counts > 0)[w], alone[w], after - np.log10(counts + PRIOR)[w]


def score(docs: DataFrame, learns: Column, keep: list[Column], common: int = 2048, text: str = "text") -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``n_tokens, n_known, train_tokens, base_score, score``.

    The model learns from the texts where ``learns`` holds and scores all.
    ``base_score`` takes each token alone, ``score`` is the log10 probability of
    the text with every token after the one before.  A null or empty text is its
    end alone; where ``learns`` is null, a text teaches nothing.  ``common``
    sets how many words count as frequent, which doesn't change the scores.
    """
    flag = F.coalesce(learns, F.lit(False)).alias("learns")
    known = learn_frequent(docs.select(F.col(text).alias("text"), flag), common)
    shared = docs.sparkSession.sparkContext.broadcast(known)
    names = docs.select(*keep).columns
    rows = docs.select(F.struct(*keep).alias("own"), F.monotonically_increasing_id().alias("_text"), flag, F.col(text).alias("text"))
    own_type = rows.schema["own"].dataType.simpleString()

    parts = max(FEWEST_PARTS, known.tokens // PART_TOKENS)
    told = ["own", "_text", "n_tokens", "known", "alone", "after"]

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text with what frequent words tell, and rows of its other pairs for each part."""
        known = shared.value
        end = len(known.words)
        alone, context = known.alone(known.counts), np.log10(known.counts + PRIOR)
        context[end] = 0  # nothing follows the end
        for batch in few_texts(batches):
            offsets, codes, words = split_words(batch["text"], lower=True)
            hashes = word_hashes(words)
            second, first, ends = with_ends(known.ids(hashes)[codes], offsets, end, end + 1)
            frequent, both = second >= 0, (first >= 0) & (second >= 0)
            pairs, back = np.unique(first[both] * (end + 2) + second[both], return_inverse=True)
            then = pairs % (end + 2)
            after = np.where(frequent, -context[second], 0.0)
            after[both] += np.log10(known.pairs.counts(pairs // (end + 2), then) + PRIOR * 10 ** alone[then])[back]
            texts = batch["_text"].to_numpy()
            none = lambda *kinds, n=batch.num_rows: [pa.nulls(n, kind) for kind in kinds]
            yield pa.RecordBatch.from_arrays([
                batch["own"], batch["_text"], pa.array(np.diff(ends)), pa.array(sums(frequent & (known.counts[second] > 0), ends)),
                pa.array(sums(np.where(frequent, alone[second], 0.0), ends)), pa.array(sums(after, ends) - context[end + 1]),
                pa.array((texts % parts).astype(np.int32)), *none(pa.bool_(), pa.bool_(), pa.binary(), pa.binary(), pa.binary())],
                names=[*told, "part", "ahead", "learns", "words", "others", "texts"])

            rare = np.flatnonzero(~both)
            ahead = ~frequent[rare]
            own_second, own_first, _ = with_ends(hashes[codes], offsets, END, START)
            word = np.where(ahead, own_second[rare], own_first[rare])
            other = np.where(ahead, own_first[rare], second[rare]).astype(np.uint32)
            at = np.repeat(np.arange(batch.num_rows), np.diff(ends))[rare]
            learns = batch["learns"].to_numpy(zero_copy_only=False)
            group = (word.view(np.uint64) % np.uint64(parts)).astype(np.int64) * 4 + learns[at] * 2 + ahead
            order = np.argsort(group.astype(np.min_scalar_type(4 * parts)), kind="stable")
            groups, starts = np.unique(group[order], return_index=True)
            bounds = np.append(starts, len(order))
            none = lambda *kinds, n=len(groups): [pa.nulls(n, kind) for kind in kinds]
            yield pa.RecordBatch.from_arrays([
                *none(batch["own"].type, pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()), pa.array((groups // 4).astype(np.int32)),
                pa.array(groups % 2 == 1), pa.array(groups % 4 > 1), *(packed(x[order], bounds) for x in (word, other, texts[at]))],
                names=[*told, "part", "ahead", "learns", "words", "others", "texts"])

    def count_and_score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, own = {}, None
        for batch in batches:
            is_text = batch["_text"].is_valid()
            yield batch.filter(is_text).select(told)
            own = batch["own"].type
            for row in batch.filter(pc.invert(is_text)).select(["part", "ahead", "learns", "words", "others", "texts"]).to_pylist():
                columns = [np.frombuffer(row[c], kind) for c, kind in (("words", np.int64), ("others", np.uint32), ("texts", np.int64))]
                held.setdefault((row["part"], row["ahead"]), []).append([*columns, np.full(len(columns[0]), row["learns"])])
        while held:
            (_, ahead), found = held.popitem()
            word, other, text, learns = (np.concatenate(c) for c in zip(*found, strict=True))
            added = score_pairs(shared.value, ahead, word, other, learns)
            texts, t = np.unique(text, return_inverse=True)
            n_known, alone, after = (np.bincount(t, x) for x in added)
            none = lambda kind, n=len(texts): pa.nulls(n, kind)
            yield pa.RecordBatch.from_arrays([none(own), pa.array(texts), none(pa.int64()), pa.array(n_known.astype(np.int64)),
                                              pa.array(alone), pa.array(after)], names=told)

    result = f"own {own_type}, _text long, n_tokens long, known long, alone double, after double"
    scored = (rows.mapInArrow(split, f"{result}, part int, ahead boolean, learns boolean, words binary, others binary, texts binary")
              .repartitionById(parts, "part").mapInArrow(count_and_score, result))
    kept = [F.first(F.col("own")[n], ignorenulls=True).alias(n) for n in names]
    return scored.groupBy("_text").agg(
        *kept, F.sum("n_tokens").alias("n_tokens"), F.sum("known").alias("n_known"), F.lit(known.tokens).cast("long").alias("train_tokens"),
        F.sum("alone").alias("base_score"), F.sum("after").alias("score")).drop("_text")
