"""Byte-pair tokens of whole texts, merged for many words at once.

Texts are split at ASCII white space and every distinct word of a batch is
encoded once.  The words' symbols lie in one ragged array; each round finds
the lowest-rank pair of every word and merges it in all words together.  A
word leaves when no pair is left, and the surviving symbols are its tokens.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, LongType, StructField

from tillroll.llm.batches import add_columns, ragged, split_words, sums

NO_RANK = np.int32(2**31 - 1)


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class WordEncoder:
    """Encodes words with a tokenizer file whose tokens never cross white space.

    The file is a lower-casing byte-pair vocabulary with an end-of-word mark.
    Special strings inside a word become their own tokens, as is the default.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        if not end or spec["normalizer"]["normalizers"][-1]["type"] != "Lowercase":
            raise ValueError(f"{path} isn't a lower-casing vocabulary with word ends")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + r"|\n")
        self.inner = np.array([vocab[c] for c in byte_characters()], np.int64)
        self.last = np.array([vocab[c + end] for c in byte_characters()], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and the offsets of each word's ids."""
        parts, owner, kind = words, np.arange(len(words)), None
        if any(s in "\n".join(words) for s in self.special):
            cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
            split = [[p for p in cut.split(w) if p] if "<|" in w else [w] for w in words]
            parts = [p for ps in split for p in ps]
            owner = np.repeat(np.arange(len(words)), [len(ps) for ps in split])
            kind = np.array([self.special.get(p, -1) for p in parts])
            parts = ["" if k >= 0 else p for p, k in zip(parts, kind, strict=True)]
        # Lower-casing here is character by character, so a final sigma isn't special.
        text = unicodedata.normalize("NFC", "\n".join(parts)).replace("Σ", "σ").lower()
        found: dict[str, int] = {"\n": 0}
        codes = np.array([found.setdefault(t, len(found)) for t in self.pieces.findall(text)], np.int64)
        ids, offsets = self.merge([t.encode() for t in list(found)[1:]])
        breaks = codes == 0
        codes, part = codes[~breaks] - 1, np.cumsum(breaks)[~breaks]
        sizes = np.diff(offsets)[codes]
        tokens, token_part = ids[ragged(offsets[codes], sizes)], np.repeat(part, sizes)
        if kind is not None:
            special = np.flatnonzero(kind >= 0)
            at = np.searchsorted(token_part, special)
            tokens, token_part = np.insert(tokens, at, kind[special]), np.insert(token_part, at, special)
        counts = np.bincount(owner[token_part] if len(parts) else token_part, minlength=len(words))
        return tokens, np.concatenate([[0], np.cumsum(counts)])

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of non-empty byte strings, each merged to the end."""
        lengths = np.array([len(w) for w in words], np.int64)
        if not len(words):
            return np.zeros(0, np.int64), np.zeros(1, np.int64)
        raw = np.frombuffer(b"".join(words), np.uint8)
        symbols, word = self.inner[raw], np.repeat(np.arange(len(words)), lengths)
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last[raw[ends]]
        ranks = self.rank(symbols, word, np.arange(len(symbols)))
        done_ids, done_words = [], []
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(starts, append=len(word))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            if (over := lowest == NO_RANK).any():
                done_ids.append(symbols[over])
                done_words.append(word[over])
                symbols, word, ranks, lowest = (x[~over] for x in (symbols, word, ranks, lowest))
            hit = np.flatnonzero(ranks == lowest)
            if not len(hit):
                continue
            # Of overlapping pairs, as in "aaa", the first, third ... are merged.
            run = np.flatnonzero(np.diff(hit, prepend=-2) != 1)
            hit = hit[(np.arange(len(hit)) - np.repeat(run, np.diff(run, append=len(hit)))) % 2 == 0]
            symbols[hit] = self.merged[ranks[hit]]
            gone = np.zeros(len(symbols), bool)
            gone[hit + 1] = True
            now = hit - np.arange(len(hit))
            symbols, word, ranks = symbols[~gone], word[~gone], ranks[~gone]
            changed = np.concatenate([now, now[now > 0] - 1])
            ranks[changed] = self.rank(symbols, word, changed)
        ids, owner = np.concatenate(done_ids), np.concatenate(done_words)
        order = np.argsort(owner, kind="stable")
        return ids[order], np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(words)))])

    def rank(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of the pairs that begin at ``at``; NO_RANK where no merge is known."""
        after = np.minimum(at + 1, len(symbols) - 1)
        key = symbols[at] << 32 | symbols[after]
        place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        known = (self.keys[place] == key) & (word[at] == word[after]) & (after > at)
        return np.where(known, self.ranks[place], NO_RANK)


def encode_texts(encoder: WordEncoder, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, and the offsets of each text's ids."""
    offsets, codes, words = split_words(texts)
    ids, starts = encoder.encode(words.to_pylist())
    sizes = np.diff(starts)[codes]
    return ids[ragged(starts[codes], sizes)], np.concatenate([[0], np.cumsum(sizes)])[offsets]


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048, text: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_tokens`` and ``over_limit`` of the whole text.

    ``tokenizer`` is the path of a vocabulary file on the executors.  A null or
    empty text has no bytes and no tokens.  No row is moved between tasks.
    """
    def setup():
        encoder = WordEncoder(tokenizer)

        def work(texts: pa.Array) -> list:
            offsets, codes, words = split_words(texts)
            _, starts = encoder.encode(words.to_pylist())
            tokens = sums(np.diff(starts)[codes], offsets)
            return [pc.binary_length(pc.fill_null(texts, "")).cast(pa.int64()), tokens, tokens > limit]

        return work

    fields = [StructField("n_bytes", LongType()), StructField("n_tokens", LongType()), StructField("over_limit", BooleanType())]
    return add_columns(docs, [text], fields, setup)
