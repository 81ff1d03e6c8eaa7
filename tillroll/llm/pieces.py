"""SentencePiece ids of whole texts and back, by a Viterbi search over a double-array trie.

A text is read with a marker in place of every space.  No piece goes on past
the start of a word, so each distinct word of a batch is segmented once: the
path with the highest sum of piece scores wins.  Characters outside the
vocabulary are spelled in byte pieces.
"""

from __future__ import annotations

from functools import cache, cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField

from tillroll.llm.batches import add_columns

MARK = "▁"
#: What an unknown character costs beyond the least likely piece.
UNKNOWN_PENALTY = 10.0


class DoubleArray:
    """A trie over bytes: the child of state s by byte b is ``base[s] + b + 1`` if ``check`` there is s."""

    def __init__(self, keys: dict[bytes, int]):
        self.base, self.check, self.value = [0], [-1], [-1]
        self.free = self.wide = 257  # every code can reach places from here on
        ordered = sorted(keys.items())
        stack = [(0, 0, 0, len(ordered))]
        while stack:
            state, depth, first, last = stack.pop()
            if first < last and len(ordered[first][0]) == depth:
                self.value[state] = ordered[first][1]
                first += 1
            children = []
            for byte, group in groupby(range(first, last), lambda i: ordered[i][0][depth]):
                inside = list(group)
                children.append((byte + 1, inside[0], inside[-1] + 1))
            if not children:
                continue
            base = self.fit([c[0] for c in children])
            self.base[state] = base
            for code, _, _ in children:
                self.check[base + code] = state
            stack += [(base + code, depth + 1, a, b) for code, a, b in children]

    def fit(self, codes: list[int]) -> int:
        """A base from which all codes lead to free places.

        Several codes look on from where the last such group was placed, so the
        search stays short; single ones fill the holes that this leaves.
        """
        while self.free < len(self.check) and self.check[self.free] != -1:
            self.free += 1
        base = (self.free if len(codes) == 1 else max(self.free, self.wide)) - codes[0]
        while True:
            if (short := base + 257 - len(self.check)) > 0:
                self.base += [0] * short
                self.check += [-1] * short
                self.value += [-1] * short
            if all(self.check[base + c] == -1 for c in codes):
                if len(codes) > 1:
                    self.wide = base + codes[0]
                return base
            base += 1


class PieceModel:
    """Segments and joins text with the pieces and scores of a SentencePiece file."""

    def __init__(self, path: str):
        source = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(source.get_piece_size())
        self.pieces = [source.id_to_piece(i) for i in ids]
        self.unknown = source.unk_id()
        self.bytes = {int(self.pieces[i][1:-1], 16): i for i in ids if source.is_byte(i)}
        byte_of = {i: bytes([b]) for b, i in self.bytes.items()}
        plain = [i for i in ids if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i) or source.is_unused(i))]
        # What each id spells: a byte, nothing for control ids, or the piece with spaces for markers.
        self.spelled = pa.array([byte_of[i] if i in byte_of else b"" if source.is_control(i) else " ⁇ ".encode() if i == self.unknown
                                 else self.pieces[i].replace(MARK, " ").encode() for i in ids], pa.binary())
        self.scores = [source.get_score(i) for i in ids]
        self.penalty = min(self.scores[i] for i in plain) - UNKNOWN_PENALTY
        if any(regex.search(f"[^{MARK}]{MARK}", self.pieces[i]) for i in plain):
            raise ValueError(f"{path} has pieces that span words")
        self.plain = plain

    @cached_property
    def trie(self) -> DoubleArray:
        """The pieces to search for; only encoding needs it."""
        return DoubleArray({self.pieces[i].encode(): i for i in self.plain})

    def segment(self, word: str) -> list[int]:
        """Ids of the most likely pieces of one word; of equal paths, the one found first."""
        data = word.encode()
        base, check, value, scores = self.trie.base, self.trie.check, self.trie.value, self.scores
        size = len(data)
        best, back = [None] * (size + 1), [(0, 0)] * (size + 1)
        best[0] = 0.0
        at = 0
        while at < size:
            here, state = best[at], 0
            first = data[at]
            width = 1 if first < 0x80 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4
            single = False
            for end in range(at, size):
                after = base[state] + data[end] + 1
                if check[after] != state:
                    break
                state = after
                if (piece := value[state]) >= 0:
                    total = here + scores[piece]
                    if best[end + 1] is None or total > best[end + 1]:
                        best[end + 1], back[end + 1] = total, (at, piece)
                    single |= end + 1 - at == width
            if not single:
                total = here + self.penalty
                if best[at + width] is None or total > best[at + width]:
                    best[at + width], back[at + width] = total, (at, self.unknown)
            at += width
        found: list[int] = []
        while size:
            start, piece = back[size]
            if piece == self.unknown and self.bytes:
                found += [self.bytes[b] for b in reversed(data[start:size])]
            elif piece != self.unknown or not found or found[-1] != piece:
                found.append(piece)
            size = start
        return found[::-1]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of every text; an empty or null text has none."""
        texts = pc.fill_null(texts, "")
        lists = pc.split_pattern(pc.replace_substring(texts, MARK, " "), " ")
        encoded = lists.flatten().dictionary_encode()
        codes, offsets = encoded.indices.to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
        words = encoded.dictionary.to_pylist()
        known = [self.segment(MARK + w) for w in words]
        sizes = np.array([len(k) for k in known])
        ends = np.cumsum(sizes)
        flat = np.fromiter((i for k in known for i in k), np.int32, ends[-1] if len(ends) else 0)
        blank = words.index("") if "" in words else -1
        out = []
        for start, end, text in zip(offsets[:-1], offsets[1:], texts, strict=True):
            own = codes[start:end]
            if len(text.as_py()) == 0:
                out.append(np.zeros(0, np.int32))
            elif (own == blank).any():  # spaces in a row belong to the word after them
                runs = regex.findall(f"{MARK}+[^{MARK}]*", MARK + text.as_py().replace(" ", MARK))
                out.append(np.array([i for r in runs for i in self.segment(r)], np.int32))
            else:
                each = sizes[own]
                to = np.cumsum(each)
                out.append(flat[np.arange(to[-1]) + np.repeat(ends[own] - to, each)])
        return out

    def decode(self, ids: pa.ListArray) -> list[str]:
        """The texts of lists of ids: bytes joined to characters, markers turned to spaces, the first one dropped."""
        whole = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.spelled.take(ids.values)), pa.scalar(b"", pa.binary()))
        return [(t or b"").decode(errors="replace").removeprefix(" ") for t in whole.to_pylist()]


@cache
def load_model(path: str) -> PieceModel:
    """The model of a file, read once per Python worker and kept for its later tasks."""
    return PieceModel(path)


def encode_pieces(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """``docs`` with ``piece_ids``; ``model`` is the path of a SentencePiece file on the executors."""
    def setup():
        pieces = load_model(model)
        return lambda texts: [pa.array(pieces.encode(texts), pa.list_(pa.int32()))]

    return add_columns(docs, [text], [StructField("piece_ids", ArrayType(IntegerType()))], setup)


def decode_pieces(rows: DataFrame, model: str, ids: str = "piece_ids") -> DataFrame:
    """``rows`` with ``decoded``, the text of their ids; null ids give an empty text."""
    def setup():
        pieces = load_model(model)
        return lambda lists: [pa.array(pieces.decode(lists), pa.string())]

    return add_columns(rows, [ids], [StructField("decoded", StringType())], setup)
