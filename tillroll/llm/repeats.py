"""Long strings that occur earlier in the corpus, found by sorting suffixes, and their removal.

A string of ``length`` bytes is a repeat if it also starts earlier: in a
document with a smaller id, or before in the same document.  Sorting every
suffix of the corpus would move it many times over, so two sorts narrow the
work down without losing a repeat:

1. Every window of ``length`` bytes is anchored at its gram of 32 bytes with
   the lowest hash.  Equal windows have equal anchors, so neighbouring windows
   with one anchor travel as one row: the anchor's hash and a hash of the
   stretch they cover.  Sampled splitters range-partition these rows.  An
   anchor that occurs once has no repeats; of equal stretches all but the
   first are repeats as a whole.
2. The suffixes left over share an anchor but not the whole stretch.  They are
   range-partitioned by anchor with their text, and each bucket sorts them by
   multikey quicksort, eight bytes at a time.  An anchor cut by a bucket's
   boundary is compared across buckets: first by what neighbouring windows
   share, then, where that occurs again, by the hashes of single windows.

Rows are split by full keys that end in document and place, so one passage
that fills a third of the corpus spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from tillroll.llm.batches import add_columns, ragged, stored

GRAM = 32
#: Neighbouring windows that cross a bucket's boundary as one row.
GROUP = 8
#: Odd multipliers that mix hashes, and a fixed random number for each byte.
MIX, MIX_2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
BYTE_HASHES = np.random.default_rng(1).integers(0, 2**64, 256, dtype=np.uint64)


def join_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first * MIX + second
    return (mixed ^ mixed >> np.uint64(29)) * MIX_2


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 32 bytes from every place."""
    found, size = BYTE_HASHES[data], 1
    while size < GRAM:
        found = join_hashes(found[:-size], found[size:])
        size *= 2
    return found


def covering_hash(grams: np.ndarray, starts: np.ndarray, lengths: np.ndarray, most: int) -> np.ndarray:
    """A hash of ``lengths`` bytes from ``starts``, from enough grams to cover ``most`` bytes."""
    steps = -(-most // GRAM)
    found = lengths.astype(np.uint64)
    for i in range(steps + 1):
        found = join_hashes(found, grams[starts + (lengths - GRAM) * i // steps])
    return found


def anchored(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: anchor hash, stretch hash, first window, number of windows."""
    grams = gram_hashes(data)
    bits = np.uint64(len(data).bit_length())
    # The place in the low bits makes the first of equal hashes the lowest.
    lowest, size, width = grams >> bits << bits | np.arange(len(grams), dtype=np.uint64), 1, length - GRAM + 1
    while size * 2 <= width:
        lowest = np.minimum(lowest[:-size], lowest[size:])
        size *= 2
    if size < width:
        lowest = np.minimum(lowest[:size - width], lowest[width - size:])
    place = (lowest & (np.uint64(1) << bits) - np.uint64(1)).astype(np.int64)
    starts = np.flatnonzero(np.diff(place, prepend=-1))
    counts = np.diff(starts, append=len(place))
    stretch = covering_hash(grams, starts, counts + length - 1, 2 * length)
    return grams[place[starts]].view(np.int64), stretch.view(np.int64), starts, counts


def as_bytes(value: str | bytes | None) -> bytes:
    return value.encode() if isinstance(value, str) else value or b""


def anchors(docs: DataFrame, length: int) -> DataFrame:
    """``anchor, stretch, id, start, windows`` for all windows of the texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[np.zeros(0, np.int64)] * 5]
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                data = np.frombuffer(as_bytes(text.as_py()), np.uint8)
                if len(data) >= length:
                    anchor, stretch, starts, counts = anchored(data, length)
                    found.append([anchor, stretch, np.full(len(starts), key), starts, counts])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)],
                                             names=["anchor", "stretch", "id", "start", "windows"])

    return docs.mapInArrow(run, "anchor long, stretch long, id long, start long, windows long")


def classify(rows: DataFrame) -> DataFrame:
    """``id, start, windows, open`` of the sorted anchors that repeat.

    Closed rows are repeats as a whole.  The first and last row of a batch are
    left open, since what lies beyond them isn't seen here.  A row that comes
    twice, as from a repeated document, doesn't start before itself; its first
    copy stands for both.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchor, stretch = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            if not len(anchor):
                continue
            ids, starts = batch.column(2).to_numpy(), batch.column(3).to_numpy()
            heads = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (stretch[1:] != stretch[:-1])]))
            first = np.repeat(heads, np.diff(heads, append=len(anchor)))
            closed = (ids != ids[first]) | (starts != starts[first])
            shared = anchor[heads][1:] == anchor[heads][:-1]
            opened = np.zeros(len(anchor), bool)
            opened[heads[1:][shared]] = opened[heads[:-1][shared]] = True
            opened[[0, heads[-1]]] = True
            keep = closed | opened
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i).filter(pa.array(keep)) for i in (0, 2, 3, 4)), pa.array(opened[keep])],
                names=["anchor", "id", "start", "windows", "open"])

    return rows.mapInArrow(run, "anchor long, id long, start long, windows long, open boolean")


def equal_suffixes(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """A number for each suffix ``data[at:at + length]``, the same only for equal strings.

    Multikey quicksort with keys of eight bytes: suffixes are sorted by one
    key, and only those that tie are sorted by the next.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.zeros(len(data), np.uint64)
    for i in range(8):
        words = words << np.uint64(8) | padded[i:i + len(data)]
    group, tied = np.zeros(len(at), np.int64), np.arange(len(at))
    fresh = 1
    for depth in [*range(0, length - 8, 8), length - 8]:
        key = words[at[tied] + depth]
        order = np.lexsort((key, group[tied]))
        tied, key = tied[order], key[order]
        new = np.ones(len(tied), bool)
        new[1:] = (key[1:] != key[:-1]) | (group[tied][1:] != group[tied][:-1])
        run = np.cumsum(new) - 1
        group[tied] = run + fresh
        fresh += len(tied)
        tied = tied[np.bincount(run, minlength=1)[run] > 1] if len(tied) else tied
    return group


def later_of_equal(group: np.ndarray, ids: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which suffixes have an equal one in an earlier place."""
    order = np.lexsort((places, ids, group))
    g, i, p = group[order], ids[order], places[order]
    starts = np.flatnonzero(np.diff(g, prepend=-1))
    first = np.repeat(starts, np.diff(starts, append=len(g)))
    later = np.zeros(len(g), bool)
    later[order] = (i != i[first]) | (p != p[first])
    return later


def runs_of(chosen: np.ndarray, *labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First places and lengths of the runs of chosen places whose labels stay the same."""
    places = np.flatnonzero(chosen)
    fresh = np.diff(places, prepend=-2) != 1
    for label in labels:
        fresh |= np.diff(label[places], prepend=-1) != 0
    begins = np.flatnonzero(fresh)
    return places[begins], np.diff(begins, append=len(places))


def compare(spans: DataFrame, length: int) -> DataFrame:
    """``id, start, windows, core, bytes``: repeats among open suffixes of each bucket.

    Windows whose anchor may continue in another bucket are not decided here,
    unless an equal one came before in this bucket.  They come with their bytes
    and ``core``, in groups of up to ``GROUP`` neighbours at fixed distances
    from the anchor: a hash of the bytes that all windows at these distances
    share, so that equal windows have equal cores.
    """
    schema = "id long, start long, windows long, core long, bytes binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        bucket = pa.Table.from_batches(held).combine_chunks()
        anchor, ids, starts, counts = (bucket.column(i).to_numpy() for i in range(4))
        text = b"".join(bucket.column(4).to_pylist())
        data = np.frombuffer(text, np.uint8)
        begins = np.concatenate([[0], np.cumsum(counts + length - 1)])[:-1]
        row, at = np.repeat(np.arange(len(ids)), counts), ragged(begins, counts)
        place = ragged(starts, counts)
        later = later_of_equal(equal_suffixes(data, at, length), ids[row], place)
        hit, hit_sizes = runs_of(later, row)

        # The anchor lies in every window of its row: between the start of the last and the last gram of the first.
        grams, cut = gram_hashes(data), np.flatnonzero((anchor == anchor[0]) | (anchor == anchor[-1]))
        widths = length - GRAM + 2 - counts[cut]
        inside, owner = ragged(begins[cut] + counts[cut] - 1, widths), np.repeat(cut, widths)
        same = grams[inside].view(np.int64) == anchor[owner]
        owner, first = np.unique(owner[same], return_index=True)
        anchor_at = np.full(len(ids), -1)
        anchor_at[owner] = inside[same][first]
        group = (anchor_at[row] - at) // GROUP
        edge, edge_sizes = runs_of((anchor_at[row] >= 0) & ~later, row, group)
        core = covering_hash(grams, anchor_at[row[edge]] - group[edge] * GROUP, np.full(len(edge), length - GROUP + 1), length)
        asked = [text[a:a + n + length - 1] for a, n in zip(at[edge].tolist(), edge_sizes.tolist(), strict=True)]
        both = np.concatenate([hit, edge])
        yield pa.RecordBatch.from_arrays([
            pa.array(ids[row[both]]), pa.array(place[both]), pa.array(np.concatenate([hit_sizes, edge_sizes])),
            pa.concat_arrays([pa.nulls(len(hit), pa.int64()), pa.array(core.view(np.int64))]),
            pa.concat_arrays([pa.nulls(len(hit), pa.binary()), pa.array(asked, pa.binary())])],
            names=["id", "start", "windows", "core", "bytes"])

    return spans.mapInArrow(run, schema)


def across_buckets(edges: DataFrame, length: int) -> DataFrame:
    """``id, start, windows`` of the undecided windows that an equal one in another bucket precedes.

    Only windows whose core occurs again are compared one by one, by two hashes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, starts, counts = (batch.column(i).to_numpy() for i in range(3))
            grams = gram_hashes(np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint8))
            at = ragged(np.concatenate([[0], np.cumsum(counts + length - 1)])[:-1], counts)
            whole = np.full(len(at), length)
            keys = covering_hash(grams, at, whole, length), covering_hash(grams[::-1], len(grams) - 1 - at - length + GRAM, whole, length)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (np.repeat(ids, counts), ragged(starts, counts), *(k.view(np.int64) for k in keys))],
                                             names=["id", "start", "key", "key_2"])

    again = edges.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core")
    windows = edges.join(again, "core", "left_semi").select("id", "start", "windows", "bytes").mapInArrow(run, "id long, start long, key long, key_2 long")
    first = windows.groupBy("key", "key_2").agg(F.min(F.struct("id", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
    late = windows.join(first, ["key", "key_2"]).where(F.struct("id", "start") > F.col("first"))
    return late.select("id", "start", F.lit(1).cast("long").alias("windows"))


def find_repeats(docs: DataFrame, length: int = 100, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, start, windows``: runs of windows of ``length`` bytes that also start earlier."""
    named = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")
    keys = ["anchor", "stretch", "id", "start"]
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_anchors = anchors(named, length).repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    found = stored(classify(sorted_anchors), "repeat-anchors")

    def cut(texts: pa.Array, runs: pa.Array) -> list:
        out = []
        for value, own in zip(texts, runs.to_pylist(), strict=True):
            data = as_bytes(value.as_py())
            out.append([r | {"bytes": data[r["start"]:r["start"] + r["windows"] + length - 1]} for r in own])
        return [pa.array(out, kind)]

    kind = pa.list_(pa.struct([("anchor", pa.int64()), ("start", pa.int64()), ("windows", pa.int64()), ("bytes", pa.binary())]))
    run_type = ArrayType(StructType([StructField(n, LongType()) for n in ("anchor", "start", "windows")] + [StructField("bytes", BinaryType())]))
    opened = found.where("open").groupBy("id").agg(F.collect_list(F.struct("anchor", "start", "windows")).alias("runs"))
    spans = (add_columns(named.join(opened.hint("shuffle_hash"), "id"), ["text", "runs"], [StructField("cut", run_type)], lambda: cut)
             .select("id", F.explode("cut").alias("cut")).select("cut.anchor", "id", "cut.start", "cut.windows", "cut.bytes")
             .where(F.length("bytes") == F.col("windows") + length - 1))
    order = ["anchor", "id", "start"]
    compared = stored(compare(spans.repartitionByRange(parts, *order).sortWithinPartitions(*order), length), "repeat-suffixes")
    sure = [x.select("id", "start", "windows") for x in (found.where("NOT open"), compared.where("core IS NULL"))]
    return sure[0].unionAll(sure[1]).unionAll(across_buckets(compared.where("core IS NOT NULL"), length))


def remove_repeats(docs: DataFrame, length: int = 100, whole_characters: bool = False, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``docs`` with ``kept`` (the remaining bytes) and ``removed`` (spans of bytes taken out).

    Every byte covered by a repeat of ``length`` bytes goes, and matches never
    cross documents.  With ``whole_characters``, a character that a span would
    cut in half is kept, so that the rest stays readable text.  Texts are judged as they came, not by what is left.  A
    null text is empty, and texts under ``length`` bytes can't change.  Rows
    without an id stay whole and are no source of repeats.  Ids are unique;
    rows that share one are all cut by what is found in any of them.
    """
    runs = (find_repeats(docs, length, doc_id, text)
            .groupBy(F.col("id").alias("_repeat_id")).agg(F.collect_list(F.struct("start", "windows")).alias("_runs")))
    joined = docs.join(runs.hint("shuffle_hash"), docs[doc_id] == F.col("_repeat_id"), "left").drop("_repeat_id")

    def cut(texts: pa.Array, runs: pa.Array) -> list:
        kept, removed = [], []
        flat, offsets = runs.flatten(), np.concatenate([[0], np.cumsum(runs.value_lengths().fill_null(0).to_numpy())])
        starts, counts = (flat.field(i).to_numpy() for i in (0, 1))
        for i, value in enumerate(texts):
            data, own = as_bytes(value.as_py()), slice(offsets[i], offsets[i + 1])
            if own.start == own.stop:
                kept.append(data)
                removed.append([])
                continue
            order = np.argsort(starts[own])
            begin = starts[own][order]
            end = np.minimum(np.maximum.accumulate(begin + counts[own][order] + length - 1), len(data))
            fresh = np.flatnonzero(np.concatenate([[True], begin[1:] > end[:-1]]))
            begin, end = begin[fresh].tolist(), end[np.append(fresh[1:], len(end)) - 1].tolist()
            if whole_characters:
                begin = [next(i for i in range(a, a + 4) if i == len(data) or data[i] & 0xC0 != 0x80) for a in begin]
                end = [next(i for i in range(b, b - 4, -1) if i == len(data) or data[i] & 0xC0 != 0x80) for b in end]
            kept.append(b"".join(data[a:b] for a, b in zip([0, *end], [*begin, len(data)], strict=True)))
            removed.append([{"start": a, "end": b} for a, b in zip(begin, end, strict=True) if a < b])
        return [pa.array(kept, pa.binary()), pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]

    span = ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))
    fields = [StructField("kept", BinaryType()), StructField("removed", span)]
    return add_columns(joined, [text, "_runs"], fields, lambda: cut).drop("_runs")
