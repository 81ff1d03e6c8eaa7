"""Near-duplicate documents by 64-bit SimHash fingerprints a few bits apart.

The search rests on the general pigeonhole principle.  Bits are dealt to
partitions, and each partition gets a threshold of its own; if the thresholds
sum to ``bits - partitions + 1``, two fingerprints within ``bits`` differ by no
more than the threshold in at least one partition.  Correlated bits share a
partition, so that the others tell fingerprints apart better, and dynamic
programming picks the thresholds with the fewest expected candidates.  Any
choice finds all links; the estimates only steer the cost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from tillroll.llm.batches import add_columns, stored
from tillroll.llm.components import connected_components, spanning_stars

#: A key shared by more fingerprints than this is looked through by quarters of the bits.
LONG_RUN = 1000


def fingerprint(text: str | None, words: int = 3, seed: int = 42) -> int:
    """The SimHash of a text's word shingles, as a signed number; 0 without words."""
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    grams = map(b" ".join, zip(*(parts[i:] for i in range(words)), strict=False)) if len(parts) >= words else [b" ".join(parts)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, seed) for g in grams), ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 10_000):
        ones += np.unpackbits(hashes[at:at + 10_000].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def add_fingerprints(docs: DataFrame, words: int = 3, text: str = "text") -> DataFrame:
    """``docs`` with the column ``fingerprint``."""
    def work(texts: pa.Array) -> list:
        return [pa.array([fingerprint(t.as_py(), words) for t in texts], pa.int64())]

    return add_columns(docs, [text], [StructField("fingerprint", LongType())], lambda: work)


def group_bits(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the columns of ``bits`` to ``parts`` groups of equal size, correlated ones together."""
    centred = bits - bits.mean(axis=0)
    spread = np.sqrt((centred**2).sum(axis=0)) + 1e-9
    near = np.abs(centred.T @ centred) / np.outer(spread, spread)
    left, groups = list(range(bits.shape[1])), []
    for part in range(parts):
        size = len(left) // (parts - part)
        group = [left.pop(int(np.argmax(near[np.ix_(left, left)].sum(axis=1))))]
        while len(group) < size:
            group.append(left.pop(int(np.argmax(near[np.ix_(left, group)].sum(axis=1)))))
        groups.append(sorted(group))
    return groups


def plan_search(sample: np.ndarray, total: int, bits: int) -> list[tuple[list[int], int]]:
    """Partitions of the 64 bits with their thresholds, at the lowest expected cost.

    ``sample`` holds fingerprints of all ``total``.  The cost counts the keys
    to shuffle and the candidate pairs to compare.
    """
    table = np.unpackbits(sample.astype(">i8").view(np.uint8).reshape(-1, 8), axis=1).astype(float)
    ones = table.mean(axis=0) if len(table) else np.full(64, 0.5)
    differ = np.clip(2 * ones * (1 - ones), 0.02, 0.5)
    plans = []
    for parts in range(1, bits + 2):
        groups = group_bits(table, parts) if len(table) else [list(range(i, 64, parts)) for i in range(parts)]
        best = {0: (0.0, [])}  # by the sum of the thresholds plus one each
        for group in groups:
            chance = np.ones(1)  # of each number of differing bits
            for p in differ[group]:
                chance = np.convolve(chance, [1 - p, p])
            after: dict[int, tuple[float, list[int]]] = {}
            for spent, (cost, chosen) in best.items():
                for t in range(-1, bits - spent + 1):
                    own = 0.0 if t < 0 else total * (20 * math.comb(len(group), t) + total * chance[:t + 1].sum() / 2)
                    if spent + t + 1 not in after or cost + own < after[spent + t + 1][0]:
                        after[spent + t + 1] = cost + own, [*chosen, t]
            best = after
        cost, chosen = best[bits + 1]
        plans.append((cost, parts, [(g, t) for g, t in zip(groups, chosen, strict=True) if t >= 0]))
    return min(plans)[2]


def search_masks(plan: list[tuple[list[int], int]]) -> list[int]:
    """Bits to compare for each key: a partition less each choice of as many bits as may differ."""
    return [sum(1 << 63 - b for b in group if b not in gone)
            for group, threshold in plan for gone in combinations(group, threshold)]


def close_pairs(values: np.ndarray, runs: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the pairs in one run whose values differ by at most ``bits``; ``runs`` is sorted."""
    left, right, at, step = [], [], np.arange(len(values)), 0
    while len(at):
        step += 1
        at = at[at + step < len(values)]
        at = at[runs[at] == runs[at + step]]
        near = at[np.bitwise_count(values[at] ^ values[at + step]) <= bits]
        left.append(near)
        right.append(near + step)
    return np.concatenate([*left, np.zeros(0, int)]), np.concatenate([*right, np.zeros(0, int)])


def linked_stars(mask: np.ndarray, key: np.ndarray, values: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Stars over the fingerprints that share a mask and key and lie within ``bits``."""
    runs = np.cumsum((np.diff(mask, prepend=-1) != 0) | (np.diff(key, prepend=0) != 0))
    long = np.bincount(runs)[runs] > LONG_RUN
    a, b = close_pairs(values[~long], runs[~long], bits)
    stars = [spanning_stars(values[~long][a], values[~long][b])]
    # Two values within three bits agree in one of four quarters, and so on for more bits.
    for part in np.array_split(np.arange(64), bits + 1) if long.any() else []:
        own = values[long] & np.uint64(sum(1 << int(i) for i in part)).view(np.int64)
        order = np.lexsort((own, runs[long]))
        finer = np.cumsum((np.diff(runs[long][order], prepend=-1) != 0) | (np.diff(own[order], prepend=0) != 0))
        a, b = close_pairs(values[long][order], finer, bits)
        stars.append(spanning_stars(values[long][order][a], values[long][order][b]))
    return spanning_stars(*(np.concatenate(x) for x in zip(*stars, strict=True)))


def link_fingerprints(prints: DataFrame, bits: int = 3, sample: int = 20_000) -> DataFrame:
    """``a, b``: links that connect all distinct ``fingerprint`` values within ``bits`` of each other.

    ``sample`` bounds the fingerprints that steer the search; all are searched.
    """
    total = prints.count()
    some = prints.orderBy(F.xxhash64("fingerprint")).limit(sample).toPandas()["fingerprint"].to_numpy(np.int64)
    masks = [m - (1 << 64 if m >> 63 else 0) for m in search_masks(plan_search(some, max(1, total), bits))]
    keys = F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks))).alias("mask", "key")
    rows = prints.select("fingerprint", keys).repartition("mask", "key").sortWithinPartitions("mask", "key")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(part: pa.Table) -> pa.RecordBatch:
            value, mask, key = (part.column(i).to_numpy() for i in range(3))
            a, b = linked_stars(mask, key, value, bits)
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            # The last key of what was read may go on in the next batch, so it waits.
            mask, key = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            last = int(np.argmax((mask == mask[-1]) & (key == key[-1])))
            if last or held and (held[-1].column(1)[-1].as_py(), held[-1].column(2)[-1].as_py()) != (mask[0], key[0]):
                yield links(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
        if held:
            yield links(pa.Table.from_batches(held))

    return rows.mapInArrow(run, "a long, b long")


def group_near_duplicates(docs: DataFrame, words: int = 3, bits: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` per row; a component is the smallest id reachable by links.

    Null and empty texts have fingerprint 0 and link like any other.  Rows with
    equal ids share a component; a row without an id has none.
    """
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    prints = stored(add_fingerprints(named, words).select("doc_id", "fingerprint"), "fingerprints")
    first = prints.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    ids = first.groupBy("first").agg(F.min("fingerprint").alias("one"), F.count("*").alias("n"))
    near = link_fingerprints(first.select("fingerprint"), bits)
    repeated = first.join(ids.where("n > 1"), "first").select(F.col("fingerprint").alias("a"), F.col("one").alias("b"))
    groups = stored(connected_components(near.unionAll(repeated)), "components")
    lowest = (groups.join(first, groups["node"] == first["fingerprint"]).groupBy("component").agg(F.min("first").alias("low")))
    known = groups.join(lowest, "component").select(F.col("node").alias("fingerprint"), "low")
    place = first.join(known, "fingerprint", "left").select("fingerprint", F.coalesce("low", "first").alias("component_id"))
    return prints.join(place, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
