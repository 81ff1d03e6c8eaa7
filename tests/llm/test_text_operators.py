"""The text operators against brute force, exact round trips and held-out accuracy.

All texts and personal data here are made up for the tests.
"""

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import bpe, language, language_model, neighbours, packing, personal_data, pieces, quality, repeats, simhash

SCHEMA = "doc_id long, text string, lang string, kept string, spans string, score string, fingerprint string"
WORDS = ["the", "of", "and", "stone", "river", "walk", "é", "日本", "blue", "a", "is", "that", "Lamp", "seven"]


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "", ",", ".\n"]) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Copies, a shared passage, repeats within a text, a long text, and null, empty and blank ones."""
    found = {i: prose(i, 60) for i in range(30)}
    passage = prose(99, 40)
    found |= {40 + i: f"{prose(200 + i, 15)} {passage} {prose(300 + i, 15)}" for i in range(8)}
    return found | {60: found[3], 61: found[3], 62: None, 63: "", 64: " \n", 65: "ab" * 400, 66: prose(7, 6000), 67: found[5] + " end", 68: "x"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Columns with the names of results must not disturb."""
    return spark.createDataFrame([(i, t, "en" if i % 2 else None, "own", None, "own", None) for i, t in texts.items()], SCHEMA).repartition(4)


def repeated_bytes(texts: dict[int, str | None], length: int) -> dict[int, bytes]:
    seen, left = set(), {}
    for key in sorted(texts):
        data = (texts[key] or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - length + 1):
            if (own := data[at:at + length]) in seen:
                gone[at:at + length] = True
            seen.add(own)
        left[key] = np.frombuffer(data, np.uint8)[~gone].tobytes()
    return left


def test_repeats_equal_brute_force(docs, texts):
    got = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs).collect()}
    assert got == repeated_bytes(texts, 100)


def test_repeats_of_a_frequent_passage_over_many_buckets(spark):
    passage = prose(98, 60)
    texts = {i: f"{prose(2000 + i, 12)} {passage} {prose(3000 + i, 12)}" for i in range(300)}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
        got = {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(docs).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == repeated_bytes(texts, 100)


def test_repeated_rows_keep_their_text(spark):
    twice, later = prose(4001, 80), prose(4002, 80)
    rows = [(1, twice), (1, twice), (2, later), (3, f"{later} end"), (3, f"{later} end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = sorted((r.doc_id, bytes(r.kept)) for r in repeats.remove_repeats(docs).collect())
    left = repeated_bytes(dict(rows), 100)
    assert left[1] == twice.encode() and got == sorted((key, left[key]) for key, _ in rows)


def test_near_duplicates_equal_brute_force(docs, texts):
    prints = {}
    for key, text in texts.items():
        words = (text or "").encode().lower().split()
        grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        prints[key] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {k: k for k in prints}
    for _ in prints:
        group = {k: min(group[o] for o in prints if (prints[k] ^ prints[o]).bit_count() <= 3) for k in prints}
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.group_near_duplicates(docs).collect()}
    assert got == {k: (prints[k], group[k]) for k in prints}


def test_any_plan_finds_all_close_fingerprints():
    values = np.random.default_rng(5).integers(-2**63, 2**63 - 1, 300)
    for total in (300, 10**7, 10**11):
        masks = simhash.search_masks(simhash.plan_search(values, total, 3))
        for seed in range(300):
            change = sum(1 << b for b in random.Random(seed).sample(range(64), 3))
            assert any(change & m == 0 for m in masks)


def test_tokens_and_packing_equal_the_library(spark, docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    ids = {k: library.encode(t or "", add_special_tokens=False).ids for k, t in texts.items()}
    assert {r.doc_id: r.n_tokens for r in bpe.count_tokens(docs, path).collect()} == {k: len(v) for k, v in ids.items()}
    odd = ["Σας ΟΔΟΣ", "<|endoftext|>x <|startoftext|><|endoftext|>", "aaaaaaa I'll we'VE", "x y\u0085z ½ ² ٣ İ", "é 🙂 日本語"]
    flat, offsets = bpe.encode_texts(bpe.WordEncoder(path), pa.array(odd))
    assert [flat[a:b].tolist() for a, b in zip(offsets, offsets[1:], strict=False)] == [library.encode(t, add_special_tokens=False).ids for t in odd]
    sequences, whole = collections.defaultdict(list), collections.defaultdict(dict)
    for r in packing.pack(docs, path, 1).collect():
        sequences[r.sequence_id].append((r.offset, r.length))
        whole[r.doc_id][r.piece] = np.frombuffer(r.ids, "<u4").tolist()
    assert {k: [i for p in sorted(v) for i in v[p]] for k, v in whole.items()} == {k: v + [1] for k, v in ids.items()}
    for held in sequences.values():
        ends = [o + n for o, n in sorted(held)]
        assert [o for o, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 4096


def test_pieces_equal_the_library_and_decode(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = pieces.PieceModel(path)
    with open(path, "rb") as file:  # the same pieces, read as a unigram model
        library = sentencepiece.SentencePieceProcessor(model_proto=file.read() + b"\x12\x02\x18\x01")
    short = ["hello there", "two  spaces", "", " lead", "the stone river walks by"]
    for text, own in zip(short, model.encode(pa.array(short)), strict=True):
        scores = [sum(model.scores[i] for i in ids) for ids in (own.tolist(), library.encode(text))]
        assert scores[0] >= scores[1]  # never a less likely path
    encoded = model.encode(pa.array(list(texts.values()), pa.string()))
    assert model.decode(pa.array(encoded, pa.list_(pa.int32()))) == [t or "" for t in texts.values()]


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    number = lambda m: re.sub("[^0-9]", "", m)
    luhn = lambda d: sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(number(m)) <= 19 and luhn(number(m))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(number(m)) <= 15)]
    return [(k, *m.span()) for k, (rule, good) in enumerate(rules) for m in re.finditer(rule, text) if good(m.group())]


def test_personal_data_equals_plain_patterns(spark):
    bits = ["a@b.co", ".", "@", "c.de", "+1 (212) 555-0100", " ", "1.2.3.4", "256", "4111111111111111", "4111 1111-1111 1111", "-", "é", "🙂", "+", "12", "\n"]
    pick = random.Random(5)
    texts = {i: "".join(pick.choice(bits) for _ in range(pick.randint(0, 14))) for i in range(500)}
    texts |= {1000 + i: f'words token = "{hashlib.sha1(str(i).encode()).hexdigest()}" more' for i in range(40)}
    texts |= {2000 + i: f"order 20240101{i:06d} shipped" for i in range(40)}
    docs = spark.createDataFrame([*texts.items(), (9000, None), (9001, "1" * 100_000), (9002, "a.b-" * 20_000)], "doc_id long, text string")
    found = personal_data.find_personal_data(docs, personal_data.train(docs))
    got = {r.doc_id: r for r in found.withColumn("masked", personal_data.mask(F.col("text"), F.col("spans"))).collect()}
    for key, text in texts.items():
        assert [tuple(s) for s in got[key].spans if s.kind < 4] == fixed_spans(text)
        assert (4 in [s.kind for s in got[key].spans]) == (1000 <= key < 2000)
    assert got[1000].masked == 'words token = "<secret>" more'
    assert not got[9000].spans and not got[9001].spans


def test_quality_counts_and_verdicts(spark, docs, texts):
    got = {r.doc_id: r for r in quality.judge(docs).collect()}
    for key, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        counts = collections.Counter(windows)
        again = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        row = got[key]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (
            len(words), sum(map(len, words)), len(again), len(lines) - len(set(lines)))
        assert row.base_failed == (len(words) < 50 or 2 * len(again) > len(words)) and not (row.base_failed and row.kept)
    assert got[4].kept


def test_texts_without_common_words_go_where_these_are_known(spark):
    """A language that the list of common words doesn't cover keeps its texts and excuses no others."""
    bare = lambda seed: " ".join("".join(random.Random(f"{seed} {i}").choices("etaoinshrdlu", k=5)) for i in range(150))
    rows = [(i, prose(5000 + i, 150), "en") for i in range(30)] + [(100 + i, bare(i), "xx") for i in range(10)] + [(200, bare(200), "en")]
    got = {r.doc_id: r for r in quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert not got[200].base_failed and not got[200].kept
    assert all(got[100 + i].kept for i in range(10))


def test_language_of_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    learned = language.learn_dictionaries(docs, F.col("doc_id") % 4 != 0)
    found = language.identify(docs.where("doc_id % 4 = 0"), learned)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = language.identify(spark.createDataFrame([(None,), ("",), ("12 !",)], "text string"), learned).collect()
    assert {(r.lang_pred, r.score, r.accepted) for r in odd} == {("und", 0.0, False)}


def test_neighbours_reach_brute_force(spark):
    vectors = np.random.default_rng(2).standard_normal((1500, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000 + i, vectors[0].tolist()) for i in range(20)]
    odd = [(9000, None), (9050, [0.0] * 16), (9100, [float("nan")] * 16), (9150, [None] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = collections.defaultdict(list)
    for r in neighbours.nearest(table, F.col("vec_id") % 50 == 0, candidates=1000, leaf_rows=50).orderBy("rank").collect():
        got[r.query_id].append(r.vec_id)
    ids, units = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    best = {int(q): [int(i) for i in ids[np.lexsort((ids, -(units @ units[at]).round(12)))] if i != q][:5] for at, q in enumerate(ids) if q % 50 == 0}
    assert got.keys() == best.keys() and got[0] == [5000, 5001, 5002, 5003, 5004]
    assert sum(len(set(got[q]) & set(best[q])) for q in best) >= 0.9 * 5 * len(best)


def test_search_reaches_the_own_leaf_in_every_tree():
    vectors = neighbours.unit(np.random.default_rng(4).standard_normal((2000, 16))).astype(np.float32)
    forest = neighbours.Forest.grow(vectors, 12, 4)
    for vector, own in zip(vectors[:50], forest.leaves(vectors[:50]), strict=True):
        assert set(own.tolist()) <= set(forest.search(vector, 1))


def test_language_model_scores(docs, texts):
    """Scores are those of a plain count of all pairs, however few words count as frequent."""
    tokens = {k: [*(t or "").encode().lower().split(), None] for k, t in texts.items()}
    training = [k for k in tokens if k % 5 != 1]
    seen = collections.Counter(w for k in training for w in tokens[k])
    after = collections.defaultdict(collections.Counter)
    for k in training:
        for first, second in zip(["start", *tokens[k]], tokens[k], strict=False):
            after[first][second] += 1
    alone = lambda word: (seen[word] + 0.5) / (seen.total() + 0.5 * (len(seen) + 1))
    prior = language_model.PRIOR
    chance = lambda first, second: (after[first][second] + prior * alone(second)) / (after[first].total() + prior)
    for first in ["start", *seen, "never seen"]:
        assert sum(chance(first, w) for w in [*seen, "never seen"]) == pytest.approx(1)
    for common in (1024, 8, 0):
        found = language_model.score(docs, F.expr("doc_id % 5 != 1"), [F.col("doc_id"), F.col("lang")], common).collect()
        assert sorted(r.doc_id for r in found) == sorted(texts)
        for r in found:
            own = tokens[r.doc_id]
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in seen for w in own), seen.total())
            assert r.lang == ("en" if r.doc_id % 2 else None)
            assert r.base_score == pytest.approx(sum(math.log10(alone(w)) for w in own))
            # A kept count is within 0.04 % of the true one.
            assert r.score == pytest.approx(sum(math.log10(chance(a, b)) for a, b in zip(["start", *own], own, strict=False)), abs=2e-4 * len(own))


def test_language_model_without_learning_texts(docs, texts):
    """Every word is then as likely as any other, and repeated rows are all returned."""
    found = language_model.score(docs.unionAll(docs), F.lit(None).cast("boolean"), [F.col("doc_id")]).collect()
    assert len(found) == 2 * len(texts)
    assert all(r.n_known == r.score == 0 and r.train_tokens == 0 for r in found)


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (repeats.remove_repeats(none), simhash.group_near_duplicates(none), bpe.count_tokens(none, path), packing.pack(none, path, 1),
                   personal_data.find_personal_data(none, personal_data.train(none)), quality.judge(none),
                   language.identify(none, language.learn_dictionaries(none, F.lit(True))),
                   language_model.score(none, F.lit(True), [F.col("doc_id")])):
        assert result.count() == 0


def test_elias_fano_finds_each_value():
    values = np.unique(zlib.crc32(b"x") % 1000 + np.random.default_rng(1).integers(0, 10**7, 5000))
    code = language_model.MonotoneSequence(values)
    assert (code[np.arange(len(values))] == values).all()
    probes = np.arange(0, 10**7, 997)
    assert ((code.find(probes) >= 0) == np.isin(probes, values)).all()
