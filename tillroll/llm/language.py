"""Language of a text by compression.

For each language a dictionary of sample text primes a compressor.  Text in
that language repeats more of the dictionary, so it comes out smallest there.
Long texts are compressed in blocks: else a text would soon serve as its own
dictionary and the languages would no longer differ.
"""

from __future__ import annotations

from collections.abc import Mapping

import pyarrow as pa
import regex
import zstandard as zstd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField
from pyspark.sql.window import Window

from tillroll.llm.batches import add_columns, stored

UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")


def even_share(sizes: list[int], total: int) -> int:
    """The length to cut texts of these sizes to, so that together they come to ``total``, or all of them whole."""
    left = total
    for i, size in enumerate(sorted(sizes)):
        if size * (len(sizes) - i) >= left:
            return max(1, left // (len(sizes) - i))
        left -= size
    return max([1, *sizes])


def learn_dictionaries(docs: DataFrame, labelled: Column, sample_docs: int = 400, dictionary_bytes: int = 64_000,
                       text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """A dictionary per language, from at most ``sample_docs`` of its labelled texts.

    Texts of any length teach.  They are picked by hash, so repeats of one text
    count once.  Short texts are taken whole; each longer one gives an equal
    stretch, from a place that its hash decides, so that ``dictionary_bytes``
    are filled if the texts suffice.  Rows with a null text or language teach
    nothing.
    """
    known = docs.where(labelled & F.col(lang).isNotNull() & (F.col(text) != "")).select(
        F.col(lang).alias("lang"), F.xxhash64(text).alias("pick"), F.col(text).alias("text"))
    order = Window.partitionBy("lang").orderBy("pick")
    # Only hashes are ranked; the texts that belong to the lowest ones are fetched after.
    lowest = known.select("lang", "pick").distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= sample_docs).drop("n")
    chosen = stored(known.join(F.broadcast(lowest), ["lang", "pick"]).groupBy("lang", "pick").agg(F.min("text").alias("text")), "language-sample")
    sizes: dict[str, list[int]] = {}
    for name, size in chosen.select("lang", F.octet_length("text")).collect():
        sizes.setdefault(name, []).append(size)
    if not sizes:
        return {}
    share = F.element_at(F.create_map(*(F.lit(x) for n, s in sizes.items() for x in (n, even_share(s, dictionary_bytes)))), F.col("lang"))
    first = F.pmod("pick", F.greatest(F.length("text") - share + 1, F.lit(1))).cast("int") + 1
    rows = chosen.select("lang", F.lower(F.substring("text", first, share)).alias("text")).collect()
    return {name: "\n".join(sorted(r.text for r in rows if r.lang == name)).encode()[:dictionary_bytes] for name in sorted(sizes)}


def identify(docs: DataFrame, dictionaries: Mapping[str, bytes], margin: float = 0.005, block: int = 2048,
             text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``accepted``.

    The score is the share by which the second-best language needs more bytes
    than the best, from 0 to 1; a text is accepted from ``margin`` on.  Ties go
    to the first language in alphabetical order.  A null text, or one without
    a letter, is ``und`` with score 0 and isn't accepted, and so is every text
    if there is no dictionary.
    """
    def setup():
        names = list(dictionaries)
        packers = []
        for name in names:
            # Short matches matter: what marks a language is its syllables and small words.
            how = zstd.ZstdCompressionParameters.from_level(
                5, source_size=block, dict_size=len(dictionaries[name]), strategy=zstd.STRATEGY_GREEDY, min_match=4,
                write_content_size=False)
            known = zstd.ZstdCompressionDict(dictionaries[name], dict_type=zstd.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=how)
            packers.append(zstd.ZstdCompressor(dict_data=known, compression_params=how))

        def one(value: str | None) -> tuple[str, float]:
            if not value or not names or not LETTER.search(value):
                return UNDETERMINED, 0.0
            data = value.lower().encode()
            blocks = [data[i:i + block] for i in range(0, len(data), block)]
            sizes = [sum(len(p.compress(b)) for b in blocks) for p in packers]
            best, *rest = sorted(sizes)
            return names[sizes.index(best)], 1 - best / rest[0] if rest else 1.0

        def work(texts: pa.Array) -> list:
            found = [one(t.as_py()) for t in texts]
            langs, scores = [x[0] for x in found], [x[1] for x in found]
            return [pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                    pa.array([n != UNDETERMINED and s >= margin for n, s in found], pa.bool_())]

        return work

    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("accepted", BooleanType())]
    return add_columns(docs, [text], fields, setup)
