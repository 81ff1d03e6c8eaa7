"""Quality of texts by how far their make-up lies from that of their language, as column expressions only.

A text's characters by class and its common words are two histograms.  Each
is compared with those of every language in the corpus by Jensen-Shannon
distance, and the nearest language counts.  Short texts have uneven histograms
by chance, so a minimum length guards each comparison.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import stored

SPACE = r"[\x20\x09-\x0D]"
#: Character classes; what is in none of them is the last class, letters beyond a-z among it.
CLASSES = {"lower": "a-z", "upper": "A-Z", "digit": "0-9", "space": r"\x20\x09-\x0D", "stop": ".,;:!?'\"()-", "symbol": r"#*$%&|<>=/\\_@+~^{}\[\]"}
#: The commonest small words of these languages.
WORD_LANGUAGES = ["en", "de", "fr", "es"]
COMMON_WORDS = [
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "on", "with", "as", "be", "by",
    "der", "die", "und", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "ist", "dem", "nicht", "ein", "eine",
    "de", "la", "le", "et", "les", "un", "une", "du", "est", "pour", "que", "dans", "par", "sur", "au", "plus",
    "el", "y", "los", "se", "del", "las", "con", "no", "su", "para", "al", "lo", "como", "o", "es", "más"]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, SPACE + "+", -1), lambda w: w != "")


def times(values: Column, one: int) -> Column:
    """How often ``one`` is among ``values``."""
    return F.size(F.filter(values, lambda v: v == one))


def common_counts(words: Column) -> Column:
    """How often each common word occurs, how many words have no letter, and how many others there are.

    Each common word becomes one letter of a short string, in which counting is cheap.
    """
    letters = [chr(ord("0") + i) for i in range(1, len(COMMON_WORDS) + 1)]
    known = F.array(*map(F.lit, COMMON_WORDS))
    small = F.filter(F.transform(words, F.lower), lambda w: w.isin(COMMON_WORDS))
    spelled = F.array_join(F.transform(small, lambda w: F.char(F.array_position(known, w) + ord("0"))), "")
    bare = F.size(F.filter(words, lambda w: ~F.regexp_like(w, F.lit(r"\p{L}"))))
    return let(F.struct(spelled.alias("s"), bare.alias("bare")), lambda x: F.array(
        *(F.length(x["s"]) - F.length(F.replace(x["s"], F.lit(c), F.lit(""))) for c in letters), x["bare"], F.size(words) - F.length(x["s"]) - x["bare"]))


def repeated_words(words: Column) -> Column:
    """Words in three-word windows that occur more than once in the text."""
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - s, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def count(found: Column) -> Column:
        # Equal windows lie next to each other once sorted.
        placed = F.array_sort(F.transform(found, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        same = lambda a, b: F.coalesce(a["w"] == b["w"], F.lit(False))
        again = lambda order: F.filter(order, lambda x, j: same(x, F.get(order, j + 1)) | (j > 0) & same(x, F.get(order, F.greatest(j - 1, F.lit(0)))))
        starts = let(placed, lambda order: F.array_sort(F.transform(again(order), lambda x: x["i"])))
        return F.when(F.size(F.array_distinct(found)) < F.size(found), let(starts, covered)).otherwise(0)

    return F.when(F.size(words) > 3, let(windows, count)).otherwise(0)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with counts of words, symbols and repeats, and the histograms ``characters`` and ``common``."""
    value = F.coalesce(F.col(text), F.lit(""))
    size = lambda kept: F.length(F.regexp_replace(value, f"[^{kept}]+", ""))
    lines = F.filter(F.split(value, "\n", -1), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))

    def describe(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"), repeated_words(words).cast("long").alias("n_repeat_words"),
            common_counts(words).alias("common"))

    classes = F.array(*(size(c) for c in CLASSES.values()))
    return (docs.withColumn("_words", let(words_of(value), describe))
            .withColumn("word_chars", F.length(F.regexp_replace(value, SPACE + "+", "")).cast("long"))
            .withColumn("n_symbols", size("#*$%&|<>").cast("long"))
            .withColumn("n_dup_lines", let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"))
            .withColumn("characters", let(classes, lambda c: F.concat(c, F.array(F.length(value) - F.aggregate(c, F.lit(0), lambda a, b: a + b)))))
            .select("*", "_words.n_words", "_words.n_repeat_words", "_words.common").drop("_words"))


def references(measured: DataFrame, lang: str = "lang") -> list[dict]:
    """Shares of each class and common word over all texts of each language; one entry per language."""
    sizes = {"characters": len(CLASSES) + 1, "common": len(COMMON_WORDS) + 2}
    totals = [F.sum(F.col(c)[i]).alias(f"{c}_{i}") for c, n in sizes.items() for i in range(n)]
    rows = measured.where(F.col(lang).isNotNull()).groupBy(lang).agg(*totals).orderBy(lang).collect()
    found = [{"lang": row[lang]} | {c: [row[f"{c}_{i}"] / max(1, sum(row[f"{c}_{j}"] for j in range(n))) for i in range(n)] for c, n in sizes.items()} for row in rows]
    return [r for r in found if sum(r["characters"]) > 0]


def distance(histogram: str, reference: list[float]) -> Column:
    """Jensen-Shannon distance, from 0 to 1, of the shares in column ``histogram`` from those given."""
    terms = []
    for i, q in enumerate(reference):
        p, q = f"{histogram}[{i}]", f"{q!r}D"
        terms.append(f"if({p} > 0, {p} * log2(2 * {p} / ({p} + {q})), 0D) + if({q} > 0, {q} * log2(2 * {q} / ({p} + {q})), 0D)")
    return F.expr(f"sqrt(greatest(({' + '.join(terms)}) / 2, 0D))")


def judge(docs: DataFrame, most_characters: float = 0.25, most_common: float = 0.26, least_characters: int = 200,
          least_words: int = 100, text: str = "text", lang: str = "lang") -> DataFrame:
    """``docs`` (without the text) with the counts, both distances, ``base_failed`` and ``kept``.

    A text fails the base with under 50 words, or over half of them in repeated
    windows.  Others are kept unless they are long enough to judge and lie
    further than ``most_characters`` or ``most_common`` from every language.
    Common words are only known for, and only judge, ``WORD_LANGUAGES``.
    A null text has no words.  Without any language all distances are null and
    the base alone decides.
    """
    measured = stored(measure(docs, text).drop(text), "text-measures")
    known = references(measured, lang)
    total = lambda c: F.aggregate(c, F.lit(0), lambda a, b: a + b)
    share = lambda c: let(F.greatest(total(c), F.lit(1)), lambda n: F.transform(c, lambda x: x / n))

    def nearest(column: str, known: list[dict]) -> Column:
        each = [distance(column, r[column]) for r in known]
        return F.least(*each) if len(each) > 1 else each[0] if each else F.lit(None).cast("double")

    far = (((F.col("_size") >= least_characters) & (F.col("character_distance") > most_characters))
           | ((F.col("n_words") >= least_words) & (F.col("word_distance") > most_common)
              & F.coalesce(F.col(lang).isin(WORD_LANGUAGES), F.lit(True))))
    return (measured.withColumns({"_size": total(F.col("characters")), "characters": share(F.col("characters")), "common": share(F.col("common"))})
            .withColumns({"character_distance": nearest("characters", known),
                           "word_distance": nearest("common", [r for r in known if r["lang"] in WORD_LANGUAGES])})
            .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(far, F.lit(False))).drop("characters", "common", "_size"))
