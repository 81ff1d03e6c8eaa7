"""Secrets in the whole history of a collection of texts, each version scanned once.

Every version of every text is addressed by a checksum of its content.  A
ledger records which rules, at which version, have looked at which content,
and what they found.  A run scans only pairs of content and rule that the
ledger lacks, adds them to it, and joins the findings back to all places where
the content occurs.  Repeated texts, unchanged files and reruns therefore cost
a lookup, and a changed rule costs one scan of each distinct text.

All of this is column expressions and joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.storage import path_exists


class Rule(NamedTuple):
    """A pattern for one kind of secret; raise ``version`` with every change of the others.

    A match counts if its group ``value`` has ``shortest`` characters or more.
    ``sign`` is a pattern found in every text with a match, and quicker to test.
    """

    kind: str
    pattern: str
    sign: str
    value: int = 0
    shortest: int = 1
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}/{self.version}"


#: Rules in the order of results.  A run of characters is tried only from its start, and long
#: repeats never give characters back, so no text costs more than in proportion to its length.
RULES = (
    Rule("assign", r"(?i)(password|passwd|secret|token|api_?key)[\"']?+\x20*+[:=]\x20*+[\"']?+([A-Za-z0-9+/_.=-]++)",
         "(?i)pass|secret|token|api", value=2, shortest=8),
    Rule("access", "AKIA[A-Z0-9]++", "AKIA", shortest=16),
    Rule("hex", "(?<![0-9a-f])[0-9a-f]{32,}+", "[0-9a-f]{32}"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]++ ){0,3}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]++-----END (?:[A-Z]++ ){0,3}PRIVATE KEY-----)?+",
         "PRIVATE KEY"),
    Rule("service_token", r"(?<![A-Za-z0-9_])(?:gh[opsur]_[A-Za-z0-9]{36,}+|xox[abprs]-[A-Za-z0-9-]{20,}+|AIza[A-Za-z0-9_-]{35,}+)",
         "gh[opsur]_|xox[abprs]-|AIza"),
    Rule("signed_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{16,}+", "eyJ"),
    Rule("url_password", r"://[A-Za-z0-9._%+-]{1,64}+:[^\s/@:]{3,64}+@[A-Za-z0-9.-]++", "://[^/@]{1,130}@"),
)
SPANS = "array<struct<start:int,end:int,kind:int>>"
LEDGER = "content binary, rules array<string>, spans array<struct<start:int,end:int,rule:string>>"
#: Copies of one text are dealt to so many tasks when findings are joined back.
SHARES = 16


def matches(text: Column, rule: Rule) -> Column:
    """Start, end (in characters) and rule of the matches of ``rule`` that are long enough."""
    kind = "array<struct<start:int,end:int,rule:string>>"
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    # The text between matches gives their places.
    pieces = F.zip_with(F.split(text, rule.pattern, -1), found, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        value = F.regexp_extract(piece["match"], rule.pattern, rule.value) if rule.value else piece["match"]
        span = F.array(F.struct(start.alias("start"), end.alias("end"), F.lit(rule.name).alias("rule")))
        spans = F.when(F.length(value) >= rule.shortest, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.cast(kind).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("spans"))
    return F.when(F.regexp_like(text, F.lit(rule.sign)), F.aggregate(pieces, start, step, lambda state: state["spans"])).otherwise(
        F.array().cast(kind))


def content_address(text: Column) -> Column:
    """SHA-256 of the text; a null text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LEDGER).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], LEDGER)


def scan_unseen(versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES, text: str = "text") -> None:
    """Apply to every distinct text the rules that haven't seen it, and add the findings to the ledger at ``ledger``.

    Repeated texts are dropped before and after the shuffle, so one with a
    third of all rows sends one row per task.  A stopped run adds nothing, and
    two runs at once at worst record the same finding twice.
    """
    names = F.array(*(F.lit(r.name) for r in rules))
    contents = versions.select(content_address(F.col(text)).alias("content"), F.col(text).alias("_text")).where("_text <> ''").dropDuplicates(["content"])
    seen = read_ledger(versions.sparkSession, ledger).groupBy("content").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("_seen"))
    due = contents.join(seen, "content", "left").withColumn("rules", F.array_except(names, F.coalesce("_seen", F.array().cast("array<string>"))))
    none = F.array().cast("array<struct<start:int,end:int,rule:string>>")
    spans = F.concat(*(F.when(F.array_contains("rules", r.name), matches(F.col("_text"), r)).otherwise(none) for r in rules))
    due.where(F.size("rules") > 0).select("content", "rules", spans.alias("spans")).write.mode("append").parquet(ledger)


def find_secrets(versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """Every row of ``versions`` without its text, with ``content`` (its address) and ``secrets``.

    ``secrets`` holds start and end in characters and the place of the rule in
    ``rules``, by start and then rule.  It is empty for texts without any, and
    for null and empty ones.  Columns of these two names are replaced.  Rows
    may repeat.  ``ledger`` is a folder that all runs over the same collection
    share; what it already covers isn't scanned again.
    """
    scan_unseen(versions, ledger, rules, text)
    order = {r.name: i for i, r in enumerate(rules)}
    place = F.create_map(*(F.lit(x) for pair in order.items() for x in pair))
    current = F.filter("spans", lambda s: s["rule"].isin(list(order)))
    numbered = F.transform(current, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.element_at(place, s["rule"]).alias("kind")))
    found = (read_ledger(versions.sparkSession, ledger).where(F.size(current) > 0).select("content", numbered.alias("s"))
             .groupBy("content").agg(F.flatten(F.collect_list("s")).alias("s"))
             .select("content", F.array_sort(F.array_distinct("s"), by_start).alias("secrets")))
    kept = [c for c in versions.columns if c not in (text, "content", "secrets")]
    rows = versions.select(*kept, content_address(F.col(text)).alias("content"))
    share = F.pmod(F.xxhash64(*kept), F.lit(SHARES)) if kept else F.lit(0).cast("long")
    copies = found.withColumn("_share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SHARES - 1).cast("long"))))
    return rows.withColumn("_share", share).join(copies, ["content", "_share"], "left").select(
        *kept, "content", F.coalesce("secrets", F.array().cast(SPANS)).alias("secrets"))


def by_start(a: Column, b: Column) -> Column:
    """Order of two spans by start and then rule."""
    place = lambda s: F.struct(s["start"], s["kind"], s["end"])
    return F.when(place(a) < place(b), -1).when(place(a) > place(b), 1).otherwise(0)
