"""Credentials in texts, found through a trigram index.

Scanning for one more kind of secret should not mean one more pass over all
texts.  Each rule's regular expression yields the trigrams that a match must
hold; an index lists the rows that have them, and only rows in the intersection
of their postings are searched.  Rules without a mandatory trigram search every
text.  All of it is Spark SQL.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrscope.llm.trigrams import trigram_query
from cdrscope.sources.tables import read

# Running totals are summed in blocks of so many items.
BLOCK = 1000


class Rule(NamedTuple):
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters; shorter ones use up their text."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16,}"),
]
# Published formats of access tokens and keys.
RULES = BASE_RULES + [
    Rule("github", "gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", "AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
]


def postings(texts: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """The index: a row (row_key, trigram) for each of ``trigrams`` in each of ``texts`` (row_key, text), case ignored."""
    folded = texts.select("row_key", F.lower("text").alias("folded"))
    held = F.array_compact(F.array(*(F.when(F.col("folded").contains(t), F.lit(t)) for t in trigrams)))
    return folded.select("row_key", F.explode(held).alias("trigram"))


def candidates(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The rules that may match each of ``texts`` (row_key, text), by their trigrams: row_key, kinds."""
    wanted = [(rule.kind, number, 1 << bit, (1 << len(every)) - 1, trigram)
              for rule in rules for number, every in enumerate(sorted(map(sorted, trigram_query(rule.pattern))))
              for bit, trigram in enumerate(every)]
    names = ["kind", "clause", "bit", "all_bits", "trigram"]
    clauses = texts.sparkSession.range(1).select(F.inline(F.array(*(
        F.struct(*(F.lit(value).cast("string" if isinstance(value, str) else "long").alias(name)
                   for name, value in zip(names, row))) for row in wanted))))
    # The rules' own trigrams: a small table whatever the input.
    return (postings(texts, sorted({row[-1] for row in wanted})).join(F.broadcast(clauses), "trigram")
            .groupBy("row_key", "kind", "clause", "all_bits").agg(F.bit_or("bit").alias("bits"))
            .where("bits = all_bits").groupBy("row_key").agg(F.collect_set("kind").alias("kinds")))


def _running_totals(numbers: F.Column) -> F.Column:
    """The sums of the first 1, 2, ... of ``numbers``; by blocks, as every step copies the sums before it."""
    def totals(values: F.Column) -> F.Column:
        start = F.array(F.lit(0).cast("long"))
        return F.slice(F.aggregate(values, start, lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x))),
                       F.lit(2), F.size(values))

    starts = F.when(F.size(numbers) > 0, F.sequence(F.lit(1), F.size(numbers), F.lit(BLOCK))).otherwise(F.array().cast("array<int>"))
    blocks = F.transform(starts, lambda at: totals(F.slice(numbers, at, F.lit(BLOCK))))
    ends = totals(F.transform(blocks, lambda block: F.element_at(block, -1)))
    return F.flatten(F.zip_with(blocks, ends, lambda block, end: F.transform(
        block, lambda x: x + end - F.element_at(block, -1))))


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """All matches of ``rules`` in ``docs`` (doc_id, text): doc_id and spans (start, rank, kind, end).

    Spans count in characters (code points), without the one at ``end``; they are
    ordered by start, then by the rule's place in ``rules`` (``rank``).  Matches of
    one rule don't overlap, those of different rules may.  Every row of ``docs``
    gives one row, also if ids are null or repeated; a null text has no spans, and
    other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Ids and texts together: copies of a text don't share a key, and nor do rows without an id.
    texts = texts.withColumn("row_key", F.xxhash64("doc_id", "text"))
    indexed = [rule for rule in rules if all(trigram_query(rule.pattern))]
    if indexed:
        texts = texts.join(candidates(texts.select("row_key", "text"), indexed), "row_key", "left")

    def searched(rule: Rule, found: F.Column) -> F.Column:
        return F.when(F.array_contains("kinds", rule.kind), found) if rule in indexed else found

    matches = texts.select("doc_id", *(column for n, rule in enumerate(rules) for column in (
        searched(rule, F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))).alias(f"found_{n}"),
        searched(rule, F.split("text", rule.pattern, -1)).alias(f"between_{n}"))))
    ends = matches.select("*", *(
        _running_totals(F.zip_with(f"found_{n}", F.slice(f"between_{n}", F.lit(1), F.size(f"found_{n}")),
                                   lambda match, before: (F.length(match) + F.length(before)).cast("long"))).alias(f"ends_{n}")
        for n in range(len(rules))))

    def spans(n: int, rule: Rule) -> F.Column:
        kept = F.filter(F.arrays_zip(F.col(f"found_{n}").alias("match"), F.col(f"ends_{n}").alias("end")),
                        lambda x: F.length(F.regexp_extract(x["match"], rule.pattern, rule.group)) >= rule.least)
        places = F.transform(kept, lambda x: F.struct(
            (x["end"] - F.length(x["match"])).alias("start"), F.lit(n).alias("rank"), F.lit(rule.kind).alias("kind"), x["end"].alias("end")))
        return F.coalesce(places, F.array().cast("array<struct<start:bigint,rank:int,kind:string,end:bigint>>"))

    return ends.select("doc_id", F.sort_array(F.concat(*(spans(n, rule) for n, rule in enumerate(rules)))).alias("spans"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: how many of each base kind, a digest of those, and the places of all."""
    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def of_kind(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda x: x["rank"] < len(BASE_RULES))
    return find_secrets(read(spark, tables_dir, "documents")).select(
        "doc_id", *(of_kind(rule.kind) for rule in BASE_RULES), F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))
