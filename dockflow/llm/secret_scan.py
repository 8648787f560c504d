"""Secrets in documents, found with a trigram index.

From the regular expression of each rule follows which trigrams any match must
contain, as alternatives of sets. An inverted index lists, for each of those
trigrams, the documents that have it; intersecting its postings gives the few
documents that a rule can match at all, and only these are searched. A rule whose
matches need no particular trigram is held against every document.

The candidates are handed to the search as hashed buckets of their ids, whose
number is bounded. A bucket may let pass further documents, which the search then
finds to be without a match, so the result never depends on the index.

Offsets count code points. Null texts count as empty. Documents that share an id,
or have none, share their postings and are searched each. An empty table has an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.common import bucket_of, read_table, text_of
from dockflow.operators.materialize import materialize


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``min_chars`` characters."""

    kind: str
    pattern: str
    min_chars: int = 0
    group: int = 0


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         8, 2),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("repository", r"gh[opusr]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
#: Kinds that every report counts, in the order that ties are listed in.
BASE_KINDS = ("assign", "access", "hex")

#: Letters from the most to the least frequent one.
LETTERS = "etaoinshrdlcumwfgypbvkjxqz"
#: While reading a pattern from the left: the last characters that are certain, and the trigrams so far.
State = tuple[str, frozenset[str]]


def required_trigrams(pattern: str, most: int = 64) -> set[frozenset[str]]:
    """Alternatives, in lower case: any match has all trigrams of at least one of them.

    An empty alternative means that a match may have none, so all texts must be searched.
    """
    found = {grams for _, grams in _read(regex_parser.parse(pattern), {("", frozenset())}, most)}
    return {g for g in found if not any(other < g for other in found)}


def _read(nodes: Iterable, states: set[State], most: int) -> set[State]:
    for op, value in nodes:
        name = str(op)
        if name == "LITERAL":
            states = {_append(s, chr(value).lower()) for s in states}
        elif name == "IN" and len(value) <= 8 and all(str(o) == "LITERAL" for o, _ in value):
            states = {_append(s, chr(c).lower()) for s in states for _, c in value}
        elif name == "SUBPATTERN":
            states = _read(value[-1], states, most)
        elif name == "BRANCH":
            states = {s for branch in value[1] for s in _read(branch, states, most)}
        elif name in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
            low, high, inner = value
            once = _read(inner, states, most)
            states = (once if low else states | once) if high == 1 else _cut(once if low else states)
        elif name != "AT":
            states = _cut(states)
        if len(states) > most:
            states = _cut(states)
    return states


def _append(state: State, char: str) -> State:
    text, grams = state[0] + char, state[1]
    return text[-2:], grams | {text} if len(text) == 3 else grams


def _cut(states: set[State]) -> set[State]:
    """What comes next can't be told, so no trigram goes across this place."""
    return {("", grams) for _, grams in states}


def telling_trigrams(grams: Iterable[str]) -> list[str]:
    """The one or two that are rarest in running text: those with signs or digits, or with rare letters."""
    rarest = sorted(grams, key=lambda g: (-sum(LETTERS.find(c) % 27 for c in g), g))
    return rarest[:2] if rarest and rarest[0].isalpha() else rarest[:1]


def candidate_buckets(docs: DataFrame, rules: tuple[Rule, ...], doc_id: str, text: str) -> DataFrame:
    """``bucket`` and ``may``, whose bit i is set if rule i can match a document of the bucket."""
    # Fewer trigrams let some more texts pass, but looking for them is most of the work.
    queries = [(i, telling_trigrams(grams)) for i, rule in enumerate(rules)
               for grams in sorted(required_trigrams(rule.pattern), key=sorted) if grams]
    grams = sorted({g for _, own in queries for g in own})
    low = docs.select(F.col(doc_id).alias("doc_id"), F.lower(text_of(text)).alias("low"))
    has = F.array(*(F.when(F.contains(F.col("low"), F.lit(g)), F.lit(g)) for g in grams))
    postings = materialize(
        low.select("doc_id", F.array_compact(has).alias("trigrams"))
        .select("doc_id", F.explode("trigrams").alias("trigram")), "trigram_postings")
    asked = docs.sparkSession.createDataFrame(
        [(n, 1 << i, g, len(own)) for n, (i, own) in enumerate(queries) for g in own],
        "query int, flag int, trigram string, needs int")
    return (postings.join(F.broadcast(asked), "trigram").groupBy("doc_id", "query", "flag", "needs")
            .count().filter("count >= needs")
            .groupBy(bucket_of("doc_id").alias("bucket"))
            .agg(F.bit_or("flag").alias("may")))


def _matches(text: Column, rule: Rule, rank: int) -> Column:
    """The rule's matches in a text as an array of (start, rank, stop)."""
    pattern = F.lit(rule.pattern)
    none = F.array().cast("array<struct<start:int,rank:int,stop:int>>")
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("all"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        stop = start + F.coalesce(F.length(part["all"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), stop.alias("stop"))
        good = F.coalesce(F.length(part["value"]) >= max(1, rule.min_chars), F.lit(False))
        return F.struct(stop.alias("at"), F.when(good, F.concat(done["found"], F.array(span)))
                        .otherwise(done["found"]).alias("found"))

    first = F.struct(F.lit(0).alias("at"), none.alias("found"))
    return F.when(F.rlike(text, pattern), F.aggregate(parts, first, step)["found"]).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """doc_id and ``secrets`` of every row: an array of (start, rank, stop), rank being the rule's place."""
    buckets = candidate_buckets(docs, rules, doc_id, text)
    rows = docs.select(F.col(doc_id).alias("doc_id"), text_of(text).alias("text"),
                       bucket_of(doc_id).alias("bucket"))
    rows = rows.join(F.broadcast(buckets), "bucket", "left")
    found = []
    for i, rule in enumerate(rules):
        own = _matches(F.col("text"), rule, i)
        if frozenset() not in required_trigrams(rule.pattern):
            may = F.coalesce("may", F.lit(0)).bitwiseAND(1 << i) != 0
            own = F.when(may, own).otherwise(F.array().cast("array<struct<start:int,rank:int,stop:int>>"))
        found.append(own)
    return rows.select("doc_id", F.array_sort(F.concat(*found)).alias("secrets"))


def _listed(spans: Column, rules: tuple[Rule, ...]) -> Column:
    kinds = F.array(*(F.lit(r.kind) for r in rules))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["rank"]), s["start"], s["stop"])), ",")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the places of its secrets and how many there are of the main kinds."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    ranks = F.transform("secrets", lambda s: s["rank"])
    count = [(F.size("secrets") - F.size(F.array_remove(ranks, i))).cast("long").alias(f"n_{kind}")
             for i, kind in enumerate(BASE_KINDS)]
    base = F.filter("secrets", lambda s: s["rank"] < len(BASE_KINDS))
    return found.select("doc_id", *count, F.sha2(_listed(base, RULES), 256).alias("base_sha256"),
                        _listed(F.col("secrets"), RULES).alias("spans"))
