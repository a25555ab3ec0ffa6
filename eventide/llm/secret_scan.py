"""Secret scans with a trigram index, in SQL functions alone.

From each rule's regular expression follows a Boolean query over trigrams. The index keeps a
posting (trigram, document) for every trigram that some query asks for; intersecting the postings
leaves candidate documents for each rule, and the expression itself then runs over those. A rule
whose matches share no trigram, such as a long run of hex digits, runs over every text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.trigrams import trigram_query


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and the least length of the match's group ``group``."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: The header of a private key with all up to its footer; alone where another block or the text's end comes first.
PRIVATE_KEY = (r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
               r"(?:(?:[^-]++|-(?!----(?:BEGIN |END [A-Z ]*PRIVATE KEY-----)))*+-----END [A-Z ]*PRIVATE KEY-----)?")
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", PRIVATE_KEY),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_app", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("maps_key", r"AIza[0-9A-Za-z_-]{35}"),
    Rule("payment", r"sk_live_[0-9A-Za-z]{16,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}"),
    Rule("url_login", r"://[^\s/:@]*:[^\s/@]+@"),
)
SPANS = "array<struct<start: bigint, kind_no: int, end: bigint>>"


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """(trigram, doc_id) for those of ``trigrams`` that a text holds in any case."""
    low = docs.select("doc_id", F.lower("text").alias("low"))
    held = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]))
    return low.select("doc_id", F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(doc_id, rule_nos) of the documents that hold all trigrams of some clause of a rule's query."""
    wanted = [(no, clause_no, trigram, len(clause)) for no, rule in enumerate(rules)
              for clause_no, clause in enumerate(trigram_query(rule.pattern) or []) for trigram in sorted(clause)]
    clauses = docs.sparkSession.createDataFrame(wanted, "rule_no int, clause_no int, trigram string, size int")
    postings = trigram_postings(docs, sorted({trigram for _, _, trigram, _ in wanted}))
    return (postings.join(F.broadcast(clauses), "trigram")  # as long as the rules, whatever the corpus
            .groupBy("doc_id", "rule_no", "clause_no", "size").agg(F.count_distinct("trigram").alias("held"))
            .where("held = size").groupBy("doc_id").agg(F.collect_set("rule_no").alias("rule_nos")))


def match_spans(text: Column, rule: Rule, kind_no: int) -> Column:
    """Character spans of the leftmost matches that don't overlap, without those that are too short.

    Positions follow from the lengths of the matches and of the texts between them.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    judged = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else matches
    parts = F.arrays_zip(F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
                         F.transform(matches, F.length).alias("size"), F.transform(judged, F.length).alias("judged"))
    none = F.expr(f"CAST(array() AS {SPANS})")
    first = F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans"))

    def add(state: Column, part: Column) -> Column:
        start = state.at + part.gap
        end = start + F.coalesce(part["size"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind_no).alias("kind_no"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(part.judged >= rule.least, F.concat(state.spans, F.array(span)))
                        .otherwise(state.spans).alias("spans"))

    return F.when(F.regexp_like(text, pattern), F.aggregate(parts, first, add, lambda state: state.spans)).otherwise(none)


def secret_spans(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc, text, spans) for each row of ``docs``: all its columns as a struct, its text, its secrets.

    Spans are structs (start, kind_no, end) in characters, end exclusive, ordered by start and then
    by the rules' order. Null texts count as empty, and a row without a doc_id is searched too.
    """
    found = candidates(docs, rules).select(F.col("doc_id").alias("found_id"), "rule_nos")
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("own_id"), F.coalesce("text", F.lit("")).alias("text"))
    joined = rows.join(found, F.col("own_id").eqNullSafe(F.col("found_id")), "left")
    spans = [match_spans(F.col("text"), rule, no) if trigram_query(rule.pattern) is None else
             F.when(F.array_contains("rule_nos", no), match_spans(F.col("text"), rule, no)) for no, rule in enumerate(rules)]
    none = F.expr(f"CAST(array() AS {SPANS})")
    return joined.select("doc", "text", F.array_sort(F.concat(*[F.coalesce(s, none) for s in spans])).alias("spans"))


def span_list(spans: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Spans as text: ``kind:start:end``, separated by commas."""
    names = F.array(*[F.lit(r.kind) for r in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind_no), s.start, s.end)), ",")


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mark``; spans that overlap give one mark."""
    first = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("kept"))

    def cut(state: Column, span: Column) -> Column:
        before = F.substring(text, (state.at + 1).cast("int"), (span.start - state.at).cast("int"))
        return F.struct(F.greatest(state.at, span.end).alias("at"),
                        F.when((span.start >= state.at) & ((span.start > 0) | (state.at == 0)), F.concat(state.kept, F.array(before)))
                        .otherwise(state.kept).alias("kept"))

    rest = lambda state: F.concat(state.kept, F.array(F.substring(text, (state.at + 1).cast("int"), F.length(text))))
    return F.when(F.size(spans) == 0, text).otherwise(F.array_join(F.aggregate(spans, first, cut, rest), mark))
