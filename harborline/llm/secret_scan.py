"""Secret scans through a trigram inverted index.

Each rule's pattern gives a Boolean query over trigrams that every match must hold:
alternatives of trigram sets. The postings of those trigrams are intersected per
document, and only the documents left are searched with the pattern itself. Rules
without mandatory trigrams search every document.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from operator import or_
from re import _constants as sre
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harborline.llm import spans
from harborline.llm.spans import Rule

#: The rules that every scan has, in the order in which they are listed.
BASE = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, accept=lambda value: F.length(value) >= 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}"),
)
# Line breaks may be written as escapes, as in JSON, and lines may be indented or quoted.
_BREAK, _INDENT = r"(?:[\r\n]|\\[rn])", r"[\x20\t>|\"',#*]*+"
#: A private key up to its END line; without one, its headers and all lines of base64 that follow.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:"
    r"[^-]*+(?:-(?!----(?:BEGIN|END) )[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:(?:{_INDENT}{_BREAK})++{_INDENT}(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+"
    rf"(?:(?:{_INDENT}{_BREAK})++{_INDENT}[A-Za-z0-9+/=]++(?![^\s\\\"',])(?!\x20*[^\s\\\"',])|\s++[A-Za-z0-9+/=]{{40,}}+)*+)"
)
#: Credentials that carry their issuer's mark.
MARKED = (
    Rule("private_key", _PRIVATE_KEY),
    Rule("code_host", r"(gho|ghp|ghs|ghu)_[A-Za-z0-9]{36,}"),
    Rule("chat_app", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
#: Alternatives of one query beyond which its parts are no longer combined.
MOST_CLAUSES = 64


def _literals(parsed) -> list[set[str] | None]:
    """The pattern as a row of fixed parts, each a set of alternative strings; None where text can vary."""
    parts: list[set[str] | None] = []
    for kind, value in parsed:
        if kind is sre.LITERAL:
            parts.append({chr(value).lower()})
        elif kind is sre.SUBPATTERN:
            parts += _literals(value[3])
        elif kind is sre.BRANCH:
            parts.append(_whole([_literals(branch) for branch in value[1]]))
        elif kind is sre.MAX_REPEAT and value[:2] == (0, 1):
            some = _whole([_literals(value[2])])
            parts.append(some and some | {""})
        elif kind not in (sre.ASSERT, sre.ASSERT_NOT, sre.AT):
            parts.append(None)
    return parts


def _whole(branches: list[list[set[str] | None]]) -> set[str] | None:
    """All strings that the branches stand for, or None if one of them can vary."""
    if any(part is None for parts in branches for part in parts):
        return None
    return {"".join(choice) for parts in branches for choice in product(*parts)}


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams; every match holds all trigrams of at least one set.

    Empty if the pattern has no mandatory trigrams.
    """
    runs: list[set[str]] = [{""}]
    for part in _literals(_parser.parse(pattern)):
        if part is None:
            runs.append({""})
        elif len(runs[-1]) * len(part) <= MOST_CLAUSES:
            runs[-1] = {a + b for a in runs[-1] for b in part}
        else:
            runs.append(part)
    clauses = [frozenset()]
    for run in runs:
        choices = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in run}
        if frozenset() not in choices and len(clauses) * len(choices) <= MOST_CLAUSES:
            clauses = list({a | b for a in clauses for b in choices})
    return [c for c in sorted(clauses, key=sorted) if c]


def postings(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index of the given trigrams: one row (trigram, row) where a row's text holds it."""
    text = F.lower("text")
    held = F.array_compact(F.array(*[F.when(F.contains(text, F.lit(t)), F.lit(t)) for t in trigrams]))
    return documents.select("row", F.explode(held).alias("trigram"))


def _candidates(documents: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """The rules (``kinds``) whose trigram query each row fulfils.

    Postings meet by row, not by trigram, so a trigram that most documents hold makes no large group.
    """
    trigrams = sorted({t for query in queries.values() for clause in query for t in clause})
    held = postings(documents, trigrams).groupBy("row").agg(F.collect_set("trigram").alias("held"))

    def fulfils(clause: frozenset[str]) -> Column:
        return F.size(F.array_except(F.array(*map(F.lit, sorted(clause))), "held")) == 0

    kinds = [F.when(reduce(or_, map(fulfils, query)), F.lit(kind)) for kind, query in queries.items()]
    return held.select("row", F.array_compact(F.array(*kinds)).alias("kinds")).where(F.size("kinds") > 0)


def scan(documents: DataFrame, rules: tuple[Rule, ...] = BASE + MARKED, text: str = "text") -> DataFrame:
    """All columns of ``documents``, and ``secrets``: the spans of all rules in each text.

    Null texts count as empty. Rules search whole texts; each rule's matches don't
    overlap. A column that is already named ``secrets`` is replaced.
    """
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    columns = [c for c in documents.columns if c != "secrets"]
    whole = F.coalesce(F.col(text), F.lit(""))
    # Rows that share this hash share their candidates, which are checked anyway.
    rows = documents.select(F.struct(*columns).alias("columns"), whole.alias("text"),
                            F.xxhash64(*[c for c in columns if _hashable(documents, c)]).alias("row"))
    if queries:
        rows = rows.join(_candidates(rows, queries), "row", "left")

    def search(rank: int, rule: Rule) -> Column:
        found = spans.find(F.col("text"), rule, rank)
        return F.when(F.array_contains("kinds", rule.kind), found).otherwise(spans.none()) if rule.kind in queries else found

    return rows.select("columns.*", spans.together([search(i, r) for i, r in enumerate(rules)]).alias("secrets"))


def _hashable(rows: DataFrame, column: str) -> bool:
    return "map<" not in rows.schema[column].dataType.simpleString()
