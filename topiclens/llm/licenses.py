"""Find licences in texts: ordered signature rules behind a keyword filter.
Everything is a column expression."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from topiclens.llm.license_rules import Rule, signature_rules

# Words are runs of ASCII letters and digits and of everything beyond ASCII.
# Possessive runs are matched several times faster than greedy ones.
WORD = r"[\p{Alnum}\x{80}-\x{10FFFF}]++"
BETWEEN = r"[^\p{Alnum}\x{80}-\x{10FFFF}]++"
# Every signature holds one of these. Most texts hold none and are done.
ANCHORS = ("licen", "cc", "gpl", "commons", "permission", "redistribution", "domain", "wtfpl", "copyright", "advertising", "notice", "agreement")
RULE = "array<struct<order:int,label:string,keyword:string,pattern:string,weight:double>>"
SPAN = "array<struct<start:int,end:int,order:int,label:string,weight:double>>"


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it occurs."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _listed(rules: list[Rule]) -> Column:
    """The rules as one constant."""
    rows = [
        {"order": i, "label": r.label, "keyword": r.keyword, "pattern": f"(?i)(?<![^ ]){r.pattern} ", "weight": r.weight}
        for i, r in enumerate(rules)
    ]
    return F.from_json(F.lit(json.dumps(rows)), RULE)


def _phrase_rules(phrases: dict[str, str]) -> list[Rule]:
    """Rules that match the first word of each phrase where the others follow,
    so places may overlap."""
    rules = []
    for phrase, label in phrases.items():
        first, *rest = phrase.split()
        follow = f"(?= {' '.join(rest)} )" if rest else ""
        rules.append(Rule(label, max(phrase.split(), key=len), first + follow, 0.5))
    return rules


def _words(text: Column) -> Column:
    """Number of words of normalized text, each with a space after it."""
    return F.regexp_count(text, F.lit(" "))


def _spans(text: Column, rule: Column) -> Column:
    """Where ``rule`` matches normalized text, in words: the pieces between the
    matches and the matches themselves are counted in turn."""
    span = lambda start, end: F.struct(
        start.alias("start"), end.alias("end"), rule["order"].alias("order"), rule["label"].alias("label"), rule["weight"].alias("weight")
    )

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + _words(piece["gap"])
        end = start + _words(piece["match"])
        return F.struct(end.alias("at"), F.array_append(state["spans"], span(start, end)).alias("spans"))

    matches = F.regexp_extract_all(text, rule["pattern"], F.lit(0))
    none = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    # The last piece has no match after it.
    pieces = lambda found: F.arrays_zip(F.slice(F.split(text, rule["pattern"]), F.lit(1), F.size(found)).alias("gap"), found.alias("match"))
    return _bound(matches, lambda found: F.aggregate(pieces(found), none, add)["spans"])


def _matched(text: Column, words: Column, rules: list[Rule]) -> Column:
    """Spans of all ``rules`` whose keyword is among ``words``."""
    near = F.filter(_listed(rules), lambda rule: F.array_contains(words, rule["keyword"]))
    return F.flatten(F.transform(near, lambda rule: _spans(text, rule)))


def _settled(spans: Column) -> Column:
    """Drop each span that a longer one holds, or an equal one of an earlier
    rule. Of two that overlap in part, the one of the earlier rule stays."""
    ranked = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], -s["end"], s["order"], s.alias("span"))))["span"]
    none = F.struct(F.lit(None).cast(SPAN[6:-1]).alias("last"), F.array().cast(SPAN).alias("kept"))

    def weigh(state: Column, span: Column) -> Column:
        last, kept = state["last"], state["kept"]
        apart = last.isNull() | (span["start"] >= last["end"])
        better = (span["end"] > last["end"]) & (span["order"] < last["order"])
        return (
            F.when(apart, F.struct(span.alias("last"), F.when(last.isNull(), kept).otherwise(F.array_append(kept, last)).alias("kept")))
            .when(better, F.struct(span.alias("last"), kept.alias("kept")))
            .otherwise(state)
        )

    finish = lambda state: F.when(state["last"].isNull(), state["kept"]).otherwise(F.array_append(state["kept"], state["last"]))
    return F.aggregate(ranked, none, weigh, finish)


def licenses(text: Column, phrases: dict[str, str], rules: list[Rule] | None = None) -> Column:
    """Licences that ``text`` names, as a struct of

    * ``n_words``: its words, runs of anything but ASCII signs and white space,
    * ``phrases``: every place of ``phrases`` (lower-case words to label),
    * ``signatures``: what the rules find, without spans that others cover.

    Places are structs of ``start`` and ``end`` in words from 0, ``label`` and
    ``weight``. A phrase's place ends after its first word. Letters A to Z match
    in either case. Null and empty texts have no words and no places.
    """
    rules = signature_rules() if rules is None else rules
    wanted = _phrase_rules(phrases)
    anchors = F.array(*[F.lit(a) for a in dict.fromkeys([*ANCHORS, *(r.keyword for r in wanted)])])
    text = F.coalesce(text, F.lit(""))
    # Lower case of all letters only serves to rule texts out.
    may_hold = _bound(F.lower(text), lambda low: F.exists(anchors, lambda a: F.contains(low, a)))
    normal = F.concat(F.trim(F.regexp_replace(text, BETWEEN, " ")), F.lit(" "))

    def scan(normal: Column) -> Column:
        keywords = sorted({r.keyword for r in [*wanted, *rules]})
        present = F.array_intersect(F.array(*[F.lit(k) for k in keywords]), F.split(F.lower(normal), " "))
        return _bound(present, lambda words: F.struct(
            _matched(normal, words, wanted).alias("phrases"), _settled(_matched(normal, words, rules)).alias("signatures")
        ))

    nothing = F.struct(F.array().cast(SPAN).alias("phrases"), F.array().cast(SPAN).alias("signatures"))
    found = F.when(may_hold, _bound(normal, scan)).otherwise(nothing)
    count = F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("n_words")
    return _bound(found, lambda f: F.struct(count, f["phrases"].alias("phrases"), f["signatures"].alias("signatures")))
