"""The licence scan against plain Python and each rule against its own words."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from topiclens.llm.license_rules import Rule, signature_rules
from topiclens.llm.licenses import ANCHORS, licenses
from topiclens.session import read_table

PHRASES = {"mit license": "mit", "free free": "free", "cc by": "cc-by", "license": "any"}


def places(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    found = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    return len(words), tuple(sorted(found))


def test_phrases_equal_a_plain_scan(spark, odd_docs, small_tables):
    texts = [
        "MIT-License. mit\n license", "free free free", "submit license", "CC BY", "(cc)by", "ccby", "KMIT license", "MIT licenseé",
        "license", "  \x00 license \x7f", "cc by cc by", "mit license " * 3000,
    ]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").unionByName(odd_docs.select("text"))
    rows = rows.unionByName(read_table(spark, small_tables, "documents").select("text"))
    for r in rows.select("text", licenses(F.col("text"), PHRASES).alias("f")).collect():
        assert (r.f.n_words, tuple(sorted((p.start, p.label) for p in r.f.phrases))) == places(r.text), r.text[:80]


def plainest(pattern):
    """The words of a pattern without what it leaves open."""
    pattern = pattern.replace("(?:[^ ]+ ){1,12}", "someone ").replace("(?:[^ ]+ ){1,8}", "someone ")
    pattern = re.sub(r"\[cs\]", "s", pattern)
    while "(" in pattern:
        pattern = re.sub(r"\(\?:([^()]*)\)(\??)", lambda m: "" if m[2] else m[1].split("|")[0], pattern)
    return re.sub(r".\?", "", pattern)


def test_every_rule_finds_its_own_words(spark):
    rules = signature_rules()
    assert len(rules) > 400 and len({(r.label, r.pattern) for r in rules}) == len(rules)
    rows = [(i, f"Word {plainest(r.pattern).title()}, word") for i, r in enumerate(rules)]
    found = spark.createDataFrame(rows, "rule int, text string").repartition(8).select("rule", "text", licenses(F.col("text"), {}).alias("f"))
    rows = found.collect()
    assert [r.text for r in rows if not any(a in r.text.lower() for a in ANCHORS)] == []
    family = lambda label: label.split("-")[0]
    missed = [(rules[r.rule].label, r.text) for r in rows if family(rules[r.rule].label) not in {family(s.label) for s in r.f.signatures}]
    assert missed == []


def test_longer_and_earlier_rules_win(spark):
    rules = [Rule("notice", "license", "under the red license", 0.9), Rule("name", "red", "red license", 0.5), Rule("next", "license", "license of blue", 0.4)]
    texts = ["under the RED license of blue", "a red license of blue", "license of blue, red license", "red. red license!", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = {r.id: [(s.label, s.start, s.end) for s in r.f.signatures] for r in docs.select("id", licenses(F.col("text"), {}, rules).alias("f")).collect()}
    assert got == {0: [("notice", 0, 4)], 1: [("name", 1, 3)], 2: [("next", 0, 3), ("name", 3, 5)], 3: [("name", 1, 3)], 4: []}


def test_typical_notices(spark):
    expected = {
        "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
        "Licensed under the Apache License, Version 2.0 (the \"License\")": ["apache-2.0"],
        "SPDX-License-Identifier: MPL-2.0": ["mpl-2.0"],
        "Released under the MIT License. Docs: Creative Commons Attribution-ShareAlike 4.0 International License": ["cc-by-sa-4.0", "mit"],
        "The driver lost her license; permission was refused.": [],
    }
    docs = spark.createDataFrame([(t,) for t in expected], "text string")
    for r in docs.select("text", licenses(F.col("text"), {}).alias("f")).collect():
        assert sorted({s.label for s in r.f.signatures}) == expected[r.text]
    assert Counter(r.f.n_words for r in docs.limit(0).select(licenses(F.col("text"), {}).alias("f")).collect()) == {}
