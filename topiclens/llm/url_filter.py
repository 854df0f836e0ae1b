"""Allow or block URLs: by rules where one fits, else by a naive Bayes
classifier over the words of host and path."""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topiclens.llm.tables import stored
from topiclens.session import spread

# Longer words are found by as many first letters.
PIECE = 20
# URLs of each verdict that the classifier is fitted on, at most.
SAMPLE = 25_000
LETTERS = re.compile("[a-z]+")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.substr(url, F.instr(url, "://") + 3))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest of ``rules`` that fits.

    A rule is a host and the start of a path, such as ``example.com/en/``, and
    maps to its verdict. It fits the host and all its subdomains."""
    choice = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        choice = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict"))).otherwise(choice)
    return choice


def corpus_words(texts: DataFrame) -> DataFrame:
    """``word`` and ``count`` of all words of a to z in ``texts(html)``."""
    plain = F.regexp_replace(F.lower("html"), "<[^>]*>", " ")
    words = spread(texts).select(F.explode(F.split(plain, "[^a-z]+")).alias("word"))
    return words.where("word <> ''").groupBy("word").agg(F.count("*").alias("count"))


def split_name(name: str, known: dict[str, int], total: int) -> list[str]:
    """The likeliest split of ``name`` into words, by Viterbi search over word
    frequencies. An unknown word is ten times less likely for each letter."""
    longest = max(map(len, known), default=0)
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(max(0, end - max(longest, PIECE)), end):
            seen = known.get(name[start:end])
            odds = math.log(seen) if seen else math.log(10) * (1 - (end - start))
            options.append((best[start][0] + odds - math.log(total), start))
        best.append(max(options))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def host_words(hosts: DataFrame, words: DataFrame) -> DataFrame:
    """Split the distinct ``host`` of ``hosts`` into words, given how often the
    corpus has each of ``words(word, count)``. Only words that occur in a host
    meet it, by a join, so neither table has to fit anywhere."""
    total = words.agg(F.sum("count")).first()[0] or 1
    start = F.explode(F.sequence(F.lit(1), F.length("host"))).alias("start")
    ends = F.transform(F.sequence(F.lit(1), F.lit(PIECE)), lambda n: F.substr("host", F.col("start"), n))
    hosts = stored(hosts.select("host").distinct(), "url-hosts")
    pieces = hosts.where("host <> ''").select("host", start).select("host", F.explode(F.array_distinct(ends)).alias("piece"))
    pieces = pieces.where(F.col("piece").rlike("^[a-z]+$")).distinct()
    words = words.withColumn("piece", F.substring("word", 1, PIECE))
    held = pieces.join(words, "piece").where((F.length("word") <= PIECE) | F.contains("host", F.col("word")))
    found = held.groupBy("host").agg(F.collect_list(F.struct("word", "count")).alias("known"))

    @F.pandas_udf("array<string>")
    def split(names: pd.Series, known: pd.Series) -> pd.Series:
        def one(host, pairs):
            counts = {p["word"]: p["count"] for p in pairs} if pairs is not None else {}
            return [word for name in LETTERS.findall(host) for word in split_name(name, counts, total)]

        return pd.Series([one(*pair) for pair in zip(names, known)])

    return stored(hosts.join(found, "host", "left").select("host", split("host", "known").alias("host_words")), "url-host-words")


def fit_classifier(labelled: DataFrame) -> tuple[dict[str, float], float]:
    """Multinomial naive Bayes on a bounded sample of ``labelled(page_id,
    tokens, blocked)``: for each token how much it speaks for blocking, and the
    same for a URL without tokens. Without examples nothing is blocked.

    Each verdict has a sample of its own, drawn by page, so no URL that many
    pages share can fill it. How common the verdicts are is counted over all."""
    size = {row.blocked: row["count"] for row in labelled.groupBy("blocked").count().collect()}
    if len(size) < 2:
        return {}, 1.0 if size.get(True) else -1.0
    draw = lambda side: labelled.where(F.col("blocked") == side).orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE)
    sample = stored(draw(True).unionByName(draw(False)), "url-sample")
    sides = [F.count_if(F.col("blocked") == side).alias(name) for name, side in (("block", True), ("allow", False))]
    counts = sample.select(F.explode("tokens").alias("token"), "blocked").groupBy("token").agg(*sides).toPandas()
    totals = {side: counts[side].sum() + len(counts) for side in ("block", "allow")}
    weights = {
        row.token: math.log((row.block + 1) / totals["block"]) - math.log((row.allow + 1) / totals["allow"])
        for row in counts.itertuples()
    }
    return weights, math.log(size[True] / size[False])


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Judge the URLs of ``pages(page_id, url, html)``.

    Returns ``page_id``, ``host``, ``path``, the ``rule`` that fits, if any,
    and ``verdict``. URLs with a rule teach the classifier how to judge the
    others: hosts are split into words of the pages' own text, and host and
    path tokens are scored together. Null URLs and those without ``://`` have
    an empty host and path and are judged by the share of blocked URLs.
    """
    host, path = url_parts(F.col("url"))
    urls = stored(pages.select("page_id", host.alias("host"), path.alias("path")), "urls")
    words = host_words(urls, stored(corpus_words(pages.select("html")), "url-words"))
    path_tokens = F.filter(F.split(F.lower("path"), r"[^\p{L}\p{N}]+"), lambda t: t != "")
    judged = urls.join(words, "host").select(
        "page_id", "host", "path", F.concat("host_words", path_tokens).alias("tokens"),
        fitting_rule(F.col("host"), F.col("path"), rules).alias("fit"),
    )
    labelled = judged.where("fit is not null").select("page_id", "tokens", (F.col("fit.verdict") == "block").alias("blocked"))
    weights, prior = fit_classifier(labelled)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for tokens in batches:
            yield tokens.map(lambda ts: prior + sum(weights.get(t, 0.0) for t in ts))

    guess = F.when(score("tokens") > 0, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", guess).alias("verdict"))
