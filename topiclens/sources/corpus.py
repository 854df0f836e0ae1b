"""Parsers of the text files and stored tables around the topic model:
stopword file, segmentation lexicon, keyed corpus, mixture file, stored
weighted topics and the vocabulary text form.

Each parser returns accepted rows, and where the input can be malformed a
matching frame of rejected lines with the first reason that applies. All of
them are narrow projections and regex expressions, so Spark reads only the
needed columns and never shuffles except to deduplicate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topiclens.functions.text import trim_white_space

# A signed 64-bit id written with 1 to 19 ASCII digits.
ID_DIGITS = r"^[0-9]{1,19}$"
# A decimal number with an optional exponent, as Java writes doubles.
DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"
# The shape of one mixture line after trimming.
MIXTURE_LINE = r"^\(([^,\s]*),\[([^\s\]]*)\]\)$"

MIXTURE_WIDTH = 20


def parse_id(text):
    return F.when(text.rlike(ID_DIGITS), text.try_cast("bigint"))


def load_stopwords(stopword_lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Distinct stopword terms: lines trimmed of Unicode white space, blank
    lines dropped, case kept."""
    term = trim_white_space(F.col(line_col))
    return (
        stopword_lines.select(term.alias("term"))
        .where(F.col("term").isNotNull() & (F.col("term") != ""))
        .distinct()
    )


def load_lexicon(lexicon: DataFrame) -> DataFrame:
    """Distinct trimmed lexicon terms, each with its largest frequency."""
    return (
        lexicon.select(trim_white_space(F.col("term")).alias("term"), "freq")
        .where(F.col("term").isNotNull() & (F.col("term") != ""))
        .groupBy("term")
        .agg(F.max("freq").alias("freq"))
    )


def _keyed_fields(lines: DataFrame, line_col: str) -> DataFrame:
    line = F.col(line_col)
    comma = F.instr(line, ",")
    head = F.substring_index(line, ",", 1)
    body = F.substr(line, comma + 1)
    tokens = F.filter(F.split(body, " ", -1), lambda t: t != "")
    doc_id = parse_id(head)
    reason = (
        F.when(comma == 0, "no_comma")
        .when(doc_id.isNull(), "bad_id")
        .when(F.instr(body, ",") > 0, "extra_comma")
        .when(F.size(tokens) == 0, "empty_body")
    )
    return lines.select(
        line.alias("line"), doc_id.alias("doc_id"), tokens.alias("tokens"), reason.alias("reason")
    )


def parse_keyed_corpus(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Split ``id,token token …`` lines into (accepted, rejected).

    Accepted: ``doc_id bigint, tokens array<string>``, one row per line, the
    body split on the space character with empty pieces dropped. Rejected:
    ``line, reason`` with the first of no_comma, bad_id, extra_comma,
    empty_body that applies.
    """
    parsed = _keyed_fields(lines, line_col)
    accepted = parsed.where(F.col("reason").isNull()).select("doc_id", "tokens")
    rejected = parsed.where(F.col("reason").isNotNull()).select("line", "reason")
    return accepted, rejected


def _mixture_fields(lines: DataFrame, line_col: str) -> DataFrame:
    """``line, doc_id, theta, reason`` of each line. Every step reads columns
    of the step before it, so that no text is matched or split twice."""
    trimmed = lines.select(F.col(line_col).alias("line"), trim_white_space(F.col(line_col)).alias("text"))
    parts = trimmed.select(
        "line",
        parse_id(F.regexp_extract("text", MIXTURE_LINE, 1)).alias("doc_id"),
        F.split(F.regexp_extract("text", MIXTURE_LINE, 2), ",", -1).alias("raw"),
    )
    # A share that is no decimal number gives null.
    values = F.transform("raw", lambda v: F.when(v.rlike(DECIMAL), v.try_cast("double")))
    checked = parts.select("line", "doc_id", values.alias("theta")).withColumn(
        "reason",
        F.when(F.col("doc_id").isNull() | F.col("theta").isNull() | F.exists("theta", lambda v: v.isNull()), "malformed")
        .when(F.size("theta") != MIXTURE_WIDTH, "wrong_length")
        .when(~F.forall("theta", lambda v: (v >= 0) & (v != float("inf"))), "out_of_range"),
    )
    return checked.select("line", "doc_id", F.when(F.col("reason").isNull(), F.col("theta")).alias("theta"), "reason")


def parse_mixture_lines(lines: DataFrame, line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Parse ``(id,[p0,…,p19])`` lines into (mixtures, rejects).

    Mixtures: one ``doc_id, theta array<double>`` per id whose valid lines all
    carry the same vector; an id with two different valid vectors is dropped
    and its lines are rejected as conflicts. Rejects: one row per distinct
    line value that contributes nothing, with the first reason of malformed,
    wrong_length, out_of_range, conflict.
    """
    # One shuffle on doc_id: an id has one vector if its smallest is its largest.
    # Rejected lines have none and drop out here; a filter before would be
    # pushed down to the scan and parse every line again.
    per_id = _mixture_fields(lines, line_col).groupBy("doc_id").agg(
        F.min("theta").alias("theta"), F.max("theta").alias("other")
    )
    mixtures = per_id.where(F.col("theta") == F.col("other")).select("doc_id", "theta")
    conflicted = per_id.where(F.col("theta") != F.col("other")).select("doc_id")
    parsed = _mixture_fields(lines.select(line_col).distinct(), line_col)
    invalid = parsed.where(F.col("reason").isNotNull()).select("line", "reason")
    conflicts = (
        parsed.where(F.col("reason").isNull())
        .join(conflicted, "doc_id", "left_semi")
        .select("line", F.lit("conflict").alias("reason"))
    )
    return mixtures, invalid.unionByName(conflicts)


TOPIC_PAIR_SEPARATOR = r"\),\("


def parse_topic_terms(lda_topics: DataFrame) -> DataFrame:
    """Unpack ``(term,weight),(term,weight)…`` into ``topic_id, rank, term,
    weight``. A pair's term runs from its '(' to its last comma, so terms may
    hold commas; rank is the 1-based position in the list."""
    body = F.regexp_replace(F.regexp_replace("terms", r"^\(", ""), r"\)$", "")
    pairs = lda_topics.where(body != "").select(
        "topic_id", F.posexplode(F.split(body, TOPIC_PAIR_SEPARATOR, -1)).alias("pos", "pair")
    )
    return pairs.select(
        "topic_id",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.regexp_extract("pair", r"(?s)^(.*),[^,]*$", 1).alias("term"),
        F.regexp_extract("pair", r",([^,]*)$", 1).try_cast("double").alias("weight"),
    )


def label_topics(topic_terms: DataFrame) -> DataFrame:
    """Per topic, its top 5 and top 10 terms joined by commas in rank order."""
    ranked = F.array_sort(F.collect_list(F.struct("rank", "term")))
    return topic_terms.groupBy("topic_id").agg(ranked.alias("ranked")).select(
        "topic_id",
        F.array_join(F.slice(F.col("ranked.term"), 1, 5), ",").alias("label5"),
        F.array_join(F.slice(F.col("ranked.term"), 1, 10), ",").alias("label10"),
    )


def vocabulary_lines(vocab: DataFrame) -> DataFrame:
    """The ``(term,id)`` text form of a vocabulary, one line per entry. Line
    breaks in terms are written as ``\\n`` and ``\\r``, backslashes doubled."""
    term = F.col("term")
    for plain, escaped in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        term = F.replace(term, F.lit(plain), F.lit(escaped))
    return vocab.select(
        F.concat(F.lit("("), term, F.lit(","), F.col("term_id").cast("string"), F.lit(")")).alias("value")
    )


def parse_vocabulary_lines(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Read ``(term,id)`` lines back: the id follows the last comma before the
    final ')', the term is everything between the first '(' and that comma."""
    pattern = r"(?s)^\((.*),([0-9]+)\)\z"

    def unescaped(part: Column) -> Column:
        return F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))

    # Between doubled backslashes every other one belongs to a line break.
    parts = F.transform(F.split(F.regexp_extract(line_col, pattern, 1), r"\\\\"), unescaped)
    return lines.select(F.regexp_extract(line_col, pattern, 2).cast("int").alias("term_id"), F.array_join(parts, "\\").alias("term"))


def write_vocabulary_text(vocab: DataFrame, path: str) -> None:
    vocabulary_lines(vocab).write.mode("overwrite").text(path)


def read_vocabulary_text(spark, path: str) -> DataFrame:
    return parse_vocabulary_lines(spark.read.text(path))


def mixture_text_lines(doc_topics: DataFrame) -> DataFrame:
    """The ``(id,[p0,p1,…])`` text form of topic mixtures."""
    return doc_topics.select(
        F.concat(
            F.lit("("),
            F.col("doc_id").cast("string"),
            F.lit(",["),
            F.array_join(F.transform("theta", lambda v: v.cast("string")), ","),
            F.lit("])"),
        ).alias("value")
    )
