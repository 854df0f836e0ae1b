"""Small cases for text extraction, segmentation, cleaning and corpus
parsing, built from rows the tests write themselves."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import functions as F

from topiclens.functions import text
from topiclens.operators import terms
from topiclens.sources import corpus


def one(spark, col_expr, value):
    return spark.createDataFrame([(value,)], "s string").select(col_expr(F.col("s")).alias("r")).first()["r"]


def test_repair_escapes_deletes_literal_line_breaks_then_backslashes(spark):
    assert one(spark, text.repair_escapes, r"a\r\nb<\/p>") == "ab</p>"


def test_trim_takes_all_white_space_from_both_ends_only(spark):
    every = "".join(c for c in map(chr, range(0x3001)) if re.match(f"[{text.WHITE_SPACE_CHARACTERS}]", c))
    assert len(every) == 25
    assert one(spark, text.trim_white_space, f"{every}a{every}b\u200b{every}") == f"a{every}b\u200b"
    assert one(spark, text.trim_white_space, every) == ""


def test_extract_text_drops_scripts_and_decodes_entities(spark):
    html = '<script>t="</p>"</script><p>a<b>b</b></p><p>c &amp; d</p>'
    assert one(spark, text.extract_text, html) == "a b c & d"


def test_extract_text_numeric_entities_and_unclosed_blocks(spark):
    assert one(spark, text.extract_text, "x&#12290;y&#x41;&amp;lt;z") == "x。yA&lt;z"
    assert one(spark, text.extract_text, "<p>keep</p><!-- never closed <p>gone") == "keep"
    assert one(spark, text.extract_text, "<STYLE>p{}</STYLE>a < b&nbsp;&nbsp;c") == "a < b c"
    assert one(spark, text.extract_text, "") == ""


def test_cjk_cleaning_keeps_digits_and_drops_latin(spark):
    df = spark.createDataFrame([(["苹果", "iPhone6", "5,288", "，", "café"],)], "t array<string>")
    assert df.select(text.clean_cjk_tokens(F.col("t"))).first()[0] == ["苹果", "6", "5288", "é"]


def test_drop_ascii_tokens(spark):
    df = spark.createDataFrame([(["苹果", "iPhone6", "5288", "手机,电脑", "售价"],)], "t array<string>")
    assert df.select(text.drop_ascii_tokens(F.col("t"))).first()[0] == ["苹果", "售价"]


def test_keep_terms_is_case_sensitive_and_counts_code_points(spark):
    df = spark.createDataFrame([(["The", "the", "a", "𠀀𠀀", "售价"],)], "t array<string>")
    assert df.select(text.keep_terms(F.col("t"), ["the", "售价"])).first()[0] == ["The", "𠀀𠀀"]


def test_keyed_corpus_accepts_one_line_and_rejects_four(spark):
    lines = spark.createDataFrame([("7,aa bb",), ("8,",), ("9,aa,bb",), ("null,aa",), ("x,aa",)], "line string")
    ok, bad = corpus.parse_keyed_corpus(lines)
    assert [(r.doc_id, r.tokens) for r in ok.collect()] == [(7, ["aa", "bb"])]
    assert sorted((r.line, r.reason) for r in bad.collect()) == [
        ("8,", "empty_body"), ("9,aa,bb", "extra_comma"), ("null,aa", "bad_id"), ("x,aa", "bad_id")
    ]


def test_vocabulary_text_keeps_commas_in_terms(spark, tmp_path):
    vocab = spark.createDataFrame([(3, "12,苹果"), (4, "(a),b")], "term_id int, term string")
    corpus.write_vocabulary_text(vocab, str(tmp_path / "v"))
    back = corpus.read_vocabulary_text(spark, str(tmp_path / "v"))
    assert sorted(map(tuple, back.collect())) == [(3, "12,苹果"), (4, "(a),b")]


def test_vocabulary_ids_follow_frequency_then_term(spark):
    docs = spark.createDataFrame([(1, ["bb", "aa", "bb"]), (2, ["cc", "aa", "dd"])], "doc_id long, tokens array<string>")
    vocab = terms.build_vocabulary(terms.term_frequency(docs), 3)
    assert sorted((r.term, r.term_id) for r in vocab.collect()) == [("aa", 0), ("bb", 1), ("cc", 2)]
    everything = terms.build_vocabulary(terms.term_frequency(docs.repartition(3)), -1)
    assert sorted((r.term, r.term_id) for r in everything.collect()) == [("aa", 0), ("bb", 1), ("cc", 2), ("dd", 3)]


def test_stopwords_are_trimmed_of_unicode_space(spark):
    lines = spark.createDataFrame([(" a\t",), ("　b",), ("",), ("a",), ("A",)], "line string")
    assert sorted(r.term for r in corpus.load_stopwords(lines).collect()) == ["A", "a", "b"]


def test_filter_tokens_by_anti_join_matches_in_task_lookup(spark, monkeypatch):
    docs = spark.createDataFrame([(1, ["aa", "b", "cc", "aa"]), (2, [])], "doc_id long, tokens array<string>")
    sw = spark.createDataFrame([("cc",)], "term string")
    direct = {r.doc_id: r.tokens for r in terms.filter_tokens(docs, sw).collect()}
    monkeypatch.setattr(terms, "stopword_list", lambda s, limit=0: None)
    joined = {r.doc_id: r.tokens for r in terms.filter_tokens(docs, sw).collect()}
    assert direct == joined == {1: ["aa", "aa"], 2: []}


def test_character_profile_keeps_digits_and_spacing(spark):
    got = one(spark, text.clean_characters, "苹果 ， iPhone6 售价 $ 5,288 元 café")
    assert got == "苹果 6 售价 5288 元 é"


def test_split_tokens_trims_pieces(spark):
    assert one(spark, text.split_tokens, " aa\t  bb ") == ["aa", "bb"]


def test_text_corpus_reads_one_document_per_line(spark, tmp_path):
    from topiclens.sources.files import read_text_corpus

    (tmp_path / "a.txt").write_text("aa bb\n\ncc\n", encoding="utf-8")
    rows = [r.tokens for r in read_text_corpus(spark, [str(tmp_path / "a.txt")]).collect()]
    assert sorted(rows) == [[], ["aa", "bb"], ["cc"]]


def test_dense_positions_do_not_depend_on_partitioning(spark):
    from topiclens.operators.ordinals import assign_ordinals

    df = spark.createDataFrame([(i % 7, f"t{i:03d}") for i in range(200)], "g int, term string")
    results = []
    for n in (1, 3, 8):
        ranked = assign_ordinals(df.repartition(n), [F.col("term").desc()], name="pos", group=["g"], num_partitions=n)
        results.append(sorted(map(tuple, ranked.select("g", "term", "pos").collect())))
    assert results[0] == results[1] == results[2]
    by_group = {}
    for g, t, pos in results[0]:
        by_group.setdefault(g, []).append((pos, t))
    assert all(sorted(p for p, _ in v) == list(range(len(v))) for v in by_group.values())
