"""Operators on documents against plain Python, on odd rows and empty tables."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from llm_data import labelled_docs, prose
from topiclens.llm import decontaminate, jobs, mixing, ngram_join, sharding, token_counts, toxicity
from topiclens.llm.components import connected_components
from topiclens.llm.texts import fold_table
from topiclens.session import read_table


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected_links(rows):
    """(n_links, class_id) by row, comparing every pair."""
    sets = [shingles(r.text) for r in rows]
    linked = lambda a, b: bool(a and b) and len(a & b) >= 0.8 * len(a | b)
    near = [[j for j in range(len(rows)) if j != i and linked(sets[i], sets[j])] for i in range(len(rows))]
    result = []
    for i in range(len(rows)):
        seen, todo = {i}, [i]
        while todo:
            new = set(near[todo.pop()]) - seen
            seen |= new
            todo += new
        ids = [rows[j].doc_id for j in seen if rows[j].doc_id is not None]
        result.append((rows[i].doc_id, min(ids, default=None), len(near[i])))
    return Counter(result)


@pytest.mark.parametrize("tile", [ngram_join.TILE, 4])
def test_ngram_links_equal_all_pairs(spark, odd_docs, small_tables, monkeypatch, tile):
    monkeypatch.setattr(ngram_join, "TILE", tile)  # small tiles cut every class into blocks
    docs = odd_docs.select("doc_id", "text").unionByName(
        read_table(spark, small_tables, "documents").select(F.col("doc_id") + 100, "text").toDF("doc_id", "text")
    )
    found = Counter(tuple(r) for r in ngram_join.ngram_links(docs).select("doc_id", "class_id", "n_links").collect())
    assert found == expected_links(docs.collect())


def test_one_document_of_each_class_stays(odd_docs):
    kept = Counter(r.text for r in ngram_join.first_of_each_class(odd_docs).collect())
    assert sum(n for t, n in kept.items() if len(t or "") > 100_000) == 1
    assert kept["two words"] == 1 and kept["one"] == 1 and kept[None] == kept[""] == kept["!?"] == 1
    assert sum(kept.values()) == 9


def test_bands_reach_the_recall():
    for similarity in (0.5, 0.8, 0.95):
        bands, rows = ngram_join.choose_bands(similarity)
        assert 1 - (1 - similarity**rows) ** bands >= 0.999 and bands * rows <= 320


def test_components_of_a_path_a_star_and_pairs(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 200), (300, 300)]
    roots = defaultdict(set)
    for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect():
        roots[r.root].add(r.node)
    assert sorted(map(sorted, roots.values())) == [list(range(41)), list(range(100, 140)), [200, 201]]


def test_mix_reaches_targets_and_repeats_itself(spark, odd_docs, tables):
    for docs in (odd_docs, read_table(spark, tables, "documents")):
        rows = mixing.mix_sources(docs).select("doc_id", "source", "text", "mix.*").collect()
        again = mixing.mix_sources(docs.repartition(5)).select("doc_id", "source", "text", "mix.*").collect()
        assert Counter(rows) == Counter(again) and len(rows) == docs.count()
        words = {id(r): len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in rows}
        assert all(r.size == words[id(r)] and r.copies <= 3 for r in rows)
        targets = {r.source: r.target for r in rows}
        assert sum(targets.values()) == pytest.approx(sum(words.values()))
        for source, target in targets.items():
            own = [r for r in rows if r.source == source]
            assert target <= 3 * own[0].source_size + 1e-6
            assert abs(sum(r.size * r.copies for r in own) - target) <= max(r.size for r in own) / 2 + 1


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_a_huge_text_does_not_spoil_the_mix(spark, seed):
    sizes = [(i, "a", 50 + i % 300) for i in range(1000)] + [(5000, "a", 100_000)] + [(6000 + i, "b", 90) for i in range(900)]
    docs = spark.createDataFrame(sizes, "doc_id long, source string, words int").withColumn("text", F.repeat(F.lit("word "), F.col("words")))
    rows = mixing.mix_sources(docs, seed=seed).select("source", "mix.*").collect()
    for source in "ab":
        own = [r for r in rows if r.source == source]
        assert sum(r.size * r.copies for r in own) == pytest.approx(own[0].target, rel=0.01)


def test_targets_share_the_excess(spark):
    sizes = spark.createDataFrame([("a", 10, 3), ("b", 100, 1), ("c", 890, 1), (None, 0, 2)], "source string, source_size long, weight int")
    targets = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert targets == {"a": 30.0, "b": 300.0, "c": 670.0, None: 0.0}


def test_shards_are_minimal_and_keep_copies(spark, odd_docs, tables):
    for docs in (odd_docs, read_table(spark, tables, "documents")):
        rows = sharding.shard_documents(docs, 8).select("text", "shard", sharding._group(F.col("text")).alias("group")).collect()
        size, shard = Counter(), {}
        for r in rows:
            size[r.group] += len((r.text or "").encode()) + 1
            assert shard.setdefault(r.group, r.shard) == r.shard
        loads = Counter()
        for group, n in size.items():
            loads[shard[group]] += n
        order = [shard[g] for g in sorted(size)]
        assert order == sorted(order) and max(order) <= 7

        def needed(capacity):
            used, load = 1, 0
            for group in sorted(size):
                used, load = (used, load + size[group]) if load + size[group] <= capacity else (used + 1, size[group])
            return used

        assert needed(max(loads.values()) - 1) > 8 or max(loads.values()) == max(size.values())


def test_slots_have_no_gaps(spark, tables):
    slots = defaultdict(list)
    for r in jobs.shard_corpus(spark, tables).collect():
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_benchmark_passages(spark, odd_docs, tables):
    item = "The quick brown fox, jumping over 12 lazy dogs, never asked the hounds of Baskerville for directions. " * 2
    changed = item.upper().replace("QUICK", "QUIKC").replace(" ", "\n  ")
    docs = odd_docs.select("doc_id", "text").unionByName(
        spark.createDataFrame([(50, "x " * 500 + item + " y"), (51, changed), (52, item[:60]), (53, item[::-1])], "doc_id long, text string")
    )
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontaminate.benchmark_passages(docs, items).collect()}
    assert set(found) == {(50, 1), (51, 1)}
    assert abs(found[50, 1].start - 1000) <= 5 and abs(found[50, 1].end - 1000 - len(item)) <= 5
    assert decontaminate.without_benchmark(docs, items).count() == docs.count() - 2
    assert decontaminate.without_benchmark(docs, items.limit(0)).count() == docs.count()
    # Every benchmark text that a stored document holds word for word is found.
    plain = lambda t: re.sub(r"[\W_]+", " ", t.lower()).strip()
    stored, bench = read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark")
    texts = {r.doc_id: plain(r.text) for r in stored.collect()}
    held = {(d, b.item_id) for b in bench.collect() for d, t in texts.items() if plain(b.text) in t}
    assert held and held <= {(r.doc_id, r.item_id) for r in decontaminate.benchmark_passages(stored, bench).collect()}


def test_quotes_are_found_wherever_they_begin():
    words, other = prose(21, 60).split(), prose(22, 400).split()
    table = fold_table()
    index = decontaminate.PassageIndex([(7, " ".join(words))], table)
    inside = lambda part, i: " ".join(other[i : i + 20] + part + other[i + 20 : i + 40])
    quotes = [inside(words[i : i + 13], i) for i in range(48)]
    places = (0, *range(2, 11), 12)  # a single short word beyond the replaced one proves nothing
    replaced = [inside(words[i : i + k] + ["another"] + words[i + k + 1 : i + 13], i) for i in range(48) for k in places]
    sparse = [inside([other[-i] if i % n == n - 1 else w for i, w in enumerate(words)], n) for n in (10, 15)]
    texts = quotes + replaced + sparse
    assert {found[0] for found in index.search(texts, table)} == set(range(len(texts)))
    laid = "\n".join(quotes)
    for i, _, start, end, edits in index.search(quotes, table):
        assert edits == 0 and " ".join(words[i : i + 13]) in laid[start:end] and end - start <= len(" ".join(words[i : i + 13])) + 6
    # Short quotes are none, not even when the next text goes on with the passage.
    assert not list(index.search([inside(words[i : i + 6], i) for i in range(48)], table))
    assert not list(index.search([" ".join(words[:8]), " ".join(words[8:16])], table))


def test_evenly_spread_edits_and_short_items():
    table, words, other = fold_table(), prose(31, 50), prose(32, 60)
    index = decontaminate.PassageIndex([(1, words), (2, "What is two plus two?"), (3, "x"), (4, "What is two plus two, and three?")], table)
    changed = ["".join("#q"[i % 2] if i % 12 == k else c for i, c in enumerate(words)) for k in range(12)]
    texts = [f"{other} {c} {other}" for c in changed]
    assert {(n, item) for n, item, *_ in index.search(texts, table)} == {(n, 1) for n in range(12)}
    # Few characters prove something only as the whole of a document.
    short = ["- what IS\ntwo plus two", f"what is two plus two {other}", "X!", "x y", "", f"{other} what is two plus two and three"]
    assert {(n, item, b - a) for n, item, a, b, _ in index.search(short, table) if item != 4} == {(0, 2, 20), (2, 3, 1)}
    assert {n for n, item, *_ in index.search(short, table) if item == 4} == {5}


def test_counting_never_rules_out_what_aligns(monkeypatch):
    """Passages with few enough edits are found exactly as by aligning at every shared run."""
    rng, table = np.random.default_rng(8), fold_table()
    items = [(i, prose(40 + i, 40)) for i in range(6)]
    texts = []
    for _ in range(120):
        text = list(items[rng.integers(6)][1][rng.integers(0, 60) :])
        for place in rng.integers(0, len(text), int(len(text) * rng.uniform(0, 0.07))):
            text[place] = rng.choice(["", "z", text[place] + "k"])
        texts.append(f"{prose(int(rng.integers(99, 999)), 20)} {''.join(text)}")
    found = {(n, item) for n, item, *_ in decontaminate.PassageIndex(items, table).search(texts, table)}
    monkeypatch.setattr(decontaminate.PassageIndex, "_crowded", lambda self, hit, offset, shift: np.ones(len(hit), bool))
    index = decontaminate.PassageIndex(items, table)
    index.least[:] = 0
    assert found == {(n, item) for n, item, *_ in index.search(texts, table)} and len(found) >= 110


def test_marginals_equal_all_taggings():
    rng = np.random.default_rng(0)
    odds, bond = np.exp(rng.normal(0, 1.5, 9)), 1.7
    toxic, both, clean = toxicity.marginals(odds, np.array([4, 0, 5]), bond)
    for text, own in ((0, slice(0, 4)), (2, slice(4, 9))):
        part = odds[own]
        tags = np.array(np.meshgrid(*[[0, 1]] * len(part))).reshape(len(part), -1).T
        weight = np.prod(np.where(tags, part, 1), axis=1) * bond ** (tags[:, 1:] & tags[:, :-1]).sum(axis=1)
        weight /= weight.sum()
        assert toxic[own] == pytest.approx(weight @ tags)
        assert both[own][:-1] == pytest.approx(weight @ (tags[:, 1:] & tags[:, :-1]))
        assert clean[text] == pytest.approx(np.log(weight[tags.sum(axis=1) == 0][0]))
    assert clean[1] == 0


def test_toxicity_finds_spans_and_held_out_documents(spark, odd_docs):
    docs, labels = labelled_docs(spark)
    learnt = labels.where("doc_id % 5 <> 0")
    field = toxicity.train_field(docs, learnt)
    scored = docs.join(labels, "doc_id").where("doc_id % 5 = 0").select("toxic", "text", toxicity.toxicity(F.col("text"), field).alias("t")).collect()
    assert np.mean([(r.t.score >= 0.5) == bool(r.toxic) for r in scored]) >= 0.95
    spans = [r.text[s.start : s.end] for r in scored for s in r.t.spans]
    assert spans and Counter(spans).most_common(1)[0][0] == "zorkface"
    odd = odd_docs.select("text", toxicity.toxicity(F.col("text"), field)["score"].alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in odd) and all(r.score == 0 for r in odd if not r.text)
    assert toxicity.train_field(docs, learnt.limit(0)).score(["zorkface"])[0][0] < 0.5


def test_length_alone_is_not_toxic(spark):
    docs, labels = labelled_docs(spark)
    field = toxicity.train_field(docs, labels.where("doc_id % 5 <> 0"))
    texts = [r.text for r in docs.join(labels, "doc_id").where("doc_id % 5 = 0 and toxic = 0").orderBy("doc_id").collect()]
    long = " ".join(t for t, (score, _) in zip(texts, field.score(texts)) if score < 0.2)
    long = " ".join([long] * (200_000 // len(long.split())))
    (clean, spans), (marked, found) = field.score([long, f"{long} zorkface {long}"])
    assert clean < 0.2 and not spans
    assert marked >= 0.5 and len(found) == 1


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_the_library(spark, odd_docs, tmp_path, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    more = ["a  b   c", " lead", "tail ", "x<|endoftext|> y", "it's\n\n ok\t \u00a0 z", "  "]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(list(enumerate(more, 60)), "doc_id long, text string"))
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        count = lambda t: len(SentencePieceProcessor(model_file=path).encode(t))
    else:
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(path)
        count = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    cache = str(tmp_path / "cache")
    expected = Counter((r.doc_id, len((r.text or "").encode()), count(r.text or "")) for r in docs.collect())
    for _ in range(2):  # the second time from the cache
        assert Counter(tuple(r) for r in token_counts.count_tokens(docs, path, cache).collect()) == expected
    saved = spark.read.parquet(cache)
    assert saved.count() == saved.select("digest").distinct().count()


def test_empty_tables(spark, no_docs, tmp_path):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert ngram_join.ngram_links(no_docs).count() == 0
    assert ngram_join.first_of_each_class(no_docs).count() == 0
    assert mixing.mix_sources(no_docs).count() == 0
    assert sharding.shard_documents(no_docs).count() == 0
    assert token_counts.count_tokens(no_docs, tokenizer, str(tmp_path / "cache")).count() == 0


def test_held_out_fifth(spark):
    rows = spark.range(50).select("id", jobs.held_out(F.col("id")).alias("out")).collect()
    assert all(r.out == (zlib.crc32(str(r.id).encode()) % 5 == 0) for r in rows)
