"""Whitening against NumPy, and exact round trips of rearranged texts."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from llm_data import prose
from topiclens.llm import fill_middle, jobs, whitening
from topiclens.session import read_table

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def rearranged(doc_id, text, seed=42):
    """The expected row, from the whole text at once."""
    text = text or ""
    units = UNITS.findall(text)
    hashed = sha(f"{seed}:{'' if doc_id is None else doc_id}")
    one, two, three, four = (int(hashed[i : i + 8], 16) for i in (0, 8, 16, 24))
    low, high = sorted((one % (len(units) + 1), two % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if not text or re.search("<[PSM]>", text) or three % 100 >= 50:
        return doc_id, len(units), "plain", None, None, sha(text), sha(text)
    form = "spm" if four % 100 < 80 else "psm"
    out = f"<P>{prefix}<S>{suffix}<M>{middle}" if form == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), form, len(prefix), len(middle), sha(out), sha(text)


@pytest.mark.parametrize("least", [1, 40, fill_middle.FRAME_BYTES])
def test_frames_cut_and_restore_any_text(least):
    pack, unpack = zstandard.ZstdCompressor(), zstandard.ZstdDecompressor()
    texts = ["a", " ", "  a", "a  ", "é ü  x\t\n", "\x1c \x1f", "x" * 300, prose(4, 40), "\n" + prose(5, 30) + " \n ", "日本 語 " * 9]
    for text in texts:
        units = UNITS.findall(text)
        frames, counts, chars = fill_middle.frames_of(text.encode(), pack, least)
        assert b"".join(map(unpack.decompress, frames)).decode() == text
        assert counts[-1] == len(units) and chars[-1] == len(text)
        for low in range(len(units) + 1):
            for high in {low, (low + len(units)) // 2, len(units)}:
                if not low <= high:
                    continue
                parts = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
                for form, order in {"psm": "<P>{0}<S>{2}<M>{1}", "spm": "<S>{2}<P>{0}<M>{1}"}.items():
                    cutter = fill_middle.Cutter(frames, counts, chars, unpack)
                    out, before, inside = fill_middle.arrange(cutter, low, high, form, pack)
                    assert b"".join(map(unpack.decompress, out)).decode() == order.format(*parts)
                    assert (before, inside) == (len(parts[0]), len(parts[1])) and len(cutter.open) <= 2
                    assert b"".join(fill_middle.restored(out, form, unpack)).decode() == text


def test_markers_are_found_across_frames():
    pack, unpack = zstandard.ZstdCompressor(), zstandard.ZstdDecompressor()
    text = b"<S>end<P>begin <M>middle"
    for size in range(1, 9):
        frames = [pack.compress(text[i : i + size]) for i in range(0, len(text), size)]
        assert b"".join(fill_middle.restored(frames, "spm", unpack)) == b"begin middleend"


def test_rearranged_documents_equal_plain_python(spark, odd_docs, no_docs, small_tables):
    more = [(200 + i, f"{prose(i, 30)} {end}") for i, end in enumerate(["<P>", "<M>x", "< P>", "\n\n"] * 5)]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(more, "doc_id long, text string"))
    docs = docs.unionByName(read_table(spark, small_tables, "documents").select("doc_id", "text"))
    rows = fill_middle.fill_middle(fill_middle.framed(docs)).select(
        "doc_id", "n", "form", "arranged.prefix_chars", "arranged.middle_chars", fill_middle.text_digests("arranged.frames", "form").alias("d")
    ).select("doc_id", "n", "form", "prefix_chars", "middle_chars", "d.*")
    assert Counter(map(tuple, rows.collect())) == Counter(rearranged(r.doc_id, r.text) for r in docs.collect())
    assert fill_middle.fill_middle(fill_middle.framed(no_docs)).count() == 0


def whitened_by_numpy(vectors, components):
    x = np.array(vectors, dtype=np.float64)
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    order = np.argsort(-values)[:components]
    return centred @ directions[:, order] / np.sqrt(values[order]), values[order] / values.sum()


def test_whitening_equals_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ENTRIES", 40)  # many blocks
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(90, 6)) @ rng.normal(size=(6, 6)) * 500 + 1000).astype(int).tolist()
    vectors[7] = vectors[8]  # a repeated row
    rows = [*enumerate(vectors), (None, vectors[0]), (500, None), (501, [1, 2])]
    vectors.append(vectors[0])
    found = whitening.whiten(spark.createDataFrame(rows, "id long, vec array<long>"), 4).collect()
    expected, explained = whitened_by_numpy(vectors, 4)
    sums, n = np.sum(vectors, axis=0), len(vectors)
    by_id = defaultdict(dict)
    for r in found:
        by_id[r.id][r.component] = r.whitened
        assert r.n == n and r.identity_error < 1e-9 and r.explained == pytest.approx(explained[r.component - 1])
        assert int(r.deviation) == sum(int(d) ** 2 for d in n * np.array(vectors[-1 if r.id is None else r.id]) - sums)
    got = np.array([[by_id[i][c] for c in (1, 2, 3, 4)] for i in [*range(90), None]])
    signs = np.sign((got * expected).sum(axis=0))
    assert len(found) == 4 * n and np.abs(got * signs - expected).max() < 1e-9


def test_whitening_of_flat_and_empty_tables(spark):
    flat = spark.createDataFrame([(i, [i, 2 * i, 5]) for i in range(9)], "id long, vec array<long>")
    assert {r.component for r in whitening.whiten(flat, 3).collect()} == {1}  # the vectors lie on a line
    assert whitening.whiten(flat.withColumn("vec", F.array(F.lit(7).cast("long"))), 3).count() == 0
    for none in (flat.limit(0), flat.withColumn("vec", F.lit(None).cast("array<long>"))):
        assert whitening.whiten(none).count() == 0


def test_only_finite_embeddings_are_whitened(spark, tmp_path):
    rng = np.random.default_rng(1)
    rows = [(i, rng.normal(size=3).tolist()) for i in range(20)]
    rows += [(30, None), (31, [1.0, None, 0.0]), (32, [float("nan"), 0.0, 0.0]), (33, [float("-inf"), 0.0, 0.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = jobs.whiten_embeddings(spark, str(tmp_path)).collect()
    assert {r.vec_id for r in found} == set(range(20)) and {r.n for r in found} == {20}
