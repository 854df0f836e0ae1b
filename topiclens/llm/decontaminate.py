"""Find passages of benchmark items in documents: shared character q-grams in
diagonal bands select regions, banded alignment confirms them."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topiclens.llm.texts import SPREAD, chunks, fold, fold_table, mix

# A region of a benchmark text counts from so many words on that span at least
# SHORTEST characters, or from LONGEST characters on if its words are long. Any
# 13 words hold such a region when one is replaced, be it the last, unless all
# that is shared beyond it is one very short word.
WORDS = 12
SHORTEST = 40
LONGEST = 100
# Unbroken runs, as in scripts without spaces, count as words of this length.
PIECE = 16
# Edits allowed for each character of a region, enough for a replaced word, and
# of a text too short for a region, where a replaced word asks something else.
EDITS = 0.2
SHORT_EDITS = 0.05
# Length of the shared character runs that are counted.
Q = 8
# A run of c edited characters spoils c + Q - 1 of the Q-grams around it. A region
# may lose this share of its length to them, as much as when every twelfth
# character is replaced; with fewer shared Q-grams left it is given up unaligned.
SPOILT = 0.65
# Items of fewer characters must be the whole text of a document.
LEAST = 24
# Longer than any region with its edits: its Q-grams lie in two such stretches.
STRETCH = 160
# Bits of the table that counts shared Q-grams by diagonal band and stretch.
CELL_BITS = 18
# Benchmark characters that are searched for in one pass over the documents.
BLOCK_CHARS = 8_000_000
# Bits of the table that rules out most q-grams at once.
FILTER_BITS = 23
# Shared q-grams that are held at once.
HITS = 1_000_000
# Stands for more edits than any region allows.
FAR = 1000


def squeeze(texts: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Folded characters with every run of others as one space; the place of
    each in the concatenated texts; where each text begins."""
    folded, bounds = fold(texts, table)
    keep = folded > 0
    keep[1:] |= keep[:-1]  # the first of a run of others stands for all
    place = np.flatnonzero(keep)
    return folded[place], place, np.searchsorted(place, bounds)


def qgrams(codes: np.ndarray) -> np.ndarray:
    """Hash of the Q characters from each position on."""
    letters = mix((codes.astype(np.uint64) + np.uint64(1)) * SPREAD[0])
    pair = letters[:-1] * SPREAD[2] + letters[1:]
    four = pair[:-2] * SPREAD[3] + pair[2:]
    return mix(four[:-4] * SPREAD[1] + four[4:])


def regions(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The shortest region that counts from each word of a squeezed text on:
    its start, the end of its first word, the start of its last word, its end.
    There are none if the text is shorter than that."""
    letters = np.concatenate(([False], codes > 0, [False]))
    edges = np.flatnonzero(letters[1:] != letters[:-1])
    begin, length = edges[::2], edges[1::2] - edges[::2]
    pieces = -(-length // PIECE)
    number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(begin, pieces) + number * PIECE
    ends = np.minimum(starts + PIECE, np.repeat(begin + length, pieces))
    last = np.maximum(np.arange(len(starts)) + WORDS - 1, np.searchsorted(ends, starts + SHORTEST))
    last = np.minimum(last, np.searchsorted(ends, starts + LONGEST))
    whole = last < len(ends)
    return starts[whole], ends[whole], starts[last[whole]], ends[last[whole]]


class PassageIndex:
    """Benchmark texts end to end, indexed by their q-grams, and their regions."""

    def __init__(self, items: list[tuple[int, str]], table: np.ndarray):
        self.codes, _, bounds = squeeze([text for _, text in items], table)
        parts, owner, offset = [np.zeros((6, 0), np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        self.whole: dict[bytes, list[int]] = {}
        for (item, _), start, end in zip(items, bounds[:-1], bounds[1:]):
            end -= end > start and self.codes[end - 1] == 0
            start += end > start and self.codes[start] == 0
            if end - start < LEAST:
                if end > start:
                    self.whole.setdefault(self.codes[start:end].tobytes(), []).append(item)
                continue
            found, share = np.stack(regions(self.codes[start:end])), EDITS
            length = found[3] - found[0]
            spoilt = length * SPOILT
            if not found.size:
                found, share, length = np.array([[0], [end - start], [0], [end - start]]), SHORT_EDITS, np.array([end - start])
                spoilt = (length * share).astype(np.int64) * Q
            edits = (length * share).astype(np.int64)
            least = np.maximum(length - Q + 1 - spoilt.astype(np.int64), 1)
            parts.append(np.vstack((found + start, edits, least)))
            owner.append(np.full(len(edits), item, np.int64))
            offset.append(np.arange(start, end - Q + 1))
        self.start, self.head, self.tail, self.end, self.edits, least = np.concatenate(parts, axis=1)
        # For each place in the benchmark the fewest shared Q-grams that any region over it asks for.
        self.least = np.full(len(self.codes), FAR)
        spans = self.end - self.start
        np.minimum.at(self.least, _ranges(self.start, spans), np.repeat(least, spans))
        # And how far apart they can lie in the benchmark.
        self.reach = np.zeros(len(self.codes), np.int64)
        np.maximum.at(self.reach, _ranges(self.start, spans), np.repeat(spans - Q, spans))
        self.owner, offset = np.concatenate(owner), np.concatenate(offset)
        gram = qgrams(self.codes)[offset] if len(offset) else np.zeros(0, np.uint64)
        order = np.argsort(gram, kind="stable")
        self.gram, self.offset = gram[order], offset[order]
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.gram >> np.uint64(64 - FILTER_BITS)] = True
        self.margin = int(self.edits.max(initial=0))

    def search(self, texts: list[str], table: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield (text number, item_id, start, end, edits) for each run of
        shared characters that lies in a region found."""
        codes, place, bounds = squeeze(texts, table)
        for number in np.flatnonzero(np.diff(bounds) <= LEAST + 2) if self.whole else []:
            own = np.flatnonzero(codes[bounds[number] : bounds[number + 1]]) + bounds[number]
            if len(own):
                for item in self.whole.get(codes[own[0] : own[-1] + 1].tobytes(), []):
                    yield int(number), item, int(place[own[0]]), int(place[own[-1]]) + 1, 0
        if len(codes) < Q or not len(self.gram):
            return
        grams = qgrams(codes)
        at = np.flatnonzero(self.filter[grams >> np.uint64(64 - FILTER_BITS)])
        low = np.searchsorted(self.gram, grams[at])
        count = np.searchsorted(self.gram, grams[at], "right") - low
        text = np.searchsorted(bounds, at, "right") - 1
        kept = (count > 0) & (at + Q <= bounds[text + 1])
        at, low, count = at[kept], low[kept], count[kept]
        parts = np.split(np.arange(len(at)), np.flatnonzero(np.diff(np.cumsum(count) // HITS)) + 1)
        shared = lambda part: (np.repeat(at[part], count[part]), self.offset[_ranges(low[part], count[part])])
        bands = [np.zeros(1 << CELL_BITS, np.int64), np.zeros(1 << CELL_BITS, np.int64)]
        for part in parts:
            for counts, cell in zip(bands, self._cells(*shared(part))):
                counts += np.bincount(cell(0), minlength=len(counts))
        for part in parts:
            hit, offset = shared(part)
            near = [counts[cell(-1)] + counts[cell(0)] + counts[cell(1)] for counts, cell in zip(bands, self._cells(hit, offset))]
            kept = np.maximum(*near) >= self.least[offset]
            hit, offset = hit[kept], offset[kept]
            kept = self._crowded(hit, offset, 0) | self._crowded(hit, offset, max(self.margin, 1))
            hit, offset = hit[kept], offset[kept]
            # Hits that follow each other on one diagonal are one run.
            key = (hit - offset + len(self.codes)) * (len(codes) + 1) + hit
            order = np.argsort(key)
            first = np.flatnonzero(np.diff(key[order], prepend=-1) != 1)
            last = np.append(first[1:], len(order))[: len(first)] - 1
            begin, end, offset = hit[order[first]], hit[order[last]] + Q, offset[order[first]]
            for start in range(0, len(begin), 4096):
                one = slice(start, start + 4096)
                text = np.searchsorted(bounds, begin[one], "right") - 1
                item, edits = self._confirm(codes, begin[one], end[one], offset[one], bounds[text], bounds[text + 1])
                for i in np.flatnonzero(edits <= self.margin):
                    a, b = begin[start + i], end[start + i] - 1
                    a, b = a + (codes[a] == 0), b - (codes[b] == 0)
                    yield int(text[i]), int(item[i]), int(place[a]), int(place[b]) + 1, int(edits[i])

    def _cells(self, hit: np.ndarray, offset: np.ndarray) -> list:
        """For each of two overlapping bandings of the diagonals a function from
        a step to the cells of the hits, that many stretches further on. Cells
        that fall together only add to each other's counts."""
        width = max(self.margin, 1)
        diagonal, stretch = hit - offset + len(self.codes), hit // STRETCH

        def banding(shift: int):
            band = (diagonal + shift) // (2 * width) * 1_000_003
            return lambda step: (band + stretch + step) & ((1 << CELL_BITS) - 1)

        return [banding(0), banding(width)]

    def _crowded(self, hit: np.ndarray, offset: np.ndarray, shift: int) -> np.ndarray:
        """The hits that lie in a region with enough shared Q-grams in one
        diagonal band. A benchmark Q-gram counts once, however often the text
        repeats it there."""
        band = (hit - offset + len(self.codes) + shift) // (2 * max(self.margin, 1))
        key, own = np.unique(band * (2 * len(self.codes)) + offset, return_inverse=True)
        place = key % (2 * len(self.codes))
        last = np.arange(len(key)) + self.least[place] - 1
        full = last < len(key)
        full[full] = key[last[full]] - key[full] <= self.reach[place[full]]
        cover = np.zeros(len(key) + 1, np.int64)
        np.add.at(cover, np.flatnonzero(full), 1)
        np.subtract.at(cover, last[full] + 1, 1)
        return (np.cumsum(cover[:-1]) > 0)[own]

    def _confirm(self, codes, begin, end, offset, low, high) -> tuple[np.ndarray, np.ndarray]:
        """For each run the item it is from and the fewest edits of a region
        around it that keeps to its allowed edits, FAR if none does."""
        stop = offset + end - begin
        before = self._extend(codes, begin - 1, offset - 1, -1, low, high)
        after = self._extend(codes, end, stop, 1, low, high)
        first = np.searchsorted(self.end, offset + Q)
        around = np.maximum(np.searchsorted(self.start, stop - Q, "right") - first, 0)
        region, run = _ranges(first, around), np.repeat(np.arange(len(begin)), around)
        start, head, tail, end = (edge[region] for edge in (self.start, self.head, self.tail, self.end))
        back = [before[run, np.maximum(offset[run] - edge, 0)] for edge in (start, head)]
        on = [after[run, np.maximum(edge - stop[run], 0)] for edge in (end, tail)]
        # Words may be replaced between shared ones; at the edges they are just missing.
        held = (2 * (back[0] - back[1]) <= head - start) & (2 * (on[0] - on[1]) <= end - tail)
        edits = back[0] + on[0]
        fewest = np.full(len(begin), FAR)
        np.minimum.at(fewest, run, np.where(held & (edits <= self.edits[region]), edits, FAR))
        return self.owner[np.minimum(first, len(self.owner) - 1)], fewest

    def _extend(self, codes, at, offset, way, low, high) -> np.ndarray:
        """Banded alignment from the end of a run on, forwards or backwards:
        the fewest edits for each number of benchmark characters, FAR where
        they exceed what any region allows. Only the characters of ``codes``
        from ``low`` to ``high`` take part."""
        lanes = np.arange(-self.margin, self.margin + 1, dtype=np.int16)
        reach = int((self.end - self.start).max())
        found = np.full((len(at), reach + 1), FAR)
        found[:, 0] = 0
        cost = np.tile(np.where(lanes < 0, FAR, lanes).astype(np.int16), (len(at), 1))
        row = np.arange(len(at))
        for i in range(reach):
            position = (at[row] + way * i)[:, None] + way * lanes
            letter = self.codes.take(offset[row] + way * i, mode="clip")
            same = codes.take(position, mode="clip") == letter[:, None]
            same &= (position >= low[row, None]) & (position < high[row, None])
            skipped = np.concatenate((cost[:, 1:], np.full((len(row), 1), FAR, np.int16)), axis=1) + np.int16(1)
            step = np.minimum(cost + ~same, skipped)
            cost = np.minimum.accumulate(step - lanes, axis=1) + lanes  # skipped characters of the text
            fewest = cost.min(axis=1)
            near = fewest <= self.margin
            row, cost = row[near], cost[near]
            if not len(row):
                break
            found[row, i + 1] = fewest[near]
        return found


def _ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers from each of ``first`` on, ``count`` of them, end to end."""
    return np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The texts of ``benchmark(item_id, text)`` in blocks of bounded size, at
    least one."""
    block, size = [], 0
    for row in benchmark.where("text is not null").select("item_id", "text").toLocalIterator():
        if block and size + len(row.text) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((row.item_id, row.text))
        size += len(row.text)
    yield block


def _passages(text: Column, block: list[tuple[int, str]]) -> Column:
    """Array of the benchmark passages of one block that ``text`` holds."""

    @F.pandas_udf("array<struct<item_id:bigint,start:int,end:int,edits:int>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = fold_table()
        index = PassageIndex(block, table)
        for batch in batches:
            texts = batch.fillna("").tolist()
            found: list[dict] = [{} for _ in texts]
            for start, end in chunks(texts):
                before = np.cumsum([0] + [len(t) + 1 for t in texts[start:end]])
                for number, item, begin, stop, edits in index.search(texts[start:end], table):
                    begin, stop = begin - before[number], stop - before[number]
                    known = found[start + number].get(item, (begin, stop, edits))
                    found[start + number][item] = (min(begin, known[0]), max(stop, known[1]), min(edits, known[2]))
            yield pd.Series([
                [{"item_id": item, "start": a, "end": b, "edits": e} for item, (a, b, e) in sorted(f.items())] for f in found
            ])

    return search(text)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every passage of ``benchmark(item_id, text)`` in ``docs(doc_id, text)``:
    ``doc_id``, ``item_id``, the character range it lies in and the fewest
    edits among its regions.

    Texts are compared in lower case, with anything but letters and digits as
    one space. A passage counts from WORDS words in a row on, wherever they
    begin, with at most EDITS edits a character, so some words may be replaced;
    only regions with enough shared Q-grams in a diagonal band are aligned (see
    SPOILT). A shorter item counts as a whole, with SHORT_EDITS; one of fewer than
    LEAST characters only where it is all that a document says. Null and empty
    texts match nothing.
    Large benchmarks are searched for in blocks, each against all documents.
    """
    found = [
        docs.select("doc_id", F.explode(_passages(F.col("text"), block)).alias("passage")).select("doc_id", "passage.*")
        for block in _blocks(benchmark)
    ]
    return reduce(DataFrame.unionByName, found)


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark passage, as they are."""
    for block in _blocks(benchmark):
        docs = docs.where(F.size(_passages(F.col("text"), block)) == 0)
    return docs
