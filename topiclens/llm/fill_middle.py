"""Fill-in-the-middle rearrangement of texts that are stored as independent
zstandard frames with cumulative unit counts.

A cut needs only the frame it falls into; all others move as they are. Digests
read the frames one after the other, so no task unpacks a long text whole.

Units are words with the white space before them; white space at the end of a
text is one unit more. White space is ASCII's.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Least number of bytes in a frame, but for the last one. A frame ends with a word.
FRAME_BYTES = 1 << 16
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
# Order of the parts and the marker before each, by form.
ORDERS = {
    "psm": ((PREFIX, "prefix"), (SUFFIX, "suffix"), (MIDDLE, "middle")),
    "spm": ((SUFFIX, "suffix"), (PREFIX, "prefix"), (MIDDLE, "middle")),
}
WORD_END = re.compile(rb"(?<=[^\x20\x09-\x0D])[\x20\x09-\x0D]")


def frames_of(text: bytes, pack: zstandard.ZstdCompressor, least: int = FRAME_BYTES) -> tuple[list[bytes], list[int], list[int]]:
    """Compressed frames of a text, and the units and characters before each
    frame and, as last entries, in the whole text."""
    frames, units, chars, start = [], [0], [0], 0
    while start < len(text):
        stop = WORD_END.search(text, start + least)
        end = stop.start() if stop else len(text)
        part = text[start:end]
        frames.append(pack.compress(part))
        units.append(units[-1] + len(part.split()) + part[-1:].isspace())
        chars.append(chars[-1] + len(part.decode("utf-8", "replace")))
        start = end
    return frames, units, chars


def unit_end(part: bytes, count: int) -> int:
    """Where the first ``count`` units of ``part`` end."""
    left = part.split(None, count)[count:]
    return len(part[: len(part) - len(left[0])].rstrip()) if left else len(part.rstrip())


class Cutter:
    """Cuts one text, given as frames, at units."""

    def __init__(self, frames: list[bytes], units: list[int], chars: list[int], unpack: zstandard.ZstdDecompressor):
        self.frames, self.units, self.chars, self.unpack = frames, units, chars, unpack
        self.open: dict[int, bytes] = {}  # the cut frames, two at most

    def place(self, unit: int) -> tuple[int, int, int]:
        """Frame, byte within it and character of the text at which ``unit``
        units end."""
        number = bisect_right(self.units, unit) - 1
        if unit == self.units[number]:
            return number, 0, self.chars[number]
        part = self.part(number)
        end = unit_end(part, unit - self.units[number])
        return number, end, self.chars[number] + len(part[:end].decode("utf-8", "replace"))

    def part(self, number: int) -> bytes:
        if number not in self.open:
            self.open[number] = self.unpack.decompress(self.frames[number])
        return self.open[number]

    def pieces(self, start: tuple[int, int], end: tuple[int, int]) -> Iterator[tuple[bytes, bool]]:
        """The text between two places: whole frames as they are (True) and the
        rest of cut frames as text (False)."""
        for number in range(start[0], min(end[0] + 1, len(self.frames))):
            low = start[1] if number == start[0] else 0
            if number == end[0]:
                if end[1] > low:
                    yield self.part(number)[low : end[1]], False
            elif low:
                yield self.part(number)[low:], False
            else:
                yield self.frames[number], True


def arrange(cutter: Cutter, first: int, second: int, form: str, pack: zstandard.ZstdCompressor) -> tuple[list[bytes], int, int]:
    """Frames of the text with the units from ``first`` to ``second`` moved to
    its end, and the characters before and in that middle."""
    start, a, b, end = (0, 0, 0), cutter.place(first), cutter.place(second), (len(cutter.frames), 0, 0)
    parts = {"prefix": (start, a), "middle": (a, b), "suffix": (b, end)}
    frames, text = [], b""
    for marker, part in ORDERS[form]:
        text += marker
        for piece, whole in cutter.pieces(*[place[:2] for place in parts[part]]):
            if whole:
                frames += [pack.compress(text), piece] if text else [piece]
                text = b""
            else:
                text += piece
    return [*frames, pack.compress(text)] if text else frames, a[2], b[2] - a[2]


def restored(frames: list[bytes], form: str, unpack: zstandard.ZstdDecompressor) -> Iterator[bytes]:
    """The original text in pieces, from the rearranged one and its form. The
    text holds each marker once."""
    if form == "plain":
        yield from map(unpack.decompress, frames)
        return
    begins, markers, tail = [0], {}, b""
    for frame in frames:
        seen = tail + unpack.decompress(frame)
        for marker in (PREFIX, SUFFIX, MIDDLE):
            at = seen.find(marker)
            if at >= 0:
                markers[marker] = begins[-1] - len(tail) + at
        begins.append(begins[-1] + len(seen) - len(tail))
        tail = seen[-2:]  # a marker may lie across two frames
    order = [marker for marker, _ in ORDERS[form]]
    ends = dict(zip(order, [markers[m] for m in order[1:]] + [begins[-1]]))
    for marker in (PREFIX, MIDDLE, SUFFIX):
        low, high = markers[marker] + len(marker), ends[marker]
        for number in range(bisect_right(begins, low) - 1, len(frames)):
            if begins[number] >= high:
                break
            yield unpack.decompress(frames[number])[max(low - begins[number], 0) : high - begins[number]]


def digest(pieces: Iterator[bytes]) -> str:
    total = hashlib.sha256()
    for piece in pieces:
        total.update(piece)
    return total.hexdigest()


def framed(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` with the text as ``frames``, ``units`` and ``chars``
    (counts before each frame, then of the whole text), and ``marked``: whether
    it already holds a marker. Null is the empty text, which has no frames."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pack = zstandard.ZstdCompressor()
        for batch in batches:
            found = [frames_of(text, pack) for text in batch["text"]]
            marked = [PREFIX in text or SUFFIX in text or MIDDLE in text for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "frames": [f for f, _, _ in found], "units": [u for _, u, _ in found],
                "chars": [c for _, _, c in found], "marked": marked,
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInPandas(run, f"doc_id {kind}, frames array<binary>, units array<bigint>, chars array<bigint>, marked boolean")


def draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers from 0 to 2^32 - 1 that depend on the document's id and the
    seed alone."""
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    return [F.conv(F.substring(hashed, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)]


def fill_middle(texts: DataFrame, seed: int = 42, share: int = 50, suffix_first: int = 80) -> DataFrame:
    """Rearrange ``share`` percent of the framed ``texts`` for training models
    to fill in a middle, ``suffix_first`` percent of them with the suffix first.

    Adds ``n`` (units), ``form`` (plain, psm or spm), and ``arranged``, a struct of
    the new ``frames``, ``prefix_chars`` and ``middle_chars``. Both cuts fall
    between any units or at an end, so each part may be empty. Empty texts and
    texts that hold a marker stay plain. Rows of one id are cut by the same
    draws; a null id counts as an empty one.
    """

    @F.pandas_udf("struct<frames:array<binary>,prefix_chars:bigint,middle_chars:bigint>")
    def rearranged(columns: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        pack, unpack = zstandard.ZstdCompressor(), zstandard.ZstdDecompressor()
        for batch in columns:
            rows = []
            for frames, units, chars, first, second, form in zip(*batch):
                if form == "plain":
                    rows.append((frames, None, None))
                else:
                    rows.append(arrange(Cutter(list(frames), list(units), list(chars), unpack), first, second, form, pack))
            made = pd.DataFrame(rows, columns=["frames", "prefix_chars", "middle_chars"])
            yield made.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    one, two, three, four = draws(F.col("doc_id"), seed)
    n = F.element_at("units", -1)
    form = (
        F.when((n == 0) | F.col("marked") | (three % 100 >= share), "plain")
        .when(four % 100 < suffix_first, "spm").otherwise("psm")
    )
    cuts = [one % (n + 1), two % (n + 1)]
    return texts.withColumns({"n": n, "form": form}).withColumn(
        "arranged", rearranged("frames", "units", "chars", F.least(*cuts), F.greatest(*cuts), "form")
    )


def text_digests(frames: str, form: str) -> Column:
    """``output`` and ``restored``: SHA-256 of a rearranged text and of the
    original text rebuilt from it, by its columns of frames and form."""

    @F.pandas_udf("struct<output:string,restored:string>")
    def digests(columns: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        unpack = zstandard.ZstdDecompressor()
        for texts, forms in columns:
            rows = [(digest(map(unpack.decompress, f)), digest(restored(list(f), form, unpack))) for f, form in zip(texts, forms)]
            yield pd.DataFrame(rows, columns=["output", "restored"])

    return digests(frames, form)
