"""Toxic spans and document scores from a linear-chain conditional random field."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topiclens.llm.tables import stored
from topiclens.llm.texts import chunks

WORD = re.compile(r"[^\W\d_]+")
# Word beginnings of these lengths are features beside the word itself.
STEMS = (5, 6, 7)
# Words in a row that are scored as one. A text scores as its worst such stretch,
# so faint doubts about single words do not add up over a long clean text.
STRETCH = 100
# Labelled documents of each class that the field is fitted on, at most.
SAMPLE = 1000
# Strength of the Gaussian prior on weights, and the step of gradient ascent.
PRIOR = 0.2
RATE = 0.3
# Words whose features are remembered within a task.
REMEMBERED = 200_000


def features(word: str) -> list[str]:
    word = word.lower()
    return [f"={word}", word[-4:] + "$", *(word[:n] for n in STEMS if len(word) > n)]


def _messages(odds: np.ndarray, first: np.ndarray, bond: float) -> np.ndarray:
    """Odds of toxic against clean that reach each token from the one before.

    ``first`` marks where texts begin, ``bond`` weighs two toxic tokens in a
    row; all other steps weigh 1. The input is cut into lanes that run side by
    side. A lane starts early enough for its unknown first odds to be forgotten
    to the last digit, since each step shrinks differences by a constant factor.
    """
    warm = int(40 / -np.log(np.tanh(abs(np.log(bond)) / 4) + 1e-9)) + 1
    length = max(4 * warm, int(len(odds) ** 0.5))
    begin = np.arange(0, len(odds), length)
    out = np.empty(len(begin) * length)
    carried = np.ones(len(begin))
    for step in range(-warm, length):
        now = begin + step
        at = np.clip(now, 0, len(odds) - 1)
        carried = np.where(first[at], 1.0, carried)
        if step >= 0:
            out[now] = carried
        own = odds[at] * carried
        carried = (1 + bond * own) / (1 + own)
    return out[: len(odds)]


def marginals(odds: np.ndarray, lengths: np.ndarray, bond: float, stretch: int | None = None):
    """Forward-backward over texts laid end to end. Returns the probability
    that each token is toxic, that it and the next one are, and for each text
    the log probability that no token is. With ``stretch`` the last is that of
    the worst so many tokens in a row, given the text up to their end."""
    document = np.repeat(np.arange(len(lengths)), lengths)
    if not len(odds):
        return odds, odds, np.zeros(len(lengths))
    first = np.concatenate(([True], document[1:] != document[:-1]))
    last = np.concatenate((first[1:], [True]))
    before = odds * _messages(odds, first, bond)
    after = _messages(odds[::-1], last[::-1], bond)[::-1]
    toxic = before * after / (1 + before * after)
    onward = np.where(last, 0, np.roll(odds * after, -1))
    both = before * bond * onward / (1 + before + onward + before * bond * onward)
    if stretch is None:
        return toxic, both, -np.bincount(document, np.log1p(before), len(lengths))
    upto = np.concatenate(([0.0], np.cumsum(np.log1p(before))))
    place = np.arange(len(odds))
    begin = np.maximum(place - stretch + 1, np.repeat(np.cumsum(lengths) - lengths, lengths))
    clean = np.zeros(len(lengths))
    np.minimum.at(clean, document, upto[begin] - upto[1:])
    return toxic, both, clean


class ToxicityField:
    """A fitted field: weights by feature, ``bias`` of every token, ``bond``
    between neighbours."""

    def __init__(self, weights: dict[str, float], bias: float, bond: float):
        self.weights, self.bias, self.bond = weights, bias, bond

    def score(self, texts: list[str]) -> list[tuple[float, list[tuple[int, int]]]]:
        """For each text the probability that its worst stretch holds a toxic
        token, and the (start, end) offsets of the spans tagged toxic."""
        known: dict[str, float] = {}
        get = self.weights.get
        results = []
        for start, end in chunks(texts):
            part = texts[start:end]
            words = [WORD.findall(text) for text in part]
            if len(known) > REMEMBERED:
                known.clear()
            for word in set().union(*words) - known.keys():
                known[word] = sum([get(f, 0.0) for f in features(word)])
            lengths = np.array([len(w) for w in words])
            logits = np.fromiter((known[w] for text in words for w in text), float, lengths.sum()) + self.bias
            toxic, _, clean = marginals(np.exp(logits), lengths, self.bond, STRETCH)
            flagged = np.split(toxic >= 0.5, np.cumsum(lengths)[:-1])
            for text, score, flags in zip(part, -np.expm1(clean), flagged):
                results.append((float(score), _spans(text, flags) if flags.any() else []))
        return results


def _spans(text: str, flags: np.ndarray) -> list[tuple[int, int]]:
    """Offsets of runs of flagged words."""
    spans: list[tuple[int, int]] = []
    joined = False
    for found, flag in zip(WORD.finditer(text), flags):
        if flag:
            spans.append((spans.pop()[0] if joined else found.start(), found.end()))
        joined = bool(flag)
    return spans


def fit_field(texts: list[str], toxic: np.ndarray, toxic_share: float, passes: int = 80) -> ToxicityField:
    """Fit a field by gradient ascent on labelled texts.

    All tokens of a clean text are labelled clean. In a toxic one at least one
    token is toxic, and the field learns which. Classes are weighted so that
    ``toxic_share`` of the texts count as toxic.
    """
    words = [WORD.findall(text) for text in texts]
    seen = Counter(f for w, label in zip(words, toxic) if label for f in {f for x in set(w) for f in features(x)})
    names = [f for f, n in seen.items() if n >= 3]
    del seen
    number = {f: i for i, f in enumerate(names)}
    lengths = np.array([len(w) for w in words])
    owners, columns = [], []
    place = 0
    for text in words:
        found = [(place + i, number[f]) for i, word in enumerate(text) for f in features(word) if f in number]
        pairs = np.array(found, np.int32).reshape(-1, 2)
        owners.append(pairs[:, 0])
        columns.append(pairs[:, 1])
        place += len(text)
    owner, column = np.concatenate(owners), np.concatenate(columns)
    del words, owners, columns

    weight = np.where(toxic, toxic_share / max(toxic.sum(), 1), (1 - toxic_share) / max((~toxic).sum(), 1)) * len(toxic)
    by_token = np.repeat(weight, lengths)
    toxic_token = np.repeat(toxic, lengths)
    # The last two parameters are the bias and the logarithm of the bond.
    values = np.zeros(len(names) + 2)
    values[-2:] = -8.0, 0.5
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, passes + 1):
        logits = np.bincount(owner, values[column], place) + values[-2]
        marginal, both, clean = marginals(np.exp(logits), lengths, float(np.exp(values[-1])))
        # Given that a text is toxic, taggings without a toxic token are ruled out.
        rest = np.repeat(np.exp(clean) / np.maximum(-np.expm1(clean), 1e-12), lengths)
        pull = np.where(toxic_token, rest, -1.0) * by_token
        slope = np.empty_like(values)
        slope[:-2] = np.bincount(column, (pull * marginal)[owner], len(names)) - PRIOR * values[:-2]
        slope[-2:] = (pull * marginal).sum(), (pull * both).sum() - values[-1]
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        values += RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-3)
        values[-1] = np.clip(values[-1], 0.1, 3.0)
    kept = {f: float(v) for f, v in zip(names, values) if abs(v) >= 0.01}
    return ToxicityField(kept, float(values[-2]), float(np.exp(values[-1])))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE) -> tuple[pd.DataFrame, float]:
    """At most ``per_class`` toxic and as many clean documents with their whole
    texts, the first by a hash of doc_id, and the toxic share of all labels.

    Conflicting labels of one document count as toxic if most of them say so;
    null labels are left out. Without labels the sample is empty.
    """
    votes = stored(
        labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
        .agg((F.avg("toxic") > 0.5).alias("toxic")), "toxicity-labels"
    )
    first = [votes.where(side).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for side in ("toxic", "not toxic")]
    chosen = F.broadcast(first[0].unionByName(first[1]))  # at most 2 * per_class rows
    share = votes.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    sample = docs.join(chosen, "doc_id").where("text is not null").select("doc_id", "toxic", "text").toPandas()
    return sample.drop_duplicates("doc_id").sort_values("doc_id"), share


def train_field(docs: DataFrame, labels: DataFrame) -> ToxicityField:
    """Fit a field on a bounded sample of ``docs(doc_id, text)`` labelled by
    ``labels(doc_id, toxic)``. Without any toxic or any clean text the field
    calls everything clean or toxic by the share of the labels alone."""
    sample, share = labelled_sample(docs, labels)
    toxic = sample["toxic"].to_numpy(bool)
    if not toxic.any() or toxic.all():
        return ToxicityField({}, -20.0 if not toxic.any() else 0.0, 1.5)
    return fit_field(sample["text"].tolist(), toxic, min(max(share, 0.01), 0.99))


def toxicity(text: Column, field: ToxicityField) -> Column:
    """Struct of ``score``, the probability that the worst STRETCH words in a
    row of ``text`` hold a toxic one, and ``spans``, the (start, end) character
    offsets of what is tagged.

    Every word of every text takes part. Null and empty texts hold none and
    score 0.
    """

    @F.pandas_udf("score double, spans array<struct<start:int,end:int>>")
    def tag(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = field.score(texts.fillna("").tolist())
            yield pd.DataFrame({
                "score": [score for score, _ in found],
                "spans": [[{"start": a, "end": b} for a, b in spans] for _, spans in found],
            })

    return tag(text)
