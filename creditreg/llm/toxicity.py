"""Toxic documents by multiple-instance learning on sentences.

Only documents carry labels.  A sentence scores by its words and their beginnings, which also
covers inflected forms; in parts of words that are beyond ASCII, also by all short runs of
characters, since many scripts do not separate words.  A document is toxic unless all its sentences are harmless
(noisy-or).  Training that combination from document labels teaches the sentence
scores, which then say where the offending sentences are.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditreg.llm.words import WORD_BYTES, row_blocks

# Like WORD_BYTES, but the ends of sentences stay apart from other white space.
_SENTENCE_BYTES = bytes(10 if b in b".!?\n" else WORD_BYTES[b] for b in range(256))
STEM_BYTES = (4, 6)
GRAM_CHARS = (2, 3)
_BEYOND_ASCII = re.compile("[^\x00-\x7f]{2,}")
MAX_SENTENCE_LOGIT = 30.0


def sentences(text: str | None) -> list[list[bytes]]:
    """The words of each sentence (text up to ``.``, ``!``, ``?`` or a line end); empty ones are left out."""
    if not text:
        return []
    return [w for s in text.encode().translate(_SENTENCE_BYTES).split(b"\n") if (w := s.split())]


def features(word: bytes) -> set[bytes]:
    """A word, its beginnings and, after a space each, the short runs of characters in its parts beyond ASCII."""
    found = {word, *(word[:n] for n in STEM_BYTES)}
    if not word.isascii():
        for part in _BEYOND_ASCII.findall(word.decode()):
            found.update(b" " + part[k:k + n].encode() for n in GRAM_CHARS for k in range(len(part) - n + 1))
    return found


class _WordWeights(dict):
    """Weight of a word, the sum over its features, filled in as words are met."""

    def __init__(self, weights: dict[bytes, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: bytes) -> float:
        value = sum(self.weights.get(s, 0.0) for s in features(word))
        if len(self) >= 400_000:
            self.clear()
        self[word] = value
        return value


@dataclass
class ToxicityModel:
    weights: dict[bytes, float]
    bias: float

    def sentence_scores(self, text: str | None) -> np.ndarray:
        """Probability of each sentence to be toxic; repeated words count once."""
        if not hasattr(self, "by_word"):
            self.by_word = _WordWeights(self.weights)
        word = self.by_word.__getitem__
        logits = np.array([sum(map(word, set(s))) for s in sentences(text)]) + self.bias
        return 1 / (1 + np.exp(-np.clip(logits, -MAX_SENTENCE_LOGIT, MAX_SENTENCE_LOGIT)))


def noisy_or(scores: np.ndarray) -> float:
    """Probability that at least one sentence is toxic; 0 without sentences."""
    return float(-np.expm1(np.log1p(-scores).sum())) if len(scores) else 0.0


def train(texts: list[str | None], toxic: list[int], min_docs: int = 5, steps: int = 250,
          shrink: float = 0.0002, learning_rate: float = 0.3) -> ToxicityModel:
    """Fit sentence weights so that the noisy-or of a document's sentences matches its label.

    Features found in fewer than ``min_docs`` documents are ignored.  Full-batch Adam steps
    on the mean log loss with a squared penalty; both classes weigh the same.
    """
    counts = Counter(f for t in texts for f in set().union(*map(features, set().union(*sentences(t)))))
    number = {s: i for i, s in enumerate(sorted(s for s, n in counts.items() if n >= min_docs))}
    if not number or len(set(toxic)) < 2:
        share = float(np.mean(toxic)) if toxic else 0.0
        return ToxicityModel({}, float(np.clip(np.log((share + 1e-6) / (1 - share + 1e-6)), -9, 9)))
    del counts
    column, row_sizes, doc_sizes = array("i"), array("i"), array("i")
    for text in texts:
        found = sentences(text)
        doc_sizes.append(len(found))
        for sentence in found:
            row = {number[f] for word in set(sentence) for f in features(word) if f in number}
            column.extend(row)
            row_sizes.append(len(row))
    column, n_rows, n_docs = np.array(column), len(row_sizes), len(texts)
    sentence = np.repeat(np.arange(n_rows, dtype=np.int32), row_sizes)
    doc = np.repeat(np.arange(n_docs), doc_sizes)
    y = np.array(toxic, float)
    weight = np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum())
    w, b = np.zeros(len(number)), -3.0
    m, v = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, steps + 1):
        z = np.clip(np.bincount(sentence, w[column], n_rows) + b, -MAX_SENTENCE_LOGIT, MAX_SENTENCE_LOGIT)
        p = 1 / (1 + np.exp(-z))
        harmless = np.exp(np.bincount(doc, np.log1p(-np.minimum(p, 1 - 1e-12)), n_docs))
        # d(log loss)/d(sentence logit): p for a clean document, -p * harmless / (1 - harmless) for a toxic one.
        per_doc = np.where(y == 1, -harmless / np.maximum(1 - harmless, 1e-9), 1.0) * weight
        slope = p * per_doc[doc]
        gradient = np.append(np.bincount(column, slope[sentence], len(w)) + shrink * w / n_docs ** 0.5, slope.sum())
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient ** 2
        move = learning_rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
        w, b = w - move[:-1], b - move[-1]
    return ToxicityModel({s: float(w[i]) for s, i in number.items() if abs(w[i]) > 1e-3}, float(b))


def fit(docs: DataFrame, labels: DataFrame, max_docs: int = 4000, total_chars: int = 16_000_000) -> ToxicityModel:
    """Train on a bounded sample: at most ``max_docs`` labelled documents, half of each class if there
    are enough, whatever their length.  A class takes no further document once it has half of
    ``total_chars`` characters.  ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; rows with anything else
    are ignored)."""
    size = F.char_length("text")
    usable = docs.where(size > 0).select("doc_id", size.alias("size")).join(
        labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic"), "doc_id")
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    before = F.sum("size").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    clean, bad = (usable.where(F.col("toxic") == label).orderBy(*order).limit(max_docs // 2)
                  .withColumn("before", F.coalesce(before, F.lit(0))).where(F.col("before") < total_chars // 2)
                  .select("doc_id", "toxic") for label in (0, 1))
    # Only ids are sorted; the sample, at most max_docs rows, then goes to where the texts are.
    picked = docs.select("doc_id", "text").where(size > 0).join(F.broadcast(clean.union(bad)), "doc_id").collect()
    return train([r.text for r in picked], [r.toxic for r in picked])


def score(docs: DataFrame, model: ToxicityModel, locate_over: float = 0.5) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_sentences`` (numbers, from 0, of the non-empty sentences
    that score ``locate_over`` or more) to ``docs``, replacing columns of these names.

    A text without words scores 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("toxicity", "toxic_sentences")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in row_blocks(batches):
            each = [shared.value.sentence_scores(t) for t in block.column("text").to_pylist()]
            found = [np.nonzero(s >= locate_over)[0].tolist() for s in each]
            yield pa.RecordBatch.from_arrays(
                [*block.columns, pa.array([noisy_or(s) for s in each], pa.float64()), pa.array(found, pa.list_(pa.int32()))],
                [*block.schema.names, "toxicity", "toxic_sentences"])

    columns = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema)
    return docs.mapInArrow(run, f"{columns}toxicity double, toxic_sentences array<int>")
