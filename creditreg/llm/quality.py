"""Document quality by co-training two views: what the text is like, and what is known about the page.

Each view has its own logistic model.  Over several rounds each labels the unlabelled
documents it is sure of for the other one to learn from.  All unlabelled documents take part: Spark
adds up what they tell each model, and only those sums leave the tasks.  Both models are then calibrated
on labelled documents kept aside, and combined by how much each tells there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditreg.llm.components import stored
from creditreg.llm.words import row_blocks

_PUNCTUATION = [b for b in range(33, 127) if not chr(b).isalnum()]
_BUCKETS = 32  # hashed values of each named property of a page
PAGE_COLUMNS = ("source", "lang")


def text_view(text: str | None) -> np.ndarray:
    """Shares of character kinds, word repetition and word lengths."""
    raw = (text or "").encode()
    words = raw.split()
    n, w = max(len(raw), 1), max(len(words), 1)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    shares = [counts[65:91].sum(), counts[97:123].sum(), counts[48:58].sum(), counts[128:].sum(),
              counts[10], *counts[_PUNCTUATION]]
    return np.array([*np.sqrt(np.array(shares) / n), sum(map(eq, words, words[1:])) / w, len(set(words)) / w,
                     min(len(raw) / w, 50) / 10, np.log1p(len(words)) / 10])


def page_view(source: str | None, lang: str | None, text: str | None) -> np.ndarray:
    """Where a page is from, its language, its size and how it is laid out."""
    named = np.zeros(_BUCKETS * 2)
    for k, value in enumerate((source, lang)):
        named[k * _BUCKETS + crc32((value or "").encode()) % _BUCKETS] = 1
    size, lines = len(text or ""), (text or "").count("\n") + 1
    return np.array([*named, np.log1p(size) / 10, np.log(lines) / 5, np.log1p(size / lines) / 10])


@dataclass
class Pull:
    """What documents outside a model's own sample tell it at ``weights``: gradient and a bound on the curvature."""

    weights: np.ndarray
    gradient: np.ndarray
    curvature: np.ndarray


@dataclass
class Scale:
    """Mean and spread of a view's features, by which they are standardised; a constant is appended."""

    mean: np.ndarray
    spread: np.ndarray

    def standard(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([(x - self.mean) / self.spread, np.ones(len(x))])


@dataclass
class Logistic:
    """Logistic regression on standardised features, fitted by Newton steps with a squared penalty."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, penalty: float = 1.0, scale: Scale | None = None,
            pull: Pull | None = None) -> Logistic:
        scale = scale or Scale(x.mean(0), x.std(0) + 1e-3)
        z = scale.standard(x)
        w, ridge = np.zeros(z.shape[1]), np.append(np.full(x.shape[1], penalty), 1e-3)
        for _ in range(12):
            p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
            hessian = (z * (p * (1 - p) + 1e-6)[:, None]).T @ z + np.diag(ridge)
            gradient = z.T @ (p - y) + ridge * w
            if pull:
                hessian += pull.curvature
                gradient += pull.gradient + pull.curvature @ (w - pull.weights)
            w = w - np.linalg.solve(hessian, gradient)
        return cls(w[:-1] / scale.spread, float(w[-1] - (w[:-1] / scale.spread) @ scale.mean))

    def standard_weights(self, scale: Scale) -> np.ndarray:
        """The weights as they are for features standardised by ``scale``."""
        return np.append(self.weights * scale.spread, self.bias + self.weights @ scale.mean)

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.clip(x @ self.weights + self.bias, -20, 20)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.logit(x)))


@dataclass
class QualityModel:
    views: list[Logistic]
    calibration: list[Logistic]
    combined: Logistic

    def scores(self, views: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Combined score of each row, and each view's calibrated score."""
        raw = [c.logit(m.logit(x)[:, None]) for m, c, x in zip(self.views, self.calibration, views)]
        return self.combined.probability(np.column_stack(raw)), [1 / (1 + np.exp(-r)) for r in raw]


def pseudo_label_sums(views: list[np.ndarray], models: list[Logistic], scales: list[Scale], sure: float) -> np.ndarray:
    """What a block of unlabelled documents tells each view, by the labels that the other view is sure of.

    Per view: the number of such documents, the gradient and the curvature bound, in one row of numbers.
    """
    sums = []
    for k in (0, 1):
        p = models[1 - k].probability(views[1 - k])
        certain = np.maximum(p, 1 - p) >= sure
        x, y = views[k][certain], p[certain] > 0.5
        z = scales[k].standard(x)
        sums += [[len(x)], z.T @ (models[k].probability(x) - y), (z.T @ z / 4).ravel()]
    return np.concatenate(sums)


def co_train(labelled: list[np.ndarray], good: np.ndarray, scales: list[Scale],
             pseudo_labels: Callable[[list[Logistic]], np.ndarray], rounds: int = 4, aside: int = 3) -> QualityModel:
    """Co-train one model per view.  Arrays of a view hold one row per document, in the same order.

    Every ``aside``-th labelled document is kept for calibration.  In each round ``pseudo_labels`` gives the
    sums of ``pseudo_label_sums`` over all unlabelled documents; together they weigh as much as the labelled
    ones at most.  Labels of one class only give a constant model.
    """
    calibrating = np.arange(len(good)) % aside == 0
    if len(set(good[calibrating])) < 2 or len(set(good[~calibrating])) < 2:
        calibrating = np.ones(len(good), bool)
    learning = ~calibrating if not calibrating.all() else calibrating
    x, y = [v[learning] for v in labelled], good[learning]
    models = [Logistic.fit(v, y, scale=s) for v, s in zip(x, scales)]
    for _ in range(rounds):
        sums, taught = pseudo_labels(models), []
        for model, scale, v in zip(models, scales, x):
            size = len(scale.mean) + 1
            n, gradient, curvature, sums = np.split(sums, np.cumsum([1, size, size * size]))
            share = min(1, len(y) / max(n[0], 1))
            taught.append(Logistic.fit(v, y, scale=scale, pull=Pull(
                model.standard_weights(scale), share * gradient, share * curvature.reshape(size, size))))
        models = taught
    held, truth = [v[calibrating] for v in labelled], good[calibrating]
    calibration = [Logistic.fit(m.logit(v)[:, None], truth) for m, v in zip(models, held)]
    both = np.column_stack([c.logit(m.logit(v)[:, None]) for m, c, v in zip(models, calibration, held)])
    return QualityModel(models, calibration, Logistic.fit(both, truth))


def _with_page_columns(docs: DataFrame) -> DataFrame:
    present = {c.lower() for c in docs.columns}
    return docs.withColumns({c: F.lit(None).cast("string") for c in PAGE_COLUMNS if c not in present})


def _views(block: pa.RecordBatch) -> list[np.ndarray]:
    texts = block.column("text").to_pylist()
    source, lang = (block.column(c).to_pylist() for c in PAGE_COLUMNS)
    return [np.array([text_view(t) for t in texts]), np.array([page_view(*p) for p in zip(source, lang, texts)])]


def undecided() -> QualityModel:
    """A model that knows nothing: every score is 0.5."""
    even = lambda size: Logistic(np.zeros(size), 0.0)
    return QualityModel([even(len(text_view(None))), even(len(page_view(None, None, None)))], [even(1), even(1)], even(2))


def _total(features: DataFrame, sums: Callable[[list[np.ndarray]], np.ndarray]) -> np.ndarray:
    """``sums`` of both views' features, added up over all rows.  Tasks pass on one row of numbers each."""
    sizes = [len(text_view(None)), len(page_view(None, None, None))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                rows = np.frombuffer(b"".join(batch.column("views").to_pylist()), np.float32).reshape(-1, sum(sizes))
                total = total + sums(np.split(rows.astype(float), [sizes[0]], axis=1))
        if np.ndim(total):
            yield pa.record_batch([pa.array([total], pa.list_(pa.float64()))], ["sums"])

    rows = (features.select("views").mapInArrow(run, "sums array<double>").select(F.posexplode("sums").alias("at", "value"))
            .groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").collect())
    return np.array([r.value for r in rows])


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = 6000, sure: float = 0.97) -> QualityModel:
    """Co-train on a bounded sample of labelled documents and on all others.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; anything else is ignored).  At most
    ``max_labelled`` labelled documents are used, picked by a hash of the id.  All other documents, also those
    without an id, get pseudo-labels where a view gives one with probability ``sure`` or more.
    Without any labelled document the model gives every document a score of 0.5.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("quality"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in row_blocks(batches):
            views = np.column_stack(_views(block)).astype(np.float32) if block.num_rows else []
            yield pa.record_batch([block.column("doc_id"), pa.array([v.tobytes() for v in views], pa.binary())],
                                  ["doc_id", "views"])

    features = stored(_with_page_columns(docs).select(F.col("doc_id").cast("long"), "text", *PAGE_COLUMNS)
                      .mapInArrow(run, "doc_id long, views binary"))
    sample = features.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "quality", "views").limit(max_labelled).collect()
    if not sample:
        return undecided()
    rows = np.array([np.frombuffer(r.views, np.float32) for r in sample], float)
    cut = [len(text_view(None))]
    moments = _total(features, lambda views: np.concatenate(
        [[len(views[0])], *(f(v) for v in views for f in (lambda x: x.sum(0), lambda x: (x * x).sum(0)))]))
    means = np.split(moments[1:] / moments[0], np.cumsum([cut[0]] * 2 + [rows.shape[1] - cut[0]]))
    scales = [Scale(m, np.sqrt(np.maximum(square - m * m, 0)) + 1e-3) for m, square in (means[:2], means[2:])]
    others = stored(features.join(known, "doc_id", "left_anti"))
    # Without other documents there are no sums, and nothing to learn from them.
    nothing = np.zeros(sum(1 + (len(s.mean) + 1) * (len(s.mean) + 2) for s in scales))

    def pseudo_labels(models: list[Logistic]) -> np.ndarray:
        sums = _total(others, lambda views: pseudo_label_sums(views, models, scales, sure))
        return sums if len(sums) else nothing

    return co_train(np.split(rows, cut, axis=1), np.array([r.quality for r in sample], float), scales, pseudo_labels)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality_score`` (0 to 1, higher is better), ``text_score`` and ``page_score`` to ``docs``.

    Input columns of these names are replaced.  Null and empty texts are scored like
    others, by the features they have; missing ``source`` and ``lang`` columns count as null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = ["quality_score", "text_score", "page_score"]
    docs = docs.drop(*added)
    kept = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in row_blocks(batches):
            if block.num_rows:
                both, each = shared.value.scores(_views(block))
                yield pa.RecordBatch.from_arrays([*(block.column(c) for c in kept), *map(pa.array, (both, *each))],
                                                 [*kept, *added])

    columns = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema)
    return _with_page_columns(docs).mapInArrow(run, columns + ", ".join(f"{c} double" for c in added))
