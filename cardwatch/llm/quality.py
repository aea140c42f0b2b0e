"""Text quality by positive-unlabelled learning.

Trusted good documents are the only labels the classifier learns from; all
other text is unlabelled. It minimises the logistic risk estimated from
both without bias, given the share of good documents (the class prior), and
never goes where the estimated risk of the unseen negatives is below 0 by more
than its sampling error.
The gradient and curvature of each step are summed over all documents; the
sums, a few hundred numbers, are all that reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.shingles import text_blocks, word_hashes
from cardwatch.llm.tables import stored

ROUNDS = 15
#: Pull of the weights towards 0, and what a small corpus adds to it.
RIDGE = 1e-5
RIDGE_ROWS = 0.1

_CLASSES = [b" \t\r", b"\n", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"-()", b"!", b"|", b"#$%&*+/<=>@[\\]^_`{}~"]
_CLASS = np.zeros(256, dtype=np.int64)
for _i, _members in enumerate(_CLASSES):
    _CLASS[list(_members)] = _i + 1
_CLASS[128:] = len(_CLASSES) + 1
_KINDS = len(_CLASSES) + 2


def features(texts: pa.Array) -> np.ndarray:
    """One row of numbers per text; a NULL or empty text has the row of no characters.

    They describe which characters a text uses, how long its words are and
    how often words repeat, over the whole text.
    """
    out = []
    for _, data, ends in text_blocks(texts):
        sizes = np.diff(ends, prepend=0)
        owner = np.repeat(np.arange(len(ends)) * _KINDS, sizes)
        kinds = np.bincount(owner + _CLASS[data], minlength=len(ends) * _KINDS).reshape(-1, _KINDS)
        words, first = word_hashes(data, ends)
        n = np.diff(first)
        again = np.concatenate([[0], np.cumsum(words[1:] == words[:-1]), [0]])
        same = np.where(n > 1, again[np.maximum(first[1:] - 1, 0)] - again[np.minimum(first[:-1], max(len(words) - 1, 0))], 0)
        different = np.array([len(np.unique(words[a:b])) for a, b in zip(first[:-1], first[1:])])
        shares = kinds[:, 1:] / np.maximum(sizes, 1)[:, None]
        per_word = np.maximum(n, 1)
        more = [np.ones(len(ends)), np.log1p(n) / 10, sizes / per_word / 10, same / per_word, np.log1p(n - different) / np.log1p(per_word), sizes == 0]
        out.append(np.column_stack([shares, np.minimum(shares[:, [2, 5, 6, 7]] * 20, 1), *more]))
    return np.concatenate(out) if out else np.zeros((0, _KINDS + 9))


@dataclass(frozen=True)
class QualityModel:
    """Weights of a linear score; ``None`` where there was nothing to learn from."""

    weights: tuple[float, ...] | None
    prior: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Estimated chances that texts are good; the prior for all if nothing was learnt."""
        if self.weights is None:
            return np.full(len(x), self.prior)
        return 1 / (1 + np.exp(-np.clip(x @ np.array(self.weights), -30, 30)))


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = features(batch.column(batch.schema.get_field_index("text")))
        rest = [batch.column(i) for i, c in enumerate(batch.schema.names) if c != "text"]
        names = [c for c in batch.schema.names if c != "text"]
        flat = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], x.astype(np.float32).ravel())
        yield pa.RecordBatch.from_arrays([*rest, flat], [*names, "x"])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _sums(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Per task: for all texts and for the positives, what a step needs."""
    total = 0
    for batch in batches:
        x, good = _matrix(batch.column(1)), batch.column(0).to_numpy(zero_copy_only=False).astype(bool)
        g = x @ weights
        p = 1 / (1 + np.exp(-np.clip(g, -30, 30)))
        loss = np.logaddexp(0, g)
        curve = (x * (p * (1 - p))[:, None]).T @ x
        total = total + np.concatenate([[len(x), loss.sum(), loss @ loss, good.sum(), loss[good].sum(), loss[good] @ loss[good]], p @ x, x[good].sum(axis=0), curve.ravel()])
    if np.ndim(total):
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["i", "v"])


def fit(described: DataFrame, prior: float) -> QualityModel:
    """Learns from ``good`` (trusted positive or not known) and ``x`` of all rows."""
    rows = described.select("good", "x")
    first = rows.first()
    if first is None:
        return QualityModel(None, prior)
    d = len(first.x)
    weights = kept = np.zeros(d)
    for _ in range(ROUNDS):
        found = rows.mapInArrow(partial(_sums, weights=weights), "i long, v double").groupBy("i").agg(F.sum("v").alias("v")).collect()
        v = np.array([r.v for r in sorted(found, key=lambda r: r.i)])
        n, loss, loss2, n_good, good_loss, good_loss2 = v[:6]
        v = v[6:]
        if not n_good:
            return QualityModel(None, prior)
        error = np.sqrt(loss2 / n**2 + prior**2 * good_loss2 / n_good**2)
        if loss / n - prior * good_loss / n_good < -2 * error:
            weights = (weights + kept) / 2
            continue
        ridge = RIDGE + RIDGE_ROWS / n
        step = np.linalg.solve(v[2 * d :].reshape(d, d) / n + ridge * np.eye(d), v[:d] / n - prior * v[d : 2 * d] / n_good + ridge * weights)
        kept = weights
        weights = weights - step * min(1, 20 / np.abs(step).max())
        if np.abs(step).max() < 1e-3:
            break
    return QualityModel(tuple(kept.tolist()), prior)


def train(docs: DataFrame, labels: DataFrame, learn_from: Column, prior: float | None = None) -> tuple[QualityModel, DataFrame]:
    """A model, and the features of all ``docs`` (``doc_id``, ``learning``, ``x``).

    ``learn_from`` picks the rows of ``docs`` to learn from. Trusted
    positives are those with ``quality`` 1 in ``labels``. The class prior is
    estimated as their share of the rated rows, unless given; without rated
    rows it is 1.
    """
    described = docs.select("doc_id", F.coalesce(learn_from, F.lit(False)).alias("learning"), F.col("text").cast("string").alias("text"))
    described = stored(described.mapInArrow(_described, "doc_id long, learning boolean, x array<float>"), "features")
    rated = labels.where("quality is not null").groupBy(F.col("doc_id").alias("rated_id")).agg((F.max("quality") == 1).alias("good"))
    learning = stored(described.where("learning").join(rated, F.col("doc_id") == F.col("rated_id"), "left").select("good", "x"), "learning")
    if prior is None:
        prior = learning.agg(F.avg(F.col("good").cast("double"))).first()[0]
        prior = 1.0 if prior is None else prior
    return fit(learning.select(F.coalesce("good", F.lit(False)).alias("good"), "x"), prior), described


def _scored(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(model.scores(_matrix(batch.column(2))))], ["doc_id", "learning", "score"])


def quality_scores(docs: DataFrame, labels: DataFrame, learn_from: Column, prior: float | None = None) -> DataFrame:
    """``doc_id``, ``learning`` and ``score`` (0 to 1, higher is better) of every row of ``docs``.

    Only the text decides a score. A NULL text scores as an empty one, equal
    texts score alike, and an empty table gives an empty result.
    """
    model, described = train(docs, labels, learn_from, prior)
    return described.mapInArrow(partial(_scored, model=model), "doc_id long, learning boolean, score double")


def _accepted(batches: Iterator[pa.RecordBatch], model: QualityModel, least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        score = model.scores(features(batch.column(batch.schema.get_field_index("text"))))
        yield batch.filter(pa.array(score >= least))


def accepted(docs: DataFrame, labels: DataFrame, learn_from: Column, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score at least ``least``; columns stay as they are.

    Without rated rows to learn from, all rows are accepted.
    """
    model, _ = train(docs, labels, learn_from)
    return docs if model.weights is None else docs.mapInArrow(partial(_accepted, model=model, least=least), docs.schema)
