"""Tells the language of texts from the pieces of their words.

Every run of three or four bytes within a word, word ends included, is hashed
to a short vector. The mean vector of a text, put through a linear softmax
layer, gives the chance of each language. Vectors and layer are learnt together
by stochastic gradient descent, text by text. Texts held back from learning set
how far scores can be trusted, and the score below which an answer is refused.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.shingles import text_blocks
from cardwatch.llm.tables import stored

#: Most texts of one language, and of all together, that a model is learnt from.
TEXTS_PER_LANGUAGE, TEXTS = 1_000, 10_000
BUCKETS, DIMENSIONS = 1 << 14, 16
EPOCHS, RATE = 5, 2.0
UNKNOWN = "und"

#: ASCII letters and all bytes beyond ASCII are parts of words; others are read as spaces.
_LETTER = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], dtype=np.uint32)


def subwords(texts: pa.Array) -> Iterator[np.ndarray]:
    """The buckets of all word pieces of each text, repeats included."""
    for _, data, ends in text_blocks(texts):
        for start, end in zip([0, *ends[:-1].tolist()], ends.tolist()):
            b = np.full(end - start + 2, 32, np.uint32)
            b[1:-1] = _LETTER[data[start:end]]
            inside = b != 32
            three = b[:-2] | b[1:-1] << 8 | b[2:] << 16
            four = three[:-1] | b[3:] << 24
            pieces = np.concatenate([three[inside[1:-1]], four[inside[1:-2] & inside[2:-1]]])
            yield (pieces * np.uint32(2654435761) >> np.uint32(18)).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """Piece vectors and a linear layer; scores are calibrated by ``sharpness``."""

    languages: tuple[str, ...]
    vectors: np.ndarray
    layer: np.ndarray
    sharpness: float = 1.0
    least_score: float = 0.0

    def chances(self, pieces: np.ndarray) -> np.ndarray:
        """The chance of each language, for the pieces of one text."""
        counts = np.bincount(pieces, minlength=len(self.vectors))
        used = np.flatnonzero(counts)
        mean = counts[used] @ self.vectors[used] / max(len(pieces), 1)
        return _softmax(self.sharpness * (mean @ self.layer))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def fit(texts: list[np.ndarray], labels: list[str], least_right: float = 0.99) -> LanguageModel:
    """Learns from the pieces and languages of some texts; every fifth text only calibrates.

    ``least_right`` is the share of accepted answers that should be right:
    the model refuses scores at which fewer held-back texts were.
    """
    languages = tuple(sorted(set(labels)))
    truth = np.array([languages.index(x) for x in labels])
    rng = np.random.default_rng(0)
    vectors = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)) / DIMENSIONS
    layer = np.zeros((DIMENSIONS, len(languages)))
    held = np.arange(len(texts)) % 5 == 4
    learning = np.flatnonzero(~held)
    counted = [np.unique(t, return_counts=True) for t in texts]
    for step in range(EPOCHS * len(learning)):
        if step % len(learning) == 0:
            rng.shuffle(learning)
        i = learning[step % len(learning)]
        used, n = counted[i]
        if not len(used):
            continue
        share = n / n.sum()
        mean = share @ vectors[used]
        wrong = _softmax(mean @ layer)
        wrong[truth[i]] -= 1
        rate = RATE * (1 - step / (EPOCHS * len(learning)))
        back = layer @ wrong
        layer -= rate * np.outer(mean, wrong)
        vectors[used] -= rate * np.outer(share, back)
    return _calibrated(LanguageModel(languages, vectors, layer), [t for t, h in zip(texts, held) if h], truth[held], least_right)


def _calibrated(model: LanguageModel, texts: list[np.ndarray], truth: np.ndarray, least_right: float) -> LanguageModel:
    """Sets the sharpness that makes the right answers likeliest, and the least score to accept."""
    if not len(texts):
        return model

    def chances(sharpness: float) -> np.ndarray:
        sharp = LanguageModel(model.languages, model.vectors, model.layer, sharpness)
        return np.stack([sharp.chances(t) for t in texts])

    row = np.arange(len(texts))
    sharpness = min(2.0 ** np.arange(-3, 4), key=lambda s: -np.log(np.maximum(chances(s)[row, truth], 1e-12)).mean())
    found = chances(sharpness)
    order = np.argsort(-found.max(axis=1), kind="stable")
    right = np.cumsum(found.argmax(axis=1)[order] == truth[order]) / (row + 1)
    good = np.flatnonzero(right >= least_right)
    least = found.max(axis=1)[order][good[-1]] if len(good) else 1.0
    return LanguageModel(model.languages, model.vectors, model.layer, float(sharpness), float(least))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = list(subwords(batch.column(2)))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.int32()))], ["place", "lang", "pieces"])


def learn(docs: DataFrame, learn_from: Column) -> LanguageModel | None:
    """A model learnt from rows of ``docs`` that ``learn_from`` picks and whose ``lang`` is known; None without any.

    A language gives at most ``TEXTS_PER_LANGUAGE`` whole texts, chosen by a hash of
    ``doc_id``, and fewer where there are so many languages that all would
    exceed ``TEXTS``. Only the pieces of these texts reach the driver.
    """
    known = docs.where(learn_from & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", F.col("lang").cast("string").alias("lang"), "text")
    sizes = stored(known.groupBy(F.col("lang").alias("of")).count(), "languages")
    quota = max(1, min(TEXTS_PER_LANGUAGE, TEXTS // max(1, sizes.count())))
    order = F.xxhash64("doc_id")
    some = known.join(sizes, F.col("lang") == F.col("of")).where(F.pmod(order, F.lit(1 << 30)) / (1 << 30) * F.col("count") < 2 * quota)
    place = F.row_number().over(Window.partitionBy("lang").orderBy(order, "doc_id", "text"))
    chosen = some.withColumn("place", place).where(F.col("place") <= quota).select("place", "lang", F.lower(F.col("text").cast("string")).alias("text"))
    found = chosen.mapInArrow(_pieces, "place int, lang string, pieces array<int>").toArrow()
    if not found.num_rows:
        return None
    found = found.sort_by([("place", "ascending"), ("lang", "ascending")])
    return fit([x.values.to_numpy(zero_copy_only=False) for x in found["pieces"]], found["lang"].to_pylist())


def _told(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    m: LanguageModel | None = model.value
    for batch in batches:
        langs, scores = [], []
        for written, pieces in zip(batch.column(1).to_pylist(), subwords(batch.column(2))):
            chances = m.chances(pieces) if m and written else None
            langs.append(UNKNOWN if chances is None else m.languages[int(chances.argmax())])
            scores.append(0.0 if chances is None else float(chances.max()))
        accepted = [lang != UNKNOWN and score >= m.least_score for lang, score in zip(langs, scores)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())], ["doc_id", "lang", "score", "accepted"])


def languages_of(docs: DataFrame, learn_from: Column) -> DataFrame:
    """``doc_id``, ``lang``, ``score`` (0 to 1) and ``accepted`` of every row of ``docs``.

    The model is learnt from the rows that ``learn_from`` picks; only the text
    decides an answer. A NULL text, one without any letter, and every text if
    no language is known, is ``und`` with score 0 and not accepted. Equal
    texts get equal answers. An empty table gives an empty result.
    """
    model = docs.sparkSession.sparkContext.broadcast(learn(docs, learn_from))
    text = F.col("text").cast("string")
    written = F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))
    rows = docs.select("doc_id", written.alias("written"), F.lower(text).alias("text"))
    doc_id = docs.select("doc_id").schema.simpleString()[len("struct<doc_id:") : -1]
    return rows.mapInArrow(partial(_told, model=model), f"doc_id {doc_id}, lang string, score double, accepted boolean")
