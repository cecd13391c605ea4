"""Text quality learned from trusted positives and unlabelled texts.

The classifier minimises the non-negative unbiased risk: with the class prior
known, the loss of the unlabelled texts as negatives, less the part that the
positives among them cause, stands in for the loss of true negatives, and is
held at zero from below so that the model cannot fit it away.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts that count as unlabelled, at most (expected number, chosen by a hash from all texts).
SAMPLE = 40_000
#: Labelled texts at most, chosen likewise from the labels alone.
LABELLED_SAMPLE = 40_000
STEPS = 1_500
HIDDEN = 12
_CLASSES = [b"#*$%&", b"|<>{}[]", b"!?", b".", b",;:", b"0123456789", b"\n", b" ", bytes(range(65, 91)), b"\"'()-_/\\@+=~^"]
N_FEATURES = len(_CLASSES) + 8


def text_features(text: str | None) -> np.ndarray:
    """Style of a whole text: shares of kinds of characters, and how often words and lines repeat."""
    data = (text or "").encode()
    words, lines = data.split(), [x for x in data.split(b"\n") if x.strip()]
    n, size, kinds = max(len(words), 1), max(len(data), 1), len(set(words))
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    return np.array([
        *(counts[list(c)].sum() / n for c in _CLASSES), counts[128:].sum() / size, np.log1p(len(words)), kinds / n,
        kinds / n ** 0.8, repeats / n, len(set(lines)) / max(len(lines), 1), len(lines) / n, (size - counts[32]) / n / 10])


@dataclass
class QualityModel:
    """A small network over scaled features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Probability that a text is of good quality."""
        a, b, c, d = self.weights
        return 1 / (1 + np.exp(-np.clip(np.tanh(self.scaled(features) @ a + b) @ c + d, -30, 30)))

    def scaled(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -6, 6)


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Minimise the non-negative risk with logistic loss, by full gradient steps."""
    rng = np.random.default_rng(7)
    everything = unlabelled if len(unlabelled) else np.zeros((1, N_FEATURES))
    model = QualityModel(everything.mean(0), everything.std(0) + 1e-3,
                         [rng.normal(0, 0.3, (N_FEATURES, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.array(np.log(prior / (1 - prior)))])
    if not len(positive) or not len(unlabelled):
        return model
    x = np.concatenate((model.scaled(positive), model.scaled(unlabelled)))
    known = np.arange(len(x)) < len(positive)
    share = np.where(known, prior / len(positive), 1 / len(unlabelled))
    first, second = ([np.zeros_like(w) for w in model.weights] for _ in range(2))
    for step in range(1, STEPS + 1):
        a, b, c, d = model.weights
        hidden = np.tanh(x @ a + b)
        f = hidden @ c + d
        p = 1 / (1 + np.exp(-np.clip(f, -30, 30)))
        as_negative = np.logaddexp(0, f)
        negative_risk = share[~known] @ as_negative[~known] - share[known] @ as_negative[known]
        # Below zero the negative part is climbed back instead of followed down.
        pull = np.where(known, -share * (1 - p) - share * p, share * p) if negative_risk >= 0 else np.where(known, share * p, -share * p)
        back = pull[:, None] * c * (1 - hidden**2)
        slopes = [x.T @ back, back.sum(0), hidden.T @ pull, pull.sum()]
        for i, g in enumerate(slopes):
            g = g + 1e-4 * model.weights[i]
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            model.weights[i] = model.weights[i] - 0.02 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return model


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of positives among unlabelled texts, without any labelled negative.

    One half of both samples trains a ranking. Where the other half's scores are
    so high that hardly any negative reaches them, the unlabelled texts above
    hold just their positives' part of the trusted ones above. So the lowest
    ratio of the two shares is the prior; a margin for chance keeps cuts with
    few texts from winning. 0.5 where a half is empty.
    """
    if len(positive) < 2 or len(unlabelled) < 2:
        return 0.5
    model = fit(positive[::2], unlabelled[::2], 0.5)
    known, others = np.sort(model.scores(positive[1::2])), np.sort(model.scores(unlabelled[1::2]))
    of_known = 1 - np.searchsorted(known, known) / len(known)
    of_others = 1 - np.searchsorted(others, known) / len(others)
    margin = np.sqrt(np.log(40) / 2 / len(known)) + np.sqrt(np.log(40) / 2 / len(others))
    best = np.argmin((of_others + margin) / of_known)
    return float(of_others[best] / of_known[best])


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, labelled: int = LABELLED_SAMPLE) -> QualityModel:
    """Fit on about ``sample`` texts of ``docs`` (``doc_id``, ``text``) and ``labelled`` labelled ones, chosen by a hash.

    Texts labelled 1 in ``labels`` (``doc_id``, ``quality``) are the trusted
    positives, however few of all texts they are; the sample of all texts
    counts as unlabelled. The class prior is the share of 1 among the labels
    if there are others too, or else comes from :func:`estimate_prior`; it is
    kept between 0.01 and 0.99.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([text_features(t.as_py()) for t in batch["text"]], pa.list_(pa.float64())), batch["drawn"], batch["quality"]],
                ["features", "drawn", "quality"])

    def drawn(rows: DataFrame, n: int) -> Column:
        return F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(min(1.0, n / max(rows.count(), 1)) * 1_000_000)

    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").cast("double").alias("quality"))
    chosen = (docs.select("doc_id", "text", drawn(docs, sample).alias("drawn"))
              .join(F.broadcast(known.where(drawn(known, labelled))), "doc_id", "left").where("drawn or quality is not null"))
    rows = chosen.select("text", "drawn", "quality").mapInArrow(run, "features array<double>, drawn boolean, quality double").toPandas()
    features = np.stack(rows["features"]) if len(rows) else np.zeros((0, N_FEATURES))
    quality = rows["quality"].to_numpy(float)
    positive, unlabelled = features[quality == 1], features[rows["drawn"].to_numpy(bool)]
    prior = float(np.nanmean(quality)) if (quality < 1).any() else estimate_prior(positive, unlabelled)
    return fit(positive, unlabelled, min(max(prior, 0.01), 0.99))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text; null and empty texts are scored as empty."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = np.array([text_features(t.as_py()) for t in batch["text"]]).reshape(-1, N_FEATURES)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(shipped.value.scores(features), pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
