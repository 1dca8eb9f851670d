"""Quality scores learned from preferences between documents (Bradley-Terry).

Every labelled good document is preferred to every labelled bad one. The score
is linear in features of the text and is fitted by the logistic loss on the
feature differences of such pairs, so only the order of documents matters to
it. A bounded sample gives the weights. A quantile of the scores of all labelled
documents then cuts good from bad, so the cut follows their true shares.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.text_batches import as_bytes, map_rows, map_texts, texts_of
from reelstats.session import bounded_broadcast, materialize

# At most this many labelled rows of each label, those with the smallest id hashes, give a model its weights.
MAX_LABELLED = 10_000
# The cut's rank among the labelled scores is off by at most one in this many of them.
CUT_ACCURACY = 100_000
MAX_PAIRS = 200_000

# Bytes counted together; every byte is in one class, those of multi-byte characters in "wide".
BYTE_CLASSES = {
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "space": b" \t\x0b\x0c\r",
    "newline": b"\n",
    "stop": b".,;:'\"-()?",
    "shout": b"!",
    "bar": b"|",
    "symbol": b"#*$%&<>@^~=+_/\\{}[]`",
    "wide": bytes(range(128, 256)),
}
FEATURES = [*BYTE_CLASSES, "words", "word_length", "distinct_words", "distinct_lines", "capital_words", "plain_words"]

_CLASS_OF = np.full(256, len(BYTE_CLASSES), np.int64)
for _k, _members in enumerate(BYTE_CLASSES.values()):
    _CLASS_OF[list(_members)] = _k


def text_features(text: bytes) -> list[float]:
    """Features of one whole text; ratios lie in 0 to 1, sizes are logarithms."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size = max(1, len(text))
    words, lines = text.split(), text.split(b"\n")
    n = max(1, len(words))
    return [
        *np.sqrt(np.bincount(_CLASS_OF, counts, len(BYTE_CLASSES) + 1)[:-1] / size),
        np.log1p(len(words)),
        np.log1p(len(text) / n),
        len(set(words)) / n,
        len(set(lines)) / len(lines),
        sum(map(bytes.isupper, words)) / n,
        sum(map(bytes.isalpha, words)) / n,
    ]


@dataclass
class RankingModel:
    """A linear score on scaled features, and the score that cuts good from bad."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float = 0.0

    def raw(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.center) / self.scale, -8, 8) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """0 to 1; 0.5 at the cut."""
        return 1 / (1 + np.exp(-np.clip(self.raw(features) - self.cut, -500, 500)))


def fit_ranking(features: np.ndarray, good: np.ndarray, penalty: float = 1e-3, steps: int = 60) -> RankingModel:
    """Fit the pairwise logistic loss by Newton's method; the cut is left at 0.

    ``good`` marks the preferred rows. With one label only there are no pairs:
    all documents then score alike, on that label's side of the cut.
    """
    center, scale = features.mean(0), features.std(0) + 1e-6
    model = RankingModel(center, scale, np.zeros(features.shape[1]))
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    if not len(better) or not len(worse):
        model.cut = -1.0 if len(better) else 1.0
        return model
    x = np.clip((features - center) / scale, -8, 8)
    rng = np.random.default_rng(7)
    pairs = min(MAX_PAIRS, 40 * max(len(better), len(worse)))
    d = x[rng.choice(better, pairs)] - x[rng.choice(worse, pairs)]
    w = model.weights
    for _ in range(steps):
        p = 1 / (1 + np.exp(np.clip(d @ w, -500, 500)))  # chance given to the wrong order
        gradient = -(d.T @ p) / pairs + penalty * w
        curvature = (d.T * (p * (1 - p))) @ d / pairs + penalty * np.eye(len(w))
        step = np.linalg.solve(curvature, gradient)
        w = w - step * min(1.0, 4 / (np.linalg.norm(step) + 1e-12))
        if np.linalg.norm(step) < 1e-6:
            break
    model.weights = w
    return model


def labelled_cut(found: DataFrame, model: RankingModel) -> float:
    """The quantile of the scores in ``found`` (quality, features) that leaves its share of bad documents below it."""

    def score(batches):
        for batch in batches:
            rows = np.array(batch.column(0).to_pylist()).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([pa.array(model.raw(rows))], ["raw"])

    n, bad = found.agg(F.count(F.lit(1)), F.count_if(F.col("quality") == 0)).first()
    places = [(bad - 0.5) / n, (bad + 0.5) / n]  # the last score below the cut and the first above it
    return float(np.mean(found.select("features").mapInArrow(score, "raw double").agg(F.percentile_approx("raw", places, CUT_ACCURACY)).first()[0]))


def held_out(doc_id: str = "doc_id"):
    """True for the third of ids whose labels no model may see."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def train_quality_ranking(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> RankingModel:
    """Train on the labelled documents outside the held-out third.

    At most ``max_labelled`` rows of each label give the weights; all of them
    give the cut. Rows with a null id, or a quality other than 0 and 1, are no
    labels; without any label every document scores 0.5.
    """
    usable = labels.select("doc_id", "quality").where(~held_out() & F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
    usable, _ = bounded_broadcast(usable.distinct())
    rows = texts_of(docs).join(usable, "doc_id").select("quality", "text", "doc_id")

    def measure(part: pa.RecordBatch) -> dict:
        features = [text_features(t) for t in as_bytes(part.column(1))]
        return {"quality": part.column(0), "doc_id": part.column(2), "features": features}

    found = materialize(map_texts(rows, measure, "quality int, doc_id long, features array<double>"), "labelled-features")
    good, bad = (
        found.where(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id", "features").limit(max_labelled).toPandas().features.tolist()
        for quality in (1, 0)
    )
    if not good and not bad:
        n = len(FEATURES)
        return RankingModel(np.zeros(n), np.ones(n), np.zeros(n))
    model = fit_ranking(np.array(sorted(map(list, bad)) + sorted(map(list, good))), np.arange(len(bad) + len(good)) >= len(bad))
    if good and bad:
        model.cut = labelled_cut(found, model)
    return model


def score_quality(docs: DataFrame, model: RankingModel) -> DataFrame:
    """Score every whole text: ``score`` from 0 to 1, ``predicted`` 1 from 0.5 on.

    Null texts count as empty and are scored too; repeated rows are scored one by one.
    """

    def judge(part: pa.RecordBatch) -> dict:
        rows = np.array([text_features(t) for t in as_bytes(part.column(1))]).reshape(-1, len(FEATURES))
        score = model.score(rows)
        return {"doc_id": part.column(0), "held_out": part.column(2), "score": score, "predicted": (score >= 0.5).astype(int)}

    rows = texts_of(docs, "doc_id", "text", held_out().alias("held_out"))
    return map_texts(rows, judge, "doc_id long, held_out boolean, score double, predicted int")


def keep_good_documents(docs: DataFrame, model: RankingModel) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores 0.5 or more."""

    def judge(part: pa.RecordBatch, texts: pa.Array) -> pa.RecordBatch:
        rows = np.array([text_features(t) for t in as_bytes(texts)]).reshape(-1, len(FEATURES))
        return part.filter(pa.array(model.score(rows) >= 0.5))

    return map_rows(docs, judge)
