"""Document quality by Bradley-Terry pairwise ranking.

Every pair of a preferred and a rejected text says that the first should score
higher. The model is linear in text features: the chance that text a beats text
b is ``sigmoid(w . (x_a - x_b))``, and ``w`` minimises the logistic loss over
the pairs. The cut-off is a quantile of the scores of the labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tessera.sources.tables import read_table

FEATURES = (
    "symbols", "capitals", "digits", "bars", "marks", "repeats_next", "repeated_phrases",
    "repeated_lines", "long_words", "short_text",
)
_SYMBOLS = b"#*$%&<>=~^{}[]\\@"
_CAPITALS = bytes(range(65, 91))
_DIGITS = b"0123456789"
_MARKS = b"!?;:\"()"


def text_features(text: str | None) -> list[float]:
    """Ten shares between 0 and 1 that describe a whole text; null counts as empty."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    n = max(len(words), 1)
    dense = max(sum(map(len, words)), 1)

    def share(chars: bytes) -> float:
        return (len(raw) - len(raw.translate(None, chars))) / dense

    phrases = set(zip(words, words[1:], words[2:], words[3:]))
    lines = [x for x in raw.split(b"\n") if x.strip()]
    return [
        min(1.0, 4 * share(_SYMBOLS)),
        share(_CAPITALS),
        share(_DIGITS),
        min(1.0, 4 * share(b"|")),
        min(1.0, 4 * share(_MARKS)),
        sum(map(bytes.__eq__, words, words[1:])) / n,
        1 - len(phrases) / max(len(words) - 3, 1) if len(words) > 3 else 0.0,
        1 - len(set(lines)) / max(len(lines), 1) if lines else 0.0,
        sum(len(w) > 30 for w in words) / n,
        1 / (1 + len(words)),
    ]


@F.pandas_udf(ArrayType(DoubleType()))
def features_of(text: pd.Series) -> pd.Series:
    return text.map(text_features)


@dataclass(frozen=True)
class PreferenceModel:
    """Weights of the features and the score below which a text is rejected."""

    weights: tuple[float, ...]
    threshold: float
    cutoff: float

    def score(self, features: Column) -> Column:
        """Score between 0 and 1 that passes ``cutoff`` exactly at the quantile threshold."""
        margin = sum((features[i] * w for i, w in enumerate(self.weights)), F.lit(0.0)) - F.lit(self.threshold)
        return 1 / (1 + F.exp(-(margin + F.lit(float(np.log(self.cutoff / (1 - self.cutoff)))))))


def fit_weights(good: np.ndarray, bad: np.ndarray, pairs: int, ridge: float, seed: int) -> np.ndarray:
    """Newton steps on the logistic loss of feature differences between ``good`` and ``bad`` rows."""
    rng = np.random.default_rng(seed)
    diff = good[rng.integers(len(good), size=pairs)] - bad[rng.integers(len(bad), size=pairs)]
    w = np.zeros(diff.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(diff @ w, -30, 30)))
        gradient = diff.T @ (p - 1) / pairs + ridge * w
        hessian = (diff * (p * (1 - p))[:, None]).T @ diff / pairs + ridge * np.eye(len(w))
        step = np.linalg.solve(hessian, gradient)
        w = w - step
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit_preferences(
    texts: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_labelled: int = 20_000,
    pairs: int = 50_000,
    ridge: float = 1e-4,
    caution: float = 3.0,
    cutoff: float = 0.3,
    seed: int = 7,
) -> PreferenceModel:
    """Learn the weights and the quantile threshold from labelled texts.

    At most ``max_labelled`` labels take part, those with the smallest hash of
    their id, so the model does not depend on row order. The threshold is the
    quantile of the labelled scores that parts the two labels best. Null labels are left out. Without texts of both labels
    there is no preference to learn: every text then scores just the cut-off
    and is accepted.
    """
    # A row per id: repeated labels of an id would count its text twice.
    sample = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label"))
        .orderBy(F.xxhash64("id"), "id").limit(max_labelled)
    )
    rows = (
        texts.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(sample), "id")
        .select("id", "label", features_of("text").alias("x"))
        .toPandas().sort_values("id", kind="stable")
    )
    x = np.array(rows["x"].tolist(), dtype=float).reshape(len(rows), len(FEATURES))
    good = rows["label"].to_numpy() == 1
    if good.all() or not good.any():
        return PreferenceModel((0.0,) * len(FEATURES), 0.0, cutoff)
    w = fit_weights(x[good], x[~good], pairs, ridge, seed)
    return PreferenceModel(tuple(map(float, w)), quantile_threshold(x @ w, good, caution), cutoff)


def quantile_threshold(scores: np.ndarray, good: np.ndarray, caution: float) -> float:
    """The score quantile with the least loss, halfway to the next score.

    Accepting a rejected text costs one and rejecting a preferred one ``caution``.
    """
    order = np.argsort(scores, kind="stable")
    ranked, wanted = scores[order], good[order]
    lost = caution * np.cumsum(wanted) + (~wanted).sum() - np.cumsum(~wanted)
    at = int(np.argmin(lost[:-1]))
    return float((ranked[at] + ranked[at + 1]) / 2)


def held_out(id_col: Column) -> Column:
    """True for the fifth of the ids that no model may learn from."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _model(spark: SparkSession, docs: DataFrame, base: str) -> PreferenceModel:
    labels = read_table(spark, base, "labels").where(~held_out(F.col("doc_id")))
    return fit_preferences(docs, labels)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Score every document; a score of at least 0.3 predicts good quality.

    Null and empty texts are scored as texts without words.
    """
    docs = read_table(spark, base, "documents")
    model = _model(spark, docs, base)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(features_of("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= model.cutoff).cast("int"))


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text the model accepts."""
    model = _model(spark, docs, base)
    return docs.where(model.score(features_of("text")) >= model.cutoff)
