"""Toxicity as an ordered severity grade, from sparse word features.

A cumulative-link model: one weight per feature gives a document's score, and
ordered thresholds cut the score into grades,
``P(grade > k) = logistic(score - threshold_k)``. All grades share the weights, so
rare severe cases learn from the frequent mild ones. The output is the expected
grade and the probability of each step.

Features are words and word beginnings whose presence in labelled documents
depends on the grade far beyond chance; everything else has no weight at all,
which keeps long and unusual documents at the score of an empty one.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.llm.corpus import ROW, Remembered, numbered, slices

WORD = re.compile(r"[^\W_]+")
BEGINNINGS = (4, 5, 6, 7)

_known: dict[int, Remembered] = {}


def word_features(word: str) -> list[str]:
    return [word, *(f"{word[:n]}~" for n in BEGINNINGS if len(word) >= n)]


class SeverityModel(NamedTuple):
    features: dict[str, int]
    weights: list[float]
    thresholds: list[float]  # ascending, one fewer than there are grades

    def features_of(self, word: str) -> tuple[int, ...]:
        return tuple(self.features[f] for f in word_features(word) if f in self.features)


def feature_values(texts: list[str], features_of: dict, n_features: int):
    """A row per text: how often each feature occurs in a hundred words, repeated use adding ever less.

    Fifty words are added to each text, so that one word doesn't decide a very short one.
    """
    import numpy as np

    values = np.zeros((len(texts), n_features))
    for row, text in zip(values, texts):
        words = WORD.findall(text.lower())
        found = Counter(f for features in filter(None, map(features_of.__getitem__, words)) for f in features)
        if found:
            row[list(found)] = 2 * np.log1p(np.array([*found.values()]) * 100 / (len(words) + 50))
    return values


def fit_grades(x, grades, n_grades: int, penalty: float = 1e-3, steps: int = 400):
    """Weights and thresholds of the cumulative-link model, by accelerated gradient steps (Adam)."""
    import numpy as np

    above = grades[:, None] > np.arange(n_grades - 1)
    share = above.mean(axis=0).clip(1e-4, 1 - 1e-4)
    start = np.log((1 - share) / share)
    # The first threshold and the logarithms of the distances keep the thresholds in order.
    p = np.concatenate([np.zeros(x.shape[1]), start[:1], np.log(np.diff(start).clip(1e-3))])
    first, second = np.zeros_like(p), np.zeros_like(p)
    k = x.shape[1]

    def chance(at):
        return 1 / (1 + np.exp(-np.clip(at, -30, 30)))

    for t in range(1, steps + 1):
        thresholds = p[k] + np.concatenate([[0], np.cumsum(np.exp(p[k + 1 :]))])
        over = chance((x @ p[:k])[:, None] - thresholds)
        bounds = np.hstack([np.ones((len(x), 1)), over, np.zeros((len(x), 1))])
        rows = np.arange(len(x))
        low, high = bounds[rows, grades], bounds[rows, grades + 1]
        # d log(low - high) / d score, and the same for each threshold
        likelihood = (low - high).clip(1e-12)
        slope = over * (1 - over)
        d_low = np.where(grades > 0, low * (1 - low), 0) / likelihood
        d_high = np.where(grades < n_grades - 1, high * (1 - high), 0) / likelihood
        d_threshold = np.zeros_like(slope)
        inner = grades > 0
        d_threshold[rows[inner], grades[inner] - 1] -= d_low[inner]
        inner = grades < n_grades - 1
        d_threshold[rows[inner], grades[inner]] += d_high[inner]
        d_threshold = d_threshold.mean(axis=0)
        later = np.cumsum(d_threshold[::-1])[::-1][1:] * np.exp(p[k + 1 :])
        g = -np.concatenate([x.T @ (d_low - d_high) / len(x), [d_threshold.sum()], later])
        g[:k] += penalty * p[:k]
        first, second = 0.9 * first + 0.1 * g, 0.99 * second + 0.01 * g * g
        p -= 0.1 * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.99**t)) + 1e-9)
    thresholds = p[k] + np.concatenate([[0], np.cumsum(np.exp(p[k + 1 :]))])
    return p[:k], thresholds


def select_features(labelled: DataFrame, most: int, least_z: float = 4.0) -> list[str]:
    """The ``most`` features whose presence depends most clearly on a grade above 0.

    Features are counted over all rows of ``labelled``; ``least_z`` is the
    smallest deviation from chance, in standard deviations.
    """

    def count(batches):
        import pyarrow as pa

        features_of = Remembered(word_features, 200_000)
        for whole in batches:
            for batch in slices(whole, "text"):
                all_, graded = Counter(), Counter()
                for text, grade in zip(batch.column("text").to_pylist(), batch.column("grade").to_pylist()):
                    present = {f for w in set(WORD.findall(text.lower())) for f in features_of[w]}
                    all_.update(present)
                    if grade:
                        graded.update(present)
                yield pa.RecordBatch.from_pydict(
                    {"feature": list(all_), "n": list(all_.values()), "hits": [graded[f] for f in all_]},
                    schema=pa.schema([("feature", pa.string()), ("n", pa.int64()), ("hits", pa.int64())]),
                )

    rows, share = labelled.agg(F.count(F.lit(1)), F.avg((F.col("grade") > 0).cast("int"))).first()
    if not share or share == 1:
        return []
    spread = F.sqrt(F.col("n") * share * (1 - share) * (1 - F.col("n") / rows) + 1e-9)
    z = F.abs((F.col("hits") - F.col("n") * share) / spread)
    counts = labelled.mapInArrow(count, "feature string, n bigint, hits bigint").groupBy("feature")
    counts = counts.agg(F.sum("n").alias("n"), F.sum("hits").alias("hits")).where("n >= 3").withColumn("z", z)
    best = counts.where(F.col("z") > least_z).orderBy(F.desc("z"), "feature").limit(most)
    return [r.feature for r in best.select("feature").collect()]


def fit_severity(labelled: DataFrame, most_features: int = 1000, sample: DataFrame | None = None) -> SeverityModel:
    """Fit the model on ``labelled``: ``(text, grade)`` with grades 0, 1, 2, ... and no nulls.

    Features are chosen over all of ``labelled``. The weights are fitted on one
    machine, where each row needs up to 8 bytes a feature; ``sample`` is the part
    of the rows to fit on where all would be too many. Without rows above grade 0
    to fit on, every document gets 0.
    """
    import numpy as np

    features = {f: k for k, f in enumerate(select_features(labelled, most_features))}
    if not features:
        return SeverityModel({}, [], [30.0])
    model = SeverityModel(features, [], [])

    def values(batches):
        import pyarrow as pa

        known = Remembered(model.features_of, 1_000_000)
        for whole in batches:
            for batch in slices(whole, "text"):
                x = feature_values(batch.column("text").to_pylist(), known, len(features)).astype("f4")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r.tobytes() for r in x], pa.binary()), batch.column("grade")], names=["x", "grade"]
                )

    fitted = labelled if sample is None else sample
    rows = fitted.select("text", F.col("grade").cast("int").alias("grade")).mapInArrow(values, "x binary, grade int").collect()
    # In a fixed order, so that one corpus always gives one model.
    rows.sort(key=lambda r: (r.grade, bytes(r.x)))
    x = np.frombuffer(b"".join(bytes(r.x) for r in rows), "f4").reshape(len(rows), -1)
    grades = np.array([r.grade for r in rows])
    if not grades.any():
        return SeverityModel({}, [], [30.0])
    weights, thresholds = fit_grades(x, grades, int(grades.max()) + 1)
    return SeverityModel(features, weights.tolist(), thresholds.tolist())


def severity(docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(row, id, severity, p_toxic)`` for every row of ``docs``.

    ``severity`` is the expected grade, ``p_toxic`` the probability of any grade
    above 0. Null and empty texts score as texts without a known feature.
    Repeated rows keep their own scores. ``docs`` must come straight from files.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    texts = numbered(docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")))
    kind = texts.schema["id"].dataType.simpleString()

    def score(batches):
        import numpy as np
        import pyarrow as pa

        model = shared.value
        if (key := hash(tuple(model.weights))) not in _known:
            _known[key] = Remembered(model.features_of, 1_000_000)
        weights, thresholds = np.array(model.weights), np.array(model.thresholds)
        for whole in batches:
            for batch in slices(whole, "text"):
                x = feature_values(batch.column("text").to_pylist(), _known[key], len(weights))
                above = 1 / (1 + np.exp(np.clip(thresholds - (x @ weights)[:, None], -30, 30)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(ROW), batch.column("id"), pa.array(above.sum(axis=1)), pa.array(above[:, 0].copy())],
                    names=["row", "id", "severity", "p_toxic"],
                )

    return texts.select(F.col(ROW), "id", "text").mapInArrow(
        score, f"row bigint, id {kind}, severity double, p_toxic double"
    )
