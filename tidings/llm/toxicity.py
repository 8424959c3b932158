"""Severity grades of toxic texts by cumulative-link ordinal regression.

The grades are ordered, so one set of feature weights places every text on a
single scale, and the thresholds between grades cut that scale. The features
are the words of the text and their first letters (which catch inflected and
joined forms), of which the sample's most telling ones are used.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Container
from dataclasses import dataclass
from math import log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.storage import stored
from tidings.llm.texts import text_function

#: Letters of a word that serve as a feature of their own.
STEM = 5
_EDGES = ".,;:!?*#$%&|<>()[]{}\"'`~^_-+=/\\"


def features(text: str, known: Container[str] | None = None) -> dict[str, int]:
    """How often each word, and each stem followed by a ``*``, occurs; if ``known`` is given, only of those in it."""
    found: dict[str, int] = {}
    for word, n in Counter(text.lower().split()).items():
        if word := word.strip(_EDGES):
            if known is None or word in known:
                found[word] = found.get(word, 0) + n
            if len(word) > STEM:
                stem = word[:STEM] + "*"
                if known is None or stem in known:
                    found[stem] = found.get(stem, 0) + n
    return found


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


@dataclass
class SeverityModel:
    weights: dict[str, float]
    thresholds: np.ndarray

    def predict(self, text: str | None) -> dict[str, float | int]:
        """Expected severity, and the highest grade that is more likely reached than not.

        Null and empty texts have severity 0.
        """
        if not text or not len(self.thresholds):
            return {"severity": 0.0, "grade": 0}
        score = 0.0
        for feature, n in features(text, self.weights).items():
            score += self.weights[feature] * log1p(n)
        reached = _sigmoid(score - self.thresholds)
        return {"severity": float(reached.sum()), "grade": int((reached > 0.5).sum())}


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray, width: int,
                penalty: float = 1e-4, steps: int = 400, rate: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that maximise the penalised likelihood of the grades.

    The features come as a sparse matrix (row, column, value). Adam steps from
    zero weights.
    """
    top = int(grades.max())
    weight = 1 / len(grades)
    state = np.concatenate([np.zeros(width), np.linspace(-0.5, 0.5, top) if top > 1 else np.zeros(top)])
    first, second = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, steps + 1):
        w, cuts = state[:width], state[width:]
        score = np.bincount(rows, w[columns] * values, len(grades))
        padded = np.concatenate([[-np.inf], cuts, [np.inf]])
        below, above = _sigmoid(padded[grades] - score), _sigmoid(padded[grades + 1] - score)
        below, above = np.where(grades == 0, 0, below), np.where(grades == top, 1, above)
        pull = weight * (1 - below - above)
        mass = np.maximum(above - below, 1e-9)
        slope = np.zeros(top)
        np.add.at(slope, grades[grades < top], -weight * (above * (1 - above) / mass)[grades < top])
        np.add.at(slope, grades[grades > 0] - 1, weight * (below * (1 - below) / mass)[grades > 0])
        gradient = np.concatenate([np.bincount(columns, pull[rows] * values, width) + penalty * w, slope])
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        state = state - rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-9)
        state[width:] = np.maximum.accumulate(state[width:])
    return state[:width], state[width:]


def fit(labelled: DataFrame, max_rows: int = 20_000, max_features: int = 3_000, text: str = "text",
        grade: str = "grade", text_hash: str | None = None) -> SeverityModel:
    """Fit on a sample of about ``max_rows`` graded texts, drawn by a hash of the text.

    The features kept are those whose share of texts differs most between grade
    0 and the higher ones, measured in standard errors. Rows without a text or
    grade are left out, and equal texts of a grade count once. With a single
    grade in the sample every text gets severity 0.

    ``text_hash`` names a column with the ``xxhash64`` of the text. Where texts
    and grades are joined, compute it before the join: then only hashes and
    the texts of the sample are shuffled, not all texts.
    """
    usable = labelled.select(F.col(text).alias("text"), F.col(grade).cast("int").alias("grade"),
                             (F.col(text_hash) if text_hash else F.xxhash64(text)).alias("hash")).where(
        "text is not null and grade is not null")
    order = F.pmod("hash", F.lit(1_000_000))
    different = usable.agg(F.approx_count_distinct(F.xxhash64("hash", "grade"))).first()[0]
    drawn = usable.where(order < 1_000_000 * max_rows / max(1, different)).select("text", "grade").dropDuplicates()
    count = text_function("map<string, int>", pa.map_(pa.string(), pa.int32()),
                          lambda: lambda value: list(features(value).items()))
    sample = stored(drawn.select("grade", F.xxhash64("text").alias("id"), count("text").alias("features")), "graded")
    sizes = {row["grade"]: row["count"] for row in sample.groupBy("grade").count().collect()}
    clean, marked = sizes.get(0, 0), sum(n for g, n in sizes.items() if g > 0)
    if not clean or not marked:
        return SeverityModel({}, np.empty(0))
    every = sample.select("id", "grade", F.explode("features").alias("feature", "n"))
    high, low = F.count_if(F.col("grade") > 0), F.count_if(F.col("grade") == 0)
    pooled = (high + low) / (clean + marked)
    error = F.sqrt(pooled * (1 - pooled) * (1 / clean + 1 / marked) + 1e-9)
    telling = (every.groupBy("feature").agg((high + low).alias("texts"),
                                            (F.abs(high / marked - low / clean) / error).alias("z"))
               .where("texts >= 3").orderBy(F.desc("z"), "feature").limit(max_features))
    names = [row["feature"] for row in telling.collect()]
    numbers = labelled.sparkSession.createDataFrame(list(enumerate(names)), "place int, feature string")
    texts = sample.select("id", "grade").toArrow()  # about ``max_rows`` rows
    used = every.join(F.broadcast(numbers), "feature").select("id", "grade", "place", "n").toArrow()
    key = [np.rec.fromarrays([table["id"].to_numpy(), table["grade"].to_numpy()]) for table in (texts, used)]
    known = np.unique(key[0])
    w, thresholds = fit_ordinal(np.searchsorted(known, key[1]), used["place"].to_numpy(),
                                np.log1p(used["n"].to_numpy()), known["f1"], len(names))
    return SeverityModel(dict(zip(names, w.tolist())), thresholds)


def graded(model: SeverityModel) -> Callable[[Column | str], Column]:
    """Column function: ``struct<severity, grade>`` of a text."""
    return text_function("severity double, grade int", pa.struct([("severity", pa.float64()), ("grade", pa.int32())]),
                         lambda: model.predict)
