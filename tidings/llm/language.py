"""Language identification in two steps.

First the language family of a text is predicted, then the language among its
close relatives in that family. Both steps hold one linear support vector
machine for each pair of classes; the class that wins most comparisons is
predicted. The features are frequencies of byte trigrams of the whole text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.linear import support_vector_machine
from tidings.llm.texts import text_function

UNDETERMINED = "und"

#: Language families by ISO 639-1 code. A language not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
}
FAMILY_OF = {lang: family for family, langs in FAMILIES.items() for lang in langs}

DIMENSIONS = 4096
#: Trigrams counted at a time, which bounds memory for long texts.
BLOCK = 1 << 20

#: A-Z to lower case, all other ASCII characters but letters to a space.
_PLAIN = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256)).lower()


def features(text: str) -> np.ndarray:
    """Square roots of the relative frequencies of hashed byte trigrams."""
    raw = np.frombuffer(text.encode().translate(_PLAIN), np.uint8)
    counts = np.zeros(DIMENSIONS)
    for start in range(0, max(0, len(raw) - 2), BLOCK):
        part = raw[start : start + BLOCK + 2].astype(np.uint32)
        code = (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435761)
        counts += np.bincount(code >> np.uint32(20), minlength=DIMENSIONS)
    counts[(0x202020 * 2654435761 % 2**32) >> 20] = 0  # runs of non-letters
    return np.sqrt(counts / max(1.0, counts.sum())).astype(np.float32)


@dataclass
class Pairwise:
    """One support vector machine for each pair of classes."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray) -> Pairwise:
        classes = sorted(set(y))
        machines = [support_vector_machine(x[(y == a) | (y == b)], y[(y == a) | (y == b)] == a)
                    for a, b in combinations(classes, 2)]
        return cls(classes, np.array(machines, np.float32).reshape(-1, x.shape[1] + 1))

    def predict(self, x: np.ndarray) -> tuple[str, float]:
        """The winner and how clearly it won, from 0 to 1 (1 if it has no rival)."""
        if len(self.classes) == 1:
            return self.classes[0], 1.0
        margins = self.weights[:, :-1] @ x + self.weights[:, -1]
        won = np.zeros(len(self.classes))
        least = np.full(len(self.classes), np.inf)
        for (a, b), margin in zip(combinations(range(len(self.classes)), 2), margins):
            won[a if margin > 0 else b] += 1
            least[a], least[b] = min(least[a], margin), min(least[b], -margin)
        best = max(range(len(won)), key=lambda k: (won[k], least[k]))
        return self.classes[best], float(1 / (1 + np.exp(-4 * least[best])))


@dataclass
class LanguageModel:
    families: Pairwise
    languages: dict[str, Pairwise]

    def predict(self, text: str | None) -> dict[str, object]:
        """Language and score; ``und`` and 0 for a null text or one without letters."""
        if not text or not any(map(str.isalpha, text)):
            return {"lang": UNDETERMINED, "score": 0.0}
        x = features(text)
        family, sure = self.families.predict(x)
        lang, score = self.languages[family].predict(x)
        return {"lang": lang, "score": sure * score}


def fit(labelled: DataFrame, per_language: int = 500, text: str = "text", lang: str = "lang") -> LanguageModel | None:
    """Fit both steps on a sample of about ``per_language`` texts of each language.

    The sample is drawn by a hash of the text, so it is the same in every run;
    equal texts of a language count once. Rows without a text or language are
    left out. Returns None if no row is left.
    """
    usable = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where(
        "lang is not null and text is not null")
    different = F.approx_count_distinct(F.xxhash64("text")).alias("n")
    counts = {row["lang"]: row["n"] for row in usable.groupBy("lang").agg(different).collect()}
    if not counts:
        return None
    order = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    drawn = usable.where(F.coalesce(*(F.when(F.col("lang") == name, order < 1_000_000 * per_language / n)
                                      for name, n in counts.items())))
    bags = text_function("binary", pa.binary(), lambda: lambda value: features(value).tobytes())
    sample = drawn.dropDuplicates(["lang", "text"]).select("lang", bags("text").alias("bag")).collect()
    if not sample:
        return None
    x = np.array([np.frombuffer(row["bag"], np.float32) for row in sample])
    langs = np.array([row["lang"] for row in sample])
    family = np.array([FAMILY_OF.get(name, name) for name in langs])
    return LanguageModel(Pairwise.fit(x, family),
                         {name: Pairwise.fit(x[family == name], langs[family == name]) for name in set(family)})


def predicted(model: LanguageModel | None) -> Callable[[Column | str], Column]:
    """Column function: ``struct<lang, score>`` of a text; always ``und`` without a model."""
    none = {"lang": UNDETERMINED, "score": 0.0}
    return text_function("lang string, score double", pa.struct([("lang", pa.string()), ("score", pa.float64())]),
                         lambda: model.predict if model else lambda text: none)
