"""Language identification in two steps: the language family, then the language within it.

Families differ in most of their letter sequences, close relatives in few.  A linear support
vector machine for each family first picks the family.  Within it, one machine for every pair
of languages looks only at what tells those two apart, and the language that wins most pairs
is the answer.  Texts are read whole, as frequencies of hashed three-byte sequences.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmerge.llm.labelled import labelled_texts, sample_per_class
from feedmerge.sinks.shipping import ship_packages

#: ISO 639-1 codes by family; a language not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indic": "as bn gu hi mr ne or pa sa si ur",
    "turkic": "az kk ky tk tr tt ug uz",
    "uralic": "et fi hu se",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

UNKNOWN = "und"
FEATURES = 1 << 12
BLOCK = 1 << 20
LETTER = regex.compile(r"\p{L}")


def features(text: str) -> np.ndarray:
    """Unit vector of the square roots of hashed three-byte frequencies."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.uint32)
    counts = np.zeros(FEATURES)
    for start in range(0, len(data) - 2, BLOCK):
        part = data[start:start + BLOCK + 2]
        code = part[:-2] << 16 | part[1:-1] << 8 | part[2:]
        counts += np.bincount(code * np.uint32(2654435761) >> 20, minlength=FEATURES)
    root = np.sqrt(counts)
    return (root / max(1.0, np.linalg.norm(root))).astype(np.float32)


def fit_svm(x: np.ndarray, y: np.ndarray, steps: int = 200, penalty: float = 1e-4) -> np.ndarray:
    """Linear machine (last entry: offset) for labels -1 and 1: squared hinge loss, both classes weighing alike."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = y.astype(np.float32)
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    w = last = np.zeros(x.shape[1], np.float32)
    for k in range(1, steps + 1):  # accelerated gradient descent; rows have norm sqrt(2) at most
        ahead = w + np.float32((k - 1) / (k + 2)) * (w - last)
        slack = np.maximum(0, 1 - y * (x @ ahead))
        last, w = w, ahead - 0.25 * (-2 * x.T @ (share * slack * y) + penalty * ahead)
    return w


@dataclass(frozen=True)
class LanguageModel:
    """Languages by family, a machine for each family, and one for each pair within a family."""

    families: dict[str, list[str]]
    family_machines: dict[str, np.ndarray]
    pair_machines: dict[tuple[str, str], np.ndarray]

    @classmethod
    def fit(cls, texts: list[str], languages: list[str]) -> LanguageModel:
        families: dict[str, list[str]] = {}
        for code in sorted(set(languages)):
            families.setdefault(FAMILY_OF.get(code, code), []).append(code)
        x = np.stack([features(t) for t in texts]) if texts else np.zeros((0, FEATURES), np.float32)
        lang = np.array(languages, dtype=object)
        family = np.array([FAMILY_OF.get(code, code) for code in languages], dtype=object)
        pairs = {}
        for own in families.values():
            for a, b in itertools.combinations(own, 2):
                rows = (lang == a) | (lang == b)
                pairs[a, b] = fit_svm(x[rows], np.where(lang[rows] == a, 1, -1))
        return cls(families, {f: fit_svm(x, np.where(family == f, 1, -1)) for f in families} if len(families) > 1 else {}, pairs)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and a confidence from 0 to 1; ``und`` and 0 for a text without letters."""
        if not self.families or not text or not LETTER.search(text):
            return UNKNOWN, 0.0
        x = np.append(features(text), 1.0)
        margins = {f: float(w @ x) for f, w in self.family_machines.items()}
        family = max(margins, key=margins.get) if margins else next(iter(self.families))
        own = self.families[family]
        wins = {code: [0, 0.0] for code in own}
        sure = [margins[family]] if margins else []
        for (a, b), w in self.pair_machines.items():
            if a in wins and b in wins:
                margin = float(w @ x)
                wins[a if margin >= 0 else b][0] += 1
                wins[a][1] += margin
                wins[b][1] -= margin
        best = max(own, key=lambda code: tuple(wins[code]))
        if len(own) > 1:
            sure.append(wins[best][1] / (len(own) - 1))
        return best, float(1 / (1 + np.exp(-4 * np.clip(min(sure, default=1.0), -5, 5))))


def fit_languages(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", per_language: int = 500,
) -> LanguageModel:
    """A model from about ``per_language`` labelled texts of each language."""
    sample = labelled_texts(docs, sample_per_class(labels, id_col, lang_col, per_language), id_col, text_col)
    sample = [(t, y) for t, y in sample if LETTER.search(t)]
    return LanguageModel.fit([t for t, _ in sample], [y for _, y in sample])


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), from the whole text.

    NULL, empty texts and texts without a letter give ``und`` and 0, and so does every text
    if the model was fitted on nothing.  Existing columns of these names are replaced.
    """
    ship_packages(docs.sparkSession, "feedmerge")

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    found = docs.withColumn("_found", predict(text_col))
    return found.withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found")
