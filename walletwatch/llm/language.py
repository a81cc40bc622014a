"""Language identification in two steps: the family first, then the language within it.

Texts are hashed counts of one to three neighbouring letters. Linear support
vector machines, one for each two families and one for each two languages of a
family, are fitted to all texts whose language is known: by MLlib to some of each
language, and from there by passes over all. Languages of one family are so told
apart by machines that never saw the others.

The machines name a language for any text. Whether the text is in a learned language at all shows
in how much its letter sequences are like the average text of the nearest one: a text counts as
unknown if it is clearly less so than nearly all texts held out from the averages.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletwatch.llm.stored import stored

#: Families of languages by ISO 639-1 code; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}

#: Texts of each language with which the search for the machines begins, about.
TEXTS_PER_LANGUAGE = 1000

#: Weight of the machines' size against their mean loss.
PENALTY = 1e-4

#: Passes over all texts that adjust the machines to them, and half the length of the first step.
PASSES, FIRST_STEP = 10, 1.0

#: Texts whose features are held at a time.
BLOCK = 256

#: Hashed letter sequences; a power of two.
FEATURES = 2048

UNDETERMINED = "und"


def family(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def features(text: str) -> np.ndarray:
    """Counts of one to three neighbouring letters, hashed and scaled to length one.

    Case is ignored and whatever is not a letter counts as a space.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    codes = np.where((codes < 97) | ((codes > 122) & (codes < 192)), np.uint32(32), codes)
    total = np.zeros(FEATURES)
    shift = np.uint32(33 - FEATURES.bit_length())
    for at in range(0, len(codes), 1 << 18):
        block = codes[max(0, at - 2) : at + (1 << 18)]
        hashed = np.zeros(len(block), np.uint32)
        for size in range(1, 4):
            if len(block) < size:
                break
            hashed = hashed[: len(block) - size + 1] * np.uint32(0x01000193) + block[size - 1 :]
            new = hashed if at == 0 else hashed[3 - size :]
            total += np.bincount((new * np.uint32(0x9E3779B1)) >> shift, minlength=FEATURES)
    return total / max(1e-9, float(np.sqrt(total @ total)))


#: Sequences that do not consist of spaces alone, which say nothing of a language.
LETTERED = features("    ") == 0

#: Share of the held-out texts that are less like their language than the measure for unknown ones,
#: and how far below that measure an unknown text lies.
ODD_TEXTS, CLEARLY_BELOW = 0.01, 0.8


def likeness(values: np.ndarray, centres: np.ndarray) -> float:
    """Cosine, of 0 to 1, between a text's features and those of the nearest average text."""
    lettered = values * LETTERED
    return float((centres @ lettered).max() / max(1e-9, float(np.sqrt(lettered @ lettered))))


class Machine(NamedTuple):
    """Prefers ``one`` where weights and features give a positive margin, else ``other``."""

    one: str
    other: str
    weights: np.ndarray
    intercept: float


class LanguageModel(NamedTuple):
    """Machines between families, and between the languages of each family.

    ``centres`` are the languages' average texts, and ``least`` is the likeness to them below which a text is unknown.
    """

    families: list[Machine]
    languages: dict[str, list[Machine]]
    members: dict[str, list[str]]
    centres: np.ndarray = np.zeros((1, FEATURES))
    least: float = 0.0


def _features_column(text: Column) -> Column:
    def series(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([features(text) for text in batch])

    series.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(series, "array<double>")(text)


def _fit(rows: DataFrame, column: str, one: str, other: str) -> Machine:
    pair = rows.where(F.col(column).isin(one, other)).withColumn("label", (F.col(column) == one).cast("double"))
    model = LinearSVC(maxIter=25, regParam=PENALTY, standardization=False, aggregationDepth=2).fit(pair)
    return Machine(one, other, model.coefficients.toArray(), float(model.intercept))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], np.ndarray]]:
    """Languages and features of a few texts at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            block = batch.slice(at, BLOCK)
            yield block["lang"].to_pylist(), np.array([features(text) for text in block["text"].to_pylist()])


def _objective(texts: DataFrame, pairs: list[tuple[str, str]], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each machine is to make small over all ``texts``, and its gradient. A row of ``weights`` ends in the intercept."""

    def sides(lang: str) -> list[int]:
        return [(one in (lang, family(lang))) - (other in (lang, family(lang))) for one, other in pairs]

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(pairs), FEATURES + 3))  # gradient with that of the intercept, loss, texts
        for langs, values in _blocks(batches):
            own = np.array([sides(lang) for lang in langs])
            margins = own * (np.einsum("tf,mf->tm", values, weights[:, :-1]) + weights[:, -1])
            wanting = own * (margins < 1)
            sums[:, :-3] -= np.einsum("tm,tf->mf", wanting, values)
            sums[:, -3] -= wanting.sum(axis=0)
            sums[:, -2] += ((1 - margins) * (wanting != 0)).sum(axis=0)
            sums[:, -1] += (own != 0).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"machine": pa.array(range(len(pairs)), pa.int32()), "sums": pa.array(list(sums))})

    parts = texts.select("lang", "text").mapInArrow(total, "machine int, sums array<double>")
    rows = parts.groupBy("machine").agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")).orderBy("machine").collect()
    sums = np.array([row["sums"] for row in rows])
    means = sums[:, :-1] / np.maximum(1, sums[:, -1:])
    size = weights * (np.arange(FEATURES + 1) < FEATURES)  # the intercept may be large
    return means[:, -1] + PENALTY / 2 * (size**2).sum(axis=1), means[:, :-1] + PENALTY * size


def _descend(texts: DataFrame, machines: list[Machine]) -> list[Machine]:
    """Fit machines to all ``texts`` by steepest descent from where they are, each with steps of its own length."""
    pairs = [(machine.one, machine.other) for machine in machines]
    weights = best = np.array([[*machine.weights, machine.intercept] for machine in machines])
    lowest, slope, steps = np.full(len(pairs), np.inf), np.zeros_like(best), np.full(len(pairs), FIRST_STEP)
    for _ in range(PASSES):
        value, gradient = _objective(texts, pairs, weights)
        better = value < lowest
        lowest = np.where(better, value, lowest)
        best, slope = np.where(better[:, None], weights, best), np.where(better[:, None], gradient, slope)
        steps = np.where(better, 2 * steps, steps / 4)
        weights = best - steps[:, None] * slope
    return [Machine(one, other, row[:-1], float(row[-1])) for (one, other), row in zip(pairs, best)]


def _known_texts(texts: DataFrame) -> tuple[np.ndarray, float]:
    """Average texts of the languages, and the least likeness to them: learned from one half of the texts, measured on the other."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        sizes: Counter[str] = Counter()
        for langs, values in _blocks(batches):
            sizes.update(langs)
            for lang, one in zip(langs, values):
                sums[lang] = sums.get(lang, 0.0) + one
        if sums:
            yield pa.RecordBatch.from_pydict({"lang": list(sums), "mean": [sums[lang] / sizes[lang] for lang in sums], "texts": [float(sizes[lang]) for lang in sums]})

    learned = F.xxhash64("text") % 2 == 0
    parts = texts.where(learned).select("lang", "text").mapInArrow(total, "lang string, mean array<double>, texts double")
    means = parts.groupBy("lang").agg(vector_to_array(Summarizer.mean(array_to_vector("mean"), F.col("texts"))).alias("mean")).collect()
    if not means:
        return np.zeros((1, FEATURES)), 0.0
    centres = np.array([row["mean"] for row in means]) * LETTERED
    centres /= np.maximum(1e-9, np.linalg.norm(centres, axis=1, keepdims=True))

    def alike(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([likeness(features(text), centres) for text in batch], dtype="float64")

    alike.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    # Rounded, so that an exact percentile needs memory for a bounded number of values.
    measured = texts.where(~learned).select(F.round(F.pandas_udf(alike, "double")("text"), 5).alias("likeness"))
    return centres, CLEARLY_BELOW * (measured.agg(F.percentile("likeness", ODD_TEXTS)).first()[0] or 0.0)


def fit_languages(df: DataFrame, text_col: str = "text", lang_col: str = "lang", texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit on every whole text whose language is known.

    The search for the machines begins with about ``texts_per_language`` texts of each language.
    Rows whose text or language is NULL, and texts without a letter, are left out.
    """
    known = df.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(F.col("lang").isNotNull() & has_letter(F.col("text")))
    counts = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], {}, {})
    members: dict[str, list[str]] = {}
    for lang in sorted(counts):
        members.setdefault(family(lang), []).append(lang)
    pairs = [("family", a, b) for a, b in combinations(members, 2)] + [("lang", a, b) for langs in members.values() for a, b in combinations(langs, 2)]
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, texts_per_language / n))])
    families = F.create_map(*[F.lit(x) for lang in counts for x in (lang, family(lang))])
    first = known.where(F.rand(seed=7) < shares[F.col("lang")])
    rows = stored(first.select("lang", families[F.col("lang")].alias("family"), _features_column(F.col("text")).alias("values")), "language-start")
    rows = rows.select("lang", "family", array_to_vector("values").alias("features")).cache()
    machines = [_fit(rows, *pair) for pair in pairs]
    rows.unpersist()
    if machines and max(counts.values()) > texts_per_language:
        machines = _descend(known, machines)
    between = [machine for (column, _, _), machine in zip(pairs, machines) if column == "family"]
    inside = {name: [machine for (column, one, _), machine in zip(pairs, machines) if column == "lang" and one in langs] for name, langs in members.items()}
    return LanguageModel(between, inside, members, *_known_texts(known))


def _choose(values: np.ndarray, machines: list[Machine], names: list[str]) -> tuple[str, float]:
    """The name that most machines prefer, margins deciding ties, and a confidence of 0 to 1."""
    if len(names) == 1:
        return names[0], 1.0
    votes = dict.fromkeys(names, (0, 0.0))
    least = dict.fromkeys(names, 1.0)
    for one, other, weights, intercept in machines:
        margin = float(values @ weights + intercept)
        for name, own in ((one, margin), (other, -margin)):
            votes[name] = (votes[name][0] + (own > 0), votes[name][1] + own)
            least[name] = min(least[name], 1 / (1 + np.exp(-3 * own)))
    best = max(names, key=lambda name: votes[name])
    return best, least[best]


def predict(values: np.ndarray, model: LanguageModel) -> tuple[str, float]:
    """Language and confidence for the features of one text."""
    name, sure = _choose(values, model.families, list(model.members))
    lang, surer = _choose(values, model.languages[name], model.members[name])
    return lang, float(sure * surer)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def language(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang``, ``score`` (0 to 1) and ``known``, whether the text looks like any learned language.

    ``lang`` is ``und``, with score 0 and not known, where the text is NULL or has no letter, or if the
    model knows no language.
    """

    def tell_one(content: str | None) -> tuple[str, float, bool]:
        if content is None:
            return UNDETERMINED, 0.0, False
        values = features(content)
        return *predict(values, model), likeness(values, model.centres) >= model.least

    def tell(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([tell_one(content) for content in batch], columns=["lang", "score", "known"])

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("known"))
    if not model.members:
        return nothing
    tell.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    lettered = F.when(has_letter(text), text)
    return F.coalesce(F.when(has_letter(text), F.pandas_udf(tell, "lang string, score double, known boolean")(lettered)), nothing)


def identify_languages(df: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang`` and ``score`` for every whole text; other columns are ignored."""
    return df.select(id_col, language(F.col(text_col), model).alias("found")).select(id_col, "found.lang", "found.score")
