"""Toxic passages and a toxicity score for whole texts.

Each word has a score: how much likelier it is in toxic texts than in clean
ones, as log-odds with a Dirichlet prior that expects it in both alike, less a
margin. Words that tell nothing cost a little. One linear scan finds every maximum-scoring segment
of a text. Those too high to be due to chance are its toxic passages.

How high the best segment of a text reaches follows an extreme-value law. One
is fitted to clean texts, where segments arise by chance and more often in long
texts, and one to toxic texts, both on texts that took no part in the word
scores. How likely each law makes a text's best segment gives its score between
0 and 1.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletwatch.llm.stored import stored

#: Labelled texts of each class to learn from, at most about this many.
MAX_LABELLED = 30_000

#: Toxic texts that must hold a word before it is scored.
MIN_TEXTS = 5

#: Weight of the prior, in texts, and what is taken off the log-odds.
PRIOR_TEXTS = 2.0
MARGIN = 2.0

#: A passage is reported if chance puts one as high into a clean text of the same length at most this often.
SIGNIFICANCE = 0.05

#: What a word without a score costs.
DRIFT = 0.05

WORD = re.compile(r"[^\W\d_]+")

#: Inflected forms share their first letters, so stems of these lengths are scored beside whole words.
STEMS = (6, 5, 4)


class ToxicityModel(NamedTuple):
    """Scores of words and stems, and the extreme-value laws of a text's best segment."""

    scores: dict[str, float]
    #: Share of toxic texts, and of those without any segment.
    toxic_share: float
    missed_share: float
    #: Segments for each word of clean texts, and how fast they thin out with height.
    rate: float
    slope: float
    #: Location and scale of the best segment in toxic texts.
    location: float
    scale: float


def forms(word: str) -> list[str]:
    """The word and its stems, the most telling first; a stem ends in a hyphen."""
    return [word, *(word[:size] + "-" for size in STEMS if len(word) > size)]


def segments(hits: list[tuple[int, float]], drift: float = DRIFT) -> list[tuple[float, int, int]]:
    """Every maximum-scoring segment as (score, first word, last word), in one pass.

    ``hits`` holds the position and score of each scored word; the words between cost ``drift`` each.
    """
    # Total before, total after, first word, last word, and the nearest earlier segment that starts lower.
    found: list[tuple[float, float, int, int, int]] = []
    total, next_word = 0.0, 0
    for at, score in hits:
        total -= drift * (at - next_word)
        before, total, next_word = total, total + score, at + 1
        if score <= 0:
            continue
        first, earlier = at, len(found) - 1
        while True:
            # Segments that start higher cannot grow by this one; each is passed over once, then the links skip it.
            while earlier >= 0 and found[earlier][0] >= before:
                earlier = found[earlier][4]
            if earlier < 0 or found[earlier][1] >= total:
                break
            before, _, first, _, link = found[earlier]
            del found[earlier:]
            earlier = link
        found.append((before, total, first, at, earlier))
    return [(after - before, first, last) for before, after, first, last, _ in found]


def scan(text: str, scores: dict[str, float]) -> tuple[int, list[tuple[float, int, int]]]:
    """Number of words, and the segments of a text."""
    words = WORD.findall(text.lower())
    known: dict[str, float] = {}
    for word in set(words):
        value = next((scores[form] for form in forms(word) if form in scores), None)
        if value is not None:
            known[word] = value
    hits = [(at, known[word]) for at, word in enumerate(words) if word in known] if known else []
    return len(words), segments(hits)


def _count_forms(rows: DataFrame, wanted: set[str] | None) -> DataFrame:
    """Texts in which each form stands, added up within each batch before they are shuffled."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: Counter[str] = Counter()
            for text in batch["text"]:
                found = {form for word in set(WORD.findall(text.lower())) for form in forms(word)}
                seen.update(found if wanted is None else found & wanted)
            yield pd.DataFrame({"form": pd.Series(list(seen), dtype=object), "n": pd.Series(list(seen.values()), dtype="int64")})

    return rows.select("text").mapInPandas(count, "form string, n long").groupBy("form").agg(F.sum("n").alias("n"))


def fit_toxicity(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Learn word scores and the law of chance from about ``max_labelled`` labelled texts of each class.

    Copies of a text count once. Two thirds of the texts score the words, the rest measure chance
    segments. Rows whose id, label
    or text is NULL are left out. If either class is missing, or no word stands in enough toxic texts, no word has a score.
    """
    marked = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias("toxic"))
    labelled = {row["toxic"]: row["count"] for row in marked.groupBy("toxic").count().collect()}
    drawn_share = {toxic: min(1.0, max_labelled / max(1, labelled.get(toxic, 0))) for toxic in (0, 1)}
    drawn = marked.where(F.rand(seed=11) < F.when(F.col("toxic") == 1, drawn_share[1]).otherwise(drawn_share[0]))
    # At most about max_labelled short rows of each class, so the texts need not be shuffled.
    texts = documents.select(id_col, F.col(text_col).alias("text")).where("text is not null").join(F.broadcast(stored(drawn, "toxicity-labels")), id_col)
    apart = F.pmod(F.xxhash64("text"), F.lit(3)) == 0
    rows = stored(texts.select("text", "toxic", apart.alias("apart")).distinct(), "toxicity-sample")
    known = rows.where("not apart")
    sizes = {row["toxic"]: row["n"] for row in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    all_toxic, all_clean = n_toxic / drawn_share[1], n_clean / drawn_share[0]
    share = (all_toxic + 1) / (all_toxic + all_clean + 2)
    without_words = ToxicityModel({}, share, 1.0, 0.0, 1.0, 0.0, 1.0)
    if not n_toxic or not n_clean:
        return without_words
    # Each form stands in MIN_TEXTS of the sampled texts, which bounds their number.
    in_toxic = dict(_count_forms(known.where("toxic = 1"), None).where(F.col("n") >= MIN_TEXTS).collect())
    if not in_toxic:
        return without_words
    in_clean = dict(_count_forms(known.where("toxic = 0"), set(in_toxic)).collect())
    expected = n_toxic / (n_toxic + n_clean)
    scores = {}
    for form, toxic in in_toxic.items():
        one = (toxic + PRIOR_TEXTS * expected) / expected
        other = (in_clean.get(form, 0) + PRIOR_TEXTS * (1 - expected)) / (1 - expected)
        if math.log(one / other) > MARGIN:
            scores[form] = math.log(one / other) - MARGIN

    def heights(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, toxic in zip(batch["text"], batch["toxic"]):
                n_words, parts = scan(text, scores)
                rows.append((toxic, n_words, len(parts), sum(part[0] for part in parts), max((part[0] for part in parts), default=None)))
            yield pd.DataFrame(rows, columns=["toxic", "words", "segments", "height", "best"])

    measured = rows.where("apart").select("text", "toxic").mapInPandas(heights, "toxic int, words long, segments long, height double, best double")
    sums = [F.sum("words"), F.sum("segments"), F.sum("height"), F.count("*"), F.count("best"), F.avg("best"), F.stddev_pop("best")]
    found = {row[0]: row[1:] for row in measured.groupBy("toxic").agg(*sums).collect()}
    words, parts, height, *_ = found.get(0, (0, 0, 0.0))
    *_, texts_seen, texts_hit, mean, spread = found.get(1, (0, 0, None, None))
    scale = max(1.0, spread or 0.0) * math.sqrt(6) / math.pi
    return ToxicityModel(
        scores,
        share,
        missed_share=(texts_seen - texts_hit + 1) / (texts_seen + 2),
        rate=(parts + 1) / (words + 1),
        slope=(parts + 1) / (height + 1),
        location=(mean or 0.0) - 0.5772 * scale,
        scale=scale,
    )


def toxicity_score(best: float, n_words: int, model: ToxicityModel) -> float:
    """Chance that a text is toxic, from its best segment (0: none) and its length."""
    if best <= 0:
        toxic, clean = model.missed_share, math.exp(-model.rate * n_words)
    else:
        height = max(-5.0, (best - model.location) / model.scale)
        toxic = (1 - model.missed_share) * math.exp(-height - math.exp(-height)) / model.scale
        beyond = model.rate * n_words * math.exp(-model.slope * best)
        clean = model.slope * beyond * math.exp(-beyond)
    toxic *= model.toxic_share
    clean *= 1 - model.toxic_share
    return toxic / (toxic + clean) if toxic + clean > 0 else float(best > model.location)


def chance(height: float, n_words: int, model: ToxicityModel) -> float:
    """How likely a clean text of so many words has a segment of this height or more."""
    return -math.expm1(-model.rate * n_words * math.exp(-model.slope * height))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """A struct of ``score`` and ``passages`` (score and place of each significant toxic passage, in order)."""

    def judge(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for content in batch:
                n_words, parts = scan(content or "", model.scores)
                passages = []
                shown = [part for part in parts if chance(part[0], n_words, model) <= SIGNIFICANCE]
                if shown:
                    spans = [match.span() for match in WORD.finditer(content.lower())]
                    passages = [{"score": score, "start": spans[first][0], "end": spans[last][1]} for score, first, last in shown]
                rows.append((toxicity_score(max((score for score, _, _ in parts), default=0.0), n_words, model), passages))
            yield pd.DataFrame(rows, columns=["score", "passages"])

    judge.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(judge, "score double, passages array<struct<score: double, start: long, end: long>>")(text)


def score_toxicity(df: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``score`` (0 to 1) and ``passages`` of every whole text.

    A passage has its score and the characters from ``start`` to ``end`` of the lower-cased
    text. NULL and empty texts have no passage and the score of a text without one. Other
    columns are ignored.
    """
    return df.select(id_col, toxicity(F.col(text_col), model).alias("found")).select(id_col, "found.score", "found.passages")
