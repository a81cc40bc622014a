"""Quality rules as a short-circuit cascade.

A document is kept if it passes every rule. Rules are tried in order and the
first that rejects ends the work on a document, so the order decides the cost:
each rule is timed on a sample, and rules run by rejections per second, most
first. The verdict does not depend on the order.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents on which the rules' cost and selectivity are estimated; it bears on the order only.
SAMPLE_ROWS = 1000

#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"

WINDOW = 5


class Measures:
    """What the rules look at, each worked out when first asked for. Words end at ASCII white space."""

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode("utf-8").split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        return len(self.text) - sum(map(self.text.count, " \t\n\r\v\f"))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        """Lines that hold a word."""
        return [line for line in self.text.split("\n") if line.strip(" \t\r\v\f")]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines equal to an earlier one."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words that lie in a window of five found at least twice."""
        words = self.words
        windows = list(zip(*(words[i:] for i in range(WINDOW))))
        if len(set(windows)) == len(windows):
            return 0
        found, covered = Counter(windows), bytearray(len(words))
        for at, window in enumerate(windows):
            if found[window] > 1:
                covered[at : at + WINDOW] = b"\1" * WINDOW
        return sum(covered)

    @cached_property
    def capitals(self) -> float:
        """Share of capitals among A-Z and a-z."""
        data = self.text.encode("utf-8")
        small = len(data) - len(data.translate(None, b"abcdefghijklmnopqrstuvwxyz"))
        large = len(data) - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
        return large / max(1, small + large)


class Rule(NamedTuple):
    name: str
    rejects: Callable[[Measures], bool]


#: Rules every document must pass.
BASE_RULES = (
    Rule("too_short", lambda m: m.n_words < 10),
    Rule("repeated_passages", lambda m: 100 * m.n_repeat_words > 20 * m.n_words),
)

RULES = (
    *BASE_RULES,
    Rule("repeated_lines", lambda m: m.n_dup_lines > max(2, 0.3 * len(m.lines))),
    Rule("symbols", lambda m: 10 * m.n_symbols > m.n_words),
    Rule("word_length", lambda m: not 2 * m.n_words <= m.word_chars <= 15 * m.n_words),
    Rule("capitals", lambda m: m.capitals > 0.5),
)


def cascade_order(df: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> tuple[Rule, ...]:
    """The rules by rejections per second on a random sample of ``df``, most first."""
    total = df.count()
    sample = df.select(text_col).sample(min(1.0, sample_rows / max(1, total)), seed=1)

    def trial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, rule in enumerate(rules):
                began = time.perf_counter()
                rejected = sum(rule.rejects(Measures(text)) for text in batch.iloc[:, 0])
                yield pd.DataFrame({"rule": [number], "rejected": [rejected], "seconds": [time.perf_counter() - began]})

    seen = sample.mapInPandas(trial, "rule int, rejected long, seconds double").groupBy("rule").agg(F.sum("rejected") / F.sum("seconds"))
    gain = dict(seen.collect())
    return tuple(rule for _, rule in sorted(enumerate(rules), key=lambda pair: (-gain.get(pair[0], 0.0), pair[0])))


def verdict(text: Column, rules: tuple[Rule, ...] = RULES, measures: tuple[str, ...] = ()) -> Column:
    """A struct of ``kept``, ``rejected_by`` (the first rule that rejected, else NULL) and the named ``measures``."""

    def judge(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for content in batch:
                seen = Measures(content)
                failed = next((rule.name for rule in rules if rule.rejects(seen)), None)
                rows.append((failed is None, failed, *(getattr(seen, name) for name in measures)))
            yield pd.DataFrame(rows, columns=["kept", "rejected_by", *measures])

    schema = ", ".join(["kept boolean", "rejected_by string", *(f"{name} long" for name in measures)])
    judge.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(judge, schema)(text)


def judge_documents(df: DataFrame, rules: tuple[Rule, ...] = RULES, measures: tuple[str, ...] = (), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``kept``, ``rejected_by`` and the named measures for every whole text.

    A NULL text counts as empty and is rejected as too short. Repeated rows are judged one by
    one; other columns are ignored.
    """
    judged = df.select(id_col, verdict(F.col(text_col), cascade_order(df, text_col, rules), measures).alias("verdict"))
    return judged.select(id_col, "verdict.*")


def keep_good(df: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """The rows of ``df`` whose text passes every rule, with all their columns."""
    return df.where(verdict(F.col(text_col), cascade_order(df, text_col, rules))["kept"])
