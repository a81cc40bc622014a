"""Toxic segments against a plain search, and learning from few labels."""

import random
import time

import pytest

from walletwatch.llm.toxicity import fit_toxicity, score_toxicity, segments


def plain_segments(scores, low, high):
    """The segment with the highest sum, the shortest and then first among equals, and the same on both sides of it."""
    best = max(
        ((sum(scores[i : j + 1]), i - j, -i, i, j) for i in range(low, high) for j in range(i, high)), default=(0,)
    )
    if best[0] <= 0:
        return []
    i, j = best[3:]
    return [*plain_segments(scores, low, i), (best[0], i, j), *plain_segments(scores, j + 1, high)]


def test_segments_equal_a_plain_search():
    draw = random.Random(5)
    for _ in range(1500):
        scores = [draw.choice([-3, -2, -1, 1, 2, 3]) + draw.random() / 100 for _ in range(draw.randint(0, 14))]
        found = segments([*enumerate(scores)], drift=0.0)
        assert [part[1:] for part in found] == [part[1:] for part in plain_segments(scores, 0, len(scores))]
        assert [part[0] for part in found] == pytest.approx([part[0] for part in plain_segments(scores, 0, len(scores))])


def test_many_segments_take_linear_time():
    falling = [(at * 100, 1.0) for at in range(200_000)]
    start = time.process_time()
    assert len(segments(falling)) == 200_000
    assert time.process_time() - start < 5


@pytest.mark.parametrize("n_toxic", [0, 1, 4, 12])
def test_few_toxic_labels(spark, n_toxic):
    # Texts made up for the test: an invented insult marks the toxic ones.
    draw = random.Random(n_toxic)
    words = [f"w{''.join(draw.choices('abcdef', k=5))}" for _ in range(300)]
    rows = [(i, " ".join(draw.choices(words, k=40)) + (" you grobnik" if i < n_toxic else ""), int(i < n_toxic)) for i in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = score_toxicity(frame, fit_toxicity(frame.drop("toxic"), frame.drop("text"))).collect()
    assert len(scored) == 400 and all(0 <= r.score <= 1 for r in scored)
    assert all(r.score < 0.7 for r in scored if r.doc_id >= n_toxic)
