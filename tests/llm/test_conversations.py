"""Conversation repair against a search over all edits."""

import heapq
import random
import re

from walletwatch.llm.conversations import repair, repair_conversations, with_faults


def plain_search(turns):
    """Least (cost, audit) by trying edits in order of cost, then of their letters."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, audit, place, roles = heapq.heappop(heap)
        if place == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if (place, roles[-1:]) in seen or not re.fullmatch("(s?(ua)*u?)?", roles):
            continue
        seen.add((place, roles[-1:]))
        for role in "ua":
            heapq.heappush(heap, (cost + 2, audit + "I", place, roles + role))
        if place < len(turns):
            turn = turns[place]
            extra = turn.fault == "truncated"
            heapq.heappush(heap, (cost + 3, audit + "D", place + 1, roles))
            if turn.fault in ("", "truncated"):
                heapq.heappush(heap, (cost + extra, audit + "K", place + 1, roles + (turn.role[:1] or "-")))
                for role in "ua":
                    heapq.heappush(heap, (cost + 2 + extra, audit + "R", place + 1, roles + role))


def test_cheapest_edits_of_made_up_conversations():
    draw = random.Random(3)
    for _ in range(2000):
        roles = draw.choices(["user", "assistant", "system", " ", ""], [8, 8, 2, 1, 1], k=draw.randint(0, 40))
        turns = with_faults([(role, draw.choice(["a.", "b!", "c? ", "d", "e.", "", " \t", "f.", "g.", "h?"])) for role in roles])
        cost, audit, repaired = repair(turns)
        assert (cost, audit) == plain_search(turns)
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in repaired))


def test_faults_and_repairs_per_conversation(spark):
    # Turns made up for the test.
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
        (2, 1, "user", "One."), (2, 1, "user", "One."), (2, 5, "assistant", "cut off"), (2, None, "system", "Rules."),
        (3, 0, "user", None), (3, 1, None, " "),
        (None, 0, "assistant", "Alone."),
    ]
    df = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn long, role string, text string, gaps string")
    found = {r.conv_id: tuple(r)[1:-1] + ([tuple(t) for t in r.repaired],) for r in repair_conversations(df).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK", [("user", "Hi."), ("assistant", "Hello!")]),
        2: (3, 0, 1, 1, 1, 4, "KKDK", [("system", "Rules."), ("user", "One."), ("assistant", "cut off")]),
        3: (0, 2, 0, 0, 1, 6, "DD", []),
        None: (0, 0, 0, 0, 0, 2, "IK", [("user", ""), ("assistant", "Alone.")]),
    }
    assert repair_conversations(df.limit(0)).count() == 0
