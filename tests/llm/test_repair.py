"""Conversation repair against a search over all edits, and on rows made up for these tests."""

import hashlib
import heapq
import random

import pytest

from tickloom.llm import repair

FITS = {"": "su", "s": "u", "u": "a", "a": "u"}  # role that may follow a role


def brute(turns):
    """Cheapest cost and least audit by trying all edits in order of cost."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, i, last = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return cost, audit
        for role in "ua":
            if role in FITS[last]:
                heapq.heappush(heap, (cost + 3, audit + "I", i, role))
        if i < len(turns):
            role, fault = turns[i]
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, last))
            if fault != "drop":
                extra = 3 * (fault == "cut")
                if role in FITS[last]:
                    heapq.heappush(heap, (cost + extra, audit + "K", i + 1, role))
                for new in "ua":
                    if new in FITS[last] and new != role:
                        heapq.heappush(heap, (cost + extra + 3, audit + "R", i + 1, new))


def code(role, fault):
    return " sua".index(role) + {"": 0, "cut": repair.CUT, "drop": repair.DROP}[fault]


@pytest.mark.parametrize("block", [1, 2, 3, 64])
def test_cheapest_edits_match_a_search(block):
    pick = random.Random(5)
    for _ in range(1500):
        turns = [(pick.choice("uuaas "), pick.choice(["", "", "", "cut", "drop"])) for _ in range(pick.randrange(9))]
        assert repair.cheapest_edits(bytes(code(*t) for t in turns), block) == brute(turns), turns


def test_long_conversation_matches_a_search():
    pick = random.Random(6)
    turns = [(pick.choice("ua"), pick.choice(["", "", "", "cut", "drop"])) for _ in range(700)]
    assert repair.cheapest_edits(bytes(code(*t) for t in turns)) == brute(turns)


# Made-up conversations: a sound one, one with every fault, one with nulls and a repeated row, one without messages.
MESSAGES = [
    (1, 0, "system", "Be brief.", "x"), (1, 1, "user", "Hi?", "x"), (1, 2, "assistant", "Hello.", "x"),
    (2, 0, "user", "One.", "x"), (2, 3, "user", " \t", "x"), (2, 4, "user", "One.", "x"), (2, 5, "assistant", "Two", "x"),
    (2, 6, "user", "Three!\n", "x"),
    (3, None, None, "Four.", "x"), (3, None, None, "Four.", "x"), (3, 7, "assistant", None, "x"),
]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_report(spark):
    messages = spark.createDataFrame(MESSAGES, "conv_id long, turn int, role string, text string, place string")
    ids = spark.createDataFrame([(i,) for i in (1, 2, 2, 3, 4)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair.repair_report(messages, ids).collect()}
    assert got[1] == (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be brief.\nuser:Hi?\nassistant:Hello."))
    # user, then an assistant turn that is cut off, then a user turn to delete or to answer.
    assert got[2] == (2, 1, 1, 1, 2, 14, "KDDKKI", digest("user:One.\nassistant:Two\nuser:Three!\n\nassistant:"))
    assert got[3] == (0, 1, 1, 0, 2, 12, "DDD", digest(""))
    assert got[4] == (0, 0, 0, 0, 0, 0, "", digest(""))


def test_empty_tables(spark):
    messages = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert repair.repair_report(messages, messages).count() == 0
