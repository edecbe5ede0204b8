"""Conversation repair against an exhaustive search, on chat turns made up for the test."""

import hashlib
import heapq
import random
import re

import pytest

from dropzone.llm import conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, audit string, chunk string, position string"
SPACES = " \t\n\v\f\r"


def cheapest(rows):
    """Cost, least audit and result of (role, text, fault) rows, by trying every edit in order of cost."""
    queue = [(0, "", 0, ())]
    while True:
        cost, audit, at, told = heapq.heappop(queue)
        roles = "".join(role[0] for role, _ in told)
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, told
        if at < len(rows):
            role, text, fault = rows[at]
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, told))
            if fault not in ("blank", "duplicate"):
                extra = cost + (fault == "truncated")
                if role[:1] in ("s", "u", "a"):
                    heapq.heappush(queue, (extra, audit + "K", at + 1, (*told, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (extra + 2, audit + "R", at + 1, (*told, (new, text))))
        for new in ("user", "assistant"):
            heapq.heappush(queue, (cost + 2, audit + "I", at, (*told, (new, ""))))


def expected(rows):
    rows = sorted(((t, r or "", x or "") for t, r, x in rows),
                  key=lambda m: (m[0] is not None, m[0] or 0, m[1], hashlib.sha256(m[2].encode()).hexdigest()))
    seen, judged = set(), []
    for _, role, text in rows:
        last = text.rstrip(SPACES)[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "" if last in ".!?" else "truncated"
        seen.add((role, text))
        judged.append((role, text, fault))
    cost, audit, told = cheapest(judged)
    turns = [t for t, _, _ in rows if t is not None]
    initials = [role[:1] for role, _, _ in judged]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    faults = [fault for _, _, fault in judged]
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in told).encode()).hexdigest()
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, faults.count("blank"), faults.count("duplicate"),
            faults.count("truncated"), illegal, cost, audit, digest)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \t ", None, "Fine. \n", "ça va?", "nbsp ", "two\nlines."]
    made = []
    for conv in range(150):
        for n in range(rng.choice([1, 2, 3, 5, 7])):
            turn = None if rng.random() < 0.05 else n + rng.choice([0, 0, 0, 1, 3])
            role = rng.choice(["user", "assistant"]) if rng.random() < 0.8 else rng.choice(["system", None, "", "tool", "ua"])
            made += [(conv, turn, role, rng.choice(texts))] * rng.choice([1, 1, 1, 1, 2])
    made += [(None, 1, "user", "Hi."), (None, 2, "assistant", "Hello.")]
    return made


@pytest.mark.parametrize("chunk_size", [2, 4096])
def test_repairs_match_an_exhaustive_search(spark, rows, chunk_size):
    df = spark.createDataFrame([(*r, "a", "c", "p") for r in rows], SCHEMA).repartition(5)
    found = {r.conv_id: tuple(r)[1:] for r in conversations.conversation_repairs(df, chunk_size).collect()}
    assert set(found) == {r[0] for r in rows}
    for conv in found:
        assert found[conv] == expected([r[1:] for r in rows if r[0] == conv]), conv


def test_one_long_conversation_and_no_conversation(spark):
    rng = random.Random(12)
    told = [(1, n, rng.choice(["user", "assistant"]), f"{n}." + "x" * 30_000 * (n == 5) + "!") for n in range(3000)]
    df = spark.createDataFrame([(*r, "a", "c", "p") for r in told], SCHEMA)
    whole = conversations.conversation_repairs(df, 4096).collect()
    assert conversations.conversation_repairs(df, 100).collect() == whole and len(whole) == 1
    assert conversations.conversation_repairs(df.limit(0)).count() == 0
