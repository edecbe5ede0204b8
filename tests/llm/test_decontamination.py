"""Benchmark passages in texts against a full edit-distance search, on texts made up for the test."""

import random
import time

import numpy as np
import pytest

from dropzone.llm.decontamination import CHUNK_CHARS, GRAM, PassageIndex, align, characters


def least_edits(passage, text):
    """Edits between a passage and its best place in a text, over the whole table."""
    costs = [0] * (len(text) + 1)
    for done, character in enumerate(passage, 1):
        row = [done]
        for i, other in enumerate(text, 1):
            row.append(min(costs[i] + 1, row[-1] + 1, costs[i - 1] + (character != other)))
        costs = row
    return min(costs)


def source_file(seed, lines):
    rng = random.Random(seed)
    return "\n".join(" " * rng.choice([8, 12, 16]) + f"value_{rng.randrange(50)} = call({rng.randrange(9)})" for _ in range(lines))


def edited(rng, text, edits):
    for _ in range(edits):
        at = rng.randrange(len(text))
        text = rng.choice([text[:at] + text[at + 1:], text[:at] + "#" + text[at:], text[:at] + "#" + text[at + 1:]])
    return text


@pytest.mark.parametrize("kind", ["prose", "code", "one character"])
def test_finds_are_those_of_a_full_search(kind):
    rng = random.Random(kind)
    make = {"prose": lambda: " ".join("".join(rng.choices("abcde", k=4)) for _ in range(20)), "code": lambda: source_file(rng.random(), 4),
            "one character": lambda: "a" * rng.randint(40, 90) + rng.choice(["", "b"]) + "a" * 20}[kind]
    passages = [make() for _ in range(30)]
    index = PassageIndex(list(enumerate(passages)))
    edits = [min(int(len(p.strip()) * 0.08), (len(p.strip()) - GRAM) // GRAM) for p in passages]
    for _ in range(12):
        text = make() + " " + edited(rng, rng.choice(passages), rng.randint(0, 8)) + make()
        # A passage can be found in several places: its best one counts here.
        found = {m["item_id"]: m["edits"] for m in sorted(index.matches(text.encode()), key=lambda m: -m["edits"])}
        folded = characters(text).tolist()
        best = [least_edits(characters(p.strip()).tolist(), folded) for p in passages]
        assert found == {i: n for i, n in enumerate(best) if n <= edits[i]}


def test_alignment_in_a_band_equals_the_full_table():
    rng = random.Random(4)
    for _ in range(300):
        passage = np.array(rng.choices(range(3), k=rng.randint(1, 20)))
        window = np.array(rng.choices(range(3), k=rng.randint(0, 30)), np.int64)
        most = rng.randint(0, 5)
        least = least_edits(passage.tolist(), window.tolist())
        place = align(passage, window, most)
        assert (place is None) == (least > most) and (place is None or place[2] == least)


def test_repeated_indentation_stays_cheap():
    words = ["self", "index", "value", "return", "items", "update", "config", "result", "parser", "buffer", "offset", "length"]

    def module(seed, lines):
        rng = random.Random(seed)
        return "\n".join(f"{' ' * rng.choice([8, 12, 16])}{rng.choice(words)} = {rng.choice(words)}.{rng.choice(words)}({rng.choice(words)}, {rng.choice(words)})"
                         for _ in range(lines))

    index = PassageIndex([(i, module(i, 20)) for i in range(200)])
    text = (module(1000, 200) + "\n" + module(7, 20)).encode()
    started = time.process_time()
    assert [m["item_id"] for m in index.matches(text)] == [7]
    assert time.process_time() - started < 10


def test_passage_across_the_border_of_two_pieces():
    passage = source_file(1, 10).strip()
    text = "x" * (CHUNK_CHARS - 50) + passage + "y" * 100
    assert [(m["start"], m["edits"]) for m in PassageIndex([(1, passage)]).matches(text.encode())] == [(CHUNK_CHARS - 50, 0)]
