"""The search for benchmark passages against a plain edit distance, and on texts that repeat themselves."""

from __future__ import annotations

import random

from modelcycle.llm import leaks


def fewest_edits(item: str, text: str) -> int:
    """The edits of the best place of ``item`` anywhere in ``text``."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            last, row[j] = row[j], min(last + (a != b), row[j] + 1, row[j - 1] + 1)
    return min(row)


def find(items: list[tuple[int, str]], text: str, rate: float = 0.1) -> list[tuple[int, int, int, int]]:
    return [hit for some in leaks.indexed(items, rate) for hit in some.find(leaks.characters(text))]


def test_random_passages():
    rng = random.Random(8)
    letters = "abcdefgh éжш語"
    text = lambda n: "".join(rng.choice(letters) for _ in range(n))
    met = 0
    for _ in range(300):
        item = text(rng.choice([1, 2, 5, 9, 12, 25, 47, 90]))
        changed = list(item)
        for _ in range(rng.randrange(0, len(item) // 8 + 2)):
            place = rng.randrange(len(changed) + 1)
            changed[place:place + rng.randrange(2)] = text(rng.randrange(2))
        document = text(rng.randrange(60)) + "".join(changed) + text(rng.randrange(60))
        want, budget = fewest_edits(item, document), int(len(item) * 0.1)
        found = find([(1, item), (2, "never there" * 3)], document)
        assert min((hit[3] for hit in found), default=None) == (want if want <= budget else None)
        for _, start, end, edits in found:
            assert fewest_edits(item, document[start:end]) <= edits
        met += bool(found)
    assert 100 < met < 300


def test_repeated_characters():
    document = "-" * (1 << 20) + " the end"
    assert find([(1, "-" * 80)], document)[0] == (1, 0, 80, 0)
    found = find([(1, "a table | " + "-" * 200 + " | with a line"), (2, "-" * 300 + " the end")], document, 0.02)
    assert found == [(2, len(document) - 308, len(document), 0)]


def test_every_place_of_an_item():
    item = "one small step for a man"
    document = f"{item}, {item}; {item.replace('small', 'smell')}"
    assert sorted(find([(4, item)], document)) == [(4, 0, 24, 0), (4, 26, 50, 0), (4, 52, 76, 1)]


def test_few_shared_grams_are_no_passage():
    item = "the quick brown fox jumps over the lazy dog and runs away from the angry farmer"
    assert find([(1, item)], "a quick brown fox, and an angry farmer") == []
