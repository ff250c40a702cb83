"""Edit distances of many pairs at once, against the full table of each pair."""

from __future__ import annotations

import random

import numpy as np

from engagelake.llm.edit_distance import within_edits


def distance(x: str, y: str) -> int:
    row = list(range(len(y) + 1))
    for i, a in enumerate(x, 1):
        above, row = row, [i]
        for j, b in enumerate(y, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (a != b)))
    return row[-1]


def test_pairs_of_all_lengths_and_limits():
    rng = random.Random(3)
    text = lambda size: "".join(rng.choice("ab世\0é") for _ in range(size))
    xs, ys = ["", "", "a", "ab" * 70], ["", "a", "", "ba" * 70]
    for size in [0, 1, 2, 5, 12, 40, 130] * 40:
        x = list(text(size))
        y = list(x)
        for _ in range(rng.randint(0, 9)):
            at = rng.randint(0, len(y))
            y[at : at + rng.randint(0, 2)] = text(rng.randint(0, 2))
        xs.append("".join(x))
        ys.append("".join(y) if rng.random() < 0.9 else text(size))
    true = np.array([distance(x, y) for x, y in zip(xs, ys, strict=True)])
    for shift in (-1, 0, 1, 7):
        most = np.maximum(true + shift, 0)
        assert (within_edits(xs, ys, most) == (true <= most)).all()


def test_long_texts_with_few_edits():
    rng = random.Random(4)
    x = "".join(rng.choice("abcdefgh ") for _ in range(400_000))
    y = x[:1000] + "new" + x[1000:300_000] + x[300_002:]
    assert within_edits([x, x], [y, y], np.array([5, 4])).tolist() == [True, False]
    assert within_edits([], [], np.zeros(0, np.int64)).tolist() == []
