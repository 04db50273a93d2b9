"""Connected components against a plain union of sets."""

from __future__ import annotations

import random

import pytest

from tablekeep.llm.components import components


def plain(pairs):
    of = {n: {n} for pair in pairs if pair[0] != pair[1] for n in pair}
    for a, b in pairs:
        if a != b and of[a] is not of[b]:
            of[a] |= of[b]
            for n in of[b]:
                of[n] = of[a]
    return {n: min(group) for n, group in of.items()}


STAR = [(0, n) for n in range(1, 400)]
PATH = [(n, n + 1) for n in range(1000, 1060)]
draw = random.Random(3)
MESH = [(draw.randrange(2000, 2300), draw.randrange(2000, 2300)) for _ in range(200)]


@pytest.mark.parametrize("pairs", [[], [(5, 5)], STAR + [(7, 7), (0, 1)] + PATH + MESH])
def test_components(spark, pairs):
    found = components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == plain(pairs)
    assert len(found) == len(plain(pairs))
