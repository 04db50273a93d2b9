"""Vector codes against a direct computation in integers, and the tree against a full search."""

import math

import numpy as np
import pytest

from tablekeep.llm import vector_codes


def nearest(part: list[int], book: list[list[int]]) -> tuple[int, int]:
    return min((sum((x - y) ** 2 for x, y in zip(part, entry, strict=True)), i) for i, entry in enumerate(book))


def plain(rows: dict[int, list[float]]) -> tuple[dict[int, tuple[str, int]], list[list[list[int]]]]:
    """The codes and errors of all rows and the codebooks, one row at a time."""
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in sorted(rows.items())}
    width = len(next(iter(whole.values()))) // 4
    parts = [{i: v[p * width : (p + 1) * width] for i, v in whole.items()} for p in range(4)]
    books = [list(own.values())[:256] for own in parts]
    for _ in range(4):
        for own, book in zip(parts, books, strict=True):
            members = {}
            for part in own.values():
                members.setdefault(nearest(part, book)[1], []).append(part)
            for entry, near in members.items():
                book[entry] = [sum(x) // len(near) for x in zip(*near, strict=True)]
    found = {i: [nearest(own[i], book) for own, book in zip(parts, books, strict=True)] for i in whole}
    return {i: ("".join(f"{c:02x}" for _, c in x), sum(e for e, _ in x)) for i, x in found.items()}, books


@pytest.mark.parametrize(("count", "digits"), [(700, 3), (700, 1), (40, 2)])
def test_codes_equal_a_direct_computation(spark, count, digits):
    rng = np.random.default_rng(count + digits)
    rows = {int(i): rng.normal(size=8).round(digits).tolist() for i in rng.permutation(5 * count)[:count]}
    labels = {i: [None, "a", "b"][i % 3] for i in rows}
    table = [(i, v, labels[i], 0) for i, v in rows.items()]
    table += [(-1, None, "a", 0), (-2, [None] + [0.0] * 7, "a", 0), (-3, [math.nan] * 8, "a", 0), (-4, [-math.inf] * 8, "a", 0)]
    coded, books = vector_codes.compress(spark.createDataFrame(table, "vec_id long, embedding array<double>, label string, code int").repartition(5))
    expected, expected_books = plain(rows)
    found = {r.vec_id: r for r in coded.collect()}
    assert {i: (r.code, r.error) for i, r in found.items()} == expected
    assert [b.tolist() for b in books] == expected_books
    for i, r in found.items():
        assert r.label_error == sum(error for j, (_, error) in expected.items() if labels[j] == labels[i])


def test_tree_equals_a_full_search():
    rng = np.random.default_rng(5)
    for spread in (1, 3, 1000, 2**20):
        entries = rng.integers(-spread, spread, (256, 6), endpoint=True).astype(float)
        parts = np.concatenate([entries, rng.integers(-spread, spread, (2000, 6), endpoint=True)])
        code, error = vector_codes.assign(parts, vector_codes.Tree(entries))
        distances = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
        assert (code == distances.argmin(axis=1)).all() and (error == distances.min(axis=1)).all()


def test_tree_leaves_most_entries_out(monkeypatch):
    rng = np.random.default_rng(6)
    entries = (rng.integers(0, 40, (256, 1)) * 10_000 + rng.integers(0, 100, (256, 4))).astype(float)
    tree, compared = vector_codes.Tree(entries), []
    squared = vector_codes.squared
    monkeypatch.setattr(vector_codes, "squared", lambda a, b: compared.append(len(a) * len(b)) or squared(a, b))
    vector_codes.assign(entries + 1, tree)
    assert sum(compared) < 0.5 * len(entries) ** 2


def test_repeated_rows_and_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, label int"
    same = spark.createDataFrame([(1, [0.5] * 4, 1), (1, [0.5] * 4, 1), (2, [0.5] * 4, None)], schema)
    coded, books = vector_codes.compress(same)
    assert [(r.code, r.error, r.label_error) for r in coded.collect()] == [("00000000", 0, 0)] * 3
    assert books[0].tolist() == [[512], [512]]
    coded, books = vector_codes.compress(same.limit(0))
    assert coded.count() == 0 and books == []
    with pytest.raises(ValueError, match="one length"):
        vector_codes.compress(same.union(spark.createDataFrame([(3, [1.0] * 8, 1)], schema)))
