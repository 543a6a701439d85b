"""Vector codes against plain loops over whole numbers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from cardiostream.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string"


def made_up_vectors(count, length, seed=2):
    """Invented vectors on few distinct values, so that distances tie, and odd ones."""
    pick = random.Random(seed)
    rows = [(n * 7 % 1009, [pick.randint(-3, 3) / 8 + 0.0004 for _ in range(length)], pick.choice([None, 0, 1, 2])) for n in range(count)]
    odd = [None, [None] * length, [math.nan] * length, [math.inf] + [0.0] * (length - 1), [], [0.5] * (length + 4), [1e30] * length]
    return rows + [(2000 + n, vector, 0) for n, vector in enumerate(odd)] + rows[:1]


def by_hand(rows, length):
    kept = [(i, [math.floor(1024 * float(np.float32(x))) for x in v], label) for i, v, label in rows
            if v and len(v) == length and all(x is not None and math.isfinite(x) and abs(x) < 1e6 for x in v)]
    kept.sort(key=lambda row: (row[0], row[1]))
    size = length // 4
    parts = [[v[p * size : (p + 1) * size] for _, v, _ in kept] for p in range(4)]
    books = [own[:256] for own in parts]

    def closest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), n) for n, entry in enumerate(book))

    for _ in range(4):
        for p in range(4):
            groups = {}
            for part in parts[p]:
                groups.setdefault(closest(part, books[p])[1], []).append(part)
            books[p] = [[sum(x) // len(groups[n]) for x in zip(*groups[n])] if n in groups else entry
                        for n, entry in enumerate(books[p])]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    found = []
    for n, (i, _, label) in enumerate(kept):
        best = [closest(parts[p][n], books[p]) for p in range(4)]
        found.append((i, "".join(f"{code:02x}" for _, code in best), sum(error for error, _ in best), label))
    totals = {}
    for row in found:
        totals[row[3]] = totals.get(row[3], 0) + row[2]
    return sorted((i, code, error, totals[label], digest) for i, code, error, label in found)


@pytest.mark.parametrize(("count", "length"), [(420, 12), (30, 4)])
def test_codes_equal_plain_loops(spark, count, length):
    rows = made_up_vectors(count, length)
    table = spark.createDataFrame([(*row, "clash", "clash") for row in rows], SCHEMA).repartition(3)
    found = vector_codes.compress(table)
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, found.collect())) == by_hand(rows, length)


def test_no_vectors_give_no_codes(spark):
    odd = spark.createDataFrame([(1, None, 1, "", ""), (2, [math.nan] * 4, 1, "", "")], SCHEMA)
    assert vector_codes.compress(odd).count() == vector_codes.compress(odd.limit(0)).count() == 0


def test_transform_keeps_distances_and_orders_waves():
    parts = np.array([[5, -3, 2, 7, 1], [0, 0, 0, 0, 1], [-1024, 1023, 9, 9, 9]])
    waves = vector_codes.transform(parts)
    apart = lambda rows: [int(((a - b) ** 2).sum()) for a in rows for b in rows]
    assert apart(waves) == [8 * d for d in apart(parts)]
    turns = np.count_nonzero(np.diff(np.sign(vector_codes.transform(np.eye(8, dtype=np.int64))), axis=0), axis=0)
    assert turns.tolist() == list(range(8))
