"""Vector codes against plain k-means over all distances, on small made-up vectors."""

import hashlib

import numpy as np

from paxdemand.llm.codes import compress_vectors

SCHEMA = "vec_id long, embedding array<float>, row string, code int, tally map<string,int>"


def brute_codes(rows, parts=8, entries=16, rounds=6):
    """``rows`` are (id, vector) with equal lengths."""
    rows = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    points = np.floor(np.array([v for _, v in rows], np.float32).astype(float) * 4096).astype(int).reshape(len(rows), parts, -1)
    books = points[:entries].transpose(1, 0, 2).copy()
    for _ in range(rounds + 1):
        square = ((points[:, :, None] - books[None]) ** 2).sum(axis=3)
        nearest, last = square.argmin(axis=2), books.copy()
        for p, j in np.ndindex(*books.shape[:2]):
            mine = points[nearest[:, p] == j, p]
            if len(mine):
                books[p, j] = mine.sum(axis=0) // len(mine)
    found = sorted((str(i), bytes(c.tolist()), int(e)) for (i, _), c, e in zip(rows, nearest, square.min(axis=2).sum(axis=1)))
    return found, hashlib.sha256(",".join(map(str, last.ravel())).encode()).hexdigest()


def coded(spark, rows, **options):
    found, books = compress_vectors(spark.createDataFrame([(*r, "x", 1, {"a": 1}) for r in rows], SCHEMA).repartition(3), **options)
    return sorted((str(r.row.vec_id), bytes(r.code), r.error) for r in found.collect()), books.digest()


def test_codes_match_brute_force(spark):
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(5, 24))
    rows = [(i, (centres[i % 5] + draw.normal(size=24) / 4).astype(np.float32).tolist()) for i in range(400)]
    rows += [(i, draw.integers(-1, 2, 24).astype(float).tolist()) for i in range(400, 500)]  # many ties
    rows += [rows[3], rows[3], (None, rows[7][1]), *((i, [0.5] * 24) for i in range(600, 650))]
    assert coded(spark, rows) == brute_codes(rows)
    assert coded(spark, rows, parts=3, entries=40, rounds=9) == brute_codes(rows, 3, 40, 9)


def test_odd_vectors(spark):
    gone = [(1, None), (2, [1.0, None]), (3, [float("nan")]), (4, [float("inf"), 0.0])]
    short = [(5, []), (6, [1.0]), (7, [2.0] * 9), (8, [-1e30, 5000.0])]
    level = [(i, [min(4096.0, max(-4096.0, x)) for x in v] + [0.0] * (16 - len(v))) for i, v in short]
    assert coded(spark, gone + short) == brute_codes(level)
    assert coded(spark, gone)[0] == coded(spark, [])[0] == []
