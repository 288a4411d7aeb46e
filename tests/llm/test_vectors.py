"""Whitening and compression of embeddings against plain versions, on vectors made up for the tests."""

import hashlib
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import codebooks, eigen, queries, vectors, whitening

INF, NAN = float("inf"), float("nan")


def _same_space(matrix, values, vectors_):
    assert np.abs(vectors_.T @ vectors_ - np.eye(len(values))).max() < 1e-12
    assert np.abs(matrix @ vectors_ - vectors_ * values).max() < 1e-12 * max(np.abs(matrix).max(), 1e-300) * len(matrix)


@pytest.mark.parametrize("size", [1, 2, 3, 8, 40])
def test_leading_eigenvectors(size):
    rng = np.random.default_rng(size)
    data = rng.normal(size=(3 * size, size)) * rng.uniform(0.01, 100, size)
    several = np.linalg.qr(rng.normal(size=(size, size)))[0]
    repeated = several @ np.diag(np.arange(size) // 3 + 1.0) @ several.T
    for matrix in (data.T @ data, repeated, np.diag(np.arange(size) // 2 * 1.0), np.eye(size), np.ones((size, size)) * 1e-200):
        matrix = (matrix + matrix.T) / 2
        values, found = eigen.leading_eigenvectors(matrix, 8)
        assert np.allclose(values, np.sort(np.linalg.eigvalsh(matrix))[::-1][:8], rtol=1e-12, atol=1e-13 * np.abs(matrix).max())
        _same_space(matrix, values, found)
    assert (eigen.leading_eigenvectors(np.zeros((size, size)), 2)[0] == 0).all()


def test_counts_of_smaller_eigenvalues():
    diagonal, off = np.array([2.0, -1.0, 4.0, 0.5]), np.array([1.0, 0.0, 3.0])
    values = np.linalg.eigvalsh(np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1))
    points = np.linspace(-5, 8, 40)
    assert (eigen.count_below(diagonal, off, points) == (values < points[:, None]).sum(axis=1)).all()


def test_grid_drops_broken_vectors(spark):
    rows = [(1, [0.5, -0.001]), (2, None), (3, [None, 1.0]), (4, [NAN, 1.0]), (5, [1.0, -INF]), (6, [1.0]), (7, []),
            (None, [1e30, -1e30]), (1, [0.5, -0.001])]
    df = spark.createDataFrame(rows, "id long, v array<float>")
    found = vectors.on_grid(df, "v", 256, 10).collect()
    assert [tuple(r) for r in found] == [(1, [138, 9]), (None, [vectors.LIMIT + 10, 10 - vectors.LIMIT]), (1, [138, 9])]
    assert vectors.on_grid(df.limit(0), "v", 256).collect() == []


def _tables(spark, folder, rows):
    spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>, whitened string").write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def _rows(count, width, seed=1):
    rng = np.random.default_rng(seed)
    data = (rng.normal(size=(count, width)) * rng.uniform(0.05, 0.3, width)).astype(np.float32)
    data[count // 2:count // 2 + count // 3] = data[0]  # a third of all rows are copies
    rows = [(i, None if i % 7 == 0 else i % 3, row.tolist(), "other") for i, row in enumerate(data)]
    return rows + [(count, 1, None, None), (count + 1, 1, [NAN] * width, None)]


def test_whitened_embeddings_by_plain_covariance(spark, tmp_path):
    rows = _rows(300, 12)
    found = queries.whitened_embeddings(spark, _tables(spark, tmp_path, rows)).collect()
    x = np.array([np.floor(1024 * np.array(r[2])) + 100_000 for r in rows[:-2]])
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    sums = [int(total) for total in x.sum(axis=0)]
    assert len(found) == 300 * 8 and {r.n for r in found} == {300}
    got = np.zeros((300, 8))
    for r in found:
        got[r.vec_id, r.component - 1] = r.whitened
        assert r.deviation == sum((300 * int(v) - total) ** 2 for v, total in zip(x[r.vec_id], sums, strict=True))
        assert abs(r.explained / (values[-r.component] / values.sum()) - 1) < 1e-12 and r.identity_error < 1e-10
    wanted = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    wanted *= np.sign((wanted * got).sum(axis=0))
    assert np.abs(wanted - got).max() < 1e-9


def test_directions_without_variance_are_left_out(spark, tmp_path):
    rows = [(i, 0, [0.5, i / 4, i / 2], None) for i in range(9)]
    found = queries.whitened_embeddings(spark, _tables(spark, tmp_path / "line", rows)).collect()
    assert {r.component for r in found} == {1} and len(found) == 9
    for name, same in (("same", [rows[0]] * 3), ("none", [])):
        assert queries.whitened_embeddings(spark, _tables(spark, tmp_path / name, same)).collect() == []


def test_whitening_keeps_other_columns(spark):
    df = spark.createDataFrame([("a", [1.0, 2.0], 5), ("b", [3.0, 0.0], 6), (None, [1.0, 2.0], 7)], "Whitened string, v array<double>, n int")
    model = whitening.fit_whitening(whitening.measure(df, "v"), 5)
    found = whitening.whiten(df, "v", model)
    assert found.columns == ["v", "n", "whitened"] and [r.n for r in found.collect()] == [5, 6, 7]


def test_walsh_rows_have_rising_sequency():
    for width in (1, 2, 4, 16):
        rows = codebooks.walsh(width)
        assert (rows @ rows.T == width * np.eye(width)).all()
        assert ((np.diff(rows, axis=1) != 0).sum(axis=1) == np.arange(width)).all()


@pytest.mark.parametrize("width", [1, 3, 4, 7])
def test_nearest_entries_by_brute_force(width):
    rng = np.random.default_rng(width)
    parts, entries = rng.integers(-4, 5, (500, width)), rng.integers(-4, 5, (40, width))
    entries[20:] = entries[:20]  # repeated entries: the first counts
    far = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    found, distance = codebooks.nearest(codebooks.transform(parts), codebooks.transform(entries))
    assert (found == far.argmin(axis=1)).all() and (distance == far.min(axis=1)).all()


def _plain_codes(rows, parts, entries, turns):
    """Codes, errors and codebooks, one part and one vector after another."""
    kept = [(i, label, [int(v) for v in np.floor(256 * np.array(vector))]) for i, label, vector, _ in rows[:-2]]
    width = len(kept[0][2]) // parts
    piece = {(i, p): v[p * width:(p + 1) * width] for i, _, v in kept for p in range(parts)}
    books = [[piece[i, p] for i, _, _ in sorted(kept)[:entries]] for p in range(parts)]

    def near(i, p):
        return min((sum((a - b) ** 2 for a, b in zip(piece[i, p], entry, strict=True)), k) for k, entry in enumerate(books[p]))

    for _ in range(turns):
        chosen = {(i, p): near(i, p)[1] for i, p in piece}
        for p in range(parts):
            for k in range(len(books[p])):
                own = [piece[i, p] for i, _, _ in kept if chosen[i, p] == k]
                if own:
                    books[p][k] = [int(Fraction(sum(column), len(own)).__floor__()) for column in zip(*own, strict=True)]
    return {i: [near(i, p) for p in range(parts)] for i, _, _ in kept}, books


def test_embedding_codes_by_brute_force(spark, tmp_path):
    rows = _rows(200, 32, 5)
    found = queries.embedding_codes(spark, _tables(spark, tmp_path, rows)).collect()
    wanted, books = _plain_codes(rows, 16, 64, 2)
    labels, sums = {r[0]: r[1] for r in rows}, {}
    for i, near in wanted.items():
        sums[labels[i]] = sums.get(labels[i], 0) + sum(far for far, _ in near)
    digest = hashlib.sha256(",".join(str(v) for book in books for entry in book for v in entry).encode()).hexdigest()
    assert {r.vec_id: (r.code, r.error, r.label_error, r.codebooks_sha256) for r in found} == {
        i: ("".join(f"{k:02x}" for _, k in near), sum(far for far, _ in near), sums[labels[i]], digest) for i, near in wanted.items()}
    assert len(found) == len(wanted)


def test_few_vectors_are_coded_without_loss(spark, tmp_path):
    df = spark.createDataFrame([(3, [7, -2, 5], "x"), (None, [1, 1, 1], "y"), (3, [7, -2, 5], None)], "id long, v array<long>, Code string")
    books = codebooks.fit_codebooks(df, "v", "id", parts=2)
    coded = codebooks.compress(df, "v", books)
    assert coded.columns == ["id", "code", "error"] and [r.error for r in coded.collect()] == [0, 0, 0]
    codes = np.array([list(r.code) for r in coded.collect()])
    assert codebooks.decode(codes, books)[:, :3].tolist() == [r.v for r in df.collect()]
    none = df.where(F.lit(False))
    assert codebooks.compress(none, "v", codebooks.fit_codebooks(none, "v", "id")).collect() == []
    assert queries.embedding_codes(spark, _tables(spark, tmp_path, [])).collect() == []
