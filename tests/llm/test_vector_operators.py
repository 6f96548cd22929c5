"""The operators on embeddings against brute-force versions, on small made-up vectors with odd ones among them."""

import hashlib

import numpy as np
import pytest

from tidepool.llm import centroids, singular_values, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, sums string"
random = np.random.default_rng(5)


def table(spark, vectors, parts=3):
    """Rows with repeats, a null id, unusable vectors and columns named like the operators' own."""
    rows = [(i, v.tolist(), None, "c", "s") for i, v in enumerate(vectors)]
    odd = [None, [], [None] * 64, [*[1.0] * 63, None], [*[1.0] * 63, float("nan")], [*[1.0] * 63, float("-inf")]]
    rows += rows[:3] + [(None, vectors[4].tolist(), None, None, None)] + [(900 + i, v, 1, "c", None) for i, v in enumerate(odd)]
    return spark.createDataFrame(rows, SCHEMA).repartition(parts), [(r[0], np.array(r[1], np.float32).astype(float)) for r in rows[: len(vectors) + 4]]


def plain_clusters(rows, k, rounds):
    """Every vector compared with every centroid, in Python's whole numbers."""
    x = [(i, [int(np.floor(256 * c)) for c in v]) for i, v in rows]
    keyed = sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest() if i is not None else "~", v) for i, v in x)
    centres = [v for _, v in keyed[:k]]

    def assign(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centres))

    for _ in range(rounds):
        near = [assign(v)[1] for _, v in x]
        for j in range(len(centres)):
            own = [v for (_, v), c in zip(x, near) if c == j]
            centres[j] = [sum(column) // len(own) for column in zip(*own)] if own else centres[j]
    placed = [(i, *assign(v)) for i, v in x]
    sums = {j: sum(d for _, d, c in placed if c == j) for _, _, j in placed}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return [(i, c, d, sums[c], sum(sums.values()), digest[c]) for i, d, c in placed]


@pytest.mark.parametrize("vectors", [
    random.normal(size=(150, 64)), random.integers(-1, 2, (90, 64)) / 256, np.repeat(random.normal(size=(5, 64)) * 1000, 12, axis=0), random.normal(size=(7, 64)),
], ids=["spread", "ties", "repeats", "few"])
def test_clusters_equal_a_plain_comparison(spark, vectors):
    rows, usable = table(spark, vectors)
    got = [tuple(r) for r in centroids.clusters(rows, k=12, rounds=3).collect()]
    assert sorted(got, key=str) == sorted(plain_clusters(usable, 12, 3), key=str)


def test_vectors_of_another_length_and_tables_without_vectors(spark):
    rows = spark.createDataFrame([(1, [0.5] * 63, 1, "", ""), (2, None, 1, "", "")], SCHEMA)
    assert centroids.clusters(rows).count() == 0
    assert whitening.whiten(rows.filter("vec_id = 2")).count() == whitening.whiten(rows.limit(0)).count() == 0


def test_coefficients_keep_distances():
    rows = random.integers(-999, 999, (9, 64))
    coefficients = centroids.transform(rows)
    assert ((coefficients[0] - coefficients[1:]) ** 2).sum(1).tolist() == (64 * ((rows[0] - rows[1:]) ** 2).sum(1)).tolist()
    assert coefficients[:, 0].tolist() == rows.sum(1).tolist()


def test_whitening_equals_the_covariance_matrix(spark):
    vectors = random.normal(size=(300, 64)) * np.linspace(0.01, 2, 64)
    vectors[:, 9] = 0.25  # no variance
    rows, usable = table(spark, vectors, 4)
    x = np.floor(1024 * np.array([v for _, v in usable])) + 100000
    n, centred = len(x), x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    got = whitening.whiten(rows).toPandas()
    assert len(got) == 8 * n and set(got.n) == {n} and got.identity_error.max() < 1e-12 and got.identity_error.nunique() == 1
    deviation = {i: sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, x.sum(axis=0))) for (i, _), v in zip(usable, x)}
    for k in range(8):
        part = got[got.component == k + 1].dropna(subset="vec_id").drop_duplicates("vec_id").set_index("vec_id")
        want = {i: w for (i, _), w in zip(usable, centred @ directions[:, -1 - k] / np.sqrt(values[-1 - k]))}
        sign = np.sign(part.whitened[0] * want[0])
        np.testing.assert_allclose([want[i] * sign for i in part.index], part.whitened, atol=1e-9)
        np.testing.assert_allclose(part.explained, values[-1 - k] / values.sum(), rtol=1e-12)
        assert all(deviation[i] == d for i, d in part.deviation.items())


def test_components_without_variance_are_null(spark):
    rows = spark.createDataFrame([(i, [float(i), 1.0, 2.0 * i], 1, "", "") for i in range(9)], SCHEMA)
    got = {r.component: r for r in whitening.whiten(rows).collect()}
    assert set(got) == {1, 2, 3} and got[1].whitened is not None and got[2].whitened is None and got[1].explained == pytest.approx(1)
    assert {r.whitened for r in whitening.whiten(rows.limit(1)).collect()} == {None}


def test_deviations_beyond_a_long_are_null():
    rows = np.array([[100_000, 100_000], [100_001, 107_000]])
    n = 10**6
    sums = np.array([100_000 * n, 100_000 * n])
    assert whitening.deviations(rows, n, sums).to_pylist() == [0, None]
    assert whitening.deviations(rows, 10**5, sums // 10).to_pylist() == [0, 10**10 * (1 + 7000**2)]


@pytest.mark.parametrize("seed", range(12))
def test_singular_values_of_odd_matrices(seed):
    r = np.random.default_rng(seed)
    rows, size = r.integers(1, 90), int(r.integers(1, 65))
    x = r.normal(size=(rows, size)) * np.exp(r.normal(size=size) * r.integers(0, 8))
    x = np.round(x[r.integers(0, rows, 150)], int(r.integers(0, 9)))  # repeated rows, and few digits
    values, vectors = singular_values.principal(whitening.triangle(iter(np.array_split(x, 4)), size), min(size, 8))
    largest = max(values[0], 1.0)
    np.testing.assert_allclose(values, np.linalg.svd(x, compute_uv=False) ** 2, atol=1e-13 * largest)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(vectors.shape[1]), atol=1e-13)
    np.testing.assert_allclose(x.T @ (x @ vectors), vectors * values[: vectors.shape[1]], atol=1e-12 * largest)
