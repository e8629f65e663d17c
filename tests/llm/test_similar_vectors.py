"""Near-duplicate vectors against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from kindling.llm import similar_vectors as module
from kindling.llm.similar_vectors import similar_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, row string"


def _expected(vectors, cosine=0.9):
    usable = [i for i, v in enumerate(vectors) if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    units = np.zeros((len(vectors), max(len(v) for v in vectors if v)))
    for i in usable:
        units[i, : len(vectors[i])] = np.array(vectors[i]) / np.abs(vectors[i]).max()
        units[i] /= np.linalg.norm(units[i])
    links = units @ units.T >= cosine
    np.fill_diagonal(links, False)
    component = np.arange(len(vectors))
    while True:
        least = np.where(links, component, len(vectors)).min(axis=1)
        if (np.minimum(component, least) == component).all():
            return links.sum(axis=1), component
        component = np.minimum(component, least)


def _clustered(rng, sizes, noise, dims=24):
    return np.concatenate([rng.standard_normal(dims) + noise * rng.standard_normal((size, dims)) for size in sizes])


@pytest.mark.parametrize("noise", [0.1, 0.3])
def test_links_equal_brute_force(spark, monkeypatch, noise):
    # Small leaves, so that the trees have several levels.
    monkeypatch.setattr(module, "LEAF_ROWS", 200)
    rng = np.random.default_rng(4)
    vectors = _clustered(rng, [1] * 600 + [2] * 60 + [300, 40, 7], noise).tolist()
    vectors += [[3 * x for x in vectors[0]]] * 50 + [None, [], [0.0] * 24, [float("nan")] * 24, [None, 1.0], [float("inf")], [1e300, 1e300], [1.0, 1.0]]
    order = rng.permutation(len(vectors))
    rows = spark.createDataFrame([(i, vectors[j], 1, "a clashing column") for i, j in enumerate(order)], SCHEMA)
    found = similar_vectors(rows).toPandas().set_index("vec_id").sort_index()
    links, component = _expected([vectors[j] for j in order])
    assert len(found) == len(vectors) and (found["n_links"] <= links).all()
    assert found["n_links"].sum() >= 0.97 * links.sum()
    assert (found["component_id"] == component).mean() > 0.97
    assert (found["kept"] == (found.index == found["component_id"])).all()
    if noise == 0.1:
        assert (found["n_links"] == links).all() and (found["component_id"] == component).all()


def test_rows_without_an_id_repeated_rows_and_no_rows(spark):
    rows = [(None, [1.0, 0.0], 1, ""), (7, [2.0, 0.0], 1, ""), (7, [2.0, 0.0], 1, ""), (None, [0.0, 1.0], 1, ""), (9, None, 1, "")]
    found = similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(str, map(tuple, found))) == ["(7, 2, 7, False)", "(7, 2, 7, True)", "(9, 0, 9, True)", "(None, 0, None, True)", "(None, 2, 7, False)"]
    assert similar_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
