"""Near-duplicate embeddings against a comparison of all pairs."""

import numpy as np
import pytest

from thermohub.llm.embedding_neighbours import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, kept string"


def test_links_equal_those_of_all_pairs(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(40, 32))
    vectors = np.repeat(centres, 6, 0) + draw.normal(size=(240, 32)) * 0.08
    rows = [(i, v.astype(np.float32).tolist(), i % 2, None) for i, v in enumerate(vectors)]
    rows += [(900 + i, rows[0][1], 0, None) for i in range(3)]
    unusable = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31]
    rows += [(1000 + i, v, 0, None) for i, v in enumerate(unusable)] + [(1100, rows[0][1], None, None)]

    usable = [r for r in rows if r[0] < 1000]
    unit = np.array([r[1] for r in usable], np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([r[2] for r in usable])
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    reach = near | np.eye(len(near), dtype=bool)
    for _ in range(8):
        reach = (reach.astype(int) @ reach.astype(int)) > 0
    want = {r[0]: (int(near[i].sum()), usable[int(reach[i].argmax())][0]) for i, r in enumerate(usable)}
    want |= {r[0]: (0, r[0]) for r in rows if r[0] >= 1000}

    result = near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in result} == want
    assert len(result) == len(rows) and all(r.kept == (r.vec_id == r.component_id) for r in result)


@pytest.mark.parametrize("width", [8, 16])
def test_short_vectors_find_their_links(spark, width):
    draw = np.random.default_rng(width)
    vectors = np.repeat(draw.normal(size=(300, width)), 2, 0) + draw.normal(size=(600, width)) * 0.12
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = int((unit @ unit.T >= 0.98).sum()) - len(unit)
    rows = [(i, v.tolist(), 0, None) for i, v in enumerate(vectors)]
    found = sum(r.n_links for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect())
    assert want > 200 and 0.99 * want <= found <= want + 2


def test_an_empty_table_gives_an_empty_result(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
