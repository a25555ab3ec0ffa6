"""Nearest neighbours against comparing every query with every vector."""

import math

import numpy as np

from eventide.llm.neighbours import Blocks, MultiIndex, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, cell string, block string, score int"


def frame(spark, rows):
    """Vectors with further columns whose names the operator uses itself."""
    return spark.createDataFrame([(i, v, 1, "c", "b", 3) for i, v in rows], SCHEMA)


def plain_neighbours(rows, is_query, k):
    rows = [(i, np.array(v, float)) for i, v in rows]
    return {i: sorted((-float((q * v).sum()), j) for j, v in rows if j != i)[:k] for i, q in rows if is_query(i)}


def found(df):
    rows = {}
    for r in df.orderBy("query_id", "rank").collect():
        rows.setdefault(r.query_id, []).append((-r.score, r.vec_id))
        assert r["rank"] == len(rows[r.query_id])
    return rows


def recall_of(got, want):
    return np.mean([len({j for _, j in got[q]} & {j for _, j in want[q]}) / len(want[q]) for q in want])


def test_recall_on_scattered_and_clustered_vectors(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(20, 12)) * 3
    for rows in (draw.normal(size=(3000, 12)), centres[draw.integers(0, 20, 3000)] + draw.normal(size=(3000, 12)) * 0.2):
        rows = [(i, v) for i, v in enumerate(rows.astype(np.float32).tolist())]
        df = frame(spark, rows)
        for block_rows in (16_384, 150):
            got = found(nearest_neighbours(df, df.where("vec_id % 20 = 0"), 10, block_rows=block_rows))
            want = plain_neighbours(rows, lambda i: i % 20 == 0, 10)
            assert got.keys() == want.keys()
            assert all(len(x) == 10 for x in got.values())
            assert recall_of(got, want) >= 0.9


def test_copies_and_unusable_vectors(spark):
    good = [(i, [1.0, float(i % 3), 0.5]) for i in range(200)]  # many equal vectors: ties go to the smaller id
    odd = [(300, None), (301, [0.0, 0.0, 0.0]), (302, [1.0, None, 2.0]), (303, [math.nan, 1.0, 1.0]),
           (304, [math.inf, 1.0, 1.0]), (None, [9.0, 9.0, 9.0]), (305, [9.0, 9.0]), (306, [])]
    df = frame(spark, good + odd + good[:5])
    got = found(nearest_neighbours(df, df.where("vec_id % 20 = 0"), 5, recall=1.0, block_rows=30))
    assert got == plain_neighbours(good, lambda i: i % 20 == 0, 5)
    few = frame(spark, good[:4])
    assert found(nearest_neighbours(few, few, 20)) == plain_neighbours(good[:4], lambda i: True, 20)
    assert nearest_neighbours(few.where("false"), few, 20).count() == 0
    assert nearest_neighbours(few, few.where("false"), 20).count() == 0


def test_walk_is_in_order_and_blocks_hold_what_they_may():
    draw = np.random.default_rng(2)
    index = MultiIndex(draw.normal(size=(7, 3)), draw.normal(size=(5, 4)))
    query = draw.normal(size=7)
    near = (index.first @ query[:3])[:, None] + index.second @ query[3:]
    assert list(index.walk(query)) == np.argsort(-near.ravel()).tolist()
    blocks = Blocks.of(np.array([0, 3, 0, 4, 5, 25, 1, 0, 9]), 10)
    assert blocks.begins.tolist() == [0, 0, 0, 0, 1, 2, 5, 5, 5]
    assert (blocks.parts.tolist(), blocks.count) == ([1, 1, 1, 1, 1, 3, 1, 1, 1], 6)
