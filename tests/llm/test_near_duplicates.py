"""Near duplicates against fingerprints and components worked out in plain Python."""

import random

import xxhash

from eventide.llm.components import connected_components
from eventide.llm.simhash import close_fingerprints, near_duplicates
from tests.llm.rows import documents, empty


def plain_fingerprint(text, n=3):
    words = [w for w in (text or "").encode().lower().split()]
    runs = [b" ".join(words[i:i + n]) for i in range(len(words) - n + 1)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    root = {x: x for x in nodes}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if linked(a, b):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {x: top(x) for x in nodes}


def signed(x):
    return x - 2**64 if x >= 2**63 else x


def test_fingerprints_and_groups_of_odd_rows(spark):
    rows = [r.asDict() for r in near_duplicates(documents(spark)).collect()]
    texts = {r.doc_id: r.text for r in documents(spark).collect()}
    assert len(rows) == 11
    assert all(r["fingerprint"] == signed(plain_fingerprint(texts[r["doc_id"]])) for r in rows)
    groups = {r["doc_id"]: r["component_id"] for r in rows}
    assert groups[1] == groups[2] == groups[3] == 1  # nothing in them
    assert groups[5] == groups[6] == 5
    assert groups[None] is None
    assert near_duplicates(empty(spark)).count() == 0


def test_links_connect_all_fingerprints_within_two_bits(spark):
    pick = random.Random(7)
    values = set()
    for _ in range(40):
        value = pick.getrandbits(64)
        for _ in range(pick.choice([1, 2, 12])):  # chains whose steps change one to three bits
            values.add(signed(value))
            for _ in range(pick.choice([1, 2, 2, 3])):
                value ^= 1 << pick.randrange(64)
    values = sorted(values)
    want = plain_components(values, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 2)
    frame = spark.createDataFrame([(v,) for v in values], "fp long")
    for crowd in (50, 1):  # compared pair by pair, and through the points between them
        roots = {r.node: r.root for r in connected_components(close_fingerprints(frame, crowd)).collect()}
        assert {v: roots.get(v, v) for v in values} == want


def test_components_of_a_long_chain(spark):
    links = spark.range(200).selectExpr("id AS a", "id + 1 AS b").union(spark.sql("SELECT 900L, 901L"))
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {i: 0 for i in range(1, 201)} | {901: 900}
