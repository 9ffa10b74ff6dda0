import math
import random

import numpy as np
import pytest
import xxhash

from valora.llm import simhash, vector_dedup
from valora.operators import components

TEXT_SCHEMA = "doc_id long, text string, source string, print string, component_id string"


def groups(links, nodes):
    """Lowest node reachable from each node, one link after another."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("links", [
    [],
    [(i, i + 1) for i in range(60)],
    [(0, i) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(139, 39)],
    [(random.Random(4).randrange(200) * 7 % 200, k) for k in range(0, 200, 3)],
    [(5, 5), (1, 2), (2, 1), (1, 2)],
])
def test_components_match_union_find(spark, links):
    found = {r.node: r.component for r in components.connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    real = [(a, b) for a, b in links if a != b]
    expected = groups(real, {n for link in real for n in link})
    assert found == {node: lowest for node, lowest in expected.items() if node != lowest}


def plain_fingerprint(text):
    words = (text or "").encode().translate(bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))).split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def texts():
    rng = random.Random(1)
    words = [f"w{k}" for k in range(400)]
    base = [" ".join(rng.choices(words, k=rng.choice((1, 2, 3, 40, 300)))) for _ in range(60)]
    near = [" ".join(w if rng.random() > 0.01 else "changed" for w in t.split(" ")) for t in base for _ in range(4)]
    odd = [None, "", " \n\t", "one", "ONE", "One two", "É é", "a b c", "x " * 70_000]
    return [*base, *near, *odd, base[0], base[0]]


def test_document_groups_match_all_pairs(spark):
    rows = [(i, t, None, "own", "own") for i, t in enumerate(texts())] + [(3, texts()[3], "twice", None, None)]
    found = simhash.near_duplicates(spark.createDataFrame(rows, TEXT_SCHEMA)).collect()
    prints = {i: plain_fingerprint(t) for i, t, *_ in rows}
    links = [(i, j) for i in prints for j in prints if i < j and (prints[i] ^ prints[j]).bit_count() <= 3]
    expected = groups(links, prints)
    assert len(found) == len(rows)
    assert all(r.fingerprint == f"{prints[r.doc_id]:016x}" and r.component_id == expected[r.doc_id] for r in found)
    kept = simhash.keep_one(spark.createDataFrame(rows, TEXT_SCHEMA))
    assert kept.columns == ["doc_id", "text", "source", "print", "component_id"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_close_fingerprints_are_found_at_every_distance(spark):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(50)}
    for value in [*prints]:
        for distance in (1, 2, 3, 4):
            prints.add(value ^ sum(1 << k for k in rng.sample(range(64), distance)))
    signed = {p - (1 << 64) if p >> 63 else p for p in prints}
    found = [tuple(sorted(r)) for r in simhash.close_pairs(
        spark.createDataFrame([(p,) for p in signed], "print long")).collect()]
    mask = (1 << 64) - 1
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & mask).bit_count() <= 3}
    assert set(found) == expected


def test_documents_without_rows(spark):
    empty = spark.createDataFrame([], TEXT_SCHEMA)
    assert simhash.near_duplicates(empty).count() == 0 and simhash.keep_one(empty).count() == 0


def vectors():
    rng = np.random.default_rng(3)
    rows = []
    for label in (0, 1):
        for center in rng.normal(size=(120, 16)):
            for _ in range(int(rng.integers(1, 6))):
                rows.append((label, (center + rng.normal(size=16) * rng.choice((0.01, 0.12))).tolist()))
    crowd = rng.normal(size=16)
    rows += [(1, (crowd + rng.normal(size=16) * 0.02).tolist()) for _ in range(150)]
    rows += [(0, rows[0][1])] * 3 + [(1, rows[0][1]), (None, rows[0][1]), (0, None), (0, []), (0, [0.0] * 16),
                                     (0, [math.nan] + [1.0] * 15), (0, [math.inf] + [1.0] * 15),
                                     (0, [None] + [1.0] * 15), (7, [1.0] * 16)]
    return [(i, label, vector, "own") for i, (label, vector) in enumerate(rows)]


@pytest.mark.parametrize("shard_rows", [8192, 100])
def test_vector_links_match_all_pairs(spark, shard_rows):
    rows = vectors()
    usable = [(i, label, np.array(v, float)) for i, label, v, _ in rows
              if label is not None and v and None not in v and np.isfinite(v).all() and np.any(v)]
    links = [(i, j) for i, a, v in usable for j, b, w in usable
             if i < j and a == b and v @ w / np.sqrt((v @ v) * (w @ w)) >= 0.98]
    expected = groups(links, [r[0] for r in rows])
    found = {r.vec_id: r for r in vector_dedup.near_duplicates(
        spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>, node string"),
        shard_rows=shard_rows).collect()}
    assert len(found) == len(rows)
    assert sum(r.n_links for r in found.values()) >= 0.98 * 2 * len(links)
    degree = np.bincount(np.array(links).ravel(), minlength=len(rows))
    assert all(r.n_links <= degree[i] and r.kept == (r.component_id == i) for i, r in found.items())
    assert sum(found[i].component_id == expected[i] for i in found) >= 0.99 * len(rows)


def test_vectors_without_rows(spark):
    empty = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert vector_dedup.near_duplicates(empty).count() == 0


def test_search_widens_though_no_audited_vector_has_a_link():
    """A graph that finds only the vector itself with narrow beams, and links between vectors that aren't audited."""
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(1500, 16))
    audited = set(np.linspace(0, 1499, vector_dedup.AUDITED).astype(int))
    loose = [i for i in range(1500) if i not in audited]
    for a, b in zip(loose[:40:2], loose[1:40:2]):
        vectors[b] = vectors[a] * 1.5

    class Poor(vector_dedup.Graph):
        def search(self, queries, width):
            found, near = super().search(queries, width)
            return (found, near) if width > 2 * vector_dedup.BEAM else (found[:, :1], near[:, :1])

    units = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    links = vector_dedup.find_links(vectors, Poor(units), vectors, 0.98, same=True)
    np.fill_diagonal(links, False)
    want = units.astype(float) @ units.T.astype(float) >= 0.98
    np.fill_diagonal(want, False)
    assert want.sum() >= 40 and (links == want).all()


def test_narrow_beams_are_tried_on_audited_vectors_only():
    rng = np.random.default_rng(9)
    vectors, others = rng.normal(size=(3000, 64)), rng.normal(size=(3000, 64))
    others[::7] = vectors[::7] + rng.normal(size=(429, 64)) * 0.01
    asked = {}

    class Counting(vector_dedup.Graph):
        def search(self, queries, width):
            asked[width] = asked.get(width, 0) + len(queries)
            return super().search(queries, width)

    graph = Counting((vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32))
    links = vector_dedup.find_links(others, graph, vectors, 0.98)
    assert len(asked) > 1 and all(n <= vector_dedup.AUDITED for width, n in asked.items() if width < max(asked))
    assert links.sum() == 429 and links[range(0, 3000, 7), range(0, 3000, 7)].all()


def test_a_node_that_no_beam_reaches_does_not_widen_the_search_beside_a_crowd():
    rng = np.random.default_rng(10)
    vectors = rng.normal(size=(1500, 16))
    vectors[500:] = rng.normal(size=16) + rng.normal(size=(1000, 16)) * 0.02
    vectors[1] = vectors[0] * 1.5
    widths = set()

    class Hiding(vector_dedup.Graph):
        def search(self, queries, width):
            widths.add(width)
            found, near = super().search(queries, width)
            return np.where(found == 1, -1, found), np.where(found == 1, -np.inf, near)

    units = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    links = vector_dedup.find_links(vectors, Hiding(units), vectors, 0.98, same=True)
    assert links[500:, 500:].all() and max(widths) <= 4 * vector_dedup.BEAM


def test_crowded_vectors_that_no_graph_link_leads_to_are_found_with_narrow_beams():
    rng = np.random.default_rng(11)
    vectors = rng.normal(size=(1500, 16))
    vectors[1000:] = rng.normal(size=16) + rng.normal(size=(500, 16)) * 0.02
    widths = set()

    class Watched(vector_dedup.Graph):
        def search(self, queries, width):
            widths.add(width)
            return super().search(queries, width)

    graph = Watched((vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32))
    for layer in graph.layers:
        layer[np.isin(layer, range(1400, 1440))] = -1
    links = vector_dedup.find_links(vectors, graph, vectors, 0.98, same=True)
    assert links[1000:, 1000:].all() and max(widths) <= 4 * vector_dedup.BEAM
