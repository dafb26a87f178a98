"""Vector codes and fingerprints against plain versions of the same rules. All vectors and texts are made up for the test."""

import hashlib
import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from hazecast.llm import fingerprints, vector_codes
from tests.llm.test_documents import ODD, frame, prose, words

VECTORS = "vec_id long, embedding array<float>, label int, components string, code string"


def plain_codes(rows, entries=256, rounds=4, parts=4):
    """Codes by whole squared distances in Python's own integers."""
    kept = sorted((i, [int(np.floor(1024 * float(np.float32(x)))) for x in v]) for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v))
    length = len(kept[0][1]) // parts
    cut = {i: [v[k * length : (k + 1) * length] for k in range(parts)] for i, v in kept}
    books = [[cut[i][k] for i, _ in kept[:entries]] for k in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), n) for n, entry in enumerate(book))

    for _ in range(rounds):
        for k, book in enumerate(books):
            own = [[] for _ in book]
            for part in cut.values():
                own[nearest(part[k], book)[1]].append(part[k])
            books[k] = [[sum(x) // len(members) for x in zip(*members)] if members else entry for entry, members in zip(book, own)]
    found = {i: [nearest(p, book) for p, book in zip(part, books)] for i, part in cut.items()}
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {i: ("".join(f"{n:02x}" for _, n in x), sum(d for d, _ in x)) for i, x in found.items()}, digest


@pytest.mark.parametrize(("dimensions", "entries"), [(12, 16), (64, 5), (4, 256)])
def test_codes_equal_whole_distances(spark, dimensions, entries):
    draw = random.Random(dimensions)
    rows = [(i, [round(draw.gauss(0, 0.2), 1 + i % 3) for _ in range(dimensions)]) for i in draw.sample(range(500), 90)]
    rows += [(501, None), (502, [float("nan")] * dimensions), (503, [None] * dimensions), (504, [float("inf")] * dimensions), (505, rows[0][1]), (506, [0.0] * dimensions)]
    labels = {i: draw.choice([1, 2, None]) for i, _ in rows}
    table = spark.createDataFrame([(i, v, labels[i], "c", "d") for i, v in rows], VECTORS).repartition(3)
    found = vector_codes.coded(table, entries=entries).collect()
    expected, digest = plain_codes(rows, entries)
    assert {x.vec_id: (x.code, x.error) for x in found} == expected
    assert {x.codebooks_sha256 for x in found} == {digest}
    for x in found:
        assert x.label_error == sum(e for i, (_, e) in expected.items() if labels[i] == labels[x.vec_id])


def test_codes_of_odd_tables(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], 1, "", ""), (1, [1.0, 2.0], 1, "", ""), (None, [3e38] * 5, None, "", ""), (2, [], 1, "", "")], VECTORS)
    assert sorted(str(x.vec_id) for x in vector_codes.coded(table).collect()) == ["1", "1", "2", "None"]
    assert vector_codes.coded(table.limit(0)).collect() == []


def test_coefficients_are_ordered_by_sign_changes():
    waves = vector_codes.coefficients(np.eye(8, dtype=np.int64)).T
    assert [int((x[1:] != x[:-1]).sum()) for x in waves] == list(range(8))
    assert (waves @ waves.T == 8 * np.eye(8)).all()


def plain_fingerprint(text):
    found = words(text)
    runs = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(x >> bit & 1 for x in hashes) > len(hashes))


@pytest.mark.parametrize("piece", [1 << 20, 7])
def test_fingerprint_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, piece):
    monkeypatch.setattr(fingerprints, "PIECE_BYTES", piece)
    draw, texts = random.Random(4), [*ODD, " ".join(prose(1, 30)).upper()]
    for seed, size in enumerate((60, 400, 900)):
        base = prose(seed, size)
        texts += [" ".join([*base[:at], "edit", *base[at + 1 :]]) for at in (0, 0, size // 3, size // 2, size - 1)]
    ids = draw.sample(range(1000), len(texts))
    expected = [plain_fingerprint(x) for x in texts]
    assert [fingerprints.fingerprint((x or "").encode()) for x in texts] == expected
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (expected[a] ^ expected[b]).bit_count() <= 2:
            group = [group[a] if x == group[b] else x for x in group]
    found = {x.doc_id: (x.fingerprint, x.component_id) for x in fingerprints.fingerprint_groups(frame(spark, texts, ids)).collect()}
    assert found == {ids[i]: (f"{expected[i]:016x}", min(ids[j] for j in range(len(ids)) if group[j] == group[i])) for i in range(len(ids))}
    assert len({x for _, x in found.values()}) < len(set(expected))


def test_fingerprints_of_odd_tables(spark):
    docs = frame(spark, ["a b c", "a b c", "d", None], [None, None, 5, 6])
    assert sorted(str(x.component_id) for x in fingerprints.fingerprint_groups(docs.union(docs)).collect()) == ["5", "5", "6", "6", "None", "None", "None", "None"]
    assert fingerprints.fingerprint_groups(docs.limit(0)).collect() == []


def test_trees_find_all_near_fingerprints_of_their_shard():
    draw = np.random.default_rng(1)
    shard = np.sort(draw.integers(0, 5, 3000))
    values = draw.integers(0, 1 << 16, 3000).astype(np.uint64)
    a, b = fingerprints.search_trees(np.searchsorted(shard, shard), values, *fingerprints.grow_trees(shard, values), 2)
    near = (np.bitwise_count(values[:, None] ^ values) <= 2) & (shard[:, None] == shard)
    np.fill_diagonal(near, False)
    assert set(zip(a.tolist(), b.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(near))))


def test_fingerprints_that_differ_in_two_bits_meet_in_a_shard(spark):
    pairs = [(0, 1 << 63 | 1), (-1, -4), *((5 << 40, 5 << 40 | 1 << a | 1 << b) for a, b in ((0, 1), (7, 8), (20, 62), (33, 34)))]
    rows = spark.createDataFrame([(x - (x >> 63 << 64) if x > 0 else x,) for p in pairs for x in p], "fingerprint long").distinct()
    met = fingerprints._shards(rows, 2).groupBy("blocks", "held").agg({"fingerprint": "collect_set"}).collect()
    together = {frozenset(p) for x in met for p in combinations(x[2], 2)}
    assert all(frozenset(x - (x >> 63 << 64) if x > 0 else x for x in p) in together for p in pairs)
