import random
from itertools import combinations

import pytest

from lineweave.llm import simhash
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    perturb_text,
    find_min_reachable_ids,
)

SCHEMA = "doc_id long, fingerprint string"


def test_fingerprint_bits_match_signs_of_weighted_sums(spark, capsys):
    terms = [
        (doc_id, term)
        for doc_id, text in EDGE_CASE_ROWS
        for term in set((text or "").lower().encode().split())
    ]
    hashed = spark.createDataFrame(terms, "doc_id long, term binary").selectExpr(
        "doc_id", "string(term)", "xxhash64(0, term)", "xxhash64(1, term)"
    )
    bit_sums = {doc_id: [0] * 128 for doc_id, _ in EDGE_CASE_ROWS}
    for doc_id, term, high, low in hashed.collect():
        bits = high << 64 | low % (1 << 64)
        for bit in range(128):
            bit_sums[doc_id][bit] += min(len(term), 12) * (1 if bits >> bit & 1 else -1)

    fingerprints = simhash.compute_fingerprints(documents(spark, EDGE_CASE_ROWS))
    signs = {
        doc_id: sum((total > 0) << bit for bit, total in enumerate(sums))
        for doc_id, sums in bit_sums.items()
    }
    expected = {doc_id: f"{bits:032x}" for doc_id, bits in signs.items()}
    assert dict(fingerprints.collect()) == expected and expected[-6] == "0" * 32
    fingerprints.explain()
    assert "Python" not in capsys.readouterr().out


def test_similarity_decreases_as_more_words_change(spark):
    text = prose(0, 400)
    rows = list(
        enumerate(
            [
                text.replace("k", "K"),
                perturb_text(text, 0, 2),
                perturb_text(text, 0, 80),
                prose(1, 400),
            ]
        )
    )
    baseline = (
        simhash.compute_fingerprints(documents(spark, [(0, text)])).first().fingerprint
    )
    fingerprints = simhash.compute_fingerprints(documents(spark, rows)).orderBy(
        "doc_id"
    )
    (same,), (near,), (edited,), (unrelated,) = fingerprints.selectExpr(
        simhash.hamming_similarity("fingerprint", repr(baseline))
    ).collect()
    assert 1 == same > near > 0.9 > edited > 0.68 > unrelated


@pytest.mark.parametrize("radius, key_blocks, tile_rows", [(6, 2, 512), (3, 1, 5)])
def test_clusters_match_all_pairs_comparison(spark, radius, key_blocks, tile_rows):
    rng = random.Random(radius)
    centres = [0, (1 << 128) - 1, rng.getrandbits(128), rng.getrandbits(128)]
    values = [centres[2]] * 30
    for _ in range(400):
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(128), rng.randint(radius - 1, radius + 1))
        )
        values.append(rng.choice(centres + values[-3:]) ^ flip_mask)
    rng.shuffle(values)
    edges = [
        (a, b)
        for a, b in combinations(range(len(values)), 2)
        if (values[a] ^ values[b]).bit_count() <= radius
    ]
    cluster_ids = find_min_reachable_ids(list(range(len(values))), edges)

    rows = [(doc_id, f"{value:032x}") for doc_id, value in enumerate(values)]
    fingerprints = spark.createDataFrame(
        [*rows, rows[0], (None, "0" * 32), (-1, None)], SCHEMA
    ).selectExpr("*", "1 AS label")
    actual = simhash.cluster_fingerprints(
        fingerprints, radius, key_blocks, tile_rows
    ).collect()
    assert sorted(actual) == [(*row, cluster_ids[row[0]]) for row in [rows[0], *rows]]


def test_empty_input_returns_no_rows(spark):
    assert (
        simhash.cluster_fingerprints(
            simhash.compute_fingerprints(documents(spark, []))
        ).collect()
        == []
    )
