import math
import re
from itertools import combinations

import pytest

from lineweave.llm import jobs, minhash
from lineweave.llm.minhash import MinHashConfig
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    perturb_text,
    find_min_reachable_ids,
    texts_by_id,
)


def brute_force_clusters(texts: dict[int, str]) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(
            r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
        )
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(1, len(words) - 4))
            if words
        }

    def meets_jaccard_threshold(a: set, b: set) -> bool:
        return (n_common := len(a & b)) > 0 and 100 * n_common >= 75 * (
            len(a) + len(b) - n_common
        )

    cluster_ids = find_min_reachable_ids(
        list(shingles),
        [
            (a, b)
            for a, b in combinations(shingles, 2)
            if meets_jaccard_threshold(shingles[a], shingles[b])
        ],
    )
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            cluster_ids[doc_id],
            doc_id == cluster_ids[doc_id],
        )
        for doc_id in shingles
    )


def test_pruning_has_low_false_negative_rate_and_rejects_dissimilar_pairs_early():
    config = MinHashConfig()
    bounds = {
        32 * batch: min_matches
        for batch, min_matches in enumerate(config.least_matches(), 1)
    }
    false_negative_bound = sum(
        math.comb(n, m) * 0.75**m * 0.25 ** (n - m)
        for n, min_matches in bounds.items()
        for m in range(min_matches)
    )
    assert false_negative_bound < 4e-6 and (1 - 0.75**5) ** config.bands <= 1e-6
    assert bounds[32] >= 10 and bounds[256] > 0.58 * 256
    assert MinHashConfig(miss_probability=0.01).least_matches()[0] > bounds[32]


@pytest.mark.parametrize(
    "similarity",
    [MinHashConfig(), MinHashConfig(tile_documents=7)],
    ids=["usual", "tiny tiles"],
)
def test_clusters_match_brute_force(spark, similarity):
    base_text = prose(1, 120)
    words = [f"w{i}" for i in range(500)]
    texts = [perturb_text(base_text, seed, 6 - seed % 6) for seed in range(150)]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [" ".join(words[400:end]) for end in (444, 434)] + [
        " ".join(words[450:end]) for end in (495, 484)
    ]
    texts += [f"{prose(2, 60)} {prose(seed, 15)}" for seed in range(100, 160)] + [
        prose(3, 50)
    ] * 40
    texts += ["Two  Words", "two\nwords", "two words more", "É", "é"]
    rows = EDGE_CASE_ROWS + [(i * 37 % 1009, text) for i, text in enumerate(texts)]
    clusters = minhash.find_near_duplicates(documents(spark, rows), similarity)
    assert sorted(clusters.collect()) == brute_force_clusters(texts_by_id(rows))


def test_empty_input_returns_no_rows(spark):
    assert minhash.find_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, sample_dir, sample_texts):
    assert sorted(
        jobs.near_duplicate_groups(spark, sample_dir).collect()
    ) == brute_force_clusters(sample_texts)
