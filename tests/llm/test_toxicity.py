import random

import numpy as np
import pyarrow as pa
import pytest

from lineweave.llm import jobs, toxicity
from lineweave.llm.factorization import FactorizationMachine, TrainingConfig
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose

# The insults, groups and labels in this file are synthetic test data.
INSULTS = ["vile", "rotten", "filthy"]
PRAISE = ["lovely", "superb", "welcome"]
GROUPS = ["martians", "hobbits", "elves"]
PLAGUES = ["pogroms", "purges", "slurs"]


def test_hashed_terms_are_case_insensitive_words_and_stems_with_capped_counts():
    texts = pa.array(["éclair", "“Éclair”, ÉCLAIR!", "éclair " * 100, "éclairs", " "])
    once, twice, saturated, plural, empty = toxicity.hashed_terms(texts).tolist()
    assert len(once) == 2 and len(set(once) & set(plural)) == 1 and empty == []
    assert sorted(twice) == sorted(2 * once) and sorted(saturated) == sorted(
        toxicity.SATURATION * once
    )


def test_model_distinguishes_repeated_insults_from_single_mention():
    rng = random.Random(1)
    insult_counts = np.array([rng.choice([0, 0, 1, 1, 3, 4]) for _ in range(1500)])
    texts = [
        f"{prose(seed, 20)} {f'{rng.choice(INSULTS)} ' * count}"
        for seed, count in enumerate(insult_counts)
    ]
    features = toxicity.hashed_terms(pa.array(texts))
    labels = insult_counts > 1
    model = FactorizationMachine.fit(features[:1200], labels[:1200])
    assert (
        (model.probabilities(features[1200:]) >= 0.5) == labels[1200:]
    ).mean() > 0.98


def test_latent_factors_learn_interactions_that_linear_model_cannot():
    rng, texts, labels = random.Random(0), [], []
    for seed in range(3000):
        adjectives = rng.choice([INSULTS, PRAISE])
        subjects = rng.choice([GROUPS, PLAGUES])
        texts.append(
            f"{rng.choice(adjectives)} {prose(seed, 12)} {rng.choice(subjects)}"
        )
        labels.append((adjectives is INSULTS) == (subjects is GROUPS))
    features, labels = toxicity.hashed_terms(pa.array(texts)), np.array(labels)

    def held_out_accuracy(config: TrainingConfig) -> float:
        model = FactorizationMachine.fit(features[:2400], labels[:2400], config)
        return ((model.probabilities(features[2400:]) >= 0.5) == labels[2400:]).mean()

    assert (
        held_out_accuracy(TrainingConfig()) > 0.95
        and held_out_accuracy(TrainingConfig(rank=0)) < 0.6
    )


def test_model_learns_toxic_vocabulary_larger_than_max_terms():
    rng = np.random.default_rng(0)
    size = 2 * TrainingConfig().max_terms
    insults, neutral = rng.choice(1 << 31, (2, size), replace=False).astype(np.int32)
    bags = [
        bag
        for terms in (insults, neutral)
        for _ in range(12)
        for bag in rng.permutation(terms).reshape(-1, 8)
    ]
    model = FactorizationMachine.fit(
        pa.array(bags), np.arange(len(bags)) < len(bags) / 2
    )
    for terms, is_toxic in [(insults, True), (neutral, False)]:
        out_of_vocab = rng.choice(np.setdiff1d(terms, model.terms), (500, 8))
        assert (
            (model.probabilities(pa.array(list(out_of_vocab))) >= 0.5) == is_toxic
        ).mean() > 0.9


def test_out_of_vocabulary_terms_contribute_to_interactions():
    rng, texts, labels = random.Random(2), [], []
    for seed in range(3000):
        adjectives = rng.choice([INSULTS, PRAISE])
        subjects = rng.choice([GROUPS, PLAGUES])
        texts.append(
            f"they say that {rng.choice(adjectives)} {prose(seed, 12)} {rng.choice(subjects)}"
        )
        labels.append((adjectives is INSULTS) == (subjects is GROUPS))
    features = toxicity.hashed_terms(pa.array(texts))
    labels = np.array(labels)
    model = FactorizationMachine.fit(
        features[:2400], labels[:2400], TrainingConfig(max_terms=6, frequent_share=1)
    )
    predictive_terms = toxicity.hashed_terms(
        pa.array(INSULTS + PRAISE + GROUPS + PLAGUES)
    ).flatten()
    assert not np.isin(predictive_terms, model.terms).any()
    assert (
        (model.probabilities(features[2400:]) >= 0.5) == labels[2400:]
    ).mean() > 0.95


def test_model_trained_on_capped_sample_scores_edge_cases_without_truncation(spark):
    rows = [
        (
            doc_id,
            f"{prose(doc_id, 30)} {INSULTS[doc_id % 3] if doc_id % 5 == 0 else ''}",
        )
        for doc_id in range(900)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(900)]
    labels += [(0, 0), (1, None), (None, 1), (5000, 1), (-2, 0)]
    docs = documents(
        spark, rows + EDGE_CASE_ROWS + [(7000, f"{'kalo ' * 50_000} vile")]
    )
    model = toxicity.train(
        docs,
        spark.createDataFrame(labels, "doc_id long, toxic int"),
        rows_per_label=400,
    )

    scored = toxicity.score(docs, model).select("doc_id", "score").collect()
    assert len(scored) == docs.count() and all(0 < score < 1 for _, score in scored)
    assert {doc_id for doc_id, score in scored if score >= 0.5} == {
        *range(0, 900, 5),
        7000,
    }
    non_toxic = toxicity.remove_toxic_documents(docs, model)
    assert (
        non_toxic.schema == docs.schema
        and non_toxic.where("score = 'extra'").count() == len(scored) - 181
    )


def test_model_trained_without_labels_scores_below_threshold(spark):
    model = toxicity.train(
        documents(spark, []), spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert toxicity.score(
        documents(spark, [(1, "vile")]), model
    ).first().score == pytest.approx(1 / 3)
    assert toxicity.score(documents(spark, []), model).collect() == []


def test_toxicity_job_is_accurate_on_held_out_documents(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    held_out = jobs.toxicity_scores(spark, input_dir).where("held_out")
    labelled = held_out.join(
        jobs.read_table(spark, input_dir, "labels"), "doc_id"
    ).toPandas()
    toxic = labelled[labelled.toxic == 1]
    non_toxic = labelled[labelled.toxic == 0]
    assert (toxic.score.to_numpy()[:, None] > non_toxic.score.to_numpy()).mean() > 0.97
    assert toxic.predicted.mean() > 0.9 and non_toxic.predicted.mean() < 0.01
