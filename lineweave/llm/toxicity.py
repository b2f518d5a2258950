"""Toxicity scoring with a factorization machine over hashed terms.

Each term has a linear weight and a latent factor vector, and each pair of terms in a text contributes
the dot product of their vectors. This captures interactions that a linear model cannot, such as an insult
that is toxic alongside the mention of a group and harmless otherwise. Scores depend only on the text.
"""

import io
import math
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from lineweave.functions import exprs
from lineweave.llm.batches import Batches, flatten_lists, frugal, to_list_array
from lineweave.llm.corpus import sanitize_utf8, materialize, apply_session_defaults
from lineweave.llm.factorization import FactorizationMachine, TrainingConfig
from lineweave.plans.staging import scratch_scope

THRESHOLD = 0.5
SAMPLE_ROWS_PER_LABEL = 15_000
STEM_LETTERS = 4
# Term frequency cap: one occurrence may be noise and several are a signal, but more add no information.
SATURATION = 4


def train(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = SAMPLE_ROWS_PER_LABEL,
    training: TrainingConfig = TrainingConfig(),
) -> FactorizationMachine:
    """Fit a model to ``labels`` (``doc_id``, ``toxic``) using the full texts of a bounded sample of ``docs``.

    At most ``rows_per_label`` documents per label are sampled by id hash, and the model's bias is corrected
    for the downsampling. Training runs in a single task, and only the parameters are collected.

    Null labels and labels with no matching document are ignored. Duplicate ids resolve to the maximum label
    and text, and identical texts are deduplicated per label. With only one class present, every text scores
    the base rate; with no labels at all, every text scores 1/3.
    """
    docs = apply_session_defaults(docs).select("doc_id", "text")
    with scratch_scope(docs.sparkSession):
        valid_labels = (
            labels.where("toxic IS NOT NULL")
            .groupBy("doc_id")
            .agg(*exprs("max(boolean(toxic)) AS toxic"))
        )
        valid_labels = materialize(
            valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        label_counts = dict(valid_labels.groupBy("toxic").count().collect())
        toxic_sample, clean_sample = (
            valid_labels.where(predicate)
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(rows_per_label)
            for predicate in ("toxic", "NOT toxic")
        )
        examples = (
            docs.join(F.broadcast(toxic_sample.union(clean_sample)), "doc_id")
            .groupBy("doc_id", "toxic")
            .agg(*exprs(f"max({sanitize_utf8('text')}) AS text"))
            .select(
                F.xxhash64("text", "toxic").alias("example"),
                "toxic",
                _hashed_terms_udf("text").alias("terms"),
            )
        )
        ((model_bytes,),) = (
            examples.repartition(1)
            .mapInArrow(partial(_fit_model, training), "parameters binary")
            .collect()
        )
    model = FactorizationMachine(**np.load(io.BytesIO(model_bytes)))
    downsampling_factors = {
        label: max(1, label_counts.get(label, 0) / rows_per_label)
        for label in (True, False)
    }
    return replace(
        model,
        bias=model.bias
        + math.log(downsampling_factors[True] / downsampling_factors[False]),
    )


def score(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1 to every row, replacing any existing column of that name.

    Texts are never truncated. Null or empty texts are scored as having no terms.
    """
    return apply_session_defaults(docs).withColumn("score", _score_column(model))


def remove_toxic_documents(
    docs: DataFrame, model: FactorizationMachine, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return apply_session_defaults(docs).where(_score_column(model) < threshold)


def hashed_terms(texts: pa.Array) -> pa.Array:
    """Return the 32-bit hashes of each text's terms: its lowercase words and their prefixes, used as stems.

    A term is listed once per occurrence in the full text, up to ``SATURATION`` times.
    """
    # Most whitespace-delimited tokens are duplicates, so normalize and hash only the distinct ones.
    tokens = pc.ascii_split_whitespace(texts)
    dict_encoded = tokens.flatten().dictionary_encode()
    words = pc.split_pattern_regex(
        pc.utf8_lower(dict_encoded.dictionary), r"[^\pL\pM\pN]+"
    )
    is_word = pc.not_equal(words.flatten(), "")
    token_indices = pc.list_parent_indices(words).filter(is_word).to_numpy()
    words = words.flatten().filter(is_word)
    hashes = np.column_stack(
        [
            _hash_words(words, seed=0),
            _hash_words(pc.utf8_slice_codeunits(words, 0, STEM_LETTERS), seed=1),
        ]
    )
    hashes_by_token = to_list_array(
        hashes.ravel(),
        2 * np.searchsorted(token_indices, np.arange(len(dict_encoded.dictionary) + 1)),
    )

    terms, offsets = flatten_lists(hashes_by_token.take(dict_encoded.indices))
    row_term_keys = np.sort(
        np.repeat(pc.list_parent_indices(tokens).to_numpy(), np.diff(offsets)) << 32
        | terms
    )
    row_term_keys = np.delete(
        row_term_keys,
        np.flatnonzero(row_term_keys[SATURATION:] == row_term_keys[:-SATURATION]),
    )
    return to_list_array(
        row_term_keys.astype(np.int32),
        np.searchsorted(row_term_keys, np.arange(len(texts) + 1) << 32),
    )


_hashed_terms_udf = F.arrow_udf(hashed_terms, ArrayType(IntegerType()))


@frugal
def _fit_model(training: TrainingConfig, batches: Batches) -> Batches:
    features = pa.array([], pa.list_(pa.int32()))
    labels = np.empty(0, bool)
    if sample := list(batches):
        examples = pa.Table.from_batches(sample)
        examples = examples.take(np.unique(examples["example"], return_index=True)[1])
        features = examples["terms"].combine_chunks()
        labels = examples["toxic"].to_numpy()
    parameters = io.BytesIO()
    np.savez(parameters, **vars(FactorizationMachine.fit(features, labels, training)))
    yield pa.record_batch({"parameters": [parameters.getvalue()]})


def _score_column(model: FactorizationMachine) -> Column:
    @F.arrow_udf(DoubleType())
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(hashed_terms(texts)))

    return predict_toxicity(F.expr(sanitize_utf8("text")))


def _hash_words(words: pa.StringArray, seed: int) -> np.ndarray:
    dict_encoded = words.cast(pa.binary()).dictionary_encode()
    hashes = [
        xxhash.xxh32_intdigest(word, seed)
        for word in dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    ]
    return np.array(hashes, np.uint32)[dict_encoded.indices.to_numpy()]
