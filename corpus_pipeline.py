"""Build training sequences from raw documents: filter toxic text, deduplicate, remove repeated spans, and pack.

Each stage takes a SparkSession, the previous stage's output, and the input directory. Every stage
except the last preserves the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineweave.llm import jobs, minhash, packing, repeats, toxicity
from lineweave.llm.corpus import materialize
from lineweave.llm.vocabulary import Vocabulary
from lineweave.plans.staging import release_tables, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a text-only classifier trained on the labels in ``sf_dir``."""
    return toxicity.remove_toxic_documents(
        docs, jobs.train_toxicity_model(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Documents with no words are always kept."""
    return minhash.remove_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated spans after their first occurrence. Documents are kept even if they become empty."""
    return repeats.remove_repeated_spans(docs).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of token IDs and pack them into sequences. Null text is treated as empty."""
    chunks = packing.split_into_pieces(
        docs, Vocabulary.load(), jobs.SEQUENCE_TOKENS, jobs.END_ID
    )
    return packing.pack_pieces(chunks, jobs.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        with scratch_scope(spark) as retain:
            result = retain(materialize(stage_fn(spark, docs, sf_dir)))
        release_tables(docs)
        docs = result
    return docs
