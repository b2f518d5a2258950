"""Job entry points that run the operators on a directory of Parquet tables and report the results.

``tokenizer`` is the path to a byte-level BPE file; see ``Vocabulary.load`` for its default.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lineweave.llm import (
    bpe,
    chat,
    html_extraction,
    minhash,
    neighbours,
    packing,
    repeats,
    simhash,
    toxicity,
)
from lineweave.llm.corpus import materialize
from lineweave.llm.factorization import FactorizationMachine
from lineweave.llm.token_store import TokenStore
from lineweave.llm.vocabulary import Vocabulary, id_bytes
from lineweave.plans.staging import new_scratch_path

END_ID = 2
SEQUENCE_TOKENS = 1024

# Deterministic 20% holdout split. These documents' labels are never used for training.
HELD_OUT = "crc32(string(doc_id)) % 5 = 0"


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read the file or directory ``<table_name>.parquet`` from ``input_dir``."""
    return spark.read.parquet(f"{input_dir}/{table_name}.parquet")


def bpe_round_trip(
    spark: SparkSession, input_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    vocabulary = Vocabulary.load(tokenizer)
    encoded = bpe.encode(read_table(spark, input_dir, "documents"), vocabulary)
    token_digests = encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(id_bytes("ids"), 256).alias("ids_sha256"),
    )
    text_digests = bpe.decode(encoded, vocabulary).selectExpr(
        "doc_id", "sha2(text, 256) AS decoded_sha256"
    )
    return token_digests.join(text_digests.hint("merge"), "doc_id")


def train_toxicity_model(spark: SparkSession, input_dir: str) -> FactorizationMachine:
    """Train the toxicity model on the labelled documents outside the holdout set."""
    train_labels = read_table(spark, input_dir, "labels").where(f"NOT {HELD_OUT}")
    return toxicity.train(read_table(spark, input_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document for toxicity and flag the holdout set for unbiased evaluation."""
    scored = toxicity.score(
        read_table(spark, input_dir, "documents"),
        train_toxicity_model(spark, input_dir),
    )
    return scored.selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "score",
        f"int(score >= {toxicity.THRESHOLD}) AS predicted",
    )


def main_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    extracted = html_extraction.extract_main_text(read_table(spark, input_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(char_length(text)) AS n_chars", "by_consensus"
    )


def nearest_vectors(
    spark: SparkSession, input_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Search all embeddings for the ``k`` nearest neighbours of each one whose id is divisible by ``query_every``."""
    vectors = read_table(spark, input_dir, "embeddings")
    return neighbours.search(vectors, vectors.where(f"vec_id % {query_every} = 0"), k)


def packed_pieces(
    spark: SparkSession, input_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences, returning each piece's position and token id checksum."""
    docs = read_table(spark, input_dir, "documents")
    pieces = packing.split_into_pieces(
        docs, Vocabulary.load(tokenizer), SEQUENCE_TOKENS, END_ID
    )
    return packing.pack_pieces(
        pieces.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"), SEQUENCE_TOKENS
    )


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a digest of the retained bytes."""
    return repeats.get_retained_bytes(
        read_table(spark, input_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def token_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read them back and return each document's offset and checksum."""
    store = TokenStore(spark, output_dir or new_scratch_path(spark))
    store.write(
        read_table(spark, input_dir, "documents"), Vocabulary.load(tokenizer), END_ID
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", F.crc32(id_bytes("ids")).alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep per cluster."""
    return minhash.find_near_duplicates(read_table(spark, input_dir, "documents"))


def fingerprint_classes(
    spark: SparkSession, input_dir: str, radius: int = simhash.RADIUS
) -> DataFrame:
    """Compute each document's SimHash fingerprint and cluster by linking pairs within Hamming distance ``radius``."""
    return simhash.cluster_fingerprints(
        materialize(
            simhash.compute_fingerprints(read_table(spark, input_dir, "documents"))
        ),
        radius,
    )


def formatted_conversations(
    spark: SparkSession, input_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Format each conversation as templated text with a loss mask, using ``parts`` if present, otherwise ``text``."""
    turns = read_table(spark, input_dir, "conversations")
    has_parts = dict(turns.dtypes).get("parts", "").startswith("array<struct")
    turns = turns if has_parts else chat.with_text_parts(turns)
    return chat.join_turns(chat.format_turns(turns, Vocabulary.load(tokenizer)))
