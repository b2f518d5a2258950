"""Small synthetic corpora for tests."""

import random
import struct

from pyspark.sql import DataFrame, SparkSession

# Column names the operators use internally that may also appear in the input.
CONFLICTING_COLUMN_NAMES = "ids word position score start length label spans row data kept shard bucket fingerprint _data".split()

_SYLLABLES = "ka lo mi ne pu ra si to vü ße é ño".split()


def prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def perturb_text(text: str, seed: int, n_changes: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"new{rng.random()}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (-7, "Ünïcödé 漢字。 😀 it's  two spaces\t\n    x<|endoftext|> \x00 end. "),
    (-6, None),
    (-5, ""),
    (-4, " \n\t"),
    (-3, prose(9003, 40)),
    (-3, prose(9003, 40)),
    (-2, "a smaller text"),
    (-2, "the greater text"),
    (-2, None),
    (None, prose(9003, 40)),
    (1 << 40, prose(9001, 60_000)),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return docs.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def texts_by_id(rows: list[tuple]) -> dict[int, str]:
    """Return texts sorted by ID, deduplicated as in the operators: drop null IDs and keep the max text per ID."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def find_min_reachable_ids(
    ids: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    labels = {node_id: node_id for node_id in ids}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
