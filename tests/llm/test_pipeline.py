import pyarrow as pa
import pytest

import corpus_pipeline
from lineweave.llm.batches import rebatch_by_key
from lineweave.llm.corpus import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    pack_ids,
    documents,
    prose,
    perturb_text,
    texts_by_id,
)

SHARED_PASSAGE = prose(-10, 60)

# The insults and their labels are synthetic test data.
LABELLED_DOCS = [
    (doc_id, prose(doc_id + 100, 30) + " vile" * (doc_id % 4 == 0))
    for doc_id in range(400)
]
SEEDED_DOCS = [
    (1000, prose(1000, 200)),
    (1001, prose(1000, 200)),
    (1002, perturb_text(prose(1000, 200), 0, 2)),
    (1003, f"{prose(1003, 90)} [{SHARED_PASSAGE}]"),
    (1004, f"{prose(1004, 90)} ({SHARED_PASSAGE})"),
    (1005, f"{prose(1005, 200)} vile"),
    (1006, prose(1005, 200)),
]


@pytest.fixture
def folder_of(spark, tmp_path):
    def write_corpus(rows: list[tuple]) -> str:
        docs = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
        docs.write.parquet(str(tmp_path / "documents.parquet"))
        labels = docs.where("doc_id BETWEEN 0 AND 399").selectExpr(
            "doc_id", "int(doc_id % 4 = 0) AS toxic"
        )
        labels.write.parquet(str(tmp_path / "labels.parquet"))
        return str(tmp_path)

    return write_corpus


def test_each_stage_consumes_previous_stage_output(spark, folder_of, ids_of):
    input_dir = folder_of(EDGE_CASE_ROWS + LABELLED_DOCS + SEEDED_DOCS)
    results = [spark.read.parquet(f"{input_dir}/documents.parquet")]
    for _, run_stage in corpus_pipeline.STAGES:
        results.append(materialize(run_stage(spark, results[-1], input_dir)))
    docs, non_toxic, deduped, span_deduped, packed = results
    assert non_toxic.dtypes == deduped.dtypes == span_deduped.dtypes == docs.dtypes

    texts = texts_by_id(EDGE_CASE_ROWS + LABELLED_DOCS + SEEDED_DOCS)
    assert texts.keys() - {row.doc_id for row in non_toxic.collect()} == {
        *range(0, 400, 4),
        1005,
    }
    expected = {
        doc_id: text
        for doc_id, text in texts.items()
        if "vile" not in text and doc_id not in (1001, 1002)
    }
    assert sorted((row.doc_id, row.text or "") for row in deduped.collect()) == list(
        expected.items()
    )
    expected[1004] = expected[1004].replace(SHARED_PASSAGE, "")
    actual = sorted(
        (row.doc_id, row.text or "", row.n_chars or 0, row.spans)
        for row in span_deduped.collect()
    )
    assert actual == [
        (doc_id, text, len(text), "extra") for doc_id, text in expected.items()
    ]
    ids = b"".join(row.ids for row in sorted(packed.collect()))
    assert ids == b"".join(pack_ids([*ids_of(text), 2]) for text in expected.values())


def test_pipeline_handles_empty_corpus(spark, folder_of):
    assert corpus_pipeline.run(spark, folder_of([])).collect() == []


def test_rebatch_keeps_each_key_in_one_batch():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [2], [], [2], [3], [3, 4, 5])
    ]
    assert [
        batch["key"].tolist() for batch in rebatch_by_key(iter(batches), "key")
    ] == [[1], [2, 2, 2], [3, 3, 4], [5]]
