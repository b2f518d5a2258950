from itertools import accumulate, chain
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from lineweave.llm import jobs
from lineweave.llm.token_store import StorageLayout, TokenStore
from tests.llm.corpora import EDGE_CASE_ROWS, pack_ids, documents, prose, texts_by_id

ROWS = EDGE_CASE_ROWS + [(7 * i % 1000, prose(i, 120)) for i in range(600)]


@pytest.mark.parametrize(
    "encoding, in_parquet",
    [("dictionary", "DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_store_writes_all_tokens_in_order_and_supports_range_reads(
    spark, vocabulary, ids_of, tmp_path, encoding, in_parquet
):
    store = TokenStore(spark, str(tmp_path))
    layout = StorageLayout(
        encoding, shards=3, row_group_bytes=50_000, page_bytes=4000, page_documents=8
    )
    store.write(documents(spark, ROWS), vocabulary, 2, layout)

    tokens_by_doc = {
        doc_id: [*ids_of(text), 2] for doc_id, text in texts_by_id(ROWS).items()
    }
    offsets = accumulate(map(len, tokens_by_doc.values()), initial=0)
    expected = [
        (doc_id, start, len(ids), ids)
        for (doc_id, ids), start in zip(tokens_by_doc.items(), offsets)
    ]
    assert sorted(store.documents().collect()) == expected
    assert store.documents().where("doc_id = 14").collect() == [
        row for row in expected if row[0] == 14
    ]

    corpus = list(chain(*tokens_by_doc.values()))
    for start, end in [
        (0, 1),
        (1000, 200_000),
        (5, 5),
        (len(corpus) - 3, len(corpus) + 9),
    ]:
        chunks = sorted(store.token_range(start, end).collect())
        assert list(chain(*(chunk.ids for chunk in chunks))) == corpus[start:end]

    files = [pq.ParquetFile(path) for path in sorted(tmp_path.glob("tokens/*.parquet"))]
    assert [
        doc_id
        for file in files
        for doc_id in file.read(["doc_id"])["doc_id"].to_pylist()
    ] == list(tokens_by_doc)
    assert len(files) == 3 and all(file.num_row_groups > 1 for file in files)
    first_group = files[0].metadata.row_group(0)
    assert (
        first_group.column(0).has_column_index
        and first_group.column(4).has_offset_index
    )
    assert in_parquet in " ".join(first_group.column(4).encodings)


def test_empty_store_is_readable_prunes_ids_and_rejects_overwrite(
    spark, vocabulary, tmp_path, capsys
):
    store = TokenStore(spark, str(tmp_path))
    store.write(documents(spark, []), vocabulary, 2)
    assert store.documents().collect() == store.token_range(0, 10).collect() == []
    store.documents().drop("ids").explain("formatted")
    assert "ids:array" not in capsys.readouterr().out
    with pytest.raises(AnalysisException, match="already exists"):
        store.write(documents(spark, []), vocabulary, 2)


def test_token_files_job_reports_offsets_lengths_and_checksums(
    spark, sample_dir, sample_texts, ids_of
):
    tokens_by_doc = {
        doc_id: [*ids_of(text), 2] for doc_id, text in sorted(sample_texts.items())
    }
    offsets = accumulate(map(len, tokens_by_doc.values()), initial=0)
    expected = [
        (doc_id, start, len(ids), crc32(pack_ids(ids)))
        for (doc_id, ids), start in zip(tokens_by_doc.items(), offsets)
    ]
    assert sorted(jobs.token_files(spark, sample_dir).collect()) == expected
