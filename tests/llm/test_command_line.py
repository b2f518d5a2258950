import pyarrow.parquet as pq

from lineweave.llm.__main__ import main
from lineweave.sources.warehouse import Warehouse


def read_job_result(
    spark, job_name: str, input_dir: str, output_dir, *options: str
) -> list:
    main([job_name, input_dir, "--output-dir", str(output_dir), *options])
    return Warehouse(spark, f"{output_dir}/results").table(job_name).read().collect()


def test_formats_and_writes_all_turns(spark, sample_dir, tmp_path):
    rows = read_job_result(spark, "formatted_conversations", sample_dir, tmp_path)
    assert sum(row.n_turns for row in rows) == len(
        pq.read_table(f"{sample_dir}/conversations.parquet")
    )


def test_passes_cli_option_to_job(spark, sample_dir, sample_texts, tmp_path):
    rows = sorted(
        read_job_result(
            spark, "fingerprint_classes", sample_dir, tmp_path, "--radius", "0"
        )
    )
    min_id_by_fingerprint = {}
    assert [row.doc_id for row in rows] == sorted(sample_texts)
    assert all(
        row.class_id == min_id_by_fingerprint.setdefault(row.fingerprint, row.doc_id)
        for row in rows
    )
