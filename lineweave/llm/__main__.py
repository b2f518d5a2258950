"""The command line: ``python -m lineweave.llm JOB INPUT_DIR [--output-dir DIR]``."""

from collections.abc import Sequence

from lineweave.commands import CommandLine
from lineweave.llm import jobs

JOBS = (
    jobs.main_texts,
    jobs.toxicity_scores,
    jobs.near_duplicate_groups,
    jobs.fingerprint_classes,
    jobs.repeated_passages,
    jobs.nearest_vectors,
    jobs.formatted_conversations,
    jobs.bpe_round_trip,
    jobs.packed_pieces,
    jobs.token_files,
)


def main(argv: Sequence[str] | None = None) -> None:
    CommandLine(
        "lineweave.llm", "Jobs that prepare training data for language models.", JOBS
    ).run(argv)


if __name__ == "__main__":
    main()
