"""Corpus CLI: ``python -m tillwise.llm JOB DATA_DIR [options]`` runs a report or the full pipeline."""

import sys
from collections.abc import Sequence

import corpus_pipeline
from tillwise import cli
from tillwise.llm import queries


def main(argv: Sequence[str] | None = None) -> int:
    jobs = cli.entry_points([queries]) | {"pipeline": corpus_pipeline.run}
    parser, _ = cli.build_job_parser(
        "tillwise.llm", "Prepare a text corpus for training language models.", jobs
    )
    return cli.execute(parser.parse_args(argv))


if __name__ == "__main__":
    sys.exit(main())
