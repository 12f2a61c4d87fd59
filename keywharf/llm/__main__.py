"""Apply a training-data operator to a folder of tables and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from keywharf.llm import queries
from keywharf.session import build_session

JOBS = (
    queries.rule_verdicts,
    queries.quality_selection,
    queries.predicted_languages,
    queries.near_duplicate_groups,
    queries.repeated_passages,
    queries.benchmark_contamination,
    queries.language_model_scores,
    queries.document_tokens,
    queries.packed_pieces,
    queries.chat_transcripts,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="keywharf.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds each table as <name>.parquet"
        )
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    options.job(build_session(), options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
