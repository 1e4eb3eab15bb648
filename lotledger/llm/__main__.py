"""Run one corpus job from the command line: `python -m lotledger.llm JOB --data-dir IN --output-dir OUT`."""

import argparse
from collections.abc import Sequence

from lotledger.llm import queries
from lotledger.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.url_verdicts,
        queries.page_texts,
        queries.toxicity_scores,
        queries.secret_findings,
        queries.document_fingerprints,
        queries.near_duplicate_groups,
        queries.embedding_duplicates,
        queries.source_mix,
        queries.packed_pieces,
        queries.document_shards,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    jobs_help = "\n".join(f"  {name:24}{job.__doc__}" for name, job in JOBS.items())
    parser = argparse.ArgumentParser(
        prog="lotledger.llm",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument(
        "--data-dir", required=True, help="folder with the corpus tables"
    )
    parser.add_argument(
        "--output-dir", required=True, help="a new folder for the result, as Parquet"
    )
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
