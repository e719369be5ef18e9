"""CLI for the corpus jobs: ``python -m tiffin.llm <job> --data-dir <folder>``."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from tiffin.jobs import parse_options, summary
from tiffin.llm.jobs import JOBS
from tiffin.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs = {job.__name__: job for job in JOBS}
    parser = ArgumentParser(
        prog="tiffin.llm", description="Run one corpus job on a data folder."
    )
    job_help = " ".join(f"{name}: {summary(job)}" for name, job in jobs.items())
    parser.add_argument("job", choices=jobs, metavar="job", help=job_help)
    parser.add_argument(
        "--data-dir", required=True, help="folder with the tables as <name>.parquet"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the job",
    )
    parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, print the first rows",
    )
    args = parser.parse_args(argv)
    try:
        options = parse_options(jobs[args.job], args.set)
    except ValueError as error:
        parser.error(str(error))

    result_df = jobs[args.job](
        build_session(f"tiffin {args.job}"), args.data_dir, **options
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
