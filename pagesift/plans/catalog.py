"""Job registry and the command-line entry point for running a job by name."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pagesift.plans import (
    estimates,
    graph,
    indexes,
    ingestion,
    models,
    quality,
    search,
    single_query,
    statistics,
    streams,
    usage,
)
from pagesift.sources.tables import write_table

AREAS = (
    ingestion,
    single_query,
    statistics,
    indexes,
    search,
    quality,
    usage,
    graph,
    streams,
    estimates,
    models,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in AREAS
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job in the session configured by ``spark-submit``, and write or show its result."""
    parser = argparse.ArgumentParser(
        prog="pagesift-job",
        description="Run a job on a folder of Parquet tables.",
        epilog="jobs:\n"
        + "\n".join(f"  {name:26}{inspect.getdoc(job)}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data_dir", help="folder with the input tables")
    parser.add_argument(
        "--result",
        help="replace this Parquet table by the result, instead of showing its first rows",
    )
    parser.add_argument(
        "--output", help="where a job that stores tables or a model keeps them"
    )
    parser.add_argument(
        "--query", help="the words to search for, for a job that answers one query"
    )
    args = parser.parse_args(argv)

    job = JOBS[args.job]
    job_kwargs = {
        name: value
        for name in ("output", "query")
        if (value := getattr(args, name)) is not None
    }
    for name in job_kwargs.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no --{name}")
    result = job(
        SparkSession.builder.appName(f"pagesift {args.job}").getOrCreate(),
        args.data_dir,
        **job_kwargs,
    )
    if args.result:
        write_table(result, args.result)
    else:
        result.show()
