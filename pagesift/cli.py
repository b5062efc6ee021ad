"""The search job's entry point: optionally rebuild the stored corpus from dumps, then search it."""

import argparse
import logging
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pagesift.indexing.corpus_store import CorpusStore
from pagesift.sources.dump_folders import read_dump_folder

_log = logging.getLogger(__name__)

# Maps each value of the corpus option to its dump folder under the root.
CORPUS_FOLDERS = {None: "input", 2: "input2", 3: "input3"}


def run(
    spark: SparkSession,
    root: str,
    corpus: int | None = None,
    preprocess: bool = False,
    partitions: int | None = 6,
    query: str = "",
) -> DataFrame:
    """Search the corpus stored under ``<root>/output``, write the results there and return the top ten hits.

    With ``preprocess``, first rebuild it with the given number of ``partitions`` from the JSON dumps in
    ``<root>/input``, or in ``input2`` or ``input3`` for ``corpus`` 2 or 3. Otherwise no dump is read.
    ``partitions=None`` skips repartitioning, which avoids shuffling the full text.
    """
    if corpus not in CORPUS_FOLDERS:
        raise ValueError(
            f"The corpus must be 2 or 3, or be left out for the default one, got {corpus!r}"
        )
    if not isinstance(preprocess, bool):
        raise ValueError(
            f"The preprocess flag must be True or False, got {preprocess!r}"
        )
    if partitions is not None and (type(partitions) is not int or partitions < 1):
        raise ValueError(
            f"The partition count must be an integer of at least 1, got {partitions!r}"
        )

    store = CorpusStore(spark, root)
    if preprocess:
        store.build(
            read_dump_folder(spark, root.rstrip("/"), CORPUS_FOLDERS[corpus]),
            partitions,
        )
    return store.search(query)


def _parse_partition_count(argument: str) -> int | None:
    return None if argument == "auto" else int(argument)


def parse_options(argv: Sequence[str] | None = None) -> dict:
    """Parse a command line such as ``-f=/wiki -p=true -q="stone bridge"`` into keyword arguments for ``run``."""
    parser = argparse.ArgumentParser(
        prog="pagesift", description=__doc__, allow_abbrev=False
    )
    parser.add_argument(
        "-f",
        "--root",
        required=True,
        help="folder that holds the dumps and receives output/",
    )
    parser.add_argument(
        "-i",
        "--corpus",
        type=int,
        choices=(2, 3),
        help="read input2 or input3 instead of input",
    )
    parser.add_argument(
        "-p",
        "--preprocess",
        choices=("true", "false"),
        default="false",
        help="rebuild the corpus",
    )
    parser.add_argument(
        "-c",
        "--partitions",
        type=_parse_partition_count,
        default=6,
        help="tasks of a rebuild, or auto",
    )
    parser.add_argument("-q", "--query", default="", help="the words to search for")
    options = parser.parse_args(argv)
    if options.partitions is not None and options.partitions < 1:
        parser.error("the partition count must be at least 1")
    return vars(options) | {"preprocess": options.preprocess == "true"}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job in the session configured by ``spark-submit`` and print the hits."""
    options = parse_options(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("pagesift").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("pagesift").getOrCreate()
    start_time = time.perf_counter()
    for hit in run(spark, **options).orderBy("rank").collect():
        print(f"{hit.rank}\t{hit.id}\t{hit.score:.6f}")
    _log.info("Finished in %.1f s", time.perf_counter() - start_time)
