"""Apply one corpus operator to a Parquet table, and write its result as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame

from daybook.llm.decontamination import drop_contaminated
from daybook.llm.embeddings import cluster_embeddings
from daybook.llm.licences import read_licence_folder, scan_licences
from daybook.llm.pii import detect_pii
from daybook.llm.simhash import drop_near_duplicates
from daybook.llm.style_tree import extract_main_text
from daybook.llm.substrings import remove_repeated_passages
from daybook.llm.toxicity import THRESHOLD, train_toxicity_model
from daybook.session import session_builder


def extract(pages: DataFrame) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(pages)


def licences(docs: DataFrame, catalogue: str = "") -> DataFrame:
    """Detect the licences in each document. A catalogue is a directory of files named IDENTIFIER.txt."""
    return scan_licences(
        docs, read_licence_folder(docs.sparkSession, catalogue) if catalogue else None
    )


def mask(docs: DataFrame) -> DataFrame:
    """Detect PII in each document and return the masked text."""
    return detect_pii(docs)


def drop_toxic(docs: DataFrame, labels: str, threshold: float = THRESHOLD) -> DataFrame:
    """Train a toxicity model on a Parquet table of labels and keep documents scoring below the threshold."""
    return train_toxicity_model(
        docs, docs.sparkSession.read.parquet(labels)
    ).drop_toxic(docs, threshold)


def drop_copies(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words, radius)


def drop_leaks(docs: DataFrame, benchmark: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark Parquet table."""
    return drop_contaminated(docs, docs.sparkSession.read.parquet(benchmark))


def cut_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove duplicated word sequences that are at least as long as the window."""
    return remove_repeated_passages(docs, window)


def group_vectors(embeddings: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Cluster embeddings whose cosine similarity is at least the threshold."""
    return cluster_embeddings(embeddings, threshold)


COMMANDS = (
    extract,
    licences,
    mask,
    drop_toxic,
    drop_copies,
    drop_leaks,
    cut_repeats,
    group_vectors,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Fails if the output directory already exists."""
    options = vars(_build_parser().parse_args(argv))
    command, input_path, output_path = (
        options.pop(name) for name in ("command", "input", "output")
    )
    spark = session_builder("corpus").getOrCreate()
    command(spark.read.parquet(input_path), **options).write.parquet(output_path)


def _build_parser() -> ArgumentParser:
    """Build the parser. Command parameters after the DataFrame become options, required if they lack a default."""
    parser = ArgumentParser(prog="python -m daybook.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        subparser.add_argument("input", help="a Parquet table")
        subparser.add_argument("output", help="a new folder for the result")
        for param in list(inspect.signature(command).parameters.values())[1:]:
            kwargs = (
                {"required": True}
                if param.default is param.empty
                else {"default": param.default}
            )
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}", type=param.annotation, **kwargs
            )
    return parser
