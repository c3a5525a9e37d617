"""Command-line interface: ``python -m wavelift.llm <command> --input DIR --output DIR``.

Each command reads a Parquet table, applies an operator and writes the result to a new folder. Any
parameters after the input and output are exposed as command-line options.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame

from wavelift.llm import sharding
from wavelift.llm.line_frequency import filter_frequent_lines
from wavelift.llm.minhash import CirculantMinHash, drop_near_duplicates
from wavelift.llm.mixing import mix_sources
from wavelift.llm.neighbours import nearest_neighbours
from wavelift.llm.packing import assemble_sequences, pack_documents
from wavelift.llm.quality_ranker import drop_low_quality, train_ranker
from wavelift.llm.recompression import strip_repeated_words
from wavelift.llm.suffix_dedup import remove_repeated_bytes
from wavelift.llm.token_files import write_token_files
from wavelift.session import build_session


def keep_good(docs: DataFrame, output: str, labels: str) -> None:
    """Drop low-quality documents using a ranker trained on a table of doc_id and quality."""
    ranker = train_ranker(docs, docs.sparkSession.read.parquet(labels))
    drop_low_quality(docs, ranker).write.parquet(output)


def strip_lines(docs: DataFrame, output: str, host: str = "source") -> None:
    """Strip each host's frequent lines; drop short, repetitive and boilerplate-heavy documents."""
    filter_frequent_lines(docs, host).filter("kept").write.parquet(output)


def drop_copies(
    docs: DataFrame, output: str, shingle_words: int = 5, threshold: float = 0.8
) -> None:
    """Deduplicate with MinHash, keeping one document per cluster of near-duplicates."""
    drop_near_duplicates(
        docs, CirculantMinHash(shingle_words, threshold)
    ).write.parquet(output)


def cut_bytes(docs: DataFrame, output: str, min_length: int = 50) -> None:
    """Remove long byte sequences that also occur in a document with a lower id."""
    remove_repeated_bytes(docs, min_length).write.parquet(output)


def cut_passages(docs: DataFrame, output: str, window: int = 35) -> None:
    """Remove long word sequences that occur more than once."""
    strip_repeated_words(docs, window).write.parquet(output)


def mix(
    docs: DataFrame, output: str, weights: str, budget: float = 1.0, max_copies: int = 2
) -> None:
    """Sample documents to match the mixture given by a table of source and weight."""
    weights_df = docs.sparkSession.read.parquet(weights)
    mix_sources(docs, weights_df, budget, max_copies).write.parquet(output)


def pack(
    docs: DataFrame, output: str, tokenizer: str, end_id: int, length: int = 1024
) -> None:
    """Pack token ids into training sequences, padded with the end token id."""
    segments_df = pack_documents(docs, tokenizer, end_id, length)
    assemble_sequences(segments_df, end_id, length).write.parquet(output)


def write_tokens(docs: DataFrame, output: str, tokenizer: str, end_id: int) -> None:
    """Write all token ids as compressed files with an index."""
    write_token_files(docs, output, tokenizer, end_id)


def shard(docs: DataFrame, output: str, maps: str, shards: int) -> None:
    """Write shards balanced by byte size and save a new slot map version in the maps folder."""
    try:
        latest_map = sharding.load_map(docs.sparkSession, maps)
    except FileNotFoundError:
        slot_map = sharding.plan_shards(docs, shards)
    else:
        slot_map = sharding.rebalance(docs, latest_map, shards)
    sharding.write_shards(docs, slot_map, output)
    sharding.save_map(docs.sparkSession, maps, slot_map)


def search(vectors: DataFrame, output: str, queries: str, count: int = 10) -> None:
    """Find the nearest neighbours of each vector in a table of queries."""
    queries_df = vectors.sparkSession.read.parquet(queries)
    nearest_neighbours(vectors, queries_df, count).write.parquet(output)


COMMANDS = (
    keep_good,
    strip_lines,
    drop_copies,
    cut_bytes,
    cut_passages,
    mix,
    pack,
    write_tokens,
    shard,
    search,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    spark = build_session(options.pop("master"))
    command(spark.read.parquet(options.pop("input")), **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wavelift.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        help_text = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__, help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--input", required=True, metavar="DIR", help="a Parquet table"
        )
        subparser.add_argument(
            "--output", required=True, metavar="DIR", help="a new folder"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        for parameter in list(
            inspect.signature(command, eval_str=True).parameters.values()
        )[2:]:
            required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=parameter.annotation,
                required=required,
                default=parameter.default,
                help=None if required else f"default: {parameter.default}",
            )
    return parser
