"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input directory. All stages
except the last preserve the input schema. See each stage's operator for how it handles nulls,
duplicate rows, empty tables and extra columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wavelift.llm.frames import materialise
from wavelift.llm.minhash import CirculantMinHash, drop_near_duplicates
from wavelift.llm.mixing import cyclic_weights, mix_sources
from wavelift.llm.packing import pack_documents
from wavelift.llm.quality_ranker import drop_low_quality, train_ranker
from wavelift.llm.queries import (
    MIX_BUDGET,
    PACKING_TOKENIZER,
    SOURCE_WEIGHTS,
    read_table,
)
from wavelift.llm.recompression import strip_repeated_words
from wavelift.llm.tokens import get_tokenizer_path
from wavelift.session import delete_materialized


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a ranker trained on the labels in ``sf_dir``.

    All documents are kept unless there are both positive and negative labelled examples.
    """
    return drop_low_quality(
        docs, train_ranker(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id per cluster and all texts with no words."""
    return drop_near_duplicates(docs, CirculantMinHash(shingle_words=5, threshold=0.8))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated passage of 35 or more words and recompute ``n_chars`` if present.

    Documents that lose all their words are dropped. Documents with nothing removed, including those
    with null text, keep their text unchanged.
    """
    deduped_df = strip_repeated_words(docs, window=35)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to cyclic weights 5, 2, 1, ...; a row appears at most twice, with the same id."""
    return mix_sources(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, max_copies=2
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning each chunk's token ids and position."""
    return pack_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER), end_id=0, sequence_length=1024
    )


STAGES = [
    ("quality_classifier", keep_good),
    ("minhash_near_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output as Parquet."""
    docs = source_df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_df = docs
        docs = materialise(stage(spark, docs, sf_dir))
        if previous_df is not source_df:
            delete_materialized(previous_df)
    return docs
