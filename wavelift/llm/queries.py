"""Jobs that run each corpus operator with production settings on a folder of Parquet tables.

The jobs return counts and digests instead of text and token ids, so runs are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, lit, sha2, size

from wavelift.llm import sharding
from wavelift.llm.frames import normalise_whitespace, text_or_empty
from wavelift.llm.line_frequency import filter_frequent_lines
from wavelift.llm.minhash import CirculantMinHash, mark_near_duplicates
from wavelift.llm.mixing import cyclic_weights, plan_mix
from wavelift.llm.neighbours import nearest_neighbours
from wavelift.llm.packing import pack_documents
from wavelift.llm.quality_ranker import score_quality, train_ranker
from wavelift.llm.recompression import remove_repeated_words
from wavelift.llm.suffix_dedup import remove_repeated_bytes
from wavelift.llm.token_files import read_token_files, write_token_files
from wavelift.llm.tokens import TOKEN_ID_DTYPE, get_tokenizer_path
from wavelift.session import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
PACKING_TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _texts(spark: SparkSession, folder: str, *extra_cols: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text", *extra_cols)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity of 0.8 on 4-word shingles."""
    marked = mark_near_duplicates(
        _texts(spark, folder), CirculantMinHash(shingle_words=4)
    )
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count words ``taken`` per document with a 150% budget and cyclic source weights 5, 2, 1."""
    docs = _texts(spark, folder, "source")
    plan = plan_mix(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, max_copies=2
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document, and summarise the result."""
    return remove_repeated_bytes(_texts(spark, folder), min_length=50).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a ranker trained without the ``held_out`` third of the labels."""
    docs = _texts(spark, folder)
    labels = read_table(spark, folder, "labels")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    scored = score_quality(docs, train_ranker(docs, labels.filter(~held_out)))
    predicted = col("kept").cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 35-word sequences that occur more than once, and summarise the result."""
    digest = sha2(normalise_whitespace(text_or_empty()), 256).alias("kept_sha256")
    cleaned = remove_repeated_words(_texts(spark, folder), window=35)
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each piece."""
    pieces = pack_documents(
        _texts(spark, folder), get_tokenizer_path(PACKING_TOKENIZER), end_id=0
    )
    digest = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", digest, "doc_tokens", "sequence_id", "offset"
    )


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Remove each source's frequent lines and return per-document metrics and a ``kept`` flag."""
    return filter_frequent_lines(_texts(spark, folder, "source"), host="source").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, folder, "embeddings")
    neighbours = nearest_neighbours(
        vectors, vectors.filter("vec_id % 100 = 0"), count=10
    )
    return neighbours.withColumnRenamed("distance", "score")


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip documents through token files and return their offsets, counts and checksums."""
    corpus_path = new_scratch_path(spark, "tokens")
    write_token_files(
        _texts(spark, folder),
        corpus_path,
        get_tokenizer_path("word_bpe_49k.json"),
        end_id=2,
    )
    token_count = expr(f"octet_length(ids) div {TOKEN_ID_DTYPE.itemsize}").alias(
        "n_tokens"
    )
    digest = crc32("ids").alias("ids_crc32")
    return read_token_files(spark, corpus_path).select(
        "doc_id", "start", token_count, digest
    )


def shard_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, using a slot map saved for this run."""
    docs = _texts(spark, folder)
    maps_path = new_scratch_path(spark, "slot-maps")
    sharding.save_map(spark, maps_path, sharding.plan_shards(docs, shards=40))
    docs = docs.withColumn("text_crc32", crc32(text_or_empty()))
    return sharding.assign_shards(docs, sharding.load_map(spark, maps_path)).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
