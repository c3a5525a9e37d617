"""Removes lines that are frequent within a host, and flags documents with too little text left.

Uses only built-in Spark functions. Line counting shuffles only line hashes, which are partially
aggregated before the shuffle. Each text's lines are then matched against the frequent lines with a
skew-tolerant join and regrouped by text. As a result, neither a large host nor a very common line
overloads a single task, and array sizes are bounded by the length of one text. The texts themselves
are shuffled at most once, and only if the cleaned ``text`` column is read.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    call_function,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    get,
    inline,
    least,
    length,
    lit,
    log2,
    lower,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from wavelift.functions.logic import is_true
from wavelift.llm.frames import (
    WORD_PATTERN,
    to_internal_columns,
    normalise_whitespace,
    materialise,
    text_or_empty,
    restore_columns,
)
from wavelift.operators.joins import semi_join, skew_join
from wavelift.session import delete_materialized

_SYMBOL_PATTERN = "[#*$%&|<>]"
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_REMOVAL_COUNT_COLUMNS = ("n_removed_lines", "n_removed_words")
_TEXT_KEY = ("host", "digest")


@dataclass(frozen=True)
class LineFilterRules:
    """Thresholds for the frequent-line filter.

    Attributes:
        max_documents: A line is kept if it occurs in at most this many of the host's documents.
            Identical texts count as one document.
        max_share: A line is also kept if it occurs in at most this fraction of the host's
            documents. The default exempts no lines.
        min_words: Minimum word count of a document, both before and after line removal.
        min_kept_percent: Minimum percentage of a document's words that must remain.
        repeat_window: Length, in words, of the n-grams checked for repetition within a text.
        max_repeat_percent: Maximum percentage of a text's words covered by repeated n-grams.
        min_line_length: Lines with fewer characters after normalisation are kept regardless of
            frequency. The default exempts only lines with no words.
    """

    max_documents: int = 5
    max_share: float = 0.0
    min_words: int = 10
    min_kept_percent: int = 30
    repeat_window: int = 5
    max_repeat_percent: int = 20
    min_line_length: int = 1

    def __post_init__(self) -> None:
        if not 0 <= self.max_share <= 1:
            raise ValueError(f"max_share must lie in [0, 1], not {self.max_share}")
        if self.min_line_length < 1:
            raise ValueError(
                f"min_line_length must be at least 1, not {self.min_line_length}"
            )


def filter_frequent_lines(
    docs: DataFrame, host: Column | str = "source", rules: LineFilterRules | None = None
) -> DataFrame:
    """Remove each host's frequent lines from ``text`` and flag passing documents as ``kept``.

    Lines are compared after lowercasing, collapsing whitespace and replacing every number with 0.
    Lines with no words are always kept. Returns one row per input row, so empty input gives empty
    output. Texts are never truncated. A null text stays null and, like an empty text, has no words
    and fails the checks. A null host is treated as its own host. Ids are ignored; duplicate rows
    are counted once and get the same result.

    Args:
        docs: The input documents.
        host: The host column, or an expression such as ``try_parse_url(url, 'HOST')``.
        rules: The filter thresholds.

    Returns:
        ``docs`` with the cleaned ``text``, plus columns computed from the original text:
        ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that contain a word and
        duplicate an earlier line), ``n_repeat_words``, ``base_failed`` (too short or too
        repetitive), ``n_removed_lines``, ``n_removed_words`` and ``kept`` (passed the base checks
        and has enough words left).
    """
    rules = rules or LineFilterRules()
    host = col(host) if isinstance(host, str) else host
    digest = unhex(substring(sha2(text_or_empty(), 256), 1, 32))
    rows = to_internal_columns(docs, host=struct(host.alias("name"))).withColumn(
        "digest", digest
    )
    removals = _find_lines_to_remove(rows, rules)
    # Compute metrics before the join, so no text is shuffled if the caller reads only the metrics.
    rows = rows.select(
        "*", _unnest(_compute_text_metrics(text_or_empty(), rules.repeat_window))
    )
    rows = skew_join(rows, removals, _TEXT_KEY, "left").fillna(
        0, _REMOVAL_COUNT_COLUMNS
    )

    n_words = col("n_words")
    n_kept = col("n_words") - col("n_removed_words")
    repetitive = col("n_repeat_words") * 100 > n_words * rules.max_repeat_percent
    failed = (n_words < rules.min_words) | repetitive
    too_few_kept = (n_kept < rules.min_words) | (
        n_kept * 100 < n_words * rules.min_kept_percent
    )
    text = _remove_lines(col("text"), col("places"))
    rows = rows.withColumns(
        {"text": text, "base_failed": failed, "kept": ~failed & ~too_few_kept}
    )
    return restore_columns(
        rows, docs, *_METRIC_COLUMNS, "base_failed", *_REMOVAL_COUNT_COLUMNS, "kept"
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, avoiding per-element re-evaluation inside lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def _unnest(struct_col: Column) -> Column:
    """Expand a struct into columns, evaluating it once regardless of downstream filters."""
    return inline(array(struct_col))


def _fingerprint_line(line: Column, min_length: int) -> Column:
    """Return a struct of the normalised line's hash and word count, or null if it is too short."""

    def build_fingerprint(normalised: Column) -> Column:
        spaces = octet_length(normalised) - octet_length(replace(normalised, lit(" ")))
        fingerprint = struct(
            xxhash64(normalised).alias("key"), (spaces + 1).alias("words")
        )
        return when(length(normalised) >= min_length, fingerprint)

    return _let(
        normalise_whitespace(regexp_replace(lower(line), "[0-9]+", "0")),
        build_fingerprint,
    )


def _find_lines_to_remove(rows: DataFrame, rules: LineFilterRules) -> DataFrame:
    """Return sorted line positions (``places``) and removal counts per affected (host, text)."""
    fingerprints = transform(
        split(text_or_empty(), "\n"),
        lambda line: _fingerprint_line(line, rules.min_line_length),
    )
    texts = materialise(
        rows.select(*_TEXT_KEY, fingerprints.alias("lines")).dropDuplicates(
            [*_TEXT_KEY]
        )
    )
    frequent = materialise(_find_frequent_lines(texts, rules))
    lines = texts.select(*_TEXT_KEY, posexplode("lines").alias("place", "line"))
    to_remove = semi_join(
        lines.select(*_TEXT_KEY, "place", "line.*"), frequent, ["host", "key"]
    )
    removals = materialise(
        to_remove.groupBy(*_TEXT_KEY).agg(
            sort_array(collect_list("place")).alias("places"),
            count("*").alias("n_removed_lines"),
            F.sum("words").alias("n_removed_words"),
        )
    )
    delete_materialized(texts)
    delete_materialized(frequent)
    return removals


def _find_frequent_lines(texts: DataFrame, rules: LineFilterRules) -> DataFrame:
    """Return the ``host`` and ``key`` of lines found in too many of a host's distinct texts."""
    keys = texts.select("host", explode(array_distinct("lines.key")).alias("key"))
    counts = keys.filter("key IS NOT NULL").groupBy("host", "key").count()
    frequent = counts.filter(col("count") > rules.max_documents)
    if rules.max_share:
        host_counts = texts.groupBy("host").agg(count("*").alias("documents"))
        frequent = skew_join(frequent, host_counts, "host")
        frequent = frequent.filter(col("count") > col("documents") * rules.max_share)
    return frequent.select("host", "key")


def _sorted_array_contains(key: Column, sorted_array: Column) -> Column:
    """Check whether a sorted array contains ``key`` by binary search. False for a null array."""

    def search_step(index: Column, bit: Column) -> Column:
        next_index = index + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, next_index) <= key, next_index).otherwise(index)

    bits = sequence(log2(size(sorted_array)).cast("int"), lit(0))
    return is_true(get(sorted_array, aggregate(bits, lit(0), search_step)) == key)


def _remove_lines(text: Column, positions: Column) -> Column:
    """Remove the lines at the sorted ``positions``. Null ``positions`` leaves the text as is."""
    kept = F.filter(
        split(text, "\n"), lambda line, i: ~_sorted_array_contains(i, positions)
    )
    return when(positions.isNull(), text).otherwise(array_join(kept, "\n"))


def _compute_text_metrics(text: Column, ngram_size: int) -> Column:
    """Return a struct of the metrics that depend only on the text itself."""

    def build_metrics(words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        values = (
            size(words),
            length(concat_ws("", words)),
            regexp_count(text, lit(_SYMBOL_PATTERN)),
            _let(lines, lambda arr: size(arr) - size(array_distinct(arr))),
            when(
                size(words) > ngram_size, _count_repeated_words(words, ngram_size)
            ).otherwise(0),
        )
        pairs = zip(_METRIC_COLUMNS, values, strict=True)
        return struct(*(value.cast("long").alias(name) for name, value in pairs))

    return _let(regexp_extract_all(text, lit(WORD_PATTERN), 0), build_metrics)


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by repeated n-grams. Requires at least two n-grams.

    Duplicates are found by sorting the n-grams and comparing neighbours. Most texts skip the sort,
    because distinct hashes prove that their n-grams are distinct.
    """
    starts = sequence(lit(0), size(words) - ngram_size)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(ngram_size)]

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            previous = get(sorted_ngrams, index - 1)
            following = get(sorted_ngrams, index + 1)
            return (ngram["words"] == previous["words"]) | (
                ngram["words"] == following["words"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(repeats: Column) -> Column:
        lengths = transform(
            repeats, lambda x, i: least(get(repeats, i + 1) - x, lit(ngram_size))
        )
        return aggregate(lengths, lit(0), lambda acc, x: acc + x)

    def to_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    hashes = array_distinct(
        transform(starts, lambda start: xxhash64(*get_ngram(start)))
    )
    exact_count = _let(
        _let(sort_array(transform(starts, to_struct)), find_repeat_starts),
        count_covered_words,
    )
    return when(size(hashes) > size(words) - ngram_size, 0).otherwise(exact_count)
