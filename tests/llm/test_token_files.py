from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    reference_token_ids,
    random_text,
    with_conflicting_columns,
)
from wavelift.llm.token_files import (
    PlaneLayout,
    TokenWriter,
    read_token_ids,
    read_token_files,
    read_token_index,
    write_token_files,
)
from wavelift.llm.tokens import get_tokenizer_path

TOKENIZER = "word_bpe_49k.json"


def build_token_file(batches: list[list[int]], planes: PlaneLayout) -> pa.Buffer:
    stream = pa.BufferOutputStream()
    writer = TokenWriter(stream, planes)
    for batch in batches:
        writer.append(np.array(batch, "<u4"))
    writer.finish()
    return stream.getvalue()


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 2**32 - 1), min_size=1, max_size=30),
        min_size=1,
        max_size=4,
    ),
    st.builds(PlaneLayout, chunk_ids=st.integers(1, 17), bits=st.sampled_from([1, 8])),
    st.data(),
)
def test_any_token_range_round_trips(batches, planes, data):
    ids = [token_id for batch in batches for token_id in batch]
    start = data.draw(st.integers(0, len(ids) - 1))
    stop = data.draw(st.integers(start + 1, len(ids)))
    reader = pa.BufferReader(build_token_file(batches, planes))
    assert read_token_ids(reader, start, stop).tolist() == ids[start:stop]


@pytest.mark.parametrize("bits", [1, 8])
def test_token_ids_compress_to_under_half_their_raw_size(bits):
    (ids,) = reference_token_ids(TOKENIZER, [random_text(Random(1), 20_000)], 2)
    assert len(build_token_file([ids], PlaneLayout(bits=bits))) < 2 * len(ids)


def test_rejects_truncated_file():
    with pytest.raises(ValueError, match="not a finished token file"):
        read_token_ids(
            pa.BufferReader(build_token_file([[1, 2, 3]], PlaneLayout())[:-1]), 0, 1
        )


@pytest.mark.parametrize("planes", [PlaneLayout(), PlaneLayout(chunk_ids=1000, bits=1)])
def test_corpus_round_trips_in_doc_id_order(spark, tmp_path, planes):
    rng = Random(8)
    corpus_dir = str(tmp_path / "a corpus")
    rows = [
        (n, random_text(rng, 80)) for n in rng.sample(range(900), 300)
    ] + edge_case_rows(rng)
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), "file", "origin", "start"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        write_token_files(docs, corpus_dir, get_tokenizer_path(TOKENIZER), 2, planes)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = list((tmp_path / "a corpus" / "tokens").iterdir())
    # Simulate a partial file left by a task whose executor was lost.
    (files[0].parent / "part-00000000-lost.tok").write_bytes(b"half")

    actual = sorted(
        read_token_files(spark, corpus_dir).collect(), key=lambda row: row.start
    )
    expected = reference_token_ids(TOKENIZER, [text for _, text in rows], 2)
    assert Counter((row.doc_id, row.ids) for row in actual) == Counter(
        (doc_id, np.array(ids, "<u4").tobytes())
        for (doc_id, _), ids in zip(rows, expected)
    )
    *offsets, _ = accumulate((len(row.ids) // 4 for row in actual), initial=0)
    sort_keys = [math.inf if row.doc_id is None else row.doc_id for row in actual]
    assert offsets == [row.start for row in actual] and sort_keys == sorted(sort_keys)
    assert len(files) > 1

    subset_df = read_token_files(
        spark, corpus_dir, read_token_index(spark, corpus_dir).filter("doc_id % 50 = 0")
    )
    assert set(subset_df.collect()) == {
        r for r in actual if r.doc_id is not None and r.doc_id % 50 == 0
    }


def test_empty_input_writes_empty_corpus_that_cannot_be_overwritten(spark, tmp_path):
    args = (
        create_documents_df(spark, []),
        str(tmp_path),
        get_tokenizer_path(TOKENIZER),
        2,
    )
    write_token_files(*args)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(*args)
