from __future__ import annotations

import json
from functools import cache
from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import random_text
from wavelift.llm import tokens
from wavelift.llm.tokens import Encoder, get_tokenizer_path

FRAGMENTS = [
    *"aZs19'.,!#<|>_ \n\t\r\x0b\x1c\x00\x7f",
    *"é×ΣİßΏ̸;\u0085   　漢한ᅡ🙂",
    *["'ll", "'S", "  ", "the", "<|endoftext|>", "<|startoftext|>"],
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text()
)


@cache
def both(name: str) -> tuple[Encoder, Tokenizer]:
    tokenizer_json = get_tokenizer_path(name).read_text(encoding="utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_same_ids(encoder: Encoder, reference: Tokenizer, texts: list) -> None:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=7)
    expected = [
        [*reference.encode(text or "", add_special_tokens=False).ids, 7]
        for text in texts
    ]
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=400)
@given(texts=TEXTS)
def test_wordwise_encoding_matches_full_text_encoding(name, texts):
    assert both(name)[0].wordwise
    assert_same_ids(*both(name), [*texts, None])


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(
        get_tokenizer_path("byte_bpe_50k.json").read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    encoder = Encoder(json.dumps(config))
    assert not encoder.wordwise
    assert_same_ids(
        encoder, Tokenizer.from_str(json.dumps(config)), ["One, two.\nThree", ""]
    )


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 2000)
    for seed in range(5):
        assert_same_ids(*both("byte_bpe_50k.json"), [random_text(Random(seed), 60)])
