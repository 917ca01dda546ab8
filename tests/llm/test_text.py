import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from wattshed.llm import text


def to_token_lists(tokens: text.Tokens) -> list[list[str]]:
    flat_tokens = tokens.strings.take(tokens.index).to_pylist()
    return [flat_tokens[start:end] for start, end in pairwise(tokens.bounds)]


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab é\t\n\x0b\x1c 😀"), max_size=5))
def test_split_on_whitespace_matches_regex_on_sliced_array(texts):
    sliced = pa.array(["before", *texts], pa.string())[1:]
    expected = [re.findall(r"[^\x20\x09-\x0D]+", content or "") for content in texts]
    assert to_token_lists(text.split_on_whitespace(sliced)) == expected


def test_split_words_splits_on_unicode_punctuation():
    texts = pa.array(["“Öl”—नमस्ते, x2!!", "…", "end"])
    assert to_token_lists(text.split_words(texts)) == [
        ["Öl", "नमस्ते", "x2"],
        [],
        ["end"],
    ]
    with_symbols = to_token_lists(text.split_words(texts, keep_symbols=True))
    assert with_symbols == [
        ["“", "Öl", "”—", "नमस्ते", ",", "x2", "!!"],
        ["…"],
        ["end"],
    ]


def test_slices_preserve_all_texts_and_limit_batch_size():
    texts = pa.array(["abcd"] * 50 + [None, "x" * 100] + ["abcd"] * 5)
    batches = [
        texts[batch_slice].to_pylist()
        for batch_slice in text.slices(texts, max_bytes=20)
    ]
    assert sum(batches, []) == texts.to_pylist()
    assert max(map(len, batches)) == 5


def test_empty_segments_sum_to_zero():
    assert text.segment_sums(
        np.array([1, 2, 3]), np.array([0, 0, 2, 3, 3])
    ).tolist() == [0, 3, 3, 0]
