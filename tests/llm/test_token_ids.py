import sys

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barrelbook.llm.corpus import get_tokenizer_path
from barrelbook.llm.token_ids import ByteTokenizer

WHITESPACE_CHARS = [char for char in map(chr, range(sys.maxunicode)) if char.isspace()]
FRAGMENTS = [
    " ",
    "  ",
    " the",
    "the",
    "'s",
    " 'll",
    "12",
    " é",
    " ж",
    " 字",
    ".",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.sampled_from(WHITESPACE_CHARS) | st.text(max_size=2)
)


@pytest.fixture(
    scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def tokenizer(request):
    return ByteTokenizer(get_tokenizer_path(request.param))


def assert_ids_match_unsplit_encoding(tokenizer, texts):
    encoded = tokenizer._encode(pa.array(texts, pa.string())).to_pylist()
    assert [np.frombuffer(ids, tokenizer.dtype).tolist() for ids in encoded] == [
        [*tokenizer.encoding.encode_ordinary(text), tokenizer.end_of_text]
        for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS.map("".join), min_size=1))
def test_splitting_on_word_boundaries_preserves_token_ids(tokenizer, texts):
    assert_ids_match_unsplit_encoding(tokenizer, texts)


def test_unicode_whitespace_is_not_treated_as_a_word(tokenizer):
    assert_ids_match_unsplit_encoding(
        tokenizer, [f"a\n\n {space}{space} b\n\n " for space in WHITESPACE_CHARS]
    )


def test_sample_corpus_ids_match_unsplit_encoding(tokenizer, sample_dir):
    texts = pq.read_table(f"{sample_dir}/documents.parquet")["text"]
    assert_ids_match_unsplit_encoding(tokenizer, texts.fill_null("").to_pylist())
