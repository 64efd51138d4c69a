from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barrelbook.llm.corpus import get_tokenizer_path
from barrelbook.llm.shards import feistel_permutation, read_sequences, write_shards
from barrelbook.llm.token_ids import ByteTokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_clashing_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    "<|endoftext|>",
    *(" ".join(random_words(n, 7 * n)) for n in range(40)),
]
ROWS = [*enumerate(TEXTS), (9, TEXTS[9]), (None, "no id")]
LAYOUT = {"sequence_length": 64, "sequences_per_shard": 100}


@pytest.fixture(scope="module")
def tokenizer():
    return ByteTokenizer(get_tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def written(spark, tokenizer, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("shards")
    docs = with_clashing_columns(documents(spark, ROWS))
    return output_dir, write_shards(docs, str(output_dir), tokenizer, **LAYOUT)


def read_shard_bytes(output_dir, manifest):
    files = [
        list(output_dir.glob(f"shards/shard={n}/part-*"))
        for n in range(manifest.n_shards)
    ]
    return [file.read_bytes() for (file,) in files]


@settings(deadline=None)
@given(st.integers(1, 3000), st.integers(0, 2**40))
def test_permutation_is_bijective(size, seed):
    assert sorted(feistel_permutation(np.arange(size), size, seed)) == list(range(size))


def test_permutation_is_uncorrelated_across_indices_and_seeds():
    indices = np.arange(20_000)
    perm_a, perm_b = (feistel_permutation(indices, 10**13, seed) for seed in (1, 2))
    assert (
        np.abs(
            np.corrcoef([indices, perm_a, perm_b, np.roll(perm_a, 1)]) - np.eye(4)
        ).max()
        < 0.03
    )


def test_texts_round_trip_through_shard_files(written, tokenizer):
    output_dir, manifest = written
    shards = read_shard_bytes(output_dir, manifest)
    assert len(shards) > 2 and {len(shard) for shard in shards[:-1]} == {
        100 * manifest.stride
    }
    records = np.frombuffer(b"".join(shards), manifest.dtype).reshape(
        manifest.n_sequences, 65
    )
    slots = feistel_permutation(np.arange(len(records)), len(records), manifest.seed)
    stream, padding = np.split(records[slots, :-1].ravel(), [manifest.n_tokens])
    assert {*padding, *records[:, -1]} == {manifest.end_of_text}
    encoded_docs = np.split(stream, np.flatnonzero(stream == manifest.end_of_text) + 1)[
        :-1
    ]
    decoded = Counter(
        tokenizer.encoding.decode(token_ids[:-1].tolist()) for token_ids in encoded_docs
    )
    assert decoded == Counter(text or "" for _, text in ROWS)


def test_read_sequences_resumes_from_given_slot(spark, written, tokenizer):
    output_dir, manifest = written
    shards = read_shard_bytes(output_dir, manifest)
    text_by_id = dict(ROWS)
    sequences = read_sequences(spark, str(output_dir), first_slot=130).collect()
    assert sorted(row.slot for row in sequences) == list(
        range(130, manifest.n_sequences)
    )
    for row in sequences:
        assert row.token_ids == shards[row.shard][row.byte_offset :][:128]
        token_ids = np.frombuffer(row.token_ids, manifest.dtype)[: row.n_tokens]
        for doc_id, doc_tokens in zip(
            row.doc_ids, np.split(token_ids, row.doc_starts[1:]), strict=True
        ):
            doc_tokens = doc_tokens[doc_tokens != manifest.end_of_text].tolist()
            assert (
                tokenizer.encoding.decode_bytes(doc_tokens)
                in (text_by_id[doc_id] or "").encode()
            )


def test_shard_bytes_are_independent_of_input_order_and_partitioning(
    strained, written, tokenizer, tmp_path
):
    docs = documents(strained, reversed(ROWS)).repartition(3)
    manifest = write_shards(docs, str(tmp_path), tokenizer, **LAYOUT, passes=1)
    assert read_shard_bytes(tmp_path, manifest) == read_shard_bytes(*written)
    with pytest.raises(Exception, match="already exists"):
        write_shards(docs, str(tmp_path), tokenizer)


def test_heavily_duplicated_rows_are_distributed_across_token_stream(
    spark, tokenizer, tmp_path
):
    rows = [(None, "same")] * 3001 + [
        (None, "other"),
        *((n, "own") for n in range(3000)),
    ]
    manifest = write_shards(
        documents(spark, rows), str(tmp_path), tokenizer, 64, passes=1
    )
    records = np.frombuffer(
        b"".join(read_shard_bytes(tmp_path, manifest)), manifest.dtype
    )
    slots = feistel_permutation(
        np.arange(manifest.n_sequences), manifest.n_sequences, 0
    )
    stream = records.reshape(-1, 65)[slots, :-1].ravel()[: manifest.n_tokens]
    texts = [tokenizer.encoding.decode([token]) for token in stream[::2].tolist()]
    assert Counter(texts) == Counter(text for _, text in rows)
    assert all("same" in texts[start : start + 1000] for start in range(0, 6000, 1000))


def test_encodes_very_long_whitespace_run(spark, tokenizer):
    text = " " * 1_200_000 + "end"
    encoded = documents(spark, [(1, text)]).select(tokenizer.token_ids()).first()[0]
    token_ids = np.frombuffer(encoded, tokenizer.dtype)
    assert tokenizer.encoding.decode(token_ids[:-1].tolist()) == text
