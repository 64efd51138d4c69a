import random

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer, models, normalizers

from barrelbook.llm.corpus import get_tokenizer_path
from barrelbook.llm.token_counts import UnigramVocabulary, count_tokens
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support import assert_rows, get_physical_plan


def assert_counts_match_tokenizer(spark, vocabulary, rows):
    pieces = [("\U0010ffff", 0.0), *vocabulary.scores.items()]
    if vocabulary.byte_fallback:
        pieces += [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, vocabulary.byte_fallback))
    normalizer_steps = [normalizers.Prepend("▁"), normalizers.Replace(" ", "▁")]
    tokenizer.normalizer = normalizers.Sequence(normalizer_steps)
    counts_df = count_tokens(with_clashing_columns(documents(spark, rows)), vocabulary)
    assert "Exchange" not in get_physical_plan(counts_df)
    assert_rows(
        counts_df,
        [(doc_id, len(tokenizer.encode(text or ""))) for doc_id, text in rows],
    )


def test_token_counts_match_reference_tokenizer(spark, sample_dir):
    texts = pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()[:300]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, " ".join(texts)]),
        (None, "a"),
        (None, "a"),
    ]
    vocabulary = UnigramVocabulary.from_sentencepiece(
        get_tokenizer_path("piece_bpe_32k.model")
    )
    assert_counts_match_tokenizer(spark, vocabulary, rows)


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize(
    "spanning", [{}, {"b▁a": -3.0}], ids=["within words", "across words"]
)
def test_tie_breaking_and_unknown_characters_match_reference_tokenizer(
    spark, byte_fallback, spanning
):
    # Each piece's score is its negative length, so all segmentations of a text tie.
    # "c" and "é" are out of vocabulary.
    pieces = [
        "▁",
        "a",
        "b",
        "ab",
        "ba",
        "aab",
        "abab",
        "bbba",
        "▁a",
        "▁▁",
        "▁ba",
        "ca",
        "bcc",
    ]
    scores = {piece: -float(len(piece)) for piece in pieces} | spanning
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aaabbb  cé", k=rng.randrange(30))) for _ in range(1500)
    ]
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    assert_counts_match_tokenizer(spark, vocabulary, list(enumerate(texts)))
