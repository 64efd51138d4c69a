from collections import Counter
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from barrelbook.llm.repetition import (
    drop_repetitive,
    repetition_report,
    build_suffix_array,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_words,
    with_clashing_columns,
    words_in,
)
from tests.support import assert_rows, get_physical_plan


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40))
def test_suffix_array_matches_sorted_suffixes(symbols):
    symbols = [*symbols, 9]
    suffix_array, lcp = build_suffix_array(np.array(symbols))
    suffixes = sorted(symbols[start:] for start in range(len(symbols)))
    assert [symbols[start:] for start in suffix_array] == suffixes
    assert lcp.tolist() == [
        len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]


def test_repeat_coverage_matches_repeated_ngrams(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(random_words(seed, 90, vocabulary=2)) for seed in range(30)),
    ]
    report = collect_by_doc_id(repetition_report(documents(spark, enumerate(texts))))
    for doc_id, words in enumerate(map(words_in, texts)):
        ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
        ngram_counts = Counter(ngrams)
        repeat_starts = (
            start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
        )
        covered_positions = {start + n for start in repeat_starts for n in range(8)}
        row = report[doc_id]
        assert (row["n_words"], row["word_chars"]) == (len(words), len("".join(words)))
        assert row["n_repeat_words"] == len(covered_positions)
        assert row["repeat_chars"] == sum(len(words[pos]) for pos in covered_positions)
        assert {
            pos for span in row["repeat_spans"] for pos in range(*span.values())
        } == covered_positions


def test_each_threshold_rejects_independently(spark):
    def repeat_with_filler(passage, filler_length):
        return " ".join(
            [
                *passage,
                *(f"{word}s" for word in random_words(1, filler_length)),
                *passage,
            ]
        )

    texts = {
        "clean": repeat_with_filler(random_words(2, 15), 70),
        "many words": repeat_with_filler(random_words(2, 15), 69),
        "many characters": repeat_with_filler(
            [word * 9 for word in random_words(2, 8)], 100
        ),
        "long repeat": repeat_with_filler(random_words(2, 101), 2000),
        "short": " ".join(random_words(3, 19)),
        "one word all over": "again " * 200_000,
    }
    report = repetition_report(documents(spark, enumerate(texts.values())))
    assert_rows(
        report.select("doc_id", "base_failed", "kept", "longest_repeat"),
        [
            (0, False, True, 15),
            (1, True, False, 15),
            (2, False, False, 8),
            (3, False, False, 101),
            (4, True, False, 0),
            (5, True, False, 199_999),
        ],
    )


def test_drop_repetitive_preserves_columns_without_shuffle(spark):
    clean_text = " ".join(random_words(1, 40))
    rows = [(1, clean_text), (1, clean_text), (None, clean_text), (2, None)]
    docs = with_clashing_columns(documents(spark, rows))
    filtered = drop_repetitive(docs)
    assert filtered.columns == docs.columns and "Exchange" not in get_physical_plan(
        filtered
    )
    assert_rows(filtered.select("doc_id"), [(1,), (1,), (None,)])
