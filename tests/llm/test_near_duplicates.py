import random
from itertools import combinations

import numpy as np
import pytest

from barrelbook.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from barrelbook.llm.odd_sketch import SimilarityConfig, pairwise_sketch_distances
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    random_words,
    with_clashing_columns,
    words_in,
)
from tests.support import assert_rows, collect_rows


def brute_force_groups(texts, threshold_pct):
    shingles = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
            if words
        }
        for words in (words_in(ascii_lower(text)) for text in texts)
    ]
    group_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        overlap = len(shingles[i] & shingles[j])
        if overlap and 100 * overlap >= threshold_pct * len(shingles[i] | shingles[j]):
            min_id, max_id = sorted((group_ids[i], group_ids[j]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (n, len(shingles[n]), group_ids[n], group_ids[n] == n)
        for n in range(len(texts))
    ]


def mutate_words(words, num_edits, rng):
    words = list(words)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return words


@pytest.mark.parametrize("session, block_size", [("spark", 512), ("strained", 8)])
def test_groups_match_brute_force_pairwise_comparison(request, session, block_size):
    rng = random.Random(5)
    borderline = [
        mutate_words(random_words(1, 150), rng.randrange(4), rng) for _ in range(120)
    ]
    chain = [random_words(2, 100)]
    for _ in range(25):
        chain.append(mutate_words(chain[-1], 1, rng))
    # 17 of 20 shingles shared is exactly at the threshold; 16 of 19 is just below it.
    boundary_cases = [
        random_words(3, 24),
        random_words(3, 21),
        random_words(4, 23),
        random_words(4, 20),
    ]
    shared_prefix = [
        random_words(9, 60) + random_words(seed, 25) for seed in range(10, 50)
    ]
    texts = [
        " ".join(words) for words in borderline + chain + boundary_cases + shared_prefix
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A  b\nC",
        "a b c",
        "a b c a",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    docs = documents(request.getfixturevalue(session), enumerate(texts))
    groups = near_duplicate_groups(docs, SimilarityConfig(0.85), block_size)
    assert_rows(groups.drop("group_size"), brute_force_groups(texts, 85))


def test_sketch_distances_estimate_high_similarities(spark):
    config = SimilarityConfig(0.85)
    words = random_words(1, 2004, vocabulary=10**9)
    similarities = [1.0, 0.97, 0.93, 0.9, 0.85, 0.5]
    docs = documents(
        spark,
        [(0, " ".join(words[: round(2000 * jaccard) + 4])) for jaccard in similarities],
    )
    sketches = [
        sketch for (sketch,) in collect_rows(docs.select(config.signature().sketch))
    ]
    distances = pairwise_sketch_distances(np.array(sketches))[0]
    estimates = 1 + 512 / (4 * 256) * np.log1p(-distances.astype(float) / 256)
    assert estimates[:-1] == pytest.approx(similarities[:-1], abs=0.05)
    assert distances[-2] <= config.max_distance < distances[-1]


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_schema(spark):
    long_text = " ".join(random_words(1, 60_000))
    other_text = " ".join(random_words(2, 50))
    rows = [
        (7, long_text),
        (3, long_text + " more"),
        (3, long_text + " more"),
        (None, long_text),
        (7, other_text),
    ]
    docs = with_clashing_columns(
        documents(spark, [*rows, (8, None), (9, ""), (None, "alone")])
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = [
        (3, long_text + " more"),
        (7, other_text),
        (8, None),
        (9, ""),
        (None, "alone"),
    ]
    assert_rows(deduplicated.select("doc_id", "text"), expected)
