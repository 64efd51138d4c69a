import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from barrelbook.llm.pitman_yor import SamplerConfig, score_documents
from barrelbook.llm.seating import Prior, sample_table_counts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    random_words,
    with_clashing_columns,
)
from tests.support import assert_rows

PRIOR = Prior(discount=0.7, strength=2.0)
FAST_SAMPLER = SamplerConfig(root_prior=PRIOR, burn_in=0, samples=2)


def drawn(num_customers, other_tables, parent_prob, times=2000):
    quantiles = (np.arange(times) + 0.5) / times
    constant_arrays = (
        np.full(times, value) for value in (num_customers, other_tables, parent_prob)
    )
    return sample_table_counts(*constant_arrays, PRIOR, quantiles)


def test_table_counts_match_sequential_gibbs_sampler():
    rng, table_sizes, histogram = random.Random(1), [6], Counter()
    for _ in range(60_000):
        table_sizes[rng.choices(range(len(table_sizes)), table_sizes)[0]] -= 1
        table_sizes = [size for size in table_sizes if size]
        new_table_weight = (
            PRIOR.strength + PRIOR.discount * (9 + len(table_sizes))
        ) * 0.1
        weights = [*(size - PRIOR.discount for size in table_sizes), new_table_weight]
        table_sizes.append(0)
        table_sizes[rng.choices(range(len(table_sizes)), weights)[0]] += 1
        histogram[np.count_nonzero(table_sizes)] += 1
    frequencies = np.bincount(drawn(6, 9, 0.1), minlength=7)[1:] / 2000
    assert frequencies == pytest.approx(
        [histogram[count] / 60_000 for count in range(1, 7)], abs=0.015
    )


@pytest.mark.parametrize(
    "others, parent", [(3, 0.01), (500, 0.05), (50_000, 0.02), (10**7, 0.3)]
)
def test_table_counts_for_frequent_words_match_exact_stirling_mean(others, parent):
    log_weights = np.zeros(1)
    for num_customers in range(1, 3000):
        log_existing_table = log_weights + np.log(
            num_customers - PRIOR.discount * np.arange(1, num_customers + 1)
        )
        log_weights = np.logaddexp(
            np.append(log_existing_table, -np.inf), np.append(-np.inf, log_weights)
        )
    new_table_weights = (
        PRIOR.strength + PRIOR.discount * (others + np.arange(3000))
    ) * parent
    log_weights += np.cumsum(np.log(new_table_weights))
    exact_mean = np.average(
        np.arange(1, 3001), weights=np.exp(log_weights - log_weights.max())
    )
    assert drawn(3000, others, parent, times=400).mean() == pytest.approx(
        exact_mean, abs=1
    )


def test_probabilities_sum_to_one_regardless_of_partitioning(spark):
    train_rows = [
        (n, " ".join(random_words(n, n % 3, vocabulary=2))) for n in range(1500)
    ]
    # Texts longer than eight words have negligible probability. "?" is out of vocabulary.
    texts = [
        " ".join(words)
        for n in range(9)
        for words in product(["w0", "w1", "?"], repeat=n)
    ]
    rows = train_rows + [(-1 - n, text) for n, text in enumerate(texts)]
    is_held_out = F.col("doc_id") < 0
    single_partition = collect_by_doc_id(
        score_documents(documents(spark, rows).coalesce(1), is_held_out, FAST_SAMPLER)
    )
    multi_partition = collect_by_doc_id(
        score_documents(
            documents(spark, rows).repartition(3), is_held_out, FAST_SAMPLER, 20_000
        )
    )
    scores = np.array([row["score"] for row in single_partition.values()])
    assert np.allclose(
        [multi_partition[doc_id]["score"] for doc_id in single_partition], scores
    )
    assert (
        0.999
        < sum(
            10 ** row["score"] for row in single_partition.values() if row["held_out"]
        )
        < 1
    )


def test_scores_match_closed_form_without_repeated_ngrams(spark):
    rows = [(1, "a b"), (2, "A b"), (3, "b zzz")]
    scores = collect_by_doc_id(
        score_documents(documents(spark, rows), F.col("doc_id") > 1, FAST_SAMPLER)
    )
    p_unknown = (2 + 0.7 * 3) / (2 + 3) / 4
    p_known = (1 - 0.7) / (2 + 3) + p_unknown
    p_discounted = (1 - 0.8) / (1 + 1)
    backoff = (1 + 0.8) / (1 + 1)
    assert scores[2]["score"] == pytest.approx(
        3 * math.log10(p_discounted + backoff * p_known)
    )
    assert scores[3]["score"] == pytest.approx(
        math.log10(backoff**2 * p_known**2 * p_unknown)
    )
    assert scores[3]["perplexity"] == pytest.approx(10 ** (-scores[3]["score"] / 3))


def test_all_tokens_are_out_of_vocabulary_without_training_data(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "a " * 200_000), (3, "one")]
    docs = with_clashing_columns(documents(spark, rows))
    scores = score_documents(docs, F.lit(True), SamplerConfig(burn_in=0, samples=1))
    token_counts = zip([*range(6), None, 3], [1, 1, 1, 2, 5, 2, 200_001, 2])
    assert_rows(
        scores,
        [
            (doc_id, True, n_tokens, 0, 0, 0.0, 0.0, 1.0)
            for doc_id, n_tokens in token_counts
        ],
    )
