"""Tests for toxicity scoring. The insults and their obfuscated spellings are synthetic."""

import pytest
from pyspark.sql import functions as F

from barrelbook.llm.corpus import in_fold, read_corpus
from barrelbook.llm.queries import toxicity_scores
from barrelbook.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    collect_by_doc_id,
    documents,
    with_clashing_columns,
)
from tests.support import assert_rows, create_df, collect_rows

OBFUSCATED_WORDS = {
    "1d10t": "idiot",
    "s t u p i d": "stupid",
    "M.O.R.O.N": "moron",
    "looooser": "loser",
    "w0rthle$$": "worthless",
    "p-4-t-h-3-t-1-c": "pathetic",
    "c1owwwwn!": "clown!",
}


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    train_labels_df = read_corpus(spark, sample_dir, "labels").filter(~in_fold(2, 4))
    return fit_toxicity(read_corpus(spark, sample_dir), train_labels_df)


def test_restores_obfuscated_words_and_preserves_other_text(spark, model):
    unchanged_texts = ["the 2024 of 1.5, +1 555-0100", "it is the eauoué.\nand a thhe!"]
    cases = {
        f"the {obfuscated} of": f"the {plain} of"
        for obfuscated, plain in OBFUSCATED_WORDS.items()
    }
    cases |= dict(zip(unchanged_texts, unchanged_texts))
    restored_df = documents(spark, enumerate(cases)).select(
        "text", model.restorer.restored()
    )
    assert dict(collect_rows(restored_df)) == cases


def test_obfuscation_does_not_lower_score(spark, model):
    filler = "the thanea of eriner and the onntble with thtion to the anereat is "
    texts = [filler * 6, filler.join(f"{word} " for word in OBFUSCATED_WORDS.values())]
    texts.append(filler.join(f"{word} " for word in OBFUSCATED_WORDS))
    clean_score, plain_score, obfuscated_score = (
        score
        for _, score in collect_rows(
            score_toxicity(documents(spark, enumerate(texts)), model)
        )
    )
    assert clean_score < 0.1 and obfuscated_score == plain_score > 0.9


def test_held_out_precision_and_recall_exceed_90_percent(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    held_out_df = toxicity_scores(spark, data_dir).filter("held_out")
    true_positives, actual_positives, predicted_positives = (
        held_out_df.join(read_corpus(spark, data_dir, "labels"), "doc_id")
        .agg(
            F.sum(F.col("predicted") * F.col("toxic")),
            F.sum("toxic"),
            F.sum("predicted"),
        )
        .first()
    )
    assert (
        true_positives > 0.9 * actual_positives
        and true_positives > 0.9 * predicted_positives
    )


def test_held_out_labels_and_extra_columns_do_not_leak_into_scores(
    spark, sample_dir, model, tmp_path
):
    docs_df = read_corpus(spark, sample_dir)
    flipped_label = F.when(in_fold(2, 4), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df = read_corpus(spark, sample_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df.select("doc_id", "text").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    scores_df = toxicity_scores(spark, str(tmp_path)).select("doc_id", "score")
    assert_rows(scores_df, collect_rows(score_toxicity(docs_df, model)))


@pytest.mark.parametrize(
    "labels", [[], [(0, 1), (0, 0), (1, 0), (3, None), (None, 1), (4, 1)]]
)
def test_scores_edge_case_rows(spark, labels):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a 1 " * 20_000),
        (4, EDGE_CASE_TEXTS[4]),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    scores_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, create_df(spark, SCHEMAS["labels"], labels))
    )
    assert scores_df.count() == len(rows)
    assert all(
        0 <= row["score"] <= (1 if labels else 0.01)
        for row in collect_by_doc_id(scores_df).values()
    )
