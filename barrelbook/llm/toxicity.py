"""Toxicity scoring that is robust to obfuscated spelling.

Texts are first normalized by :mod:`barrelbook.llm.deobfuscation`. From labelled examples, the model
learns a lexicon of :mod:`barrelbook.llm.cues` and a logistic regression that maps their amount and
density in the deobfuscated text to a probability. Scores depend only on the text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelbook.llm.batches import map_texts, iter_slices
from barrelbook.llm.cues import Lexicon, fit_lexicon
from barrelbook.llm.deobfuscation import Deobfuscator, fit_deobfuscator
from barrelbook.llm.odd_sketch import SimilarityConfig
from barrelbook.operators.joins import join_lookup
from barrelbook.storage.scratch import ScratchTable, scratch_scope, write_scratch_table

MAX_EXAMPLES = 20_000
MAX_CUES = 100_000

_RIDGE_PENALTY = 0.1
_NON_TOXIC_COEFFICIENTS = np.array([-20.0, 0, 0])


@dataclass(frozen=True)
class ToxicityModel:
    """A deobfuscator, a lexicon, and logistic regression ``coefficients`` for its features."""

    restorer: Deobfuscator
    lexicon: Lexicon
    coefficients: np.ndarray

    def score(self) -> Column:
        """Return the probability that ``text`` is toxic. Empty text scores as text with no cues."""
        return map_texts(self._score, "double")

    def _score(self, texts: pa.Array) -> np.ndarray:
        deobfuscated = pa.array(self.restorer.restore(texts), pa.string())
        return _sigmoid(self.lexicon.evidence(deobfuscated) @ self.coefficients)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_cues: int = MAX_CUES,
) -> ToxicityModel:
    """Fit the character model on all of ``docs``, and the classifier on their ``labels``.

    ``labels`` has the columns ``doc_id`` and ``toxic`` (0 or 1). Rows with a null in either are
    ignored, and conflicting labels resolve to 1. The classifier trains on a hash sample of at most
    ``max_examples`` labelled documents and keeps the ``max_cues`` strongest cues. If there are no
    toxic examples, every score is near zero.
    """
    deobfuscator = fit_deobfuscator(docs)
    with scratch_scope():
        examples = _build_training_examples(docs, labels, deobfuscator, max_examples)
        n_toxic = examples.totals["toxic"] or 0
        lexicon = fit_lexicon(
            examples.rows, (n_toxic + 1) / (examples.count + 2), max_cues
        )
        coefficients = (
            _calibrate(examples.rows, lexicon) if n_toxic else _NON_TOXIC_COEFFICIENTS
        )
    return ToxicityModel(deobfuscator, lexicon, coefficients)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and the toxicity ``score`` of each document."""
    return docs.select("doc_id", model.score().alias("score"))


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, deobfuscator: Deobfuscator, max_examples: int
) -> ScratchTable:
    """Return deobfuscated texts with their labels, with most near duplicates removed."""
    sampled_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("long").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled_df = join_lookup(
        docs.select("doc_id", "text"), sampled_labels, ["doc_id"], "inner"
    )
    # Deduplicate by MinHash, or many copies of one toxic text would make all its words look toxic.
    minhash = map_texts(_min_shingle_hashes, "long").alias("family")
    examples = (
        labelled_df.select(
            "doc_id", "toxic", minhash, deobfuscator.restored().alias("text")
        )
        .groupBy("family", "toxic")
        .agg(F.min(F.struct("doc_id", "text")).alias("example"))
        .select("example.*", "toxic")
    )
    return write_scratch_table(examples, F.sum("toxic").alias("toxic"))


def _min_shingle_hashes(texts: pa.Array) -> list[int]:
    return [
        int(shingles[:1].sum() >> 1)
        for shingles in SimilarityConfig().shingle_sets(texts)
    ]


def _calibrate(examples: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """Fit a ridge logistic regression, taking damped Newton steps until convergence."""

    @F.arrow_udf("array<double>")
    def extract_features(texts: pa.Array, labels: pa.Array) -> pa.Array:
        batch_features = [
            lexicon.evidence(texts[batch], labels[batch].to_numpy())
            for batch in iter_slices(texts)
        ]
        return pa.array(np.concatenate(batch_features).tolist())

    training_data = examples.select(
        "doc_id", "toxic", extract_features("text", "toxic").alias("evidence")
    )
    training_data = training_data.toArrow().sort_by("doc_id")
    features = np.array(training_data["evidence"].to_pylist())
    targets = training_data["toxic"].to_numpy()
    coefficients = np.zeros(features.shape[1])
    while True:
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (probs - targets) + _RIDGE_PENALTY * coefficients
        hessian = (features.T * (probs * (1 - probs))) @ features
        step = np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(coefficients)), gradient
        )
        if gradient @ step < 1e-12:
            return coefficients
        coefficients -= step / (1 + np.abs(features @ step).max())


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
