"""Soft domain classification of texts, using naive Bayes over hashed word features."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.llm.arrays import offsets_to_segment_ids, segment_sums
from ebbline.llm.grouping import sum_arrays
from ebbline.llm.words import PUNCTUATION_TRANSLATION, iter_batch_chunks, tokenize_texts

BUCKET_BITS = 15
# Words are not independent, so cap a text's effective word count to avoid overconfident posteriors.
MAX_EVIDENCE_WORDS = 12


@dataclass(frozen=True)
class DomainClassifier:
    """A multinomial naive Bayes classifier over hashed words.

    ``log_rates[bucket, d]`` is the log relative frequency of a hash bucket in ``domains[d]``.
    """

    domains: tuple[str | None, ...]
    log_priors: np.ndarray
    log_rates: np.ndarray

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return one row of domain probabilities per text. Texts without words get the priors."""
        buckets, offsets = _hash_words_to_buckets(texts)
        damping = np.maximum(1, np.diff(offsets) / MAX_EVIDENCE_WORDS)[:, None]
        scores = (
            self.log_priors
            + segment_sums(self.log_rates[buckets], offsets, np.float64) / damping
        )
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def fit_domain_classifier(
    labelled_df: DataFrame, domain_names: Sequence[str]
) -> DomainClassifier:
    """Fit the classifier on the word counts of all rows with a non-null ``text`` and ``domain``.

    Domains not in ``domain_names`` are pooled under ``None``, and domains without any words are
    dropped. If there is no training data, ``None`` is the only domain.
    """
    domains = [None, *domain_names]
    n_buckets = 2**BUCKET_BITS
    domain_index = F.array_position(
        F.lit(list(domain_names)), F.col("domain").cast("string")
    )
    examples = labelled_df.select("text", domain_index.alias("domain_no")).dropna()

    def count_words(chunk: pa.RecordBatch) -> np.ndarray:
        buckets, offsets = _hash_words_to_buckets(chunk["text"])
        bins = (
            chunk["domain_no"].to_numpy()[offsets_to_segment_ids(offsets)] * n_buckets
            + buckets
        )
        return np.bincount(bins, minlength=len(domains) * n_buckets).reshape(
            -1, n_buckets
        )

    counts = sum_arrays(
        examples,
        lambda batch: sum(map(count_words, iter_batch_chunks([batch]))),
        (len(domains), n_buckets),
    )
    seen = np.flatnonzero(counts.any(axis=1)) if counts.any() else [0]
    # Smooth every domain with the same probability mass, so unseen words favour none of them.
    totals = np.maximum(counts[seen].sum(axis=1), 1)
    log_rates = np.log(counts[seen].T / totals + 0.1 / n_buckets).astype(
        np.float32, order="C"
    )
    return DomainClassifier(tuple(domains[i] for i in seen), np.log(totals), log_rates)


def _hash_words_to_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = tokenize_texts(texts, PUNCTUATION_TRANSLATION)
    return (words.hashes >> (64 - BUCKET_BITS)).view(np.int64), words.bounds
