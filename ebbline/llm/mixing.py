"""Resample a corpus to target domain weights, with soft assignment of documents to domains.

A document with ``t`` tokens, posteriors ``p`` and sampling rate ``r`` contributes an expected
``r * t * p[d]`` tokens to domain ``d``. Accelerated projected gradient descent finds one rate per
document, within ``0..max_rate``, that minimises the sum of ``(expected - target)^2 / present``
over the domains.

The gradient for a rate is the dot product of the document's posteriors and one small vector per
step. Each task can therefore replay the steps for its own rows, and an iteration is a single
aggregation that neither writes nor shuffles documents.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.llm.arrays import from_matrix, to_matrix
from ebbline.llm.domains import DomainClassifier, fit_domain_classifier
from ebbline.llm.grouping import sum_arrays
from ebbline.llm.storage import store
from ebbline.llm.tokens import Vocabulary, encode_batches
from ebbline.llm.words import map_chunks, configure_arrow_batch_size


@dataclass(frozen=True)
class DescentState:
    """Gradient descent history: each domain's token surplus per step, relative to its size."""

    max_rate: float
    surpluses: tuple[np.ndarray, ...] = ()

    def replay(self, posteriors: np.ndarray) -> np.ndarray:
        """Replay the steps and return two rows: the rates and the Nesterov lookahead point."""
        rates = lookahead = np.ones(len(posteriors))
        for step, surplus in enumerate(self.surpluses):
            new_rates = np.clip(lookahead - posteriors @ surplus, 0, self.max_rate)
            rates, lookahead = new_rates, new_rates + step / (step + 3) * (
                new_rates - rates
            )
        return np.stack([rates, lookahead])


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates. ``present``, ``target`` and ``expected`` are tokens per domain."""

    classifier: DomainClassifier
    descent: DescentState
    memberships: DataFrame
    present: np.ndarray
    target: np.ndarray
    expected: np.ndarray

    def rates(self, seed: int = 0) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, the most likely ``domain``, ``posteriors``, ``rate``
        and ``n_copies`` (the stochastically rounded rate) for each fitted row."""
        descent = self.descent

        @F.arrow_udf("double")
        def compute_rate(posteriors: pa.Array) -> pa.Array:
            return pa.array(descent.replay(to_matrix(posteriors))[0])

        domains = F.lit(list(self.classifier.domains)).cast("array<string>")
        top_domain_index = F.array_position(
            "posteriors", F.array_max("posteriors")
        ).cast("int")
        return self.memberships.withColumn("rate", compute_rate("posteriors")).select(
            "doc_id",
            "n_tokens",
            F.element_at(domains, top_domain_index).alias("domain"),
            "posteriors",
            "rate",
            _stochastic_round(F.col("rate"), F.col("row_hash"), seed).alias("n_copies"),
        )

    def sample(self, documents: DataFrame, seed: int = 0) -> DataFrame:
        """Emit each row ``n_copies`` times, preserving all columns and without a shuffle."""
        classifier = self.classifier
        descent = self.descent

        @F.arrow_udf("double")
        def compute_rate(texts: pa.Array) -> pa.Array:
            return pa.array(descent.replay(map_chunks(classifier.posteriors, texts))[0])

        n_copies = _stochastic_round(
            compute_rate(F.make_valid_utf8("text")), _row_hash(), seed
        )
        copies = F.explode(F.array_repeat(F.lit(True), n_copies.cast("int")))
        return documents.select(F.struct("*").alias("row"), copies).select("row.*")


def fit_mixture(
    documents: DataFrame,
    labelled: DataFrame,
    weights: Mapping[str, float],
    vocabulary: Vocabulary,
    total_tokens: int | None = None,
    max_rate: float = 8.0,
    tolerance: float = 1e-3,
    max_steps: int = 100,
) -> Mixture:
    """Fit a sampling rate per document to split ``total_tokens`` across domains by ``weights``.

    ``labelled`` holds training examples with ``text`` and ``domain`` columns. ``total_tokens``
    defaults to the corpus size. Domains without a weight keep their combined share, and the weight
    of a domain without examples is redistributed to the other weighted domains. Descent stops when
    every domain is within ``tolerance`` of its target, as a fraction of the total, or when progress
    stalls. Compare ``expected`` with ``target`` to see which targets were not reached.

    Every row gets a rate. Null text is treated as empty: one token, with the priors as posteriors.
    Duplicate rows are counted separately and get the same number of copies. Other columns are
    ignored, and empty input yields no rates.
    """
    if not weights or min(weights.values()) < 0 or max_rate < 1:
        raise ValueError(
            "weights must be given and not be negative, and rates may reach 1"
        )
    configure_arrow_batch_size(documents.sparkSession)
    classifier = fit_domain_classifier(labelled, list(weights))
    memberships = store(
        _compute_domain_posteriors(documents, classifier, vocabulary), "memberships"
    )

    def count_domain_tokens(descent: DescentState) -> np.ndarray:
        def count_batch_tokens(batch: pa.RecordBatch) -> np.ndarray:
            posteriors = to_matrix(batch["posteriors"])
            return (
                descent.replay(posteriors) * batch["n_tokens"].to_numpy() @ posteriors
            )

        posteriors_df = memberships.select("n_tokens", "posteriors")
        return sum_arrays(
            posteriors_df, count_batch_tokens, (2, len(classifier.domains))
        )

    descent = DescentState(max_rate)
    present = expected = lookahead = count_domain_tokens(descent)[0]
    total = present.sum() if total_tokens is None else total_tokens
    target = total * _target_shares(classifier.domains, weights, present)
    for _ in range(max_steps):
        if np.abs(expected - target).max() <= tolerance * total:
            break
        # This scaling bounds the curvature by 1, so a step size of 1 is safe.
        surplus = (lookahead - target) / np.maximum(present, 1)
        descent, prev_expected = (
            replace(descent, surpluses=(*descent.surpluses, surplus)),
            expected,
        )
        expected, lookahead = count_domain_tokens(descent)
        if np.abs(expected - prev_expected).max() <= tolerance * total / 100:
            break
    return Mixture(classifier, descent, memberships, present, target, expected)


def _row_hash() -> Column:
    return F.xxhash64("doc_id", "text")


def _stochastic_round(rate: Column, row_hash: Column, seed: int) -> Column:
    """Round ``rate`` up or down without bias. The result is deterministic across task retries."""
    return F.floor(rate + F.pmod(F.xxhash64(F.lit(seed), row_hash), 2**40) / 2**40)


def _compute_domain_posteriors(
    documents: DataFrame, classifier: DomainClassifier, vocabulary: Vocabulary
) -> DataFrame:
    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, offsets in encode_batches(batches, vocabulary):
            posteriors = from_matrix(classifier.posteriors(batch["text"]))
            with_counts = batch.drop_columns("text").append_column(
                "n_tokens", pa.array(np.diff(offsets))
            )
            yield with_counts.append_column("posteriors", posteriors)

    input_df = documents.select(
        F.col("doc_id").cast("bigint"),
        _row_hash().alias("row_hash"),
        F.make_valid_utf8("text").alias("text"),
    )
    return input_df.mapInArrow(
        classify,
        "doc_id bigint, row_hash bigint, n_tokens bigint, posteriors array<double>",
    )


def _target_shares(
    domains: tuple[str | None, ...], weights: Mapping[str, float], present: np.ndarray
) -> np.ndarray:
    shares = present / max(present.sum(), 1)
    is_named = np.array([domain is not None for domain in domains])
    named_shares = np.array(
        [weights[domain] for domain in domains if domain is not None]
    )
    if named_shares.any():
        named_shares = shares[is_named].sum() * named_shares / named_shares.sum()
    shares[is_named] = named_shares
    return shares
