"""Toxicity scoring with a factorization machine over hashed terms.

Each term has a linear weight and a latent vector, and each pair of terms in a text contributes the
inner product of their vectors. An insult combined with a group's name can therefore score high
even if neither term does alone.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.llm.arrays import (
    mix64,
    offsets_to_segment_ids,
    run_offsets,
    run_start_mask,
    segment_sums,
)
from ebbline.llm.factorization import FactorizationMachine, fit_factorization_machine
from ebbline.llm.grouping import downsample_by_hash, aggregate_for_skew_join
from ebbline.llm.storage import TempWorkspace
from ebbline.llm.words import (
    PUNCTUATION_TRANSLATION,
    iter_batch_chunks,
    map_chunks,
    configure_arrow_batch_size,
    tokenize_texts,
)
from ebbline.operators.joins import broadcast_if_small

# Words longer than these lengths also emit their prefix as a stem, so inflections share a term.
STEM_BYTES = (4, 6)
TERM_BITS = 40
# A term is informative if its toxic rate is at least this many standard errors from the base rate.
MIN_EVIDENCE = 3.0
# With many terms, some look informative by chance, so confidence ramps up until this z-score.
FULL_EVIDENCE = 10.0
_COUNTING_BATCH_BYTES = 2**22


@dataclass(frozen=True)
class ToxicityModel:
    """A vocabulary of term hashes and the factorization machine that scores their presence."""

    vocabulary: np.ndarray
    machine: FactorizationMachine

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return self.machine.probabilities(*_lookup_term_indices(texts, self.vocabulary))


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    n_factors: int = 8,
    n_informative_terms: int = 2048,
    n_frequent_terms: int = 256,
    max_training_rows: int = 100_000,
    n_steps: int = 1_500,
) -> ToxicityModel:
    """Train on the ``documents`` whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Spark counts terms across all labelled documents. The vocabulary is the ``n_informative_terms``
    most associated with either label, plus the ``n_frequent_terms`` most common ones, which may be
    predictive only through interactions. The model is fitted on a sample of at most
    ``max_training_rows`` labelled rows, encoded as one bit per vocabulary term.

    Texts are deduplicated across ids so that harmless words in repeated texts do not appear
    informative. Null labels and ids are ignored, an id or text with conflicting labels is toxic,
    and null text is treated as empty. With no labelled documents, every text scores 0.5.
    """
    configure_arrow_batch_size(documents.sparkSession)
    with TempWorkspace(documents.sparkSession, "toxicity") as workspace:
        deduplicated_labels = workspace.store(
            _deduplicate_labels_by_text(documents, labels)
        )
        n_rows, base_rate = deduplicated_labels.agg(
            F.count("*"), F.avg("toxic")
        ).first()
        if not n_rows:
            untrained = FactorizationMachine(0.0, np.zeros(0), np.zeros((0, n_factors)))
            return ToxicityModel(np.zeros(0, np.int64), untrained)
        labelled = documents.select("doc_id", "text").join(
            broadcast_if_small(deduplicated_labels), "doc_id"
        )

        term_stats = workspace.store(_score_terms(labelled, base_rate))
        informative = term_stats.filter(F.col("evidence") >= MIN_EVIDENCE)
        informative = informative.orderBy(F.desc("evidence"), "term").limit(
            n_informative_terms
        )
        selected_terms = informative.union(
            term_stats.orderBy(F.desc("n"), "term").limit(n_frequent_terms)
        ).toArrow()
        vocabulary, first_indices = np.unique(
            selected_terms["term"].to_numpy(), return_index=True
        )
        sample = _sample_training_rows(labelled, vocabulary, n_rows, max_training_rows)

    confidence = (
        selected_terms["evidence"].to_numpy()[first_indices] / FULL_EVIDENCE
    ).clip(0.2, 1) ** 2
    bits = np.frombuffer(b"".join(sample["bits"].to_pylist()), np.uint8)
    features = bits.reshape(sample.num_rows, (len(vocabulary) + 7) // 8)
    machine = fit_factorization_machine(
        features, sample["toxic"].to_numpy(), confidence, n_factors, n_steps
    )
    return ToxicityModel(vocabulary, machine)


def with_toxicity_score(
    documents: DataFrame, model: ToxicityModel, column: str = "score"
) -> DataFrame:
    """Add or replace ``column`` with the toxicity probability, based only on the full ``text``.

    All rows are kept. Null or empty text scores the same as text with no vocabulary terms.
    """

    @F.arrow_udf("double")
    def toxicity_score(texts: pa.Array) -> pa.Array:
        return pa.array(map_chunks(model.score, texts))

    return documents.withColumn(column, toxicity_score("text"))


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and term hash of every occurrence of a word or stem."""
    words = tokenize_texts(texts, PUNCTUATION_TRANSLATION)
    word_text_indices = offsets_to_segment_ids(words.bounds)
    text_indices = [word_text_indices]
    hashes = [words.hashes]
    for n_bytes in STEM_BYTES:
        long_words = np.flatnonzero(words.lengths > n_bytes)
        text_indices.append(word_text_indices[long_words])
        hashes.append(mix64(words.heads[long_words] & np.uint64(256**n_bytes - 1)))
    return np.concatenate(text_indices), (
        np.concatenate(hashes) >> (64 - TERM_BITS)
    ).view(np.int64)


def _lookup_term_indices(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct vocabulary indices as a flat array, with per-text offsets."""
    text_indices, terms = _extract_terms(texts)
    term_indices = pc.index_in(terms, pa.array(vocabulary)).fill_null(-1).to_numpy()
    keys = np.sort((text_indices << 32 | term_indices)[term_indices >= 0])
    keys = keys[run_start_mask(keys)]
    return keys & (2**32 - 1), np.searchsorted(keys, np.arange(len(texts) + 1) << 32)


def _deduplicate_labels_by_text(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the lowest labelled ``doc_id`` and the maximum ``toxic`` label per distinct text."""
    toxic = F.max("toxic").alias("toxic")
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    digests = documents.select("doc_id", F.xxhash64("text").alias("digest"))
    labelled = digests.join(
        aggregate_for_skew_join(valid_labels, ["doc_id"], toxic=toxic), "doc_id"
    )
    deduplicated = labelled.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), toxic
    )
    return deduplicated.groupBy("doc_id").agg(toxic)


def _score_terms(labelled: DataFrame, base_rate: float) -> DataFrame:
    """Return each ``term`` with document frequency ``n`` > 1 and its z-score as ``evidence``."""
    row_bits = 63 - TERM_BITS

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_chunks(batches, _COUNTING_BATCH_BYTES):
            text_indices, terms = _extract_terms(batch["text"])
            keys = np.sort(terms << row_bits | text_indices)
            terms, text_indices = np.divmod(keys[run_start_mask(keys)], 2**row_bits)
            offsets = run_offsets(terms)
            n_toxic = segment_sums(
                batch["toxic"].to_numpy()[text_indices], offsets, np.int64
            )
            yield pa.record_batch(
                {"term": terms[offsets[:-1]], "n": np.diff(offsets), "toxic": n_toxic}
            )

    partial_counts = labelled.mapInArrow(
        count_terms, "term bigint, n bigint, toxic bigint"
    )
    n = F.sum("n")
    deviation = F.abs(F.sum("toxic") - base_rate * n)
    z_score = F.zeroifnull(
        F.try_divide(deviation, F.sqrt(n * base_rate * (1 - base_rate)))
    )
    return (
        partial_counts.groupBy("term")
        .agg(n.alias("n"), z_score.alias("evidence"))
        .filter("n > 1")
    )


def _sample_training_rows(
    labelled: DataFrame, vocabulary: np.ndarray, n_rows: int, limit: int
) -> pa.Table:
    """Sample up to ``limit`` rows by id hash, with the ``toxic`` label and term bitmap ``bits``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_chunks(batches):
            term_indices, offsets = _lookup_term_indices(batch["text"], vocabulary)
            has_term = np.zeros((len(batch), len(vocabulary)), bool)
            has_term[offsets_to_segment_ids(offsets), term_indices] = True
            bits = pa.array(map(bytes, np.packbits(has_term, axis=1)), pa.binary())
            yield batch.select(["draw", "toxic"]).append_column("bits", bits)

    sampled = downsample_by_hash(labelled, "doc_id", n_rows, limit)
    encoded = sampled.mapInArrow(encode, "draw double, toxic int, bits binary")
    return encoded.orderBy("draw", "bits").limit(limit).toArrow()
