"""Secret detection using regex rules and formats inferred from labeled credentials.

A probabilistic automaton is fitted for each kind of credential. A string that no rule matches is
still flagged if it is far more likely under one of these automata than under a background model of
the corpus. This detects keys of a known format even without a prefix such as ``token =``.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.llm.automata import SYMBOLS, Automaton, count_bigrams, infer_automaton
from ebbline.llm.grouping import sum_arrays, downsample_by_hash, aggregate_for_skew_join
from ebbline.llm.storage import TempWorkspace
from ebbline.llm.words import (
    iter_batch_chunks,
    configure_arrow_batch_size,
    iter_chunk_slices,
)


class SecretRule(NamedTuple):
    """A regex rule whose capture group is a secret if it has at least ``least_length`` characters.

    ``hint`` is a prefilter regex: texts that do not match it are skipped.
    """

    pattern: re.Pattern
    least_length: int
    hint: str


class SecretSpan(NamedTuple):
    """The location of a secret, as the code point range ``start:end``."""

    kind: str
    start: int
    end: int


_Matches = list[tuple[str, re.Match]]

_KEY_NAME_PATTERN = "(?:password|passwd|secret|token|api_?key)"
_VALUE_PATTERN = "[A-Za-z0-9+/_.=-]+"
RULES = {
    "assign": SecretRule(
        re.compile(
            f"""{_KEY_NAME_PATTERN}["']? *[:=] *["']?({_VALUE_PATTERN})""",
            re.IGNORECASE | re.ASCII,
        ),
        12,
        f"(?i){_KEY_NAME_PATTERN}",
    ),
    "access": SecretRule(re.compile("(AKIA[A-Z0-9]+)"), 18, "AKIA"),
    "hex": SecretRule(re.compile("([0-9a-f]{16,})"), 16, "[0-9a-f]{16}"),
}
INFERRED_KIND = "format"
_CANDIDATE_PATTERN = re.compile("[A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{10,}[A-Za-z0-9+/_-]=*")
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})


@dataclass(frozen=True)
class SecretFormats:
    """One automaton per credential kind, plus a background model of non-secret strings."""

    automata: Mapping[str, Automaton]
    ordinary: Automaton
    least_bits: float

    def spans(
        self, texts: pa.Array, whole_matches: bool = False
    ) -> Iterator[list[SecretSpan]]:
        """Yield the secret spans of each text, sorted by start offset and then by rule order."""
        group = 0 if whole_matches else 1
        for chunk in iter_chunk_slices(texts):
            matches = _find_rule_matches(texts[chunk])
            spans = [
                [SecretSpan(kind, *match.span(group)) for kind, match in row_matches]
                for row_matches in matches
            ]
            candidates = (
                list(_find_candidates(texts[chunk], matches)) if self.automata else []
            )
            for idx in self.likely([match[0] for _, match in candidates]):
                row, match = candidates[idx]
                spans[row].append(SecretSpan(INFERRED_KIND, *match.span()))
            yield from (
                sorted(row_spans, key=lambda span: span.start) for row_spans in spans
            )

    def likely(self, values: list[str]) -> np.ndarray:
        """Return the indices of values whose log2 likelihood ratio is at least ``least_bits``.

        The ratio compares the best-fitting secret format with the background model.
        """
        secret_bits = np.full(len(values), np.inf)
        for automaton in self.automata.values():
            secret_bits = np.minimum(secret_bits, automaton.surprise(values))
        finite_indices = np.flatnonzero(np.isfinite(secret_bits))
        background_bits = self.ordinary.surprise(
            [values[idx] for idx in finite_indices]
        )
        return finite_indices[
            background_bits - secret_bits[finite_indices] >= self.least_bits
        ]


def extract_rule_credentials(documents: DataFrame) -> DataFrame:
    """Return the ``kind`` and ``value`` of every rule match, for use as weak labels."""

    def extract_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_chunks(batches):
            records = [
                {"kind": kind, "value": match[1]}
                for row_matches in _find_rule_matches(batch["text"])
                for kind, match in row_matches
            ]
            if records:
                yield pa.RecordBatch.from_pylist(records)

    return _select_utf8_text(documents).mapInArrow(
        extract_matches, "kind string, value string"
    )


def fit_secret_formats(
    credentials: DataFrame,
    documents: DataFrame,
    examples_per_kind: int = 1_000,
    max_example_length: int = 256,
    significance: float = 0.01,
    least_bits: float = 24.0,
) -> SecretFormats:
    """Infer a format for each ``kind`` in ``credentials`` from its ``value`` strings.

    Each format is fitted on a sample of at most ``examples_per_kind`` distinct values. Values that
    are null, longer than ``max_example_length`` or outside the rules' alphabet are ignored. The
    background model is fitted on all ``documents``. A string is flagged if it is at least
    ``2 ** least_bits`` times more likely under a format than under the background model. With no
    examples, detection uses only the rules.
    """
    configure_arrow_batch_size(documents.sparkSession)
    is_valid = F.col("value").rlike(rf"\A{_VALUE_PATTERN}\z") & (
        F.length("value") <= max_example_length
    )
    distinct_df = (
        credentials.select("kind", "value").dropna().filter(is_valid).distinct()
    )
    examples = _sample_examples(distinct_df, examples_per_kind)
    automata = {
        kind: infer_automaton(values, significance) for kind, values in examples.items()
    }
    shape = (len(SYMBOLS), len(SYMBOLS))
    initial_formats = SecretFormats(
        automata, Automaton.of_bigrams(np.zeros(shape)), least_bits
    )

    def count_background_bigrams(chunk: pa.RecordBatch) -> np.ndarray:
        values = [
            match[0]
            for _, match in _find_candidates(
                chunk["text"], _find_rule_matches(chunk["text"])
            )
        ]
        # Exclude likely secrets, which would contaminate the background model and evade detection.
        return count_bigrams(values) - count_bigrams(
            [values[idx] for idx in initial_formats.likely(values)]
        )

    texts = _select_utf8_text(documents)
    counts = sum_arrays(
        texts,
        lambda batch: sum(map(count_background_bigrams, iter_batch_chunks([batch]))),
        shape,
    )
    return SecretFormats(automata, Automaton.of_bigrams(counts), least_bits)


def with_secret_spans(
    documents: DataFrame,
    formats: SecretFormats,
    column: str = "spans",
    whole_matches: bool = False,
) -> DataFrame:
    """Add or replace ``column`` with the ``kind``, ``start`` and ``end`` of each secret in ``text``.

    Offsets are in code points from the start of the text, and ``end`` is exclusive. Each rule finds
    its leftmost matches independently, so spans of different kinds may overlap. All rows are kept;
    null or empty text has no spans. For ``token = value``, the span covers only the value, or the
    full match including the key name if ``whole_matches`` is set.
    """

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def secret_spans(texts: pa.Array) -> pa.Array:
        return pa.array(list(formats.spans(texts, whole_matches)), pa.list_(_SPAN_TYPE))

    return documents.withColumn(column, secret_spans(F.make_valid_utf8("text")))


def redact_secrets(
    documents: DataFrame, formats: SecretFormats, mask: str = "<SECRET>"
) -> DataFrame:
    """Replace secrets in ``text`` with ``mask``, merging overlapping spans and preserving nulls."""

    def redact_text(text: str, spans: list[SecretSpan]) -> str:
        parts, cursor = [], 0
        for _, start, end in spans:
            if start >= cursor:
                parts += [text[cursor:start], mask]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    @F.arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), formats.spans(texts))
        return pa.array(
            [redact_text(text, spans) if spans else text for text, spans in rows],
            pa.string(),
        )

    return documents.withColumn("text", redact_batch(F.make_valid_utf8("text")))


def _sample_examples(credentials: DataFrame, limit: int) -> dict[str, list[str]]:
    """Sample at most ``limit`` values of each kind."""
    examples = defaultdict(list)
    with TempWorkspace(credentials.sparkSession, "credentials") as workspace:
        stored_df = workspace.store(credentials)
        counted_df = stored_df.join(
            aggregate_for_skew_join(stored_df, ["kind"], n_values=F.count("*")), "kind"
        )
        sampled_df = downsample_by_hash(counted_df, "value", F.col("n_values"), limit)
        for _, kind, value in sorted(
            sampled_df.select("draw", "kind", "value").collect()
        ):
            examples[kind].append(value)
    return {kind: values[:limit] for kind, values in examples.items()}


def _select_utf8_text(documents: DataFrame) -> DataFrame:
    return documents.select(F.make_valid_utf8("text").alias("text"))


def _find_rule_matches(texts: pa.Array) -> list[_Matches]:
    matches = [[] for _ in range(len(texts))]
    for kind, rule in RULES.items():
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, rule.hint)
        ).to_pylist():
            matches[row] += [
                (kind, match)
                for match in rule.pattern.finditer(texts[row].as_py())
                if len(match[1]) >= rule.least_length
            ]
    return matches


def _find_candidates(
    texts: pa.Array, matches: list[_Matches]
) -> Iterator[tuple[int, re.Match]]:
    """Yield ``(row, match)`` for key-like strings of 12+ characters not fully covered by rules."""
    for row, (text, row_matches) in enumerate(
        zip(texts.fill_null("").to_pylist(), matches)
    ):
        covered = bytearray(len(text))
        for start, end in (secret.span(1) for _, secret in row_matches):
            covered[start:end] = b"\1" * (end - start)
        for match in _CANDIDATE_PATTERN.finditer(text):
            if covered.find(0, *match.span()) >= 0:
                yield row, match
