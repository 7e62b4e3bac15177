"""All credentials in this file are fake test data."""

import hashlib
import random
import re
import string

import numpy as np

from ebbline.llm import queries
from ebbline.llm.automata import infer_automaton
from ebbline.llm.secret_scan import (
    fit_secret_formats,
    redact_secrets,
    extract_rule_credentials,
    with_secret_spans,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    prose,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows_equal, to_sorted_rows

SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", SECRET_ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
]
REFERENCE_RULES += [("hex", "[0-9a-f]+", 0, 16)]


def key(seed, prefix="demo_", alphabet=string.ascii_letters + string.digits):
    return prefix + "".join(random.Random(seed).choices(alphabet, k=24))


def reference_secret_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [
        f"{kind}:{start}:{end}"
        for kind, start, end in sorted(spans, key=lambda span: span[1])
    ]


def test_state_merging_generalises_without_mixing_formats():
    formats = [("up_", string.ascii_uppercase), ("no-", string.digits)]
    automaton = infer_automaton(
        key(seed, *fmt) for fmt in formats for seed in range(150)
    )
    assert len(automaton.targets) <= 10
    assert np.allclose((2**-automaton.bits).sum(axis=1), 1)
    unseen_keys = [key(seed, *fmt) for fmt in formats for seed in range(1_000, 1_050)]
    assert np.isfinite(automaton.surprise(unseen_keys)).all()
    invalid_keys = [key(1, "up_", string.digits), key(1, "", string.digits), "up", ""]
    assert np.isinf(automaton.surprise(invalid_keys)).all()
    short_bits, medium_bits, long_bits = automaton.surprise(
        [f"no-{'12' * n}" for n in (20, 120, 220)]
    )
    assert np.isclose(long_bits - medium_bits, medium_bits - short_bits)


def test_learned_format_detects_bare_secrets_without_false_positives(bench):
    clean_texts = [
        f"{prose(n)} internationalisation well-established getAccessToken"
        for n in range(50)
    ]
    clean_texts += ["order 1741698000123 of ABSOLUTELYNOTHING", *EDGE_CASE_TEXTS]
    assignment_texts = [
        f"token = {key(n)} and {key(n, '', '0123456789abcdef')}" for n in range(40)
    ]
    bare_secret_texts = [f"🙂 see {key(n)}." for n in range(100, 120)]
    rows = [(1, text) for text in clean_texts + assignment_texts + bare_secret_texts]
    documents = with_conflicting_columns(bench.table(TEXT_SCHEMA, rows))
    formats = fit_secret_formats(extract_rule_credentials(documents), documents)

    spans = dict(to_sorted_rows(with_secret_spans(documents, formats), "text", "spans"))
    assert all(spans[text] == [] for text in clean_texts)
    assert all(
        spans[text] == [{"kind": "format", "start": 6, "end": 35}]
        for text in bare_secret_texts
    )
    redacted_df = redact_secrets(documents, formats, "*")
    assert redacted_df.columns == documents.columns
    expected = clean_texts + ["token = * and *"] * 40 + ["🙂 see *."] * 20
    assert_rows_equal(redacted_df, [[text] for text in expected], "text")


def test_merges_overlapping_secrets_and_ignores_invalid_examples(bench):
    documents = bench.table(
        TEXT_SCHEMA, [(None, f"a passwd:x{'0' * 16}AKIA{'Z' * 14} b")]
    )
    invalid_examples = [
        ("k", None),
        (None, "abc"),
        ("k", "é"),
        ("k", ""),
        ("k", "a" * 300),
        ("k", "a\n"),
    ]
    formats = fit_secret_formats(
        bench.table("kind string, value string", invalid_examples), documents
    )
    assert not formats.automata
    assert_rows_equal(
        redact_secrets(documents, formats), [(None, "a passwd:<SECRET> b")]
    )


def test_query_spans_match_reference_rules(spark, sample_dir, tmp_path):
    texts = [
        row["text"] for row in read_rows(sample_dir, "documents")
    ] + EDGE_CASE_TEXTS
    texts += [f"🙂 API_KEY' : \"{'a' * n}" for n in (11, 12, 15, 16)]
    texts += [f"xAKIA{'7' * n}" for n in (13, 14, 16)]
    texts += [
        "token=secret= abcdefghijklmno",
        "ſecret=abcdefghijklmno",
        "token\t=abcdefghijklmno",
    ]
    documents = [(n, text, None, None, None) for n, text in enumerate(texts)]
    rows = to_sorted_rows(
        queries.secret_spans(spark, str(write_corpus(tmp_path, documents=documents)))
    )
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, spans in rows:
        expected_spans = reference_secret_spans(texts[doc_id])
        assert counts == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind, *_ in REFERENCE_RULES
        ]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span and not span.startswith("format")
        ] == expected_spans


def test_query_assignment_span_starts_at_keyword(spark, tmp_path):
    expected = {
        '🙂 token = "0123456789abcdef"': "assign:2:27,hex:11:27",
        "my_ApiKey:zzzzzzzzzzzz": "assign:3:22",
        "password = zzzzzzzzzzz": "",
    }
    documents = [(n, text, None, None, None) for n, text in enumerate(expected)]
    result_df = queries.secret_spans(
        spark, str(write_corpus(tmp_path, documents=documents))
    )
    digests = [
        hashlib.sha256(spans.encode()).hexdigest() for spans in expected.values()
    ]
    assert_rows_equal(
        result_df,
        zip(range(3), digests, expected.values()),
        "doc_id",
        "base_sha256",
        "spans",
    )
