import math
import random
import zlib

import pytest

from ebbline.llm import queries
from ebbline.llm.quality import fit_quality_model, filter_by_quality, with_quality_score
from ebbline.llm.toxicity import fit_toxicity_model, with_toxicity_score
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    prose,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows_equal, to_sorted_rows

TOXIC_LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_low_quality_text(seed):
    """Generate synthetic low-quality text: all caps, excessive symbols or repeated words."""
    words = prose(seed).split()
    variants = [
        "!! ".join(words).upper(),
        "### ".join(words),
        " ".join(sorted(words[:5] * 16)),
    ]
    return variants[seed % 3]


def remark(seed):
    """Generate a text and its label, toxic only if a word is paired with its matching fake group."""
    rng = random.Random(seed)
    word_index = rng.randrange(2)
    group_index = rng.randrange(2)
    text = f"{prose(seed, 10)} {['zork', 'wug'][word_index]} {['Quux', 'Fyx'][group_index]}!"
    return text, int(word_index == group_index)


def test_learns_quality_and_class_prior_without_negative_labels(bench):
    good_rows = [(n, prose(n)) for n in range(600)]
    bad_rows = [(n, generate_low_quality_text(n)) for n in range(600, 1_000)]
    documents = with_conflicting_columns(
        bench.table(TEXT_SCHEMA, good_rows + bad_rows + [(None, None)])
    )
    trusted_df = bench.table(
        "doc_id bigint", [[n] for n in [*range(250), 0, 0, None, 9_999]]
    )
    model = fit_quality_model(documents, trusted_df)
    assert model.prior == pytest.approx(0.6, abs=0.05)

    filtered_df = filter_by_quality(documents, model)
    assert filtered_df.columns == documents.columns
    retained_ids = {doc_id for (doc_id,) in to_sorted_rows(filtered_df, "doc_id")}
    assert retained_ids <= set(range(600)) and len(retained_ids) >= 590

    edge_case_df = with_conflicting_columns(
        bench.table(TEXT_SCHEMA, list(enumerate(EDGE_CASE_TEXTS)))
    )
    scores = dict(
        to_sorted_rows(with_quality_score(edge_case_df, model), "doc_id", "score")
    )
    assert [scores[0], scores[1], scores[2]] == [0, 0, 0]
    assert len(scores) == len(EDGE_CASE_TEXTS) and all(
        0 <= score <= 1 for score in scores.values()
    )


def test_quality_score_is_neutral_without_trusted_documents(bench):
    documents = bench.table(TEXT_SCHEMA, [(1, "some words"), (2, None)])
    model = fit_quality_model(documents, documents.limit(0))
    assert math.isnan(model.prior)
    assert_rows_equal(
        with_quality_score(documents, model), [(1, 0.5), (2, 0.0)], "doc_id", "score"
    )


@pytest.mark.parametrize(
    ("n_factors", "least", "most"), [(8, 0.98, 1.0), (0, 0.0, 0.65)]
)
def test_learning_term_interactions_requires_latent_factors(
    bench, n_factors, least, most
):
    samples = list(map(remark, range(1_600)))
    documents = bench.table(
        TEXT_SCHEMA, [(n, text) for n, (text, _) in enumerate(samples)]
    )
    labels = bench.table(
        TOXIC_LABELS_SCHEMA, [(n, samples[n][1]) for n in range(1_300)]
    )
    model = fit_toxicity_model(documents, labels, n_factors, max_training_rows=1_000)
    held_out = to_sorted_rows(
        with_toxicity_score(documents.filter("doc_id >= 1300"), model),
        "doc_id",
        "score",
    )
    assert (
        least
        <= sum((score >= 0.7) == samples[n][1] for n, score in held_out) / 300
        <= most
    )


def test_duplicate_documents_do_not_affect_either_model(bench):
    def fit_weights(n_copies):
        texts = [
            generate_low_quality_text(n) if n % 4 == 0 else prose(n) for n in range(120)
        ] + [generate_low_quality_text(0)] * n_copies
        documents = bench.table(TEXT_SCHEMA, list(enumerate(texts)))
        labels = documents.selectExpr(
            "doc_id", "int(doc_id % 4 = 0 OR doc_id >= 120) AS toxic"
        )
        quality_model = fit_quality_model(
            documents, labels.filter("toxic = 0"), prior=0.75, max_steps=3
        )
        return [
            *quality_model.weights,
            *fit_toxicity_model(documents, labels, n_steps=20).machine.weights,
        ]

    assert fit_weights(n_copies=500) == pytest.approx(fit_weights(n_copies=0))


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(0, 1), (3, 1)],
        [(None, 1), (1, None), (2, 7), (3, 0), (3, 1), (8, 0), (9, 1), (9, 1)],
    ],
)
def test_toxicity_scoring_handles_edge_case_rows(bench, nothing_is_small, labels):
    rows = [*enumerate(EDGE_CASE_TEXTS), (9, EDGE_CASE_TEXTS[9]), (None, "one")]
    documents = with_conflicting_columns(bench.table(TEXT_SCHEMA, rows))
    model = fit_toxicity_model(
        documents, with_conflicting_columns(bench.table(TOXIC_LABELS_SCHEMA, labels))
    )
    scores = to_sorted_rows(with_toxicity_score(documents, model), "doc_id", "score")
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[0] == dict(scores)[1] and dict(scores)[3] == dict(scores)[None]


@pytest.mark.parametrize(
    ("query", "label", "folds", "held", "threshold", "least_f1"),
    [
        (queries.quality_scores, "quality", 5, 0, 0.3, 0.99),
        (queries.toxicity_scores, "toxic", 3, 1, 0.7, 0.88),
    ],
)
class TestQueries:
    def test_held_out_f1_meets_minimum(
        self, spark, data_root, query, label, folds, held, threshold, least_f1
    ):
        data_dir = data_root / "sf0.1"
        true_labels = {
            row["doc_id"]: row[label] for row in read_rows(data_dir, "labels")
        }
        rows = to_sorted_rows(query(spark, str(data_dir)))
        for doc_id, held_out, score, predicted in rows:
            assert held_out == (zlib.crc32(str(doc_id).encode()) % folds == held)
            assert predicted == (score >= threshold)
        outcomes = [
            true_labels[row[0]] + row[3]
            for row in rows
            if row[1] and row[0] in true_labels
        ]
        assert 2 * outcomes.count(2) / sum(outcomes) >= least_f1

    def test_held_out_labels_and_metadata_do_not_leak_into_scores(
        self, spark, tmp_path_factory, query, label, folds, held, threshold, least_f1
    ):
        def compute_scores(flip):
            texts = [
                generate_low_quality_text(n) if n % 4 == 0 else prose(n)
                for n in range(200)
            ]
            documents = [
                (n, text, f"{flip}", f"{flip}", 0) for n, text in enumerate(texts)
            ]
            flip_mask = [
                flip * (zlib.crc32(str(n).encode()) % folds == held) for n in range(200)
            ]
            labels = [
                (n, (n % 4 > 0) ^ flipped, (n % 4 == 0) ^ flipped)
                for n, flipped in enumerate(flip_mask)
            ]
            corpus_dir = tmp_path_factory.mktemp("corpus")
            return query(
                spark, str(write_corpus(corpus_dir, documents=documents, labels=labels))
            )

        assert_rows_equal(
            compute_scores(flip=1), to_sorted_rows(compute_scores(flip=0))
        )
