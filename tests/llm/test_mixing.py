from collections import Counter

import numpy as np
import pytest

from ebbline.llm.mixing import fit_mixture
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, to_sorted_rows

EXAMPLES_SCHEMA = "text string, domain string"
DOMAIN_SYLLABLES = {"north": ["ka", "lo"], "south": ["zu", "wy"], "west": ["be", "fi"]}


def generate_domain_text(domain, seed, n_words=40):
    return prose(seed, n_words, DOMAIN_SYLLABLES[domain])


@pytest.fixture
def examples(bench):
    rows = [
        (generate_domain_text(domain, seed), domain)
        for domain in DOMAIN_SYLLABLES
        for seed in range(30)
    ]
    return bench.table(EXAMPLES_SCHEMA, [*rows, (None, "north"), ("zu", None)])


def test_expected_and_sampled_token_shares_match_targets(
    bench, examples, vocabulary, encode
):
    texts = [generate_domain_text("north", n) for n in range(700)] + [
        generate_domain_text("south", n) for n in range(150)
    ]
    texts += [
        f"{generate_domain_text('north', n, 20)} {generate_domain_text('south', n, 20)}"
        for n in range(150)
    ]
    documents = with_conflicting_columns(
        bench.table(TEXT_SCHEMA, list(enumerate(texts)))
    )
    weights = {"north": 1, "south": 3, "unheard": 5}
    mixture = fit_mixture(
        documents, examples.filter("domain != 'west'"), weights, vocabulary
    )

    rates = mixture.rates().toArrow().sort_by("doc_id").to_pydict()
    assert rates["n_tokens"] == [len(encode(text)) for text in texts]
    assert rates["domain"][:850] == ["north"] * 700 + ["south"] * 150
    token_counts = np.array(rates["n_tokens"])
    posteriors = np.array(rates["posteriors"])
    assert 0.3 < posteriors[850:].min() and min(rates["rate"]) >= 0
    assert rates["rate"][0] < rates["rate"][-1] < rates["rate"][700]
    for column, tolerance in (("rate", 0.002), ("n_copies", 0.04)):
        shares = token_counts * rates[column] @ posteriors / token_counts.sum()
        assert shares == pytest.approx([0.25, 0.75], abs=tolerance)

    sample_df = mixture.sample(documents.repartition(3))
    assert sample_df.columns == documents.columns
    sample_counts = Counter(doc_id for (doc_id,) in to_sorted_rows(sample_df, "doc_id"))
    assert [sample_counts[doc_id] for doc_id in rates["doc_id"]] == rates["n_copies"]


def test_rates_are_bounded_and_unlisted_domains_keep_their_share(
    bench, examples, vocabulary
):
    domains = ["north"] * 50 + ["south"] * 2 + ["west"] * 10
    documents = bench.table(
        TEXT_SCHEMA,
        [(n, generate_domain_text(domain, n)) for n, domain in enumerate(domains)],
    )
    mixture = fit_mixture(
        documents, examples, {"north": 0, "south": 1}, vocabulary, max_rate=3
    )
    rates = {
        (domain, round(rate, 3))
        for domain, rate in to_sorted_rows(mixture.rates(), "domain", "rate")
    }
    assert rates == {("north", 0), ("south", 3), (None, 1)}
    assert mixture.expected[-1] < mixture.target[-1]


@pytest.mark.parametrize("has_examples", [True, False])
def test_assigns_sampling_rate_to_every_edge_case_row(
    bench, examples, vocabulary, encode, has_examples
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "zu wy")]
    examples = examples if has_examples else examples.limit(0)
    documents = bench.table(TEXT_SCHEMA, rows)
    mixture = fit_mixture(
        documents, examples, {"north": 1, "south": 1}, vocabulary, max_steps=3
    )
    assert_rows_equal(
        mixture.rates(),
        [(n, len(encode(text))) for n, text in rows],
        "doc_id",
        "n_tokens",
    )
    assert mixture.sample(documents).count() == sum(
        row[-1] for row in to_sorted_rows(mixture.rates())
    )
    if not has_examples:
        assert_rows_equal(mixture.sample(documents), rows)
