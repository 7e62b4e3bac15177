import random
from collections import Counter

import numpy as np
import pytest

from ebbline.jobs import features
from ebbline.jobs.click_model import score_new_showings
from tests.support import assert_rows_equal, to_sorted_rows


def make_action(action_id, action_type, user_id=1, feed_id=1, arrival_ms=0):
    return action_id, arrival_ms, None, None, user_id, feed_id, action_type


def test_later_update_overrides_only_populated_fields(bench):
    updates = [(1, 9, 7, (0, None, 0.6)), (2, 5, 7, (1, 2, 0.5)), (3, 5, 8, None)]
    merged_df = features.merge_user_records(bench.table("feature_updates", updates))
    assert_rows_equal(merged_df, [(7, 1, 2, 0.6), (8, 0, 0, 0.0)])


def test_feed_features_are_merged_across_batches_and_restarts(bench):
    def make_update(seq, *values):
        return seq, seq, None, None, 7, (*values, 0, 0, 0.0, 0, 0, 0.0)

    source = bench.feed("feature_updates", [make_update(1, 1, 2, 0.5)])
    features.track_feed_records(source.stream, bench.output, bench.pause)
    source.send([make_update(3, 0, -1, 0.0), make_update(2, None, 9, 0.6)])
    merged_df = features.track_feed_records(source.stream, bench.output, bench.finish)
    assert_rows_equal(merged_df, [(7, 1, -1, 0.6, 0, 0, 0.0, 0, 0, 0.0)])


def test_user_clicks_deduplicate_redelivered_actions_across_runs(bench):
    first_batch = [
        make_action(1, "click"),
        make_action(2, "click"),
        make_action(3, "play"),
    ]
    source = bench.feed("feed_actions", first_batch)
    assert_rows_equal(
        features.track_user_clicks(source.stream, bench.output, bench.pause),
        [(1, 2, 0, 0.0)],
    )
    bench.forget_last_batch()
    source.send(
        [
            *first_batch,
            make_action(4, "reveal", arrival_ms=10**9),
            make_action(5, "reveal", user_id=2),
        ]
    )
    counts_df = features.track_user_clicks(source.stream, bench.output, bench.finish)
    assert_rows_equal(counts_df, [(1, 2, 1, 2.0), (2, 0, 1, 0.0)])


def test_refresh_user_features_is_idempotent(bench):
    updates_df = bench.table(
        "feature_updates", [(1, 0, 1, (5, 6, 0.7)), (2, 0, 2, (1, 1, 1.0))]
    )
    actions_df = bench.table(
        "feed_actions", [make_action(1, "reveal"), make_action(2, "click", user_id=3)]
    )
    expected = [
        (1, 5, 1, 0.7, "both"),
        (2, 1, 1, 1.0, "stored"),
        (3, 1, 0, 0.0, "fresh"),
    ]
    for _ in range(2):
        assert_rows_equal(
            features.refresh_user_features(updates_df, actions_df, bench.output),
            expected,
        )


def test_export_attributes_preserves_numeric_literals(bench):
    numbers = [
        "9007199254740993.0",
        "1e-400",
        "1e400",
        "-0.10",
        "123456789012345678901234567890",
    ]
    values = {**dict(zip("abcde", numbers)), "nested": '[1e400,{"n":0.10},"2.50"]'}
    entries = ", ".join(f'"{name}": {value}' for name, value in values.items())
    # All payloads after the first are deliberately invalid JSON.
    payloads = [
        f'{{"1.0": "say \\"1.0,\\"", {entries} }}',
        '{"a":01}',
        '{"a":1.}',
        "{1.5:2}",
    ]
    rows = [
        (*make_action(i, "play"), None, None, payload)
        for i, payload in enumerate(payloads)
    ]
    exported_df = features.export_attributes(
        bench.table("feed_actions", rows), bench.output
    )
    assert_rows_equal(
        exported_df, [(0, *entry) for entry in {**values, "1.0": 'say "1.0,"'}.items()]
    )


def generate_impressions(n_impressions=4_001):
    """Generate one impression per millisecond, with a click probability that grows with feed ID."""
    rng = random.Random(4)
    actions = []
    for i in range(n_impressions):
        user_id, feed_id = rng.randrange(300 + i // 10), rng.randrange(30)
        action_types = (
            ["reveal", "click"] if rng.random() < feed_id / 40 else ["reveal"]
        )
        actions += [
            make_action(2 * i + j, action_type, user_id, feed_id, i)
            for j, action_type in enumerate(action_types)
        ]
    return actions


def compute_auc(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels, None] - scores[None, ~labels]).mean() + 1) / 2


def test_click_model_ranks_held_out_impressions_without_label_leakage(bench):
    actions, cutoff_ms = generate_impressions(), 3_000
    edge_cases = [
        *actions[:50],
        make_action(-1, "click", None),
        make_action(-2, "play", arrival_ms=10**9),
    ]
    scored = to_sorted_rows(
        score_new_showings(bench.table("feed_actions", actions + edge_cases))
    )

    first_impression_ms = {
        row[4:6]: row[1] for row in actions[::-1] if row[6] == "reveal"
    }
    clicked = {row[4:6] for row in actions if row[6] == "click"}
    held_out = [
        (*pair, pair in clicked)
        for pair, time_ms in first_impression_ms.items()
        if time_ms >= cutoff_ms
    ]
    assert sorted(row[:3] for row in scored) == sorted(held_out)

    train_counts = Counter((row[5], row[6]) for row in actions if row[1] < cutoff_ms)
    _, feed_ids, labels, scores = zip(*scored)
    feed_ctrs = [
        train_counts[feed_id, "click"] / train_counts[feed_id, "reveal"]
        for feed_id in feed_ids
    ]
    assert all(0 < score < 1 for score in scores)
    assert compute_auc(scores, labels) > compute_auc(feed_ctrs, labels) - 0.02

    masked_actions = [
        row for row in actions if row[6] == "reveal" or row[1] < cutoff_ms
    ]
    rescored = to_sorted_rows(
        score_new_showings(bench.table("feed_actions", masked_actions))
    )
    assert [row[3] for row in rescored] == pytest.approx(scores, abs=1e-6)


def test_click_model_scores_cold_start_pairs_without_training_clicks(bench):
    actions = [make_action(1, "reveal"), make_action(2, "reveal", 2, 2, arrival_ms=100)]
    assert_rows_equal(
        score_new_showings(bench.table("feed_actions", actions)), [(2, 2, False, 1 / 3)]
    )
