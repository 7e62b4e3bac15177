from ebbline.streaming.runs import Mode, Run


def collect_batches(feed, run):
    batches = []
    run.for_each_batch(
        feed.stream,
        lambda batch_df, batch_name: batches.append((batch_name, batch_df.count())),
    )
    return batches


def test_replayed_batch_name_is_stable_across_equivalent_checkpoint_paths(bench):
    feed = bench.feed("n int", [(1,)])
    first = collect_batches(feed, bench.pause)
    bench.forget_last_batch()
    assert (
        collect_batches(feed, Run(f"file://{bench.pause.checkpoint}/", Mode.PAUSE))
        == first
    )


def test_new_checkpoint_at_same_path_generates_new_batch_names(bench):
    feed = bench.feed("n int", [(1,)])
    first = collect_batches(feed, bench.pause)
    (bench.folder / "checkpoint").rename(bench.folder / "earlier-checkpoint")
    second = collect_batches(feed, bench.pause)
    assert len(second) == 1 and second != first


def test_run_with_trigger_interval_stops_once_caught_up(bench):
    feed = bench.feed("n int")
    interval_run = bench.pause.every(200)
    assert collect_batches(feed, interval_run) == []
    feed.send([(1,)], [], [(2,), (3,)])
    assert [n_rows for _, n_rows in collect_batches(feed, interval_run)] == [1, 0, 2]
    assert collect_batches(feed, interval_run) == []
