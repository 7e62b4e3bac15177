import pytest

from ebbline import cli
from ebbline.sources.topics import Consumer
from tests.event_cases import BOUNDARY_EVENTS
from tests.support import assert_rows_equal, message, wait_until


def run(bench, command):
    save_path = bench.path("saved")
    cli.main([*command.split(), "--save", save_path])
    return bench.spark.read.parquet(save_path)


def test_every_job_has_a_command_with_help(capsys):
    parser = cli.build_parser()
    for command in ([], *[[job.__name__.replace("_", "-")] for job in cli.JOBS]):
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([*command, "--help"])
        assert exc_info.value.code == 0 and "usage" in capsys.readouterr().out


def test_streaming_job_accepts_window_size_and_delay(bench):
    events_path = bench.feed("keyed_events", BOUNDARY_EVENTS).path
    folded_df = run(
        bench,
        f"fold-windows --events {events_path} --output {bench.output} --checkpoint {bench.path('c')} "
        "--size-ms 100000 --delay-ms 99000",
    )
    assert_rows_equal(folded_df, zip(["[[1,2],3]", "4", "[5,6]"]), "folded")


def test_follow_mode_prints_results_incrementally(bench, capsys):
    events_path = bench.feed("keyed_events", BOUNDARY_EVENTS).path
    command = f"fold-windows --events {events_path} --output {bench.output} --mode follow --checkpoint"
    with bench.following(
        lambda: cli.main([*command.split(), bench.path("c")])
    ) as query:
        wait_until(lambda: "[1,2]" in capsys.readouterr().out)
        query.processAllAvailable()


def test_batch_job_accepts_list_arguments(bench):
    events_path = bench.feed("keyed_events", BOUNDARY_EVENTS).path
    sweep_df = run(
        bench,
        f"sweep-window-delays --events {events_path} --sizes-ms 10000 --delays-ms 0 5100",
    )
    assert_rows_equal(sweep_df, [(0, 2), (5_100, 0)], "delay_ms", "n_late")


def test_consumer_accepts_topics_and_consumer_group(bench):
    source_path = bench.feed(
        "topic_records", [message(0, "a"), message(0, "b", "other")]
    ).path
    consumed_df = run(
        bench,
        f"consume-topics --source {source_path} --output {bench.output} --checkpoint {bench.path('c')} "
        "--topics other --group mine --cache-batches",
    )
    assert_rows_equal(consumed_df, [("b",)], "msg_text")
    assert (bench.folder / "c" / "group-mine").is_dir()


def test_topic_streaming_job_accepts_kafka_consumer_config(bench, monkeypatch):
    source = bench.feed("topic_records", [message(0, "a")])
    calls = []

    def fake_stream_topics(_, *args):
        calls.append(args)
        return source.stream

    monkeypatch.setattr(cli, "stream_topics", fake_stream_topics)
    archived_df = run(
        bench,
        f"archive-topic --records kafka://broker:9092 --output {bench.output} "
        f"--checkpoint {bench.path('c')} --batch-limit 10 --property security.protocol=SSL",
    )
    expected_config = Consumer(batch_limit=10, properties={"security.protocol": "SSL"})
    assert calls == [("kafka://broker:9092", ["speed"], expected_config)]
    assert_rows_equal(archived_df, [("a", 1)])


def test_prints_result_when_no_save_path_is_given(spark, capsys):
    cli.main(["count-words"])
    assert "tide" in capsys.readouterr().out
