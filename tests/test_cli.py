"""End-to-end CLI tests, from a configuration file to the written output."""

import datetime as dt
import re
from pathlib import Path

import pytest

from keywharf import cli, commands
from keywharf.config import Config, ConfigError
from keywharf.sinks.topics import KafkaDestination
from tests.awkward_tables import write_tables
from tests.builders import make_trip
from tests.support import collect_sorted_rows


@pytest.fixture
def run(spark, awkward_dir, database_url, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(commands, "build_session", lambda _settings: spark)
    config_path = tmp_path / "jobs.toml"
    config_path.write_text(f"""
        data_dir = "{awkward_dir}"
        warehouse = "{tmp_path}/warehouse"
        report_folder = "{tmp_path}/reports"
        messages.folder = "{tmp_path}/topic"
        database = {{ url = "{database_url}", schema = "music" }}
        """)

    def run_command(*args: str) -> str:
        cli.main(["--config", str(config_path), *args])
        return capsys.readouterr().out

    return run_command


def test_queries_can_be_listed_and_run(spark, run, tmp_path):
    assert "weather_gaps" in run("list")
    run("query", "delivery_report", "--output", f"{tmp_path}/result")
    assert spark.read.parquet(f"{tmp_path}/result").count() == 3


def test_backfill_skips_already_reported_month(run):
    assert run("report", "--month", "2016-08").endswith("station_daily_trips_2016-08\n")
    assert [line[-7:] for line in run("report").splitlines()] == [
        "1969-12",
        "2016-03",
        "2016-07",
        "2016-09",
    ]


def test_loaded_rows_are_written_to_database_and_published(spark, run, tmp_path):
    assert "rows_added" in run("load", "today", "--only", "artists", "--to-database")
    assert run("publish-loaded", "today") == "sent 29, delivered 29, failed 0\n"
    assert (
        run("publish", "artists", "--from-database", "--topic", "copy")
        == "sent 29, delivered 29, failed 0\n"
    )
    assert (
        run("publish-loaded", "today", "--from-database")
        == "sent 29, delivered 29, failed 0\n"
    )
    topic_counts_df = spark.read.parquet(f"{tmp_path}/topic").groupBy("topic").count()
    assert collect_sorted_rows(topic_counts_df) == [("copy", 29), ("music_data", 58)]
    assert (
        run("publish-loaded", "today", "--changes-only")
        == "sent 3, delivered 3, failed 0\n"
    )


def test_queries_read_loaded_table_and_earlier_runs_can_be_skipped(
    spark, run, tmp_path
):
    run("load", "today", "--only", "artists", "--runs-from", "2016-10-04T02:00+02:00")
    run("query", "artist_discography", "--output", f"{tmp_path}/profiles")
    profile = (
        spark.read.parquet(f"{tmp_path}/profiles").where("artist_id = 'a1'").first()
    )
    assert profile.genre_list == ["punk", "rock", "rock "]

    assert run("superseded") == ""
    run("load", "tomorrow", "--only", "artists")
    superseded_parents = [Path(folder).parent for folder in run("superseded").split()]
    assert superseded_parents == [
        tmp_path / "warehouse/artists" / name for name in ("data", "_replaced")
    ]


def test_parameters_are_passed_to_queries_and_extracts(spark, run, tmp_path):
    run("query", "weather_gaps", "--set", "hours=1000", "--output", f"{tmp_path}/gaps")
    assert spark.read.parquet(f"{tmp_path}/gaps").count() == 1

    sql = "SELECT * FROM IDENTIFIER(:table) WHERE load_date = :day AND start_station_name = :name"
    parameters = ("--set", "day=2016-09-01", "--set", "name=Dock C")
    assert (
        run("extract", "bike_trips", sql, f"{tmp_path}/late", *parameters) == "1 rows\n"
    )


def test_late_trips_are_restated_once(run):
    assert "Dock C" in run("restate", "2016-08-31")
    assert "Dock C" not in run("restate", "2016-08-31")


def test_restate_writes_all_changed_rows(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(commands, "build_session", lambda _settings: spark)
    late_trips = [
        make_trip(
            "2016-08-01", start_station_name=f"Dock {n}", load_date=dt.date(2016, 9, 9)
        )
        for n in range(45)
    ]
    config = Config(
        {
            "data_dir": str(write_tables(tmp_path, {"bike_trips": late_trips})),
            "warehouse": f"{tmp_path}/out",
        }
    )
    for _ in range(2):
        commands.restate(config, cutoff=dt.date(2016, 8, 31))
    (first_count, path), (rerun_count, _) = re.findall(
        r"all (\d+) changed rows are in (.*)", capsys.readouterr().out
    )
    assert (first_count, rerun_count, spark.read.parquet(path).count()) == (
        "45",
        "0",
        45,
    )


def test_fold_command_compacts_stream_batches(run, awkward_dir):
    assert run("fold", "artists-copy") == "folded 0 batches\n"
    run("stream", "artists-copy", f"{awkward_dir}/sent_messages*")
    assert run("fold", "artists-copy") == "folded 1 batches\n"
    assert run("superseded").endswith("changes/0000000001\n")


def test_rejected_weather_runs_report_reasons(run):
    assert "[long_country, null_key, overflow, repeated_key]" in run(
        "load-weather-runs"
    )


def test_stream_resumes_from_checkpoint(spark, run, awkward_dir, tmp_path):
    for _ in range(2):
        run("stream", "publish", f"{awkward_dir}/stored_artists*")
    assert spark.read.parquet(f"{tmp_path}/topic").count() == 27


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["fetch", "music"], "needs the setting music.base_url"),
        (["query", "weather_gaps", "--set", "days=2"], "no parameter days"),
        (["query", "weather_gaps", "--set", "hours=six"], "needs a value like 6"),
        (["publish", "no_such_table"], "Path does not exist"),
        (["publish", "stored_weather"], "has no column id"),
        (["load", "today", "--strict"], "do not fit artists"),
        (["publish-loaded", "never", "--wait", "0"], "did not finish"),
        (
            ["publish-loaded", "never", "--wait", "0", "--from-database"],
            "artists.copied did not finish",
        ),
    ],
)
def test_failed_commands_exit_with_error_message(run, capsys, arguments, complaint):
    with pytest.raises(SystemExit, match="1"):
        run(*arguments)
    assert complaint in capsys.readouterr().err


def test_example_config_is_complete(monkeypatch):
    config = Config.read(Path(__file__).parent.parent / "example.toml")
    monkeypatch.delenv("WEATHER_API_KEY", raising=False)
    with pytest.raises(ConfigError, match="WEATHER_API_KEY"):
        config.weather_service()
    # These are dummy credentials for the test.
    for env_var in (
        "MUSIC_CLIENT_ID",
        "MUSIC_CLIENT_SECRET",
        "WEATHER_API_KEY",
        "DATABASE_PASSWORD",
    ):
        monkeypatch.setenv(env_var, "made-up")
    assert "made-up" not in repr(
        (config.music_service(), config.weather_service(), config.database())
    )
    assert (config.music_service().album_groups, config.music_service().market) == (
        ["album"],
        "US",
    )
    assert config.destination() == KafkaDestination("broker.example:9092")
    assert config.table_ref("stored_albums") == "hdfs:///data/raw/stored_albums.parquet"
