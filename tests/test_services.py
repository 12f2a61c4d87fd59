"""Tests for fetching and publishing. No network is used: all URLs, credentials and responses are fake."""

import datetime as dt
import io
import json
import time
import urllib.error
import uuid
from unittest import mock
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark.sql import DataFrameWriter

from keywharf.plans.messages.delivery import find_pending_resends, reconcile
from keywharf.plans.messages.publish import publish_snapshot, resend_failed
from keywharf.plans.music.albums import find_page_gaps
from keywharf.plans.responses.crawl import Crawler
from keywharf.shipping import register_module_by_value
from keywharf.sinks.topics import (
    NO_ACK_ERROR,
    FolderDestination,
    KafkaDestination,
    ReceiptDestination,
)
from keywharf.sources.fetch import fetch_by_key
from keywharf.sources.services import (
    HttpClient,
    MusicService,
    ServiceError,
    WeatherService,
)
from keywharf.sources.tables import read_table, scan_query
from tests.builders import make_artist, make_df, table
from tests.support import collect_sorted_rows

register_module_by_value(__name__)

HOST = "https://service.invalid"


def make_http_error(status: int, **headers: str) -> urllib.error.HTTPError:
    return urllib.error.HTTPError(HOST, status, "refused", headers, None)


def make_mock_http(*outcomes: str | Exception) -> HttpClient:
    responses = [
        io.BytesIO(outcome.encode()) if isinstance(outcome, str) else outcome
        for outcome in outcomes
    ]
    return HttpClient(first_pause_seconds=0, open_url=mock.Mock(side_effect=responses))


def test_fetch_requests_each_key_once_and_isolates_failures(spark, tmp_path):
    calls_dir = tmp_path / "calls"
    calls_dir.mkdir()

    def fake_fetch(key: str) -> str:
        (calls_dir / uuid.uuid4().hex).write_text(key)
        if key == "bad":
            raise ConnectionError("HTTP 503")
        return "\ud800" if key == "unstorable" else key.upper()

    requests_df = make_df(
        spark, "key string", [("a",), ("a",), ("",), ("bad",), ("unstorable",), (None,)]
    )
    responses_df = fetch_by_key(requests_df, ["key"], fake_fetch, f"{tmp_path}/landed")
    assert collect_sorted_rows(responses_df, "key", "body") == [
        ("", ""),
        ("a", "A"),
        ("bad", None),
        ("unstorable", None),
    ]
    assert collect_sorted_rows(responses_df.where("key <= 'bad'"), "error") == [
        (None,),
        (None,),
        ("HTTP 503",),
    ]
    assert len(list(calls_dir.iterdir())) == 4


def test_fetch_respects_concurrency_limit(spark, tmp_path):
    def timed_fetch(_key: int) -> str:
        start_time = time.time()
        time.sleep(0.05)
        return json.dumps([start_time, time.time()])

    responses_df = fetch_by_key(
        spark.range(40),
        ["id"],
        timed_fetch,
        f"{tmp_path}/landed",
        tasks=2,
        calls_per_task=2,
    )
    intervals = [
        json.loads(body) for (body,) in collect_sorted_rows(responses_df, "body")
    ]
    assert (
        2
        <= max(
            sum(start <= ts < end for start, end in intervals) for ts, _ in intervals
        )
        <= 4
    )


@pytest.mark.parametrize("seconds", [7, 300])
def test_http_client_retries_transient_errors_and_respects_retry_after(seconds):
    with mock.patch("time.sleep") as mock_sleep:
        assert (
            make_mock_http(
                make_http_error(429, **{"Retry-After": str(seconds)}),
                TimeoutError(),
                "fine",
            ).text(HOST)
            == "fine"
        )
    assert mock_sleep.call_args_list == [mock.call(seconds), mock.call(0)]


@pytest.mark.parametrize(
    ("outcomes", "error"),
    [
        ([make_http_error(404)], "HTTP 404"),
        ([make_http_error(503)] * 3, "HTTP 503"),
        ([urllib.error.URLError("secret")] * 3, "connection failed"),
    ],
)
def test_errors_do_not_leak_api_key(outcomes, error):
    service = WeatherService(HOST, HOST, "secret", make_mock_http(*outcomes))
    with pytest.raises(ServiceError, match=f"^{error}$"):
        service.geocode("Northtown, DE")
    assert "secret" not in repr(service)


def test_access_token_is_reused_until_expired():
    http = make_mock_http(
        '{"access_token": "one"}',
        "first",
        make_http_error(401),
        '{"access_token": "two"}',
        "second",
    )
    service = MusicService(HOST, f"{HOST}/token", "id", "secret", http)
    assert (service.search("a&b", "artist"), service.album_page("x/y", 50)) == (
        "first",
        "second",
    )
    sent_requests = [call.args[0] for call in http.open_url.call_args_list]
    assert [
        (request.full_url.removeprefix(HOST), request.get_header("Authorization"))
        for request in sent_requests
    ] == [
        ("/token", "Basic aWQ6c2VjcmV0"),
        ("/search?q=a%26b&type=artist&limit=2", "Bearer one"),
        ("/artists/x%2Fy/albums?offset=50&limit=50", "Bearer one"),
        ("/token", "Basic aWQ6c2VjcmV0"),
        ("/artists/x%2Fy/albums?offset=50&limit=50", "Bearer two"),
    ]


def test_album_request_includes_groups_and_market():
    http = make_mock_http('{"access_token": "one"}', "page")
    MusicService(
        HOST, f"{HOST}/token", "id", "secret", http, ["album", "single"], "DE"
    ).album_page("a1")
    params = dict(parse_qsl(urlsplit(http.open_url.call_args.args[0].full_url).query))
    assert (params["include_groups"], params["market"]) == ("album,single", "DE")


def small_world(request, timeout: float) -> io.BytesIO:
    url = urlsplit(request.full_url)
    params = dict(parse_qsl(url.query))
    if params.get("q", "").startswith("Down"):
        raise make_http_error(500)
    offset = int(params.get("offset", 0))
    responses = {
        "token": {"access_token": "made-up"},
        "search": {
            f"{params.get('type')}s": {
                "items": [{"id": f"id of {params.get('q')}".lower()}]
            }
        },
        "albums": {
            "items": [{"id": "b"}] * min(2, 5 - offset),
            "offset": offset,
            "limit": 2,
            "total": 5,
        },
        "geocode": [{"lat": 1.5, "lon": 2.5}],
        "weather": {"name": "Northtown"},
    }
    return io.BytesIO(json.dumps(responses[url.path.rsplit("/", 1)[-1]]).encode())


def world_without_limits(request, timeout: float) -> io.BytesIO:
    return io.BytesIO(
        small_world(request, timeout).read().replace(b'"limit": 2, ', b"")
    )


@pytest.mark.parametrize("world", [small_world, world_without_limits])
def test_music_crawl_fetches_all_album_pages_for_top_hits(spark, tmp_path, world):
    search_requests = [
        ("Echo", "artist"),
        ("echo", "artist"),
        ("Down", "artist"),
        ("Song", "track"),
        ("Talk", "podcast"),
    ]
    service = MusicService(
        HOST, f"{HOST}/token", "id", "secret", HttpClient(attempts=1, open_url=world)
    )
    requests_df = make_df(
        spark, "search_term string, item_type string", search_requests
    )
    Crawler(str(tmp_path), dt.datetime(2016, 10, 1)).music(requests_df, service)

    searches_df, pages_df = (
        read_table(spark, str(tmp_path), name)
        for name in ("search_responses", "album_responses")
    )
    assert collect_sorted_rows(searches_df, "search_term", "error") == [
        ("Down", "HTTP 500"),
        ("Echo", None),
        ("Song", None),
        ("echo", None),
    ]
    assert collect_sorted_rows(pages_df, "requested_artist_id") == [("id of echo",)] * 3
    assert find_page_gaps(pages_df).isEmpty()


def test_weather_response_ids_increase_across_crawls(spark, tmp_path):
    cities_df = make_df(
        spark,
        "city string, country string",
        [("North", "DE"), ("Nord", "DE"), ("Down", "DE"), (None, "DE")],
    )
    service = WeatherService(
        f"{HOST}/geocode",
        f"{HOST}/weather",
        "key",
        HttpClient(attempts=1, open_url=small_world),
    )
    run_times = [dt.datetime(2016, 10, 1), dt.datetime(2016, 10, 2)]
    for run_at in run_times:
        Crawler(str(tmp_path), run_at).weather(cities_df, service)
    responses = collect_sorted_rows(
        read_table(spark, str(tmp_path), "weather_responses"),
        "response_id",
        "run_at",
        "requested_lat",
    )
    assert [response[1:] for response in responses] == [
        (run_at, 1.5) for run_at in run_times
    ]


class SingleSlotProducer:
    """Fake producer that buffers one message at a time. The message key determines the delivery outcome."""

    def __init__(self) -> None:
        self.queued = None

    def produce(self, topic, *, key, value, on_delivery) -> None:
        if self.queued:
            raise BufferError
        if key == "refused":
            raise ValueError("too large")
        self.queued = key, on_delivery

    def flush(self, timeout) -> int:
        if self.queued and self.queued[0] != "unanswered":
            self.queued[1]("timed out" if self.queued[0] == "failed" else None, None)
        self.queued = None
        return 0


class AlwaysSucceedingProducer:
    """Fake producer that acknowledges every message immediately."""

    def produce(self, topic, *, key, value, on_delivery) -> None:
        on_delivery(None, None)

    def flush(self, timeout) -> int:
        return 0


def test_publish_records_delivery_receipt_for_every_message(spark, tmp_path):
    artists_df = table(
        spark,
        "stored_artists",
        [
            make_artist(key, "rock")
            for key in ("fine", "failed", "refused", "unanswered")
        ],
    )
    destination = ReceiptDestination(SingleSlotProducer, str(tmp_path))
    assert publish_snapshot(artists_df.coalesce(1), "music", destination) == (4, 1, 3)
    assert collect_sorted_rows(
        destination.read(spark).selectExpr(
            "message_key", "error", "acked_at >= sent_at"
        )
    ) == [
        ("failed", "timed out", True),
        ("fine", None, True),
        ("refused", "too large", None),
        ("unanswered", NO_ACK_ERROR, None),
    ]


def test_failed_messages_are_resent_until_delivered(spark, tmp_path):
    artists_df = table(
        spark,
        "stored_artists",
        [make_artist(key, "rock") for key in ("fine", "failed", "refused")],
    )
    unreliable_sink, reliable_sink = (
        ReceiptDestination(producer_cls, str(tmp_path))
        for producer_cls in (SingleSlotProducer, AlwaysSucceedingProducer)
    )
    publish_snapshot(artists_df, "music", unreliable_sink)

    assert resend_failed(unreliable_sink.read(spark), unreliable_sink) == (2, 0, 2)
    pending_df = find_pending_resends(unreliable_sink.read(spark))
    assert collect_sorted_rows(pending_df, "message_key", "failures_in_a_row") == [
        ("failed", 2),
        ("refused", 2),
    ]
    assert resend_failed(reliable_sink.read(spark), reliable_sink) == (2, 2, 0)
    assert resend_failed(reliable_sink.read(spark), reliable_sink) == (0, 0, 0)
    assert reconcile(artists_df, reliable_sink.read(spark), "music").isEmpty()


def test_publish_snapshot_sends_full_table_each_time(spark, tmp_path):
    artists_df = table(spark, "stored_artists", [make_artist("a1", "rock", None)])
    destination = FolderDestination(str(tmp_path))
    assert [publish_snapshot(artists_df, "music", destination) for _ in range(2)] == [
        (1, 1, 0)
    ] * 2
    payload = '{"id":"a1","name":"Echo","genres":"rock","followers_total":7,"popularity":null}'
    assert (
        collect_sorted_rows(destination.read(spark)) == [("music", "a1", payload)] * 2
    )


def test_kafka_sink_receives_topic_key_and_value_columns(spark, tmp_path):
    original_format = DataFrameWriter.format
    destination = KafkaDestination("broker.invalid:9092", {"path": str(tmp_path)})
    with mock.patch.object(
        DataFrameWriter,
        "format",
        lambda writer, _source: original_format(writer, "parquet"),
    ):
        assert publish_snapshot(spark.range(1), "numbers", destination) == (1, 1, 0)
    assert spark.read.parquet(str(tmp_path)).first().asDict() == {
        "topic": "numbers",
        "key": "0",
        "value": '{"id":0}',
    }


def test_scan_query_prevents_sql_injection_via_parameters_and_table_names(spark):
    make_df(
        spark, "name string", [("plain",), ("x' OR '1' = '1",)]
    ).createOrReplaceTempView("`odd`` name`")
    result_df = scan_query(
        spark,
        "SELECT * FROM IDENTIFIER(:table) WHERE name = :name",
        ["odd` name"],
        name="x' OR '1' = '1",
    )
    assert collect_sorted_rows(result_df) == [("x' OR '1' = '1",)]
