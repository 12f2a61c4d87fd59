"""CLI command handlers. Each handler's docstring is its help text, and its keyword arguments are its options."""

import datetime as dt
import inspect
from collections.abc import Sequence
from functools import partial
from numbers import Real

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import desc

from keywharf.config import Config, ConfigError
from keywharf.plans.messages.publish import publish_snapshot, resend_failed
from keywharf.plans.responses.crawl import Crawler
from keywharf.plans.trips.report import (
    REPORT_SPEC,
    backfill,
    publish_month,
    report_name,
)
from keywharf.plans.trips.restatement import merge_late_trips, write_initial_report
from keywharf.plans.weather.load import load_valid_runs
from keywharf.plans.workflows.jobs import LOADS, LoadJob
from keywharf.plans.workflows.progress import with_retries
from keywharf.registry import discover_queries, get_parameter_defaults
from keywharf.schemas import STORED_TABLES, WEATHER, TableSpec
from keywharf.session import build_session
from keywharf.sinks.datasets import list_replaced_datasets
from keywharf.sinks.keyed_table import KeyedTable
from keywharf.sinks.topics import DeliveryReport, ReceiptDestination
from keywharf.sources import tables
from keywharf.sources.database import DatabaseTable, scan_jdbc
from keywharf.streaming import jobs as streams
from keywharf.streaming.arrivals import FileStreamSource
from keywharf.workspace import WriteResult

Parameters = Sequence[tuple[str, object]]

STREAM_TABLES = {
    "trips-report": REPORT_SPEC,
    "delivery-counts": streams.DELIVERY_COUNTS,
    "weather-history": streams.LIVE_WEATHER_SPEC,
    "artists-copy": streams.ARTISTS_REPLICA,
}

# Streams that only append change batches alongside their base table.
LIVE_TABLES = {
    "weather-history": streams.live_weather,
    "artists-copy": streams.live_artists,
}


def _build_spark_session(config: Config) -> SparkSession:
    return build_session(config.get("spark", {}))


def _table_path(config: Config, spec: TableSpec) -> str:
    return f"{config.get('warehouse')}/{spec.name}"


def _stream_path(config: Config, job: str, part: str) -> str:
    return f"{config.get('warehouse')}/streams/{job}/{part}"


def _value_type(value: object) -> type:
    return next(
        type_
        for type_ in (bool, Real, str, dt.date, Sequence, object)
        if isinstance(value, type_)
    )


def _print_delivery_summary(delivery: DeliveryReport) -> None:
    print(
        f"sent {delivery.sent}, delivered {delivery.delivered}, failed {delivery.failed}"
    )


def _print_write_summary(
    result: WriteResult, label: str, order_by: Sequence[str | Column]
) -> None:
    result.rows.orderBy(*order_by).show(truncate=False)
    print(f"all {result.row_count} {label} are in {result.path}")


def list_queries(_config: Config) -> None:
    """List the built-in queries and their parameters."""
    for name, query_fn in discover_queries().items():
        print(f"{name:32}{inspect.getdoc(query_fn).splitlines()[0]}")
        for parameter, default in get_parameter_defaults(query_fn).items():
            print(f"{'':36}{parameter} = {default}")


def query(
    config: Config,
    *,
    name: str,
    data_dir: str | None,
    output: str | None,
    parameters: Parameters,
) -> None:
    """Run a built-in query, and write its result or show the first rows."""
    query_fn = discover_queries()[name]
    defaults = get_parameter_defaults(query_fn)
    for parameter, value in parameters:
        if parameter not in defaults:
            raise ConfigError(f"{name} has no parameter {parameter}")
        if _value_type(value) != _value_type(defaults[parameter]):
            raise ConfigError(
                f"{parameter} needs a value like {defaults[parameter]}, not {value}"
            )
    spark = _build_spark_session(config)
    result_df = query_fn(
        spark, data_dir or partial(config.current_ref, spark), **dict(parameters)
    )
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()


def extract(
    config: Config, *, table: str, sql: str, output: str, parameters: Parameters
) -> None:
    """Run a SQL query and write its result. Reference the table as IDENTIFIER(:table) and parameters as :name."""
    spark = _build_spark_session(config)
    with tables.as_view(
        tables.scan_table(spark, config.current_ref(spark, table))
    ) as view:
        print(
            f"{tables.extract(spark, sql, view, output, **dict(parameters)).row_count} rows"
        )


def report(config: Config, *, month: dt.date | None, require_station_id: bool) -> None:
    """Publish the daily trips report as CSV for one month, or backfill all missing months."""
    inputs = config.table_ref("bike_trips"), config.table_ref("bike_stations")
    folder = config.get("report_folder")
    spark = _build_spark_session(config)
    if month:
        print(
            with_retries(
                lambda: publish_month(spark, *inputs, month, folder, require_station_id)
            ).path
        )
    else:
        for published_month in with_retries(
            lambda: backfill(spark, *inputs, folder, require_station_id)
        ):
            print(f"{folder}/{report_name(published_month)}")


def restate(config: Config, *, cutoff: dt.date) -> None:
    """Merge trips loaded after the cutoff date into the warehouse report table, and show the changed rows."""
    path = _table_path(config, REPORT_SPEC)
    spark = _build_spark_session(config)
    table = KeyedTable(spark, path, REPORT_SPEC)
    inputs = [
        tables.scan_table(spark, config.table_ref(name))
        for name in ("bike_trips", "bike_stations")
    ]
    if not table.version:
        write_initial_report(table, *inputs, cutoff)
    _print_write_summary(
        merge_late_trips(table, *inputs, cutoff), "changed rows", REPORT_SPEC.keys
    )


def fetch(config: Config, *, service: str) -> None:
    """Call a service for each row in its request table, append to the response logs and print the run timestamp."""
    run_at = dt.datetime.now(dt.UTC).replace(tzinfo=None, microsecond=0)
    crawler = Crawler(config.get("data_dir"), run_at, **config.get("fetch", {}))
    if service == "music":
        client = config.music_service()
        crawler.music(
            config.table(_build_spark_session(config), "search_requests"), client
        )
    else:
        client = config.weather_service()
        crawler.weather(
            config.table(_build_spark_session(config), "city_requests"), client
        )
    print(run_at.isoformat())


def load(
    config: Config,
    *,
    job_id: str,
    only: Sequence[str],
    runs_from: dt.datetime | None,
    strict: bool,
    to_database: bool,
) -> None:
    """Load artists, albums and weather from the response logs. Reuse a job id to resume that job."""
    load_names = [name for name in LOADS if name in only]
    warehouse = config.get("warehouse")
    spark = _build_spark_session(config)
    inputs = {
        table: config.table(spark, table)
        for name in load_names
        for table in LOADS[name].inputs
    }
    inputs |= {
        f"stored_{name}": config.initial_rows(spark, f"stored_{name}")
        for name in load_names
    }
    groups, market = config.album_scope()
    on_invalid = "fail" if strict else "reject"
    options = {"albums": {"groups": groups, "market": market}}
    job = LoadJob(
        spark,
        inputs,
        warehouse,
        job_id,
        on_invalid,
        runs_from=runs_from,
        options=options,
    )
    job.run(load_names)
    if to_database:
        job.copy_to(config.database(), config.get("database.schema"), load_names)
    job.account(load_names).show()


def load_weather_runs(config: Config) -> None:
    """Load each weather run atomically and log its outcome."""
    path = _table_path(config, WEATHER)
    spark = _build_spark_session(config)
    target = KeyedTable(
        spark, path, WEATHER, config.initial_rows(spark, "stored_weather")
    )
    run_log = load_valid_runs(
        *[config.table(spark, name) for name in LOADS["weather"].inputs], target
    )
    _print_write_summary(run_log, "runs", [desc("run_at")])


def publish_loaded(
    config: Config,
    *,
    job_id: str,
    topic: str,
    wait: float,
    changes_only: bool,
    from_database: bool,
) -> None:
    """Wait for a job to finish loading artists, then publish them as messages."""
    destination = config.destination()
    warehouse = config.get("warehouse")
    spark = _build_spark_session(config)
    job = LoadJob(
        spark,
        {"stored_artists": config.initial_rows(spark, "stored_artists")},
        warehouse,
        job_id,
    )
    if from_database:
        database = config.database()
        schema = config.get("database.schema")
        delivery = job.publish_copied_artists(
            database, schema, destination, topic, wait
        )
    else:
        delivery = job.publish_artists(destination, topic, wait, changes_only)
    _print_delivery_summary(delivery)


def publish(
    config: Config,
    *,
    table: str,
    topic: str,
    key: str,
    from_database: bool,
    split_column: str | None,
) -> None:
    """Publish every row of a table as a message."""
    destination = config.destination()
    spark = _build_spark_session(config)
    if from_database:
        df = scan_jdbc(
            spark,
            config.database(),
            DatabaseTable(config.get("database.schema"), table),
            split_column,
        )
    else:
        df = config.table(spark, table)
    if key not in df.columns:
        raise ConfigError(
            f"{table} has no column {key}; name the message key with --key"
        )
    _print_delivery_summary(
        with_retries(lambda: publish_snapshot(df, topic, destination, key))
    )


def resend(config: Config) -> None:
    """Resend failed artist messages that have not been superseded by a later message."""
    destination = config.destination()
    _print_delivery_summary(
        resend_failed(
            config.table(_build_spark_session(config), "sent_messages"), destination
        )
    )


def stream(
    config: Config, *, job: str, folder: str, topic: str, every: str | None
) -> None:
    """Process the files that have landed in a folder since this stream last ran."""
    source = FileStreamSource(
        folder, _stream_path(config, job, "checkpoint"), every=every
    )
    path = _stream_path(config, job, "table")
    spark = _build_spark_session(config)
    match job:
        case "publish":
            destination = config.destination()
            if isinstance(destination, ReceiptDestination):
                raise ConfigError(
                    "a stream cannot record receipts; remove messages.receipts"
                )
            stream_query = streams.publish_new_rows(spark, source, destination, topic)
        case "trips-report":
            stream_query = streams.start_trips_report_stream(
                spark, source, config.table(spark, "bike_stations"), path
            )
        case "delivery-counts":
            stream_query = streams.keep_delivery_counts(spark, source, path)
        case "weather-history":
            stream_query = streams.keep_weather_history(
                spark, source, path, config.initial_rows(spark, "stored_weather")
            )
        case _:
            stream_query = streams.keep_artists_copy(spark, source, path, topic)
    stream_query.awaitTermination()


def fold(config: Config, *, job: str) -> None:
    """Compact a stream's change batches into its base table to speed up reads."""
    live_table = LIVE_TABLES[job](
        _build_spark_session(config), _stream_path(config, job, "table")
    )
    print(
        f"folded {0 if live_table.table.version is None else live_table.fold()} batches"
    )


def superseded(config: Config) -> None:
    """List warehouse folders no longer referenced by any table, for use by a retention job. Nothing is deleted."""
    specs = {
        _table_path(config, spec): spec
        for spec in (*STORED_TABLES.values(), REPORT_SPEC)
    }
    specs |= {
        _stream_path(config, job, "table"): spec for job, spec in STREAM_TABLES.items()
    }
    spark = _build_spark_session(config)
    for table in (KeyedTable(spark, path, spec) for path, spec in specs.items()):
        for folder in (
            [*table.superseded_folders(), *list_replaced_datasets(spark, table.path)]
            if table.version
            else ()
        ):
            print(folder)
    for live_table in (
        open_table(spark, _stream_path(config, job, "table"))
        for job, open_table in LIVE_TABLES.items()
    ):
        for folder in live_table.folded_folders() if live_table.table.version else ():
            print(folder)
