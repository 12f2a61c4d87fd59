"""The TOML file that says where the jobs read and write. ``example.toml`` shows every setting.

Secrets are never written in the file: it names the environment variables that hold them.
"""

import os
import tomllib
from collections.abc import Mapping, Sequence
from functools import partial
from pathlib import Path
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from keywharf import files
from keywharf.plans.music.albums import ALBUM_GROUPS, MARKET
from keywharf.schemas import SOURCE_TABLES, STORED_TABLES
from keywharf.sinks.keyed_table import KeyedTable
from keywharf.sinks.topics import (
    Destination,
    FolderDestination,
    KafkaDestination,
    ReceiptDestination,
)
from keywharf.sources.database import Database
from keywharf.sources.services import MusicService, WeatherService
from keywharf.sources.tables import TableRef, read_table, scan_table, table_path

_REQUIRED = object()


class ConfigError(Exception):
    """Raised when a required setting is missing or invalid."""


class Config:
    """Job settings, resolved lazily on access."""

    def __init__(self, settings: Mapping[str, Any]):
        self._settings = settings

    @classmethod
    def read(cls, path: Path | None) -> Self:
        """Load settings from a TOML file, or return an empty config if no path is given."""
        try:
            return cls(tomllib.loads(path.read_text(encoding="utf-8")) if path else {})
        except (OSError, tomllib.TOMLDecodeError) as exc:
            raise ConfigError(f"cannot read {path}: {exc}") from exc

    def get(self, key: str, default: Any = _REQUIRED) -> Any:
        """Look up a setting by dotted key, such as ``database.url``."""
        value = self._settings
        for part in key.split("."):
            if part not in value:
                if default is _REQUIRED:
                    raise ConfigError(f"the configuration needs the setting {key}")
                return default
            value = value[part]
        return value

    def secret(self, key: str) -> str:
        """Read a secret from the environment variable named by the ``<key>_variable`` setting."""
        env_var = self.get(f"{key}_variable")
        if env_var not in os.environ:
            raise ConfigError(f"the environment variable {env_var} is not set")
        return os.environ[env_var]

    def table_ref(self, name: str) -> TableRef:
        """Resolve a source table's location from ``[tables]``, falling back to ``data_dir``."""
        return self.get(f"tables.{name}", None) or table_path(
            self.get("data_dir"), name
        )

    def current_ref(self, spark: SparkSession, name: str) -> TableRef:
        """Like :meth:`table_ref`, but resolve a ``stored_*`` table to the warehouse once it has been loaded."""
        spec = STORED_TABLES.get(name)
        warehouse = self.get("warehouse", None)
        if (
            spec
            and warehouse
            and (table := KeyedTable(spark, f"{warehouse}/{spec.name}", spec)).version
        ):
            return {
                "format": "parquet",
                "path": list(table.folders().values()),
                "schema": spec.schema,
            }
        return self.table_ref(name)

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        """Read the current version of a table."""
        return scan_table(spark, self.current_ref(spark, name), SOURCE_TABLES.get(name))

    def initial_rows(self, spark: SparkSession, name: str) -> DataFrame | None:
        """Read the ``stored_*`` table that seeds a new target, if it is in ``[tables]`` or ``data_dir``."""
        data_dir = self.get("data_dir", None)
        if name in self.get("tables", {}) or (
            data_dir and files.exists(spark, table_path(data_dir, name))
        ):
            return read_table(spark, self.table_ref, name)
        return None

    def database(self) -> Database:
        """Return the configured SQL database."""
        auth = {}
        if user := self.get("database.user", None):
            auth = {"user": user, "password": self.secret("database.password")}
        return Database(
            self.get("database.url"),
            auth,
            self.get("database.max_connections", Database.max_connections),
        )

    def destination(self) -> Destination:
        """Build the message sink: a folder, Kafka, or Kafka with delivery receipts written to a folder."""
        if folder := self.get("messages.folder", None):
            return FolderDestination(folder)
        servers = self.get("messages.bootstrap_servers")
        client_options = self.get("messages.client", {})
        if not (receipts_path := self.get("messages.receipts", None)):
            return KafkaDestination(
                servers,
                {f"kafka.{name}": value for name, value in client_options.items()},
            )
        try:
            from confluent_kafka import Producer
        except ImportError as exc:
            raise ConfigError(
                "messages.receipts needs the confluent-kafka package"
            ) from exc
        return ReceiptDestination(
            partial(Producer, {"bootstrap.servers": servers, **client_options}),
            receipts_path,
        )

    def album_scope(self) -> tuple[Sequence[str], str]:
        """Return the album groups and market to fetch and load."""
        groups = self.get("music.album_groups", ALBUM_GROUPS)
        if isinstance(groups, str) or not groups:
            raise ConfigError("music.album_groups must be a list of at least one group")
        return groups, self.get("music.market", MARKET)

    def music_service(self) -> MusicService:
        """Build the music catalogue API client."""
        urls = self.get("music.base_url"), self.get("music.token_url")
        credentials = self.secret("music.client_id"), self.secret("music.client_secret")
        groups, market = self.album_scope()
        return MusicService(*urls, *credentials, album_groups=groups, market=market)

    def weather_service(self) -> WeatherService:
        """Build the API client for geocoding and weather observations."""
        urls = self.get("weather.geocode_url"), self.get("weather.weather_url")
        return WeatherService(*urls, self.secret("weather.api_key"))
