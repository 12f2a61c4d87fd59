"""Incrementally sync a keyed table to a SQL database.

The copied version is recorded in the database, in the same transaction as the upsert. A new database therefore gets
a full load, and one that missed some loads gets all changes since its last copied version.
"""

from keywharf.operators.merge import changed_rows
from keywharf.sinks.database import (
    STAGING_SCHEMA,
    create_if_absent,
    table_exists,
    upsert_jdbc,
)
from keywharf.sinks.keyed_table import KeyedTable
from keywharf.sources.database import Database, DatabaseTable

COPIED_VERSIONS_TABLE = DatabaseTable(STAGING_SCHEMA, "copied_versions")

_COPIED_VERSIONS_COLUMNS = (
    "target_name VARCHAR(1000) PRIMARY KEY",
    "source_path VARCHAR(4000)",
    "source_version BIGINT",
)


def _prepare_statement(connection, sql: str, *params: object):
    statement = connection.prepareStatement(sql)
    for position, value in enumerate(params, 1):
        statement.setObject(position, value)
    return statement


def _get_copied_version(
    connection, source: KeyedTable, target: DatabaseTable
) -> int | None:
    create_if_absent(connection, COPIED_VERSIONS_TABLE, _COPIED_VERSIONS_COLUMNS)
    if not table_exists(connection, target):
        _delete_copied_version(connection, target)
    sql = f"SELECT source_version FROM {COPIED_VERSIONS_TABLE.quoted} WHERE target_name = ? AND source_path = ?"
    result_set = _prepare_statement(
        connection, sql, target.quoted, source.path
    ).executeQuery()
    return result_set.getLong(1) if result_set.next() else None


def _delete_copied_version(connection, target: DatabaseTable) -> None:
    _prepare_statement(
        connection,
        f"DELETE FROM {COPIED_VERSIONS_TABLE.quoted} WHERE target_name = ?",
        target.quoted,
    ).execute()


def copy_table(
    source: KeyedTable, version: int, database: Database, target: DatabaseTable
) -> None:
    """Sync ``target`` to the given version of ``source``. Do nothing if it is already at that version or later."""

    def record_version(connection) -> None:
        _delete_copied_version(connection, target)
        sql = f"INSERT INTO {COPIED_VERSIONS_TABLE.quoted} VALUES (?, ?, ?)"
        _prepare_statement(
            connection, sql, target.quoted, source.path, version
        ).execute()

    with database.transaction(source.spark) as connection:
        copied_version = _get_copied_version(connection, source, target)
    if copied_version is None:
        upsert_jdbc(
            source.read(version),
            database,
            target,
            source.spec,
            before_commit=record_version,
        )
    elif copied_version < version:
        changes = changed_rows(
            *source.differing_periods(copied_version, version), source.spec.keys
        )
        upsert_jdbc(
            changes, database, target, source.spec, before_commit=record_version
        )
