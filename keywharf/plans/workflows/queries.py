"""Query entry points that run multi-step jobs on a directory of source tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from keywharf.operators.messages import decode_messages
from keywharf.plans.workflows.jobs import LOADS, LoadJob
from keywharf.schemas import ARTISTS
from keywharf.sinks.topics import FolderDestination
from keywharf.sources.tables import Source, read_table
from keywharf.workspace import make_unique_path


def _create_job(spark: SparkSession, source: Source, loads: Iterable[str]) -> LoadJob:
    table_names = {
        table for load in loads for table in (*LOADS[load].inputs, f"stored_{load}")
    }
    tables = {name: read_table(spark, source, name) for name in table_names}
    return LoadJob(spark, tables, make_unique_path(spark, "warehouse"), job_id="first")


def load_music_then_weather(spark: SparkSession, source: Source) -> DataFrame:
    """Load the music tables, resume the job to load weather, and return change counts for each table."""
    job = _create_job(spark, source, LOADS)
    job.run(["artists", "albums"])
    job.run()
    return job.account()


def load_then_publish(
    spark: SparkSession, source: Source, changes_only: bool = False
) -> DataFrame:
    """Load the artists, publish the resulting table to a directory, and return the decoded messages."""
    job = _create_job(spark, source, ["artists"])
    destination = FolderDestination(make_unique_path(spark, "topic"))
    job.run(["artists"])
    job.publish_artists(destination, changes_only=changes_only)
    return decode_messages(destination.read(spark), ARTISTS.schema)


def load_then_publish_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Load the artists, then publish only the inserted or updated rows."""
    return load_then_publish(spark, source, changes_only=True)
