"""Call an external service once per distinct request key in a DataFrame."""

import datetime as dt
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType, TimestampNTZType

from keywharf.operators.filters import drop_null_keys
from keywharf.shipping import register_module_by_value
from keywharf.workspace import write_and_read

register_module_by_value(__name__)

_RESPONSE_SCHEMA = (
    StructType()
    .add("body", StringType())
    .add("error", StringType())
    .add("fetched_at", TimestampNTZType())
)


def _try_fetch(fetch_fn: Callable[..., str], args: tuple) -> dict:
    response = {"fetched_at": dt.datetime.now(dt.UTC).replace(tzinfo=None)}
    try:
        # Encode here so that invalid Unicode fails only this key rather than the whole batch.
        response["body"] = fetch_fn(*args).encode()
    except Exception as exc:
        response["error"] = (str(exc) or type(exc).__name__).encode(errors="replace")
    return response


def fetch_by_key(
    requests_df: DataFrame,
    keys: Sequence[str],
    fetch_fn: Callable[..., str],
    landing_path: str,
    tasks: int = 4,
    calls_per_task: int = 1,
) -> DataFrame:
    """Fetch each distinct, non-null key and return it with ``body`` or ``error``, and ``fetched_at``.

    ``fetch_fn`` takes the key values and returns the response body. An exception is recorded as that key's error
    and does not affect other keys. At most ``tasks * calls_per_task`` calls run concurrently. Responses are written
    to the new directory ``landing_path`` and read back, so downstream actions never repeat a call. Calls are
    repeated only when a task fails before committing, and only for that task's keys.
    """
    if tasks < 1 or calls_per_task < 1:
        raise ValueError("at least one call must be allowed at a time")

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(calls_per_task) as pool:
            map_fn = pool.map if calls_per_task > 1 else map
            for batch in batches:
                request_args = zip(
                    *[column.to_pylist() for column in batch.columns], strict=True
                )
                responses = list(
                    map_fn(lambda args: _try_fetch(fetch_fn, args), request_args)
                )
                response_batch = pa.RecordBatch.from_pylist(
                    responses, to_arrow_schema(_RESPONSE_SCHEMA)
                )
                yield pa.record_batch(
                    [*batch.columns, *response_batch.columns],
                    names=[*keys, *_RESPONSE_SCHEMA.names],
                )

    keys_df = (
        drop_null_keys(requests_df, keys)
        .select(*keys)
        .distinct()
        .repartition(tasks, *keys)
    )
    return write_and_read(
        keys_df.mapInArrow(
            fetch_partition, StructType([*keys_df.schema, *_RESPONSE_SCHEMA])
        ),
        landing_path,
    ).rows
