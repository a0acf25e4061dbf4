"""Send requests from the executors, one per DataFrame row.

Spark may recompute a partition, and a service may respond differently to a repeated request. Responses are
therefore written to a folder first, and all downstream steps read them from there.
"""

import string
import time
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial, reduce
from http.client import HTTPException

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, replace, url_encode, when
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from curricle.functions.json_text import ARRAY_OF_OBJECTS, JsonShape
from curricle.functions.scalars import moment
from curricle.operators.nested import validate_json
from curricle.operators.ranking import newest
from curricle.sources.feeds import response_error_reason
from curricle.sources.json_arrays import array_error_reason
from curricle.sources.services import Service, Transport

OK = "ok"
FAILED = "failed"
UNANSWERED = "unanswered"

_RESPONSE_SCHEMA = pa.schema(
    {
        "batch": pa.string(),
        "answered": pa.bool_(),
        "fetched_at": pa.timestamp("us"),
        "http_status": pa.int32(),
        "body": pa.string(),
        "fetch_id": pa.int64(),
    }
)


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Client:
    """A service client scoped to a single run.

    folder: the directory that responses are written to.
    max_in_flight: the maximum number of concurrent requests; that many tasks each send one request at a time.
    requests_per_login: the number of requests per token. They share a `batch` ID, which is not the token itself.
    login_pauses: the delay in seconds before each retry of a failed login.
    loaded_at: the load timestamp shared by all responses in the run.
    """

    service: Service
    folder: str
    max_in_flight: int
    requests_per_login: int = 100
    login_pauses: Sequence[float] = (1, 4, 15, 60)
    loaded_at: datetime = field(default_factory=_utc_now)

    def fetch(
        self,
        keys: DataFrame,
        template: str,
        shape: JsonShape,
        attempts: int = 1,
        final_statuses: Mapping[int, str] | None = None,
    ) -> DataFrame:
        """Send a request for each distinct row of `keys` and return its latest response.

        `template` is the request path, with column names in braces as placeholders. `outcome` is 'ok' for a
        response of the expected shape, 'unanswered' if there is no response, the label that `final_statuses` maps
        the HTTP status to, or otherwise 'failed'. Only failed requests are retried, together after each pass,
        which also gives the service time to recover. The `attempts` column counts the responses received.
        """
        attempt_dfs = []
        pending = keys.distinct()
        for attempt in range(1, attempts + 1):
            requests = pending.withColumns(
                {"path": _render_template(template), "attempt": lit(attempt)}
            )
            validated = _with_validation_error(self._send(requests), shape)
            responses = self._land(
                validated.withColumn(
                    "outcome", _classify_outcome(final_statuses or {})
                ).drop("fault")
            )
            attempt_dfs.append(
                responses.withColumn(
                    "attempts", col("attempt") - (~col("answered")).cast("int")
                )
            )
            pending = responses.where(col("outcome") == FAILED).select(*keys.columns)
            if attempt < attempts and pending.isEmpty():
                break
        if len(attempt_dfs) == 1:
            return attempt_dfs[0]
        return newest(
            reduce(DataFrame.unionByName, attempt_dfs),
            keys.columns,
            ["answered", "attempt"],
        )

    def _send(self, requests: DataFrame) -> DataFrame:
        schema = StructType(
            [
                *requests.schema,
                *from_arrow_schema(_RESPONSE_SCHEMA, prefer_timestamp_ntz=True),
            ]
        )
        settings = (
            self.service.transport,
            self.requests_per_login,
            self.login_pauses,
            requests.columns,
        )
        send = partial(_send_batches, *settings)
        return (
            self.service.prepare(requests)
            .repartition(self.max_in_flight, "path")
            .mapInArrow(send, schema)
        )

    def _land(self, responses: DataFrame) -> DataFrame:
        folder = f"{self.folder}/{self.loaded_at:%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        timestamped = responses.withColumn("loaded_at", moment(self.loaded_at))
        timestamped.write.parquet(folder)
        return responses.sparkSession.read.schema(timestamped.schema).parquet(folder)


def _send_batches(
    transport: Transport,
    requests_per_login: int,
    login_pauses: Sequence[float],
    columns: list[str],
    partition: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for record_batch in partition:
        for start in range(0, record_batch.num_rows, requests_per_login):
            requests = record_batch.slice(start, requests_per_login)
            token = _login_with_retry(transport, login_pauses)
            batch_id = uuid.uuid4().hex
            responses = []
            for request in requests.to_pylist():
                metadata = {"batch": batch_id, "fetched_at": _utc_now()}
                response = transport.send(request, token)
                responses.append(
                    {
                        **metadata,
                        "answered": response is not None,
                        **(response._asdict() if response else {}),
                    }
                )
            results = pa.RecordBatch.from_pylist(responses, _RESPONSE_SCHEMA)
            yield pa.record_batch(
                requests.select(columns).columns + results.columns,
                columns + results.column_names,
            )


def _login_with_retry(transport: Transport, retry_delays: Sequence[float]) -> str:
    """Log in with retries, since a task failure would make Spark resend all of the task's requests."""
    for delay in retry_delays:
        try:
            return transport.login()
        except (OSError, HTTPException, ValueError, KeyError):
            time.sleep(delay)
    return transport.login()


def _with_validation_error(responses: DataFrame, shape: JsonShape) -> DataFrame:
    """Validate response bodies. Top-level arrays can be arbitrarily large, so they are checked element by element."""
    if shape == ARRAY_OF_OBJECTS:
        return responses.withColumn("fault", array_error_reason(col("body")))
    return validate_json(responses, ["body"], shape)


def _render_template(template: str) -> Column:
    parts = []
    for literal, column, _, _ in string.Formatter().parse(template):
        parts.append(lit(literal))
        if column:
            parts.append(
                replace(url_encode(col(column).cast("string")), lit("+"), lit("%20"))
            )
    return concat(*parts)


def _classify_outcome(final_statuses: Mapping[int, str]) -> Column:
    outcome = when(~col("answered"), UNANSWERED)
    for status, label in final_statuses.items():
        outcome = outcome.when(col("http_status") == status, label)
    return outcome.when(response_error_reason().isNull(), OK).otherwise(FAILED)
