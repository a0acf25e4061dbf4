"""Service backends: a live HTTP service and a replay service that returns recorded responses."""

import json
import secrets
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from http.client import HTTPException
from typing import Any, NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from curricle.operators.joins import never_broadcast
from curricle.operators.ranking import newest, top_n_per_key
from curricle.session import materialize
from curricle.sources.feeds import POLL_ORDER


class Response(NamedTuple):
    """A service response. `http_status` is None if the connection failed; `fetch_id` is set only on replay."""

    http_status: int | None
    body: str | None
    fetch_id: int | None = None


class Transport(Protocol):
    """The part of a service that is serialized and sent to the executors."""

    def login(self) -> str:
        """Obtain a new auth token."""

    def send(self, request: Mapping[str, Any], token: str) -> Response | None:
        """Send one request. Return None if the service has no response for it and retrying cannot help."""


@dataclass(frozen=True)
class Service:
    """A transport and a `prepare` step that adds the columns it needs to the requests DataFrame.

    If the service knows in advance which keys it has responses for, `answerable` lists them.
    """

    transport: Transport
    prepare: Callable[[DataFrame], DataFrame] = lambda requests: requests
    answerable: DataFrame | None = None


@dataclass(frozen=True)
class HttpTransport:
    """Sends GET requests authenticated with the token that a form login returns in the JSON field `token_field`."""

    base_url: str
    login_url: str
    credentials: Mapping[str, str] = field(repr=False)
    token_field: str = "auth_token"
    timeout_seconds: float = 30.0
    open_url: Callable = field(default=urllib.request.urlopen, repr=False)

    def login(self) -> str:
        login_request = urllib.request.Request(
            self.login_url, data=urllib.parse.urlencode(self.credentials).encode()
        )
        with self.open_url(login_request, timeout=self.timeout_seconds) as response:
            return json.load(response)[self.token_field]

    def send(self, request: Mapping[str, Any], token: str) -> Response:
        http_request = urllib.request.Request(
            f"{self.base_url.rstrip('/')}/{request['path'].lstrip('/')}"
        )
        http_request.add_header("Accept", "application/json")
        http_request.add_unredirected_header("Authorization", f"Token {token}")
        try:
            try:
                response = self.open_url(http_request, timeout=self.timeout_seconds)
            except urllib.error.HTTPError as http_error:
                response = http_error
            with response:
                return Response(
                    response.status, response.read().decode("utf-8", errors="replace")
                )
        except (OSError, HTTPException):
            return Response(None, None)


class _ReplayTransport:
    """Returns the recorded response that was joined to each request."""

    def login(self) -> str:
        return secrets.token_hex()

    def send(self, request: Mapping[str, Any], token: str) -> Response | None:
        return Response(**request["recorded"]) if request["recorded"] else None


def replay_latest(recorded: DataFrame, keys: Sequence[str]) -> Service:
    """Create a service that always returns the latest recorded response for a key."""
    return _create_replay_service(newest(recorded, keys, POLL_ORDER), keys)


def replay_in_order(recorded: DataFrame, keys: Sequence[str], attempts: int) -> Service:
    """Create a service that returns a key's n-th recorded response on the n-th attempt."""
    return _create_replay_service(
        top_n_per_key(recorded.distinct(), keys, POLL_ORDER, attempts, "attempt"),
        [*keys, "attempt"],
    )


def _create_replay_service(responses: DataFrame, keys: Sequence[str]) -> Service:
    lookup = materialize(
        responses.select(*keys, struct(*Response._fields).alias("recorded"))
    )

    def join_recorded_responses(requests: DataFrame) -> DataFrame:
        return requests.join(never_broadcast(lookup), list(keys), "left")

    return Service(_ReplayTransport(), join_recorded_responses, lookup.select(*keys))
