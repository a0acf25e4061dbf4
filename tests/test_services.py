"""Tests for fetching, pagination and crawling against in-process stub services. No ports are opened.

All hosts, credentials and tokens are fake test values.
"""

import io
import json
import sys
import urllib.error
import urllib.parse
import urllib.response
from dataclasses import dataclass

import pytest
from pyspark import TaskContext, cloudpickle

from curricle.functions.json_fields import integer_field
from curricle.functions.json_text import JSON_OBJECT
from curricle.jobs import detail, ingest
from curricle.jobs.crawl import Crawler, Paths
from curricle.queries.services import batched_fetch_registry
from curricle.sources import feeds
from curricle.sources.fetch import Client
from curricle.sources.landing import Landing
from curricle.sources.paging import read_pages
from curricle.sources.services import Response, Service, replay_latest
from tests.support import to_multiset, day, make_df, make_poll, run_statement, values

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOKEN = "made-up-token"
PASSWORD = "made-up-password"
PATHS = Paths(
    plan_listing="plans?page={page}",
    units="units",
    tools="tools?page={page}",
    plan_detail="plans/{plan_id}",
    plan_year="plans/{plan_id}?year={academic_year}",
    markup="markup/{discipline_code}",
    discipline="disciplines/{wp_id}",
    registry_plan="registry/{ap_isu_id}",
)


@dataclass
class StubTransport:
    """Transport stub that delegates each request to the `answer` callable."""

    answer: object

    def login(self):
        return TOKEN

    def send(self, request, token):
        assert token == TOKEN
        return self.answer(request)


@pytest.fixture
def client(tmp_path):
    return lambda transport, max_in_flight=2: Client(
        Service(transport), str(tmp_path / "replies"), max_in_flight
    )


def read_landed(spark, folder):
    return spark.read.option("recursiveFileLookup", True).parquet(folder)


def test_fetch_retries_only_failures_and_persists_every_response(spark, client):
    responses_by_key = {
        "at once": [Response(200, "{}")],
        "third time": [
            Response(None, None),
            Response(200, "<html>"),
            Response(200, "{}"),
        ],
        "gone": [Response(500, ""), Response(404, "{}")],
        "never": [Response(500, "")] * 3,
        "falls silent": [Response(503, ""), None],
        "silent/1": [None],
    }
    api_client = client(
        StubTransport(
            lambda request: responses_by_key[request["key"]][request["attempt"] - 1]
        )
    )
    keys_df = make_df(spark, "key string", [(key,) for key in responses_by_key] * 2)
    responses_df = api_client.fetch(
        keys_df,
        "items/{key}?full",
        JSON_OBJECT,
        attempts=3,
        final_statuses={404: "not_found"},
    )
    expected_outcomes = [
        (1, "ok"),
        (3, "ok"),
        (2, "not_found"),
        (3, "failed"),
        (1, "failed"),
        (0, "unanswered"),
    ]
    assert to_multiset(responses_df, "key", "attempts", "outcome") == to_multiset(
        (key, *outcome) for key, outcome in zip(responses_by_key, expected_outcomes)
    )
    assert {"items/at%20once?full", "items/silent%2F1?full"} <= set(
        values(responses_df, "path")
    )

    landed_df = read_landed(spark, api_client.folder)
    assert landed_df.count() == sum(map(len, responses_by_key.values()))
    assert set(values(landed_df, "loaded_at")) == {api_client.loaded_at}
    assert TOKEN not in str(landed_df.collect())


def test_fetch_logs_in_once_per_100_requests(spark, client):
    class LoginCountingTransport:
        logins = 0

        def login(self):
            self.logins += 1
            return str(self.logins)

        def send(self, request, token):
            return Response(200, token)

    responses_df = client(LoginCountingTransport(), max_in_flight=1).fetch(
        spark.range(250), "{id}", JSON_OBJECT
    )
    assert values(responses_df.groupBy("body", "batch").count(), "count", "body") == [
        100,
        100,
        50,
    ]


def test_max_in_flight_limits_task_count(spark, client):
    partition_id_transport = StubTransport(
        lambda _: Response(200, str(TaskContext.get().partitionId()))
    )
    responses_df = client(partition_id_transport, max_in_flight=3).fetch(
        spark.range(0, 200, numPartitions=8), "{id}", JSON_OBJECT
    )
    assert set(values(responses_df, "body")) == {"0", "1", "2"}


def test_read_pages_requests_exactly_the_required_pages(spark, client):
    def handle_request(request):
        size, page = request["size"], request["page"]
        if (size, page) == (25, 2):
            return None
        ids = range(page * 10 - 10, min(page * 10, size)) if size > 0 else [0]
        return Response(
            200, json.dumps({"count": size, "results": [{"id": n} for n in ids]})
        )

    sizes = [-1, 0, 9, 10, 11, 25, 25_000]
    pages = read_pages(
        client(StubTransport(handle_request)),
        make_df(spark, "size int", [(size,) for size in sizes]),
        "{size}/{page}",
    )
    assert values(pages.replies.groupBy("size").count(), "count", "size") == [
        1,
        1,
        1,
        1,
        2,
        3,
        2_500,
    ]
    records_df = pages.records(id=integer_field("id")).select("size", "id").distinct()
    assert dict(records_df.groupBy("size").count().collect()) == {
        9: 9,
        10: 10,
        11: 11,
        25: 15,
        25_000: 25_000,
    }
    assert to_multiset(pages.unanswered(), "size", "page") == to_multiset([(25, 2)])
    assert to_multiset(pages.gaps()) == to_multiset([(25, 2, 2), (-1, 1, None)])


def test_replay_handles_huge_declared_count_without_enumerating_pages(spark, tmp_path):
    declared_counts = {
        (1, 1): 10**12,
        (1, 2): 0,
        (1, 7): 0,
        (2, 1): 11,
        (2, 2): 0,
        (2, 3): 0,
        (3, 2): 0,
    }
    rows = [
        make_poll(day(1), feed_id, None, page, 200, {"count": n, "results": [{}]})
        for (feed_id, page), n in declared_counts.items()
    ]
    recorded_df = make_df(spark, feeds.TOOL_PAGE.schema, rows)
    replay_client = Client(
        replay_latest(recorded_df, ["feed_id", "page"]), str(tmp_path), max_in_flight=2
    )
    pages = read_pages(replay_client, recorded_df.select("feed_id"), "{feed_id}/{page}")
    assert to_multiset(
        pages.records(id=integer_field("id")), "feed_id", "page"
    ) == to_multiset([(1, 1), (1, 2), (1, 7), (2, 1), (2, 2)])
    assert to_multiset(pages.gaps()) == to_multiset(
        [(1, 3, 6), (1, 8, 10**11), (3, 1, None)]
    )


def test_login_failure_does_not_duplicate_requests(spark, tmp_path):
    class FlakyLoginTransport:
        logins = requests = 0

        def login(self):
            self.logins += 1
            if self.logins in (2, 3):
                raise TimeoutError
            return TOKEN

        def send(self, request, token):
            self.requests += 1
            return Response(200, str(self.requests))

    api_client = Client(
        Service(FlakyLoginTransport()),
        str(tmp_path),
        max_in_flight=1,
        login_pauses=(0, 0),
    )
    assert sorted(
        map(
            int, values(api_client.fetch(spark.range(250), "{id}", JSON_OBJECT), "body")
        )
    ) == list(range(1, 251))


def test_batched_fetch_registry(spark, folder):
    responses_df = batched_fetch_registry(spark, folder)
    assert to_multiset(responses_df.drop("batch")) == to_multiset(
        run_statement(folder, "registry_answers")
    )
    assert all(
        batch is not None and size <= 100
        for (batch,), size in to_multiset(responses_df, "batch").items()
    )


def fake_urlopen(request, timeout):
    """Stub `urlopen` to serve one approved plan with two disciplines, one of which has no record."""
    direction = {"id": 8, "ap_isu_id": 70, "year": 2023, "qualification": "master"}
    disciplines = [
        {"id": n, "discipline_code": f"{n}0", "status": "AC", "editors": [{"id": 3}]}
        for n in (5, 6)
    ]
    plan = {"id": 1, "ap_isu_id": 70, feeds.DIRECTIONS: [direction]}
    bodies_by_path = {
        "/plans?page=1": {
            "count": 1,
            "results": [{**plan, feeds.DISCIPLINES: disciplines}],
        },
        "/units": [{"id": 4, "title": "Оптика", "work_programs": disciplines}],
        "/tools?page=1": {
            "count": 1,
            "results": [{"id": 9, "type": "exam", "wp_id": 5}],
        },
        "/plans/1": {**plan, "on_check": "verified", "laboriousness": 121},
        "/plans/1?year=2022%2F2023": {
            **plan,
            "title": "Фотоника",
            "work_programs": disciplines,
        },
        "/markup/50": {
            "id": 5,
            "discipline_code": "50",
            "prerequisites": [],
            "outcomes": None,
        },
        "/disciplines/5": {"id": 5, "title": "Лазеры", "expertise_status": "AC"},
        "/registry/70": {
            "result": [{"id": 70, "training_period": "2", "selection_year": "2023"}]
        },
    }
    status = 200
    if request.selector == "/login":
        assert urllib.parse.parse_qs(request.data.decode()) == {"password": [PASSWORD]}
        body = {"auth_token": TOKEN}
    elif request.selector == "/markup/60":
        raise TimeoutError
    elif (
        request.get_header("Authorization") != f"Token {TOKEN}"
        or request.selector not in bodies_by_path
    ):
        raise urllib.error.HTTPError(
            request.full_url, 404, "Not Found", {}, io.BytesIO(b"{}")
        )
    else:
        body = bodies_by_path[request.selector]
    return urllib.response.addinfourl(
        io.BytesIO(json.dumps(body).encode()), {}, request.full_url, status
    )


def test_plan_listing_records_gaps_for_missing_pages(spark, client, tmp_path):
    landing = Landing(spark, str(tmp_path / "crawled"))

    def crawl_plan_ids(available_pages):
        def handle_request(request):
            body = json.dumps({"count": 40, "results": [{"id": request["page"]}]})
            return Response(200 if request["page"] in available_pages else 503, body)

        api_client = client(StubTransport(handle_request))
        return values(
            Crawler(
                landing, api_client, api_client, PATHS, [], attempts=1
            ).poll_plan_listing(),
            "constr_id",
        )

    assert crawl_plan_ids({1, 2, 3, 4}) == crawl_plan_ids({1, 4}) == [1, 2, 3, 4]
    assert to_multiset(
        landing.rows(feeds.LISTING_GAPS), "first_page", "last_page"
    ) == to_multiset([(2, 3)])


def test_poll_units_lands_all_units_from_200_mb_response(spark, client, tmp_path):
    def handle_request(_):
        return Response(
            200,
            json.dumps(
                [
                    {"id": n, "work_programs": [{"title": "x" * 10_000}]}
                    for n in range(20_000)
                ]
            ),
        )

    landing = Landing(spark, str(tmp_path / "crawled"))
    api_client = client(StubTransport(handle_request))
    Crawler(landing, api_client, api_client, PATHS, [], attempts=1).poll_units()
    assert values(landing.usable(feeds.UNIT), "unit_id") == list(range(20_000))
