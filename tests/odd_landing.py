"""Generate a small landing folder made up mostly of edge cases.

All data is synthetic, including the personal details and the deliberately corrupted JSON. IDs and timestamps
are sampled from small pools to produce key collisions, timestamp ties and reversions to earlier states.
"""

import json
import random
from collections.abc import Callable
from datetime import date, datetime, timedelta
from pathlib import Path

from curricle.sources import feeds
from tests.support import write_feed_file

BIGINT_VALUE = 5_000_000_000
_DAYS = [
    datetime(2023, *day)
    for day in ((1, 2), (1, 8), (2, 1), (3, 12), (3, 31), (4, 1), (4, 2), (6, 20))
]
_TIME_OFFSETS = [
    timedelta(hours=h, microseconds=m)
    for h in (0, 2.5, 4, 4.5, 23.9)
    for m in (0, 0, 1)
]
_CORRUPT_PAYLOADS = [
    "",
    " ",
    "<html>",
    '[{"id": 1',
    "null",
    "7",
    '"[]"',
    "[1]",
    "[null]",
    "[[]]",
    "[] x",
    '{"detail": "x"}',
]
_EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "Физика",
    " физика\n",
    'a "b" \\ 😀',
    "е\u0308",
    "ё",
    "x" * 101,
]
_MISSING = object()


def write_edge_case_landing(folder: Path, seed: int, files_per_feed: int = 3) -> None:
    """Write all eight feeds, each shuffled into several files."""
    generator = _FeedGenerator(seed)
    for feed, rows in generator.feeds().items():
        generator.shuffle(rows)
        for part in range(files_per_feed):
            write_feed_file(folder, feed, rows[part::files_per_feed])


class _FeedGenerator(random.Random):
    def feeds(self) -> dict[feeds.Feed, list[tuple]]:
        plans = [
            (plan,) for plan in (1, 1, 1, 1, 1, 1, *range(2, 14), BIGINT_VALUE, None)
        ]
        years = [
            (*plan, year)
            for plan in plans
            for year in ("2022/2023", "2023/2024", "2021/2022")
        ]
        crawls = [
            (feed, date(2023, month, 1))
            for feed in (1, 2, BIGINT_VALUE)
            for month in (2, 3)
        ]
        pages = [(*crawl, page) for crawl in crawls for page in (0, 1, 1, 2, 3)]
        disciplines = [(wp_id,) for wp_id in (*range(1, 18), BIGINT_VALUE)]
        return {
            feeds.PLAN_LIST: self._polls(120, [*plans, (20,)], self._listing),
            feeds.PLAN_DETAIL: self._polls(200, [*plans, (21,), (22,)], self._detail),
            feeds.UNIT: self._polls(
                40, [(1,), (2,), (3,), (4,), (BIGINT_VALUE,), (None,)], self._unit
            ),
            feeds.MARKUP: self._polls(120, [*disciplines, (None,)], self._markup),
            feeds.PLAN_YEAR: self._polls(120, years, self._year),
            feeds.DISCIPLINE: self._polls(
                50, disciplines, lambda: self._reply(self._record())
            ),
            feeds.REGISTRY: self._polls(
                50, [(n,) for n in range(1, 12)], self._registry
            ),
            feeds.TOOL_PAGE: self._polls(50, pages, self._page),
        }

    def _polls(
        self, count: int, keys: list[tuple], make_payload: Callable[[], tuple]
    ) -> list[tuple]:
        """Generate poll rows that often repeat, reserialize or revert to an earlier payload, with some exact duplicates."""
        payloads_by_key: dict[tuple, list[tuple]] = {}
        rows = []
        for fetch_id in self.sample(range(BIGINT_VALUE, BIGINT_VALUE + count), count):
            key = self.choice(keys)
            if key not in payloads_by_key or self.random() < 0.35:
                payloads_by_key.setdefault(key, []).append(make_payload())
            fetched_at = self.choice(_DAYS) + self.choice(_TIME_OFFSETS)
            load_date = fetched_at.date() + timedelta(
                days=self.choice([0, 0, 0, 1, 90])
            )
            row = (
                fetch_id,
                fetched_at,
                load_date,
                *key,
                *map(self._spell, self.choice(payloads_by_key[key][-2:])),
            )
            rows += [row] * self.choice([1, 1, 1, 1, 2, 4])
        return rows

    def _spell(self, value: object) -> object:
        if not isinstance(value, list | dict):
            return value
        if self.random() < 0.07:
            return self.choice(_CORRUPT_PAYLOADS)
        json_options = [
            {},
            {},
            {"sort_keys": True},
            {"ensure_ascii": False},
            {"indent": 1},
        ]
        return json.dumps(value, **self.choice(json_options))

    def _number(self, low: int, high: int) -> object:
        n = self.randint(low, high)
        edge_cases = [
            None,
            _MISSING,
            "",
            "б/н",
            f"{n}.5",
            f"{n}\t",
            f"{n}\n",
            "٣",
            True,
            2**63,
            -n,
            BIGINT_VALUE,
        ]
        return (
            self.choice(edge_cases)
            if self.random() < 0.15
            else self.choice([n, n, str(n), f" +0{n} "])
        )

    def _object(self, **fields: object) -> dict:
        return {key: value for key, value in fields.items() if value is not _MISSING}

    def _list(self, make_item: Callable[[], object], max_length: int) -> list | None:
        sizes = [None, 0, *list(range(1, max_length + 1)) * 3]
        return (
            None
            if (size := self.choice(sizes)) is None
            else [make_item() for _ in range(size)]
        )

    def _inner_list(self, make_item: Callable[[], object], max_length: int) -> object:
        if self.random() < 0.15:
            return self.choice([_MISSING, "none", {"id": 1}, [None, 3, make_item()]])
        return self._list(make_item, max_length)

    def _text(self) -> object:
        return self.choice([*_EDGE_CASE_TEXTS, _MISSING, 12, False])

    def _status(self) -> object:
        return self.choice(
            ["AC", "AC", "AR", "EX", "RE", "WK", "ac", "ZZ", None, _MISSING]
        )

    def _discipline(self, **extra_fields: object) -> dict:
        return self._object(
            id=self._number(1, 19),
            discipline_code=self._number(1, 12),
            title=self._text(),
            **extra_fields,
        )

    def _direction(self, **extra_fields: object) -> dict:
        return self._object(
            id=self._number(1, 6),
            year=self._number(2022, 2023),
            title=self._text(),
            **extra_fields,
        )

    def _listing(self) -> tuple:
        return (
            self._list(lambda: self._direction(ap_isu_id=self._number(1, 12)), 2),
            self._list(
                lambda: self._discipline(
                    description=self._text(), status=self._status()
                ),
                5,
            ),
        )

    def _detail(self) -> tuple:
        def make_direction() -> dict:
            def make_field_of_study() -> dict:
                return self._object(
                    number=self.choice(["01", "02", " 01", None]), id=self._number(1, 9)
                )

            qualification = self.choice(
                ["bachelor", "bachelor", "master", "specialist", "Master", None]
            )
            return self._direction(
                qualification=qualification,
                field_of_study=self._inner_list(make_field_of_study, 2),
            )

        status = self.choice(
            ["verified", "verified", "verified ", "in_work", "on_check", None]
        )
        workload = self.choice([240, 120, 0, None, 2**31 - 1, -(2**31)])
        return (
            self.choice([None, *range(1, 12)]),
            status,
            workload,
            self._list(make_direction, 2),
        )

    def _unit(self) -> tuple:
        def make_editor() -> dict:
            profile_fields = (
                "username",
                "first_name",
                "last_name",
                "email",
                "isu_number",
            )
            return self._object(
                id=self._number(1, 30), **dict.fromkeys(profile_fields, self._text())
            )

        return self.choice(_EDGE_CASE_TEXTS), self._list(
            lambda: self._discipline(editors=self._inner_list(make_editor, 2)), 3
        )

    def _skills(self) -> list | None:
        return self._list(
            lambda: self._object(id=self._number(1, 6), name=self._text()), 2
        )

    def _markup(self) -> tuple:
        code = self._number(1, 14)
        return (
            self.choice(_EDGE_CASE_TEXTS),
            None if code in (None, _MISSING) else str(code),
            self._skills(),
            self._skills(),
        )

    def _year(self) -> tuple:
        return (
            self.choice([None, 9, 10, BIGINT_VALUE]),
            self.choice(_EDGE_CASE_TEXTS),
            self._list(self._discipline, 3),
        )

    def _reply(self, body: dict) -> tuple:
        return self.choice([*[200] * 9, 401, 404, 500, None]), self.choice(
            [*[body] * 12, None]
        )

    def _record(self) -> dict:
        unit = self.choice(
            [
                None,
                "none",
                *[self._object(id=self._number(1, 3), title=self._text())] * 5,
            ]
        )
        return self._discipline(
            description=self._text(),
            structural_unit=unit,
            prerequisites=self._skills(),
            outcomes=self._skills(),
            discipline_sections=self._text(),
            expertise_status=self._status(),
            **{
                self.choice(["hours", "Hours", "часы", "a.b"]): self.choice(
                    [1.5, "2", None, [], {}, True]
                )
            },
        )

    def _registry(self) -> tuple:
        def make_block() -> dict:
            return self._object(
                disciplines=self._inner_list(
                    lambda: self._object(credits=self._number(120, 120)), 1
                )
            )

        def make_record() -> dict:
            return self._object(
                id=self._number(1, 12),
                direction_code=self.choice(["01", "02", "03", None]),
                edu_program_id=self._number(1, 3),
                edu_program_name=self._text(),
                faculty_name=self._text(),
                training_period=self.choice(["2", "4", "5", 4, "4 ", None]),
                selection_year=self._number(
                    *self.choice([(2018, 2021), (2022, 2023), (2022, 2023)])
                ),
                disciplines_blocks=self._inner_list(make_block, 2),
            )

        return self._reply({"result": self._list(make_record, 2)})

    def _page(self) -> tuple:
        def make_tool() -> dict:
            return self._object(
                id=self._number(1, 25),
                type=self._text(),
                name=self._text(),
                wp_id=self._number(1, 22),
            )

        count = self.choice([0, 1, 2, 9, 10, 11, "20", 21, 35, -1, None])
        return self._reply({"count": count, "results": self._list(make_tool, 3)})
