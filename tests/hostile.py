"""Adversarial raw tables with a high rate of edge cases and malformed data.

All values are synthetic, including the corrupted JSON. IDs and timestamps are drawn from small
pools so that duplicates, ties, cycles and adjacent intervals are common.
"""

import json
import random

from partlife.service import COMPONENT_FEEDS, FEEDS, UNSET_TIME
from partlife.sources.folders import DETAIL_FOLDER, LIST_FILES
from partlife.sources.schemas import COMPONENT_PAYLOADS, TAG_LISTS
from tests.building import at, fill_row_ids

ACCOUNTS = ["u1", "u1", "u1", "u2", "ü3", ""]
BIKES = [f"B{i}" for i in range(14)]
COMPONENTS = [f"c{i}" for i in range(150)] + ["", "C1", "é", "～", "🔧"]
TYPES = ["chain"] * 9 + ["tire/rear", "tire/rear", "tire rear", "Chain", "", None]
NAMES = [
    "Acme  One ",
    "acme one",
    "ACME ONE",
    "Ärger",
    "ärger",
    "Zeta\t",
    "Zeta",
    " ",
    "",
    None,
]
NOTES = [
    "",
    None,
    "NULL",
    ' a,"b"\\',
    "line\r\nbreak\n",
    "lone\rreturn",
    "\t#異音 🔧 ",
    '""',
    "\\N",
]
TAGS = ["wet", "wet", "Wet", " wet", "", None, 'q"\\\n', "雨"]
TIMES = [
    *(f"{year}-01-01T00:00:00Z" for year in (2017, 2019, 2020, 2021, 2023, 2025, 2026)),
    "2019-01-02T00:00:00Z",
    "2019-04-01T00:00:00Z",
    "2020-01-01T02:00:00+02:00",
    "2020-12-31T23:30:00-08:00",
    "2021-01-02T00:00:00.001Z",
    "2025-07-01T00:00:00Z",
]
INVALID_TIMES = [
    None,
    UNSET_TIME,
    "",
    "soon",
    "2021-02-30T00:00:00Z",
    "2021-01-01",
    TIMES[0] + "\n",
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "7",
    "<h1>No</h1>",
    '[{"id": "c1"',
    '{"id": "c1"',
    "[] []",
    "{}}",
]
WRONG_TYPES = [12, True, ["x"], {"id": "x"}]


class _DataGenerator(random.Random):
    def rarely(self, edge_cases: list, default: object, share: float = 0.1) -> object:
        return self.choice(edge_cases) if self.random() < share else default

    def time(self) -> str | None:
        return self.rarely(INVALID_TIMES, self.choice(TIMES), 0.2)

    def some(self, factory, max_items: int) -> list | None:
        items = [
            self.rarely([None], factory(), 0.04)
            for _ in range(self.randint(0, max_items))
        ]
        return self.rarely([None], items)

    def usage(self) -> object:
        payload = {
            "rides": self.rarely([None, 0, 2.5, 3.0, "4"], self.randint(1, 90)),
            "distance": self.rarely(
                [None, 0, -1005, "12", 0.5, 9e11], self.randint(8, 60) * 50_005
            ),
            "moving_time": self.rarely([None, 0, True], self.randint(1, 9000) * 18),
            "elevation_gain": self.rarely([None, -1], self.randint(0, 9000)),
        }
        extra_fields = [
            {"component_id": self.choice(COMPONENTS)},
            {"bike_id": self.choice(BIKES)},
            {"usage_type": "initial"},
            {"Rides": 1, "a.b `c`": [1, "x"], "": None},
            {"weight": self.choice([8.5, "light", None, {"kg": 1}])},
        ]
        return self.rarely(
            [None, {}, [1], "text"], payload | self.rarely(extra_fields, {}, 0.2)
        )

    def component(self) -> dict:
        return {
            "id": self.rarely([None], self.choice(COMPONENTS), 0.04),
            "name": self.choice(NAMES),
            "type": self.choice(TYPES),
            "user_id": self.rarely([None], self.choice(ACCOUNTS)),
            "notes": self.choice(NOTES),
            "retired_at": self.time(),
            **{name: self.usage() for name in COMPONENT_PAYLOADS},
        }

    def bike(self, encode) -> dict:
        profile = {
            "strava_id": self.rarely(WRONG_TYPES, "s1"),
            "brand_name": self.choice(NAMES),
            "model_name": self.choice(NAMES),
            "weight": self.choice([8.5, "light", None]),
        }
        return {
            "id": self.rarely([None, ""], self.choice(BIKES[:11])),
            "name": self.choice(NAMES),
            "user_id": self.rarely([None], self.choice(ACCOUNTS)),
            "default": self.choice([True, False, None]),
            "picture_url": self.choice(NOTES),
            "retired_at": self.choice([UNSET_TIME, self.time()]),
            "usage": self.usage(),
            "strava_bike": self.rarely([None, {}, {"bike_id": "B13"}], profile, 0.2),
            "components": self.some(lambda: encode(self.component()), 3),
        }

    def installation(self, component_id: str) -> dict:
        nearby_component_id = COMPONENTS[
            (COMPONENTS.index(component_id) + self.randint(-2, 3)) % len(COMPONENTS)
        ]
        default_bike_id = BIKES[COMPONENTS.index(component_id) // 12]
        return {
            "id": self.rarely([None], f"i{self.randrange(3000)}", 0.03),
            "user_id": self.rarely([None], self.choice(ACCOUNTS)),
            "component_id": self.rarely([None, "c0"], component_id),
            "target_type": self.rarely(
                [None, "Bike"], self.choice(["bike", "component", "component"])
            ),
            "target_id": self.rarely([None, "", "gone"], nearby_component_id),
            "bike_id": self.rarely(
                [None, "", self.choice(BIKES)], default_bike_id, 0.2
            ),
            "added_at": self.time(),
            "removed_at": self.choice([UNSET_TIME, None, self.time(), self.time()]),
            **{name: self.some(lambda: self.choice(TAGS), 3) for name in TAG_LISTS},
        }

    def as_row(self, record: dict) -> dict:
        """Convert a record to a typed table row with JSON string payloads, some malformed."""
        payloads = {
            name: self.rarely(MALFORMED_BODIES, json.dumps(record[name]), 0.05)
            for name in (*COMPONENT_PAYLOADS, "strava_bike")
            if name in record
        }
        return record | payloads | {"is_default": record.get("default")}

    def as_json(self, record: dict) -> object:
        """Simulate an API record by randomly dropping keys and injecting wrongly typed values."""
        fields = {
            key: self.rarely(WRONG_TYPES, value, 0.03)
            for key, value in record.items()
            if self.random() > 0.06
        }
        return self.rarely(
            [None, 3, "c1", []], fields | self.rarely([{"snoozed": None}], {}), 0.03
        )

    def body(self, value: object) -> str | None:
        return self.rarely(MALFORMED_BODIES, json.dumps(value, indent=1), 0.07)

    def detail(self, component_id: str, suffix: str) -> dict:
        return {
            "file_name": f"{component_id}--{suffix}.json",
            "user_id": self.choice(ACCOUNTS),
            "saved_at": at(days=self.randrange(2)),
            "component": self.rarely([None], self.as_row(self.component())),
            "installations": self.some(lambda: self.installation(component_id), 5),
        }

    def logged(self, time_column: str, minutes: float) -> dict:
        return {
            "user_id": self.choice(ACCOUNTS[:5]),
            time_column: at(minutes=minutes),
            "logged_at": at(minutes=minutes + self.choice([0, 10, 11, 4000])),
            "http_status": self.rarely([None, 199, 300, 500], self.choice([200, 299])),
        }

    def response(self) -> dict:
        component_id = self.choice(COMPONENTS[:60])
        history = self.some(lambda: self.as_json(self.installation(component_id)), 3)
        bodies = {"component": self.as_json(self.component()), "installations": history}
        endpoint = self.choice(list(bodies))
        return {
            "run_id": self.randint(1, 3),
            "component_id": component_id,
            "endpoint": self.rarely(["other", "component"], endpoint, 0.05),
            "body": self.body(bodies[endpoint]),
            **self.logged("fetched_at", self.choice([0, 2, 5, 7, 7.5, 10, 15, 60, 61])),
        }

    def request(self) -> dict:
        return {
            "run_id": self.choice([1, 2, self.randint(3, 24), self.randint(4, 24)]),
            "feed": self.rarely(["other"], self.choice(FEEDS), 0.05),
            "failure": self.rarely(["decode", ""], None),
            **self.logged("requested_at", self.randrange(40) * 600),
        }

    def backup(self, user_id: str, day: int, feed: str) -> dict:
        def make_record() -> dict:
            if feed == "bikes":
                return self.bike(self.as_json)
            return self.component() | {"id": self.choice(COMPONENTS[:25])}

        return {
            "user_id": user_id,
            "feed": self.rarely(["other"], feed, 0.03),
            "taken_at": at(days=day),
            "uploaded_at": at(days=day + self.randrange(90)),
            "body": self.body(
                [self.as_json(make_record()) for _ in range(self.randint(0, 8))]
            ),
        }

    def saves(self, folder: str, day: int, share: float) -> list[dict]:
        """Generate a random subset of a folder's files. Record IDs overlap across folders."""
        component_ids = random.Random(folder).sample(COMPONENTS[:45], 5)

        def make_list_record(feed: str) -> dict:
            if feed == "bikes":
                return self.bike(self.as_json)
            return self.component() | {"id": self.choice(COMPONENTS[:60])}

        def make_history_entry(component_id: str) -> object:
            return self.as_json(
                self.installation(component_id) | {"id": f"i{self.randrange(400)}"}
            )

        contents = {
            path: [
                self.as_json(make_list_record(feed)) for _ in range(self.randint(0, 4))
            ]
            for feed, path in LIST_FILES.items()
        }
        for detail_id in component_ids:
            history = [make_history_entry(detail_id) for _ in range(self.randint(0, 3))]
            contents[f"{DETAIL_FOLDER}/{detail_id}--chain.json"] = {
                "installations": history
            }
        metadata = {"folder": folder, "run_id": 1, "saved_at": at(days=day)}
        return [
            metadata
            | {
                "path": path,
                "body": self.rarely(MALFORMED_BODIES, json.dumps(content), 0.03),
            }
            for path, content in contents.items()
            if self.random() < share
        ]

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return self.sample(rows, len(rows)) + self.choices(rows, k=len(rows) // 8)


def generate_adversarial_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all seven raw tables, keyed by table name."""
    generator = _DataGenerator(seed)
    suffixes = ("chain", "chain--RETIRED", "tire-rear", "unknown--RETIRED")
    backups = [
        generator.backup(user_id, day, feed)
        for user_id in ("u1", "u2", "")
        for day in range(0, 140, 20)
        for feed in (*FEEDS, "installed")
    ]
    feeds = [*COMPONENT_FEEDS, *["retired"] * 4, "bikes"]
    return {
        "bike_list": [
            generator.as_row(generator.bike(generator.as_row)) | {"run_id": 1}
            for _ in range(24)
        ],
        "component_list": [
            generator.as_row(generator.component())
            | {"run_id": generator.randint(1, 3), "feed": generator.choice(feeds)}
            for _ in range(260)
        ],
        "component_details": [
            generator.detail(component_id, suffix)
            for component_id in COMPONENTS
            for suffix in suffixes
            if generator.random() < 0.35
        ],
        "detail_responses": generator.with_copies(
            fill_row_ids("detail_responses", [generator.response() for _ in range(700)])
        ),
        "feed_requests": generator.with_copies(
            fill_row_ids("feed_requests", [generator.request() for _ in range(400)])
        ),
        "list_backups": fill_row_ids(
            "list_backups", generator.sample(backups, len(backups))
        ),
        "account_files": fill_row_ids(
            "account_files",
            [
                file_row
                for folder_ids, day, share in (
                    (range(16), 0, 0.9),
                    (range(0, 20, 3), 200, 0.5),
                )
                for folder_id in folder_ids
                for file_row in generator.saves(f"_{folder_id}", day, share)
            ],
        ),
    }
