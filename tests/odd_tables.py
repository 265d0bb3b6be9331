"""Small edge-case tables matching the captured schemas, with many ties, nulls and invalid values.

All rows are synthetic, including the deliberately corrupted lines and payloads.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tarnflow.functions.clock import utc

_TIME = pa.timestamp("us", "UTC")
_TEXT = pa.string()
_LONG = pa.int64()
_POST = {"title": _TEXT, "body": _TEXT}

ARROW_SCHEMAS = {
    "api_responses": {
        "response_id": _LONG,
        "url": _TEXT,
        "fetched_at": _TIME,
        "http_status": pa.int32(),
        "payload": _TEXT,
    },
    "bronze_lines": {
        "object_key": _TEXT,
        "line_no": pa.int32(),
        "raw_line": _TEXT,
        "landed_at": _TIME,
    },
    "bronze_posts": {
        "id": _LONG,
        "userid": _LONG,
        **_POST,
        "_ingestion_time": _TEXT,
        "object_key": _TEXT,
        "landed_at": _TIME,
    },
    "silver_stored": {
        "id": _LONG,
        "user_id": _LONG,
        **_POST,
        "_ingestion_time": _TEXT,
        "updated_at": _TIME,
    },
    "gold_stored": {"user_id": _LONG, "post_count": _LONG, "calculated_at": _TIME},
    "posts_v1": {
        "id": _LONG,
        "author_id": _LONG,
        "headline": _TEXT,
        "body": _TEXT,
        "category": _TEXT,
        "ingested_at": _TIME,
    },
    "posts_v2": {
        "id": _LONG,
        "user_id": _LONG,
        **_POST,
        "tags": pa.list_(_TEXT),
        "reactions": pa.struct({"likes": _LONG, "reports": _LONG}),
        "ingested_at": _TIME,
    },
    "audit_lookups": {
        "lookup_id": _LONG,
        "post_id": _LONG,
        "user_id": _LONG,
        "as_of": _TIME,
    },
    "job_runs": {
        "run_id": _LONG,
        "scheduled_at": _TIME,
        "silver_read_at": _TIME,
        "silver_committed_at": _TIME,
        "gold_committed_at": _TIME,
        "outcome": _TEXT,
    },
    "events": {
        "event_id": _LONG,
        "ts": pa.timestamp("us"),
        "user_id": _LONG,
        "event_type": _TEXT,
        "value": pa.float64(),
        "props": _TEXT,
    },
    "orders": {
        "o_orderkey": _LONG,
        "o_custkey": _LONG,
        "o_orderstatus": _TEXT,
        "o_totalprice": pa.float64(),
        "o_orderdate": pa.timestamp("us"),
        "o_orderpriority": _TEXT,
    },
    "customer": {
        "c_custkey": _LONG,
        "c_name": _TEXT,
        "c_nationkey": pa.int32(),
        "c_acctbal": pa.float64(),
        "c_mktsegment": _TEXT,
    },
}

# U+FF5E sorts below the emoji by code point but above it in UTF-16.
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "\t b\r\n",
    'q"\\n',
    "\u00e9",
    "e\u0301",
    "\uff5e",
    "\U0001f331",
    "\u2028",
]
USERS = [None, 0, -5, 17, 17, 17, 2**63 - 1, *range(100, 112)]
INVALID_TIMESTAMPS = [
    None,
    "",
    "0000-00-00T00:00:00",
    "2024-02-30T00:00:00",
    "2024-01-20 10:00:00",
    "2024-01-20T10:00:00.5",
]

# Each query cutoff and one microsecond either side of it, plus a few other timestamps. Interpreted
# as local time, the last one falls in the Los Angeles DST gap.
_CUTOFFS = [
    utc(2024, 1, 18),
    utc(2024, 1, 25),
    utc(2024, 1, 29),
    utc(2024, 2, 1),
    utc(2024, 2, 5),
    utc(2024, 2, 8),
]
TIMESTAMPS = [
    *[
        cutoff + timedelta(microseconds=offset)
        for cutoff in _CUTOFFS
        for offset in (-1, 0, 1)
    ],
    *[
        utc(2023, 12, 31, 23),
        utc(2024, 1, 18, 1),
        utc(2024, 2, 5, 12),
        utc(2024, 2, 22),
        utc(2024, 3, 10, 2),
    ],
]


def write_empty_tables(output_dir: Path) -> str:
    return _write(output_dir, {})


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    return _write(output_dir, _EdgeCaseRowGenerator(seed).tables())


def _write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, columns in ARROW_SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


class _EdgeCaseRowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list[tuple]]:
        pick = self.pick
        posts = [
            (self.id(), pick(USERS), *self.content(), self.stamp(), *self.file())
            for _ in range(500)
        ]
        silver_rows = [
            (
                self.id(),
                pick(USERS[:12]),
                *self.content(),
                self.stamp(),
                pick(TIMESTAMPS),
            )
            for _ in range(60)
        ]
        return {
            "api_responses": [
                (n, f"feed/{n % 3}", pick(TIMESTAMPS), *self.answer())
                for n in range(-5, 80)
            ],
            "bronze_lines": self.lines(),
            "bronze_posts": posts + posts[:40],
            "silver_stored": silver_rows
            + silver_rows[:5]
            + [(None, 999, "t", "b", None, TIMESTAMPS[-1])],
            "gold_stored": [
                (pick([*USERS, 998]), pick([0, 1, 3]), pick(TIMESTAMPS[:12]))
                for _ in range(20)
            ],
            "posts_v1": [
                (self.id(), pick(USERS), *self.content(), pick(TEXTS), self.time())
                for _ in range(150)
            ],
            "posts_v2": [self.export_row() for _ in range(400)],
            "audit_lookups": [
                (n, self.id(), pick(USERS), self.time()) for n in range(-50, 150)
            ],
            "job_runs": [
                self.run(run_id) for run_id in self.random.sample(range(-10, 100), 30)
            ],
            "events": [self.event() for _ in range(120)],
            "orders": [
                self.order(key) for key in [-(2**63), 2**63 - 1, *range(-20, 150)]
            ],
            "customer": [
                (key, pick(TEXTS), None, 0.5, pick(TEXTS[:6]))
                for key in [2**63 - 1, *range(-5, 30)]
            ],
        }

    def id(self) -> int | None:
        return (
            1
            if self.random.random() < 1 / 3
            else self.pick([None, 0, -(2**63), 2**63 - 1, *range(2, 60)])
        )

    def time(self) -> datetime | None:
        return self.pick([None, *TIMESTAMPS])

    def content(self) -> tuple:
        return self.pick(TEXTS), self.pick(TEXTS[:4])

    def stamp(self) -> str | None:
        ts = self.pick(TIMESTAMPS).replace(tzinfo=None)
        return self.pick(
            [ts.isoformat()] * 6
            + [ts.isoformat(timespec="microseconds"), self.pick(INVALID_TIMESTAMPS)]
        )

    def file(self) -> tuple[str, datetime]:
        partition_dir = f"raw/posts/{self.pick(TIMESTAMPS):year=%Y/month=%m/day=%d}"
        return f"{partition_dir}/posts {self.random.randrange(3)}+%.json", self.pick(
            TIMESTAMPS
        )

    def record(self) -> dict:
        pick, (title, body) = self.pick, self.content()
        base_fields = {
            "userId": pick([*USERS, "17", 5.0]),
            "id": pick([self.id()] * 8 + ["2", 5.0, 2**63, True]),
            "title": pick([title] * 8 + [12, {"a": [1, None]}]),
            "body": pick([body] * 8 + [False]),
            "_ingestion_time": pick([self.stamp()] * 8 + [7]),
        }
        extra_fields = {
            "userid": 3,
            "tags": pick([[], ["a", None], ["a", 1], "a", [["x"]]]),
            "reactions": pick(
                [{"likes": 1, "reports": None}, {"likes": "1", "reports": 2}, {}, 4]
            ),
            "score": pick([1, 2.5, "3", None]),
            "draft": pick([True, False, 0]),
        }
        field_groups = [(base_fields, 0.93), (extra_fields, 0.4)]
        return {
            name: value
            for fields, prob in field_groups
            for name, value in fields.items()
            if self.random.random() < prob
        }

    def answer(self) -> tuple:
        valid = json.dumps(
            [self.record() for _ in range(self.random.randrange(8))],
            indent=self.pick([None, 1]),
        )
        invalid = [
            None,
            "",
            " ",
            valid[:-1],
            valid + " x",
            "{}",
            "null",
            "[1]",
            "[null]",
            "[{}, []]",
            "<html>",
        ]
        return self.pick([200] * 10 + [None, 206, 500]), self.pick(
            [valid] * 30 + invalid + ["[{}]"]
        )

    def lines(self) -> list[tuple]:
        files = {}
        for _ in range(40):
            valid = [
                json.dumps(self.record(), ensure_ascii=self.pick([True, False]))
                for _ in range(8)
            ]
            invalid = [
                "",
                " \t",
                "upload interrupted",
                valid[0][:-1],
                valid[1] + "}",
                f"[{valid[2]}]",
                "null",
                "{}",
            ]
            raw_lines = self.random.choices(
                valid * 5 + invalid, k=self.random.randint(1, 12)
            )
            duplicate_lines = self.pick(
                [[]] * 4
                + [
                    prev[::step]
                    for prev in list(files.values())[-1:]
                    for step in (1, -1)
                ]
            )
            files[self.file()[0]] = duplicate_lines or raw_lines
        return [
            (object_key, line_no, raw_line, landed_at)
            for object_key, raw_lines in files.items()
            for landed_at in [self.pick(TIMESTAMPS)]
            for line_no, raw_line in zip(
                sorted(self.random.sample(range(1, 30), len(raw_lines))), raw_lines
            )
        ]

    def export_row(self) -> tuple:
        pick = self.pick
        tags = pick([None, [], [None], ["a"], ["a", None], ["a", ""]])
        reactions = pick(
            [None, {"likes": None, "reports": None}, {"likes": 1, "reports": None}]
        )
        return (
            self.id(),
            pick(USERS[:2]),
            pick(TEXTS[:2]),
            "b",
            tags,
            reactions,
            pick([None, *TIMESTAMPS[:2]]),
        )

    def run(self, run_id: int) -> tuple:
        scheduled_at = self.pick(TIMESTAMPS[:-2])
        read_at = self.pick(
            [
                None,
                scheduled_at,
                scheduled_at,
                scheduled_at,
                scheduled_at + timedelta(minutes=5),
            ]
        )
        delays = [timedelta(0), timedelta(minutes=9), timedelta(days=5)]
        silver_at, gold_at = [
            self.pick([None, *[scheduled_at + delay for delay in delays]])
            for _ in range(2)
        ]
        return (
            run_id,
            scheduled_at,
            read_at,
            silver_at,
            gold_at,
            self.pick(["SUCCEEDED", "INGEST_FAILED", "ingest_failed"]),
        )

    def order(self, key: int) -> tuple:
        cutoff, pick = datetime(1998, 1, 1), self.pick
        dates = [
            None,
            cutoff - timedelta(microseconds=1),
            cutoff,
            datetime(1995, 4, 2, 2, 30),
        ]
        return (
            key,
            self.id(),
            pick(TEXTS),
            pick([None, 0.0, 0.1, -2.5, 12345678.91, 1e-9]),
            pick(dates),
            None,
        )

    def event(self) -> tuple:
        cutoff = datetime(2024, 1, 3)
        # The last timestamp falls in the DST gap of US time zones.
        times = [
            None,
            cutoff - timedelta(microseconds=1),
            cutoff,
            datetime(2024, 1, 1),
            datetime(2024, 3, 10, 2, 30),
        ]
        pick = self.pick
        return (
            pick(range(5)),
            pick(times),
            pick(USERS[:9]),
            pick(TEXTS[:6]),
            pick([None, float("nan")]),
            pick(TEXTS),
        )
