"""Generates a small set of input tables in which almost every row is an edge case.

All data is synthetic, including the corrupt files and the error logs.
"""

from __future__ import annotations

import gzip
import io
import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random
from urllib.parse import quote_plus

import pyarrow as pa
import pyarrow.parquet as pq

from landfall.plans.defaults import (
    METERS_SCHEMA,
    PARCELS_SCHEMA,
    PAYMENTS_SCHEMA,
    TICKETS_SCHEMA,
)
from tests.support.brute import BOM
from tests.support.datasets import append_rows, make_timestamp

BUCKETS = ["example-landing", "north", "North", "a b"]
FEED_SCHEMAS = {
    "meters": {**METERS_SCHEMA, "voltage": "int"},
    "parcels": PARCELS_SCHEMA,
    "payments": PAYMENTS_SCHEMA,
    "stock": {"sku": "string", "on_hand": "int", "Counted.On": "text"},
    "tickets": TICKETS_SCHEMA,
}
CELLS_BY_TYPE = {
    "int": ["1", "2", "007", "+5", "-0", "2147483647", "-2147483648", "0" * 25 + "3"],
    "bigint": [
        "1",
        "2",
        "3",
        "4",
        "+4",
        "2147483648",
        "9223372036854775807",
        "-9223372036854775808",
    ],
    "wide": ["9223372036854775808", "+" + "9" * 38, "-" + "1" * 21, "5", "0012"],
    "too wide": ["1" * 39, "7"],
    "decimal(12,2)": [
        "1.50",
        "-3.2",
        "7",
        "9999999999.99",
        "10000000000",
        "1.500",
        "1e2",
        "+0.01",
    ],
    "double": ["1.5", "1.50", "2", "-0.0", "0", "1e3", "+2.5E-2"],
    "date": ["2025-03-04", "2024-02-29", "1500-01-01"],
    "timestamp": [
        *(
            "2025-03-09 02:30:00",
            "2025-03-09T02:30:00Z",
            "2025-03-09T04:30:00+02:00",
            "2025-03-09",
        ),
        *("2025-03-04T23:59:59.999999999", "1969-12-31 23:59:59.5-03:30"),
    ],
    "milli time": ["2025-03-04T05:06:07.089Z", "2025-03-04T05:06:07.000-01:00"],
    "boolean": ["true", "FALSE", "tRuE"],
    "string": [
        "a",
        "A",
        "b c",
        " a",
        '"x, y"',
        "größe",
        "📦",
        "\N{FULLWIDTH TILDE}",
        "EUR",
    ],
}
EDGE_CASE_CELLS = [
    *(
        "",
        "",
        '""',
        " ",
        "n/a",
        " 1",
        "1 ",
        ".5",
        "5.",
        "1d",
        "NaN",
        "0x1F",
        "١",
        "t",
        '"7"',
        BOM + "1",
    ),
    *(
        "2025-02-30",
        "2025-3-4",
        "2025-03-04 24:00:00",
        "2025-03-04T05:06",
        'a"b',
        "a\\b",
        '"open',
        '"a"b"',
        "a\rb",
    ),
]
QUOTED_CELLS = [
    *('"one\ntwo"', '"say ""hi"", ok"', '"gap\n\n  \nend"', '"a,\n""\n,b"', '"""\n"""'),
    *('mid"quote', '"\n","\n"', '"x"y'),
]
FILE_NAMES = [
    *(
        "day.csv",
        "day.CSV",
        "a.b.csv",
        "x (1).csv",
        "csv",
        "a+b 100%.csv",
        "{x}*[y]?#=.csv",
        "ミルケ.csv",
    ),
    *(
        "_tmp.csv",
        ".csv",
        "..a.csv",
        "a.",
        "notes.txt",
        "",
        'q"\\.csv',
        "half%20coded.csv",
    ),
]
JSON_LINES = [
    '{"device_id":"d1","seen_at":"2025-03-01","battery":13.0,"geo":{"lat":1.5,"lon":-2},"tags":["a","📦"]}',
    '{"device_id":"d2","battery":7,"geo":null,"tags":[],"firmware":{"major":3,"beta":false}}',
    '{"device_id":5,"battery":"7","geo":[1],"tags":"a","firmware":{"major":3.0}}',
    ' {"battery":1e2,"tags":["a",1,null],"firmware":{"major":9223372036854775808},"Geo":{"a.b":{"":{"x":1}}}} ',
    '{"extra":{},"list":[{"a":1},{"b":[1.5,2]}],"never":null,"_SOURCE_FILE":1}',
    *(
        "{}",
        "[1]",
        "null",
        '"text"',
        '{"device_id":"cut',
        '{"a":1} tail',
        "{'a':1}",
        "",
        "  ",
    ),
]
EDGE_CASE_BODIES = [
    *(
        "",
        " ",
        "null",
        "17",
        "[]",
        '["bucket","key"]',
        '["bucket",null,["key"]]',
        '"bucket key"',
        '"bucket"',
        "{}",
    ),
    *(
        '{"Records":null}',
        '{"Records":{}}',
        '{"Records":[]}',
        '{"Records":"[]"}',
        '{"records":[]}',
        '{"bucket":"b"}',
    ),
    *(
        "{'bucket':'b','key':'k'}",
        '{"bucket":"b","key":"k"} x',
        '{"bucket":"b","key":"k"},1',
        '{"bucket":"b","key":',
    ),
    *(
        '{"bucket":"b","key":"k"}]',
        '{"Bucket":"b","Key":"k"}',
        '[{"bucket":"b","key":"k"}]',
    ),
]
OUTPUT_FILE_NAMES = [
    "part-0.parquet",
    "p.parquet",
    "_SUCCESS",
    ".p.parquet.crc",
    "_x.parquet",
    "t/_SUCCESS",
    "t/p.parquet",
]
ERROR_TEMPLATES = [
    "no such path: {uri}",
    "read timed out after {n} s",
    "user {word} is refused",
    "task {n} ran out of memory",
]


def to_parquet_bytes(table: pa.Table, row_group_size: int = 2) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(table, buffer, row_group_size)
    return buffer.getvalue()


class _EdgeCaseGenerator:
    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        self.pick = self.random.choice
        self.contents: dict[tuple[str, str], list[str] | bytes] = {}

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def time(self) -> datetime:
        """Sample a timestamp from a small set of days and offsets, so ties and exact boundaries are common."""
        day = self.pick([0, 1, 2, 7, 8, 14, 20, 21, 21, 27, 28])
        minutes = self.pick([0, 0, 10, 15, 30, 60, 61, 150, -1])
        return make_timestamp(
            days=day, minutes=minutes, microseconds=self.pick([0, 0, 0, 1, 999_999])
        )

    def roughen(self, lines: list[str]) -> list[str]:
        lines = list(lines)
        while self.chance(0.3):
            lines.insert(
                self.random.randint(0, len(lines)), self.pick(["", "  ", "\r"])
            )
        if self.chance(0.3):
            lines = [line + "\r" for line in lines]
        if lines and self.chance(0.2):
            lines[0] = BOM + lines[0]
        return (
            self.pick([[]] * 12 + [[BOM], [BOM + " \r", ""], ["", BOM], [BOM, BOM]])
            + lines
        )

    def csv_lines(
        self, schema: dict[str, str], noise_rate: float, row_count: int
    ) -> list[str]:
        columns = [column for column in schema.items() if not self.chance(noise_rate)]
        if self.chance(0.3):
            self.random.shuffle(columns)
        while self.chance(noise_rate * 3):
            name = self.pick(
                [
                    "extra",
                    "",
                    "_Source_File",
                    "_processing_timestamp",
                    "a`b",
                    "extra1",
                    *schema,
                ]
            )
            columns.insert(
                self.random.randint(0, len(columns)),
                (name, self.pick(list(CELLS_BY_TYPE))),
            )
        format_header = self.pick([str, str, str, str.upper, '"{}"'.format])
        lines = (
            []
            if self.chance(noise_rate)
            else [",".join(format_header(name) for name, _ in columns)]
        )
        for _ in range(row_count):
            choices = (
                QUOTED_CELLS if name == "note" else CELLS_BY_TYPE.get(data_type, ["x"])
                for name, data_type in columns
            )
            cells = [
                self.pick(
                    EDGE_CASE_CELLS if self.chance(noise_rate) else column_choices
                )
                for column_choices in choices
            ]
            if self.chance(noise_rate):
                cells = self.pick(
                    [cells[:-1], [*cells, ""], [*cells, "more", "", "and more"]]
                )
            lines.extend(",".join(cells).split("\n") * self.pick([1, 1, 1, 2]))
        return lines

    def store(self, feed: str, name: str, content: list[str] | bytes) -> None:
        bucket = self.pick(BUCKETS[:2] * 3 + BUCKETS)
        sender = self.pick(["s1", "s1", "zü 2/x"])
        self.contents[bucket, f"{feed}/{sender}/{name}"] = content

    def fill_store(self) -> None:
        for feed, schema in FEED_SCHEMAS.items():
            for index in range(16):
                lines = self.csv_lines(
                    schema, self.pick([0, 0, 0.08, 0.2]), self.pick([0, 1, 3, 8, 25])
                )
                self.store(
                    feed,
                    self.pick([f"f{index % 9}.csv"] * 20 + FILE_NAMES),
                    self.roughen(lines),
                )
                if self.chance(0.2):
                    self.store(
                        self.pick([feed, "inbox"]),
                        f"copy{index}.csv",
                        self.roughen(lines),
                    )
                    self.store(
                        "inbox", f"reversed{index}.csv", lines[:1] + lines[:0:-1]
                    )
        for name in FILE_NAMES:
            data_types = self.random.sample(list(CELLS_BY_TYPE), 7)
            self.store(
                "inbox",
                name,
                self.roughen(self.csv_lines(dict(zip(data_types, data_types)), 0, 3)),
            )
        for start in range(12):
            header = ",".join(f"n{start + n}" for n in range(4))
            self.store(
                "inbox", f"step{start}.csv", [header, f"{start}", f"{start + 1}"]
            )
        for index in range(10):
            lines = self.random.choices(
                JSON_LINES[: self.pick([2, 5, None])], k=self.pick([0, 2, 12])
            )
            self.store(
                self.pick(["devices", "devices", "inbox"]),
                f"p{index}.json",
                self.roughen(lines),
            )
        self.contents["example-landing", "meters/archive/readings_history.csv"] = (
            self.csv_lines(METERS_SCHEMA, 0, 150)
        )
        self.contents["north", "loose.csv"] = ["a,a,a0", "1,2,3"]
        self.contents["north", "meters/marked/first.csv"] = ["name,a,b", "1,2,3"]
        self.contents["north", "meters/marked/second.csv"] = [
            f'{BOM}"name,",a,b',
            "1,2",
        ]
        self.contents["north", "/meters//empty.csv"] = []
        self.contents["", "inbox/no bucket.csv"] = ["huge", "1e999"]
        self.contents["north", "tickets/open.csv"] = [
            '"ticket_id","no',
            'te",note',
            '1,,"never',
            "",
            "closed",
            " ",
        ]
        self.fill_blobs()

    def fill_blobs(self) -> None:
        texts = [
            "\n".join(self.roughen(self.csv_lines(METERS_SCHEMA, 0.1, 9))).encode()
            for _ in range(3)
        ]
        compressed = [
            gzip.compress(text, mtime=0)
            for text in (*texts, texts[0] + b"\n", b"", b"a\n\xff")
        ]
        corrupt = [
            compressed[0][:-4],
            compressed[1][:-8] + bytes(8),
            compressed[2] + b"junk",
            b"",
            b"plain",
        ]
        for index, content in enumerate(
            [*compressed, compressed[3] + compressed[1], *corrupt]
        ):
            self.store("meters", f"z{index}.csv.gz", content)
        for name in ("z.csv.GZ", "_z.csv.gz", "z.gz", "zipped.csv"):
            self.store("meters", name, compressed[0])
        base_table = pa.table(
            {
                "trip_id": [1, 2, None],
                "started_at": pa.array(
                    [
                        make_timestamp(microseconds=1),
                        None,
                        make_timestamp(days=8, hours=2),
                    ],
                    pa.timestamp("us", "UTC"),
                ),
                "distance_km": [1.25, None, 0.0],
                "riders": pa.array([1, 2, None], pa.int32()),
                "stops": [["b", "a", None], [], None],
                "vehicle": [
                    {"seats": 4, "kind": "van"},
                    None,
                    {"seats": None, "kind": "bus"},
                ],
            }
        )
        evolved_table = base_table.drop_columns(["riders", "stops"]).append_column(
            "riders", [[2**40, 1, 1]]
        )
        files = [
            to_parquet_bytes(table)
            for table in (
                base_table,
                evolved_table.append_column("toll", [[0.5, None, 2.0]]),
                base_table[:0],
            )
        ]
        for index, content in enumerate(
            [*files, files[0][:-9], b"PAR1" + bytes(99) + files[0][103:], b"PAR1", []]
        ):
            self.store("trips", f"t{index}.parquet", content)

    def address(self) -> tuple:
        bucket, key = self.pick(list(self.contents)[: self.pick([2, None, None, None])])
        edge_case_keys = [quote_plus(key, "/")] * 4 + [
            key + " ",
            "gone.csv",
            "",
            None,
            7,
            "%",
            "%ff",
            "%+1",
            "%ef%BF%bd+",
        ]
        return (
            self.pick(["", None, "gone", {"a": 1}]) if self.chance(0.05) else bucket,
            self.pick(edge_case_keys) if self.chance(0.2) else key,
        )

    def time_text(self, timestamp: datetime):
        valid_values = [
            timestamp.isoformat() + "Z",
            str(timestamp),
            (timestamp + timedelta(hours=2)).isoformat() + "+02:00",
        ]
        return self.pick(
            ["soon", "", None, 17, "2025-02-30T00:00:00Z"]
            if self.chance(0.1)
            else valid_values
        )

    def record(self, event_time: datetime):
        bucket, key = self.address()
        size = self.pick([1, 20, 300, -4, 1.0, "5", None, 2**63])
        event_name = self.pick(
            ["ObjectCreated:Put"] * 5
            + ["ObjectRemoved:Delete"] * 2
            + ["ObjectCreated", None]
        )
        s3_entity = {"bucket": {"name": bucket}, "object": {"key": key, "size": size}}
        record = {
            "eventTime": self.time_text(event_time),
            "eventName": event_name,
            "s3": s3_entity,
        }
        malformed_records = [
            None,
            3,
            [record],
            {"s3": s3_entity, "eventName": event_name},
            {**record, "s3": json.dumps(s3_entity)},
        ]
        return self.pick(malformed_records) if self.chance(0.1) else record

    def traffic(self) -> tuple[list[tuple], list[tuple]]:
        events, messages = [], [(self.time(), body) for body in EDGE_CASE_BODIES]
        for _ in range(220):
            event_time = self.time()
            records = [
                self.record(event_time) for _ in range(self.pick([1, 1, 2, 5]))
            ] * self.pick([1, 1, 1, 2])
            received_at = self.time() if self.chance(0.2) else event_time
            events.append((received_at, json.dumps({"Records": records})))
            if self.chance(0.3):
                messages.append(events[-1])
            for record in records * self.pick([0, 1, 1, 2]):
                if isinstance(record, dict) and isinstance(record["s3"], dict):
                    fields = {
                        "bucket": record["s3"]["bucket"]["name"],
                        "key": record["s3"]["object"]["key"],
                    }
                    body = json.dumps(
                        {**fields, "eventTime": record.get("eventTime")},
                        indent=self.pick([None, 1]),
                    )
                    prefix = self.pick(
                        ["{"] * 8 + ['{"key":"older.csv",', '\n {"Records":[],']
                    )
                    delay = timedelta(
                        seconds=self.pick([0, 0.0015, 61, 900, 900.000001, -0.0015])
                    )
                    messages.append((received_at + delay, prefix + body[1:]))
        events += [(self.time(), body) for body in EDGE_CASE_BODIES]
        return (
            [(index, *event) for index, event in enumerate(events, -3)],
            [(f"m{index}", *message) for index, message in enumerate(messages)],
        )

    def requests(self) -> list[tuple]:
        bodies = [None, *EDGE_CASE_BODIES]
        for bucket, key in [*self.contents, *(self.address() for _ in range(60))]:
            flag = (
                {"process_immediately": self.pick([True, False, None, "true", 1])}
                if self.chance(0.2)
                else {}
            )
            bodies.append(json.dumps({"bucket": bucket, "key": key, **flag}))
        return [
            (request_id, self.time(), body) for request_id, body in enumerate(bodies)
        ]

    def uri(self) -> str:
        bucket, key = self.pick(list(self.contents)[: self.pick([9, None])])
        folder_uris = [
            f"s3://{bucket}/{key.split('/')[0]}/",
            f"s3://{bucket}/{key.rpartition('/')[0]}/",
        ]
        edge_case_uris = [
            f"s3://{bucket}",
            f"s3://{bucket}/",
            f"s3:///{key}",
            f"a/b/{bucket}/{key}",
            "b/k",
            "",
        ]
        return (
            self.pick(folder_uris * 2 + edge_case_uris)
            if self.chance(0.25)
            else f"s3a://{bucket}/{key}"
        )

    def log(self) -> tuple[list[tuple], list[tuple]]:
        lines = []
        paths = {"lake/short", "lake/n/f", "lake/n/unlogged/part-0.parquet"}
        for run_id in range(6):
            log_time, line_no = self.time(), -5
            for _ in range(50):
                uri, folder = self.uri(), self.pick(
                    ["lake/n", *(f"lake/n/out{n}" for n in range(60))]
                )
                error = self.pick(ERROR_TEMPLATES)
                error = error.format(
                    uri=uri,
                    n=self.random.randint(1, 99),
                    word=self.pick("abcdefghij") * 3,
                )
                success_message = f"File processed and saved at: {folder}"
                failure_message = (
                    f"Error processing file {uri.split('/', 3)[-1]}: {error}"
                )
                outcome_messages = self.pick(
                    [
                        [success_message],
                        [success_message],
                        ["Waiting", success_message, failure_message],
                        [failure_message],
                        ["x \tReading from y"],
                        [],
                    ]
                )
                for message in [f"Reading from {uri}", *outcome_messages]:
                    log_time += timedelta(
                        milliseconds=self.pick([0, 7, 1500, 20_000_000])
                    )
                    timestamp = f"{log_time:%Y-%m-%d %H:%M:%S},{log_time.microsecond // 1000:03}"
                    entry = f"[{timestamp}] \tINFO \t7 \ta.py \tf() \t{message}"
                    malformed_entries = [
                        entry[:30],
                        entry.replace("-03-", "-13-", 1),
                        entry.replace("() ", " ", 1),
                    ]
                    stack_trace = (
                        ["\tat some.Reader.read(Reader:1)"] * self.pick([0, 0, 9])
                        if message == failure_message
                        else []
                    )
                    for text in [
                        self.pick(malformed_entries) if self.chance(0.05) else entry,
                        *stack_trace,
                    ]:
                        line_no += self.pick([1, 1, 4])
                        lines.append((run_id, line_no, text))
                paths.update(
                    f"{folder}/{name}"
                    for name in OUTPUT_FILE_NAMES
                    if self.chance(0.05)
                )
        return lines, [
            (path, self.random.randint(0, 99), self.time()) for path in sorted(paths)
        ]

    def store_tables(self) -> dict[str, list[tuple]]:
        objects = []
        lines = [(9999, 1, "unlisted"), (9999, 2, "content")]
        blobs = [(9998, b"unlisted")]
        ids = self.random.sample(range(-9, 900), len(self.contents))
        for object_id, (location, content) in zip(ids, self.contents.items()):
            size = self.pick([-1, 0, 900, 60_000, 131_072, 131_073, 300_000])
            objects.append((object_id, *location, size, self.time()))
            if isinstance(content, bytes):
                blobs.append((object_id, content))
                content = self.pick([[], ["stray", "lines"]])
            line_no = self.pick([-20, 0, 0, 5, 2**40])
            for text in content:
                line_no += self.pick([1, 1, 1, 6])
                lines.append((object_id, line_no, text))
        return {"stored_objects": objects, "object_lines": lines, "object_blobs": blobs}


def write_edge_case_tables(folder: Path, seed: int) -> Path:
    """Write all input tables, each shuffled and split across two files, so streams receive rows out of order."""
    generator = _EdgeCaseGenerator(seed)
    generator.fill_store()
    events, messages = generator.traffic()
    log, files = generator.log()
    tables = {
        **generator.store_tables(),
        "storage_events": events + generator.random.choices(events, k=40),
        "queue_messages": messages + generator.random.choices(messages, k=90),
        "load_requests": generator.requests(),
        "manifest_entries": [
            (n % 4, None, generator.uri() if n % 50 else None) for n in range(300)
        ],
        "listener_log": log,
        "output_files": files,
        "feed_columns": [
            (feed, name, min(position, 3), data_type, position % 2 == 0)
            for feed, schema in FEED_SCHEMAS.items()
            for position, (name, data_type) in enumerate(schema.items())
        ],
    }
    for name, rows in tables.items():
        generator.random.shuffle(rows)
        append_rows(folder, name, rows[::2])
        append_rows(folder, name, rows[1::2])
    return folder
