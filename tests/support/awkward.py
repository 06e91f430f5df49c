"""Generate small random tables of edge cases: nulls, ties, duplicates, type mismatches and malformed JSON.

All content, including the tokens and the deliberately corrupted text, is synthetic test data.
"""

import json
import math
import random
import re
from datetime import datetime, timedelta
from urllib.parse import quote

from tests.support import descriptions as d
from tests.support.tables import SCHEMAS, write_table

FIELD_NAMES = [
    "a",
    "A",
    "b",
    "",
    "a/b",
    "m~n",
    "x.y",
    'q"\\',
    "é",
    "😀",
    "￮",
    "data",
    "name",
    "labels",
]
SCALARS = [
    None,
    True,
    False,
    0,
    1,
    1.0,
    -7,
    2.5,
    100,
    "#1e2",
    "#0.10",
    0.1,
    2**63 - 1,
    "",
    "1",
    "true",
    "é\n",
]
MALFORMED_JSON = [
    None,
    "",
    " ",
    "{",
    '{"a":1} x',
    '{"a":1}}',
    "[1,2",
    "<html>",
    "404 Not Found",
    "NaN",
    '{"a":1},2',
]
NON_OBJECT_JSON = ["null", "[]", "7", '"text"', '[{"id":"x"}]']
STATUSES = [200] * 8 + [
    None,
    None,
    201,
    204,
    304,
    400,
    401,
    403,
    403,
    404,
    429,
    500,
    503,
]
ARGUMENT_VALUES = [
    "f1",
    "f22x",
    "xf1",
    "a",
    "b\n",
    "ALL of it",
    "",
    None,
    "TRUE",
    "7",
    "-3",
    "2.50",
    "a b+~*é/%41%zz{page}",
]
MEDIA_RANGES = [
    "*",
    "*/*",
    "text/*",
    "*/html",
    "text/html",
    " text / plain ",
    "Text/HTML",
    "image/png",
    "html",
    "",
    "a/b/c",
]
MEDIA_RANGE_SUFFIXES = [
    "",
    "",
    ";q=0",
    ";q=",
    "; q = .5",
    ";q=0.5",
    ";q=7",
    ";q=-1",
    ";q=high",
    ";level=1",
    ";flowed",
    ";q=1;q=.2",
]
TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 13, 23),
    datetime(2025, 3, 14),
    datetime(2025, 3, 15),
]
FILE_IDS = [f"f{n}" for n in range(40)] + ["", "F1", "f😀", "f￮"]


def write_tables(directory, seed):
    for name, rows in EdgeCaseGenerator(seed).tables().items():
        write_table(f"{directory}/{name}.parquet", name, rows)


def write_empty_tables(directory):
    for name in SCHEMAS:
        write_table(
            f"{directory}/{name}.parquet",
            name,
            d.PINNED_SERVICES if name == "pinned_services" else [],
        )


class EdgeCaseGenerator(random.Random):
    def tables(self):
        table_names = (
            name for name in SCHEMAS if name not in ("pinned_services", "range_replies")
        )
        generated = {name: getattr(self, name)() for name in table_names}
        generated["api_calls"] += self.searches(len(generated["api_calls"]))
        return generated | {
            "pinned_services": d.PINNED_SERVICES,
            "range_replies": self.range_replies(),
        }

    def one(self, *values):
        return self.choice(values)

    def mostly(self, default, *alternatives):
        return default if self.random() < 0.85 else self.choice(alternatives or SCALARS)

    def some(self, factory, max_count):
        return [factory() for _ in range(self.randint(0, max_count))]

    def partly(self, **members):
        """Return an object with fields randomly omitted or replaced by values of arbitrary types."""
        return {
            name: self.mostly(value, *SCALARS, [], {})
            for name, value in members.items()
            if self.random() < 0.9
        }

    def subset(self, members, fraction=0.5):
        return {
            name: value for name, value in members.items() if self.random() < fraction
        }

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))

    def time(self):
        seconds = self.one(
            0, 0, 1, 100, 300, 600, 900, 1500, 3600, self.randrange(7200)
        )
        return self.choice(TIMESTAMPS) + timedelta(
            seconds=seconds, microseconds=self.one(0, 0, 0, 1, -1, 999)
        )

    def value(self, depth=3):
        draw = self.random() if depth else 1
        if draw < 0.45:
            return {
                name: self.value(depth - 1)
                for name in self.sample(
                    FIELD_NAMES[: self.one(3, 14)], self.randint(0, 3)
                )
            }
        return (
            self.some(lambda: self.value(depth - 1), 2)
            if draw < 0.55
            else self.choice(SCALARS)
        )

    def text(self, value):
        """Serialize to randomly formatted JSON, occasionally returning malformed or non-object JSON instead.

        A string '#N' is emitted verbatim as the numeric literal N.
        """
        dump_options = {
            "indent": self.one(None, 1),
            "ensure_ascii": self.one(True, False),
            "sort_keys": self.one(True, False),
        }
        serialized = self.one("", " \n") + re.sub(
            r'"#([0-9e.]+)"', r"\1", json.dumps(value, **dump_options)
        )
        return (
            serialized
            if self.random() < 0.92
            else self.choice(MALFORMED_JSON + NON_OBJECT_JSON)
        )

    def edit(self, value):
        if not isinstance(value, dict):
            return self.one(
                value,
                (
                    {100: "#1e2", 1: 1.0}.get(value, value)
                    if type(value) is int
                    else value
                ),
                self.value(2),
            )
        edited = {
            name: self.mostly(self.edit(member))
            for name, member in self.subset(value, 0.9).items()
        }
        return edited | self.subset({self.choice(FIELD_NAMES): self.value(2)}, 0.3)

    def file(self):
        return self.partly(
            id=self.choice(FILE_IDS),
            name=self.choice(FIELD_NAMES),
            mimeType=self.one(
                "image/png", "inode/directory", "IMAGE/PNG", "text/plain"
            ),
            revision=self.randint(1, 3),
            size=self.randrange(99),
            starred=self.one(True, False),
            ownerId=self.choice(FILE_IDS),
            tags=self.some(lambda: self.choice(SCALARS), 2),
            image=self.partly(width=640, lens=self.partly(maker="acme")),
            grants=self.some(
                lambda: self.mostly(self.partly(role="reader", since=1)), 3
            ),
            extra=self.value(),
        ) | self.subset({self.choice(FIELD_NAMES): self.value()})

    def comments(self, depth=3):
        def make_comment():
            replies = self.comments(depth - 1) if depth else []
            return self.mostly(
                self.partly(
                    id=self.choice(FILE_IDS),
                    ownerId="u",
                    text=" hi ",
                    resolved=True,
                    replies=replies,
                )
            )

        return self.some(make_comment, 3)

    def change(self):
        return self.partly(
            changeId=self.randint(1, 4),
            fileId=self.choice(FILE_IDS),
            removed=self.random() < 0.2,
            file=self.file(),
        )

    def schema(self, depth=2):
        make_nested = (lambda: self.schema(depth - 1)) if depth else dict
        token_fields = self.subset({"pageToken": "string", "nextPageToken": "string"})
        return self.one(
            lambda: d.ref(self.one(*"ABCDEa", "😀", "￮")),
            lambda: d.ref(self.one(*"ABC")),
            lambda: {
                "type": self.one(
                    "string",
                    "integer",
                    "number",
                    "boolean",
                    "null",
                    "any",
                    "object",
                    "array",
                    "date",
                )
            },
            lambda: d.array_of(make_nested()),
            lambda: d.map_of(make_nested()),
            lambda: d.map_of(make_nested()) | {"properties": {}},
            lambda: d.object_schema(
                **self.subset(
                    {
                        "items": make_nested(),
                        "rows": d.array_of(make_nested()),
                        "Rows": make_nested(),
                    },
                    0.6,
                ),
                **token_fields,
            ),
            lambda: d.object_schema(type=make_nested(), **token_fields)
            | {"description": 'see {"$ref":"A"}'},
        )()

    def rules(self):
        def make_rule():
            fields = {
                "type": "integer",
                "location": self.one("query", "path"),
                "required": self.one(True, False),
            }
            return self.subset(
                fields
                | {
                    "repeated": True,
                    "pattern": "[a-z]+",
                    "enum": self.one([], ["x", "y"]),
                }
            )

        return self.subset(
            {
                name: make_rule()
                for name in (
                    "id",
                    "pageToken",
                    "nextPageToken",
                    "7-é.x",
                    "pp",
                    "body",
                    "_",
                )
            },
            0.3,
        )

    def description(self):
        def make_method():
            max_size = self.one(
                "",
                "7",
                "10",
                "1kb",
                "2Tb",
                "1.5MB",
                "KB",
                "5 MB",
                "8388608TB",
                "9" * 20,
                "-5",
                "5MB\n",
            )
            fields = {
                "parameters": self.rules(),
                "request": self.schema(),
                "response": self.schema(),
                "supportsMediaDownload": self.one(True, False),
                "mediaUpload": self.subset(
                    {"accept": self.one([], ["a/b", "*/*"]), "maxSize": max_size}, 0.7
                ),
            }
            return (
                self.one("GET", "POST", "put"),
                self.one("", "x/{id}", "{+pp}/{body}"),
                self.subset(fields, 0.7),
            )

        root_fields = {
            "batchPath": self.one("", "b"),
            "features": self.one([], ["dataWrapper"]),
            "parameters": self.rules(),
        }
        methods = self.subset(
            {
                name: make_method()
                for name in ("get", "a.get", "a.list", "a.b.c.d.put", "A.get")
            },
            0.7,
        )
        schemas = self.subset(
            {name: self.schema() for name in (*"ABCD", "😀", "￮")}, 0.8
        )
        doc = d.build_description(
            "made", methods, schemas=schemas, **self.subset(root_fields)
        )
        if "methods" in doc:
            doc["methods"]["get"] = self.subset(doc["methods"]["get"], 0.95)
        return self.subset(doc, 0.95)

    def description_fetches(self):
        return [
            {
                "fetch_id": n,
                "service": self.one(*"abcdefghijkA"),
                "api_version": self.one("v1", "V1", ""),
                "fetched_at": self.time(),
                "status": self.mostly(200, None, 204, 304, 500),
                "body": self.text(self.description()),
            }
            for n in range(100)
        ]

    def api_calls(self):
        def make_call(call_id):
            method_id = self.method_id()
            arg_names = (
                ["fileId"] * 6
                + "name alt tag starred pageSize min-score page pageToken pp".split()
            )
            args = {
                name: self.mostly(
                    self.some(lambda: self.choice(ARGUMENT_VALUES), 3), None
                )
                for name in self.sample(arg_names, 3)
            }
            if self.random() < 0.5:
                args = {
                    "name" if "meter" in method_id else "fileId": [
                        self.choice(FILE_IDS)
                    ]
                }
            is_batched = self.random() < 0.35
            media_ranges = self.some(
                lambda: self.choice(MEDIA_RANGES) + self.choice(MEDIA_RANGE_SUFFIXES), 4
            )
            patch = self.text(self.one(self.file(), self.value()))
            return {
                "call_id": call_id,
                "account_id": self.randint(1, 3),
                "queued_at": self.time(),
                "method_id": method_id,
                "args": [
                    {"arg": name, "vals": values} for name, values in args.items()
                ],
                "body": patch if "patch" in method_id else self.mostly(None, "{}"),
                "accept_header": self.mostly(",".join(media_ranges), None),
                "batch_id": self.randint(1, 30) if is_batched else None,
                "request_id": (
                    self.mostly(self.request_id(), None) if is_batched else None
                ),
            }

        return [make_call(n) for n in range(700)]

    def searches(self, first_id):
        return [
            {
                "call_id": first_id + n,
                "account_id": 1,
                "queued_at": self.time(),
                "method_id": self.one("depot.files.search", "meter.gauges.search"),
                "args": [
                    {
                        "arg": "pp",
                        "vals": self.some(lambda: self.choice(ARGUMENT_VALUES), 2),
                    }
                ],
                "body": self.text(
                    self.one(
                        self.value(),
                        {"data": self.value()},
                        {"pageToken": "old", "q": 1.5},
                    )
                ),
            }
            for n in range(60)
        ]

    def method_id(self):
        depot_methods = "files.get files.get files.patch files.patch files.list files.export files.delete owners.get"
        other_ids = [
            "depot.changes.list",
            "depot.changes.watch",
            "meter.gauges.get",
            "meter.gauges.patch",
            "DEPOT",
            "",
        ]
        return self.choice(
            [f"depot.{name}" for name in depot_methods.split()] * 2 + other_ids
        )

    def request_id(self):
        return self.one("1", "2", "3", "03", "", "a + b", "100%", "é/😀", "A", "a")

    def error_body(self):
        def choose_reason():
            return self.one(
                "rateLimitExceeded", "userRateLimitExceeded", "RateLimitExceeded", None
            )

        message = self.one(
            " Shard 7 is busy\n",
            "Cell north is full",
            "Cell south is full",
            "Cell east is full",
            "",
        )
        optional_fields = self.subset(
            {
                "status": choose_reason(),
                "detail": self.value(1),
                "details": self.one(" why ", [{}]),
            },
            0.3,
        )
        error = self.partly(
            error=self.partly(
                message=message, errors=[self.partly(reason=choose_reason())]
            )
            | optional_fields
        )
        return self.mostly(error, [error], [None, error])

    def reply_body(self):
        expiration = self.one(
            0,
            -5,
            "17",
            "1" * 19,
            " 17",
            1741996800000,
            1741996800001,
            "1742083200000",
            1742083200001,
        )
        owner = {
            "displayName": "Ann",
            "plan": "",
            "quotaBytes": 5,
            "id": "x",
            "revision": 3,
            "reading": 1.5,
        }
        body = self.partly(
            **owner, resourceId="r", resourceUri="u", token="", expiration=expiration
        )
        body |= self.subset({"params": self.one({"ttl": "60"}, {}, None, "none")})
        return self.mostly(body, {"data": body}, {"data": None}, {"data": [1]})

    def call_attempts(self):
        def make_attempt(call_id, attempt_no, method_id):
            status = self.choice(
                STATUSES if call_id % 4 else [503, None, 429, 500, 200]
            )
            return {
                "call_id": call_id,
                "attempt": attempt_no,
                "account_id": self.randint(1, 3),
                "method_id": self.mostly(method_id, "depot.files.get"),
                "resource_id": self.mostly(
                    self.choice(FILE_IDS[: self.one(3, 44)]), None
                ),
                "sent_at": self.time() - timedelta(hours=5 * (call_id % 8 == 0)),
                "elapsed_ms": self.mostly(self.randrange(2000), None, 0),
                "status": status,
                "phrase": self.one(None, "", " Said so\t"),
                "fault": self.one(
                    None,
                    "tls",
                    "timeout",
                    "connection",
                    "unknown_host",
                    "TLS",
                    "no_route",
                ),
                "etag": self.one(None, '"1"', '"1"', 'W/"1"'),
                "body": self.text(
                    self.reply_body() if (status or 500) < 300 else self.error_body()
                ),
            }

        method_ids = {call_id: self.method_id() for call_id in range(600)}
        attempt_numbers = {
            call_id: self.mostly(range(self.one(1, 1, 2, 4, 8)), [1, 2], [0, 2, 5], [7])
            for call_id in method_ids
        }
        return self.with_copies(
            [
                make_attempt(call_id, n, method_ids[call_id])
                for call_id in method_ids
                for n in attempt_numbers[call_id]
            ]
        )

    def batch_replies(self):
        def join_lines(*lines):
            return "".join(line + self.one("\n", "\r\n") for line in lines)

        def make_part(boundary):
            request_id = quote(self.request_id(), safe=self.one("", "+ %"))
            content_id = self.mostly(
                f"<b + {request_id}>",
                f"<b+{request_id}>",
                f"b + {request_id}",
                "<b + %ff>",
            )
            status_line = self.mostly(
                f"HTTP/1.1 {self.one(200, 204, 401, 401, 500)} Some phrase",
                "HTTP/1.1 200 ",
                "hm",
            )
            headers = [
                "Content-Type: application/http",
                f"{self.one('Content-ID', 'content-id')}: {content_id}",
            ]
            body = self.one(
                self.text(self.partly(id="new")) or "",
                "",
                f"a\n\n--{boundary}x\r\n",
                f"x--{boundary}",
            )
            return self.mostly(
                join_lines(*headers, "", status_line, "Content-Length: 1", "", body),
                "",
                join_lines(*headers),
                join_lines(*headers, "", status_line),
            )

        def make_reply(batch_id, round_no):
            boundary = self.one("b", "b+(1).?", "==x==", "a\\E$")
            parts = "".join(
                join_lines(f"--{boundary}") + make_part(boundary)
                for _ in range(self.randint(0, 14))
            )
            body = (
                self.one("", join_lines("Preamble"))
                + parts
                + f"--{boundary}--"
                + self.one("", "\n", "\n" + parts)
            )
            valid_content_type = self.one(
                f"multipart/mixed; boundary={boundary}",
                f'Multipart/Mixed;charset=x; Boundary="{boundary}"; a=b',
            )
            return {
                "batch_id": batch_id,
                "round_no": round_no,
                "received_at": self.time(),
                "status": self.mostly(200, 207, 500, None),
                "content_type": self.mostly(
                    valid_content_type,
                    "multipart/mixed",
                    f"multipart/related; boundary={boundary}",
                    None,
                ),
                "body": self.mostly(body, body[: self.randrange(len(body))], None),
            }

        return self.with_copies(
            [
                make_reply(n, r)
                for n in range(3, 33)
                for r in self.one([1], [1, 2], [1, 2], [2], [1, 2, 3])
            ]
        )

    def page_fetches(self):
        body_factories = {
            "depot.files.list": lambda: {
                "items": self.some(lambda: self.mostly(self.file()), 3)
            },
            "depot.files.search": lambda: {
                "items": self.some(self.file, 3),
                "hints": self.one([1], "none"),
            },
            "depot.files.comments.list": lambda: {"comments": self.comments()},
            "depot.changes.list": lambda: {
                "changes": self.some(lambda: self.mostly(self.change()), 5)
            },
            "meter.gauges.list": lambda: {
                "gauges": self.subset(
                    {name: self.mostly({"id": name}) for name in FIELD_NAMES}, 0.2
                )
            },
            "other.list": lambda: {
                "first": [1],
                "second": self.one([{"id": "x"}], None),
            },
        }

        def generate_pages(scan_id):
            method_id = self.one(*body_factories, *["depot.files.list"] * 4)
            tokens = [
                "",
                *self.sample(
                    ["1", "t", "T", "a b+/=~*", "é", "😀", "￮"], self.one(0, 0, 1, 2, 4)
                ),
            ]
            scan_fields = {
                "scan_id": scan_id,
                "account_id": self.mostly(1, 2),
                "method_id": method_id,
                "parent_id": self.choice([*FILE_IDS[:14], None]),
                "verb": "POST" if "search" in method_id else self.mostly("GET", "get"),
                "request_body": (
                    self.text({"q": 1.5, "pageToken": "old"})
                    if "search" in method_id
                    else None
                ),
            }
            for token, next_token in zip(
                tokens,
                [*tokens[1:], self.mostly(None, "", "lost é+", "lost", tokens[-1])],
            ):
                body = self.partly(**body_factories[method_id]()) | self.subset(
                    {"nextPageToken": next_token}, 0.95
                )
                query = self.one(
                    "",
                    "?",
                    "?q=&q=1&&pageToken=x&xpageToken=1&pageToken",
                    "?a=%zz#f?pageToken=1",
                    "#a?b",
                )
                yield scan_fields | {
                    "page_token": self.mostly(token, token, token, token + "!"),
                    "uri": "https://depot.example/"
                    + self.mostly("", "é" * 2026, "é" * 2027)
                    + query,
                    "fetched_at": self.time(),
                    "status": self.mostly(200, 200, 200, 204, 503, None),
                    "body": self.text(
                        self.one({"data": body}, self.mostly(body, {"data": None}))
                        if "meter" in method_id
                        else body
                    ),
                }

        return self.with_copies(
            [page for scan_id in range(200) for page in generate_pages(scan_id)]
        )

    def file_snapshots(self):
        rows = []
        for file_id in FILE_IDS + [f"g{n}" for n in range(120)]:
            base = self.subset(self.file(), self.one(0.1, 1)) | {"tree": self.value(4)}
            docs = {
                "base": base,
                "edited": self.mostly(self.edit(base), base),
                "remote": self.edit(base),
                "Base": {},
            }
            for side, doc in self.subset(docs, 0.9).items():
                taken_at = self.mostly(self.time(), datetime(1965, 1, 1))
                snapshot = {
                    "account_id": self.randint(1, 3),
                    "taken_at": taken_at,
                    "doc": self.text(doc),
                }
                rows.append({"file_id": file_id, "side": side, **snapshot})
        return self.with_copies(rows)

    def media_objects(self):
        mime_types = [
            None,
            None,
            "image/png",
            " image / png ; x=1",
            "IMAGE/PNG",
            "text/*",
            "*",
            "png",
            "a/b/c",
            "",
        ]
        return [
            {
                "object_id": n,
                "account_id": 1,
                "method_id": self.mostly(
                    self.one("depot.files.insert", "depot.icons.insert"),
                    "depot.files.get",
                    "no",
                ),
                "file_name": self.one(
                    "a.png",
                    "a.b.JPG",
                    "png",
                    "a.",
                    ".csv",
                    "a.png/b",
                    "a.toolongext",
                    "a.txt\n",
                ),
                "mime_type": self.choice(mime_types),
                "resumable": self.random() < 0.75,
                "size_known": self.random() < 0.6,
                "chunk_size": self.one(None, -1, 0, -2, 1, 4, 4, 8, 16, 2**63 - 1),
                "metadata": self.one(None, "", '{"name":"é"}'),
                "payload": self.randbytes(self.one(0, 1, 7, 8, 16, 17)),
            }
            for n in range(250)
        ]

    def upload_log(self):
        rows = [
            {
                "object_id": object_id,
                "step_no": step_no,
                "sent_at": self.time(),
                "phase": self.one("start", "chunk", "chunk", "probe", "whole"),
                "sent_bytes": self.randrange(9),
                "status": self.one(
                    200, 200, 201, 308, 308, 308, 400, 404, 429, 503, None
                ),
                "range_header": self.one(
                    None,
                    "0-3",
                    "bytes=0-7",
                    "bytes=0-15",
                    "0-0",
                    "0-99",
                    "0-",
                    "0-3 ",
                    "0-" + "9" * 18,
                ),
                "location_header": self.one(
                    None, "", f"https://up.example/{step_no}", "https://up.example/s"
                ),
            }
            for object_id in range(10, 255)
            for step_no in self.sample(range(9), self.randint(1, 6))
        ]
        return self.with_copies(rows)

    def download_log(self):
        def make_reply(download_id, step_no, total_bytes):
            first_byte = self.one(0, 0, 4, 4, 8, 2, 20)
            content_range = f"{self.one('', 'bytes ')}{first_byte}-{first_byte + 3}/{self.mostly(total_bytes, 6)}"
            return {
                "download_id": download_id,
                "step_no": step_no,
                "account_id": 1,
                "uri": f"https://down.example/{step_no}",
                "fetched_at": self.time(),
                "status": self.mostly(
                    self.one(206, 206, 200, 503), 416, 416, 404, 204, 429, None
                ),
                "content_range": self.mostly(
                    content_range,
                    None,
                    None,
                    "*/0",
                    "bytes */0",
                    "*/9",
                    "items 0-3/8",
                    "",
                ),
                "content_length": self.one(None, 4, total_bytes),
                "content_location": self.mostly(None, "https://moved.example/"),
                "payload": self.mostly(
                    self.randbytes(4), None, b"", self.randbytes(3), self.randbytes(9)
                ),
            }

        sizes = {download_id: self.one(0, 4, 8, 8, 12) for download_id in range(200)}
        steps = {
            download_id: self.sample(range(12), self.randint(1, 8))
            for download_id in sizes
        }
        return self.with_copies(
            [make_reply(n, step_no, sizes[n]) for n in sizes for step_no in steps[n]]
        )

    def range_replies(self):
        def make_reply(download_id, first_byte, end, attempt):
            status = self.one(
                206, 206, 206, 200, 401, 401, 403, 403, 429, 503, None, 416, 404
            )
            start = self.mostly(first_byte, 0, first_byte + 1)
            total_bytes = self.one(4, 8, 8, 12)
            content = self.mostly(
                self.randbytes(max(end - start, 0)),
                None,
                self.randbytes(1),
                self.randbytes(12),
            )
            return {
                "download_id": download_id,
                "first_byte": first_byte,
                "last_byte": end - 1,
                "attempt": attempt,
                "fetched_at": self.time(),
                "status": status,
                "content_range": self.mostly(
                    f"{self.one('', 'bytes ')}{start}-{end - 1}/{total_bytes}",
                    None,
                    "*/0",
                    "",
                ),
                "content_length": self.one(None, total_bytes),
                "payload": (
                    (self.text(self.error_body()) or "").encode()
                    if status == 403
                    else content
                ),
            }

        byte_ranges = [
            (0, 4),
            (0, 8),
            (0, 12),
            (4, 8),
            (4, 12),
            (8, 12),
            (0, 2),
            (6, 8),
        ]
        requests = (
            (n, *byte_range, self.mostly(range(6), [0], [1, 2], [0, 2]))
            for n in range(205)
            for byte_range in byte_ranges
        )
        return self.with_copies(
            [
                make_reply(*request, attempt)
                for *request, attempts in requests
                for attempt in attempts
            ]
        )

    def watch_channels(self):
        return [
            {
                "channel_id": f"channel-{n}",
                "account_id": self.randint(1, 2),
                "file_id": self.choice(FILE_IDS[:12]),
                "address": "https://hooks.example/",
                "token": self.one(None, "", "made-up"),
                "created_at": self.time(),
                "expires_at": self.mostly(
                    self.time() + timedelta(days=1), None, datetime(1965, 1, 1)
                ),
                "params": self.one(None, "{}", '{"ttl":"9"}', "{"),
                "call_id": self.mostly(self.randrange(620), None),
            }
            for n in range(120)
        ]

    def hook_deliveries(self):
        def make_headers():
            base_headers = {
                "Channel-ID": self.mostly(
                    f"channel-{self.one(0, 0, 1, self.randrange(9))}",
                    "CHANNEL-0",
                    " channel-0",
                ),
                "Message-Number": self.mostly(
                    str(self.randrange(60)),
                    "007",
                    "+7",
                    "-7",
                    "9" * 18,
                    "9" * 19,
                    "7\n",
                    "٧",
                    "",
                ),
                "Resource-State": self.mostly(
                    self.one("exists", "exists", "not_exists"), "sync", "EXISTS"
                ),
                "Resource-URI": self.one("u1", "u2", "U1", ""),
                "Resource-ID": self.choice(FILE_IDS[:4]),
                "Channel-Token": self.one(None, "", "made-up"),
            }
            pairs = list(self.subset(base_headers, 0.98).items()) + [
                (self.choice(list(base_headers)), None)
            ] * (self.random() < 0.1)
            convert_case = self.one(str, str.lower, str.upper)
            headers = [
                {"hdr": convert_case(f"X-Hook-{name}"), "val": value}
                for name, value in self.sample(pairs, len(pairs))
            ]
            return self.mostly(
                headers,
                None,
                [],
                [None, *headers],
                [*headers, {"hdr": None, "val": "x"}],
            )

        return [
            {"delivery_id": n, "received_at": self.time(), "headers": make_headers()}
            for n in self.sample(range(700), 700)
        ]

    def orders(self):
        return [
            {
                "o_orderkey": n,
                "o_custkey": self.mostly(self.randint(-1, 9), None),
                "o_orderstatus": self.one("F", "F", "f", 'O"', None),
                "o_totalprice": self.one(
                    0.125, -0.125, 1.005, 1e7 + 0.01, 5.0, None, math.nan, math.inf
                ),
                "o_orderpriority": (
                    self.one("1-URGENT", "", " ", None) if n else "unique"
                ),
            }
            for n in range(-5, 60)
        ]

    def lineitem(self):
        rows = [
            {
                "l_orderkey": self.randint(0, 70),
                "l_partkey": self.one(None, 1, 2),
                "l_linenumber": self.one(None, 1, 2),
                "l_quantity": self.one(None, 1.0, 2.5, 1e9, math.nan, -math.inf),
            }
            for _ in range(120)
        ]
        return self.with_copies(rows)
