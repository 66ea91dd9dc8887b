"""Generate small, seeded raw tables with a high proportion of edge cases.

All data is synthetic, including the corrupted markup, JSON and files.
"""

import base64
import gzip
import hashlib
import html
import json
from datetime import timedelta, timezone
from random import Random

from tests.support import (
    make_timestamp,
    day,
    job,
    make_log_record,
    make_snapshot,
    serialize_snapshot,
)

LAST_DAY = 36
BOARDS = [
    "acme",
    "Acme",
    "acme-labs",
    "börd",
    "zeta",
    "old name",
    "new/name",
    "quiet",
    "\U00010400",
    "Ａ",
]

TITLES = [
    "Data Engineer",
    "data  engineer ",
    "Senior DATA\tENGINEER",
    "Data Engineer / Analytics Engineer",
]
TITLES += [
    "Analytics\nEngineering Lead",
    "Data\xa0Engineer",
    "Data\vEngineer",
    "Účetní",
    "účetní",
    " ",
    "",
    None,
]
LOCATIONS = [
    "Oslo | Riga",
    "Riga;Oslo",
    "\xa0Oslo; ;oslo|",
    "Porto, Portugal",
    "Remote",
    "\tÅs\n",
    ";",
    "",
    None,
]
NAME_LISTS = [
    ["a,b"],
    ["a", "b"],
    ["b", None, "a"],
    ["Oslo", "Riga"],
    ["BI", "BI"],
    ["(none)"],
    [""],
    [None],
    [],
    None,
]
TIMES = [
    "2025-02-01T23:30:00-05:00",
    "2025-02-02T04:30:00Z",
    "2025-05-01T00:00:00.5+02:00",
]
TIMES += ["2025-02-30T00:00:00Z", "n/a", "", None]
FRAGMENTS = (
    "<p>|</p>|</P\n>|<ul><li>|<LI class=x>|</li >|</ul>|<lié>|<link>|<br>|<br />|<br a>|<hr x>|</td>|</h2>|<!--|-->|"
    "<script>|</SCRIPT >|<style x>|</style>|<videos>|<|>|<b</li>r>|&amp;|&lt;|&nbsp;|&rsquo;|&euro;|&#8217;|&#x1F;|"
    "&AMP;|\N{ZERO WIDTH SPACE}|\xa0|\N{EM SPACE}|\v| | | |  |\n|\r\n|\t| SQL |NoSQL|sql, |\U00010428sql| Q++| Q+++|"
    " .VEX|x.vex| ++ | Star Schema|star schemas | Prospéra | PROSPÉRA| prospera | Y |streams senior data |"
    "€50,000 - €60,000|£ 70k to 65K|$1.200.000–900 000|€5000-6000|€40k|3-5 Years of Experience|"
    "10+ years of experience|123 years of experience|😀| one two three four five six seven eight nine ten"
).split("|")
CATALOG = [
    (1, "All", None, None),
    (2, "Languages", 1, []),
    (3, "SQL", 2, ["SQL", "sql", None, ""]),
    (4, "Q++", 2, ["Q++"]),
    (5, "Vex", 2, [".VEX", "++"]),
    (6, "Modelling", 404, ["star schema", "schemas", "Y"]),
    (7, "Prospéra", 8, ["Prospéra", "Y"]),
    (8, "Loop", 10, ["star"]),
    (10, "Streams", 7, ["streams", "two three four"]),
    (11, "Itself", 11, ["\\E"]),
]
EDGE_CASE_RESPONSES = [
    "{}",
    '{"jobs": null}',
    '{"jobs": []}',
    '{"jobs": 7}',
    '{"jobs": {}}',
    '{"jobs": "[1]"}',
    "[]",
    "",
    None,
]
MALFORMED_JSON = [
    '{"jobs": [',
    '{"jobs": []} x',
    '{"jobs": []}{}',
    "{},{}",
    "{'jobs': []}",
    "<html>",
]
UNEXPECTED_FILES = [
    "extracted/dt=2025-02-30/a.json.gz",
    "extracted/loose.json.gz",
    "extracted/dt=2025-04-09/deep/a.json.gz",
    "extracted/dt=2025-04-09/a.json.gz.tmp",
    "runs/old/a.jsonl",
    "runs/k=v/a.jsonl",
    "runs/a.JSONL",
    "runs/a.meta.json\n",
    "a.json.gz",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    generator.make_history()
    spool = generator.spool()
    return {
        "board_snapshots": generator.with_copies(generator.snapshots),
        "run_log": generator.with_copies(generator.log),
        "run_manifests": generator.with_copies(generator.manifests),
        "company_lists": [
            {"list_id": list_id, "list_json": text}
            for list_id, text in enumerate(generator.lists())
        ],
        "board_responses": generator.responses(),
        "spool_files": [
            {"path": path, "modified_at": make_timestamp(38), "content": content}
            for path, content in spool.items()
        ],
        "bucket_objects": [
            generator.listing(*file)
            for file in generator.some(spool.items(), 0.6) + [("runs/0.jsonl", b"")]
        ],
        "role_labels": [generator.label() for _ in range(70)],
        "skill_catalog": [
            dict(zip(("skill_id", "skill_name", "parent_id", "terms"), row))
            for row in CATALOG
        ],
        "pages": [
            {"page_id": page_id, "html": generator.markup()} for page_id in range(600)
        ],
    }


class _EdgeCaseGenerator(Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.snapshots = []
        self.log = []
        self.manifests = []

    def mostly(self, default, *alternatives, share=0.75):
        return default if self.random() < share else self.choice(alternatives)

    def some(self, items, share: float) -> list:
        return [item for item in items if self.random() < share]

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))

    def markup(self) -> str | None:
        """Generate a random mix of tags, entities and text, HTML-escaped up to three times."""
        text = "".join(self.choices(FRAGMENTS, k=self.choice([0, 1, 4, 8, 25, 40])))
        for _ in range(self.randrange(4)):
            text = html.escape(text)
        return self.mostly(text, None, share=0.95)

    def posting(self, job_id: int | None) -> dict:
        timestamps = {
            "updated_at": self.choice(TIMES),
            "first_published": self.choice(TIMES),
        }
        posting = job(
            job_id,
            self.choice(TITLES),
            self.choice(LOCATIONS),
            *self.choices(NAME_LISTS, k=2),
            **timestamps,
        )
        # Without a URL, distinct postings get the same hashes even though their name lists differ.
        duplicate_fields = {
            "absolute_url": None,
            "title": "Data Engineer",
            "content": "SQL\nY",
            "location": None,
            "offices": [],
        }
        return posting | self.mostly(
            {"content": self.markup(), "employment": self.choice(["Intern", "", None])},
            duplicate_fields,
        )

    def edited(self, posting: dict) -> dict:
        field = self.choice(
            [
                "title",
                "content",
                "content",
                "location",
                "departments",
                "updated_at",
                "first_published",
            ]
        )
        whitespace_edit = {
            "content": posting["content"]
            and " " + posting["content"].replace("\n", " ")
        }
        return posting | self.mostly(
            {field: self.posting(None)[field]}, whitespace_edit
        )

    def make_history(self) -> None:
        postings = {job_id: self.posting(job_id) for job_id in range(-5, 130)}
        active_days = {}
        for job_id in postings:
            start_day = self.randrange(-5, LAST_DAY)
            for board in self.sample(BOARDS, self.mostly(1, 2, share=0.96)):
                active_days[job_id, board] = range(
                    start_day, start_day + self.choice([1, 3, 6, 30])
                )
        for day_number in range(1, LAST_DAY + 1):
            for _ in range(self.mostly(1, 0, 2, share=0.6)):
                postings |= {
                    job_id: self.edited(postings[job_id])
                    for job_id in self.some(postings, 0.1)
                }
                boards = self.some(
                    (
                        board
                        for board in BOARDS
                        if board != "old name" or day_number < 20
                    ),
                    0.9,
                )
                active_keys = [
                    key
                    for key in self.some(active_days, 0.9)
                    if day_number in active_days[key]
                ]
                self.make_run(
                    day_number,
                    {
                        slug: [
                            postings[job_id]
                            for job_id, job_board in active_keys
                            if job_board == slug
                        ]
                        for slug in boards
                    },
                )

    def make_run(self, day_number: int, jobs_by_board: dict[str, list]) -> None:
        run_id = f"run-{self.random():.6f}"
        tz = timezone(timedelta(hours=self.choice([-5, 0, 9])))
        started_at = (
            make_timestamp(day_number, self.choice([0.5, 6, 23.9]))
            .astimezone(tz)
            .isoformat()
        )
        for board, jobs in jobs_by_board.items():
            jobs += self.mostly(
                [],
                [None],
                [self.posting(None)],
                [self.edited(posting) for posting in jobs[:1]],
                share=0.5,
            )
            if day_number % 9 == 0:
                jobs = [
                    posting
                    and posting | {"updated_at": make_timestamp(day_number).isoformat()}
                    for posting in jobs
                ]
            is_down = board == "quiet" and day_number > 25
            statuses = [
                (
                    "failed"
                    if is_down
                    else self.mostly("ok", "ok_empty", "failed", "OK", None)
                )
                for _ in range(2)
            ]
            if statuses[0] != "failed" and self.random() < 0.95:
                data = self.mostly(
                    {"jobs": jobs}, {"jobs": None}, {"jobs": []}, None, share=0.85
                )
                fields = {
                    "data": data,
                    "landed_at": make_timestamp(
                        day_number, 7 + self.mostly(0, 0.5, 0.51, 25, 150, share=0.5)
                    ),
                }
                self.snapshots.append(
                    make_snapshot(
                        day_number, board, None, run_id, self.choice([6, 7]), **fields
                    )
                )
            for slug, status in zip(
                [board, *self.mostly([], [board], [None])], statuses
            ):
                error = self.choice(
                    [
                        "HTTP 404 from https://a.example/x\ty",
                        "see http://",
                        "HTTPS://kept",
                        None,
                    ]
                )
                fields = {
                    "extracted_at": started_at,
                    "logged_at": make_timestamp(
                        day_number, self.mostly(7, 6.99)
                    ).isoformat(),
                }
                fields |= {"job_count": self.mostly(len(jobs), None), "error": error}
                self.log.append(
                    make_log_record(day_number, slug, status, run_id, **fields)
                )
        for status in self.sample(
            ["running", "completed", "aborted"], self.randrange(3)
        ):
            counts = {
                "expected_companies": len(jobs_by_board),
                "logged_companies": self.mostly(len(jobs_by_board), 0, None),
            }
            self.manifests.append(
                {"run_id": run_id, "extracted_at": started_at, "status": status}
                | counts
            )

    def lists(self) -> list[str]:
        def make_company_entry():
            company = {
                "slug": self.mostly(self.choice(BOARDS), "", 7, None, share=0.85)
            }
            company["verified"] = self.mostly(True, False, "true", 1, None)
            return self.mostly(
                company, {"slug": "zeta"}, {"verified": True}, "acme", None
            )

        valid_json = [
            json.dumps({"companies": [make_company_entry() for _ in range(size)]})
            for size in (0, 1, 2, 4, 4, 9, 20)
        ]
        return [
            *valid_json,
            "{}",
            '{"companies": {}}',
            '[{"companies": []}]',
            valid_json[-1] + "}",
            *MALFORMED_JSON,
        ]

    def responses(self) -> list[dict]:
        requests = [
            (list_id, slug, attempt)
            for list_id in range(8)
            for slug in BOARDS
            for attempt in (1, 2, 3)
        ]
        return [
            {
                "list_id": list_id,
                "slug": slug,
                "attempt": attempt,
                "status_code": self.mostly(200, 204, 503, None, share=0.85),
                "elapsed_ms": self.mostly(5, 10_000, 10_001),
                "body": self.mostly(
                    json.dumps({"jobs": self.drifting_jobs()}, indent=1),
                    *EDGE_CASE_RESPONSES,
                    *MALFORMED_JSON,
                ),
            }
            for list_id, slug, attempt in self.some(requests, 0.95)
        ]

    def drifting_jobs(self) -> list:
        schema_drift = [
            {"departments": ["Data"]},
            {"location": "Oslo"},
            {"Title": 1.5, "a.b": [None], "pay": {"max": 1e30}},
        ]
        jobs = [
            self.posting(self.randrange(150))
            | self.mostly({}, *schema_drift, share=0.4)
            for _ in range(3)
        ]
        return self.mostly([], [7], [None], share=0.5) + jobs

    def spool(self) -> dict[str, bytes | None]:
        files = dict.fromkeys(
            UNEXPECTED_FILES, serialize_snapshot(make_snapshot(38, "stray", [job(999)]))
        )
        for index in range(40):
            day_number = self.choice([20, 36, 37, 38])
            name = self.choice(["a b", "_x", ".y", "ü%20+", "[z]*", "c:d"])
            files[f"extracted/dt={day(day_number)}/{name}__{index}.json.gz"] = (
                self.snapshot_bytes(day_number, f"spool-{index}")
            )
        for index in range(8):
            files[f"runs/run {index}%+.jsonl"] = self.mostly(
                self.log_text().encode(), None, b""
            )
            manifest = self.manifest_text(str(index)).encode()
            files[f"runs/{index}.meta.json"] = self.mostly(
                manifest, manifest[:-2], None, b"", share=0.6
            )
        return files

    def snapshot_bytes(self, day_number: int, run_id: str) -> bytes | None:
        jobs = self.mostly(
            [*self.drifting_jobs(), job(self.choice(["12", 12.5, True, 2**70]))],
            [],
            None,
        )
        valid_bytes = serialize_snapshot(
            make_snapshot(day_number, self.choice(BOARDS), jobs, run_id)
        )
        invalid_payloads = [b'{"a": "\xff"}', b"[]", *map(str.encode, MALFORMED_JSON)]
        return self.mostly(
            valid_bytes,
            None,
            b"",
            valid_bytes[:-6],
            valid_bytes + b"x",
            *map(gzip.compress, invalid_payloads),
            share=0.6,
        )

    def log_text(self) -> str:
        lines = [
            json.dumps(make_log_record(38, board, self.mostly("ok", "failed")))
            for board in self.sample(BOARDS, 3)
        ]
        return "\n".join(
            self.sample(
                [*lines, lines[0] + "\r", "", " \t", "{}", "[]", *MALFORMED_JSON], 7
            )
        )

    def manifest_text(self, run_id: str) -> str:
        manifest = {
            "run_id": run_id,
            "status": self.mostly("completed", "running"),
            "extracted_at": self.choice(TIMES),
        }
        return json.dumps(
            manifest
            | {"expected_companies": 2, "logged_companies": self.mostly(2, 1, None)},
            indent=4,
        )

    def listing(self, path: str, content: bytes | None) -> dict:
        stored_content = self.mostly(content or b"", b"other")
        md5 = self.mostly(
            base64.b64encode(hashlib.md5(stored_content).digest()).decode(), None
        )
        return {
            "path": path,
            "md5": md5,
            "size_bytes": len(stored_content),
            "uploaded_at": make_timestamp(38),
        }

    def label(self) -> dict:
        url = job(self.randrange(90))["absolute_url"]
        return {
            "absolute_url": url,
            "role_family": self.choice(["data", "sales", None]),
        }
