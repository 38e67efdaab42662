"""Small input tables in which nearly every row is an edge case.

All data is synthetic, and the malformed JSON is intentional. Values are sampled from short lists
with a fixed seed so that ties, duplicates and nulls occur in every combination.
"""

import json
import random
from datetime import timedelta

from storylake.functions.dates import add_days
from storylake.schemas import STORY_SCHEMA
from storylake.sources import tables
from tests.helpers import parse_utc_timestamp, story, write_table

LARGE_INT = 2**53 + 1
AUTHORS = [
    None,
    "",
    " ",
    "ann",
    "Ann",
    "bob",
    "cy",
    "dee",
    "émile",
    "ｚ",
    "🛸",
    "fay",
    "gus",
]
DOMAINS = [
    "",
    "a.test",
    "a.test",
    "a.test",
    "A.test",
    "a.test:81",
    "b.test",
    "é.test",
    "🛸.test",
]
SCORES = [
    None,
    -7,
    0,
    0,
    1,
    49,
    50,
    51,
    100,
    101,
    200,
    201,
    201,
    499,
    500,
    999,
    1000,
    1005,
]
TITLES = [
    "",
    " ",
    "Ask: why why WHY",
    "ASK:how",
    "asK: kelvin \u212a",
    "As\u212a: not a question",
    " Ask: indented",
    "show: a thing",
    "ΟΔΟΣ.Α οδος İstanbul",
    "e\u0301clair éclair v2.4 snake_case ²",
    'quotes " and \\ and\nline\r\nbreaks \u2028\x00',
    "湎翎 🛸 ｚｏｋ",
]
URLS = [
    None,
    "",
    " ",
    "#only-fragment",
    "///",
    "https://a.test/x",
    "https://a.test/x/",
    "https://a.test/x//#top/",
    "https://a.test/x/\n",
    "HTTPS://WWW.A.TEST:8443/x y",
    " \x01https://u:p@sub.b.test?q=a.b",
    "ht\ttps://b.\ntest./x",
    "//bare.host.test#a.b",
    "http://localhost:8080",
    "http://[broken.test/",
    "http://[::1]:80/",
    "http://10.1.2.3/",
    "www.no-scheme.test/x",
    "1x://bad.scheme.test",
    "mailto:ann@a.test",
]
INVALID_JSON_OBJECTS = [
    "",
    "  ",
    "null",
    "42",
    "upload interrupted",
    '"a string"',
    '[{"id": 1, "type": "story"}]',
    '{"id": 1, "type": "story", "title": "cut',
    '{"id": 1, "type": "story", "extra": {"a": 1}',
    '{"id": 1, "type": "story"} and more',
    '{"id": 1, "type": "story"}{"id": 2}',
    '{"id": 1, "type": "story"},{"id": 2}',
    '{"id": 1, "type": "story"},0]',
    "{'id': 1, 'type': 'story'}",
]
STORY_IDS = [*range(1, 40), LARGE_INT]
STORY_DATES = [
    "2023-12-30",
    "2023-12-31",
    *(
        add_days("2024-01-13", offset)
        for offset in range(32)
        if offset not in (5, 12, 13)
    ),
    "2024-12-02",
]
FETCH_DATES = [add_days("2024-02-10", offset) for offset in range(6)]


def stories(rng):
    rows = []
    for _ in range(900):
        run_date = rng.choice(STORY_DATES)
        execution_date = add_days(run_date, rng.choice([0, 0, 0, 1, 9]))
        time_of_day = rng.choice(
            ["05:59:59.999999", "06:00:00", "06:00:00.000001", "23:59:59"]
        )
        kids = rng.choices(range(100, 260), k=rng.choice([0, 0, 1, 3, 12]))
        submitted_at = int(parse_utc_timestamp(f"{run_date}T06:00:00").timestamp())
        row = story(
            rng.choice([None, *STORY_IDS]),
            run_date,
            title=rng.choice(TITLES),
            url=rng.choice(URLS),
            domain=rng.choice(DOMAINS),
            by=rng.choice(AUTHORS),
            score=rng.choice(SCORES),
            descendants=rng.choice([None, -1, 0, 8, 50, 51, 200, 1000]),
            kids=kids,
            kids_count=rng.choice([len(kids), len(kids), 70]),
            text=rng.choice(TITLES),
            time=rng.choice(
                [None, -1, submitted_at - 90_000, submitted_at, submitted_at + 1]
            ),
            run_ts=f"{execution_date}T{time_of_day}+00:00",
        )
        rows += [row] * rng.choice([1, 1, 1, 2])
    rows += [
        story(None, "2024-02-20", score=None, descendants=None, domain="void.test")
    ] * 3
    rows += [
        story(50 + i, "2024-02-06", domain="spike.test", title="Fresh")
        for i in range(4)
    ]
    rows += [
        story(60, day, url=None, score=None, time=None) for day in STORY_DATES[3:20]
    ]
    rows += [story(61, "2024-03-01", score=0), story(62, "2024-03-01", score=None)]
    return rows


def rank_lists(rng):
    rows = []
    for run_date in FETCH_DATES:
        for feed_id in (1, 1, 2, 3, 3, 4):
            size = rng.choice([None, 0, 6, 25, 25, 230])
            if run_date == "2024-02-12":
                size = rng.choice([None, 0])
            rows.append(
                {
                    "list_id": len(rows) + 1,
                    "feed_id": feed_id,
                    "run_date": run_date,
                    "fetched_at": parse_utc_timestamp(f"{run_date}T06:00:00"),
                    "ids": (
                        None
                        if size is None
                        else rng.choices(range(1, 20 + size), k=size)
                    ),
                }
            )
    return [
        row for row in rows if (row["feed_id"], row["run_date"]) != (2, "2024-02-14")
    ]


def generate_item_body(rng, item_id):
    if rng.random() < 0.2:
        return rng.choice(
            [None, "{}", " { } ", '{"error": null}', *INVALID_JSON_OBJECTS]
        )
    padding = ["", " ", "\t\u3000\x1c\x85\xa0", "\u200b ", " \ufeff"]
    fields = {
        "id": rng.choice([item_id, LARGE_INT, None]),
        "title": rng.choice(padding) + rng.choice(TITLES) + rng.choice(padding),
        "url": rng.choice(URLS),
        "by": rng.choice(AUTHORS),
        "score": rng.choice(SCORES),
        "descendants": rng.choice([None, 0, 7]),
        "kids": rng.choice([None, [], [3, 1, 3], [LARGE_INT]]),
        "text": rng.choice([None, "\n two\n lines \u2029"]),
        "time": rng.choice([None, 1_707_000_000]),
        "extra": {"type": "story", "score": 9, "url": "https://nested.test"},
        rng.choice(["Score", "a.b", "", "it's"]): rng.choice([None, 1, "null"]),
    }
    item = {key: value for key, value in fields.items() if rng.random() < 0.8}
    item["type"] = rng.choice(["story"] * 8 + ["Story", "job", None])
    return json.dumps(
        item, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )


def item_responses(rng, rank_list_rows):
    rows = []
    latencies_micros = [
        -1,
        0,
        1,
        299_999_999,
        300_000_000,
        3_600_000_000,
        3_600_000_001,
        10**11,
    ]
    for rank_list in rank_list_rows:
        for item_id in dict.fromkeys(rank_list["ids"] or [7]):
            for _ in range(rng.choice([0, 1, 1, 1, 2])):
                latency = timedelta(microseconds=rng.choice(latencies_micros))
                status = rng.choice([200] * 8 + [304, 399, 400, 503, None])
                row = {
                    "response_id": len(rows) + 1,
                    "list_id": rank_list["list_id"],
                    "item_id": item_id,
                    "run_date": rank_list["run_date"],
                    "fetched_at": rank_list["fetched_at"] + latency,
                    "status": 500 if rank_list["run_date"] == "2024-02-10" else status,
                    "body": generate_item_body(rng, item_id),
                }
                rows += [row] * rng.choice([1, 1, 1, 3])
    return rows


def thread_comments(rng):
    ids = rng.sample(range(100, 400), 300)
    parents = {}
    for i, comment_id in enumerate(ids):
        is_top_level = i == 0 or rng.random() < 0.25
        parents[comment_id] = rng.choice(
            [1, 1, 2, 3, LARGE_INT, 9999] if is_top_level else ids[:i]
        )
    parents |= {1000 + depth: 999 + depth if depth else 4 for depth in range(70)}
    rows = []
    for comment_id, parent in parents.items():
        replies = [
            reply
            for reply, reply_parent in parents.items()
            if reply_parent == comment_id
        ]
        offset = rng.choice([0, 1, 1800, 1801, 3600, 3601, 5402])
        offset += 86_400 * rng.choice([0, 6, 7, 30])
        row = {
            "id": comment_id,
            "parent": parent,
            "by": (
                rng.choice(AUTHORS)
                if comment_id < 1040
                else f"p{comment_id // 8}{parent % 2}"
            ),
            "time": rng.choice([None, *[1_704_067_199 + offset] * 9]),
            "text": rng.choice([None, "<p>text</p>"]),
            "kids": rng.choices([*replies, 5, 101], k=len(replies)) or None,
            "type": "comment",
            "deleted": rng.choice([None, None, None, True]),
            "dead": rng.choice([None, None, None, True]),
            "fetched_at": parse_utc_timestamp("2024-02-15T00:00:00"),
        }
        rows += [row] * rng.choice([1, 1, 2])
    return rows


def generate_archive_line(rng, day):
    if rng.random() < 0.25:
        return rng.choice(["{}", "\t", '{"id":\r7}', *INVALID_JSON_OBJECTS])
    row = story(
        rng.choice([None, 1, 2, 3, LARGE_INT]),
        day,
        title=rng.choice(TITLES),
        kids=[2, 1],
    )
    record = {name: row[name] for name in STORY_SCHEMA.names} | {
        "score": rng.choice([None, -3, 5, 5])
    }
    if day < "2023-10-31":
        del record["kids_count"]
    if day >= "2023-11-01":
        record |= {
            "views": rng.choice([None, 10]),
            "editor": None,
            "weight": 1,
            "shape": 1,
        }
    if day >= "2023-11-03":
        record |= {
            "weight": rng.choice([1, 0.5]),
            "shape": "square",
            "whole": 2.0,
            "huge": 10**25,
        }
        record |= {
            "Views": 3,
            "a.b `c`": True,
            "meta": {"k": [1]},
            "tags": ["x"],
            "day": "Fri",
        }
    return json.dumps(record, ensure_ascii=rng.random() < 0.5)


def data_path(bucket, day):
    year, month, day_of_month = day.split("-")
    return f"s3://{bucket}/raw/stories/year={year}/month={month}/day={day_of_month}/stories.json"


def lake_objects(rng):
    versions = []
    for day in ("2023-10-30", "2023-10-31", "2023-11-01", "2023-11-03", "2023-11-04"):
        for bucket in rng.choices(
            ["one.test", "One.test", "two.test", "three.test"], k=9
        ):
            line_ending = rng.choice(["\n", "\r\n"])
            lines = [
                generate_archive_line(rng, day) for _ in range(rng.choice([1, 4, 12]))
            ]
            body = line_ending.join(lines) + rng.choice(["", line_ending])
            write_date = add_days(day, rng.choice([0, 0, 1, 3]))
            versions.append(
                (
                    data_path(bucket, day),
                    write_date,
                    rng.choice([None, "", *[body] * 6]),
                )
            )
    record = '{"id": 77, "score": 900}'
    manifest = (
        '{\n "run_date": "2023-10-30",\n "s3_path": "s3://x",\n "record_count": 4\n}'
    )
    versions += [
        (data_path("gone.test", "2023-10-28"), "2023-10-28", record),
        (data_path("gone.test", "2023-10-28"), "2023-11-04", None),
        (data_path("one.test", "2023-11-05"), "2023-11-05", ""),
        (data_path("one.test", "2023-11-06"), "2023-11-06", None),
        (data_path("one.test", "2023-02-30"), "2023-10-30", record),
        (data_path("one.test", "2023-10-30") + "\n", "2023-10-30", record),
        (data_path("one.test/nested", "2023-10-30"), "2023-10-30", record),
        (data_path("late.test", "2023-11-02") + ".tmp", "2023-10-30", record),
        (
            data_path("one.test", "2023-11-02").replace("stories.json", "_SUCCESS"),
            "2023-10-30",
            "",
        ),
        (
            "s3://one.test/raw/stories/manifests/manifest_2023-10-30.json",
            "2023-10-30",
            manifest,
        ),
    ]
    return [
        {
            "version_id": version_id,
            "path": path,
            "written_at": parse_utc_timestamp(write_date),
            "body": body,
        }
        for version_id, (path, write_date, body) in enumerate(versions, start=1)
    ]


def run_manifests(rng, object_rows):
    rows = []
    for manifest_id in range(1, 70):
        manifest = {
            "run_date": "2023-10-30",
            "s3_path": rng.choice(
                [None, "", "s3://nowhere", *(row["path"] for row in object_rows)]
            ),
            "record_count": rng.choice([None, 0, 0, 1, 1, 3, 4]),
            "top_score": rng.choice([None, 0, 5]),
        }
        body = json.dumps(
            {k: v for k, v in manifest.items() if rng.random() < 0.9}, indent=2
        )
        rows.append(
            {
                "manifest_id": manifest_id,
                "path": f"s3://one.test/manifests/{manifest_id}.json",
                "written_at": parse_utc_timestamp("2023-11-05"),
                "body": body[:-1] if rng.random() < 0.2 else body,
            }
        )
    return rows


def write_all_tables(output_dir, seed=11):
    """Write all tables to ``output_dir`` with their rows in random order."""
    rng = random.Random(seed)
    rank_list_rows = rank_lists(rng)
    object_rows = lake_objects(rng)
    table_rows = [
        (tables.STORIES, stories(rng)),
        (tables.RANK_LISTS, rank_list_rows),
        (tables.ITEM_RESPONSES, item_responses(rng, rank_list_rows)),
        (tables.THREAD_COMMENTS, thread_comments(rng)),
        (tables.LAKE_OBJECTS, object_rows),
        (tables.RUN_MANIFESTS, run_manifests(rng, object_rows)),
        (tables.ZONE_OBJECTS, object_rows),
    ]
    for table, rows in table_rows:
        write_table(output_dir, table, rng.sample(rows, len(rows)))
