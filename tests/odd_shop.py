"""Generate a small shop dataset with many edge cases.

All data is synthetic, including the malformed timestamps, ID lists and log lines. Cardinality is
kept low so that ties, duplicates and events on threshold boundaries are common.
"""

import random

from shoptrail.sources.schema import ACTION_SCHEMA
from tests.helpers import make_action, time_at, log_line, make_session, write_table

MAX_BIGINT = 2**63 - 1

PAUSES = (0, 0, 1, 1, 2, 30, 60, 61, 900, 1800, 1801, 3600, 86400)
EDGE_CASE_TIMES = (
    "",
    "null",
    "2025-06-0",
    "2025-06-02 10:15",
    "2025/06/02 10:15:00",
    "2025-06-02T10:15:00",
    "2025-06-02 25:15:00",
    "2025-06-02 10:15:60",
    "2025-06-02 10:15:00 ",
    "2025-02-29 10:15:00",
    "0000-00-00 00:00:00",
    "0000-01-01 00:00:00",
    "0001-01-02 00:00:00",
    "1582-10-10 12:00:00",
    "1969-12-31 23:59:59",
    "2000-01-01 00:00:07",
    "2025-03-09 02:30:00",
    "9999-12-30 23:59:59",
)
CLEAN_LISTS = ("1", "2", "3", "1,2", "2,1", "1,2,3", "3,2,1,4", "1,2,3,4,5", "11,12")
EDGE_CASE_LISTS = (
    "",
    ",",
    "1,,2,",
    ",3",
    "2,2",
    " 2",
    "02,1",
    "-1",
    "n/a",
    "NULL",
    "1,0",
)
EDGE_CASE_NUMBERS = (
    "+5",
    "007",
    "-0001",
    MAX_BIGINT,
    MAX_BIGINT + 1,
    -MAX_BIGINT - 1,
    " 5",
    "5 ",
    "5.0",
    "",
    "-",
    "٥",
)
KEYWORDS = (
    "lamp",
    " Lamp ",
    "LAMP",
    "\tlamp",
    "",
    "Null",
    "café",
    "Café",
    "茶",
    '"a\\b"',
    "🙂",
)


def _random_id_list(rng):
    return rng.choice(EDGE_CASE_LISTS if rng.random() < 0.2 else CLEAN_LISTS)


def _random_fields(rng):
    """Return random click, search, order or payment fields, often for several types or none."""
    fields = {}
    if rng.random() < 0.5:
        fields["click_category_id"] = rng.choice(
            [*range(1, 5)] * 6 + [*range(5, 14), 0, -7, MAX_BIGINT]
        )
    if rng.random() < (0.9 if fields else 0.05):
        fields["click_product_id"] = rng.choice(
            [*range(1, 6)] * 3 + [*range(6, 16), MAX_BIGINT]
        )
    if rng.random() < 0.2:
        fields["search_keyword"] = rng.choice(KEYWORDS)
    for action in ("order", "pay"):
        if rng.random() < 0.3:
            categories = _random_id_list(rng)
            products = rng.choice([categories] * 4 + [_random_id_list(rng), "null"])
            fields |= {
                f"{action}_category_ids": categories,
                f"{action}_product_ids": products,
            }
    return fields


def _random_session(rng, session_id, length):
    user = rng.randrange(60)
    city = rng.choice([-1, 1, 2, 3, 4, 99])
    offset_seconds = rng.randrange(24 * 12) * 3600 - rng.choice([0, 1, 2, 1800])
    page = 1
    for _ in range(length):
        time = (
            rng.choice(EDGE_CASE_TIMES)
            if rng.random() < 0.06
            else time_at(offset_seconds)
        )
        row = make_action(
            session_id, page, time, user_id=user, city_id=city, **_random_fields(rng)
        )
        if rng.random() < 0.05:
            row["date"] = rng.choice(["", "null", "2025-06-01", "a/b=c%"])
        yield from [row] * rng.choice([1] * 12 + [2, 3, 9])
        offset_seconds += rng.choice(PAUSES)
        page = (
            page % 8 + 1
            if rng.random() < 0.8
            else rng.choice([*range(1, 13), -5, MAX_BIGINT])
        )
        user = rng.randrange(60) if rng.random() < 0.02 else user


def actions(seed=1, sessions=70):
    rng = random.Random(seed)
    session_ids = ["", "null", "NULL", "é", "z", "\U0001f642", "～"]
    session_ids += [f"s{seed}.{i}" for i in range(sessions)]
    rows = [
        row
        for sid in session_ids
        for row in _random_session(rng, sid, rng.choice([1, 2, 8, 12, 25]))
    ]
    rows += _random_session(rng, "crawler", 4 * sessions)
    rng.shuffle(rows)
    return rows


def _scripted_actions():
    """Return sessions with a long shared path, at and over the rate limit, or on isolated pages."""
    path = [*range(1, 8), 20, 21, 3]
    rows = [
        row
        for n in range(6)
        for row in make_session(f"script{n}", path, 3595, user_id=100 + n)
    ]
    rows += make_session("at the limit", [2] * 30, 120, click_category_id=9)
    rows += make_session("over the limit", [2, 3] * 15 + [4], 120, click_category_id=9)
    return rows + make_session("island", [40, 41, 40], 500)


def _incident_actions():
    """Return daily traffic that stops after the first week and a spike that spans midnight."""
    rows = [
        row
        for n in range(10)
        for row in make_session(f"regular{n}", [60] * 4, 3 * 86400, 86400)
    ]
    return rows + [
        row
        for n in range(4)
        for row in make_session(f"rush{n}", [61, 61], 9 * 86400 - 1)
    ]


def _lines(rng):
    lines = [log_line(row) for row in actions(seed=3, sessions=30)]
    valid = make_action("by hand", 2, 5, click_category_id=3)
    lines += [
        "",
        "_" * 12,
        "only_three_fields",
        log_line(valid) + "_extra_",
        log_line(valid) * 2,
    ]
    lines += [
        log_line(valid).replace("_", "\t"),
        log_line(valid | {"search_keyword": "a_b"}),
    ]
    for value in EDGE_CASE_NUMBERS:
        for column in (
            "user_id",
            "page_id",
            "click_category_id",
            "click_product_id",
            "city_id",
        ):
            lines.append(log_line(valid | {column: value}))
    rng.shuffle(lines)
    files = ("a.log", "b c=%20/*é.log", "007")
    return [(files[i % 3], 1 + 400 * i, line) for i, line in enumerate(lines)]


def write_tables(output_dir):
    """Write all shop tables to ``output_dir`` and return its path."""
    rng = random.Random(2)
    rows = actions()
    on_time = rows[150:] + _scripted_actions() + _incident_actions()
    missing = rows[:150] + list(_random_session(rng, "wholly late", 20))
    late = [
        row | {"delivery_no": rng.choice([1, 2, 10])}
        for row in missing * 2 + on_time[:30]
    ]
    products = [
        (n, rng.choice([1, 2, 3, None]), rng.choice([" x", "y", None]))
        for n in range(13)
    ]
    chain = {1: None, 2: 1, 3: 2, 4: 3, 5: 4, 6: 5}
    cycles = {7: 7, 8: 9, 9: 10, 10: 8}
    parents = chain | cycles | {11: 10, 12: 77, 50: 1}
    paths = [
        "1,2,3",
        "1,2,3",
        "3,3,4,3,4",
        "",
        None,
        "1",
        "01,2,3",
        "1, 2",
        ",1,,2,3,,",
        "x,-5,-5",
    ]
    tables = {
        "visit_actions": (on_time, ACTION_SCHEMA),
        "late_actions": (late, f"{ACTION_SCHEMA}, delivery_no INT"),
        "log_lines": (_lines(rng), "log_file STRING, line_no BIGINT, line STRING"),
        "products": (
            products + products[:4],
            "product_id BIGINT, category_id BIGINT, product_name STRING",
        ),
        "categories": (
            [
                (category_id, parent_id, None)
                for category_id, parent_id in parents.items()
            ],
            "category_id BIGINT, parent_id BIGINT, category_name STRING",
        ),
        "cities": (
            [
                (1, "Ash", "North"),
                (2, "Ash", "north"),
                (3, None, "North"),
                (4, "Elm", None),
            ],
            "city_id BIGINT, city_name STRING, area STRING",
        ),
        "page_paths": (
            [(path_id, None, pages) for path_id, pages in enumerate(paths)],
            "path_id BIGINT, path_name STRING, page_list STRING",
        ),
    }
    for name, (table_rows, schema) in tables.items():
        write_table(output_dir, name, table_rows, schema)
    return str(output_dir)
