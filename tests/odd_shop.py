"""A small synthetic shop dataset covering every edge case the input tables may contain."""

import random
from datetime import datetime, timedelta

LONG_ID = "x" * 201
# 101 characters, but 202 UTF-16 code units.
WIDE_ID = "\U0001f6d2" * 101
# The same letter in composed (NFC) and decomposed (NFD) form.
ACCENTS = ["\u00e9", "e\u0301"]
# The last two sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_IDS = [
    "",
    " ",
    "9",
    "10",
    "010",
    "a",
    "A",
    "a ",
    *ACCENTS,
    "\uff5e",
    "\U0001f600",
]
USERS = [*EDGE_CASE_IDS, LONG_ID, WIDE_ID, *(f"u{n}" for n in range(60))]
PRODUCTS = [*EDGE_CASE_IDS, LONG_ID, "y" * 200, *(f"p{n}" for n in range(20))]
TAGS = [
    "",
    "UID",
    "a",
    "A",
    "a-b",
    "b-c",
    "c",
    "1:a",
    'say "x",\ny',
    "t" * 2000,
    *ACCENTS,
]
# The night of the spring-forward DST transition in New York.
START = datetime(2024, 3, 9, 22)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Return rows for ``write_shop``, keyed by table name."""
    rng = random.Random(7)
    return {
        "orders": _orders(rng),
        "user_tags": _user_tags(rng),
        "segments": _segments(rng),
        "products": _products(rng),
        "order_lines": _order_lines(),
        "order_feed": _order_feed(rng),
        "tag_changes": _tag_changes(rng),
        "requests": _requests(rng),
    }


def _skewed_choice(rng, values):
    """Sample from ``values`` with a skew towards the first entries, occasionally returning None."""
    return (
        None if rng.random() < 0.03 else values[int(len(values) * rng.random() ** 1.7)]
    )


def _random_quantity(rng):
    return rng.choice([1, 1, 1, 2, 3, 0, -2, None, 240])


def _random_timestamp(rng):
    return START + timedelta(
        minutes=30 * rng.randrange(14), microseconds=rng.choice([0, 0, 1])
    )


def _with_duplicates(rng, rows):
    return rows + rng.sample(rows, len(rows) // 8)


def _orders(rng):
    rows = [
        (
            _skewed_choice(rng, USERS),
            _skewed_choice(rng, PRODUCTS),
            _random_quantity(rng),
        )
        for _ in range(260)
    ]
    return [
        *_with_duplicates(rng, rows),
        *[("guest", "9", 1)] * 150,
        *[("reseller", pid, 1) for pid in PRODUCTS],
        ("loner", "made-to-order", 1),
        ("collector", "left", 1),
        ("collector", "right", 1),
        ("returner", "a", -2),
        ("browser", "a", 0),
        ("only-null-product", None, 1),
    ]


def _user_tags(rng):
    rows = [
        (uid, _skewed_choice(rng, TAGS))
        for uid in USERS[:-5]
        for _ in range(rng.randint(1, 4))
    ]
    return [
        *_with_duplicates(rng, rows),
        *[(f"twin{n}", "a") for n in range(25)],
        *[("reseller", tag) for tag in TAGS * 2],
        *[("guest", "a")] * 100,
        *[("joined1", "a-b"), ("joined1", "c"), ("joined2", "a"), ("joined2", "b-c")],
        *[("hermit", "a"), ("idle1", "a"), ("idle2", "c"), ("ungrouped", "rare")],
        *[(None, "a"), ("only-null-tag", None)],
    ]


def _segments(rng):
    large_segment_users = [
        *(f"twin{n}" for n in range(25)),
        "reseller",
        "guest",
        "joined1",
        "joined2",
    ]
    return [
        *[(uid, rng.choice([1, 1, 1, -2, 2**40])) for uid in USERS[1:]],
        *[(uid, 1) for uid in large_segment_users],
        *[("hermit", 7), ("idle1", 8), ("idle2", 8), ("untagged", 9)],
    ]


def _products(rng):
    categories = ["toys", "Toys", "unknown", None]
    flags = [True, True, False, None]
    return [
        (pid, rng.choice(categories), rng.choice(flags))
        for pid in [*PRODUCTS[:-3], "unsold"]
    ]


def _order_feed(rng):
    users = [*USERS[:8], "new1", "new2", *USERS[8:]]
    products = [*PRODUCTS[:5], "novel", *PRODUCTS]
    rows = []
    for event_id in rng.sample(range(2**40, 2**40 + 1000), 240):
        ordered_at = None if rng.random() < 0.05 else _random_timestamp(rng)
        uid = _skewed_choice(rng, users)
        pid = _skewed_choice(rng, products)
        if rng.random() < 0.15:
            uid, pid = "guest", "9"
        rows.append(
            (
                event_id,
                uid,
                pid,
                _random_quantity(rng),
                ordered_at,
                _random_timestamp(rng),
            )
        )
    rows.append((1, "new-and-lost", "unheard-of", 1, START, START))
    rows.append((2, "new-returner", "9", -1, START, START))
    return _with_duplicates(rng, rows)


def _tag_changes(rng):
    users = ["new1", *USERS[:25]]
    tags = ["fresh", *TAGS]
    rows = [
        (
            change_id,
            _skewed_choice(rng, users),
            _skewed_choice(rng, tags),
            rng.random() < 0.5,
            _random_timestamp(rng),
        )
        for change_id in rng.sample(range(10, 1000), 160)
    ]
    return _with_duplicates(rng, [*rows, (1, "hermit", "a", True, START)])


def _requests(rng):
    rows = []
    for request_id in range(300):
        uid = _skewed_choice(rng, [*USERS, "stranger", "loner"])
        pid = _skewed_choice(rng, [*PRODUCTS, "unsold"])
        if rng.random() < 0.1:
            uid, pid = "guest", "9"
        rows.append((request_id, uid, pid, _random_timestamp(rng)))
    return rows


def _order_lines():
    # Deliberately malformed input, covering every error the parser must distinguish.
    quantities = [
        "1",
        "",
        "-0",
        "007",
        "2147483647",
        "2147483648",
        "-2147483648",
        "-2147483649",
    ]
    quantities += [
        "0" * 30 + "5",
        "+1",
        " 1",
        "1 ",
        "1.0",
        "1e2",
        "-",
        "\u0663",
        "1\r",
        "1\r\r",
    ]
    quantities += ["1\u2028", "1\x85", '"1"', "\r"]
    lines = [f"u\tp\t{quantity}" for quantity in quantities]
    lines += [
        "UID\tPID\tORDER_COUNT",
        "UID\tPID\tORDER_COUNT\r",
        "uid\tpid\torder_count",
    ]
    lines += [
        "",
        "\r",
        "\t\t",
        "u\t\t1",
        "\tp\tx",
        "u,p,1",
        "u\tp",
        "u\tp\t1\t",
        ' u\t"p"\t1',
    ]
    return [(n, f"till{n % 3}.tsv", line) for n, line in enumerate(lines * 2)]
