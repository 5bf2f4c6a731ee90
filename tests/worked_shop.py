"""A small synthetic shop dataset with exact, hand-computed expected results."""

from datetime import datetime, timedelta
from math import sqrt

NOON = datetime(2024, 5, 1, 12)
HOUR = timedelta(hours=1)
NEXT_NOON = NOON + 24 * HOUR
DAY, NEXT_DAY = NOON.date(), NEXT_NOON.date()

PLAIN_ORDERS = [
    ("u1", "A", 2),
    ("u1", "B", 1),
    ("u2", "A", 1),
    ("u2", "C", 3),
    ("u3", "A", 4),
    ("u4", "A", 1),
    ("u4", "B", 0),
    ("u5", "D", 1),
]
TAGS_BY_USER = {"u1": "xy", "u2": "xy", "u3": "xx", "u5": "z", "u6": "y"}
VALID_TAGS = [(uid, tag) for uid, tags in TAGS_BY_USER.items() for tag in tags]

TABLES = {
    "orders": [*PLAIN_ORDERS, ("u2", "C", None), (None, "A", -1)],
    "user_tags": [*VALID_TAGS, ("u4", None)],
    "segments": [("u1", 0), ("u2", 0), ("u3", 0), ("u4", 0), ("u5", 1)],
    "products": [
        ("A", "food", True),
        ("B", "food", False),
        ("C", None, True),
        ("E", "toys", True),
    ],
    "order_lines": [
        (1, "till", "UID\tPID\tORDER_COUNT"),
        (2, "till", "u1\tA\t-2\r"),
        (3, "till", "u1\tB\t"),
        (4, "till", "u1,A,2"),
        (5, "till", "\tA\t2"),
        (6, "till", "u1\tA\t2147483648"),
    ],
    "order_feed": [
        *[(1, "u3", "B", 2, NOON + HOUR, NOON + HOUR)] * 2,
        (2, "u0", "A", 1, NOON, NEXT_NOON),
        (3, "u1", "A", 1, None, NEXT_NOON),
        (4, None, "A", 1, NOON, NOON),
    ],
    # Change 2 arrives out of order: its event time is earlier than that of change 1.
    "tag_changes": [
        (1, "u3", "y", False, NOON + HOUR),
        (2, "u3", "y", True, NOON),
        (3, "u2", "y", True, NOON),
        (4, "u5", "z", True, NOON),
    ],
    "requests": [
        (1, "u3", "B", NOON),
        (2, "u1", "A", NOON),
        (3, None, "A", NOON),
        (4, "u6", None, NOON),
    ],
}

VALID_ORDERS = [*PLAIN_ORDERS, ("u2", "C", 0)]
USERS = ["u1", "u2", "u3", "u4", "u5"]
PRODUCTS = ["A", "B", "C", "D"]
DICTIONARY = [
    *(("user", uid, idx) for idx, uid in enumerate(USERS)),
    *(("product", pid, idx) for idx, pid in enumerate(PRODUCTS)),
]

# The two (u2, C) rows contribute 2 to the (A, C) co-occurrence count and 4 to the support of C.
AB, AC = 2 / sqrt(4 * 2), 2 / sqrt(4 * 4)
# Sorted by descending score: the user's quantity of A times the product's similarity to A.
OFFERS = [
    ("u3", "B", 4 * AB),
    ("u3", "C", 4 * AC),
    ("u1", "C", 2 * AC),
    ("u2", "B", AB),
    ("u4", "C", AC),
]

# u1 represents the tag profile it shares with u2, so both get the votes of u2 and u3.
# The last two fields are the voter count and the shared tags.
VOTES = [
    ("u1", "A", 2.0, 2, ["x", "y"]),
    ("u1", "C", 2.0, 1, ["x", "y"]),
    ("u2", "A", 2.0, 2, ["x", "y"]),
    ("u2", "C", 2.0, 1, ["x", "y"]),
    ("u3", "A", 2.0, 2, ["x"]),
    ("u3", "C", 2.0, 1, ["x"]),
    ("u3", "B", 1.0, 1, ["x"]),
]

# Over tags (x, y, z), the centroids are (1, 2/3, 0) for segment 0 and (0, 0, 1) for segment 1.
SEGMENT_RESULTS = {
    "assign_nearest_group": [
        ("u1", 0, 1 / 9, 0),
        ("u2", 0, 1 / 9, 0),
        ("u3", 0, 4 / 9, 0),
        ("u5", 1, 0.0, 1),
        ("u6", 0, 1 + 1 / 9, None),
    ],
    "group_cost": [(0, 3, 6 / 9, 6 / 9), (1, 1, 0.0, 0.0)],
    "group_summary": [(0, 4, 3, 4, 2, (2 + 1 + 1) / 3), (1, 1, 1, 1, 1, None)],
    "group_top_tags": [
        (0, 1, "x", 3, 4 / 3),
        (0, 2, "y", 2, 4 / 3),
        (1, 1, "z", 1, 4.0),
    ],
    "group_top_products": [
        (0, 1, "A", 4, 4),
        (0, 2, "B", 2, 2),
        (0, 3, "C", 2, 1),
        (1, 1, "D", 1, 1),
    ],
}

BESTSELLERS = [(1, "A", 4.0), (2, "B", 2.0), (3, "C", 2.0), (4, "D", 1.0)]

# u0 and u3 later buy new products. For u3, B ranks first with ItemCF and third with tag voting.
LIST_RESULTS = {
    "itemcf_evaluation": [(2, 1, 0.05, 0.5, 0.5)],
    "tag_evaluation": [(2, 1, 0.05, 0.5, 0.25)],
    "baseline_mse": [
        ("zero", 3, (4 + 1 + 1) / 3),
        ("overall_mean", 3, ((2 - 13 / 9) ** 2 + 2 * (1 - 13 / 9) ** 2) / 3),
        ("user_mean", 2, (4 + 0.25) / 2),
        ("product_mean", 3, (2.25 + 1 + 1) / 3),
    ],
    "recommendation_coverage": [
        ("food", 2, 2, 1, 2),
        ("toys", 1, 0, 0, 0),
        ("unknown", 1, 1, 1, 3),
    ],
    "unserved_users": [
        ("u5", "itemcf", "no_similar_products"),
        ("u6", "itemcf", "no_orders"),
        ("u4", "tag", "no_tags"),
        ("u5", "tag", "alone_in_group"),
        ("u6", "tag", "no_group"),
    ],
    "blend_recommendations": [
        ("u1", 1, "C", 10 + 9, 1, 2),
        ("u2", 1, "B", 10, 1, None),
        ("u3", 1, "B", 10 + 8, 1, 3),
        ("u3", 2, "C", 9 + 9, 2, 2),
        ("u4", 1, "C", 10, 1, None),
    ],
    "recommend_with_fallback": [
        ("u1", 1, "C", 2 * AC, "itemcf"),
        ("u2", 1, "B", AB, "itemcf"),
        ("u3", 1, "B", 4 * AB, "itemcf"),
        ("u3", 2, "C", 4 * AC, "itemcf"),
        ("u4", 1, "C", AC, "itemcf"),
        *(
            (uid, *entry, "bestsellers")
            for uid in ("u5", "u6")
            for entry in BESTSELLERS
        ),
    ],
}

NEW_AB, NEW_AC = 4 / sqrt(8 * 3), 2 / sqrt(8 * 4)

UPDATE_RESULTS = {
    "merge_order_feed": [
        ("u0", "A", 1, 1, "inserted"),
        ("u1", "A", 2, 3, "updated"),
        ("u1", "B", 1, 1, "unchanged"),
        ("u2", "A", 1, 1, "unchanged"),
        ("u2", "C", 2, 3, "unchanged"),
        ("u3", "A", 1, 4, "unchanged"),
        ("u3", "B", 1, 2, "inserted"),
        ("u4", "A", 1, 1, "unchanged"),
        ("u4", "B", 1, 0, "unchanged"),
        ("u5", "D", 1, 1, "unchanged"),
    ],
    "merge_tag_changes": [
        ("u1", "x", 1, None),
        ("u1", "y", 1, None),
        ("u2", "x", 1, None),
        ("u3", "x", 2, None),
        ("u3", "y", 1, 1),
        ("u6", "y", 1, None),
    ],
    "update_item_similarity": [
        ("A", "B", 2, 4, NEW_AB),
        ("B", "A", 2, 4, NEW_AB),
        ("A", "C", 2, 2, NEW_AC),
        ("C", "A", 2, 2, NEW_AC),
    ],
    "update_itemcf_results": [
        ("u0", "B", None, NEW_AB, "added"),
        ("u0", "C", None, NEW_AC, "added"),
        ("u1", "C", 2 * AC, 3 * NEW_AC, "kept"),
        ("u2", "B", AB, NEW_AB, "kept"),
        ("u3", "B", 4 * AB, None, "dropped"),
        ("u3", "C", 4 * AC, 4 * NEW_AC, "kept"),
        ("u4", "C", AC, NEW_AC, "kept"),
    ],
    "update_tag_results": [
        ("u1", "A", 2.0, 2.0, "kept"),
        ("u1", "B", None, 1.0, "added"),
        ("u1", "C", 2.0, 2.0, "kept"),
        ("u2", "A", 2.0, 3.0, "kept"),
        ("u2", "B", None, 2.0, "added"),
        ("u2", "C", 2.0, None, "dropped"),
        ("u3", "A", 2.0, 3.0, "kept"),
        ("u3", "B", 1.0, 1.0, "kept"),
        ("u3", "C", 2.0, 2.0, "kept"),
    ],
}

STREAM_RESULTS = {
    "stream_order_ingest": [
        (1, "u3", "B", 2, DAY, False),
        (2, "u0", "A", 1, DAY, True),
        (3, "u1", "A", 1, NEXT_DAY, False),
    ],
    "stream_daily_bestsellers": [(DAY, 1, "A", 1, 1), (DAY, 2, "B", 1, 2)],
    "stream_cooccurrence": [("A", "A", 2), ("B", "B", 1)],
    "stream_serve_requests": [
        (1, "itemcf", ["C"]),
        (2, "itemcf", ["C"]),
        (3, "bestsellers", ["B", "C", "D"]),
        (4, "bestsellers", ["A", "B", "C", "D"]),
    ],
    "stream_request_conversions": [(1, True, 1), (2, False, None)],
    "stream_assign_groups": [("u2", ["x"], 0), ("u3", ["x", "y"], 0), ("u5", [], None)],
}
