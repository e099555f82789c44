"""Small edge-case tables with nulls, duplicates, ties and malformed values. All data is synthetic."""

import json
import random
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

CITIES = [f"Area {n % 3},{' ' * (n % 2)}Town {n}" for n in range(18)]
CITIES += [
    "Ombrisal",
    "North, Ombrisal",
    "town 1",
    "Gamma,",
    "",
    " ",
    "a,b,Town 2 ",
    "Town 3 ",
    "Émeraude",
    "𝒵ed",
]
STATUSES = ["Delivered"] * 8 + [
    "Cancelled",
    "Cancelled",
    "Refunded",
    "delivered",
    "Delivered ",
    "Pending",
    "",
]
CUISINES = [
    "Wraps",
    "Wraps,Soup",
    "Soup, Wraps ,Soup",
    "wraps",
    "",
    " , ",
    "Soup,Tea,Bakes",
]
COMMENTS = [
    "Tasty and FRESH, but late",
    "stale, cold;rude!",
    "chocolate lateness",
    "late2cheap_neat",
    "quicK ſtale",
    'She said "leaked"\nand \\ expensive 😞',
    "friendly " * 1500 + "cold",
    "ठीक",
    "",
    "  ",
]
TOPICS = [
    "delivery",
    "delivery",
    "food quality",
    "pricing",
    "other",
    "Delivery",
    "hygiene",
]
ISSUES = [None, None, "late", "Late ", "ÉCLAIR cold", "null", "NULL", "", " \t"]
ISSUES += ["a b c d e f", "a b\nc d e\tf g", "x", "y"]
SCORES = [
    -1.0,
    -0.7,
    -0.0005,
    0.0,
    0.1234565,
    0.55,
    1.0,
    1.0000001,
    85.0,
    float("nan"),
    float("inf"),
]

_VALID_REPLY = {
    "sentiment_label": "negative",
    "sentiment_score": -0.5,
    "topic": "delivery",
    "key_issue": 'so "late" é',
}
REPLIES = [
    json.dumps(_VALID_REPLY),
    json.dumps(
        _VALID_REPLY | {"sentiment_score": "0.25", "key_issue": None, "extra": [1]}
    ),
    f"\n\t ```json\n{json.dumps(_VALID_REPLY | {'sentiment_score': 7})}\n``` \r\n",
    f"```JSON\n{json.dumps(_VALID_REPLY)}\n```",
    f"{json.dumps(_VALID_REPLY)} Anything else?",
    json.dumps([_VALID_REPLY]),
    json.dumps(_VALID_REPLY | {"topic": 3}),
    json.dumps({"topic": "other"}),
    json.dumps(_VALID_REPLY)[:-1] + ",}",
    str(_VALID_REPLY),
    "",
]

# Dates on both sides of the jobs' cutoff dates and of a daylight saving time transition.
_DAYS = [
    "2023-12-31",
    "2025-03-08",
    "2025-03-09",
    "2025-03-16",
    "2025-11-30",
    "2025-12-31",
    "2026-01-01",
]
_DAYS += [
    "2026-01-03",
    "2026-03-31",
    "2026-04-01",
    "2026-05-25",
    "2026-05-31",
    "2026-06-01",
    "2026-06-08",
]


def make_edge_case_tables(seed: int = 7, size: int = 900) -> dict[str, list[dict]]:
    """Generate rows for every input table. IDs are skewed: one hot key per ID type covers about a third of the rows."""
    rng = random.Random(seed)
    choice = rng.choice

    def make_skewed_id(n_ids: int) -> int:
        return 1 if rng.random() < 0.3 else rng.randrange(n_ids)

    def make_review_id() -> str:
        return f"{choice(['r', 'r', 'r', 'R'])}{make_skewed_id(size // 6)}"

    def make_timestamp() -> datetime:
        return datetime.fromisoformat(choice(_DAYS)) + timedelta(
            hours=choice([0, 2, 2, 23])
        )

    def make_order() -> dict:
        loaded_at = make_timestamp()
        ordered_at = choice(
            [
                make_timestamp(),
                loaded_at,
                loaded_at - timedelta(hours=choice([5, 72, 72.001])),
            ]
        )
        return {
            "order_id": make_skewed_id(size // 2),
            "order_timestamp": ordered_at,
            "order_date": ordered_at.date() - timedelta(choice([0, 0, 1])),
            "user_id": make_skewed_id(45),
            "r_id": make_skewed_id(34),
            "restaurant_city": choice(CITIES),
            "cuisine": choice(CUISINES),
            "payment_method": choice(["Card", "Cash"]),
            "order_status": choice(STATUSES),
            "items_count": choice([1, 2]),
            "sales_qty": choice([1, 2]),
            "subtotal": choice([10, 20]),
            "discount": choice([0, 5]),
            "delivery_fee": choice([0, 15]),
            "gst": choice([1, 2]),
            "sales_amount": choice([-120, 0, 11, 21, 101, 829]),
            "customer_rating": choice([0, 1, 4, 5, 5]),
            "delivery_time_min": choice([-5, 10, 20, 30, 31, 45, 615]),
            "loaded_at": loaded_at,
        }

    def make_order_item() -> dict:
        return {
            "order_item_id": make_skewed_id(size),
            "order_id": make_skewed_id(size // 2 + 20),
            "r_id": make_skewed_id(34),
            "f_id": choice(["d1", "d1", "d2", "d3", "d10", "D1", "d4", "", "é"]),
            "price": choice([10, 12]),
            "quantity": choice([1, 2]),
            "line_amount": choice([10, 20]),
            "loaded_at": make_timestamp(),
        }

    def make_review() -> dict:
        return {
            "review_id": make_review_id(),
            "order_id": make_skewed_id(size // 2),
            "user_id": make_skewed_id(45),
            "restaurant_id": make_skewed_id(38),
            "rating": choice([0, 1, 3, 5, 10]),
            "comment": choice(COMMENTS),
            "review_date": make_timestamp().date(),
            "loaded_at": make_timestamp(),
        }

    def make_user() -> dict:
        return {
            "user_id": make_skewed_id(40),
            "name": choice(["Ana", "Bo "]),
            "age": choice([-1, 24, 25, 39, 40, 54, 55, 150]),
            "gender": choice(["Female", "Other"]),
            "monthly_income": choice(["None", "High", ""]),
            "loaded_at": make_timestamp(),
        }

    def make_restaurant() -> dict:
        return {
            "id": make_skewed_id(30),
            "name": choice(["Inn", "inn"]),
            "city": choice(CITIES),
            "rating": choice(
                [
                    "4.25",
                    "--",
                    " 3.8 ",
                    "4,1",
                    "99.95",
                    "99.94",
                    "-0.25",
                    "3",
                    ".5",
                    "1e1",
                    "4.1\n",
                    "",
                ]
            ),
            "rating_count": choice(
                ["50+ ratings", "1K+ ratings", "Too few", "9" * 20, "0" * 25 + "7"]
            ),
            "cost": choice(["₹ 200", "₹ 1,200", "free", "٣٠٠"]),
            "cuisine": choice(CUISINES[:2]),
        }

    def make_label() -> dict:
        return {
            "review_id": make_review_id(),
            "sentiment_label": choice(
                ["positive", "negative", "negative", "neutral", "NEGATIVE"]
            ),
            "sentiment_score": choice(SCORES),
            "topic": choice(TOPICS),
            "key_issue": choice(ISSUES),
            "model": choice(["one", "recorded"]),
            "enriched_at": choice(["2025-01-01", "2025-01-02"]),
        }

    def make_rows(
        n_rows: int,
        row_factory: Callable[[], dict],
        non_null_columns: Sequence[str] = ("loaded_at",),
    ) -> list[dict]:
        def inject_nulls(row: dict) -> dict:
            null_rate = choice(
                [0, 0, 0, 0.1, 0.1, 0.1, 0.1, 0.1, 0.3, 1 if rng.random() < 0.2 else 0]
            )
            return {
                column: (
                    None
                    if column not in non_null_columns and rng.random() < null_rate
                    else row[column]
                )
                for column in row
            }

        rows = [inject_nulls(row_factory()) for _ in range(n_rows)]
        reloaded_rows = [
            row | {"loaded_at": make_timestamp()}
            for row in rng.sample(rows, n_rows // 10)
            if "loaded_at" in row
        ]
        return rows + rng.sample(rows, n_rows // 10) + reloaded_rows

    model_calls = make_rows(
        size // 2,
        lambda: {
            "review_id": make_review_id(),
            "reply": choice(REPLIES + REPLIES[:3] * 3),
        },
    )
    return {
        "raw_orders": make_rows(size, make_order),
        "raw_order_items": make_rows(size * 2, make_order_item),
        "raw_reviews": make_rows(size // 2, make_review),
        "raw_users": make_rows(90, make_user),
        "raw_restaurants": make_rows(60, make_restaurant),
        "raw_food": make_rows(
            10,
            lambda: {
                "f_id": choice(["d1", "d2", "d3"]),
                "item": choice(["Bun", "bun", "Tea"]),
            },
        ),
        "raw_menu": make_rows(
            90,
            lambda: {
                "r_id": make_skewed_id(30),
                "f_id": choice(["d1", "d2", "d9"]),
                "price": choice([10, 11]),
            },
        ),
        "review_enriched": make_rows(
            size // 5, make_label, non_null_columns=["model", "enriched_at"]
        ),
        "model_replies": [
            call
            | {"call_id": call_id, "call_error": choice([None] * 9 + ["timed out"])}
            for call, call_id in zip(
                model_calls, rng.sample(range(10**6), len(model_calls))
            )
        ],
    }
