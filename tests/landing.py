"""Synthetic landing files for testing the load and daily jobs."""

from pathlib import Path

from tiffinhouse.sources.schemas import FEED_SCHEMAS


def make_order_record(order_id, day: int, user_id: int = 1) -> str:
    """Return a CSV record for a delivered order totalling 100, placed on the given day of July 2026."""
    order_date = f"2026-07-{day:02}"
    return f'{order_id},{order_date} 12:00:00,{order_date},{user_id},7,"North, Alpha",Soup,Cash,Delivered,1,1,90,0,5,5,100,4,30'


def write_landing_files(folder: Path, name: str, **records: list[str]) -> str:
    """Write one CSV file called ``name`` for each given feed and return the landing directory."""
    for feed, lines in records.items():
        (folder / feed).mkdir(parents=True, exist_ok=True)
        (folder / feed / name).write_text(
            "\n".join([",".join(FEED_SCHEMAS[feed].names), *lines, ""]),
            encoding="utf-8",
        )
    return str(folder)


FIRST_DAY = {
    "restaurants": [
        '7,Inn,"North, Alpha",4.1,50+ ratings,₹ 200,Soup,L1',
        "R-204,Stall,,,,,,",
    ],
    "users": ["1,Ana,,31,,,,,,2"],
    "food": ["d1,Soup,Veg"],
    "menu": ["1,7,d1,90"],
    "orders": [make_order_record(1, 1), make_order_record(2, 3)],
    "order_items": ["10,1,7,d1,90,1,90", "20,2,7,d1,90,1,90"],
    "reviews": ['r1,1,1,7,5,"Tasty,\nfresh",2026-07-02'],
}

# Order 3 is a late-arriving record: it was placed before order 2.
DAY_TWO_FEEDS = {
    "orders": [make_order_record(3, 2), make_order_record(4, 4)],
    "order_items": ["30,3,7,d1,90,1,90", "40,4,7,d1,90,1,90"],
    "reviews": ["r2,4,1,7,1,Late,2026-07-04"],
}
