"""End-to-end tests for ingestion, the quality-gated build and the daily job."""

import json
import os

import pytest

from tests.helpers import table
from tests.landing import FIRST_DAY, write_landing_files
from tiffinhouse import cli
from tiffinhouse.models.facts import build_order_fact
from tiffinhouse.sources.schemas import FEEDS
from tiffinhouse.sources.tables import Table
from tiffinhouse.sources.upkeep import find_unreferenced_folders


@pytest.fixture
def landing(tmp_path):
    write_landing_files(tmp_path / "landing", "first.csv", **FIRST_DAY)
    return tmp_path / "landing"


def make_raw_tables(spark, **rows_by_feed) -> dict:
    return {
        f"raw_{feed}": table(spark, f"raw_{feed}", *rows_by_feed.get(feed, []))
        for feed in FEEDS
    }


def test_cli_reports_failed_refresh_and_audit_shows_cause(
    spark, landing, warehouse, capsys
):
    write_landing_files(landing, "damaged.csv", orders=["1,2"])
    assert (
        cli.main(
            ["refresh", "--landing", str(landing), "--warehouse", warehouse.folder]
        )
        == 1
    )
    assert "damaged.csv" in capsys.readouterr().out
    assert (
        cli.main(["audit", "--landing", str(landing), "--warehouse", warehouse.folder])
        == 0
    )
    assert "|orders|too_few_fields|1|" in capsys.readouterr().out.replace(" ", "")


def test_rebuild_maps_columns_by_header_and_keeps_tables_with_missing_files(
    landing, warehouse, tmp_path
):
    def run_rebuild(csv_dir, *options: str) -> None:
        path_args = [
            "--csv",
            str(csv_dir),
            "--warehouse",
            warehouse.folder,
            "--output",
            str(tmp_path / "site"),
        ]
        assert cli.main(["rebuild", *path_args, *options]) == 0

    run_rebuild(landing)
    (tmp_path / "restaurants.csv").write_text(
        "Lic No;cuisine;cost;rating_count;rating;city;Name;id\n1;;;;4;B;New;7\n"
    )
    run_rebuild(tmp_path, "--separator", ";", "--one-record-per", "lf")
    (top_restaurant,) = json.loads(
        (tmp_path / "site" / "restaurant_performance.json").read_text()
    )
    assert (top_restaurant["restaurant_name"], top_restaurant["revenue"]) == (
        "New",
        200,
    )
