"""End-to-end CLI tests, from landing files to queries on Gold tables."""

import csv

import pytest

from staylake import cli
from staylake.schemas import ENTITIES
from tests.datasets import csv_text, land_files

# One valid synthetic record per entity.
VALID_RECORDS = {
    "listings": "L1,H1,Quay,Avel,Ost,Entire home,100,1,30,200,4.5,1,2023-01-01",
    "bookings": "B1,L1,G1,H1,2024-03-01,2024-03-03,2,200,completed,wallet,2024-02-01",
    "reviews": 'R1,B1,L1,G1,5,5,5,4,4," Fine, ""really"" ",2024-03-04',
    "hosts": "H1,ada vel,ada@hosts.example,2020-01-01,Avel,Ost,true,1,99,98,true",
}


@pytest.fixture
def land(tmp_path):
    """Provide a helper that writes a day's CSV per given entity and returns the --landing args."""

    def write_landing_files(ingestion_date: str, records: dict[str, str]) -> list[str]:
        files = [
            {
                "path": f"{entity.name}/ingestion_date={ingestion_date}/{entity.name}.csv",
                "content": csv_text([entity.fields]) + records[entity.name],
            }
            for entity in ENTITIES
            if entity.name in records
        ]
        land_files(tmp_path / "landing", files)
        return ["--landing", str(tmp_path / "landing")]

    return write_landing_files


def test_cli_runs_pipeline_from_landing_to_gold(warehouse, land, capsys):
    warehouse_args = ["--warehouse", warehouse.root]
    landing_args = land("2024-03-05", VALID_RECORDS)
    assert (
        cli.main(
            [
                "run",
                *warehouse_args,
                *landing_args,
                "--load",
                "catch-up",
                "--retry-delay",
                "0",
            ]
        )
        == 0
    )
    assert "mart_host_performance" in capsys.readouterr().out
    assert (
        warehouse.table("mart_host_performance").read().first().performance_tier
        == "Elite"
    )

    statement = (
        "SELECT host_name FROM mart_listings JOIN snap_listings USING (listing_id)"
    )
    assert cli.main(["sql", *warehouse_args, statement]) == 0
    assert "Ada Vel" in capsys.readouterr().out

    land("2024-03-06", {"reviews": VALID_RECORDS["reviews"]})
    assert cli.main(["ingest", *warehouse_args, *landing_args]) == 0
    assert cli.main(["rebuild", *warehouse_args, "stg_hosts"]) == 0
    capsys.readouterr()
    assert cli.main(["diff", *warehouse_args, "mart_host_performance"]) == 0
    _, *lines = map(str.split, capsys.readouterr().out.splitlines())
    assert [column for column, _, changed, *_ in lines if changed != "0"] == [
        "total_reviews"
    ]

    assert cli.main(["test", *warehouse_args]) == cli.EXIT_TESTS_FAILED
    assert cli.main(["build", *warehouse_args]) == cli.EXIT_TESTS_FAILED


def test_rows_option_sets_displayed_row_count(warehouse, capsys):
    statement = "SELECT concat('row ', id) FROM range(500)"
    assert (
        cli.main(["sql", "--warehouse", warehouse.root, "--rows", "300", statement])
        == 0
    )
    assert capsys.readouterr().out.count("|row ") == 300


def test_cli_scores_with_saved_model(warehouse, awkward):
    command = ["score", "prices", "--warehouse", warehouse.root, "--source", awkward]
    assert cli.main([*command, "--refit"]) == cli.main(command) == 0
    assert warehouse.table("predicted_prices", "gold").version().number == 2


def test_csv_export_preserves_text(warehouse, land, tmp_path):
    warehouse_args = ["--warehouse", warehouse.root]
    output_dir = tmp_path / "export"
    assert (
        cli.main(["refresh", *warehouse_args, *land("2024-03-05", VALID_RECORDS)]) == 0
    )
    assert cli.main(["snapshot", *warehouse_args, "--run-time", "2024-03-07"]) == 0
    statement = """
        SELECT date(valid_from), review_text FROM raw_reviews JOIN snap_listings USING (listing_id)
    """
    assert (
        cli.main(["sql", *warehouse_args, "--output", str(output_dir), statement]) == 0
    )
    (csv_path,) = output_dir.glob("*.csv")
    records = list(csv.reader(csv_path.read_text().splitlines()))
    assert records == [
        ["valid_from", "review_text"],
        ["2024-03-07", ' Fine, "really" '],
    ]
