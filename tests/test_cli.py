from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support.results import collect_rows
from tests.support.tables import write_table
from tillhouse.cli import build_parser, main
from tillhouse.jobs import get_all_jobs


def test_every_job_prints_help(capsys):
    parser = build_parser()
    for name in get_all_jobs():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert f"usage: tillhouse {name}" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("job", "option", "text", "value"),
    [
        ("stock_health", "as-of", "2027-01-15", date(2027, 1, 15)),
        ("select_sales", "year", "none", None),
        ("purchases_by_subclass", "months", "1,2", [1, 2]),
        ("statement_roll_forward", "tolerance", "0.1", Decimal("0.1")),
        (
            "fifo_provision",
            "percentages",
            '{"BOOKS": [0, 2.1]}',
            {"BOOKS": [0, Decimal("2.1")]},
        ),
    ],
)
def test_parses_options_by_annotated_type(job, option, text, value):
    assert (
        vars(build_parser().parse_args([job, "--folder", "x", f"--{option}", text]))[
            option.replace("-", "_")
        ]
        == value
    )


@pytest.mark.parametrize(
    ("option", "kind"), [("--cutoff", "date"), ("--tolerance", "decimal")]
)
def test_invalid_option_value_reports_expected_type(capsys, option, kind):
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            ["recon_inventory_detail", "--folder", "x", option, "31/10"]
        )
    assert f"'31/10' is no valid {kind}" in capsys.readouterr().err


def test_date_option_accepts_yesterday():
    args = build_parser().parse_args(
        ["stock_health", "--folder", "x", "--as-of", "yesterday"]
    )
    assert args.as_of == date.today() - timedelta(days=1)


def test_writes_output_without_overwriting_existing_folder(spark, folder_of, target):
    command = [
        "select_sales",
        "--folder",
        folder_of(factsales=[{"companyid": "qat"}]),
        "--company",
        "QAT",
        "--output",
        target,
    ]
    main(command)
    with pytest.raises(Exception, match="already exists"):
        main(command)
    assert collect_rows(spark.read.parquet(target), "recid", "company") == [(1, "QAT")]


def test_boolean_flag_requires_no_value():
    command = ["take_snapshot", "--folder", "x", "--history", "h", "--backup", "b"]
    parser = build_parser()
    assert [
        parser.parse_args(command + flags).reuse_backup
        for flags in ([], ["--reuse-backup"])
    ] == [False, True]


def test_preview_limits_rows_and_formats_amounts(spark, folder_of, capsys):
    folder = folder_of(factsales=[{"netsales": "1234567.891"}] * 3)
    main(["select_sales", "--folder", folder, "--show", "2", "--decimals", "1"])
    assert capsys.readouterr().out.count("|1,234,567.9|") == 2


def test_stream_processes_available_files_and_terminates(
    spark, tmp_path, target, capsys
):
    write_table(
        tmp_path / "landing" / "1.parquet",
        "itemprice",
        [{"moduletype": 2, "price": "12.5"}],
    )
    main(
        [
            "follow_list_prices",
            "--landing",
            str(tmp_path / "landing"),
            "--files-per-batch",
            "5",
            "--target",
            target,
        ]
    )
    main(["read_list_prices", "--target", target])
    assert "12.5000" in capsys.readouterr().out
