"""Tests for running jobs from the command line."""

import pytest
from pyspark.errors import AnalysisException

from tickshelf.cli import build_parser, main
from tickshelf.jobs import all_jobs


def test_every_job_is_a_documented_command():
    parser = build_parser()
    help_text = parser.format_help()
    for name, job in all_jobs().items():
        assert name in help_text
        assert parser.parse_args([name, "data"]).job is job


def test_options_are_parsed_as_job_parameter_types():
    parse = build_parser().parse_args
    options = parse(
        ["generate_trade_table", "data", "--row-count", "5", "--symbols", "A", "B"]
    )
    assert (options.row_count, options.symbols, options.seed) == (5, ["A", "B"], 42)

    options = parse(["update_trades_where", "data", "--assignments", '{"price": "0"}'])
    assert options.assignments == {"price": "0"}


def test_writes_output_without_overwriting_existing_directory(
    spark, awkward_dir, tmp_path
):
    output_dir = str(tmp_path / "result")
    arguments = [
        "largest_trades_per_day",
        awkward_dir,
        "--count",
        "1",
        "--output",
        output_dir,
    ]
    main(arguments)

    assert {row.size_rank for row in spark.read.parquet(output_dir).collect()} == {1}
    with pytest.raises(AnalysisException, match="already exists"):
        main(arguments)
