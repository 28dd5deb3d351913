from datetime import date

from ratewright import cli
from tests.compare import output


def test_options_are_parsed_to_setting_types():
    parser = cli.build_parser()
    command_line = "risk_models_batch in --output-dir out --tree-count 5 --as-of 2025-01-31 --exclude a b"
    args = parser.parse_args(command_line.split())
    assert (args.tree_count, args.tree_depth, args.as_of) == (5, 10, date(2025, 1, 31))
    assert args.exclude == ["a", "b"]
    assert all(name in parser.format_help() for name in cli.discover_jobs())


def test_job_runs_and_writes_result(spark, odd_book, tmp_path, capsys):
    options = [
        "--test-share",
        "0.5",
        "--result",
        str(tmp_path / "split"),
        "--result-format",
        "csv",
    ]
    assert cli.main(["policy_holdout_split", odd_book, *options]) == 0
    assert "is_test" in capsys.readouterr().out
    assert output(spark, tmp_path, "split").filter("is_test").count() == 200


def test_validation_failure_prints_error_and_exits_nonzero(spark, odd_book, capsys):
    assert cli.main(["source_sanity_report", odd_book, "--strict"]) == 1
    assert "matches nothing" in capsys.readouterr().err
