import pytest

from demoyard.__main__ import main
from demoyard.jobs import discover_jobs


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert set(discover_jobs()) <= set(help_tokens)


def test_job_accepts_options_and_saves_result(spark, tiny_dir, output_dir):
    main(["recent_runs", tiny_dir, "--count", "1", "--save", output_dir])
    assert {row.run_rank for row in spark.read.parquet(output_dir).collect()} == {1}


def test_validation_error_exits_with_message(spark, tiny_dir):
    with pytest.raises(SystemExit, match="customer_gold: .*'a-b'"):
        main(["customer_gold", tiny_dir, "--schema", "a-b"])
