"""Test the corpus reports CLI."""

import pytest
from pyspark.errors import AnalysisException

from tests.helpers import rows
from tracklake.llm.__main__ import QUERIES, main
from tracklake.llm.queries import document_quality


def test_help_lists_all_reports(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert len(QUERIES) == 10
    assert set(QUERIES) <= set(capsys.readouterr().out.split())


def test_writes_report_and_fails_if_output_exists(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "quality")
    args = ["document_quality", "--data", small_dir, "--output", output_path]
    main(args)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(args)
    assert rows(spark.read.parquet(output_path)) == rows(
        document_quality(spark, small_dir)
    )
