"""Tests for the corpus query CLI."""

import pytest

from farehouse.llm.__main__ import main


def test_query_writes_output(spark, sample_dir, tmp_path):
    main(["training_conversations", f"--data={sample_dir}", f"--out={tmp_path}/out"])
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert output_df.count() == output_df.where("round_trips").count() > 0


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "near_duplicate_components" in capsys.readouterr().out
