"""Tests for the text jobs' command-line interface."""

from roadtally.llm.__main__ import main
from tests.llm.texts import read_stored_rows


def test_writes_output_and_refuses_to_overwrite(spark, sample_dir, tmp_path, capsys):
    arguments = ["document_licenses", sample_dir, str(tmp_path / "licenses.parquet")]
    assert [main(arguments, spark), main(arguments, spark)] == [0, 2]
    assert "exists already" in capsys.readouterr().err
    assert len(read_stored_rows(tmp_path, "licenses")) == len(
        read_stored_rows(sample_dir, "documents")
    )


def test_reports_missing_input_table(spark, tmp_path, capsys):
    assert main(["page_texts", str(tmp_path), str(tmp_path / "texts")], spark) == 2
    assert "pages.parquet does not exist" in capsys.readouterr().err
