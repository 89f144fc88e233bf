"""Test the command-line interface for corpus jobs."""

from breachbook import cli
from breachbook.llm.token_files import read_token_files
from tests.llm.corpus import tokenizer_path
from tests.samples import read_table_rows


def test_writes_token_files_with_specified_tokenizer(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "get_session", lambda *_: spark)
    arguments = [
        small_dir,
        str(tmp_path),
        "--tokenizer",
        tokenizer_path("byte_bpe_50k"),
    ]
    assert cli.main(["export_token_ids", *arguments], packages=["llm"]) == 0
    assert read_token_files(spark, str(tmp_path)).count() == len(
        read_table_rows(small_dir, "documents")
    )
