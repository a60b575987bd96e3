import pytest

from tastemesh.llm import cli
from tests.helpers import rows
from tests.llm.corpus import documents, text


def command(spark, *args):
    cli.run(spark, cli.build_parser().parse_args([str(arg) for arg in args]))


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.build_parser().parse_args([name, "--help"])
    assert "Parquet" in capsys.readouterr().out


def test_commands_can_be_chained_and_do_not_overwrite_existing_output(spark, tmp_path):
    # The email address is fictional.
    documents(spark, [text(1), "write to kim@example.org"]).write.parquet(
        f"{tmp_path}/raw"
    )
    command(spark, "mask-personal-data", tmp_path / "raw", tmp_path / "masked")
    command(spark, "encode", tmp_path / "masked", tmp_path / "ids")
    command(spark, "decode", tmp_path / "ids", tmp_path / "texts")
    actual = sorted(rows(spark.read.parquet(f"{tmp_path}/texts"), "doc_id", "text"))
    assert actual == [(0, text(1)), (1, "write to [EMAIL]")]
    with pytest.raises(FileExistsError):
        command(
            spark, "fingerprint", tmp_path / "raw", tmp_path / "texts", "--scale", 2
        )
