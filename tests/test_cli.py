"""Tests for the command-line interface."""

import pytest

from earmark.cli import main
from tests.support import call


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (["show", "summary"], "there is no table"),
        (["ingest", "a.csv", "--endpoint", "https://model.invalid"], "needs --model"),
    ],
)
def test_invalid_arguments_exit_with_error(
    spark, tmp_path, capsys, arguments, complaint
):
    with pytest.raises(SystemExit):
        main([*arguments, "--table", str(tmp_path)])
    assert complaint in capsys.readouterr().err
