"""The command-line runner knows every report and job and writes a result where asked."""

import tempfile

from shoplens.__main__ import main


def test_list_option(capsys):
    assert main(["--list"]) == 0
    assert "funnel_rates" in capsys.readouterr().out
