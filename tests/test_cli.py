"""The command-line entry point."""

from __future__ import annotations

import pytest

from crashlens.__main__ import main


def test_report_command_runs(spark, data_root, capsys):
    main(["report", "accidents_by_borough", "--data", f"{data_root}/sf0.001", "--show", "5"])
    out = capsys.readouterr().out
    assert "borough" in out and "accidents" in out


def test_unknown_report_is_rejected():
    with pytest.raises(SystemExit):
        main(["report", "no_such_report", "--data", "/nowhere"])
