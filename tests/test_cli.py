"""The command-line runner resolves jobs by dotted path."""

from __future__ import annotations

import pytest

from tidewater.__main__ import main, resolve, run
from tidewater.plans import readings


def test_resolve_names_a_job():
    assert resolve("plans.readings.count_readings") is readings.count_readings
    with pytest.raises(ValueError):
        resolve("count_readings")


def test_run_and_print(spark, tiny, capsys):
    assert run("plans.readings.count_readings", tiny, spark).first()["row_count"] > 0
    main(["plans.readings.count_readings", tiny, "--rows", "1"])
    assert "row_count" in capsys.readouterr().out
