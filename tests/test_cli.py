"""The command line runs a job by name and writes its result."""

from __future__ import annotations

import pytest

from geoledger.cli import main


def test_main_writes_the_result(spark, sf0001, scratch):
    assert main(["hole_types", sf0001, f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() > 0
    with pytest.raises(SystemExit):
        main(["no_such_job", sf0001, f"{scratch}/other"])
