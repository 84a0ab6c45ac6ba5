"""The command line runs a batch job and a stream over a table folder."""

from __future__ import annotations

import os
import tempfile
from blotter.__main__ import main
from blotter.plans import reports
from conftest import rows_of_spark


def test_list_and_run(spark, sf0001, capsys):
    main(["list"])
    assert "cell_sex_map" in capsys.readouterr().out.split()
    out = tempfile.mkdtemp(prefix="cli-")
    main(["run", "yearly_by_victim_sex", sf0001, out])
    back = spark.read.csv(os.path.join(out, "yearly_by_victim_sex"), header=True,
                          schema=reports.series_schema("VIC_SEX"))
    assert rows_of_spark(back) == rows_of_spark(reports.yearly_by_victim_sex(spark, sf0001))
