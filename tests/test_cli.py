"""The command line writes a report's rows."""

from __future__ import annotations

from coldchain.__main__ import main, report_names


def test_report_names_cover_the_reports():
    names = report_names()
    assert "monthly_kpis" in names and "alarm_analysis" in names and "failure_prediction" in names


def test_report_command_writes_rows(spark, data_dir, tmp_path, capsys):
    out = tmp_path / "kpis"
    assert main(["report", "monthly_kpis", "--folder", f"{data_dir}/sf0.001", "--out", str(out)]) == 0
    assert "monthly_kpis: wrote" in capsys.readouterr().out
    assert spark.read.parquet(str(out)).count() > 0
