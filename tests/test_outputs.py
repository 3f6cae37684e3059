"""Test that report and staging writes overwrite previous output but never unrelated files."""

import pytest

from tests.helpers import assert_rows_equal
from tillwise.jobs.publish import publish_reports
from tillwise.sources.csv_files import write_csv


def as_report(rows, path):
    return publish_reports(
        rows.sparkSession, str(path.parent), {path.name: lambda: rows}
    )[path.name]


def as_csv(rows, path):
    write_csv(rows, str(path))
    return rows.sparkSession.read.csv(str(path), rows.schema, header=True)


@pytest.mark.parametrize("write", [as_report, as_csv])
def test_overwrites_complete_and_partial_output(spark, tmp_path, write):
    write(spark.range(5), tmp_path / "out")
    (tmp_path / "out" / "_temporary").mkdir()
    assert_rows_equal(write(spark.range(7, 8), tmp_path / "out"), [(7,)])


@pytest.mark.parametrize("write", [as_report, as_csv])
@pytest.mark.parametrize("name", ["out", "out/notes.txt", "out/older/part-00000-a.csv"])
def test_refuses_to_overwrite_unrelated_files(spark, tmp_path, write, name):
    file = tmp_path / name
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text("keep")
    with pytest.raises(FileExistsError, match="Not replacing"):
        write(spark.range(1), tmp_path / "out")
    assert file.read_text() == "keep"
