"""CSV files whose headers differ or are missing, and quoted fields. All
file contents are made up for the tests."""

import csv
import glob

import pytest
from conftest import ODD, SF

from tabfit.plans import passengers
from tabfit.sources import files
from tabfit.sources.files import read_csv, read_ragged_csv, write_csv


def _write(folder, **files):
    folder.mkdir(parents=True)
    for name, text in files.items():
        (folder / f"{name}.csv").write_text(text)


def test_fields_bind_by_the_header_of_their_own_file(spark, tmp_path):
    _write(tmp_path / "a", part1="Region,Channel\r\n1,2\r\n")
    _write(tmp_path / "b", part1="Channel,Region\r\n3,4\r\n")
    rows = read_csv(spark, f"{tmp_path}/*", schema="channel int, region int").collect()
    assert sorted(map(tuple, rows)) == [(2, 1), (3, 4)]


def test_part_files_without_header_lose_no_line(spark, tmp_path):
    _write(tmp_path / "a", part1="x,y\n1,2\n", part2="3,4\n5,6\n", part3="y,x\n8,7\n")
    rows = read_csv(spark, f"{tmp_path}/*", schema="x int, y int, z string").collect()
    assert sorted(map(tuple, rows)) == [(1, 2, None), (3, 4, None), (5, 6, None), (7, 8, None)]


def test_a_leading_field_is_detected_per_file(spark, tmp_path):
    _write(tmp_path / "a", part1="x,y\n10,1,2\n", part2="11,3,4\n")
    _write(tmp_path / "b", part1="y,x\n6,5\n")
    rows = read_ragged_csv(spark, f"{tmp_path}/*").select("row_no", "x", "y").collect()
    assert sorted(map(tuple, rows), key=lambda r: r[1]) == [(10, 1, 2), (11, 3, 4), (None, 5, 6)]


def test_no_lines_give_no_rows(spark, tmp_path):
    _write(tmp_path / "a", part1="")
    assert read_csv(spark, f"{tmp_path}/*", schema="x int").count() == 0
    assert read_ragged_csv(spark, f"{tmp_path}/*").count() == 0


def test_headers_with_more_columns_lose_and_invent_no_row(spark, tmp_path):
    _write(tmp_path / "a", part1="x,y\n1,2\n", part2="x,y,z\n3,4,5\n", part3="z,extra,x\n6,7,8\n")
    rows = read_csv(spark, f"{tmp_path}/*", schema="x int, y int, z int").collect()
    assert sorted(map(tuple, rows)) == [(1, 2, None), (3, 4, 5), (8, None, 6)]


def test_only_the_first_lines_of_a_file_are_read_for_its_header(spark, tmp_path):
    _write(tmp_path / "a", part1='"first, name",y\n' + "1,2\n" * 200_000)
    ((_, _, first, width),) = files._file_starts(spark, f"{tmp_path}/*")
    assert (first, width) == (["first, name", "y"], 2)


ODD_TEXTS = ["a", None, "", " lead", "trail ", 'q"x"', '"', '""', "\\", '\\"', "a\\,b", "l\nm", "c\rd", "e\r\nf", "#x", ",", "null",
             "\ta", "é", "NaN", "\r", "\n", " ", "x\\", "a\x00b", "\u2028", "Name,x\n1,2"]


def test_every_text_survives_writing_and_reading(spark, tmp_path):
    rows = [(i, t, t, float(i) / 3) for i, t in enumerate(ODD_TEXTS)] + [(None, None, None, None)]
    schema = "i int, `first name` string, w string, d double"
    write_csv(spark.createDataFrame(rows, schema).repartition(3), f"{tmp_path}/out", rows_per_file=5)
    written = glob.glob(f"{tmp_path}/out/*.csv")
    assert len(written) >= len(rows) / 5
    for name in written:
        with open(name, encoding="utf-8", newline="") as file:
            assert next(csv.reader(file)) == ["i", "first name", "w", "d"]
    back = read_csv(spark, f"{tmp_path}/out", schema=schema, multiline=True).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)
    reordered = read_csv(spark, f"{tmp_path}/out", schema="d double, i int", multiline=True)
    assert sorted(map(tuple, reordered.collect()), key=repr) == sorted(((d, i) for i, _, _, d in rows), key=repr)


def test_files_too_large_for_one_task_are_refused(spark, tmp_path):
    _write(tmp_path / "a", part1='x,y\n1,"2\n3"\n')
    with pytest.raises(ValueError, match="bytes"):
        read_csv(spark, f"{tmp_path}/*", schema="x int, y string", multiline=True, max_file_bytes=5)
    with pytest.raises(ValueError, match="two columns"):
        write_csv(spark.range(1), f"{tmp_path}/one")


@pytest.mark.parametrize("base", [SF, ODD])
def test_passengers_come_back_unchanged(spark, base):
    stored = spark.read.parquet(f"{base}/passengers.parquet")
    loaded = passengers.passenger_csv_exchange(spark, base)
    assert loaded.schema.simpleString() == stored.schema.simpleString()
    assert sorted(map(repr, loaded.collect())) == sorted(map(repr, stored.collect()))
