"""CSV deliveries are numbered in file order, however the file is split for reading."""

from __future__ import annotations

import csv

import pytest

from riskloom.sources.csv_delivery import FIELDS, read_csv_delivery

# Made-up values that are hard to carry in a CSV file.
ODD = ["plain", " outer space ", 'a "quoted" word', "a, b", "two\nlines", "\n\n", "back\\slash", 'ends in "', "tab\t",
       "Zoë Ångström", "carriage\r\nreturn", "4.0", '"', '"\n"', "\\", "'"]


def delivered(n: int) -> list[list]:
    return [[ODD[(i * 7 + k) % len(ODD)] if (i + k) % 3 else ("NA", "")[k % 2] for k in range(len(FIELDS))] for i in range(n)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("split_bytes", [300, 4000, 10 ** 8])
def test_positions_and_text_survive_any_split(spark, tmp_path, split_bytes, line_end):
    rows = delivered(120)
    for name, part in (("a.csv", rows[:90]), ("b.csv", rows[90:])):
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as f:
            out = csv.writer(f, lineterminator=line_end)
            out.writerow(["", *FIELDS])
            out.writerows([9999 - i, *r] for i, r in enumerate(part))
            f.write(line_end)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        got = read_csv_delivery(spark, str(tmp_path)).orderBy("file_position").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r.file_position for r in got] == list(range(len(rows)))
    assert [list(r)[1:] for r in got] == [[None if v in ("", "NA") else v for v in r] for r in rows]


def test_a_delivery_without_records(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("," + ",".join(FIELDS) + "\n")
    assert read_csv_delivery(spark, str(tmp_path)).count() == 0
