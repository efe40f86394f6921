"""Import of CSV exports without a key, on small files made for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spendlens.sources.exports import import_keyless

HEADER = "channel,region,fresh,milk,grocery,frozen,detergents_paper,delicassen"
LINES = [f"{1 + i % 2},{'' if i % 5 == 0 else 3},{i % 7},2,3,{-i},5," for i in range(300)]


def export(folder, files):
    folder.mkdir()
    for i in range(files):
        part = LINES[i * 300 // files:(i + 1) * 300 // files]
        (folder / f"part-{i:03}.csv").write_text("\n".join([HEADER, *part]) + "\n")
    return str(folder)


@pytest.mark.parametrize("files, split", [(1, None), (7, None), (1, 500), (7, 300)])
def test_rows_keep_their_line_number(spark, tmp_path, files, split):
    path = export(tmp_path / "export", files)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split or before)
    try:
        rows = import_keyless(spark, path, out_dir=str(tmp_path / "keyed")).orderBy("row_id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r["row_id"] for r in rows] == list(range(300))
    assert [",".join("" if v is None else str(v) for v in r[1:]) for r in rows] == LINES


@pytest.mark.parametrize("header", [HEADER.replace(",milk", ""), HEADER + ",extra", HEADER.replace("fresh,milk", "milk,fresh")])
def test_a_wrong_header_stops_the_import(spark, tmp_path, header):
    path = export(tmp_path / "export", 2)
    (tmp_path / "export" / "part-009.csv").write_text(header + "\n" + ",".join("1" * len(header.split(","))) + "\n")
    with pytest.raises(Exception, match="(?i)header|column"):
        import_keyless(spark, path, out_dir=str(tmp_path / "keyed"))


def test_a_wrong_line_stops_the_import(spark, tmp_path):
    path = export(tmp_path / "export", 1)
    (tmp_path / "export" / "part-009.csv").write_text(HEADER + "\n1,2,many,4,5,6,7,8\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        import_keyless(spark, path, out_dir=str(tmp_path / "keyed")).agg(F.count("fresh")).collect()
