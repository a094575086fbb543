"""Delivered CSV files: binding by header name, gzip, blanks, malformed values, missing columns."""

from __future__ import annotations

import gzip
import os
import tempfile
from urllib.parse import unquote

import pytest

from heatwatch.operators.schema import REQUIRED_RAW_COLUMNS
from heatwatch.sources import files
from heatwatch.sources.workspace import scratch_folder

# Made-up delivery lines for the test: other measures sit between the required columns.
HEADER = "NUM_POSTE;NOM_USUEL;LAT;LON;ALTI;AAAAMMJJHH;RR1;QRR1;T;QT;TN;QTN;TX;QTX"
LINES_A = [
    "13000001;ALPHA;43.400000;5.200000;9;2024080114;0.0;1;36.5;1;35.1;1;36.9;1",
    "33000001;BRAVO;44.800000;-0.700000;47;1970010100;0.2;1;-3.2;1;-3.5;1;-2.9;1",
    "01000001;CÔTE;46.000000;5.300000;250;2024033102;;;8.0;2;7.5;9;8.4;0",
    "69000001;DELTA;45.700000;4.900000;200;2024080110;0.0;1;;;20.0;1;21.0;1",
]
LINES_B = [
    "69000001;DELTA;45.700000;4.900000;200;2024080111;0.0;1;36.0;1;;;36.2;1",
    "69000001;DELTA;45.700000;4.900000;200;2024080112;0.0;1;36.0;1;35.0;1;;",
    "69000001;DELTA;45.700000;4.900000;200;2024080113;0.0;1;abc;1;35.0;1;36.0;1",
    "69000001;DELTA;45.700000;4.900000;200;bad;0.0;1;37.0;1;36.0;1;37.5;1",
    "97100001;ECHO;16.200000;-61.500000;11;2024022923;0.0;1;25.0;1;24.6;1;25.3;1",
]


def write_gz(folder, name, header, lines):
    with gzip.open(os.path.join(folder, name), "wt", encoding="utf-8") as f:
        f.write("\n".join([header, *lines]) + "\n")


@pytest.fixture(scope="module")
def delivered():
    folder = tempfile.mkdtemp(prefix="csv-")
    write_gz(folder, "H_a.csv.gz", HEADER, LINES_A)
    write_gz(folder, "H_b.csv.gz", HEADER, LINES_B)
    return folder


def test_ingest_keeps_six_lines(spark, delivered):
    rows = {r["station_id"] + "|" + str(r["hour"]): r for r in files.ingest_csv(spark, delivered + "/*.csv.gz").collect()}
    assert len(rows) == 6
    alpha = rows["13000001|14"]
    assert (alpha["t_c"], alpha["tn_c"], alpha["tx_c"], alpha["LAT"]) == (36.5, 35.1, 36.9, "43.400000")
    assert rows["01000001|2"]["departement"] == "01"
    assert rows["69000001|13"]["t_c"] is None
    assert rows["69000001|None"]["timestamp"] is None
    assert rows["97100001|23"]["departement"] == "97" and rows["97100001|23"]["day"] == 29


def test_declared_schema_selects_by_name(spark, delivered):
    raw = files.with_declared_schema(files.read_delivered_csv(spark, delivered + "/*.csv.gz"))
    assert raw.columns == ["NUM_POSTE", "NOM_USUEL", "LAT", "LON", "ALTI", "AAAAMMJJHH", "T", "TN", "TX"]
    assert raw.count() == 9
    assert raw.where("NUM_POSTE = '13000001'").first()["T"] == "36.5"


@pytest.mark.parametrize("column", REQUIRED_RAW_COLUMNS)
def test_a_file_without_a_required_column_fails_the_job_beside_good_files(spark, column):
    folder = tempfile.mkdtemp(prefix="csv-")
    write_gz(folder, "H_a.csv.gz", HEADER, LINES_A)
    names = ["OTHER" if name == column else name for name in HEADER.split(";")]
    write_gz(folder, "H_c.csv.gz", ";".join(names), LINES_B)
    with pytest.raises(ValueError, match=f"columns: {column} .*H_c"):
        files.ingest_csv(spark, folder + "/*.csv.gz")


def test_an_empty_file_fails_the_job(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    write_gz(folder, "H_a.csv.gz", HEADER, LINES_A)
    gzip.open(os.path.join(folder, "H_b.csv.gz"), "wt").close()
    with pytest.raises(ValueError, match="H_b"):
        files.ingest_csv(spark, folder)


def test_headers_are_read_once_per_file(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    for i in range(5):
        write_gz(folder, f"H {i}.csv.gz", HEADER + ";X" * (i % 2), [LINES_A[0] + ";NUM_POSTE AAAAMMJJHH"] * 30_000)
    found = [(h.value, len(h.files)) for h in files.delivered_headers(spark, [f"{folder}/H {i}.csv.gz" for i in range(5)]).collect()]
    assert found == [(HEADER, 3), (HEADER + ";X", 2)]
    assert files.read_delivered_csv(spark, folder).count() == 150_000


def test_headers_are_read_without_a_pass_over_the_files(spark):
    """Made-up files: blank lines first, a byte-order mark, other line ends, no line, no byte, and signs that a URL escapes."""
    folder = tempfile.mkdtemp(prefix="csv-")
    plain = {"a b+c%20é.csv": b"A;B\n1;2\n", "bom.csv": b"\xef\xbb\xbfA;B\n", "cr.csv": b"\n \r\nA;B\r\n1;2\r\n", "blank.csv": b"\n \n", "none.csv": b"", "none.csv.gz": b""}
    for name, content in plain.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(content)
    write_gz(folder, "other.csv.gz", "B;A", ["2;1"])
    write_gz(folder, "same.csv.gz", "A;B", ["1;2"])
    spark.sparkContext.setJobGroup("headers", "headers")
    try:
        found = {h.value: sorted(os.path.basename(unquote(f)) for f in h.files) for h in files.delivered_headers(spark, folder).collect()}
        assert list(spark.sparkContext.statusTracker().getJobIdsForGroup("headers")) == []
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert found == {None: ["blank.csv"], "A;B": ["a b+c%20é.csv", "bom.csv", "cr.csv", "same.csv.gz"], "B;A": ["other.csv.gz"]}


def test_each_file_is_bound_by_its_own_header(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    write_gz(folder, "H_a.csv.gz", HEADER, LINES_A[:1])
    swapped = HEADER.replace("T;QT;TN;QTN", "TN;QTN;T;QT")
    write_gz(folder, "H_b.csv.gz", swapped + ";EXTRA", ["13000001;ALPHA;43.4;5.2;9;2024080115;0.0;1;20.0;1;30.0;1;31.0;1;x"])
    found = {r["hour"]: (r["t_c"], r["tn_c"], r["tx_c"]) for r in files.ingest_csv(spark, folder + "/*.csv.gz").collect()}
    assert found == {14: (36.5, 35.1, 36.9), 15: (30.0, 20.0, 31.0)}


def test_copies_of_stored_readings_equal_ingested_ones(spark):
    """Malformed and missing values and repeated lines included."""
    folder = tempfile.mkdtemp(prefix="csv-")
    write_gz(folder, "H_a.csv.gz", HEADER, LINES_A + LINES_A[:1] + ["", LINES_B[2], LINES_B[3], ";" * 8 + "NaN;;1;;1;"])
    write_gz(folder, "H_b.csv.gz", HEADER, [])
    want = sorted(map(str, files.ingest_csv(spark, folder).collect()))
    stored = files.store_readings(files.ingest_csv(spark, folder))
    for convert, count in ((files.convert_to_parquet, 4), (files.convert_to_avro, 8), (files.convert_to_avro, 1)):
        copy = convert(spark, folder, scratch_folder(spark, "copy"), count, stored)
        assert sorted(map(str, copy.collect())) == want and len(want) == 7
        assert len(copy.inputFiles()) <= count
