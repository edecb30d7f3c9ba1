"""Loading real CSV files from a folder. All files here are made up for the test."""

from __future__ import annotations

import pytest

from petstar.plans.folder_job import run_folder_job
from petstar.schemas import CSV_COLUMNS
from petstar.session import new_run_folder
from petstar.sources.csv_folder import folder_files, read_csv_folder
from petstar.sources.csv_records import load_csv_records

HEADER = ",".join(CSV_COLUMNS)


def _sale(number: int, name: str, date: str = "", total: str = "") -> str:
    fields = {"id": str(number), "customer_first_name": name, "sale_date": date, "sale_total_price": total}
    return ",".join(fields.get(c, "") for c in CSV_COLUMNS)


def _write(folder, files: dict[str, list[str]], end: str = "\n") -> str:
    for name, records in files.items():
        (folder / name).write_bytes("".join(r + end for r in records).encode())
    return str(folder)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("block_bytes", ["64", "128m"])
def test_records_are_found_in_blocks_of_any_size(spark, tmp_path, end, block_bytes):
    long = '"' + "a, ""b""\n\n".replace('"', '""') * 40 + '"'
    files = {
        "plain.csv": [HEADER, _sale(1, "Ann"), _sale(2, '""')],
        "web orders (3)+%20é.csv": [HEADER, *(_sale(n, long if n % 3 else "Bo") for n in range(30))],
        "short.csv": [HEADER, _sale(1, "Ann"), "2,Bob"],
        "blank line.csv": [HEADER, "", _sale(1, "Ann")],
        "open quote.csv": [HEADER, _sale(1, "Ann"), _sale(2, '"Bob'), _sale(3, "Cy")],
        "open at the end.csv": [HEADER, _sale(1, "Ann")[:-1] + ',"'],
        "header only.csv": [HEADER],
        "empty.csv": [],
    }
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    try:
        records = read_csv_folder(spark, _write(tmp_path, files, end))
        load = load_csv_records(records)
        found = {(r.file_name, r.record_no): r.record for r in records.collect()}
        bad = {r.file_name: (r.bad_record_no, r.bad_column) for r in load.rejected.collect()}
        rows = {(r.source_file, r.id, r.customer_first_name) for r in load.rows.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    whole = {name: records for name, records in files.items() if not name.startswith("open quote")}
    assert {k: v for k, v in found.items() if k[0] in whole} == {(name, n): r for name, records in whole.items() for n, r in enumerate(records)}
    assert bad == {
        "short.csv": (2, CSV_COLUMNS[2]),
        "blank line.csv": (1, CSV_COLUMNS[1]),
        "open quote.csv": (2, "customer_first_name"),
        "open at the end.csv": (1, CSV_COLUMNS[-1]),
    }
    text = long[1:-1].replace('""', '"')
    assert rows == {("plain.csv", 1, "Ann"), ("plain.csv", 2, "")} | {("web orders (3)+%20é.csv", n, text if n % 3 else "Bo") for n in range(30)}


def test_no_file_is_skipped_for_its_name(spark, tmp_path):
    names = ["a.csv", "_b +%20.csv", ".c.csv", "_d=e.csv", "_metadata.csv"]
    folder = _write(tmp_path, {name: [HEADER, _sale(1, name)] for name in names} | {"_empty.csv": []})
    rows = load_csv_records(read_csv_folder(spark, folder)).rows.collect()
    assert sorted((r.source_file, r.customer_first_name) for r in rows) == sorted(zip(names, names))
    assert sorted(r.file_name for r in folder_files(spark, folder).collect()) == sorted([*names, "_empty.csv"])


def test_job_reports_every_file_and_can_run_again(spark, tmp_path):
    files = {
        "a b.csv": [HEADER, _sale(1, "Ann", "2023-01-31", "10.10"), _sale(1, "Ann", "1/31/2023", "0.20"), _sale(2, "Bo")],
        "refused.csv": [HEADER, _sale(1, "Ann", "31/31/2023")],
        "empty.csv": [],
    }
    folder, output = _write(tmp_path, files), new_run_folder(spark, "folder-job-test")
    for _ in range(2):
        store = run_folder_job(spark, folder, output)
        lines = {tuple(r) for r in store.read("delivered_files").collect()}
        assert lines == {("a b.csv", True, 3, 2, 10.3), ("refused.csv", False, 0, 0, None), ("empty.csv", True, 0, 0, None)}
        counts = {r.table_name: r.row_count for r in store.read("run_summary").collect()}
        assert (counts["staging_sales"], counts["fact_sales"], counts["dim_customer"], counts["report_time_sales"]) == (3, 2, 2, 1)


def test_an_open_quote_takes_no_more_than_its_line(spark, tmp_path):
    files = {"long.csv": [HEADER, _sale(1, "Ann"), _sale(2, '"Bob'), *(_sale(n, "Cy") for n in range(3, 20000))], "fine.csv": [HEADER, _sale(1, "Di")]}
    records = read_csv_folder(spark, _write(tmp_path, files))
    found = {r.record_no: r.record for r in records.where("file_name = 'long.csv'").collect()}
    assert found == dict(enumerate(files["long.csv"][:3]))
    load = load_csv_records(records)
    assert [(r.file_name, r.bad_record_no) for r in load.rejected.collect()] == [("long.csv", 2)]
    assert [r.source_file for r in load.rows.collect()] == ["fine.csv"]
