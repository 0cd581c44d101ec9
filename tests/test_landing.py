"""Loading a landing folder. All files and their faults are made up for the test."""

import pytest

from kiranalytics.plans.landing import load_landing_folder
from kiranalytics.sources.landing import customer_csv_records

HEADER = "customer_id,customer_name,mobile_number,region"
GOOD = "CUST-1,Asha Rao,9876543210,North"
ORDER = (
    "<order><order_id>ORD-1</order_id><mobile_number>9876543210</mobile_number><order_date_time>2025-12-01T10:00:00"
    "</order_date_time><sku_id>SKU-1</sku_id><sku_count>2</sku_count><total_amount>500</total_amount></order>"
)
FILES = {
    ("customers", 1, "a.csv"): (f"﻿{HEADER}\r\n{GOOD}\r\n , ,,\r\nCUST-2,B,,Nowhere\r\n", ("loaded", None, 2, 1, 3)),
    ("customers", 2, "a.csv"): (f"{HEADER}\n{GOOD}", ("loaded", None, 1, 1, 0)),
    ("customers", 3, "b.csv"): (HEADER.upper() + "\n" + GOOD, ("failed", "missing columns", 0, 0, 0)),
    ("customers", 4, "empty.csv"): ("", ("failed", "missing columns", 0, 0, 0)),
    ("customers", 5, "header only.csv"): (HEADER + "\n", ("failed", "no valid records", 0, 0, 0)),
    ("orders", 6, "a.xml"): (f"<?xml version='1.0'?>\r\n<orders>{ORDER}<order/></orders><!-- end -->", ("loaded", None, 2, 1, 6)),
    ("orders", 7, "b.xml"): (f"<orders>{ORDER}", ("failed", "malformed", 0, 0, 0)),
    ("orders", 8, "c.xml"): (f"<order_list>{ORDER}</order_list>", ("failed", "wrong root", 0, 0, 0)),
    ("orders", 9, "d.xml"): ("<orders> </orders>", ("failed", "no orders", 0, 0, 0)),
    ("orders", 10, "e.xml"): ("", ("failed", "malformed", 0, 0, 0)),
    ("orders", 11, "f.xml"): ("<orders><order><order_id>7</order_id></order></orders>", ("failed", "no valid records", 1, 0, 6)),
}


def test_every_file_is_judged_alone_and_its_records_are_stored(spark, tmp_path):
    for (feed, number, name), (content, _) in FILES.items():
        place = tmp_path / "landing" / f"feed={feed}" / f"file_id={number}"
        place.mkdir(parents=True)
        (place / name).write_bytes(content.encode())
    out = str(tmp_path / "out")
    report = load_landing_folder(spark, str(tmp_path / "landing"), out)
    got = {(r.feed, r.file_id, r.file_name): tuple(r)[3:] for r in report.collect()}
    assert got == {key: want for key, (_, want) in FILES.items()}

    def ids(table, key="file_id"):
        return sorted(r[key] for r in spark.read.parquet(f"{out}/{table}").collect())

    assert ids("customers") == [1, 2] and ids("orders") == [6]
    assert ids("customers", "file_name") == ["a.csv", "a.csv"]
    assert ids("failed_files") == [3, 4, 5, 7, 8, 9, 10, 11]
    assert ids("quarantine") == [1] * 3 + [6] * 6 + [11] * 6


def test_an_empty_folder_gives_an_empty_report(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    assert load_landing_folder(spark, str(tmp_path / "landing"), str(tmp_path / "out")).count() == 0


@pytest.mark.parametrize("delimiter", [",", ";"])
def test_quoted_values_may_hold_anything(delimiter):
    rows = [
        ["region", "mobile_number", "email", "customer_name", "customer_id"], ["East", "1", "x", '"A ""B""\r\n, ; C"', "CUST-1"],
        [""], ["West", "2"], ["South", "3", "y", "D", "CUST-2", "more"],
    ]
    text = "\r\n".join(delimiter.join(row) for row in rows)
    assert [tuple(r.values()) for r in customer_csv_records(text)] == [
        (2, "CUST-1", 'A "B"\r\n, ; C', "1", "East"), (5, None, None, "2", "West"), (6, "CUST-2", "D", "3", "South"),
    ]
