"""Counts changed by later deliveries: archives made up for the test, and a slow version over stored ones."""

import datetime as dt
import io
import re
import zipfile
from collections import defaultdict

import pytest

from loopcount.functions.columns import EXPECTED_HEADER
from loopcount.plans import sources
from loopcount.sources import redeliveries
from loopcount.sources.tables import read_table
from tests.test_archives import day_file, zipped

MONTHS = "january february march april may june july august september october november december".split()


def has_period(name):
    low = name.lower()
    return any(m in low for m in MONTHS) and re.search(r"\d{4}", low) or re.search(r"_\d{4}", low)


def whole(text):
    return int(text) if re.fullmatch(r"\s*[+-]?\d+\s*", text or "") else None


def is_day(text):
    try:
        return bool(re.fullmatch(r"\d{4}-\d{2}-\d{2}", text)) and dt.date.fromisoformat(text)
    except ValueError:
        return None


def files_in(content):
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return
    for name in archive.namelist():
        if name.lower().endswith(".zip"):
            yield from files_in(archive.read(name))
        elif not name.endswith("/"):
            yield name.rsplit("/", 1)[-1].lower(), archive.read(name)


def slow_changes(rows):
    """The same result from plain loops."""
    deliveries = defaultdict(lambda: defaultdict(set))
    for row in rows:
        for name, data in files_in(row.content) if has_period(row.zip_name) else ():
            day = re.match(r"vsdata_(\d{4})(\d\d)(\d\d)\.csv", name)
            head, *lines = data.decode("utf-8").splitlines() or [""]
            if day and is_day("-".join(day.groups())) and head.lstrip("\ufeff").split(",") == EXPECTED_HEADER:
                deliveries[name][row.modified_at, row.zip_name].update(lines)
    changes = set()
    for name, by_zip in deliveries.items():
        if len(by_zip) < 2:
            continue
        totals = []
        for delivery in (min(by_zip), max(by_zip)):
            found = defaultdict(int)
            for line in by_zip[delivery]:
                site, day, detector, *slots = (line.split(",") + [""] * 99)[:99]
                if whole(site) is not None and whole(detector) is not None and is_day(day):
                    found[name, whole(site), is_day(day), whole(detector)] += sum(whole(s) or 0 for s in slots)
            totals.append(found)
        old, new = totals
        changes |= {(*key, old.get(key), new.get(key)) for key in old.keys() | new.keys()
                    if old.get(key) != new.get(key)}
    return changes


def test_changes_between_made_up_deliveries(spark):
    more = day_file("2025-01-01", 1, 5, 6) + b"7,2025-01-01,9,many" + b",2" * 99 + b"\nx,2025-01-01,1,4\n"
    files = [
        ("counts_202501.zip", 3, zipped({"VSDATA_20250101.csv": day_file("2025-01-01", 0)})),
        ("counts_2025.zip", 1, zipped({"m_202501.zip": zipped({
            "in/VSDATA_20250101.csv": day_file("2025-01-01", 1, 2, end="\r\n") + day_file("2025-01-01", 1),
            "in/VSDATA_20250102.csv": day_file("2025-01-02", 3)})})),
        ("counts_202501_b.zip", 3, zipped({"vsdata_20250101.CSV": more, "VSDATA_20250102.csv": b"a,b\n"})),
        ("late.zip", 4, zipped({"VSDATA_20250101.csv": day_file("2025-01-01", 8)})),
        ("cut_202501.zip", 5, b"cut off"),
    ]
    table = spark.createDataFrame([(n, dt.datetime(2025, 5, d), c) for n, d, c in files],
                                  "zip_name string, modified_at timestamp, content binary")
    day, name = dt.date(2025, 1, 1), "vsdata_20250101.csv"
    found = redeliveries.delivery_changes(table)
    assert found.columns == [*redeliveries.KEYS, "old_total", "new_total"]
    assert sorted(map(tuple, found.collect()), key=str) == [
        (name, 7, day, 2, 192, 480), (name, 7, day, 3, None, 576), (name, 7, day, 9, None, 190)]
    assert redeliveries.delivery_changes(table.where("false")).count() == 0


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_changes_equal_the_slow_version(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found = [tuple(r) for r in sources.delivery_changes(spark, data_dir).collect()]
    want = slow_changes(read_table(spark, data_dir, "archive_files").collect())
    assert len(found) == len(set(found)) and set(found) == want and want
