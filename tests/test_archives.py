"""Loading zip archives made up for the tests: nested, repeated, damaged, stopped part-way."""

import datetime as dt
import io
import zipfile

import pytest

from loopcount.functions.columns import EXPECTED_HEADER
from loopcount.plans import sources
from loopcount.sources import archives, ingest
from loopcount.sources.tables import volumes_from_raw
from loopcount.streaming import refresh

HEADER = ",".join(EXPECTED_HEADER)


def day_file(day: str, *counts, header: str = HEADER, end: str = "\n") -> bytes:
    """A daily file of site 7, one detector for each count, which all 96 slots have."""
    lines = [f"7,{day},{i + 1},{','.join([str(c)] * 96)},MAR,96,0,0" for i, c in enumerate(counts)]
    return end.join([header, *lines, ""]).encode()


def zipped(entries: dict[str, bytes]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, data in entries.items():
            archive.writestr(name, data)
    return out.getvalue()


@pytest.fixture(scope="module")
def delivered(spark):
    damaged = zipped({"VSDATA_20250205.csv": day_file("2025-02-05", *range(50))})
    damaged = damaged[:200] + bytes(60) + damaged[260:]
    files = {
        "counts_2025.zip": zipped({
            "VSDATA_202501.zip": zipped({"in/VSDATA_20250101.csv": day_file("2025-01-01", 1, 2, end="\r\n"),
                                         "in/VSDATA_20250102.csv": day_file("2025-01-02", 3),
                                         "in/VSDATA_20250103.csv": day_file("2025-01-03")}),
            "broken.zip": b"no archive"}),
        "counts_202502.zip": zipped({"VSDATA_20250101.csv": day_file("2025-01-01", 9, 9, 9),
                                     "VSDATA_20250201.csv": day_file("2025-02-01", 4, header="﻿" + HEADER),
                                     "VSDATA_20250202.csv": day_file("2025-02-02", 4, header="a,b"),
                                     "VSDATA_20250230.csv": day_file("2025-02-28", 4),
                                     "VSDATA_20250203.csv": day_file("2025-02-03", 5, "many"),
                                     "readme.txt": b"hello"}),
        "counts_202502_more.zip": damaged,
        "counts_202503.zip": zipped({}),
        "counts_202504.zip": b"cut off",
        "notes.zip": zipped({"VSDATA_20250301.csv": day_file("2025-03-01", 4)}),
    }
    rows = [(name, dt.datetime(2025, 5, 1), content) for name, content in files.items()]
    return spark.createDataFrame(rows, "zip_name string, modified_at timestamp, content binary")


LOADED = {"VSDATA_20250101.csv": ("counts_2025.zip", 2), "VSDATA_20250102.csv": ("counts_2025.zip", 1),
          "VSDATA_20250103.csv": ("counts_2025.zip", 0), "VSDATA_20250201.csv": ("counts_202502.zip", 1),
          "VSDATA_20250203.csv": ("counts_202502.zip", 2)}


def state(spark, store):
    manifest = [(r.csv_filename, (r.source_zip, r.row_count)) for r in ingest.stored_manifest(spark, store).collect()]
    assert len(manifest) == len(dict(manifest))
    rows = ingest.stored_volumes(spark, store).select("source_file", "nb_detector", "v00", "v95").collect()
    return dict(manifest), sorted(tuple(r) for r in rows)


def test_listing_shows_damage(delivered):
    listed = {(r.source_zip, r.inner_zip, r.entry_name): r.header for r in archives.list_archives(delivered).collect()}
    assert listed[("counts_202503.zip", None, None)] is None and ("counts_202504.zip", None, None) in listed
    assert ("counts_2025.zip", "broken.zip", None) in listed
    assert listed[("counts_202502_more.zip", None, "VSDATA_20250205.csv")] is None
    assert listed[("counts_2025.zip", "VSDATA_202501.zip", "VSDATA_20250101.csv")] == EXPECTED_HEADER


def test_a_second_load_adds_nothing_and_a_stopped_one_is_made_good(spark, delivered, tmp_path):
    whole, stopped = f"file:{tmp_path}/whole", f"file:{tmp_path}/stopped"
    ingest.load_archives(delivered, whole)
    manifest, rows = state(spark, whole)
    assert manifest == LOADED
    assert [r[1:] for r in rows] == [(1, 1, 1), (2, 2, 2), (1, 3, 3), (1, 4, 4), (1, 5, 5), (2, None, None)]
    ingest.load_archives(delivered, whole)
    assert state(spark, whole) == (manifest, rows)

    # Volumes of a run that ended before it wrote its manifest.
    entries = archives.first_delivery(archives.loadable_entries(archives.list_archives(delivered)))
    ingest.write_volumes(ingest.unpack_volumes(delivered, entries.where("csv_date < '2025-02-01'")), stopped)
    ingest.load_archives(delivered.where("zip_name = 'counts_2025.zip'"), stopped)
    ingest.load_archives(delivered, stopped)
    assert state(spark, stopped) == (manifest, rows)


def test_load_of_no_archives(spark, delivered, tmp_path):
    store = f"file:{tmp_path}/none"
    assert ingest.load_archives(delivered.where("false"), store).count() == 0


def test_tables_are_rebuilt_and_touched_days_refreshed(spark, delivered, tmp_path):
    store = f"file:{tmp_path}/store"
    ingest.load_archives(delivered, store)
    volumes = volumes_from_raw(ingest.stored_volumes(spark, store))
    sources.rebuild_tables(volumes, store)
    daily = {str(r.date): (r.total_volume, r.detector_count) for r in spark.read.parquet(f"{store}/daily").collect()}
    assert len(daily) == 34 and daily["2025-01-01"] == (288, 2)
    assert daily["2025-01-15"] == (360, 0)  # the mean of 288, 288, 384 and 480
    assert spark.read.parquet(f"{store}/health").count() == 4 and spark.read.parquet(f"{store}/sites").count() == 1

    by_day = f"file:{tmp_path}/by_day"
    refresh.refresh_daily_table(volumes.where("date < '2025-02-03'"), volumes, by_day)
    late = volumes.where("date = '2025-01-02'")
    refresh.refresh_daily_table(volumes.unionByName(late), late, by_day)
    totals = {str(r.date): r.total_volume for r in spark.read.parquet(by_day).collect()}
    assert totals == {"2025-01-01": 288, "2025-01-02": 576, "2025-02-01": 384}


def test_archives_of_a_folder(spark, delivered, tmp_path):
    for row in delivered.collect():
        (tmp_path / row.zip_name).write_bytes(row.content)
    listed = archives.list_archives(archives.archive_folder(spark, f"file:{tmp_path}"))
    assert listed.count() == archives.list_archives(delivered).count()
    assert archives.loadable_entries(listed).count() == 6


def test_sources_and_monthly_batches(delivered):
    listing = archives.list_archives(delivered).cache()
    found = {r.source_zip: (r.kind, r.year_month, r.n_inner, r.n_csv, r.header_valid)
             for r in archives.discover_sources(listing).collect()}
    assert found == {"counts_2025.zip": ("yearly", "2025", 2, 3, True),
                     "counts_202502.zip": ("monthly", "2025-02", 0, 5, True),
                     "counts_202502_more.zip": ("monthly", "2025-02", 0, 1, False),
                     "counts_202503.zip": ("empty", "2025-03", 0, 0, None),
                     "counts_202504.zip": ("empty", "2025-04", 0, 0, None)}
    batches = {(r.source_zip, r.inner_zip, r.n_csv) for r in archives.select_months(listing, ["2025-01", "2025"]).collect()}
    assert batches == {("counts_2025.zip", "VSDATA_202501.zip", 3)}
    assert archives.select_months(listing, []).count() == 4


def test_checks_after_a_load(spark, delivered, tmp_path):
    store = f"file:{tmp_path}/store"
    manifest = ingest.load_archives(delivered, store)
    volumes = volumes_from_raw(ingest.stored_volumes(spark, store))
    sites, daily = volumes.select("site_id").distinct(), volumes.select("site_id", "date").distinct()
    checks = {r.check_name: (r.value, r.status)
              for r in ingest.integrity_checks(volumes, manifest.unionByName(manifest.limit(1)), sites, daily).collect()}
    assert checks == {"volumes_rows": (6, "PASS"), "manifest_rows": (6, "PASS"), "sites_rows": (1, "PASS"),
                      "duplicate_csvs": (1, "FAIL"), "readings_rows": (480, "PASS"), "year_span": (0, "FAIL"),
                      "daily_rows": (4, "PASS")}


def test_export_keeps_the_last_days(spark):
    daily = spark.range(300).selectExpr("id AS site_id", "date_add(date'2025-01-01', cast(id AS int)) AS date")
    assert sources.recent_daily(daily).agg({"site_id": "min"}).first()[0] == 299 - 180
    assert sources.recent_daily(daily.where("false")).count() == 0


def test_plain_files_with_a_wrong_header_are_refused(spark, tmp_path):
    (tmp_path / "VSDATA_20250101.csv").write_bytes(day_file("2025-01-01", 1, "many"))
    rows = ingest.read_volumes_csv(spark, f"file:{tmp_path}").collect()
    assert [(r.source_file, r.nb_scats_site, r.v00) for r in rows] == [
        ("VSDATA_20250101.csv", 7, 1), ("VSDATA_20250101.csv", 7, None)]
    swapped = HEADER.replace("V00,V01", "V01,V00")
    (tmp_path / "VSDATA_20250102.csv").write_bytes(day_file("2025-01-02", 1, header=swapped))
    with pytest.raises(Exception, match="header"):
        ingest.read_volumes_csv(spark, f"file:{tmp_path}").collect()


def test_a_yearly_archive_is_dealt_out(delivered):
    zips = archives.single_zips(delivered.where("zip_name = 'counts_2025.zip'"))
    assert sorted(r.inner_zip for r in zips.collect()) == ["VSDATA_202501.zip", "broken.zip"]
