"""Delivery parsing, the restartable merge and the ingestion stream."""

import datetime
import decimal
import os

import pyarrow as pa
import pyarrow.parquet as pq

from equilens.jobs import deliveries
from equilens.plans import deliveries_sql
from equilens.plans.deliveries import as_delivered, within_years
from equilens.schemas import POSTING_LINES, POSTING_NAMES
from equilens.sources.delivery_lines import parse_delivery_lines, read_delivery_csv
from equilens.sources.publish import current_version_path
from equilens.streaming.delivery_stream import read_stream_quarantine, run_delivery_stream
from tests.compare import assert_same, duck_connection, spark_rows

GOOD_FIELDS = {
    "report_year": "2015", "country_sender": "Made-up Republic", "main_assignment": "1",
    "title": "3", "gender": "0", "receiver_country": "Invented Kingdom",
    "country_code_sender": "12", "alpha3_code_sender": "MUR", "cow_code_sender": "300",
    "sender_region": "2", "gme_code_sender": "0", "female_parliament_share": "31.01",
    "feminist_foreign_policy_sender": "0", "country_code_receiver": "40",
    "alpha3_code_receiver": "INK", "cow_code_receiver": "400", "receiver_region": "1",
    "gme_receiver": "0", "feminist_foreign_policy_receiver": "1",
}


def _lines(spark, variants):
    received = datetime.datetime(2022, 11, 2, 9, 0, tzinfo=datetime.timezone.utc)
    rows = []
    for i, change in enumerate(variants):
        fields = {**GOOD_FIELDS, **change}
        rows.append((i, "made-up/file.csv", received, *[fields[n] for n in POSTING_NAMES]))
    return spark.createDataFrame(rows, POSTING_LINES)


def test_parse_accepts_the_delivered_forms_and_names_failures(spark):
    # Made-up delivery lines, each with one odd field.
    variants = [
        {},
        {"report_year": "01/01/2016", "female_parliament_share": "12.5%", "sender_region": " 3.0"},
        {"report_year": "2017-01-01", "gender": "NA", "title": "N/A"},
        {"report_year": "15", "sender_region": "x"},
        {"female_parliament_share": "1000", "alpha3_code_sender": "TOOLONG"},
        {"main_assignment": "99999", "gme_receiver": ""},
        {"report_year": "2018.0", "title": "+4", "receiver_region": "-1"},
    ]
    got = {r["line_id"]: r for r in parse_delivery_lines(_lines(spark, variants)).collect()}
    assert got[0]["failed_columns"] == []
    assert got[0]["report_year"] == datetime.date(2015, 1, 1)
    assert got[0]["female_parliament_share"] == decimal.Decimal("31.01")
    assert got[1]["failed_columns"] == []
    assert got[1]["report_year"] == datetime.date(2016, 1, 1)
    assert got[1]["female_parliament_share"] == decimal.Decimal("12.50")
    assert got[1]["sender_region"] == 3
    assert got[2]["failed_columns"] == []
    assert got[2]["gender"] is None and got[2]["title"] is None
    assert got[3]["failed_columns"] == ["report_year", "sender_region"]
    assert got[3]["report_year"] is None and got[3]["sender_region"] is None
    assert got[4]["failed_columns"] == ["alpha3_code_sender", "female_parliament_share"]
    assert got[5]["failed_columns"] == ["main_assignment"]
    assert got[5]["gme_receiver"] is None
    assert got[6]["failed_columns"] == []
    assert (got[6]["title"], got[6]["receiver_region"]) == (4, -1)


def test_merge_twice_changes_nothing_and_logs_files(spark, odd, tmp_path):
    root = str(tmp_path / "store")
    first = spark_rows(deliveries.merge_posting_lines(spark, odd, root))
    second = deliveries.merge_posting_lines(spark, odd, root)
    assert spark_rows(second) == first
    assert_same(second, duck_connection(odd), deliveries_sql.MERGE_POSTING_LINES)
    logs = [d for d, _, files in os.walk(root) if d.endswith("_loads") or "_loads" in d]
    assert logs


def test_stream_resumes_and_counts_late_files_once(spark, sf0001, tmp_path):
    table = pq.read_table(f"{sf0001}/posting_lines.parquet")
    half = table.num_rows // 2
    source = tmp_path / "landing"
    source.mkdir()
    folder = str(tmp_path / "stream")
    pq.write_table(table.slice(0, half), str(source / "part-0.parquet"))
    run_delivery_stream(spark, str(source), folder).count()
    pq.write_table(table.slice(half), str(source / "part-1.parquet"))
    # A later file repeating earlier lines adds nothing.
    pq.write_table(table.slice(0, min(half, 50)), str(source / "part-2.parquet"))
    # One file per micro-batch here, so the resumed run spans several batches.
    resumed = run_delivery_stream(spark, str(source), folder, max_files_per_trigger=1)
    con = duck_connection(sf0001)
    assert_same(resumed, con, deliveries_sql.STREAM_POSTING_LINES)
    again = run_delivery_stream(spark, str(source), folder)
    assert_same(again, con, deliveries_sql.STREAM_POSTING_LINES)
    failing = deliveries.ingest_posting_lines(spark, sf0001, str(tmp_path / "store")) \
        .where("size(failed_columns) > 0").count()
    repeated = parse_delivery_lines(spark.createDataFrame(table.slice(0, min(half, 50)).to_pandas(),
                                                          POSTING_LINES)) \
        .where("size(failed_columns) > 0").count()
    assert read_stream_quarantine(spark, folder).count() == failing + repeated


def test_csv_deliveries_parse_like_table_lines(spark, tmp_path):
    # A made-up CSV delivery: one clean line, one with a bad year, one with blanks.
    header = ",".join(POSTING_NAMES)
    good = ",".join(GOOD_FIELDS[n] for n in POSTING_NAMES)
    bad_year = good.replace("2015", "19x5", 1)
    blanks = ",".join("" if n in ("gender", "title") else GOOD_FIELDS[n] for n in POSTING_NAMES)
    (tmp_path / "delivery.csv").write_text("\n".join([header, good, bad_year, blanks]) + "\n")
    lines = read_delivery_csv(spark, str(tmp_path / "delivery.csv"))
    assert lines.count() == 3
    assert lines.select("line_id").distinct().count() == 3
    parsed = {(r["report_year"], r["gender"], tuple(r["failed_columns"]))
              for r in parse_delivery_lines(lines).collect()}
    assert parsed == {
        (datetime.date(2015, 1, 1), 0, ()),
        (None, 0, ("report_year",)),
        (datetime.date(2015, 1, 1), None, ()),
    }


def test_ingest_of_an_empty_delivery_returns_no_lines(spark, odd, tmp_path):
    tables = tmp_path / "tables"
    tables.mkdir()
    pq.write_table(pq.read_table(f"{odd}/postings.parquet"), str(tables / "postings.parquet"))
    empty = pa.Table.from_pylist([], schema=pq.read_schema(f"{odd}/posting_lines.parquet"))
    pq.write_table(empty, str(tables / "posting_lines.parquet"))
    parsed = deliveries.ingest_posting_lines(spark, str(tables), str(tmp_path / "store"))
    assert parsed.count() == 0
    assert parsed.columns[0] == "line_id" and parsed.columns[-1] == "failed_columns"
