"""CSV deliveries: exact texts, a load in file order, and reruns."""

import datetime
import itertools

from equilens.jobs import deliveries
from equilens.schemas import POSTING_LINES, POSTING_NAMES
from equilens.sources.delivery_lines import read_delivery_folder, write_delivery_csv
from tests.compare import spark_rows
from tests.test_deliveries import GOOD_FIELDS

# Texts made up to break careless CSV.
AWKWARD = ['a,b', '"', 'say "x"', '""', "\\", '\\"', 'a\\', "two\nlines", "cr\rlf\r\n", "  outer  ", "\t", "'", "#x", "é中😀", "NULL", ",", '",\n"', None, ""]


def _rows(files):
    """Delivery lines from {file: [changed fields]}."""
    received, ids = datetime.datetime(2023, 1, 1, tzinfo=datetime.timezone.utc), itertools.count()
    return [(next(ids), name, received, *[{**GOOD_FIELDS, **change}[n] for n in POSTING_NAMES])
            for name, changes in files.items() for change in changes]


def _csv(spark, files, folder):
    write_delivery_csv(spark.createDataFrame(_rows(files), POSTING_LINES).repartition(3), str(folder), file_lines=4)
    return str(folder)


def test_every_text_comes_back_from_csv(spark, tmp_path):
    files = {"in/a b%2F,=.csv": [{"country_sender": t, "gme_receiver": t, "report_year": t} for t in AWKWARD], "2023": [{}]}
    back = read_delivery_folder(spark, _csv(spark, files, tmp_path / "csv"))
    got = {r.line_id: (r.source_file, *[r[n] or None for n in POSTING_NAMES]) for r in back.collect()}
    assert got == {r[0]: (r[1], *[x or None for x in r[3:]]) for r in _rows(files)}


def test_rows_are_credited_to_the_first_file_once(spark, sf0001, tmp_path):
    year = lambda *years: [{"report_year": str(y)} for y in years]
    files = {"b.csv": year(2001, 2002, 2002, 2003), "a.csv": year(2002, 2004) + [{"title": "x"}], "c.csv": [{"title": "?"}]}
    root = str(tmp_path / "store")
    load = lambda name, some: spark_rows(deliveries.load_csv_deliveries(spark, sf0001, _csv(spark, some, tmp_path / name), root))
    table = lambda: spark.read.parquet(deliveries.current_version_path(spark, deliveries.table_location(spark, sf0001, deliveries.CSV_TABLE, root)) + "/batch=*").count()
    first = [("a.csv", 3, 1, 2), ("b.csv", 4, 0, 2), ("c.csv", 1, 1, 0)]
    assert load("one", files) == first
    size = table()
    assert load("two", files) == first and table() == size
    files["c.csv"] += year(2001, 2005)  # a file that arrives again with more lines
    assert load("three", files) == [*first[:2], ("c.csv", 3, 1, 1)] and table() == size + 1


def test_an_empty_folder_brings_nothing(spark, sf0001, tmp_path):
    write_delivery_csv(spark.createDataFrame([], POSTING_LINES), str(tmp_path / "csv"))
    assert deliveries.load_csv_deliveries(spark, sf0001, str(tmp_path / "csv"), str(tmp_path / "store")).count() == 0
