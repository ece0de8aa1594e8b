"""Text files in and out, and the lasting table that the feed adds to."""
import os

import pytest

from aeroprism.plans import cleaning
from aeroprism.plans.common import raw_tables
from aeroprism.sources import sinks
from aeroprism.sources.sinks import export_csv
from aeroprism.sources.tables import read_delimited
from aeroprism.streaming import ingested_flights, start_ingest

TABLES = ("flight_records", "carriers", "airport_master", "alpha_codes", "numeric_codes")


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_text_values_survive(spark, tmp_path):
    values = ["a", "", None, 'q"uo,te\\', "line\nbreak", "cr\rlf\r\nx", " \tblanks \t", " é ", '""', "\\", '"', "#c", "\\N",
              "null", "\n", ",", "01234"]
    rows = [(v, i, v) for i, v in enumerate(values)]
    export_csv(spark.createDataFrame(rows, "`a.b` string, i int, s string").repartition(3), f"{tmp_path}/t")
    assert rows_of(read_delimited(spark, f"{tmp_path}/t")) == sorted(((a, str(i), b) for a, i, b in rows), key=str)


def test_large_tables_come_in_many_text_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "FILE_ROWS", 3)
    export_csv(spark.range(10).coalesce(1), f"{tmp_path}/t")
    files = [f for f in os.listdir(f"{tmp_path}/t") if f.endswith(".csv")]
    assert len(files) == 4 and rows_of(read_delimited(spark, f"{tmp_path}/t")) == [(str(i),) for i in range(10)]


def test_cleaning_from_text_equals_cleaning(spark, small_dir, tmp_path):
    for name in TABLES:
        table = spark.read.parquet(f"{small_dir}/{name}.parquet")
        if name == "alpha_codes":
            table = table.toDF("Kürzel", "name")
        if name == "flight_records":
            table = table.select(*reversed(table.columns))
        export_csv(table, f"{tmp_path}/{name}.csv")
    expected = cleaning.cleaned_flights(spark, small_dir)
    for _ in range(2):  # the second run replaces what the first has written
        found = cleaning.clean_text_files(spark, str(tmp_path), f"{tmp_path}/out")
        assert found.dtypes == expected.dtypes and rows_of(found) == rows_of(expected)
    export_csv(spark.read.parquet(f"{small_dir}/flight_records.parquet").drop("DISTANCE"), f"{tmp_path}/flight_records.csv")
    with pytest.raises(ValueError, match="DISTANCE"):
        cleaning.clean_text_files(spark, str(tmp_path), f"{tmp_path}/out")


def test_feed_adds_each_record_once(spark, small_dir, tmp_path):
    landing, table = str(tmp_path / "landing"), str(tmp_path / "flights")
    dims = raw_tables(spark, small_dir)
    flights = spark.read.parquet(f"{small_dir}/flight_records.parquet")
    expected = rows_of(cleaning.cleaned_flights(spark, small_dir).distinct())

    def land(rows, files):
        rows.repartition(files).write.mode("append").parquet(landing)

    def run():
        start_ingest(spark, landing, dims, table, max_files_per_trigger=1).awaitTermination()

    late = flights.where("record_id % 3 = 0")
    land(flights.where("record_id % 3 > 0"), 4)
    stopped = start_ingest(spark, landing, dims, table, max_files_per_trigger=1)
    while not stopped.lastProgress:  # stopped in the middle, after a batch or two
        stopped.exception()
    stopped.stop()
    land(late.union(flights.where("record_id % 7 = 0")), 2)  # the latter are delivered again
    run()
    assert rows_of(ingested_flights(spark, table)) == expected
    files = set(os.listdir(table))
    run()
    land(late, 1)
    run()
    assert rows_of(ingested_flights(spark, table)) == expected and files <= set(os.listdir(table))


def test_feed_without_a_required_column_fails(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/flight_records.parquet").drop("AIRLINE").write.parquet(f"{tmp_path}/landing")
    with pytest.raises(ValueError, match="AIRLINE"):
        start_ingest(spark, f"{tmp_path}/landing", raw_tables(spark, small_dir), f"{tmp_path}/flights")
