"""Readers and writers: text logs, the CSV lookup, date-partitioned datasets."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tracksift.sources import datasets as D
from tracksift.sources.datasets import Layout, read, replace_dates
from tracksift.sources.tables import read_log_text, read_lookup_csv


def test_text_logs_keep_file_and_line_number(spark):
    folder = tempfile.mkdtemp(prefix="tracksift-text-")
    # Made-up log files: one ends with a newline, one does not, one has a blank line.
    with open(os.path.join(folder, "a.log"), "w") as f:
        f.write("first\nsecond\n")
    with open(os.path.join(folder, "b.log"), "w") as f:
        f.write("x\n\nz")
    rows = read_log_text(spark, folder).collect()
    got = sorted((os.path.basename(r.source_file), r.line_no, r.raw_line) for r in rows)
    assert got == [("a.log", 1, "first"), ("a.log", 2, "second"),
                   ("b.log", 1, "x"), ("b.log", 2, ""), ("b.log", 3, "z")]


def test_split_files_keep_their_line_numbers(spark):
    folder = tempfile.mkdtemp(prefix="tracksift-text-")
    with open(os.path.join(folder, "a.log"), "w") as f:
        f.writelines(f"line {i}\n" for i in range(1, 5001))
    split_size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_log_text(spark, folder)
        assert lines.where(F.col("raw_line") == F.concat(F.lit("line "), F.col("line_no"))).count() == 5000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_size)


def test_lookup_csv_finds_columns_by_name(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="tracksift-csv-"), "lookup.csv")
    # A made-up reverse-DNS export, its columns in another order than the table's.
    with open(path, "w") as f:
        f.write("hostname,looked_up_at,client,address_list,alias_list\n")
        f.write(" a.example ,2026-03-09 00:00:00,1.1.1.1,['1.1.1.1'],[]\n")
        f.write(",,1.1.1.2,,\n")
    first, second = sorted(read_lookup_csv(spark, path).collect())
    assert (first.client, first.hostname, first.alias_list) == ("1.1.1.1", " a.example ", "[]")
    assert str(first.looked_up_at) == "2026-03-09 00:00:00"
    assert tuple(second) == ("1.1.1.2", None, None, None, None)


def test_missing_dataset_reads_empty(spark):
    layout = Layout(tempfile.mkdtemp(prefix="tracksift-empty-"))
    df = read(spark, layout, D.DAILY_ABUSE_SUMMARY, ["2026-03-04"])
    assert df.count() == 0 and df.columns == [f.name for f in D.DAILY_ABUSE_SUMMARY.schema.fields]


def test_replace_dates_touches_only_given_dates(spark):
    layout = Layout(tempfile.mkdtemp(prefix="tracksift-replace-"))
    ds = D.PARSE_FAILURE_SUMMARY
    schema = "process_date date, error_type string, error_count bigint"
    first = spark.createDataFrame([("2026-03-01", "ValueError", 1), ("2026-03-02", "ValueError", 2)],
                                  "process_date string, error_type string, error_count bigint") \
        .withColumn("process_date", F.col("process_date").cast("date"))
    replace_dates(spark, first, layout, ds, ["2026-03-01", "2026-03-02"])
    second = spark.createDataFrame([], schema)
    replace_dates(spark, second, layout, ds, ["2026-03-02"])
    replace_dates(spark, second, layout, ds, ["2026-03-02"])
    got = sorted((str(r.process_date), r.error_count) for r in read(spark, layout, ds).collect())
    assert got == [("2026-03-01", 1)]


def test_failed_write_keeps_published_rows(spark):
    layout = Layout(tempfile.mkdtemp(prefix="tracksift-replace-"))
    ds, schema = D.PARSE_FAILURE_SUMMARY, "process_date date, error_type string, error_count bigint"
    day = dt.date(2026, 3, 2)
    good = spark.createDataFrame([(day, "ValueError", 2)], schema)
    replace_dates(spark, good, layout, ds, ["2026-03-02"])
    broken = good.withColumn("error_count", F.raise_error(F.lit("unreadable")).cast("bigint"))
    with pytest.raises(Exception, match="unreadable"):
        replace_dates(spark, broken, layout, ds, ["2026-03-02"])
    assert [tuple(r) for r in read(spark, layout, ds).collect()] == [(day, "ValueError", 2)]
