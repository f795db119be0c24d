"""Reading and writing CSV exports and saved models, odd texts included."""

import pytest
from pyspark.sql import functions as F

from segmentum.operators import features
from segmentum.plans import customers, segments
from segmentum.sources import storage, tables
from segmentum.sources.models import load_model_rows, save_model

# Made up for the test: texts that a careless CSV reader would change.
ODD_TEXTS = ["plain", " spaced ", 'a "quoted", one', "back\\slash\\", "two\nlines", "carriage\r\nreturn", "lone\rreturn",
             "žluťoučký 猫", "NA", "None", "#comment", '"', "\\", ",", None, ""]


def _customers(spark, texts):
    """A made-up customer for each text."""
    columns = [F.col("text") if dtype == "string" else (F.col("id") / 7 if dtype == "double" else F.col("id"))
               .cast(dtype) for _, dtype in tables.MARKETING_COLUMNS]
    return (spark.createDataFrame(list(enumerate(texts)), "id long, text string")
            .select(*[c.alias(name) for c, (name, _) in zip(columns, tables.MARKETING_COLUMNS, strict=True)]))


def _scratch(spark):
    return storage.scratch_path(spark, "test")


def test_csv_round_trip_keeps_every_value(spark):
    path, rows = _scratch(spark), _customers(spark, ODD_TEXTS)
    tables.write_csv(rows, path)
    loaded = customers.load_campaign_csv(spark, path)
    assert loaded.dtypes == rows.dtypes
    expected = [tuple(None if x == "" else x for x in row) for row in rows.collect()]
    assert sorted(map(tuple, loaded.collect())) == sorted(expected)


def test_csv_without_line_breaks_is_split_over_tasks(spark):
    path, rows = _scratch(spark), _customers(spark, [x for x in ODD_TEXTS if x and not set(x) & set("\r\n")] * 40)
    tables.write_csv(rows.coalesce(1), path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        assert tables.read_marketing_csv(spark, path).rdd.getNumPartitions() == 1
        assert tables.read_marketing_csv(spark, path, line_breaks=False).rdd.getNumPartitions() > 3
        loaded = customers.load_campaign_csv(spark, path, line_breaks=False)
        assert sorted(map(tuple, loaded.collect())) == sorted(map(tuple, rows.collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_unreadable_csv_records_are_quarantined(spark):
    path = _scratch(spark)
    names = [name for name, _ in tables.MARKETING_COLUMNS][::-1]
    good = ["7" if dtype != "string" else "x" for _, dtype in tables.MARKETING_COLUMNS][::-1]
    # Made up for the test: a good record, NaN income, a number that is none, a short and a long record.
    records = {"good": good, "nan": good.copy(), "number": good.copy(), "short": good[:-1], "long": [*good, "8"]}
    records["nan"][names.index("Income")] = "NaN"
    records["number"][names.index("Kidhome")] = "two"
    text = "\n".join(",".join(x) for x in [names, *records.values()])
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(path)
    loaded = customers.load_campaign_csv(spark, path)
    assert sorted((r["Income"] is None, r["Kidhome"]) for r in loaded.collect()) == [(False, 7), (True, 7)]
    base = storage.job_path(spark, "campaign-csv", path)
    quarantine = spark.read.parquet(storage.current_version(spark, f"{base}/quarantine")).collect()
    assert sorted(r["reason"] for r in quarantine) == [
        "unreadable number in Kidhome", "wrong number of fields", "wrong number of fields"]
    assert all("x" in r["record"] for r in quarantine)
    report = spark.read.parquet(storage.current_version(spark, f"{base}/report")).first()
    assert (report["loaded"], report["quarantined"]) == (2, 3)


def test_csv_without_a_declared_column_fails(spark):
    path = _scratch(spark)
    tables.write_csv(_customers(spark, ["x"]).drop("Income"), path)
    with pytest.raises(ValueError, match="Income"):
        tables.read_marketing_csv(spark, path)


def test_models_replace_older_copies_and_fall_back(spark, small):
    rows = segments.segment_models(spark, small)
    first, second = (rows.where(F.col("model_id") == x) for x in (7001, 7002))
    primary, fallback = _scratch(spark), _scratch(spark)
    with pytest.raises(FileNotFoundError):
        load_model_rows(spark, primary, fallback)
    save_model(first, fallback)
    assert {r["model_id"] for r in load_model_rows(spark, primary, fallback).collect()} == {7001}
    save_model(first, primary)
    save_model(second, primary)
    assert {r["model_id"] for r in load_model_rows(spark, primary, fallback).collect()} == {7002}


def test_invalid_date_fails_in_dropped_rows_and_unread_columns(spark):
    # Made up for the test: a join date that does not exist, for a customer too old to keep.
    rows = _customers(spark, ["31-02-2013"]).withColumn("Year_Birth", F.lit(1900).cast("long"))
    with pytest.raises(Exception, match="invalid day-first date"):
        features.rfm_view(features.engineer_features(rows)).collect()
