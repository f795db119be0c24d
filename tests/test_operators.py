"""Unit tests of the operators on small tables built here, odd rows included."""

import datetime as dt
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from segmentum.functions.numbers import finite_decimal, plain_number, whole_number
from segmentum.operators import (cleaning, features, profiling, requests,
                                 scaling)
from segmentum.plans.requests import score_parsed
from segmentum.plans.segments import saved_model, segment_catalog
from segmentum.sources.tables import MARKETING_COLUMNS, ddl

# Seven made-up customers covering the cleaning and feature edge cases.
EDGE_ROWS = [
    (1, 1980, "Basic", "Alone", 30000.0, 0, 0, "04-09-2012", 10, 10, 20, 30, 5, 5, 30, 1, 2, 1, 3, 7,
     0, 0, 0, 0, 0, 0, 1, 2, 0),
    (2, 1970, "2n Cycle", "YOLO", 50001.0, 0, 0, "13-01-2014", 20, 300, None, 200, 50, 50, 80, 5, 6,
     4, 6, 6, 1, 0, 0, 0, 0, 0, 1, 2, 1),
    (3, 1935, "PhD", "Absurd", None, 0, 0, "29/02/2012", 30, 600, 100, 300, 100, 50, 50, 1, 5, 6, 8,
     3, 1, 1, 1, 1, 1, 0, 1, 2, 1),
    (4, 1934, "Master", "Single", 40000.0, 0, 0, "01-01-2013", 40, 1, 1, 1, 1, 1, 1, 0, 1, 0, 0, 2,
     0, 0, 0, 0, 0, 0, 1, 2, 0),
    (5, 1990, "Graduation", "Married", 200000.0, 0, 0, "01-06-2013", 50, 1, 1, 1, 1, 1, 1, 0, 1, 0,
     0, 2, 0, 0, 0, 0, 0, 0, 1, 2, 0),
    (6, 1985, "Other", "Married", 199999.0, 0, 0, "31-12-2024", 60, None, None, None, None, None,
     None, 0, 0, 0, 0, 9, 0, 0, 0, 0, 0, 0, 1, 2, 0),
    (7, None, "Master", "single", 70000.0, 0, 0, "1-1-2013", 70, 1, 1, 1, 1, 1, 1, 0, 1, 0, 0, 2, 0,
     0, 0, 0, 0, 0, 1, 2, 0),
]
AS_OF = dt.date(2025, 1, 1)


@pytest.fixture
def edge(spark):
    rows = EDGE_ROWS + [EDGE_ROWS[0]]  # a verbatim repeat
    return spark.createDataFrame(rows, ddl(MARKETING_COLUMNS))


def test_cleaning_fills_median_before_filters_and_recodes_exactly(edge):
    result = cleaning.clean_customers(edge)
    assert result.income_fill == pytest.approx(60000.5)
    rows = {r["ID"]: r for r in result.table.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 6, 7]  # income exactly 200000 dropped
    assert rows[3]["Income"] == pytest.approx(60000.5)
    assert rows[1]["Marital_Status"] == "Single" and rows[7]["Marital_Status"] == "single"


def test_engineered_features_follow_the_rules(edge):
    clean = cleaning.clean_customers(edge).table
    rows = {r["ID"]: r for r in features.engineer_features(clean, AS_OF).collect()}
    assert sorted(rows) == [1, 2, 3, 6]  # age 91 and null age dropped, age 90 kept
    assert (rows[1]["TotalSpend"], rows[1]["TotalPurchases"], rows[1]["CustomerTenure"]) == (100, 6, 4502)
    assert (rows[2]["TotalSpend"], rows[2]["TotalCampaignsAccepted"], rows[2]["EducationLevel"]) == (680, 1, 2)
    assert (rows[3]["Age"], rows[3]["CustomerTenure"], rows[3]["EducationLevel"]) == (90, 4690, 4)
    assert (rows[6]["TotalSpend"], rows[6]["EducationLevel"], rows[6]["CustomerTenure"]) == (0, None, 1)


def test_invalid_join_date_fails(spark):
    bad = [tuple(list(EDGE_ROWS[0][:7]) + ["31-02-2021"] + list(EDGE_ROWS[0][8:]))]
    df = spark.createDataFrame(bad, ddl(MARKETING_COLUMNS))
    with pytest.raises(Exception):
        features.engineer_features(df, AS_OF).collect()


def test_cleaning_audit_laws(edge):
    result = cleaning.clean_customers(edge)
    kept = features.engineer_features(result.table, AS_OF).count()
    row = cleaning.cleaning_audit(result.distinct, edge.count(), result.income_fill, kept).first()
    assert row["records"] == 8 and row["distinct_customers"] == 7 and row["income_filled"] == 1
    assert row["income_dropped"] + row["after_income"] == row["distinct_customers"]
    assert row["age_dropped"] + row["after_age"] == row["after_income"] and row["after_age"] == 4


def test_scaler_uses_population_std_and_keeps_constants_at_zero(spark):
    df = spark.createDataFrame([(1, 0.0, 5.0), (2, 0.0, 5.0), (3, 4.0, 5.0)], "ID bigint, a double, b double")
    stats = scaling.fit_scaler(df, ["a", "b"])
    assert stats.std[0] == pytest.approx(np.std([0, 0, 4])) and stats.std[1] == 1.0
    out = scaling.standardise(df, stats).collect()
    assert all(r["b"] == 0.0 for r in out)


def test_scaler_rejects_null_features(spark):
    df = spark.createDataFrame([(1, 1.0), (2, None)], "ID bigint, a double")
    with pytest.raises(ValueError):
        scaling.fit_scaler(df, ["a"])


SIX = [(1, 0.0, 0.0, 0), (2, 0.0, 1.0, 0), (3, 4.0, 0.0, 1), (4, 4.0, 1.0, 1), (5, 10.0, 0.0, 2),
       (6, 10.0, 3.0, 2)]


def _brute_silhouette(points, labels):
    pts, labels = np.asarray(points, float), np.asarray(labels)
    scores = []
    for i, p in enumerate(pts):
        d = np.sqrt(((pts - p) ** 2).sum(axis=1))
        own = labels == labels[i]
        if own.sum() == 1:
            scores.append(0.0)
            continue
        a = d[own].sum() / (own.sum() - 1)
        b = min(d[labels == c].mean() for c in set(labels.tolist()) if c != labels[i])
        scores.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(scores))


def _blobs(spark):
    rng = np.random.default_rng(9)
    pts, labels = rng.normal(size=(600, 3)) * [1e4, 10, 1], rng.integers(0, 3, 600)
    rows = [(i, *map(float, p), int(c)) for i, (p, c) in enumerate(zip(pts, labels, strict=True))]
    return pts, labels, spark.createDataFrame(rows, "ID bigint, a double, b double, c double, label int")


def test_histogram_edges_and_constant_column(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 5.0), (3, 10.0), (4, None), (5, float("nan"))],
                               "ID bigint, v double")
    rows = profiling.histogram(df, "v", bins=2).orderBy("bin").collect()
    assert [(r["bin"], r["lower"], r["upper"], r["count"]) for r in rows] == \
        [(1, 0.0, 5.0, 1), (2, 5.0, 10.0, 2)]
    const = spark.createDataFrame([(1, 3.0), (2, 3.0)], "ID bigint, v double")
    assert [tuple(r) for r in profiling.histogram(const, "v").collect()] == [(1, 3.0, 3.0, 2)]


def test_preview_counts_repeats_once(spark):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (1, "a"), (1, "a"), (2, "b")], "ID bigint, v string")
    assert [r["ID"] for r in profiling.preview(df, "ID", 2).orderBy("ID").collect()] == [1, 2]


# Made-up request bodies covering the accepted and rejected forms.
BODIES = {
    1: '{"income": 58400.0, "age": 41, "recency": 15, "total_spend": 640.0, "total_purchases": 14,'
       ' "num_web_visits_month": 5, "num_deals_purchases": 3, "customer_tenure": 900}',
    2: '{"income": "61250.50", "age": "45", "recency": 45.0, "total_spend": " 1e2 ",'
       ' "total_purchases": -1, "num_web_visits_month": 0, "num_deals_purchases": 3,'
       ' "customer_tenure": 10, "comment": "日本語 long text"}',
    3: '{"income": 1e400, "age": 41, "recency": 15, "total_spend": 640.0, "total_purchases": 14,'
       ' "num_web_visits_month": 5, "num_deals_purchases": 3, "customer_tenure": 900}',
    4: '{"income": 5, "age": 45.5, "recency": 15, "total_spend": 640.0, "total_purchases": 14,'
       ' "num_web_visits_month": 5, "num_deals_purchases": 3, "customer_tenure": 900}',
    5: '{"Income": 5, "age": 4, "recency": 15, "total_spend": 640.0, "total_purchases": 14,'
       ' "num_web_visits_month": 5, "num_deals_purchases": 3, "customer_tenure": 900}',
    6: '{"income": 5, "age": 4, "recency": "12,5", "total_spend": 640.0',
    7: "null",
    8: "",
    9: '{"income": NaN, "age": 4, "recency": 1, "total_spend": "abc", "total_purchases": 14,'
       ' "num_web_visits_month": 5, "num_deals_purchases": 3, "customer_tenure": 900}',
    10: '{"income": 5, "age": null, "recency": 1, "total_spend": 1, "total_purchases": 14,'
        ' "num_web_visits_month": 5, "num_deals_purchases": 3, "customer_tenure": 900}',
}


def test_request_bodies_are_validated_field_by_field(spark):
    df = spark.createDataFrame(list(BODIES.items()), "request_id bigint, body string")
    rows = {r["request_id"]: r for r in requests.parse_body(df).collect()}
    assert [k for k, r in sorted(rows.items()) if r["valid"]] == [1, 2]
    assert rows[2]["income"] == 61250.5 and rows[2]["age"] == 45 and rows[2]["recency"] == 45
    assert rows[2]["total_spend"] == 100.0 and rows[2]["total_purchases"] == -1
    assert rows[3]["income"] is None and "income" in rows[3]["error"]
    assert "age" in rows[4]["error"] and "income" in rows[5]["error"]
    for k in (6, 7, 8):
        assert rows[k]["error"] == "body: not a JSON object"
    assert all((r["error"] is None) == r["valid"] for r in rows.values())
    assert math.isclose(rows[1]["income"], 58400.0)


def test_numbers_of_any_form_are_read_alike(spark):
    # Made-up texts of numbers, in their usual form and in others.
    texts = ["45", " 45\n", "45.0", "4.5e1", "+45", "-0", "045", "45.5", "\x0145", "1e400", "NaN", "Infinity", "1d", "", None,
             "9223372036854775807", "9223372036854775808", "67407.0", "1.0E10"]
    df = spark.createDataFrame([(x,) for x in texts], "text string")
    for kind, read in (("double", finite_decimal), ("bigint", whole_number)):
        rows = df.select(plain_number(F.col("text"), kind).alias("plain"), read(F.col("text")).alias("read")).collect()
        assert all(r["plain"] in (None, r["read"]) for r in rows)
        assert rows[0]["plain"] == 45


def test_requests_are_scored_by_code_that_java_compiles(spark, small, capsys):
    # Java only interprets methods of more than 8,000 bytes, which takes several times as long.
    parsed = requests.parse_distinct(spark.read.parquet(f"{small}/profile_requests.parquet"))
    model = saved_model(spark, small)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        score_parsed(parsed, model, segment_catalog(spark, small)).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(x) for x in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
