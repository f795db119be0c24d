"""Readers for the four segmentation tables and the CSV export format.

Columns are bound by name and cast to their declared types, so a file whose
columns come in another order, or carry extra columns, still reads correctly.
`NaN` income is turned into SQL NULL on read, since NaN is not missing to
Spark and would poison averages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared columns of the raw marketing export, in export order.
MARKETING_COLUMNS: list[tuple[str, str]] = [
    ("ID", "bigint"),
    ("Year_Birth", "bigint"),
    ("Education", "string"),
    ("Marital_Status", "string"),
    ("Income", "double"),
    ("Kidhome", "bigint"),
    ("Teenhome", "bigint"),
    ("Dt_Customer", "string"),
    ("Recency", "bigint"),
    ("MntWines", "bigint"),
    ("MntFruits", "bigint"),
    ("MntMeatProducts", "bigint"),
    ("MntFishProducts", "bigint"),
    ("MntSweetProducts", "bigint"),
    ("MntGoldProds", "bigint"),
    ("NumDealsPurchases", "bigint"),
    ("NumWebPurchases", "bigint"),
    ("NumCatalogPurchases", "bigint"),
    ("NumStorePurchases", "bigint"),
    ("NumWebVisitsMonth", "bigint"),
    ("AcceptedCmp1", "bigint"),
    ("AcceptedCmp2", "bigint"),
    ("AcceptedCmp3", "bigint"),
    ("AcceptedCmp4", "bigint"),
    ("AcceptedCmp5", "bigint"),
    ("Complain", "bigint"),
    ("Z_CostContact", "bigint"),
    ("Z_Revenue", "bigint"),
    ("Response", "bigint"),
]

REQUEST_COLUMNS: list[tuple[str, str]] = [
    ("request_id", "bigint"),
    ("sent_at", "timestamp"),
    ("received_at", "timestamp"),
    ("source", "string"),
    ("customer_id", "bigint"),
    ("body", "string"),
]

MODEL_COLUMNS: list[tuple[str, str]] = [
    ("model_id", "bigint"),
    ("segment_id", "int"),
    ("k", "int"),
    ("trained_at", "timestamp"),
    ("as_of", "date"),
    ("features", "array<string>"),
    ("feature_mean", "array<double>"),
    ("feature_std", "array<double>"),
    ("center", "array<double>"),
    ("spend_rank", "int"),
]

CATALOG_COLUMNS: list[tuple[str, str]] = [
    ("spend_rank", "int"),
    ("segment_name", "string"),
    ("color", "string"),
    ("icon", "string"),
    ("description", "string"),
    ("strategy", "string"),
    ("traits", "array<string>"),
    ("action", "string"),
]

# Every field is quoted and quotes are doubled, so any text survives.
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"',
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def ddl(columns: list[tuple[str, str]]) -> str:
    """DDL schema string for a declared column list."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns)


def table_path(folder: str, name: str) -> str:
    """Location of table `name` inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def bind_by_name(df: DataFrame, columns: list[tuple[str, str]], nan_columns=()) -> DataFrame:
    """Select the declared columns by name, cast to their declared types.

    Undeclared columns follow the declared ones unchanged.  A declared column
    that is absent raises, since every later stage addresses columns by name.
    """
    present = set(df.columns)
    missing = [name for name, _ in columns if name not in present]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    declared = {name for name, _ in columns}
    exprs = []
    for name, dtype in columns:
        c = F.col(f"`{name}`").cast(dtype)
        if name in nan_columns:
            c = F.when(~F.isnan(c), c)
        exprs.append(c.alias(name))
    exprs += [F.col(f"`{c}`") for c in df.columns if c not in declared]
    return df.select(*exprs)


def read_marketing_customers(spark: SparkSession, path: str) -> DataFrame:
    """Raw marketing export from Parquet, typed by name, NaN income as NULL."""
    return bind_by_name(spark.read.parquet(path), MARKETING_COLUMNS, nan_columns=("Income",))


def read_marketing_customers_raw(spark: SparkSession, path: str) -> DataFrame:
    """Raw marketing export typed by name, NaN income kept as stored."""
    return bind_by_name(spark.read.parquet(path), MARKETING_COLUMNS)


def read_marketing_csv(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Raw marketing export from CSV files with a header, typed by column name.

    Empty fields and NaN income are NULL; all other text stays as it is.  Two
    columns follow the declared ones: `reason` says why a record cannot be read
    whole (a number that is none, or a wrong number of fields) and `record`
    holds its text; both are NULL for good records.  A missing column fails, and
    so do files whose headers differ.  If fields may hold line breaks, each file
    is read by one task; with `line_breaks` false, large files are split.
    """
    reader = spark.read.options(**CSV_FORMAT, multiLine=line_breaks)
    names = reader.csv(path).columns
    missing = [name for name, _ in MARKETING_COLUMNS if name not in names]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    fields = ddl([(name, "string") for name in [*names, "_record"]])
    rows = reader.options(enforceSchema=False, columnPruning=False,
                          columnNameOfCorruptRecord="_record").schema(fields).csv(path)
    reasons = [F.when(F.col("_record").isNotNull(), "wrong number of fields")]
    columns = []
    for name, dtype in MARKETING_COLUMNS:
        text = F.when(F.col(name) != "", F.col(name))
        value = text.try_cast(dtype)
        if dtype != "string":
            reasons.append(F.when(text.isNotNull() & value.isNull(), f"unreadable number in {name}"))
        if dtype == "double":
            value = F.when(~F.isnan(value), value)
        columns.append(value.alias(name))
    reason = F.coalesce(*reasons)
    record = F.when(reason.isNotNull(), F.coalesce("_record", F.to_csv(F.struct(*[F.col(f"`{c}`") for c in names]))))
    return rows.select(*columns, reason.alias("reason"), record.alias("record"))


def read_profile_requests(spark: SparkSession, path: str) -> DataFrame:
    """Scoring request log, typed by name."""
    return bind_by_name(spark.read.parquet(path), REQUEST_COLUMNS)


def read_segment_models(spark: SparkSession, path: str) -> DataFrame:
    """Saved segmentation models, one row per model and segment."""
    return bind_by_name(spark.read.parquet(path), MODEL_COLUMNS)


def read_segment_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Segment names and playbook per spend rank."""
    return bind_by_name(spark.read.parquet(path), CATALOG_COLUMNS)


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as new CSV files with a header; NULL becomes an empty field."""
    df.write.mode("errorifexists").options(**CSV_FORMAT, quoteAll=True).csv(path)
