"""Reference SQL (DuckDB dialect) stating what the jobs of this package return.

Each constant is a complete query over the tables registered as views under
their own names (marketing_customers, profile_requests, segment_models,
segment_catalog).  Tests run the Spark job and the SQL on the same tables and
compare the results.  Shared steps are written once as CTE fragments.
"""

from __future__ import annotations

# Distinct records, NaN income as NULL, median fill before any filter, the
# strict income cap and the marital-status recoding.
_CLEANED = """
raw AS (
  SELECT * REPLACE (CASE WHEN isnan(Income) THEN NULL ELSE Income END AS Income)
  FROM marketing_customers
),
dist AS (
  SELECT * FROM raw QUALIFY row_number() OVER (PARTITION BY ID ORDER BY ID) = 1
),
fill AS (SELECT median(Income) AS m FROM dist),
cleaned AS (
  SELECT dist.* REPLACE (
           CASE WHEN Marital_Status IN ('Alone', 'Absurd', 'YOLO') THEN 'Single'
                ELSE Marital_Status END AS Marital_Status,
           coalesce(Income, fill.m) AS Income)
  FROM dist, fill
  WHERE coalesce(Income, fill.m) < 200000
)"""


def _engineered(as_of_sql: str, source: str = "cleaned", name: str = "engineered") -> str:
    """Engineered-features CTE with the reference day given as a SQL expression."""
    return f"""
{name} AS (
  SELECT ID, Marital_Status, Income, Kidhome, Teenhome, Recency, NumDealsPurchases,
         NumWebVisitsMonth, Complain, Response,
         CAST(coalesce(MntWines, 0) + coalesce(MntFruits, 0) + coalesce(MntMeatProducts, 0)
              + coalesce(MntFishProducts, 0) + coalesce(MntSweetProducts, 0)
              + coalesce(MntGoldProds, 0) AS BIGINT) AS TotalSpend,
         CAST(coalesce(NumWebPurchases, 0) + coalesce(NumCatalogPurchases, 0)
              + coalesce(NumStorePurchases, 0) AS BIGINT) AS TotalPurchases,
         CAST(coalesce(AcceptedCmp1, 0) + coalesce(AcceptedCmp2, 0) + coalesce(AcceptedCmp3, 0)
              + coalesce(AcceptedCmp4, 0) + coalesce(AcceptedCmp5, 0) AS BIGINT)
              AS TotalCampaignsAccepted,
         CAST(CASE Education WHEN 'Basic' THEN 1 WHEN '2n Cycle' THEN 2 WHEN 'Graduation' THEN 3
                             WHEN 'Master' THEN 4 WHEN 'PhD' THEN 4 END AS INTEGER) AS EducationLevel,
         CAST(date_diff('day', CAST(strptime(replace(Dt_Customer, '/', '-'), '%d-%m-%Y') AS DATE),
                        {as_of_sql}) AS INTEGER) AS CustomerTenure,
         CAST(year({as_of_sql}) - Year_Birth AS BIGINT) AS Age
  FROM {source}
  WHERE year({as_of_sql}) - Year_Birth <= 90
)"""


_ENGINEERED = _engineered("DATE '2026-03-01'")

# The eight model features chosen by variance on the default engineered table.
_MODEL_FEATURES = ["NumDealsPurchases", "NumWebVisitsMonth", "TotalPurchases", "Age", "Recency",
                   "CustomerTenure", "TotalSpend", "Income"]

# Saved model 7001 with its catalogue fields, and the customers engineered at
# the model's own reference day, each assigned to the nearest centre.
_FEATURE_MAP = "map([" + ", ".join(f"'{f}'" for f in _MODEL_FEATURES) + "], [" + ", ".join(
    f"CAST({f} AS DOUBLE)" for f in _MODEL_FEATURES) + "])"


def _labelled(model_id: int = 7001, name: str = "labelled") -> str:
    return f"""
model_{name} AS (
  SELECT * FROM segment_models WHERE model_id = {model_id}
  QUALIFY row_number() OVER (PARTITION BY segment_id ORDER BY segment_id) = 1
),
day_{name} AS (SELECT DISTINCT as_of FROM model_{name}),
cleaned_{name} AS (SELECT cleaned.*, day_{name}.as_of AS model_day FROM cleaned, day_{name}),
{_engineered("model_day", f"cleaned_{name}", f"eng_{name}")[1:]},
dist_{name} AS (
  SELECT e.ID, m.segment_id, m.spend_rank,
         list_sum(list_transform(range(1, len(m.features) + 1), lambda i:
           pow((({_FEATURE_MAP.replace('CAST(', 'CAST(e.')})[m.features[i]] - m.feature_mean[i])
               / CASE WHEN m.feature_std[i] = 0 THEN 1 ELSE m.feature_std[i] END
               - m.center[i], 2))) AS d2
  FROM eng_{name} e, model_{name} m
),
assign_{name} AS (
  SELECT * FROM dist_{name}
  QUALIFY row_number() OVER (PARTITION BY ID ORDER BY d2, segment_id) = 1
),
{name} AS (
  SELECT e.*, a.segment_id, a.spend_rank, a.d2, {model_id}::BIGINT AS model_id,
         c.segment_name, c.color, c.icon, c.description, c.strategy, c.traits,
         coalesce(c.action, 'REVIEW') AS action
  FROM eng_{name} e JOIN assign_{name} a USING (ID)
  LEFT JOIN segment_catalog c ON c.spend_rank = a.spend_rank
)"""


CLEAN_CUSTOMERS_SQL = f"WITH {_CLEANED[1:]}\nSELECT * FROM cleaned"

CLEANING_AUDIT_SQL = f"""WITH {_CLEANED[1:]},{_ENGINEERED[1:]}
SELECT (SELECT count(*) FROM marketing_customers) AS records,
       (SELECT count(*) FROM dist) AS distinct_customers,
       (SELECT m FROM fill) AS income_fill,
       (SELECT count(*) FROM dist WHERE Income IS NULL) AS income_filled,
       (SELECT count(*) FROM dist) - (SELECT count(*) FROM cleaned) AS income_dropped,
       (SELECT count(*) FROM cleaned) AS after_income,
       (SELECT count(*) FROM cleaned) - (SELECT count(*) FROM engineered) AS age_dropped,
       (SELECT count(*) FROM engineered) AS after_age"""

ENGINEER_FEATURES_SQL = f"WITH {_CLEANED[1:]},{_ENGINEERED[1:]}\nSELECT * FROM engineered"

RFM_VIEW_SQL = f"""WITH {_CLEANED[1:]},{_ENGINEERED[1:]}
SELECT ID, Recency, TotalPurchases, TotalSpend FROM engineered"""

_NUMERIC_ENGINEERED = ["Income", "Kidhome", "Teenhome", "Recency", "NumDealsPurchases",
                       "NumWebVisitsMonth", "Complain", "Response", "TotalSpend", "TotalPurchases",
                       "TotalCampaignsAccepted", "EducationLevel", "CustomerTenure", "Age"]

_VARIANCES = ",\nvariances AS (\n" + "\n  UNION ALL ".join(
    f"SELECT '{c}' AS feature, var_samp(CAST({c} AS DOUBLE)) AS variance, count({c}) AS n "
    f"FROM engineered" for c in _NUMERIC_ENGINEERED) + "\n)"

VARIANCE_RANKING_SQL = f"""WITH {_CLEANED[1:]},{_ENGINEERED[1:]}{_VARIANCES}
SELECT feature, variance,
       CAST(row_number() OVER (ORDER BY variance, feature) AS INTEGER) AS rank
FROM variances WHERE n >= 2"""

_TOP = """,
chosen AS (
  SELECT feature, variance, row_number() OVER (ORDER BY variance DESC, feature) AS c
  FROM variances WHERE n >= 2
),
top AS (
  SELECT CAST((SELECT count(*) FROM chosen WHERE c <= 8) + 1 - c AS INTEGER) AS position,
         feature, variance
  FROM chosen WHERE c <= 8
)"""

TOP_VARIANCE_FEATURES_SQL = f"""WITH {_CLEANED[1:]},{_ENGINEERED[1:]}{_VARIANCES}{_TOP}
SELECT * FROM top"""

SELECT_FEATURES_SQL = TOP_VARIANCE_FEATURES_SQL


def _pairs_sql(source: str) -> str:
    parts = []
    for a in _MODEL_FEATURES:
        for b in _MODEL_FEATURES:
            if a == b:
                r = (f"CASE WHEN stddev_samp(CAST({a} AS DOUBLE)) > 0 THEN 1.0 END")
            else:
                both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
                sa = f"stddev_samp(CASE WHEN {both} THEN CAST({a} AS DOUBLE) END)"
                sb = f"stddev_samp(CASE WHEN {both} THEN CAST({b} AS DOUBLE) END)"
                cov = (f"covar_samp(CASE WHEN {both} THEN CAST({a} AS DOUBLE) END, "
                       f"CASE WHEN {both} THEN CAST({b} AS DOUBLE) END)")
                r = (f"CASE WHEN {sa} > 0 AND {sb} > 0 THEN "
                     f"greatest(-1.0, least(1.0, {cov} / ({sa} * {sb}))) END")
            parts.append(f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, {r} AS r FROM {source}")
    return "\n  UNION ALL ".join(parts)


FEATURE_CORRELATION_MATRIX_SQL = f"""WITH {_CLEANED[1:]},{_ENGINEERED[1:]},
matrix AS (
  {_pairs_sql("engineered")}
)
SELECT * FROM matrix"""

SPEND_CORRELATION_SLICE_SQL = f"""WITH {_CLEANED[1:]},{_ENGINEERED[1:]},
matrix AS (
  {_pairs_sql("engineered")}
)
SELECT feature_a AS feature,
       round_even(max(CASE WHEN feature_b = 'TotalSpend' THEN r END), 2) AS TotalSpend,
       round_even(max(CASE WHEN feature_b = 'TotalPurchases' THEN r END), 2) AS TotalPurchases,
       round_even(max(CASE WHEN feature_b = 'Income' THEN r END), 2) AS Income
FROM matrix GROUP BY feature_a"""

_STATS = ",\nstats AS (SELECT " + ", ".join(
    f"avg(CAST({f} AS DOUBLE)) AS m_{i}, "
    f"CASE WHEN stddev_pop(CAST({f} AS DOUBLE)) = 0 THEN 1 ELSE stddev_pop(CAST({f} AS DOUBLE)) END AS s_{i}"
    for i, f in enumerate(_MODEL_FEATURES)) + " FROM engineered)"

_SCALED = ",\nscaled AS (SELECT ID, " + ", ".join(
    f"(CAST({f} AS DOUBLE) - m_{i}) / s_{i} AS {f}" for i, f in enumerate(_MODEL_FEATURES)) + \
    " FROM engineered, stats)"

STANDARDISE_FEATURES_SQL = f"""WITH {_CLEANED[1:]},{_ENGINEERED[1:]}{_STATS}{_SCALED}
SELECT * FROM scaled"""

SCALE_AUDIT_SQL = f"""WITH {_CLEANED[1:]},{_ENGINEERED[1:]}{_STATS}{_SCALED}
""" + "\nUNION ALL ".join(
    f"SELECT '{f}' AS feature, '{stage}' AS stage, avg(CAST({f} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({f} AS DOUBLE)) AS std FROM {src}"
    for f in _MODEL_FEATURES for stage, src in (("raw", "engineered"), ("scaled", "scaled")))

_RAW_COLUMNS = ["ID", "Year_Birth", "Education", "Marital_Status", "Income", "Kidhome", "Teenhome",
                "Dt_Customer", "Recency", "MntWines", "MntFruits", "MntMeatProducts",
                "MntFishProducts", "MntSweetProducts", "MntGoldProds", "NumDealsPurchases",
                "NumWebPurchases", "NumCatalogPurchases", "NumStorePurchases", "NumWebVisitsMonth",
                "AcceptedCmp1", "AcceptedCmp2", "AcceptedCmp3", "AcceptedCmp4", "AcceptedCmp5",
                "Complain", "Z_CostContact", "Z_Revenue", "Response"]
_RAW_TYPES = {"Education": "string", "Marital_Status": "string", "Dt_Customer": "string",
              "Income": "double"}


def _missing(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c == "Income" else f"{c} IS NULL"


TABLE_SUMMARY_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, '{_RAW_TYPES.get(c, 'bigint')}' AS data_type, "
    f"count(*) FILTER (WHERE NOT {_missing(c)}) AS non_null, count(*) AS rows "
    f"FROM marketing_customers" for c in _RAW_COLUMNS)

NULL_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_missing(c)}) AS nulls "
    f"FROM marketing_customers" for c in _RAW_COLUMNS)

NULL_PERCENTAGES_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, 100.0 * count(*) FILTER (WHERE {_missing(c)}) / count(*) "
    f"AS null_pct FROM marketing_customers" for c in _RAW_COLUMNS)

CATEGORY_VALUE_COUNTS_SQL = """WITH counts AS (
  SELECT 'Education' AS column_name, Education AS value, count(*) AS count
  FROM marketing_customers WHERE Education IS NOT NULL GROUP BY Education
  UNION ALL
  SELECT 'Marital_Status', Marital_Status, count(*)
  FROM marketing_customers WHERE Marital_Status IS NOT NULL GROUP BY Marital_Status
)
SELECT column_name, value, count,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value) AS INTEGER) AS rank
FROM counts"""

INCOME_HISTOGRAM_SQL = """WITH v AS (
  SELECT Income AS x FROM marketing_customers WHERE Income IS NOT NULL AND NOT isnan(Income)
),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 50 AS w FROM v),
bins AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 51) t(i)),
counted AS (
  SELECT CAST(least(floor((x - lo) / w) + 1, 50) AS INTEGER) AS bin, count(*) AS count
  FROM v, b GROUP BY 1
)
SELECT bins.bin, lo + (bins.bin - 1) * w AS lower, lo + bins.bin * w AS upper,
       coalesce(counted.count, 0) AS count
FROM bins CROSS JOIN b LEFT JOIN counted USING (bin)"""

INCOME_BOX_STATS_SQL = """WITH raw AS (
  SELECT * REPLACE (CASE WHEN isnan(Income) THEN NULL ELSE Income END AS Income)
  FROM marketing_customers
),
dist AS (SELECT * FROM raw QUALIFY row_number() OVER (PARTITION BY ID ORDER BY ID) = 1),
fill AS (SELECT median(Income) AS m FROM dist),
v AS (SELECT coalesce(Income, m) AS x FROM dist, fill),
q AS (
  SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
         quantile_cont(x, 0.75) AS q3 FROM v
),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence,
             q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT q1, median, q3, iqr, lower_fence, upper_fence,
       min(x) FILTER (WHERE x >= lower_fence) AS lower_whisker,
       max(x) FILTER (WHERE x <= upper_fence) AS upper_whisker,
       count(*) FILTER (WHERE x < lower_fence) AS outliers_low,
       count(*) FILTER (WHERE x > upper_fence) AS outliers_high
FROM v, f GROUP BY ALL"""

DESCRIBE_FEATURES_SQL = f"WITH {_CLEANED[1:]},{_ENGINEERED[1:]}\n" + "\nUNION ALL ".join(
    f"SELECT '{f}' AS feature, count({f}) AS count, avg(CAST({f} AS DOUBLE)) AS mean, "
    f"stddev_samp(CAST({f} AS DOUBLE)) AS std, CAST(min({f}) AS DOUBLE) AS min, "
    f"quantile_cont(CAST({f} AS DOUBLE), 0.25) AS q25, quantile_cont(CAST({f} AS DOUBLE), 0.5) AS q50, "
    f"quantile_cont(CAST({f} AS DOUBLE), 0.75) AS q75, CAST(max({f}) AS DOUBLE) AS max FROM engineered"
    for f in ["Recency", "TotalPurchases", "TotalSpend"])

PREVIEW_ROWS_SQL = """SELECT * FROM marketing_customers
QUALIFY row_number() OVER (PARTITION BY ID ORDER BY ID) = 1
ORDER BY ID LIMIT 5"""

# ------------------------------------------------------------ saved models

_WITH_LABELLED = f"WITH {_CLEANED[1:]},{_labelled()[1:]}\n"

SCORE_CUSTOMER_TABLE_SQL = _WITH_LABELLED + """SELECT ID, model_id, segment_id, spend_rank, segment_name,
       color, icon, description, strategy, traits, action FROM labelled"""

SEGMENT_SIZES_SQL = _WITH_LABELLED + "SELECT segment_id, count(*) AS customers FROM labelled GROUP BY 1"

SEGMENT_PROFILES_SQL = _WITH_LABELLED + "\nUNION ALL ".join(
    f"SELECT segment_id, any_value(segment_name) AS segment_name, '{f}' AS feature, "
    f"avg(CAST({f} AS DOUBLE)) AS mean FROM labelled GROUP BY segment_id"
    for f in _MODEL_FEATURES)

ANALYSE_SEGMENTS_SQL = _WITH_LABELLED + "SELECT segment_id, any_value(segment_name) AS segment_name, " \
    "count(*) AS customers, " + ", ".join(
        f"round_even(avg(CAST({f} AS DOUBLE)), 2) AS {f}" for f in _MODEL_FEATURES) + \
    " FROM labelled GROUP BY segment_id"

NAME_SEGMENTS_BY_SPEND_SQL = _WITH_LABELLED + """, per AS (
  SELECT segment_id, avg(TotalSpend) AS avg_spend, any_value(spend_rank) AS saved_rank
  FROM labelled GROUP BY 1
), ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY avg_spend DESC, segment_id) AS INTEGER) AS observed_rank
  FROM per
)
SELECT r.segment_id, r.avg_spend, r.observed_rank, r.saved_rank,
       coalesce(c.segment_name, 'Segment ' || r.observed_rank) AS segment_name
FROM ranked r LEFT JOIN segment_catalog c ON c.spend_rank = r.observed_rank"""
NAME_SEGMENTS_BY_SPEND_SQL = NAME_SEGMENTS_BY_SPEND_SQL.replace("\n, per AS", ", per AS")

RANK_SEGMENTS_BY_SPEND_SQL = _WITH_LABELLED + """SELECT
  CAST(row_number() OVER (ORDER BY avg(TotalSpend) DESC, segment_id) AS INTEGER) AS position,
  segment_id, any_value(segment_name) AS segment_name, avg(TotalSpend) AS avg_spend
FROM labelled GROUP BY segment_id"""

SEGMENT_SUMMARY_SQL = _WITH_LABELLED + """SELECT segment_id, any_value(segment_name) AS segment_name,
  count(*) AS customers,
  round_even(100.0 * count(*) / sum(count(*)) OVER (), 1) AS customer_pct,
  round_even(avg(Income), 0) AS avg_income, round_even(avg(TotalSpend), 0) AS avg_spend,
  round_even(avg(Age), 0) AS avg_age, round_even(avg(TotalPurchases), 1) AS avg_purchases,
  round_even(avg(NumWebVisitsMonth), 1) AS avg_web_visits,
  round_even(avg(NumDealsPurchases), 2) AS avg_deals
FROM labelled GROUP BY segment_id"""

REVENUE_SHARE_SQL = _WITH_LABELLED + """SELECT segment_id, any_value(segment_name) AS segment_name,
  CAST(sum(TotalSpend) AS BIGINT) AS revenue,
  coalesce(100.0 * sum(TotalSpend) / nullif(sum(sum(TotalSpend)) OVER (), 0), 0) AS revenue_pct
FROM labelled GROUP BY segment_id"""

REVENUE_CONCENTRATION_SQL = _WITH_LABELLED + """, name AS (
  SELECT segment_name AS n FROM segment_catalog WHERE spend_rank = 1
)
SELECT any_value(n) AS segment_name,
  coalesce(100.0 * count(*) FILTER (WHERE segment_name = n) / nullif(count(*), 0), 0) AS customer_pct,
  coalesce(100.0 * coalesce(sum(TotalSpend) FILTER (WHERE segment_name = n), 0)
           / nullif(sum(TotalSpend), 0), 0) AS revenue_pct
FROM labelled, name""".replace("\n, name AS", ", name AS")

COMPARATIVE_METRICS_SQL = _WITH_LABELLED + """SELECT segment_id, any_value(segment_name) AS segment_name,
  avg(TotalSpend) / nullif(min(avg(TotalSpend)) OVER (), 0) AS spend_ratio,
  100.0 * sum(NumDealsPurchases) / nullif(sum(TotalPurchases), 0) AS deal_share_pct,
  CAST(rank() OVER (ORDER BY avg(NumWebVisitsMonth) DESC) AS INTEGER) AS web_visit_rank
FROM labelled GROUP BY segment_id"""

CAMPAIGN_RESPONSE_BY_SEGMENT_SQL = _WITH_LABELLED + """SELECT segment_id,
  any_value(segment_name) AS segment_name, count(*) AS customers,
  avg(CAST(Response AS DOUBLE)) AS response_rate, avg(CAST(Complain AS DOUBLE)) AS complain_rate,
  avg(CAST(TotalCampaignsAccepted AS DOUBLE)) AS avg_campaigns
FROM labelled GROUP BY segment_id"""

SEGMENT_DISTINCT_COUNT_SQL = _WITH_LABELLED + \
    "SELECT count(DISTINCT segment_id) AS segments, count(*) AS customers FROM labelled"

INERTIA_FOR_SAVED_MODEL_SQL = _WITH_LABELLED + \
    "SELECT 7001::BIGINT AS model_id, count(*) AS customers, sum(d2) AS inertia FROM labelled"


def _silhouette(space: str) -> str:
    if space == "raw":
        vec = "[" + ", ".join(f"CAST({f} AS DOUBLE)" for f in _MODEL_FEATURES) + "]"
    else:
        vec = ("list_transform(range(1, 9), lambda i: ((" + _FEATURE_MAP.replace("CAST(", "CAST(l.") +
               ")[m.features[i]] - m.feature_mean[i]) / CASE WHEN m.feature_std[i] = 0 THEN 1 "
               "ELSE m.feature_std[i] END)")
    source = ("labelled l" if space == "raw" else
              "labelled l, (SELECT * FROM model_labelled LIMIT 1) m")
    vec = vec if space != "raw" else vec.replace("CAST(", "CAST(l.")
    return _WITH_LABELLED + f""", pts AS (
  SELECT l.ID, l.segment_id, {vec} AS v FROM {source}
), sizes AS (SELECT segment_id, count(*) AS n FROM pts GROUP BY 1),
pair AS (
  SELECT a.ID, a.segment_id AS own, b.segment_id AS other,
         sum(sqrt(list_sum(list_transform(range(1, 9), lambda i: pow(a.v[i] - b.v[i], 2))))) AS s
  FROM pts a, pts b GROUP BY 1, 2, 3
), ab AS (
  SELECT p.ID, p.own,
         max(CASE WHEN p.other = p.own THEN p.s / nullif(z.n - 1, 0) END) AS a,
         min(CASE WHEN p.other <> p.own THEN p.s / z.n END) AS b,
         max(CASE WHEN p.other = p.own THEN z.n END) AS n_own
  FROM pair p JOIN sizes z ON z.segment_id = p.other GROUP BY 1, 2
)
SELECT 7001::BIGINT AS model_id, count(*) AS points,
       avg(CASE WHEN b IS NULL THEN NULL WHEN n_own <= 1 THEN 0.0
                WHEN greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END) AS silhouette
FROM ab""".replace("\n, pts AS", ", pts AS")


SILHOUETTE_RAW_SQL = _silhouette("raw")
SILHOUETTE_SCALED_SQL = _silhouette("scaled")

CATALOGUE_LOOKUP_SQL = """SELECT m.model_id, m.segment_id, m.spend_rank, c.segment_name, c.color,
       c.icon, c.description, c.strategy, c.traits
FROM (SELECT DISTINCT model_id, segment_id, spend_rank FROM segment_models) m
LEFT JOIN segment_catalog c ON c.spend_rank = m.spend_rank"""

ACTION_TAGS_SQL = """SELECT m.model_id, m.segment_id, c.segment_name,
       coalesce(c.action, 'REVIEW') AS action
FROM (SELECT DISTINCT model_id, segment_id, spend_rank FROM segment_models) m
LEFT JOIN segment_catalog c ON c.spend_rank = m.spend_rank"""

SAVE_AND_RELOAD_MODEL_SQL = """SELECT * FROM segment_models WHERE model_id = 7001
QUALIFY row_number() OVER (PARTITION BY segment_id ORDER BY segment_id) = 1"""

SEGMENT_MIGRATION_BETWEEN_MODELS_SQL = (
    f"WITH {_CLEANED[1:]},{_labelled(7001, 'l_from')[1:]},{_labelled(7002, 'l_to')[1:]}\n"
    """SELECT f.segment_id AS from_segment_id, t.segment_id AS to_segment_id,
       any_value(f.segment_name) AS from_name, any_value(t.segment_name) AS to_name,
       count(*) AS customers
FROM l_from f JOIN l_to t USING (ID) GROUP BY 1, 2""")

# --------------------------------------------------------------- requests

_DISTINCT_REQUESTS = """
dreq AS (
  SELECT * FROM profile_requests
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY request_id) = 1
)"""

LATE_REQUEST_REPORT_SQL = f"""WITH {_DISTINCT_REQUESTS[1:]},
d AS (SELECT *, epoch_us(received_at) / 1e6 - epoch_us(sent_at) / 1e6 AS delay FROM dreq)
SELECT source, count(*) AS requests, count(*) FILTER (WHERE sent_at IS NULL) AS undated,
       count(*) FILTER (WHERE delay > 300) AS late, count(*) FILTER (WHERE delay < 0) AS early,
       max(delay) AS max_delay_seconds
FROM d GROUP BY source"""

REQUEST_REDELIVERY_AUDIT_SQL = """SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS rows, count(DISTINCT request_id) AS distinct_requests,
       count(*) - count(DISTINCT request_id) AS redelivered,
       count(*) FILTER (WHERE customer_id = 100) AS demo_rows
FROM profile_requests GROUP BY 1"""

_FIELDS = ["income", "age", "recency", "total_spend", "total_purchases", "num_web_visits_month",
           "num_deals_purchases", "customer_tenure"]
_DECIMALS = {"income", "total_spend"}
_DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _field(f: str) -> str:
    text = (f"regexp_replace(json_extract_string(vb, '$.{f}'), "
            f"'^\\s+|\\s+$', '', 'g')")
    num = f"TRY_CAST({text} AS DOUBLE)"
    ok = f"(regexp_matches({text}, '{_DECIMAL_RE}') AND isfinite({num}))"
    if f in _DECIMALS:
        return f"CASE WHEN {ok} THEN {num} END"
    return (f"CASE WHEN {ok} AND {num} = floor({num}) AND abs({num}) < 9.2e18 "
            f"THEN CAST({num} AS BIGINT) END")


def _problem(f: str) -> str:
    kind = "a finite number" if f in _DECIMALS else "a finite whole number"
    return (f"CASE WHEN json_extract_string(vb, '$.{f}') IS NULL THEN '{f}: missing or null' "
            f"WHEN v_{f} IS NULL THEN '{f}: not {kind}' END")


_PARSED = f""",
typed AS (
  SELECT *, {", ".join(f"{_field(f)} AS v_{f}" for f in _FIELDS)},
         coalesce(json_type(vb) = 'OBJECT', false) AS is_object, vb
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS vb FROM dreq)
),
parsed AS (
  SELECT request_id, sent_at, received_at, source, customer_id,
         CASE WHEN NOT is_object THEN 'body: not a JSON object'
              ELSE coalesce({", ".join(_problem(f) for f in _FIELDS)}) END AS error,
         is_object AND {" AND ".join(f"v_{f} IS NOT NULL" for f in _FIELDS)} AS valid,
         {", ".join(f"v_{f} AS {f}" for f in _FIELDS)}
  FROM typed
)"""

PARSE_PROFILE_REQUESTS_SQL = f"""WITH {_DISTINCT_REQUESTS[1:]}{_PARSED}
SELECT request_id, coalesce(valid, false) AS valid,
       {", ".join(f"CASE WHEN valid THEN {f} END AS {f}" for f in _FIELDS)},
       error
FROM parsed"""

INVALID_REQUEST_SUMMARY_SQL = f"""WITH {_DISTINCT_REQUESTS[1:]}{_PARSED}
SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, source, count(*) AS requests,
       count(*) FILTER (WHERE NOT coalesce(valid, false)) AS invalid,
       100.0 * count(*) FILTER (WHERE NOT coalesce(valid, false)) / count(*) AS invalid_pct
FROM parsed GROUP BY 1, 2"""

_REQUEST_MAP = "map([" + ", ".join(f"'{feat}'" for feat in
                                    ["Income", "Age", "Recency", "TotalSpend", "TotalPurchases",
                                     "NumWebVisitsMonth", "NumDealsPurchases", "CustomerTenure"]) + \
    "], [" + ", ".join(f"CAST(p.{f} AS DOUBLE)" for f in _FIELDS) + "])"

_SCORED_REQUESTS = f""",
model AS (
  SELECT * FROM segment_models WHERE model_id = 7001
  QUALIFY row_number() OVER (PARTITION BY segment_id ORDER BY segment_id) = 1
),
rdist AS (
  SELECT p.request_id, m.segment_id, m.spend_rank,
         list_sum(list_transform(range(1, len(m.features) + 1), lambda i:
           pow((({_REQUEST_MAP})[m.features[i]] - m.feature_mean[i])
               / CASE WHEN m.feature_std[i] = 0 THEN 1 ELSE m.feature_std[i] END
               - m.center[i], 2))) AS d2
  FROM parsed p, model m WHERE p.valid
),
rassign AS (
  SELECT * FROM rdist QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY d2, segment_id) = 1
),
scored AS (
  SELECT p.*, a.segment_id, c.segment_name, coalesce(c.action, 'REVIEW') AS action,
         coalesce(p.sent_at, p.received_at) AS event_time
  FROM parsed p JOIN rassign a USING (request_id)
  LEFT JOIN segment_catalog c ON c.spend_rank = a.spend_rank
)"""

_WITH_SCORED_REQUESTS = f"WITH {_DISTINCT_REQUESTS[1:]}{_PARSED}{_SCORED_REQUESTS}\n"

SCORE_PROFILE_BATCH_SQL = _WITH_SCORED_REQUESTS + \
    "SELECT request_id, received_at, customer_id, segment_id, segment_name, action FROM scored"

SCORE_PROFILE_STREAM_SQL = SCORE_PROFILE_BATCH_SQL

DAILY_SEGMENT_MIX_SQL = _WITH_SCORED_REQUESTS + """SELECT CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day,
  segment_id, any_value(segment_name) AS segment_name, count(*) AS requests,
  100.0 * count(*) / sum(count(*)) OVER (PARTITION BY CAST(event_time AT TIME ZONE 'UTC' AS DATE))
    AS share_pct
FROM scored GROUP BY 1, 2"""

LATEST_SEGMENT_PER_CUSTOMER_SQL = _WITH_SCORED_REQUESTS + """SELECT customer_id, request_id,
  event_time, segment_id, segment_name
FROM scored WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY event_time DESC, request_id DESC) = 1"""

SEGMENT_HISTORY_SQL = _WITH_SCORED_REQUESTS + """, moves AS (
  SELECT *, coalesce(segment_id <> lag(segment_id) OVER w, true) AS moved
  FROM scored WHERE customer_id IS NOT NULL WINDOW w AS (PARTITION BY customer_id ORDER BY event_time, request_id)),
numbered AS (
  SELECT *, sum(moved::INT) OVER (PARTITION BY customer_id ORDER BY event_time, request_id) AS stay_no FROM moves)
SELECT customer_id, stay_no::BIGINT AS stay_no, any_value(segment_id) AS segment_id,
  any_value(segment_name) AS segment_name, min(event_time) AS valid_from,
  lead(min(event_time)) OVER (PARTITION BY customer_id ORDER BY stay_no) AS valid_to, count(*) AS requests
FROM numbered GROUP BY customer_id, stay_no"""

STREAM_SEGMENT_COUNTS_HOURLY_SQL = _WITH_SCORED_REQUESTS + """SELECT
  date_trunc('hour', event_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
  segment_id, any_value(segment_name) AS segment_name, count(DISTINCT request_id) AS requests
FROM scored WHERE received_at <= event_time + INTERVAL 2 HOUR
GROUP BY 1, 2"""

FEATURE_DRIFT_BY_DAY_SQL = f"WITH {_DISTINCT_REQUESTS[1:]}{_PARSED}" + """,
model AS (SELECT * FROM segment_models WHERE model_id = 7001 LIMIT 1),
valid AS (SELECT *, CAST(coalesce(sent_at, received_at) AT TIME ZONE 'UTC' AS DATE) AS day
          FROM parsed WHERE valid),
long AS (
""" + "\n  UNION ALL ".join(
    f"SELECT day, '{feat}' AS feature, CAST({f} AS DOUBLE) AS x FROM valid"
    for f, feat in zip(_FIELDS, ["Income", "Age", "Recency", "TotalSpend", "TotalPurchases",
                                 "NumWebVisitsMonth", "NumDealsPurchases", "CustomerTenure"])) + """
)
SELECT day, feature, count(*) AS requests, avg(x) AS mean,
       (avg(x) - any_value(m.feature_mean[list_position(m.features, feature)]))
       / any_value(CASE WHEN m.feature_std[list_position(m.features, feature)] = 0 THEN 1
                        ELSE m.feature_std[list_position(m.features, feature)] END) AS shift
FROM long, model m GROUP BY day, feature"""
