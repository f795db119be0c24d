"""Jobs that score the customer base with a saved model and report on segments.

"Labelled customers" are the engineered customers (features computed at the
model's own `as_of`), each assigned to the nearest centroid of the saved model
and joined to the segment catalogue by spend rank.  Scoring is a projection,
so every report below is one scan, one de-duplicating shuffle and one small
aggregation by segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmentum import config
from segmentum.operators import evaluation, features, reporting, scoring, silhouette_bound
from segmentum.plans import customers
from segmentum.sources import models as model_io
from segmentum.sources import registry, storage, tables

SCORED_COLUMNS = ["ID", "model_id", "segment_id", "spend_rank", "segment_name", "color", "icon",
                  "description", "strategy", "traits", "action"]


def segment_models(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_segment_models(spark, tables.table_path(folder, "segment_models"))


def segment_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_segment_catalog(spark, tables.table_path(folder, "segment_catalog"))


def saved_model(spark: SparkSession, folder: str,
                model_id: int = config.DEFAULT_MODEL_ID) -> scoring.SegmentModel:
    """One model of the registry, published ones included; an unknown id fails."""
    return scoring.load_model(registry.all_models(spark, folder), model_id)


def labelled_customers(spark: SparkSession, folder: str,
                       model_id: int = config.DEFAULT_MODEL_ID) -> tuple[DataFrame, scoring.SegmentModel]:
    """Engineered customers at the model's as_of, scored and catalogued."""
    model = saved_model(spark, folder, model_id)
    eng = customers.engineered(spark, folder, as_of=model.as_of)
    scored = scoring.assign_segments(eng, model)
    return scoring.attach_catalogue(scored, segment_catalog(spark, folder),
                                    model.spend_rank.values()), model


def score_customer_table(spark: SparkSession, folder: str,
                         model_id: int = config.DEFAULT_MODEL_ID) -> DataFrame:
    """Every customer's segment under a saved model, with catalogue fields; written out."""
    labelled, _ = labelled_customers(spark, folder, model_id)
    return storage.materialise(labelled.select(*SCORED_COLUMNS), storage.scratch_path(spark, "scored"))


def segment_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per segment id."""
    labelled, _ = labelled_customers(spark, folder)
    return reporting.segment_sizes(labelled)


def segment_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of each unscaled model feature per segment, long form."""
    labelled, model = labelled_customers(spark, folder)
    return reporting.segment_profiles(labelled, list(model.features))


def analyse_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Count and rounded feature means per segment; writes the profile table,
    the two-component projection and its explained variance."""
    labelled, model = labelled_customers(spark, folder)
    profile = reporting.analyse_segments(labelled, list(model.features))
    path = storage.scratch_path(spark, "analysis")
    pca = evaluation.fit_pca(labelled, list(model.features))
    labelled.select("ID", "segment_name", *[c.alias(n) for n, c in evaluation.pca_columns(pca).items()]) \
        .write.mode("overwrite").parquet(f"{path}/projection")
    evaluation.explained_variance(spark, pca).write.mode("overwrite").parquet(f"{path}/explained_variance")
    return storage.materialise(profile, f"{path}/profile")


def name_segments_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Observed mean-spend rank of each segment, its saved rank and bound name."""
    labelled, model = labelled_customers(spark, folder)
    named = reporting.name_by_spend(labelled, segment_catalog(spark, folder))
    saved = scoring.rank_lookup(F.col("segment_id"), model.spend_rank)
    return named.withColumn("saved_rank", saved).select(
        "segment_id", "avg_spend", "observed_rank", "saved_rank", "segment_name")


def rank_segments_by_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Segments ordered by mean spend, highest first."""
    labelled, _ = labelled_customers(spark, folder)
    return reporting.spend_ranking(labelled)


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Size, share and rounded averages per segment."""
    labelled, _ = labelled_customers(spark, folder)
    return reporting.segment_summary(labelled)


def revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and revenue share per segment."""
    labelled, _ = labelled_customers(spark, folder)
    return reporting.revenue_share(labelled)


def top_segment_name(spark: SparkSession, folder: str) -> str | None:
    """Catalogue name of spend rank 1 (one row of a table unique by rank)."""
    row = segment_catalog(spark, folder).where(F.col("spend_rank") == 1).select("segment_name").first()
    return None if row is None else row["segment_name"]


def revenue_concentration(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """One named segment's share of customers against its share of revenue."""
    labelled, _ = labelled_customers(spark, folder)
    return reporting.revenue_concentration(
        labelled, top_segment_name(spark, folder) if name is None else name)


def comparative_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Spend ratio, deal share and web-visit rank per segment."""
    labelled, _ = labelled_customers(spark, folder)
    return reporting.comparative_metrics(labelled)


def campaign_response_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Response, complaint and campaign acceptance rates per segment."""
    labelled, _ = labelled_customers(spark, folder)
    return reporting.campaign_response(labelled)


def churn_risk_by_segment(spark: SparkSession, folder: str,
                          threshold: int = config.CHURN_RECENCY_DAYS) -> DataFrame:
    """Share of each segment's customers whose last purchase is too long ago."""
    labelled, _ = labelled_customers(spark, folder)
    return reporting.churn_risk(labelled, threshold)


def reengagement_contact_list(spark: SparkSession, folder: str,
                              action: str = config.REENGAGEMENT_ACTION) -> DataFrame:
    """Customers to win back, most active site visitors first; writes the list."""
    labelled, _ = labelled_customers(spark, folder)
    chosen = labelled.where(F.col("action") == action).select("ID", "segment_id", "segment_name", "NumWebVisitsMonth")
    ranked = reporting.number_in_order(chosen, [F.desc("NumWebVisitsMonth"), F.asc("ID")], "contact_order")
    path = storage.job_path(spark, "contact-list", folder)
    return spark.read.parquet(storage.publish(
        ranked.select("contact_order", "ID", "segment_id", "segment_name", "NumWebVisitsMonth"), path))


def segment_distinct_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct segments in use among labelled customers."""
    labelled, _ = labelled_customers(spark, folder)
    return reporting.distinct_segments(labelled)


def inertia_for_saved_model(spark: SparkSession, folder: str,
                            model_id: int = config.DEFAULT_MODEL_ID) -> DataFrame:
    """Sum of squared standardised distances to the assigned centroids."""
    labelled, model = labelled_customers(spark, folder, model_id)
    return labelled.agg(
        F.lit(model.model_id).cast("bigint").alias("model_id"),
        F.count(F.lit(1)).alias("customers"),
        F.sum(scoring.distance_to_assigned(model)).alias("inertia"),
    )


def _labelling(model: scoring.SegmentModel) -> evaluation.Labelling:
    return evaluation.Labelling("segment_id", tuple(model.segment_ids))


def silhouette_raw(spark: SparkSession, folder: str,
                   model_id: int = config.DEFAULT_MODEL_ID) -> DataFrame:
    """Exact mean Euclidean silhouette of the saved model's labels, unscaled features."""
    labelled, model = labelled_customers(spark, folder, model_id)
    scores = evaluation.silhouette_exact(labelled, "ID", list(model.features), [_labelling(model)])
    return scores.select(F.lit(model.model_id).cast("bigint").alias("model_id"),
                         "points", "silhouette")


def silhouette_scaled(spark: SparkSession, folder: str,
                      model_id: int = config.DEFAULT_MODEL_ID) -> DataFrame:
    """Exact mean Euclidean silhouette in the model's standardised space."""
    labelled, model = labelled_customers(spark, folder, model_id)
    z = scoring.standardised_features(model)
    names = [f"z_{i}" for i in range(len(z))]
    points = labelled.select("ID", "segment_id", *[c.alias(n) for c, n in zip(z, names)])
    scores = evaluation.silhouette_exact(points, "ID", names, [_labelling(model)])
    return scores.select(F.lit(model.model_id).cast("bigint").alias("model_id"),
                         "points", "silhouette")


def sampled_silhouette(spark: SparkSession, folder: str,
                       model_id: int = config.DEFAULT_MODEL_ID) -> DataFrame:
    """Raw silhouette estimated from a bounded probe sample, linear in the table."""
    labelled, model = labelled_customers(spark, folder, model_id)
    est = evaluation.silhouette_sampled(labelled, "ID", list(model.features), _labelling(model))
    return est.select(F.lit(model.model_id).cast("bigint").alias("model_id"),
                      "sample_size", "silhouette")


def silhouette_within_error(spark: SparkSession, folder: str, model_id: int = config.DEFAULT_MODEL_ID,
                            error: float = 0.02) -> DataFrame:
    """Raw silhouette that is certain to be within `error` of the exact one, over all customers."""
    labelled, model = labelled_customers(spark, folder, model_id)
    found = silhouette_bound.silhouette_within(labelled, "ID", list(model.features), _labelling(model), error)
    return found.select(F.lit(model.model_id).cast("bigint").alias("model_id"), "points", "silhouette",
                        F.lit(error).alias("largest_error"))


def _pca(spark: SparkSession, folder: str):
    labelled, model = labelled_customers(spark, folder)
    return labelled, model, evaluation.fit_pca(labelled, list(model.features))


def pca_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Each labelled customer on the first two principal components."""
    labelled, _, pca = _pca(spark, folder)
    cols = evaluation.pca_columns(pca)
    return labelled.select("ID", "segment_name", cols["PC1"].alias("PC1"), cols["PC2"].alias("PC2"))


def pca_explained_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Share of variance explained by the first two components."""
    _, _, pca = _pca(spark, folder)
    return evaluation.explained_variance(spark, pca)


def pca_segment_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Mean position of each segment in the projection."""
    projection = pca_projection(spark, folder)
    return projection.groupBy("segment_name").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("PC1").alias("pc1_mean"),
        F.avg("PC2").alias("pc2_mean"))


def model_summary(spark: SparkSession, folder: str,
                  model_id: int = config.DEFAULT_MODEL_ID) -> DataFrame:
    """One-row model header: customers, segments, algorithm, features,
    silhouette and the variance explained by two components."""
    labelled, model = labelled_customers(spark, folder, model_id)
    pca = evaluation.fit_pca(labelled, list(model.features))
    sil = evaluation.silhouette_exact(labelled, "ID", list(model.features), [_labelling(model)]) \
        .first()["silhouette"]
    return labelled.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_distinct("segment_id").alias("num_segments"),
        F.lit("K-Means").alias("algorithm"),
        F.lit(len(model.features)).cast("int").alias("features_used"),
        F.lit(sil).cast("double").alias("silhouette_score"),
        F.lit(float(sum(pca.explained_ratio[:2]))).alias("pca_variance_explained"),
    )


def segment_migration_between_models(spark: SparkSession, folder: str,
                                     model_from: int = config.DEFAULT_MODEL_ID,
                                     model_to: int = config.SECOND_MODEL_ID) -> DataFrame:
    """Customers per (segment under model_from, segment under model_to).

    Both models score the same cleaned rows in one projection - features are
    computed at each model's own as_of - so there is no join of two scored
    tables: one scan, one aggregation over k × k groups.
    """
    m_from, m_to = saved_model(spark, folder, model_from), saved_model(spark, folder, model_to)
    clean = customers.cleaned(spark, folder).table
    cols = {}
    for tag, model in (("from", m_from), ("to", m_to)):
        derived = features.derived_columns(model.as_of)
        x = [derived[c] if c in derived else F.col(f"`{c}`").cast("double") for c in model.features]
        z = [(xi.cast("double") - F.lit(m)) / F.lit(s if s else 1.0)
             for xi, m, s in zip(x, model.mean, model.std)]
        cols[f"{tag}_segment_id"] = scoring.nearest_center(z, model.centers)
        cols[f"{tag}_kept"] = derived["Age"] <= F.lit(config.AGE_LIMIT)
    both = (clean.select(*[c.alias(n) for n, c in cols.items()])
            .where(F.col("from_kept") & F.col("to_kept")))
    counts = both.groupBy("from_segment_id", "to_segment_id").agg(F.count(F.lit(1)).alias("customers"))
    catalog = segment_catalog(spark, folder)

    def names(model, tag):
        ranks = scoring.catalogue_for_ranks(catalog, model.spend_rank.values()) \
            .select("spend_rank", F.col("segment_name").alias(f"{tag}_name"))
        seg = F.col(f"{tag}_segment_id")
        return ranks, scoring.rank_lookup(seg, model.spend_rank).alias(f"{tag}_rank")

    ranks_from, rank_from = names(m_from, "from")
    ranks_to, rank_to = names(m_to, "to")
    out = (counts.select("*", rank_from, rank_to)
           .join(ranks_from.withColumnRenamed("spend_rank", "from_rank"), "from_rank", "left")
           .join(ranks_to.withColumnRenamed("spend_rank", "to_rank"), "to_rank", "left"))
    return out.select("from_segment_id", "to_segment_id", "from_name", "to_name", "customers")


def catalogue_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue fields for every segment of every saved model."""
    models = segment_models(spark, folder).dropDuplicates(["model_id", "segment_id"])
    catalog = segment_catalog(spark, folder)
    return (models.join(catalog, on="spend_rank", how="left")
            .select("model_id", "segment_id", "spend_rank", *scoring.CATALOGUE_FIELDS))


def action_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign action per segment of every saved model, REVIEW by default."""
    models = segment_models(spark, folder).dropDuplicates(["model_id", "segment_id"])
    catalog = segment_catalog(spark, folder)
    return (models.join(catalog, on="spend_rank", how="left")
            .select("model_id", "segment_id", "segment_name",
                    reporting.action_with_default().alias("action")))


def save_and_reload_model(spark: SparkSession, folder: str,
                          model_id: int = config.DEFAULT_MODEL_ID) -> DataFrame:
    """Save a model, load it back (primary location, else fallback) and return it."""
    rows = segment_models(spark, folder).where(F.col("model_id") == F.lit(model_id)) \
        .dropDuplicates(["model_id", "segment_id"])
    base = storage.job_path(spark, "saved-model", folder, model_id)
    primary, fallback = f"{base}/primary", f"{base}/fallback"
    model_io.save_model(rows, primary)
    loaded = model_io.load_model_rows(spark, primary, fallback)
    if loaded.where(F.col("model_id") == F.lit(model_id)).limit(1).count() == 0:
        raise ValueError(f"unknown model_id {model_id}")
    return loaded


def segment_analytics_report(spark: SparkSession, folder: str,
                             model_id: int = config.DEFAULT_MODEL_ID) -> DataFrame:
    """The nested analytics document, one row.

    total_customers, num_segments, model_info (algorithm, features used,
    silhouette estimated from a bounded probe sample, PCA variance explained),
    segments (per-segment figures with catalogue fields, revenue and action,
    ordered by id) and key_insights (comparative findings computed from the
    segment rows).  One aggregation by segment feeds everything; the document
    is assembled from k rows.
    """
    labelled, model = labelled_customers(spark, folder, model_id)
    feats = list(model.features)
    sil = evaluation.silhouette_sampled(labelled, "ID", feats, _labelling(model)).first()
    pca = evaluation.fit_pca(labelled, feats)
    per = labelled.groupBy("segment_id", "segment_name", "color", "icon", "description", "strategy",
                           "traits", "action").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("Income").alias("avg_income"), F.avg("TotalSpend").alias("avg_spend"),
        F.avg("TotalPurchases").alias("avg_purchases"),
        F.avg("NumWebVisitsMonth").alias("avg_web_visits"),
        F.avg("NumDealsPurchases").alias("avg_deals"), F.avg("Age").alias("avg_age"),
        F.sum("TotalSpend").alias("revenue"), F.sum("NumDealsPurchases").alias("deals"),
        F.sum("TotalPurchases").alias("purchases"))
    everyone = Window.partitionBy()
    derived = per.select(
        "*",
        (100.0 * F.col("count") / F.sum("count").over(everyone)).alias("percentage"),
        F.coalesce(F.try_divide(100.0 * F.col("revenue"), F.sum("revenue").over(everyone)),
                   F.lit(0.0)).alias("revenue_pct"),
        F.try_divide(F.col("avg_spend"), F.min("avg_spend").over(everyone)).alias("spend_ratio"),
        F.try_divide(100.0 * F.col("deals"), F.col("purchases")).alias("deal_share_pct"),
        F.rank().over(Window.orderBy(F.col("avg_web_visits").desc())).alias("web_visit_rank"),
        F.row_number().over(Window.orderBy(F.col("avg_spend").desc(), "segment_id")).alias("spend_position"),
    )
    segment = F.struct(
        F.col("segment_id").alias("id"), F.col("segment_name").alias("name"), "count",
        F.bround("percentage", 1).alias("percentage"), F.bround("avg_income", 0).alias("avg_income"),
        F.bround("avg_spend", 0).alias("avg_spend"), F.bround("avg_purchases", 1).alias("avg_purchases"),
        F.bround("avg_web_visits", 1).alias("avg_web_visits"), F.bround("avg_deals", 2).alias("avg_deals"),
        F.bround("avg_age", 0).alias("avg_age"), "color", "icon", "description", "strategy", "traits",
        F.col("revenue").cast("bigint").alias("revenue"), F.bround("revenue_pct", 1).alias("revenue_pct"),
        "action")

    def insight(title, detail, kind):
        return F.struct(F.lit(title).alias("title"), detail.alias("detail"), F.lit(kind).alias("type"))

    def top(column: str):
        return F.max_by(F.col(column), -F.col("spend_position"))

    insights = F.array(
        insight("Spend gap",
                F.format_string("%s spend %.1fx as much as the lowest-spending segment",
                                top("segment_name"), top("spend_ratio")), "revenue"),
        insight("Revenue concentration",
                F.format_string("%s are %.1f%% of customers but bring %.1f%% of revenue",
                                top("segment_name"), top("percentage"), top("revenue_pct")), "revenue"),
        insight("Deal seekers",
                F.format_string("%s make %.1f%% of their purchases on a deal",
                                F.max_by("segment_name", "deal_share_pct"), F.max("deal_share_pct")),
                "behaviour"),
        insight("Most site visits",
                F.format_string("%s visit the site most, %.1f times a month",
                                F.max_by("segment_name", "avg_web_visits"), F.max("avg_web_visits")),
                "engagement"),
    )
    model_info = F.struct(
        F.lit("K-Means").alias("algorithm"), F.lit(len(feats)).alias("features_used"),
        F.lit(sil["silhouette"] if sil else None).cast("double").alias("silhouette_score"),
        F.lit(sil["sample_size"] if sil else 0).cast("bigint").alias("silhouette_sample_size"),
        F.lit(float(sum(pca.explained_ratio[:2]))).alias("pca_variance_explained"))
    return derived.agg(
        F.sum("count").cast("bigint").alias("total_customers"),
        F.count(F.lit(1)).alias("num_segments"),
        model_info.alias("model_info"),
        F.sort_array(F.collect_list(segment)).alias("segments"),
        insights.alias("key_insights"),
    )
