"""Principal-component jobs on scaled account features and on embeddings,
plus the wide-vector K-Means and silhouette jobs on embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens import SPEND_FEATURES
from spendlens.operators import pca, silhouette
from spendlens.operators.features import apply_scaler, fit_scaler
from spendlens.operators.kmeans import FitSpec, fit_kmeans, nearest_rows
from spendlens.plans.diagnostics import with_channel_label
from spendlens.sources.accounts import accounts, prior_labels, read_table, valid_accounts
from spendlens.sources.embeddings import valid_vectors
from spendlens.storage import materialize, scratch_path, spread

EMBED_DIM = 64


def _scaled(spark, data_dir):
    valid = valid_accounts(accounts(spark, data_dir))
    return apply_scaler(valid, fit_scaler(valid), "account_id", keep=["channel"])


def _vector():
    return F.array(*[F.col(c) for c in SPEND_FEATURES])


def pca_fit(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Variance ratios, loadings and leading feature of the first k components of the scaled features."""
    model = pca.fit_pca(_scaled(spark, data_dir), _vector(), len(SPEND_FEATURES))
    return pca.loadings_frame(spark, model, SPEND_FEATURES, k)


def pca_projection(spark: SparkSession, data_dir: str, scheme: str = "k2", out_dir: str | None = None) -> DataFrame:
    """Component scores per valid account with its stored segment and channel label.

    The scores and the loadings are written as Parquet.
    """
    scaled = _scaled(spark, data_dir)
    model = pca.fit_pca(scaled, _vector(), len(SPEND_FEATURES))
    pc1, pc2 = pca.project([F.col(c) for c in SPEND_FEATURES], model, 2)
    labels = prior_labels(spark, data_dir, scheme).select("account_id", "segment")
    scored = with_channel_label(spark, data_dir, scaled.select("account_id", "channel", pc1.alias("pc1"),
                                                               pc2.alias("pc2")))
    out = scored.join(labels, "account_id", "left").select("account_id", "pc1", "pc2", "segment", "channel_label")
    out_dir = out_dir or scratch_path(spark, "pca_projection")
    out.write.parquet(f"{out_dir}/pca_scores")
    pca.loadings_frame(spark, model, SPEND_FEATURES, 2).write.parquet(f"{out_dir}/pca_loadings")
    return spark.read.parquet(f"{out_dir}/pca_scores")


def _embeddings(spark, data_dir) -> DataFrame:
    return valid_vectors(read_table(spark, data_dir, "embeddings"), "embedding", EMBED_DIM)


def embedding_pca(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Explained variance and leading dimension of the top components of the embedding vectors."""
    model = pca.fit_pca(_embeddings(spark, data_dir), F.col("embedding"), EMBED_DIM)
    return pca.variance_frame(spark, model, k)


def embedding_clustering(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 42,
                         n_init: int = 20) -> DataFrame:
    """K-Means on 64-dimensional embedding vectors: one cluster per kept vector."""
    rows = _embeddings(spark, data_dir)
    points = materialize(spread(rows.select(F.col("vec_id").alias("id"), F.col("embedding").alias("x")), "id"))
    fitted = next(iter(fit_kmeans(points, [FitSpec(k, seed, 0, n_init)], EMBED_DIM).values()))
    return nearest_rows(points, fitted.centroids, EMBED_DIM).select(F.col("id").alias("vec_id"), "cluster")


def embedding_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette of the given labels on embedding vectors: per label and overall."""
    rows = _embeddings(spark, data_dir).filter(F.col("label").isNotNull())
    dims = [f"e{i}" for i in range(EMBED_DIM)]
    wide = rows.select("vec_id", "label", *[F.col("embedding")[i].alias(c) for i, c in enumerate(dims)])
    samples = silhouette.silhouette_samples(wide, "vec_id", dims, ["label"])
    overall = samples.agg(F.avg("s").alias("overall"))
    per = samples.groupBy(F.col("segment").alias("label")).agg(F.count(F.lit(1)).alias("n"),
                                                               F.avg("s").alias("mean_s"))
    value = overall.collect()[0]["overall"]
    return per.select("label", "n", "mean_s", F.lit(value).cast("double").alias("overall"))
