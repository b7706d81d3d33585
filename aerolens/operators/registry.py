"""Model registry views over the append-only model archive (one row per stored model version)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

METRICS = ["train_rmse", "train_mae", "train_r2", "test_rmse", "test_mae", "test_r2"]


def latest_versions(archive: DataFrame) -> DataFrame:
    """The latest version of each model name: largest trained_at, then largest archive_id."""
    cols = [c for c in archive.columns if c != "model_name"]
    return (
        archive.groupBy("model_name")
        .agg(F.max_by(F.struct(*cols), F.struct("trained_at", "archive_id")).alias("r"))
        .select("model_name", "r.*")
    )


def best_model(archive: DataFrame) -> DataFrame:
    """The model to serve: the newest flagged best among the latest versions, else the highest test R²
    (a missing score counts as 0; ties by name)."""
    latest = latest_versions(archive)
    flagged = F.coalesce(F.col("is_best"), F.lit(False))
    any_flag = F.max(flagged.cast("int")).over(Window.partitionBy(F.lit(1)))
    r2 = F.coalesce(F.col("metrics.test_r2"), F.lit(0.0))
    ranked = latest.select(
        "*", flagged.alias("_flag"), any_flag.alias("_any"), r2.alias("_r2")
    )
    ordered = ranked.orderBy(
        F.col("_flag").desc(),
        F.when(F.col("_flag"), F.col("trained_at")).desc_nulls_last(),
        F.when(F.col("_flag"), F.col("archive_id")).desc_nulls_last(),
        F.col("_r2").desc(),
        F.col("model_name").asc(),
    ).limit(1)
    return ordered.select(
        "model_name", "archive_id", "version", "trained_at", "model_path",
        F.col("metrics.test_r2").alias("test_r2"),
        F.when(F.col("_any") == 1, F.lit("flag")).otherwise(F.lit("score")).alias("chosen_by"),
    )


_LATEST_SQL = (
    "latest AS (SELECT * FROM model_archive QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY trained_at DESC, archive_id DESC) = 1)"
)

BEST_MODEL_SQL = (
    "WITH " + _LATEST_SQL + ", f AS (SELECT *, coalesce(is_best, false) AS flag, max(CAST(coalesce(is_best, false) AS INTEGER)) OVER () AS any_flag FROM latest) "
    "SELECT model_name, archive_id, version, timezone('UTC', trained_at) AS trained_at, model_path, metrics.test_r2 AS test_r2, "
    "CASE WHEN any_flag = 1 THEN 'flag' ELSE 'score' END AS chosen_by FROM f "
    "ORDER BY flag DESC, CASE WHEN flag THEN trained_at END DESC NULLS LAST, CASE WHEN flag THEN archive_id END DESC NULLS LAST, "
    "coalesce(metrics.test_r2, 0) DESC, model_name LIMIT 1"
)


def model_catalog(archive: DataFrame) -> DataFrame:
    """Latest version of every model with metrics and a readable name; flagged best first, then by test R²."""
    latest = latest_versions(archive)
    w = Window.partitionBy(F.lit(1)).orderBy(
        F.coalesce(F.col("is_best"), F.lit(False)).desc(), F.col("metrics.test_r2").desc_nulls_last(), F.col("model_name")
    )
    return latest.select(
        F.row_number().over(w).alias("position"),
        "model_name",
        F.initcap(F.replace(F.col("model_name"), F.lit("_"), F.lit(" "))).alias("display_name"),
        "version",
        "trained_at",
        F.coalesce(F.col("is_best"), F.lit(False)).alias("is_best"),
        *[F.col(f"metrics.{m}").alias(m) for m in METRICS],
        F.size("feature_names").alias("feature_count"),
    )


MODEL_CATALOG_SQL = (
    "WITH " + _LATEST_SQL + " SELECT CAST(row_number() OVER (ORDER BY coalesce(is_best, false) DESC, metrics.test_r2 DESC NULLS LAST, model_name) AS INTEGER) AS position, "
    "model_name, list_aggr(list_transform(string_split(replace(model_name, '_', ' '), ' '), lambda x: upper(x[1]) || lower(x[2:])), 'string_agg', ' ') AS display_name, "
    "version, timezone('UTC', trained_at) AS trained_at, coalesce(is_best, false) AS is_best, "
    + ", ".join(f"metrics.{m} AS {m}" for m in METRICS)
    + ", CAST(len(feature_names) AS INTEGER) AS feature_count FROM latest"
)


def training_history(archive: DataFrame, limit: int = 10) -> DataFrame:
    """The newest training runs (a run is a run_id, timed by its earliest trained_at) with every
    model's metrics and the best model's name."""
    per_model = (
        archive.groupBy("run_id", "model_name")
        .agg(
            F.max_by(F.col("metrics"), F.col("archive_id")).alias("metrics"),
            F.count(F.lit(1)).alias("n"),
            F.min("trained_at").alias("t"),
            F.max(F.coalesce(F.col("is_best"), F.lit(False)).cast("int")).alias("best"),
        )
    )
    runs = per_model.groupBy("run_id").agg(
        F.min("t").alias("ts"),
        F.max(F.when(F.col("best") == 1, F.col("model_name"))).alias("best_model"),
        F.sum("n").cast("int").alias("models_count"),
        F.map_from_entries(F.collect_list(F.struct("model_name", "metrics"))).alias("models"),
    )
    top = runs.orderBy(F.col("ts").desc(), F.col("run_id").desc()).limit(limit)
    w = Window.partitionBy(F.lit(1)).orderBy(F.col("ts").desc(), F.col("run_id").desc())
    return top.select(F.row_number().over(w).alias("rank"), "run_id", "ts", "best_model", "models_count", "models")


TRAINING_HISTORY_SQL = (
    "WITH pm AS (SELECT run_id, model_name, arg_max(metrics, archive_id) AS metrics, count(*) AS n, min(trained_at) AS t, "
    "max(CAST(coalesce(is_best, false) AS INTEGER)) AS best FROM model_archive GROUP BY ALL), "
    "r AS (SELECT run_id, min(t) AS ts, max(model_name) FILTER (WHERE best = 1) AS best_model, CAST(sum(n) AS INTEGER) AS models_count, "
    "map_from_entries(list(struct_pack(k := model_name, v := metrics))) AS models FROM pm GROUP BY run_id) "
    "SELECT CAST(row_number() OVER (ORDER BY ts DESC, run_id DESC) AS INTEGER) AS rank, run_id, timezone('UTC', ts) AS ts, best_model, "
    "models_count, models FROM r ORDER BY ts DESC, run_id DESC LIMIT 10"
)


def archived_models(archive: DataFrame, limit: int = 10, model_name: str | None = None) -> DataFrame:
    """The newest archived versions (metadata only), optionally of one model."""
    src = archive if model_name is None else archive.where(F.col("model_name") == model_name)
    top = src.orderBy(F.col("trained_at").desc(), F.col("archive_id").desc()).limit(limit)
    w = Window.partitionBy(F.lit(1)).orderBy(F.col("trained_at").desc(), F.col("archive_id").desc())
    return top.select(
        F.row_number().over(w).alias("rank"), "archive_id", "model_name", "version", "trained_at", "is_best",
        F.col("metrics.test_r2").alias("test_r2"), "model_path",
    )


ARCHIVED_MODELS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY trained_at DESC, archive_id DESC) AS INTEGER) AS rank, archive_id, model_name, version, "
    "timezone('UTC', trained_at) AS trained_at, is_best, metrics.test_r2 AS test_r2, model_path FROM model_archive "
    "ORDER BY trained_at DESC, archive_id DESC LIMIT 10"
)


METRICS = ["train_rmse", "train_mae", "train_r2", "test_rmse", "test_mae", "test_r2"]


def model_versions(archive: DataFrame, model_name: str) -> DataFrame:
    """Every archived version of one model, newest first, with its metrics; no rows for an unknown name."""
    newest = Window.partitionBy("model_name").orderBy(F.col("trained_at").desc(), F.col("archive_id").desc())
    return archive.where(F.col("model_name") == model_name).select(
        F.row_number().over(newest).alias("position"), "archive_id", "run_id", "model_name", "version", "trained_at", "is_best",
        *[F.col(f"metrics.{m}").alias(m) for m in METRICS], F.size("feature_names").alias("feature_count"), "model_path",
    )


def model_versions_sql(model_name: str) -> str:
    return (
        "SELECT CAST(row_number() OVER (ORDER BY trained_at DESC, archive_id DESC) AS INTEGER) AS position, archive_id, run_id, model_name, "
        "version, timezone('UTC', trained_at) AS trained_at, is_best, " + ", ".join(f"metrics.{m} AS {m}" for m in METRICS)
        + f", CAST(len(feature_names) AS INTEGER) AS feature_count, model_path FROM model_archive WHERE model_name = '{model_name}'"
    )
