"""Out-of-time model evaluation based on label timestamps.

A random split lets a model train on flows that are newer than its test flows. These jobs instead
measure model performance over time. Flows without a label time are excluded.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.config import Params
from weirwatch.functions.ticks import floor_time
from weirwatch.operators import cleaning, metrics, scoring
from weirwatch.operators.columns import filter_labelled
from weirwatch.plans import evaluate, prepare, train
from weirwatch.plans.flows import read_vectors
from weirwatch.session import broadcast_if_small, cut_lineage
from weirwatch.sources import store, tables
from weirwatch.sources.models import load_model

_DAY_S = 86_400


def metrics_by_label_day(
    spark: SparkSession,
    model: str,
    flows_path: str,
    label_times_path: str,
    out_dir: str,
) -> DataFrame:
    """Publish a stored model's metrics on complete flows, grouped by UTC label date.

    Flows are scored before the join, so it shuffles only ids and class names.
    """
    loaded_model = load_model(spark, model)
    flows = filter_labelled(
        read_vectors(
            spark, flows_path, loaded_model.features, complete=True, spread=True
        )
    )
    predictions = scoring.score(flows, loaded_model).select(
        "flow_id",
        F.col("label").alias("true_class"),
        F.col("prediction").alias("predicted_class"),
    )
    day_start = floor_time(F.col("labelled_at"), _DAY_S).alias("day_start")
    label_days = _read_label_times(spark, label_times_path).select("flow_id", day_start)
    counts = metrics.confusion_counts(
        predictions.join(label_days, "flow_id"), "day_start"
    )
    return store.replace_table(metrics.summary_metrics(counts, "day_start"), out_dir)


def backtest(
    spark: SparkSession,
    champion: str,
    flows_path: str,
    label_times_path: str,
    out_dir: str,
    cutoff: str | None = None,
    model_name: str = "random_forest",
    params: Params = Params(),
) -> DataFrame:
    """Train on flows labelled up to a cutoff and compare with the champion on those labelled later.

    ``cutoff`` is an ISO timestamp, in UTC unless it specifies a zone. If omitted, it is chosen so
    that about ``test_share`` of the label times fall after it. Medians, scaler and classes come
    from the training flows only, and only complete flows are tested. The candidate is saved to
    ``out_dir/model``.
    """
    params_by_model = params.train.by_model()
    if model_name not in params_by_model:
        raise ValueError(f"model_name must be one of {', '.join(params_by_model)}")
    champion_model = load_model(spark, champion)
    label_times = _read_label_times(spark, label_times_path)
    features = champion_model.features
    cutoff_ts = _resolve_cutoff(label_times, cutoff, params.prepare.test_share)
    split_flags = label_times.select(
        "flow_id", (F.col("labelled_at") <= cutoff_ts).alias("is_known")
    )
    flows = filter_labelled(read_vectors(spark, flows_path, features))
    flows = cut_lineage(flows.join(broadcast_if_small(split_flags), "flow_id"))
    train_flows = flows.filter("is_known").drop("is_known")
    if not (n_train := train_flows.count()):
        raise ValueError("no flow was labelled by the cut-off")

    threat_levels = dict(zip(champion_model.classes, champion_model.threat_levels))
    with store.publish_version(spark, f"{out_dir}/prepared") as staging_dir:
        cleaned = cleaning.clean(train_flows, features, keep_all=True)
        prepare.write_sets(
            cleaned, staging_dir, replace(params.prepare, test_share=0), threat_levels
        )
    with store.publish_version(spark, f"{out_dir}/model") as staging_dir:
        datasets = prepare.PreparedSets.load(spark, f"{out_dir}/prepared")
        train.fit_and_save(
            datasets, staging_dir, model_name, params_by_model[model_name]
        )

    test_flows = scoring.filter_scorable(
        flows.filter(~F.col("is_known")), len(features)
    )
    candidate = load_model(spark, f"{out_dir}/model")
    comparison = evaluate.compare_on(
        test_flows, candidate, champion_model, params.promotion.margin
    ).select(
        cutoff_ts.alias("cutoff"),
        F.lit(n_train).cast("bigint").alias("train_rows"),
        "*",
    )
    return store.replace_table(comparison, f"{out_dir}/verdict")


def _read_label_times(spark: SparkSession, path: str) -> DataFrame:
    return tables.read(spark, path, "label_times").filter(
        F.col("labelled_at").isNotNull()
    )


def _resolve_cutoff(
    label_times: DataFrame, cutoff: str | None, test_share: float
) -> Column:
    if cutoff is not None:
        cutoff_dt = datetime.fromisoformat(cutoff)
        return F.lit(cutoff_dt.replace(tzinfo=cutoff_dt.tzinfo or UTC))
    (cutoff_micros,) = label_times.agg(
        F.percentile_approx(F.unix_micros("labelled_at"), 1.0 - test_share)
    ).first()
    return F.timestamp_micros(F.lit(cutoff_micros).cast("bigint"))
