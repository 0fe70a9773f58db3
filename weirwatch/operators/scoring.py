"""Classify and explain feature vectors. Scoring is map-only, and only the vectors leave the JVM."""

from __future__ import annotations

import logging
import pickle
from collections.abc import Callable
from dataclasses import replace
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from weirwatch.functions.histograms import CONFIDENCE
from weirwatch.functions.numbers import is_valid_vector
from weirwatch.kernels import attribution
from weirwatch.kernels.arrays import scatter, to_list_array, to_matrix
from weirwatch.operators.columns import name_at
from weirwatch.sources.models import Model

DECIMAL_PLACES = 4
NEGLIGIBLE_IMPACT = 1e-9
TOP_FEATURES_SCHEMA = "top_features array<struct<feature: string, impact: double>>"
_PREDICTION_SCHEMA = "class_idx int, probability double"
_BROADCASTS: WeakKeyDictionary[Model, dict[str, Broadcast]] = WeakKeyDictionary()


def filter_scorable(flows: DataFrame, n_features: int) -> DataFrame:
    """Return the flows that have a complete feature vector."""
    return flows.where(is_valid_vector(F.col("features"), n_features))


def deduplicate_flows(flows: DataFrame) -> DataFrame:
    """Deduplicate flows by ``live_id``.

    Scoring a duplicate is cheaper than shuffling every vector, so deduplicate after scoring
    whenever the prediction rows are narrower than the input rows.
    """
    return flows.dropDuplicates(["live_id"])


def classify(
    model: Model,
    vector: Column,
    probabilities: bool = False,
    null_on_error: bool = False,
) -> Column:
    """Return a struct of ``class_idx``, its ``probability`` and optionally all ``probabilities``.

    ``vector`` must hold complete, unscaled values. A null vector gives a null result.
    """

    def predict_batch(model: Model, vectors: np.ndarray) -> list:
        predicted, probs = _predict(model, model.standardise(vectors))
        return [
            predicted,
            probs.max(axis=1),
            *([to_list_array(probs)] if probabilities else []),
        ]

    schema_ddl = _PREDICTION_SCHEMA + (
        ", probabilities array<double>" if probabilities else ""
    )
    return _make_vector_udf(model, predict_batch, schema_ddl, null_on_error)(vector)


def explain(
    model: Model, vector: Column, method: str = "shapley", places: int | None = None
) -> Column:
    """Return the `classify` struct plus the predicted class's ``base_value`` and ``impacts``.

    ``method`` is ``shapley`` or the cheaper ``path``. Before rounding to ``places``, the base value
    and per-feature impacts sum to the margin of a boosted model or the probability of a forest.
    """
    attributor = _make_attributor(method, places)

    def predict_batch(model: Model, vectors: np.ndarray) -> list:
        predicted, probability, base_values, impacts = attributor(model, vectors)
        return [predicted, probability, base_values, to_list_array(impacts)]

    schema_ddl = f"{_PREDICTION_SCHEMA}, base_value double, impacts array<double>"
    return _make_vector_udf(model, predict_batch, schema_ddl)(vector)


def classify_with_top_features(
    model: Model,
    vector: Column,
    method: str = "shapley",
    top_k: int = 3,
    places: int | None = None,
) -> Column:
    """Return the `classify` struct plus ``top_features``, the ``top_k`` by absolute impact.

    Impacts are rounded to ``places`` before they are ranked.
    """
    attributor = _make_attributor(method, places)

    def predict_batch(model: Model, vectors: np.ndarray) -> list:
        predicted, probability, _, impacts = attributor(model, vectors)
        impacts[np.abs(impacts) < NEGLIGIBLE_IMPACT] = 0
        top_indices = attribution.strongest(impacts, top_k, NEGLIGIBLE_IMPACT)
        top_names = pa.array(model.features).take(top_indices.ravel())
        top_impacts = np.take_along_axis(impacts, top_indices, axis=1).ravel()
        entries = pa.StructArray.from_arrays(
            [top_names, top_impacts], ["feature", "impact"]
        )
        offsets = np.arange(len(top_indices) + 1, dtype=np.int32) * top_indices.shape[1]
        return [predicted, probability, pa.ListArray.from_arrays(offsets, entries)]

    return _make_vector_udf(
        model, predict_batch, f"{_PREDICTION_SCHEMA}, {TOP_FEATURES_SCHEMA}"
    )(vector)


def top_features(model: Model, impacts: Column, top_k: int = 3) -> Column:
    """Return the ``top_k`` features by absolute impact, breaking ties by lowest feature index."""
    sort_keys = F.transform(
        impacts, lambda impact, i: F.struct(-F.abs(impact), i.alias("position"))
    )
    return F.transform(
        F.slice(F.sort_array(sort_keys), 1, top_k)["position"],
        lambda i: F.struct(
            name_at(model.features, i).alias("feature"), impacts[i].alias("impact")
        ),
    )


def prediction_columns(model: Model, model_output: Column) -> dict[str, Column]:
    """Build ``prediction``, rounded ``confidence`` and ``threat_level`` from the model output."""
    return {
        "prediction": name_at(model.classes, model_output["class_idx"]),
        "confidence": F.round(model_output["probability"], DECIMAL_PLACES),
        "threat_level": name_at(model.threat_levels, model_output["class_idx"]),
    }


def score(
    flows: DataFrame, model: Model, model_output: Column | None = None
) -> DataFrame:
    """Add the model output (`classify` by default) as ``verdict``, plus `prediction_columns`."""
    model_output = (
        classify(model, F.col("features")) if model_output is None else model_output
    )
    return flows.withColumn("verdict", model_output).withColumns(
        prediction_columns(model, F.col("verdict"))
    )


def class_summary(flows: DataFrame, model: Model) -> DataFrame:
    """Return the distinct flow count and mean probability for each predicted class."""
    predictions = deduplicate_flows(
        score(flows, model).select("live_id", "prediction", "verdict.probability")
    )
    return predictions.groupBy("prediction").agg(
        F.count("*").alias("n_flows"), F.avg("probability").alias("mean_confidence")
    )


def class_counters(predictions: DataFrame) -> DataFrame:
    """Aggregate prediction count, confidence sum and confidence histogram by instance and class."""
    buckets = CONFIDENCE.observe(F.col("confidence")).values()
    return predictions.groupBy("instance", "prediction", "threat_level").agg(
        F.count("*").alias("n_flows"),
        F.sum("confidence").alias("confidence_sum"),
        F.array(*map(F.sum, buckets)).alias("confidence_buckets"),
    )


def impact_summary(flows: DataFrame, model: Model) -> DataFrame:
    """Compute the mean absolute Shapley value per predicted class and feature."""
    return (
        score(flows, model, explain(model, F.col("features")))
        .select(
            "prediction", F.posexplode("verdict.impacts").alias("feature_idx", "impact")
        )
        .groupBy("prediction", "feature_idx")
        .agg(
            F.count("*").alias("n_flows"),
            F.avg(F.abs("impact")).alias("mean_abs_impact"),
        )
        .select(
            "prediction",
            name_at(model.features, F.col("feature_idx")).alias("feature"),
            "n_flows",
            F.round("mean_abs_impact", 6).alias("mean_abs_impact"),
        )
    )


def decode(scores: DataFrame, threat_levels: dict[str, str]) -> DataFrame:
    """Decode stored ``pred_idx`` and ``probabilities`` into ``status`` and prediction columns."""
    pred_idx = F.col("pred_idx")
    probabilities = F.col("probabilities")
    status = (
        F.when(pred_idx.isNull(), "no_prediction")
        .when(~pred_idx.between(0, len(threat_levels) - 1), "unknown_code")
        .when(~is_valid_vector(probabilities, len(threat_levels)), "bad_probabilities")
        .otherwise("ok")
    )
    return scores.withColumn("status", status).withColumns(
        {
            "prediction": name_at(list(threat_levels), pred_idx),
            "threat_level": name_at(list(threat_levels.values()), pred_idx),
            "confidence": F.when(
                F.col("status") == "ok",
                F.round(probabilities[pred_idx], DECIMAL_PLACES),
            ),
        }
    )


def _predict(model: Model, standardised: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    scores = model.trees.scores(standardised)
    return scores.argmax(axis=1).astype(np.int32), model.trees.probabilities(scores)


def _make_attributor(
    method: str, places: int | None
) -> Callable[[Model, np.ndarray], tuple]:
    """Return a function to predict and explain a batch. Tasks build class explainers lazily."""
    build_explainer = attribution.EXPLAINERS[method]
    explainers = {}

    def explain_batch(model: Model, vectors: np.ndarray) -> tuple[np.ndarray, ...]:
        standardised = model.standardise(vectors)
        predicted, probs = _predict(model, standardised)
        base_values = np.empty(len(vectors))
        impacts = np.empty(vectors.shape)
        for class_idx in np.unique(predicted):
            if class_idx not in explainers:
                explainers[class_idx] = build_explainer(model.trees, class_idx)
            class_mask = predicted == class_idx
            base_values[class_mask] = attribution.base_value(model.trees, class_idx)
            impacts[class_mask] = explainers[class_idx](standardised[class_mask])
        if places is not None:
            # Adding 0.0 normalises any -0.0 produced by rounding.
            base_values = base_values.round(places) + 0.0
            impacts = impacts.round(places) + 0.0
        return predicted, probs.max(axis=1), base_values, impacts

    return explain_batch


class _PortablePickle:
    """Wrapper that unpickles as its value, even where the value's classes cannot be imported."""

    def __init__(self, value: object) -> None:
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(model: Model) -> Broadcast:
    """Return the model's broadcast, cached per application. Its size was checked at load time."""
    sc = SparkSession.active().sparkContext
    broadcasts_by_app = _BROADCASTS.setdefault(model, {})
    if sc.applicationId not in broadcasts_by_app:
        compact_model = replace(model, trees=model.trees.compacted())
        broadcasts_by_app[sc.applicationId] = sc.broadcast(
            _PortablePickle(compact_model)
        )
    return broadcasts_by_app[sc.applicationId]


def _make_vector_udf(
    model: Model,
    predict_batch: Callable[[Model, np.ndarray], list],
    schema_ddl: str,
    null_on_error: bool = False,
) -> Callable[[Column], Column]:
    """Build a null-preserving Arrow UDF from a function mapping a matrix to one array per field."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)
    model_broadcast = broadcast_model(model)

    @F.arrow_udf(schema)
    def predict_udf(vectors: pa.Array) -> pa.Array:
        if vectors.null_count == len(vectors):
            return pa.nulls(len(vectors), arrow_type)
        try:
            columns = predict_batch(
                model_broadcast.value, to_matrix(vectors.drop_null())
            )
        except Exception:
            if not null_on_error:
                raise
            logging.getLogger("weirwatch").exception(
                "a model failed on a batch of flows"
            )
            return pa.nulls(len(vectors), arrow_type)
        valid_mask = vectors.is_valid().to_numpy(zero_copy_only=False)
        return scatter(pa.StructArray.from_arrays(columns, schema.names), valid_mask)

    # The UDF is deterministic; the flag only stops Catalyst from duplicating the call in filters.
    return predict_udf.asNondeterministic()
