"""Clean, split, balance and standardise raw flows into stored training and test sets."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirwatch.config import PrepareParams
from weirwatch.operators import balancing, labels, sampling
from weirwatch.operators.cleaning import CleanFlows, clean
from weirwatch.operators.columns import filter_labelled
from weirwatch.operators.scaling import fit_scaler
from weirwatch.plans.flows import read_vectors
from weirwatch.session import cut_lineage, run_concurrently
from weirwatch.sources import files, store, tables
from weirwatch.sources.captures import read_captures

TRAIN_SCHEMA = (
    "row_id bigint, class_idx int, is_synthetic boolean, features array<double>"
)
TEST_SCHEMA = """flow_id bigint, label string, class_idx int, features array<double>,
    raw_features array<double>"""


@dataclass(frozen=True)
class PreparedSets:
    """Output tables of a prepare run. ``features`` holds the ordered feature list and scaler."""

    train: DataFrame
    test: DataFrame
    features: DataFrame
    classes: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> PreparedSets:
        folder = store.resolve_version_path(spark, folder)
        schemas = {
            "train": TRAIN_SCHEMA,
            "test": TEST_SCHEMA,
            "model_features": tables.SCHEMAS["model_features"],
            "model_classes": labels.DICTIONARY_SCHEMA,
        }
        schema_by_path = {
            tables.table_path(folder, name): schema for name, schema in schemas.items()
        }
        return cls(
            *[
                spark.read.schema(schema).parquet(path)
                for path, schema in schema_by_path.items()
            ]
        )

    def raw_test(self) -> DataFrame:
        """Return the unscaled test flows, so that any model can apply its own scaler."""
        return self.test.select(
            "flow_id", "label", F.col("raw_features").alias("features")
        )

    def summary(self) -> DataFrame:
        """Return the source, test, training and synthetic row counts for each label."""
        all_rows = self.train.select("class_idx", "is_synthetic").unionByName(
            self.test.select("class_idx"), allowMissingColumns=True
        )
        counts = all_rows.groupBy("class_idx").agg(
            F.count_if(F.isnull("is_synthetic")).alias("test_rows"),
            F.count("is_synthetic").alias("train_rows"),
            F.count_if("is_synthetic").alias("synthetic_rows"),
        )
        return self.classes.join(counts, "class_idx").select(
            F.col("class_name").alias("label"),
            "class_idx",
            "source_rows",
            *counts.columns[1:],
            F.lit(self.features.count()).alias("n_features"),
        )


def prepare_captures(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str,
    params: PrepareParams = PrepareParams(),
) -> DataFrame:
    """Build training and test sets from a directory of capture files, replacing existing sets."""
    with store.publish_version(spark, out_dir) as staging_dir:
        write_sets(clean_captures(spark, raw_dir, params), staging_dir, params)
    return PreparedSets.load(spark, out_dir).summary()


def clean_captures(
    spark: SparkSession, raw_dir: str, params: PrepareParams
) -> CleanFlows:
    """Read and clean the flows in the capture files, dropping unusable features."""
    captures = read_captures(spark, raw_dir)
    features = captures.column_names(with_labels=False)
    return clean(
        cut_lineage(captures.vectors(features)), features, params.null_threshold
    )


def clean_for_features(
    spark: SparkSession, flows_path: str, features: list[str]
) -> CleanFlows:
    """Read labelled flows with exactly the given features, imputing missing values with medians."""
    vectors = filter_labelled(read_vectors(spark, flows_path, features, spread=True))
    return clean(cut_lineage(vectors), features, keep_all=True)


def write_sets(
    cleaned: CleanFlows,
    folder: str,
    params: PrepareParams,
    threat_levels: Mapping[str, str] = labels.THREAT_LEVELS,
) -> DataFrame:
    """Split, balance and standardise the flows, and write the resulting sets to ``folder``.

    Return the labelled flows with ``is_test``. Test rows are excluded from balancing and from
    fitting the scaler.
    """
    spark = cleaned.rows.sparkSession
    flows = filter_labelled(cleaned.rows).select("flow_id", "label", "features")
    class_counts = labels.count_classes(flows)
    if not cleaned.features or not class_counts:
        raise ValueError("nothing to prepare: no labelled flow or no usable feature")
    split_flows = sampling.stratified_split(
        flows, class_counts, params.test_share, params.split_seed
    )
    test_counts = sampling.allocate_holdout_quotas(class_counts, params.test_share)
    train_counts = {
        label: n - test_counts[label]
        for label, n in class_counts.items()
        if n > test_counts[label]
    }

    train = _build_training_rows(
        split_flows.filter(~F.col("is_test")), train_counts, params
    )
    scaler = fit_scaler(train, cleaned.features)
    scaled = scaler.transform().alias("features")
    outputs = {
        "train": labels.encode(train, class_counts).select(
            "row_id", "class_idx", "is_synthetic", scaled
        ),
        "test": labels.encode(split_flows.filter("is_test"), class_counts).select(
            "flow_id",
            "label",
            "class_idx",
            scaled,
            F.col("features").alias("raw_features"),
        ),
        "model_features": scaler.to_table(spark),
        "model_classes": labels.dictionary(spark, class_counts, threat_levels),
    }
    run_concurrently(
        spark,
        *[tables.make_write_action(df, folder, name) for name, df in outputs.items()],
    )
    files.write_json(spark, f"{folder}/dropped_columns.json", cleaned.dropped)
    return split_flows


def _build_training_rows(
    flows: DataFrame, class_counts: Mapping[str, int], params: PrepareParams
) -> DataFrame:
    if not params.balance:
        return flows.withColumns(
            {"row_id": F.col("flow_id"), "is_synthetic": F.lit(False)}
        )
    target_size = params.class_rows
    if params.cap_at_mean:
        target_size = balancing.compute_target_size(class_counts, target_size)
    balanced = balancing.rebalance(
        flows, class_counts, target_size, params.neighbours, params.balance_seed
    )
    return balanced.withColumn("row_id", F.xxhash64("label", "row_no"))
