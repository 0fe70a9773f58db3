"""Test backtesting by label time on synthetic flows whose third class has late-arriving labels."""

import pytest

from tests.builders import (
    NAN,
    FAST_PARAMS,
    XY_FLOWS_SCHEMA,
    timestamp_at,
    make_clusters,
    write_micro_batch,
    save_stump_model,
)
from weirwatch.plans.backtest import backtest, metrics_by_label_day
from weirwatch.session import create_local_df, session_settings
from weirwatch.sources import tables
from weirwatch.sources.models import load_model

SECONDS_PER_DAY = 86_400
FLOWS = [
    (i, *xy, label)
    for i, label, xy in make_clusters({"calm": 80, "flood": 40, "scan": 10})
]
EDGE_CASE_FLOWS = [
    (-1, NAN, 0.0, "calm"),
    (-2, NAN, 0.0, "calm"),
    (-3, 0.0, 0.0, " "),
    (-4, 0.0, 0.0, "timeless"),
    (-5, 0.0, 0.0, "unlisted"),
]
FLOW_TIMES = [
    (
        i,
        timestamp_at(
            SECONDS_PER_DAY if i % 4 == 0 or label == "scan" else SECONDS_PER_DAY - 1
        ),
    )
    for i, *_, label in FLOWS
]
EDGE_CASE_FLOW_TIMES = [
    (-1, timestamp_at(0)),
    (-2, timestamp_at(SECONDS_PER_DAY)),
    (-3, timestamp_at(0)),
    (-4, None),
    (-6, timestamp_at(0)),
]


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    """Return the paths to a model without the scan class, the flows and their label times."""
    base_dir = tmp_path_factory.mktemp("history")
    label_times = create_local_df(
        spark, FLOW_TIMES + EDGE_CASE_FLOW_TIMES, tables.SCHEMAS["label_times"]
    )
    write_micro_batch(
        create_local_df(spark, FLOWS + EDGE_CASE_FLOWS, XY_FLOWS_SCHEMA),
        f"{base_dir}/flows",
    )
    write_micro_batch(label_times, f"{base_dir}/times")
    return (
        save_stump_model(spark, f"{base_dir}/stump", 5),
        f"{base_dir}/flows",
        f"{base_dir}/times",
    )


def test_accuracy_drops_on_day_new_class_is_labelled(spark, inputs, folder):
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        daily_metrics = (
            metrics_by_label_day(spark, *inputs, folder).orderBy("day_start").toArrow()
        )
    result = [
        (row["day_start"], row["n_rows"], row["accuracy"])
        for row in daily_metrics.to_pylist()
    ]
    assert result == [
        (timestamp_at(0), 90, 1.0),
        (timestamp_at(SECONDS_PER_DAY), 40, 0.75),
    ]


def test_labels_after_cutoff_do_not_leak_into_training(spark, inputs, folder):
    result = backtest(
        spark, *inputs, folder, "2024-03-01 23:59:59", params=FAST_PARAMS
    ).first()
    assert list(load_model(spark, f"{folder}/model").classes) == ["calm", "flood"]
    assert (result.train_rows, result.test_rows) == (91, 40)
    assert result.candidate_accuracy == result.champion_accuracy == 0.75
    assert result.passed


def test_rejects_cutoff_before_first_label(spark, inputs, folder):
    with pytest.raises(ValueError, match="no flow was labelled"):
        backtest(spark, *inputs, folder, "2024-03-01T00:30+01:00")
