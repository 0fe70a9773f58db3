"""Tests for output tables and the shared directory that survives executor loss."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from tests.builders import timestamp_at
from weirwatch import session
from weirwatch.session import (
    broadcast_if_small,
    create_local_df,
    session_settings,
    apply_default_settings,
)
from weirwatch.sources import store

SCHEMA = "owner string, ended timestamp, amount int"


def test_interrupted_or_conflicting_write_is_not_visible(spark, folder):
    store.replace_table(spark.range(1), folder)
    with pytest.raises(InterruptedError), store.publish_version(
        spark, folder
    ) as staging_dir:
        spark.range(2).write.parquet(staging_dir)
        raise InterruptedError
    assert store.read_table(spark, folder).count() == 1
    with pytest.raises(FileExistsError), store.publish_version(
        spark, folder
    ) as staging_dir:
        spark.range(3).write.parquet(staging_dir)
        store.replace_table(spark.range(4), folder)
    assert store.read_table(spark, folder).count() == 4


def test_append_is_idempotent_per_batch_id(spark, folder):
    table = store.AppendTable(spark, folder, "id bigint")
    assert table.read().isEmpty()
    for batch_id, size in ((0, 1), (1, 2), (1, 50)):
        table.append(spark.range(size), batch_id)
    assert (store.read_table(spark, folder).count(), table.read(before=1).count()) == (
        3,
        1,
    )


def test_batch_rewrites_only_affected_hour_partitions(spark, folder):
    table = store.UpsertTable(spark, folder, ["owner"], SCHEMA, "ended")

    def make_df(*records):
        rows = [
            (owner, None if s is None else timestamp_at(s), amount)
            for owner, s, amount in records
        ]
        return create_local_df(spark, rows, SCHEMA)

    def collect_amounts(df):
        return dict(df.select("owner", "amount").collect())

    table.upsert(
        make_df(("a", 0, 1), ("b", 3_600, 1), ("c", 3_700, 1), ("d", None, 1)), 0
    )
    table.upsert(make_df(("b", 3_600, None)), 1)
    table.upsert(make_df(("b", 3_600, 99)), 1)
    since_micros = int(timestamp_at(3_650).timestamp()) * 10**6
    table.replace(make_df(("too early", 10, 5), ("e", 9_000, 5)), 3, since_micros)
    assert len(list(Path(folder).glob("batch=1/hour=*"))) == 1
    assert collect_amounts(store.read_table(spark, folder)) == {
        "a": 1,
        "b": None,
        "e": 5,
    }
    assert collect_amounts(table.read(before=3, since=since_micros)) == {"c": 1, "d": 1}
    table.replace(make_df(), 4)
    assert collect_amounts(store.read_table(spark, folder)) == {}


def test_cluster_requires_shared_dir_setting():
    def make_cluster_session(settings: dict) -> SimpleNamespace:
        context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
        return SimpleNamespace(conf=settings, sparkContext=context)

    configured_spark = make_cluster_session(
        {session.CHECKPOINT_SETTING: "hdfs:///shared/"}
    )
    assert session.new_scratch_dir(configured_spark, "test").startswith(
        "hdfs:///shared/test-"
    )
    configured_spark.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared/"
    )
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_SETTING):
        session.ensure_shared_dir(make_cluster_session({}))


def test_broadcast_if_small_respects_row_limit(spark, capsys):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for n_rows, is_broadcast in ((10, True), (11, False)):
            spark.range(99).join(
                broadcast_if_small(spark.range(n_rows), max_rows=10), "id"
            ).explain()
            assert ("Broadcast" in capsys.readouterr().out) == is_broadcast


def test_defaults_do_not_override_session_settings(spark):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.codegen.hugeMethodLimit", "123")
    assert (
        apply_default_settings(new_session).conf.get(
            "spark.sql.codegen.hugeMethodLimit"
        )
        == "123"
    )
