"""Tests for tables, scratch storage and joins."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tallyspan.joins import join_lookup, join_salted, with_group_totals
from tallyspan.settings import preferring
from tallyspan.storage.housekeeping import list_obsolete_folders
from tallyspan.storage.scratch import get_scratch_root, staged
from tallyspan.storage.tables import KeyedTable
from tests.helpers import SimulatedCrash, ago, multiset, make_df, rows, stopping_at

SCHEMA = "day DATE, name STRING, n BIGINT"


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table("things", SCHEMA, ["day"])
    table.append(
        make_df(spark, [(ago(1), "a", 1), (ago(2), "", 2), (ago(3), None, 3)], SCHEMA)
    )
    return table


def test_replace_drops_emptied_partitions_and_keeps_others(spark, table):
    snapshot_df = table.read()
    table.replace(make_df(spark, [(ago(1), "b", 9)], SCHEMA), [ago(1), ago(2)])
    assert rows(table.read()) == multiset((ago(1), "b", 9), (ago(3), None, 3))
    assert table.partitions() == [str(ago(3)), str(ago(1))]
    assert rows(snapshot_df, "n") == multiset((1,), (2,), (3,))


def test_uncommitted_write_is_invisible_and_listed_as_obsolete(spark, warehouse, table):
    rows_before = rows(table.read())
    with pytest.raises(SimulatedCrash), stopping_at(1):
        table.overwrite(make_df(spark, [(ago(1), "b", 9)], SCHEMA))
    assert rows(table.read()) == rows_before
    (uncommitted_folder,) = list_obsolete_folders(warehouse)
    assert not any(folder.startswith(uncommitted_folder) for folder in table.folders())


def test_only_dropped_and_replaced_folders_are_obsolete(spark, warehouse, table):
    warehouse.save_report("kept", table.read())
    expected_obsolete = table.folders([ago(1), ago(2)])
    table.drop([ago(1)])
    table.replace(make_df(spark, [(ago(2), "b", 9)], SCHEMA))
    assert list_obsolete_folders(warehouse) == sorted(expected_obsolete)


def test_day_filter_prunes_partitions(table, capsys):
    table.read().filter(col("day") == ago(2)).explain("formatted")
    assert (
        str(ago(2))
        in capsys.readouterr().out.partition("PartitionFilters:")[2].splitlines()[0]
    )


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_append_limits_file_count_for_unclustered_input(spark, warehouse, adaptive):
    records = [(ago(n % 20), "a", n) for n in range(400)]
    table = warehouse.table("scattered", SCHEMA, ["day"])
    with preferring(spark, {"spark.sql.adaptive.enabled": adaptive}):
        table.append(make_df(spark, records, SCHEMA).repartition(8, "n"))
    assert rows(table.read()) == multiset(*records)
    assert len(table.read().inputFiles()) < 25


def test_upserts_are_aggregated_and_compacted(spark, table, monkeypatch):
    monkeypatch.setattr("tallyspan.storage.tables.MAX_PIECES", 2)
    totals = KeyedTable(table, {"n": F.sum})
    for _ in range(5):
        totals.upsert(make_df(spark, [(ago(3), None, 10)], SCHEMA))
    assert rows(totals.read(), "name", "n") == multiset(("a", 1), ("", 2), (None, 53))
    assert len(table.folders([ago(3)])) <= 2


def test_staged_data_is_cleaned_up_on_exit(spark):
    scratch_root = Path(get_scratch_root(spark))
    paths_before = set(scratch_root.iterdir())
    with staged(spark.range(3)) as staged_df:
        assert staged_df.count() == 3
        assert len(set(scratch_root.iterdir()) - paths_before) == 1
    assert set(scratch_root.iterdir()) == paths_before


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_session_config_overrides_preferred_settings(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with preferring(spark, {configured_key: "99", unset_key: "99"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "4",
            "99",
        )
    assert spark.conf.get(unset_key) == "0"


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_broadcast_join(spark, monkeypatch, how):
    keys = ["hot", None, "hot but absent"] * 60 + ["cold", "cold but absent"]
    skewed_df = make_df(
        spark, [(key, n // 6) for n, key in enumerate(keys)], "key STRING, n INT"
    )
    lookup_rows = [("hot", 1), ("hot", 2), ("cold", 3), (None, 4)]
    lookup_df = make_df(spark, lookup_rows, "key STRING, value INT")
    broadcast_rows = rows(join_lookup(skewed_df, lookup_df, ["key"], how))
    monkeypatch.setattr("tallyspan.joins.MAX_BROADCAST_ROWS", 3)
    monkeypatch.setattr("tallyspan.joins.ROWS_PER_SALT", 7)
    assert rows(join_lookup(skewed_df, lookup_df, ["key"], how)) == broadcast_rows
    assert rows(join_salted(skewed_df, lookup_df, ["key"], "n", how)) == broadcast_rows


@pytest.mark.parametrize(("width", "is_broadcast"), [(10, True), (1000, False)])
def test_lookup_is_broadcast_only_within_byte_limit(
    spark, monkeypatch, capsys, width, is_broadcast
):
    monkeypatch.setattr("tallyspan.joins.MAX_BROADCAST_BYTES", 500)
    lookup_df = spark.range(2).withColumn("name", lit("x" * width))
    join_lookup(spark.range(5), lookup_df, ["id"]).explain()
    assert ("salt" not in capsys.readouterr().out) == is_broadcast


def test_group_totals_distribute_hot_key_across_partitions(spark):
    skewed_df = spark.range(1000).withColumn("key", when(col("id") < 10, "cold"))
    no_coalesce_or_broadcast_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with preferring(spark, no_coalesce_or_broadcast_conf):
        totals = with_group_totals(
            skewed_df, ["key"], "id", n=(F.sum, lit(1)), last=(F.max, "id")
        )
        assert rows(totals, "key", "n", "last") == {
            ("cold", 10, 9): 10,
            (None, 990, 999): 990,
        }
        assert max(rows(totals, spark_partition_id()).values()) < 400
