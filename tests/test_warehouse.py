"""Tests for warehouse table visibility during and after appends, overwrites and upserts."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from curricle.sources.files import HadoopPath
from curricle.warehouse import Table, store
from curricle.warehouse.store import ConstraintError
from tests.support import to_multiset, make_df, values

ITEMS = Table("dds.items", "key bigint, value string", key=("key",))


@pytest.fixture
def items(spark):
    return lambda *rows: make_df(spark, ITEMS.columns, rows)


def test_new_table_is_empty_with_declared_schema(warehouse):
    warehouse.declare(ITEMS)
    assert warehouse.read(ITEMS).dtypes == [("key", "bigint"), ("value", "string")]
    assert warehouse.read(ITEMS).isEmpty()


def test_declare_rejects_schema_mismatch(warehouse):
    warehouse.declare(ITEMS)
    with pytest.raises(ConstraintError, match="other columns"):
        warehouse.declare(replace(ITEMS, columns="key string"))


def test_columns_are_resolved_by_name_and_cast(spark, warehouse):
    warehouse.append(
        ITEMS, make_df(spark, "extra int, value string, key int", [(0, "a", 1)])
    )
    assert to_multiset(warehouse.read(ITEMS)) == to_multiset([(1, "a")])


def test_reads_have_snapshot_isolation(warehouse, items):
    warehouse.append(ITEMS, items((1, "a")))
    warehouse.append(ITEMS, items((2, "b")))
    snapshot_df = warehouse.read(ITEMS)
    warehouse.replace(ITEMS, snapshot_df.where("key = 2"))
    assert values(snapshot_df, "key") == [1, 2]
    assert values(warehouse.read(ITEMS), "key") == [2]


def test_append_is_idempotent_per_batch_id(warehouse, items):
    for batch_id in ("monday", "monday", "tuesday"):
        warehouse.append(ITEMS, items((1, batch_id)), batch_id)
    assert values(warehouse.read(ITEMS), "value") == ["monday", "tuesday"]


def test_upsert_replaces_all_rows_with_matching_keys(warehouse, items):
    warehouse.append(ITEMS, items((1, "a"), (1, "b"), (2, "c"), (3, "d")))
    warehouse.upsert(ITEMS, items((1, None), (2, "e")))
    warehouse.upsert(ITEMS, items((2, "f"), (2, "g"), (4, "h")))
    warehouse.append(ITEMS, items((1, "i")))
    assert to_multiset(warehouse.read(ITEMS)) == to_multiset(
        [(1, None), (1, "i"), (2, "f"), (2, "g"), (3, "d"), (4, "h")]
    )


def test_accumulated_upserts_are_compacted_into_one_load(warehouse, items, monkeypatch):
    monkeypatch.setattr(store, "UPSERTS_PER_REWRITE", 3)
    for row in [(1, "a"), (2, "b"), (1, "c")]:
        warehouse.upsert(ITEMS, items(row))
    assert to_multiset(warehouse.read(ITEMS)) == to_multiset([(1, "c"), (2, "b")])
    assert [Path(folder).name for folder in warehouse.obsolete_folders(ITEMS)] == [
        "load=1",
        "load=2",
        "load=3",
    ]


def test_small_upserts_are_compacted_without_full_rewrite(
    warehouse, items, monkeypatch
):
    monkeypatch.setattr(store, "UPSERTS_PER_REWRITE", 2)
    warehouse.append(ITEMS, items(*((key, "base") for key in range(20))))
    warehouse.upsert(ITEMS, items((1, "a")))
    warehouse.append(ITEMS, items((1, "b")))
    warehouse.upsert(ITEMS, items((2, "c")))
    assert to_multiset(warehouse.read(ITEMS).where("key < 3")) == to_multiset(
        [(0, "base"), (1, "a"), (1, "b"), (2, "c")]
    )
    assert [Path(folder).name for folder in warehouse.obsolete_folders(ITEMS)] == [
        "load=2",
        "load=4",
    ]


def test_compaction_preserves_loaded_batch_ids(warehouse, items, monkeypatch):
    monkeypatch.setattr(store, "LOADS_PER_REWRITE", 2)
    for batch_id in ("monday", "tuesday", "monday"):
        warehouse.append(ITEMS, items((1, batch_id)), batch_id)
    assert values(warehouse.read(ITEMS), "value") == ["monday", "tuesday"]
    assert len(warehouse.obsolete_folders(ITEMS)) == 2


@pytest.mark.parametrize("write", ["append", "replace", "upsert"])
def test_failed_write_leaves_table_unchanged(warehouse, items, write):
    warehouse.append(ITEMS, items((1, "a")))
    failing_df = warehouse.read(ITEMS).withColumn(
        "value", raise_error("disk full").cast("string")
    )
    with pytest.raises(Exception, match="disk full"):
        getattr(warehouse, write)(ITEMS, failing_df)
    assert to_multiset(warehouse.read(ITEMS)) == to_multiset([(1, "a")])


def test_uncommitted_files_are_not_visible_to_readers(warehouse, items):
    items((9, "abandoned")).write.parquet(f"{warehouse.root}/dds/items/load=1")
    assert warehouse.read(ITEMS).isEmpty()
    warehouse.append(ITEMS, items((1, "a")))
    assert values(warehouse.read(ITEMS), "key") == [1]


def test_prepared_append_takes_effect_only_after_commit(warehouse, items):
    warehouse.prepare_append(ITEMS, items((1, "abandoned")), "monday")
    commit = warehouse.prepare_append(ITEMS, items((2, "b")), "monday")
    assert warehouse.read(ITEMS).isEmpty() and not warehouse.has_loaded(ITEMS, "monday")
    commit()
    assert values(warehouse.read(ITEMS), "key") == [2] and warehouse.has_loaded(
        ITEMS, "monday"
    )


def test_commit_marker_scan_skips_old_superseded_loads(warehouse, items, monkeypatch):
    for load_number in range(1, 201):
        folder = Path(warehouse.root, f"dds/items/load={load_number}")
        folder.mkdir(parents=True)
        (
            folder / f"_published.{'replace' if load_number == 160 else 'append'}.0"
        ).touch()
    original_matches = HadoopPath.matches
    listed_paths = []
    monkeypatch.setattr(
        HadoopPath,
        "matches",
        lambda pattern: listed_paths.extend(matched_paths := original_matches(pattern))
        or matched_paths,
    )
    warehouse.append(ITEMS, items((1, "a")), "monday")
    assert values(warehouse.read(ITEMS), "key") == [1]
    assert len(warehouse.obsolete_folders(ITEMS)) == 159
    assert len({path for path in listed_paths if "_published" in path}) < 70


def test_unique_constraint_rejects_duplicates_but_allows_multiple_nulls(
    warehouse, items
):
    unique_table = replace(ITEMS, unique=True)
    warehouse.replace(unique_table, items((1, "a"), (None, "b"), (None, "c")))
    with pytest.raises(ConstraintError, match="repeat a key"):
        warehouse.replace(unique_table, items((2, "d"), (2, "e")))
    assert values(warehouse.read(unique_table), "value") == ["a", "b", "c"]


@pytest.mark.parametrize("gapless", [False, True])
def test_serial_ids_increase_across_partitions_and_appends(
    spark, warehouse, with_settings, gapless
):
    table = Table("stg.serial", "id bigint, n bigint", id_order=("n",), gapless=gapless)
    with with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        for start, end in [(0, 500), (500, 500), (500, 900)]:
            warehouse.append(table, spark.range(start, end).toDF("n").repartition(5))
    ids = values(warehouse.read(table), "id", "n")
    assert ids == (list(range(1, 901)) if gapless else sorted(set(ids)))
    assert len(ids) == 900
