"""Tests for shared storage: scratch tables, concurrent jobs and keyed tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tallyhouse.session import map_concurrently, run_concurrently
from tallyhouse.sources.keyed_table import KeyedTable, RangePartitioning
from tallyhouse.sources.storage import (
    materialize_with_cleanup,
    materialize,
    scratch_space,
    get_shared_folder,
    create_small_df,
)

SCHEMA = "id bigint, owner string"


def get_first_input_file(df):
    return Path(urlparse(df.inputFiles()[0]).path)


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    unscoped_file = get_first_input_file(materialize(spark.range(3)))
    with scratch_space(spark):
        with scratch_space(spark):
            (scoped_file,) = run_concurrently(
                spark, lambda: get_first_input_file(materialize(spark.range(3)))
            )
        assert scoped_file.exists()
    assert scoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert (unscoped_file.exists(), scoped_file.exists()) == (True, False)


def test_materialize_with_cleanup_deletes_intermediate_tables(spark):
    intermediates = []
    result_df = materialize_with_cleanup(
        spark,
        lambda: intermediates.append(materialize(spark.range(3)))
        or intermediates[0].where("id > 0"),
    )
    assert (result_df.count(), get_first_input_file(intermediates[0]).exists()) == (
        2,
        False,
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_map_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert map_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda divisor: 1 / divisor, [1, 0])


@pytest.mark.parametrize("compact_at", [2, 50])
def test_keyed_table_keeps_latest_row_per_key(spark, tmp_path, compact_at):
    def create_df(*rows):
        return create_small_df(spark, rows, SCHEMA)

    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["id"], RangePartitioning("id", 2), compact_at
    )
    assert table.read().collect() == []
    table.upsert(0, create_df((1, "a"), (2, "a"), (3, "b")))
    table.upsert(1, create_df((1, "c")), deleted=create_df((1, "a"), (3, "b")))
    for _ in range(2):
        table.upsert(2, create_df((4, "a")))

    assert dict(table.read().collect()) == {1: "c", 2: "a", 4: "a"}
    assert dict(table.read(before=1).collect()) == {1: "a", 2: "a", 3: "b"}
    assert sorted(
        table.read(matching=create_df((0, "a")).select("owner")).collect()
    ) == [(2, "a"), (4, "a")]


def test_keyed_table_ignores_uncommitted_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], RangePartitioning("id", 2))
    for batch_id, owner in enumerate("ab"):
        table.upsert(batch_id, create_small_df(spark, [(1, owner)], SCHEMA))
    (tmp_path / "changes" / "1" / "_COMMITTED").unlink()
    assert table.read().collect() == [(1, "a")]


def test_lookup_reads_bounded_file_count_and_skips_expired_files(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["id"], RangePartitioning("id", 10), compact_at=3
    )
    for batch_id in range(10):
        table.upsert(
            batch_id,
            create_small_df(
                spark, [(1, str(batch_id)), (10 * batch_id + 12, "new")], SCHEMA
            ),
        )
    matched_df = table.read(matching=create_small_df(spark, [(1,)], "id bigint"))
    assert matched_df.collect() == [(1, "9")] and len(matched_df.inputFiles()) < 3
    assert table.read().count() == 11

    referenced_files = {*table.read().inputFiles(), *table.read(before=9).inputFiles()}
    assert table.expired() == [
        f"{tmp_path}/compacted/{batch_id}" for batch_id in (2, 4, 6)
    ]
    assert not any(
        f"{folder}/" in path for folder in table.expired() for path in referenced_files
    )
