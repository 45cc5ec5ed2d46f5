"""Test that shards contain each record exactly once, with contiguous slots and balanced byte sizes despite skew."""

import random
import zlib

import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.sharding import assign_shards, write_shards
from tallyhouse.sources.storage import create_small_df
from tests.llm.texts import EDGE_CASE_TEXTS, read_rows, create_documents_df


def assert_balanced_and_gapless(records, num_shards, tolerance=0.001):
    mean_size = records["size"].sum() / num_shards
    shard_sizes = (
        records.groupby("shard")["size"].sum().reindex(range(num_shards), fill_value=0)
    )
    assert shard_sizes.sum() == records["size"].sum()
    assert (shard_sizes - mean_size).abs().max() <= max(
        tolerance * mean_size, records["size"].max()
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in records.groupby("shard").slot
    )


@pytest.mark.parametrize("shards", [1, 7, 200])
def test_balances_shards_with_skewed_sizes_and_duplicate_texts(spark, shards):
    rng = random.Random(shards)
    texts = [
        *("x" * min(int(rng.paretovariate(0.8)), 300) for _ in range(20_000)),
        *["the same text"] * 10_000,
    ]
    records = assign_shards(create_documents_df(spark, texts), shards).toPandas()
    assert records.sort_values("doc_id").text.tolist() == texts
    assert_balanced_and_gapless(records, shards)


def test_distributes_heavily_duplicated_row_across_shards(spark):
    rows = [
        *((doc_id, "some words") for doc_id in range(2000)),
        *[(None, "some words")] * 1000,
    ]
    records = assign_shards(
        create_small_df(spark, rows, "doc_id bigint, text string"), 12
    ).toPandas()
    assert len(records) == 3000
    assert_balanced_and_gapless(records, 12)


def test_assignment_depends_on_seed_but_not_partitioning(spark):
    documents = create_documents_df(spark, ["word " * (i % 50) for i in range(500)])
    baseline, repartitioned, reseeded = (
        sorted(
            assign_shards(df, 5, seed=seed).select("doc_id", "shard", "slot").collect()
        )
        for df, seed in ((documents, 0), (documents.repartition(7), 0), (documents, 1))
    )
    assert baseline == repartitioned != reseeded


def test_written_shards_round_trip_in_slot_order(spark, tmp_path):
    texts = 20 * EDGE_CASE_TEXTS
    written_df = write_shards(
        create_documents_df(spark, texts), str(tmp_path / "shards"), 3
    )
    assert [row.text for row in written_df.orderBy("doc_id").collect()] == texts
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        slots = [
            slot
            for path in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(path)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


def test_job_lists_every_written_record(spark, small_dir):
    records = jobs.balanced_shards(spark, small_dir).toPandas()
    texts = {row["doc_id"]: row["text"].encode() for row in read_rows(small_dir)}
    expected = sorted(
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert (
        sorted(zip(records.doc_id, records["size"], records.text_crc32, strict=True))
        == expected
    )
    assert_balanced_and_gapless(records, jobs.NUM_SHARDS)
