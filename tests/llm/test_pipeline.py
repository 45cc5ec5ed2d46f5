"""Test the pipeline stage by stage on the sample documents plus a few synthetic cases."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tallyhouse.llm.jobs import NUM_SHARDS, read_documents
from tallyhouse.sources.storage import materialize
from tests.llm.texts import read_rows, shingle_set, split_words, run_reference_query
from tests.support import assert_same_rows


def test_each_stage_transforms_previous_stage_output(spark, tiny_dir, tmp_path):
    rows, benchmark = read_rows(tiny_dir), pq.read_table(
        f"{tiny_dir}/benchmark.parquet"
    )
    longest_text = max((row["text"] for row in rows), key=len)
    extra_texts = {
        1000: "12345 67890",
        1001: longest_text,
        1002: f"{longest_text} and one more",
        1003: benchmark["text"][0].as_py(),
    }
    rows += [
        rows[0] | {"doc_id": doc_id, "text": text, "lang": None}
        for doc_id, text in extra_texts.items()
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    pq.write_table(benchmark, tmp_path / "benchmark.parquet")

    documents = read_documents(spark, str(tmp_path))
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert documents.columns == list(rows[0])
        documents = materialize(stage(spark, documents, str(tmp_path)))
        stage_outputs[name] = documents.collect()
    doc_ids = {
        name: {row.doc_id for row in result} for name, result in stage_outputs.items()
    }

    assert doc_ids["language_id"] == {row["doc_id"] for row in rows} - {1000}

    shingles = {
        row.doc_id: shingle_set(split_words(row.text), 5)
        for row in stage_outputs["language_id"]
    }
    similar_pairs = [
        (a, b)
        for a in shingles
        for b in shingles
        if a != b
        and 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    assert not any({a, b} <= doc_ids["near_duplicates"] for a, b in similar_pairs)
    assert (
        {1001, 1002}
        <= doc_ids["language_id"] - doc_ids["near_duplicates"]
        <= {a for a, _ in similar_pairs}
    )

    report = run_reference_query("benchmark_contamination", str(tmp_path)).to_pylist()
    contaminated_ids = {row["doc_id"] for row in report if row["contaminated"]}
    assert (
        1003 in contaminated_ids
        and doc_ids["decontamination"] == doc_ids["near_duplicates"] - contaminated_ids
    )

    word_counts = {
        name: sum(len(split_words(row.text)) for row in result)
        for name, result in stage_outputs.items()
    }
    assert (
        abs(word_counts["source_mix"] - word_counts["decontamination"]) <= 10
        and doc_ids["source_mix"] < doc_ids["decontamination"]
    )
    assert max(Counter(row.doc_id for row in stage_outputs["source_mix"]).values()) == 3

    assert sorted(row[:2] for row in stage_outputs["sharding"]) == sorted(
        row[:2] for row in stage_outputs["source_mix"]
    )
    assert {row.shard for row in stage_outputs["sharding"]} == set(range(NUM_SHARDS))
    assert_same_rows(corpus_pipeline.run(spark, str(tmp_path)), documents)
