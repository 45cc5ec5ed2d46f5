"""Test that jobs with shuffles return the same rows when executors and their shuffle files are lost mid-run."""

import pytest

import corpus_pipeline
from tallyhouse.llm import jobs
from tests.support import assert_same_rows

JOBS = [
    corpus_pipeline.run,
    jobs.deduplicated_texts,
    jobs.personal_data_spans,
    jobs.language_model_scores,
]


@pytest.mark.parametrize("job", JOBS)
def test_shuffle_file_loss_does_not_change_results(spark, tiny_dir, request, job):
    expected = job(spark, tiny_dir).toArrow()
    retries = request.getfixturevalue("losing_machines")
    # Whether a failure hits a partially completed stage depends on timing, so a short job may need several runs.
    for _ in range(20):
        assert_same_rows(job(spark, tiny_dir), expected)
        if retries:
            break
    assert retries
