"""Tests for the LLM jobs on sample data and empty tables."""

from __future__ import annotations

import inspect

import pyarrow.parquet as pq
import pytest
from hopledger.llm import jobs
from tests.together import submit_selected_cases

JOBS = {
    name: job
    for name, job in vars(jobs).items()
    if inspect.isfunction(job) and job.__module__ == jobs.__name__
}


@pytest.fixture(scope="module")
def results_without_input(spark, empty_corpus, request):
    yield from submit_selected_cases(
        request, lambda name: JOBS[name](spark, empty_corpus).collect()
    )


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_empty_result(results_without_input, name):
    assert results_without_input[name].result() == []


def test_license_scan_matches_notices_in_sample_data(spark, sample_data):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
        "LicenseRef-All-Rights-Reserved": "All rights reserved.",
        "MIT": "Released under the MIT License.",
    }
    licenses_by_doc = {
        row.doc_id: row.licenses
        for row in jobs.license_scan(spark, sample_data).collect()
    }
    assert {name for names in licenses_by_doc.values() for name in names} == set(
        notices
    )
    for row in pq.read_table(f"{sample_data}/documents.parquet").to_pylist():
        assert {
            name for name, notice in notices.items() if notice in row["text"]
        } <= set(licenses_by_doc[row["doc_id"]])
        assert not licenses_by_doc[row["doc_id"]] or any(
            word in row["text"].lower() for word in ("under", "rights")
        )
