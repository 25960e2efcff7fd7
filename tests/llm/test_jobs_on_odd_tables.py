"""Every corpus job on tables without rows and on tables of odd rows. All rows are made up for the tests."""

import pytest

from moderata.llm import jobs

JOBS = {
    jobs.near_duplicate_documents_job: "documents",
    jobs.mix_documents_job: "documents",
    jobs.exact_duplicate_documents_job: "documents",
    jobs.count_tokens_job: "documents",
    jobs.encode_documents_job: "documents",
    jobs.identify_languages_job: "documents",
    jobs.repeated_passages_job: "documents",
    jobs.judge_documents_job: "documents",
    jobs.near_duplicate_vectors_job: "embeddings",
    jobs.archive_pages_job: "pages",
    jobs.extract_articles_job: "pages",
}
# The last columns have names that the jobs use themselves.
COLUMNS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars int, fp string, digest string, size string, target string, ids string",
    "embeddings": "vec_id long, embedding array<float>, label int, node string, codes string, component_id string",
    "pages": "page_id long, url string, html string, digest string, text string, n string",
}
EXTRA = {"documents": ("x",) * 5, "embeddings": ("x",) * 3, "pages": ("x",) * 3}
ROWS = {
    "documents": [(None, None, None, None, None), (1, None, None, None, None), (2, "", "en", "a", 0), (3, " \t\n", None, "a", 3),
                  (4, "word " * 60_000, "en", None, 300_000), (5, "x" * 200_000, "de", "b", 200_000), (6, "12 34", "de", "b", 5),
                  (7, "same text here", "en", "a", 14), (7, "same text here", "en", "a", 14), (None, "same text here", "en", "a", 14)],
    "embeddings": [(None, None, None), (None, [1.0, 2.0], 1), (1, None, 1), (2, [], 1), (3, [None, 1.0], None), (4, [0.0, 0.0], 1),
                   (5, [float("inf"), 1.0], 1), (6, [1.0, 2.0], 1), (6, [1.0, 2.0], 1), (7, [1.0, 2.0, 3.0], 1), (8, [2.0, 4.0], 2)],
    "pages": [(None, None, None), (1, None, None), (2, "u", ""), (3, "u", "<"), (4, "u", "<p>" * 20_000), (5, "u", "<div><p>" + "word " * 60_000),
              (6, "u", "&#0;&#x110000;&bogus;<script>"), (7, "u", "<p>a</p>" * 20), (7, "u", "<p>a</p>" * 20), (None, "u", "<p>a</p>" * 20)],
}


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("odd")
    for kind, keep in ("rows", True), ("empty", False):
        for name, rows in ROWS.items():
            some = [row + EXTRA[name] for row in rows] if keep else []
            spark.createDataFrame(some, COLUMNS[name]).write.parquet(f"{root}/{kind}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_on_odd_rows_and_empty_tables(spark, odd_tables, job):
    assert job(spark, f"{odd_tables}/empty").collect() == []
    got = job(spark, f"{odd_tables}/rows").collect()
    if job is not jobs.repeated_passages_job:  # it returns passages, not documents
        ids = [row[0] for row in ROWS[JOBS[job]]]
        assert sorted((r[0] for r in got), key=str) == sorted(ids, key=str)
