"""Compare the page-processing jobs with DuckDB SQL on the sample tables and edge-case rows."""

import pytest

from fluxloom.llm import queries, queries_sql
from tests.compare import assert_matches_sql
from tests.llm.made_up import EDGE_CASE_TEXTS, prose, write_tables

JOBS = {
    queries.archive_pages: queries_sql.ARCHIVED_PAGES_SQL,
    queries.site_boilerplate: queries_sql.SITE_BOILERPLATE_SQL,
}


@pytest.fixture
def odd_pages(tmp_path):
    urls = [
        "https://A.example:443/x",
        "//user@a.example?y",
        "http://b.example",
        "no url",
        None,
    ]
    htmls = [
        *EDGE_CASE_TEXTS,
        prose(0, 9000),
        *(f"<NAV>Menu {n % 3}</NAV> <p>{prose(n, 9)}</p>" for n in range(40)),
    ]
    pages = [
        (page_id or None, urls[page_id % len(urls)], html)
        for page_id, html in enumerate(htmls)
    ]
    return write_tables(tmp_path, pages=pages + pages[:10])


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("folder", ["sample_tables", "odd_pages"])
def test_job_matches_reference_sql(spark, request, job, folder):
    tables = request.getfixturevalue(folder)
    assert assert_matches_sql(job(spark, tables), JOBS[job], tables) > 0
