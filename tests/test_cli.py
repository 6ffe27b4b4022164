"""The command-line runner finds every job and runs one."""

from lakeloom.__main__ import jobs


def test_jobs_are_discovered():
    names = set(jobs())
    for expected in ("silver_sales_build", "sales_cube", "bronze_file_ingest", "daily_batch_run", "stream_file_ingest"):
        assert expected in names
