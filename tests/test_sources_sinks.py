"""Sources and sinks round trips, on small inputs the tests write themselves."""

import json
import os
from ledgerstar.sources.rest import fetch_pages


def make_flaky(count_dir):
    """A fetch that fails twice for URLs ending in 'b', always for 'c', then serves a page."""
    def flaky(url):
        import os as _os
        count_file = _os.path.join(count_dir, url.replace("/", "_").replace(":", "_"))
        n = int(open(count_file).read()) if _os.path.exists(count_file) else 0
        with open(count_file, "w") as f:
            f.write(str(n + 1))
        if url.endswith("c") or (url.endswith("b") and n < 2):
            return 503, ""
        return 200, "[]"
    return flaky


def test_rest_fetch_gives_up_after_three_attempts(spark, tmp_path):
    requests = spark.createDataFrame([("/posts", 1, "mem://b"), ("/posts", 2, "mem://c")],
                                     "endpoint string, page int, url string").coalesce(1)
    rows = fetch_pages(requests, fetch=make_flaky(str(tmp_path)), delay=0).collect()
    by_page = {}
    for r in rows:
        by_page.setdefault(r["page"], []).append(r["http_status"])
    assert by_page == {1: [503, 503, 200], 2: [503, 503, 503]}
