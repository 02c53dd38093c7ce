"""REST page fetch on the executors.

A DataFrame of requests (endpoint, page, url) is fetched with ``mapInPandas``:
each task fetches its own share of the URLs, so fetching scales with the
cluster instead of the driver. Every attempt is kept as a row, in the same
shape as the ``api_responses`` landing table, so the record parser reads
fetched pages and landed pages alike. Attempts stop at the first 200; a
non-200 status or a transport error waits ``delay * attempt`` seconds and
retries, up to ``attempts`` times.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from ledgerstar.session import ship_package

ATTEMPTS = 3
DELAY_SECONDS = 2.0
TIMEOUT_SECONDS = 30.0
PAGE_SCHEMA = ("endpoint string, page int, url string, attempt int, fetched_at timestamp_ntz, "
               "http_status int, body string")
TRANSPORT_ERROR = 0


def http_get(url: str, timeout: float = TIMEOUT_SECONDS) -> tuple[int, str]:
    """(status, body) of one GET; a transport failure gives status 0."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            status = getattr(resp, "status", None) or 200
            return status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, OSError):
        return TRANSPORT_ERROR, ""


def fetch_pages(requests: DataFrame, fetch: Callable[[str], tuple[int, str]] = http_get,
                attempts: int = ATTEMPTS, delay: float = DELAY_SECONDS) -> DataFrame:
    """One row per attempt for every (endpoint, page, url) request."""

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for endpoint, page, url in zip(batch["endpoint"], batch["page"], batch["url"]):
                for attempt in range(1, attempts + 1):
                    status, body = fetch(url)
                    rows.append((endpoint, int(page), url, attempt, dt.datetime.now(), int(status), body))
                    if status == 200:
                        break
                    if attempt < attempts and delay > 0:
                        time.sleep(delay * attempt)
            yield pd.DataFrame(rows, columns=["endpoint", "page", "url", "attempt", "fetched_at",
                                              "http_status", "body"])

    ship_package(requests.sparkSession)
    return requests.select("endpoint", "page", "url").mapInPandas(fetch_partition, PAGE_SCHEMA)
