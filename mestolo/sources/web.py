"""Fetching pages over HTTP inside Spark tasks.

Each task fetches its share of the URLs with a fetch function (injected, so
tests can read local files); any failure gives null HTML, with no retry,
status check or redirect handling beyond the library default.
"""

from __future__ import annotations

import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Fetcher = Callable[[str], str]


def http_fetcher(timeout_s: float = 10.0) -> Fetcher:
    def fetch(url: str) -> str:
        with urllib.request.urlopen(url, timeout=timeout_s) as resp:
            return resp.read().decode("utf-8", errors="replace")
    return fetch


def fetch_pages(urls: DataFrame, fetcher: Fetcher | None = None, url_col: str = "url") -> DataFrame:
    """``url, html, fetched_at`` for each row of ``urls``; html is null on any failure."""
    fetch = fetcher or http_fetcher()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            html = []
            for u in pdf[url_col]:
                try:
                    html.append(fetch(u) if isinstance(u, str) else None)
                except Exception:
                    html.append(None)
            yield pd.DataFrame({"url": pdf[url_col].astype(object), "html": html})
    return (urls.select(F.col(url_col).alias(url_col))
            .mapInPandas(run, "url string, html string")
            .withColumn("fetched_at", F.current_timestamp()))
