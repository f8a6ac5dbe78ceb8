"""A paginated REST endpoint: fetched responses and the pages to load.

Responses are rows (resource, page, http_status, fetched_at, body).  For
live endpoints `fetch_waves` asks executors for pages in waves and stores
each wave before it is inspected, so no page is fetched twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwise.session import read_table

RESPONSE_SCHEMA = "resource string, page int, http_status int, fetched_at timestamp, body string"


def recorded_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Responses recorded by earlier fetches of the endpoint."""
    return read_table(spark, tables, "trip_pages").select("resource", "page", "http_status", "fetched_at", "body")


def fetch_waves(
    spark: SparkSession,
    resources: list[str],
    fetch: Callable[[str, int], tuple[int, str | None]],
    folder: str,
    wave: int = 16,
    tries: int = 5,
) -> DataFrame:
    """Fetch pages 1, 2, ... of every resource until each returns an empty page.

    `fetch(resource, page)` returns (http_status, body).  Each wave asks for
    the next `wave` pages of the resources still open, runs on executors, and
    is appended to `folder` before the driver looks at what came back (a few
    numbers per page of the wave).  A page that does not answer 200 is asked
    for again in the next wave; after `tries` attempts the fetch fails, so no
    page is ever missing from the result.
    """
    next_page, failed = {r: 1 for r in resources}, {}
    while next_page or failed:
        asks = [(r, p) for r, start in next_page.items() for p in range(start, start + wave)] + list(failed)
        requests = spark.createDataFrame(asks, "resource string, page int").repartition(len(asks))

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                out = [(r, p, *fetch(r, p), pd.Timestamp.now(tz="UTC")) for r, p in zip(batch.resource, batch.page)]
                yield pd.DataFrame(out, columns=["resource", "page", "http_status", "body", "fetched_at"])

        fetched = requests.mapInPandas(run, "resource string, page int, http_status int, body string, fetched_at timestamp")
        fetched.select("resource", "page", "http_status", "fetched_at", "body").write.mode("append").parquet(folder)
        stored = spark.read.parquet(folder)
        ends = {r["resource"]: r["end_page"] for r in first_empty_pages(stored).collect()}
        answered = {(r[0], r[1]) for r in stored.filter("http_status = 200").select("resource", "page").distinct().collect()}
        next_page = {r: start + wave for r, start in next_page.items() if r not in ends}
        failed = {
            ask: failed.get(ask, 0) + 1 for ask in asks if ask not in answered and ask[1] < ends.get(ask[0], ask[1] + 1)
        }
        if spent := [ask for ask, times in failed.items() if times >= tries]:
            raise RuntimeError(f"no answer after {tries} tries for resource and page {sorted(spent)[:5]}")
    return spark.read.parquet(folder)


def is_empty_page(body) -> F.Column:
    """True for a JSON array without elements."""
    return body.rlike(r"^\s*\[\s*\]\s*$")


def latest_ok(responses: DataFrame) -> DataFrame:
    """The status-200 response of each (resource, page); the latest if several.

    Only the fetch time is compared, so page bodies are not sorted.
    """
    ok = responses.filter(F.col("http_status") == F.lit(200))
    latest = ok.groupBy("resource", "page").agg(F.max_by(F.struct(*ok.columns), "fetched_at").alias("r"))
    return latest.select("r.*")


def first_empty_pages(responses: DataFrame) -> DataFrame:
    """Per resource, the first page whose body is an empty array."""
    return (
        latest_ok(responses)
        .filter(is_empty_page(F.col("body")))
        .groupBy("resource")
        .agg(F.min("page").alias("end_page"))
    )


def pages_to_load(responses: DataFrame) -> DataFrame:
    """Pages below each resource's first empty page (all pages if none)."""
    ok = latest_ok(responses)
    ends = first_empty_pages(responses)
    pages = ok.join(ends, "resource", "left")
    return pages.filter(F.col("end_page").isNull() | (F.col("page") < F.col("end_page"))).drop("end_page")
