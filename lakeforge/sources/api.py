"""Paged REST ingestion as a distributed job.

Requests are rows; each task fetches its requests' pages with an injected
``fetch(url, params) -> (status, text)`` callable, so the HTTP client and its
credentials stay with the caller and tests use a file-backed fetch.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.session import read_text_file, write_text_file

Fetch = Callable[[str, dict], tuple[int, str]]
PAGE_SCHEMA = "request_id string, page int, http_status int, payload string"
LANDED_SCHEMA = f"{PAGE_SCHEMA}, has_records boolean, landed_at timestamp, step int"


def read_api_pages(requests: DataFrame, fetch: Fetch, results_key: str = "results", retries: int = 3,
                   pause_seconds: float = 0.0, most_pages: int | None = None) -> DataFrame:
    """One row per fetched page: pages run from 1, or from the request's
    ``first_page``, until ``results_key`` is empty or ``most_pages`` are read.
    Answers other than 200 are retried, then kept with their status, and end
    the request.  Every call is followed by a pause, a longer one after each
    failure.  A task holds one page at a time."""

    def pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rid, url, page in batch.itertuples(index=False, name=None):
                end = page + most_pages if most_pages else None
                more = True
                while more and page != end:
                    status, text = 0, None
                    for attempt in range(retries):
                        status, text = fetch(url, {"page": page})
                        time.sleep(pause_seconds * (1 if status == 200 else attempt + 1))
                        if status == 200:
                            break
                    yield pd.DataFrame([(rid, page, status, text)], columns=["request_id", "page", "http_status", "payload"])
                    more = status == 200 and bool(json.loads(text or "{}").get(results_key))
                    page += 1

    first = F.col("first_page") if "first_page" in requests.columns else F.lit(1)
    return requests.select("request_id", "url", first.cast("int").alias("page")).mapInPandas(pages, PAGE_SCHEMA)


def _landed_steps(spark: SparkSession, target: str) -> list[str]:
    steps: list[str] = []
    while name := read_text_file(spark, f"{target}/_steps/{len(steps)}"):
        steps.append(f"{target}/{name}")
    return steps


def landed_pages(spark: SparkSession, target: str) -> DataFrame:
    """All pages landed so far, failed calls included."""
    steps = _landed_steps(spark, target)
    return spark.read.schema(LANDED_SCHEMA).parquet(*steps) if steps else spark.createDataFrame([], LANDED_SCHEMA)


def land_api_pages(requests: DataFrame, fetch: Fetch, target: str, results_key: str = "results", retries: int = 3,
                   calls_per_second: float | None = None, connections: int = 8, step_pages: int = 100) -> DataFrame:
    """Follow every request (``request_id``, ``url``) page by page until an
    empty page, and land the pages.  Returns the requests that kept failing
    (``request_id``, ``page``, ``http_status``); the others are complete.

    A step lands up to ``step_pages`` pages of every open request in a folder
    of its own, which counts once its name is recorded.  After a stop the job
    goes on behind the last page landed, and asks for none of them again.  A
    request that still fails after ``retries`` calls is skipped for this run
    and tried again by the next.  At most ``connections`` tasks call at once,
    each slowly enough to keep all below ``calls_per_second``.
    """
    spark = requests.sparkSession
    pause = connections / calls_per_second if calls_per_second else 0.0
    wanted = requests.select("request_id", "url").dropDuplicates(["request_id"])
    began = step = len(_landed_steps(spark, target))
    answered = F.col("http_status") == 200
    while True:
        landed = landed_pages(spark, target)
        known = landed.groupBy("request_id").agg(
            F.max(F.when(answered, F.col("page"))).alias("last"),
            F.bool_or((answered & ~F.col("has_records")) | (~answered & (F.col("step") >= began))).alias("closed"))
        left = (wanted.join(known, "request_id", "left").where("not coalesce(closed, false)")
                .select("request_id", "url", (F.coalesce("last", F.lit(0)) + 1).alias("first_page")))
        if left.isEmpty():
            return landed.where(~answered & (F.col("step") >= began)).select("request_id", "page", "http_status")
        name = f"pages-{step}-{uuid.uuid4().hex[:8]}"
        full = F.get_json_object("payload", f"$.{results_key}[0]").isNotNull()
        (read_api_pages(left.repartition(connections), fetch, results_key, retries, pause, step_pages)
         .withColumns({"has_records": F.coalesce(full, F.lit(False)), "landed_at": F.current_timestamp(), "step": F.lit(step)})
         .write.parquet(f"{target}/{name}"))
        write_text_file(spark, f"{target}/_steps/{step}", name)
        step += 1


def landed_records(pages: DataFrame, record: str, results_key: str = "results") -> DataFrame:
    """One row per record of the landed pages, typed by the DDL text
    ``record``, with ``request_id``, ``page`` and ``landed_at``."""
    parsed = F.from_json("payload", f"struct<{results_key}:array<struct<{record}>>>",
                         {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"})
    return (pages.where("http_status = 200 and has_records")
            .select("request_id", "page", "landed_at", F.explode(parsed[results_key]).alias("r"))
            .select("r.*", "request_id", "page", "landed_at"))
