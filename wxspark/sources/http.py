"""Fetch current conditions for a table of locations, on the executors.

Requests run inside ``mapInPandas`` tasks: the locations are spread over a
fixed number of partitions, which caps how many requests run at once, and
each task issues its requests one after another with a timeout.  The API key
is read on the driver from the environment, travels only inside the task
closure, and is removed from every error text before a row is produced, so no
landed column, plan string or log line carries it.

Each response is landed exactly once: the fetch runs in one write action to
the landing folder, and every later computation reads the landed copy.
"""

from __future__ import annotations

import datetime as dt
import os
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wxspark.functions.text import APPID_PATTERN, redact_appid
from wxspark.schemas import RAW_RESPONSE_SCHEMA

#: What a service says to one request.
ANSWER_SCHEMA = StructType([f for f in RAW_RESPONSE_SCHEMA if f.name in ("site_id", "requested_at", "http_status", "error", "body")])

#: Answers a table of requests (``site_id``, ``url``) with rows of :data:`ANSWER_SCHEMA`.
Service = Callable[[DataFrame], DataFrame]

#: A transport takes a URL and a timeout in seconds and returns
#: ``(http_status or None, body or None, error text or None)``.
Transport = Callable[[str, float], tuple]


def urllib_transport() -> Transport:
    """Plain HTTP GET with the standard library; errors become error text.

    Built as a closure so that Python workers can run it without importing
    this package.
    """

    def get(url: str, timeout: float) -> tuple:
        import urllib.error
        import urllib.request

        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace"), None
        except urllib.error.HTTPError as exc:
            body = exc.read().decode("utf-8", "replace") if exc.fp else None
            return exc.code, body, f"HTTPError: {exc.code} {exc.reason} for url: {url}"
        except Exception as exc:
            return None, None, f"{type(exc).__name__}: {exc} (url: {url})"

    return get


def request_all(
    requests: DataFrame,
    transport: Transport | None = None,
    api_key_env: str = "WXSPARK_API_KEY",
    partitions: int = 8,
    timeout: float = 10.0,
    requests_per_second: float | None = None,
) -> DataFrame:
    """The answer to every ``(site_id, url)``: ``site_id, requested_at, http_status, error, body``.

    ``url`` carries no key (see :func:`wxspark.operators.locations.request_urls`); the key is
    appended inside the task.  ``requests_per_second`` is shared out among the tasks, each of
    which waits its share between two requests.  Land the answers before using them: every
    action on the result asks again.
    """
    import re

    key = os.environ.get(api_key_env, "")
    pattern = re.compile(APPID_PATTERN)
    transport = transport or urllib_transport()
    pause = partitions / requests_per_second if requests_per_second else 0.0

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        due = time.monotonic()
        for batch in batches:
            out = []
            for site_id, url in zip(batch["site_id"], batch["url"]):
                time.sleep(max(0.0, due - time.monotonic()))
                due = time.monotonic() + pause
                requested = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                sep = "&" if "?" in url else "?"
                status, body, error = transport(f"{url}{sep}appid={key}", timeout)
                if error is not None:
                    error = pattern.sub(r"\1***", error)
                    if key:
                        error = error.replace(key, "***")
                out.append((int(site_id), requested, status, error, body))
            yield pd.DataFrame(out, columns=ANSWER_SCHEMA.names)

    return requests.select("site_id", "url").repartition(partitions).mapInPandas(fetch, ANSWER_SCHEMA)


def land_answers(spark: SparkSession, answers: DataFrame, poll_id: int, landing_path: str, after: int | None = None) -> DataFrame:
    """Store the answers of a run once, and return what the landing zone then holds of the run.

    Fetches are numbered by site, behind ``after``; by default behind a number of the run's own.
    """
    first = poll_id * 1_000_000_000 if after is None else after
    landed = answers.select(
        (F.lit(first) + F.col("site_id")).alias("fetch_id"),
        F.lit(poll_id).cast("bigint").alias("poll_id"),
        "site_id", "requested_at", "http_status", redact_appid("error").alias("error"), "body",
        F.convert_timezone(None, F.lit("UTC"), F.localtimestamp()).alias("landed_at"),
    )
    landed.write.mode("append").parquet(landing_path)
    return spark.read.schema(RAW_RESPONSE_SCHEMA).parquet(landing_path).filter(F.col("poll_id") == poll_id)


def fetch_responses(
    spark: SparkSession,
    requests: DataFrame,
    poll_id: int,
    landing_path: str,
    transport: Transport | None = None,
    **options,
) -> DataFrame:
    """Request every ``(site_id, url)`` once and land the responses at ``landing_path``.

    ``options`` are those of :func:`request_all`.  Returns the landed rows read back.
    """
    return land_answers(spark, request_all(requests, transport, **options), poll_id, landing_path)
