"""Fetch data from REST sources on the executors."""

from collections import deque
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlsplit
from urllib.request import BaseHandler, OpenerDirector, build_opener

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from txnlake.functions.timestamps import calendar_day
from txnlake.session import create_local_df

TIMEOUT_SECONDS = 10.0


def create_url_df(spark: SparkSession, urls: Sequence[str], day: str) -> DataFrame:
    """Create a DataFrame with one fetch request per URL for the given ingest date."""
    rows = (
        (fetch_id, calendar_day(day), url) for fetch_id, url in enumerate(urls, start=1)
    )
    return create_local_df(spark, rows, "fetch_id bigint, ingest_dt string, url string")


def fetch(
    urls: DataFrame,
    timeout: float = TIMEOUT_SECONDS,
    fail_fast: bool = False,
    tasks: int | None = None,
    connections_per_task: int = 8,
    handlers: Sequence[type[BaseHandler]] = (),
) -> DataFrame:
    """GET each row's `url`, and add `http_status`, `body`, `fetch_error` and `fetched_at`.

    A request fails on an HTTP error status, a timeout or a network error; the last two have a null
    status. A failed request gets a `fetch_error` and a null body, or fails the job if `fail_fast`
    is set. Only HTTP and HTTPS URLs are supported. `handlers` extend urllib, for example with a
    proxy or authentication.

    Spark repeats the requests whenever it recomputes the result, so materialize it before reuse.
    """

    # Nested functions are serialized by value, so executors don't need this package installed.
    def http_get(
        opener: OpenerDirector, url: str
    ) -> tuple[int | None, str | None, str | None]:
        try:
            if urlsplit(url).scheme not in ("http", "https"):
                raise ValueError("not an HTTP or HTTPS address")
            with opener.open(url, timeout=timeout) as response:
                charset = response.headers.get_content_charset("utf-8")
                return response.status, response.read().decode(charset), None
        except HTTPError as error:
            with error:
                return error.code, None, f"HTTP {error.code}"
        except (OSError, HTTPException, ValueError, LookupError) as error:
            return None, None, f"{type(error).__name__}: {error}"

    def fetch_row(opener: OpenerDirector, request: pa.RecordBatch) -> pa.RecordBatch:
        url = request["url"][0].as_py()
        status, body, error = http_get(opener, url)
        if error and fail_fast:
            raise OSError(f"fetching {url} failed: {error}")
        return (
            request.append_column("http_status", pa.array([status], pa.int32()))
            .append_column("body", pa.array([body], pa.string()))
            .append_column("fetch_error", pa.array([error], pa.string()))
        )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opener = build_opener(*handlers)
        # Response bodies can be large, so limit how many are buffered at a time.
        with ThreadPoolExecutor(connections_per_task) as pool:
            futures = deque()
            for batch in batches:
                for index in range(batch.num_rows):
                    futures.append(
                        pool.submit(fetch_row, opener, batch.slice(index, 1))
                    )
                    if len(futures) > 2 * connections_per_task:
                        yield futures.popleft().result()
            yield from (future.result() for future in futures)

    schema = f"{urls.schema.toDDL()}, http_status int, body string, fetch_error string"
    repartitioned_df = urls.repartition(
        tasks or urls.sparkSession.sparkContext.defaultParallelism
    )
    return repartitioned_df.mapInArrow(fetch_partition, schema).withColumn(
        "fetched_at", current_timestamp()
    )
