"""The annual state energy API: paged responses to landed records.

``unpack_pages`` turns stored raw responses into landed records. ``profile_api_source``
builds a Python data source that pages through the API itself, one input partition
per page, retrying rate-limited pages; the HTTP call is injected so that tests and
offline runs can replay stored pages. The API key is sent as a request parameter
and never written to logs, errors or outputs.
"""

from __future__ import annotations

import json
import re
import time
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import schemas

# The metrics to request; without naming them the API answers with keys only.
REQUESTED_METRICS = ["average-retail-price", "average-retail-price-rank", "direct-use", "direct-use-rank"]
RECORD_FIELDS = [c for c in schemas.PROFILE_VALUE_COLUMNS]
LANDED_PAGE_COLUMNS = ["request_id", "fetched_at", *RECORD_FIELDS]

_BODY = T.StructType(
    [
        T.StructField(
            "response",
            T.StructType(
                [
                    T.StructField("total", T.StringType()),
                    T.StructField("data", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
                ]
            ),
        )
    ]
)


def landing_name(field: Column) -> Column:
    """API field name to landed name: camel case split, hyphens to underscores, lower case."""
    split = F.regexp_replace(field, r"([a-z0-9])([A-Z])", "$1_$2")
    return F.lower(F.regexp_replace(split, "-", "_"))


def landing_name_py(field: str) -> str:
    """The same rule in Python, for records fetched by the data source."""
    return re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", field).replace("-", "_").lower()


def unpack_pages(pages: DataFrame) -> DataFrame:
    """One landed record per element of ``response.data`` of every successful page.

    Rate-limited (non-200) pages yield nothing. Values stay text as sent; JSON null
    becomes NULL.
    """
    return page_records(pages).drop("position")


def page_records(pages: DataFrame) -> DataFrame:
    """The records of :func:`unpack_pages` with their ``position`` in the page."""
    ok = pages.filter(F.col("http_status") == 200)
    parsed = ok.select("request_id", "fetched_at", F.from_json("body", _BODY).alias("b"))
    records = parsed.select("request_id", "fetched_at", F.posexplode("b.response.data").alias("position", "rec"))
    named = records.select(
        "request_id", "fetched_at", "position", F.transform_keys("rec", lambda k, v: landing_name(k)).alias("rec")
    )
    return named.select(
        "request_id", "fetched_at", *[F.col("rec").getItem(f).alias(f) for f in RECORD_FIELDS], "position"
    )


def page_offsets(total: int, length: int) -> list[int]:
    """Offsets of every page needed to read ``total`` records ``length`` at a time."""
    return list(range(0, max(total, 0), max(length, 1)))


Fetcher = Callable[[dict[str, str]], tuple[int, str]]


def fetch_with_retry(fetch: Fetcher, params: dict[str, str], retries: int = 5, backoff: float = 1.0) -> str:
    """Call ``fetch`` until it answers 200; rate-limited (429) answers are retried."""
    for attempt in range(retries + 1):
        status, body = fetch(params)
        if status == 200:
            return body
        if status != 429 or attempt == retries:
            raise RuntimeError(f"API request failed with status {status} at offset {params.get('offset')}")
        time.sleep(backoff * (2**attempt))
    raise RuntimeError("unreachable")


try:
    from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

    class _Page(InputPartition):
        def __init__(self, offset: int):
            self.offset = offset

    class ProfileApiReader(DataSourceReader):
        def __init__(self, options: dict[str, str], fetch: Fetcher):
            self.options = options
            self.fetch = fetch

        def _params(self, offset: int) -> dict[str, str]:
            return {
                "frequency": "annual",
                **{f"data[{i}]": metric for i, metric in enumerate(REQUESTED_METRICS)},
                # Pages must come from one fixed order, or records repeat and go missing between them.
                "sort[0][column]": "period", "sort[0][direction]": "asc",
                "sort[1][column]": "stateid", "sort[1][direction]": "asc",
                "start": self.options.get("start", "2008"),
                "offset": str(offset),
                "length": self.options.get("length", "5000"),
                "api_key": self.options.get("api_key", ""),
            }

        def partitions(self):
            first = json.loads(fetch_with_retry(self.fetch, self._params(0)))
            total = int(first["response"]["total"])
            return [_Page(o) for o in page_offsets(total, int(self.options.get("length", "5000")))]

        def read(self, partition) -> Iterator[tuple]:
            body = json.loads(fetch_with_retry(self.fetch, self._params(partition.offset)))
            for rec in body["response"]["data"]:
                named = {landing_name_py(k): v for k, v in rec.items()}
                yield tuple(None if named.get(f) is None else str(named.get(f)) for f in RECORD_FIELDS)

    def profile_api_source(fetch: Fetcher) -> type:
        """A data source class, ``spark.read.format("state_profiles_api")``, bound to ``fetch``.

        ``fetch`` performs one request (an HTTP client in production, stored pages in
        tests). The class is built here so that it is shipped to the Python workers
        together with the fetcher. Options: ``start``, ``length``, ``api_key``.
        """

        class ProfileApiSource(DataSource):
            @classmethod
            def name(cls) -> str:
                return "state_profiles_api"

            def schema(self) -> str:
                return ", ".join(f"{f} string" for f in RECORD_FIELDS)

            def reader(self, schema):
                return ProfileApiReader(self.options, fetch)

        return ProfileApiSource

except ImportError:  # data source API unavailable: unpack_pages still works
    profile_api_source = None
