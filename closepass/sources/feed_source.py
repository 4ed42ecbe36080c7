"""A Spark data source that fetches the feed for a date range in parallel slices.

The requested range is cut into non-overlapping slices of at most
``slice_days`` dates, dealt to at most ``max_parallel`` input partitions
(which caps concurrent requests to the service); each slice is fetched on
an executor with a bounded number of retries, so requests spread over the
cluster and a lost executor only refetches its own slices.  Responses are
returned as rows (range, status, fetch time, body) and are meant to be
landed at once, so later steps and reruns never fetch again.

The key of the service is sent as a query parameter and never appears in errors.
"""

from __future__ import annotations

import datetime as dt
import time
import urllib.error
import urllib.parse
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "request_start string, request_end string, http_status int, fetched_at timestamp, body string, attempts int"


def slices(start: str, end: str, slice_days: int) -> list[tuple[str, str]]:
    """Consecutive, non-overlapping ``[a, b]`` date slices covering ``[start, end]``."""
    s, e = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    if s > e:
        raise ValueError(f"start date {s} is after end date {e}")
    out = []
    while s <= e:
        b = min(s + dt.timedelta(days=slice_days - 1), e)
        out.append((s.isoformat(), b.isoformat()))
        s = b + dt.timedelta(days=1)
    return out


class SlicePartition(InputPartition):
    """The slices one task fetches, one after another."""

    def __init__(self, ranges: list[tuple[str, str]]):
        super().__init__(tuple(ranges))
        self.ranges = list(ranges)


class HttpTransport:
    def __init__(self, base_url: str, api_key: str, timeout: float):
        self.base_url = base_url
        self.api_key = api_key
        self.timeout = timeout

    def fetch(self, start: str, end: str) -> tuple[int, str]:
        query = urllib.parse.urlencode({"start_date": start, "end_date": end, "api_key": self.api_key})
        try:
            with urllib.request.urlopen(f"{self.base_url}?{query}", timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")
        except (urllib.error.URLError, OSError) as err:
            # The request URL carries the key, so report only the error kind.
            raise ConnectionError(f"feed request failed: {type(err).__name__}") from None


class FeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        self.start = options["start_date"]
        self.end = options["end_date"]
        self.slice_days = int(options.get("slice_days", "7"))
        self.max_attempts = int(options.get("max_attempts", "3"))
        self.backoff = float(options.get("backoff_seconds", "1.0"))
        self.max_parallel = int(options.get("max_parallel", "16"))

    def partitions(self):
        """Slices dealt round-robin to at most ``max_parallel`` tasks, which caps concurrent requests."""
        cut = slices(self.start, self.end, self.slice_days)
        n = max(1, min(self.max_parallel, len(cut)))
        return [SlicePartition(cut[i::n]) for i in range(n)]

    def _transport(self):
        key = self.options.get("api_key")
        if not key:
            raise ValueError("the feed source needs an api_key option")
        return HttpTransport(self.options["base_url"], key, float(self.options.get("timeout", "30")))

    def read(self, partition: SlicePartition):
        transport = self._transport()
        for start, end in partition.ranges:
            yield self._fetch_with_retry(transport, start, end)

    def _fetch_with_retry(self, transport, start: str, end: str) -> tuple:
        attempt = 0
        while True:
            attempt += 1
            try:
                status, body = transport.fetch(start, end)
            except ConnectionError:
                if attempt >= self.max_attempts:
                    raise
                time.sleep(self.backoff * attempt)
                continue
            if (status == 429 or status >= 500) and attempt < self.max_attempts:
                time.sleep(self.backoff * attempt)
                continue
            return (start, end, status, dt.datetime.now(dt.timezone.utc), body, attempt)


class FeedDataSource(DataSource):
    """``spark.read.format("closepass_feed")`` with start and end dates, ``base_url`` and ``api_key``."""

    @classmethod
    def name(cls) -> str:
        return "closepass_feed"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema):
        return FeedReader(self.options)


def register(spark) -> None:
    """Register the source; its classes travel with the tasks, so executors need not install this package."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(FeedDataSource)
