"""The sliced feed source: slicing, bounded retries and key-free errors."""

import pytest

from closepass.sources import feed_source as fs


def test_slices_are_contiguous_and_disjoint():
    got = fs.slices("2024-01-01", "2024-01-20", 7)
    assert got == [("2024-01-01", "2024-01-07"), ("2024-01-08", "2024-01-14"), ("2024-01-15", "2024-01-20")]
    with pytest.raises(ValueError):
        fs.slices("2024-01-02", "2024-01-01", 7)


class FlakyTransport:
    """Stands in for the service: fails a few times, then answers."""

    def __init__(self, failures, status=200):
        self.failures = failures
        self.status = status
        self.calls = 0

    def fetch(self, start, end):
        self.calls += 1
        if self.calls <= self.failures:
            raise ConnectionError("feed request failed: timeout")
        return self.status, '{"near_earth_objects": {}}'


def _reader(transport, attempts=3):
    reader = fs.FeedReader({"start_date": "2024-01-01", "end_date": "2024-01-08", "max_attempts": str(attempts),
                            "backoff_seconds": "0"})
    reader._transport = lambda: transport
    return reader


def test_retries_until_success():
    t = FlakyTransport(failures=2)
    rows = list(_reader(t).read(fs.SlicePartition([("2024-01-01", "2024-01-07")])))
    assert len(rows) == 1 and rows[0][2] == 200 and rows[0][5] == 3


def test_gives_up_after_bounded_attempts():
    t = FlakyTransport(failures=5)
    with pytest.raises(ConnectionError, match="feed request failed"):
        list(_reader(t).read(fs.SlicePartition([("2024-01-01", "2024-01-07")])))
    assert t.calls == 3


def test_server_errors_are_retried_then_returned():
    t = FlakyTransport(failures=0, status=503)
    rows = list(_reader(t, attempts=2).read(fs.SlicePartition([("2024-01-01", "2024-01-07")])))
    assert rows[0][2] == 503 and t.calls == 2


def test_http_transport_hides_the_key():
    # A made-up key and an address that cannot be reached, for the test.
    transport = fs.HttpTransport("http://127.0.0.1:9/feed", "made-up-key", timeout=0.5)
    with pytest.raises(ConnectionError) as err:
        transport.fetch("2024-01-01", "2024-01-07")
    assert "made-up-key" not in str(err.value)


def test_slices_are_dealt_to_a_capped_number_of_tasks():
    reader = fs.FeedReader({"start_date": "2024-01-01", "end_date": "2024-03-31", "max_parallel": "4"})
    parts = reader.partitions()
    assert len(parts) == 4
    dealt = sorted(r for p in parts for r in p.ranges)
    assert dealt == fs.slices("2024-01-01", "2024-03-31", 7)
