"""The weather service as a source: requests go in as rows, and tasks bring the responses back."""

import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import date
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote, quote_plus, urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Tasks receive this module with their closure, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# What the service is asked for: metric units and one record per day, as CSV. Each request fills in the key.
_REQUEST_OPTIONS = {
    "unitGroup": "metric",
    "include": "days",
    "key": None,
    "contentType": "csv",
}

_TIMEOUT_SECONDS = 60
_TOO_MANY_REQUESTS = 429


def http_get(url: str) -> str:
    """The body of the answer to a GET request."""
    with urlopen(url, timeout=_TIMEOUT_SECONDS) as answer:
        return answer.read().decode("utf-8-sig", errors="replace")


@dataclass(frozen=True)
class WeatherService:
    """How to reach the service.

    The key joins a URL only inside the task that sends it. It is in no column, plan, error or `repr`.

    Attributes:
        connections: how many requests may be open at once over the whole cluster.
        attempts: how often a request is sent if the network or the service fails for a moment.
        pause_seconds: the wait before the second attempt; it doubles with each further one.
    """

    host: str
    key: str = field(repr=False)
    transport: Callable[[str], str] = http_get
    connections: int = 8
    attempts: int = 3
    pause_seconds: float = 1.0

    def fetch(self, windows: DataFrame) -> DataFrame:
        """For each `city`, `semana` and `end_date`: the `body` of daily metric CSV, or else the `error`.

        Requests are sent whenever the result is computed, so write it down once and work from that.
        """

        def send_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                answers = [self._send(**window) for window in batch.to_pylist()]
                bodies = pa.array([body for body, _ in answers], pa.string())
                errors = pa.array([error for _, error in answers], pa.string())
                yield batch.drop_columns("end_date").append_column(
                    "body", bodies
                ).append_column("error", errors)

        requests = windows.select("city", "semana", "end_date").repartition(
            self.connections, "city", "semana"
        )
        return requests.mapInArrow(
            send_all, "city string, semana date, body string, error string"
        )

    def _send(
        self, city: str, semana: date, end_date: date
    ) -> tuple[str | None, str | None]:
        query = urlencode({**_REQUEST_OPTIONS, "key": self.key})
        url = f"{self.host.rstrip('/')}/{quote(city, safe='')}/{semana}/{end_date}?{query}"
        error = None
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.pause_seconds * 2 ** (attempt - 1))
            # A message may quote the URL, so only the kind of a failure is kept, and bodies are scrubbed.
            try:
                return (
                    self.transport(url)
                    .replace(self.key, "<key>")
                    .replace(quote_plus(self.key), "<key>"),
                    None,
                )
            except HTTPError as refusal:
                error = f"HTTP {refusal.code}"
                if refusal.code < 500 and refusal.code != _TOO_MANY_REQUESTS:
                    break
            except (OSError, HTTPException, ValueError) as failure:
                error = type(failure).__name__
        return None, error
