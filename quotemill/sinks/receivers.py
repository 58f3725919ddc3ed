"""Receivers of pushed envelopes. Each task gets its own copy of the one that the caller gives."""

import json
import logging
from abc import ABC, abstractmethod
from collections.abc import Iterator
from http import HTTPStatus
from http.client import HTTPConnection, HTTPSConnection
from time import monotonic, sleep
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

logger = logging.getLogger(__name__)


class StoreDown(ConnectionError):
    """Raised by a receiver to fail the whole batch, which is then sent again after a restart."""


class Receiver(ABC):
    """Takes envelopes one by one.

    A task that is retried sends its envelopes again, under the same ``delivery_id``.
    """

    @abstractmethod
    def send(self, envelope: str, delivery_id: str) -> int:
        """Deliver one envelope and return the HTTP status, or raise."""

    def close(self) -> None:
        """Release whatever the task held."""


class HttpReceiver(Receiver):
    """Posts each envelope as JSON, over one kept-alive connection per task.

    Every envelope is tried. After a request without an answer the next one waits, twice as long
    each time. Once the store has been silent for ``patience_seconds``, the batch fails.
    """

    FIRST_PAUSE_SECONDS, LONGEST_PAUSE_SECONDS = 0.1, 15.0

    def __init__(
        self, url: str, timeout_seconds: float = 10.0, patience_seconds: float = 120.0
    ):
        self._url = urlsplit(url)
        if self._url.scheme not in ("http", "https"):
            raise ValueError(f"Not an HTTP address: {url}")
        self._timeout_seconds = timeout_seconds
        self._patience_seconds = patience_seconds
        self._connection: HTTPConnection | None = None
        self._silent_since: float | None = None
        self._pause_seconds = self.FIRST_PAUSE_SECONDS

    def send(self, envelope: str, delivery_id: str) -> int:
        if self._silent_since is not None:
            sleep(self._pause_seconds)
            self._pause_seconds = min(
                2 * self._pause_seconds, self.LONGEST_PAUSE_SECONDS
            )
        if self._connection is None:
            connect = HTTPSConnection if self._url.scheme == "https" else HTTPConnection
            self._connection = connect(self._url.netloc, timeout=self._timeout_seconds)
        target = self._url._replace(scheme="", netloc="", fragment="").geturl() or "/"
        headers = {"Content-Type": "application/json", "Idempotency-Key": delivery_id}
        try:
            self._connection.request("POST", target, envelope.encode(), headers)
            response = self._connection.getresponse()
            response.read()
        except Exception as error:
            self.close()
            if self._silent_since is None:
                self._silent_since = monotonic()
            elif monotonic() - self._silent_since >= self._patience_seconds:
                raise StoreDown(
                    f"{self._url.hostname} has stopped answering"
                ) from error
            raise
        self._silent_since, self._pause_seconds = None, self.FIRST_PAUSE_SECONDS
        return response.status

    def close(self) -> None:
        if self._connection is not None:
            self._connection.close()
            self._connection = None


class DryRunReceiver(Receiver):
    """Shows, without a network, which records a strict store would refuse.

    It raises for a record without an instrument and answers 500 for one without a price.
    """

    def send(self, envelope: str, delivery_id: str) -> int:
        record = json.loads(envelope)["data"]
        if record.get("symbol", record.get("coin")) is None:
            raise ValueError("the record names no instrument")
        return (
            HTTPStatus.INTERNAL_SERVER_ERROR
            if record["price"] is None
            else HTTPStatus.OK
        )


class AcceptingReceiver(Receiver):
    """Accepts everything without a network, so that the receipts keep the envelopes instead."""

    def send(self, envelope: str, delivery_id: str) -> int:
        return HTTPStatus.OK


def deliver(receiver: Receiver, envelope: Column, delivery_id: Column) -> Column:
    """Send each row's envelope and give the status, or null where the receiver raised.

    Every action on the result sends again, so write it exactly once.
    """

    def send_all(bodies: list[str], keys: list[str]) -> list[int | None]:
        answers, last_error = [], None
        for body, key in zip(bodies, keys):
            try:
                answers.append(int(receiver.send(body, key)))
            except StoreDown:
                raise
            except Exception as error:
                answers.append(None)
                last_error = f"{key}: {error!r}"
        if last_error:
            logger.warning(
                "%d deliveries failed, the last %s", answers.count(None), last_error
            )
        return answers

    @F.arrow_udf("int")
    def statuses(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        try:
            for bodies, keys in batches:
                yield pa.array(
                    send_all(bodies.to_pylist(), keys.to_pylist()), pa.int32()
                )
        finally:
            receiver.close()

    return statuses.asNondeterministic()(envelope, delivery_id)
