"""HTTP delivery of JSON payloads from the executors.

Each partition opens one transport and posts its rows in order, each with an
idempotency key so the receiver can drop retries. A failed request is retried
a bounded number of times with back-off; then the task fails, which fails the
micro-batch, and the stream replays it from its checkpoint (at-least-once
delivery, ordered within a partition).
"""

from __future__ import annotations

import time
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame


class UrllibTransport:
    """POST with the standard library; one object per partition."""

    def __init__(self, url: str, timeout: float = 10.0):
        self.url = url
        self.timeout = timeout

    def post(self, body: str, headers: dict[str, str]) -> int:
        req = urllib.request.Request(self.url, data=body.encode("utf-8"), method="POST",
                                     headers={"Content-Type": "application/json", **headers})
        with urllib.request.urlopen(req, timeout=self.timeout) as resp:
            return resp.status

    def close(self) -> None:
        pass


def requests_until_sent(transport, body: str, key: str | None, retries: int, backoff: float) -> Iterator[tuple]:
    """Post one body until it is accepted or no retry is left; gives (time, status, error) of each request."""
    headers = {"Idempotency-Key": key} if key is not None else {}
    for attempt in range(retries + 1):
        if attempt:
            time.sleep(backoff * (2 ** (attempt - 1)))
        sent_at, status, error = datetime.now(timezone.utc), None, None
        try:
            status = transport.post(body, headers)
        except OSError as err:
            error = err
        yield sent_at, status, error
        if accepted(status):
            return


def accepted(status: int | None) -> bool:
    return status is not None and 200 <= status < 300


def post_rows(rows, transport, body_col: str, key_col: str | None, retries: int, backoff: float) -> None:
    for row in rows:
        *_, (_, status, error) = requests_until_sent(transport, row[body_col], row[key_col] if key_col else None, retries, backoff)
        if not accepted(status):
            raise RuntimeError(f"delivery failed after {retries + 1} attempts: status={status} error={error}")


def deliver(df: DataFrame, transport_factory: Callable[[], object], body_col: str = "payload",
            key_col: str | None = "idempotency_key", retries: int = 3, backoff: float = 0.5) -> None:
    """POST every row's ``body_col`` through a transport made once per partition."""
    cols = [body_col] + ([key_col] if key_col else [])

    def send(rows):
        transport = transport_factory()
        try:
            post_rows(rows, transport, body_col, key_col, retries, backoff)
        finally:
            transport.close()

    df.select(*cols).foreachPartition(send)


def deliver_logged(df: DataFrame, transport_factory: Callable[[], object], log: str, batch_id: int,
                   body_col: str = "payload", retries: int = 3, backoff: float = 0.5) -> None:
    """``deliver`` that also adds a row for every request to the table at ``log``.

    Takes messages with partition, offset and idempotency_key. A message that
    no request delivered doesn't stop the others; the call fails once all
    requests are logged. Requests of a task that was lost midway are not logged.
    """

    def send(frames):
        transport = transport_factory()
        try:
            for frame in frames:
                told = []
                for partition, offset, key, body in frame.itertuples(index=False):
                    for sent_at, status, _ in requests_until_sent(transport, body, key, retries, backoff):
                        told.append([batch_id, partition, offset, sent_at, status, False])
                    told[-1][-1] = not accepted(status)
                out = pd.DataFrame(told, columns=["batch_id", "partition", "offset", "sent_at", "status_code", "gave_up"])
                yield out.astype({"status_code": "Int32"})
        finally:
            transport.close()

    run = f"{log.rstrip('/')}/run={uuid.uuid4().hex}"
    df.select("partition", "offset", "idempotency_key", body_col).mapInPandas(
        send, "batch_id long, partition int, offset long, sent_at timestamp, status_code int, gave_up boolean"
    ).write.parquet(run)
    failed = df.sparkSession.read.parquet(run).where("gave_up").count()
    if failed:
        raise RuntimeError(f"{failed} messages of batch {batch_id} were not delivered; see {run}")


def http_transport_factory(url: str, timeout: float = 10.0) -> Callable[[], object]:
    return lambda: UrllibTransport(url, timeout)

