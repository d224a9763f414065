"""Distributed, rate-limited calls to the movie-metadata web service.

The service takes one GET per movie key, with a pause before each call, a
10 s timeout and no retry; a failure gives a default record and the run goes
on.  The distinct lookup keys are spread over ``partitions`` tasks
that call the service through ``mapInPandas``.  Each task pauses
``partitions * delay`` seconds before every call, so all tasks together stay
under one call per ``delay`` seconds.  A call that raises or times out gives a
NULL status and body.  The caller writes the result once as the response
table; enrichment reads only that table, so a retried task cannot make the
enrichment see different answers.
"""

from __future__ import annotations

import hashlib
import json
import re
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame

from cinemetric.operators.enrich import RETRY_STATUSES, SERVER_ERROR_FROM

# Default pause between calls and per-call timeout, in seconds.
DEFAULT_DELAY = 0.3
DEFAULT_TIMEOUT = 10.0

Fetch = Callable[[str, "int | None"], "tuple[int | None, str | None]"]

REPLY_SCHEMA = "t string, y int, status int, body string, fetched_at timestamp"


def is_usable(status: int | None) -> bool:
    """Whether a reply answers its key for good, so that it is never asked for again."""
    return status is not None and status not in RETRY_STATUSES and status < SERVER_ERROR_FROM


def request_url(endpoint: str, api_key: str, title: str, year: int | None) -> str:
    """Address of one lookup: the movie's title, its year where known, and the caller's key."""
    wanted = [("type", "movie"), ("t", title), ("y", year), ("apikey", api_key)]
    return endpoint + "?" + urllib.parse.urlencode([(name, value) for name, value in wanted if value is not None])


def http_fetcher(endpoint: str, api_key: str, timeout: float = DEFAULT_TIMEOUT) -> Fetch:
    """A fetch function for a metadata endpoint taking ``t``, ``y``, ``type`` and ``apikey``.

    Errors are reduced to a NULL status so that neither the key nor the URL
    is ever logged or stored.
    """

    def fetch(title: str, year: int | None) -> tuple[int | None, str | None]:
        try:
            with urllib.request.urlopen(request_url(endpoint, api_key, title, year), timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, None
        except Exception:
            return None, None

    return fetch


class KeptAnswers:
    """Answers of the service, one small file for each key, in a folder of any file system."""

    def __init__(self, folder: str) -> None:
        self.files, self.path = fs.FileSystem.from_uri(re.sub("^(file:)?/+", "file:///", folder))
        self.files.create_dir(self.path, recursive=True)

    def _name(self, t: str, y: int | None) -> str:
        return f"{self.path}/{hashlib.sha256(json.dumps([t, y]).encode()).hexdigest()}.json"

    def find(self, t: str, y: int | None) -> tuple[int | None, str | None, int] | None:
        name = self._name(t, y)
        if self.files.get_file_info(name).type != fs.FileType.File:
            return None
        with self.files.open_input_file(name) as file:
            return tuple(json.loads(file.read()))

    def keep(self, t: str, y: int | None, answer: tuple[int | None, str | None, int]) -> None:
        """Write under another name first, so that a file is whole or not there."""
        name = self._name(t, y)
        draft = f"{name}.{uuid.uuid4().hex}"
        with self.files.open_output_stream(draft) as file:
            file.write(json.dumps(answer).encode())
        self.files.move(draft, name)


def fetch_replies(
    keys: DataFrame,
    fetch: Fetch,
    partitions: int,
    delay: float = DEFAULT_DELAY,
    sleep: Callable[[float], None] = time.sleep,
    clock: Callable[[], float] = time.time,
    answers: str | None = None,
) -> DataFrame:
    """Call the service once per distinct (``t``, ``y``) key; returns the reply rows.

    ``answers`` names a folder that all machines share. Each usable answer is kept
    there as soon as it arrives, and read instead of being asked for again, so a
    task or run that is stopped anywhere repeats no answered call.
    """
    pause = partitions * delay

    def call(t: str, year: int | None) -> tuple[int | None, str | None, int]:
        sleep(pause)
        try:
            status, body = fetch(t, year)
        except Exception:
            status, body = None, None
        return status, body, int(clock() * 1_000_000)

    def call_all(batches):
        kept = KeptAnswers(answers) if answers else None
        for pdf in batches:
            rows = []
            for t, y in zip(pdf["t"], pdf["y"]):
                year = None if pd.isna(y) else int(y)
                answer = kept.find(t, year) if kept else None
                if answer is None:
                    answer = call(t, year)
                    if kept and is_usable(answer[0]):
                        kept.keep(t, year, answer)
                status, body, moment = answer
                rows.append((t, year, status, body, pd.Timestamp(moment, unit="us", tz="UTC")))
            out = pd.DataFrame(rows, columns=["t", "y", "status", "body", "fetched_at"])
            out["y"] = out["y"].astype("Int64")
            out["status"] = out["status"].astype("Int64")
            yield out

    distinct = keys.select("t", "y").distinct().repartition(partitions, "t", "y")
    return distinct.mapInPandas(call_all, REPLY_SCHEMA)
