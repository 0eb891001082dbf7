"""Paged requests land each record once despite failures and restarts."""

from __future__ import annotations

import json

import pytest

from lakeforge.sources import api


class LoggedApi:
    """Made-up API for the test: ``u<n>`` has ``n`` full pages, and each call
    leaves a line in a file.  Endpoints in ``down`` fail."""

    def __init__(self, log: str, down: tuple = ()):
        self.log, self.down = log, down

    def __call__(self, url: str, params: dict) -> tuple[int, str | None]:
        with open(self.log, "a") as log:
            log.write(f"{url} {params['page']}\n")
        if url in self.down:
            return 503, None
        records = [{"n": f"{url}-{params['page']}-{i}"} for i in range(2)] if params["page"] <= int(url[1:]) else []
        return 200, json.dumps({"results": records})


def calls(path: str) -> list[str]:
    with open(path) as log:
        return log.read().split("\n")[:-1]


def test_restart_and_skipped_requests(spark, tmp_path, monkeypatch):
    target, log = str(tmp_path / "landed"), str(tmp_path / "calls")
    requests = spark.createDataFrame([(f"r{n}", f"u{n}") for n in (0, 1, 5, 7)], "request_id string, url string")

    def land(down=()):
        skipped = api.land_api_pages(requests, LoggedApi(log, down), target, retries=2, connections=2, step_pages=2)
        return sorted(map(tuple, skipped.collect()))

    record = api.write_text_file
    def stop_in_second_step(spark, path, text):
        if path.endswith("/1"):
            raise RuntimeError("stopped")
        record(spark, path, text)
    monkeypatch.setattr(api, "write_text_file", stop_in_second_step)
    with pytest.raises(RuntimeError):
        land()
    monkeypatch.setattr(api, "write_text_file", record)
    landed = {f"u{n} {p}" for n, p in ((0, 1), (1, 1), (1, 2), (5, 1), (5, 2), (7, 1), (7, 2))}
    before = len(calls(log))
    assert land(down=("u5",)) == [("r5", 3, 503)]
    assert land() == [] and not landed & set(calls(log)[before:])
    done = len(calls(log))
    assert land() == [] and len(calls(log)) == done
    records = [r["n"] for r in api.landed_records(api.landed_pages(spark, target), "n: string").collect()]
    assert sorted(records) == sorted(f"u{n}-{p}-{i}" for n in (1, 5, 7) for p in range(1, n + 1) for i in range(2))


def test_calls_keep_below_the_rate(spark, monkeypatch):
    pauses = []
    monkeypatch.setattr(api, "read_api_pages", lambda *a: pauses.append(a[4]) or (_ for _ in ()).throw(StopIteration))
    requests = spark.createDataFrame([("r", "u1")], "request_id string, url string")
    with pytest.raises(StopIteration):
        api.land_api_pages(requests, None, "/nowhere", calls_per_second=20, connections=4)
    assert pauses == [0.2]
