"""Persistent log of a run's steps, used to resume an interrupted run."""

import time

from pyspark.sql import DataFrame

from staylake.operators.frames import create_small_df
from staylake.sources.folders import CommitLog
from staylake.sources.warehouse import Warehouse

_SCHEMA = "step_no int, step string, attempts int, status string, seconds double, error string"


class RunJournal:
    """Tracks each step's ``attempts``, ``status``, elapsed ``seconds`` and last ``error``.

    Nothing is cached in memory, so every process that opens a run's journal sees the same state.
    """

    def __init__(self, warehouse: Warehouse, run_id: str):
        self._spark = warehouse.spark
        self._ledger = CommitLog(warehouse.spark, f"{warehouse.root}/runs/{run_id}")

    def steps(self) -> dict[str, dict]:
        """Return the state of every started step, in start order."""
        version = self._ledger.last_number()
        return self._ledger.read(version) if version else {}

    def is_finished(self, step: str) -> bool:
        """Return whether the step has completed successfully."""
        return self.steps().get(step, {}).get("status") == "finished"

    def start(self, step: str) -> None:
        """Mark a step as started and increment its attempt count."""
        attempts = self.steps().get(step, {}).get("attempts", 0)
        self._update(step, status="started", attempts=attempts + 1, started=time.time())

    def finish(self, step: str) -> None:
        """Mark a step as finished and record its duration."""
        self._update(
            step, status="finished", seconds=time.time() - self.steps()[step]["started"]
        )

    def fail(self, step: str, error: Exception) -> None:
        """Mark a step as failed and record the error."""
        self._update(step, status="failed", error=f"{type(error).__name__}: {error}")

    def as_frame(self) -> DataFrame:
        """Return a DataFrame with one numbered row per step."""
        rows = [
            (step_no, step, *map(entry.get, ("attempts", "status", "seconds", "error")))
            for step_no, (step, entry) in enumerate(self.steps().items(), start=1)
        ]
        return create_small_df(self._spark, rows, _SCHEMA).hint("rebalance")

    def _update(self, step: str, **fields) -> None:
        steps = self.steps()
        steps.setdefault(step, {}).update(fields)
        self._ledger.write(self._ledger.last_number() + 1, steps)
