"""Pipeline step execution: locking, retries, and resuming interrupted runs."""

import logging
import threading
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pricetrail.errors import JobError, RunInProgressError
from pricetrail.sources import files
from pricetrail.sources.lake import Lake

log = logging.getLogger(__name__)

Step = Callable[[], object]

LEASE_SECONDS = 120.0


@dataclass(frozen=True)
class RetryPolicy:
    """Retry policy for failed steps, with capped exponential backoff."""

    retries: int = 3
    first_wait_seconds: float = 120.0
    longest_wait_seconds: float = 1200.0

    def run(self, name: str, step: Step) -> None:
        """Run the step with retries. A `JobError` indicates a data problem and is not retried."""
        for attempt in range(self.retries + 1):
            try:
                step()
                return
            except Exception as error:
                if isinstance(error, JobError) or attempt == self.retries:
                    log.error("step %s failed: %s", name, error)
                    raise
                backoff = min(
                    self.first_wait_seconds * 2**attempt, self.longest_wait_seconds
                )
                log.warning(
                    "step %s failed, trying again in %.0f s: %s", name, backoff, error
                )
                time.sleep(backoff)


@contextmanager
def exclusive_run(lake: Lake, lease_seconds: float = LEASE_SECONDS) -> Iterator[None]:
    """Acquire an exclusive lock on the lake, or raise `RunInProgressError`.

    Each run writes its own lock file before checking for others, so two runs can never both
    proceed. A heartbeat thread renews the lease while the run is active. A killed run's lock
    expires after `lease_seconds` and is then ignored.
    """
    file_system, lock_path = files.resolve(
        lake.spark, f"{lake.runs}/locks/{uuid4().hex}"
    )
    stop_event = threading.Event()

    def renew_lease() -> None:
        file_system.create(lock_path, True).close()

    def run_heartbeat() -> None:
        while not stop_event.wait(lease_seconds / 4):
            renew_lease()

    renew_lease()
    heartbeat_thread = threading.Thread(target=run_heartbeat, daemon=True)
    heartbeat_thread.start()
    try:
        stale_before = (
            file_system.getFileStatus(lock_path).getModificationTime()
            - lease_seconds * 1000
        )
        for lock in file_system.listStatus(lock_path.getParent()):
            is_other_run = lock.getPath().getName() != lock_path.getName()
            if is_other_run and lock.getModificationTime() > stale_before:
                raise RunInProgressError(f"another run is working on {lake.root}")
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        file_system.delete(lock_path, False)


def run_steps(
    lake: Lake, run_id: str, steps: Mapping[str, Step], retry: RetryPolicy
) -> None:
    """Run the steps in order, stopping on a non-retryable error or when retries are exhausted.

    Each completed step gets a marker file under `run_id` and is skipped when the run is resumed.
    Steps are idempotent, so a crash between finishing a step and writing its marker is safe.
    """
    with exclusive_run(lake):
        for name, step in steps.items():
            marker_path = f"{lake.runs}/{run_id}/{name}.done"
            if files.exists(lake.spark, marker_path):
                log.info("step %s of %s is already done", name, run_id)
                continue
            start_time = time.monotonic()
            retry.run(name, step)
            files.create_text(lake.spark, marker_path, "")
            log.info(
                "step %s of %s took %.1f s", name, run_id, time.monotonic() - start_time
            )
