"""Exceptions raised by pipeline jobs."""


class JobError(RuntimeError):
    """A non-retryable failure caused by the job's input or the stored state."""


class NoDataError(JobError):
    """The job found no input data."""


class QualityGateError(JobError):
    """A crawl run does not meet the completeness thresholds."""


class DuplicateKeyError(JobError):
    """A key that must be unique occurs more than once."""


class SchemaError(JobError):
    """Columns or types are incompatible with the target schema."""


class RunInProgressError(JobError):
    """Another run holds the lock on the lake."""


class ReconciliationError(RuntimeError):
    """Copied rows do not match the source, for example because the source changed."""


class ConcurrentWriteError(RuntimeError):
    """Another writer published a table version first."""
