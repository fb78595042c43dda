"""Exceptions raised when a job refuses to run or to publish its result."""


class JobRejectedError(ValueError):
    """Base class for job rejections, so that a scheduler can distinguish them from infrastructure failures."""


class MissingColumnsError(JobRejectedError):
    """An input is missing required columns."""

    def __init__(self, source: str, columns: list[str]):
        self.columns = sorted(name.upper() for name in columns)
        super().__init__(f"{source} lacks required columns: {', '.join(self.columns)}")


class InvalidScopeError(JobRejectedError):
    """The selection of receipts to process is invalid or empty."""


class AmbiguousReferenceDataError(JobRejectedError):
    """Invoices or counters are ambiguous, so a plan could pay or number the wrong document."""


class StalePlanError(JobRejectedError):
    """The counters have changed since the plan was created, so its document numbers may already be in use."""


class ReadBackMismatchError(JobRejectedError):
    """The rows read back after a write do not match the expected rows."""


class ConvergenceError(JobRejectedError):
    """An iterative algorithm reached its iteration limit without converging to the required tolerance."""


class ConcurrentCommitError(JobRejectedError):
    """Another run committed to the same store first."""
