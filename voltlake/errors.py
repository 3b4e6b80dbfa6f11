"""Exceptions raised by jobs."""


class IntegrityError(RuntimeError):
    """Raised when the data a job has written fails its integrity check."""
