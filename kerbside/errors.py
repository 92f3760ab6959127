"""Exceptions that abort a job without modifying its tables."""


class KerbsideError(Exception):
    """Base class for all Kerbside exceptions."""


class InvalidFeedError(KerbsideError):
    """A GTFS feed is missing a required file, a required column or trip directions."""


class MissingTableError(KerbsideError):
    """A required table does not exist because its upstream job has never run."""


class EmptyResultError(KerbsideError):
    """A job unexpectedly produced no rows, which indicates invalid input."""


class DuplicateKeyError(KerbsideError):
    """A stored table contains duplicate keys."""


class StorageError(KerbsideError):
    """Storage is not configured or rejected a write."""


class WriteConflictError(StorageError):
    """A concurrent job wrote to the table first."""
