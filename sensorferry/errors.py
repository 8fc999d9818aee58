"""Exceptions raised to abort a job."""


class MigrationError(Exception):
    """Base class for errors that abort a job."""


class BadInputError(MigrationError):
    """Strict mode found an invalid line, file or timestamp that would otherwise be quarantined."""


class NoLiveUploadError(MigrationError):
    """The target has no live uploads, so the cutover gap has no upper bound."""


class CountMismatchError(MigrationError):
    """A count reconciliation check failed."""


class ConcurrentCommitError(MigrationError):
    """Another job committed to the same location while this one was writing."""


class ClusterError(MigrationError):
    """A search cluster rejected a request or remained unreachable."""
