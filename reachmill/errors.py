"""Exceptions raised by Reachmill jobs."""


class ReachmillError(Exception):
    """Base class for errors caused by job inputs rather than by Spark."""


class SchemaMismatchError(ReachmillError):
    """A file or snapshot is missing columns or values required by a reader or model."""


class ModelNotFoundError(ReachmillError):
    """No fully trained model is available."""


class InsufficientTrainingDataError(ModelNotFoundError):
    """A labelled snapshot is missing or has too few users to train on."""


class EmptyAudienceError(ReachmillError):
    """There are no audience records to publish."""


class RowLimitExceededError(ReachmillError):
    """A job's control table exceeds its row limit."""


class ConcurrentWriteError(ReachmillError):
    """Another application committed to the same output concurrently."""
