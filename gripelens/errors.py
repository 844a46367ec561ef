"""Exceptions that callers can catch and handle."""


class GripelensError(Exception):
    """Base class for all exceptions raised by this library."""


class SchemaError(GripelensError):
    """A table is missing a declared column, or a column has the wrong type."""


class EmptyDatasetError(GripelensError):
    """A job produced no rows, but a downstream job requires non-empty input."""


class InvalidStepError(GripelensError):
    """The requested ETL step does not exist."""


class InvalidModelError(GripelensError):
    """A model is inconsistent, or its artifact is missing or incomplete."""


class TooManyRowsError(GripelensError):
    """A dataset that must be small, such as a list of classes, exceeds its row limit."""


class ConcurrentWriteError(GripelensError):
    """Another run modified a table between this run's read and its commit."""


class ConfigurationError(GripelensError):
    """The Spark session is missing a required setting."""
