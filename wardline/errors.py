"""Exceptions raised by jobs for expected failures."""


class WardlineError(Exception):
    """Base class that lets callers distinguish expected failures from unexpected ones."""


class RequestError(WardlineError):
    """A job received an invalid argument, such as an unknown id."""


class SchemaError(WardlineError):
    """Input columns or types do not match the table's declared schema."""


class IntegrityError(WardlineError):
    """A change would violate a schema constraint, so none of it was written."""


class ConcurrentWriteError(WardlineError):
    """Another writer published a version of the warehouse first."""


class ConfigurationError(WardlineError):
    """The Spark session is missing a required setting."""
