"""Library exceptions, and the Spark exceptions that are caught and reported."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

SPARK_ERRORS = (PySparkException, Py4JJavaError)


class QuaysideError(Exception):
    """Base class for requests that cannot be completed. No changes have been made."""


class MissingTableError(QuaysideError):
    """The table or the requested table version does not exist."""


class ConcurrentWriteError(QuaysideError):
    """Another writer committed first. Retrying the job starts from that writer's version."""


class InvalidViewError(QuaysideError):
    """The name, source or filter of a view is invalid."""


def format_error(error: Exception) -> str:
    """Return the first line of an error, without the plan or stack trace that Spark appends."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0] or type(error).__name__
