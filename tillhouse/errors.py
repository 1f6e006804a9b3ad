"""Exceptions that jobs raise for input problems, as distinct from Spark's own errors."""


class TillhouseError(Exception):
    """Base class for this package's exceptions."""

    def __str__(self) -> str:
        return str(self.args[0])


class MissingColumnError(TillhouseError, KeyError):
    """A table is missing a column required by a model."""


class MissingTableError(TillhouseError, LookupError):
    """A table has no committed version in the warehouse."""


class InvalidInputError(TillhouseError, ValueError):
    """The input is empty, ambiguous or of a type that would produce incorrect results."""


class ConcurrentWriteError(TillhouseError, RuntimeError):
    """Another job changed a table while this one was writing it."""
