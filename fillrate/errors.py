"""Exceptions that jobs report as an error message instead of a stack trace."""


class FillrateError(Exception):
    """Base class for all expected failures."""


class MissingInputError(FillrateError):
    """A required table, model, report or setting is missing."""


class InvalidDataError(FillrateError, ValueError):
    """The input exists but is invalid."""
