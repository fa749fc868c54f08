"""Exceptions for user-correctable errors."""


class InputError(ValueError):
    """Raised when a file, folder, column, setting or argument is missing or invalid."""
