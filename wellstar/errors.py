"""Exceptions that abort a job before it overwrites any output."""


class InputError(RuntimeError):
    """A job cannot run on the input it was given."""


class MissingInputError(InputError):
    """An input table is missing or was only partially written."""


class UnusableInputError(InputError):
    """An input table exists but lacks data that the job requires."""
