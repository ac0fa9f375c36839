"""Exceptions for errors that the user can fix."""


class BiographError(Exception):
    """Base class for errors that the CLI prints without a stack trace."""


class MissingInputError(BiographError):
    """Raised when a required file or stored table is missing or incomplete."""


class MissingColumnError(BiographError):
    """Raised when an input is missing a required column."""


class UnknownStageError(BiographError):
    """Raised when the build has no stage with the given name."""


class UnknownStepError(BiographError):
    """Raised when the build or the given stage has no step with the given name."""


class UnsafeOutputError(BiographError):
    """Raised when writing to a path could overwrite data that is not a previous result."""


class MissingSharedDirectoryError(BiographError):
    """Raised when the cluster has no shared directory configured for intermediate tables."""
