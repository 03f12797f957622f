"""Exceptions raised by wagemill jobs."""


class WagemillError(Exception):
    """Base class for all wagemill exceptions."""


class ConfigurationError(WagemillError):
    """Raised when a setting or argument is invalid for the current session."""


class HeaderError(WagemillError):
    """Raised when source headers cannot be mapped to columns."""


class MissingInputError(WagemillError):
    """Raised when a step's input is missing or only partially written."""


class OutputExistsError(WagemillError):
    """Raised when a job's output directory already exists."""


class ConcurrentWriteError(WagemillError):
    """Raised when another job has published to the same directory first."""


class IncompleteFeedError(WagemillError):
    """Raised when a strict-mode extract finds resources that were not fully downloaded."""


class UnloadableRowsError(WagemillError):
    """Raised when a strict-mode load finds rows that cannot be stored in the warehouse."""


class ConstraintError(WagemillError):
    """Raised when tables violate a key, not-null or foreign key constraint."""


class ConvergenceError(WagemillError):
    """Raised when a model fails to converge to the required tolerance."""
