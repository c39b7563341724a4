"""Exceptions for failures that callers can handle. Other Spark exceptions propagate unchanged."""


class PitchledgerError(Exception):
    """Base class for all pitchledger exceptions."""


class MissingInputError(PitchledgerError, FileNotFoundError):
    """An input path does not exist or contains no data files."""


class MissingColumnsError(PitchledgerError, ValueError):
    """An input is missing required columns."""


class SwappedExportError(PitchledgerError, ValueError):
    """An export has the values of its team and goals columns swapped."""


class NoTrainingDataError(PitchledgerError, ValueError):
    """The training set contains no matches."""


class TableLayoutError(PitchledgerError, ValueError):
    """An existing table's partitioning does not match the job's configuration."""


class ModelLoadError(PitchledgerError):
    """A saved model is missing, incomplete or unreadable."""


class SharedStorageError(PitchledgerError):
    """No shared storage path accessible to all cluster nodes is configured."""
