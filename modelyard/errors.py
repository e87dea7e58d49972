"""Exceptions raised by the library."""


class SpecError(ValueError):
    """An experiment spec is malformed or references something that does not exist."""


class ExperimentError(RuntimeError):
    """A valid spec cannot be run on the given data."""


class SourceError(ValueError):
    """A source specifies a format that is unavailable in Spark or a location that does not exist."""


class OutputExistsError(FileExistsError):
    """A write was rejected because it would overwrite existing output."""
