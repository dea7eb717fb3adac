"""Custom exceptions raised by the library."""


class TracksideError(Exception):
    """Base class for all Trackside exceptions."""


class SettingsError(TracksideError):
    """A required setting is missing or invalid."""


class MissingInputError(TracksideError):
    """Required tables, files or columns are missing."""


class BadDataError(TracksideError):
    """Rows or files failed strict validation."""


class ExportError(TracksideError):
    """A table could not be written to its destination."""
