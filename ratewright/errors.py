"""Exceptions raised for invalid job input."""


class RatewrightError(Exception):
    """Base class for errors caused by the data or settings rather than by a bug."""


class MissingSourceError(RatewrightError, FileNotFoundError):
    """A dataset was not found at any of the searched paths."""


class MissingColumnError(RatewrightError, ValueError):
    """A required column was not found under any of its aliases."""


class IntegrityError(RatewrightError, ValueError):
    """A key violates a uniqueness or referential integrity constraint."""


class UnsuitableDataError(RatewrightError, ValueError):
    """The data is readable but unsuitable for the analysis, e.g. too few fraud cases to balance the classes."""


class SettingsError(RatewrightError, ValueError):
    """A setting is missing or out of range."""
