"""Exceptions raised for expected job failures."""


class NotEnoughDataError(ValueError):
    """Raised when there is too little data to fit a scaler or a model."""


class MissingModelError(FileNotFoundError):
    """Raised when a requested model has not been saved."""
