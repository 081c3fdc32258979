"""Input validation errors raised by jobs."""


class MalformedInputError(ValueError):
    """Raised in strict mode for a malformed row that would otherwise be quarantined."""


class NotEnoughDataError(ValueError):
    """Raised when too few valid rows remain to produce a meaningful result."""
