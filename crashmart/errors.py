"""Custom exceptions raised by jobs."""


class EmptyInputError(ValueError):
    """A load received no rows, which indicates an upstream failure."""


class IntegrityError(RuntimeError):
    """Stored tables violate a key constraint or are inconsistent with each other."""


class UnreadableInputError(ValueError):
    """An input file or table is missing or would be skipped by Spark."""


class LoadFailedError(RuntimeError):
    """A full load stopped before its final stage. It is safe to retry."""
