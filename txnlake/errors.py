"""Failures that a caller may want to tell apart."""


class DataError(Exception):
    """A job stopped because of what its input holds, so retrying alone won't help."""


class MissingInputError(DataError, FileNotFoundError):
    """There is no table or no raw file to read."""


class EmptyDay(DataError, ValueError):
    """The table exists, but has no rows on the chosen day."""


class ContractViolationError(DataError, ValueError):
    """Rows break a data contract. The message lists every failed rule with its count."""


class Untrainable(DataError, ValueError):
    """No classifier can be fitted to the rows, for example because they are all of one class."""


class StageFailedError(DataError):
    """A stage of the strict daily run failed. The message gives its day and reason."""


class ModelNotFoundError(FileNotFoundError):
    """No model has been saved in the requested slot."""


class MalformedModelError(ValueError):
    """A saved model can't be understood."""


class FormatUnavailableError(RuntimeError):
    """The session isn't set up for the requested table format."""
