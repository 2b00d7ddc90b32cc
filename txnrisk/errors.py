"""Custom exceptions raised by txnrisk."""


class RiskError(Exception):
    """Base class for all txnrisk exceptions."""


class SettingsError(RiskError, ValueError):
    """A setting is unknown, missing or conflicts with another setting."""


class DeliveryError(RiskError):
    """A delivery of raw files failed validation."""


class TrainingDataError(RiskError, ValueError):
    """The training data cannot be used to fit a model."""


class BundleError(RiskError, ValueError):
    """A model bundle is missing or is not valid for serving."""


class UnsupportedModelError(RiskError):
    """The model does not support the requested operation, such as explanations for a non-tree model."""


class HistoryUnavailableError(RiskError):
    """The live event history is temporarily unavailable."""


class TooManyRowsError(RiskError):
    """A result that must fit in a single process, such as a vocabulary, exceeds the row limit."""
