"""Exceptions that callers can handle."""


class KitchenscopeError(Exception):
    """Base class for all kitchenscope exceptions."""


class InputError(KitchenscopeError, ValueError):
    """Raised when an input table or argument is invalid."""


class ModelError(KitchenscopeError, ValueError):
    """Raised when the requested model cannot be estimated from the data."""
