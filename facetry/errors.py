"""Exception types raised by Facetry."""


class FacetryError(Exception):
    """Base class that lets callers catch all Facetry errors."""


class ConfigError(FacetryError):
    """Raised when a configuration, dataset definition or session setting is invalid."""


class ConstraintError(FacetryError):
    """Raised when written tables violate a constraint required for publishing."""


class ReleaseExistsError(FacetryError):
    """Raised when a release with the same name already exists and ``force`` is not set."""


class RequestError(FacetryError):
    """A request asks a view for something that it does not offer."""
