"""Exceptions that jobs raise to signal a failure to their caller."""


class ClaimsError(Exception):
    """Base class for data and configuration errors raised by jobs."""


class MissingColumnsError(ClaimsError):
    """A table or delivery is missing columns required downstream."""


class UnusablePullError(ClaimsError):
    """The source returned no usable records for a dataset and year."""


class ModelBuildError(ClaimsError):
    """At least one model could not be built."""


class QualityError(ClaimsError):
    """At least one data-quality test failed."""


class StaleSourceError(ClaimsError):
    """A raw table was not loaded within its freshness threshold."""
