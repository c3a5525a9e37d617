"""Migrate broadband subscribers to a target system in numbered waves using Spark."""

from wavelift.jobs.migration import AmbiguousMatchError, Migration
from wavelift.settings import Options, Settings
from wavelift.sources.external import ExternalTable, SchemaError

__all__ = [
    "AmbiguousMatchError",
    "ExternalTable",
    "Migration",
    "Options",
    "SchemaError",
    "Settings",
]
