"""Source schemas, readers and table writers."""

from dealscope.sources.catalog import SOURCE_NAMES, Sources, read_source
from dealscope.sources.schemas import SCHEMAS, SchemaMismatch, validate_schema

__all__ = ["SOURCE_NAMES", "SCHEMAS", "SchemaMismatch", "Sources", "read_source", "validate_schema"]
