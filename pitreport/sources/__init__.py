"""Reading sources with declared schemas, typed loads and safe sinks."""

from pitreport.sources.read import Sources, read_source, source_path
from pitreport.sources.schemas import MEASURES, SCHEMAS

__all__ = ["MEASURES", "SCHEMAS", "Sources", "read_source", "source_path"]
