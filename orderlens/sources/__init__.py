"""Sources and sinks: declared schemas, table loading, files and publishing."""

from orderlens.sources.schemas import SCHEMAS, AUXILIARY_SCHEMAS, REQUIRED, schema_of
from orderlens.sources.tables import SchemaMismatch, Tables, conform, read_table

__all__ = ["SCHEMAS", "AUXILIARY_SCHEMAS", "REQUIRED", "schema_of", "SchemaMismatch", "Tables", "conform", "read_table"]
