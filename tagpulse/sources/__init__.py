"""Table schemas and readers."""

from tagpulse.sources.tables import (SCHEMAS, check_landed_schema, read_landed_stream, read_posts,
                                     read_table, table_path)

__all__ = ["SCHEMAS", "check_landed_schema", "read_landed_stream", "read_posts", "read_table",
           "table_path"]
