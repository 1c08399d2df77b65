"""Sources and sinks: table readers, the shared job folder, report export."""

from orderledger.sources.storage import materialize, new_folder, shared_dir, write_parquet
from orderledger.sources.tables import SCHEMAS, Tables, read_table

__all__ = ["SCHEMAS", "Tables", "materialize", "new_folder", "read_table", "shared_dir", "write_parquet"]
