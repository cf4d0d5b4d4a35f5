"""Sources and sinks: delivered tables, wave files, the warehouse, dumps."""

from wavelake.sources.tables import read_table, read_with_position, table_path
from wavelake.sources.warehouse import Warehouse
from wavelake.sources.dumps import run_stamp, run_stamped_dump, write_json_lines

__all__ = [
    "read_table", "read_with_position", "table_path", "Warehouse",
    "run_stamp", "run_stamped_dump", "write_json_lines",
]
