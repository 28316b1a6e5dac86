"""Writers: partitioned Parquet layers, archives, quarantine, catalog registration."""

from pregao.sinks.storage import (
    read_partitioned, recover_partitions, register_table, replace_rows, write_partitioned,
)

__all__ = ["read_partitioned", "recover_partitions", "register_table", "replace_rows", "write_partitioned"]
