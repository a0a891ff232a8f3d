"""Outputs: the run workspace, staging tables, targets, run log and replaced snapshots."""

from feedmerge.sinks.workspace import workspace_root, new_run_dir
from feedmerge.sinks.writers import (
    append_partitioned, overwrite_partitions, replace_table, append_log, write_table, read_back,
)

__all__ = [
    "workspace_root", "new_run_dir", "append_partitioned", "overwrite_partitions", "replace_table",
    "append_log", "write_table", "read_back",
]
