"""Reusable DataFrame -> DataFrame operators of the sync."""

from feedmerge.operators.latest import latest_per_key, latest_by
from feedmerge.operators.watermark import changed_since
from feedmerge.operators.merge import merge_actions, upsert, action_counts, merge_message, check_pairing
from feedmerge.operators.flatten import flatten_long, leaf_paths, staging_name

__all__ = [
    "latest_per_key", "latest_by", "changed_since", "merge_actions", "upsert",
    "action_counts", "merge_message", "check_pairing", "flatten_long", "leaf_paths",
    "staging_name",
]
