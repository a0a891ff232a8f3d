"""Column expressions shared by every job: instants, null spellings, names, hosts, JSON."""

from feedmerge.functions.instants import DEFAULT_MARK, instant, paris_text, default_mark
from feedmerge.functions.text import null_if_spelled, display_name, referring_host, normalized_email, normalized_phone
from feedmerge.functions.json import jpath, jget, jstr, has_member, records_of, variant_type, is_object

__all__ = [
    "DEFAULT_MARK", "instant", "paris_text", "default_mark",
    "null_if_spelled", "display_name", "referring_host", "normalized_email", "normalized_phone",
    "jpath", "jget", "is_object", "jstr", "has_member", "records_of", "variant_type",
]
