"""Column expressions shared by batch and streaming jobs. All run inside the JVM."""

from barlake.functions.numeric import finite_or_null, nan_to_null, safe_ratio, lenient_number
from barlake.functions.text import normalize_email, iso_utc_millis, compact_stamp, WHITESPACE
from barlake.functions.jsonval import (
    parse_json_strict, json_kind, json_type_name, is_truthy, json_text, is_integer_kind, with_fields,
)

__all__ = [
    "finite_or_null", "nan_to_null", "safe_ratio", "lenient_number",
    "normalize_email", "iso_utc_millis", "compact_stamp", "WHITESPACE",
    "parse_json_strict", "json_kind", "json_type_name", "is_truthy", "json_text", "is_integer_kind",
    "with_fields",
]
