"""Column-level functions: built-in Spark expressions with the exact semantics the jobs need."""

from revlens.functions.scalar import (
    convert,
    date_part,
    floor_bucket,
    parse_timestamp,
    ratio,
    split_text,
    strip_text,
    text_length,
    timestamp_literal,
    year_range,
)

__all__ = [
    "convert", "date_part", "floor_bucket", "parse_timestamp", "ratio", "split_text",
    "strip_text", "text_length", "timestamp_literal", "year_range",
]
