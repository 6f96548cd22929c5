"""Column expressions shared by the operators. Everything here is a built-in
Spark expression, so it runs inside whole-stage code generation."""

from tidepool.functions.times import parse_slash_datetime, parse_log_instant, strip_ws
from tidepool.functions.geometry import in_box, in_polygon, is_finite
from tidepool.functions.text import ws_tokens, glob_to_regex, word_slug

__all__ = [
    "parse_slash_datetime",
    "parse_log_instant",
    "strip_ws",
    "in_box",
    "in_polygon",
    "is_finite",
    "ws_tokens",
    "glob_to_regex",
    "word_slug",
]
