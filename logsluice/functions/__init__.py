"""Column expressions: built-in Spark functions only, so they stay in codegen."""

from logsluice.functions.access_log import (
    ACCESS_LOG_POSITIONS,
    LINE_MARKER,
    MAX_FIELDS,
    MIN_FIELDS,
    access_log_fields,
    is_valid_line,
    split_fields,
    strip_marker,
)
from logsluice.functions.ids import message_id, pad_offset
from logsluice.functions.numbers import strict_int, strict_int_text
from logsluice.functions.text import url_host, word_tokens
from logsluice.functions.cells import cell_text, cell_int_text
from logsluice.functions.json_fields import (
    body_fields,
    field_as_text,
    is_json_object,
)

__all__ = [
    "ACCESS_LOG_POSITIONS", "LINE_MARKER", "MAX_FIELDS", "MIN_FIELDS",
    "access_log_fields", "is_valid_line", "split_fields", "strip_marker",
    "message_id", "pad_offset", "strict_int", "strict_int_text", "url_host",
    "word_tokens", "cell_text", "cell_int_text", "body_fields", "field_as_text",
    "is_json_object",
]
