"""Column-level building blocks: strict parsing, formatting and the message codec."""

from tallyline.functions.counts import long_to_int, text_to_int
from tallyline.functions.dates import iso_date_text, strict_date
from tallyline.functions.messages import (
    MESSAGE_FIELDS,
    classify_messages,
    decode_messages,
    encode_json,
)

__all__ = [
    "MESSAGE_FIELDS",
    "classify_messages",
    "decode_messages",
    "encode_json",
    "iso_date_text",
    "long_to_int",
    "strict_date",
    "text_to_int",
]
