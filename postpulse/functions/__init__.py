"""Column expressions: wire codec, rate formulas and text renderings."""

from postpulse.functions.codec import (
    decode_payload,
    encode_post,
    parse_event_time,
    payload_text,
    reject_reason,
)
from postpulse.functions.rates import (
    absolute_error,
    batch_interactions_sum,
    batch_rate,
    post_interactions,
    relative_error,
    stream_rate,
)
from postpulse.functions.text import (
    bound_text,
    iso_capture_text,
    parse_bound,
    two_decimals,
)

__all__ = [
    "absolute_error",
    "batch_interactions_sum",
    "batch_rate",
    "bound_text",
    "decode_payload",
    "encode_post",
    "iso_capture_text",
    "parse_bound",
    "parse_event_time",
    "payload_text",
    "post_interactions",
    "reject_reason",
    "relative_error",
    "stream_rate",
    "two_decimals",
]
