"""Robot command routing: received text to robot command, per channel.

A message routes only when its whole text, upper-cased (Unicode) and untrimmed, equals a word of
its channel, so ``left\\n``, `` left`` and merged words such as ``leftstop`` route nothing. The
route table is a literal map evaluated inside the scan stage; no join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Command words per channel, as (word, command name, opcode). Socket words come from the remote
# app's text commands; on-screen buttons turn at full speed instead of by 90 degrees and have
# head moves but no stop.
ROUTES: dict[str, list[tuple[str, str, int]]] = {
    "socket": [
        ("LEFT", "turn_left_90", 27),
        ("RIGHT", "turn_right_90", 30),
        ("FORWARD", "forward_fastest", 4),
        ("BACKWARD", "backward_fastest", 9),
        ("STOP", "stop", 0),
    ],
    "button": [
        ("FORWARD", "forward_fastest", 4),
        ("BACKWARD", "backward_fastest", 9),
        ("LEFT", "turn_left_fastest", 19),
        ("RIGHT", "turn_right_fastest", 14),
        ("HEAD_UP", "head_all_up", 25),
        ("HEAD_DOWN", "head_all_down", 24),
    ],
}

# The sentence of a trend announcement: one or more ASCII digits, then this text, nothing else
# (\A and \z anchor the whole text, so a trailing line break does not match).
ANNOUNCEMENT_PATTERN = r"\A([0-9]+)tweets analyzed in 10 seconds window\z"


def decoded_text(payload: Column | str = "payload") -> Column:
    """Payload bytes as UTF-8 text; null when the payload is null or not valid UTF-8."""
    payload = F.col(payload) if isinstance(payload, str) else payload
    return F.try_validate_utf8(payload.cast("string"))


def _route_map() -> Column:
    entries = []
    for channel, words in ROUTES.items():
        for word, command, opcode in words:
            entries += [F.lit(f"{channel}\u0000{word}"),
                        F.struct(F.lit(command).alias("command"),
                                 F.lit(opcode).cast("int").alias("opcode"))]
    return F.create_map(*entries)


def route(channel: Column | str = "channel", text: Column | str = "text") -> Column:
    """Struct ``(command, opcode)`` for a channel and decoded text; null when nothing routes."""
    channel = F.col(channel) if isinstance(channel, str) else channel
    text = F.col(text) if isinstance(text, str) else text
    return F.element_at(_route_map(), F.concat(channel, F.lit("\u0000"), F.upper(text)))
