"""Telemetry code decoding: family, name and value of a one-byte robot event code.

Codes are classified by range and decoded with plain column expressions (no lookup join), so the
decoder runs inside the scan's generated code. ``v = code & 15`` is the low nibble that carries a
reading or a set of status flags.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Battery codes 0x00..0x05 and the charge each one reports, in percent.
BATTERY_PERCENT = [100, 80, 60, 40, 20, 10]
# Button codes 0x10..0x2B come in (pressed, released) pairs, one pair per button in this order.
BUTTONS = ["forward", "backward", "right", "left", "head_up", "head_down", "stop", "speech",
           "l1", "l2", "l3", "r1", "r2", "r3"]
# Families whose code carries its reading in the low nibble, by high nibble.
NIBBLE_FAMILIES = {0x8: "sensor", 0x9: "mood", 0xA: "voltage", 0xB: "direction_level",
                   0xC: "led", 0xD: "general", 0xE: "handshake", 0xF: "ir"}
# Named on/off flags of the status families, from bit 0 upwards of the low nibble.
FLAG_LAYOUT = {
    "sensor": ["edge", "chest_100cm", "chest_50cm", "chest_20cm"],
    "led": ["red", "green", "blue"],
    "general": ["show_mood", "remote_movement", "app_mode", "heart_beat"],
    "ir": ["remote_control", "edge_detection", "chest_detection"],
}
SENSOR_FLAGS = FLAG_LAYOUT["sensor"]


def _c(code: Column | str) -> Column:
    return F.col(code) if isinstance(code, str) else code


def nibble(code: Column | str = "code") -> Column:
    return _c(code).bitwiseAND(15)


def is_battery(code: Column | str = "code") -> Column:
    code = _c(code)
    return code.between(0x00, 0x05)


def is_button(code: Column | str = "code") -> Column:
    return _c(code).between(0x10, 0x2B)


def is_sensor(code: Column | str = "code") -> Column:
    return _c(code).between(0x80, 0x8F)


def family(code: Column | str = "code") -> Column:
    """Event family of a code; ``unknown`` for gaps, out-of-range and null codes."""
    code = _c(code)
    expr = (F.when(is_battery(code), "battery")
            .when(is_button(code), "button")
            .when(code == 0x2C, "flinch")
            .when(code == 0x2D, "connected"))
    for high, name in NIBBLE_FAMILIES.items():
        expr = expr.when(code.between(high * 16, high * 16 + 15), name)
    return expr.otherwise("unknown")


def button_name(code: Column | str = "code") -> Column:
    """Button of a button code: pair number ``(code - 16) div 2``."""
    code = _c(code)
    idx = F.floor((code - 16) / 2).cast("int") + 1
    return F.when(is_button(code), F.element_at(F.array(*[F.lit(b) for b in BUTTONS]), idx))


def event_name(code: Column | str = "code") -> Column:
    """Display name: the button for button codes, else the family."""
    return F.coalesce(button_name(code), family(code))


def battery_percent(code: Column | str = "code") -> Column:
    code = _c(code)
    return F.when(is_battery(code),
                  F.element_at(F.array(*[F.lit(p) for p in BATTERY_PERCENT]), code + 1))


def event_value(code: Column | str = "code") -> Column:
    """Reading of a code: battery percent, 1/0 for button press/release, ``3v + 1`` handshakes,
    ``v`` for the other nibble families, null otherwise."""
    code = _c(code)
    v = nibble(code)
    return (F.when(is_battery(code), battery_percent(code))
            .when(is_button(code), F.when(F.pmod(code, F.lit(2)) == 0, 1).otherwise(0))
            .when(code.between(0xE0, 0xEF), v * 3 + 1)
            .when(code.between(0x80, 0xFF), v)
            .cast("int"))


def known(code: Column | str = "code") -> Column:
    code = _c(code)
    return code.between(0x00, 0x05) | code.between(0x10, 0x2D) | code.between(0x80, 0xFF)


def flag_on(code: Column | str, bit: int) -> Column:
    """Whether bit ``bit`` of the low nibble is set."""
    return F.shiftright(nibble(code), bit).bitwiseAND(1) == 1


def sensor_flags(code: Column | str = "code") -> list[Column]:
    """The four sensor indicators of a sensor code, as named boolean columns."""
    return [flag_on(code, bit).alias(name) for bit, name in enumerate(SENSOR_FLAGS)]


def code_hex(code: Column | str = "code") -> Column:
    """Two-digit upper-case hex of a byte code (``0x2B`` -> ``2B``); null outside 0..255."""
    code = _c(code)
    return F.when(code.between(0, 255), F.lpad(F.hex(code), 2, "0"))


def code_bits(code: Column | str = "code") -> Column:
    """Eight-digit binary of a byte code (``0x85`` -> ``10000101``); null outside 0..255."""
    code = _c(code)
    return F.when(code.between(0, 255), F.lpad(F.bin(code), 8, "0"))


def parse_hex_code(text: Column | str) -> Column:
    """Code logged as hex text (``"0x2B"``, ``"2b"``, blanks around) as an int; null when the text
    is not one to eight hex digits."""
    text = F.col(text) if isinstance(text, str) else text
    digits = F.regexp_replace(F.lower(F.trim(text)), r"^0x", "")
    return F.when(digits.rlike(r"^[0-9a-f]{1,8}$"), F.conv(digits, 16, 10).cast("long").cast("int"))
