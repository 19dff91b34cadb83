"""Brute-force, row-at-a-time statements of the parsing rules, for tests only."""

from __future__ import annotations

import math
import re
import struct

LONG = re.compile(r"[+-]?[0-9]+")
FLOAT = re.compile(
    r"[+-]?(?:NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?"
    r"|0[xX](?:[0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?)"
)


def decode(value: bytes | None) -> str | None:
    return None if value is None else value.decode("utf-8", errors="replace")


def scrub(text: str) -> str:
    return text.replace("\r", "\0").replace("\n", "\0")


def split(text: str) -> list[str]:
    if text == "":
        return [""]
    parts = text.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def fields_of(value: bytes | None) -> list[str] | None:
    text = decode(value)
    return None if text is None else split(scrub(text))


def long_or_none(text: str | None) -> int | None:
    if text is None or not LONG.fullmatch(text):
        return None
    v = int(text)
    return v if -(2**63) <= v < 2**63 else None


def long_or_zero(text: str | None) -> int:
    v = long_or_none(text)
    return 0 if v is None else v


def to_float32(x: float) -> float:
    if math.isnan(x) or math.isinf(x):
        return x
    try:
        return struct.unpack("f", struct.pack("f", x))[0]
    except OverflowError:
        return math.copysign(math.inf, x)


def float_or_none(text: str | None) -> float | None:
    if text is None:
        return None
    t = text.strip("".join(chr(c) for c in range(0x21)))
    if not FLOAT.fullmatch(t):
        return None
    body = t.rstrip("fFdD") if not t.lower().startswith(("0x", "+0x", "-0x")) else t
    if "NaN" in t:
        return math.nan
    if "Infinity" in t:
        return -math.inf if t.startswith("-") else math.inf
    if "x" in body.lower():
        body = t[:-1] if t[-1] in "fFdD" else t
        return to_float32(float.fromhex(body))
    return to_float32(float(body))


def float_or_zero(text: str | None) -> float:
    v = float_or_none(text)
    return 0.0 if v is None else v


def narrow(v: int) -> int:
    return ((v & 0xFFFFFFFF) ^ 0x80000000) - 0x80000000


def typed(fields: list[str], layout: list[tuple]) -> dict:
    """Lenient typed record: layout is (name, field, type) rows."""
    out = {}
    for name, index, dtype in layout:
        raw = "" if index is None else fields[index]
        if dtype == "string":
            out[name] = raw.replace("\0", "") if name == "load_date" else raw
        elif dtype == "bigint":
            out[name] = long_or_zero(raw)
        elif dtype == "int":
            out[name] = narrow(long_or_zero(raw))
        elif dtype == "timestamp":
            out[name] = long_or_zero(raw)
        elif dtype == "float":
            out[name] = float_or_zero(raw)
    return out


def strict_ok(fields: list[str] | None, layout: list[tuple], width: int = 45) -> bool:
    if fields is None or len(fields) < width:
        return False
    for name, index, dtype in layout:
        if index is None or dtype == "string":
            continue
        raw = fields[index]
        if dtype == "float":
            if float_or_none(raw) is None:
                return False
        elif long_or_none(raw) is None:
            return False
    return True
