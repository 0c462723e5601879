"""Straightforward per-row implementations, used only to check results.

They follow the written rules one message or one row at a time in plain
Python, independently of the Spark and numpy code under test.
"""

from __future__ import annotations

import json
import struct


class Truncated(Exception):
    pass


def read_long(buf: bytes, pos: int) -> tuple[int, int]:
    shift = 0
    acc = 0
    for i in range(10):
        if pos >= len(buf):
            raise Truncated()
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        shift += 7
        if not b & 0x80:
            return (acc >> 1) ^ -(acc & 1), pos
    raise Truncated()


def decode_record(body: bytes, schema_json: str):
    """The record's fields as a dict, or None when the body is not exactly one record."""
    schema = json.loads(schema_json)
    out = {}
    pos = 0
    try:
        for f in schema["fields"]:
            t = f["type"]
            if isinstance(t, list):
                branch, pos = read_long(body, pos)
                if branch not in (0, 1):
                    return None
                t = t[branch]
            if t == "null":
                out[f["name"]] = None
            elif t == "long" or t == "int":
                out[f["name"]], pos = read_long(body, pos)
            elif t == "double":
                if pos + 8 > len(body):
                    return None
                out[f["name"]] = struct.unpack("<d", body[pos : pos + 8])[0]
                pos += 8
            elif t == "string":
                n, pos = read_long(body, pos)
                if n < 0 or pos + n > len(body):
                    return None
                out[f["name"]] = body[pos : pos + n].decode("utf-8")
                pos += n
            else:
                raise ValueError(t)
    except (Truncated, UnicodeDecodeError):
        return None
    if pos != len(body):
        return None
    return out


def verdict(value: bytes | None, accepted: dict[int, str]):
    """(schema_id, verdict, record) of one message under the accepted contracts."""
    if value is None:
        return None, "null_value", None
    if len(value) < 5:
        return None, "short_frame", None
    sid = int.from_bytes(value[1:5], "big")
    if value[0] != 0:
        return sid, "bad_magic", None
    if sid not in accepted:
        return sid, "unknown_schema", None
    rec = decode_record(value[5:], accepted[sid])
    if rec is None:
        return sid, "bad_payload", None
    return sid, "ok", rec


def write_long(n: int) -> bytes:
    z = (n << 1) ^ (n >> 63)
    z &= (1 << 64) - 1
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def encode_record(values: dict, schema_json: str) -> bytes:
    schema = json.loads(schema_json)
    out = bytearray()
    for f in schema["fields"]:
        t = f["type"]
        v = values.get(f["name"])
        if isinstance(t, list):
            null_at = t.index("null")
            if v is None:
                out += write_long(null_at)
                continue
            out += write_long(1 - null_at)
            t = t[1 - null_at]
        if t == "long":
            out += write_long(v)
        elif t == "double":
            out += struct.pack("<d", v)
        elif t == "string":
            b = v.encode("utf-8")
            out += write_long(len(b)) + b
    return bytes(out)


def split_csv(line: str) -> list[str]:
    """Fields of a CSV line: commas outside double quotes split; quotes removed."""
    fields, cur, quoted = [], [], False
    i = 0
    while i < len(line):
        ch = line[i]
        if quoted:
            if ch == '"' and i + 1 < len(line) and line[i + 1] == '"':
                cur.append('"')
                i += 1
            elif ch == '"':
                quoted = False
            else:
                cur.append(ch)
        elif ch == '"':
            quoted = True
        elif ch == ",":
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    fields.append("".join(cur))
    return fields


def parse_line(line: str):
    """(verdict, typed values or None) of one CSV data line."""
    import datetime as dt
    import re
    from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

    f = split_csv(line)
    if len(f) != 9:
        return "field_count", None
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})( UTC)?", f[0])
    try:
        t = dt.datetime(*[int(x) for x in m.groups()[:6]]) if m else None
    except ValueError:
        t = None
    if t is None:
        return "bad_time", None
    ints = []
    bad = False
    for x in (f[2], f[3], f[7]):
        if x == "":
            ints.append(None)
        elif re.fullmatch(r"[+-]?[0-9]+", x) and -(2**63) <= int(x) < 2**63:
            ints.append(int(x))
        else:
            bad = True
    price = None
    if f[6] != "":
        if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", f[6]):
            bad = True
        else:
            try:
                price = Decimal(f[6]).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            except InvalidOperation:
                price = None
    if bad:
        return "bad_number", None
    if f[6] != "" and (price is None or abs(price) > Decimal("99999999.99")):
        return "price_range", None
    return "ok", (t, f[1], ints[0], ints[1], f[4], f[5], price, ints[2], f[8])
