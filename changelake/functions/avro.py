"""Avro binary encoding and decoding of flat records, on whole Arrow batches.

Spark's ``from_avro``/``to_avro`` live in the optional spark-avro package, which a
cluster may not load. Change logs carry one record shape: a flat record whose
fields are ``null``, ``boolean``, ``int``, ``long``, ``float``, ``double``,
``string`` or ``bytes``, or a two-branch union of ``null`` and one of those. This
module parses and writes exactly that shape and refuses any other schema before a
job starts.

Both directions work column-wise with numpy: every step handles one field for all
rows of a batch at once, so the cost is a few vectorised passes per field rather
than a Python loop per row. Spark calls them through ``mapInArrow`` (see
``changelake.operators.validate`` and ``changelake.operators.encode``).

Decoding reports a per-row ``ok`` flag: false when the body is truncated, a union
index is undefined, a length is negative, a varint runs past ten bytes, or bytes
are left over after the last field. Strings come back as raw bytes so that Spark
can check UTF-8 validity natively (``is_valid_utf8``) and cast them.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PRIMITIVES = ("null", "boolean", "int", "long", "float", "double", "string", "bytes")


@dataclass(frozen=True)
class AvroField:
    """One field of a flat record: its name, primitive type and union layout.

    ``null_branch`` is the index of ``null`` in a two-branch union (0 or 1), or
    None when the field is a plain, non-union type.
    """

    name: str
    type: str
    null_branch: int | None


def parse_flat_schema(schema_json: str) -> tuple[AvroField, ...]:
    """Parse an Avro record schema into its fields, refusing anything not flat."""
    schema = json.loads(schema_json)
    if not isinstance(schema, dict) or schema.get("type") != "record":
        raise ValueError("only Avro record schemas are supported")
    fields = []
    for f in schema.get("fields", []):
        t = f["type"]
        if isinstance(t, str):
            if t not in PRIMITIVES:
                raise ValueError(f"field {f['name']}: unsupported type {t!r}")
            fields.append(AvroField(f["name"], t, None))
        elif isinstance(t, list) and len(t) == 2 and "null" in t:
            other = t[1] if t[0] == "null" else t[0]
            if not isinstance(other, str) or other not in PRIMITIVES or other == "null":
                raise ValueError(f"field {f['name']}: unsupported union {t!r}")
            fields.append(AvroField(f["name"], other, t.index("null")))
        elif isinstance(t, dict) and t.get("type") in PRIMITIVES and "logicalType" not in t:
            fields.append(AvroField(f["name"], t["type"], None))
        else:
            raise ValueError(f"field {f['name']}: unsupported type {t!r}")
    return tuple(fields)


def arrow_type(avro_type: str) -> pa.DataType:
    """Arrow type a decoded field takes; strings stay raw bytes until validated."""
    return {
        "null": pa.large_binary(),
        "boolean": pa.bool_(),
        "int": pa.int32(),
        "long": pa.int64(),
        "float": pa.float32(),
        "double": pa.float64(),
        "string": pa.large_binary(),
        "bytes": pa.large_binary(),
    }[avro_type]


def _binary_parts(arr: pa.Array):
    """Validity, start offsets, end offsets and data bytes of a binary array."""
    if not pa.types.is_large_binary(arr.type):
        arr = arr.cast(pa.large_binary())
    n = len(arr)
    bufs = arr.buffers()
    offsets = np.frombuffer(bufs[1], dtype=np.int64)[arr.offset : arr.offset + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
    valid = arr.is_valid().to_numpy(zero_copy_only=False) if n else np.zeros(0, bool)
    return valid, offsets[:-1].copy(), offsets[1:].copy(), data


def _gather(data: np.ndarray, idx: np.ndarray) -> np.ndarray:
    if len(data) == 0:
        return np.zeros(idx.shape, np.uint8)
    return data[np.clip(idx, 0, len(data) - 1)]


def _read_varint(data, pos, end, live, max_bytes):
    """Zigzag varints at ``pos`` for rows in ``live``: values, byte counts, failures."""
    n = len(pos)
    acc = np.zeros(n, np.uint64)
    used = np.zeros(n, np.int64)
    more = live.copy()
    bad = np.zeros(n, bool)
    for k in range(max_bytes):
        idx = pos + k
        have = idx < end
        bad |= more & ~have
        more &= have
        if not more.any():
            break
        b = _gather(data, idx).astype(np.uint64)
        acc |= np.where(more, (b & np.uint64(0x7F)) << np.uint64(7 * k), np.uint64(0))
        used += more
        more &= (b & np.uint64(0x80)) != 0
    bad |= more
    value = (acc >> np.uint64(1)).astype(np.int64) ^ -((acc & np.uint64(1)).astype(np.int64))
    return value, used, bad


def _bitmap(mask: np.ndarray) -> pa.Buffer:
    return pa.py_buffer(np.packbits(mask.astype(np.uint8), bitorder="little"))


def _fixed_array(values: np.ndarray, valid: np.ndarray, typ: pa.DataType) -> pa.Array:
    return pa.Array.from_buffers(typ, len(values), [_bitmap(valid), pa.py_buffer(np.ascontiguousarray(values))])


def _slice_bytes(data, starts, lengths, valid) -> pa.Array:
    """A large_binary array of data[starts[i] : starts[i] + lengths[i]] per row."""
    lengths = np.where(valid, lengths, 0).astype(np.int64)
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    total = int(offsets[-1])
    if total:
        idx = np.repeat(starts - offsets[:-1], lengths) + np.arange(total, dtype=np.int64)
        body = data[idx]
    else:
        body = np.zeros(0, np.uint8)
    return pa.Array.from_buffers(
        pa.large_binary(), len(lengths), [_bitmap(valid), pa.py_buffer(offsets), pa.py_buffer(body)]
    )


def has_prefix(values: pa.Array, prefix: bytes) -> np.ndarray:
    """Boolean mask: the value is non-null and starts with ``prefix``."""
    present, starts, end, data = _binary_parts(values)
    ok = present & (end - starts >= len(prefix))
    for i, b in enumerate(prefix):
        ok &= _gather(data, starts + i) == b
    return ok


def decode_records(values: pa.Array, skip: int, fields: tuple[AvroField, ...], rows: np.ndarray, exact: bool = True):
    """Decode the bodies ``values[i][skip:]`` of the rows where ``rows`` is true.

    Returns ``(ok, columns)``: ``ok`` is a boolean numpy array, true where the
    body is one record under ``fields`` (and nothing more, when ``exact``);
    ``columns`` maps field names to Arrow arrays, null wherever ``ok`` is false
    or the value is null.
    """
    present, starts, end, data = _binary_parts(values)
    n = len(starts)
    live = rows & present & (starts + skip <= end)
    pos = starts + skip
    raw = []
    for f in fields:
        is_null = np.zeros(n, bool)
        if f.null_branch is not None:
            branch, used, bad = _read_varint(data, pos, end, live, 5)
            live &= ~bad & ((branch == 0) | (branch == 1))
            pos = np.where(live, pos + used, pos)
            is_null = live & (branch == f.null_branch)
        active = live & ~is_null
        if f.type == "null":
            raw.append((f, None, np.zeros(n, bool)))
            continue
        if f.type in ("long", "int"):
            v, used, bad = _read_varint(data, pos, end, active, 10 if f.type == "long" else 5)
            live &= ~(active & bad)
            active &= ~bad
            pos = np.where(active, pos + used, pos)
            raw.append((f, v, active))
        elif f.type in ("double", "float", "boolean"):
            width = {"double": 8, "float": 4, "boolean": 1}[f.type]
            fits = pos + width <= end
            live &= ~(active & ~fits)
            active &= fits
            chunk = _gather(data, pos[:, None] + np.arange(width)[None, :])
            if f.type == "boolean":
                byte = chunk[:, 0]
                good = byte <= 1
                live &= ~(active & ~good)
                active &= good
                v = byte == 1
            else:
                v = chunk.copy().view("<f8" if width == 8 else "<f4").reshape(n)
            pos = np.where(active, pos + width, pos)
            raw.append((f, v, active))
        else:
            length, used, bad = _read_varint(data, pos, end, active, 10)
            bad |= length < 0
            body_start = pos + used
            bad |= active & (body_start + np.maximum(length, 0) > end)
            live &= ~(active & bad)
            active &= ~bad
            pos = np.where(active, body_start + length, pos)
            raw.append((f, (body_start, length), active))
    ok = live & (pos == end) if exact else live
    columns = {}
    for f, v, active in raw:
        valid = active & ok
        typ = arrow_type(f.type)
        if f.type == "null":
            columns[f.name] = pa.nulls(n, typ)
        elif f.type in ("string", "bytes"):
            columns[f.name] = _slice_bytes(data, v[0], v[1], valid)
        elif f.type == "boolean":
            columns[f.name] = pa.array(v, pa.bool_(), mask=~valid)
        elif f.type == "int":
            columns[f.name] = _fixed_array(v.astype(np.int32), valid, typ)
        elif f.type == "long":
            columns[f.name] = _fixed_array(v.astype(np.int64), valid, typ)
        else:
            columns[f.name] = _fixed_array(v, valid, typ)
    return ok, columns


def _varint_bytes(values: np.ndarray, valid: np.ndarray):
    """Zigzag varint encodings of int64 values: per-row lengths and the bytes."""
    v = values.astype(np.int64)
    z = ((v << 1) ^ (v >> 63)).astype(np.uint64)
    n = len(v)
    count = np.ones(n, np.int64)
    for k in range(1, 10):
        count += (z >> np.uint64(7 * k)) != 0
    k = np.arange(10, dtype=np.uint64)
    groups = ((z[:, None] >> (np.uint64(7) * k[None, :])) & np.uint64(0x7F)).astype(np.uint8)
    cont = np.arange(10)[None, :] < (count[:, None] - 1)
    groups |= np.where(cont, np.uint8(0x80), np.uint8(0))
    keep = (np.arange(10)[None, :] < count[:, None]) & valid[:, None]
    return np.where(valid, count, 0), groups[keep]


def _text_bytes(arr: pa.Array, valid: np.ndarray):
    """Per-row lengths and concatenated bytes of a string or binary array."""
    arr = arr.cast(pa.large_binary())
    _, starts, ends, data = _binary_parts(arr)
    lengths = np.where(valid, ends - starts, 0)
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    total = int(offsets[-1])
    if total:
        idx = np.repeat(starts - offsets[:-1], lengths) + np.arange(total, dtype=np.int64)
        body = data[idx]
    else:
        body = np.zeros(0, np.uint8)
    return lengths, body


def encode_records(columns: dict[str, pa.Array], fields: tuple[AvroField, ...], n: int) -> pa.Array:
    """Avro binary bodies of ``n`` records whose field values are given by name.

    A null value takes the union's null branch; a null in a non-union field is an
    error. Strings are written as their UTF-8 bytes, unchanged.
    """
    segments = []
    for f in fields:
        arr = columns.get(f.name)
        if arr is None:
            arr = pa.nulls(n)
        valid = arr.is_valid().to_numpy(zero_copy_only=False) if n else np.zeros(0, bool)
        if f.type == "null":
            valid = np.zeros(n, bool)
        if f.null_branch is None:
            if f.type != "null" and not valid.all():
                raise ValueError(f"field {f.name} is not nullable but has nulls")
        else:
            branch = np.where(valid, 1 - f.null_branch, f.null_branch).astype(np.int64)
            segments.append(_varint_bytes(branch, np.ones(n, bool)))
        if f.type == "null":
            continue
        if f.type in ("long", "int"):
            vals = arr.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            segments.append(_varint_bytes(vals, valid))
        elif f.type in ("double", "float"):
            np_t = "<f8" if f.type == "double" else "<f4"
            vals = arr.fill_null(0).to_numpy(zero_copy_only=False).astype(np_t)
            width = 8 if f.type == "double" else 4
            b = vals.view(np.uint8).reshape(n, width)
            segments.append((np.where(valid, width, 0), b[valid].reshape(-1)))
        elif f.type == "boolean":
            vals = arr.fill_null(False).to_numpy(zero_copy_only=False).astype(np.uint8)
            segments.append((np.where(valid, 1, 0), vals[valid]))
        else:
            lengths, body = _text_bytes(arr, valid)
            seg_len, seg_body = _varint_bytes(lengths, valid)
            segments.append((seg_len, seg_body))
            segments.append((lengths, body))
    row_len = np.zeros(n, np.int64)
    for lengths, _ in segments:
        row_len += lengths
    offsets = np.zeros(n + 1, np.int64)
    np.cumsum(row_len, out=offsets[1:])
    out = np.zeros(int(offsets[-1]), np.uint8)
    cursor = offsets[:-1].copy()
    for lengths, body in segments:
        total = int(lengths.sum())
        if total:
            seg_off = np.zeros(n, np.int64)
            np.cumsum(lengths[:-1], out=seg_off[1:])
            dest = np.repeat(cursor - seg_off, lengths) + np.arange(total, dtype=np.int64)
            out[dest] = body
        cursor += lengths
    return pa.Array.from_buffers(pa.large_binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(out)])
