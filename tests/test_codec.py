"""The Arrow-batch Avro codec: golden bytes, edge cases and round trips."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from changelake.functions.avro import decode_records, encode_records, has_prefix, parse_flat_schema
from tests import brute

FIELDS = [
    ("id", "long"),
    ("event_time", ["null", "long"]),
    ("event_type", ["null", "string"]),
    ("product_id", ["null", "long"]),
    ("category_id", ["null", "long"]),
    ("category_code", ["null", "string"]),
    ("brand", ["null", "string"]),
    ("price", ["null", "double"]),
    ("user_id", ["null", "long"]),
    ("user_session", ["null", "string"]),
    ("__op", ["null", "string"]),
    ("__ts_ms", ["null", "long"]),
]
SCHEMA_7 = json.dumps({"type": "record", "name": "Value", "fields": [{"name": n, "type": t} for n, t in FIELDS]})

# Frames written by an independent Avro encoder for this schema.
GOLDEN_1 = bytes.fromhex(
    "0000000007020282808982e2f58606020876696577020a028280c0ece9d9b6c13702000204c3a902000000000000f83f020e0202730202630280e0b89fac63"
)
GOLDEN_2 = bytes.fromhex("0000000007040000000000000000000000")
GOLDEN_1_VALUES = {
    "id": 1,
    "event_time": 1704067200000001,
    "event_type": "view",
    "product_id": 5,
    "category_id": 2000000000000000001,
    "category_code": "",
    "brand": "é",
    "price": 1.5,
    "user_id": 7,
    "user_session": "s",
    "__op": "c",
    "__ts_ms": 1706745600000,
}


def _decode(values, schema=SCHEMA_7, exact=True):
    arr = pa.array(values, pa.binary())
    return decode_records(arr, 5, parse_flat_schema(schema), np.ones(len(values), bool), exact=exact)


def test_golden_frames_decode():
    ok, cols = _decode([GOLDEN_1, GOLDEN_2])
    assert ok.tolist() == [True, True]
    row1 = {k: v[0].as_py() for k, v in cols.items()}
    expect = dict(GOLDEN_1_VALUES)
    for k in ("event_type", "category_code", "brand", "user_session", "__op"):
        expect[k] = expect[k].encode("utf-8")
    assert row1 == expect
    assert cols["id"][1].as_py() == 2
    assert all(cols[k][1].as_py() is None for k in cols if k != "id")


def test_golden_frames_encode():
    fields = parse_flat_schema(SCHEMA_7)
    cols = {k: pa.array([v, None if k != "id" else 2]) for k, v in GOLDEN_1_VALUES.items()}
    out = encode_records(cols, fields, 2).to_pylist()
    assert out[0] == GOLDEN_1[5:]
    assert out[1] == GOLDEN_2[5:]


# Bodies made up for the test by damaging the golden frames.
@pytest.mark.parametrize(
    "body",
    [
        GOLDEN_1[:-1],  # truncated last varint
        GOLDEN_1 + b"\x00",  # a byte left over
        GOLDEN_2[:5],  # no body at all
        GOLDEN_2[:6],  # id only, then nothing
        GOLDEN_2[:6] + b"\x04" + GOLDEN_2[7:],  # union branch 2 does not exist
        GOLDEN_2[:6] + b"\x01" + GOLDEN_2[7:],  # negative union branch
    ],
)
def test_malformed_bodies_fail(body):
    ok, _ = _decode([body])
    assert not ok[0]


def test_string_length_past_end_and_negative():
    base = bytes(5) + brute.write_long(9) + b"\x00"  # id 9, event_time null
    too_long = base + b"\x02" + brute.write_long(50) + b"ab"
    negative = base + b"\x02" + brute.write_long(-1)
    ok, _ = _decode([too_long, negative])
    assert ok.tolist() == [False, False]


def test_key_prefix_and_loose_decode():
    key_schema = json.dumps({"type": "record", "name": "Key", "fields": [{"name": "id", "type": "long"}]})
    keys = pa.array([bytes.fromhex("0000000006dc14"), bytes.fromhex("0000000007dc14"), None, b"\x00"], pa.binary())
    mask = has_prefix(keys, bytes.fromhex("0000000006"))
    assert mask.tolist() == [True, False, False, False]
    ok, cols = decode_records(keys, 5, parse_flat_schema(key_schema), mask, exact=False)
    assert cols["id"].to_pylist()[0] == 1326
    assert ok.tolist() == [True, False, False, False]


def test_refuses_nested_schemas():
    nested = json.dumps({"type": "record", "name": "R", "fields": [{"name": "a", "type": {"type": "array", "items": "long"}}]})
    with pytest.raises(ValueError):
        parse_flat_schema(nested)


text = st.one_of(st.none(), st.text(max_size=30))
longs = st.one_of(st.none(), st.integers(min_value=-(2**63), max_value=2**63 - 1))
doubles = st.one_of(st.none(), st.floats(allow_nan=False))


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.fixed_dictionaries(
            {
                "id": st.integers(min_value=-(2**63), max_value=2**63 - 1),
                "event_time": longs,
                "event_type": text,
                "product_id": longs,
                "category_id": longs,
                "category_code": text,
                "brand": text,
                "price": doubles,
                "user_id": longs,
                "user_session": text,
                "__op": text,
                "__ts_ms": longs,
            }
        ),
        min_size=1,
        max_size=20,
    )
)
def test_round_trip_matches_a_per_row_encoder(records):
    fields = parse_flat_schema(SCHEMA_7)
    cols = {}
    for name, t in FIELDS:
        kind = t if isinstance(t, str) else t[1]
        typ = {"long": pa.int64(), "double": pa.float64(), "string": pa.string()}[kind]
        cols[name] = pa.array([r[name] for r in records], typ)
    bodies = encode_records(cols, fields, len(records)).to_pylist()
    assert bodies == [brute.encode_record(r, SCHEMA_7) for r in records]
    ok, decoded = _decode([bytes(5) + b for b in bodies])
    assert ok.all()
    for name, t in FIELDS:
        got = decoded[name].to_pylist()
        if (t if isinstance(t, str) else t[1]) == "string":
            got = [None if g is None else g.decode("utf-8") for g in got]
        assert got == [r[name] for r in records]
