"""Feed-line outcomes, canonical payloads and RSASSA-PSS signatures."""

from __future__ import annotations

import base64
import json

import pyarrow.parquet as pq

from enginewatch import session
from enginewatch.functions import jsontext, rsapss
from enginewatch.operators import envelopes, signing
from enginewatch.plans import verification

# Made up for the test: a vector signed by an independent implementation with
# a throwaway key.
PUBLIC_PEM = """-----BEGIN PUBLIC KEY-----
MIIBIjANBgkqhkiG9w0BAQEFAAOCAQ8AMIIBCgKCAQEAuGanzhoQE5TsnDZCHUyB
cDgWBvboGCO40YPunbRq+FgbdNL7t7GvCyc+b47g3UYJ3Q/q9z2JYLDhUJlKlJKJ
cxYeZc+sJowbNBQ5sGUVcG7FuXyH8Ou2Nh+b/IA/gF7a/mtw3upSZJUUZEeWY/Cn
hfDs3HHl1nKBDXZzDxI3b6fZZXx43rNNVbgKhXmUS9y9IBr8FVguvj2C6yXFmPTU
nb7Zqw13MVe/KPAeyxWet0CCB2unXlGryeVIg4lIDUd57/LfpWlMIrYHaIFrQASy
k4GbmCwZw1t301xSDaFYxolj8WZuXOrdiY7lpAYMI8SAfDU11mnnKokXtH+7A7Pt
8wIDAQAB
-----END PUBLIC KEY-----"""
PAYLOAD = ('{"factory_id": "factory_001", "engine_id": "engine_001", "timestamp": '
           '"2025-01-01 00:00:01", "temp_air": 100.0, "temp_oil": 90.5, "temp_exhaust": 760.25, '
           '"vibration": 2.75, "pressure_1": 150.0, "pressure_2": 149.5, "rpm": 3000}')
SIGNATURE = (
    "tlNqXppIqX6ab0/HWXCljtDoRDnkUdTgraXVYTxyCxB3JX6bj9MBrmNAHqMHUmeuKl0FiWHESq4Ggzzy+o8W9w6Ucm"
    "qgNDBHAs5iUefzKM3x82sz44yo0loMcEVkwNvIfMgZ+t4isZoaBXNUZZoxshdO2PJCFwkF33m4ITe5gpMfBBuas5lOBU"
    "6byWV2C9S4BNO94Hzm3rldimrfV+nIaEZa2p+IAxrmaRFZ56GUt7AMDMYRZy7ee1hE0X8/3qiWwQIx+bOwgifilMyBuo"
    "31AB8jyz6NX6m1vjAAnMOKWs1APyIyVVs+GLVAK8jrhTU/ON2SDkU7wwDTL6S2Zz5afA=="
)


def line(data_text: str, signature=SIGNATURE) -> bytes:
    sig = json.dumps(signature)
    return ('{"data": ' + data_text + ', "signature": ' + sig + "}").encode("utf-8")


# Made-up feed lines, including deliberately tampered and corrupted ones.
CASES = [
    (line(PAYLOAD), "valid"),
    (line(PAYLOAD.replace(": ", ":").replace(", ", ",")), "valid"),
    (line(PAYLOAD.replace("90.5", "90.50")), "valid"),
    (line(PAYLOAD.replace('"rpm": 3000', '"rpm": 3001')), "bad_signature"),
    (line(PAYLOAD.replace('"rpm": 3000', '"rpm": 3000.0')), "bad_signature"),
    (line(json.dumps(json.loads(PAYLOAD), sort_keys=True)), "bad_signature"),
    (line(PAYLOAD, SIGNATURE[:100]), "bad_signature"),
    (line(PAYLOAD, 12345), "bad_signature"),
    (line("{}"), "incomplete"),
    (b'{"signature": "abc"}', "incomplete"),
    (line(PAYLOAD, ""), "incomplete"),
    (line(PAYLOAD, 0), "incomplete"),
    (b"{x", "unparseable"),
    (b"   ", "unparseable"),
    (b"[1]", "unparseable"),
    (b"\xff\xfe", "unparseable"),
]


def lines_df(spark, raw_lines):
    rows = [(i, "f", i + 1, raw) for i, raw in enumerate(raw_lines)]
    return spark.createDataFrame(rows, "line_id long, landing_file string, line_no int, line binary")


def test_vector_verifies_directly():
    v = rsapss.Verifier(PUBLIC_PEM)
    assert v.verify_base64(PAYLOAD.encode(), SIGNATURE)
    assert not v.verify_base64(PAYLOAD.replace("3000", "3001").encode(), SIGNATURE)


def test_outcomes(spark):
    raw = [c for c, _ in CASES] + [b"", line(PAYLOAD)]
    df = lines_df(spark, raw)
    got = {r["line_id"]: r["outcome"] for r in envelopes.classify_lines(df, PUBLIC_PEM).collect()}
    want = {i: o for i, (_, o) in enumerate(CASES)}
    want[len(CASES) + 1] = "valid"  # a replayed line verifies again
    assert got == want  # the empty line has no outcome


def test_unroutable(spark, tiny_tables):
    keys = pq.read_table(f"{tiny_tables}/key_pairs.parquet").to_pylist()[0]
    signer = rsapss.Signer(keys["private_pem"])
    data = {"engine_id": "engine_001", "temp_air": 1.5}
    payload = json.dumps(data)
    env = json.dumps({"data": data, "signature": signer.sign_base64(payload.encode())}).encode()
    df = lines_df(spark, [env])
    row = envelopes.classify_lines(df, keys["public_pem"]).collect()[0]
    assert row["outcome"] == "unroutable" and row["topic"] is None


def test_canonical_text_matches_python(spark, small_tables):
    rows = pq.read_table(f"{small_tables}/feed_lines.parquet").to_pylist()
    want = {}
    for r in rows:
        value = jsontext.parse_line(r["line"])
        if isinstance(value, dict) and value.get("data") and value.get("signature"):
            want[r["line_id"]] = json.dumps(value["data"])
    got = {r["line_id"]: r["payload"] for r in
           verification.canonical_payloads(spark, small_tables).collect()}
    assert got == want


def test_outcomes_match_brute_force(spark, small_tables):
    keys = pq.read_table(f"{small_tables}/key_pairs.parquet").to_pylist()[0]
    verifier = rsapss.Verifier(keys["public_pem"])
    want = {}
    for r in pq.read_table(f"{small_tables}/feed_lines.parquet").to_pylist():
        if not r["line"]:
            continue
        value = jsontext.parse_line(r["line"])
        if not isinstance(value, dict):
            want[r["line_id"]] = "unparseable"
        elif not (value.get("data") and value.get("signature")):
            want[r["line_id"]] = "incomplete"
        elif not (isinstance(value["signature"], str) and verifier.verify_base64(
                json.dumps(value["data"]).encode(), value["signature"])):
            want[r["line_id"]] = "bad_signature"
        elif not (isinstance(value["data"], dict) and isinstance(value["data"].get("factory_id"), str)):
            want[r["line_id"]] = "unroutable"
        else:
            want[r["line_id"]] = "valid"
    got = {r["line_id"]: r["outcome"] for r in verification.feed_line_outcomes(spark, small_tables).collect()}
    assert got == want


def test_messages_are_payload_as_json_string(spark, small_tables):
    for r in verification.verify_route_feed(spark, small_tables).collect():
        assert json.loads(bytes(r["value"]).decode("utf-8")) == r["payload"]
        assert json.loads(r["payload"])["factory_id"] == r["topic"]


def test_signed_readings_verify(spark, tiny_tables):
    keys = pq.read_table(f"{tiny_tables}/key_pairs.parquet").to_pylist()[0]
    raw = spark.read.parquet(f"{tiny_tables}/raw_history.parquet").limit(20)
    signed = signing.sign_readings(raw, keys["private_pem"]).collect()
    assert signed
    verifier = rsapss.Verifier(keys["public_pem"])
    for r in signed:
        env = json.loads(r["line"])
        assert json.dumps(env["data"]) == r["payload"]
        assert verifier.verify(r["payload"].encode(), base64.b64decode(env["signature"]))
    df = lines_df(spark, [r["line"].encode() for r in signed])
    outcomes = {r["outcome"] for r in envelopes.classify_lines(df, keys["public_pem"]).collect()}
    assert outcomes == {"valid"}


def test_python_numbers_parse_but_are_no_metrics(spark, tiny_tables):
    """NaN and Infinity can be signed; a reading with such a metric can't be stored."""
    keys = pq.read_table(f"{tiny_tables}/key_pairs.parquet").to_pylist()[0]
    signer = rsapss.Signer(keys["private_pem"])
    # Made-up readings.
    reading = {"factory_id": "f", "engine_id": "e", "timestamp": "2026-06-01 00:00:01", "temp_air": 1.5, "temp_oil": 2,
               "temp_exhaust": 3, "vibration": float("nan"), "pressure_1": 5, "pressure_2": 6, "rpm": 7}
    payload = json.dumps(reading)
    line = json.dumps({"data": reading, "signature": signer.sign_base64(payload.encode())})
    row = envelopes.parsed_envelopes(lines_df(spark, [line.encode()])).first()
    assert row["data_json"] == payload and "NaN" in payload
    tables = session.fresh_dir(spark, "feed")
    spark.createDataFrame([(1, "a", 1, line.encode())], "line_id long, landing_file string, line_no int, line binary").write.parquet(
        f"{tables}/feed_lines.parquet")
    spark.read.parquet(f"{tiny_tables}/key_pairs.parquet").write.parquet(f"{tables}/key_pairs.parquet")
    assert [r.reason for r in verification.verified_but_unstorable(spark, tables).collect()] == ["bad_metric"]


def test_signatures_are_made_by_openssl(tiny_tables, monkeypatch):
    """Python's own arithmetic takes several times as long and serves only where OpenSSL is missing."""
    keys = pq.read_table(f"{tiny_tables}/key_pairs.parquet").to_pylist()[0]
    verifier = rsapss.Verifier(keys["public_pem"])
    with monkeypatch.context() as without:
        without.setattr(rsapss, "_OPENSSL", None)
        assert verifier.verify(b"reading", rsapss.Signer(keys["private_pem"]).sign(b"reading"))
    monkeypatch.delattr(rsapss, "_pss_encode")
    signer = rsapss.Signer(keys["private_pem"])
    signatures = {signer.sign(b"reading") for _ in range(3)}
    assert len(signatures) == 3 and all(verifier.verify(b"reading", s) for s in signatures)
    assert not verifier.verify(b"another reading", signatures.pop())
