"""Signatures interoperate with an independent implementation: OpenSSL
verifies what the signer produces and signs what the verifier accepts."""

from __future__ import annotations

import base64
import shutil
import subprocess

import pyarrow.parquet as pq
import pytest

from enginewatch.functions.rsapss import Signer, Verifier

OPENSSL = shutil.which("openssl")
pytestmark = pytest.mark.skipif(OPENSSL is None, reason="openssl not available")

PAYLOAD = b'{"factory_id": "factory_001", "engine_id": "engine_001", "rpm": 3000}'


def keys(tables):
    return pq.read_table(f"{tables}/key_pairs.parquet").to_pylist()[0]


def test_openssl_verifies_our_signature(tiny_tables, tmp_path):
    k = keys(tiny_tables)
    (tmp_path / "pub.pem").write_text(k["public_pem"])
    (tmp_path / "msg").write_bytes(PAYLOAD)
    (tmp_path / "sig").write_bytes(Signer(k["private_pem"]).sign(PAYLOAD))
    run = subprocess.run(
        [OPENSSL, "dgst", "-sha256", "-sigopt", "rsa_padding_mode:pss", "-sigopt", "rsa_pss_saltlen:max",
         "-sigopt", "rsa_mgf1_md:sha256", "-verify", str(tmp_path / "pub.pem"),
         "-signature", str(tmp_path / "sig"), str(tmp_path / "msg")],
        capture_output=True, timeout=60,
    )
    assert run.returncode == 0, run.stdout + run.stderr


def test_we_verify_openssl_signature(tiny_tables, tmp_path):
    k = keys(tiny_tables)
    (tmp_path / "key.pem").write_text(k["private_pem"])
    (tmp_path / "msg").write_bytes(PAYLOAD)
    run = subprocess.run(
        [OPENSSL, "dgst", "-sha256", "-sigopt", "rsa_padding_mode:pss", "-sigopt", "rsa_pss_saltlen:max",
         "-sigopt", "rsa_mgf1_md:sha256", "-sign", str(tmp_path / "key.pem"),
         "-out", str(tmp_path / "sig"), str(tmp_path / "msg")],
        capture_output=True, timeout=60,
    )
    assert run.returncode == 0, run.stderr
    sig = (tmp_path / "sig").read_bytes()
    v = Verifier(k["public_pem"])
    assert v.verify_base64(PAYLOAD, base64.b64encode(sig).decode())
    assert not v.verify_base64(PAYLOAD + b" ", base64.b64encode(sig).decode())
