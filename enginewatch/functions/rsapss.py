"""RSASSA-PSS with SHA-256, MGF1-SHA-256 and the maximum salt length
(RFC 8017, sections 8.1 and 9.1), on keys given as PEM text.

Uses the ``cryptography`` package when it is installed.  Otherwise signatures
are made by the OpenSSL library that Python's ``hashlib`` is linked to, and
checked with Python's modular exponentiation.  Where Python has no such
library, it also signs that way, which is slow and not constant-time, so it is
meant for test keys only.

These are per-row helpers called from Arrow-batched UDFs: a key is parsed
once per task, then applied to every row of the batches.
"""

from __future__ import annotations

import base64
import binascii
import ctypes
import hashlib
import os
import weakref
from dataclasses import dataclass

_HASH_LEN = 32

try:
    from cryptography.exceptions import InvalidSignature
    from cryptography.hazmat.primitives import hashes, serialization
    from cryptography.hazmat.primitives.asymmetric import padding

    _HAVE_CRYPTOGRAPHY = True
except ImportError:
    _HAVE_CRYPTOGRAPHY = False


# --- DER / PEM -------------------------------------------------------------

def _pem_body(pem: str) -> bytes:
    lines = [ln.strip() for ln in pem.strip().splitlines()]
    body = "".join(ln for ln in lines if ln and not ln.startswith("-----"))
    return base64.b64decode(body)


def _der_read(buf: bytes, pos: int) -> tuple[int, bytes, int]:
    """One TLV at ``pos``: (tag, value, next position)."""
    tag = buf[pos]
    length = buf[pos + 1]
    pos += 2
    if length & 0x80:
        n = length & 0x7F
        length = int.from_bytes(buf[pos:pos + n], "big")
        pos += n
    return tag, buf[pos:pos + length], pos + length


def _der_items(seq: bytes) -> list[tuple[int, bytes]]:
    items, pos = [], 0
    while pos < len(seq):
        tag, value, pos = _der_read(seq, pos)
        items.append((tag, value))
    return items


def _der_ints(seq: bytes) -> list[int]:
    return [int.from_bytes(v, "big") for tag, v in _der_items(seq) if tag == 0x02]


@dataclass(frozen=True)
class PublicKey:
    n: int
    e: int

    @property
    def bits(self) -> int:
        return self.n.bit_length()


@dataclass(frozen=True)
class PrivateKey:
    n: int
    e: int
    d: int
    p: int
    q: int
    dp: int
    dq: int
    qinv: int

    @property
    def public(self) -> PublicKey:
        return PublicKey(self.n, self.e)


def load_public_key(pem: str) -> PublicKey:
    """SubjectPublicKeyInfo (BEGIN PUBLIC KEY) or PKCS#1 (BEGIN RSA PUBLIC KEY)."""
    der = _pem_body(pem)
    _, outer, _ = _der_read(der, 0)
    items = _der_items(outer)
    if items and items[0][0] == 0x30:  # AlgorithmIdentifier, then BIT STRING
        bits = items[1][1]
        _, rsa, _ = _der_read(bits[1:], 0)
        n, e = _der_ints(rsa)[:2]
    else:
        n, e = [int.from_bytes(v, "big") for _, v in items[:2]]
    return PublicKey(n, e)


def load_private_key(pem: str) -> PrivateKey:
    """PKCS#8 (BEGIN PRIVATE KEY) or PKCS#1 (BEGIN RSA PRIVATE KEY)."""
    der = _pem_body(pem)
    _, outer, _ = _der_read(der, 0)
    items = _der_items(outer)
    if len(items) >= 3 and items[1][0] == 0x30 and items[2][0] == 0x04:
        _, rsa, _ = _der_read(items[2][1], 0)
        ints = _der_ints(rsa)
    else:
        ints = [int.from_bytes(v, "big") for tag, v in items if tag == 0x02]
    _, n, e, d, p, q, dp, dq, qinv = ints[:9]
    return PrivateKey(n, e, d, p, q, dp, dq, qinv)


# --- EMSA-PSS --------------------------------------------------------------

def _mgf1(seed: bytes, length: int) -> bytes:
    out = bytearray()
    counter = 0
    while len(out) < length:
        out += hashlib.sha256(seed + counter.to_bytes(4, "big")).digest()
        counter += 1
    return bytes(out[:length])


def _xor(a: bytes, b: bytes) -> bytes:
    return (int.from_bytes(a, "big") ^ int.from_bytes(b, "big")).to_bytes(len(a), "big")


def max_salt_length(bits: int) -> int:
    em_len = (bits - 1 + 7) // 8
    return em_len - _HASH_LEN - 2


def _pss_encode(message: bytes, em_bits: int, salt: bytes) -> bytes:
    em_len = (em_bits + 7) // 8
    m_hash = hashlib.sha256(message).digest()
    h = hashlib.sha256(b"\x00" * 8 + m_hash + salt).digest()
    db = b"\x00" * (em_len - len(salt) - _HASH_LEN - 2) + b"\x01" + salt
    masked = bytearray(_xor(db, _mgf1(h, em_len - _HASH_LEN - 1)))
    masked[0] &= 0xFF >> (8 * em_len - em_bits)
    return bytes(masked) + h + b"\xbc"


def _pss_verify(message: bytes, em: bytes, em_bits: int, salt_len: int) -> bool:
    em_len = (em_bits + 7) // 8
    if len(em) != em_len or em_len < _HASH_LEN + salt_len + 2 or em[-1] != 0xBC:
        return False
    masked, h = em[: em_len - _HASH_LEN - 1], em[em_len - _HASH_LEN - 1: -1]
    top_bits = 8 * em_len - em_bits
    if masked[0] >> (8 - top_bits) if top_bits else 0:
        return False
    db = bytearray(_xor(masked, _mgf1(h, em_len - _HASH_LEN - 1)))
    db[0] &= 0xFF >> top_bits
    ps_len = em_len - _HASH_LEN - salt_len - 2
    if any(db[:ps_len]) or db[ps_len] != 0x01:
        return False
    salt = bytes(db[ps_len + 1:])
    m_hash = hashlib.sha256(message).digest()
    return hashlib.sha256(b"\x00" * 8 + m_hash + salt).digest() == h


# --- OpenSSL ---------------------------------------------------------------

def _load_openssl() -> ctypes.CDLL | None:
    """The OpenSSL library behind ``hashlib``, or None if Python has none of its own."""
    try:
        import _hashlib

        lib = ctypes.CDLL(_hashlib.__file__)
        pointer, size = ctypes.c_void_p, ctypes.c_size_t
        for name, result, arguments in (
            ("BIO_new_mem_buf", pointer, (ctypes.c_char_p, ctypes.c_int)),
            ("BIO_free", ctypes.c_int, (pointer,)),
            ("PEM_read_bio_PrivateKey", pointer, (pointer, pointer, pointer, pointer)),
            ("EVP_PKEY_free", None, (pointer,)),
            ("EVP_sha256", pointer, ()),
            ("EVP_MD_CTX_new", pointer, ()),
            ("EVP_MD_CTX_free", None, (pointer,)),
            ("EVP_DigestSignInit", ctypes.c_int, (pointer, ctypes.POINTER(pointer), pointer, pointer, pointer)),
            ("EVP_PKEY_CTX_ctrl_str", ctypes.c_int, (pointer, ctypes.c_char_p, ctypes.c_char_p)),
            ("EVP_DigestSign", ctypes.c_int, (pointer, ctypes.c_char_p, ctypes.POINTER(size), ctypes.c_char_p, size)),
        ):
            function = getattr(lib, name)
            function.restype, function.argtypes = result, arguments
        return lib
    except (ImportError, AttributeError, OSError):
        return None


_OPENSSL = _load_openssl()


class _OpensslSigner:
    """Signs with a private key that OpenSSL holds."""

    def __init__(self, private_pem: str, signature_bytes: int):
        pem = private_pem.encode("utf-8")
        source = _OPENSSL.BIO_new_mem_buf(pem, len(pem))
        self._key = _OPENSSL.PEM_read_bio_PrivateKey(source, None, None, None)
        _OPENSSL.BIO_free(source)
        if not self._key:
            raise ValueError("OpenSSL cannot read the private key")
        weakref.finalize(self, _OPENSSL.EVP_PKEY_free, self._key)
        self._bytes = signature_bytes

    def sign(self, message: bytes) -> bytes:
        context, options = _OPENSSL.EVP_MD_CTX_new(), ctypes.c_void_p()
        signature, length = ctypes.create_string_buffer(self._bytes), ctypes.c_size_t(self._bytes)
        try:
            done = _OPENSSL.EVP_DigestSignInit(context, ctypes.byref(options), _OPENSSL.EVP_sha256(), None, self._key) == 1
            for name, value in ((b"rsa_padding_mode", b"pss"), (b"rsa_pss_saltlen", b"max"), (b"rsa_mgf1_md", b"sha256")):
                done = done and _OPENSSL.EVP_PKEY_CTX_ctrl_str(options, name, value) > 0
            if not done or _OPENSSL.EVP_DigestSign(context, signature, ctypes.byref(length), message, len(message)) != 1:
                raise ValueError("OpenSSL cannot sign with this key")
        finally:
            _OPENSSL.EVP_MD_CTX_free(context)
        return signature.raw[:length.value]


# --- Public operations -----------------------------------------------------

class Verifier:
    """Verifies signatures under one public key."""

    def __init__(self, public_pem: str):
        self._key = load_public_key(public_pem)
        self._native = None
        if _HAVE_CRYPTOGRAPHY:
            self._native = serialization.load_pem_public_key(public_pem.encode("utf-8"))

    def verify(self, message: bytes, signature: bytes) -> bool:
        if self._native is not None:
            try:
                self._native.verify(
                    signature, message,
                    padding.PSS(mgf=padding.MGF1(hashes.SHA256()),
                                salt_length=padding.PSS.MAX_LENGTH),
                    hashes.SHA256(),
                )
                return True
            except (InvalidSignature, ValueError):
                return False
        k = (self._key.bits + 7) // 8
        if len(signature) != k:
            return False
        s = int.from_bytes(signature, "big")
        if s >= self._key.n:
            return False
        m = pow(s, self._key.e, self._key.n)
        em_bits = self._key.bits - 1
        em_len = (em_bits + 7) // 8
        if m.bit_length() > 8 * em_len:
            return False
        em = m.to_bytes(em_len, "big")
        return _pss_verify(message, em, em_bits, max_salt_length(self._key.bits))

    def verify_base64(self, message: bytes, signature_text: str) -> bool:
        """Decode the signature as Python's lenient base64 does (characters
        outside the alphabet are skipped, bad padding fails), then verify."""
        try:
            signature = base64.b64decode(signature_text)
        except (binascii.Error, ValueError, TypeError):
            return False
        return self.verify(message, signature)


class Signer:
    """Signs messages with one private key (randomised salt per signature)."""

    def __init__(self, private_pem: str):
        self._key = load_private_key(private_pem)
        self._native = None
        if _HAVE_CRYPTOGRAPHY:
            self._native = serialization.load_pem_private_key(
                private_pem.encode("utf-8"), password=None
            )
        self._openssl = None
        if self._native is None and _OPENSSL is not None:
            self._openssl = _OpensslSigner(private_pem, (self._key.n.bit_length() + 7) // 8)

    def sign(self, message: bytes) -> bytes:
        if self._native is not None:
            return self._native.sign(
                message,
                padding.PSS(mgf=padding.MGF1(hashes.SHA256()), salt_length=padding.PSS.MAX_LENGTH),
                hashes.SHA256(),
            )
        if self._openssl is not None:
            return self._openssl.sign(message)
        key = self._key
        bits = key.n.bit_length()
        salt = os.urandom(max_salt_length(bits))
        em = _pss_encode(message, bits - 1, salt)
        m = int.from_bytes(em, "big")
        # CRT: two half-size exponentiations instead of one full-size one.
        m1 = pow(m, key.dp, key.p)
        m2 = pow(m, key.dq, key.q)
        h = (key.qinv * (m1 - m2)) % key.p
        s = m2 + h * key.q
        return s.to_bytes((bits + 7) // 8, "big")

    def sign_base64(self, message: bytes) -> str:
        return base64.b64encode(self.sign(message)).decode("ascii")
