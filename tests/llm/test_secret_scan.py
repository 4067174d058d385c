"""All credentials in these tests are made up."""

from __future__ import annotations

import base64
import json
import time

from tessera.llm.secret_scan import find_secrets, private_key_bytes, scan_secrets


def der(tag: int, content: bytes) -> bytes:
    length = len(content)
    size = bytes([length]) if length < 128 else (b"\x81" if length < 256 else b"\x82\0"[:1]) + length.to_bytes(1 if length < 256 else 2, "big")
    return bytes([tag]) + size + content


NUMBER = lambda n: der(2, bytes([1 + n]) * 40)
RSA = der(0x30, der(2, b"\0") + b"".join(map(NUMBER, range(8))))
WRAPPED = der(0x30, der(2, b"\0") + der(0x30, der(6, b"+ep")) + der(4, der(4, b"k" * 32)))
STRING = lambda s: len(s).to_bytes(4, "big") + s
OPENSSH = b"openssh-key-v1\0" + STRING(b"none") * 2 + STRING(b"") + b"\0\0\0\1" + STRING(b"p" * 51) + STRING(b"s" * 136)


def kinds(text: str) -> list[tuple[str, str]]:
    return [(kind, text[start:end]) for start, end, kind in find_secrets(text)]


def test_by_form():
    assert kinds('é Password = "hunter2hunter2" x') == [("assign", 'Password = "hunter2hunter2')]
    # A short value is dropped with all that was matched, so the name in it is not looked at again.
    assert kinds("token=secret: abcdefgh12") == []
    assert kinds("AKIA0123456789AB AKIA0123456789A " + "0f" * 16) == [("access", "AKIA0123456789AB"), ("hex", "0f" * 16)]
    assert kinds("api_key:" + "ab" * 20) == [("assign", "api_key:" + "ab" * 20), ("hex", "ab" * 20)]


def test_signed_tokens_need_a_header():
    part = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
    good, bad = part({"alg": "HS256", "typ": "JWT"}), part({"name": "not a header"})
    assert kinds(f"see {good}.{part({'sub': 1})}.c2ln. And {bad}.{bad}.c2ln") == [("signed", f"{good}.{part({'sub': 1})}.c2ln")]


def test_keys_need_lengths_in_agreement():
    for key in (RSA, WRAPPED, OPENSSH):
        assert private_key_bytes(key) == private_key_bytes(key + b"more") == len(key)
        assert private_key_bytes(key[:-1]) == 0
        text = base64.b64encode(key).decode()
        lines = "\n".join(text[i : i + 64] for i in range(0, len(text), 64))
        assert kinds(f"x\n{lines}\n-----END") == [("key", lines)]
        assert kinds(f"key {text}") == [("key", text)]
    assert ("key", WRAPPED.hex()) in kinds(f"k {WRAPPED.hex()}") and kinds(WRAPPED.hex().upper()) == [("key", WRAPPED.hex().upper())]
    assert private_key_bytes(der(0x30, der(0x30, b"x" * 50) + der(3, b"y"))) == 0  # a certificate has no version number here
    assert kinds("M" * 80) == []


def test_keys_with_escaped_or_indented_lines():
    for key in (RSA, WRAPPED, OPENSSH):
        text = base64.b64encode(key).decode()
        lines = [text[i : i + 64] for i in range(0, len(text), 64)]
        for line_break in ("\\n", "\\r\\n", "\\\\n", "\n    ", "\r\n\t", " \n"):
            body = line_break.join(lines)
            found = f'"pem": "-----BEGIN KEY-----{line_break}{body}{line_break}-----END KEY-----{line_break}"'
            assert kinds(found) == [("key", body)]
            assert kinds(line_break.join([body, body, "M" * 64, body])) == [("key", body)] * 3


def test_time_grows_with_the_text():
    """Every line looks like the start of a key that reaches to the end of the text."""
    line = base64.b64encode(b"0\x83\x7f\xff\xff\2\1\0\2\x83\x7f\xff\0" + b"x" * 35).decode()
    text = "\n".join([line] * 40_000)
    before = time.process_time()
    assert find_secrets(text) == []
    key = base64.b64encode(WRAPPED).decode()
    assert kinds(f"{text}\n{key}\n{text}") == [("key", key)]
    assert time.process_time() - before < 30


def test_odd_rows(odd_docs):
    rows = scan_secrets(odd_docs).collect()
    assert len(rows) == 10 and not any(r.secrets for r in rows)
    assert scan_secrets(odd_docs.limit(0)).count() == 0
