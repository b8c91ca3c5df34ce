"""Test the secret scanner against reference regular expressions run over the full text.

All credentials here are synthetic test data and grant no access.
"""

import base64
import hashlib
import hmac
import json
import re
import textwrap
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import queries
from footfall.llm.checksums import (
    BASE58,
    BASE62,
    BECH32,
    crc24,
    is_base58check,
    is_bech32,
)
from footfall.llm.secret_scan import (
    RULES,
    Rule,
    SecretScanner,
    find_secrets,
    mask_secrets,
    secret_inventory,
)
from tests.llm.support import documents, random_text, read_rows, with_extra_columns
from tests.support import physical_plan, rows

SCANNER = SecretScanner(RULES)
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
TEXT_FRAGMENTS = [
    *"password PassWd secret TOKEN api_key apiKey ſecret toKen pass AKIA akia".split(),
    *"0123456789ab ABCDEF012345 deadbeef QRSTUVWX x a 7 é İ 🔑".split(),
    *" =:\"'\n-_",
]


def reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span(), match.start(group))
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_in_base(number: int, alphabet: str, length: int) -> str:
    base = len(alphabet)
    return "".join(
        alphabet[number // base**place % base] for place in reversed(range(length))
    )


def service_token() -> str:
    body = "MadeUpForTheTests0123456789abc"
    return f"ghp_{body}{encode_in_base(zlib.crc32(body.encode()), BASE62, 6)}"


def wallet_key() -> str:
    data = bytes.fromhex("0488ade4") + bytes(9) + bytes(range(65))
    checksum = hashlib.sha256(hashlib.sha256(data).digest()).digest()[:4]
    return encode_in_base(int.from_bytes(data + checksum), BASE58, 111)


def bech32_key() -> str:
    remainder = 1
    for value in [3, 3, 3, 3, 0, 14, 19, 5, 3, *[3] * 52, *[0] * 6]:
        top_bits = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 ^ value
        for bit, generator in enumerate(
            [0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3]
        ):
            remainder ^= generator if top_bits >> bit & 1 else 0
    return "nsec1" + BECH32[3] * 52 + encode_in_base(remainder ^ 1, BECH32, 6)


def private_key() -> str:
    body = base64.encodebytes(b"\x30\x81\xc9" + bytes(201)).decode()
    return f"-----BEGIN EC PRIVATE KEY-----\n{body}-----END EC PRIVATE KEY-----"


def ssh_key(
    cipher: bytes = b"none", checks: bytes = b"samesame", n_lost: int = 0
) -> str:
    def encode_length_prefixed(*fields: bytes) -> bytes:
        return b"".join(len(field).to_bytes(4) + field for field in fields)

    data = (
        b"openssh-key-v1\0"
        + encode_length_prefixed(cipher, b"none", b"")
        + (1).to_bytes(4)
    )
    data += encode_length_prefixed(b"public", checks + bytes(range(120)))
    body = base64.encodebytes(data[: len(data) - n_lost]).decode()
    return (
        f"-----BEGIN OPENSSH PRIVATE KEY-----\n{body}-----END OPENSSH PRIVATE KEY-----"
    )


def pgp_key() -> str:
    data = bytes(range(200))
    label = "PGP PRIVATE KEY BLOCK"
    body, checksum = (
        base64.encodebytes(part).decode() for part in (data, crc24(data).to_bytes(3))
    )
    return f"-----BEGIN {label}-----\nComment: made-up\n\n{body}={checksum}-----END {label}-----"


@settings(max_examples=1_500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_prefiltered_scan_matches_reference(text):
    assert SCANNER.scan(text) == reference_spans(text)


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ('🔑 Token = "abcdef"', [("assign", 2, 17, 11)]),
        ("token=abcde", []),
        ("secret=token :abcdef", []),
        ("secretoken=abcdef", [("assign", 5, 17, 11)]),
        ("ABCDEF" + "a" * 24 + "F", [("hex", 6, 30, 6)]),
        ("a" * 23 + "A" + "a" * 23, []),
        ("apikey:AKIA" + "Z" * 16, [("assign", 0, 27, 7), ("access", 7, 27, 7)]),
    ],
)
def test_scan_returns_expected_spans(text, spans):
    assert SCANNER.scan(text) == spans == reference_spans(text)


@pytest.mark.parametrize("make", [service_token, wallet_key, bech32_key, private_key])
def test_validated_formats_match_only_when_intact(make):
    secret = make()
    spans = SCANNER.scan(f"é {secret}.")
    assert [span[:3] for span in spans] == [(make.__name__, 2, 2 + len(secret))]
    corrupted = secret[:33] + ("x" if secret[33] != "x" else "y") + secret[34:]
    assert SCANNER.scan(corrupted) == []


@pytest.mark.parametrize("make", [private_key, ssh_key, pgp_key])
def test_detects_key_files_with_crlf_json_escaping_or_indentation(make):
    crlf_key = make().replace("\n", "\r\n")
    for text in (
        make(),
        crlf_key,
        json.dumps({"key": crlf_key}),
        textwrap.indent(make(), "  "),
    ):
        key_span = text.index("-----"), text.rindex("-----") + 5
        assert [span[:3] for span in SCANNER.scan(text)] == [(make.__name__, *key_span)]


def test_ignores_corrupted_key_files():
    # An encrypted key's check integers are unreadable, so only field lengths can be validated.
    assert [
        span.kind for span in SCANNER.scan(ssh_key(b"aes256-ctr", b"one1two2"))
    ] == ["ssh_key"]
    corrupted = [
        ssh_key(checks=b"one1two2"),
        ssh_key(b"aes256-ctr", n_lost=3),
        ssh_key(n_lost=170),
    ]
    corrupted += [
        pgp_key().replace("AAEC", replacement) for replacement in ("AAED", "é", "A")
    ]
    corrupted += [re.sub(r"(?s)\n.*\n", "\n", pgp_key()), pgp_key()[:60] * 20_000]
    assert not any(map(SCANNER.scan, corrupted))


def test_checksums_accept_published_test_vectors():
    assert crc24(b"123456789") == 0x21CF02
    assert is_bech32("A12UEL5L") and is_bech32(
        "abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw"
    )
    assert is_base58check("1111111111111111111114oLvT2")


def test_custom_rules_allow_overlapping_keywords():
    scanner = SecretScanner(
        [Rule("pin", ("my pin is", "pin"), r"(my pin is|pin is) (?P<value>\d{4})")]
    )
    assert scanner.scan("my pin is 1234, pin is 9876") == [
        ("pin", 0, 14, 10),
        ("pin", 16, 27, 23),
    ]
    with pytest.raises(ValueError, match="keywords"):
        SecretScanner([Rule("any", (), ".")])


def test_scans_edge_case_rows_in_full_without_shuffle(spark):
    long_text = (
        random_text(1, 300_000) + " passwd:letmein " + "f" * 300_000 + " token" * 50_000
    )
    texts = [
        (1, None),
        (2, ""),
        (None, "secret=hunter22"),
        (None, "secret=hunter22"),
        (3, long_text),
    ]
    scanned_df = find_secrets(
        with_extra_columns(documents(spark, texts), "secrets kind")
    )
    assert "Exchange" not in physical_plan(scanned_df)
    assert scanned_df.columns == ["doc_id", "text", "kind", "a.b c", "secrets"]
    result = [
        (row.doc_id, list(map(tuple, row.secrets))) for row in scanned_df.collect()
    ]
    assert result == [(doc_id, reference_spans(text or "")) for doc_id, text in texts]


def test_masking_replaces_only_secret_values(spark):
    texts = [
        f'é token = "{"ab" * 20}" and {service_token()}!',
        "a" * 24,
        "no secret here",
        None,
    ]
    masked_df = mask_secrets(
        with_extra_columns(documents(spark, texts), "n_secrets masked row"), "#"
    )
    assert rows(masked_df, "doc_id", "text", "n_secrets", "row") == [
        (0, 'é token = "#" and #!', 3, "clutter"),
        (1, "#", 1, "clutter"),
        (2, "no secret here", 0, "clutter"),
        (3, None, 0, "clutter"),
    ]
    assert mask_secrets(documents(spark, [])).collect() == []


def test_inventory_counts_secrets_without_exposing_values(spark):
    def fingerprint(value: str) -> str:
        return hmac.new(b"made-up key", value.encode(), "sha256").hexdigest()[:32]

    long_text = f"é token=hunter22 {random_text(1, 200_000)} secret: 'hunter22'"
    texts = [
        (7, long_text),
        *[(9, "passwd=hunter22")] * 2,
        (None, "a" * 24),
        (1, None),
        (2, ""),
    ]
    docs = with_extra_columns(documents(spark, texts), "kind counted fingerprint")
    assert rows(secret_inventory(docs, b"made-up key")) == [
        ("assign", fingerprint("hunter22"), 3, 4, 7),
        ("hex", fingerprint("a" * 24), 1, 1, None),
    ]
    assert secret_inventory(documents(spark, []), b"made-up key").collect() == []


def test_query_matches_serialized_reference_spans(spark, sample_corpus):
    expected = []
    for doc in read_rows(sample_corpus, "documents"):
        serialized = ",".join(
            f"{kind}:{start}:{end}"
            for kind, start, end, _ in reference_spans(doc["text"] or "")
        )
        expected.append(
            (doc["doc_id"], hashlib.sha256(serialized.encode()).hexdigest(), serialized)
        )
    result = rows(
        queries.secret_spans(spark, sample_corpus), "doc_id", "base_sha256", "spans"
    )
    assert result == sorted(expected) and any(spans for *_, spans in result)
