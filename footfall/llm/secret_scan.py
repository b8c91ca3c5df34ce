"""Detect and mask credentials in text.

A single Aho-Corasick pass finds the keywords of all rules. A rule's regex is evaluated only at the
start of a keyword hit, and formats that include a checksum match only if the checksum is valid.
The keyword pass runs on normalized text (lowercased, with every hex digit mapped to zero), so a run
of hex digits can be matched like any other keyword.
"""

import hmac
import re
import string
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import with_computed_columns
from footfall.llm.checksums import (
    BASE58,
    BECH32,
    has_armour_checksum,
    has_crc32_suffix,
    has_der_length,
    is_base58check,
    is_bech32,
    is_openssh_key,
)
from footfall.llm.frames import quoted_col

_SECRETS_SCHEMA = "secrets array<struct<kind: string, start: bigint, end: bigint, value_start: bigint>>"
_SECRET_COUNTS_SCHEMA = (
    "counted array<struct<kind: string, fingerprint: string, n_matches: bigint>>"
)
_HEX_TO_ZERO_TABLE = bytes.maketrans(
    string.hexdigits.encode(), b"0" * len(string.hexdigits)
)


@dataclass(frozen=True)
class Rule:
    """Detection rule for one kind of secret. Matches of ``pattern`` must start with a keyword.

    The secret value is the named group ``value``, or the whole match if there is no such group. It
    must be at least ``min_length`` characters long and pass ``is_valid``.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    min_length: int = 1
    is_valid: Callable[[str], bool] = bool


# Secrets detected by pattern alone: credential assignments, cloud access keys and hex keys.
GENERIC_RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        min_length=6,
    ),
    Rule("access", ("AKIA",), "AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", ("0" * 24,), "[0-9a-f]+", min_length=24),
)

# Published formats with a checksum or verifiable structure: GitHub and npm tokens, BIP 32 wallet
# keys, age and Nostr keys, and PEM, OpenSSH and OpenPGP private keys (also with escaped newlines).
VALIDATED_RULES = (
    Rule(
        "service_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        r"(?:gh[pousr]|npm)_[A-Za-z0-9]{36,}",
        is_valid=has_crc32_suffix,
    ),
    Rule(
        "wallet_key",
        ("xprv", "yprv", "zprv", "tprv"),
        f"[xyzt]prv[{BASE58}]{{107}}",
        is_valid=is_base58check,
    ),
    Rule(
        "bech32_key",
        ("AGE-SECRET-KEY-1", "nsec1"),
        f"AGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}|nsec1[{BECH32}]{{58}}",
        is_valid=is_bech32,
    ),
    Rule(
        "private_key",
        ("-----BEGIN ",),
        r"-----BEGIN (?P<label>(?:[A-Z]+ )?PRIVATE KEY)-----"
        r"(?P<value>[A-Za-z0-9+/=\s\\]++)-----END (?P=label)-----",
        is_valid=has_der_length,
    ),
    Rule(
        "ssh_key",
        ("-----BEGIN OPENSSH",),
        r"-----BEGIN (?P<label>OPENSSH PRIVATE KEY)-----"
        r"(?P<value>[A-Za-z0-9+/=\s\\]++)-----END (?P=label)-----",
        is_valid=is_openssh_key,
    ),
    Rule(
        "pgp_key",
        ("-----BEGIN PGP PRIVATE",),
        r"-----BEGIN (?P<label>PGP PRIVATE KEY BLOCK)-----"
        r"(?P<value>(?:[^-]++|-(?!----))++)-----END (?P=label)-----",
        is_valid=has_armour_checksum,
    ),
)
RULES = GENERIC_RULES + VALIDATED_RULES


class SecretMatch(NamedTuple):
    """Span of a match and start of its value, as 0-based code point offsets (``end`` exclusive)."""

    kind: str
    start: int
    end: int
    value_start: int


class SecretScanner:
    """Scanner compiled from a set of rules. Scan time is linear in the length of the text."""

    def __init__(self, rules: Sequence[Rule]):
        if not (rules and all(rule.keywords and all(rule.keywords) for rule in rules)):
            raise ValueError(
                "there must be rules, each with keywords that aren't empty"
            )
        self._rules = [(rule, re.compile(rule.pattern, re.ASCII)) for rule in rules]
        rule_ids_by_keyword = defaultdict(set)
        for rule_id, rule in enumerate(rules):
            # Hits arrive ordered by end offset. Truncating a rule's keywords to the same length
            # keeps its hits ordered by start offset too.
            prefix_length = min(map(len, rule.keywords))
            for keyword in rule.keywords:
                rule_ids_by_keyword[_normalize_to_ascii(keyword[:prefix_length])].add(
                    rule_id
                )
        self._keywords = ahocorasick.Automaton()
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self._keywords.add_word(keyword, (len(keyword), sorted(rule_ids)))
        self._keywords.make_automaton()

    def scan(self, text: str) -> list[SecretMatch]:
        """Return the secrets in ``text``, sorted by start offset and then by rule order."""
        matches = []
        resume_offsets = [0] * len(self._rules)
        for end_idx, (keyword_length, rule_ids) in self._keywords.iter(
            _normalize_to_ascii(text)
        ):
            start = end_idx + 1 - keyword_length
            for rule_id in rule_ids:
                rule, pattern = self._rules[rule_id]
                if start < resume_offsets[rule_id] or not (
                    match := pattern.match(text, start)
                ):
                    continue
                resume_offsets[rule_id] = match.end()
                group = pattern.groupindex.get("value", 0)
                if len(match[group]) >= rule.min_length and rule.is_valid(match[group]):
                    secret = SecretMatch(
                        rule.kind, start, match.end(), match.start(group)
                    )
                    matches.append((start, rule_id, secret))
        return [secret for _, _, secret in sorted(matches)]


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text"
) -> DataFrame:
    """Add or replace a ``secrets`` column with one :class:`SecretMatch` per detected secret.

    Texts are scanned in full, regardless of length. Each rule takes its leftmost non-overlapping
    matches, then drops those that are too short or fail validation. Matches of different kinds may
    overlap; they are sorted by start offset, with ties broken by the order of ``rules``.

    Null and empty texts have no matches. All rows (including duplicates) and other columns are
    preserved, so empty input gives empty output. Does not shuffle.
    """
    scanner = SecretScanner(rules)

    def scan_batch(texts: pa.Array) -> list[list]:
        return [[scanner.scan(text) for text in _decode_texts(texts)]]

    return with_computed_columns(
        docs, quoted_col(text_col), scan_batch, _SECRETS_SCHEMA
    )


def mask_secrets(
    docs: DataFrame,
    mask: str = "<secret>",
    rules: Sequence[Rule] = RULES,
    text_col: str = "text",
) -> DataFrame:
    """Replace the values detected by :func:`find_secrets` with ``mask`` and add ``n_secrets``.

    Overlapping or adjacent values are merged into one mask, and assignments keep their key name.
    All other text (including nulls) and all other columns are unchanged, except that an existing
    ``n_secrets`` column is replaced.
    """
    scanner = SecretScanner(rules)

    def mask_batch(texts: pa.Array) -> tuple[list, list]:
        scanned = [(text, scanner.scan(text)) for text in _decode_texts(texts)]
        masked = [
            _mask_secrets(text, secrets, mask) if secrets else None
            for text, secrets in scanned
        ]
        return masked, [len(secrets) for _, secrets in scanned]

    input_df = docs.select(
        F.struct("*").alias("row"), quoted_col(text_col).alias("text")
    )
    output_text = F.coalesce("masked", "text")
    output_cols = [name for name in docs.columns if name.lower() != "n_secrets"]
    return with_computed_columns(
        input_df, F.col("text"), mask_batch, "masked string, n_secrets bigint"
    ).select(
        *[
            (output_text if name == text_col else F.col("row")[name]).alias(name)
            for name in output_cols
        ],
        "n_secrets",
    )


def secret_inventory(
    docs: DataFrame,
    key: bytes,
    rules: Sequence[Rule] = RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per distinct secret from :func:`find_secrets`, so each can be revoked once.

    The output columns are ``kind``, ``fingerprint``, ``n_docs``, ``n_matches`` and ``first_doc_id``
    (the minimum id). The fingerprint is the value's HMAC-SHA-256 under ``key``, truncated to 128
    bits. Raw values never leave the task that finds them and can't be guessed without the key.

    Null and empty texts have no matches, long texts are scanned in full, and duplicate rows are
    counted separately. ``first_doc_id`` is null only if every document containing the secret has a
    null id. Other columns are ignored, and empty input gives empty output. Counts are partially
    aggregated in each task, so a secret shared by many documents doesn't cause skew.
    """
    if not key:
        raise ValueError("the key must not be empty")
    scanner = SecretScanner(rules)

    def count_secrets(text: str) -> list[tuple]:
        value_counts = Counter(
            (s.kind, text[s.value_start : s.end]) for s in scanner.scan(text)
        )
        return [
            (kind, hmac.digest(key, value.encode(), "sha256")[:16].hex(), n_matches)
            for (kind, value), n_matches in value_counts.items()
        ]

    def scan_batch(texts: pa.Array) -> list[list]:
        return [[count_secrets(text) for text in _decode_texts(texts)]]

    input_df = docs.select(
        quoted_col(id_col).alias("doc_id"), quoted_col(text_col).alias("text")
    )
    return (
        with_computed_columns(
            input_df, F.col("text"), scan_batch, _SECRET_COUNTS_SCHEMA
        )
        .select("doc_id", F.inline("counted"))
        .groupBy("kind", "fingerprint")
        .agg(
            F.count("*").alias("n_docs"),
            F.sum("n_matches").alias("n_matches"),
            F.min("doc_id").alias("first_doc_id"),
        )
    )


def _mask_secrets(text: str, secrets: list[SecretMatch], mask: str) -> str:
    unmasked_parts, cursor = [], 0
    for start, end in sorted((secret.value_start, secret.end) for secret in secrets):
        if start > cursor or not unmasked_parts:
            unmasked_parts.append(text[cursor:start])
        cursor = max(cursor, end)
    return mask.join([*unmasked_parts, text[cursor:]])


def _normalize_to_ascii(text: str) -> str:
    """Map each code point to one normalized ASCII character, preserving offsets."""
    return (
        text.encode("ascii", "replace").lower().translate(_HEX_TO_ZERO_TABLE).decode()
    )


def _decode_texts(texts: pa.Array) -> list[str]:
    return [
        data.decode(errors="replace") for data in texts.cast(pa.binary()).to_pylist()
    ]
