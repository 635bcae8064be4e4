"""Secret scan: known credential patterns plus strings that do not compress.

Patterns catch assignments (``password = ...``), cloud access keys and long
hexadecimal strings.  Credentials of unknown formats are found by novelty: a
long mixed string near a sensitive word is compressed together with the text
around it, with a dictionary of common identifiers and code loaded first.
Names, paths and repeated values then cost few extra bytes; random key
material costs nearly its full length, and such strings are reported.
"""

from __future__ import annotations

import hashlib
import re

import zstandard
from pyspark.sql import DataFrame, SparkSession

from fleet_health.llm.texts import add_columns, load_documents

#: Kinds of finding, in the order in which findings that start together are listed.
KINDS = ("assign", "access", "hex", "novel")

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
DIGIT, LETTER = re.compile(r"[0-9]"), re.compile(r"[A-Za-z]")
#: Strings worth measuring: long, of letters, digits and the signs of base64, with a digit and a letter.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
SENSITIVE = re.compile(
    r"auth|bearer|cert|cookie|credential|key|passphrase|passw|private|pwd|secret|session|signature|token", re.IGNORECASE
)
#: What may part two pieces of one credential: a dot, or a line break, also an escaped one, with indentation.
BREAK = re.compile(r"\.|[ \t]*(?:\r\n?|\n)[ \t]*|(?:\\r)?\\")
#: Last line of an armoured key where it is too short, or without a digit, to stand for itself.
LAST_LINE = re.compile(r"(?:\s+|(?:\\r)?\\n)([A-Za-z0-9+/=]{1,76})(?=(?:\s+|(?:\\r)?\\n)-----END )")
#: Share of the novelty that does for each piece of a longer string; amid more key material, base64 adds just under its 6 bits.
PIECE = 0.7

#: What ordinary code near a credential looks like; loaded into the compressor before it measures.
CODE_DICTIONARY = """
import os sys json logging requests config settings environment variable default value
def get_client(self, session_token=None, request_id=None, user_name=None): return response.json()
public static final String ACCESS_KEY_ID = System.getenv("AWS_ACCESS_KEY_ID"); private String clientSecret;
const authorizationHeader = { "Content-Type": "application/json", "Authorization": "Bearer " + accessToken };
client_id client_secret refresh_token access_token private_key public_key secret_key api_version base_url
BEGIN CERTIFICATE END CERTIFICATE signature algorithm sha256 sha512 hmac base64 encode decode utf-8 charset
https://www.example.com/api/v1/users/accounts/settings/index.html http://localhost:8080/oauth2/callback?code=
0123456789 00000000 11111111 12345678 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789abcdef
"""


class NoveltyMeter:
    """Bytes that a string adds to its compressed surroundings, per character."""

    def __init__(self, dictionary: str = CODE_DICTIONARY, level: int = 3):
        primed = zstandard.ZstdCompressionDict(dictionary.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self._compress = zstandard.ZstdCompressor(
            level=level, dict_data=primed, write_checksum=False, write_content_size=False, write_dict_id=False
        ).compress

    def __call__(self, text: str, start: int, end: int, around: int = 256) -> float:
        near = (text[max(0, start - around) : start] + "\n" + text[end : end + around] + "\n").encode("utf-8", "replace")
        more = near + text[start:end].encode("utf-8", "replace")
        return max(0, len(self._compress(more)) - len(self._compress(near))) / (end - start)


def find_secrets(
    text: str | None, meter: NoveltyMeter, novelty: float = 0.75, reach: int = 48
) -> list[tuple[str, int, int, float]]:
    """All findings of one text as (kind, start, end, novelty), by start and then kind.

    Positions count code points; the end is exclusive.  Pattern findings are
    leftmost and non-overlapping within their kind.  A string outside them is
    reported as ``novel`` when a sensitive word stands within ``reach``
    characters before it and it adds at least ``novelty`` compressed bytes for
    each character.  Strings parted by no more than a dot or a line break, as
    in keys of many lines, are pieces of one: one sensitive word does for
    all, one piece or the whole must have that novelty, and each piece
    ``PIECE`` of it.  Null counts as empty.
    """
    if not text:
        return []
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    found += [("hex", *m.span()) for m in HEXADECIMAL.finditer(text)]
    out = [(kind, a, b, meter(text, a, b)) for kind, a, b in found]
    near: list[list[tuple[int, int]]] = []  # pieces of each string near a sensitive word
    for m in CANDIDATE.finditer(text) if DIGIT.search(text) else ():
        if not (DIGIT.search(text, *m.span()) and LETTER.search(text, *m.span())):
            continue
        if near and BREAK.fullmatch(text, near[-1][-1][1], m.start()):
            near[-1].append(m.span())
        elif SENSITIVE.search(text, max(0, m.start() - reach), m.start()):
            near.append([m.span()])
    for pieces in near:
        costs = [meter(text, a, b) for a, b in pieces]
        if max(costs) < novelty and meter(text, pieces[0][0], pieces[-1][1]) < novelty:
            continue
        last = LAST_LINE.match(text, pieces[-1][1])
        if last:
            pieces.append(last.span(1))
            costs.append(meter(text, *last.span(1)))
        for (a, b), cost in zip(pieces, costs, strict=True):
            if (cost >= PIECE * novelty or (last and a == last.start(1))) and not any(x < b and a < y for _, x, y in found):
                out.append(("novel", a, b, cost))
    return sorted(out, key=lambda s: (s[1], KINDS.index(s[0])))


def scan_secrets(
    df: DataFrame, text: str = "text", novelty: float = 0.75, reach: int = 48, keep: list[str] | None = None
) -> DataFrame:
    """Add ``secrets``: an array of (kind, start, end, novelty) for each row's whole text.

    Null and empty texts have an empty array; repeated rows get equal results.
    An input column named ``secrets`` is replaced.
    """

    def start():
        meter = NoveltyMeter()
        return lambda texts: [[find_secrets(t, meter, novelty, reach) for t in texts]]

    kind = "secrets array<struct<kind:string,start:int,end:int,novelty:double>>"
    return add_columns(df, [text], kind, _as_structs(start), keep)


def _as_structs(start):
    names = ("kind", "start", "end", "novelty")

    def begin():
        find = start()
        return lambda texts: [[[dict(zip(names, s, strict=True)) for s in row] for row in find(texts)[0]]]

    return begin


def redact(text: str | None, spans: list[tuple[int, int]], mark: str = "<SECRET>") -> str | None:
    """The text with each stretch covered by one or more spans replaced by the mark."""
    if not text or not spans:
        return text
    parts, at = [], 0
    for a, b in sorted(spans):
        if a >= at:
            parts += [text[at:a], mark]
        at = max(at, b)
    return "".join([*parts, text[at:]])


def redact_secrets(df: DataFrame, text: str = "text", mark: str = "<SECRET>") -> DataFrame:
    """Replace every secret in ``text`` by the mark; texts without secrets stay as they are."""

    def start():
        meter = NoveltyMeter()
        return lambda texts: [[redact(t, [s[1:3] for s in find_secrets(t, meter)], mark) for t in texts]]

    return add_columns(df, [text], f"`{text}` string", start).select(*df.columns)


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the pattern findings, and all places.

    ``spans`` lists each finding as kind:start:end; ``base_sha256`` is the
    SHA-256 of that list without the ``novel`` ones.
    """

    def start():
        meter = NoveltyMeter()

        def report(texts):
            found = [find_secrets(t, meter) for t in texts]
            listed = [[f"{k}:{a}:{b}" for k, a, b, _ in row] for row in found]
            base = [",".join(s for s in row if not s.startswith("novel")) for row in listed]
            counts = [[sum(s[0] == kind for s in row) for row in found] for kind in KINDS]
            return [*counts, [hashlib.sha256(s.encode()).hexdigest() for s in base], [",".join(row) for row in listed]]

        return report

    fields = "n_assign long, n_access long, n_hex long, n_novel long, base_sha256 string, spans string"
    return add_columns(load_documents(spark, folder), ["text"], fields, start, keep=["doc_id"])
