"""Secrets in text: fixed patterns, and strings that compression cannot foresee.

The patterns find assigned passwords and tokens, access keys and long hexadecimal runs. Beyond
them, a string near a word like `credential` or `bearer` is measured: zstandard compresses the
surrounding text with and without it, primed with a dictionary of common identifiers. Names and
words cost few extra bytes; strings that cost about as much as random ones of the same length and
alphabet are reported. Short words cost no less than random letters, so letter pairs tell them apart. The
search goes on from each reported string over line ends and marks to the next one, and a private
key block with such a string is reported as a whole. Paths, addresses and names made of words, UUIDs
and named checksums are no secrets.
"""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_right
from functools import lru_cache
from itertools import accumulate
from math import inf

import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int>>"
KINDS = ("assign", "access", "hex", "novel")
REPLACEMENT = "[removed]"

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

# Words that make a nearby string worth measuring.
CONTEXT = re.compile(
    r"credential|authorization|bearer|private[_ -]?key|access[_ -]?key|client[_ -]?secret|passphrase|signature|"
    r"password|passwd|secret|token|api[_ -]?key",
    re.I | re.A,
)
REACH = 48  # characters between a string and a context word, or a reported string, that count as near
AROUND = 512  # characters of surrounding text on either side
MIN_LENGTH = 12
STRING = re.compile(rf"[A-Za-z0-9+/_.=-]{{{MIN_LENGTH},}}")
MIXED = re.compile(r"[0-9].*[A-Za-z]")  # a digit that is not just a name's ending
JOINTS = re.compile(r"[/._=-]+")  # between the parts of a path, an address or a name
PUBLIC = re.compile(
    r"[0-9a-f]{8}-(?:[0-9a-f]{4}-){3}[0-9a-f]{12}"  # UUID
    r"|(?:sha[0-9]+|md5)[-=].*"  # checksum with its kind
    r"|[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T_-][0-9.-]*Z?)?",  # date and time
    re.I | re.A,
)
CHECKSUM_NAME = re.compile(r"(?:sha-?[0-9]+|md5|checksum|integrity|digest)[\"']?\s?[:=]\s?[\"']?$", re.I | re.A)
# A private key between its marks; one without an end mark is followed from string to string.
KEY_BLOCK = re.compile(r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----((?:[^-]++|-(?!----))++)-----END")
MIN_EXTRA_SHARE = 0.8  # extra compressed bytes of a reported string, as a share of a random one's
# From the smallest on; a string is compared with random ones of the first that has all its characters.
ALPHABETS = tuple(
    (frozenset(a), a)
    for a in (
        string.digits, string.digits + "ABCDEF", string.digits + "abcdef", string.ascii_uppercase, string.ascii_lowercase,
        string.ascii_uppercase + "234567", string.ascii_lowercase + "234567", string.digits + string.ascii_uppercase,
        string.digits + string.ascii_lowercase, string.ascii_letters, string.ascii_letters + string.digits,
        string.ascii_letters + string.digits + "+/_.=-",
    )
)
# Letter pairs of words in European languages and in source code: the most common ones, and others.
COMMON_PAIRS = frozenset(
    "th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi ri ro ic ne ea "
    "ra ce li ch ll be ma si om ur ca el ta la ns di fo ho pe ec pr no ct us ac ot il tr ly nc et ut ss so rs un lo wa ge ie "
    "wh ee wi em ad ol rt po we".split()
)
OTHER_PAIRS = frozenset(
    "na ul ni ts mo ow pa im mi ai sh ir su id os iv ia am fi ci vi pl ig tu ev ld ry mp fe bl ab gh ty op wo sa ay ex "
    "ke fr oo av ag if ap gr od bo sp rd do uc bu ei ov by rm ep tt oc fa ef cu rn sc gi da yo cr cl du ga qu ue ff ba "
    "ey ls va um pp ua up lu go ht ru ug ds lt pi rc rr eg au ck ew mu br bi pt ak pu ui rg ib tl ny ki rk ys ob mm fu "
    "ph og ms ye ud mb ip ub oi rl gu dr hr cc tw ft wn nu af hu nn eo vo rv nf xp gn sm fl iz ok nl my gl aw ju oa eq "
    "sy sl ps jo lf nv je nk kn gs dy hy ze ks xt bs ik dd pg ja rp pd wr yp wt".split()
)

# Identifiers as they are common in source code and configuration.
IDENTIFIERS = (
    "access_token refresh_token client_id client_secret api_key authorization bearer credentials username "
    "password passphrase private_key public_key certificate signature configuration environment variable "
    "default example placeholder changeme your_token_here undefined function return import export const "
    "public static final string integer boolean request response session header content_type application "
    "json database connection host port localhost server service endpoint repository directory filename "
    "extension version build release production development staging test value values option options "
    "parameter parameters argument arguments object array length index count total number "
    "http:// https:// www. .com .org .net .html .json .yaml .properties /usr/local/bin /etc/ /home/ /var/log/ "
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789"
)


def _size(data: bytes, compressor: zstandard.ZstdCompressor) -> int:
    return len(compressor.compress(data))


def extra_bytes(text: str, start: int, end: int) -> int:
    """Compressed bytes that text[start:end] adds to its surroundings and the identifiers."""
    before, after = text[max(0, start - AROUND) : start], text[end : end + AROUND]
    primer = " ".join((IDENTIFIERS, before, after)).encode("utf-8", "replace")
    dictionary = zstandard.ZstdCompressionDict(primer, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(level=19, dict_data=dictionary, write_content_size=False)
    return _size(text[start:end].encode("utf-8", "replace"), compressor) - _size(b"", compressor)


@lru_cache(maxsize=4096)
def _random_cost(alphabet: str, length: int) -> int:
    """Extra bytes of a random string, the same one on every call."""
    return extra_bytes("".join(random.Random(length).choices(alphabet, k=length)), 0, length)


def _word_odds(value: str) -> float:
    """How much likelier the letter pairs are in words than in random letters; above 0 for words."""
    odds = 0.0  # logarithms of how much likelier each kind of pair is in words
    for a, b in zip(value, value[1:]):
        if a.isalpha() and b.isalpha():
            pair = (a + b).lower()
            if a.islower() and b.isupper():
                odds -= 0.7
            elif pair in COMMON_PAIRS:
                odds += 1.4
            elif pair not in OTHER_PAIRS:
                odds -= 2.5
    return odds


def _is_name(part: str) -> bool:
    """Whether a part of a path or name is a word, a number or an abbreviation, with one rare letter pair at most."""
    if len(part) < 4 or part.isdigit() or part.lower() in IDENTIFIERS:
        return True
    return not MIXED.search(part) and _word_odds(part) > -3


def _is_random(text: str, start: int, end: int) -> bool:
    value = text[start:end]
    if PUBLIC.fullmatch(value) or CHECKSUM_NAME.search(text[max(0, start - 16) : start]):
        return False
    parts = JOINTS.split(value)
    if (len(parts) > 1 and all(map(_is_name, parts))) or (not MIXED.search(value) and _word_odds(value) > 0):
        return False
    characters = set(value)
    alphabet = next(a for known, a in ALPHABETS if characters <= known)
    return extra_bytes(text, start, end) >= MIN_EXTRA_SHARE * _random_cost(alphabet, len(value))


def _random_between(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """Random strings in text[start:end], which lies between two context words or an end of the text."""
    strings = [m.span() for m in STRING.finditer(text, start, end)]
    measured: dict[tuple[int, int], bool] = {}

    def follows(a: int, b: int) -> bool:
        """Whether only line ends and marks part a string from a reported one."""
        return b - a <= REACH and not any(map(str.isalnum, text[a:b]))

    last = -inf
    for a, b in strings:
        if (start and a - start <= REACH) or (last >= 0 and follows(last, a)):
            measured[a, b] = _is_random(text, a, b)
            last = b if measured[a, b] else last
    last = inf
    for a, b in reversed(strings):
        if (a, b) not in measured and ((end < len(text) and end - b <= REACH) or (last < inf and follows(b, last))):
            measured[a, b] = _is_random(text, a, b)
        last = a if measured.get((a, b)) else last
    return sorted(span for span, found in measured.items() if found)


def _novel(text: str) -> list[tuple[int, int]]:
    words = [m.span() for m in CONTEXT.finditer(text)]
    if not words:
        return []
    starts, ends = [0, *(b for _, b in words)], [*(a for a, _ in words), len(text)]
    found = [span for a, b in zip(starts, ends) if b - a >= MIN_LENGTH for span in _random_between(text, a, b)]
    for block in KEY_BLOCK.finditer(text):
        start, end = block.end(1) - len(block.group(1).lstrip()), block.start(1) + len(block.group(1).rstrip())
        rest = [s for s in found if s[1] <= start or s[0] >= end]
        if len(rest) < len(found):
            found = sorted([*rest, (start, end)])
    return found


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret, by start and then kind; positions count characters.

    Null and empty texts have none. Spans of different kinds may overlap. A measured string is
    left out where a pattern has found all of it.
    """
    if not text:
        return []
    lowered = text.lower()
    spans = []
    if any(w in lowered for w in ASSIGN_WORDS):
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m.group(2)) >= 12]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    known = sorted((a, b) for _, a, b in spans)
    furthest = [0, *accumulate((b for _, b in known), max)]
    for start, end in _novel(text):
        if furthest[bisect_right(known, (start, inf))] < end:
            spans.append(("novel", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def remove_secrets(text: str | None) -> str | None:
    """The text with each secret, or run of overlapping ones, replaced by a fixed mark."""
    spans = find_secrets(text)
    if not spans:
        return text
    out, at = [], 0
    for _, start, end in spans:
        if start >= at:
            out += [text[at:start], REPLACEMENT]
        at = max(at, end)
    return "".join(out) + text[at:]


def secret_spans(text: Column) -> Column:
    """Array of the kind, start and end of each secret in a text column."""
    return F.udf(find_secrets, SPANS, useArrow=True)(text)


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of each pattern's secrets, a digest of those spans, and all spans."""
    found = docs.select("doc_id", secret_spans(F.col("text")).alias("found"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
        return F.concat_ws(",", parts)

    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("found", lambda s: s["kind"] != "novel")), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def without_secrets(docs: DataFrame, text: str = "text", length: str = "n_chars") -> DataFrame:
    """The documents with their secrets replaced; a length column, if there is one, is updated.

    No document is dropped. Null and empty texts stay as they are.
    """
    removed = F.udf(remove_secrets, "string", useArrow=True)(F.col(text))
    out = docs.withColumn(text, removed)
    if length in docs.columns:
        changed = F.length(text).cast(docs.schema[length].dataType)
        out = out.withColumn(length, F.when(F.col(text).isNull(), F.col(length)).otherwise(changed))
    return out
