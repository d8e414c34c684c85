"""Personal data in texts, found by anchors.

An Aho-Corasick automaton walks each text once and stops at anchors: at-signs, plus signs, digits,
URL schemes and the words that introduce an account number or end a street address. At each anchor a
small parser for that kind widens the find to its boundaries and checks it. Kinds do not disturb each
other; finds of one kind never overlap.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from wayfarer.llm.words import read_corpus_table

#: All kinds, in the order in which a text's finds are listed.
KINDS = ("email", "ip", "card", "phone", "account", "address", "url")

#: Words that introduce an account or identity number.
ACCOUNT_CUES = ("account", "acct", "iban", "passport", "ssn")
#: Words that end a street address such as "12 Long Hill Road".
STREET_CUES = ("Street", "Avenue", "Road", "Lane", "Boulevard", "Drive")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_ACCOUNT = re.compile(r"(?:\x20?(?:number|no\.?|id))?\x20?[:#=]?\x20?((?:[A-Z]{2})?[0-9](?:[\x20-]?[0-9A-Z])*)")
_STREET_START = re.compile(r"[0-9]{1,5}[a-z]?\x20(?:[A-Z][a-z]+\x20){1,3}$")
_USER_AT_HOST = re.compile(r"[^\s/@]+@[^\s/@]+")
_NOT_DIGITS = re.compile(r"[^0-9]+")

Find = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _email(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    start = at
    while start > free and text[start - 1] in _LOCAL:
        start -= 1
    domain = _DOMAIN.match(text, at + 1)
    return (start, domain.end(), True) if domain and start < at else None


def _ip(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    found = _IP.match(text, at)
    return found and (at, found.end(), all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in found[0].split(".")))


def _card(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    found = _CARD.match(text, at)
    if not found:
        return None
    digits = _NOT_DIGITS.sub("", found[0])
    return at, found.end(), 16 <= len(digits) <= 19 and _luhn(digits)


def _phone(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    found = _PHONE.match(text, at)
    return found and (at, found.end(), 8 <= len(_NOT_DIGITS.sub("", found[0])) <= 15)


def _account(text: str, after: int, free: int) -> tuple[int, int, bool] | None:
    found = _ACCOUNT.match(text, after)
    return found and (found.start(1), found.end(1), len(_NOT_DIGITS.sub("", found[1])) >= 6)


def _address(text: str, cue: int, free: int) -> tuple[int, int, bool] | None:
    found = _STREET_START.search(text, max(free, cue - 80), cue)
    end = next(cue + len(c) for c in STREET_CUES if text.startswith(c, cue))
    return found and (found.start(), end, not text[end : end + 1].isalpha())


def _url(text: str, after: int, free: int) -> tuple[int, int, bool] | None:
    found = _USER_AT_HOST.match(text, after)
    return found and (after, found.end(), True)


_PARSERS = {"email": _email, "ip": _ip, "card": _card, "phone": _phone, "account": _account, "address": _address, "url": _url}


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    """Finds every anchor; its value has the kinds to try and how far back from its last character to begin."""
    found = ahocorasick.Automaton()
    found.add_word("@", (("email",), 0))
    found.add_word("+", (("phone",), 0))
    for digit in "0123456789":
        found.add_word(digit, (("ip", "card"), 0))
    for cue in ACCOUNT_CUES:
        for form in (cue, cue.capitalize(), cue.upper()):
            found.add_word(form, (("account",), -1))
    for cue in STREET_CUES:
        found.add_word(f" {cue}", (("address",), len(cue) - 1))
    found.add_word("://", (("url",), -1))
    found.make_automaton()
    return found


def find_personal_data(text: str | None) -> list[Find]:
    """All finds of a text as (kind, start, end), by kind and start; ends are exclusive. None has no finds.

    A candidate that fails its kind's check is dropped, and the search for this kind goes on after it.
    """
    free = dict.fromkeys(KINDS, 0)
    finds: list[Find] = []
    for last, (kinds, back) in _anchors().iter(text) if text else ():
        for kind in kinds:
            at = last - back
            if at < free[kind]:
                continue
            found = _PARSERS[kind](text, at, free[kind])
            if found and found[0] >= free[kind]:
                start, end, good = found
                free[kind] = end
                if good:
                    finds.append((kind, start, end))
            elif kind in ("ip", "card"):
                free[kind] = _digits_end(text, at)  # no match begins in the rest of this number either
    return sorted(finds, key=lambda f: (KINDS.index(f[0]), f[1]))


def _digits_end(text: str, at: int) -> int:
    while at < len(text) and text[at] in "0123456789":
        at += 1
    return at


def masked(text: str | None) -> str | None:
    """The text with every find replaced by its kind in brackets; overlapping finds become one."""
    parts: list[str] = []
    done = 0
    for kind, start, end in sorted(find_personal_data(text), key=lambda f: (f[1], -f[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]]) if parts else text


@F.arrow_udf(ArrayType(StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType())))
def _find(texts: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    return pa.array([[dict(zip(("kind", "start", "end"), f)) for f in find_personal_data(t.as_py())] for t in texts], kind)


@F.arrow_udf(StringType())
def _mask(texts: pa.Array) -> pa.Array:
    return pa.array([masked(t.as_py()) for t in texts], pa.string())


def personal_data(text: Column) -> Column:
    """An array with the kind, start and end (code points, exclusive) of every find; empty for a null text."""
    return _find(text)


def mask_personal_data(text: Column) -> Column:
    """The text with every find replaced by its kind in brackets; null stays null."""
    return _mask(text)


def _listed(finds: Column) -> Column:
    return F.array_join(F.transform(finds, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: finds of each basic kind, a digest of these finds, and the spans of all finds."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", personal_data(F.col("text")).alias("finds"))
    basic = KINDS[:4]
    count = lambda kind: F.size(F.filter("finds", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return docs.select(
        "doc_id",
        *[count(kind) for kind in basic],
        F.sha2(_listed(F.filter("finds", lambda f: f["kind"].isin(*basic))), 256).alias("base_sha256"),
        _listed(F.col("finds")).alias("spans"),
    )
