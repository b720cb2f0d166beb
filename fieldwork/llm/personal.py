"""Find personal data by anchors: one automaton pass, then a parser around each hit.

An Aho-Corasick automaton looks for at-signs, plus signs, digits, URL schemes and words that
announce an account number. Each hit starts a small parser that reads outwards from it to the
boundary of the value and checks it.
"""

from __future__ import annotations

import re
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.llm.storage import in_small_batches

#: In the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone", "url", "account")

SCHEMES = ("http://", "https://", "ftp://", "ssh://", "HTTP://", "HTTPS://")
#: Words before an account or identity number.
CUES = ("IBAN", "iban", "account", "Account", "passport", "Passport", "SSN", "ssn", "Konto", "konto", "cuenta", "compte")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+")
_URL = re.compile(r"[^\s<>\"'|]+")
_ACCOUNT = re.compile(r"(?:\s?(?:number|no\.?|nr\.?|#))?[\s:=#]{1,3}([A-Z]{0,2}[0-9][0-9A-Z]*(?:[ -][0-9A-Z]{2,})*)")

SPANS = "array<struct<kind: string, start: int, end: int, value: string>>"


@cache
def _anchors():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for word in ("@", "+", *"0123456789", *SCHEMES, *CUES):
        automaton.add_word(word, word)
    automaton.make_automaton()
    return automaton


def _luhn(digits: str) -> bool:
    own, doubled = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, own)) + sum(sum(divmod(2 * int(d), 10)) for d in doubled)) % 10 == 0


def personal_spans(text: str) -> list[tuple[str, int, int, str]]:
    """Spans of one text as (kind, start, end, value), in code points, by start and then kind.

    Spans of a kind never overlap. A candidate that fails its check (a part of an address over
    255, a card number without a valid check digit, a phone number of under 10 or over 15 digits)
    is dropped and not tried again from a later start.
    """
    found: list[tuple[str, int, int]] = []
    done = dict.fromkeys((*KINDS, "dotted"), 0)
    for last, anchor in _anchors().iter(text):
        at = last - len(anchor) + 1
        if anchor == "@":
            start = at
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                found.append(("email", start, m.end()))
                done["email"] = m.end()
        elif anchor == "+":
            if m := _PHONE.match(text, at):
                end = m.end()
                while not text[end - 1].isdigit():
                    end -= 1
                if end - at >= 4:
                    done["phone"] = end
                    if 10 <= sum(c.isdigit() for c in text[at:end]) <= 15:
                        found.append(("phone", at, end))
        elif len(anchor) == 1:
            if at >= done["dotted"]:
                m = _DOTTED.match(text, at)
                done["dotted"] = m.end()
                parts = m[0].split(".")
                for k in range(0, len(parts) - 3, 4):
                    if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in parts[k : k + 4]):
                        start = at + sum(map(len, parts[:k])) + k
                        found.append(("ip", start, start + sum(map(len, parts[k : k + 4])) + 3))
            if at >= done["card"]:
                m = _DIGITS.match(text, at)
                done["card"] = m.end()
                digits = m[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and _luhn(digits):
                    found.append(("card", at, m.end()))
        elif anchor in SCHEMES:
            if at >= done["url"] and (m := _URL.match(text, last + 1)):
                end = last + 1 + len(m[0].rstrip(".,;:!?)]"))
                if end > last + 1:
                    found.append(("url", at, end))
                    done["url"] = m.end()
        elif at >= done["account"] and (m := _ACCOUNT.match(text, last + 1)) and sum(c.isdigit() for c in m[1]) >= 6:
            found.append(("account", *m.span(1)))
            done["account"] = m.end()
    found.sort(key=lambda s: (s[1], KINDS.index(s[0])))
    return [(kind, a, b, text[a:b]) for kind, a, b in found]


def with_personal_data(docs: DataFrame, text: str = "text", into: str = "personal") -> DataFrame:
    """Add ``into``, an array of the kind, start, end and value of all personal data in a text.

    The rest of each row stays as it is. Null and empty texts get an empty array.
    """

    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end", "value"), s, strict=True)) for s in personal_spans(t or "")] for t in texts])

    return in_small_batches(docs).withColumn(into, find(F.col(text)))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def spans_of(spans: str, kind: str) -> Column:
    """The number of spans of one kind in the column ``spans``."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
