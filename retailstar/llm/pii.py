"""Personal data in texts, found by expanding anchors.

One Aho-Corasick pass over the text finds the places where personal data can be:
at-signs, plus signs, digits, address schemes and words that announce an
identifier.  From each anchor a small deterministic parser expands to the left and
right and validates what it finds, so the cost is linear in the text, however long
its words are.

Kinds, in the order of the output:

* ``email``, ``ip``, ``card`` (16 to 19 digits, Luhn), ``phone`` (``+`` and 8 to 15
  digits): the leftmost non-overlapping matches of each kind; a match that fails its
  check is dropped and the search goes on behind it;
* ``account``: an identifier behind a word such as ``IBAN``, ``account`` or ``token``,
  with at least six digits (an IBAN must pass its check digits);
* ``login``: a web address that carries a user name.

A null or empty text has no spans.  Repeated rows each get their own result.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "account", "login")
#: Words that announce an identifier; they count in lower, upper and title case.
CUES = ("account", "acct", "iban", "konto", "compte", "cuenta", "passport", "ssn", "token", "password", "secret")
#: Cues whose values are not numbers.
SECRETS = ("token", "password", "secret")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_SCHEME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789.+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_DIGITS = re.compile(r"[0-9]++")
_IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CUED = re.compile(r"(?: ?(?:no|number|nr)\b)?[.:#=]?(?: [=:])? ?[\"']?([A-Za-z0-9][A-Za-z0-9-]*+)", re.I)
#: A value behind a colon or equals sign, up to the closing quote or the next space.
_ASSIGNED = re.compile(r"[\"']? ?(?:[:=]|=>) ?(?:\"([^\"\n]++)\"|'([^'\n]++)'|([^\s\"']++))")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
_USER = re.compile(r"[^\s/?#@]++@[^\s/?#@]++")


@functools.lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word in ("@", "+", "://", *"0123456789"):
        found.add_word(word, (word if not word.isdigit() else "0", len(word)))
    for cue in CUES:
        for word in (cue, cue.upper(), cue.title()):
            found.add_word(word, ("cue", len(word)))
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    total = 0
    for at, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + at % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _byte_sized(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or "0") <= 255


def _iban(value: str) -> bool:
    value = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def _secret(value: str) -> bool:
    """Whether a value looks like a password or key: letters with digits, or three kinds of characters."""
    upper, lower, digit = (any(test(c) for c in value) for test in (str.isupper, str.islower, str.isdigit))
    return len(value) >= 6 and ((upper or lower) and digit or upper and lower and not value.isalnum())


def _account(text: str, cue: str, at: int) -> tuple[int, int, bool]:
    """The identifier behind a cue word that ends at ``at``, and whether it is valid."""
    if cue.lower() in SECRETS and (given := _ASSIGNED.match(text, at)):
        start, end = given.span(given.lastindex)
        if given.lastindex == 3:
            end = start + len(given[3].rstrip(".,;)"))
        if _secret(text[start:end]):
            return start, end, True
    found = _CUED.match(text, at)
    if not found:
        return at, at, False
    start, end = found.span(1)
    if iban := _IBAN.match(text, start):
        for stop in range(iban.end(), start + 14, -1):
            if text[stop - 1] != " " and _iban(text[start:stop]):
                return start, stop, True
    return start, end, sum(c in "0123456789" for c in found[1]) >= 6


def find_spans(text: str) -> list[list[tuple[int, int]]]:
    """For each of ``KINDS`` its (start, end) spans in code points, end exclusive."""
    emails, ips, cards, phones, accounts, logins = found = [[] for _ in KINDS]
    email_to = ip_to = card_to = phone_to = account_to = 0
    for last, (anchor, length) in _anchors().iter(text):
        if anchor == "0":
            if last >= card_to:
                card = _CARD.match(text, last)
                card_to = card.end() if card else last + 1
                if card:
                    digits = card[0].replace(" ", "").replace("-", "")
                    if 16 <= len(digits) <= 19 and _luhn(digits):
                        cards.append(card.span())
            if last >= ip_to:
                ip = _IP.match(text, last)
                ip_to = (ip or _DIGITS.match(text, last)).end()
                if ip and all(map(_byte_sized, ip[0].split("."))):
                    ips.append(ip.span())
        elif anchor == "@":
            start = last
            while start > email_to and text[start - 1] in _LOCAL:
                start -= 1
            if start < last and (domain := _DOMAIN.match(text, last + 1)):
                email_to = domain.end()
                emails.append((start, email_to))
        elif anchor == "+":
            if last >= phone_to and (phone := _PHONE.match(text, last)):
                phone_to = phone.end()
                if 8 <= sum(c in "0123456789" for c in phone[0]) <= 15:
                    phones.append(phone.span())
        elif anchor == "://":
            start = last - length + 1
            while start and text[start - 1] in _SCHEME:
                start -= 1
            if start < last - length + 1 and (user := _USER.match(text, last + 1)):
                logins.append((start, user.end()))
        elif (start := last - length + 1) >= account_to and not (start and text[start - 1].isalnum()):
            start, account_to, valid = _account(text, text[start : last + 1], last + 1)
            if valid:
                accounts.append((start, account_to))
    return found


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, spans): for each row its spans as ``array<struct<kind, start, end>>``.

    Spans are ordered by kind as listed in ``KINDS``, then by start.  Other columns
    of ``docs`` are not read.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds, starts, ends, offsets = [], [], [], [0]
            for text in batch.column(1):
                text = text.as_py()
                for kind, spans in zip(KINDS, find_spans(text), strict=True) if text else ():
                    for start, end in spans:
                        kinds.append(kind)
                        starts.append(start)
                        ends.append(end)
                offsets.append(len(kinds))
            values = pa.StructArray.from_arrays(
                [pa.array(kinds, pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
                ["kind", "start", "end"],
            )
            spans = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
            yield pa.RecordBatch.from_arrays([batch.column(0), spans], ["id", "spans"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, spans array<struct<kind:string,start:int,end:int>>"
    return rows.mapInArrow(scan, schema).withColumnRenamed("id", id_column)
