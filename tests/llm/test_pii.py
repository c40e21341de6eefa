"""Personal data against plain regular expressions over whole texts."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from retailstar.llm.pii import KINDS, find_personal_data, find_spans
from tests.llm.odd_rows import frame, rows


def _luhn(number: str) -> bool:
    doubled = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(number))]
    return sum(doubled) % 10 == 0


def by_expressions(text: str) -> list[list[tuple[int, int]]]:
    """The definition: leftmost non-overlapping matches of each kind, failing ones dropped."""
    only = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(only(m)) <= 19 and _luhn(only(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(only(m)) <= 15),
    ]
    return [[m.span() for m in re.finditer(pattern, text) if valid(m)] for pattern, valid in kinds]


@settings(max_examples=600, deadline=None)
@given(st.text(alphabet="a@.-+ 0152%_(é", max_size=60))
def test_random_texts(text):
    assert find_spans(text)[:4] == by_expressions(text)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(["4111 1111 1111 1111", "5500-0000-0000-0004", "10.0.0.256", "1.2.3.4", ".5", "a@b.c", "@d.e", "+1 (555) 010-9999", " ", "-", "é", "7"]), max_size=9))
def test_joined_pieces(pieces):  # made-up numbers and addresses
    text = "".join(pieces)
    assert find_spans(text)[:4] == by_expressions(text)


def test_announced_identifiers_and_logins():
    # Made-up credentials and account numbers.
    text = 'IBAN DE89 3704 0044 0532 0130 00, account no: 12345678; token = "ab12cd34ef56" at ftp://bob:pw@files.example/x. An account of 1999.'
    found = dict(zip(KINDS, find_spans(text), strict=True))
    assert [text[a:b] for a, b in found["account"]] == ["DE89 3704 0044 0532 0130 00", "12345678", "ab12cd34ef56"]
    assert [text[a:b] for a, b in found["login"]] == ["ftp://bob:pw@files.example"]


def test_odd_rows(spark):
    found = find_personal_data(frame(spark)).collect()
    assert len(found) == len(rows())
    assert all(r.spans == [] for r in found if r.doc_id in (0, 1, 2))
    assert find_personal_data(frame(spark, [])).collect() == []


def test_secrets_behind_their_cues():
    # Made-up secrets.
    cases = {"password: hunter2-Correct!": "hunter2-Correct!", "Token = gxp_16C7e42F.": "gxp_16C7e42F", "secret=\"s3cr3t Value\" x": "s3cr3t Value", "password: required, token: lost": None}
    for text, value in cases.items():
        assert [text[a:b] for a, b in find_spans(text)[KINDS.index("account")]] == [value] * (value is not None)
