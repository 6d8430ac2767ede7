"""Personal data in free text.

Regular expressions propose spans, checksums and range checks confirm them, and words just
before a span raise its score. Numbers without a checksum of their own are reported only
when such a word stands near them.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "national_id")

#: Countries by the length of their account numbers (IBAN), blanks left out.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _iban_pattern() -> re.Pattern[str]:
    """Account numbers in groups of four: as long as their country has them, or of any length for other countries."""
    forms = []
    for length, countries in IBAN_COUNTRIES.items():
        groups, rest = divmod(length - 4, 4)
        last = f" ?[A-Z0-9]{{{rest}}}" if rest else ""
        forms.append(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{groups}}}{last}")
    known = "|".join(IBAN_COUNTRIES.values()).replace(" ", "|")
    forms.append(f"(?!{known})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?")
    return re.compile(f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(forms)})(?![A-Za-z0-9])")


#: Possessive quantifiers and the checks for a digit before keep the search linear in the
#: text's length, also in very long runs of letters or digits.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = _iban_pattern()
_NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

#: Words that announce a kind of data, looked for in the characters before a span.
CONTEXT = {
    "email": re.compile(r"\b(e-?mail|contact|write|courriel|correo)\b", re.I),
    "ip": re.compile(r"\b(ip|address|host|server|login)\b", re.I),
    "card": re.compile(r"\b(card|visa|credit|debit|karte|carte|tarjeta)\b", re.I),
    "phone": re.compile(r"\b(phone|tel|call|mobile|fax|telefon|téléphone|teléfono)\b", re.I),
    "iban": re.compile(r"\b(iban|account|bank|konto|compte|cuenta)\b", re.I),
    "national_id": re.compile(r"\b(ssn|social security|national id)\b", re.I),
}
CONTEXT_CHARS = 48

#: Score of a confirmed span without context, what a context word adds, and the least score
#: reported. A checksum is worth more than a form alone.
SCORES = {"email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.8, "national_id": 0.3}
CONTEXT_SCORE = 0.2
LEAST_SCORE = 0.5


def luhn(digits: str) -> bool:
    """Whether the digits pass the Luhn check used on payment cards."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mod97(iban: str) -> bool:
    """Whether an account number in capitals, without blanks, passes the mod-97 check."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _confirmed(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in found.split("."))
    if kind == "card":
        digits = _digits(found)
        return 13 <= len(digits) <= 19 and luhn(digits)
    if kind == "phone":
        return 9 <= len(_digits(found)) <= 15
    if kind == "iban":
        return mod97(found.replace(" ", ""))
    return True


def _proposals(text: str):
    if "@" in text:
        yield from (("email", *m.span()) for m in _EMAIL.finditer(text) if m[1])
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("iban", _IBAN), ("national_id", _NATIONAL_ID)):
        yield from ((kind, *m.span()) for m in pattern.finditer(text))
    if "+" in text:
        yield from (("phone", *m.span()) for m in _PHONE.finditer(text))


def personal_spans(text: str) -> list[tuple[str, int, int, float]]:
    """``(kind, start, end, score)`` of every confirmed span, by kind, then start.

    Spans of one kind never overlap; those of different kinds may.
    """
    spans = []
    for kind, start, end in _proposals(text):
        if _confirmed(kind, text[start:end]):
            near = CONTEXT[kind].search(text, max(0, start - CONTEXT_CHARS), start)
            score = round(SCORES[kind] + CONTEXT_SCORE * bool(near), 2)
            if score >= LEAST_SCORE:
                spans.append((kind, start, end, score))
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def find_personal_data(text: Column) -> Column:
    """Spans of every whole text as ``array<struct<kind, start, end, score>>``.

    Positions count code points, ``end`` exclusive. A null or empty text has none.
    """

    @F.pandas_udf("array<struct<kind: string, start: bigint, end: bigint, score: double>>")
    def find(texts: pd.Series) -> pd.Series:
        names = ("kind", "start", "end", "score")
        return pd.Series([[dict(zip(names, s)) for s in personal_spans(t)] if t else [] for t in texts])

    return find(text)
