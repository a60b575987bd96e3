"""Regex detection of fixed-format PII, and context cue words for free-form PII."""

import re
import string
from collections.abc import Iterator

Span = tuple[str, int, int]

# English, German, French and Spanish cue words that often appear near PII.
CUE_WORDS = {
    "title": "dr frau herr madame miss mme monsieur mr mrs ms mx prof señor señora sir sr sra",
    "greeting": "attn bonjour dear estimada estimado hallo hello hi hola liebe lieber",
    "closing": "cordialement grüße regards saludos signed sincerely",
    "naming": "applicant author contact customer name named nom nombre patient surname",
    "given_name": """ahmed alice ana anna carlos daniel david elizabeth emma fatima hans james jane
        jean jennifer john josé juan julia laura li linda lucas maria marie mary michael mohammed
        olga patricia paul peter pierre priya robert sarah sophie susan thomas wei william yuki""",
    "street": "ave avenue blvd boulevard drive lane rd road straße street weg",
    "street_prefix": "avenida calle rue",
    "residence": "address adresse dirección lives resides wohnt",
    "document": "account ausweis dni iban passeport passport ssn",
    "birth": "birth birthday born dob geboren nacida nacido née",
    "month": """january february march april may june july august september october november
        december""",
    "number": "nr num number numéro",
    "link": "am at es est is ist on",
    "particle": "al bin da de del della den der des di dos du el la las le les los ten ter van von",
    "function": """a about again all also and are as be been but by can could did do for from had
        has have he her here him his how i if in it its me my no not of or our said says she so that
        the their them there they this to us was we were what when which who with would you your
        aber auch auf das dem die ein eine er für hat ich im mein mit nicht sich sie und war wir zu
        au avec ce dans elle et il je mon ne nous par pas pour que qui sur un une vous con en lo mi
        para pero por se su una y""",
}
# Equivalent cue words in Arabic, Hebrew and Hindi, which use caseless scripts.
CASELESS_CUE_WORDS = {
    "title": "السيد السيدة الدكتور الدكتورة מר גברת דוקטור श्री श्रीमती डॉ",
    "greeting": "عزيزي عزيزتي مرحبا שלום प्रिय नमस्ते",
    "naming": "اسمي اسمه اسمها الاسم שמי שמו नाम",
    "given_name": "أحمد فاطمة محمد مريم אברהם יוסף משה רחל प्रिया राहुल सीता",
    "function": """أن إلى على عن في مع من هذا هو هي את הוא היא לא על עם של
        और का की के को ने में से है""",
}

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind avoids retrying the match at every digit of a long number.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_OCTET = re.compile("0*(?:1?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])")
_NOT_DIGITS = re.compile("[^0-9]+")


def find_pattern_spans(text: str) -> list[Span]:
    """Return email, IP address, card and phone number spans, in that order. Runs in linear time.

    For each kind, finds the leftmost non-overlapping matches and drops those that fail validation.
    """
    detectors = [
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ]
    numeric_spans = (
        (kind, *match.span())
        for kind, pattern, is_valid in detectors
        for match in pattern.finditer(text)
        if is_valid(match[0])
    )
    return [*_emails(text), *numeric_spans]


def _emails(text: str) -> Iterator[Span]:
    """Yield email spans, matching the domain first and extending left to avoid rescanning long words."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_LOCAL_PART))
        if start < domain.start():
            yield "email", start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start() + 1


def _is_ip(match: str) -> bool:
    return all(_OCTET.fullmatch(octet) for octet in match.split("."))


def _is_card(match: str) -> bool:
    digits = _NOT_DIGITS.sub("", match)
    luhn_terms = (
        int(digit) << position % 2 for position, digit in enumerate(reversed(digits))
    )
    return (
        13 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in luhn_terms) % 10 == 0
    )


def _is_phone(match: str) -> bool:
    return 9 <= len(_NOT_DIGITS.sub("", match)) <= 15
