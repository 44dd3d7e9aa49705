"""PII kind definitions: candidate regexes and the rules used by the labelers.

The regexes use possessive quantifiers and only match from the start of a character run. They find
the same matches as the naive patterns, in linear time and without deep recursion on very long runs.
"""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from facetry.llm import word_lists as words

_NEVER_MATCH = r"\A(?!)"


def any_word_pattern(choices: Iterable[str]) -> str:
    """Build a case-insensitive regex that matches any of the given words."""
    return f"(?iu:{'|'.join(map(re.escape, choices))})"


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    ``pattern`` finds candidates, but only in texts that match the ``needs`` prefilter. ``layout``,
    ``known`` and ``impersonal`` are the format, gazetteer and stop list regexes applied to a
    candidate, ``is_valid`` is its validator (such as a checksum), and ``cues`` are keywords that
    tend to precede it. For a *base* kind, validation alone decides whether a candidate is PII.
    """

    name: str
    pattern: str
    cues: str
    needs: str = "[0-9]"
    layout: str = _NEVER_MATCH
    known: str = _NEVER_MATCH
    impersonal: str = _NEVER_MATCH
    is_valid: Callable[[Column], Column] | None = None
    is_base: bool = False


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    def compute_luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(
        F.split(F.reverse(_extract_digits(value)), ""), compute_luhn_term
    )
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    return F.when(
        F.length(_extract_digits(value)).between(16, 19), passes_luhn
    ).otherwise(False)


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), r"\A(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_mod97) == 1


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_SECRET_CHAR = "[A-Za-z0-9_+-]"
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_GIVEN_NAME = any_word_pattern(words.GIVEN_NAMES)
_TITLES = "mr mrs ms dr prof herr frau mme sr sra"

PII_KINDS = (
    PiiKind(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues="mail email contact write courriel correo",
        needs="@",
        layout=r"\A[A-Za-z0-9][^@]{0,63}@.*\.[A-Za-z]{2,}\z",
        known=rf"\.{any_word_pattern(words.MAIL_DOMAINS)}\z",
        impersonal=r"\A(?i:no-?reply|postmaster|webmaster)@",
        is_base=True,
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        cues="ip host client address from",
        layout=r"\A[1-9][0-9]{0,2}(?:\.(?:0|[1-9][0-9]{0,2})){3}\z",
        impersonal=r"\A(?:0|127|255)\.",
        is_valid=lambda value: value.rlike(rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"),
        is_base=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        cues="card visa mastercard karte carte tarjeta",
        layout=r"\A[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}\z",
        known=rf"\A(?=.{{16}}){any_word_pattern(words.CARD_PREFIXES)}",
        is_valid=_is_card_number,
        is_base=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        cues="phone tel call mobile fax telefon téléphone teléfono",
        layout=r"\A\+[0-9]{1,3}(?:[ .-]\(?[0-9]{1,8}\)?){1,5}\z",
        known=rf"\A\+{any_word_pattern(words.CALLING_CODES)}",
        is_valid=lambda value: F.length(_extract_digits(value)).between(8, 15),
        is_base=True,
    ),
    PiiKind(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+][ .(-]{0,2})"
        r"(?:\([0-9]{2,5}\) ?|[0-9]{3,5}[ .-])[0-9]{3,4}[ .-][0-9]{4}(?![ .-]?[0-9])",
        cues="phone tel call mobile fax telefon téléphone teléfono",
        layout=r"\A(?:\([0-9]{3}\) |[0-9]{3}-)[0-9]{3}-[0-9]{4}\z",
    ),
    PiiKind(
        "national_id",
        r"[0-9](?<![0-9-][0-9])[0-9]{2}[ -][0-9]{2}[ -][0-9]{4}(?!-?[0-9])",
        cues="ssn social security taxpayer",
        layout=r"\A[0-9]{3}-[0-9]{2}-",
        impersonal=r"\A(?:000|666)|[ -]00[ -]|0000\z",
    ),
    PiiKind(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?",
        cues="iban account konto compte cuenta",
        known=rf"\A{any_word_pattern(words.IBAN_COUNTRIES)}",
        is_valid=_is_iban,
    ),
    PiiKind(
        "secret",
        rf"(?<!{_SECRET_CHAR})(?={_SECRET_CHAR}{{20}})[A-Za-z_+-]*+[0-9]{_SECRET_CHAR}*+(?!@)",
        cues="token key secret password passwd bearer authorization",
        known=rf"\A{any_word_pattern(words.KEY_PREFIXES)}",
        impersonal=r"\A[0-9+-]*+\z|(?i:example|xxxxxx)",
    ),
    PiiKind(
        "address",
        rf"[0-9](?<![0-9]{{2}})[0-9]{{0,4}}(?: {_CAPITALISED}){{2,4}}",
        cues="address lives living resides deliver adresse dirección",
        known=rf" {any_word_pattern(words.STREET_TYPES)}\b",
    ),
    PiiKind(
        "name",
        rf"(?=\p{{Lu}}\p{{Ll}})(?:(?={_CAPITALISED} \p{{Lu}})"
        rf"(?!{any_word_pattern(words.SENTENCE_OPENERS + _TITLES.split())} )"
        rf"(?!(?!{_GIVEN_NAME} ){_CAPITALISED} {_GIVEN_NAME} )"
        rf"|(?<=\b(?:Mr|Mrs|Ms|Dr|Prof)\.? )){_CAPITALISED}(?: {_CAPITALISED}){{0,2}}",
        cues=f"{_TITLES} name named dear signed regards sincerely patient",
        needs=r"\p{Lu}",
        known=rf"\A{_GIVEN_NAME} ",
        impersonal=rf"\b{any_word_pattern(words.NON_PERSON_WORDS)}\b",
    ),
)

# Keywords indicating that the following number or code is a non-personal identifier.
COUNTER_CUES = (
    "version release isbn order invoice serial commit checksum sha1 sha256 md5 section"
)
