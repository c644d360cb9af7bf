"""Regex patterns and validators for PII in standard formats."""

import re

from tenderlake.llm.spans import Pattern

_IBAN_RE = re.compile("[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")


def extract_digits(text: str) -> str:
    """Remove all characters except the ASCII digits 0-9."""
    return re.sub("[^0-9]+", "", text)


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    values = [
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    ]
    return sum(value // 10 + value % 10 for value in values) % 10 == 0


def is_card_number(text: str) -> bool:
    """Return whether the text has 13 to 19 digits with a valid Luhn checksum."""
    digits = extract_digits(text)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def is_ip_address(text: str) -> bool:
    """Return whether the text is an IPv4 address: four dot-separated numbers up to 255."""
    octets = [re.fullmatch("0*([0-9]{1,3})", part) for part in text.split(".")]
    return len(octets) == 4 and all(octet and int(octet[1]) <= 255 for octet in octets)


def iban_remainder(iban: str) -> int:
    """Return the mod-97 remainder of an IBAN without spaces, which is 1 if it is valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def is_iban(text: str) -> bool:
    """Return whether the text is an IBAN with valid check digits."""
    iban = text.replace(" ", "")
    return bool(_IBAN_RE.fullmatch(iban)) and iban_remainder(iban) == 1


# The email and IP patterns also match a bare prefix, which the validator rejects. This consumes a
# long run of letters or digits in one pass instead of retrying a failed match at each character.
PATTERNS = (
    Pattern(
        "email",
        "@",
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?").finditer,
        lambda match: match[1] is not None,
    ),
    Pattern(
        "ip",
        r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
        re.compile(r"[0-9]+((?:\.[0-9]+){3})?").finditer,
        lambda match: match[1] is not None and is_ip_address(match[0]),
    ),
    Pattern(
        "card",
        "[0-9](?:[ -]?[0-9]){12}",
        re.compile("[0-9]+(?:[ -][0-9]+)*").finditer,
        lambda match: is_card_number(match[0]),
    ),
    Pattern(
        "phone",
        r"\+[0-9]",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]").finditer,
        lambda match: 9 <= len(extract_digits(match[0])) <= 15,
    ),
)
PATTERN_KINDS = tuple(pattern.kind for pattern in PATTERNS)
