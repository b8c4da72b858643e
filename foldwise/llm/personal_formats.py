"""PII formats: detection patterns, validation rules and format-preserving permutations."""

from __future__ import annotations

import json
import string
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwise.llm.expressions import array_sum, let
from foldwise.llm.feistel import FeistelCipher

# Dates are permuted within this year range and within one of three classes: days 1-12 of a month, later days,
# and leap days. An unambiguously day-first date such as 25/12/1990 therefore stays unambiguous.
# The product of a class's two radices is the number of dates in that class.
FIRST_YEAR, LAST_YEAR = 1900, 2099
_DAYS = [f"{date(2001, 1, 1) + timedelta(offset):-%m-%d}" for offset in range(365)]
DATE_CLASSES = (
    {
        "days": [day for day in _DAYS if day[-2:] <= "12"],
        "first_year": FIRST_YEAR,
        "step": 1,
        "radices": [200, 144],
    },
    {
        "days": [day for day in _DAYS if day[-2:] > "12"],
        "first_year": FIRST_YEAR,
        "step": 1,
        "radices": [200, 221],
    },
    {"days": ["-02-29"], "first_year": 1904, "step": 4, "radices": [7, 7]},
)
_DATE_CLASSES_SCHEMA = "array<struct<days: array<string>, first_year: int, step: int, radices: array<int>>>"

# Letters of the same script have nearby code points, so substitutes are drawn from the same code point block.
BLOCK_SIZE = 128


def _extract_numbers(value: Column, pattern: str = "[0-9]+") -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0).cast("array<int>")


def _join_symbols(symbols: Column, separator: str = "") -> Column:
    return F.array_join(symbols.cast("array<string>"), separator)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _replace_digits(value: Column, digits: Column) -> Column:
    """Return ``value`` with its digits replaced, in order, by ``digits``."""
    return _join_symbols(
        F.zip_with(
            F.split(value, "[0-9]"),
            F.split(digits, ""),
            lambda prefix, digit: F.concat_ws("", prefix, digit),
        )
    )


def _luhn_sum(digits: Column) -> Column:
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    reversed_digits = _extract_numbers(F.reverse(digits), "[0-9]")
    return array_sum(
        F.transform(
            reversed_digits,
            lambda digit, i: F.when(i % 2 == 1, doubled[digit]).otherwise(digit),
        )
    )


def _pseudonymise_card(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a card number, preserving the first digit (the industry identifier) and Luhn validity."""
    digits = _extract_digits(value)
    industry_digit = digits.substr(1, 1)
    middle_digits = digits.substr(F.lit(2), F.length(digits) - 2)
    new_digits = let(
        F.concat(industry_digit, cipher.within(industry_digit).digits(middle_digits)),
        lambda payload: F.concat_ws(
            "", payload, F.pmod(-_luhn_sum(F.concat(payload, F.lit("0"))), 10)
        ),
    )
    return F.when(_luhn_sum(digits) % 10 == 0, _replace_digits(value, new_digits))


def _pseudonymise_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an IBAN, preserving the country code and account letters and recomputing the check digits."""
    country = value.substr(1, 2)
    account = F.substr(value, F.lit(5))

    def compute_check_digits(bban: Column) -> Column:
        symbols = F.split(
            F.concat(F.replace(bban, F.lit(" ")), country, F.lit("00")), ""
        )
        remainder = F.aggregate(
            symbols,
            F.lit(0),
            lambda acc, symbol: F.concat_ws("", acc, F.conv(symbol, 36, 10)).cast("int")
            % 97,
        )
        return F.format_string("%02d", 98 - remainder)

    permuted = _replace_digits(
        account, cipher.within(country).digits(_extract_digits(account))
    )
    pseudonym = let(
        permuted,
        lambda new_account: F.concat(
            country, compute_check_digits(new_account), new_account
        ),
    )
    return F.when(compute_check_digits(account) == value.substr(3, 2), pseudonym)


def _pseudonymise_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an SSN. Valid areas are 001-899 excluding 666, and the group and serial must be non-zero."""
    area, group, serial = (_extract_numbers(value)[i] for i in range(3))
    symbols = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    pseudonym = let(
        cipher.permute(symbols, lambda i: F.lit([898, 99, 9999])[i]),
        lambda permuted: F.format_string(
            "%03d-%02d-%04d",
            permuted[0] + 1 + (permuted[0] >= 665).cast("int"),
            permuted[1] + 1,
            permuted[2] + 1,
        ),
    )
    return F.when(
        area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0), pseudonym
    )


def _pseudonymise_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise an IPv4 address, preserving the number of digits in each octet."""

    def select_by_width(i: Column, choices: list[int]) -> Column:
        return F.lit(choices)[F.length(F.split(value, r"\.")[i]) - 1]

    lower_bounds = [0, 10, 100]
    octets = _extract_numbers(value)
    symbols = F.transform(
        octets, lambda octet, i: octet - select_by_width(i, lower_bounds)
    )
    permuted = cipher.permute(symbols, lambda i: select_by_width(i, [10, 90, 156]))
    pseudonym = _join_symbols(
        F.transform(
            permuted, lambda symbol, i: symbol + select_by_width(i, lower_bounds)
        ),
        ".",
    )
    return F.when((F.array_max(octets) <= 255) & (F.array_min(symbols) >= 0), pseudonym)


def _permute_date(date_col: Column, cipher: FeistelCipher) -> Column:
    """Permute a date within its class in ``DATE_CLASSES``, or return null if it belongs to none."""

    def permute_in_class(date_class: Column) -> Column:
        def decode_date(permuted: Column) -> Column:
            ordinal = permuted[0] * date_class.radices[1] + permuted[1]
            year = date_class.first_year + date_class.step * F.floor(
                ordinal / F.size(date_class.days)
            )
            return F.concat_ws(
                "", year, date_class.days[ordinal % F.size(date_class.days)]
            ).cast("date")

        year_idx = F.floor((F.year(date_col) - date_class.first_year) / date_class.step)
        ordinal = (
            year_idx * F.size(date_class.days)
            + F.array_position(date_class.days, month_and_day)
            - 1
        )
        symbols = F.array(
            F.floor(ordinal / date_class.radices[1]), ordinal % date_class.radices[1]
        )
        return let(
            cipher.permute(symbols, lambda i: date_class.radices[i]), decode_date
        )

    month_and_day = F.date_format(date_col, "-MM-dd")
    classes = F.from_json(F.lit(json.dumps(DATE_CLASSES)), _DATE_CLASSES_SCHEMA)
    matching_class = F.filter(
        classes, lambda date_class: F.array_contains(date_class.days, month_and_day)
    )[0]
    return F.when(
        F.year(date_col).between(FIRST_YEAR, LAST_YEAR),
        let(matching_class, permute_in_class),
    )


def _pseudonymise_date(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a date consistently across formats. Ambiguous slash-separated dates are parsed month-first."""
    first, second, third = (_extract_numbers(value)[i] for i in range(3))

    def parse_date(date_format: Column | str, *year_month_day: Column) -> Column:
        return F.struct(
            F.lit(date_format).alias("layout"),
            F.concat_ws("-", *year_month_day).try_cast("date").alias("day"),
        )

    separator = F.regexp_extract(value, "[^0-9]", 0)
    parsed_date = (
        F.when(
            value.rlike("^[0-9]{4}"),
            parse_date(
                F.format_string("yyyy%sMM%sdd", separator, separator),
                first,
                second,
                third,
            ),
        )
        .when(
            (separator == "/") & (first <= 12),
            parse_date("MM/dd/yyyy", third, first, second),
        )
        .otherwise(
            parse_date(
                F.format_string("dd%sMM%syyyy", separator, separator),
                third,
                second,
                first,
            )
        )
    )
    return let(
        parsed_date,
        lambda parsed: F.call_function(
            "date_format", _permute_date(parsed.day, cipher), parsed.layout
        ),
    )


def _pseudonymise_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise a phone number.

    North American (NANP) numbers stay valid, with or without +1. Others keep the leading digits of their country code.
    """
    digits = _extract_digits(value)

    def min_digit(i: Column) -> Column:
        return F.when(i.isin(0, 3), 2).otherwise(0)

    symbols = F.transform(
        _extract_numbers(F.right(digits, F.lit(10)), "[0-9]"),
        lambda digit, i: digit - min_digit(i),
    )
    permuted = F.transform(
        cipher.permute(symbols, lambda i: 10 - min_digit(i)),
        lambda digit, i: digit + min_digit(i),
    )
    nanp_digits = F.concat(
        F.left(digits, F.length(digits) - 10), _join_symbols(permuted)
    )

    # For an invalid +1 number, preserve the digits that can violate the NANP so that it never maps to a valid one.
    prefix = F.regexp_extract(digits, "^(1[01]|1....|..)", 1)
    international_digits = F.concat(
        prefix, cipher.within(prefix).digits(F.substr(digits, F.length(prefix) + 1))
    )
    return F.when(
        digits.rlike("^1?[2-9]..[2-9].{6}$") & ~value.rlike(r"^\+[^1]"),
        _replace_digits(value, nanp_digits),
    ).when(value.startswith("+"), _replace_digits(value, international_digits))


def _has_reversible_case(
    letter: Column,
    convert: Callable[[Column], Column],
    revert: Callable[[Column], Column],
) -> Column:
    """Check that a case conversion changes a letter and round-trips. ``let`` stops Spark collapsing the two calls."""
    return let(
        convert(letter),
        lambda converted: (converted != letter) & (revert(converted) == letter),
    )


def _substitution_alphabet(character: Column) -> Column:
    """Return the substitutes for a lowercase letter, caseless letter or digit. Other characters map to themselves."""

    def classify(char: Column) -> Column:
        is_upper = F.lower(char) != char
        is_lower = _has_reversible_case(char, F.upper, F.lower)
        return F.when(char.rlike(r"\pL") & ~is_upper, is_lower.cast("int")).when(
            char.rlike(r"\p{Nd}"), 2
        )

    block_start = F.ascii(character) - F.ascii(character) % BLOCK_SIZE
    code_points = F.sequence(block_start, block_start + BLOCK_SIZE - 1)
    block = F.transform(
        code_points,
        lambda code_point: F.decode(
            F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32"
        ),
    )
    block_alphabet = let(
        classify(character),
        lambda category: F.array_join(
            F.filter(block, lambda char: classify(char) == category), ""
        ),
    )
    ascii_alphabets = (
        F.lit(alphabet) for alphabet in (string.ascii_lowercase, string.digits)
    )
    ascii_matches = (
        F.when(alphabet.contains(character), alphabet) for alphabet in ascii_alphabets
    )
    return F.coalesce(
        *ascii_matches,
        F.when(classify(character).isNotNull(), block_alphabet),
        character,
    )


def _pseudonymise_email(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymise only the local part of an email. Letters keep their script and case, and digits stay digits."""
    local_part = F.substring_index(value, "@", 1)
    domain = F.substring_index(value, "@", -1)

    def parse_character(character: Column) -> Column:
        is_upper = _has_reversible_case(character, F.lower, F.upper)
        return let(
            F.when(is_upper, F.lower(character)).otherwise(character),
            lambda lowercase: F.struct(
                lowercase.alias("small"),
                _substitution_alphabet(lowercase).alias("letters"),
                is_upper.alias("raised"),
            ),
        )

    def decode_symbol(character: Column, symbol: Column) -> Column:
        lowercase = character.letters.substr(symbol + 1, F.lit(1))
        return F.when(character.raised, F.upper(lowercase)).otherwise(lowercase)

    def permute_characters(characters: Column) -> Column:
        symbols = F.transform(
            characters, lambda char: F.position(char.small, char.letters) - 1
        )
        permuted = cipher.within(F.lower(domain)).permute(
            symbols, lambda i: F.length(characters[i].letters)
        )
        return _join_symbols(F.zip_with(characters, permuted, decode_symbol))

    return F.concat_ws(
        "@",
        let(
            F.transform(
                F.regexp_extract_all(local_part, F.lit("."), 0), parse_character
            ),
            permute_characters,
        ),
        domain,
    )


@dataclass(frozen=True)
class PiiFormat:
    """A PII type: a Java regex that matches candidates, and a function returning their pseudonym, or null if invalid.

    The pattern must have no capturing groups, and a pseudonym must be the same length as the original value.
    """

    kind: str
    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


def _standalone_pattern(pattern: str, separators: str) -> str:
    """Wrap ``pattern`` in lookarounds so it cannot match part of a longer number delimited by ``separators``."""
    return rf"(?<!\d[{separators}]){pattern}(?![{separators}]\d)"


def _number_pattern(*patterns: str, end: str = r"(?![A-Za-z0-9])") -> str:
    return rf"(?=[0-9A-Z+(])(?<![A-Za-z0-9])(?:{'|'.join(patterns)}){end}"


def _international_phone_pattern(country_pattern: str, n_digits: int) -> str:
    """Build a phone regex that stops at the first space after ``n_digits`` digits to avoid consuming the next number."""
    return rf"\+(?={country_pattern})\d(?:[ ().-]{{0,2}}\d){{7,{n_digits - 1}}}(?:[.-]?\d){{0,{15 - n_digits}}}"


_DATE_PATTERNS = (
    r"\d{4}-\d\d-\d\d",
    r"\d{4}/\d\d/\d\d",
    _standalone_pattern(r"\d\d\.\d\d\.\d{4}", "."),
    _standalone_pattern(r"\d\d/\d\d/\d{4}", "/"),
)
_PHONE_PATTERNS = (
    r"(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}",
    _international_phone_pattern("45|47|65", 10),
    _international_phone_pattern("43|49", 12),
    _international_phone_pattern("[1-9]", 11),
)
_CARD_PATTERNS = (
    _standalone_pattern(r"[2-6]\d{12,18}", "."),
    r"(?!20\d\d(?:[ -]\d{4}){4})[2-6]\d{3}(?:[ -]\d{4}){3}",
    r"3\d{3}[ -]\d{6}[ -]\d{4,5}",
)
_IBAN_PATTERNS = (
    r"[A-Z]{2}\d\d[A-Z0-9]{11,30}",
    r"[A-Z]{2}\d\d(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?",
)

PII_FORMATS = (
    PiiFormat(
        "email",
        r"(?<![\pL\pM\pN._%+-])[\pL\pM\pN._%+-]{1,64}+@(?:[\pL\pM\pN-]{1,63}+\.){1,8}\pL{2,63}",
        _pseudonymise_email,
    ),
    PiiFormat(
        "ip_address",
        _number_pattern(_standalone_pattern(r"\d{1,3}(?:\.\d{1,3}){3}", ".")),
        _pseudonymise_ip_address,
    ),
    PiiFormat(
        "date",
        _number_pattern(*_DATE_PATTERNS, end=r"(?:(?=T\d)|(?![A-Za-z0-9]))"),
        _pseudonymise_date,
    ),
    PiiFormat(
        "social_security",
        _number_pattern(_standalone_pattern(r"\d{3}-\d\d-\d{4}", "-")),
        _pseudonymise_ssn,
    ),
    PiiFormat(
        "phone",
        _number_pattern(_standalone_pattern(f"(?:{'|'.join(_PHONE_PATTERNS)})", ".-")),
        _pseudonymise_phone,
    ),
    PiiFormat("card", _number_pattern(*_CARD_PATTERNS), _pseudonymise_card),
    PiiFormat("iban", _number_pattern(*_IBAN_PATTERNS), _pseudonymise_iban),
)
