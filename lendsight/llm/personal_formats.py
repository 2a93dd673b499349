"""PII formats: rules to match, validate and parse values, and to render their pseudonyms."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendsight.llm.frames import let

MONTHS = (
    "January February March April May June July August September October November December"
).split()

# Dates are day offsets from FIRST_DAY. The 73,049 days up to 2099-12-31 form 17 blocks of 4,297.
FIRST_DAY = "1900-01-01"
DAY_BLOCKS = 17
DAYS_PER_BLOCK = 4297


@dataclass(frozen=True)
class PiiFormat:
    """A text format for one ``kind`` of PII. Formats of the same kind share their pseudonyms.

    ``symbols`` encodes the replaceable parts of a valid value as integers, and ``radices`` returns
    the number of possible values for each part. ``write(value, symbols)`` renders the given symbols
    as a valid value in the same format as ``value``.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    symbols: Callable[[Column], Column]
    radices: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def extract_matches(text: Column, pattern: str) -> Column:
    """Extract all matches of a regex pattern, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of a regex pattern with the n-th element of ``replacements``."""
    segments = F.zip_with(
        F.split(text, pattern),
        replacements.cast("array<string>"),
        lambda unmatched, replacement: F.concat_ws("", unmatched, replacement),
    )
    return F.array_join(segments, "")


def _with_boundaries(pattern: str) -> str:
    """Add lookarounds to reject matches within a longer number or word. A time may follow a date."""
    return rf"(?<!\d[.-])(?:{pattern})(?![\d_]|[.-]\d|(?!T\d)\p{{L}})"


def _extract_numbers(value: Column, pattern: str = r"\d") -> Column:
    return extract_matches(value, pattern).cast("array<bigint>")


def _drop_first(values: Column, count: Column | int) -> Column:
    return F.filter(values, lambda _, index: index >= count)


def _decimal_format(
    kind: str, pattern: str, is_valid: Callable, to_symbols: Callable, render: Callable
) -> PiiFormat:
    def get_radices(value: Column) -> Column:
        return F.array_repeat(F.lit(10), F.size(to_symbols(value)))

    return PiiFormat(
        kind, _with_boundaries(pattern), is_valid, to_symbols, get_radices, render
    )


def _card_format() -> PiiFormat:
    """Build the payment card format: preserve the first digit, recompute the Luhn check digit."""

    def luhn_sum(digits: Column) -> Column:
        def weight_digit(digit: Column, index: Column) -> Column:
            return F.when(index % 2 == 0, digit).otherwise(
                digit * 2 % 10 + F.floor(digit / 5)
            )

        terms = F.transform(F.reverse(digits), weight_digit)
        return F.aggregate(terms, F.lit(0).cast("long"), lambda acc, term: acc + term)

    def to_symbols(value: Column) -> Column:
        return let(
            _extract_numbers(value),
            lambda digits: F.slice(digits, 2, F.size(digits) - 2),
        )

    def render(value: Column, middle_digits: Column) -> Column:
        payload = F.concat(F.slice(_extract_numbers(value), 1, 1), middle_digits)
        check_digit = F.pmod(
            -luhn_sum(F.array_append(payload, F.lit(0).cast("long"))), F.lit(10)
        )
        return replace_matches(value, r"\d", F.array_append(payload, check_digit))

    pattern = r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
    return _decimal_format(
        "card",
        pattern,
        lambda value: luhn_sum(_extract_numbers(value)) % 10 == 0,
        to_symbols,
        render,
    )


def _iban_format() -> PiiFormat:
    """Build the IBAN format: preserve the letters, recompute the mod-97 check digits."""

    def mod97(value: Column) -> Column:
        rotated = F.concat(F.substr(value, F.lit(5)), F.substring(value, 1, 4))
        numbers = F.transform(
            extract_matches(rotated, r"\w"),
            lambda char: F.conv(char, 36, 10).cast("int"),
        )
        return F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, number: (acc * F.when(number < 10, 10).otherwise(100) + number)
            % 97,
        )

    def render(value: Column, account_digits: Column) -> Column:
        def with_checksum(checksum: Column) -> Column:
            check_digits = F.array(F.floor(checksum / 10), checksum % 10)
            return replace_matches(value, r"\d", F.concat(check_digits, account_digits))

        return let(98 - mod97(with_checksum(F.lit(0))), with_checksum)

    return _decimal_format(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)",
        lambda value: mod97(value) == 1,
        lambda value: _drop_first(_extract_numbers(value), 2),
        render,
    )


def _phone_format() -> PiiFormat:
    """Build the phone format: preserve the country code, or three digits if it may be that long."""

    def prefix_length(value: Column) -> Column:
        national_prefix_length = F.size(_extract_numbers(value)) - 10
        return (
            F.when(value.rlike(r"^\+[17]"), 1)
            .when(value.startswith("+"), 3)
            .otherwise(national_prefix_length)
        )

    def render(value: Column, subscriber_digits: Column) -> Column:
        prefix = F.slice(_extract_numbers(value), 1, prefix_length(value))
        return replace_matches(value, r"\d", F.concat(prefix, subscriber_digits))

    north_american_pattern = (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[ .-]\d{3}[.-])\d{4}"
    )
    return _decimal_format(
        "phone",
        north_american_pattern + r"|\+[1-9](?:[ -]?\(?\d\)?){6,13}[ -]?\d",
        lambda value: F.size(_extract_numbers(value)).between(8, 15),
        lambda value: _drop_first(_extract_numbers(value), prefix_length(value)),
        render,
    )


def _social_security_format() -> PiiFormat:
    """Build the US SSN format: areas 001-899 except 666, with a non-zero group and serial."""

    def to_symbols(value: Column) -> Column:
        area, group, serial = (
            _extract_numbers(value, r"\d+")[index] for index in range(3)
        )
        return F.array(area - F.when(area > 666, 2).otherwise(1), group - 1, serial - 1)

    def render(_: Column, symbols: Column) -> Column:
        area = symbols[0] + F.when(symbols[0] >= 665, 2).otherwise(1)
        return F.format_string("%03d-%02d-%04d", area, symbols[1] + 1, symbols[2] + 1)

    return PiiFormat(
        "social_security",
        _with_boundaries(r"\d{3}-\d\d-\d{4}"),
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
        to_symbols,
        lambda _: F.lit([898, 99, 9999]),
        render,
    )


def _ipv4_format() -> PiiFormat:
    """Build the IPv4 format: preserve the number of digits in each octet."""

    def select_by_width(
        octet: Column, one_digit: int, two_digits: int, three_digits: int
    ) -> Column:
        return (
            F.when(octet < 10, one_digit)
            .when(octet < 100, two_digits)
            .otherwise(three_digits)
        )

    def map_octets(value: Column, func: Callable[[Column], Column]) -> Column:
        return F.transform(_extract_numbers(value, r"\d+"), func)

    def render(value: Column, offsets: Column) -> Column:
        def render_octet(old_octet: Column, offset: Column) -> Column:
            new_octet = select_by_width(old_octet.cast("int"), 0, 10, 100) + offset
            return F.lpad(new_octet.cast("string"), F.length(old_octet), "0")

        return F.array_join(
            F.zip_with(extract_matches(value, r"\d+"), offsets, render_octet), "."
        )

    return PiiFormat(
        "ip_address",
        _with_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"),
        lambda value: F.array_max(_extract_numbers(value, r"\d+")) <= 255,
        lambda value: map_octets(
            value, lambda octet: octet - select_by_width(octet, 0, 10, 100)
        ),
        lambda value: map_octets(
            value, lambda octet: select_by_width(octet, 10, 90, 156)
        ),
        render,
    )


def _email_format() -> PiiFormat:
    """Build the email format: preserve the domain and character classes (lower, upper, digit)."""
    local_char_pattern = "[A-Za-z0-9](?=.*@)"

    def base_code_point(char: Column) -> Column:
        letter_base = F.when(char >= "a", ord("a")).when(char >= "A", ord("A"))
        return letter_base.otherwise(ord("0"))

    def map_local_chars(value: Column, func: Callable[[Column], Column]) -> Column:
        return F.transform(extract_matches(value, local_char_pattern), func)

    def render(value: Column, offsets: Column) -> Column:
        replacements = F.zip_with(
            extract_matches(value, local_char_pattern),
            offsets,
            lambda char, offset: F.char(base_code_point(char) + offset),
        )
        return replace_matches(value, local_char_pattern, replacements)

    return PiiFormat(
        "email",
        r"[\p{L}\d._%+-]{1,64}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}",
        lambda value: value.rlike(local_char_pattern),
        lambda value: map_local_chars(
            value, lambda char: F.ascii(char) - base_code_point(char)
        ),
        lambda value: map_local_chars(
            value, lambda char: F.when(char >= "A", 26).otherwise(10)
        ),
        render,
    )


def date_format(layout: str) -> PiiFormat:
    """Build a format for valid calendar dates in 1900-2099.

    ``layout`` uses ``y`` (year), ``m`` (month number) or ``M`` (month name), and ``d`` (day).
    Pseudonyms zero-pad the day and month to two digits, unless the layout uses a month name.
    """
    patterns = {
        "y": r"(?:19|20)\d\d",
        "m": r"\d\d?",
        "M": f"(?:{'|'.join(MONTHS)})",
        "d": r"\d\d?",
    }
    fields = [char for char in layout if char in patterns]

    def parse_day_offset(value: Column) -> Column:
        parts = {
            field: extract_matches(value, r"\w+")[index]
            for index, field in enumerate(fields)
        }
        month = (
            F.array_position(F.lit(MONTHS), parts["M"]) if "M" in parts else parts["m"]
        )
        date = F.concat_ws("-", parts["y"], month.cast("string"), parts["d"]).try_cast(
            "date"
        )
        return F.datediff(date, F.lit(FIRST_DAY))

    def to_symbols(value: Column) -> Column:
        day_offset = parse_day_offset(value)
        return F.array(
            F.floor(day_offset / DAYS_PER_BLOCK), day_offset % DAYS_PER_BLOCK
        )

    def render(value: Column, symbols: Column) -> Column:
        date = F.date_add(
            F.lit(FIRST_DAY), (symbols[0] * DAYS_PER_BLOCK + symbols[1]).cast("int")
        )
        formatted = {
            "y": F.year(date).cast("string"),
            "m": F.format_string("%02d", F.month(date)),
            "M": F.element_at(F.lit(MONTHS), F.month(date)),
            "d": F.format_string("%d" if "M" in fields else "%02d", F.day(date)),
        }
        return replace_matches(
            value, r"\w+", F.array(*(formatted[field] for field in fields))
        )

    return PiiFormat(
        "date",
        _with_boundaries("".join(patterns.get(char, f"[{char}]") for char in layout)),
        lambda value: parse_day_offset(value).isNotNull(),
        to_symbols,
        lambda _: F.lit([DAY_BLOCKS, DAYS_PER_BLOCK]),
        render,
    )


STANDARD_FORMATS = (
    _email_format(),
    _iban_format(),
    _card_format(),
    _ipv4_format(),
    _social_security_format(),
    _phone_format(),
    *map(date_format, ("y-m-d", "m/d/y", "d.m.y", "M d, y", "d M y")),
)
