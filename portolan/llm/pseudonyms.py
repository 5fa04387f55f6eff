"""Format-preserving pseudonymization of PII, using a keyed Feistel network in SQL functions.

Each PII type is encoded as mixed-radix digits, which the network permutes. For a given key, equal
values therefore get the same pseudonym across documents and runs, and distinct values of the same
format never collide. No lookup table or shuffle is needed.
"""

import hashlib
import string
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.corpus import let, rewrite_texts, with_struct_fields

FEISTEL_PASSES = 10

# Takes an array of digits and an array of their radices, and returns the encrypted digits.
Cipher = Callable[[Column, Column], Column]

_REDACTION_SETTING = "spark.sql.redaction.string.regex"
_SECRET_PREFIX = "pseudonym-secret-"
_CHARACTER_CLASSES = (r"\d", r"\p{Lu}", r"\p{Ll}", r"[\p{Lt}\p{Lm}\p{Lo}]")
_BLOCK_SIZE = 128
_NATIONAL_DIGITS = 10
# Country calling codes have three digits, except for those listed first.
_COUNTRY_CODE_PATTERN = (
    r"^\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})"
)
# Country calling codes with fixed-length national numbers, keyed by that length.
_COUNTRY_CODES_BY_PHONE_LENGTH = {
    8: "45|47|65|852",
    9: "27|31|33|34|41|48|61|351|380|420",
    10: "1|7|30|44|52|90|91",
}
# Supported dates run from 1900 to 2099; the radices multiply to the number of days in that range.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)
# Cycle walking exceeds this many steps with a probability of about 1 in 10^14.
_MAX_CYCLE_WALK_STEPS = 64
_MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
_DATE_FORMATS = {
    "yyyy-MM-dd": r"\d{4}-\d\d-\d\d",
    "yyyy/MM/dd": r"\d{4}/\d\d/\d\d",
    "dd.MM.yyyy": r"\d\d\.\d\d\.\d{4}",
    "MM/dd/yyyy": r"\d\d/\d\d/\d{4}",
    "dd/MM/yyyy": r"\d\d/\d\d/\d{4}",
    "MMMM d, yyyy": rf"(?:{_MONTHS}) \d\d?, \d{{4}}",
    "d MMMM yyyy": rf"\d\d? (?:{_MONTHS}) \d{{4}}",
}


def feistel(secret: str, digits: Column, radices: Column) -> Column:
    """Encrypt a digit array with Feistel rounds that alternate between odd and even positions."""

    def permute(radix: Column) -> Column:
        def apply_round(state: Column, round_num: Column) -> Column:
            fixed_half = F.filter(state, lambda _, i: i % 2 != round_num % 2)
            message = F.concat_ws(
                "|", round_num, radix.cast("string"), fixed_half.cast("string")
            )
            digest = F.sha2(F.concat(F.lit(secret), F.sha2(message, 256)), 256)

            def shift_digit(pad: Column, digit: Column, i: Column) -> Column:
                shifted = (digit + F.pmod(F.xxhash64(pad, i), radix[i])) % radix[i]
                return F.when(i % 2 == round_num % 2, shifted.cast("int")).otherwise(
                    digit
                )

            return let(
                digest, lambda pad: F.transform(state, partial(shift_digit, pad))
            )

        rounds = F.sequence(F.lit(1), F.lit(FEISTEL_PASSES))
        return F.aggregate(rounds, digits.cast("array<int>"), apply_round)

    return let(radices, permute)


def _find_matches(value: Column, pattern: str) -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0)


def _replace_matches(value: Column, pattern: str, replacements: Column) -> Column:
    """Replace the n-th match of the pattern with the n-th replacement."""
    segments = F.zip_with(
        F.split(value, pattern), replacements, lambda a, b: F.concat_ws("", a, b)
    )
    return F.array_join(segments, "")


def _permute_decimal(cipher: Cipher, digits: Column, prefix_len: Column) -> Column:
    """Encrypt all but the first ``prefix_len`` decimal digits."""
    count = F.size(digits) - prefix_len
    encrypted = cipher(
        F.slice(digits, prefix_len + 1, count), F.array_repeat(F.lit(10), count)
    )
    return F.concat(F.slice(digits, 1, prefix_len), encrypted)


def _with_luhn_digit(body: Column) -> Column:
    def luhn_term(digit: Column, i: Column) -> Column:
        return (
            F.when(i % 2 == 1, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    terms = F.transform(F.reverse(body), luhn_term)
    return F.array_append(
        body, F.pmod(F.aggregate(terms, F.lit(0), lambda acc, x: acc - x), 10)
    )


def _passes_luhn(digits: Column) -> Column:
    return _with_luhn_digit(F.slice(digits, 1, F.size(digits) - 1)) == digits


def _extract_digits(value: Column) -> Column:
    return _find_matches(value, r"\d").cast("array<int>")


def _pseudonymize_card(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize a card number, preserving its first digit and Luhn validity."""
    digits = _extract_digits(value)
    body = F.slice(digits, 1, F.size(digits) - 1)
    encrypted = let(_permute_decimal(cipher, body, F.lit(1)), _with_luhn_digit)
    return F.when(_passes_luhn(digits), _replace_matches(value, r"\d", encrypted))


def _split_card_numbers(value: Column) -> Column:
    """Split a run of five or more digit groups into card numbers and the tokens around them.

    Every window of four groups is checked, and the first of any overlapping valid numbers is used.
    Any other candidate is returned as a single-element array.
    """

    def regroup(tokens: Column) -> Column:
        def join_four_groups(i: Column) -> Column:
            return F.array_join(F.slice(tokens, i + 1, 7), "")

        def is_card_start(_: Column, i: Column) -> Column:
            is_full_window = (i % 2 == 0) & (i + 7 <= F.size(tokens))
            return (
                is_full_window & let(_extract_digits(join_four_groups(i)), _passes_luhn)
            ).cast("int")

        def select_part(flag: Column, i: Column) -> Column:
            return F.when(flag == "1", join_four_groups(i)).when(flag == "0", tokens[i])

        flags = F.regexp_replace(
            F.array_join(F.transform(tokens, is_card_start), ""), "1.{6}", "1------"
        )
        return F.array_compact(F.transform(F.split(flags, ""), select_part))

    is_run = value.rlike(r"^\d{4}(?:[ -]\d{4}){4,}+$")
    return F.when(is_run, let(_find_matches(value, r"\d+|\D"), regroup)).otherwise(
        F.array(value)
    )


def _pseudonymize_phone(value: Column, cipher: Cipher) -> Column:
    """Encrypt up to ten digits after the country code, so numbers match with or without the code."""
    digits = _extract_digits(value)
    code_len = F.length(F.regexp_extract(value, _COUNTRY_CODE_PATTERN, 1))
    encrypted = _permute_decimal(
        cipher, digits, F.greatest(F.size(digits) - _NATIONAL_DIGITS, code_len)
    )
    return F.when(
        F.size(digits).between(8, 15), _replace_matches(value, r"\d", encrypted)
    )


def _pseudonymize_ssn(value: Column, cipher: Cipher) -> Column:
    """Map a valid SSN to another: no part is zero, and the area is below 900 and not 666."""
    area, group, serial = (F.split(value, "-")[i].cast("int") for i in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    digits = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(encrypted: Column) -> Column:
        new_area = encrypted[0] + 1 + (encrypted[0] >= 665).cast("int")
        return F.format_string(
            "%03d-%02d-%04d", new_area, encrypted[1] + 1, encrypted[2] + 1
        )

    return F.when(is_valid, let(cipher(digits, F.lit([898, 99, 9999])), format_ssn))


def _pseudonymize_ip_address(value: Column, cipher: Cipher) -> Column:
    """Pseudonymize an IPv4 address. Each octet stays below 256 and keeps its number of digits."""
    octets = _find_matches(value, r"\d+").cast("array<int>")
    offsets = F.transform(
        octets, lambda octet: F.when(octet < 10, 0).when(octet < 100, 10).otherwise(100)
    )
    radices = F.transform(
        offsets,
        lambda offset: F.when(offset == 0, 10).when(offset == 10, 90).otherwise(156),
    )
    encrypted = cipher(
        F.zip_with(octets, offsets, lambda octet, offset: octet - offset), radices
    )
    formatted = _replace_matches(
        value,
        r"\d+",
        F.zip_with(encrypted, offsets, lambda digit, offset: digit + offset),
    )
    return F.when(F.array_max(octets) < 256, formatted)


def _pseudonymize_date(value: Column, cipher: Cipher) -> Column:
    """Map a valid date to another, consistently across formats. Slashed dates try month first.

    Cycle walking reapplies the cipher until the day of month is in the same range as the original
    (up to 12, or above 12). A day-first date can then never be misread as a month-first one.
    """
    first_day, (high_radix, low_radix) = F.lit(_FIRST_DAY), _DAY_RADICES

    def try_parse(fmt: str, pattern: str) -> Column:
        day = F.when(value.rlike(f"^{pattern}$"), F.try_to_date(value, fmt))
        return F.when(
            day.isNotNull(), F.struct(day.alias("day"), F.lit(fmt).alias("form"))
        )

    def encrypt_date(day: Column) -> Column:
        offset = F.datediff(day, first_day)
        encrypted = cipher(
            F.array(F.floor(offset / low_radix), offset % low_radix),
            F.lit([high_radix, low_radix]),
        )
        return F.date_add(
            first_day, let(encrypted, lambda digits: digits[0] * low_radix + digits[1])
        )

    def rewrite(parsed: Column) -> Column:
        def cycle_walk(day: Column, step: Column) -> Column:
            in_same_range = (F.dayofmonth(day) > 12) == (
                F.dayofmonth(parsed["day"]) > 12
            )
            return F.when((step > 1) & in_same_range, day).otherwise(encrypt_date(day))

        day = F.aggregate(
            F.sequence(F.lit(1), F.lit(_MAX_CYCLE_WALK_STEPS)),
            parsed["day"],
            cycle_walk,
        )
        formatted = F.call_function("date_format", day, parsed["form"])
        return F.when(
            F.datediff(parsed["day"], first_day).between(0, high_radix * low_radix - 1),
            formatted,
        )

    return let(
        F.coalesce(*(try_parse(*entry) for entry in _DATE_FORMATS.items())), rewrite
    )


def _pseudonymize_email(value: Column, cipher: Cipher) -> Column:
    """Encrypt each letter and digit of the local part within its alphabet, keeping the domain."""
    char_pattern = r"[\p{L}\d](?=.*@)"

    def rewrite(alphabets: Column) -> Column:
        positions = F.zip_with(
            alphabets, _find_matches(value, char_pattern), F.array_position
        )
        encrypted = cipher(
            F.transform(positions, lambda pos: pos - 1), F.transform(alphabets, F.size)
        )
        return _replace_matches(
            value, char_pattern, F.zip_with(alphabets, encrypted, F.get)
        )

    return let(F.transform(_find_matches(value, char_pattern), _get_alphabet), rewrite)


def _get_alphabet(symbol: Column) -> Column:
    """Return the characters of the symbol's character class in its block of 128 code points."""
    block_start = F.ascii(symbol) - F.ascii(symbol) % _BLOCK_SIZE
    code_points = F.sequence(block_start, block_start + _BLOCK_SIZE - 1)
    block_chars = F.array_join(
        F.transform(code_points, lambda code: F.format_string("%c", code)), ""
    )

    def filter_by_class(block: Column) -> Column:
        return F.coalesce(
            *(
                F.when(symbol.rlike(regex), _find_matches(block, regex))
                for regex in _CHARACTER_CLASSES
            )
        )

    ascii_chars = string.digits + string.ascii_letters
    return let(
        F.when(block_start == 0, ascii_chars).otherwise(block_chars), filter_by_class
    )


@dataclass(frozen=True)
class PiiType:
    """A PII type with its regex and its pseudonym function, which returns null for invalid values."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, Cipher], Column]


_EMAIL_PATTERN = (
    # Caseless scripts often omit spaces, so match them only if the local part ends in one.
    r"(?:[\p{LC}\d._%+-]{1,64}+|[\p{L}\d._%+-]{1,64}+(?<=[\p{Lm}\p{Lo}]))"
    r"@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}"
)
# Stop matching before a digit group that starts a date or a card number in another format.
_CARD_GROUPS_PATTERN = (
    r"\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{4}(?![-/]\d\d[-/]|[ -]\d{6}[ -]\d{4}))*"
)
_PHONE_PATTERNS = (
    *(
        rf"\+(?:{codes})(?:[ .-]?\d){{{length}}}"
        for length, codes in _COUNTRY_CODES_BY_PHONE_LENGTH.items()
    ),
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
    r"\+\d(?:[ .-]?\d){7,14}",
)

PII_TYPES = (
    PiiType("email", _EMAIL_PATTERN, _pseudonymize_email),
    PiiType(
        "card",
        r"\d{13,19}|\d{4}[ -]\d{6}[ -]\d{4,5}|" + _CARD_GROUPS_PATTERN,
        _pseudonymize_card,
    ),
    PiiType("social_security", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    PiiType("ip_address", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ip_address),
    PiiType(
        "date", "|".join(dict.fromkeys(_DATE_FORMATS.values())), _pseudonymize_date
    ),
    PiiType("phone", "|".join(_PHONE_PATTERNS), _pseudonymize_phone),
)

# A match must not be part of a longer word or dotted number. A date may be followed by a time.
_PII_CANDIDATE_PATTERN = (
    r"(?<![0-9A-Za-z])(?<!\d\.)(?:{})(?:(?![0-9A-Za-z]|\.\d)|(?=T\d\d))".format(
        "|".join(pii_type.pattern for pii_type in PII_TYPES)
    )
)


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace the PII in ``text`` with pseudonyms, and list the replaced types in ``pii_kinds``.

    Values that fail validation, such as a card number with a wrong check digit, are left unchanged.
    Rows are processed independently at any text length, so duplicate rows give identical output and
    an empty input gives an empty result. A null text stays null and, like any text without PII, gets
    an empty list. An existing ``pii_kinds`` column is overwritten.

    Secrets derived from the key appear in the query plan, so the session is configured to redact
    them whenever it prints or logs a plan.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    _redact_secrets(docs.sparkSession)
    text = F.col("text")

    def pseudonymize_value(value: Column) -> Column:
        def try_type(pii_type: PiiType) -> Column:
            secret = (
                _SECRET_PREFIX
                + hashlib.sha256(f"{key}|{pii_type.name}".encode()).hexdigest()
            )
            pseudonym = pii_type.pseudonym(value, partial(feistel, secret))
            replacement = F.when(value.rlike(f"^(?:{pii_type.pattern})$"), pseudonym)
            return let(
                replacement,
                lambda new: F.when(new != value, make_result(new, pii_type.name)),
            )

        return F.coalesce(*map(try_type, PII_TYPES), make_result(value, None))

    def make_result(value: Column, type_name: str | None) -> Column:
        return F.struct(
            value.alias("value"), F.lit(type_name).cast("string").alias("kind")
        )

    def rewrite(matches: Column) -> Column:
        values = F.transform(matches, lambda parts: F.array_join(parts["value"], ""))
        new_text = F.when(
            F.size(matches) > 0, _replace_matches(text, _PII_CANDIDATE_PATTERN, values)
        )
        pii_kinds = F.array_compact(F.flatten(matches)["kind"])
        return F.struct(
            new_text.otherwise(text).alias("text"), pii_kinds.alias("pii_kinds")
        )

    candidates = F.when(
        text.rlike("[0-9@]"), _find_matches(text, _PII_CANDIDATE_PATTERN)
    ).otherwise(F.array())
    results = F.transform(
        candidates,
        lambda value: F.transform(_split_card_numbers(value), pseudonymize_value),
    )
    return with_struct_fields(docs, let(results, rewrite))


def scrub_documents(docs: DataFrame, key: str) -> DataFrame:
    """Apply `pseudonymize` to ``text``, returning all rows with only the input columns."""
    return rewrite_texts(docs, partial(pseudonymize, key=key))


def _redact_secrets(spark: SparkSession) -> None:
    secret_regex = _SECRET_PREFIX + "[0-9a-f]+"
    current_regex = spark.conf.get(_REDACTION_SETTING) or ""
    if secret_regex not in current_regex:
        spark.conf.set(
            _REDACTION_SETTING, "|".join(filter(None, [current_regex, secret_regex]))
        )
