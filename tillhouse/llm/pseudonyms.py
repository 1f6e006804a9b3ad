"""Format-preserving pseudonymization of PII in a single pass with no shuffle.

Each validated value is mapped to a valid value of the same type by a keyed permutation. The mapping
is consistent across documents and formats, collision-free, and reversible with the secret.
"""

import math
import re
import string
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    element_at,
    forall,
    format_string,
    greatest,
    left,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    upper,
    when,
    zip_with,
)

from tillhouse.llm.expressions import bind
from tillhouse.llm.feistel import FeistelCipher, integer_divide
from tillhouse.operators.columns import make_unique_name

# Dates are permuted within a range of 270 * 270 days that starts on this date and ends in 2099.
_FIRST_DAY, _DAYS_ROOT = date(1900, 1, 1), 270

_BASE_26_DIGITS = (string.digits + string.ascii_uppercase)[:26]

# Country codes keyed by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE ME RS",
    23: "AE GI IL",
    24: "AD CZ ES RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL CY HU PL",
    29: "BR UA",
    31: "MT",
}


@dataclass(frozen=True)
class PiiType:
    """A PII category. `replace` returns the pseudonym for a `pattern` match, or null if it is invalid."""

    name: str
    pattern: str
    replace: Callable[[Column, FeistelCipher], Column]


def pseudonymize(docs: DataFrame, secret: str) -> DataFrame:
    """Pseudonymize the PII in `text` and add `n_replaced` and `replaced_kinds` columns.

    Covers card numbers that pass the Luhn check, IBANs with valid check digits, social security
    numbers, phone numbers, IPv4 addresses, valid dates from 1900 to August 2099, and the ASCII
    letters and digits in the local part of email addresses. All other content and the text length
    are preserved. When candidates overlap, the leftmost match takes precedence.

    Rows are processed independently, regardless of ids or duplicates. Null and empty texts are unchanged.
    """
    return _replace_pii(docs, FeistelCipher(secret))


def restore(docs: DataFrame, secret: str) -> DataFrame:
    """Reverse `pseudonymize` using the same secret."""
    return _replace_pii(docs, FeistelCipher(secret, inverse=True))


def _pseudonymize_card(match: Column, cipher: FeistelCipher) -> Column:
    """Permute a card number, preserving the leading network digit and recomputing the check digit."""

    def append_check_digit(payload: Column) -> Column:
        def apply_luhn_weight(digit: Column, position: Column) -> Column:
            doubled = translate(digit, string.digits, "0246813579")
            return when(position % 2 == 0, doubled).otherwise(digit).cast("int")

        weighted_digits = transform(split(reverse(payload), ""), apply_luhn_weight)
        total = aggregate(weighted_digits, lit(0), lambda acc, x: acc + x)
        return concat(payload, pmod(-total, 10))

    def replace(digits: Column) -> Column:
        payload = left(digits, F.length(digits) - 1)
        account = cipher.permute_digits(substr(payload, lit(2)), lit("card"))
        pseudonym = bind(concat(left(payload, lit(1)), account), append_check_digit)
        return when(
            digits.rlike("^[2-6]") & (append_check_digit(payload) == digits),
            _replace_digits(match, pseudonym),
        )

    return bind(_extract_digits(match), replace)


def _pseudonymize_iban(match: Column, cipher: FeistelCipher) -> Column:
    """Permute an IBAN, preserving the country code and other letters and recomputing the check digits."""
    country = left(match, lit(2))
    account = substr(match, lit(5))

    def build_iban(bban: Column) -> Column:
        def update_mod97(remainder: Column, char: Column) -> Column:
            return concat(remainder, conv(char, 36, 10)).cast("int") % 97

        chars = regexp_extract_all(concat(bban, country, lit("00")), lit(r"\S"), 0)
        check_digits = 98 - aggregate(chars, lit(0), update_mod97)
        return format_string("%s%02d%s", country, check_digits, bban)

    def permute_run(run: Column, index: Column) -> Column:
        return cipher.permute_digits(run, concat_ws(":", lit("iban"), country, index))

    runs = transform(
        regexp_extract_all(_extract_digits(account), lit(r"\d{1,18}"), 0), permute_run
    )
    new_account = _replace_digits(account, array_join(runs, ""))
    return when(build_iban(account) == match, bind(new_account, build_iban))


def _iban_pattern(length: int, countries: str) -> str:
    """Build a regex for IBANs written without spaces or in groups of four."""
    n_groups, remainder = divmod(length - 4, 4)
    pattern = rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z\d]{{4}}){{{n_groups}}}"
    return rf"{pattern} ?[A-Z\d]{{{remainder}}}" if remainder else pattern


def _pseudonymize_ssn(match: Column, cipher: FeistelCipher) -> Column:
    """Permute an SSN within the valid ranges: area 1-899 except 666, group 1-99, serial 1-9999."""
    area, group, serial = (split(match, "-")[i].cast("long") for i in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    index = ((area - 1 - (area > 666).cast("int")) * 99 + group - 1) * 9999 + serial - 1

    def format_ssn(new_index: Column) -> Column:
        new_area = integer_divide(new_index, 99 * 9999) + 1
        new_area += (new_area >= 666).cast("int")
        parts = new_area, integer_divide(new_index, 9999) % 99 + 1, new_index % 9999 + 1
        return format_string("%03d-%02d-%04d", *parts)

    permuted = cipher.permute(index, lit(898 * 99), lit(9999), lit("ssn"))
    return when(is_valid, bind(permuted, format_ssn))


def _pseudonymize_phone(match: Column, cipher: FeistelCipher) -> Column:
    """Permute the last ten digits, so a number maps consistently with or without its country code."""

    def replace(digits: Column) -> Column:
        prefix_length = greatest(
            F.length(digits) - 10, match.startswith("+").cast("int")
        )
        permuted = cipher.permute_digits(
            substr(digits, prefix_length + 1), lit("phone")
        )
        return _replace_digits(match, concat(left(digits, prefix_length), permuted))

    return bind(_extract_digits(match), replace)


def _pseudonymize_ip_address(match: Column, cipher: FeistelCipher) -> Column:
    """Permute an IPv4 address as a single value, preserving the number of digits in each octet."""

    def replace(parts: Column) -> Column:
        widths = [F.length(parts[i]) for i in range(4)]
        minimums = [element_at(lit([0, 10, 100]), width) for width in widths]
        sizes = [element_at(lit([10, 90, 156]), width) for width in widths]
        weights = [math.prod(sizes[i + 1 :]) for i in range(4)]
        index = sum(
            (parts[i].cast("long") - minimums[i]) * weights[i] for i in range(4)
        )

        def format_address(new_index: Column) -> Column:
            octets = (
                integer_divide(new_index, weights[i]) % sizes[i] + minimums[i]
                for i in range(4)
            )
            return concat_ws(".", *octets)

        is_valid = forall(
            parts, lambda part: ~part.rlike("^0.") & (part.cast("int") <= 255)
        )
        permuted = cipher.permute(
            index, sizes[0] * sizes[1], sizes[2] * sizes[3], lit("ip")
        )
        return when(is_valid, bind(permuted, format_address))

    return bind(split(match, r"\."), replace)


def _make_date_pii_type(layout: str) -> PiiType:
    """Build the PII type for a date format of yyyy, MM and dd. Dates map consistently across formats."""

    def replace(match: Column, cipher: FeistelCipher) -> Column:
        fields = [
            substring(match, layout.index(f) + 1, len(f)) for f in ("yyyy", "MM", "dd")
        ]
        index = datediff(concat_ws("-", *fields).try_cast("date"), lit(_FIRST_DAY))
        permuted = cipher.permute(index, lit(_DAYS_ROOT), lit(_DAYS_ROOT), lit("date"))
        new_date = date_add(lit(_FIRST_DAY), permuted.cast("int")).cast("timestamp_ntz")
        return when(index.between(0, _DAYS_ROOT**2 - 1), date_format(new_date, layout))

    return PiiType("date", re.sub("[yMd]", r"\\d", re.escape(layout)), replace)


def _pseudonymize_email(match: Column, cipher: FeistelCipher) -> Column:
    """Permute each letter or digit run in the local part. Case is preserved but does not affect the mapping."""
    local_part = substring_index(match, "@", 1)
    domain = substring_index(match, "@", -1)
    run_pattern = "[A-Za-z]{1,12}|[0-9]{1,18}"

    def permute_run(run: Column, index: Column) -> Column:
        tweak = concat_ws("@", index, lower(domain))
        digits = translate(lower(run), string.ascii_lowercase, _BASE_26_DIGITS)
        permuted = cipher.permute_digits(digits, tweak, radix=26)
        new_letters = zip_with(
            split(run, ""),
            split(translate(permuted, _BASE_26_DIGITS, string.ascii_lowercase), ""),
            lambda old, new: when(old == lower(old), new).otherwise(upper(new)),
        )
        new_digits = cipher.permute_digits(run, tweak)
        return when(run.rlike(r"\d"), new_digits).otherwise(array_join(new_letters, ""))

    replacements = transform(
        regexp_extract_all(local_part, lit(run_pattern), 0), permute_run
    )
    return concat_ws(
        "@", _replace_matches(local_part, run_pattern, replacements), domain
    )


_NUMERIC_PII_TYPES = [
    *map(_make_date_pii_type, ["yyyy-MM-dd", "yyyy/MM/dd", "MM/dd/yyyy", "dd.MM.yyyy"]),
    PiiType(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymize_card,
    ),
    PiiType(
        "iban",
        "|".join(_iban_pattern(*entry) for entry in _IBAN_COUNTRIES.items()),
        _pseudonymize_iban,
    ),
    PiiType("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    PiiType("ip", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ip_address),
    PiiType(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ .()-]{0,2}\d){7,14}",
        _pseudonymize_phone,
    ),
]
_EMAIL_PII_TYPE = PiiType(
    "email",
    r"[\p{L}\d._%+-]++@[A-Za-z\d-]++(?:\.[A-Za-z\d-]++){1,8}",
    _pseudonymize_email,
)
PII_TYPES = [_EMAIL_PII_TYPE, *_NUMERIC_PII_TYPES]

# Numeric matches must not be part of a word or a decimal, although a time may follow a date.
_CANDIDATE_PATTERN = (
    rf"(?<![\p{{L}}\d._%+-]){_EMAIL_PII_TYPE.pattern}"
    r"|(?=[\d(+]|[A-Z]{2}\d)(?<![A-Za-z\d])(?<!\d\.)"
    rf"(?:{'|'.join(pii_type.pattern for pii_type in _NUMERIC_PII_TYPES)})"
    r"(?:(?![A-Za-z\d]|\.\d)|(?=T\d\d:))"
)


def _replace_pii(docs: DataFrame, cipher: FeistelCipher) -> DataFrame:
    def pseudonymize_match(match: Column) -> Column:
        def try_pii_type(pii_type: PiiType) -> Column:
            def build_result(pseudonym: Column) -> Column:
                type_name = when(pseudonym.isNotNull(), pii_type.name)
                return struct(
                    coalesce(pseudonym, match).alias("text"), type_name.alias("kind")
                )

            matches_type = match.rlike(f"^(?:{pii_type.pattern})$")
            return when(
                matches_type, bind(pii_type.replace(match, cipher), build_result)
            )

        return coalesce(*map(try_pii_type, PII_TYPES))

    text = col("text")
    temp_col = make_unique_name("found", docs.columns)
    matches = when(
        text.rlike("[0-9@]"), regexp_extract_all(text, lit(_CANDIDATE_PATTERN), 0)
    )
    with_matches = docs.withColumn(
        temp_col, transform(coalesce(matches, array()), pseudonymize_match)
    )
    kinds = array_compact(col(temp_col)["kind"])
    replaced_text = _replace_matches(text, _CANDIDATE_PATTERN, col(temp_col)["text"])
    return with_matches.withColumns(
        {
            "text": when(size(kinds) > 0, replaced_text).otherwise(text),
            "n_replaced": size(kinds).cast("long"),
            "replaced_kinds": sort_array(array_distinct(kinds)),
        }
    ).drop(temp_col)


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of `pattern` with the corresponding element of `replacements`."""
    pieces = zip_with(
        split(text, pattern), replacements, lambda a, b: concat_ws("", a, b)
    )
    return array_join(pieces, "")


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, r"\D", "")


def _replace_digits(match: Column, digits: Column) -> Column:
    return _replace_matches(match, r"\d", split(digits, ""))
