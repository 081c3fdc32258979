"""Replacing personal data by keyed pseudonyms of the same format, with built-in functions only.

Each kind of value is found by a pattern, validated, turned into symbols, sent through a Feistel
network and written back in its own layout, check digits recomputed. Equal values get equal
pseudonyms in every document and in every layout, and different values stay different.
"""

import hashlib
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemap.llm import feistel
from tastemap.llm.tables import let

# Maps symbols and their radices to the permuted symbols.
Cipher = Callable[[Column, Column], Column]

# Dates are permuted among the 17 x 4297 days from 1900 to 2099.
MIN_DATE = "1900-01-01"
DAY_RADICES = (17, 4297)
MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
DATE_LAYOUTS = {
    "yyyy-MM-dd": r"\d{4}-\d\d-\d\d",
    "dd.MM.yyyy": r"\d\d\.\d\d\.\d{4}",
    "MM/dd/yyyy": r"\d\d/\d\d/\d{4}",
    "MMMM d, yyyy": rf"{MONTH} [1-9]\d?, \d{{4}}",
    "d MMMM yyyy": rf"[1-9]\d? {MONTH} \d{{4}}",
}

# A character is replaced by one of its own alphabet: digits, Latin, accented Latin, Cyrillic.
ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïñòóôõöøùúûüý",
    "".join(map(chr, range(ord("а"), ord("я") + 1))),
)
HEX_DIGITS = "0123456789abcdef"

NORTH_AMERICAN_PHONE = r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
OCTET = r"(?:0|[1-9]\d{0,2})"

# A value neither continues a word or a decimal number nor is continued, but for a time of day.
LEFT_BOUNDARY = r"(?<![\p{L}\p{N}])(?<!\d\.)"
RIGHT_BOUNDARY = r"(?:(?=T\d\d:)|(?![\p{L}\p{N}]|\.\d))"


def _split_characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("."), 0)


def _interleave(gaps: Column, values: Column) -> Column:
    pairs = F.zip_with(gaps, values, lambda gap, value: F.concat_ws("", gap, value))
    return F.array_join(pairs, "")


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _restore_format(
    original: Column, replacement: Column, symbol: str = r"\d"
) -> Column:
    return _interleave(F.split(original, symbol), _split_characters(replacement))


def _permute_text(
    text: Column, cipher: Cipher, alphabets: tuple[str, ...] = ALPHABETS
) -> Column:
    """Permute a string within its alphabets. Case and all other characters stay where they are."""

    def alphabet_of(character: Column) -> Column:
        lower = F.lower(character)
        holding = F.filter(
            F.lit(list(alphabets)), lambda alphabet: F.contains(alphabet, lower)
        )
        return F.coalesce(F.get(holding, 0), lower)

    def written(character: Column, symbol: Column) -> Column:
        letter = F.substr(alphabet_of(character), symbol.cast("int") + 1, F.lit(1))
        same = F.when(letter == F.lower(character), character)
        return same.when(character == F.lower(character), letter).otherwise(
            F.upper(letter)
        )

    characters = _split_characters(text)
    symbols = F.transform(
        characters, lambda c: F.position(F.lower(c), alphabet_of(c)) - 1
    )
    radices = F.transform(characters, lambda c: F.length(alphabet_of(c)))
    return F.array_join(F.zip_with(characters, cipher(symbols, radices), written), "")


def _permute_digits(digits: Column, cipher: Cipher) -> Column:
    permuted = cipher(
        _split_characters(digits), F.array_repeat(F.lit(10), F.length(digits))
    )
    return F.array_join(permuted.cast("array<string>"), "")


def _luhn_check_digit(body: Column) -> Column:
    def weighted(digit: Column, position: Column) -> Column:
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return F.when(position % 2 == 0, doubled).otherwise(digit)

    terms = F.transform(_split_characters(F.reverse(body)).cast("array<int>"), weighted)
    return F.pmod(-F.aggregate(terms, F.lit(0), lambda a, b: a + b), F.lit(10)).cast(
        "string"
    )


def _pseudonymize_card(value: Column, cipher: Cipher) -> Column:
    """Valid by the Luhn check. The first digit, which names the network, stays."""
    digits = _extract_digits(value)
    body = F.left(digits, F.length(digits) - 1)
    new_body = F.concat(
        F.left(body, F.lit(1)), _permute_digits(F.substr(body, F.lit(2)), cipher)
    )
    number = let(new_body, lambda new: F.concat(new, _luhn_check_digit(new)))
    return F.when(
        F.endswith(digits, _luhn_check_digit(body)), _restore_format(value, number)
    )


def _pseudonymize_iban(value: Column, cipher: Cipher) -> Column:
    """Valid by the mod-97 check. The country stays."""
    compact = F.replace(value, F.lit(" "))
    country = F.left(compact, F.lit(2))
    account = F.substr(compact, F.lit(5))

    def checked(number: Column) -> Column:
        def append(remainder: Column, character: Column) -> Column:
            return (
                F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast(
                    "int"
                )
                % 97
            )

        rotated = _split_characters(F.concat(number, country, F.lit("00")))
        check = 98 - F.aggregate(rotated, F.lit(0), append)
        return F.format_string("%s%02d%s", country, check, number)

    replacement = let(_permute_text(account, cipher), checked)
    return F.when(
        checked(account) == compact, _restore_format(value, replacement, r"\S")
    )


def _pseudonymize_phone(value: Column, cipher: Cipher) -> Column:
    """The digits after the country code, which is taken as 1 or as the first two digits."""
    digits = _extract_digits(value)
    n_kept = (
        F.when(value.startswith("+1"), 1).when(value.startswith("+"), 2).otherwise(0)
    )
    number = _permute_digits(F.substr(digits, n_kept + 1), cipher)
    return _restore_format(value, F.concat(F.left(digits, n_kept), number))


def _pseudonymize_ssn(value: Column, cipher: Cipher) -> Column:
    """Valid with an area from 1 to 899 other than 666, and a group and a serial above 0."""
    area, group, serial = (F.split(value, "-")[at].cast("int") for at in range(3))
    symbols = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def written(new: Column) -> Column:
        new_area = new[0] + 1 + (new[0] >= 665).cast("int")
        return F.format_string("%03d-%02d-%04d", new_area, new[1] + 1, new[2] + 1)

    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(valid, let(cipher(symbols, F.lit([898, 99, 9999])), written))


def _pseudonymize_ip_address(value: Column, cipher: Cipher) -> Column:
    """Valid with octets up to 255. Each keeps its number of digits."""
    parts = F.split(value, r"\.")
    octets = parts.cast("array<int>")
    lowest = F.transform(
        parts, lambda part: F.get(F.lit([0, 10, 100]), F.length(part) - 1)
    )
    radices = F.transform(
        parts, lambda part: F.get(F.lit([10, 90, 156]), F.length(part) - 1)
    )
    permuted = cipher(
        F.zip_with(octets, lowest, lambda octet, low: octet - low), radices
    )
    written = F.zip_with(
        permuted, lowest, lambda symbol, low: (symbol + low).cast("string")
    )
    return F.when(F.array_max(octets) <= 255, F.array_join(written, "."))


def _pseudonymize_date(value: Column, cipher: Cipher) -> Column:
    """Valid as a day of the calendar from 1900 to 2099."""

    def by_layout(convert: Callable[[str], Column]) -> Column:
        layouts = DATE_LAYOUTS.items()
        return F.coalesce(
            *(F.when(value.rlike(f"^{p}$"), convert(name)) for name, p in layouts)
        )

    first_day = F.lit(MIN_DATE).cast("date")
    n_high, n_low = DAY_RADICES

    def replacement(day: Column) -> Column:
        permuted = cipher(
            F.array(F.floor(day / n_low), day % n_low), F.lit([n_high, n_low])
        )
        moved = let(
            permuted, lambda new: first_day + (new[0] * n_low + new[1]).cast("int")
        )
        written = let(
            moved, lambda date: by_layout(lambda name: F.date_format(date, name))
        )
        return F.when(day.between(0, n_high * n_low - 1), written)

    parsed = by_layout(lambda name: F.try_to_date(value, name))
    return let(F.datediff(parsed, first_day), replacement)


def _pseudonymize_email(value: Column, cipher: Cipher) -> Column:
    """Everything but the top-level domain."""
    ending = F.concat(F.lit("."), F.substring_index(value, ".", -1))
    return F.concat(
        _permute_text(F.left(value, F.length(value) - F.length(ending)), cipher), ending
    )


def _pseudonymize_hex_secret(value: Column, cipher: Cipher) -> Column:
    def in_case(scrambled: Column) -> Column:
        return F.when(value == F.lower(value), scrambled).otherwise(F.upper(scrambled))

    return let(_permute_text(F.lower(value), cipher, (HEX_DIGITS,)), in_case)


# Each kind's pattern, and its pseudonym, which is null for a value that does not validate.
PII_TYPES: dict[str, tuple[str, Callable[[Column, Cipher], Column]]] = {
    "email": (
        r"[\p{L}\p{N}._%+-]{1,64}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
        _pseudonymize_email,
    ),
    "hex_secret": (r"[0-9a-f]{32,128}|[0-9A-F]{32,128}", _pseudonymize_hex_secret),
    "iban": (
        r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?",
        _pseudonymize_iban,
    ),
    "card": (
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
        _pseudonymize_card,
    ),
    "phone": (
        rf"{NORTH_AMERICAN_PHONE}|\+[1-9](?:[ ()-]{{0,2}}\d){{7,14}}",
        _pseudonymize_phone,
    ),
    "social_security": (r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    "ip_address": (rf"{OCTET}(?:\.{OCTET}){{3}}", _pseudonymize_ip_address),
    "date": ("|".join(DATE_LAYOUTS.values()), _pseudonymize_date),
}
PII_PATTERN = f"{LEFT_BOUNDARY}(?:{'|'.join(pattern for pattern, _ in PII_TYPES.values())}){RIGHT_BOUNDARY}"


def pseudonymize_text(text: Column, secret: str, reverse: bool = False) -> Column:
    """A struct of the ``text`` with pseudonyms, and the ``kinds`` of the values replaced, in order.

    ``reverse`` turns pseudonyms back into the values. So can anyone who has the secret or sees the
    query plan, which holds a key derived from it.
    """

    def result(new_text: Column, kinds: Column) -> Column:
        return F.struct(new_text.alias("text"), kinds.alias("kinds"))

    def replaced(value: Column) -> Column:
        def as_kind(kind: str, pattern: str, pseudonym: Callable) -> Column:
            key = F.lit(hashlib.sha256(f"{kind}:{secret}".encode()).hexdigest())
            new = pseudonym(
                value, lambda s, radices: feistel.permute(s, radices, key, reverse)
            )
            found = F.struct(
                F.lit(kind).alias("kind"), value.alias("old"), new.alias("new")
            )
            return F.when(value.rlike(f"^(?:{pattern})$"), found)

        return F.coalesce(*(as_kind(kind, *rule) for kind, rule in PII_TYPES.items()))

    def rewritten(found: Column) -> Column:
        values = F.transform(
            found, lambda value: F.coalesce(value["new"], value["old"])
        )
        valid = F.filter(found, lambda value: value["new"].isNotNull())
        return result(_interleave(F.split(text, PII_PATTERN), values), valid["kind"])

    candidates = F.regexp_extract_all(text, F.lit(PII_PATTERN), 0)
    # Most texts have no digit and no @, and this test is far cheaper than the patterns.
    searched = F.when(
        text.rlike("[0-9@]"), let(F.transform(candidates, replaced), rewritten)
    )
    return searched.otherwise(result(text, F.array().cast("array<string>")))


def pseudonymize(
    docs: DataFrame, secret: str, kinds_column: str | None = None, reverse: bool = False
) -> DataFrame:
    """Replace the personal data in ``text``, and list its kinds in ``kinds_column`` if given.

    Covers e-mail addresses, hexadecimal secrets, IBANs, card, phone and social security numbers,
    IPv4 addresses and dates. Values that fail validation, and all other text, stay as they are.

    It works row by row on whole texts, without a shuffle. Null and empty texts stay so, repeated
    rows stay repeated, and other columns pass through, whatever their names.
    """
    cleaned = pseudonymize_text(F.col("text"), secret, reverse)
    both = docs.select(F.struct("*").alias("row"), cleaned.alias("cleaned"))
    row = F.col("row").withField("text", F.col("cleaned.text"))
    if kinds_column:
        row = row.withField(kinds_column, F.col("cleaned.kinds"))
    return both.select(row.alias("row")).select("row.*")
