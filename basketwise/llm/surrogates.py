"""Keyed pseudonymization: surrogates that preserve an entity's type, script, gender and format but hide its value."""

import hashlib
import hmac
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketwise.llm.columns import interleave, let
from basketwise.llm.personal_data import (
    DIALLING_PREFIX,
    GivenNames,
    iban_remainder,
    luhn_sum,
)

# Each character is replaced from the first matching alphabet. Vowels map to vowels to keep names pronounceable.
ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouyà-æè-ïò-öø-ü]": "aeiou",
    r"\p{IsLatin}": "bcdfghklmnprstvz",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфх",
    "[αεηιουωάέήίόύώ]": "αεηιο",
    r"\p{IsGreek}": "βγδθκλμνπρτφχ",
    r"\p{IsArabic}": "بتجحدرسعفقكلمنه",
    r"\p{IsHebrew}": "אבגדהזחטלסעקרשת",
    r"\p{IsArmenian}": "աբգդելկմնոպսվտր",
    r"\p{IsDevanagari}": "कखगचजटतदनपबमयरलस",
    r"\p{IsThai}": "กขคงจชดตทนบปมรลส",
    r"\p{IsHangul}": "가나다라마바사아자차카타파하",
    r"\p{IsHiragana}": "あいうえおかきくけこさしすせそ",
    r"\p{IsKatakana}": "アイウエオカキクケコサシスセソ",
    r"\p{IsHan}": "山川木林田中大小天石文明安平東西",
    r"\p{L}": "abcdefghijklmnopqrstuvwxyz",
}
# Gendered family name suffixes, which surrogates preserve.
GENDER_ENDING = "(?<=..)(?:ова|ева|ина|ская|ов|ев|ин|ский|ος|ου|ης|ας|ová|ova|ska|ski)$"
HEX_DIGITS = "0123456789abcdef"
SHA256_BLOCK_BYTES = 64


def generate_surrogate(
    kind: Column,
    value: Column,
    attempt: Column,
    key: bytes,
    pad_count: int,
    given_names: GivenNames,
) -> Column:
    """Generate a surrogate for an entity's value, using a different seed for each attempt.

    The length is preserved unless ``pad_count`` is nonzero, which enlarges the value space once the surrogates of that
    length are exhausted. A given name has only one surrogate, from a keyed rotation of the names with the same script
    and gender. An IPv6 address keeps its zeros, so that its surrogate supports the same abbreviated forms.
    """

    def generate_from_seed(seed: Column) -> Column:
        def randomize_middle(
            prefix_pattern: str, suffix_pattern: str, padding: str
        ) -> Column:
            prefix, suffix = (
                F.regexp_extract(value, pattern, 0)
                for pattern in (prefix_pattern, suffix_pattern)
            )
            middle = F.substring(
                value,
                F.length(prefix) + 1,
                F.length(value) - F.length(prefix) - F.length(suffix),
            )
            return F.concat(
                prefix,
                _randomize_characters(
                    F.concat(F.lit(padding * pad_count), middle), seed
                ),
                suffix,
            )

        return (
            F.when(kind == "email", randomize_middle("^", r"\.[^.]+$", "ba"))
            .when(
                kind == "iban",
                let(randomize_middle("^....", "$", "0"), _with_iban_check_digits),
            )
            .when(
                kind == "ipv6",
                _randomize_characters(value, seed, {"[^0]": HEX_DIGITS[1:]}),
            )
            .when(kind == "mac", _randomize_characters(value, seed, {".": HEX_DIGITS}))
            .when(kind == "ip", _generate_ip_address(value, seed, pad_count))
            .when(
                kind == "card",
                let(randomize_middle("^3.|^.", "$", "0"), _with_luhn_check_digit),
            )
            .when(kind.isin("ssn", "phone"), randomize_middle("^.", "$", "0"))
            .when(
                kind == "given_name",
                F.try_element_at(_build_given_name_map(key, given_names), value),
            )
            .otherwise(randomize_middle("^", GENDER_ENDING, "ba"))
        )

    return let(
        hmac_sha256(F.concat_ws(":", kind, attempt.cast("string"), value), key),
        generate_from_seed,
    )


def apply_mention_format(mention: Column, kind: Column, surrogate: Column) -> Column:
    """Format a surrogate with the mention's casing, separators and dialling prefix."""
    gaps = F.split(F.regexp_replace(mention, DIALLING_PREFIX, ""), "[0-9]")
    number = F.concat(
        F.regexp_extract(mention, DIALLING_PREFIX, 0),
        interleave(gaps, F.split(surrogate, "")),
    )

    def match_case(original: Column, replacement: Column) -> Column:
        return F.when(original != F.lower(original), F.upper(replacement)).otherwise(
            replacement
        )

    word = F.array_join(
        F.zip_with(F.split(mention, ""), F.split(surrogate, ""), match_case), ""
    )

    def format_identifier(char_pattern: str, characters: Column) -> Column:
        formatted = interleave(F.split(mention, char_pattern), F.split(characters, ""))
        return F.when(mention.rlike("[A-Z]"), F.upper(formatted)).otherwise(formatted)

    return (
        F.when(kind.isin("card", "ssn", "phone"), number)
        .when(kind.isin("iban", "mac"), format_identifier("[^ :]", surrogate))
        .when(
            kind == "ipv6", format_identifier("[^0:]", F.replace(surrogate, F.lit("0")))
        )
        .otherwise(word)
    )


def hmac_sha256(message: Column, key: bytes) -> Column:
    """Compute the HMAC-SHA-256 (RFC 2104) of a message as a hex string."""
    block = (
        hashlib.sha256(key).digest() if len(key) > SHA256_BLOCK_BYTES else key
    ).ljust(SHA256_BLOCK_BYTES, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in block)) for pad in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(
            outer_key, F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
        ),
        256,
    )


def _random_index(seed: Column, position: Column, bound: Column) -> Column:
    """Return a pseudorandom integer in ``[0, bound)``, independent for each position."""
    digest = F.sha2(F.concat(seed, position.cast("string")), 256)
    return (F.conv(F.substring(digest, 1, 12), 16, 10).cast("long") % bound).cast("int")


def _randomize_characters(
    text: Column, seed: Column, alphabets: Mapping[str, str] = ALPHABETS
) -> Column:
    """Replace every letter and digit with a pseudorandom one from the same character class."""

    def randomize_character(character: Column, position: Column) -> Column:
        matches = [
            F.when(character.rlike(pattern), letters)
            for pattern, letters in alphabets.items()
        ]
        alphabet = F.coalesce(*matches, character)
        return let(
            alphabet,
            lambda letters: F.substring(
                letters, _random_index(seed, position, F.length(letters)) + 1, 1
            ),
        )

    return F.array_join(
        F.transform(F.regexp_extract_all(text, F.lit("(?s)."), 0), randomize_character),
        "",
    )


def _generate_ip_address(value: Column, seed: Column, pad_count: int) -> Column:
    def randomize_octet(octet: Column, position: Column) -> Column:
        low, high = (
            F.lit(bounds)[F.length(octet) - 1]
            for bounds in ([1, 10, 100], [10, 100, 256])
        )
        return (
            _random_index(seed, position, F.lit(256))
            if pad_count
            else low + _random_index(seed, position, high - low)
        ).cast("string")

    return F.array_join(F.transform(F.split(value, r"\."), randomize_octet), ".")


def _with_luhn_check_digit(number: Column) -> Column:
    payload = F.left(number, F.length(number) - 1)
    return F.concat(
        payload,
        F.pmod(-luhn_sum(F.concat(payload, F.lit("0"))), F.lit(10)).cast("string"),
    )


def _with_iban_check_digits(account: Column) -> Column:
    check_digits = 98 - iban_remainder(F.overlay(account, F.lit("00"), 3))
    return F.overlay(account, F.lpad(check_digits.cast("string"), 2, "0"), 3)


def _build_given_name_map(key: bytes, given_names: GivenNames) -> Column:
    pairs = []
    for pool in given_names.pools:
        permuted = sorted(
            map(str.lower, pool),
            key=lambda name: hmac.digest(key, name.encode(), "sha256"),
        )
        pairs += [
            f"{name}:{successor}"
            for name, successor in zip(permuted, [*permuted[1:], permuted[0]])
        ]
    return F.str_to_map(F.lit(",".join(pairs)))
