"""Detect personally identifiable information (PII) in text and normalise mentions to canonical entities."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketwise.llm.columns import let, total

# Common given names, by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): "Alice Anna Barbara Camille Carmen Claire Elizabeth Emily Emma Greta Isabel Jane Jennifer "
    "Julia Laura Linda Lucía Maria Marie Mary Olivia Sabine Sarah Sofia Sophie Susan Ursula",
    (
        "latin",
        "male",
    ): "Carlos Charles Daniel David Diego François Hans Jacques James Javier John José Juan Klaus "
    "Lukas Michael Miguel Paul Peter Pierre Richard Robert Stefan Thomas William Wolfgang",
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
    (
        "greek",
        "male",
    ): "Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Χρήστος",
}
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sra"
NAME_PARTICLES = "da de del den der di du la le van von"

WORD_START = r"(?<![\p{L}\p{N}_])"
WORD_END = r"(?![\p{L}\p{N}_])"
OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
# Phone number prefix: an international country code or the national trunk zero.
DIALLING_PREFIX = r"^\+[0-9]{1,3}(?![0-9])(?: ?\(0\))?|^\+[0-9]|^0(?![0-9]{2}[.-])"
# Matched only when no other digit groups are adjacent, to avoid false positives in numeric tables.
NATIONAL_PHONE_PATTERNS = {
    "France": r"0[1-9](?:[ .][0-9]{2}){4}",
    "Germany": r"0[1-9][0-9]{1,3}[ /][0-9]{6,8}",
    "North America": r"[2-9][0-9]{2} [2-9][0-9]{2} [0-9]{4}",
    "United Kingdom": r"0[1-9][0-9]{1,2} [0-9]{3,4} [0-9]{4}",
}
HEX = "[0-9A-Fa-f]"
HEXTET = f"(?::{HEX}{{1,4}})"
# Order matters: the first matching pattern takes precedence.
ALPHANUMERIC_PII_PATTERNS = {
    "email": r"[\p{L}\p{N}_][\p{L}\p{N}_.%+-]{0,63}+@[\p{L}\p{N}-]{1,63}(?:\.[\p{L}\p{N}-]{1,63}){0,8}\.\p{L}{2,24}",
    "iban": r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}"
    r"| [A-Z0-9]{4}(?: (?=[A-Z]{0,3}[0-9])[A-Z0-9]{4}){1,6}(?: (?=[A-Z]{0,3}[0-9])[A-Z0-9]{1,4}))",
    "ipv6": f"[23Ff]{HEX}{{3}}(?:{HEXTET}{{7}}|{HEXTET}{{0,5}}:{HEXTET}{{1,6}})",
    "mac": f"{HEX}{{2}}(?::{HEX}{{2}}){{5}}",
}
NUMERIC_PII_PATTERNS = {
    "ip": rf"(?<![0-9]\.)(?:{OCTET}\.){{3}}{OCTET}(?!\.[0-9])",
    "card": r"[2-6][0-9]{3}(?:[0-9]{9,15}|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5})",
    "ssn": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "phone": r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)[ .-]?|[0-9]{3}[.-])[0-9]{3,4}[ .-][0-9]{4}"
    r"|\+[0-9]{1,3} ?\(0\)(?:[ .-]?[0-9]){7,12}|\+[0-9](?:[ .-]?[0-9]){7,14}|[2-9][0-9]{2}-[0-9]{4}"
    rf"|(?<![0-9][ .,/-])(?:{'|'.join(NATIONAL_PHONE_PATTERNS.values())})(?![ .,/-][0-9])",
}
PII_PATTERNS = ALPHANUMERIC_PII_PATTERNS | NUMERIC_PII_PATTERNS
# The lookahead avoids trying the numeric patterns on ordinary words.
STRUCTURED_PII_PATTERN = (
    "|".join(ALPHANUMERIC_PII_PATTERNS.values())
    + "|(?=[0-9+(])(?:"
    + "|".join(NUMERIC_PII_PATTERNS.values())
    + ")"
)

NAME_PATTERN = r"\p{Lu}\p{Ll}[\p{Lu}\p{Ll}]*+"
TITLE, PARTICLE = ("|".join(words.split()) for words in (TITLES, NAME_PARTICLES))


@dataclass(frozen=True)
class GivenNames:
    """Given names used to detect people, grouped into ``pools`` by script and gender. Surrogates come from the same pool."""

    pools: Sequence[Sequence[str]] = tuple(
        names.split() for names in GIVEN_NAMES.values()
    )

    def __post_init__(self) -> None:
        names = [name for pool in self.pools for name in pool]
        if (
            any(len(pool) < 2 for pool in self.pools)
            or len(set(names)) < len(names)
            or not names
        ):
            raise ValueError("give pools of at least two names each, and no name twice")
        if not all(
            name.isalpha() and name.istitle() and len(name) > 1 for name in names
        ):
            raise ValueError("a given name is a capital followed by small letters")

    @property
    def pattern(self) -> str:
        return "|".join(name for pool in self.pools for name in pool)

    @property
    def person(self) -> str:
        """Regex for a person's name: titles or given names, optional initials and particles, then up to three more names."""
        return (
            rf"(?={NAME_PATTERN}\.?[ -](?:\p{{Lu}}|(?:{PARTICLE}) ))"
            rf"(?:(?:(?:{TITLE})\.? ){{1,3}}(?:(?:{self.pattern}) ){{0,3}}|(?:(?:{self.pattern})[ -]){{1,3}})"
            rf"(?:\p{{Lu}}\. ){{0,2}}(?:(?:{PARTICLE}) ){{0,2}}"
            rf"(?:[DO]['’])?{NAME_PATTERN}(?:[ -](?!(?:{TITLE}){WORD_END})(?:[DO]['’])?{NAME_PATTERN}){{0,2}}"
        )


def has_personal_data(text: Column, given_names: GivenNames) -> Column:
    return text.rlike(
        f"{WORD_START}(?:{STRUCTURED_PII_PATTERN}|{given_names.person}){WORD_END}"
    )


def build_mention_pattern(text: Column, given_names: GivenNames) -> Column:
    """Build a per-row regex that matches the PII mentions in ``text``.

    A person is detected by a title or a given name. Each word of the name is then matched throughout the text, so a
    standalone "Schmidt" stays consistent with "Anna Schmidt". All other known given names in that text are matched
    too; otherwise a standalone "Julia" could collide with "Julia" used as the surrogate for "Anna".
    """
    person_mentions = F.concat_ws(
        " ",
        F.regexp_extract_all(
            text, F.lit(WORD_START + given_names.person + WORD_END), 0
        ),
    )
    names = F.array_except(
        F.regexp_extract_all(person_mentions, F.lit(NAME_PATTERN), 0),
        F.lit(TITLES.split()),
    )
    name_patterns = F.transform(
        names, lambda name: F.concat_ws("|", name, F.upper(name))
    )
    name_patterns = let(
        name_patterns,
        lambda patterns: F.when(
            F.size(patterns) > 0, F.array_append(patterns, given_names.pattern)
        ),
    )
    return F.concat(
        F.concat_ws(
            "|", F.lit(f"{WORD_START}(?:{STRUCTURED_PII_PATTERN}"), name_patterns
        ),
        F.lit(f"){WORD_END}"),
    )


def parse_entity(mention: Column, given_names: GivenNames) -> Column:
    """Parse a mention into a struct of its entity ``kind`` and normalised ``value``.

    ``kind`` is null for card numbers and IBANs that fail their checksum, except for IBANs written in groups of four.
    """
    normalized = F.translate(F.lower(mention), " :", "")
    is_iban = mention.contains(" ") | (iban_remainder(normalized) == 1)
    digits = F.regexp_replace(
        F.regexp_replace(mention, DIALLING_PREFIX, ""), "[^0-9]", ""
    )

    def make_entity(kind: str | None, value: Column) -> Column:
        return F.struct(F.lit(kind).cast("string").alias("kind"), value.alias("value"))

    def matches(kind: str) -> Column:
        return mention.rlike(f"^(?:{PII_PATTERNS[kind]})$")

    return (
        F.when(matches("email"), make_entity("email", F.lower(mention)))
        .when(
            matches("iban"),
            F.when(is_iban, make_entity("iban", normalized)).otherwise(
                make_entity(None, normalized)
            ),
        )
        .when(matches("ipv6"), make_entity("ipv6", _expand_ipv6(F.lower(mention))))
        .when(matches("mac"), make_entity("mac", normalized))
        .when(matches("ip"), make_entity("ip", mention))
        .when(
            matches("card"),
            F.when(luhn_sum(digits) % 10 == 0, make_entity("card", digits)).otherwise(
                make_entity(None, digits)
            ),
        )
        .when(matches("ssn"), make_entity("ssn", digits))
        .when(matches("phone"), make_entity("phone", digits))
        .when(
            mention.rlike(f"(?iu)^(?:{given_names.pattern})$"),
            make_entity("given_name", F.lower(mention)),
        )
        .otherwise(make_entity("family_name", F.lower(mention)))
    )


def luhn_sum(digits: Column) -> Column:
    """Compute the Luhn checksum of a digit string. Valid card numbers give a multiple of ten."""

    def weight_digit(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    return total(F.transform(F.split(F.reverse(digits), ""), weight_digit))


def iban_remainder(iban: Column) -> Column:
    """Compute the ISO 7064 mod-97 checksum of an alphanumeric string. Valid IBANs give 1."""
    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    char_values = F.transform(
        F.split(rotated, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )
    return F.aggregate(
        char_values,
        F.lit(0),
        lambda acc, x: (acc * F.when(x < 10, 10).otherwise(100) + x) % 97,
    )


def _expand_ipv6(address: Column) -> Column:
    """Expand an IPv6 address to its 32 hex digits, without separators."""

    def pad_groups(groups: Column) -> Column:
        omitted_zeros = F.repeat(F.lit("0000"), 9 - F.size(groups))
        return F.transform(
            groups,
            lambda group: F.when(group == "", omitted_zeros).otherwise(
                F.lpad(group, 4, "0")
            ),
        )

    return F.array_join(let(F.split(address, ":"), pad_groups), "")
