"""Regex patterns for candidate secrets, and the features a random forest uses to filter out false positives."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECRET_WORDS = "auth bearer credential key passphrase passwd password pwd secret token"
SECRET_NAME_PATTERN = rf"(?i:{'|'.join(SECRET_WORDS.split())})[A-Za-z_]{{0,6}}"
TOKEN = r"[A-Za-z0-9+/_-]"
UNQUOTED = r"""[!-~&&[^"'`,;:=()]]"""
QUOTES = "\"'`"
SIGN = r"(?:[:=]|=>)[ \t]{0,8}"
OPTION = "--(?:password|secret|token|api-key) "
ASSIGNMENT_PATTERN = f"{SIGN}[{QUOTES}]?"
SECRET_ASSIGNMENT_PATTERN = (
    rf"(?:{SECRET_NAME_PATTERN}[{QUOTES}]?\]?[ \t]{{0,8}}:?{SIGN}|{OPTION})"
)
URL_USER = r"://[^\s/:@]{0,32}:"
URL_PARAMETER = r"[?&][\w.-]{1,32}="
PEM_BOUNDARY_TEMPLATE = "-----{} [A-Z0-9 ]{{1,40}}-----"
# Order matters: the first matching pattern takes precedence.
LONG_CANDIDATE_PATTERNS = {
    "armoured block": PEM_BOUNDARY_TEMPLATE.format("BEGIN")
    + r"(?:[\s!-,.-~]++|-(?!----))*+"
    + PEM_BOUNDARY_TEMPLATE.format("END"),
    "password in a URL": rf"(?<=:)(?<={URL_USER})[!-~&&[^/@]]{{4,}}+(?=@)",
    "parameter of a URL": rf"""(?<==)(?<={URL_PARAMETER})[!-~&&[^"'`,;:=()\&#]]{{8,}}+""",
    "content of an element": r"(?<=\w>)[!-~&&[^<>]]{8,}+(?=</)",
    "value of an option": rf"""(?<={OPTION}["']?)(?!-)[!-~&&[^"'`]]{{8,}}+""",
    "assigned value": rf"(?<={ASSIGNMENT_PATTERN})(?<!{URL_PARAMETER})(?!//){UNQUOTED}{{8,}}+",
    "long token with a digit or an inner capital": rf"(?={TOKEN}[a-z+/_-]*+[0-9A-Z]){TOKEN}{{16,}}+"
    rf"(?:\.{TOKEN}{{16,}}+){{0,2}}(?!\p{{L}})",
}
BASE64_PADDING_PATTERN = r"(?:={1,2}+(?![!-~&&[^\"'`,;)\&]]|[\"'`][A-Za-z0-9]))?"
# Matches the contents of a single-line quoted string, allowing escaped and doubled quotes.
QUOTED_VALUE_PATTERN = "|".join(
    rf"(?<={q})(?:(?:[^{q}\\\n]++|\\.|{q}{q})++|[^{q}\n]++)(?={q}(?!\w))"
    for q in QUOTES
)
# After a secret keyword, a value of any length is a candidate.
SHORT_CANDIDATE_PATTERNS = {
    "parameter of a URL": rf"(?<==)(?<={SECRET_NAME_PATTERN}=)(?<={URL_PARAMETER})[{UNQUOTED}&&[^\&#]]++",
    "content of an element": rf"(?<=>)(?<={SECRET_NAME_PATTERN}>)[!-~&&[^<>]]++(?=</)",
    "value of an option": rf"(?<=[dnty] )(?<={OPTION})(?!-)[!-~&&[^{QUOTES}]]++",
    "assigned value": rf"(?<!\w )(?<={SIGN})(?<={SECRET_ASSIGNMENT_PATTERN})(?<!{URL_PARAMETER})(?!//|>){UNQUOTED}++",
}
QUOTED_SECRET_PATTERN = (
    f"(?<=[{QUOTES}])(?<={SECRET_ASSIGNMENT_PATTERN}.)(?:{QUOTED_VALUE_PATTERN})"
)
LONG = "|".join(LONG_CANDIDATE_PATTERNS.values())
SHORT = "|".join(SHORT_CANDIDATE_PATTERNS.values())
CANDIDATE_PATTERN = rf"(?<![\p{{L}}\p{{N}}+/_-])(?:{QUOTED_SECRET_PATTERN}|(?:(?=[!-~]{{8}})(?:{LONG})|{SHORT}){BASE64_PADDING_PATTERN})"
# Outer candidates can contain others (e.g. a quoted URL with a password); the inner pattern matches the nested ones.
OUTER_CANDIDATE_PATTERN = (
    f"(?<=[{QUOTES}])(?:{QUOTED_SECRET_PATTERN}|(?<={SIGN}.)(?:{QUOTED_VALUE_PATTERN})(?<!{SIGN}[{QUOTES}][^{QUOTES}]{{0,7}}))"
    f"|{LONG_CANDIDATE_PATTERNS['armoured block']}"
)
INNER_CANDIDATE_PATTERN = rf"{CANDIDATE_PATTERN}|\A(?!//){UNQUOTED}{{8,}}+"
CONTEXT_CHARS = 40

# Documented prefixes of well-known key and token formats.
ISSUER_PREFIXES = "AKIA ASIA AIza ghp_ gho_ ghs_ github_pat_ glpat- xoxb- xoxp- sk_live_ rk_live_ sk- npm_ hf_ eyJ"
PRIVATE_KEY_HEADER = "-----BEGIN [A-Z0-9 ]{0,20}PRIVATE KEY"
# The most frequent letter bigrams in English, German, French and Spanish.
COMMON_BIGRAMS = (
    "ad ai al an ar as at au be bl ce ch ci co de di do ea ed ei el en er es et eu ge ha he hi ic ie in io is it la le "
    "li ll ly ma me nd ne ng nt of on or os ou pa qu ra re ri ro sc se sh si st ta te th ti to tr ue un ur ve"
)
# Common words in identifiers, file names and placeholders.
DICTIONARY = (
    "abstract access account admin api application auth base bucket build cache change client code config connection "
    "content context controller create data default dummy enable env environment error event example factory false "
    "field file get handler here hidden host index insert item java key list local main manager message model module "
    "name none null number object password path placeholder private project provider public redacted replace request "
    "required resource response sample secret server service session set settings source src storage string system "
    "test token true type undefined update user util value version your"
)
NON_SECRET_WORDS = (
    "base64 checksum commit digest etag example hash id integrity md5 revision sha sha1 sha256 ssh-ed25519 ssh-rsa "
    "uuid version"
)
SAMPLE_PATH_WORDS = "doc example fixture lock mock readme sample test"
SETTINGS_PATH_WORDS = "conf credential deploy env properties secret settings"


def issuer(value: Column) -> Column:
    """Extract the value's known issuer prefix, or an empty string if it has none."""
    return F.regexp_extract(
        value, f"^(?:{_build_alternation(ISSUER_PREFIXES)}|{PRIVATE_KEY_HEADER})", 0
    )


def features(value: Column, before: Column, after: Column, path: Column) -> Column:
    """Build a candidate's numeric feature array from its value, surrounding text and file path."""
    length = F.greatest(F.length(value), F.lit(1))
    lower_value = F.lower(value)
    before = F.lower(F.substring_index(F.right(before, F.lit(CONTEXT_CHARS)), "\n", -1))
    after = F.lower(F.substring_index(F.left(after, F.lit(CONTEXT_CHARS)), "\n", 1))
    non_secret_pattern = (
        f"(?<![a-z])(?:{_build_alternation(NON_SECRET_WORDS)})(?![a-z])"
    )
    secret_pattern = (
        f"(?:{_build_alternation(SECRET_WORDS)})[a-z_]{{0,6}} *[^a-z0-9]{{1,6}} *$"
    )
    is_url_password = before.rlike(f"{URL_USER}$") & after.startswith("@")

    def match_rate(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)) / length

    feature_columns = {
        "length": length,
        "digits": match_rate(value, "[0-9]"),
        "capitals": match_rate(value, "[A-Z]"),
        "separators": match_rate(value, "[_./-]"),
        "spaces": match_rate(value, " "),
        "is a URL": value.contains("://"),
        "brackets": value.rlike(r"[<>{}\[\]]"),
        "has an issuer's prefix": issuer(value) != "",
        "is a certificate or public key": value.startswith("-----BEGIN ")
        & (issuer(value) == ""),
        "changes between kinds of character": match_rate(
            value, "[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"
        ),
        "steps to the same character": match_rate(value, r"(.)(?=\1)"),
        "steps that are common in words": match_rate(
            lower_value, f"(?={_build_alternation(COMMON_BIGRAMS)})"
        ),
        "dictionary coverage": 1
        - F.length(F.regexp_replace(lower_value, _build_alternation(DICTIONARY), ""))
        / length,
        "path of a sample": F.lower(path).rlike(_build_alternation(SAMPLE_PATH_WORDS)),
        "path of settings": F.lower(path).rlike(
            _build_alternation(SETTINGS_PATH_WORDS)
        ),
        "is assigned": before.rlike(f"{ASSIGNMENT_PATTERN}$"),
        "is a parameter of a URL": before.rlike(f"{URL_PARAMETER}$"),
        "follows a word for a secret, or a URL's user": before.rlike(secret_pattern)
        | is_url_password,
        "follows a harmless word": before.rlike(
            f"{non_secret_pattern}[^a-z0-9]{{1,6}}$"
        ),
        "precedes a harmless word": after.rlike(non_secret_pattern),
    }
    return F.array(*(feature.cast("double") for feature in feature_columns.values()))


def _build_alternation(words: str) -> str:
    return "|".join(sorted(words.split(), key=len, reverse=True))
