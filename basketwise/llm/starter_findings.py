"""Synthetic labelled findings to bootstrap a secret scanner until a team has triaged findings of its own.

All values are randomly generated in the documented formats of credentials and common false positives. None is real.
"""

import string
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.llm.secret_features import (
    COMMON_BIGRAMS,
    DICTIONARY,
    NON_SECRET_WORDS,
    ISSUER_PREFIXES,
    QUOTES,
    SECRET_WORDS,
    URL_PARAMETER,
    URL_USER,
)

HEX = "0123456789abcdef"
BASE32 = string.ascii_uppercase + "234567"
BASE62 = string.ascii_letters + string.digits
SYLLABLES = [
    *COMMON_BIGRAMS.split(),
    *(first + second for first in "bfgjkmvwz" for second in "aeiou"),
]
PLAIN_PATHS = ["", "crawl", "src/app.py", "notes.txt"]
SETTINGS_PATHS = [".env", "config/production.yml", "deploy/run.sh"]
PRIVATE_BLOCKS = [
    "PRIVATE KEY",
    "RSA PRIVATE KEY",
    "EC PRIVATE KEY",
    "OPENSSH PRIVATE KEY",
    "PGP PRIVATE KEY BLOCK",
]
PUBLIC_BLOCKS = [
    "CERTIFICATE",
    "CERTIFICATE REQUEST",
    "PUBLIC KEY",
    "PGP PUBLIC KEY BLOCK",
    "PGP SIGNATURE",
]
SAMPLE_PATHS = ["README.md", "tests/fixtures.py", "docs/setup.md", "package-lock.json"]
FILLER_WORDS = "a the is of to not must be for enter invalid missing please".split()
CODE_TEMPLATES = [
    "https://%s.com/%s/v%s",
    "redis://%s.%s:%s/0",
    "%s(%s, %s)",
    "%s:%s;top:%spx",
    "$(%s %s)",
    "{{ %s.%s }}",
]


def generate_starter_findings(spark: SparkSession, num_rows: int = 6000) -> DataFrame:
    """Generate deterministic findings with columns ``value``, ``before``, ``after``, ``path`` and ``is_secret``."""
    salts, shared_columns = count(), {}

    def register_column(name: str, value: Column) -> Column:
        """Register a reused expression as a column, so that it appears only once in the query plan."""
        shared_columns[name] = value
        return F.col(name)

    def rand_int(bound: int, *position: Column) -> Column:
        return F.pmod(
            F.xxhash64("id", F.lit(next(salts)), *position), F.lit(bound)
        ).cast("int")

    def rand_choice(choices: Sequence[str], *position: Column) -> Column:
        return F.split(F.lit("\t".join(choices)), "\t")[
            rand_int(len(choices), *position)
        ]

    def rand_str(
        choices: Sequence[str], min_items: int, max_items: int, separator: str = ""
    ) -> Column:
        positions = F.sequence(
            F.lit(1), min_items + rand_int(max_items - min_items + 1)
        )
        return F.array_join(
            F.transform(positions, lambda position: rand_choice(choices, position)),
            separator,
        )

    def one_of(*options: Column) -> Column:
        return F.elt(rand_int(len(options)) + 1, *options)

    def rand_pem_block(labels: Sequence[str]) -> Column:
        body = F.repeat(
            F.concat(rand_str(BASE62 + "+/", 64, 76), F.lit("\n")), 1 + rand_int(30)
        )
        return F.printf(
            F.lit("-----BEGIN %1$s-----\n%2$s-----END %1$s-----"),
            rand_choice(labels),
            body,
        )

    words = DICTIONARY.split()
    assignment_ops = ["=", " = ", ' = "', ": ", '": "', "='", "' => '"]
    prose = register_column(
        "prose", F.concat(rand_str([*SYLLABLES, " ", " ", " the "], 0, 15), F.lit(" "))
    )
    key_templates = [
        *(f"%s{op}" for op in assignment_ops),
        "?%s=",
        "<%s>",
        "--password ",
    ]
    secret_context = register_column(
        "keyed",
        F.concat(
            prose,
            F.printf(rand_choice(key_templates), rand_choice(SECRET_WORDS.split())),
        ),
    )
    url_param_context = F.concat(
        prose,
        rand_choice(["/watch?", "/?page=2&"]),
        rand_str(SYLLABLES, 1, 3),
        F.lit("="),
    )
    non_secret_context = register_column(
        "labelled",
        F.concat(
            prose,
            rand_choice(NON_SECRET_WORDS.split()),
            rand_choice([" ", *assignment_ops]),
        ),
    )
    assignment_context = register_column(
        "assigned",
        F.concat(prose, rand_str(SYLLABLES, 2, 4), rand_choice(assignment_ops)),
    )
    any_context = register_column(
        "anywhere", one_of(prose, prose, secret_context, assignment_context)
    )
    quoted_ops = ['="', ' = "', '": "', "='", "' => '", ": `"]
    quoted_secret_context = register_column(
        "quoted_key",
        F.concat(prose, rand_choice(SECRET_WORDS.split()), rand_choice(quoted_ops)),
    )
    quoted_context = register_column(
        "quoted", F.concat(prose, rand_str(SYLLABLES, 2, 4), rand_choice(quoted_ops))
    )
    phrase = register_column(
        "phrase",
        F.concat(
            rand_str(SYLLABLES, 2, 4),
            F.lit(" "),
            rand_str([*SYLLABLES, *[" "] * 40], 4, 16),
        ),
    )
    sentence = register_column(
        "sentence",
        F.concat(
            F.initcap(rand_choice(words)),
            F.lit(" "),
            rand_str([*words, *FILLER_WORDS * 6], 1, 7, " "),
        ),
    )
    short_word = register_column(
        "short_word", F.concat(rand_str(SYLLABLES, 1, 2), rand_choice(["", *"nrstx"]))
    )
    code = F.printf(
        rand_choice(CODE_TEMPLATES),
        rand_choice(words),
        rand_choice(words),
        rand_str(string.digits, 1, 4),
    )
    long_word = register_column("long_word", rand_str(SYLLABLES, 8, 14))
    camel_case = F.replace(F.initcap(rand_str(words, 3, 5, " ")), F.lit(" "))
    identifier = register_column(
        "compound", one_of(camel_case, F.upper(rand_str(words, 3, 5, "_")))
    )
    placeholder = F.printf(rand_choice(["${%s}", "<%s>", "{{%s}}"]), identifier)
    date_like = rand_str(["01", "12", "2024", "555"], 3, 5, "-")
    secrets = [
        (
            F.concat(
                rand_choice(["AKIA", "ASIA"]),
                one_of(rand_str(BASE32, 16, 16), rand_str(BASE32[:26], 16, 16)),
            ),
            any_context,
        ),
        (
            F.concat(rand_choice(ISSUER_PREFIXES.split()), rand_str(BASE62, 20, 80)),
            one_of(any_context, non_secret_context),
        ),
        (rand_str(HEX, 12, 64), secret_context),
        (rand_str(BASE62 + "+/", 20, 64), any_context),
        (
            one_of(
                rand_str(BASE62 + "!@#$%&*", 8, 20),
                rand_str(string.ascii_lowercase + string.digits, 8, 32),
            ),
            secret_context,
        ),
        (
            F.concat(
                F.initcap(rand_str(SYLLABLES, 3, 5)),
                rand_str(string.digits, 1, 4),
                rand_choice(["", "!", "#"]),
            ),
            secret_context,
        ),
        (rand_pem_block(PRIVATE_BLOCKS), any_context),
        (rand_str(BASE62 + "!@#$%&*,;:=() ", 6, 24), quoted_secret_context),
        (
            one_of(
                rand_str(BASE62, 5, 7),
                F.concat(
                    short_word,
                    rand_str(string.digits, 1, 3),
                    rand_choice(["", *"!QZx"]),
                ),
            ),
            secret_context,
        ),
        (
            F.concat(
                one_of(phrase, F.initcap(phrase)), rand_choice(["", "", " 7", "42!"])
            ),
            quoted_secret_context,
        ),
        (
            rand_str(BASE62, 6, 20),
            F.concat(prose, F.lit("mysql://"), short_word, F.lit(":")),
        ),
    ]
    false_positives = [
        (rand_str(HEX, 16, 64), one_of(non_secret_context, prose)),
        (
            F.concat_ws("-", *(rand_str(HEX, size, size) for size in (8, 4, 4, 4, 12))),
            one_of(non_secret_context, prose, assignment_context),
        ),
        (rand_str(BASE62 + "+/", 24, 88), non_secret_context),
        (F.concat(identifier, rand_choice(["", "", "2", "64"])), any_context),
        (
            one_of(
                *(rand_str(words, 2, 4, separator) for separator in ("_", ".", "")),
                rand_str([*words, "v1"], 3, 6, "/"),
            ),
            any_context,
        ),
        (
            one_of(placeholder, F.repeat(rand_choice("xX*0"), 8 + rand_int(32))),
            secret_context,
        ),
        (
            one_of(
                long_word, F.upper(long_word), F.concat(long_word, F.initcap(long_word))
            ),
            one_of(prose, assignment_context),
        ),
        (
            one_of(rand_str(SYLLABLES, 4, 8), F.initcap(rand_str(SYLLABLES, 4, 8))),
            assignment_context,
        ),
        (
            one_of(rand_str(string.digits, 8, 24), date_like),
            one_of(prose, non_secret_context, assignment_context),
        ),
        (rand_pem_block(PUBLIC_BLOCKS), any_context),
        (rand_str(BASE62 + "_-", 8, 40), url_param_context),
        (
            one_of(
                rand_choice(words),
                F.initcap(rand_choice(words)),
                short_word,
                rand_str(BASE62 + "{[*$\\", 1, 2),
                rand_choice(FILLER_WORDS),
            ),
            secret_context,
        ),
        (
            one_of(sentence, F.lower(sentence), code),
            one_of(quoted_context, quoted_secret_context),
        ),
        (
            one_of(
                phrase,
                F.initcap(phrase),
                F.concat(date_like, rand_choice(["T10:30:00Z", " 08:15"])),
            ),
            quoted_context,
        ),
    ]
    categories = [*secrets, *false_positives]
    category_index = (F.col("id") % len(categories)).cast("int")
    is_secret = category_index < len(secrets)
    any_path = rand_choice([*PLAIN_PATHS, *PLAIN_PATHS, *SETTINGS_PATHS, *SAMPLE_PATHS])
    typical_path = F.when(is_secret, rand_choice(SETTINGS_PATHS)).otherwise(
        rand_choice(SAMPLE_PATHS)
    )
    trailing_comment = F.when(~is_secret & (rand_int(8) == 0), " # example").otherwise(
        ""
    )
    findings = spark.range(num_rows, numPartitions=1)
    for name, expr in shared_columns.items():
        findings = findings.withColumn(name, expr)
    findings = findings.select(
        F.elt(category_index + 1, *(value for value, _ in categories)).alias("value"),
        F.elt(category_index + 1, *(before for _, before in categories)).alias(
            "before"
        ),
        F.concat(trailing_comment, F.lit(" "), prose).alias("after"),
        one_of(any_path, any_path, typical_path).alias("path"),
        is_secret.alias("is_secret"),
        rand_choice(["@localhost", "@db.example.org"]).alias("host"),
    )
    value, before = F.col("value"), F.col("before")
    escaped = F.when(
        before.rlike(f"{URL_PARAMETER}$"), F.regexp_replace(value, "[&#]", "%26")
    ).otherwise(value)
    closing_tag = F.replace(
        F.regexp_extract(before, "<[a-z]+>$", 0), F.lit("<"), F.lit("</")
    )
    closing_quote = F.regexp_extract(before, f"[{QUOTES}]$", 0)
    host = F.when(before.rlike(f"{URL_USER}$"), F.col("host")).otherwise("")
    after = F.concat(closing_tag, closing_quote, host, "after")
    return findings.withColumns({"value": escaped, "after": after}).drop("host")
