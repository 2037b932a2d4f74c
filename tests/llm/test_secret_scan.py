"""All credentials in this module are synthetic test data; most are randomly generated."""

import base64
import random
import re

import pytest
from pyspark.sql import functions as F

from basketwise.llm import queries
from basketwise.llm.secret_scan import fit_secret_forest, scan_secrets
from basketwise.llm.starter_findings import BASE32, BASE62, generate_starter_findings
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    documents,
    prose,
    table,
    with_clashing_columns,
)

RNG = random.Random(0)
FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)


def armoured(label, header=""):
    body = base64.encodebytes(random.Random(label).randbytes(1201)).decode()
    return f"-----BEGIN {label}-----\n{header}{body}-----END {label}-----"


SECRETS = {
    "the id is {} now": "AKIA" + "".join(RNG.choices(BASE32, k=16)),
    "export GIT_TOKEN={}\nnext": "ghp_" + "".join(RNG.choices(BASE62, k=36)),
    '{{"api_key": "{}", "n": 1}}': RNG.randbytes(16).hex(),
    "DB_PASSWORD='{}';": "Gr8!vex#Plum92",
    "Authorization: Bearer {}": base64.b64encode(RNG.randbytes(31)).decode(),
    "save this:\n{}\nand go on": armoured("OPENSSH PRIVATE KEY"),
    "{}": armoured(
        "RSA PRIVATE KEY", "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0F\n\n"
    ),
    '{{"private_key": "{}"}}': armoured("PRIVATE KEY").replace("\n", "\\n"),
    "postgres://shop:{}@db.example.com:5432/sales": "Xk29fjq7Lm",
    "redis://:{}@localhost/0": "vex42Q",
    "https://example.com/v1?api_key={}&format=json&page=2": "9f8e7d6c5b4a39281706f5e4d3c2b1a0",
    "connect --password {} --host db": "Zq8!mmT4x2",
    "<password>{}</password>": "Zq8mwT4x2k",
    "'password' => '{}',": "Zq8mwT4x2k",
    "password    =    {}": "Zq8mwT4x2k",
}
NON_SECRETS = [
    f"commit {RNG.randbytes(20).hex()}",
    f"sha256: {RNG.randbytes(32).hex()}",
    "request 123e4567-e89b-42d3-a456-426614174000 failed",
    "password = ${DATABASE_PASSWORD}",
    'token = "your_token_here"',
    "api_key=xxxxxxxxxxxxxxxx",
    "new AbstractRequestHandlerFactory()",
    "INTERNATIONALISATION and Donaudampfschifffahrt, see https://example.com/docs/getting-started/v2",
    "Note: something happened",
    armoured("CERTIFICATE"),
    f"key: {armoured('PUBLIC KEY')}",
    "postgres://user:password@localhost/db and mysql://root:${DATABASE_PASSWORD}@localhost/db",
    "https://example.com/watch?v=dK4w7HgXcB&list=PLx0sYbCqOb8TBPRdmBHs5Iftvv9TPboYG",
    f"data:image/png;base64,{base64.b64encode(RNG.randbytes(90)).decode()}",
    f"ssh-ed25519 {base64.b64encode(RNG.randbytes(51)).decode()} me@host",
    "<title>Understanding</title>",
]


@pytest.fixture(scope="module")
def forest(spark):
    return fit_secret_forest(generate_starter_findings(spark))


def test_redacts_secrets_without_false_positives(spark, forest):
    texts = [template.format(value) for template, value in SECRETS.items()]
    scanned_df = scan_secrets(documents(spark, texts + NON_SECRETS), forest)
    assert_no_python_udfs(scanned_df)
    rows = scanned_df.orderBy("doc_id").collect()
    assert [row.text for row in rows] == [
        template.format("[SECRET]") for template in SECRETS
    ] + NON_SECRETS
    assert all(row.n_candidates for row in rows)
    assert [(finding.issuer, finding.length) for finding in rows[0].findings] == [
        ("AKIA", 20)
    ]


def assert_redacted(spark, forest, cases):
    rows = scan_secrets(
        documents(spark, [template.format(value) for template, value in cases]), forest
    ).collect()
    actual = [(row.text, [finding.length for finding in row.findings]) for row in rows]
    assert actual == [
        (template.format("[SECRET]"), [len(value)] if value else [])
        for template, value in cases
    ]


def test_fully_redacts_quoted_and_short_secrets(spark, forest):
    # These passwords are synthetic test data.
    values = ["Xk2(fjq7Lm", "vex42Q", "Zq8mwT4x2k(9fLw", "q7,Lm;X:k2=f)j"]
    values += ["Zq8 mwT4 x2k", r"Xk2\"fjq7Lm", "Xk2'fjé7Lm"]
    cases = [
        (template, value)
        for template in ('password="{}" next', '{{"token": "{}", "n": "1"}}')
        for value in values
    ]
    templates = [
        "password={} next",
        "run --password {} -v",
        "<password>{}</password>",
        "/login?pwd={}&page=2",
    ]
    cases += [(template, "vex42Q") for template in templates]
    cases += [
        ("passphrase: '{}'", "plum vexing gravel moon"),
        ("""run = "login with password='{}' now" """, values[0]),
    ]
    assert_redacted(spark, forest, cases)


def test_preserves_non_secret_values_but_redacts_embedded_secrets(spark, forest):
    non_secrets = [
        'token = ""',
        "auth: true",
        "password = None",
        "key=1",
        'password = "Enter your password"',
    ]
    non_secrets += [
        'title = "A walk (in the rain), part 2"',
        'at: "2024-03-09T08:05:00Z"',
    ]
    non_secrets += ['href="https://example.com/a/2"']
    # These credentials are synthetic test data.
    embedded_secrets = [
        ('url = "postgres://shop:{}@db.example.com:5432/sales"', "Xk29fjq7Lm"),
        ('note = "ask them if the id is {} or not"', SECRETS["the id is {} now"]),
        ("{}", armoured("PGP PRIVATE KEY BLOCK", 'Comment: "for the shop"\n\n')),
    ]
    assert_redacted(
        spark, forest, [*((text, "") for text in non_secrets), *embedded_secrets]
    )


def test_accuracy_on_held_out_findings(spark, forest):
    held_out_df = generate_starter_findings(spark, 7500).offset(6000)
    lines = held_out_df.select(
        F.concat("before", "value", "after").alias("text"), "path", "is_secret"
    )
    rows = scan_secrets(
        spark.createDataFrame(lines.toArrow()), forest, path_column="path"
    ).toPandas()
    assert (rows.n_secrets[rows.is_secret] > 0).mean() > 0.97
    assert (rows.n_secrets[~rows.is_secret] > 0).mean() < 0.03


def test_forest_learns_path_features_from_custom_findings(spark):
    findings = [
        (RNG.randbytes(12).hex(), "key=", None, path, path == ".env")
        for path in (".env", "test.py") * 50
    ]
    forest = fit_secret_forest(table(spark, FINDINGS_SCHEMA, [*findings, (None,) * 5]))
    docs = table(
        spark,
        "source string, text string",
        [(path, f"key={value}") for value, _, _, path, _ in findings[:2]],
    )
    assert_same_rows(
        scan_secrets(docs, forest).select("source", "n_secrets"),
        [(".env", 1), ("test.py", 0)],
    )
    with pytest.raises(ValueError, match="both"):
        fit_secret_forest(table(spark, FINDINGS_SCHEMA, findings[:1]))


def test_handles_edge_case_rows_and_empty_input(spark, forest):
    template = prose(50, 0) + " password={}\n"
    pairs = [
        (text, text)
        for text in [
            *EDGE_CASE_TEXTS,
            "a" * 10**6,
            "=" * 10**5,
            "-----BEGIN A----- a-b" * 10**4,
        ]
    ]
    pairs += [
        (
            template.format(RNG.randbytes(9).hex()) * 2000,
            template.format("[SECRET]") * 2000,
        )
    ] * 2
    docs = with_clashing_columns(
        documents(spark, [text for text, _ in pairs], [None] * len(pairs), source=None)
    )
    assert_same_rows(
        scan_secrets(docs, forest).select("text", "_found"),
        [(text, "extra") for _, text in pairs],
    )
    assert scan_secrets(docs.limit(0), forest).collect() == []


def test_redacts_only_secrets_in_sample_corpus(spark, data_dir):
    secret_regex = re.compile(r'AKIA\w{16}|(?<=password=)\w+|(?<=token = ")\w+')
    docs = queries.read_corpus_table(spark, data_dir, "documents").collect()
    expected = [(doc.doc_id, *secret_regex.subn("[SECRET]", doc.text)) for doc in docs]
    assert any(count for *_, count in expected)
    assert_same_rows(
        queries.redacted_secrets(spark, data_dir).select("doc_id", "text", "n_secrets"),
        expected,
    )
