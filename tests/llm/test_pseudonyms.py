"""All names, addresses and numbers in this module are synthetic test data."""

import hmac
import re

import pytest
from pyspark.sql import functions as F

from basketwise.llm import queries
from basketwise.llm.personal_data import GIVEN_NAMES, GivenNames
from basketwise.llm.pseudonyms import assign_surrogates, replace_personal_data
from basketwise.llm.surrogates import hmac_sha256
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    documents,
    prose,
    table,
    with_clashing_columns,
)

KEY = b"a key for tests"
FEMALE, MALE, RUSSIAN, GREEK = (
    GIVEN_NAMES[pool].replace(" ", "|")
    for pool in (
        ("latin", "female"),
        ("latin", "male"),
        ("cyrillic", "female"),
        ("greek", "male"),
    )
)
EXPECTED_PATTERNS = {
    "Write to jo.42@mail.example.com.": r"Write to [a-z]{2}\.\d\d@[a-z]{4}\.[a-z]{7}\.com\.",
    "(JO.42@Mail.Example.com)": r"\([A-Z]{2}\.\d\d@[A-Z][a-z]{3}\.[A-Z][a-z]{6}\.com\)",
    "почта@пример.рф": r"[а-я]{5}@[а-я]{6}\.рф",
    "+1 (202) 555-0143 or 202.555.0143": r"\+1 \((2\d\d)\) (\d{3})-(\d{4}) or \1\.\2\.\3",
    "+49 30 901820": r"\+49 3\d \d{6}",
    "from 192.0.2.17, twice 192.0.2.17.": r"from ([12]\d\d\.\d\.\d\.\d\d), twice \1\.",
    "4111 1111 1111 1111 is 4111111111111111": r"(4\d{3}) (\d{4}) (\d{4}) (\d{4}) is \1\2\3\4",
    "id 078-05-1120": r"id \d{3}-\d\d-\d{4}",
    "Anna Quill met Mr. Peter Vance. Ms. QUILL, Anna, left Vance.": rf"({FEMALE}) ([A-Z][a-z]{{4}}) met Mr\. ({MALE}) "
    r"([A-Z][a-z]{4})\. Ms\. (?=[A-Z]{5})(?i:\2), \1, left \4\.",
    "Ольга Тестова": rf"({RUSSIAN}) [А-Я][а-я]{{3}}ова",
    "Νικόλαος Δοκιμάκης": rf"({GREEK}) [Α-Ω][α-ω]{{6}}ης",
    "GB82 WEST 1234 5698 7654 32 BIC is GB82WEST12345698765432": r"(GB\d\d) ([A-Z]{4}) (\d{4}) (\d{4}) (\d{4}) (\d\d) "
    r"BIC is \1\2\3\4\5\6",
    "2001:db8::7a is 2001:0DB8:0:0:0:0:0:007A": r"(\w00\w):(\w{3})::(\w\w) is (?![^a-f]*[a-f])(?i:\1:0\2(:0){5}:00\3)",
    "00:00:00:00:00:00": r"[0-9a-f]{2}(:[0-9a-f]{2}){5}",
    "Mrs. Zelda O'Marrow": r"Mrs\. (?!Zelda)[A-Z][a-z]{4} O'(?!Marrow)[A-Z][a-z]{5}",
    "John F. Tallow and Greta van der Wick": rf"({MALE}) F\. (?!Tallow)\w{{6}} and ({FEMALE}) van der (?!Wick)\w{{4}}",
    "Anna-Maria Thorn": rf"(?!Anna-)({FEMALE})-({FEMALE}) (?!Thorn)[A-Z][a-z]{{4}}",
    "さくら.민수@example.jp": r"[あ-そ]{3}\.[가-하]{2}@[a-z]{7}\.jp",
    "020 7946 0958 is +44 20 7946 0958 or +44 (0)20 7946 0958": r"0(?!20 7946 0958)(2\d \d{4} \d{4}) is \+44 \1 or "
    r"\+44 \(0\)\1",
    "030/2312500 is +49 30 2312500": r"0(3\d)/(\d{7}) is \+49 \1 \2",
    "01 99 00 12 34 is +33 1 99 00 12 34": r"0(1(?: \d\d){4}) is \+33 \1",
    "202 555 0143 is 202-555-0143": r"(2\d\d) (\d{3}) (\d{4}) is \1-\2-\3",
}


def is_valid_card_number(number):
    checksum = sum(
        sum(divmod(int(digit) * (2 - index % 2), 10))
        for index, digit in enumerate(number)
    )
    return number[0] in "23456" and checksum % 10 == 0


def pseudonymize_texts(spark, texts, key=KEY, **options):
    pseudonymized_df = replace_personal_data(documents(spark, texts), key, **options)
    return [row.text for row in pseudonymized_df.orderBy("doc_id").collect()]


@pytest.fixture(scope="module")
def surrogates(spark):
    return dict(
        zip(EXPECTED_PATTERNS, pseudonymize_texts(spark, list(EXPECTED_PATTERNS)))
    )


@pytest.mark.parametrize("text", EXPECTED_PATTERNS)
def test_surrogates_preserve_type_gender_script_format_and_coreference(
    surrogates, text
):
    assert surrogates[text] != text
    assert re.fullmatch(EXPECTED_PATTERNS[text], surrogates[text])


def test_surrogates_are_consistent_across_documents_pass_checksums_and_depend_on_key(
    spark, surrogates
):
    texts = list(surrogates.values())
    assert texts[1].strip("()").lower() in texts[0]
    assert is_valid_card_number(texts[6][-16:])
    iban = texts[11][-22:]
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert all(
        a != b
        for a, b in zip(
            texts, pseudonymize_texts(spark, list(EXPECTED_PATTERNS), b"another key")
        )
    )


def test_surrogates_are_unique_with_small_candidate_pool(spark):
    names = [consonant + vowel for consonant in "bcdfghklm" for vowel in "aeiou"]
    mapping_df = assign_surrogates(
        table(spark, "kind string, value string", [("family_name", n) for n in names]),
        KEY,
    )
    pairs = [(row.value, row.surrogate) for row in mapping_df.collect()]
    assert sorted(value for value, _ in pairs) == names
    assert len({surrogate for _, surrogate in pairs} - set(names)) == len(names)


def test_custom_given_names_are_replaced_without_colliding_with_standalone_names(spark):
    given_names = GivenNames([["Aiko", "Yumi"], ["Kenji", "Taro"]])
    texts = ["Aiko Quill met Yumi and Taro.", "Taro is a root."]
    with_pii, without_pii = pseudonymize_texts(spark, texts, given=given_names)
    assert (
        re.fullmatch(r"Yumi (?!Quill)\w{5} met Aiko and Kenji\.", with_pii)
        and without_pii == texts[1]
    )


@pytest.mark.parametrize(
    "pools", [[], [["Aiko"]], [["Aiko", "Yumi"], ["Aiko", "Taro"]], [["Aiko", "Y.*"]]]
)
def test_rejects_invalid_given_name_pools(pools):
    with pytest.raises(ValueError):
        GivenNames(pools)


def test_hmac_sha256_matches_standard_library(spark):
    for key in (KEY, KEY * 9):
        digest = spark.range(1).select(hmac_sha256(F.lit("é"), key)).first()[0]
        assert digest == hmac.digest(key, "é".encode(), "sha256").hex()


def test_handles_edge_case_rows_without_false_positives(spark, either_plan):
    non_pii = [
        *EDGE_CASE_TEXTS,
        "Order 4111111111111112, version 1.2.3.4.5, 999.1.1.1, 2024-01-15, The Hague, a@b",
    ]
    non_pii += [
        "a" * 10**5,
        "GB83WEST12345698765432 at 12:30:45, 2024:10:01, std::face, UK20 WILL OPEN SOON",
    ]
    non_pii += ["On 01.02.2024 we drew 01 02 03 04 05 06 and counted 300 400 5000 6000"]
    pii = [
        *["a@example.com"] * 2,
        "b@example.com c@example.com",
        f"{prose(9, 0)} a@example.com " * 5000,
    ]
    docs = documents(spark, [*non_pii, *pii], [None] * len(non_pii) + [1, 1, 1, None])
    pseudonymized_df = replace_personal_data(with_clashing_columns(docs), KEY)
    rows = pseudonymized_df.collect()
    assert_same_rows(
        [(row.text,) for row in rows if not row.n_replaced],
        [(text,) for text in non_pii],
    )
    assert sorted(row.n_replaced for row in rows if row.n_replaced) == [1, 1, 2, 5000]
    assert all(
        "example" not in (row.text or "") and row.kind == row["a.b"] == "extra"
        for row in rows
    )


def test_replaces_only_pii_in_sample_corpus(spark, data_dir):
    pii_regex = re.compile(
        r"\S+@\S+\.com|\+1 \(\d{3}\) \d{3}-\d{4}|\b\d+(?:\.\d+){3}|\b\d{16}\b"
    )
    pseudonymized_df = queries.pseudonymised_documents(spark, data_dir)
    assert_no_python_udfs(pseudonymized_df)
    before = dict(
        queries.read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    after = dict(pseudonymized_df.select("doc_id", "text").collect())
    assert all(
        pii_regex.split(text) == pii_regex.split(after[doc_id])
        for doc_id, text in before.items()
    )
    pairs = {
        pair
        for key in before
        for pair in zip(pii_regex.findall(before[key]), pii_regex.findall(after[key]))
    }
    invalid_card_pairs = {
        pair
        for pair in pairs
        if pair[0].isdigit() and not is_valid_card_number(pair[0])
    }
    assert all(old == new for old, new in invalid_card_pairs)
    pairs -= invalid_card_pairs
    assert len({value for pair in pairs for value in pair}) == 2 * len(pairs) > 0


def test_empty_input_returns_no_rows(spark):
    assert pseudonymize_texts(spark, []) == []
