import random

import pytest
from pyspark.sql import functions as F
from shelfscout.functions import patterns, text
from shelfscout.operators.index import CatalogTables
from shelfscout.operators.indexing import extract_special_tokens
from shelfscout.operators.matching import match_terms
from tests.brute_force import text as T
from tests.comparing import assert_rows
from tests.odd_shop import make_product


def test_every_character_folds_by_its_decomposition(spark):
    characters = [
        chr(point) for point in range(0x20000) if not 0xD800 <= point < 0xE000
    ]
    texts = ["".join(characters[i : i + 500]) for i in range(0, len(characters), 500)]
    once = text.strip_accents(F.col("value"))
    found = spark.createDataFrame(texts, "string").select(
        once.alias("a"), text.strip_accents(once).alias("b")
    )
    assert_rows(found, [(T.fold(original),) * 2 for original in texts])


def test_tokens_of_random_texts(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("abÉ12½٣..-- '_𠮷Σİ", k=rng.randrange(14)))
        for _ in range(3000)
    ]
    found = spark.createDataFrame(texts, "string").select(
        "value", text.tokens(F.col("value"))
    )
    for original, tokens in found.collect():
        assert [tuple(token) for token in tokens] == T.tokens(original), original


def test_patterns_agree_with_like(spark):
    rng = random.Random(2)

    def noise(longest):
        return "".join(rng.choices("aab %_\\.\n🍋$E", k=rng.randrange(longest)))

    cases = [(noise(12), noise(5)) for _ in range(5000)]
    tests = {
        "": patterns.fits_start,
        "%": patterns.fits_inside,
        "% ": patterns.fits_after_space,
    }
    found = (
        spark.createDataFrame(cases, "name string, typed string")
        .withColumn("pattern", patterns.infix_pattern("typed"))
        .withColumns(
            {fits.__name__: fits("name", "pattern") for fits in tests.values()}
        )
    )
    expected = [(n, t, *(T.like(n, f"{lead}{t}%") for lead in tests)) for n, t in cases]
    assert_rows(found.drop("pattern"), expected)
    sizes = (1, 3)
    anchored = F.array_contains(
        patterns.char_ngrams("name", sizes), patterns.anchor_ngram("pattern", sizes)
    )
    assert found.filter(F.col("fits_inside") & ~anchored).isEmpty()


def test_special_forms(frame):
    # The addresses are made up for the test.
    description = (
        "See https://shop.example/a?b=1, www.shop.example or (shop.example);"
        " mail care@shop.example."
        " <b class='x'>New</b> &amp; kept at -18 or +2.5, in docs/care.pdf since v2.0.1."
        " A 2-in-1 4-pack of 250g. Plain: sugar-free 1.8% 10-12 e.g. x-ray a < b"
        " Berry/Fruit 1/2 g/kg 3.5%/100 and/or tasty.really"
    )
    found = extract_special_tokens(
        frame("products", [make_product(1, "Tea", description=description)])
    )
    assert [(row.kind, row.token) for row in found.orderBy("pos").collect()] == [
        ("url", "https://shop.example/a?b=1"),
        ("url", "www.shop.example"),
        ("host", "shop.example"),
        ("email", "care@shop.example"),
        ("tag", "<b class='x'>"),
        ("tag", "</b>"),
        ("entity", "&amp;"),
        ("signed_number", "-18"),
        ("signed_number", "+2.5"),
        ("path", "docs/care.pdf"),
        ("version", "v2.0.1"),
        ("mixed_compound", "2-in-1"),
        ("mixed_compound", "4-pack"),
        ("mixed_compound", "250g"),
    ]


def test_a_very_long_text_is_searched_to_its_end(frame):
    long = make_product(
        1, "Tea", description="oat milk " * 100_000 + "x-" * 5000 + "y last word"
    )
    terms = frame("probe_terms", [(1, '"last word"'), (2, "milk oat")])
    found = match_terms(CatalogTables(frame("products", [long])), terms, ranked=True)
    assert_rows(found, [(1, 1, T.float32(0.1)), (2, 1, T.float32(19_999.9))])
