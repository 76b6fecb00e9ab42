from collections import Counter

from shelfscout.queries import indexes
from tests.brute_force import text as T
from tests.brute_force.shop import group_by
from tests.comparing import assert_rows


def test_build_inverted_index(run, shop):
    assert_rows(run(indexes.build_inverted_index), shop.catalog.postings())


def test_rebuild_with_synonyms(run, shop):
    assert_rows(run(indexes.rebuild_with_synonyms), shop.synonym_catalog.postings())


def test_compact_index(run, shop):
    assert_rows(run(indexes.compact_index), shop.changed_catalog.postings())


def test_index_delta(run, shop):
    old_postings = {entry[:2]: entry[2:] for entry in shop.catalog.postings()}
    new_postings = {entry[:2]: entry[2:] for entry in shop.changed_catalog.postings()}
    expected = [
        (*key, "removed", None, None)
        for key in old_postings.keys() - new_postings.keys()
    ]
    expected += [
        (*key, "altered" if key in old_postings else "added", *value)
        for key, value in new_postings.items()
        if old_postings.get(key) != value
    ]
    assert_rows(run(indexes.index_delta), expected)


def test_lexeme_statistics(run, shop):
    expected = [
        (
            lexeme,
            len(entries),
            sum(len(positions) for _, _, positions, _ in entries),
            sum("A" in weights for _, _, _, weights in entries),
            len({shop.catalog.by_id[id_]["category"] for _, id_, _, _ in entries}),
        )
        for lexeme, entries in group_by(
            shop.catalog.postings(), lambda entry: entry[0]
        ).items()
    ]
    assert_rows(run(indexes.lexeme_statistics), expected)


def test_approx_common_lexemes(spark, sample_shop):
    exact_counts = Counter(entry[0] for entry in sample_shop.catalog.postings())
    approx_counts = dict(
        indexes.approx_common_lexemes(spark, sample_shop.folder).collect()
    )
    num_products = len(sample_shop.products)
    assert {
        lexeme for lexeme, n in exact_counts.items() if n >= 0.02 * num_products
    } <= approx_counts.keys()
    assert all(exact_counts[lexeme] >= 0.018 * num_products for lexeme in approx_counts)
    assert all(
        0 <= exact_counts[lexeme] - n <= 0.002 * num_products
        for lexeme, n in approx_counts.items()
    )


def test_name_dictionary(run, shop):
    assert_rows(run(indexes.name_dictionary), shop.catalog.name_rows())


def test_name_trigram_index(run, shop):
    trigrams_by_name = {name: T.trigrams(name) for name in shop.catalog.by_name}
    expected = [
        (trigram, name, trigrams.index(trigram) + 1, len(set(trigrams)))
        for name, trigrams in trigrams_by_name.items()
        for trigram in set(trigrams)
    ]
    assert_rows(run(indexes.name_trigram_index), expected)


def test_folded_trigram_index(run, shop):
    expected = [
        (trigram, name, folded_name)
        for name, folded_name in shop.catalog.folded_names.items()
        for trigram in set(T.trigrams(folded_name))
    ]
    assert_rows(run(indexes.folded_trigram_index), expected)


def test_trigram_statistics(run, shop):
    name_counts = Counter(
        t for name in shop.catalog.by_name for t in set(T.trigrams(name))
    )
    product_counts = Counter(
        t for p in shop.products for t in set(T.trigrams(p["name"]))
    )
    assert_rows(
        run(indexes.trigram_statistics),
        [(t, n, product_counts[t]) for t, n in name_counts.items()],
    )


def test_precompute_suggestions(run, shop):
    words = {
        w
        for name in shop.catalog.folded_names.values()
        for w in T.alphanumeric_runs(name)
    }
    prefixes = {word[:length] for word in words for length in (1, 2, 3, 4)}
    suggestions = {
        prefix: [name for name, _ in shop.catalog.suggestions(prefix)]
        for prefix in prefixes
    }
    expected = [
        (prefix, names[:8], len(names)) for prefix, names in suggestions.items()
    ]
    assert_rows(run(indexes.precompute_suggestions), expected)
