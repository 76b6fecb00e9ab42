from collections import Counter

from shelfscout.queries import text
from tests.brute_force import text as T
from tests.comparing import assert_rows


def field_tokens(shop):
    for p in shop.products:
        category_text = f"{p['category']} {p['subcategory'] or ''}"
        for field, content in zip(
            "ABCD", (p["name"], p["brand"], category_text, p["description"])
        ):
            for pos, (token, kind) in enumerate(T.tokens(content), 1):
                yield p["id"], field, pos, token, kind


def entries(catalog):
    return [
        (id_, *entry) for id_, doc in catalog.documents.items() for entry in doc.entries
    ]


def test_fold_accents(run, shop):
    text_columns = ("name", "brand", "description")
    expected = [
        (p["id"], *(T.fold(p[column]) for column in text_columns))
        for p in shop.products
    ]
    assert_rows(run(text.fold_accents), expected)


def test_tokenize_fields(run, shop):
    assert_rows(run(text.tokenize_fields), field_tokens(shop))


def test_stem_vocabulary(run, shop):
    counts = Counter(token for _, _, _, token, _ in field_tokens(shop))
    expected = [
        (t, shop.plain.lexeme(t), t in shop.plain.stop_words, n)
        for t, n in counts.items()
    ]
    assert_rows(run(text.stem_vocabulary), expected)


def test_build_search_docs(run, shop):
    assert_rows(
        run(text.build_search_docs), [entry[:4] for entry in entries(shop.catalog)]
    )


def test_apply_synonyms(run, shop):
    assert_rows(run(text.apply_synonyms), entries(shop.synonym_catalog))


def test_analyze_text(run, shop):
    analyzed = {
        request["request_id"]: shop.plain.analyze(request["q"]) for request in shop.log
    }
    expected = [
        (id_, [t[1] for t in tokens], [t[0] for t in tokens])
        for id_, tokens in analyzed.items()
    ]
    assert_rows(run(text.analyze_text), expected)


def test_normalize_requests(run, shop):
    assert_rows(run(text.normalize_requests), shop.requests)


def test_parse_queries(run, shop):
    expected = [
        (request["request_id"], group_no, clause_no, offset, lexeme, negated)
        for request in shop.requests
        for group_no, group in enumerate(shop.plain.parse(request["q"]), 1)
        for clause_no, (negated, phrase) in enumerate(group, 1)
        for lexeme, offset in phrase
    ]
    assert_rows(run(text.parse_queries), expected)


def test_parse_synonyms(run, shop):
    assert_rows(run(text.parse_synonyms), shop.rules)


def test_resolve_synonym_chains(run, shop):
    rewrite_rules = [
        rule for rule in shop.rules if rule[3] == "active" and rule[1] != rule[2]
    ]
    target_by_source = {source: target for _, source, target, _ in rewrite_rules}
    expected = []
    for line_no, source, _, _ in rewrite_rules:
        phrase, hops = source, 0
        while phrase in target_by_source and hops <= len(target_by_source):
            phrase, hops = target_by_source[phrase], hops + 1
        resolution = (
            (None, None, True) if phrase in target_by_source else (phrase, hops, False)
        )
        expected.append((line_no, source, *resolution))
    assert_rows(run(text.resolve_synonym_chains), expected)


def test_slash_separated_alternatives_are_not_tokenized_as_paths(spark, sample_shop):
    rows = text.tokenize_special_forms(spark, sample_shop.folder).collect()
    assert {"url", "email", "mixed_compound"} <= {row.kind for row in rows}
    paths = [row.token for row in rows if row.kind == "path"]
    assert all(path[0] in "/\\" or set(".:") & set(path) for path in paths)
