import json
from datetime import timedelta
from functools import cache

import pytest

from shelfscout import tuning
from shelfscout.operators import fuzzy
from shelfscout.operators.search import HIT_COLUMNS
from shelfscout.queries import search
from tests.brute_force import text as T
from tests.brute_force.shop import Catalog, ShopModel, group_by
from tests.comparing import (
    assert_best_excerpt,
    assert_rows,
    records,
    settings,
    positive_query_lexemes,
)
from tests.odd_shop import make_product


def expected_hits_by_source(shop, source):
    return [hit for hit in shop.catalog.hits(shop.requests) if hit["source"] == source]


def assert_snippet(shop, snippet, hit, analyzer=None):
    analyzer = analyzer or shop.plain
    if hit["source"] == "fuzzy":
        assert snippet == hit["name"]
        return 0
    query_lexemes = positive_query_lexemes(analyzer, hit["q"])
    return assert_best_excerpt(snippet, hit["description"], query_lexemes, analyzer)


def expected_substring_rows(shop):
    for term_id, term in shop.terms.items():
        for p in shop.products if term is not None else ():
            texts = p["name"].lower(), p["description"] and p["description"].lower()
            field_matches = [T.like(text, f"%{term.lower()}%") for text in texts]
            if any(field_matches):
                yield term_id, p["id"], *field_matches


def test_search_products(run, shop):
    actual_df = run(search.search_products)
    expected = {
        (hit["request_id"], hit["pos"]): hit for hit in shop.catalog.hits(shop.requests)
    }
    assert {hit["source"] for hit in expected.values()} == {"fts", "fuzzy"}
    assert_rows(actual_df.drop("snippet"), expected.values())
    for row in records(actual_df):
        assert_snippet(shop, row["snippet"], expected[row["request_id"], row["pos"]])


def test_search_responses(run, shop):
    hits = shop.catalog.hits([{**request, "max_hits": 24} for request in shop.requests])
    hits_by_request = group_by(hits, lambda hit: hit["request_id"])
    actual = records(run(search.search_responses))
    assert sorted(row["request_id"] for row in actual) == sorted(
        r["request_id"] for r in shop.log
    )
    for row in actual:
        expected, body = hits_by_request[row["request_id"]], json.loads(row["response"])
        assert row["ids"] == [hit["id"] for hit in expected]
        assert row["hit_count"] == body["count"] == len(body["hits"]) == len(expected)
        for response_hit, hit in zip(body["hits"], expected):
            assert_snippet(shop, response_hit.pop("snippet"), hit)
            assert T.float32(response_hit.pop("rank")) == hit["rank"]
            assert response_hit == {name: hit[name] for name in ("id", *HIT_COLUMNS)}


def test_search_with_synonyms(run, shop):
    actual_df = run(search.search_with_synonyms)
    catalog = shop.synonym_catalog
    expected = {
        (hit["request_id"], hit["pos"]): hit for hit in catalog.hits(shop.requests)
    }
    assert_rows(actual_df.drop("snippet"), expected.values())
    for row in records(actual_df):
        hit = expected[row["request_id"], row["pos"]]
        assert_snippet(shop, row["snippet"], hit, catalog.analyzer)


def test_highlight_with_synonyms(run, shop):
    catalog = shop.synonym_catalog
    hits = (hit for hit in catalog.hits(shop.requests) if hit["source"] == "fts")
    expected = {(hit["request_id"], hit["id"]): hit for hit in hits}
    for row in records(run(search.highlight_with_synonyms)):
        hit = expected.pop((row["request_id"], row["id"]))
        assert row["shown"] == assert_snippet(
            shop, row["snippet"], hit, catalog.analyzer
        )
    assert not expected


def expected_point_in_time_hits(shop, requests):
    catalog_after = cache(lambda count: shop.catalog_after(shop.valid_changes[:count]))
    for request in requests:
        applied = [
            c for c in shop.valid_changes if c["changed_at"] <= request["requested_at"]
        ]
        latest_change_ids = {
            change["product_id"]: change["change_id"] for change in applied
        }
        for hit in catalog_after(len(applied)).hits([request]):
            yield {**hit, "change_id": latest_change_ids.get(hit["id"])}


def test_replay_search_history(run, shop):
    assert_rows(
        run(search.replay_search_history),
        expected_point_in_time_hits(shop, shop.requests),
    )


def test_search_as_you_type(run, shop):
    def sort_key(request):
        return request["requested_at"], request["request_id"]

    keystrokes = shop.distinct("suggest_requests", "request_id")
    expected = []
    for event in keystrokes:
        session, ts = event["session_id"], event["requested_at"]
        later = [
            k
            for k in keystrokes
            if k["session_id"] == session and sort_key(k) > sort_key(event)
        ]
        is_debounced = any(
            k["requested_at"] - ts < timedelta(milliseconds=180) for k in later
        )
        if session is not None and is_debounced:
            continue
        prior = [
            r
            for r in shop.log
            if r["session_id"] == session and r["requested_at"] <= ts
        ]
        category = (
            max(prior, key=sort_key)["category"]
            if prior and session is not None
            else None
        )
        text = (event["prefix"] or "").strip(T.WHITE_SPACE)
        names = [
            name for name, _ in shop.catalog.suggested({"prefix": text, "max_hits": 8})
        ]
        hits = (
            shop.catalog.qualifying({"q": text, "category": category})[:24]
            if text
            else []
        )
        source = hits[0]["source"] if hits else "none"
        ids = [hit["id"] for hit in hits]
        expected.append((event["request_id"], text, category, names, ids, source))
    assert_rows(run(search.search_as_you_type), expected)


def test_search_after_changes(run, shop):
    assert_rows(
        run(search.search_after_changes), shop.changed_catalog.hits(shop.requests)
    )


def test_load_and_search(run, shop):
    assert_rows(
        run(search.load_and_search),
        Catalog(shop.loaded, shop.plain).hits(shop.requests),
    )


def test_search_ranked(run, shop):
    assert_rows(run(search.search_ranked), expected_hits_by_source(shop, "fts"))


def test_search_unranked(run, shop):
    rows_by_request = group_by(
        records(run(search.search_unranked)), lambda row: row["request_id"]
    )
    for request in shop.requests:
        rows = rows_by_request.pop(request["request_id"], [])
        matching = {
            (p["id"], p["name"], 0, "") for p in shop.catalog.matching(request["q"])
        }
        returned = {
            (row["id"], row["name"], row["rank"], row["snippet"]) for row in rows
        }
        assert returned <= matching
        assert len(returned) == min(len(matching), request["max_hits"])
        assert sorted(row["slot"] for row in rows) == list(range(1, len(returned) + 1))
    assert not rows_by_request


def test_highlight_snippets(run, shop):
    expected = {
        (hit["request_id"], hit["id"]): hit
        for hit in expected_hits_by_source(shop, "fts")
    }
    for row in records(run(search.highlight_snippets)):
        hit = expected.pop((row["request_id"], row["id"]))
        assert row["shown"] == assert_snippet(shop, row["snippet"], hit)
    assert not expected


@pytest.mark.parametrize("query", [search.match_products, search.rank_matches])
def test_fulltext_matches_for_probe_terms(run, shop, query):
    expected = [
        {**hit, "term_id": term_id}
        for term_id, term in shop.terms.items()
        for hit in shop.catalog.fulltext(term)
    ]
    assert_rows(run(query), expected)


def test_match_phrases(run, shop):
    expected = []
    for term_id, term in shop.terms.items():
        phrase = shop.plain.phrase(term)
        for id_, document in shop.catalog.documents.items() if phrase else ():
            starts = document.starts(phrase)
            weights = [
                {document.weight[pos + offset] for _, offset in phrase}
                for pos in starts
            ]
            if starts:
                expected.append((term_id, id_, starts, {"A"} in weights))
    assert_rows(run(search.match_phrases), expected)


def test_substring_search(run, shop):
    assert_rows(run(search.substring_search), expected_substring_rows(shop))


def test_compare_matchers(run, shop):
    rows_by_term = group_by(expected_substring_rows(shop), lambda row: row[0])
    expected = []
    for term_id, term in shop.terms.items():
        like = {row[1] for row in rows_by_term[term_id]}
        fts = {p["id"] for p in shop.catalog.matching(term)}
        expected.append(
            (term_id, term, len(like), len(fts), len(like & fts), len(shop.products))
        )
    assert_rows(run(search.compare_matchers), expected)


def test_fuzzy_name_matches(run, shop):
    expected = [
        (term_id, name, similarity)
        for term_id, term in shop.terms.items()
        for name, similarity in shop.catalog.similar_names(term).items()
    ]
    assert_rows(run(search.fuzzy_name_matches), expected)


def test_fuzzy_fallback(run, shop):
    assert_rows(run(search.fuzzy_fallback), expected_hits_by_source(shop, "fuzzy"))


def test_approx_matching_compares_fewer_pairs_and_ignores_tuning(
    spark, sample_shop, monkeypatch
):
    pair_counts, original = [], fuzzy.growing_slices
    monkeypatch.setattr(
        fuzzy,
        "growing_slices",
        lambda *args: pair_counts.append(args[2]) or original(*args),
    )
    search.fuzzy_fallback(spark, sample_shop.folder)
    baseline_rows = records(search.approx_fuzzy_fallback(spark, sample_shop.folder))
    exact_count, *approx_counts = pair_counts
    assert sum(approx_counts) < 0.8 * exact_count
    with settings(spark, {tuning.MAX_UNSLICED_PAIRS.key: 10_000}):
        assert_rows(
            search.approx_fuzzy_fallback(spark, sample_shop.folder), baseline_rows
        )


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_approx_fuzzy_fallback_recall_is_at_least_90_percent(spark, data_root, size):
    sample_shop = ShopModel(data_root / size)
    exact_hits = records(search.fuzzy_fallback(spark, sample_shop.folder))
    approx_hits = records(search.approx_fuzzy_fallback(spark, sample_shop.folder))
    exact_by_request = group_by(exact_hits, lambda row: row["request_id"])
    requests = {request["request_id"]: request for request in sample_shop.requests}
    recalled = 0
    for row in approx_hits:
        request, product = (
            requests[row["request_id"]],
            sample_shop.catalog.by_id[row["id"]],
        )
        assert request["category"] in (None, product["category"])
        assert row["pos"] <= request["max_hits"]
        assert (
            row["rank"]
            == T.float32(T.word_similarity(request["q"], product["name"]))
            >= 0.4
        )
        recalled += row["rank"] >= min(
            hit["rank"] for hit in exact_by_request[row["request_id"]]
        )
    assert recalled >= 0.9 * len(exact_hits)


def test_suggest_names(run, shop):
    expected = [
        (request["request_id"], pos, name, tier)
        for request in shop.distinct("suggest_requests", "request_id")
        for pos, (name, tier) in enumerate(shop.catalog.suggested(request), 1)
    ]
    assert_rows(run(search.suggest_names), expected)
