"""Brute-force reference model: input tables as lists of dicts, and each job's expected output."""

from __future__ import annotations

import json
from collections import defaultdict
from fractions import Fraction
from functools import cache, cached_property

import pyarrow.parquet as pq

from shelfscout.sources.schemas import PRODUCT_VALUE_COLUMNS
from tests.brute_force import text as T


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def parse_record(body):
    """Parse a JSON record into product values, or return None if it is malformed."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(body, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    if not isinstance(parsed, dict):
        return None
    values = {name: parsed.get(name) for name in PRODUCT_VALUE_COLUMNS}
    types = {"price_cents": int, "in_stock": bool, "tags": list}
    if any(
        values[n] is not None and type(values[n]) is not type_
        for n, type_ in types.items()
    ):
        return None
    return values if -(2**31) <= (values["price_cents"] or 0) < 2**31 else None


def find_constraint_violation(values):
    if values is None:
        return "malformed"
    for name in ("sku", "name", "category", "price_cents"):
        if values[name] is None:
            return "missing_" + name.removesuffix("_cents")
    return "negative_price" if values["price_cents"] < 0 else None


def with_defaults(row):
    values = {name: row[name] for name in PRODUCT_VALUE_COLUMNS}
    return {
        **values,
        "in_stock": row["in_stock"] is not False,
        "tags": row["tags"] or [],
    }


class Catalog:
    """Products processed with a given analyzer and searched by a full scan."""

    def __init__(self, products, analyzer):
        self.products = products
        self.by_id = {product["id"]: product for product in products}
        self.by_name = group_by(products, lambda product: product["name"])
        self.analyzer = analyzer
        self.documents = {
            product["id"]: analyzer.document(product) for product in products
        }
        self.matching = cache(self._matching)
        self.similar_names = cache(self._similar_names)
        self.suggestions = cache(self._suggestions)
        self.fulltext = cache(self._fulltext)

    def postings(self):
        return [
            (lexeme, id_, positions, document.weights(lexeme))
            for id_, document in self.documents.items()
            for lexeme, positions in document.positions.items()
        ]

    def name_rows(self):
        return [
            (
                name,
                T.fold(name).lower(),
                len(name),
                len(rows),
                sum(p["in_stock"] for p in rows),
            )
            for name, rows in self.by_name.items()
        ]

    def matching_ids(self, query):
        return {
            id_ for id_, document in self.documents.items() if document.matches(query)
        }

    def _matching(self, q, category=None):
        matches = (self.by_id[id_] for id_ in self.matching_ids(self.analyzer.parse(q)))
        return [p for p in matches if not category or p["category"] == category]

    def _fulltext(self, q, category=None):
        query = self.analyzer.parse(q)
        ranked = [
            {**p, "rank": self.documents[p["id"]].rank(query), "source": "fts"}
            for p in self.matching(q, category)
        ]
        return sorted(
            ranked, key=lambda p: (-p["rank"], not p["in_stock"], p["name"], p["id"])
        )

    def _similar_names(self, q):
        scores = {name: T.word_similarity(q, name) for name in self.by_name}
        return {name: T.float32(s) for name, s in scores.items() if s >= Fraction(2, 5)}

    def fuzzy(self, q, category=None):
        matches = [
            {**p, "rank": similarity, "source": "fuzzy"}
            for name, similarity in self.similar_names(q).items()
            for p in self.by_name[name]
            if not category or p["category"] == category
        ]
        return sorted(matches, key=lambda p: (-p["rank"], p["name"], p["id"]))

    def qualifying(self, request):
        search_args = request["q"], request["category"]
        return self.fulltext(*search_args) or self.fuzzy(*search_args)

    def hits(self, requests):
        return [
            {**hit, "request_id": request["request_id"], "pos": pos, "q": request["q"]}
            for request in requests
            for pos, hit in enumerate(
                self.qualifying(request)[: request["max_hits"]], 1
            )
        ]

    def _suggestions(self, prefix):
        """Return all (name, tier) suggestions for a prefix, in rank order."""
        folded_prefix = T.fold(prefix).lower()
        matches = []
        for name, folded in self.folded_names.items():
            if T.like(folded, f"%{folded_prefix}%"):
                tier_matches = [
                    T.like(folded, f"{folded_prefix}%"),
                    T.like(folded, f"% {folded_prefix}%"),
                    True,
                ]
                matches.append((tier_matches.index(True), len(name), name))
        return [(name, tier) for tier, _, name in sorted(matches)]

    @cached_property
    def folded_names(self):
        return {name: T.fold(name).lower() for name in self.by_name}

    def suggested(self, request):
        limit = 8 if request["max_hits"] is None else max(request["max_hits"], 0)
        return (
            []
            if T.is_blank(request["prefix"])
            else self.suggestions(request["prefix"])[:limit]
        )


class ShopModel:
    def __init__(self, folder):
        self.folder = str(folder)

    def table(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def distinct(self, name, key):
        return list({row[key]: row for row in self.table(name)}.values())

    @cached_property
    def products(self):
        return self.table("products")

    @cached_property
    def terms(self):
        return {row["term_id"]: row["term"] for row in self.table("probe_terms")}

    @cached_property
    def log(self):
        """Deduplicated search requests with defaults applied, including blank queries."""
        return [
            {
                **row,
                "category": row["category"] or None,
                "max_hits": 20 if row["max_hits"] is None else max(row["max_hits"], 0),
            }
            for row in self.distinct("search_requests", "request_id")
        ]

    @cached_property
    def requests(self):
        return [request for request in self.log if not T.is_blank(request["q"])]

    @cached_property
    def plain(self):
        return T.Analyzer(row["word"] for row in self.table("stop_words"))

    @cached_property
    def catalog(self):
        return Catalog(self.products, self.plain)

    @cached_property
    def rules(self):
        """Synonym rules as (line_no, source, target, status), skipping blank and comment lines."""
        rules, seen_sources = [], set()
        for row in sorted(self.table("synonym_lines"), key=lambda row: -row["line_no"]):
            line = (row["line"] or "").strip(T.WHITE_SPACE)
            if not line or line.startswith("#"):
                continue
            sides = [
                tuple(self.plain.lexeme(t) for t, _ in T.tokens(s))
                for s in line.split(":")
            ]
            if len(sides) != 2 or not all(sides):
                rules.append((row["line_no"], None, None, "bad_syntax"))
            elif None in sides[0] + sides[1]:
                rules.append((row["line_no"], None, None, "stop_word"))
            else:
                status = "overridden" if sides[0] in seen_sources else "active"
                rules.append((row["line_no"], *sides, status))
                seen_sources.add(sides[0])
        return rules

    @cached_property
    def synonym_catalog(self):
        active = {
            source: target
            for _, source, target, status in self.rules
            if status == "active"
        }
        return Catalog(self.products, T.Analyzer(self.plain.stop_words, active))

    @cached_property
    def records(self):
        """Raw records in order, each with its parsed ``values`` and any rejection ``reason``."""
        records, seen_skus = [], set()
        for row in sorted(
            self.table("catalog_records"), key=lambda row: row["record_no"]
        ):
            values = parse_record(row["body"])
            reason = find_constraint_violation(values) or (
                "duplicate_sku" if values["sku"] in seen_skus else None
            )
            if reason is None:
                seen_skus.add(values["sku"])
            records.append({**row, "values": values, "reason": reason})
        return records

    @cached_property
    def loaded(self):
        accepted = [
            with_defaults(r["values"]) for r in self.records if r["reason"] is None
        ]
        return [{"id": id_, **values} for id_, values in enumerate(accepted, 1)]

    @cached_property
    def valid_changes(self):
        changes = [
            change
            for change in self.distinct("product_changes", "change_id")
            if change["op"] == "delete"
            or (
                change["op"] in ("insert", "update")
                and not find_constraint_violation(change)
            )
        ]
        return sorted(
            changes, key=lambda change: (change["changed_at"], change["change_id"])
        )

    @cached_property
    def changed_catalog(self):
        return self.catalog_after(self.valid_changes)

    def catalog_after(self, changes):
        products = dict(self.catalog.by_id)
        for change in changes:
            products.pop(change["product_id"], None)
            if change["op"] != "delete":
                products[change["product_id"]] = {
                    "id": change["product_id"],
                    **with_defaults(change),
                }
        return Catalog(list(products.values()), self.plain)

    @cached_property
    def gains(self):
        """Mean relevance grade for each (q, product_id) pair."""
        labels = [
            label
            for label in self.table("relevance_labels")
            if label["grade"] is not None and label["product_id"] in self.catalog.by_id
        ]
        groups = group_by(labels, lambda label: (label["q"], label["product_id"]))
        return {
            pair: sum(r["grade"] for r in rows) / len(rows)
            for pair, rows in groups.items()
        }
