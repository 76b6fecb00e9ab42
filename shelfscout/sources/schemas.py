"""Explicit schemas for all input tables. Schemas are never inferred from files."""

PRODUCT_VALUE_TYPES = {
    "sku": "string",
    "name": "string",
    "brand": "string",
    "category": "string",
    "subcategory": "string",
    "description": "string",
    "price_cents": "int",
    "unit": "string",
    "in_stock": "boolean",
    "tags": "array<string>",
}
PRODUCT_VALUE_COLUMNS = tuple(PRODUCT_VALUE_TYPES)
PRODUCT_RECORD_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in PRODUCT_VALUE_TYPES.items()
)

_REQUEST_FIELDS = "request_id bigint, session_id bigint, requested_at timestamp"
_ARCHETYPE_STRUCT = (
    "struct<base: string, units: array<string>, price_min: double, price_max: double,"
    " claims: array<string>, tags: array<string>>"
)

SCHEMAS = {
    "products": f"id bigint, {PRODUCT_RECORD_SCHEMA}",
    "catalog_records": "record_no bigint, body string",
    "product_changes": (
        f"change_id bigint, product_id bigint, changed_at timestamp, op string, {PRODUCT_RECORD_SCHEMA}"
    ),
    "search_requests": f"{_REQUEST_FIELDS}, q string, category string, max_hits int",
    "suggest_requests": f"{_REQUEST_FIELDS}, prefix string, max_hits int",
    "relevance_labels": "label_id bigint, q string, product_id bigint, grade int",
    "probe_terms": "term_id bigint, term string",
    "synonym_lines": "line_no bigint, line string",
    "stop_words": "word string",
    "catalog_vocabulary": (
        "shelf_id bigint, category string, subcategory string, brands array<string>,"
        " organic_brands array<string>, name_prefixes array<string>,"
        f" archetypes array<{_ARCHETYPE_STRUCT}>"
    ),
    "documents": "doc_id bigint, text string",
}
