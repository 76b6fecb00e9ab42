"""A small shop dataset of edge cases. All data, including the malformed records, is synthetic."""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfscout.sources.schemas import PRODUCT_VALUE_COLUMNS, SCHEMAS

START = datetime(2025, 3, 1, 22, 30, tzinfo=UTC)
LARGE_INT = 2**40

STOP_WORDS = "a and of the in with or to the".split()
WORDS = (
    "milk milks Cheese cheese cream ice Crème crème oat Oatmilk berry berries leg lamb of the"
    " and sugar-free sugar free Half-Fat 1.8% 4-pack 250g Weißwurst chocolate choc tea soda cola"
    " aubergine eggplants 抹茶 ЧАЙ 𠮷野家 🍋 a_b A\\B <b>new</b> goat's ½ 2-in-1"
).split()
EDGE_CASE_NAMES = [
    "",
    "The",
    "???",
    " Milk ",
    "MILK",
    "Leg of Lamb",
    "Milk\nChocolate",
    "85% Cocoa 0%",
]
BRANDS = [
    None,
    "",
    "?",
    "Meadowbrook Farms",
    "Meadowbrook Farm",
    "Meadowbrok Farm",
    "Meadowbrok Farm Co",
    "MÉADOWBROOK  farms",
    "Œuvre & Søn",
    "Oeuvre Son",
    "Tea Tree",
]
SHELVES = [
    ("Dairy", "Milks & Creams"),
    ("Dairy", "Cheese"),
    ("Dairy", None),
    ("dairy", "Cheese"),
    ("Dairy ", "Cheese"),
    ("The Cuts", "Lamb"),
    ("Épicerie 50%/Off", "Tea"),
    ("", None),
]
EDGE_CASE_QUERIES = [
    None,
    "",
    "  \t",
    "of the",
    "or",
    "OR milk or",
    '"or"',
    "-",
    '"',
    "-milk",
    "-milk -cheese",
    "-zzz",
    "-dairy or -lamb",
    'cola or -"ice cream"',
    '"leg of lamb"',
    '-"leg of lamb" leg',
    '"ice cream',
    'milk-"oat milk"',
    "--milk tea",
    "milk cheese",
    "tea tea",
    '"milk milk"',
    "milk or milk cheese",
    "milk -milk",
    "sugar-free",
    "SUGAR free",
    "weisswurst",
    "choclate",
    "chese creem",
    "milj",
    "eggplant",
    "gelato",
    "𠮷野",
    "m%k",
    "_",
    "%",
    "a\\_b",
    "a\\\\b",
    "0\\",
    "\\tea",
    "85\\%",
    "(.*",
    "k%c",
]
SYNONYM_LINES = [
    "# a comment : with a colon",
    None,
    "  ",
    "  # indented",
    "eggplant : zucchini",
    "Eggplants:aubergine",
    "gelato : ice cream",
    "ice cream : icecream",
    "ice cream cheese : parfait",
    "cream cheese : spread",
    "soda : cola",
    "cola : soda",
    "pop : soda",
    "choc : chocolate",
    "teas : tea",
    "sugar : sweet",
    "leg of lamb : roast",
    "a : b : c",
    "no colon",
    "?! : jam",
    "jam : ",
    *(f"link{n} : link{n + 1}" for n in range(11)),
]
VALID_JSON_FIELDS = '"sku": "X", "name": "Tea", "category": "Dairy"'
EDGE_CASE_BODIES = [
    None,
    "",
    "null",
    "42",
    "[]",
    "{}",
    "not json",
    '{"sku": "X", "name',
    "{'sku': 'X'}",
    f'[{{{VALID_JSON_FIELDS}, "price_cents": 1}}]',
    f'{{{VALID_JSON_FIELDS}, "price_cents": 1}} trailing',
    f'{{{VALID_JSON_FIELDS}, "price_cents": 1}}, {{}}',
    f'{{{VALID_JSON_FIELDS}, "price_cents": 1}}, {{}}]}}',
    f'{{{VALID_JSON_FIELDS}, "price_cents": 1,}}',
    *(
        f'{{{VALID_JSON_FIELDS}, "price_cents": {p}}}'
        for p in ("2.0", "1e2", '"3"', '""', 2**31, "NaN", "true")
    ),
    f'{{{VALID_JSON_FIELDS}, "price_cents": -1}}',
    f'{{{VALID_JSON_FIELDS}, "price_cents": null}}',
    f'{{{VALID_JSON_FIELDS}, "price_cents": 1, "in_stock": "true"}}',
    f'{{{VALID_JSON_FIELDS}, "price_cents": 1, "in_stock": 1}}',
    f'{{{VALID_JSON_FIELDS}, "price_cents": 1, "tags": "a"}}',
    f'{{{VALID_JSON_FIELDS}, "price_cents": 1, "tags": ""}}',
    f'{{{VALID_JSON_FIELDS}, "price_cents": 1, "tags": {{}}}}',
    '{"SKU": "X", "name": "Tea", "category": "Dairy", "price_cents": 1}',
    '{"sku": "X", "category": "Dairy", "price_cents": 1}',
    '{"sku": "X", "name": "Tea", "price_cents": 1}',
    f' \n{{{VALID_JSON_FIELDS},\n "price_cents": 0, "unreadable": "x", "more": {{"sku": [1]}}}}\n',
    f'{{{VALID_JSON_FIELDS}, "price_cents": 2147483647}}',
    '{"sku": "x", "name": "Cr\\u00e8me \\ud83c\\udf4b", "category": "", "price_cents": 5}',
    '{"sku": "X ", "name": "", "category": "Dairy", "price_cents": 5, "tags": [null, ""]}',
]


def write_tables(output_dir, tables):
    """Write each table's rows (tuples or dicts) to `<output_dir>/<name>.parquet`."""
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), f"{output_dir}/{name}.parquet")


def arrow_table(name, rows):
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_product(id_, name, **overrides):
    """Build a product row, using defaults for unspecified columns."""
    defaults = {
        "sku": f"S-{id_}",
        "category": "Dairy",
        "price_cents": 100,
        "in_stock": True,
        "tags": [],
    }
    return {
        "id": id_,
        **dict.fromkeys(PRODUCT_VALUE_COLUMNS),
        **defaults,
        "name": name,
        **overrides,
    }


def make_edge_case_tables(seed=7):
    rng = random.Random(seed)
    products = [
        _random_product(rng, LARGE_INT + 3 * n if n % 4 else n - 8) for n in range(160)
    ]
    products += [
        make_product(1000 + n, name, category="")
        for n, name in enumerate(EDGE_CASE_NAMES)
    ]
    products.append(
        make_product(2000, "Long Read", description=_random_text(rng, 400, 400))
    )
    product_ids = [row["id"] for row in products]
    queries = EDGE_CASE_QUERIES + [_random_query(rng) for _ in range(50)]
    return {
        "products": products,
        "catalog_records": _generate_records(rng, products),
        "product_changes": _generate_changes(rng, product_ids),
        "search_requests": _generate_search_log(rng, queries),
        "suggest_requests": _generate_keystrokes(rng),
        "relevance_labels": [
            (
                n,
                rng.choice(queries[1:]),
                rng.choice([*product_ids[:30], -999]),
                rng.choice([None, 0, 0, 1, 2, 3]),
            )
            for n in range(1500)
        ],
        "probe_terms": [
            (LARGE_INT + n, text) for n, text in enumerate([*queries, "milk", "milk"])
        ],
        "synonym_lines": list(enumerate(SYNONYM_LINES, 1))[::-1],
        "stop_words": [(word,) for word in STOP_WORDS],
        "documents": [
            (1, None),
            (2, ""),
            *((n, _random_text(rng, 1, 150)) for n in range(3, 40)),
        ],
    }


def _random_text(rng, min_words, max_words):
    count = rng.randint(min_words, max_words)
    separators = rng.choices(
        [" ", ", ", "-", ".\n", " - "], [20, 2, 1, 1, 1], k=count - 1
    )
    return "".join(
        sep + word for sep, word in zip(["", *separators], rng.choices(WORDS, k=count))
    )


def _random_product(rng, id_):
    category, subcategory = rng.choice(SHELVES)
    return make_product(
        id_,
        "Cream Cheese" if rng.random() < 1 / 3 else _random_text(rng, 1, 4),
        brand=rng.choice(BRANDS),
        category=category,
        subcategory=subcategory,
        description=rng.choice(
            [None, "", "...", *(_random_text(rng, 1, 40) for _ in range(9))]
        ),
        price_cents=rng.choice([0, 5, 199, 123456, 2_000_000_000]),
        unit=rng.choice([None, "", '6 x 0.33 "L"']),
        in_stock=rng.random() < 0.7,
        tags=rng.choices(
            [None, "", "the", "milks", "Ice Cream", "fridge"], k=rng.randint(0, 3)
        ),
    )


def _random_query(rng):
    templates = ["{}", "{}", "{}", "{}", "-{}", '"{} {}"', '-"{} {}"', "or {}"]
    sampled_templates = rng.choices(templates, k=rng.randint(1, 4))
    return " ".join(
        template.format(*rng.choices(WORDS, k=2)) for template in sampled_templates
    )


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _generate_records(rng, products):
    unchanged = rng.sample(products, 20)
    updated = [_random_product(rng, row["id"]) for row in rng.choices(products, k=30)]
    new = [_random_product(rng, 5000 + n % 50) for n in range(60)]
    bodies = EDGE_CASE_BODIES + [json.dumps(row) for row in unchanged + updated + new]
    rows = [(LARGE_INT + 2 * n, body) for n, body in enumerate(bodies)]
    rng.shuffle(rows)
    return rows


def _generate_changes(rng, product_ids):
    changes = []
    for index in range(150):
        id_ = (
            product_ids[5]
            if rng.random() < 1 / 3
            else rng.choice([*product_ids[:50], *range(7000, 7010)])
        )
        product = _random_product(rng, id_)
        edge_case_overrides = [
            {"name": None},
            {"price_cents": -1},
            {"in_stock": None, "tags": None},
        ]
        product.update(rng.choice([{}] * 9 + edge_case_overrides))
        op = rng.choice(
            ["insert", "update", "update", "update", "delete", "delete", "UPDATE"]
        )
        changed_at = START + timedelta(hours=12 * rng.randrange(6))
        change = {
            "change_id": LARGE_INT + index,
            "product_id": id_,
            "changed_at": changed_at,
            "op": op,
        }
        changes.append(change if op == "delete" else {**product, **change})
    return _with_duplicates(rng, changes)


def _generate_search_log(rng, queries):
    logged_queries = queries * 3 + ["cheese"] * 100
    rng.shuffle(logged_queries)
    rows = [
        (
            LARGE_INT + index,
            rng.choice([None, 1, 1, 2, LARGE_INT]),
            START + timedelta(seconds=100 * rng.randrange(150)),
            query,
            rng.choice(
                [
                    None,
                    None,
                    None,
                    "",
                    " ",
                    "Dairy",
                    "Dairy",
                    "dairy",
                    "The Cuts",
                    "Toys",
                ]
            ),
            rng.choice([None, None, None, -1, 0, 1, 3, 100]),
        )
        for index, query in enumerate(logged_queries)
    ]
    return _with_duplicates(rng, rows)


def _generate_keystrokes(rng):
    prefixes = EDGE_CASE_QUERIES + [word[: rng.randint(1, 9)] for word in WORDS * 2]
    prefixes += [" ch", "m ch", "milk ", "cream chees", "cream chee_e", "r%m%s"]
    rows = [
        (
            index,
            rng.choice([None, 1, 1, 1, 2]),
            START + timedelta(milliseconds=60 * rng.randrange(250)),
            prefix,
            rng.choice([None, None, None, None, -1, 0, 2, 50]),
        )
        for index, prefix in enumerate(prefixes * 2)
    ]
    return _with_duplicates(rng, rows)
