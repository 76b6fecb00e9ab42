"""Test the batch kernels against brute-force reference implementations on random input."""

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfscout.functions.kernels import ragged, stemmer
from shelfscout.functions.kernels.covers import cover_density
from shelfscout.functions.kernels.lexemes import (
    Lexicon,
    group_by_lexeme,
    assign_lexeme_positions,
)
from shelfscout.functions.kernels.similarity import best_run_similarity
from shelfscout.queries import sql
from tests.brute_force import text as T

thorough_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)

STEMS = """
    berries berri, berry berri, roasting roast, organic organ, cheese chees, generously generous,
    evenings even, sugar-free sugar-fre, consignment consign, consistency consist, knives knive,
    consolatory consolatori, conspicuously conspicu, conspiracy conspiraci, knitting knit,
    knightly knight, ties tie, cries cri, gas gas, gaps gap, kiwis kiwi, hoping hope, hopping hop,
    luxuriated luxuri, agreed agre, feed feed, cry cri, by by, say say, skies sky, dying die,
    news news, herrings herring, succeeded succeed, communication communic, yelling yell,
    controlling control, relational relat, geology geolog, formative format, adoption adopt,
    consigned consign, consistently consist, consolation consol, consolidated consolid,
    consolingly consol, consonant conson, consorted consort, conspirators conspir,
    constance constanc, constancy constanc, constant constant, knackeries knackeri, knavish knavish,
    kneaded knead, kneeling kneel, knees knee, knelt knelt, knocker knocker, knots knot,
    caresses caress, ponies poni, plastered plaster, motoring motor, sing sing, conflated conflat,
    troubled troubl, sized size, tanned tan, falling fall, hissing hiss, fizzed fizz, filing file,
    happy happi, conditional condit, rational ration, digitizer digit, operator oper,
    feudalism feudal, decisiveness decis, hopefulness hope, callousness callous, triplicate triplic,
    formalize formal, electrical electr, goodness good, revival reviv, allowance allow,
    inference infer, airliner airlin, adjustable adjust, defensible defens, irritant irrit,
    replacement replac, dependent depend, activate activ, effective effect, probate probat,
    rate rate, cease ceas, roll roll, early earli, only onli, gently gentl, ugly ugli, atlas atlas
"""


@pytest.mark.parametrize("pair", [pair.strip() for pair in STEMS.split(",")])
def test_known_stems(pair):
    word, expected = pair.split()
    assert stemmer.stem(word) == expected


def test_stemmer_matches_sql_implementation():
    steps = (stemmer.STEP_2, stemmer.STEP_3, stemmer.STEP_4)
    suffixes = [
        s.split(")")[-1] for step in steps for key in step for s in key.split("|")
    ]
    bases = "b y ow hop play sayy gener relat control dess é-co bl".split()
    endings = ["", *"s e l y ed eed ing ly ingly ies sses".split()]
    words = {
        base + suffix + end
        for base in bases
        for suffix in ["", *suffixes]
        for end in endings
    }
    with duckdb.connect() as connection:
        connection.register("tokens", pa.table({"token": sorted(words)}))
        expected = dict(connection.sql(sql.load_shared_fragments()["stems"]).fetchall())
    assert {word: stemmer.stem(word) for word in words} == expected


phrases = st.lists(st.sampled_from("xyz"), min_size=1, max_size=3).map(tuple)
passages = st.lists(
    st.lists(st.sampled_from("x y z the x-y the-z".split()), max_size=6), max_size=4
)


@thorough_settings
@given(st.lists(passages, max_size=4), st.dictionaries(phrases, phrases, max_size=5))
def test_lexeme_positions_and_synonyms_match_reference(rows, rules):
    batch = pa.array(rows, pa.list_(pa.list_(pa.string())))
    lexemes = assign_lexeme_positions(
        batch, Lexicon(lambda: (frozenset({"the"}), rules))
    )
    documents = group_by_lexeme(lexemes, "ABCD").to_pylist()
    for row, actual, document in zip(rows, lexemes.to_pylist(), documents, strict=True):
        expected = T.Analyzer({"the"}, rules).document_of(
            dict(zip("ABCD", map(" ".join, row)))
        )
        entries = [
            (e["pos"], e["lexeme"], "ABCD"[e["passage"]], e["replaced"]) for e in actual
        ]
        assert entries == expected.entries
        assert sorted(zip(*document.values())) == [
            (word, positions, expected.weights(word))
            for word, positions in sorted(expected.positions.items())
        ]


def compute_ranks(pairs):
    term_fields = [
        ("grp", "int32"),
        ("shift", "int32"),
        ("at", pa.list_(pa.int32())),
        ("weights", "string"),
    ]
    term_positions = [
        [
            (
                group_id,
                offset,
                document.positions.get(lexeme),
                document.weights(lexeme) or None,
            )
            for group_id, group in enumerate(query)
            for negated, phrase in group
            for lexeme, offset in phrase
            if not negated
        ]
        for query, document in pairs
    ]
    return cover_density(
        pa.array(term_positions, pa.list_(pa.struct(term_fields)))
    ).to_pylist()


def test_cover_density_matches_known_value():
    entries = [(1, "x", "A"), (2, "y", "A"), (9, "x", "D"), (12, "y", "D")]
    document = T.Document([(*entry, False) for entry in entries])
    assert compute_ranks([(T.Analyzer().parse("x y"), document)]) == [
        pytest.approx(1.059307)
    ]


items = ["x", "y", "z", "w", "-y", "or", '"x y"', '"x x"', '"y the z"', '"z x y"']
queries = st.lists(st.sampled_from(items), max_size=5).map(" ".join)
fields = st.lists(st.text("xyzq", max_size=7).map(" ".join), min_size=4, max_size=4)


@thorough_settings
@given(st.lists(st.tuples(queries, fields), max_size=5))
def test_cover_density_matches_reference(cases):
    analyzer = T.Analyzer({"the"})
    pairs = [
        (analyzer.parse(q), analyzer.document_of(dict(zip("ABCD", f))))
        for q, f in cases
    ]
    assert compute_ranks(pairs) == [document.rank(query) for query, document in pairs]


def compute_similarities(pairs):
    def pad_words(text):
        return "  " + "   ".join(text.lower().split()) + " "

    arrays = [
        pa.array([pad_words(pair[side]) for pair in pairs], pa.string())
        for side in (0, 1)
    ]
    return best_run_similarity(*arrays).to_pylist()


def test_known_word_similarities():
    pairs = [
        ("plum", "Red Plums"),
        ("Choclate", "Dark Chocolate"),
        ("milj", "Oat Milk"),
        ("", "a"),
    ]
    assert compute_similarities(pairs * 600) == [4 / 5, 7 / 12, 3 / 5, 0] * 600


@thorough_settings
@given(
    st.lists(
        st.tuples(st.text("ab𠮷 ", max_size=8), st.text("ab𠮷 ", max_size=20)),
        max_size=6,
    )
)
def test_word_similarity_matches_reference(pairs):
    assert compute_similarities(pairs) == [
        float(T.word_similarity(*pair)) for pair in pairs
    ]


def test_long_texts_are_analyzed_in_bounded_chunks(monkeypatch):
    monkeypatch.setattr(ragged, "PART_ELEMENTS", 100)
    lexicon = Lexicon(lambda: (frozenset(), {}))
    chunk_sizes = []
    texts = [
        [[f"w{n % 7}" for n in range(length)], None] for length in (60, 0, 45, 30) * 20
    ]
    rows = pa.array(texts, pa.list_(pa.list_(pa.string())))

    def analyze_chunk(chunk):
        chunk_sizes.append(len(chunk.flatten().flatten()))
        return group_by_lexeme(assign_lexeme_positions(chunk, lexicon), "AD")

    actual = ragged.apply_in_chunks(
        analyze_chunk, rows, ragged.inner_lengths(rows, rows.flatten())
    )
    assert max(chunk_sizes) < 160
    assert actual == analyze_chunk(rows)


def test_ranks_are_independent_of_chunking(monkeypatch):
    rows = [[(0, 0, [*range(1, n + 1)], "D" * n)] for n in (9, 0, 4) * 9]
    int_type = pa.int32()
    term_fields = {
        "grp": int_type,
        "shift": int_type,
        "positions": pa.list_(int_type),
        "weights": pa.string(),
    }
    monkeypatch.setattr(ragged, "PART_ELEMENTS", 5)
    ranks = cover_density(pa.array(rows, pa.list_(pa.struct(term_fields))))
    assert ranks.to_pylist() == pytest.approx([0.9, 0, 0.4] * 9)
