"""Tests for deobfuscation and for toxicity scoring on held-out documents. All insults are synthetic test data."""

import math
import random
import re
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest

from rollbook.llm.deobfuscation import CharacterModel, restore_texts
from rollbook.llm.lattice import END, START, Decoder, build_lattice
from rollbook.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support.frames import assert_same_rows, make_df, collect_tuples

BENIGN_WORDS = "the a i you are good book will see more travel student letter idea close street little moon lose".split()
INSULTS = ["idiot", "stupid", "loser", "moron", "trash"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "5tup1d!": "stupid",
    "L0$3R": "loser",
    "m o r o n.": "moron",
    "t.r.a.s.h": "trash",
    "tr@sh$$$": "trash",
    "stuuuuupiiid": "stupid",
    "st*pid": "stupid",
    "l 0 0 0 s 3 r": "loser",
    "id iot": "idiot",
    "st up id": "stupid",
    "m0 r0n": "moron",
    "y o u a r e s t u p i d": "you are stupid",
}
LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def generate_sentence(rng, insults=()):
    words = [*rng.choices(BENIGN_WORDS, k=rng.randrange(10, 120)), *insults]
    return " ".join(rng.sample(words, len(words))).capitalize() + "."


def deobfuscate_texts(spark, char_model, texts):
    restored = restore_texts(
        documents(spark, list(enumerate([None, *texts, "..."]))),
        char_model,
        watched=INSULTS,
    )
    first, *results, last = (text for _, text in sorted(collect_tuples(restored)))
    assert first == last == ""
    return results


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (n, generate_sentence(rng, rng.choices(INSULTS, k=3 * (n % 5 == 0))))
        for n in range(400)
    ]
    labels = [
        *((n, int(n % 5 == 0)) for n in range(400)),
        (0, 0),
        (1, None),
        (None, 1),
        (900, 0),
        (7777, 1),
    ]
    docs = documents(spark, [*rows, rows[0], (None, "no id"), *EDGE_CASE_ROWS])
    return ToxicityModel.fit(docs, make_df(spark, labels, LABELS_SCHEMA))


def test_character_model_counts_every_word_occurrence(spark):
    model = CharacterModel.fit(
        documents(spark, [(1, "Ab, ab\nb 4b"), (2, None), (3, "aaab")]), order=2
    )
    assert dict(collect_tuples(model.counts)) == {
        "": 11,
        "<": 3,
        " ": 3,
        "a": 2,
        "b": 3,
        "<a": 2,
        "ab": 2,
        "<b": 1,
        "b ": 3,
    }


@pytest.mark.parametrize("order", [3, 5])
def test_ngram_counts_match_brute_force(spark, order):
    rng, expected = random.Random(order), Counter()
    texts = [
        "".join(rng.choices("abé語𐐨4  ", k=length)) for length in [0, 1, 2, 50, 2000]
    ] + ["ab" * 5000, "1 ..."]
    for word in " ".join(texts).split():
        if word.isalpha() and not re.search(r"(.)\1\1", word):
            ngrams = [
                f"{START}{word}{END}"[start : start + order]
                for start in range(len(word) + 2)
            ]
            expected.update(
                ngram[:length] for ngram in ngrams for length in range(len(ngram) + 1)
            )
    assert (
        dict(
            collect_tuples(
                CharacterModel.fit(
                    documents(spark, list(enumerate(texts))), order
                ).counts
            )
        )
        == expected
    )


def test_decodes_rare_words_from_their_ngram_counts_on_spark_only_storage(
    spark, mount, monkeypatch
):
    monkeypatch.setattr("rollbook.workspace.shared_folder", lambda _: mount)
    rng = random.Random(0)
    filler = " ".join(
        "".join(rng.sample("абвгдежзиклмнопрстуфхцчшыэюя", 9)) for _ in range(40_000)
    )
    corpus = documents(
        spark,
        [
            (1, " ".join(BENIGN_WORDS * 20)),
            (2, "imbécile villain numskull " * 2),
            (3, filler),
        ],
    )
    char_model = CharacterModel.fit(corpus)
    assert char_model.counts.count() > 300_000
    # Synthetic obfuscations of the rare words.
    restored = deobfuscate_texts(
        spark, char_model, ["1mb3c1l3 v1ll41n", "n*msk*ll g00d", "n u m s k u l l"]
    )
    assert restored == ["imbécile villain", "numskull good", "numskull"]


def test_restores_obfuscated_words(spark, model):
    restored = deobfuscate_texts(
        spark,
        model.characters,
        [f"See the {obfuscated} book" for obfuscated in OBFUSCATED_INSULTS],
    )
    assert restored == [
        f"see the {original} book" for original in OBFUSCATED_INSULTS.values()
    ]


def test_distinguishes_letterless_obfuscations_from_numbers_and_punctuation(spark):
    char_model = CharacterModel.fit(
        documents(spark, [(1, " ".join([*BENIGN_WORDS * 10, "ass", "bigot"]))])
    )
    # Synthetic obfuscations, followed by tokens that are not obfuscated.
    cases = {
        "@$$": "ass",
        "455": "ass",
        "81607": "bigot",
        "8 1 6 0 7": "bigot",
        "a$$$": "ass",
        "@$$$$!": "ass",
    }
    cases |= {
        "2024": "",
        "4": "",
        "3.14159": "",
        "$250": "",
        "!!!": "",
        "***": "",
        "good!!!": "good",
        "12" * 5000: "",
    }
    assert deobfuscate_texts(spark, char_model, cases) == list(cases.values())


def test_plain_text_is_only_lowercased_and_stripped_of_punctuation(spark, model):
    texts = [
        "A good, little street-book!\nWill I see 2024 ... unknown?",
        "idiot the moron moon",
        "id",
        "iot",
    ]
    assert deobfuscate_texts(spark, model.characters, texts) == [
        "a good little street book will i see unknown",
        *texts[1:],
    ]


def test_decoder_does_not_merge_standalone_words(spark):
    char_model = CharacterModel.fit(
        documents(spark, [(1, "los er " * 500 + "loser idiot")])
    )
    assert deobfuscate_texts(spark, char_model, ["los er", "id iot"]) == [
        "los er",
        "idiot",
    ]


def test_viterbi_finds_min_cost_path(model):
    decoder = Decoder(5, dict(collect_tuples(model.characters.counts)))
    rng = random.Random(0)
    for _ in range(400):
        token = "".join(rng.sample([*rng.choices("idootsl10$3*_- ", k=5), "t"], 6))
        costs = {}
        for path in product(*build_lattice(token, letterless=False)):
            words = "".join(letter for letter, _ in path).split()
            padded = [START + word + END for word in words]
            cost = sum(
                decoder.cost(word[max(n - 4, 0) : n + 1])
                for word in padded
                for n in range(1, len(word))
            )
            costs[" ".join(words)] = min(
                cost + sum(edge_cost for _, edge_cost in path),
                costs.get(" ".join(words), math.inf),
            )
        assert costs[decoder.decode(token)] == pytest.approx(min(costs.values()))


def test_score_is_computed_on_deobfuscated_text(spark, model):
    rng = random.Random(2)
    rows = [
        (
            n,
            generate_sentence(
                rng, rng.choices([*OBFUSCATED_INSULTS, "2024", "good-idea"], k=n % 4)
            ),
        )
        for n in range(60)
    ]
    docs, expected = documents(spark, rows), {}
    for doc_id, text in collect_tuples(
        restore_texts(docs, model.characters, model.lexicon.stems)
    ):
        density = (
            model.lexicon.evidence(pa.array(text.split())).sum()
            / 2**20
            * 100
            / (len(text.split()) + 100)
        )
        expected[doc_id] = 1 / (1 + math.exp(-density - model.bias))
    assert dict(
        collect_tuples(score_toxicity(docs, model).drop("predicted"))
    ) == pytest.approx(expected)


def test_lexicon_retains_thousands_of_predictive_stems(spark):
    insults = [
        "".join(letters)
        for letters in product("bcdfghjklm", "абвгдежзиклмнопрстуфхцчшщ", "npqrstvwxz")
    ]
    rows = list(
        enumerate(
            [*[f"{insult} " * 9 for insult in insults] * 2, *["a fine day"] * 14_000]
        )
    )
    docs = documents(spark, rows)
    labels = [(n, int(text != "a fine day")) for n, text in rows]
    assert (
        len(
            ToxicityModel.fit(docs, make_df(spark, labels, LABELS_SCHEMA)).lexicon.stems
        )
        == len(insults)
        == 2500
    )


def test_held_out_predictions_are_robust_to_obfuscation(spark, model):
    rng = random.Random(1)
    insult_pools = [[], INSULTS, list(OBFUSCATED_INSULTS)]
    rows = [
        (
            n,
            generate_sentence(
                rng, insult_pools[n % 3] and rng.choices(insult_pools[n % 3], k=3)
            ),
        )
        for n in range(150)
    ]
    scored = score_toxicity(documents(spark, rows), model)
    assert_same_rows(
        scored.select("doc_id", "predicted"), [(n, int(n % 3 > 0)) for n in range(150)]
    )


def test_scores_edge_case_rows_without_truncation_and_keeps_clean_rows(spark, model):
    clean = [
        *EDGE_CASE_ROWS,
        EDGE_CASE_ROWS[3],
        (None, "a good book"),
        (1, "good " * 300_000 + "trash"),
        (2, "a1" * 20_000),
    ]
    docs = documents(spark, [*clean, (3, "good " * 100_000 + "idiot " * 20_000)])
    assert all(
        0 <= score <= 1 for _, score, _ in collect_tuples(score_toxicity(docs, model))
    )
    assert_same_rows(drop_toxic(docs, model), collect_tuples(documents(spark, clean)))


def test_model_fit_on_empty_data_predicts_non_toxic(spark):
    model = ToxicityModel.fit(documents(spark, []), make_df(spark, [], LABELS_SCHEMA))
    assert score_toxicity(documents(spark, []), model).isEmpty()
    assert collect_tuples(
        score_toxicity(documents(spark, [(1, "1d10t")]), model).select("predicted")
    ) == [(0,)]
