"""Tests for compression-based language identification on held-out texts in synthetic languages."""

from random import Random

import pytest

from gleanery.llm.language_id import identify_languages, train_dictionaries
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    with_extra_columns,
)
from tests.support import frame

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def dictionaries(spark):
    rng = Random(8)
    languages = ["ka"] * 1500 + ["ul"] * 30 + ["éo"] * 30
    rows = [
        (doc_id, generate_text(rng, 80, language), language)
        for doc_id, language in enumerate(languages)
    ]
    edge_case_rows = [
        (None, "ka ki", "ka"),
        (-1, None, "null"),
        (-2, "123", "digits"),
        (-3, "unlabelled", None),
    ]
    return train_dictionaries(
        with_extra_columns(
            frame(spark, LABELLED_SCHEMA, rows + edge_case_rows), "rank", "draw"
        )
    )


def predict_languages(spark, texts, dictionaries) -> list:
    input_df = with_extra_columns(documents(spark, texts), "margin", "lang")
    return (
        identify_languages(input_df, dictionaries)
        .orderBy("doc_id")
        .select("lang_pred", "margin", "rejected")
        .collect()
    )


def test_identifies_held_out_texts_regardless_of_length_and_case(spark, dictionaries):
    rng = Random(9)
    cases = [
        (generate_text(rng, n_words, language), language)
        for language in SYLLABLES
        for n_words in (8, 100, 50_000)
    ]
    cases += [
        (text.upper().replace(" ", "!! 7 "), language) for text, language in cases
    ]
    cases.append(
        (f"{generate_text(rng, 2000, 'ka')} {generate_text(rng, 9000, 'ul')}", "ul")
    )
    predictions = predict_languages(spark, [text for text, _ in cases], dictionaries)
    assert dictionaries.keys() == SYLLABLES.keys()
    assert [(row.lang_pred, row.rejected) for row in predictions] == [
        (language, False) for _, language in cases
    ]


def test_texts_without_letters_are_undetermined_and_unknown_languages_are_rejected(
    spark, dictionaries
):
    unknown_text = "".join(Random(1).choices("абвгдежзиклмн ", k=500))
    *edge_case_rows, unknown_row = predict_languages(
        spark, [*EDGE_CASE_TEXTS, unknown_text], dictionaries
    )
    assert unknown_row.lang_pred in dictionaries and unknown_row.rejected
    for text, row in zip(EDGE_CASE_TEXTS, edge_case_rows):
        has_letter = any(character.isalpha() for character in text or "")
        assert (
            row.lang_pred in dictionaries and 0 <= row.margin <= 1
            if has_letter
            else row == ("und", 0, True)
        )


def test_tied_prediction_is_resolved_alphabetically_and_rejected(spark, dictionaries):
    identical_dictionaries = {"z": dictionaries["ka"], "b": dictionaries["ka"]}
    assert predict_languages(
        spark, [generate_text(Random(2), 50)], identical_dictionaries
    ) == [("b", 0, True)]
    assert not predict_languages(
        spark, [generate_text(Random(2), 50)], {"only": dictionaries["ka"]}
    )[0].rejected


def test_handles_empty_inputs_and_raises_on_too_many_languages(spark, dictionaries):
    assert train_dictionaries(frame(spark, LABELLED_SCHEMA, [])) == {}
    assert predict_languages(spark, ["words"], {}) == [("und", 0, True)]
    assert predict_languages(spark, [], dictionaries) == []
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_dictionaries(
            frame(spark, LABELLED_SCHEMA, [(1, "a", "a"), (2, "b", "b")]),
            dictionary_bytes=2**26,
        )
