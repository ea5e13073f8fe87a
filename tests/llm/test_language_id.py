"""Tests for language identification: held-out accuracy and edge cases."""

import pytest

from rampwatch.llm.language_id import (
    LanguageDictionaries,
    drop_unidentified,
    identify_languages,
)
from tests.llm.corpora import (
    SYLLABLES,
    make_dataframe,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_column, collect_single_row, collect_rows

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (seed, generate_text(150, seed, language), language)
        for language in SYLLABLES
        for seed in range(1000, 1100)
    ]
    rows += [
        (None, None, "aa"),
        (1, "12 34", "digits"),
        (2, generate_text(50, 1), None),
        rows[0],
        rows[0],
    ]
    return with_conflicting_columns(make_dataframe(spark, rows, LABELLED_SCHEMA))


@pytest.fixture(scope="module")
def model(labelled):
    return LanguageDictionaries.fit(labelled)


def test_dictionaries_are_bounded_and_independent_of_row_order(labelled, model):
    assert list(model.samples) == ["aa", "bb", "cc"]
    assert LanguageDictionaries.fit(labelled.repartition(5)) == model
    assert all(
        len(sample.decode()) <= 3 * 513
        for sample in LanguageDictionaries.fit(labelled, 3).samples.values()
    )
    with pytest.raises(ValueError, match="more than 2 languages"):
        LanguageDictionaries.fit(labelled, max_languages=2)


def test_mislabelled_text_is_excluded_from_dictionary(spark, labelled):
    outliers_df = make_dataframe(
        spark,
        [(0, generate_text(60, 7, "bb"), "aa"), (1, "lonely words", "dd")],
        LABELLED_SCHEMA,
    )
    model = LanguageDictionaries.fit(
        labelled.unionByName(outliers_df, allowMissingColumns=True)
    )
    assert collect_column(
        identify_languages(outliers_df, model).filter("accepted"), "lang_pred", "doc_id"
    ) == ["bb", "dd"]


def test_identifies_unseen_texts_of_any_length_and_case(spark, model):
    rows = [
        (size, generate_text(size, size, language), language)
        for language in SYLLABLES
        for size in (12, 60, 900, 40_000)
    ]
    rows.append((0, generate_text(100, 5, "cc").upper(), "cc"))
    predictions_df = identify_languages(
        make_dataframe(spark, rows, LABELLED_SCHEMA), model
    )
    assert predictions_df.filter(
        "lang_pred = lang AND accepted AND score > 0.5"
    ).count() == len(rows)


def test_predicts_from_full_text_and_rejects_unknown_language(spark, model):
    mixed_text = generate_text(300, 1, "aa") + " " + generate_text(3000, 1, "bb")
    predictions_df = identify_languages(
        make_dataframe(
            spark, [(0, mixed_text), (1, "совсем другой язык и другие буквы")]
        ),
        model,
    )
    assert collect_column(predictions_df, "accepted", "doc_id") == [True, False]
    # No dictionary matches the second text, so the tie is broken by language name.
    assert collect_column(predictions_df, "lang_pred", "doc_id") == ["bb", "aa"]


def test_only_texts_without_letters_are_undetermined(odd_frame, model):
    predictions = collect_rows(
        identify_languages(odd_frame, model).select(
            "text", "lang_pred", "score", "accepted"
        )
    )
    assert len(predictions) == len(make_edge_case_documents())
    for text, language, score, accepted in predictions:
        if any(character.isalpha() for character in text or ""):
            assert language in SYLLABLES and 0 <= score <= 1
        else:
            assert (language, score, accepted) == ("und", 0, False)
    identified_df = drop_unidentified(odd_frame, model)
    assert identified_df.schema == odd_frame.schema and identified_df.count() == sum(
        row[3] for row in predictions
    )


def test_handles_single_language_empty_model_and_empty_input(
    spark, model, no_documents
):
    df = make_dataframe(spark, [(1, generate_text(80, 3))])
    single_language_row = collect_single_row(
        identify_languages(df, LanguageDictionaries({"aa": model.samples["aa"]}))
    )
    assert (single_language_row["lang_pred"], single_language_row["accepted"]) == (
        "aa",
        True,
    )
    empty_model_row = collect_single_row(
        identify_languages(df, LanguageDictionaries.fit(no_documents))
    )
    assert (
        empty_model_row["lang_pred"],
        empty_model_row["score"],
        empty_model_row["accepted"],
    ) == ("und", 0, False)
    assert collect_rows(identify_languages(no_documents, model)) == []
