"""Tests for the text functions. Unusual and malformed inputs are synthetic test data."""

import itertools
import re
import sys
import unicodedata

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gripelens.functions import text
from gripelens.functions.patterns import any_word
from gripelens.functions.stemming import stem_word
from gripelens.functions.terms import extract_terms
from gripelens.operators.tfidf import explode_terms
from gripelens.operators.transliteration import transliterate
from gripelens.plans import shared_sql
from gripelens.plans.text import normalise_comments_pt_full, transliterate_all_scripts
from tests.compare import assert_same_rows, run_sql

STOP_WORDS = {
    "es": ["no", "en", "más", "sin", "nada", "se"],
    "pt": ["não", "o", "você", "muito"],
}


def apply_to_texts(spark, column_fn, texts):
    df = spark.createDataFrame([(value,) for value in texts], "text string")
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def test_cleaning(spark):
    expected = {
        "¡No llegó en 3 DÍAS más!": "llego dias mas",
        "STRAßE Æther œuvre 1º 2ª": "strasse aether oeuvre o a",
        "año\N{COMBINING ACUTE ACCENT}s a_b": "anos a_b",
        "\nno llegó\t": "llego",
        "!\nno": "no",
        "no\nllegó,  tarde": "no\nllego tarde",
        "Плохо 😡": "",
        "": "",
        None: None,
    }
    assert (
        apply_to_texts(spark, lambda col: text.clean(col, "es", STOP_WORDS), expected)
        == expected
    )


def test_any_whitespace_lets_stop_words_match_at_line_breaks(spark):
    actual = apply_to_texts(
        spark, lambda col: text.clean(col, "es", STOP_WORDS, True), ["no\nllegó\ten"]
    )
    assert list(actual.values()) == ["llego"]


def test_only_the_spanish_route_is_stemmed(spark):
    comments = [
        ("es", "Sin comentarios.", "comentari"),
        ("es", "MEJORAR devolución rápidamente", "mejor devolucion rapid"),
        ("es", "no sé", ""),
        ("es", "nadas", "nad"),
        ("es", "llegaron\n!", "llegaron"),
        ("es", None, None),
        ("pt", "Não chegaram, o comentarios", "nao chegaram comentarios"),
        ("fr", "no  comentarios", "no comentarios"),
    ]
    df = spark.createDataFrame(comments, "route string, text string, expected string")
    normalised = text.normalise(F.col("text"), F.col("route"), STOP_WORDS)
    assert_same_rows(df.select("route", "text", normalised), comments)


def test_ascii_folding_matches_unicode_decomposition_for_every_character(spark):
    def expected_clean_text(character: str) -> str:
        decomposed = unicodedata.normalize("NFD", character)
        lowercased = "".join(
            part for part in decomposed if not 0x300 <= ord(part) <= 0x36F
        ).lower()
        replaced = lowercased.translate(str.maketrans(text.CHAR_REPLACEMENTS))
        return re.sub("[^a-z_\t\n\r]+", " ", f"x{replaced}x")

    characters = [chr(code) for code in range(1, sys.maxunicode + 1)]
    assigned = [
        char
        for char in characters
        if unicodedata.category(char) not in ("Cn", "Co", "Cs")
    ]
    expected = {
        f"x{character}x": expected_clean_text(character) for character in assigned
    }
    assert (
        apply_to_texts(spark, lambda col: text.clean(col, "es", {}), expected)
        == expected
    )


@pytest.mark.parametrize(
    ("language", "pairs"),
    [
        (
            "es",
            "comentarios:comentari mejorar:mejor toda:tod rapidamente:rapid si:si a:a",
        ),
        ("es", "devolucion:devolucion devoluciones:devolu reclamaciones:reclam"),
        ("es", "experiencia:experient comunicador:comun responsabilidades:respons"),
        ("es", "devolverlo:devolv comprandolo:compr construyendo:constru huyo:huy"),
        (
            "es",
            "entreguen:entreg llegue:lleg lamentablemente:lament comparativamente:compar",
        ),
        ("es", "chicas:chic chiquitos:chiquit torniquete:torniquet toreando:tor"),
        ("pt", "entregaram:entreg entregas:entreg entregue:entreg atrasado:atras"),
        (
            "pt",
            "reclamacao:reclam reclamacoes:reclam devolucao:devolu devolucoes:devolu",
        ),
        (
            "pt",
            "rapidamente:rapid experiencia:experient geladeira:geladeir anunciar:anunc",
        ),
    ],
)
def test_known_stems(language, pairs):
    expected = dict(pair.split(":") for pair in pairs.split())
    assert {word: stem_word(word, language) for word in expected} == expected


def test_spanish_stems_match_reference_sql():
    prefixes = [
        "".join(chars)
        for n in range(4)
        for chars in itertools.product("aug_", repeat=n)
    ]
    infixes = "|ter|teric|terativ|terabil|terante|teros|\n".split("|")
    suffixes = (
        "|a|e|os|es|en|emos|aremos|amente|mente|idades|ivo|encia|uciones|aciones|ador|anza|iera"
        "|aseis|ar|arse|iendoselas|yendo|yendolo|yo|yamos|ue|id|isteis|acion"
    ).split("|")
    words = sorted(
        {"".join(parts) for parts in itertools.product(prefixes, infixes, suffixes)}
        - {""}
    )
    with duckdb.connect() as connection:
        rows = connection.execute(
            shared_sql.build_stems_query("SELECT unnest($1) AS word"), [words]
        ).fetchall()
    assert {word: stem_word(word, "es") for word in words} == dict(rows)


@given(st.text("aeiounrsmcg_", min_size=1), st.sampled_from(["es", "pt"]))
def test_stem_is_non_empty_and_no_longer_than_input(word, language):
    assert 0 < len(stem_word(word, language)) <= len(word)


@given(st.lists(st.text("ab.(", max_size=3)), st.text("ab.(", max_size=4))
def test_any_word_matches_the_longest_listed_word(words, candidate):
    match = re.match(any_word(words), candidate)
    longest = max(
        (word for word in words if candidate.startswith(word)), key=len, default=None
    )
    assert (match and match.group()) == longest


def test_normalise_handles_very_long_word(spark):
    word = "ja" * 200_000
    actual = apply_to_texts(
        spark, lambda col: text.normalise(col, "es", STOP_WORDS), [word + "ndo"]
    )
    assert list(actual.values()) == [word[:-1]]


def test_explode_terms_matches_arrow_batch_extraction(spark):
    texts = ["mal mal mal", "", "x", "muy a tarde\nhoy\tb __", "uno", "dos tres", None]
    df = spark.createDataFrame(list(enumerate(texts)), "owner int, normal_text string")
    row_indices, terms = extract_terms(pa.array(texts))
    batch_terms = list(zip(row_indices.tolist(), terms.to_pylist()))
    assert_same_rows(explode_terms(df, ["owner"]).drop("n_words"), batch_terms)
    assert batch_terms.count((0, "mal mal")) == 2
    assert (3, "muy tarde hoy") in batch_terms


def test_portuguese_rules(spark):
    expected = {
        "Não entregaram-me o produto": "entreg produt",
        "nao ENTREGUE\no produtos": "entreg produt",
        "vc demorou mto, hj": "demor hoj",
        "guarda-chuva": "guard chuv",
        "": "",
    }
    actual = apply_to_texts(
        spark, lambda col: text.normalise_portuguese(col, STOP_WORDS["pt"]), expected
    )
    assert actual == expected


def test_transliteration(spark):
    expected = {
        "Плохо": "Ploho",
        "κακό": "kako",
        "配送い": "peisongi",
        "Ｍａｌ “año”…": 'Mal "ano"...',
        "envi\N{COMBINING ACUTE ACCENT}o": "envio",
        "20€ 5₿": "20EUR 5bitcoin",
        "mal😡hoy\N{NO-BREAK SPACE}ß": "mal hoy ss",
        "ちょっと ～": "chiyotsuto ~",
        "plain\ttext": "plain\ttext",
        "": "",
        None: None,
    }
    df = spark.createDataFrame([(value,) for value in expected], "text string")
    assert dict(transliterate(df, "text", "ascii").collect()) == expected


def test_transliteration_is_independent_of_other_rows(spark):
    def transliterate_first(*texts: str) -> str:
        df = spark.createDataFrame(zip(texts), "text string")
        return dict(transliterate(df, "text", "ascii").collect())[texts[0]]

    assert transliterate_first("؟،।") == transliterate_first(
        "؟،।", "سيء؟ جدا،", "खराब।", "κακό"
    )


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_transliteration_and_portuguese_queries_return_one_row_per_comment(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    comments_sql = "SELECT survey_id FROM survey_responses WHERE comments IS NOT NULL"
    transliterated_rows = transliterate_all_scripts(spark, data_dir).collect()
    assert len(transliterated_rows) == len(run_sql(comments_sql, data_dir))
    assert all(row.ascii_text.isascii() for row in transliterated_rows)
    portuguese_rows = normalise_comments_pt_full(spark, data_dir).collect()
    assert len(portuguese_rows) == len(
        run_sql(f"{comments_sql} AND site = 'MLB'", data_dir)
    )
    texts = [row.clean_text for row in transliterated_rows] + [
        row.normal_text for row in portuguese_rows
    ]
    assert all(re.fullmatch("([a-z_]+( [a-z_]+)*)?", value) for value in texts)
