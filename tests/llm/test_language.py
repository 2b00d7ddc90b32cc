import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.texts import documents, keeps_extra_columns, make_random_text
from tests.support import make_df, collect_by_key, rows
from txnrisk.llm import language, queries
from txnrisk.llm.arrays import GOLDEN_RATIO_64

SAMPLES = [
    (
        "en",
        "The weather is fine, and the children are playing in the garden with their friends.",
    ),
    (
        "de",
        "Das Wetter ist schön, und die Kinder spielen im Garten mit ihren Freunden.",
    ),
    ("el", "Ο καιρός είναι ωραίος και τα παιδιά παίζουν στον κήπο."),
    ("en", "Nothing that happens there is worth writing about."),
    (None, "zzz qqq"),
    ("xx", None),
]


def count_ngrams(text):
    def hash_ngram(ngram):
        value = 0
        for character in ngram:
            value = (value + ord(character) + 1) * int(GOLDEN_RATIO_64) % 2**64
        return value - (value >> 63 << 64)

    padded_words = [f"\0{word}\0" for word in re.findall(r"[^\W\d_]+", text.lower())]
    counts = Counter(
        word[start : start + n]
        for word in padded_words
        for n in range(1, 6)
        for start in range(len(word) - n + 1)
    )
    return {
        hash_ngram(ngram): count for ngram, count in counts.items() if ngram != "\0"
    }


def ranks(text, size):
    counts = count_ngrams(text)
    return {
        ngram: rank
        for rank, ngram in enumerate(
            sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]
        )
    }


@pytest.fixture(scope="module")
def profiles(spark):
    training_df = make_df(
        spark,
        [{"lang": lang, "text": text} for lang, text in SAMPLES],
        "lang string, text string",
    )
    return language.fit_profiles(training_df.repartition(3), profile_size=150)


def test_ngram_counter_does_not_truncate_long_texts():
    text = make_random_text(0, 40_000)
    assert dict(zip(*language.NgramCounter.of(5).count(text))) == count_ngrams(text)


def test_scores_match_reference_out_of_place_distance(spark, profiles):
    ranks_by_lang = {
        name: ranks(" ".join(text for lang, text in SAMPLES if lang == name), 150)
        for name in ("de", "el", "en")
    }
    texts = [
        "the garden is there",
        "DIE KINDER sind schön",
        "τα παιδιά",
        "漢字",
        "a",
        "a",
        make_random_text(1, 20_000),
    ]
    for row in rows(
        language.with_language(
            documents(spark, texts, [None, 1, 2, 3, 4, 4, 5]), profiles, 40
        )
    ):
        doc_ranks = ranks(row["text"], 40)
        distances = {
            name: sum(
                abs(lang_ranks[ngram] - rank) if ngram in lang_ranks else 150
                for ngram, rank in doc_ranks.items()
            )
            for name, lang_ranks in ranks_by_lang.items()
        }
        nearest_lang = min(distances, key=distances.get)
        assert (row["lang_pred"], row["lang_score"]) == (
            nearest_lang,
            pytest.approx(1 - distances[nearest_lang] / 150 / len(doc_ranks)),
        )
        assert keeps_extra_columns(row)


def test_filter_drops_texts_without_letters_or_matching_profile(spark, profiles):
    docs = documents(
        spark,
        [
            None,
            "",
            "12 + 3 = 😀",
            "漢字",
            "the children are there",
            "die Kinder spielen",
        ],
    )
    predictions = collect_by_key(language.with_language(docs, profiles), "doc_id")
    assert [
        (predictions[doc_id]["lang_pred"], predictions[doc_id]["lang_score"])
        for doc_id in range(3)
    ] == [("und", 0)] * 3
    assert set(
        collect_by_key(language.filter_by_language(docs, profiles), "doc_id")
    ) == {4, 5}
    assert set(
        collect_by_key(language.filter_by_language(docs, profiles, ["de"]), "doc_id")
    ) == {5}


def test_typical_score_filter_drops_gibberish_and_unknown_language(spark, data_dir):
    # The random letters and the Finnish sentence are synthetic test data.
    rng = random.Random(0)
    outlier_texts = [
        "".join(rng.choices(string.ascii_lowercase + "    ", k=length))
        for length in (100, 500, 5000)
    ]
    outlier_texts.append(
        "Sää on tänään kaunis ja lapset leikkivät puutarhassa ystäviensä kanssa koko iltapäivän."
    )
    records = [
        {"doc_id": None, "text": text, "lang": "en"}
        for text in [*outlier_texts, "", None]
    ]
    corpus_df = (
        queries.table(spark, data_dir, "documents")
        .select("doc_id", "text", "lang")
        .filter(r"text RLIKE r'\p{L}'")
    )
    docs = corpus_df.unionByName(
        make_df(spark, records, "doc_id long, text string, lang string")
    )
    filtered_df = language.filter_by_typical_score(docs, language.fit_profiles(docs))
    assert filtered_df.filter("doc_id IS NULL").isEmpty()
    assert filtered_df.count() >= 0.995 * corpus_df.count()


def test_handles_empty_training_data(spark):
    empty_df = documents(spark, []).withColumn("lang", lit("en"))
    empty_profiles = language.fit_profiles(empty_df)
    assert language.with_language(empty_df, empty_profiles).isEmpty()
    assert (
        language.with_language(documents(spark, ["words"]), empty_profiles)
        .first()
        .lang_pred
        == "und"
    )


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    predictions = collect_by_key(queries.document_languages(spark, data_dir), "doc_id")
    docs = rows(queries.table(spark, data_dir, "documents").dropna())
    is_correct = [
        predictions[row["doc_id"]]["lang_pred"] == row["lang"]
        for row in docs
        if predictions[row["doc_id"]]["held_out"]
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0
