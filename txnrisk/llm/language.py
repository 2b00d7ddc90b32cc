"""Language identification with rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams of lowercased words, each word padded with a boundary on both
sides. A document is assigned the language whose profile has the smallest out-of-place distance to its own. N-grams are
stored as 64-bit hashes, and frequency ties are broken by hash order.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    greatest,
    lit,
    median,
    pmod,
    row_number,
    xxhash64,
)

from txnrisk.errors import TooManyRowsError
from txnrisk.llm.arrays import (
    GOLDEN_RATIO_64,
    mark_run_starts,
    concat_ranges,
    find_runs,
)
from txnrisk.llm.frames import (
    broadcast_if_fits,
    document_key,
    pack_with_doc_key,
    limit_arrow_batch_size,
    materialize,
    text_or_empty,
)
from txnrisk.runtime import get_shuffle_partitions

UNDETERMINED = "und"
MAX_PROFILE_ENTRIES = 2_000_000

_CHUNK_CHARS = 1 << 16


@dataclass(frozen=True)
class NgramCounter:
    """Counts n-grams of up to `longest` characters. `letters` maps letters to lowercase and other code points to 0."""

    letters: np.ndarray
    longest: int

    @staticmethod
    def of(max_ngram_length: int) -> NgramCounter:
        characters = map(chr, range(sys.maxunicode + 1))
        letters = np.fromiter(
            (ord(char.lower()[0]) if char.isalpha() else 0 for char in characters),
            np.uint32,
        )
        return NgramCounter(
            letters[: np.flatnonzero(letters)[-1] + 2].copy(), max_ngram_length
        )

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct n-gram hashes of the full text in ascending order, and their counts."""
        padded = f" {text} "
        chunk_counts = [
            self._count_starts(padded[start : start + _CHUNK_CHARS + self.longest - 1])
            for start in range(0, len(padded), _CHUNK_CHARS)
        ]
        if len(chunk_counts) == 1:
            return chunk_counts[0]
        ngrams, counts = map(np.concatenate, zip(*chunk_counts))
        order = np.argsort(ngrams)
        starts, _ = find_runs(mark_run_starts(ngrams[order]))
        return ngrams[order[starts]], np.add.reduceat(counts[order], starts)

    def _count_starts(self, chunk: str) -> tuple[np.ndarray, np.ndarray]:
        """Count the n-grams that start in the first `_CHUNK_CHARS` characters."""
        codes = self.letters.take(
            np.frombuffer(chunk.encode("utf-32-le"), "<u4"), mode="clip"
        )
        is_letter = codes > 0
        symbols = codes + np.uint64(1)
        hashes = symbols * GOLDEN_RATIO_64
        in_word = is_letter
        hashes_by_length = []
        for length in range(1, self.longest + 1):
            if length > 1:
                hashes = (hashes[:-1] + symbols[length - 1 :]) * GOLDEN_RATIO_64
                in_word = (
                    is_letter[:-1] | is_letter[1:]
                    if length == 2
                    else in_word[:-1] & is_letter[length - 2 : -1]
                )
            hashes_by_length.append(
                hashes[:_CHUNK_CHARS].compress(in_word[:_CHUNK_CHARS])
            )
        ngrams = np.concatenate(hashes_by_length).view(np.int64)
        ngrams.sort()
        starts, counts = find_runs(mark_run_starts(ngrams))
        return ngrams[starts], counts


@dataclass(frozen=True)
class LanguageProfiles:
    """All profiles as parallel arrays sorted by n-gram. `places` indexes into `languages`, and `ranks` are 0-based."""

    counter: NgramCounter
    profile_size: int
    languages: Sequence[str]
    grams: np.ndarray
    places: np.ndarray
    ranks: np.ndarray

    def nearest(self, text: str, doc_profile_size: int) -> tuple[str, float]:
        """Return the nearest language and its score, 1 - distance / maximum possible distance."""
        ngrams, counts = self.counter.count(text)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        profile = ngrams[
            np.sort(np.arange(len(ngrams)) - (counts << 32))[:doc_profile_size]
            & 0xFFFFFFFF
        ]
        starts = np.searchsorted(self.grams, profile)
        match_counts = np.searchsorted(self.grams, profile, "right") - starts
        entries = concat_ranges(starts, match_counts)
        doc_ranks = np.repeat(np.arange(len(profile)), match_counts)
        # An n-gram missing from a language gets the maximum penalty, `profile_size`, so it adds no similarity.
        ngram_scores = np.maximum(
            self.profile_size - np.abs(self.ranks[entries] - doc_ranks), 0
        )
        similarity = np.bincount(
            self.places[entries], ngram_scores, len(self.languages)
        )
        return self.languages[similarity.argmax()], float(
            similarity.max() / (len(profile) * self.profile_size)
        )


def fit_profiles(
    docs: DataFrame, profile_size: int = 5000, max_ngram_length: int = 5
) -> LanguageProfiles:
    """Rank each language's n-grams by their exact counts over all rows with non-null `text` and `lang`."""
    spark = docs.sparkSession
    counter = NgramCounter.of(max_ngram_length)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts_by_language = defaultdict(list)
            for language, text in zip(
                batch["lang"].to_pylist(), batch["text"].to_pylist()
            ):
                texts_by_language[language].append(text)
            for language, texts in texts_by_language.items():
                ngrams, counts = counter.count(" ".join(texts))
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "uses": counts,
                    }
                )

    def select_top_ngrams(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = (
            row_number().over(
                Window.partitionBy(*partition_cols).orderBy(desc("uses"), "gram")
            )
            - 1
        )
        return df.withColumn("rank", rank).filter(col("rank") < profile_size)

    ngram_counts = (
        docs.select("lang", "text")
        .dropna()
        .mapInArrow(count_ngrams, "lang string, gram long, uses long")
        .groupBy("lang", "gram")
        .agg(F.sum("uses").alias("uses"))
    )
    # A language's vocabulary is unbounded, so take the top n-grams per hash bucket before ranking per language.
    candidates = select_top_ngrams(
        ngram_counts, "lang", pmod(xxhash64("gram"), lit(get_shuffle_partitions(spark)))
    )
    with limit_arrow_batch_size(spark):
        entries = (
            select_top_ngrams(candidates, "lang")
            .limit(MAX_PROFILE_ENTRIES + 1)
            .toArrow()
            .sort_by("gram")
        )
    if len(entries) > MAX_PROFILE_ENTRIES:
        raise TooManyRowsError(
            f"more than {MAX_PROFILE_ENTRIES:,} profile entries; is `lang` a language code?"
        )
    languages, language_indices = np.unique(
        entries["lang"].to_numpy(), return_inverse=True
    )
    ngrams = entries["gram"].to_numpy()
    ranks = entries["rank"].to_numpy()
    return LanguageProfiles(
        counter, profile_size, languages.tolist(), ngrams, language_indices, ranks
    )


def with_language(
    docs: DataFrame, profiles: LanguageProfiles, doc_profile_size: int = 400
) -> DataFrame:
    """Add `lang_pred` and `lang_score` (0 to 1), based on the `doc_profile_size` most frequent n-grams of all of `text`.

    The result is `und` and 0 if the text is null or has no letters, or if no language was fitted. Ties go to the first
    language by name. Rows are classified independently, so ids and duplicate rows do not affect the result.
    """
    scored = docs.withColumn("lang_pred", _nearest_language(profiles, doc_profile_size))
    return scored.withColumns(
        {"lang_pred": col("lang_pred.language"), "lang_score": col("lang_pred.score")}
    )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: Sequence[str] | None = None,
    min_score: float = 0.1,
    doc_profile_size: int = 400,
) -> DataFrame:
    """Keep documents that `with_language` assigns to one of `languages` with a score of at least `min_score`.

    `languages` defaults to all fitted languages.
    """
    prediction = _nearest_language(profiles, doc_profile_size)
    allowed = [
        name
        for name in (profiles.languages if languages is None else languages)
        if name != UNDETERMINED
    ]
    return docs.filter(
        prediction["language"].isin(allowed) & (prediction["score"] >= min_score)
    )


def filter_by_typical_score(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_ratio: float = 0.4,
    min_score: float = 0.1,
    doc_profile_size: int = 400,
) -> DataFrame:
    """Keep rows that score at least `min_score` and at least `min_ratio` times their predicted language's typical score.

    Any text in a known alphabet is slightly similar to some profile, so no fixed threshold separates gibberish and
    unknown languages from the fitted ones. A language's typical score is the median of the scores, rounded to three
    decimals, of rows that are both labeled (`lang`) and predicted as that language; without such rows only `min_score`
    applies. Null texts and texts without letters are dropped, and the remaining rows are returned unchanged. Ids may be
    null, duplicate rows are kept or dropped together, and empty input returns no rows.
    """
    prediction = _nearest_language(profiles, doc_profile_size).alias("nearest")
    keyed = docs.select(document_key().alias("doc_key"), "lang", prediction)
    with limit_arrow_batch_size(docs.sparkSession):
        scored = materialize(keyed.select("doc_key", "lang", "nearest.*"))
    medians = (
        scored.filter("lang = language")
        .groupBy("language")
        .agg(median(F.round("score", 3)).alias("typical"))
    )
    with_medians = scored.join(
        broadcast_if_fits(materialize(medians)), "language", "left"
    )
    is_low = col("score") < greatest(min_ratio * col("typical"), lit(min_score))
    rejected = materialize(
        with_medians.filter(is_low | (col("language") == UNDETERMINED))
        .select("doc_key")
        .distinct()
    )
    return (
        pack_with_doc_key(docs)
        .join(broadcast_if_fits(rejected), "doc_key", "anti")
        .select("row.*")
    )


def _nearest_language(profiles: LanguageProfiles, doc_profile_size: int) -> Column:
    @arrow_udf("language string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        predictions = [
            profiles.nearest(text.as_py(), doc_profile_size) for text in texts
        ]
        return pa.array(
            predictions, pa.struct({"language": pa.string(), "score": pa.float64()})
        )

    return predict_language(text_or_empty())
