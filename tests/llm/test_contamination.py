import hashlib
import re
from collections import Counter, defaultdict

from pyspark.sql.functions import collect_set

from tests.llm.texts import (
    documents,
    keeps_extra_columns,
    make_random_text,
    uses_python_worker,
)
from tests.support import assert_same_table, make_df, rows, run_sql, sum_scan_metric
from txnrisk.llm import contamination, postings, queries, queries_sql


def make_benchmark_df(spark, items):
    return make_df(
        spark,
        [{"item_id": item_id, "text": text} for item_id, text in items],
        "item_id long, text string",
    )


def words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(text, items):
    doc_words = words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        ngram_size = min(len(item := words(item)), 10)
        ngrams = {
            tuple(item[start : start + ngram_size])
            for start in range(len(item) - ngram_size + 1)
            if item
        }
        for start in range(len(doc_words) - ngram_size + 1):
            if tuple(doc_words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_item_ids.add("" if item_id is None else str(item_id))
    return len(doc_words), sorted(matched_positions), sorted(matched_item_ids)


def test_report_and_filter_match_brute_force(spark):
    long_text = make_random_text(0, 30)
    repetitive_text = make_random_text(1, 25, vocabulary=2)
    items = [
        (9, long_text),
        (10, long_text[20:]),
        (2, "Été: TWO words"),
        (3, "?!"),
        (4, None),
        (5, repetitive_text),
        (5, "solo"),
    ]
    items += [(None, "la " * 12), (6, f"{long_text[:45]} neverseen")]
    texts = [
        f"Before, {long_text.upper()}; after",
        " ".join(long_text.split()[3:12]),
        " - ".join(long_text.split()[3:13]),
        "a\0solo_act\x7f😀",
    ]
    texts += [
        "Été two\nwords",
        "été two words",
        None,
        "",
        "la " * 30,
        make_random_text(7, 60_000) + " " + long_text,
        "solo",
        "solo",
        "clean",
    ]
    texts += [make_random_text(seed, 200, vocabulary=2) for seed in range(20, 30)]
    ids = [None, None, *range(8), 50, 50, 50, *range(60, 70)]
    docs = documents(spark, texts, ids)
    benchmark_df = make_benchmark_df(spark, items)

    report_df = contamination.contamination_report(
        contamination.build_temp_index(docs), benchmark_df
    )
    assert not uses_python_worker(report_df)
    expected = [
        (doc_id, *brute_force_contamination(text, items))
        for doc_id, text in zip(ids, texts)
    ]
    assert sorted(map(str, map(tuple, report_df.collect()))) == sorted(
        map(str, expected)
    )
    clean_rows = rows(contamination.drop_contaminated(docs, benchmark_df))
    assert Counter(row["text"] for row in clean_rows) == Counter(
        text for text, row in zip(texts, expected) if not row[2]
    )
    assert all(map(keeps_extra_columns, clean_rows))


def test_phrase_search_allows_gaps_within_slop(spark, tmp_path):
    texts = [
        "quick brown fox",
        "quick and brown fox",
        "quick and very very brown fox",
        "quick brown quick brown",
    ]
    postings.write_index(documents(spark, texts), str(tmp_path))
    index = postings.read_index(spark, str(tmp_path))
    phrases_df = make_df(
        spark,
        [{"phrase_id": 1, "words": ["quick", "brown", "fox"]}],
        "phrase_id int, words array<string>",
    )
    for slop, expected in ((0, {0: [0, 1, 2]}), (1, {0: [0, 1, 2], 1: [0, 2, 3]})):
        matches_df = postings.find_phrases(index, phrases_df, slop).join(
            index.documents, "doc_key"
        )
        assert dict(matches_df.select("doc_id", "positions").collect()) == expected


def test_hash_collisions_do_not_cause_false_matches(spark):
    index = contamination.build_temp_index(
        documents(spark, [make_random_text(0, 200_000, vocabulary=10**12)])
    )
    terms_by_hash_df = index.postings.groupBy("term_hash").agg(
        collect_set("term").alias("terms")
    )
    term, colliding_term = terms_by_hash_df.filter("size(terms) = 2").first().terms
    clean_df = contamination.drop_contaminated(
        documents(spark, [term, colliding_term]), make_benchmark_df(spark, [(1, term)])
    )
    assert [row.text for row in clean_df.collect()] == [colliding_term]


def test_write_index_splits_large_partition_into_segments_and_preserves_session_conf(
    spark, tmp_path
):
    docs = documents(
        spark, [make_random_text(seed, 100) for seed in range(2000)]
    ).coalesce(1)
    original_max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    index = postings.write_index(docs, str(tmp_path), segment_bytes=1 << 16)
    rows_per_file = [
        row["count"]
        for row in rows(index.postings.groupBy("_metadata.file_name").count())
    ]
    assert (
        sum(rows_per_file) == 2000 * 101
        and max(rows_per_file) <= sum(rows_per_file) / 4
    )
    assert (
        spark.conf.get("spark.sql.files.maxPartitionBytes")
        == original_max_partition_bytes
    )


def test_selective_term_lookup_skips_pages_and_matches_full_scan(spark, monkeypatch):
    texts = [make_random_text(seed, 100_000) for seed in range(6)]
    index = contamination.build_temp_index(documents(spark, texts).coalesce(1))
    terms_df = make_df(spark, [{"term": "ace"}, {"term": "neverseen"}], "term string")
    postings_df = postings.get_posting_lists(index, terms_df)
    assert sum_scan_metric(postings_df, "numOutputRows") <= 600_000 / 5
    assert postings_df.count() == sum(text.split().count("ace") for text in texts) > 0
    monkeypatch.setattr(postings, "SOUGHT_TERMS", 0)
    assert postings_df.exceptAll(
        postings.get_posting_lists(index, terms_df).select(postings_df.columns)
    ).isEmpty()


def test_query_matches_sliding_window_reference(spark, data_dir):
    item_ids_by_ngram, expected = defaultdict(set), []
    for item in rows(queries.table(spark, data_dir, "benchmark")):
        tokens = words(item["text"])
        for start in range(max(len(tokens) - 9, bool(tokens))):
            item_ids_by_ngram[tuple(tokens[start : start + 10])].add(
                "" if item["item_id"] is None else str(item["item_id"])
            )
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc in rows(queries.table(spark, data_dir, "documents")):
        tokens = tuple(words(doc["text"]))
        matched_positions = set()
        matched_item_ids = set()
        for ngram_size in ngram_sizes:
            for start in range(len(tokens) - ngram_size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tokens[start : start + ngram_size]
                ):
                    matched_positions.update(range(start, start + ngram_size))
                    matched_item_ids |= item_ids
        digest = hashlib.sha256(",".join(sorted(matched_item_ids)).encode()).hexdigest()
        expected.append(
            (
                doc["doc_id"],
                len(tokens),
                len(matched_positions),
                len(matched_item_ids),
                digest,
                bool(matched_positions),
            )
        )
    assert Counter(
        map(tuple, queries.benchmark_overlap(spark, data_dir).collect())
    ) == Counter(expected)


def test_handles_empty_documents_or_benchmark(spark):
    assert contamination.drop_contaminated(
        documents(spark, []), make_benchmark_df(spark, [(1, "a")])
    ).isEmpty()
    assert (
        contamination.drop_contaminated(
            documents(spark, ["a"]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )


def test_query_matches_sql_with_and_without_broadcast(spark, data_dir, monkeypatch):
    expected = run_sql(data_dir, queries_sql.BENCHMARK_OVERLAP)
    assert_same_table(queries.benchmark_overlap(spark, data_dir).toArrow(), expected)
    monkeypatch.setattr("txnrisk.llm.frames.BROADCAST_BYTES", -1)
    assert_same_table(queries.benchmark_overlap(spark, data_dir).toArrow(), expected)
