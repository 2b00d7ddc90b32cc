import tiktoken
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.texts import (
    documents,
    keeps_extra_columns,
    make_random_text,
    get_vocabulary_path,
)
from tests.support import make_df, collect_by_key
from txnrisk.llm import byte_bpe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, data_dir, texts, benchmark_text):
    records = [
        {"doc_id": doc_id, "text": text, "lang": "xx" if doc_id else None}
        for doc_id, text in texts
    ]
    make_df(spark, records, DOCUMENT_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_df(
        spark, [{"item_id": 0, "text": benchmark_text}], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    clean_text = make_random_text(0, 90)
    long_text = make_random_text(1, 30_000)
    benchmark_text = make_random_text(2, 15)
    message_text = make_random_text(3, 30)
    # The email address is synthetic.
    texts = [
        (0, clean_text),
        (0, clean_text),
        (1, f"{clean_text} more"),
        (None, long_text),
        (3, f"{make_random_text(4, 50)} {benchmark_text}"),
        (4, None),
    ]
    write_tables(
        spark,
        tmp_path,
        [*texts, (5, ""), (6, "12 34"), (7, f"{message_text} jo@example.org")],
        benchmark_text,
    )

    vocabulary = byte_bpe.read_vocabulary(
        get_vocabulary_path("byte_bpe_multi_50k.tiktoken")
    )
    reference_tokenizer = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    result = collect_by_key(
        corpus_pipeline.run_pipeline(spark, str(tmp_path)), "doc_id"
    )
    assert all(row["decodes_to_text"] for row in result.values())
    decoded = {
        doc_id: reference_tokenizer.decode(row["token_ids"])
        for doc_id, row in result.items()
    }
    assert decoded == {0: clean_text, None: long_text, 7: f"{message_text} <EMAIL>"}


def test_all_stages_except_last_preserve_schema_on_empty_input(spark, tmp_path):
    write_tables(spark, tmp_path, [], "words")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    results = [stage(spark, docs, str(tmp_path)) for _, stage in corpus_pipeline.STAGES]
    assert all(result.isEmpty() for result in results)
    assert all(result.dtypes == docs.dtypes for result in results[:-1])


def test_stages_preserve_input_columns_that_collide_with_internal_names(
    spark, data_dir
):
    extra_columns = dict.fromkeys(
        ("lang", "language", "score", "typical", "nearest", "role", "leads"), lit("xx")
    )
    docs = input_docs = documents(
        spark, [make_random_text(seed, 60) for seed in range(3)]
    ).withColumns(extra_columns)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_dir)
    assert (
        sorted(docs.collect()) == sorted(input_docs.collect())
        and docs.columns == input_docs.columns
    )
    assert (
        corpus_pipeline.encode_tokens(spark, docs, data_dir)
        .filter("decodes_to_text")
        .count()
        == 3
    )


def test_stages_handle_all_null_lang_and_preserve_input_columns(spark, data_dir):
    docs = documents(spark, ["some words", "123", None]).withColumn(
        "lang", lit(None).cast("string")
    )
    for stage in (
        corpus_pipeline.keep_known_languages,
        corpus_pipeline.redact_personal_data,
    ):
        docs, input_columns = stage(spark, docs, data_dir), docs.columns
        assert docs.columns == input_columns
    assert [(row["text"], keeps_extra_columns(row)) for row in docs.collect()] == [
        ("some words", True)
    ]
