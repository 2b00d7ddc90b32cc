import pyarrow as pa
import pytest

from tests.llm.texts import documents, make_random_text, get_vocabulary_path
from tests.support import make_df, setting
from txnrisk.llm import byte_bpe, frames, language, repeats, search, token_store
from txnrisk.llm.near_duplicates import JaccardJoin

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.read_vocabulary(get_vocabulary_path("byte_bpe_multi_50k.tiktoken"))


def test_operators_preserve_session_arrow_batch_size(spark, tmp_path, vocabulary):
    docs = documents(spark, [make_random_text(0, 60), None]).selectExpr(
        "doc_id", "text", "'xx' AS lang"
    )
    vectors_df = make_df(
        spark,
        [{"vec_id": 1, "embedding": [0.5]}],
        "vec_id long, embedding array<float>",
    )
    with setting(spark, BATCH_BYTES_CONF, 50 << 20):
        language.with_language(docs, language.fit_profiles(docs))
        byte_bpe.with_token_ids(docs, vocabulary)
        repeats.remove_repeated_spans(docs)
        search.build_index(search.quantise(vectors_df))
        token_store.write_token_store(
            docs, str(tmp_path / "store"), get_vocabulary_path("word_bpe_49k.json"), 2
        )
        JaccardJoin(docs)
        assert spark.conf.get(BATCH_BYTES_CONF) == str(50 << 20)


@pytest.mark.parametrize("chosen", [1 << 10, 1 << 30])
def test_batch_size_is_never_increased_and_is_restored_on_error(spark, chosen):
    with setting(spark, BATCH_BYTES_CONF, chosen):
        with pytest.raises(KeyError), frames.limit_arrow_batch_size(spark):
            assert spark.conf.get(BATCH_BYTES_CONF) == str(
                min(chosen, frames.ARROW_BATCH_BYTES)
            )
            raise KeyError
        assert spark.conf.get(BATCH_BYTES_CONF) == str(chosen)


def test_chunked_encoding_matches_single_batch_encoding(vocabulary, monkeypatch):
    codec = byte_bpe.BpeCodec(vocabulary.pattern, vocabulary.ranks)
    texts = pa.array(
        ["", "été 漢😀", *(make_random_text(seed, 40 * seed) for seed in range(12)), ""]
    )
    expected_ids = codec.encode(texts)
    monkeypatch.setattr(byte_bpe, "ARROW_BATCH_BYTES", 600)
    assert codec.encode(texts) == expected_ids
    assert codec.decode(codec.encode(texts)) == texts
    assert len(codec.encode(texts[:0])) == 0
