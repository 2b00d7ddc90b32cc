"""Align the tokens of two tokenizers by byte span, per document and across a corpus.

The alignment is needed to distil between models with different vocabularies, or to transfer embeddings from one to the
other. Tokenizer A is a byte-level BPE, so a space is prepended to each text; B is a SentencePiece model, which adds its
own. Special token strings are treated as plain text. Token boundaries shared by both tokenizers split a text into
groups, and an A token and a B token are linked if their byte spans overlap.

A text has no tokens if it is null or empty, or if either tokenization does not round-trip, as with B on U+2581.
Each text is aligned in full and independently, so ids and duplicate rows need no special handling. An empty table
gives empty results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, inline

from txnrisk.llm import diagonal
from txnrisk.llm.arrays import (
    from_byte_buffer,
    to_byte_buffer,
    iter_chunks,
    lengths_to_offsets,
)
from txnrisk.llm.frames import cache_per_worker, materialize
from txnrisk.llm.tokenizer_pair import TokenizerPair

# Maximum number of id pairs to broadcast, at 17 bytes each. Larger tables use a shuffle join.
BROADCAST_PAIRS = 4_000_000

_ALIGNMENT_FIELDS = ("a_ids", "b_ids", "a_sizes", "b_sizes", "a_links", "b_links")
_COUNT_FIELDS = ("n_a", "n_b", "n_groups", "n_links")
_SUMMARY_TYPE = (
    f"{' long, '.join(_COUNT_FIELDS)} long, groups_sha256 string, linked binary"
)
_PIECE_BYTES = 2 << 20


class TokenAligner:
    """Aligns texts using the tokenizers defined by a `tokenizers` JSON file and a SentencePiece model file."""

    def __init__(self, spark: SparkSession, a_path: str, b_path: str) -> None:
        definitions = (
            Path(a_path).read_text(encoding="utf-8"),
            Path(b_path).read_bytes(),
        )
        n_a, self._n_b = map(len, TokenizerPair(definitions).lengths)
        # Each linked id pair is packed into a single integer, a * n_b + b.
        self._pair_type = np.dtype("<u4" if n_a * self._n_b <= 2**32 else "<u8")
        self._aligner = cache_per_worker(
            spark, _BatchAligner, (definitions, self._pair_type)
        )

    def with_alignment(self, docs: DataFrame) -> DataFrame:
        """Add an `alignment` column, a struct of arrays.

        `a_ids` and `b_ids` are the token ids, `a_sizes` and `b_sizes` the token counts per group, and `a_links` and
        `b_links` the zero-based indices of the two tokens in each link.
        """
        schema = ", ".join(f"{name} array<int>" for name in _ALIGNMENT_FIELDS)
        return docs.withColumn(
            "alignment", self._of_text(_BatchAligner.alignments, schema)
        )

    def summaries(self, docs: DataFrame) -> DataFrame:
        """Align all documents once and materialize the per-document inputs for `pair_counts` and `agreement`.

        The columns are `doc_id`, `n_a`, `n_b`, `n_groups`, `n_links`, `linked` (the packed id pairs of the links) and
        `groups_sha256` (the digest of the groups serialized as `a1,a2|b1;a3|b2,b3`, or '' if there are no tokens).
        """
        summary = self._of_text(_BatchAligner.summaries, _SUMMARY_TYPE)
        return materialize(
            docs.select("doc_id", summary.alias("summary")).select(
                "doc_id", "summary.*"
            )
        )

    def pair_counts(self, summaries: DataFrame) -> DataFrame:
        """Count the `links` per (`a_id`, `b_id`) and flag each B id's most frequent pairs as `is_best`, ties included.

        Batches are pre-aggregated before the shuffle, so even the most frequent pair shuffles only one row per task.
        """
        pair_type = self._pair_type

        def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pairs, links = pc.value_counts(
                    to_byte_buffer(batch["linked"])[0].view(pair_type)
                ).flatten()
                yield pa.record_batch({"pair": pairs.cast(pa.int64()), "links": links})

        partial_counts = summaries.select("linked").mapInArrow(
            count_pairs, "pair long, links long"
        )
        totals = partial_counts.groupBy("pair").agg(F.sum("links").alias("links"))
        unpacked = totals.selectExpr(
            f"int(pair div {self._n_b}) AS a_id",
            f"int(pair % {self._n_b}) AS b_id",
            "links",
        )
        return materialize(
            unpacked.withColumn(
                "is_best",
                F.col("links") == F.max("links").over(Window.partitionBy("b_id")),
            )
        )

    def agreement(self, summaries: DataFrame, counts: DataFrame) -> DataFrame:
        """Score each summary with `n_best`, its number of `is_best` links, and `count_sum`, the sum of its pairs' `links`.

        `counts` may come from another corpus; pairs missing from it contribute zero.
        """
        pair = F.col("a_id").cast("long") * self._n_b + F.col("b_id")
        counts = counts.select(pair.alias("pair"), "is_best", "links")
        score_fn = (
            self._looked_up if counts.count() <= BROADCAST_PAIRS else self._joined
        )
        return score_fn(summaries, counts).select(
            "doc_id", *_COUNT_FIELDS, "n_best", "count_sum", "groups_sha256"
        )

    def _of_text(
        self, align_fn: Callable[[_BatchAligner, pa.Array], pa.StructArray], kind: str
    ) -> Column:
        get_aligner = self._aligner

        @arrow_udf(kind)
        def align_texts(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    align_fn(get_aligner(), chunk)
                    for chunk in iter_chunks(texts, _PIECE_BYTES)
                ]
            )

        return align_texts(F.col("text").cast("binary"))

    def _looked_up(self, summaries: DataFrame, counts: DataFrame) -> DataFrame:
        # Append a sentinel entry so that the binary search stays in bounds for any larger pair.
        columns = zip(
            counts.toArrow().sort_by("pair").columns, (np.iinfo(np.int64).max, False, 0)
        )
        lookup = summaries.sparkSession.sparkContext.broadcast(
            [np.append(col.to_numpy(), sentinel) for col, sentinel in columns]
        )
        pair_type = self._pair_type

        def score_chunk(linked: pa.Array) -> pa.StructArray:
            (keys, *metrics), (data, offsets) = lookup.value, to_byte_buffer(linked)
            encoded = pa.array(data.view(pair_type)).dictionary_encode()
            pairs = encoded.dictionary.to_numpy().astype(np.int64)
            indices = encoded.indices.to_numpy()
            positions = keys.searchsorted(pairs)
            prefix_sums = (
                lengths_to_offsets(
                    (metric[positions] * (keys[positions] == pairs)).take(indices)
                )
                for metric in metrics
            )
            sums = [
                np.diff(prefix_sum[offsets // pair_type.itemsize])
                for prefix_sum in prefix_sums
            ]
            return pa.StructArray.from_arrays(sums, ["n_best", "count_sum"])

        @arrow_udf("n_best long, count_sum long")
        def score_links(linked: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [score_chunk(chunk) for chunk in iter_chunks(linked, 4 * _PIECE_BYTES)]
            )

        return summaries.withColumn("totals", score_links("linked")).select(
            "*", "totals.*"
        )

    def _joined(self, summaries: DataFrame, counts: DataFrame) -> DataFrame:
        pair_type = self._pair_type

        @arrow_udf("array<struct<pair long, uses long>>")
        def count_pairs(linked: pa.Array) -> pa.Array:
            doc_counts = [
                np.unique_counts(np.frombuffer(packed, pair_type).astype(np.int64))
                for packed in linked.to_pylist()
            ]
            entries = pa.StructArray.from_arrays(
                list(map(np.concatenate, zip(*doc_counts))), ["pair", "uses"]
            )
            return pa.ListArray.from_arrays(
                lengths_to_offsets([len(doc.values) for doc in doc_counts]).astype(
                    np.int32
                ),
                entries,
            )

        # Score duplicate texts once. The join is isolated between two shuffles so that Spark can split skewed keys.
        deduped = summaries.select("groups_sha256", "linked").dropDuplicates(
            ["groups_sha256"]
        )
        pair_uses = materialize(
            deduped.select("groups_sha256", inline(count_pairs("linked")))
            .join(counts, "pair")
            .drop("pair")
        )
        totals = pair_uses.groupBy("groups_sha256").agg(
            F.sum(F.col("uses") * F.col("is_best").cast("int")).alias("n_best"),
            F.sum(F.col("uses") * F.col("links")).alias("count_sum"),
        )
        return summaries.join(materialize(totals), "groups_sha256", "left").fillna(
            0, ["n_best", "count_sum"]
        )


class _BatchAligner:
    """Per-worker alignment state, reused across batches.

    A batch is aligned as one concatenated text, since both tokenizations have a boundary at the end of every text.
    """

    def __init__(self, source: tuple[tuple[str, bytes], np.dtype]) -> None:
        self._pair = TokenizerPair(source[0])
        self._pair_type = source[1]
        token_ids = range(max(map(len, self._pair.lengths)))
        self._spelled = pa.array(
            [f"{token_id}{sep}" for token_id in token_ids for sep in ",|;"],
            pa.large_string(),
        )

    def alignments(self, texts: pa.Array) -> pa.StructArray:
        tokens, sides = self._aligned(texts)
        fields = {}
        for name, (ids, offsets), side in zip("ab", tokens, sides):
            links, sizes = side.links(), side.group_sizes()
            link_offsets = links.searchsorted(offsets)
            fields[f"{name}_ids"] = offsets, ids
            fields[f"{name}_sizes"] = (
                lengths_to_offsets(sizes).searchsorted(offsets),
                sizes,
            )
            fields[f"{name}_links"] = link_offsets, links - offsets[:-1].repeat(
                np.diff(link_offsets)
            )
        lists = [
            pa.ListArray.from_arrays(*(arr.astype(np.int32) for arr in fields[name]))
            for name in _ALIGNMENT_FIELDS
        ]
        return pa.StructArray.from_arrays(lists, _ALIGNMENT_FIELDS)

    def summaries(self, texts: pa.Array) -> pa.StructArray:
        (a, b), (a_side, b_side) = self._aligned(texts)
        a_links = a_side.links()
        link_offsets = a_links.searchsorted(a.offsets.astype(a_links.dtype))
        pairs = (a.ids.astype(self._pair_type) * len(self._pair.lengths[1])).take(
            a_links
        )
        pairs += b.ids.astype(self._pair_type).take(b_side.links())

        sizes = np.column_stack([a_side.group_sizes(), b_side.group_sizes()]).ravel()
        is_b = (np.arange(len(sizes)) & 1).astype(bool).repeat(sizes)
        ends = np.cumsum(sizes) - 1
        codes = np.empty(len(is_b), np.int32)
        offsets = a.offsets + b.offsets
        codes[np.flatnonzero(~is_b)], codes[np.flatnonzero(is_b)] = 3 * a.ids, 3 * b.ids
        codes[ends[0::2]] += 1
        codes[ends[1::2]] += 2
        serialized, starts = to_byte_buffer(self._spelled.take(codes))
        doc_groups = np.split(serialized, starts[offsets[1:-1]])
        digests = [
            hashlib.sha256(groups[:-1]).hexdigest() if len(groups) else ""
            for groups in doc_groups
        ]

        counts = map(
            np.diff,
            (a.offsets, b.offsets, ends.searchsorted(offsets) // 2, link_offsets),
        )
        linked = from_byte_buffer(pairs, link_offsets * self._pair_type.itemsize).cast(
            pa.binary()
        )
        return pa.StructArray.from_arrays(
            [*counts, digests, linked], [*_COUNT_FIELDS, "groups_sha256", "linked"]
        )

    def _aligned(self, texts: pa.Array) -> tuple:
        tokens = self._pair.encode(texts)
        return tokens, diagonal.align(
            *(
                lengths.take(side.ids).cumsum()
                for side, lengths in zip(tokens, self._pair.lengths)
            )
        )
