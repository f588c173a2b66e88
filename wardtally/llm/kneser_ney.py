"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), as a table.

There is one model per language, over the bytes of the text, so it needs no tokenizer and has no
unknown words. It is never gathered in one place. To score a corpus, each block of documents asks
for its distinct n-grams once, a join answers from the model's shards, and the answers are brought
back to the block.

An n-gram is a bigint: the digit 1, and then its bytes as digits in base 256.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    crc32,
    element_at,
    least,
    length,
    lit,
    pmod,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from wardtally.llm.arrays import (
    distinct,
    lengths_to_offsets,
    batch_slices,
    deduplicate_best_effort,
    sliding_uint64,
)
from wardtally.llm.frames import (
    broadcast_if_small,
    scratch_space,
    shuffle_partitions,
    store,
    text_bytes,
    text_digest,
)
from wardtally.llm.workers import prepare_workers
from wardtally.operators.ordered import add_prefix_sums

MAX_ORDER = 7

# Bytes that UTF-8 never has: a word said again, the start of a text, and its end.
_AGAIN = bytes(range(0xF5, 0xFE))
_START = b"\xfe"
_END = b"\xff"
_DIGITS_AS_ZERO = bytes.maketrans(b"123456789", b"000000000")
# The discounts of n-grams seen once, twice and more often, where too few are seen to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_BATCH_BYTES = 2**21


@dataclass(frozen=True)
class LanguageModel:
    """Rows of ``language``, ``gram``, ``share`` and ``rest``.

    The chance of an n-gram's last byte is its ``share``, plus its context's ``rest`` times the
    chance after a context that is one byte shorter. ``trusted`` is what the model was trained on.
    """

    grams: DataFrame
    order: int
    trusted: DataFrame


def language_key() -> Column:
    """A bigint for each ``lang``, null included."""
    return xxhash64("lang")


def encode_symbols(text: bytes) -> bytes:
    """What the model reads: words parted by one space, digits as 0, and a mark at the end.

    No byte n-gram can see that a word repeats the one before it. All such words are therefore read
    as one and the same, which makes mechanical repetition as predictable as it is.
    """
    words = text.split()
    said = [
        _AGAIN if word == last else word for word, last in zip(words, [None, *words])
    ]
    return b" ".join(said).translate(_DIGITS_AS_ZERO) + _END


def train_language_model(trusted: DataFrame, order: int = 5) -> LanguageModel:
    """Count all n-grams of all rows of ``lang`` and ``text``. Null and blank texts have none."""
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 1 and {MAX_ORDER}")
    return _train(trusted.select("lang", "text"), language_key(), order)


def _train(trusted: DataFrame, language: Column, order: int) -> LanguageModel:
    prepare_workers(trusted.sparkSession)
    with scratch_space(trusted.sparkSession) as scratch:
        longest = scratch.store(
            trusted.select(language.alias("language"), text_bytes().alias("text"))
            .mapInArrow(
                partial(_count_ngrams, order=order),
                "language long, gram long, count long",
            )
            .groupBy("language", "gram")
            .agg(F.sum("count").alias("count"))
            .withColumn("n", lit(order))
        )
        levels = [longest, *(_continuation_counts(longest, n) for n in range(1, order))]
        counts = scratch.store(reduce(DataFrame.unionByName, levels))
        discounts = scratch.store(counts.groupBy("language", "n").agg(_discounts()))
        discounted = counts.join(
            broadcast_if_small(discounts, 96), ["language", "n"]
        ).select(
            "language",
            "gram",
            "count",
            shiftright("gram", 8).alias("context"),
            element_at("discounts", least("count", lit(3)).cast("int")).alias(
                "discount"
            ),
        )
        contexts = discounted.groupBy("language", "context").agg(
            F.sum("count").alias("total"),
            (F.sum("discount") / F.sum("count")).alias("rest"),
        )
        share = (col("count") - col("discount")) / col("total")
        shares = discounted.join(contexts, ["language", "context"]).select(
            "language", "gram", share.cast("float").alias("share")
        )
        rests = contexts.select(
            "language", col("context").alias("gram"), col("rest").cast("float")
        )
        grams = shares.join(rests, ["language", "gram"], "full").fillna(
            {"share": 0, "rest": 1}
        )
        return LanguageModel(store(grams), order, trusted)


def compute_perplexities(
    documents: DataFrame, model: LanguageModel, block_bytes: int = 16 * 2**20
) -> DataFrame:
    """The ``perplexity`` per symbol of each distinct ``language`` key and text ``digest``.

    It is null for a null or blank text, and in a language that the model has never seen.
    """
    return _compute_perplexities(documents, language_key(), model, block_bytes)


def compute_held_out_perplexities(
    model: LanguageModel, block_bytes: int = 16 * 2**20
) -> DataFrame:
    """Like ``perplexities``, for every trusted text under a model that has not seen it.

    Each language's texts are dealt into two halves, and a model of each half scores the other.
    """

    def half_key(language: Column, digest: Column, other: int) -> Column:
        return language.bitwiseXOR((crc32(digest) + other) % 2)

    own, opposite = (half_key(language_key(), text_digest(), other) for other in (0, 1))
    halves = _train(model.trusted, own, model.order)
    texts = model.trusted.withColumn("doc_id", lit(0))
    scores = _compute_perplexities(texts, opposite, halves, block_bytes)
    return scores.withColumn("language", half_key(col("language"), col("digest"), 1))


def compute_pooled_perplexities(
    documents: DataFrame, model: LanguageModel, block_bytes: int = 16 * 2**20
) -> DataFrame:
    """Like ``perplexities``, under one model of the trusted texts of all languages."""
    common = lit(0).cast("long")
    pooled = _train(model.trusted, common, model.order)
    scores = _compute_perplexities(documents, common, pooled, block_bytes).drop(
        "language"
    )
    texts = documents.select(
        language_key().alias("language"), text_digest().alias("digest")
    )
    return texts.distinct().join(scores, "digest")


def _compute_perplexities(
    documents: DataFrame, language: Column, model: LanguageModel, block_bytes: int
) -> DataFrame:
    prepare_workers(documents.sparkSession)
    texts = documents.select(language.alias("language"), "doc_id", "text")
    # Each row counts as a few bytes more, so that a block's rows are bounded too.
    blocks = ceil(F.sum(length(text_bytes()) + 64) / block_bytes)
    counted = store(
        texts.groupBy("language").agg(blocks.alias("blocks"), lit(0).alias("all"))
    )
    sizes = store(add_prefix_sums(counted, ["all"], ["language"], col("blocks")))
    # A block has one language. Numbering them all in a row deals them evenly to the tasks.
    block = col("sum_before") + pmod(xxhash64("doc_id", "text"), col("blocks"))

    def by_block(rows: DataFrame) -> GroupedData:
        return rows.repartitionById(
            shuffle_partitions(rows.sparkSession), "block"
        ).groupBy("block")

    dealt = texts.join(broadcast_if_small(sizes, 48), "language").select(
        "language",
        block.cast("int").alias("block"),
        text_digest().alias("digest"),
        text_bytes().alias("text"),
    )
    blocked = by_block(
        dealt.mapInArrow(
            _pack_symbols, "language long, block int, digest binary, packed binary"
        )
    )
    order = model.order
    asked = blocked.applyInArrow(
        lambda x: _build_lookup_keys(x, order), "language long, block int, gram long"
    )
    answers = asked.join(model.grams.hint("shuffle_hash"), ["language", "gram"]).drop(
        "language"
    )
    scores = blocked.cogroup(by_block(answers)).applyInArrow(
        lambda rows, known: _score_block(rows, known, order),
        "language long, digest binary, perplexity double",
    )
    return scores.groupBy("language", "digest").agg(
        F.min("perplexity").alias("perplexity")
    )


def _extract_ngrams(texts: list[bytes], order: int) -> np.ndarray:
    """The longest n-gram that ends at each symbol of each text."""
    data = b"".join([_START * (order - 1) + text for text in texts])
    grams = sliding_uint64(data)[: len(data) - order + 1]
    grams >>= 64 - 8 * order
    grams |= 256**order
    return grams.view(np.int64)[np.frombuffer(data, np.uint8)[order - 1 :] != _START[0]]


def _ngram_suffix(grams: np.ndarray | Column, n: int) -> np.ndarray | Column:
    """The last ``n`` bytes of each n-gram."""
    return grams % 256**n + 256**n


def _batch_texts(texts: list[bytes]) -> Iterator[list[bytes]]:
    return (
        texts[part]
        for part in batch_slices([len(text) for text in texts], _BATCH_BYTES)
    )


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    def count(by_language: dict[int, list[bytes]]) -> Iterator[pa.RecordBatch]:
        for language, texts in by_language.items():
            for portion in _batch_texts(texts):
                grams, counts = np.unique(
                    _extract_ngrams(portion, order), return_counts=True
                )
                languages = np.full(len(grams), language)
                yield pa.record_batch(
                    {"language": languages, "gram": grams, "count": counts}
                )

    waiting, size = defaultdict(list), 0
    for batch in batches:
        for language, text in zip(
            batch["language"].to_pylist(), batch["text"].to_pylist()
        ):
            if text.strip():
                waiting[language].append(encode_symbols(text))
        size += batch.nbytes
        if size >= 4 * _BATCH_BYTES:
            yield from count(waiting)
            waiting, size = defaultdict(list), 0
    yield from count(waiting)


def _continuation_counts(longest: DataFrame, n: int) -> DataFrame:
    """For each n-gram, the number of different bytes that it was seen after."""
    longer = longest.select(
        "language", _ngram_suffix(col("gram"), n + 1).alias("gram")
    ).distinct()
    counted = longer.groupBy(
        "language", _ngram_suffix(col("gram"), n).alias("gram")
    ).count()
    return counted.withColumn("n", lit(n))


def _discounts() -> Column:
    """The three discounts, from the numbers of n-grams with the counts 1 to 4."""
    seen = {times: count_if(col("count") == times) for times in range(1, 5)}
    ratio = try_divide(seen[1], seen[1] + 2 * seen[2])
    discounts = []
    for times, fallback in enumerate(_FALLBACK_DISCOUNTS, 1):
        estimate = times - (times + 1) * ratio * try_divide(
            seen[times + 1], seen[times]
        )
        discounts.append(
            when((estimate > 0) & (estimate < times), estimate).otherwise(fallback)
        )
    return array(*discounts).alias("discounts")


def _pack_symbols(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's symbols, once per block, so that a row which repeats overloads none."""
    # Prose shrinks much more with entropy coding than with a shuffle's own compression.
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in deduplicate_best_effort(batches, "block", "digest"):
        packed = [compress(encode_symbols(text)) for text in batch["text"].to_pylist()]
        yield batch.drop_columns("text").append_column(
            "packed", pa.array(packed, pa.binary())
        )


def _unpack_symbols(block: pa.Table) -> list[bytes]:
    return list(
        map(zstandard.ZstdDecompressor().decompress, block["packed"].to_pylist())
    )


def _build_lookup_keys(block: pa.Table, order: int) -> pa.Table:
    """The distinct n-grams and contexts of all lengths in a block."""
    found = [
        distinct(_extract_ngrams(texts, order))
        for texts in _batch_texts(_unpack_symbols(block))
    ]
    longest = distinct(np.concatenate(found))
    endings = np.concatenate([_ngram_suffix(longest, n) for n in range(1, order + 1)])
    grams = distinct(np.concatenate([endings, endings >> 8]))
    keys = {key: pa.repeat(block[key][0], len(grams)) for key in ("language", "block")}
    return pa.table(keys | {"gram": grams})


def _score_block(block: pa.Table, known: pa.Table, order: int) -> pa.Table:
    known = known.sort_by("gram")
    # An n-gram that was never seen has no share, and as a context it passes everything on.
    grams, shares, rests = (
        np.append(known[name].to_numpy(), unseen)
        for name, unseen in (("gram", 2**62), ("share", 0.0), ("rest", 1.0))
    )

    def row_of(sought: np.ndarray) -> np.ndarray:
        rows = grams.searchsorted(sought)
        return np.where(grams[rows] == sought, rows, -1)

    scores = []
    for texts in _batch_texts(_unpack_symbols(block)):
        coded = pc.dictionary_encode(_extract_ngrams(texts, order))
        chances = 1 / 256
        for n in range(1, order + 1):
            ending = _ngram_suffix(coded.dictionary.to_numpy(), n)
            chances = shares[row_of(ending)] + rests[row_of(ending >> 8)] * chances
        lengths = np.array([len(text) for text in texts])
        sums = np.add.reduceat(
            np.log(chances)[coded.indices.to_numpy()], lengths_to_offsets(lengths)[:-1]
        )
        scores.append(
            pa.array(np.exp(-sums / lengths), mask=(lengths == 1) | (len(known) == 0))
        )
    perplexity = pa.chunked_array(scores, pa.float64())
    return block.select(["language", "digest"]).append_column("perplexity", perplexity)
