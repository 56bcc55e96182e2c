"""Language identification with a bit-sliced Bloom filter of byte n-grams.

Each cell of the filter holds one bit per language, so the AND of an n-gram's cells is a bitmask of
the languages that contain it. A text is scored by counting the hits for each language and
subtracting the hits expected from false positives.
"""

import math
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    make_valid_utf8,
    pmod,
    when,
    xxhash64,
)

from fevertrace.llm.arrays import (
    GOLDEN_RATIO_64,
    MIX_MULTIPLIERS,
    list_sums,
    lengths_to_offsets,
    lengths_to_parent_indices,
)
from fevertrace.llm.columns import (
    broadcast,
    let,
    limit_arrow_batch_size,
    apply_text_udf,
    chunk_texts,
    with_struct_fields,
)
from fevertrace.llm.words import (
    build_translation_table,
    concat_texts,
    collapse_spaces_mask,
)
from fevertrace.operators.ranking import top_k
from fevertrace.sources.folders import materialise

UNDETERMINED = "und"
# N-grams are extracted from lower-cased text, with ASCII digits and punctuation as word separators.
LETTERS = build_translation_table(rb"[a-z\x80-\xFF]")
NGRAM_BYTES = (2, 3, 5)
BYTES_PER_STEP = 2**16
PROBES = np.array(MIX_MULTIPLIERS)
# With two probes, this keeps each language's false positive rate at or below 1 in 70.
CELLS_PER_NGRAM = 16
MAX_LANGUAGES = 512
# Up to this many rows per group, Spark pushes the limit down to each task before the shuffle.
DRAWS_PER_GROUP = 1000
BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class LanguageFilter:
    """A bit-sliced Bloom filter. Bit ``j`` of a cell in ``planes[i]`` is language ``8 * i + j``."""

    languages: tuple[str, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    @classmethod
    def of_ngrams(cls, ngrams: dict[str, np.ndarray]) -> "LanguageFilter":
        """Build a filter from each language's n-grams. Earlier languages take priority in ties."""
        max_ngrams = max(map(len, ngrams.values()), default=0)
        n_cells = 2 ** (CELLS_PER_NGRAM * max_ngrams + 1).bit_length()
        planes = np.zeros((math.ceil(len(ngrams) / 8), n_cells), np.uint8)
        fill_ratios = np.zeros(len(ngrams))
        for lang_index, lang_ngrams in enumerate(ngrams.values()):
            cells = np.unique(_cells(lang_ngrams, n_cells))
            planes[lang_index // 8, cells] |= np.uint8(1 << lang_index % 8)
            fill_ratios[lang_index] = len(cells) / n_cells
        return cls(tuple(ngrams), planes, fill_ratios ** len(PROBES))

    def coverage(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that each language contains."""
        n_planes, n_cells = self.planes.shape
        hits = np.zeros((len(texts), n_planes, 8))
        n_ngrams = np.zeros(len(texts))
        for text_indices, ngrams in _iter_ngrams(texts):
            cells = _cells(ngrams, n_cells)
            rows = slice(text_indices[0], text_indices[-1] + 1)
            bin_offsets = (text_indices - text_indices[0]) * 256
            for plane_index, plane in enumerate(self.planes):
                masks = np.bitwise_and.reduce(plane[cells])
                mask_counts = np.bincount(
                    bin_offsets + masks, minlength=bin_offsets[-1] + 256
                ).reshape(-1, 256)
                hits[rows, plane_index] += mask_counts @ BITS_OF_BYTE.astype(float)
            n_ngrams[rows] += mask_counts.sum(axis=1)
        hits = hits.reshape(len(texts), -1)[:, : len(self.languages)]
        hit_rates = hits / np.maximum(n_ngrams, 1)[:, None]
        fp_rates = self.false_positive_rates
        return np.clip((hit_rates - fp_rates) / (1 - fp_rates), 0, 1)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Return each text's best-matching language and its coverage. Nulls are undetermined."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        coverage = self.coverage(texts)
        predictions = np.array(self.languages, object)[coverage.argmax(axis=1)]
        is_null = texts.is_null().to_numpy(zero_copy_only=False)
        return np.where(is_null, UNDETERMINED, predictions).tolist(), coverage.max(
            axis=1
        )


def fit_language_filter(
    docs: DataFrame,
    max_documents: int = 4000,
    min_rate: float = 2e-5,
    min_relative_rate: float = 0.25,
) -> LanguageFilter:
    """Fit a language filter on the documents (``doc_id, text, lang``) with a non-null ``lang``.

    Up to ``max_documents`` ids per language are sampled by id hash, and their full texts are read.
    An n-gram is kept for a language if its relative frequency is at least ``min_rate``, which caps
    the model at ``1 / min_rate`` n-grams per language. That frequency must also be at least
    ``min_relative_rate`` times its frequency in any other language, which filters out quotations
    and mislabelled texts. Ties are broken by descending document count, then by language name.
    """
    labelled_docs = docs.select(
        xxhash64("doc_id").alias("draw"), col("lang").cast("string"), "text"
    ).where(col("lang").isNotNull())
    doc_counts = labelled_docs.groupBy("lang").count().orderBy(desc("count"), "lang")
    languages = [row.lang for row in doc_counts.take(MAX_LANGUAGES + 1)]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"a language filter holds at most {MAX_LANGUAGES} languages")

    limit_arrow_batch_size(docs.sparkSession)
    sample = _sample_per_language(labelled_docs, max_documents).select(
        "lang", _sanitise_text().alias("text")
    )
    partial_counts = sample.mapInArrow(
        _count_ngrams, "lang string, ngram bigint, n bigint"
    )
    counts = materialise(
        partial_counts.groupBy("ngram", "lang").agg(F.sum("n").alias("n"))
    )
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    rate = col("n") / col("total")
    frequent_ngrams = (
        counts.join(F.broadcast(totals), "lang")
        .where(rate >= min_rate)
        .withColumn("top_rate", F.max(rate).over(Window.partitionBy("ngram")))
        .where(rate >= min_relative_rate * col("top_rate"))
        .groupBy("lang")
        .agg(collect_list("ngram").alias("ngrams"))
        .toArrow()
    )
    ngrams_by_lang = dict(
        zip(frequent_ngrams["lang"].to_pylist(), frequent_ngrams["ngrams"], strict=True)
    )
    return LanguageFilter.of_ngrams(
        {
            lang: ngrams_by_lang[lang].values.to_numpy().view(np.uint64)
            for lang in languages
            if lang in ngrams_by_lang
        }
    )


def identify_languages(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, computed only from each document's full ``text``.

    The score is the fraction of the text's n-grams that are typical of the predicted language, from
    0 to 1. It is low for languages the model was not trained on. A text that is null or has no
    letters gets ``und`` with score 0, as does every text if the model is empty. Duplicate rows get
    identical results, and empty input returns no rows.
    """
    return with_struct_fields(docs, _predict_language(docs, model))


def filter_by_language(
    docs: DataFrame,
    model: LanguageFilter,
    languages: Collection[str] | None = None,
    min_score: float = 0.25,
) -> DataFrame:
    """Keep documents whose predicted language is in ``languages`` with at least ``min_score``.

    ``languages`` defaults to all of the model's languages. An empty model only drops texts that
    have no letters.
    """
    if not model.languages:
        return docs.where(_sanitise_text().isNotNull())
    allowed_languages = list(model.languages if languages is None else languages)
    is_match = let(
        _predict_language(docs, model),
        lambda prediction: prediction.lang_pred.isin(allowed_languages)
        & (prediction.score >= min_score),
    )
    return docs.where(is_match)


def _predict_language(docs: DataFrame, model: LanguageFilter) -> Column:
    broadcast_model = broadcast(docs.sparkSession, model)
    schema = "lang_pred string, score double"
    return apply_text_udf(
        lambda texts: broadcast_model.value.predict(texts), schema, _sanitise_text()
    )


def _sanitise_text() -> Column:
    """Return the text as valid UTF-8, or null if it has no letters."""
    return when(col("text").rlike(r"\p{L}"), make_valid_utf8("text"))


def _sample_per_language(labelled_docs: DataFrame, size: int) -> DataFrame:
    """Sample the rows of up to ``size`` id hashes per language, ranking hashes without texts."""
    n_groups = math.ceil(size / DRAWS_PER_GROUP)
    id_hashes = labelled_docs.select(
        "lang", "draw", pmod("draw", lit(n_groups)).alias("group")
    )
    sampled_hashes = top_k(id_hashes, ["draw"], size // n_groups, by=["lang", "group"])
    return labelled_docs.join(F.broadcast(sampled_hashes), ["lang", "draw"], "semi")


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in chunk_texts(texts):
                for _, ngrams in _iter_ngrams(chunk, 16 * BYTES_PER_STEP):
                    unique_ngrams, counts = np.unique(
                        ngrams.view(np.int64), return_counts=True
                    )
                    columns = [
                        pa.repeat(language, len(unique_ngrams)),
                        unique_ngrams,
                        counts,
                    ]
                    yield pa.record_batch(columns, names=["lang", "ngram", "n"])


def _iter_ngrams(
    texts: pa.Array, step: int = BYTES_PER_STEP
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield text indices and integer-encoded n-grams, processing ``step`` bytes at a time."""
    data, offsets = concat_texts(pc.utf8_lower(texts), LETTERS)
    keep_mask = collapse_spaces_mask(data)
    offsets = lengths_to_offsets(list_sums(keep_mask, offsets))
    # Each text's trailing space is also the next text's leading space. Prepend one for the first.
    padded = b" " + data[keep_mask].tobytes() + bytes(8)
    sliding_view = np.ndarray(offsets[-1], "<u8", padded, strides=(1,))
    for start in range(0, offsets[-1], step):
        windows = sliding_view[start : start + step].copy()
        lengths = np.diff(np.clip(offsets, start, start + step))
        text_indices = lengths_to_parent_indices(lengths)
        remaining_bytes = np.repeat(offsets[1:] + 1 - start, lengths) - np.arange(
            len(windows)
        )
        for size in NGRAM_BYTES:
            in_bounds = remaining_bytes >= size
            if in_bounds.any():
                yield text_indices[in_bounds], windows[in_bounds] & np.uint64(
                    2 ** (8 * size) - 1
                )


def _cells(ngrams: np.ndarray, n_cells: int) -> np.ndarray:
    """Return the cell index of each n-gram for each probe, using multiply-shift hashing."""
    # Without bit mixing, similar n-grams map to correlated cells and miss the expected error rate.
    mixed = ngrams * GOLDEN_RATIO_64
    hashes = np.multiply.outer(PROBES, mixed ^ mixed >> np.uint64(32))
    hashes >>= np.uint64(65 - n_cells.bit_length())
    return hashes.view(np.int64)
