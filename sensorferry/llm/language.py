"""Compression-based language identification.

Each language has a zstandard raw-content dictionary: sample text that the compressor can
back-reference. The predicted language is the one whose dictionary compresses the text best.
"""

from collections.abc import Callable, Mapping

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count_distinct,
    create_map,
    desc,
    greatest,
    least,
    length,
    lit,
    xxhash64,
)

from sensorferry.functions.tasks import map_values
from sensorferry.llm.frames import text_or_empty, with_struct_fields

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# The preset levels skip short matches and index only part of a dictionary, which reduces accuracy.
_COMPRESSION = {
    "strategy": zstandard.STRATEGY_LAZY,
    "min_match": 4,
    "search_log": 3,
    "hash_log": 16,
    "chain_log": 16,
    "window_log": 18,
}
# Compress in blocks; otherwise a long text mostly back-references itself, not the dictionary.
_BLOCK_BYTES = 2048
_PREDICTION = "lang_pred string, score double, rejected boolean"


def train_dictionaries(
    labelled_df: DataFrame, sample_texts: int = 256, dictionary_chars: int = 1 << 16
) -> dict[str, bytes]:
    """Build one dictionary per language, most frequent first, using only ``lang`` and ``text``.

    Each language's sample is limited to the ``sample_texts`` distinct texts with the lowest hashes.
    Each text contributes an equal share of ``dictionary_chars``, taken from its middle. Duplicate
    texts count once. Rows with a null language or no letters are skipped, so the result may be
    empty. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` labels.
    """
    valid_df = labelled_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    texts_df = valid_df.select("lang", "text", xxhash64("text").alias("hash"))
    counts_df = texts_df.groupBy("lang").agg(count_distinct("hash").alias("texts"))
    counts = dict(counts_df.orderBy(desc("texts"), "lang").take(MAX_LANGUAGES + 1))
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages to learn")
    if not counts:
        return {}

    # Oversample by about 2x with a hash threshold to find the lowest hashes without a sort.
    num_texts = create_map(*(lit(item) for pair in counts.items() for item in pair))[
        col("lang")
    ]
    sampled_df = texts_df.filter(
        col("hash") / 2.0**64 + 0.5 <= (2 * sample_texts + 32) / num_texts
    )
    excerpt_chars = ceil(dictionary_chars / least(num_texts, lit(sample_texts))).cast(
        "int"
    )
    start = greatest((length("text") - excerpt_chars) / 2, lit(0)).cast("int") + 1
    excerpts_df = sampled_df.select(
        "lang", "hash", col("text").substr(start, excerpt_chars)
    ).distinct()

    excerpts_by_lang = {language: [] for language in counts}
    for language, _, excerpt in sorted(excerpts_df.collect()):
        excerpts_by_lang[language].append(_normalize_text(excerpt))
    return {
        language: b" ".join(excerpts[:sample_texts])
        for language, excerpts in excerpts_by_lang.items()
    }


def identify_language(
    docs_df: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Classify each row's full ``text``, adding ``lang_pred``, ``score`` and ``rejected``.

    ``score`` is the margin: the best language's relative reduction in compressed size over the
    runner-up. A text is ``rejected`` if its score is below ``min_margin``, but ``lang_pred`` still
    holds the best language, or the first in a tie. If the text is null or has no letters, or there
    are no dictionaries, the row is labelled ``und`` with score 0 and rejected. With only one
    language, the baseline is compression without a dictionary.

    Rows are classified independently, without a shuffle, so duplicates are preserved. Existing
    columns are preserved unless an output column has the same name.
    """
    dictionaries_bc = docs_df.sparkSession.sparkContext.broadcast(dict(dictionaries))
    prediction = map_values(
        text_or_empty(),
        lambda: _build_classifier(dictionaries_bc.value, min_margin),
        _PREDICTION,
    )
    return with_struct_fields(docs_df, prediction)


def _normalize_text(text: str) -> bytes:
    return text.lower().encode()


def _build_classifier(
    dictionaries: Mapping[str, bytes], min_margin: float
) -> Callable[[str], tuple]:
    compressors = {
        language: _build_compressor(content)
        for language, content in dictionaries.items()
    }
    baseline_compressor = _build_compressor(b"\0")

    def classify(text: str) -> tuple[str, float, bool]:
        if not compressors or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        data = memoryview(_normalize_text(text))
        blocks = [
            data[offset : offset + _BLOCK_BYTES]
            for offset in range(0, len(data), _BLOCK_BYTES)
        ]
        sizes = {
            lang: _compressed_size(blocks, compressor)
            for lang, compressor in compressors.items()
        }
        language = min(sizes, key=sizes.get)
        best_size = sizes.pop(language)
        runner_up_size = (
            min(sizes.values())
            if sizes
            else _compressed_size(blocks, baseline_compressor)
        )
        margin = max(0.0, 1 - best_size / runner_up_size)
        return language, margin, margin < min_margin

    return classify


def _build_compressor(content: bytes) -> Callable[[memoryview], bytes]:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    settings = zstandard.ZstdCompressionParameters(**_COMPRESSION)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(
        compression_params=settings, dict_data=dictionary
    ).compress


def _compressed_size(
    blocks: list[memoryview], compress: Callable[[memoryview], bytes]
) -> int:
    return sum(len(compress(block)) for block in blocks)
