"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary built from sample passages. A text is assigned the
language whose dictionary compresses it best, unless the margin over the runner-up is too small.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_list,
    create_map,
    explode,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    row_number,
    struct,
    when,
)

from gazeloom.functions.draws import uniform
from gazeloom.llm.corpus import select_id_and_text
from gazeloom.llm.tasks import WorkerSingleton, sliced

UNDETERMINED = "und"
MAX_LANGUAGES = 500
PASSAGE_CHARS = 256
_PREDICTION_TYPE = pa.struct({"closest": pa.string(), "margin": pa.float64()})


def fit_dictionaries(
    labelled_docs: DataFrame, sample_size: int = 1000, seed: int = 0
) -> dict[str, bytes]:
    """Build a compression dictionary for each ``lang``, ordered by descending document count.

    Rows with a null ``lang`` or no letters in ``text`` are ignored. About ``sample_size`` documents per
    language are sampled by hash and split into passages. Each dictionary holds at most ``sample_size``
    distinct passages, which limits it to a megabyte by default.
    """
    valid_docs = labelled_docs.select(
        "doc_id", make_valid_utf8("text").alias("text"), "lang"
    ).where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    counts = valid_docs.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} distinct values."
        )
    if not counts:
        return {}

    fractions = create_map(
        *[lit(value) for lang, count in counts for value in (lang, sample_size / count)]
    )
    sampled_docs = valid_docs.where(
        uniform(seed, "doc_id", "text") < fractions[col("lang")]
    )
    passage_array = regexp_extract_all("text", lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), 0)
    passages = sampled_docs.select(
        "lang", explode(passage_array).alias("passage")
    ).distinct()
    window = Window.partitionBy("lang").orderBy(uniform(seed, "passage"), "passage")
    sampled_passages = passages.withColumn("place", row_number().over(window)).where(
        col("place") <= sample_size
    )
    content = array_join(
        array_sort(collect_list(struct("place", "passage")))["passage"], ""
    )
    texts = dict(sampled_passages.groupBy("lang").agg(content).collect())
    return {
        lang: texts.get(lang, "").encode()
        for lang, _ in sorted(counts, key=lambda row: (-row[1], row[0]))
    }


class LanguageCompressors:
    """One compressor per language, each with a precomputed dictionary."""

    def __init__(self, dictionaries: Mapping[str, bytes]) -> None:
        # Words are short, so use a small min_match. Setting target_length disables literal compression in the fast
        # strategy; otherwise literals from a small alphabet can cost less than matches in the correct dictionary.
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_FAST,
            target_length=1,
            min_match=4,
            hash_log=18,
            chain_log=18,
            window_log=23,
        )
        self._has_letter = regex.compile(r"\p{L}").search
        self._compressors = {}
        for lang, content in dictionaries.items():
            dictionary = zstandard.ZstdCompressionDict(
                content.ljust(8), zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=params)
            self._compressors[lang] = zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=params
            )

    def closest(self, text: bytes) -> tuple[str, float]:
        """Return the language with the smallest compressed size and its relative margin over the runner-up."""
        if not self._compressors or not self._has_letter(text.decode(errors="replace")):
            return UNDETERMINED, 0.0
        sizes = {
            lang: len(compressor.compress(text))
            for lang, compressor in self._compressors.items()
        }
        best, *others = sorted(sizes, key=sizes.get)
        return best, 1 - sizes[best] / sizes[others[0]] if others else 1.0


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Classify each row's full text, returning ``doc_id``, ``closest``, ``margin`` (0 to 1) and ``language``.

    ``language`` is the closest language, or ``und`` if the margin is below ``min_margin``. Ties have margin 0
    and resolve to the earlier dictionary; with a single language the margin is 1. If there are no dictionaries,
    or the text is null or has no letters, both ``closest`` and ``language`` are ``und`` with margin 0.
    """
    compressors = WorkerSingleton(
        docs.sparkSession, LanguageCompressors, dict(dictionaries)
    )

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            predictions = pa.array(
                map(compressors.get().closest, batch["text"].to_pylist()),
                _PREDICTION_TYPE,
            )
            yield pa.RecordBatch.from_struct_array(predictions).add_column(
                0, "doc_id", batch["doc_id"]
            )

    predictions = select_id_and_text(docs).mapInArrow(
        predict, "doc_id long, closest string, margin double"
    )
    is_confident = col("margin") >= min_margin
    return predictions.withColumn(
        "language", when(is_confident, col("closest")).otherwise(UNDETERMINED)
    )
