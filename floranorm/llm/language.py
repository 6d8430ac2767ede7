"""Language identification by compression.

A text is compressed once with the dictionary of every language; the dictionary that gives
the smallest output shares most with the text. Dictionaries are plain text of the language
(zstandard raw-content dictionaries), taken from a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"

#: Bounds of the labelled sample: documents per language, characters taken of each, and
#: bytes of the dictionary made of them. More labelled rows do not change these.
SAMPLE_DOCUMENTS = 96
SAMPLE_CHARS = 1000
DICTIONARY_BYTES = 64_000

LEVEL = 9
#: Texts are compressed in blocks of this many bytes, so that the dictionary, and not the
#: text's own earlier part, explains each block.
BLOCK_BYTES = 4096

#: ASCII signs and digits become blanks; letters and the bytes of other characters stay.
_LETTER_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def letters_only(text: str) -> bytes:
    """Lower-case words with single blanks between them; empty when there is no letter."""
    if not any(map(str.isalpha, text)):
        return b""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTER_BYTES).split())


def learn_dictionaries(
    labelled: DataFrame,
    text: str = "text",
    language: str = "lang",
    documents: int = SAMPLE_DOCUMENTS,
    chars: int = SAMPLE_CHARS,
    size: int = DICTIONARY_BYTES,
) -> dict[str, bytes]:
    """One raw-content dictionary per language, most labelled language first.

    Rows without text or language are ignored. Only the sample reaches the driver: at most
    ``documents`` excerpts of ``chars`` characters for each language, chosen by a hash of the
    text, so that repeated texts count once and a rerun picks the same ones. A table without
    labelled rows gives an empty dictionary set.
    """
    rows = labelled.where(F.col(language).isNotNull()).select(
        F.col(language).alias("language"), F.col(text).alias("text")
    )
    # Null where there is no text, and so not counted.
    different = F.count_distinct(F.when(F.col("text").isNotNull(), F.xxhash64("text")))
    totals = rows.groupBy("language").agg(F.count("*").alias("rows"), different.alias("texts")).collect()
    counts = {r["language"]: r["rows"] for r in totals}
    if not counts:
        return {}
    steps = 1 << 30
    # Four times the wanted share of the different texts, so that chance leaves no language short.
    share = F.create_map(
        *(F.lit(x) for r in totals for x in (r["language"], int(steps * min(1.0, 4 * documents / max(1, r["texts"])))))
    )
    picked = (
        rows.withColumn("pick", F.xxhash64("text"))
        .where(F.col("text").isNotNull() & (F.pmod("pick", F.lit(steps)) < share[F.col("language")]))
        .select("language", "pick", F.substring("text", 1, chars).alias("text"))
        .dropDuplicates(["language", "pick"])
        .withColumn("n", F.row_number().over(Window.partitionBy("language").orderBy("pick")))
        .where(F.col("n") <= documents)
        .orderBy("language", "n")
        .collect()
    )
    excerpts: dict[str, list[bytes]] = {k: [] for k in sorted(counts, key=lambda k: (-counts[k], k))}
    for row in picked:
        excerpts[row["language"]].append(letters_only(row["text"]))
    joined = {k: b" ".join(filter(None, v))[:size] for k, v in excerpts.items()}
    return {k: v for k, v in joined.items() if len(v) >= 8}


def _compressors(dictionaries: dict[str, bytes], level: int) -> dict[str, zstandard.ZstdCompressor]:
    settings = zstandard.ZstdCompressionParameters.from_level(
        level,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
        write_checksum=False,
        write_dict_id=False,
    )
    made = {}
    for language, content in dictionaries.items():
        data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(compression_params=settings)
        made[language] = zstandard.ZstdCompressor(dict_data=data, compression_params=settings)
    return made


def identify_language(text: Column, dictionaries: dict[str, bytes], level: int = LEVEL) -> Column:
    """``struct<language string, margin double>`` of every whole text.

    ``margin`` is the share by which the best dictionary's output is smaller than the second
    best's: 0 for a tie, which goes to the language with more labelled rows, and 1 where
    only one language is known. A null text, or one without any letter, is ``und`` with
    margin 0, and so is every text when no language was learnt.
    """

    @F.pandas_udf("language string, margin double")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = _compressors(dictionaries, level)

        def best(value: str | None) -> tuple[str, float]:
            words = letters_only(value) if value else b""
            if not words or not compressors:
                return UNDETERMINED, 0.0
            blocks = [words[i : i + BLOCK_BYTES] for i in range(0, len(words), BLOCK_BYTES)]
            # Sorting is stable: equal sizes keep the order of the dictionaries.
            sizes = sorted(
                ((sum(len(c.compress(b)) for b in blocks), k) for k, c in compressors.items()),
                key=lambda x: x[0],
            )
            return sizes[0][1], 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0

        for texts in batches:
            yield pd.DataFrame([best(t) for t in texts], columns=["language", "margin"])

    # Or else a filter on the result would compress every text a second time.
    return classify.asNondeterministic()(text)
