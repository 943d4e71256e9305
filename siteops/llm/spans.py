"""Replace the text spans flagged by a corpus operator."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length

from siteops.llm.tasks import text_udf


def replace_spans(
    tagged_df: DataFrame, spans: Column, get_replacement: Callable[[dict], str]
) -> DataFrame:
    """Unpack documents from the ``row`` struct, replacing each span with ``get_replacement(span)``.

    Spans have ``start`` and ``end`` offsets in code points and must be sorted by start. Overlapping
    spans are merged and use the first span's replacement. ``n_chars`` is recomputed if present.
    """

    def replace_in_text(text: str | None, text_spans: list[dict]) -> str | None:
        if not text_spans:
            return text
        parts, cursor = [], 0
        for span in text_spans:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], get_replacement(span)]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]])

    def replace_in_batch(texts: pa.Array, batch_spans: pa.Array) -> pa.Array:
        return pa.array(
            list(map(replace_in_text, texts.to_pylist(), batch_spans.to_pylist())),
            pa.string(),
        )

    text = text_udf(replace_in_batch, "string")("row.text", spans)
    docs = tagged_df.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )
    if "n_chars" in docs.columns:
        docs = docs.withColumn(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return docs
