"""Row batches between Spark and numpy: plain iterators over Arrow record batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Characters of text handled together; bounds a task's memory whatever the batch holds.
CHUNK_CHARS = 2_000_000


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, with underscores added to those that ``df`` has as columns."""
    taken = {c.lower() for c in df.columns}
    free = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        free.append(name)
    return free


def text_chunks(texts: Iterable[str | None], limit: int = CHUNK_CHARS) -> Iterator[tuple[int, int]]:
    """Cut the positions of ``texts`` into ranges of about ``limit`` characters (one text at least)."""
    start = size = 0
    i = -1
    for i, text in enumerate(texts):
        n = len(text["text"] or "") if isinstance(text, dict) else len(text) if text else 0
        if i > start and size + n > limit:
            yield start, i
            start, size = i, 0
        size += n
    if start <= i:
        yield start, i + 1


def map_text(df: DataFrame, text: str, schema: T.StructType,
             work: Callable[[list[str | None]], dict[str, object]], drop_text: bool = False) -> DataFrame:
    """``df`` plus the columns of ``schema``, which ``work`` computes from lists of texts.

    Columns of ``df`` named like a new one are replaced; ``drop_text`` leaves
    the text out of the result.  ``work`` runs inside the tasks, once for each
    chunk of texts, and returns one value sequence per new column.
    """
    names = [f.name for f in schema.fields]
    kept = [c for c in df.columns if c not in names or c == text]
    source = df.select(*[df[c] for c in kept])
    carried = [c for c in kept if c not in names and not (drop_text and c == text)]
    out = T.StructType([source.schema[c] for c in carried] + schema.fields)
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = batch.column(kept.index(text))
            texts = given.field("text") if isinstance(given, pa.StructArray) else given
            # Only one chunk at a time becomes Python objects.
            for a, b in text_chunks(value.as_py() for value in texts):
                made = work(given.slice(a, b - a).to_pylist())
                part = batch.slice(a, b - a)
                columns = [part.column(kept.index(c)).cast(arrow.field(c).type) for c in carried]
                columns += [pa.array(made[f.name], type=arrow.field(f.name).type) for f in schema.fields]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return source.mapInArrow(run, out)
