"""Removing repeated runs of lines by content-defined chunking, with built-in functions only.

A window is two successive non-blank lines with the blank ones between them. A hash rolls over all windows,
and texts are cut where they change between new and seen before. The windows of a repeated passage are all
repeated and cover it, so it is found whatever its length and whatever lines surround it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    flatten,
    inline,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from gesso.llm.columns import document_key, let
from gesso.operators.joins import splittable


def build_line_windows(lines: Column) -> Column:
    """Each window's `first` and `last` line, from 0, and the cyclic-polynomial `hash` of those two lines."""

    def windows(filled: Column) -> Column:
        def window(last: Column, place: Column) -> Column:
            first = filled[place]
            rotated = shiftleft(first["hash"], 1).bitwiseOR(
                shiftrightunsigned(first["hash"], 63)
            )
            rolled = rotated.bitwiseXOR(last["hash"])
            return struct(
                first["number"].alias("first"),
                last["number"].alias("last"),
                rolled.alias("hash"),
            )

        return transform(F.slice(filled, 2, size(filled)), window)

    def hashed(line: Column, number: Column) -> Column:
        return when(
            line.rlike(r"\S"),
            struct(number.alias("number"), xxhash64(line).alias("hash")),
        )

    return let(
        F.filter(transform(lines, hashed), lambda line: line.isNotNull()), windows
    )


def remove_repeated_chunks(
    docs: DataFrame, *, count_as: str | None = None
) -> DataFrame:
    """Remove from `text` every run of two or more non-blank lines that occurs earlier in the corpus.

    Earlier means in a document of lower `doc_id` (null is lowest; equal ids go by a hash of the text),
    or wholly further up in the same one. Blank lines inside a run belong to it; those around it stay.
    Of one line repeated four or more times in a row, at most the first two are left.
    Windows are first counted by hash alone. Only those whose hash repeats are shuffled with their text,
    and they are removed only if the bytes are equal. Removed windows that overlap form one chunk.

    Every row is returned with all its columns; `count_as` names a further one for the number of chunks
    removed. Null and empty texts stay as they are, and a text that loses all lines becomes empty.
    Rows that are equal in id and text count as one document and get the same result.
    """
    lines = split("text", "\n")
    texts = docs.select(document_key(docs).alias("document"), "text")
    suspects = _find_candidate_windows(
        texts.select("document", inline(build_line_windows(lines)))
    )
    candidates = texts.join(suspects, "document").select(
        "document", inline(let(lines, _extract_passages))
    )

    others = [
        docs[f"`{name}`"] for name in docs.columns if name not in ("doc_id", "text")
    ]
    rows = docs.select(
        document_key(docs).alias("document"), "text", struct(*others).alias("others")
    )
    rows = rows.join(_find_duplicate_windows(candidates), "document", "left")
    cleaned = when(col("windows").isNull(), col("text")).otherwise(
        let(lines, _deduplicated_text)
    )
    columns = {name: col("others")[name] for name in docs.columns}
    columns |= {"doc_id": col("document.doc_id"), "text": cleaned}
    if count_as:
        columns[count_as] = coalesce(
            array_size(array_except("windows.first", "windows.last")), lit(0)
        )
    return rows.select(*(column.alias(name) for name, column in columns.items()))


def _find_candidate_windows(windows: DataFrame) -> DataFrame:
    repeated = windows.groupBy("hash").count().filter("count > 1")
    return _collect_windows_per_document(
        windows.join(splittable(repeated), "hash", "left_semi")
    )


def _extract_passages(lines: Column) -> Column:
    """The row's `windows`, each with its text as `passage`."""

    def with_text(window: Column) -> Column:
        first, last = window["first"], window["last"]
        passage = array_join(F.slice(lines, first + 1, last - first + 1), "\n")
        return struct(
            first.alias("first"), last.alias("last"), passage.alias("passage")
        )

    return transform("windows", with_text)


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    start, end = (
        struct("document", col(edge).alias("line")) for edge in ("first", "last")
    )
    originals = windows.groupBy("passage").agg(F.min(end).alias("original_end"))
    return _collect_windows_per_document(
        windows.join(splittable(originals), "passage").filter(
            start > col("original_end")
        )
    )


def _collect_windows_per_document(windows: DataFrame) -> DataFrame:
    return windows.groupBy("document").agg(
        collect_set(struct("first", "last")).alias("windows")
    )


def _deduplicated_text(lines: Column) -> Column:
    removed = flatten(
        transform("windows", lambda window: sequence(window["first"], window["last"]))
    )
    kept = array_except(sequence(lit(0), size(lines) - 1), removed)
    return array_join(transform(kept, lambda number: lines[number]), "\n")
