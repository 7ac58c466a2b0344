"""Removal of repeated and nearly repeated lines across a corpus.

Lines are compared in lower case and without blanks around them.  Equal ones are
copies, whatever their length.  Different ones are linked if their edit similarity,
counted in words, is high enough.  Of each connected group one occurrence stays.

Few edits leave some words in a row untouched: of two lines that agree in 80 percent, at
least three.  So a line is marked by the hashes of its runs of three words, the smallest
MARKS of them if there are more, and lines that share a mark are candidates.  A line is
first compared with the commonest one of its marks, the likely origin of the others.
After that only lines that are still in different groups are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm.linked import connected_groups, pairs_across
from shoplake.llm.staging import lookup, read_corpus, scratch, staged
from shoplake.llm.wordhash import Texts, chunks, mixed

#: Marks of a line.  Lines of up to 14 words are marked by all their runs.  Of longer pairs
#: at the limit of 80 percent, at most 3 in a thousand share no mark, even if the edits are
#: spread so evenly that they spare as few runs as they can.
MARKS = 12

#: Runs that a long line keeps for comparison, those with the smallest hashes.  Two lines at the
#: limit of 80 percent have about 25 of them in common, and lines that only share phrases few.
SAMPLE = 64
COMMON = 8

#: Bits that tell two lines apart.  Up to BIT_WORDS words they suffice, and there is no sample.
BITS = 512
BIT_WORDS = 200

#: Characters that stand for words where lines are compared.
CODES = 1 << 15

#: Bits of a run's hash.  The number of its line among those handled at a time takes the others.
RUN_BITS = 43


def _lines(docs: DataFrame) -> DataFrame:
    """``doc, line_no, norm`` of all lines that are not blank."""
    split = docs.select("doc", F.posexplode(F.split(F.lower("text"), "\n")).alias("line_no", "line"))
    return split.select("doc", "line_no", F.trim("line").alias("norm")).where(F.col("norm").rlike(r"\S"))


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of what single blanks separate in lines without blanks around them, and each line's first."""
    blanks = np.flatnonzero(texts.data == 32)
    starts = np.sort(np.concatenate([texts.offsets[:-1], blanks + 1]))
    ends = np.sort(np.concatenate([texts.offsets[1:], blanks]))
    return texts.hashes(starts, ends), np.searchsorted(starts, texts.offsets)


def _runs(words: np.ndarray, first: np.ndarray, run: int) -> np.ndarray:
    """The distinct runs of each line, sorted: the line's number above RUN_BITS bits of hash."""
    sizes = np.diff(first)
    line = np.repeat(np.arange(len(sizes)), sizes)
    left = first[1:][line] - np.arange(len(words))
    found = []
    # One edit in the middle of a very short line leaves only shorter runs.
    for length in {run, max(1, run - 1)}:
        padded = np.concatenate([words, np.zeros(length, np.uint64)])
        total = np.full(len(words), length, np.uint64)
        for k in range(length):
            total = mixed(total + padded[k : k + len(words)])
        whole = (left >= length) & ((length == run) | (sizes[line] < 2 * run))
        found.append(line[whole].astype(np.uint64) << np.uint64(RUN_BITS) | total[whole] >> np.uint64(64 - RUN_BITS))
    runs = np.sort(np.concatenate(found))
    return runs[np.concatenate([[True], runs[1:] != runs[:-1]])] if len(runs) else runs


def _bits(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """BITS bits for each line, eight bytes to a number.  Each word turns one over, and its repeats turn others."""
    lines = len(first) - 1
    line = np.repeat(np.arange(lines, dtype=np.uint64), np.diff(first))
    held = np.sort(line << np.uint64(RUN_BITS) | words >> np.uint64(64 - RUN_BITS))
    begins = np.flatnonzero(np.concatenate([[True], held[1:] != held[:-1]])) if len(held) else np.zeros(0, np.int64)
    repeat = np.arange(len(held)) - np.repeat(begins, np.diff(np.append(begins, len(held))))
    word = held & np.uint64((1 << RUN_BITS) - 1)
    place = mixed(word + (repeat.astype(np.uint64) << np.uint64(RUN_BITS))) % np.uint64(BITS)
    bits = np.zeros(lines * BITS // 64, np.uint64)
    number = (held >> np.uint64(RUN_BITS)) * np.uint64(BITS // 64) + (place >> np.uint64(6))
    np.bitwise_xor.at(bits, number.astype(np.int64), np.uint64(1) << (place & np.uint64(63)))
    return bits.astype(np.int64).reshape(lines, BITS // 64)


def _lists(values: np.ndarray, sizes: np.ndarray, missing: np.ndarray | None = None) -> pa.Array:
    places = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), mask=None if missing is None else np.append(missing, False))
    return pa.ListArray.from_arrays(places, pa.array(values))


def _sketched(texts: Texts, run: int) -> list[pa.Array]:
    """``size, even, odd, sample, codes, marks`` of some lines."""
    words, first = _words(texts)
    sizes, lines = np.diff(first), len(texts)
    runs = _runs(words, first, run)
    of = (runs >> np.uint64(RUN_BITS)).astype(np.int64)
    many = np.bincount(of, minlength=lines)
    rank = np.arange(len(runs)) - (np.cumsum(many) - many)[of]
    # Edits in a line that repeats itself make more new runs than it has, so such lines have no sample.
    varied = (sizes > BIT_WORDS) & (many >= SAMPLE) & (10 * many >= 9 * sizes)
    hashes = (runs & np.uint64((1 << RUN_BITS) - 1)).astype(np.int64)
    sample = (hashes[(rank < SAMPLE) & varied[of]] & (CODES - 1)).astype(np.int16)
    bits, half = _bits(words, first), BITS // 128
    codes = ((words >> np.uint64(32) & np.uint64(CODES - 1)) + np.uint64(0x1000)).astype(">u2")
    return [
        pa.array(sizes.astype(np.int32)),
        _lists(bits[:, :half].ravel(), np.full(lines, half)),
        _lists(bits[:, half:].ravel(), np.full(lines, half)),
        _lists(sample, SAMPLE * varied, ~varied),
        pa.Array.from_buffers(pa.binary(), lines, [None, pa.py_buffer((2 * first).astype(np.int32)), pa.py_buffer(codes.tobytes())]),
        _lists(hashes[rank < MARKS], np.minimum(many, MARKS)),
    ]


def _sketches(lines: DataFrame, min_words: int, percent: int) -> DataFrame:
    """``key, doc, line_no, size, even, odd, sample, codes, marks`` of lines with at least ``min_words`` words.

    ``codes`` has one of CODES characters for each word; two different words share one by chance only.
    ``even`` and ``odd`` have BITS bits together, and each word turns one over.  An edit changes two
    bits at most, so they rule out most lines that only share phrases, and never a true link.
    In long lines nearly any bit may differ, so these also have a ``sample`` of their runs.
    """
    run = max(1, min(3, percent // max(1, 100 - percent) - 1))
    size = F.expr("length(norm) - length(replace(norm, ' ', '')) + 1")
    long = lines.where(size >= min_words).select(F.xxhash64("norm").alias("key"), "doc", "line_no", "norm")
    longs = T.ArrayType(T.LongType())
    schema = T.StructType(long.schema.fields[:3]).add("size", T.IntegerType()).add("even", longs).add("odd", longs)
    schema = schema.add("sample", T.ArrayType(T.ShortType())).add("codes", T.BinaryType()).add("marks", longs)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(3)):
                places = [batch.column(k).slice(texts.first_row, len(texts)) for k in range(3)]
                yield pa.RecordBatch.from_arrays([*places, *_sketched(texts, run)], names=schema.names)

    return long.mapInArrow(sketch, schema)


def _allowed(a: Column, b: Column, percent: int) -> Column:
    """Edits that two lines of so many words may be apart."""
    return F.floor(F.greatest(a, b) * (100 - percent) / 100)


def _alike(percent: int) -> Column:
    """Whether the sizes, words and runs of two sketches allow a link."""
    allowed = _allowed(F.col("size_a"), F.col("size_b"), percent)
    differing = sum(F.bit_count(F.col(f"{c}_a")[k].bitwiseXOR(F.col(f"{c}_b")[k])) for c in ("even", "odd") for k in range(BITS // 128))
    common = F.size(F.array_intersect("sample_a", "sample_b"))
    sampled = F.col("sample_a").isNotNull() & F.col("sample_b").isNotNull()
    return (
        (F.abs(F.col("size_a") - F.col("size_b")) <= allowed)
        & (differing <= 2 * allowed)
        & (~sampled | (common >= COMMON))
    )


def _verified(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those pairs that agree in ``percent`` of the longer line's words, by edit distance."""
    left = texts.select(F.col("id").alias("a"), F.col("text").alias("x"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("y"))
    allowed = f"CAST(floor(greatest(length(x), length(y)) * {100 - percent} / 100) AS INT)"
    return pairs.join(left, "a").join(right, "b").where(F.expr(f"levenshtein(x, y, {allowed}) >= 0")).select("a", "b")


def _marked(sketches: DataFrame) -> DataFrame:
    """``mark, id, origin`` of lines that share a mark; ``origin`` is the commonest line with it."""
    marked = sketches.select(F.col("key").alias("id"), "n", F.explode("marks").alias("mark"))
    order = Window.partitionBy("mark").orderBy(F.desc("n"), "id")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        marked.withColumn("origin", F.first("id").over(so_far))
        .withColumn("next", F.lead("id").over(order))
        .where("id <> origin OR next <> id")
        .select("mark", "id", "origin")
    )


def _links(keys: DataFrame, lines: DataFrame, min_words: int, percent: int) -> DataFrame:
    """Links ``a, b`` that connect all different lines with a high edit similarity.

    ``keys`` has ``key, n, head``: how often each line occurs, and where first.
    """
    with scratch(lines.sparkSession) as keep:
        # A copied line is sketched once, where it stands first.
        copied = staged(keys.where("n > 1"), "copied")
        sketches = _sketches(lines, min_words, percent).join(lookup(copied), "key", "left")
        sketches = sketches.where(F.col("head").isNull() | (F.col("head") == F.struct("doc", "line_no")))
        sketches = staged(sketches.withColumn("n", F.coalesce("n", F.lit(1))).drop("doc", "line_no", "head"), "sketches")
        marked = keep(_marked(sketches), "marked")
        # Only lines that share a mark go further.  Their words are read once, and kept apart from the marks.
        shared = marked.select(F.col("id").alias("key")).distinct()
        shared = sketches.join(shared, "key", "leftsemi").withColumn("text", F.decode("codes", "UTF-16BE"))
        shared = keep(shared.select(F.col("key").alias("id"), "size", "even", "odd", "sample", "text"), "shared")
    texts, details = shared.select("id", "text"), shared.drop("text")
    side = lambda s: details.select(*(F.col(c).alias(f"{c}_{s}") for c in details.columns))

    stars = marked.where("id <> origin").groupBy("id", "origin").agg(F.count("*").alias("marks"))
    nearest = stars.groupBy(F.col("id").alias("id_a")).agg(F.max_by("origin", F.struct("marks", "origin")).alias("id_b"))
    near = nearest.join(side("a"), "id_a").join(side("b"), "id_b").where(_alike(percent))
    tried = staged(near.select(F.greatest("id_a", "id_b").alias("a"), F.least("id_a", "id_b").alias("b")).distinct(), "tried")
    links = staged(_verified(tried, texts, percent), "links")
    groups = connected_groups(links)
    members = marked.join(groups, marked["id"] == groups["item"], "left").select(
        "mark", "id", F.coalesce("group", "id").alias("group")
    )
    across = pairs_across(members, "mark", details, _alike(percent)).join(tried, ["a", "b"], "leftanti")
    return links.unionByName(_verified(across, texts, percent))


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 5, percent: int = 80
) -> DataFrame:
    """``docs`` without lines that repeat or nearly repeat an earlier line of the corpus.

    Earlier means a smaller ``id_col``, then a smaller line number.  Lines of fewer than
    ``min_words`` words go only if they are exact copies, and blank lines always stay.
    ``text_col`` gets the lines that stay, joined by line feeds; all other columns and
    every row stay, so a document of repeated lines only is left with an empty text.

    Null texts stay null and empty ones empty.  Rows that share an id share the numbers of
    the lines they lose, and rows without an id keep all their lines.
    """
    slim = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).where("doc IS NOT NULL")
    with scratch(docs.sparkSession) as keep:
        lines = _lines(slim)
        places = staged(lines.select(F.xxhash64("norm").alias("key"), "doc", "line_no"), "places")
        place = F.struct("doc", "line_no")
        keys = staged(places.groupBy("key").agg(F.count("*").alias("n"), F.min(place).alias("head")), "keys")
        with scratch(docs.sparkSession) as keep_groups:
            groups = keep_groups(connected_groups(_links(keys, lines, min_words, percent)), "groups")
        # The first place of each group of linked lines, and of each copied line without links.
        linked = staged(keys.join(groups, F.col("key") == F.col("item")).select("key", "group", "head"), "linked")
        first = linked.groupBy("group").agg(F.min("head").alias("head"))
        heads = linked.drop("head").join(first, "group").select("key", "head")
        heads = heads.unionByName(keys.where("n > 1").join(linked, "key", "leftanti").select("key", "head"))
        repeats = places.join(staged(heads, "heads"), "key").where(place != F.col("head"))
        lost = keep(repeats.groupBy("doc").agg(F.collect_set("line_no").alias("lost")), "lost")
    lost = lost.select(F.col("doc").alias("__doc"), F.col("lost").alias("__lost"))
    kept = F.filter(F.split(text_col, "\n"), lambda _, i: ~F.array_contains("__lost", i))
    text = F.when(F.col("__lost").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    # The lists of lost lines grow with the corpus, so they are never sent to every executor.
    return docs.join(lost.hint("merge"), docs[id_col] == lost["__doc"], "left").withColumn(text_col, text).select(*docs.columns)


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` with lines kept once across the corpus: ``doc_id, text``."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs)
