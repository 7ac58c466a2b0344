"""Quality of documents by weak supervision: rules vote or abstain, and a model weighs them.

No rule has to be right and no document has to pass all of them.  Every rule looks at
one trait of the text and votes good, votes bad or abstains.  Expectation-maximisation
then estimates, without labels, how often each rule votes each way on good and on bad
documents, and gives every pattern of votes a probability of being good.

The estimate needs only how many documents show each pattern of votes.  These counts
cover the whole corpus, and there are at most 3 ** len(RULES) of them at any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm.staging import read_corpus, staged
from shoplake.llm.wordhash import SPACES, Texts, chunks, mixed

#: What is counted in every text.
TRAITS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper",
    "n_marks",
    "n_short_words",
)

#: Each rule's trait, and when it votes bad and good; in between, or without words, it abstains.
RULES: dict[str, tuple[str, str, str]] = {
    "symbols": ("n_symbols / n_words", "> 0.1", "< 0.02"),
    "repeats": ("n_repeat_words / n_words", "> 0.2", "< 0.05"),
    "capitals": ("n_upper / word_chars", "> 0.2", "< 0.1"),
    "marks": ("n_marks / n_words", "> 0.2", "< 0.05"),
    "dup_lines": ("n_dup_lines / n_lines", "> 0.5", "< 0.1"),
    "word_length": ("word_chars / n_words", "> 8", "< 6.5"),
    "short_words": ("n_short_words / n_words", "< 0.1", "> 0.2"),
}

#: Made-up votes that the estimate starts from, as a share of the corpus.  A share, not a number, so that
#: they keep the two classes from turning into something else than good and bad at any size.
PRIOR = 0.1

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_MARKS = np.zeros(256, bool)
_MARKS[list(b"!?")] = True
_WINDOW = np.array([0x9FB21C651E98DF25, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def _per_text(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[edges])


def _again(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.sort(keys)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def traits(texts: Texts) -> dict[str, np.ndarray]:
    """TRAITS of each text.

    Words in a window of three words that occurs twice or more in the text are repeats, its
    first occurrence included.  A line counts as repeated if it has a word and equals an
    earlier line.
    """
    data, edges = texts.data, texts.offsets
    rows = np.arange(len(texts))
    starts, ends, first = texts.spans(SPACES[data])
    n_words = np.diff(first)
    text_of = np.repeat(rows, n_words)

    hashes = texts.hashes(starts, ends)
    repeated = np.zeros(len(starts), bool)
    if len(starts) > 2:
        window = hashes[:-2] * _WINDOW[0] + hashes[1:-1] * _WINDOW[1] + hashes[2:] * _WINDOW[2]
        inside = np.flatnonzero(text_of[:-2] == text_of[2:])
        window = mixed(window[inside] + text_of[inside].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        found = inside[_again(window)]
        for k in range(3):
            repeated[found + k] = True

    line_starts, line_ends, line_first = texts.spans(data == 10)
    filled = np.concatenate([[0], np.cumsum(~SPACES[data])])
    worded = filled[line_ends] > filled[line_starts]
    line_text = np.repeat(rows, np.diff(line_first))[worded]
    lines = texts.hashes(line_starts[worded], line_ends[worded])
    lines = mixed(lines + line_text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(lines, kind="stable")
    later = order[1:][lines[order][1:] == lines[order][:-1]]

    begins = (data & 0xC0) != 0x80
    letters = np.concatenate([[0], np.cumsum(begins)])
    upper = (data >= 65) & (data <= 90)
    upper[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    symbols = np.concatenate([[0], np.cumsum(_SYMBOLS[data])])
    short = (letters[ends] - letters[starts] <= 3) & (symbols[ends] == symbols[starts])
    return {
        "n_words": n_words,
        "word_chars": _per_text(begins & ~SPACES[data], edges),
        "n_symbols": _per_text(_SYMBOLS[data], edges),
        "n_dup_lines": np.bincount(line_text[later], minlength=len(texts)),
        "n_repeat_words": _per_text(repeated, first),
        "n_lines": np.bincount(line_text, minlength=len(texts)),
        "n_upper": _per_text(upper, edges),
        "n_marks": _per_text(_MARKS[data], edges),
        "n_short_words": _per_text(short, first),
    }


def with_traits(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` and a long column for each of TRAITS.  Null texts count as empty."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column(at)):
                found = traits(texts)
                rows = batch.slice(texts.first_row, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, *(pa.array(found[name].astype(np.int64)) for name in TRAITS)],
                    names=[*map(str, range(len(rows.columns))), *TRAITS],
                )

    # Numbered while in Python, so that columns of docs may have any names.
    numbered = docs.toDF(*map(str, range(len(docs.columns))))
    schema = T.StructType([*numbered.schema, *(T.StructField(name, T.LongType()) for name in TRAITS)])
    return numbered.mapInArrow(run, schema).toDF(*docs.columns, *(f"__{name}" for name in TRAITS))


def votes() -> Column:
    """One character for each of RULES: g (good), b (bad) or a dash."""
    cast = []
    for trait, bad, good in RULES.values():
        for name in TRAITS:
            trait = trait.replace(name, f"__{name}") if f"__{name}" not in trait else trait
        cast.append(F.expr(f"CASE WHEN __n_words = 0 THEN '-' WHEN {trait} {bad} THEN 'b' WHEN {trait} {good} THEN 'g' ELSE '-' END"))
    return F.concat(*cast)


def fitted(patterns: dict[str, int], tolerance: float = 1e-9) -> dict[str, float]:
    """Each pattern's probability of being good, by expectation-maximisation on the counts.

    Starts from rules that are right more often than wrong, which settles which of the two
    classes is the good one.  A rule that votes bad on many good documents loses its weight.
    """
    if not patterns:
        return {}
    seen = sorted(patterns)
    counts = np.array([patterns[p] for p in seen], float)
    cast = np.array([["-gb".index(v) for v in p] for p in seen])
    chosen = np.eye(3)[cast]
    share = np.array([0.8, 0.2])
    start = np.array([[0.1, 0.88, 0.02], [0.1, 0.5, 0.4]])
    rates = np.repeat(start[:, None, :], cast.shape[1], 1)
    good = np.zeros(len(seen))
    prior = PRIOR * counts.sum() * share
    while True:
        chance = np.log(share)[:, None] + np.einsum("prv,crv->cp", chosen, np.log(rates))
        after = 1 / (1 + np.exp(np.clip(chance[1] - chance[0], -700, 700)))
        if np.abs(after - good).max() < tolerance:
            return dict(zip(seen, after.tolist()))
        good = after
        weight = np.stack([good, 1 - good]) * counts
        share = (weight.sum(1) + prior) / (counts.sum() + prior.sum())
        rates = np.einsum("cp,prv->crv", weight, chosen) + (prior[:, None] * start)[:, None, :]
        rates /= rates.sum(2, keepdims=True)


def base_failed() -> Column:
    """Too short, or more than half of the words repeated."""
    return (F.col("__n_words") < 50) | (100 * F.col("__n_repeat_words") > 50 * F.col("__n_words"))


def _judged(counted: DataFrame, least: float) -> DataFrame:
    """Add ``__votes``, ``__good`` (the probability) and ``__kept`` to a table with traits."""
    voted = counted.withColumn("__votes", votes())
    patterns = {row["__votes"]: row["count"] for row in voted.groupBy("__votes").count().collect()}
    good = fitted(patterns)
    table = F.create_map(*(F.lit(x) for item in good.items() for x in item)) if good else F.lit(None)
    probability = table[F.col("__votes")] if good else F.lit(None).cast("double")
    judged = voted.withColumn("__good", probability)
    return judged.withColumn("__kept", ~base_failed() & (F.col("__good") >= least))


def keep_good_documents(docs: DataFrame, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that are long enough, not mostly repeats, and probably good.

    Null, empty and blank texts have no words and are dropped.  Equal texts fare equally.
    The text is counted once for the votes of the corpus and once for the choice, so no
    text is shuffled or written in between.
    """
    return _judged(with_traits(docs, text_col), least).where("__kept").select(*docs.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Traits, votes and verdict of all ``documents``."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    counted = staged(with_traits(docs).drop("text"), "traits")
    names = [F.col(f"__{name}").alias(name) for name in TRAITS[:5]]
    return _judged(counted, 0.5).select(
        "doc_id",
        *names,
        base_failed().alias("base_failed"),
        F.col("__kept").alias("kept"),
        F.col("__votes").alias("votes"),
        F.col("__good").alias("good_probability"),
    )
