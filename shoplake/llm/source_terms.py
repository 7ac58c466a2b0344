"""How the sources of a language differ in their words, counted through perfect hashes.

The first pass counts exactly in how many documents of its language each word occurs; rare words
go.  What stays gets a minimal perfect hash: the words are dealt into shards, and a shard
gives each of its words a slot of its own, without gaps.  The second pass looks every
word up and adds to a dense row of slots for each source.  A slot also holds its word's
digest, so a word that isn't counted never lands on another one's slot.

A pass takes the hashes of at most PASS_WORDS words to the executors.  More words need more
passes over the texts, not more memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplake.llm.staging import lookup, read_corpus, staged
from shoplake.llm.wordhash import Texts, chunks, mixed

#: Words of a shard, on average, and of one pass (20 bytes each on an executor).
SHARD_WORDS = 1_000
PASS_WORDS = 4_000_000

#: Bytes of text looked up at a time: the more, the fewer words are looked up again.
LOOKUP_BYTES = 8 << 20

#: Counts that a task holds before it adds them up.  If more than half are left, Spark gets them.
TASK_ROWS = 2_000_000

# A word is a run of ASCII letters and characters beyond ASCII; only A-Z are lower-cased.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BREAKS = np.ones(256, bool)
_BREAKS[97:123] = _BREAKS[128:] = False

_SEED = np.uint64(0x9E3779B97F4A7C15)


# ---------------------------------------------------------------------------
# Words of texts.


def _words(texts: Texts) -> tuple[np.ndarray, pa.DictionaryArray]:
    """The text of every word, and the words themselves."""
    data = _LOWER[texts.data]
    breaks = _BREAKS[data]
    starts, ends, first = texts.spans(breaks)
    places = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(ends - starts, out=places[1:])
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(places), pa.py_buffer(data[~breaks]))
    return np.repeat(np.arange(len(texts)), np.diff(first)), words.dictionary_encode()


def _codes(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """A number for each value of a column without nulls, and the values by number."""
    encoded = column.dictionary_encode()
    return encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64), encoded.dictionary


def _added_up(tables: list[pa.Table], keys: list[str], value: str) -> pa.Table:
    table = pa.concat_tables(tables).group_by(keys).aggregate([(value, "sum")])
    return table.select([*keys, f"{value}_sum"]).rename_columns([*keys, value])


def _document_counts(docs: DataFrame) -> DataFrame:
    """``lang, term, docs`` over the rows of ``lang, source, text``, partly added up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        rows = 0
        for batch in batches:
            lang, langs = _codes(batch.column(0))
            for texts in chunks(batch.column(2)):
                row, words = _words(texts)
                kinds = max(1, len(words.dictionary))
                once = np.unique(row * kinds + words.indices.to_numpy().astype(np.int64))
                pairs, n = np.unique(lang[texts.first_row + once // kinds] * kinds + once % kinds, return_counts=True)
                columns = [langs.take(pa.array(pairs // kinds)), words.dictionary.take(pa.array(pairs % kinds)).cast("string"), pa.array(n)]
                held.append(pa.table(columns, names=["lang", "term", "docs"]))
                rows += len(pairs)
                if rows > TASK_ROWS:
                    held = [_added_up(held, ["lang", "term"], "docs")]
                    rows = len(held[0])
                    if rows > TASK_ROWS // 2:
                        yield from held[0].to_batches()
                        held, rows = [], 0
        if held:
            yield from _added_up(held, ["lang", "term"], "docs").to_batches()

    return docs.mapInArrow(run, "lang string, term string, docs long")


# ---------------------------------------------------------------------------
# Minimal perfect hashes.


def _digest(lang: str, term: str) -> bytes:
    return hashlib.sha256(f"{lang}\0{term}".encode()).digest()[:16]


def _halves(digests: list[bytes]) -> np.ndarray:
    """Two numbers for each digest of 16 bytes."""
    return np.frombuffer(b"".join(digests), ">u8").astype(np.uint64).reshape(-1, 2)


def _slots(keys: np.ndarray, seeds: np.ndarray, size: np.ndarray | int) -> np.ndarray:
    """Where seeds above 0 send keys; a seed of 0 or less names the slot itself."""
    tried = mixed(keys[..., 0] + seeds.astype(np.uint64) * _SEED) % np.asarray(size, np.uint64)
    return np.where(seeds > 0, tried.astype(np.int64), -seeds.astype(np.int64))


def perfect_hash(keys: np.ndarray) -> np.ndarray:
    """Seeds that send different keys (rows of two numbers) to different slots from 0 on.

    A key uses the seed at its second number modulo the number of keys.  Keys that share a
    seed are placed together, the largest sets first; a lone key takes any slot left over.
    """
    n = len(keys)
    seeds, free = np.zeros(n, np.int32), np.ones(n, bool)
    sets = (keys[:, 1] % np.uint64(n)).astype(np.int64)
    order = np.argsort(sets, kind="stable")
    sizes = np.bincount(sets, minlength=n)
    first = np.cumsum(sizes) - sizes
    for size in range(int(sizes.max()), 1, -1):
        left = np.flatnonzero(sizes == size)
        seed = 0
        while len(left):
            seed += 1
            members = keys[order[first[left][:, None] + np.arange(size)]]
            at = _slots(members, np.full(1, seed), n)
            ok = free[at].all(axis=1) & (np.diff(np.sort(at, axis=1), axis=1) > 0).all(axis=1)
            # Of sets that want the same slot now, one gets it.
            claims = np.full(n, -1)
            claims[at[ok]] = np.flatnonzero(ok)[:, None]
            ok &= (claims[at] == np.arange(len(left))[:, None]).all(axis=1)
            free[at[ok]] = False
            seeds[left[ok]] = seed
            left = left[~ok]
    seeds[sizes == 1] = -np.flatnonzero(free)[: int((sizes == 1).sum())]
    return seeds


def _hashed(terms: DataFrame) -> DataFrame:
    """``shard, seeds, lang, term, digest``, one row a shard, from ``shard, lang, term``.

    The last three are lists in the order of the slots.
    """

    def build(shard: pa.Table) -> pa.Table:
        langs, terms = shard["lang"].to_pylist(), shard["term"].to_pylist()
        digests = [_digest(*pair) for pair in zip(langs, terms)]
        keys = _halves(digests)
        seeds = perfect_hash(keys)
        slots = _slots(keys, seeds[(keys[:, 1] % np.uint64(len(keys))).astype(np.int64)], len(keys))
        order = np.argsort(slots)
        take = lambda values: [[values[k] for k in order]]
        columns = [shard["shard"][:1].to_pylist(), [seeds.tolist()], take(langs), take(terms), [b"".join(digests[k] for k in order)]]
        return pa.table(columns, schema=schema)

    texts = pa.list_(pa.string())
    schema = pa.schema([("shard", pa.int32()), ("seeds", pa.list_(pa.int32())), ("lang", texts), ("term", texts), ("digests", pa.binary())])
    return terms.groupBy("shard").applyInArrow(build, "shard int, seeds array<int>, lang array<string>, term array<string>, digests binary")


def _shard(shards: int) -> Column:
    """The shard of a ``lang`` and ``term``, from the first 7 digits of their digest."""
    digest = F.sha2(F.concat("lang", F.lit("\0"), "term"), 256)
    return (F.conv(F.substring(digest, 1, 7), 16, 10).cast("long") % shards).cast("int")


class _Slots:
    """The perfect hashes of a range of shards, for tasks to look words up in."""

    def __init__(self, rows: list, first: int, shards: int):
        self.first, self.shards = first, shards
        sizes = np.zeros(len(rows) and rows[-1]["shard"] - first + 1, np.int64)
        for row in rows:
            sizes[row["shard"] - first] = len(row["seeds"])
        self.sizes, self.starts = sizes, np.cumsum(sizes) - sizes
        self.seeds = np.concatenate([np.asarray(row["seeds"], np.int32) for row in rows])
        self.keys = _halves([bytes(row["digests"]) for row in rows])

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key over all shards of the range, or -1."""
        shard = (keys[:, 0] >> np.uint64(36)).astype(np.int64) % self.shards - self.first
        found = np.full(len(keys), -1)
        here = np.flatnonzero((shard >= 0) & (shard < len(self.sizes)))
        here = here[self.sizes[shard[here]] > 0]
        keys, size, start = keys[here], self.sizes[shard[here]], self.starts[shard[here]]
        seeds = self.seeds[start + (keys[:, 1] % size.astype(np.uint64)).astype(np.int64)]
        at = start + _slots(keys, seeds, size)
        same = (self.keys[at] == keys).all(axis=1)
        found[here[same]] = at[same]
        return found


def _recounted(docs: DataFrame, hashes: _Slots) -> DataFrame:
    """``lang, source, shard, slot, n`` over the rows of ``lang, source, text``, partly added up."""
    shared = docs.sparkSession.sparkContext.broadcast(hashes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = shared.value
        size = len(hashes.seeds)
        shard_of = np.repeat(np.arange(len(hashes.sizes)), hashes.sizes)
        held: dict[tuple[str, str], list[tuple[np.ndarray, np.ndarray]]] = {}
        rows = 0

        def add_up() -> int:
            """Count each source's slots in one dense row, and keep those above 0."""
            for key, parts in held.items():
                slots, n = (np.concatenate(arrays) for arrays in zip(*parts))
                row = np.bincount(slots, n, size)
                at = np.flatnonzero(row)
                held[key] = [(at, row[at].astype(np.int64))]
            return sum(len(parts[0][0]) for parts in held.values())

        def handed_over() -> Iterator[pa.RecordBatch]:
            for (lang, source), [(at, n)] in held.items():
                shard = shard_of[at]
                columns = [pa.repeat(lang, len(at)), pa.repeat(source, len(at)), pa.array((shard + hashes.first).astype(np.int32))]
                columns += [pa.array((at - hashes.starts[shard]).astype(np.int32)), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "shard", "slot", "n"])
            held.clear()

        for batch in batches:
            lang, langs = _codes(batch.column(0))
            source, sources = _codes(batch.column(1))
            langs, sources = langs.to_pylist(), sources.to_pylist()
            group = lang * len(sources) + source
            for texts in chunks(batch.column(2), LOOKUP_BYTES):
                row, words = _words(texts)
                if not len(row):
                    continue
                terms = words.dictionary.to_pylist()
                row = row + texts.first_row
                pairs, at = np.unique(lang[row] * len(terms) + words.indices.to_numpy(), return_inverse=True)
                slots = hashes.find(_halves([_digest(langs[p // len(terms)], terms[p % len(terms)]) for p in pairs.tolist()]))[at]
                counted = slots >= 0
                cells, n = np.unique(group[row[counted]] * size + slots[counted], return_counts=True)
                groups, places = np.unique(cells // size, return_index=True)
                for g, begin, end in zip(groups.tolist(), places.tolist(), [*places[1:].tolist(), len(cells)]):
                    key = langs[g // len(sources)], sources[g % len(sources)]
                    held.setdefault(key, []).append((cells[begin:end] - g * size, n[begin:end]))
                rows += len(cells)
                if rows > TASK_ROWS:
                    rows = add_up()
                    if rows > TASK_ROWS // 2:
                        yield from handed_over()
                        rows = 0
        add_up()
        yield from handed_over()

    return docs.mapInArrow(run, "lang string, source string, shard int, slot int, n long")


# ---------------------------------------------------------------------------
# Shares and distances.


def _share(n: Column) -> Column:
    """A word's smoothed share of its ``total`` words in billionths, from 1, in whole numbers of any size."""
    whole = lambda c: c.cast("decimal(24,0)")
    part = F.lit(1_000_000_000).cast("decimal(10,0)") * whole(n + 5)
    return F.call_function("div", part, whole(F.col("total") + 5 * F.col("kinds"))) + 1


def _distances(rows: DataFrame) -> DataFrame:
    """``lang, source, item, value``: how far the shares of two sources are apart, shard by shard.

    ``rows`` has ``lang, shard, source, none, cells``: the share of a word that the source lacks,
    and ``slot, p`` of the words that it has.
    """

    def compare(group: pa.Table) -> pa.Table:
        sources = group["source"].combine_chunks()
        cells = group["cells"].combine_chunks()
        row = np.repeat(np.arange(len(group)), np.diff(cells.offsets.to_numpy()))
        slot, p = (cells.flatten().field(name).to_numpy(zero_copy_only=False) for name in ("slot", "p"))
        kinds, column = np.unique(slot, return_inverse=True)
        shares = np.repeat(group["none"].to_numpy()[:, None], len(kinds), axis=1)
        shares[row, column] = p
        lang = group["lang"][0].as_py()
        found = []
        for k in range(len(group)):
            others = np.delete(np.arange(len(group)), k)
            apart = np.abs(shares[others] - shares[k]).sum(axis=1)
            found.append(pa.table([pa.repeat(lang, len(others)), pa.repeat(sources[k], len(others)), sources.take(pa.array(others)), pa.array(apart)], schema=schema))
        return pa.concat_tables(found)

    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())])
    parts = rows.groupBy("lang", "shard").applyInArrow(compare, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _term_counts(docs: DataFrame, min_docs: int) -> tuple[DataFrame, DataFrame]:
    """``shard, slot, lang, term`` of the words that stay, and ``lang, source, shard, slot, n``."""
    frequent = _document_counts(docs).groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs)
    terms = staged(frequent.select("lang", "term"), "terms")
    shards = max(1, -(-terms.count() // SHARD_WORDS))
    hashed = staged(_hashed(terms.withColumn("shard", _shard(shards))), "perfect-hashes")
    names = hashed.select("shard", F.posexplode(F.arrays_zip("lang", "term")).alias("slot", "of")).select("shard", "slot", "of.*")
    counts = docs.sparkSession.createDataFrame([], "lang string, source string, shard int, slot int, n long")
    step = PASS_WORDS // SHARD_WORDS
    for first in range(0, shards, step):
        rows = hashed.where(F.col("shard").between(first, first + step - 1)).select("shard", "seeds", "digests").collect()
        if rows:
            slots = _Slots(sorted(rows, key=lambda row: row["shard"]), first, shards)
            recounted = _recounted(docs, slots).groupBy("lang", "source", "shard", "slot").agg(F.sum("n").alias("n"))
            counts = counts.unionByName(staged(recounted, "counts"))
    return names, counts


def source_divergence(
    docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text", min_docs: int = 30, top: int = 50
) -> DataFrame:
    """Compare the words of each source with those of the other sources and of its language.

    Only words in at least ``min_docs`` rows of their language count.  A word's share is smoothed by 5
    occurrences and given in billionths.  Returns ``lang, source, part, item, value, rank``:

    - ``pair``: for every other source (``item``) of the language, how far all shares are apart;
    - ``term``: the ``top`` words that the source has above their share in its language, and by how much.

    Ranks start at 1 with the largest value; equal values go by ``item``.  Null languages, sources and texts
    count as empty ones.  Sources without any word are compared too.  An empty table gives an empty result.
    Rows are counted as they are, ids are not read.
    """
    names = {"lang": lang_col, "source": source_col, "text": text_col}
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for name, c in names.items()])
    words, counts = _term_counts(docs, min_docs)

    kinds = words.groupBy("lang").agg(F.count("*").alias("kinds"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(kinds, "lang", "left")
    groups = staged(groups.fillna(0, ["total", "kinds"]), "groups")
    shares = staged(
        counts.join(lookup(groups), ["lang", "source"]).select("lang", "source", "shard", "slot", _share(F.col("n")).alias("p")), "shares"
    )

    # A shard of its own without words, so that languages without words have their pairs too.
    shards = shares.select("lang", "shard").union(groups.select("lang", F.lit(-1))).distinct()
    none = F.when(F.col("kinds") > 0, _share(F.lit(0))).otherwise(0).alias("none")
    cells = shares.groupBy("lang", "source", "shard").agg(F.collect_list(F.struct("slot", "p")).alias("cells"))
    grid = groups.select("lang", "source", none).join(shards, "lang").join(cells, ["lang", "source", "shard"], "left")
    no_cells = F.array().cast("array<struct<slot:int,p:bigint>>")
    pairs = _distances(grid.withColumn("cells", F.coalesce("cells", no_cells)))

    of_lang = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("kinds").alias("kinds"))
    every = counts.groupBy("lang", "shard", "slot").agg(F.sum("n").alias("n")).join(lookup(staged(of_lang, "languages")), "lang")
    every = staged(every.select("lang", "shard", "slot", _share(F.col("n")).alias("q")).join(words, ["lang", "shard", "slot"]), "words")
    above = shares.join(every, ["lang", "shard", "slot"]).where("p > q")
    terms = above.select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", "rank"]
    ranked = terms.withColumn("rank", rank).where(F.col("rank") <= top).select(*columns("term"))
    return pairs.withColumn("rank", rank).select(*columns("pair")).unionByName(ranked)


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of all ``documents`` differ in their words, language by language."""
    return source_divergence(read_corpus(spark, folder, "documents"))
