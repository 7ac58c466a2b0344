"""Credentials in texts, told apart from widely copied examples by who holds them.

Patterns find candidates in every text.  The hash of each value is then counted over the
whole corpus: in how many repositories it stands, and with how many owners.  A key from a
manual turns up with many owners; one that works belongs to one or two.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm.staging import read_corpus, staged

#: Kinds of candidates, in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "bare")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
BARE = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}")

#: What every match of ASSIGN contains, in lower case.
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")

#: Bits a character that a bare value must have at least, as random strings do.
LEAST_ENTROPY = 3.5

FOUND = T.ArrayType(
    T.StructType(
        [
            T.StructField("start", T.IntegerType()),
            T.StructField("kind", T.IntegerType()),
            T.StructField("end", T.IntegerType()),
            T.StructField("value", T.LongType()),
        ]
    )
)


def _random_looking(value: str) -> bool:
    if not (re.search("[a-z]", value) and re.search("[A-Z]", value) and re.search("[0-9]", value)):
        return False
    shares = [n / len(value) for n in Counter(value).values()]
    return -sum(p * math.log2(p) for p in shares) >= LEAST_ENTROPY


def candidates(text: str) -> list[tuple[int, int, int, int]]:
    """Start, kind, end and hashed value of every candidate in a text, in order.

    Named values have 6 characters or more, access keys 20 and hexadecimal ones 24.  Bare
    values stand by themselves, mix cases and digits, and don't overlap another candidate.
    """
    found = []
    lower = text.encode().lower()
    if any(name.encode() in lower for name in NAMES):
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    bare = [(m.start(), 3, m.end(), m[0]) for m in BARE.finditer(text) if _random_looking(m[0])]
    found += [b for b in bare if not any(f[0] < b[2] and b[0] < f[2] for f in found)]
    return [(start, kind, end, xxhash.xxh64_intdigest(value) - 2**63) for start, kind, end, value in sorted(found)]


def _scanned(docs: DataFrame) -> DataFrame:
    """``repository, owner, found`` for every row of ``repository, owner, text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.name for field in FOUND.elementType]
        for batch in batches:
            found = [
                [dict(zip(names, c)) for c in candidates(text.as_py() or "")] for text in batch.column(2)
            ]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("value", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found, kind)], names=["repository", "owner", "found"]
            )

    schema = T.StructType([docs.schema["repository"], docs.schema["owner"], T.StructField("found", FOUND)])
    return docs.mapInArrow(run, schema)


def find_secrets(
    docs: DataFrame, repository_col: str = "doc_id", owner_col: str = "source", text_col: str = "text", most_owners: int = 2, most_repositories: int = 10
) -> DataFrame:
    """The credentials in every row of ``docs``.

    Returns ``repository_col`` and ``secrets``, an array of ``start, kind, end, repositories,
    owners, live``: characters from start to before end, an index of KINDS, and how many
    repositories and owners hold the value.  ``live`` is true for at most ``most_owners`` and
    ``most_repositories``.  Rows that share an id are one repository.
    Bare values are listed only if live; nothing but their rarity speaks for them.

    Null and empty texts have an empty array.  Null owners count as one owner.
    """
    docs = docs.select(F.col(repository_col).alias("repository"), F.col(owner_col).alias("owner"), F.col(text_col).alias("text"))
    scanned = staged(_scanned(docs), "candidates").withColumn("row", F.xxhash64("repository", "found"))
    held = scanned.select("repository", "owner", F.explode(F.array_distinct("found.value")).alias("value"))
    holders = lambda of, name: held.select("value", of).distinct().groupBy("value").agg(F.count("*").alias(name))
    spread = holders("repository", "repositories").join(holders("owner", "owners"), "value")
    each = scanned.select("row", "found").distinct().select("row", F.inline("found")).join(staged(spread, "spread"), "value")
    each = each.withColumn("live", (F.col("owners") <= most_owners) & (F.col("repositories") <= most_repositories)).where((F.col("kind") < 3) | F.col("live"))
    fields = F.struct("start", "kind", "end", "repositories", "owners", "live")
    listed = each.groupBy("row").agg(F.sort_array(F.collect_list(fields)).alias("secrets"))
    empty = F.array().cast(listed.schema["secrets"].dataType)
    return scanned.join(listed, "row", "left").select(
        F.col("repository").alias(repository_col), F.coalesce("secrets", empty).alias("secrets")
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of credentials in all ``documents``, with counts of live ones and copied examples."""
    found = find_secrets(read_corpus(spark, folder, "documents"))
    kind = F.array(*map(F.lit, KINDS))
    named = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kind, s["kind"]), s["start"], s["end"])), ",")
    of_kind = lambda k: lambda s: s["kind"] == k
    number = lambda test: F.size(F.filter("secrets", test)).cast("long")
    return found.select(
        "doc_id",
        *(number(of_kind(k)).alias(f"n_{KINDS[k]}") for k in range(3)),
        F.sha2(named(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        named(F.col("secrets")).alias("spans"),
        number(lambda s: s["live"]).alias("n_live"),
        number(lambda s: ~s["live"]).alias("n_examples"),
    )
