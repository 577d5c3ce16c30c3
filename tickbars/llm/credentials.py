"""Credentials in texts, told from copied examples by who else has them.

Patterns find what looks like a credential: values assigned to a name such as `password`, access keys, long hexadecimal
numbers, and other long values of mixed characters. Whether one is live shows in the whole corpus: an example
from a manual is copied by many owners, while a real credential stays with the one or few who use it. Every value is
therefore counted by the distinct repositories and owners that hold it. The counts work on hashes, so no
credential leaves the texts.

Spans are counted in code points from 0; their end is exclusive.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tickbars.llm.hot_keys import join_facts

ASSIGNED = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: A run that may be a credential; it counts as one if it is a value assigned elsewhere, or looks drawn at random.
VALUE = re.compile(r"(?<![A-Za-z0-9+/_.=@-])[A-Za-z0-9+/_.=-]{12,}+(?!@)")
MIXED = re.compile(r"(?=[^0-9]*[0-9])[^A-Za-z]*[A-Za-z]")
RANDOM = re.compile(r"(?=[^0-9]*[0-9])(?=[^a-z]*[a-z])(?=[^A-Z]*[A-Z])[A-Za-z0-9+/_=-]{20,}")
#: In the order in which spans that start together are listed. Patterns alone decide on all but the last.
KINDS = ("assign", "access", "hex", "value")
LEAST_ASSIGNED = 12
#: A value that more owners have is a copied example.
MOST_OWNERS = 3

_FIELDS = {
    "start": T.IntegerType(),
    "kind": T.IntegerType(),
    "end": T.IntegerType(),
    "value": T.LongType(),
    "known": T.BooleanType(),
    "random": T.BooleanType(),
}
SPANS = T.ArrayType(T.StructType([T.StructField(*field) for field in _FIELDS.items()]))


def _hash(value: str) -> int:
    digest = hashlib.sha256(value.rstrip(".").encode()).digest()
    return int.from_bytes(digest[:8], "little", signed=True)


def candidates(text: str) -> Iterator[tuple[int, int, int, int, bool, bool]]:
    """All spans of a text that may be credentials: start, kind, end, hash of the value, if assigned, if random."""
    taken = []
    for match in ASSIGNED.finditer(text) if ":" in text or "=" in text else ():
        if len(match[1]) >= LEAST_ASSIGNED:
            taken.append((match.start(), 0, match.end(), _hash(match[1]), True, False))
    taken += [(m.start(), 1, m.end(), _hash(m[0]), False, True) for m in ACCESS_KEY.finditer(text)]
    taken += [(m.start(), 2, m.end(), _hash(m[0]), False, False) for m in HEX.finditer(text)]
    taken.sort()
    yield from taken
    at = reach = 0
    for match in VALUE.finditer(text):
        while at < len(taken) and taken[at][0] < match.end():
            reach = max(reach, taken[at][2])
            at += 1
        if reach <= match.start() and MIXED.match(match[0]):
            random = RANDOM.fullmatch(match[0].rstrip(".")) is not None and "//" not in match[0]
            yield match.start(), 3, match.end(), _hash(match[0]), False, random


@F.arrow_udf(SPANS)
def _candidates(texts: pa.Array) -> pa.Array:
    return pa.array([list(candidates(text.as_py() or "")) for text in texts], to_arrow_type(SPANS))


def count_owners(found: DataFrame) -> DataFrame:
    """value, spans, repositories, owners and known (assigned to a telling name somewhere) of every candidate value.

    found: value, repository, owner and known of each span; a null repository or owner counts as one more. Each step
    combines rows before it shuffles them, so that a value which everyone copies is no burden.
    """
    spans = F.sum("spans").alias("spans")
    known = F.max("known").alias("known")
    apart = found.groupBy("value", "owner", "repository").agg(F.count("*").alias("spans"), known)
    by_owner = apart.groupBy("value", "owner").agg(F.count("*").alias("repositories"), spans, known)
    return by_owner.groupBy("value").agg(
        spans, F.sum("repositories").alias("repositories"), F.count("*").alias("owners"), known
    )


def find_credentials(
    docs: DataFrame, repository: str = "doc_id", owner: str = "source", most_owners: int = MOST_OWNERS
) -> DataFrame:
    """Return doc_id and secrets of every row of docs (doc_id, text and the columns that name repository and owner).

    secrets: the credentials of the text in order, with start, kind (an index of KINDS), end, value (a hash),
    repositories, owners and live, which is false for values that more than most_owners owners have. Spans of the kind
    `value` are listed only if live, and if they look random or are assigned to a telling name elsewhere. A null or empty text
    has none. Rows that share a doc_id stay apart.
    """
    scanned = docs.select(
        "doc_id",
        F.col(repository).alias("repository"),
        F.col(owner).alias("owner"),
        _candidates("text").alias("found"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()  # the texts are read once
    found = scanned.select("row", "doc_id", "repository", "owner", F.inline("found"))
    facts = count_owners(found).checkpoint()
    judged = join_facts(found.drop("known", "repository", "owner"), facts, "value", "spans")
    judged = judged.withColumn("live", F.col("owners") <= most_owners)
    listed = (F.col("kind") < KINDS.index("value")) | (F.col("live") & (F.col("random") | F.col("known")))
    secret = F.struct("start", "kind", "end", "value", "repositories", "owners", "live")
    secrets = judged.groupBy("row", "doc_id").agg(F.array_sort(F.collect_list(F.when(listed, secret))).alias("secrets"))
    without = scanned.where(F.size("found") == 0).select("doc_id", F.array().cast(secrets.schema["secrets"].dataType).alias("secrets"))
    return secrets.drop("row").unionByName(without)


def span_list(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    name = lambda span: F.element_at(F.array(*map(F.lit, KINDS)), span["kind"] + 1)
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", name(span), span["start"], span["end"])), ",")
