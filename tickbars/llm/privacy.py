"""Removal of personal data, and of terms that give it away.

Patterns find addresses and numbers that name a person or a machine: the protected entities. Other words can reveal
them as well: if a term hardly ever occurs in a text without a certain entity, reading the term is nearly as good as
reading the entity. The corpus shows how strong that tie is: the pointwise mutual information of term and entity, as a
share of the information that the entity itself carries. Terms above a first threshold are generalised to their kind,
terms above a second one are removed.

Spans are counted in code points from 0; their end is exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.session import scratch_path

#: Kind to pattern, in the order in which spans that start together are listed. All can be matched in linear time: no
#: match begins inside a run of characters whose start has failed, unless another match ends there.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A character or pattern without which a text can't match.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]{2}|[0-9][ -][0-9]", "phone": r"\+[0-9]"}
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
KINDS = [*PATTERNS, "term"]
TERM = r"[\p{L}\p{N}]++"
#: Hashes in the sketch of a text, by which near copies are told from different texts.
SKETCH = 4
#: Bits of surprise that count half as evidence.
DOUBT = 2.0
#: Tables of up to so many bytes are sent to every executor.
BROADCAST_BYTES = 32_000_000
#: Matches of a text whose places are added up in one go.
CHUNK = 200
#: Share of an entity's information from which a term is generalised, and from which it is removed.
GENERALISE, REMOVE = 0.85, 0.95


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(match: Column) -> Column:
    """Every second digit from the right is doubled, and its digits added up; the sum ends in 0."""
    right_to_left = F.reverse(_digits(match))
    plain = F.regexp_replace(right_to_left, "([0-9])[0-9]?", "$1")
    doubled = F.translate(F.regexp_replace(right_to_left, "[0-9]([0-9]?)", "$1"), "0123456789", "0246813579")
    each = F.split(F.concat(plain, doubled), "")
    return F.aggregate(each, F.lit(0), lambda total, digit: total + F.coalesce(digit.try_cast("int"), F.lit(0))) % 10 == 0


VALID = {
    "email": lambda match: F.lit(True),
    "ip": lambda match: match.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
    "card": lambda match: F.length(_digits(match)).between(14, 19) & _passes_luhn(match),
    "phone": lambda match: F.length(_digits(match)).between(10, 15),
}


def _matches(text: Column, pattern: str | Column, kind: str) -> Column:
    """All matches in a text as structs of start, kind, end and match.

    The gaps between the matches give their places, as Spark has no function for them.
    """
    found = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match")
    )
    none = F.array().cast("array<struct<start:int,kind:int,end:int,match:string>>")
    number = F.lit(KINDS.index(kind))

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        end = start + F.length(piece["match"])
        span = F.struct(start.alias("start"), number.alias("kind"), end.alias("end"), piece["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    pieces = F.filter(found, lambda piece: piece["match"].isNotNull())
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    count = lambda all_pieces: F.ceil(F.size(all_pieces) / CHUNK).cast("int")
    part = lambda all_pieces, i: F.aggregate(F.slice(all_pieces, (i - 1) * CHUNK + 1, CHUNK), start, add)
    # Appending to an array copies it, so a text with very many matches is worked off in chunks.
    chunks = F.transform(F.array(pieces), lambda p: F.transform(F.slice(F.sequence(F.lit(1), count(p) + 1), 1, count(p)), lambda i: part(p, i)))
    return F.transform(chunks, _joined)[0]


def _joined(chunks: Column) -> Column:
    """The spans of all chunks, each moved by the lengths of the chunks before it."""
    none = F.array().cast("array<int>")
    add = lambda done, chunk: F.struct(
        (done["at"] + chunk["at"]).alias("at"), F.array_append(done["starts"], done["at"]).alias("starts")
    )
    starts = F.aggregate(chunks, F.struct(F.lit(0).alias("at"), none.alias("starts")), add)["starts"]
    moved = lambda span, by: F.struct(
        (span["start"] + by).alias("start"), span["kind"].alias("kind"), (span["end"] + by).alias("end"), span["match"].alias("match")
    )
    return F.flatten(F.zip_with(chunks, starts, lambda chunk, by: F.transform(chunk["spans"], lambda span: moved(span, by))))


def entity_spans(text: Column) -> Column:
    """The protected entities of a text, in order; matches that fail their kind's rule are dropped, not retried."""
    kinds = []
    for kind, pattern in PATTERNS.items():
        valid = F.filter(_matches(text, pattern, kind), lambda span: VALID[kind](span["match"]))
        kinds.append(F.when(text.rlike(HINTS[kind]), valid))
    return F.array_sort(F.flatten(F.array_compact(F.array(*kinds))))


def _store(rows: DataFrame) -> DataFrame:
    """The rows, written to the shared folder and read again: they take less room in columns than as checkpoints."""
    path = scratch_path(rows.sparkSession, "personal-data")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _few(rows: DataFrame, row_bytes: Column) -> DataFrame:
    """The stored rows, sent to every executor if they are small enough; else their partners are dealt out."""
    return F.broadcast(rows) if (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES else rows


def _entity_names(entities: str) -> Column:
    """The entities however they are written, and the domains of the addresses among them."""
    plain = lambda span: F.when(span["kind"] < KINDS.index("card"), F.lower(span["match"])).otherwise(_digits(span["match"]))
    addresses = F.filter(entities, lambda span: span["kind"] == KINDS.index("email"))
    domains = F.transform(addresses, lambda span: F.lower(F.regexp_extract(span["match"], "@.*", 0)))
    return F.array_distinct(F.concat(F.transform(entities, plain), domains))


def count_ties(marked: DataFrame, texts: int) -> DataFrame:
    """entity, term, both, with_entity, information and evidence of every tie that has enough evidence.

    marked: doc_id, names, terms and context of the texts with an entity. Only pairs that can reach the evidence are
    followed: entities of several texts, terms of several texts but of no more than can reveal the entity, and pairs that
    meet often enough. What is left is counted by different texts, and texts that share any part of their sketch, the
    context, count as one: near copies hold the same terms and entities for no other reason than being copies.
    """
    information = F.log2(F.lit(texts) / F.col("with_entity"))
    # More texts than this can't hold a term that reveals the entity.
    most = F.col("with_entity") * F.pow(F.lit(2.0), (1 - GENERALISE) * information)
    named = marked.select("doc_id", F.explode("names").alias("entity"))
    repeated = named.groupBy("entity").agg(F.count("*").alias("with_entity")).where("with_entity > 1")
    repeated = _store(repeated.select("*", information.alias("information"), most.alias("most")))
    limit = repeated.agg(F.max("most")).first()[0] or 0.0
    named = named.join(_few(repeated, F.lit(32)), "entity")

    told = marked.join(named.select("doc_id").distinct(), "doc_id", "left_semi")
    words = told.select("doc_id", F.explode("terms").alias("term"))
    seen = words.groupBy("term").agg(F.count("*").alias("seen")).where(F.col("seen").between(2, limit))
    near = named.join(words.join(seen, "term"), "doc_id").where("seen <= most")
    near = _store(near.select("doc_id", "entity", "term"))
    evidence = lambda texts: (texts - 1) * F.col("information") / ((texts - 1) * F.col("information") + DOUBT)
    met = near.groupBy("entity", "term").agg(F.count("*").alias("both")).join(repeated, "entity")
    met = met.where(evidence(F.col("both")) >= GENERALISE)

    different = F.least(*(F.countDistinct(F.get("context", F.lit(i))) for i in range(SKETCH)))
    contexts = near.join(met, ["entity", "term"], "left_semi").join(marked.select("doc_id", "context"), "doc_id")
    contexts = contexts.groupBy("entity", "term").agg(different.alias("contexts"))
    ties = met.join(contexts, ["entity", "term"]).withColumn("evidence", evidence(F.col("contexts")))
    return ties.where(F.col("evidence") >= GENERALISE)


def revealing_terms(located: DataFrame) -> DataFrame:
    """Return doc_id, removed and generalised: the terms of each document that reveal an entity of any document.

    located: doc_id, text and entities. An entity and a term meet in every text that holds both, however far apart. A
    tie is as strong as its share of the entity's information, but no stronger than its evidence: how unlikely
    it is that so many different texts hold both by chance. An entity of a single text has no evidence of its own, but
    the domain of an address may have some. Entities and terms are counted by their hashes.
    """
    words = lambda text: F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))
    terms = words(F.col("text"))
    hashed = lambda values: F.transform(values, lambda value: F.xxhash64(value))
    inside = words(F.array_join("entities.match", " "))  # these go with the entities
    marked = located.where(F.size("entities") > 0).select(
        "doc_id", hashed(_entity_names("entities")).alias("names"), hashed(F.array_except(terms, inside)).alias("terms")
    )
    least_hash = lambda seed: F.array_min(F.transform("terms", lambda term: F.xxhash64(F.lit(seed), term)))
    sketch = [least_hash(i) for i in range(SKETCH)]
    marked = _store(marked.withColumn("context", F.array(*sketch)))
    texts = located.agg(F.count("text")).first()[0]
    ties = _store(count_ties(marked, texts))
    if ties.isEmpty():
        nothing = F.array().cast("array<string>")
        return marked.limit(0).select("doc_id", nothing.alias("removed"), nothing.alias("generalised"))

    candidates = _store(ties.select(F.col("term").alias("hash")).distinct())
    everywhere = located.select("doc_id", F.explode(terms).alias("word")).withColumn("hash", F.xxhash64("word"))
    with_term = everywhere.join(_few(candidates, F.lit(8)), "hash").groupBy(F.col("hash").alias("term")).agg(F.count("*").alias("with_term"))
    shared = F.log2(F.col("both") * F.lit(texts) / (F.col("with_term") * F.col("with_entity")))
    disclosed = F.max(F.least(F.try_divide(shared, "information"), "evidence"))
    strong = ties.join(with_term, "term").groupBy(F.col("term").alias("hash")).agg(disclosed.alias("disclosed"))
    strong = _store(strong.where(F.col("disclosed") >= GENERALISE))
    return everywhere.join(_few(strong, F.lit(16)), "hash").groupBy("doc_id").agg(
        F.collect_set(F.when(F.col("disclosed") >= REMOVE, F.col("word"))).alias("removed"),
        F.collect_set(F.when(F.col("disclosed") < REMOVE, F.col("word"))).alias("generalised"),
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add entities and terms, arrays of spans, and removed, the terms to leave out altogether, to each document.

    A null text has no spans. Both arrays are in order; terms inside an entity are not listed, as they go with it.
    """
    located = docs.withColumn("entities", entity_spans(F.coalesce("text", F.lit(""))))
    told = _store(revealing_terms(located.select("doc_id", "text", "entities")))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,match:string>>")
    listed = F.concat("removed", "generalised")
    joined = located.join(_few(told, F.octet_length(F.array_join(listed, "")) + 64), "doc_id", "left")
    inside = lambda span: F.exists("entities", lambda e: (e["start"] <= span["start"]) & (span["end"] <= e["end"]))
    # Only the listed terms are located, as a long text has many others.
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join(listed, "|"), F.lit(r")(?![\p{L}\p{N}])"))
    terms = F.filter(_matches(F.col("text"), pattern, "term"), lambda span: ~inside(span))
    terms = F.coalesce(F.when(F.size(listed) > 0, terms), none).alias("terms")
    return joined.select(*docs.columns, "entities", terms, "removed")


def span_list(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    name = lambda span: F.element_at(F.array(*map(F.lit, KINDS)), span["kind"] + 1)
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", name(span), span["start"], span["end"])), ",")


def sanitise(docs: DataFrame) -> DataFrame:
    """The documents with entities and generalised terms replaced by their kind, such as [EMAIL], and removed terms cut.

    Overlapping spans are replaced together, by the kind of the first.
    """
    found = find_personal_data(docs)
    spans = F.array_sort(F.concat("entities", "terms"))
    removed = lambda span: F.coalesce(F.array_contains("removed", F.lower(span["match"])), F.lit(False))
    word = lambda span: F.when(span["match"].rlike("^[0-9]+$"), "[NUMBER]").otherwise("[WORD]")
    label = lambda span: (
        F.when(span["kind"] < len(PATTERNS), F.element_at(F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS)), span["kind"] + 1))
        .when(removed(span), "")
        .otherwise(word(span))
    )

    def replace(done: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        piece = F.when(span["start"] >= done["at"], F.concat(gap, label(span))).otherwise("")
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["out"], F.array(piece)).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    finish = lambda done: F.concat(F.array_join(done["out"], ""), F.substring(F.col("text"), done["at"] + 1, F.length("text")))
    clean = F.when(F.size(spans) > 0, F.aggregate(spans, start, replace, finish)).otherwise(F.col("text"))
    return found.withColumn("text", clean).select(docs.columns)
