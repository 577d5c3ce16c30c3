"""Shards, mixtures, quality, languages and personal data on small rows with odd ones among them."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tickbars.llm import language, mixing, privacy, quality, shards

DOCS = "doc_id long, text string, lang string, source string"


def words(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    rows = [(i, words(rng, rng.randint(5, 80)), "en", f"s{i % 7 if i % 3 else 0}") for i in range(600)]
    rows += [(600, None, None, None), (601, "", "en", None), (602, words(rng, 20_000), "en", "s0"), (603, "é😀 x", "en", "s1")]
    rows += [rows[5], rows[5]]
    return spark.createDataFrame(rows, DOCS).withColumn("shard", F.lit("clash"))


def test_shards_are_contiguous_gapless_and_even(docs):
    rows = shards.assign_shards(docs, 8).collect()
    sizes, slots, ids = Counter(), defaultdict(list), defaultdict(list)
    for row in rows:
        sizes[row.shard] += row["size"]
        slots[row.shard].append(row.slot)
        ids[row.shard].append(row.doc_id)
    texts = {row.doc_id: row.text or "" for row in docs.collect()}
    assert Counter(row.doc_id for row in rows) == Counter(row.doc_id for row in docs.select("doc_id").collect())
    assert all((row["size"], row.text_crc32) == (len(texts[row.doc_id].encode()) + 1, zlib.crc32(texts[row.doc_id].encode())) for row in rows)
    assert all(sorted(places) == list(range(len(places))) for places in slots.values())
    order = sorted(ids)
    assert all(max(ids[a]) <= min(ids[b]) for a, b in zip(order, order[1:]))
    largest = max(row["size"] for row in rows)
    assert all(abs(size - sum(sizes.values()) / 8) <= largest for size in sizes.values())


def test_empty_tables(docs):
    none = docs.limit(0)
    assert shards.assign_shards(none).count() == 0
    assert mixing.plan_mixture(none, mixing.cycled_weights(none)).count() == 0
    assert quality.judge_documents(none).count() == 0
    assert privacy.sanitise(none).count() == 0
    assert language.predict_languages(none, language.learn_profiles(none)).count() == 0


def fill(sizes, weights, budget, epochs):
    """Clamp and share again until no source is above its limit."""
    targets, full = {}, set()
    while True:
        left = budget - sum(sizes[s] * epochs for s in full)
        open_weight = sum(w for s, w in weights.items() if s not in full)
        targets = {s: sizes[s] * epochs if s in full else left * w / open_weight for s, w in weights.items()}
        over = {s for s, t in targets.items() if t > sizes[s] * epochs + 1e-9}
        if not over:
            return targets
        full |= over


def test_mixture_meets_its_targets(docs):
    weights = mixing.cycled_weights(docs)
    plan = mixing.plan_mixture(docs, weights).collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for row in plan:
        sizes[row.source] += row["size"]
        taken[row.source] += row["size"] * row.copies
        targets[row.source] = row.target
        assert row.copies <= 2
    expected = fill(sizes, {row.source: row.weight for row in weights.collect()}, 1.5 * sum(sizes.values()), 2.0)
    for source, target in expected.items():
        assert targets[source] == pytest.approx(target)
        largest = max((row["size"] for row in plan if row.source == source), default=0)
        assert abs(taken[source] - target) <= (largest if source == "s0" else 50)
    mixed = Counter(row.doc_id for row in mixing.repeat_documents(docs, mixing.plan_mixture(docs, weights)).collect())
    assert all(mixed[row.doc_id] == row.copies for row in plan if row.doc_id != 5)
    again = mixing.plan_mixture(docs.repartition(3), weights).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, plan))


def test_text_counts_match_a_plain_count(spark):
    rng = random.Random(3)
    texts = [None, "", "a b c d e a b c d e", "x\nx\n \nx", "one  two\tthree\x0bfour five #$", "r " * 50]
    texts += ["\n".join(words(rng, rng.randint(0, 12), "ab") for _ in range(6)) for _ in range(150)]
    rows = quality.text_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in rows:
        text = row.text or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(found[i : i + 5]) for i in range(len(found) - 4))
        repeated = {i + k for i in range(len(found) - 4) if windows[tuple(found[i : i + 5])] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(found), sum(map(len, found)), len(repeated))
        assert (row.n_dup_lines, row.n_symbols) == (len(lines) - len(set(lines)), len(re.findall("[#*$%&|<>]", text)))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(i, words(rng, 40, alphabet), lang, "s") for i in range(200) for lang, alphabet in [[("aa", "abcdef"), ("bb", "efghij"), ("cc", "ijklma")][i % 3]]]
    table = spark.createDataFrame(rows, DOCS)
    profiles = language.learn_profiles(table.where("doc_id < 120"))
    odd = spark.createDataFrame([(900, None, None, None), (901, "12 #!", None, None), (902, "", None, None)], DOCS)
    got = {row.doc_id: row for row in language.predict_languages(table.unionAll(odd), profiles).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang, _ in rows if i >= 120)
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (900, 901, 902))
    assert all(0 <= row.score <= 1 for row in got.values())


# Personal data below is made up for the test.
PRIVATE = {
    "a@b.c@d.e": "email:0:5",
    "é😀 x@y.zz 10.0.0.1": "email:3:9,ip:10:18",
    "1.2.3.4.5.6.7.8.9": "ip:0:7,ip:8:15",
    "256.1.1.1 001.002.3.255": "ip:10:23",
    "4111 1111 1111 1111, 4111111111111112": "card:0:19",
    "+1 (521) 555-2373. +1+2": "phone:0:17",
    "no data": "",
}


def test_entities_and_their_places(spark):
    table = spark.createDataFrame(enumerate([*PRIVATE, None, ""]), "doc_id long, text string")
    found = privacy.find_personal_data(table).select("doc_id", privacy.span_list(F.col("entities")).alias("spans"))
    assert [row.spans for row in found.orderBy("doc_id").collect()] == [*PRIVATE.values(), "", ""]
    clean = [row.text for row in privacy.sanitise(table).orderBy("doc_id").collect()]
    assert clean[1:3] == ["é😀 [EMAIL] [IP]", "[IP].[IP].9"] and clean[-3:] == ["no data", None, ""]


def test_terms_that_reveal_an_entity(spark):
    rng = random.Random(4)
    rows = [(i, words(rng, 30)) for i in range(300)]
    rows += [(300 + i, f"{words(rng, 5)} write zorblax at zed@mail.example {words(rng, 5)}") for i in range(8)]
    rows += [(400 + i, f"{words(rng, 5)} write to us {words(rng, 5)}") for i in range(60)]
    clean = {row.doc_id: row.text for row in privacy.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all("zorblax" not in clean[300 + i] and "[EMAIL]" in clean[300 + i] and "write" in clean[300 + i] for i in range(8))
    assert all(clean[i] == text for i, text in rows if i < 300 or i >= 400)


def test_ties_are_counted_without_lists_of_documents(spark):
    """Nine texts hold entity 1 and term 2, three of them different; term 3 is in a text of its own each time."""
    rows = [(i, [1], [2, 10 + i], [i % 3] * privacy.SKETCH) for i in range(9)]
    marked = spark.createDataFrame(rows, "doc_id long, names array<long>, terms array<long>, context array<long>")
    ties = privacy.count_ties(marked, 10_000)
    assert [(row.entity, row.term, row.both, row.with_entity) for row in ties.collect()] == [(1, 2, 9, 9)]
    assert "collect_" not in ties._jdf.queryExecution().toString()


def test_places_of_very_many_matches(spark):
    text = "é😀 " + " ".join(f"u{i}@mail.example" for i in range(1_001))
    [row] = privacy.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert len(row.entities) == 1_001 and all(text[e.start : e.end] == e.match for e in row.entities)


def test_terms_are_removed_wherever_they_stand(spark):
    # Names and addresses are made up for the test.
    rng = random.Random(7)
    rows = [(i, words(rng, 30)) for i in range(300)] + [(300, f"ask zorblax {words(rng, 9)}")]
    rows += [(400 + i, f"zorblax {words(rng, 60)} zed@mail.example") for i in range(12)]
    clean = {row.doc_id: row.text for row in privacy.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not any("zorblax" in text for text in clean.values())
    assert all(clean[i] == text for i, text in rows if i < 300)


def test_terms_that_reveal_a_rare_entity(spark):
    # Names and addresses are made up for the test.
    rng = random.Random(6)
    rows = [(i, words(rng, 30)) for i in range(400)]
    rows += [(400 + i, f"zorblax {words(rng, 60)} zed@mail.example") for i in range(4)] + [(404, f"ask zorblax {words(rng, 9)}")]
    rows += [(500 + i, f"quimbly {words(rng, 60)} {name}@quim.example") for i, name in enumerate("abcd")]
    copy = words(rng, 60)
    rows += [(600 + i, f"{copy} copied@copy.example") for i in range(4)]
    clean = {row.doc_id: row.text for row in privacy.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not any("zorblax" in text or "quimbly" in text for text in clean.values())
    assert all(clean[i] == text for i, text in rows if i < 400)
    assert all(clean[600 + i] == f"{copy} [EMAIL]" for i in range(4))


def test_partly_filled_sources_meet_their_targets(spark):
    """Nine sources of a few documents each, all of them large for their source; columns clash with those of the plan."""
    rng = random.Random(8)
    rows = [(i, "w " * rng.randint(5, 60), "en", f"s{i % 9}") for i in range(270)]
    docs = spark.createDataFrame(rows, DOCS).withColumns({"copy": F.lit("own"), "copies": F.lit(7), "planned": F.lit(1)})
    plan = mixing.plan_mixture(docs, mixing.cycled_weights(docs), 0.8)
    taken = plan.groupBy("source", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("size").alias("most"))
    assert all(abs(row.taken - row.target) <= row.most / 2 + 1 for row in taken.collect())
    mixed = mixing.repeat_documents(docs, plan)
    assert mixed.columns == docs.columns and mixed.where("copy <> 'own' or copies <> 7").count() == 0
    assert mixed.count() == plan.agg(F.sum("copies")).first()[0]


def test_groups_just_below_and_above_a_size_are_judged_alike(spark):
    """Texts full of symbols are usual in one source and unknown in the other."""
    rng = random.Random(9)
    plain = [(i, words(rng, 40), "en", "plain") for i in range(600)]
    verdicts = []
    for n in (199, 200):
        code = [(1_000 + i, " ".join(w + "{$*" + "|#" * (i % 3) for w in words(rng, 40).split()), "en", "code") for i in range(n)]
        judged = quality.judge_documents(spark.createDataFrame(plain + code, DOCS))
        verdicts.append(judged.where("doc_id >= 1000").agg(F.avg(F.col("kept").cast("int"))).first()[0])
    assert abs(verdicts[0] - verdicts[1]) < 0.05
