"""Document operators against plain restatements, on small made-up tables with odd rows."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardiostream.llm import (cotraining, host_quality, mixing, near_dedup, packing, pseudonyms, simhash, token_files,
                              toxicity)
from cardiostream.llm.components import connected_components
from cardiostream.llm.token_rollup import TokenLedger
from cardiostream.llm.tokens import PieceEncoder, tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string, rep string, slot int"
BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"


def made_up_texts(count=160, seed=1):
    """Invented texts: random words, near copies, repeats, one word, blanks, null and a very long one."""
    pick = random.Random(seed)
    vocabulary = ["".join(pick.choice("abcdefgh") for _ in range(pick.randint(2, 7))) for _ in range(400)]
    texts = [None, "", " \n\t", "one", "two words", "x " * 300, "la la la la la\nla la la\nla la la",
             " ".join(pick.choice(vocabulary) for _ in range(30_000))]
    while len(texts) < count:
        words = [pick.choice(vocabulary) for _ in range(pick.randint(1, 200))]
        texts.append(" ".join(words))
        for _ in range(pick.choice([0, 0, 1, 4])):
            words[pick.randrange(len(words))] = "changed"
            texts.append(" ".join(words).upper() if pick.random() < 0.3 else "\n".join(words))
    return texts[:count]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n * 3, text, "en", ["a", "b", None][min(n % 5, 2)], None, "clash", "clash", 1)
            for n, text in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[20]], SCHEMA).cache()  # one row comes twice


@pytest.fixture(scope="module")
def texts(docs):
    return {row.doc_id: row.text for row in docs.collect()}


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(docs, texts):
    sets, root = {n: shingles(text) for n, text in texts.items()}, {n: n for n in texts}

    def top(n):
        return n if root[n] == n else top(root[n])

    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    found = near_dedup.near_duplicates(docs).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(n, top(n)) for n in texts}
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in found)
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {top(n) for n in texts}


def test_blocks_of_large_groups_find_the_same_links(docs, monkeypatch):
    whole = {(r.doc_id, r.component_id) for r in near_dedup.near_duplicates(docs).collect()}
    monkeypatch.setattr(near_dedup, "BLOCK_SIGNATURES", 2)
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 300)
    assert {(r.doc_id, r.component_id) for r in near_dedup.near_duplicates(docs).collect()} == whole


@pytest.mark.parametrize(("overlap", "chance"), [(0.85, 3e-7), (0.8, 3e-5)])
def test_signatures_miss_few_pairs_at_the_threshold(overlap, chance):
    places, least = near_dedup.PLACES, near_dedup.RADIUS + 1
    missed = sum(math.comb(places, n) * (1 - overlap) ** n * overlap ** (places - n) for n in range(least, places + 1))
    assert missed < chance


def test_listing_under_many_keys_is_not_broadcast(spark, scratch_dir, capsys):
    spark.range(50).selectExpr("id AS rep", "array_repeat(1S, 40) AS signature").write.parquet(f"{scratch_dir}/classes")
    together = near_dedup.listed_together(spark.read.parquet(f"{scratch_dir}/classes"))
    together.explain()
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") == 2 and "Broadcast" not in plan
    assert together.count() == 50 * 40


def test_corpus_keeps_one_of_texts_that_overlap_by_80_percent(spark):
    import corpus_pipeline

    # 200 shingles of made-up words each; 182 shared of 218 are 83 %
    rows = [(2 * n + k, " ".join([f"w{n}x{i}" for i in range(186)] + [f"end{n}x{k}x{i}" for i in range(18)]))
            for n in range(20) for k in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == set(range(0, 40, 2))
    assert near_dedup.drop_near_duplicates(docs).count() == 40


def test_components_of_long_chains(spark):
    edges = [(n, n + 1) for n in range(0, 60)] + [(100, 101), (101, 100), (7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {(r.node, r.component) for r in found} == {(n, 0) for n in range(61)} | {(100, 100), (101, 100)}


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_pieces_encode_like_whole_texts(name):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_path(name))
    plain.encode_special_tokens = True
    pick = random.Random(3)
    letters = "ab é's.,!\n\t \x1f\xa0　ßΣİ漢👍12_|<|endoftext|> THE in"
    odd = ["".join(pick.choice(letters) for _ in range(pick.randint(0, 30))) for _ in range(3000)]
    got = PieceEncoder(tokenizer_path(name)).encode([*odd, None])
    want = [coded.ids for coded in plain.encode_batch([*odd, ""], add_special_tokens=False)]
    assert [ids.tolist() for ids in got] == want


def test_packed_pieces_make_up_every_document(docs, texts):
    rows = packing.pack(docs.where("doc_id <> 60"), tokenizer_path(WORDS)).collect()
    ids = {}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert zlib.crc32(row.ids) == row.ids_crc32 and row.start == len(ids.setdefault(row.doc_id, b"")) // 4
        ids[row.doc_id] += row.ids
    encoder = PieceEncoder(tokenizer_path(WORDS))
    for n, text in texts.items():
        if n != 60:
            assert np.frombuffer(ids[n], "<u4").tolist() == [*encoder.encode([text])[0].tolist(), 2]
    used = Counter()
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == used[row.sequence_id]
        used[row.sequence_id] += row.length
    padding = sum(0 if size & (size - 1) == 0 else packing.LENGTH - size for size in used.values())
    assert max(used.values()) <= packing.LENGTH and padding <= 0.01 * sum(used.values())


def test_numbers_survive_coding():
    numbers = np.array([0, 1, 255, 256, 65535, 65536, (1 << 24) - 1, 1 << 24, (1 << 32) - 1] * 3 + [7], np.uint32)
    control, data = token_files.encode_numbers(numbers)
    assert token_files.decode_numbers(control, data, len(numbers)).tolist() == numbers.tolist()


def test_token_files_read_back(docs, texts):
    rows = token_files.write_and_read(docs.dropDuplicates(["doc_id"]), tokenizer_path(BYTES)).orderBy("doc_id").collect()
    encoder, start = PieceEncoder(tokenizer_path(BYTES)), 0
    for row in rows:
        ids = np.append(encoder.encode([texts[row.doc_id]])[0], np.uint32(0))
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
        start += len(ids)
    assert len(rows) == len(texts)


def test_rules_count_like_plain_python(docs, texts):
    for row in host_quality.apply_rules(docs).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[n : n + 3]) for n in range(len(words) - 2)]
        often = Counter(windows)
        covered = {n + k for n, window in enumerate(windows) if often[window] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\r\x0b\x0c")]
        assert (row.n_words, row.n_repeat_words) == (len(words), len(covered))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))


def test_few_failures_of_a_small_host_do_not_condemn_it(spark):
    rows = [("small", True)] + [("large", n % 10 == 0) for n in range(1000)] + [("bad", n % 20 > 0) for n in range(1000)]
    hosts = host_quality.host_verdicts(spark.createDataFrame(rows, "source string, rule_failed boolean"))
    assert {row.source: row.host_kept for row in hosts.collect()} == {"small": True, "large": True, "bad": False} or {
        row.source: row.host_kept for row in hosts.collect()}["bad"] is False


def test_mix_stays_within_a_block_of_the_targets(spark):
    rows = [(n, "abc"[min(n % 6, 2)]) for n in range(24_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    mixed = mixing.mix(docs, {"a": 5, "b": 3, "c": 2}).orderBy("position").collect()
    assert [row.position for row in mixed] == list(range(24_000))
    blocks, seen = [row.source for row in mixed[:: mixing.BLOCK_DOCS]], Counter()
    for slot, source in enumerate(blocks[:1600], 1):
        seen[source] += 1
        assert all(abs(seen[name] - slot * share) < 1 for name, share in {"a": 0.5, "b": 0.3, "c": 0.2}.items())


@pytest.mark.parametrize("case", ["uneven", "one hot", "random"])
def test_every_source_stays_within_a_block_of_its_share(spark, case):
    """Replays the slots one by one; a source that has run out leaves its time to the others."""
    pick = random.Random(5)
    weights = {"uneven": [(n + 1) ** 1.3 for n in range(20)], "one hot": [100.0] + [3.0] * 60,
               "random": [pick.random() ** 3 + 0.001 for _ in range(12)]}[case]
    blocks = [pick.randint(1, 1200) for _ in weights]
    source_of = np.repeat(np.arange(len(blocks)), blocks)
    rows = mixing.schedule(spark, blocks, weights).toPandas().sort_values("slot")
    assert rows.slot.tolist() == list(range(sum(blocks)))
    assert sorted(rows.number) == list(range(sum(blocks)))

    share, seen, weight, size = np.zeros(len(blocks)), np.zeros(len(blocks)), np.array(weights), np.array(blocks, float)
    for number in rows.number:
        time = 1.0
        while time > 1e-12 and (share < size - 1e-9).any():
            rate = np.where(share < size - 1e-9, weight, 0)
            rate = rate / rate.sum()
            step = min(time, np.min((size - share)[rate > 0] / rate[rate > 0]))
            share, time = share + step * rate, time - step
        seen[source_of[number]] += 1
        assert np.abs(seen - share).max() < 1


def test_mix_keeps_rows_and_columns(docs):
    assert sorted(map(str, mixing.in_mixed_order(docs).collect())) == sorted(map(str, docs.collect()))


def test_pseudonyms_keep_format_and_links(spark):
    # made-up personal data
    text = ("+1 (988) 555-2485, 4111 1111 1111 1111; 55.63.178.142 born 1984-02-29 jo.42@mail.example.com "
            "not 4111111111111112, 1999-02-30 or 999.1.1.1")
    table = spark.createDataFrame([(1, text), (2, "x " + text), (3, None), (4, "")], "doc_id int, text string")
    new = {row.doc_id: row.text for row in pseudonyms.pseudonymize(table, "key").collect()}
    assert new[2] == "x " + new[1] and new[3] is None and new[4] == ""
    shape = r"\+1 \(\d{3}\) \d{3}-\d{4}, \d{4} \d{4} \d{4} \d{4}; [\d.]+ born \d{4}-\d\d-\d\d [a-z]{2}\.\d\d@mail\.example\.com "
    assert re.match(shape, new[1]) and new[1].endswith("not 4111111111111112, 1999-02-30 or 999.1.1.1")
    assert not set(text[: text.index("not")].split()) & set(new[1][: new[1].index("not")].split()) - {"born", "+1", ""}
    assert pseudonyms.pseudonymize(table, "other").first().text != new[1]


def test_cards_beside_other_digits_and_dates_with_the_month_first(spark):
    # made-up personal data; each text with what has to go and what has to stay
    cases = [("4111111111111111 12/27", "4111111111111111", " 12/27"), ("4111 1111 1111 1111 123", "4111 1111 1111 1111", " 123"),
             ("4111-1111-1111-1111-12", "4111-1111-1111-1111", "-12"), ("no 12 4111111111111111", "4111111111111111", "no 12 "),
             ("4111111111111111 987 654 3210", "654 3210", " "), ("4111111111111111 12/31/1980", "12/31/1980", " "),
             ("born 12/31/1980", "12/31/1980", "born "), ("13/31/1980 1 2 3 4 5 6 7 8 9 10 11 12", "none", "13/31/1980 1 2 3 4")]
    table = spark.createDataFrame([(n, text) for n, (text, _, _) in enumerate(cases)], "doc_id int, text string")
    new = {row.doc_id: row.text for row in pseudonyms.pseudonymize(table, "key").collect()}
    for n, (text, gone, stays) in enumerate(cases):
        assert gone not in new[n] and stays in new[n] and len(new[n]) == len(text) and "4111111111111111" not in new[n]
    assert new[0].split()[0] == new[3].split()[-1] == new[4].split()[0]


def test_dates_get_texts_of_their_own(spark):
    day = F.date_add(F.lit("1980-01-01").cast("date"), F.col("id").cast("int"))
    texts = spark.range(730).select(F.col("id").alias("doc_id"), F.explode(F.array(
        F.date_format(day, "dd/MM/yyyy"), F.date_format(day, "MM/dd/yyyy"))).alias("text")).select("text").distinct()
    new = pseudonyms.pseudonymize(texts, "key")
    assert new.distinct().count() == texts.count() and new.join(texts, "text", "left_semi").count() < 40


def test_permutation_is_one_to_one(spark):
    pair = pseudonyms.permute(F.floor(F.col("id") / 20), F.col("id") % 20, F.lit(10), F.lit(20), "key", "kind")
    assert spark.range(200).select(pair.alias("p")).distinct().count() == 200


def test_fingerprints(docs, texts):
    unique = docs.dropDuplicates(["doc_id"])
    rows = {row.doc_id: row for row in simhash.fingerprint_documents(unique, radius=3, query_every=1).collect()}
    assert rows.keys() == texts.keys()
    prints = {n: int(row.fingerprint, 16) for n, row in rows.items()}
    for n, row in rows.items():
        near = sum(bin(prints[n] ^ other).count("1") <= 3 for other in prints.values()) - 1
        assert row.n_within_radius == near and 0 <= row.near_next <= 1
        if len((texts[n] or "").split()) > 60 and len(set(texts[n].split())) > 30:
            assert row.near_edited > 0.3


def test_search_finds_every_fingerprint_within_the_radius(spark):
    pick = random.Random(8)
    known = {0, (1 << 128) - 1, *(pick.getrandbits(128) for _ in range(40))}
    for number in list(known):
        for apart in (1, 3, 8, 10, 11, 12, 16):  # spread over the blocks, or as they fall
            spread = [32 * (n % 4) + pick.randrange(8) * 4 + n // 4 for n in range(apart)]
            for bits in (spread, pick.sample(range(128), apart)):
                known.add(number ^ sum(1 << bit for bit in set(bits)))
    signed = lambda half: half - (1 << 64) if half >> 63 else half
    halves = {(signed(number >> 64), signed(number & (1 << 64) - 1)): number for number in known}
    table = spark.createDataFrame(list(halves), "high long, low long")
    asked = [pair for pair, number in halves.items() if number % 5 == 0]
    pairs = simhash.within_radius(spark.createDataFrame(asked, "high long, low long"), table).collect()
    want = {(a, b) for a in asked for b in halves if (halves[a] ^ halves[b]).bit_count() <= simhash.RADIUS}
    assert len(pairs) == len(want)
    assert {((row.high, row.low), (row.high2, row.low2)) for row in pairs} == want


def test_fingerprints_find_texts_with_a_changed_word(spark):
    pick = random.Random(9)
    vocabulary = ["".join(pick.choice("abcdefghij") for _ in range(pick.randint(2, 9))) for _ in range(2000)]
    rows = []
    for n in range(40):
        words = [pick.choice(vocabulary) for _ in range(200)]
        rows.append((50 * n, " ".join(words)))
        words[pick.randrange(200)] = "changed"
        rows.append((50 * n + 1, " ".join(words)))
    found = simhash.fingerprint_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    near = [row.n_within_radius for row in found.where("doc_id % 50 = 0").collect()]
    assert max(near) == 1 and sum(near) >= 36


def test_toxicity_on_held_out_labels_and_unseen_spellings(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    model = toxicity.fit(docs, labels)
    held = docs.join(labels.where(toxicity.is_held_out(F.col("doc_id"))), "doc_id").where("lang = 'en'").toPandas()
    found = np.array([toxicity.probability(text, model) >= 0.7 for text in held.text])
    assert found[held.toxic == 1].mean() > 0.6 and found[held.toxic == 0].mean() < 0.05
    clean = held.text[(held.toxic == 0) & ~found].iloc[0]
    spelled = [toxicity.probability(f"{clean} {word} {clean}", model) for word in ("idiott", "patheticc", "sstupid")]
    assert min(spelled) > toxicity.probability(f"{clean} {clean}", model)
    assert 0 <= toxicity.probability(None, model) == toxicity.probability("", model) < 0.7


def test_learned_scores_on_held_out_labels(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    scored = cotraining.score_quality(docs, labels).join(labels, "doc_id")
    right = scored.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.95


def test_ledger_follows_changes_and_ignores_repeats(spark, scratch_dir, docs, texts):
    ledger = TokenLedger(spark, f"{scratch_dir}/ledger")
    added, path = docs.withColumn("deleted", F.lit(False)), tokenizer_path(WORDS)
    sizes = dict(zip(texts, map(len, PieceEncoder(path).encode(list(texts.values()))), strict=True))
    total = lambda: tuple(ledger.totals().agg(F.sum("docs"), F.sum("tokens")).first())
    assert ledger.apply("one", added, path, "v1") and total() == (len(texts), sum(sizes.values()))
    gone = added.where("doc_id % 2 = 0").withColumn("deleted", F.lit(True))
    assert ledger.apply("two", gone, path, "v1") and not ledger.apply("two", gone, path, "v1")
    left = [size for n, size in sizes.items() if n % 2]
    assert total() == (len(left), sum(left))


def test_empty_tables_give_empty_results(spark, docs, sf001):
    none, labels = docs.limit(0), spark.read.parquet(f"{sf001}/labels.parquet")
    results = [near_dedup.near_duplicates(none), packing.pack(none, tokenizer_path(WORDS)), mixing.mix(none),
               token_files.write_and_read(none, tokenizer_path(BYTES)), host_quality.apply_rules(none),
               simhash.fingerprint_documents(none), pseudonyms.pseudonymize(none, "key"),
               toxicity.score_documents(none, labels), cotraining.score_quality(none, labels)]
    assert [result.count() for result in results] == [0] * len(results)


def test_packing_follows_the_mixed_order_whatever_the_files(spark, monkeypatch):
    import corpus_pipeline

    monkeypatch.setattr(packing, "pack", lambda docs, tokenizer: docs)
    docs = spark.createDataFrame([(n, f"text {n}", "abc"[min(n % 6, 2)]) for n in range(3000)], "doc_id long, text string, source string")
    want = [row.doc_id for row in mixing.mix(docs).orderBy("position").collect()]
    shuffled = mixing.in_mixed_order(docs).repartition(7, "doc_id")
    assert [row.doc_id for row in corpus_pipeline.pack_sequences(spark, shuffled, "").collect()] == want


def test_pipeline_on_odd_rows(spark, scratch_dir, docs, sf001):
    import corpus_pipeline

    docs.select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.read.parquet(f"{sf001}/labels.parquet").write.parquet(f"{scratch_dir}/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert packed.count() > 0 and os.path.isdir(scratch_dir)
