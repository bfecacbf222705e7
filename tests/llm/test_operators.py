"""Each operator against a brute-force version on small rows made up for the test."""

import base64
import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trendhouse.llm import (
    byte_bpe,
    exact_dedup,
    language_id,
    line_dedup,
    lm_scoring,
    packing,
    quality,
    simhash,
    token_counts,
    vector_search,
)
from trendhouse.llm.components import connected_components
from trendhouse.llm.jobs import vocabulary
from trendhouse.llm.ngram_trie import EliasFano

SHARED = "Read our terms of service here."
TEXTS = ["", None, " ", "one", "it's  WE'LL 12 a b　c \n", "<|endoftext|>x <|ENDOFTEXT|>",
         "日本語 \U0001f642 ###", "αΣ Éé", "a" * 3000, "same text", "same text",
         f"x\n  {SHARED}\ny", f"{SHARED.upper()} \n{SHARED}", f"{SHARED}\nz\n", "word " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a null id, a repeated row, and columns named like results."""
    rows = [(i, t, "en", "text", 1) for i, t in enumerate(TEXTS)]
    rows += [(None, "no id", None, None, None), rows[9]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, row string, n int")


def plain(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


def by_row(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_token_counts_and_packing_match_the_library(docs):
    definition = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_str(definition.decode())
    ids = {t: library.encode(t, add_special_tokens=False).ids for _, t in plain(docs)}
    found = token_counts.token_counts(docs, definition, 100)
    assert by_row(found) == sorted(((i, len(t.encode()), len(ids[t]), len(ids[t]) > 100)
                                    for i, t in plain(docs)), key=repr)
    pieces = defaultdict(list)
    for p in packing.pack_documents(docs.where("doc_id < 9"), definition, 1, 64).collect():
        assert p.length & (p.length - 1) == 0 and p.length <= 64 and p.offset == 0
        pieces[p.doc_id].append((p.start, p.ids, p.sequence_id))
    for i, t in enumerate(TEXTS[:9]):
        joined = b"".join(part for _, part, _ in sorted(pieces[i]))
        assert np.frombuffer(joined, "<u4").tolist() == [*ids[t or ""], 1]
    numbers = [n for rows in pieces.values() for *_, n in rows]
    assert len(set(numbers)) == len(numbers)


def test_byte_bpe_matches_the_library_and_decodes_to_the_text(docs):
    data = vocabulary("byte_bpe_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, data.splitlines())}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks,
                                special_tokens={})
    random.seed(3)
    texts = ["".join(random.choices("theaning ", k=k)) for k in (9, 90, 900)]
    texts.append("".join(random.choices("theaning", k=2000)))
    encoder = byte_bpe.ByteBpe(data)
    assert [e.tolist() for e in encoder.encode_texts(texts)] == library.encode_ordinary_batch(texts)
    both = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, data), data).collect()
    assert sorted(bytes(r.decoded) for r in both) == sorted(t.encode() for _, t in plain(docs))
    for r in both:
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(r.decoded.decode())


def test_shared_lines_stay_in_the_last_document_only(docs):
    found = {r.doc_id: r for r in line_dedup.drop_shared_lines(docs).collect()}
    assert (found[11].n_lines, found[11].n_dropped, found[11].text) == (3, 1, "x\ny")
    assert (found[12].n_lines, found[12].n_dropped, found[12].text) == (2, 2, "")
    assert (found[13].n_dropped, found[13].text) == (0, TEXTS[13])
    assert (found[1].n_lines, found[1].text) == (1, "")
    assert line_dedup.drop_shared_lines(docs).count() == docs.count()


def test_shared_lines_match_brute_force(spark):
    random.seed(6)
    pool = [f"line {i} that many documents have" for i in range(12)]
    pool += [f"\t{pool[0].upper()}\r", "short", "x" * 19, "é" * 20, "", "  "]
    texts = {i: "\n".join(random.choices(pool, k=random.randint(0, 6))) for i in range(25)}

    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r"))

    holders = defaultdict(set)
    for i, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(i)
    want = []
    for i, text in texts.items():
        lines = text.split("\n")
        stay = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3
                or max(holders[key(x)]) == i]
        want.append((i, len(lines), len(lines) - len(stay), "\n".join(stay)))
    rows = line_dedup.drop_shared_lines(spark.createDataFrame(list(texts.items()),
                                                              "doc_id long, text string"))
    assert sorted((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in rows.collect()) == want


def test_exact_copies(docs):
    for share in (2, 1000):  # with hardly any text, and with every text, among the frequent ones
        rows = exact_dedup.find_copies(docs, share).collect()
        sizes = Counter(t for _, t in plain(docs))
        ids = defaultdict(list)
        for i, t in plain(docs):
            ids[hashlib.sha256(t.encode()).hexdigest()].append((i, sizes[t]))
        assert len(rows) == docs.count()
        for r in rows:
            known = [i for i, _ in ids[r.text_sha256] if i is not None]
            assert r.keep_id == max(known, default=None)
            assert r.group_size == ids[r.text_sha256][0][1]
        assert Counter(r.text_sha256 for r in rows if r.kept) == Counter(ids.keys())
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(sizes)


def test_misra_gries_finds_every_frequent_key():
    summary = exact_dedup.misra_gries(Counter(a=50, b=30, c=2, d=1, e=1), 2)
    assert set(summary) == {"a", "b"} and summary["a"] >= 50 - 84 / 3


def brute_groups(prints, max_bits):
    group = {p: {p} for p in prints}
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= max_bits and group[a] is not group[b]:
                group[a] |= group[b]
                for x in group[b]:
                    group[x] = group[a]
    return {frozenset(map(min, [g])) | frozenset(g) for g in group.values()}


@pytest.mark.parametrize("dense", [2, 1024])
def test_similar_fingerprints_connect_like_all_pairs(spark, dense):
    random.seed(dense)
    prints = {0}
    for _ in range(12):
        at = random.getrandbits(64)
        for _ in range(6):
            prints.add(at)
            for _ in range(random.choice((1, 2, 3, 4))):
                at ^= 1 << random.randrange(64)
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = simhash.similar_fingerprints(spark.createDataFrame(signed, "fingerprint long"), 3, dense)
    found = defaultdict(set)
    for r in connected_components(links).collect():
        found[r.component] |= {r.node % (1 << 64), r.component % (1 << 64)}
    assert {frozenset(g) for g in found.values()} == {g for g in brute_groups(prints, 3)
                                                      if len(g) > 1}


def test_near_duplicates(docs):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    found = {r.doc_id: r for r in rows}
    assert found[0].fingerprint == found[1].fingerprint == "0" * 16
    assert found[2].component_id == 0 and found[10].component_id == 9
    assert int(found[3].fingerprint, 16) == xxhash.xxh64_intdigest(b"one", 42)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({r.component_id for r in rows})


def test_fingerprints_are_majorities_over_all_shingles(spark):
    random.seed(4)
    texts = [" ".join(random.choices(["Red", "fox", "é", "runs", "a,"], k=k)) for k in range(60)]
    texts += [f"{t}\x0bfox" for t in texts[40:]]

    def fingerprint(text):
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles if s]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    want = [fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(want):
        for j, b in enumerate(want[:i]):
            if (a ^ b).bit_count() <= 3 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    rows = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)),
                                                         "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in rows) == [
        (i, f"{f:016x}", g) for i, (f, g) in enumerate(zip(want, group))]


def test_unrelated_texts_stay_whatever_their_ids(spark):
    texts = ["a red fox runs over the hill", "seven ships sail north at dawn",
             "bread needs flour water and salt", "the old clock stopped at noon"]
    rows = [*zip((None, None, 7, 7), texts), (None, texts[0]), (8, texts[2])]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert by_row(kept) == sorted(zip((None, None, 7, 7), texts), key=repr)


def test_top_k_matches_brute_force(spark):
    random.seed(5)
    rows = [(i, [random.choice((-0.5, 0.0, 0.25, 1.0, 2.1)) for _ in range(6)]) for i in range(150)]
    odd = [(200, None), (201, []), (202, [None] * 6), (203, [float("nan")] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = vector_search.top_k(table, F.col("vec_id") % 10 == 0, 5).collect()
    ints = {i: np.floor(np.float32(v).astype(float) * 256).astype(int) for i, v in rows}
    want = [(q, rank, i, -s) for q in range(0, 150, 10) for rank, (s, i) in enumerate(
        sorted((-int(ints[q] @ ints[i]), i) for i in ints if i != q)[:5], 1)]
    assert sorted(map(tuple, found)) == want


def test_corpus_scores(docs):
    trains = F.col("doc_id") != 14
    rows = lm_scoring.score_documents(docs, trains).collect()
    words = [(i, [*t.encode().lower().split(), b""]) for i, t in plain(docs)]
    counts = Counter(w for i, ws in words if i not in (14, None) for w in ws)
    total = sum(counts.values())
    want = {i: (len(ws), sum(counts[w] > 0 for w in ws), sum(
        np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in ws))
        for i, ws in words}
    assert len(rows) == docs.count()
    for r in rows:
        assert (r.n_tokens, r.n_known, r.train_tokens) == (*want[r.doc_id][:2], total)
        assert r.base_score == pytest.approx(want[r.doc_id][2])
        assert r.held_out == (r.doc_id in (14, None)) and -1e6 < r.score <= 0


def interpolated_score(words, n, types, total):
    """Score of a text by plain counts ``n`` of word tuples and their continuations."""
    def cut(count):
        return (0, 0.75, 1, 1.25)[min(count, 3)]

    score = 0
    for i, word in enumerate(words):
        chance = (n[word,] + 0.1) / (total + 0.1 * (types + 1))
        contexts = [(words[i - 1] if i else b"",)]
        if i:
            contexts.append((words[i - 2] if i > 1 else b"", words[i - 1]))
        for context in contexts:
            after = [c for c in (n[g] for g in n.after[context])]
            if sum(after):
                seen = n[*context, word]
                chance = (seen - cut(seen) + sum(map(cut, after)) * chance) / sum(after)
        score += np.log10(chance)
    return score


class GramCounts(Counter):
    def __init__(self, texts):
        super().__init__()
        self.after = defaultdict(set)
        for words in texts:
            for i, word in enumerate(words):
                before = [b"", *words[:i]][-2:]
                grams = [(word,), (before[-1], word)] + ([(*before, word)] if i else [])
                self.update(grams)
                for gram in grams[1:]:
                    self.after[gram[:-1]].add(gram)


def test_corpus_scores_match_plain_counts_however_the_work_is_split(spark, docs):
    random.seed(8)
    texts = [" ".join(random.choices("a b c d e f g h".split(), range(1, 9), k=random.randint(0, 30)))
             for _ in range(120)]
    rows = spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)],
                                 "doc_id long, text string")
    table = rows.union(docs.select("doc_id", "text").where("doc_id is not null"))
    words = {i: [*t.encode().lower().split(), b""] for i, t in plain(table)}
    n = GramCounts([[*t.encode().lower().split(), b""] for i, t in plain(table) if i % 7])
    ones = [c for g, c in n.items() if len(g) == 1]
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for shards, parts in ((1, 1), (3, 5), (40, 2)):
            spark.conf.set("spark.sql.shuffle.partitions", shards)
            result = lm_scoring.score_documents(table.repartition(parts), F.col("doc_id") % 7 != 0)
            found.append({r.doc_id: r.score for r in result.collect()})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == pytest.approx(found[1]) and found[0] == pytest.approx(found[2])
    for i, score in found[0].items():  # each probability is kept to half of 0.03 decades
        want = interpolated_score(words[i], n, len(ones), sum(ones))
        assert score == pytest.approx(want, abs=0.03 * len(words[i]))


def test_elias_fano_gives_back_its_numbers():
    random.seed(1)
    for size, top in ((1, 0), (5, 3), (1000, 10), (1000, 10**6)):
        values = np.sort(np.array([random.randint(0, top) for _ in range(size)]))
        assert EliasFano(values)[np.arange(size)].tolist() == values.tolist()


def test_models_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    apart = language_id.held_out(F.col("doc_id"), 3, 1)
    model = language_id.train_language_filter(docs.where(~apart))
    found = language_id.identify_languages(docs.where(apart), model)
    right = found.agg(F.avg((F.col("lang_pred") == F.col("row.lang")).cast("int"))).first()[0]
    assert right > 0.97

    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = quality.judge_documents(docs, labels)
    share = dict(judged.join(labels, F.col("row.doc_id") == labels.doc_id).groupBy("quality")
                 .agg(F.avg(F.col("accepted").cast("int"))).collect())
    assert share[1] > 0.97 and share[0] < 0.4


def test_documents_of_a_language_without_labels_are_dropped(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("own", F.col("lang"))
    docs = docs.withColumn("lang", F.expr("nullif(lang, 'en')"))
    before = dict(docs.groupBy("own").count().collect())
    after = dict(language_id.drop_unknown_languages(docs).groupBy("own").count().collect())
    assert after.pop("en", 0) < 0.05 * before.pop("en")
    assert sum(after.values()) > 0.98 * sum(before.values())


def test_accepted_perplexities_are_quantiles_of_all_trusted_documents(spark):
    # Made-up scores: 30,000 trusted documents, and as many others that must not count.
    scores = spark.range(60_000).select(
        F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.lit(2).alias("step"),
        F.when(F.col("id") < 30_000, F.col("id") + 1.0).otherwise(1e6).alias("perplexity"))
    labels = spark.range(60_000).select(F.col("id").alias("doc_id"),
                                        (F.col("id") < 30_000).cast("int").alias("quality"))
    found = {r.of_lang: r for r in quality.accepted_ranges(scores, labels).collect()}
    assert set(found) == {"en", None}
    for r in found.values():
        assert r.low == pytest.approx(30, abs=1) and r.high == pytest.approx(29_970, abs=1)


def test_little_junk_has_an_accepted_perplexity(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = quality.judge_documents(docs, labels, ["doc_id"])
    share = dict(judged.join(labels, F.col("row.doc_id") == labels.doc_id).groupBy("quality")
                 .agg(F.avg(F.col("accepted").cast("int"))).collect())
    assert share[1] > 0.99 and share[0] < 0.12


def test_models_without_anything_to_learn(spark, docs):
    empty = docs.limit(0)
    model = language_id.train_language_filter(empty)
    assert {r.lang_pred for r in language_id.identify_languages(docs, model).collect()} == {"und"}
    labels = spark.createDataFrame([], "doc_id long, quality int")
    judged = quality.judge_documents(docs, labels).collect()
    assert all(r.accepted == bool(r.row.text) for r in judged)


def test_empty_tables(spark, docs):
    empty = docs.limit(0)
    definition, ranks = vocabulary("word_bpe_49k.json"), vocabulary("byte_bpe_50k.tiktoken")
    for result in (token_counts.token_counts(empty, definition),
                   packing.pack_documents(empty, definition), exact_dedup.find_copies(empty),
                   byte_bpe.encode_documents(empty, ranks), line_dedup.drop_shared_lines(empty),
                   simhash.near_duplicates(empty), lm_scoring.score_documents(empty, F.lit(True))):
        assert result.count() == 0
