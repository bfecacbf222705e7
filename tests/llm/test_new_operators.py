"""Passages, filter audit and conversation repair against brute force, on made-up rows."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from trendhouse.llm import conversations, filter_audit, passages, token_counts
from trendhouse.llm.jobs import vocabulary


@pytest.mark.parametrize("shard_cells", [64, 1 << 20])
def test_repeated_passages_match_brute_force(spark, shard_cells):
    random.seed(7)
    shared = [" ".join(random.choices("abcdefgh", k=9)) for _ in range(4)]
    rows = [(i, " ".join(random.choice([*shared, *"xyzuvw"]) for _ in range(random.randint(0, 12))))
            for i in range(60)]
    rows += [(100, None), (101, ""), (102, " \n\t"), (None, shared[0]), (None, shared[0]),
             (103, shared[1].replace(" ", "\n")), rows[5], (104, "é ß " * 500),
             (7, shared[2] + " " + shared[3])]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, n_words int")
    width, last = 5, 2**63
    split = [(last if i is None else i, (t or "").encode().split()) for i, t in rows]
    first: dict = defaultdict(lambda: last)
    for i, words in split:
        for at in range(len(words) - width + 1):
            key = tuple(words[at:at + width])
            first[key] = min(first[key], i)
    want = Counter()
    for (i, _), (rank, words) in zip(rows, split):
        gone = {j for at in range(len(words) - width + 1)
                if first[tuple(words[at:at + width])] < rank for j in range(at, at + width)}
        want[i, len(words), len(gone),
             b" ".join(w for j, w in enumerate(words) if j not in gone).decode()] += 1
    found = passages.drop_repeated_passages(docs, width, shard_cells)
    assert Counter(map(tuple, found.collect())) == want
    assert passages.drop_repeated_passages(docs.limit(0)).count() == 0


def brute_audit(docs, labels):
    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, bad in labels if bad == 1}
    last = 2**63
    first: dict = defaultdict(lambda: last)
    for i, text, _ in docs:
        first[text or ""] = min(first[text or ""], last if i is None else i)
    facts = defaultdict(list)
    for i, text, lang in docs:
        text = text or ""
        words = text.encode().split()
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text),
                 "D": any(c in "#$%&*|" for c in text),
                 "E": first[text] < (last if i is None else i)}
        facts[lang or ""].append(({f for f in fails if fails[f]}, i in good, i in toxic))
    for part, rows in facts.items():
        shapley, out = Counter(), []
        for order in itertools.permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[0]]
                left = [r for r in left if f not in r[0]]
                shapley[f] += len(gone)
                out.append((part, "".join(order), step, len(left), len(gone),
                            sum(f in r[0] for r in rows) - len(gone),
                            sum(r[0] == {f} for r in rows), sum(r[1] for r in gone),
                            sum(r[2] for r in gone)))
        yield from ((*row, shapley[row[1][row[2] - 1]]) for row in out)


def test_filter_audit_matches_brute_force(spark):
    random.seed(2)
    texts = [" ".join(random.choices(["a", "b|", "Word", *map(str, range(k))], k=n))
             for n in (0, 5, 199, 200, 201, 400) for k in (2, 99, 300)] + [None, "", " "]
    docs = [(i, random.choice(texts), random.choice(["en", "de", None, ""])) for i in range(150)]
    docs += [docs[3], (None, texts[4], "en"), (None, texts[4], "xx"), (3, texts[9], "en")]
    labels = [(i, random.choice([0, 1, None]), random.choice([0, 1])) for i in range(0, 150, 2)]
    found = filter_audit.audit_filters(
        spark.createDataFrame([(*d, "x") for d in docs],
                              "doc_id long, text string, lang string, part string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert sorted(map(tuple, found.collect())) == sorted(brute_audit(docs, labels))


def cheapest_by_search(kinds):
    """Every sequence of edits, by states; the cheapest, then the first in the alphabet."""
    after = {"": "u", "s": "u", "u": "a", "a": "u"}
    best = {("", 0): (0, "")}  # state, turns used
    for _ in range(3 * len(kinds) + 4):
        new = dict(best)
        for (state, used), (cost, edits) in best.items():
            steps = [(after[state], used, 2, "I")]
            if used < len(kinds):
                role, truncated, goes = kinds[used]
                steps.append((state, used + 1, 3, "D"))
                if not goes:
                    steps.append((after[state], used + 1, 2 + truncated, "R"))
                    if role == after[state] or role == "s" and state == "":
                        steps.append((role, used + 1, truncated, "K"))
            for end, n, price, letter in steps:
                option = (cost + price, edits + letter)
                if option < new.get((end, n), (10**9, "")):
                    new[end, n] = option
        if new == best:
            break
        best = new
    return min(best[key] for key in best if key[1] == len(kinds) and key[0] in ("", "a"))


def test_edits_are_the_cheapest():
    random.seed(4)
    talks = [[(random.choice("suauauax"), random.random() < .2, random.random() < .2)
              for _ in range(random.randint(0, 9))] for _ in range(400)]
    kinds = [[0 if goes else 1 + 2 * "suax".index(role) + truncated for role, truncated, goes in talk]
             for talk in talks]
    assert conversations.cheapest_edits(kinds) == [cheapest_by_search(talk) for talk in talks]


def test_rules_give_back_their_sequences():
    random.seed(6)
    sequences = [random.choices(range(3), k=random.randint(0, 20)) for _ in range(50)] + [[1] * 99]
    short, rules = conversations.compress(sequences, 3)

    def expand(symbol):
        return [symbol] if symbol < 3 else [x for part in rules[symbol - 3] for x in expand(part)]

    assert [[x for symbol in s for x in expand(symbol)] for s in short] == sequences
    assert len(short[-1]) < 20


def test_conversation_repair(spark):
    # Made-up chat turns, with faults of every kind.
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."), (1, 1, "assistant", "Hello."),
            (1, 4, "user", "And now"), (2, 0, "assistant", "Yes."), (3, 0, "system", "Be kind."),
            (3, None, "user", None), (4, None, None, "So?"), (None, 1, "tool", "42!"),
            (5, 7, "user", "One."), (5, 8, "user", "Two."), (5, 9, "user", "Three.")]
    turns = spark.createDataFrame([(*r, 0) for r in rows],
                                  "conv_id long, turn long, role string, text string, gaps int")
    found = {r.conv_id: r for r in conversations.repair_conversations(turns).collect()}
    assert found[1][1:8] == (2, 0, 1, 1, 1, 6, "KKDD")
    assert [tuple(t) for t in found[1].repaired] == [("user", "Hi."), ("assistant", "Hello.")]
    assert found[5][1:8] == (0, 0, 0, 0, 2, 4, "KIKR")
    assert [tuple(t) for t in found[5].repaired] == [
        ("user", "One."), ("assistant", ""), ("user", "Two."), ("assistant", "Three.")]
    assert found[2][1:8] == (0, 0, 0, 0, 0, 2, "IK")
    assert found[3][1:8] == (0, 1, 0, 0, 1, 6, "DD") and found[3].repaired == []
    assert found[4][1:8] == (0, 0, 0, 0, 0, 3, "D") and found[None].audit == "D"
    assert conversations.repair_conversations(turns.limit(0)).count() == 0


def test_tokens_of_accents_and_long_words_match_the_library():
    definition = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_str(definition.decode())
    random.seed(8)
    accents = "IiAa\u0307\u0327\u0301 \u0130\u00c9"
    texts = ["I\u0307\u0327", *("".join(random.choices(accents, k=12)) for _ in range(300)),
             *("".join(random.choices("theaning", k=k)) for k in (511, 513, 5000)),
             "a" * 2000, "word " + "hello" * 300 + " end"]
    found = token_counts.word_bpe(definition).encode_texts([t.encode() for t in texts])
    assert [ids.tolist() for ids in found] == [
        library.encode(t, add_special_tokens=False).ids for t in texts]
    million = b"".join(random.choices([b"th", b"e", b"an"], k=600_000))
    assert len(token_counts.word_bpe(definition).encode_texts([million])[0]) > 100_000
