"""Token counts of documents under a word-level BPE vocabulary.

Texts are cut at white space and every distinct piece is encoded once per
worker.  The new pre-tokens of a batch lie side by side in one ragged numpy
array; each round joins, in all of them at the same time, the pair of lowest
rank, until no rule applies.  The symbols that survive are the tokens.
"""

from __future__ import annotations

import heapq
import json
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trendhouse.llm.bpe import DOCS_AT_ONCE, NO_MERGE, PairTable, PieceIds, gather

#: Stands between pieces while they are normalised together.
_GAP = "\ue000"
_GAP_BYTES = _GAP.encode()
#: Added tokens of the vocabulary start with it.  Pieces that hold it are left to the
#: vocabulary's library.
_ADDED = b"<|"
#: A round of merging costs a word's length, so longer words are merged one by one with a heap.
_LONGEST_TOGETHER = 512


class WordBpe:
    """Encodes white-space-free pieces as the vocabulary's own library does.

    ``definition`` is the content of a ``tokenizers`` JSON file whose model
    is a BPE with an end-of-word suffix over byte-level symbols.
    """

    def __init__(self, definition: bytes) -> None:
        parts = json.loads(definition)
        vocab, merges = parts["model"]["vocab"], parts["model"]["merges"]
        suffix = parts["model"]["end_of_word_suffix"]
        split = parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._library = Tokenizer.from_str(definition.decode())
        self._normalizer = self._library.normalizer
        self._words = regex.compile(split + "|\n").findall
        letters = _byte_letters()
        self._inner = np.array([vocab[c] for c in letters], np.int32)
        self._last = np.array([vocab[c + suffix] for c in letters], np.int32)
        pairs = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges])
        self._joined = pairs[:, 2].astype(np.int32)
        self._rules = {(a, b): (i, ab) for i, (a, b, ab) in enumerate(pairs.tolist())}
        ranks = np.arange(len(pairs), dtype=np.int32)
        self._pairs = PairTable(pairs[:, 0], pairs[:, 1], ranks)
        made = dict(zip(pairs[::-1, 2].tolist(), ranks[::-1].tolist()))
        # If parts are always made by earlier rules, a merge never opens a lower rank,
        # and all places of a sequence's best pair can be joined in one round.
        self._all_places = all(made.get(a, -1) < i and made.get(b, -1) < i
                               for i, (a, b, _) in enumerate(pairs.tolist()))
        self._cache = PieceIds(self.encode_pieces)

    def encode_texts(self, texts: list[bytes]) -> list[np.ndarray]:
        """The token ids of each UTF-8 text, without begin or end tokens."""
        # Beyond ASCII, case is folded only after accents have joined their letters.
        return self._cache.encode((t.lower() if t.isascii() and _ADDED not in t else t).split()
                                  for t in texts)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in one array, and the number of ids of each."""
        plain, accented, rare = [], [], []
        for i, piece in enumerate(pieces):
            (rare if _ADDED in piece or _GAP_BYTES in piece
             else plain if piece.isascii() else accented).append(i)
        text = b"\n".join([pieces[i] for i in plain]).lower().decode() + "\n" * bool(plain)
        if accented:
            joined = _GAP_BYTES.join([pieces[i] for i in accented]).decode("utf-8", "replace")
            text += self._normalizer.normalize_str(joined).replace(_GAP, "\n") + "\n"
        words: dict[str, int] = defaultdict(count().__next__)
        words["\n"]
        found = self._words(text)
        flat = np.fromiter(map(words.__getitem__, found), np.int64, len(found))
        ids, lengths = self._merge_words([w.encode() for w in words])
        lengths[0] = 0  # the line end only marks where a piece ends
        starts = np.cumsum(np.r_[1, lengths[1:]]) - np.r_[1, lengths[1:]]
        totals = np.cumsum(lengths[flat])[flat == 0]
        sizes = np.diff(totals, prepend=0)
        by_library = [self._library.encode(pieces[i].decode("utf-8", "replace"),
                                           add_special_tokens=False).ids for i in rare]
        flat_ids = np.concatenate([gather(ids, starts[flat], lengths[flat]),
                                   np.array([t for row in by_library for t in row], np.int32)])
        sizes = np.concatenate([sizes, np.fromiter(map(len, by_library), np.int64, len(rare))])
        back = np.argsort(np.array(plain + accented + rare, np.int64))
        return gather(flat_ids, (np.cumsum(sizes) - sizes)[back], sizes[back]), sizes[back]

    def _merge_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and the number of ids of each."""
        long = [i for i, word in enumerate(words) if len(word) > _LONGEST_TOGETHER]
        if not long:
            return self._merge(words)
        alone = set(long)
        ids, lengths = self._merge([b"" if i in alone else w for i, w in enumerate(words)])
        parts = np.split(ids, np.cumsum(lengths)[:-1])
        for i in long:
            parts[i] = self._merge_long(words[i])
        return np.concatenate(parts), np.fromiter(map(len, parts), np.int64, len(parts))

    def _merge_long(self, word: bytes) -> np.ndarray:
        """Byte-pair merging of one long word, always the leftmost pair of lowest rank."""
        raw = np.frombuffer(word, np.uint8)
        symbols = [*self._inner[raw[:-1]].tolist(), int(self._last[raw[-1]])]
        size = len(symbols)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        heap: list[tuple[int, int]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] < size:
                rule = self._rules.get((symbols[at], symbols[after[at]]))
                if rule:
                    heapq.heappush(heap, (rule[0], at))

        for at in range(size - 1):
            offer(at)
        while heap:
            rank, at = heapq.heappop(heap)
            gone = after[at]
            rule = self._rules.get((symbols[at], symbols[gone])) if gone < size else None
            if symbols[at] < 0 or not rule or rule[0] != rank:
                continue  # one of the two has been joined to another symbol since
            symbols[at], symbols[gone], after[at] = rule[1], -1, after[gone]
            if after[at] < size:
                before[after[at]] = at
            offer(before[at])
            offer(at)
        return np.array([s for s in symbols if s >= 0], np.int32)

    def _merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Byte-pair merging of all words at once."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        if not len(words):
            return np.empty(0, np.int32), sizes
        raw = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(sizes)
        symbols = self._inner[raw]
        symbols[ends - 1] = self._last[raw[ends - 1]]
        owner = np.repeat(np.arange(len(words)), sizes)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            ranks = np.full(len(symbols), NO_MERGE)
            ranks[:-1] = self._pairs.ranks(symbols[:-1], symbols[1:])
            ranks[first[1:] - 1] = NO_MERGE
            best = np.minimum.reduceat(ranks, first)
            best = np.repeat(best, np.diff(np.r_[first, len(symbols)]))
            at = np.flatnonzero((ranks == best) & (best != NO_MERGE))
            over = best == NO_MERGE
            done.append((owner[over], symbols[over]))
            at = at[self._apart(at, owner[at])]
            symbols[at] = self._joined[ranks[at]]
            keep = ~over
            keep[at + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        owner = np.concatenate([o for o, _ in done])
        order = np.argsort(owner, kind="stable")
        return (np.concatenate([s for _, s in done])[order],
                np.bincount(owner, minlength=len(words)).astype(np.int64))

    def _apart(self, at: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Which places to join now: from the left, none that overlaps the one before."""
        if not len(at):
            return np.empty(0, bool)
        if not self._all_places:
            return np.r_[True, owner[1:] != owner[:-1]]
        run = np.r_[True, (np.diff(at) != 1) | (owner[1:] != owner[:-1])]
        start = np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
        return (np.arange(len(at)) - start) % 2 == 0


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies:
    visible Latin-1 characters stand for themselves, the rest follow from U+0100."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = (chr(0x100 + i) for i in count())
    return [chr(b) if b in visible else next(hidden) for b in range(256)]


@lru_cache(maxsize=2)
def word_bpe(definition: bytes) -> WordBpe:
    """The encoder of a vocabulary, built once in each worker."""
    return WordBpe(definition)


def token_counts(docs: DataFrame, definition: bytes, max_tokens: int = 2048) -> DataFrame:
    """Bytes and tokens of every document.

    ``definition``: content of the vocabulary's JSON file.  Returns doc_id,
    n_bytes, n_tokens and over_limit (more than ``max_tokens`` tokens) for
    every row, repeated ones too; a null text counts as empty, a null doc_id
    stays null, other columns of ``docs`` are ignored.
    """
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = word_bpe(definition)
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                part = batch.slice(at, DOCS_AT_ONCE)
                texts = part.column(1).to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(t) for t in texts], pa.int64()),
                     pa.array([len(ids) for ids in bpe.encode_texts(texts)], pa.int64())],
                    ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long"),
                       F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return (rows.mapInArrow(count_batches, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > max_tokens))
