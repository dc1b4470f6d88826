"""Byte-pair merges compiled to a deterministic transducer that counts tokens.

Reading a word symbol by symbol, the transducer knows for every prefix how many tokens its
encoding has.  The last token of a prefix is the one token that ends there and may follow the
encoding of what stands before it, so a state only has to remember the prefix ends that a later
token can still reach back to.  Each transition carries the change of the token count.  States
are compiled when a word first needs them and are then shared by all words.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

from tokenizers import Tokenizer

#: Added to the code of a word's last symbol, which the vocabulary marks by a suffix.
LAST = 0x10000
#: A state: the symbols that a later token may still reach back over; for each place in them
#: where such a token could begin, its distance, the token before it and the count there.
START = ("", ((0, "", 0),))


class TokenTransducer:
    """Token counts of words under the merges of a vocabulary with word-end symbols."""

    def __init__(self, vocabulary, merges, suffix: str, most_states: int = 300_000):
        def symbols(token: str) -> str:
            if suffix and token.endswith(suffix) and token != suffix:
                token = token.removesuffix(suffix)
                return token[:-1] + chr(ord(token[-1]) + LAST)
            return token

        self.tokens = {symbols(t) for t in vocabulary}
        self.ranks = {(symbols(a), symbols(b)): i for i, (a, b) in enumerate(merges)}
        self.made = {a + b: (i, a, b) for (a, b), i in reversed(self.ranks.items())}
        self.prefixes = {t[:n] for t in self.tokens for n in range(1, len(t))}
        self.last_step = LAST if suffix else 0
        self.most_states = most_states
        self._reset()

    def _reset(self) -> None:
        self.states, self.numbers, self.arcs = [START], {START: 0}, [{}]

    def _may_follow(self, left: str, right: str) -> bool:
        """Whether the merges leave ``left`` and ``right`` as two tokens side by side.

        Walks back through the merges that made both, latest first.  The two tokens stand only
        if at no time the parts that then touched would have merged earlier with each other.
        """
        ranks, made = self.ranks, self.made
        if (left, right) in ranks:
            return False
        never = len(ranks)
        while True:
            (rank_l, _, inner_l), (rank_r, inner_r, _) = made.get(left, (-1, "", "")), made.get(right, (-1, "", ""))
            if rank_l < 0 and rank_r < 0:
                return True
            if rank_l > rank_r:
                left = inner_l
                if ranks.get((left, right), never) < rank_l:
                    return False
            else:  # of equal merges the left one comes first
                right = inner_r
                if ranks.get((left, right), never) <= rank_r:
                    return False

    def _compile(self, state: int, symbol: str) -> tuple[int, int]:
        """The transition of a state by a symbol: next state and change of the token count."""
        reach, ends = self.states[state]
        reach += symbol
        for back, before, n in ends:
            token = reach[-back - 1:]
            if token in self.tokens and (not before or self._may_follow(before, token)):
                break
        count, target = n + 1, START
        if ord(symbol) < LAST:
            kept = [(back + 1, t, n - count) for back, t, n in ends if reach[-back - 1:] in self.prefixes]
            target = (reach[-kept[0][0]:] if kept else "", (*kept, (0, token, 0)))
        if target not in self.numbers:
            self.numbers[target] = len(self.states)
            self.states.append(target)
            self.arcs.append({})
        arc = self.arcs[state][symbol] = (self.numbers[target], count)
        return arc

    def count(self, word: str) -> int:
        """Tokens of one non-empty word, given as the vocabulary's byte symbols."""
        if len(self.states) > self.most_states:
            self._reset()
        state = total = 0
        arcs = self.arcs
        for symbol in word[:-1] + chr(ord(word[-1]) + self.last_step):
            state, emitted = arcs[state].get(symbol) or self._compile(state, symbol)
            total += emitted
        return total


class TokenCounter:
    """Token counts of texts: the tokenizer's own word split, then the transducer for each word.

    Counts of recent words are kept, up to ``most_words``.
    """

    def __init__(self, path: str, most_words: int = 400_000):
        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        model = described["model"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        special = {x["content"] for x in described["added_tokens"]}
        self.special = re.compile("|".join(map(re.escape, special or {"(?!)"})).encode())
        self.transducer = TokenTransducer(set(model["vocab"]) - special, merges, model["end_of_word_suffix"] or "")
        self.most_words, self.runs, self.words = most_words, {}, {}

    def _count_run(self, run: bytes) -> int:
        """Tokens of a run without white space: its words by the tokenizer's split, each counted once."""
        if self.special.search(run):
            parts = self.special.split(run)
            return len(parts) - 1 + sum(self._count_run(p) for p in parts if p)
        word = run.rstrip(b".,")
        if word.isalpha():  # ASCII letters: one word, and perhaps a second one of full stops and commas
            pieces = [word.lower().decode()] + [run[len(word):].decode()] * (len(word) < len(run))
        else:
            text = self.library.normalizer.normalize_str(run.decode())
            pieces = [piece for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(text)]
        total, words = 0, self.words
        for piece in pieces:
            if (n := words.get(piece)) is None:
                n = words[piece] = self.transducer.count(piece)
            total += n
        return total

    def count(self, text: bytes) -> int:
        """Tokens of a text.  No token spans ASCII white space, so each run between is counted alone."""
        runs, known = text.split(), self.runs
        for kept in (known, self.words):
            if len(kept) > self.most_words:
                kept.clear()
        for run in set(runs).difference(known):
            known[run] = self._count_run(run)
        return sum(map(known.__getitem__, runs))


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """The compiled counter of a tokenizer file, one per Python process."""
    return TokenCounter(path)
