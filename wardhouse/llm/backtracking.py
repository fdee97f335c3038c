"""Linear-time byte-pair encoding of a single word, without replaying its merges.

A token sequence is the encoding of its text if and only if every adjacent pair is *compatible*:
the pair's concatenated text encodes to those same two tokens. The encoder therefore scans left to
right, tries the longest token first, and backtracks when no compatible token follows. It never
backtracks from the same position twice. The algorithm is from van Antwerpen and Neubeck, "So many
tokens, so little time" (2024).
"""

import math
from collections.abc import Mapping, Sequence

import ahocorasick

NO_TOKEN = -1
MAX_REMEMBERED_PAIRS = 300_000

# All byte-level symbols are below this code point. Adding it marks a word's final symbol.
_WORD_END_SHIFT = 0x200


class BacktrackingEncoder:
    """Encodes words made up of the symbols of a byte-level vocabulary."""

    def __init__(
        self,
        ids: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        word_end: str | None = None,
    ):
        vocab_size = self._size = max(ids.values()) + 1
        self._word_end = word_end
        self._rank = [-1] * vocab_size
        self._left = [NO_TOKEN] * vocab_size
        self._right = [NO_TOKEN] * vocab_size
        self._merge_ranks: dict[int, int] = {}
        self._compatible: dict[int, bool] = {}
        for rank, (left, right) in enumerate(merges):
            token = ids[left + right]
            if self._rank[token] >= 0:
                raise ValueError(f"two merges give the token {left + right!r}")
            self._rank[token], self._left[token], self._right[token] = (
                rank,
                ids[left],
                ids[right],
            )
            self._merge_ranks[ids[left] * vocab_size + ids[right]] = rank

        token_texts = self._reachable(
            {token: self._spelled(name) for name, token in ids.items()}
        )
        # Matching in reverse finds the tokens that start at each position, longest first.
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_ANY)
        self._length = [0] * vocab_size
        self._shorter = [NO_TOKEN] * vocab_size
        token_by_text = {text: token for token, text in token_texts.items()}
        for text, token in token_by_text.items():
            self._matcher.add_word(text[::-1], token)
            self._length[token] = len(text)
            prefixes = (text[:end] for end in range(len(text) - 1, 0, -1))
            prefix_ids = (
                token_by_text[prefix] for prefix in prefixes if prefix in token_by_text
            )
            self._shorter[token] = next(prefix_ids, NO_TOKEN)
        self._matcher.make_automaton()

    def encode(self, word: str) -> list[int]:
        """Return the token ids that applying all merges in rank order would produce."""
        if word and self._word_end:
            word = _mark_word_end(word)
        length = self._length
        shorter = self._shorter
        cache = self._compatible
        vocab_size = self._size
        # Positions count down to 0, which is the last symbol.
        longest_match_at = dict(reversed([*self._matcher.iter(word[::-1])])).get
        position = len(word) - 1
        token = longest_match_at(position, NO_TOKEN)

        tokens: list[int] = []
        dead_ends: set[int] = set()
        while position >= 0:
            if token == NO_TOKEN:
                if not tokens:
                    raise ValueError(f"the vocabulary lacks a symbol of {word!r}")
                dead_ends.add(position)
                position += length[tokens[-1]]
                token = shorter[tokens.pop()]
                continue
            next_position = position - length[token]
            is_valid = next_position not in dead_ends
            if (
                is_valid
                and tokens
                and (is_valid := cache.get(tokens[-1] * vocab_size + token)) is None
            ):
                is_valid = self._learn_pair(tokens[-1], token)
            if is_valid:
                tokens.append(token)
                position = next_position
                token = longest_match_at(next_position, NO_TOKEN)
            else:
                token = shorter[token]
        return tokens

    def _learn_pair(self, left: int, right: int) -> bool:
        """Compute and cache a pair's compatibility; the full table is too large to precompute."""
        if len(self._compatible) >= MAX_REMEMBERED_PAIRS:
            self._compatible.clear()
        is_compatible = self._compatible[left * self._size + right] = self._stay_apart(
            left, right
        )
        return is_compatible

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return True if no merge ranked below ``rank_limit`` crosses the two tokens' boundary.

        Undoes the tokens' own merges in reverse order to check each pair that spanned the boundary.
        """
        rank = self._rank
        merge_ranks = self._merge_ranks
        vocab_size = self._size
        while merge_ranks.get(left * vocab_size + right, rank_limit) >= rank_limit:
            if rank[left] > rank[right]:
                rank_limit, left = rank[left], self._right[left]
            elif rank[right] >= 0:
                # Rank ties go to the leftmost merge, which here is the one across the boundary.
                rank_limit = rank[right] + 1
                right = self._left[right]
            else:
                return True
        return False

    def _reachable(self, token_texts: dict[int, str]) -> dict[int, str]:
        """Return the tokens whose own text encodes back to them; no input produces the others."""
        reachable = {
            token: text for token, text in token_texts.items() if len(text) == 1
        }
        for token in sorted(token_texts, key=self._rank.__getitem__):
            left = self._left[token]
            right = self._right[token]
            if {left, right} <= reachable.keys() and self._stay_apart(
                left, right, self._rank[token]
            ):
                reachable[token] = token_texts[token]
        return reachable

    def _spelled(self, name: str) -> str:
        if self._word_end and name.endswith(self._word_end) and name != self._word_end:
            return _mark_word_end(name.removesuffix(self._word_end))
        return name


def _mark_word_end(symbols: str) -> str:
    return symbols[:-1] + chr(ord(symbols[-1]) + _WORD_END_SHIFT)
