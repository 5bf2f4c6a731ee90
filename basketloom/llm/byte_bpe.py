"""Count byte-level BPE tokens for a whole text or for each of its prefixes.

A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent
pair (Berglund and van der Merwe, 2023). Of the tokens ending at a given position, exactly one can
therefore follow the preceding prefix's last token, and the count is that prefix's count plus one.
"""

import functools
import itertools
import json
import math
import operator
import os
import re
from array import array
from collections.abc import Callable
from pathlib import Path

import ahocorasick
import regex
import tiktoken
from tokenizers import pre_tokenizers

# Byte-level pre-tokenization pattern. Each matched piece is encoded independently.
PIECE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_CACHED_PIECES = 500_000
MAX_CACHED_PIECE_LENGTH = 40
# A longer run of one character class could overflow the bounded stack of tiktoken's regex engine.
MAX_NATIVE_SPLIT_LENGTH = 200_000


class ByteBpe:
    """A byte-level BPE tokenizer, loaded by default from ``$TOKENIZER_DIR/byte_bpe_50k.json``.

    The file is read on the driver, and the tokenizer is serialized with the task closure.
    """

    def __init__(self, path: str | None = None) -> None:
        self.path = path or os.path.join(
            os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
        )
        config = json.loads(Path(self.path).read_text("utf-8"))
        self.specials = [token["content"] for token in config["added_tokens"]]
        if not _is_plain_byte_bpe(config):
            raise ValueError(f"{self.path} is not a plain byte-level BPE tokenizer")
        self.vocabulary = Vocabulary(config["model"]["merges"])
        self._special = re.compile(
            f"({'|'.join(map(re.escape, self.specials)) or '(?!)'})"
        )
        self._piece = regex.compile(PIECE_PATTERN)
        self._stand_ins = dict.fromkeys(_unsupported_code_points(), "#")
        # Fast path: most texts contain only low code points, for which ``re`` is twice as fast.
        low_chars = "".join(map(chr, range(min([0x800, *self._stand_ins]))))
        self._later = re.compile(f"[^{re.escape(low_chars)}]")
        self._early_piece = re.compile(_expand_piece_pattern(low_chars))

    def split_specials(self, text: str) -> list[str]:
        """Split into alternating ordinary text and special tokens, with text at both ends."""
        return self._special.split(text)

    def pieces(self, text: str) -> list[str]:
        """Pre-tokenize ordinary text into pieces."""
        if not self._later.search(text):
            return self._early_piece.findall(text)
        masked_text = text.translate(self._stand_ins)
        if masked_text == text:
            return self._piece.findall(text)
        return [
            text[match.start() : match.end()]
            for match in self._piece.finditer(masked_text)
        ]

    def counter(self) -> Callable[[str], int]:
        """Return a function that counts a text's tokens without computing prefix counts."""
        token_strings = self.vocabulary.spellings
        ranks = {
            token.encode("latin-1"): token_id
            for token_id, token in enumerate(token_strings)
        }

        def build_encoder(pattern: str) -> Callable[[str], list[int]]:
            return tiktoken.Encoding(
                "byte_bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            ).encode_ordinary

        encode_text = build_encoder(self._early_piece.pattern)
        encode_piece = build_encoder("(?s).+")
        count_cache = _PieceCache(lambda piece: len(encode_piece(piece)))

        def count_ordinary(text: str) -> int:
            if len(text) <= MAX_NATIVE_SPLIT_LENGTH and not self._later.search(text):
                return len(encode_text(text))
            return sum(map(count_cache.__getitem__, self.pieces(text)))

        def count_tokens(text: str) -> int:
            parts = self.split_specials(text)
            return sum(map(count_ordinary, parts[::2])) + len(parts) // 2

        return count_tokens


class Vocabulary:
    """The reachable tokens: the 256 single bytes, followed by merged tokens in rank order.

    Every token is the encoding of its own bytes. Merging the adjacent pair that forms the
    lowest-ranked token, as tiktoken does, is therefore equivalent to applying the earliest merge.
    """

    def __init__(self, merges: list) -> None:
        self.spellings = [chr(byte) for byte in range(256)]
        self._halves, self._merged = [None] * 256, {}
        token_ids = _byte_alphabet()
        for merge in merges:
            symbols = merge.split(" ") if isinstance(merge, str) else merge
            left, right = pair = tuple(map(token_ids.get, symbols))
            # Skip unreachable merges, whose two tokens can never be adjacent.
            if None not in pair and self.stay_apart(left, right):
                token_ids["".join(symbols)] = self._merged[pair] = len(self.spellings)
                self._halves.append(pair)
                self.spellings.append(self.spellings[left] + self.spellings[right])

    def stay_apart(self, left: int, right: int) -> bool:
        """Return True if no merge crosses the boundary between two tokens during encoding.

        Undoes merges in reverse rank order, checking the pair at the boundary after each step.
        """
        rank_limit = math.inf
        while self._merged.get((left, right), math.inf) >= rank_limit:
            if max(left, right) < 256:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                # Merges of equal rank are applied left to right.
                rank_limit = right + 1
                right = self._halves[right][0]
        return False


class PrefixCounter:
    """Counts tokens for every prefix using dynamic programming. Built once per task."""

    def __init__(self, tokenizer: ByteBpe) -> None:
        self._tokenizer = tokenizer
        self._gap = regex.compile(r"\s\s+")
        self._tokens = ahocorasick.Automaton()
        for token_id, token in enumerate(tokenizer.vocabulary.spellings):
            self._tokens.add_word(token, (token_id, len(token)))
        self._tokens.make_automaton()
        self._may_follow = functools.lru_cache(1 << 17)(tokenizer.vocabulary.stay_apart)
        self._known = _PieceCache(self._piece_steps)

    def steps(self, text: str) -> bytes:
        """Return the change in prefix token count at each character, as signed bytes."""
        parts = self._tokenizer.split_specials(text)
        deltas = array("b")
        for ordinary, special in zip(parts[::2], parts[1::2]):
            # A special token counts as ordinary text until its last character.
            deltas.frombytes(self._ordinary_steps(ordinary + special[:-1]))
            deltas.append(1 - sum(deltas[len(deltas) - len(special) + 1 :]))
        deltas.frombytes(self._ordinary_steps(parts[-1]))
        return deltas.tobytes()

    def _ordinary_steps(self, text: str) -> bytearray:
        deltas = bytearray().join(
            map(self._known.__getitem__, self._tokenizer.pieces(text))
        )
        # A whitespace run's last character moves to the next piece only once non-whitespace follows.
        for match in self._gap.finditer(text):
            if (end := match.end()) < len(text):
                unsplit_delta = self._known[match[0]][-1]
                deltas[end - 1], deltas[end] = (
                    unsplit_delta,
                    (deltas[end] + deltas[end - 1] - unsplit_delta) % 256,
                )
        return deltas

    def _piece_steps(self, piece: str) -> bytes:
        byte_chars = _to_byte_chars(piece)
        is_valid_pair = self._may_follow
        last_tokens, counts, prefix_len = [None], [0], 0
        for position, (token_id, token_len) in self._tokens.iter(byte_chars):
            if position == prefix_len:
                start = prefix_len + 1 - token_len
                if not start or is_valid_pair(last_tokens[start], token_id):
                    last_tokens.append(token_id)
                    counts.append(counts[start] + 1)
                    prefix_len += 1
        if len(byte_chars) > len(piece):
            counts = [
                n
                for n, byte in zip(counts, byte_chars + " ")
                if not "\x80" <= byte < "\xc0"
            ]
        if piece in ("'re", "'ve", "'ll"):
            # Without the last letter, these contractions are pre-tokenized as two pieces.
            counts[2] = 2
        return array("b", map(operator.sub, counts[1:], counts)).tobytes()


class _PieceCache(dict):
    """A bounded cache keyed by piece. Subclasses dict so that hits avoid a Python-level call."""

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, piece: str):
        result = self._compute(piece)
        if len(self) >= MAX_CACHED_PIECES:
            self.clear()
        if len(piece) <= MAX_CACHED_PIECE_LENGTH:
            self[piece] = result
        return result


def _to_byte_chars(piece: str) -> str:
    """Convert ``piece`` to a string with one character per UTF-8 byte."""
    return piece.encode().decode("latin-1")


def _expand_piece_pattern(alphabet: str) -> str:
    """Expand the character classes in ``PIECE_PATTERN`` into explicit sets over ``alphabet``."""
    pattern = PIECE_PATTERN
    for char_class in (r"[^\s\p{L}\p{N}]", r"\p{L}", r"\p{N}", r"\s", r"\S"):
        escaped_chars = "".join(
            f"\\u{ord(char):04x}" for char in regex.findall(char_class, alphabet)
        )
        pattern = pattern.replace(char_class, f"[{escaped_chars}]")
    return pattern


def _byte_alphabet() -> dict[str, int]:
    """Map tokenizer file characters to byte values. Printable bytes represent themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(n): b for n, b in enumerate(non_printable, 256)
    }


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    added_tokens = config["added_tokens"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(map(model.get, unsupported_options))
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
        and not any(
            a["content"] in b["content"]
            for a, b in itertools.permutations(added_tokens, 2)
        )
    )


def _unsupported_code_points() -> list[int]:
    """Return the letter and digit code points too new for the Unicode tables in ``tokenizers``."""
    pre_tokenize = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    all_chars = "".join(map(chr, range(0x110000)))
    unsupported = []
    for probe_char, pattern in (("a", r"\p{L}+"), ("1", r"\p{N}+")):
        class_chars = "".join(regex.findall(pattern, all_chars))
        for _, (start, end) in pre_tokenize(class_chars):
            if len(pre_tokenize(probe_char + class_chars[start])) > 1:
                unsupported += map(ord, class_chars[start:end])
    return unsupported
