"""Byte-pair encoding as a streaming transducer, and decoding as an incremental state machine.

Merges are applied in order of rank, so what follows a piece of a word can reach back into it only through a chain of
merges of rising rank, each by one token (Berglund and van der Merwe, 2023). The longest such chain in the merge list is
a sufficient lookahead: a token that ends that far before the last byte read can't change any more. The encoder emits
such tokens and keeps only the bytes after them, so its state has a constant size however long a word is.

Tokenizers are read from the JSON files of the ``tokenizers`` library, and give the same ids and texts as it does.
"""

import codecs
import json
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillhouse.llm.batches import list_array, map_column, share

# The word pattern of the byte-level pre-tokenizer, and the one of vocabularies that mark word ends instead of spaces.
_WORDS_WITH_SPACES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_WORDS_WITHOUT_SPACES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_NO_MERGE = 1 << 29
_CHUNK_CHARACTERS = 4096
_BATCH_BYTES = 1 << 16
_WORD_CACHE_SIZE = 1 << 19


def _bytes_to_unicode() -> list[str]:
    """How a vocabulary writes each byte: visible Latin-1 as itself, the others as the characters from U+0100 on."""
    hidden = [byte for byte in range(256) if not chr(byte).isprintable() or byte == 32]
    return [
        chr(256 + hidden.index(byte)) if byte in hidden else chr(byte)
        for byte in range(256)
    ]


def _character_class(characters: Iterable[str]) -> str:
    """Characters in rising order as the ranges of a regular expression's class."""
    runs = (
        list(run)
        for _, run in groupby(
            enumerate(characters), lambda each: ord(each[1]) - each[0]
        )
    )
    return "".join(f"{re.escape(run[0][1])}-{re.escape(run[-1][1])}" for run in runs)


def sufficient_lookahead(merges: Iterable[Sequence[str]]) -> int:
    """How many bytes back from the end of a word's beginning the rest of the word can change its tokens.

    ``reach[token]`` is the farthest from that end that a token can start and still depend on what follows. A merge
    passes the doubt from its right part to its left part, and to the token that it makes.
    """
    reach: dict[str, int] = {}
    for left, right in merges:
        reach[left] = reach[left + right] = max(
            reach.get(left, 0), reach.get(right, 0) + len(left)
        )
    return max(reach.values(), default=0)


class Transducer(dict):
    """Turns the bytes of a word into ids. As a mapping, it remembers the packed ids of a bounded number of words."""

    def __init__(
        self, vocabulary: dict[str, int], merges: Sequence[Sequence[str]], word_end: str
    ):
        self.inner = [vocabulary[spelling] for spelling in _bytes_to_unicode()]
        self.final = [
            vocabulary[spelling + word_end] for spelling in _bytes_to_unicode()
        ]
        self.ranks = {
            (vocabulary[left], vocabulary[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self.products = [vocabulary[left + right] for left, right in merges]
        self.lengths = {number: len(token) for token, number in vocabulary.items()}
        self.lookahead = sufficient_lookahead(merges)
        self.window = 2 * self.lookahead + max(self.lengths.values())
        made_at = {product: rank for rank, product in enumerate(self.products)}
        if any(
            made_at.get(part, -1) >= rank
            for pair, rank in self.ranks.items()
            for part in pair
        ):
            raise ValueError(
                "a merge uses a token that a later merge makes, so no lookahead is known to suffice"
            )

    def _merged(self, tokens: list[int]) -> list[int]:
        """Apply the best-ranked merge, leftmost first, until none applies."""
        rank_of = self.ranks.get
        ranks = [*map(rank_of, pairwise(tokens), repeat(_NO_MERGE)), _NO_MERGE]
        while (best := min(ranks)) != _NO_MERGE:
            at = ranks.index(best)
            del tokens[at], ranks[at]
            tokens[at] = made = self.products[best]
            if at:
                ranks[at - 1] = rank_of((tokens[at - 1], made), _NO_MERGE)
            if at + 1 < len(tokens):
                ranks[at] = rank_of((made, tokens[at + 1]), _NO_MERGE)
        return tokens

    def stream(self, word: bytes) -> Iterator[int]:
        """Yield each token of a word once it is stable, never looking at more than a window of bytes."""
        start = 0
        while len(word) - start > self.window:
            stable_until = start + self.window - self.lookahead
            for token in self._merged(
                [self.inner[byte] for byte in word[start : start + self.window]]
            ):
                if start + self.lengths[token] > stable_until:
                    break
                start += self.lengths[token]
                yield token
        yield from self._merged(
            [*map(self.inner.__getitem__, word[start:-1]), self.final[word[-1]]]
        )

    def __missing__(self, word: str) -> bytes:
        packed = array("i", self.stream(word.encode())).tobytes()
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        if len(word) <= 32:
            self[word] = packed
        return packed


class _WordSplitter:
    """Normalizes a text and cuts it into words, piece by piece.

    Libraries follow different editions of Unicode. They agree on the characters that have kept their class since
    Unicode 3.2; a piece with any other goes through the slower normalizer and pre-tokenizer of the file's own library.
    """

    def __init__(self, settings: dict):
        *splits, byte_level = settings["pre_tokenizer"].get(
            "pretokenizers", [settings["pre_tokenizer"]]
        )
        patterns = [split.get("pattern", {}).get("Regex") for split in splits]
        patterns += [_WORDS_WITH_SPACES] * byte_level.get("use_regex", False)
        steps = settings["normalizer"] and settings["normalizer"].get(
            "normalizers", [settings["normalizer"]]
        )
        known = (steps, patterns) in (
            (None, [_WORDS_WITH_SPACES]),
            (_LOWERCASE_NORMALIZERS, [_WORDS_WITHOUT_SPACES]),
        )
        if (
            not known
            or byte_level["type"] != "ByteLevel"
            or byte_level["add_prefix_space"]
        ):
            raise ValueError(
                "only plain byte-level BPE and lower-cased BPE with word ends are supported"
            )
        library = Tokenizer.from_str(json.dumps(settings))
        self.normalizer = library.normalizer
        self.pre_tokenizer = library.pre_tokenizer
        old_class = unicodedata.ucd_3_2_0.category
        unchanged = {
            c
            for c in map(chr, range(0x10000))
            if old_class(c) == unicodedata.category(c) != "Cn"
        }
        settled = sorted(c for c in unchanged if unchanged.issuperset(c.lower()))
        letter, number, blank = (
            _character_class(c for c in settled if old_class(c)[0] == major)
            for major in "LNZ"
        )
        blank += r"\t-\r\x85"
        other = f"[^{blank}{letter}{number}]+"
        contraction = "'(?:[stmd]|re|ve|ll)"
        self.word = re.compile(
            f"[{letter}]+|{contraction}|[{number}]|{other}"
            if steps
            else f" ?[{letter}]+|{contraction}| ?[{number}]+| ?{other}|[{blank}]+(?![^{blank}])|[{blank}]+"
        )
        self.safe_cut = re.compile(f"(?<![{blank}])[ \n]")
        self.unsettled = re.compile(f"[^{_character_class(settled)}]")

    def _words(self, piece: str) -> list[str]:
        if not piece.isascii() and self.unsettled.search(piece):
            piece = self.normalizer.normalize_str(piece) if self.normalizer else piece
            return [
                piece[start:end]
                for _, (start, end) in self.pre_tokenizer.pre_tokenize_str(piece)
            ]
        if self.normalizer:
            # Letters are lowered one by one, so a sigma at the end of a word takes no special form.
            piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
        return self.word.findall(piece)

    def pieces(self, text: str) -> Iterator[list[str]]:
        """The words of a few thousand characters at a time. No word spans the place where white space begins."""
        start = 0
        while cut := self.safe_cut.search(text, start + _CHUNK_CHARACTERS):
            yield self._words(text[start : cut.start()])
            start = cut.start()
        yield self._words(text[start:])


def decode_stream(runs: Iterable[bytes]) -> Iterator[str]:
    """Yield the text that each run of bytes completes. The state is the up to three bytes of an open character."""
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    yield from map(machine.decode, runs)
    yield machine.decode(b"", final=True)


class BytePairTokenizer:
    """A tokenizer file, prepared for use inside tasks. Its size is that of the vocabulary, whatever the corpus."""

    def __init__(self, path: str | Path):
        settings = json.loads(Path(path).read_text(encoding="utf-8"))
        model = settings["model"]
        added = settings["added_tokens"]
        decoder = settings["decoder"]
        unusual = [
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        unusual += [
            token[option]
            for token in added
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ]
        if (
            model["type"] != "BPE"
            or any(unusual)
            or decoder
            and decoder["type"] != "ByteLevel"
        ):
            raise ValueError(
                f"{path} has a model, a decoder or added tokens of a kind that isn't supported"
            )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.splitter = _WordSplitter(settings)
        self.transducer = Transducer(
            model["vocab"], merges, model["end_of_word_suffix"] or ""
        )
        self.special_ids = {token["content"]: token["id"] for token in added}
        self.special = re.compile(
            "|".join(map(re.escape, sorted(self.special_ids, key=len, reverse=True)))
            or "(?!)"
        )
        # Without a decoder, tokens are written as the vocabulary spells them, with a space between.
        self.gap = b"" if decoder else b" "
        byte_of = {spelling: byte for byte, spelling in enumerate(_bytes_to_unicode())}
        bytes_of = {
            number: (
                bytes(map(byte_of.get, token))
                if decoder and set(token) <= byte_of.keys()
                else token.encode()
            )
            for token, number in (model["vocab"] | self.special_ids).items()
        }
        self.token_bytes = pa.array(
            [*map(bytes_of.get, range(max(bytes_of) + 1)), None], pa.large_binary()
        )
        self.is_token = self.token_bytes.is_valid().to_numpy(zero_copy_only=False)

    def _ordinary(self, text: str) -> Iterator[bytes]:
        return (
            b"".join(map(self.transducer.__getitem__, words))
            for words in self.splitter.pieces(text)
        )

    def encode_stream(self, text: str) -> Iterator[bytes]:
        """Yield a text's ids in packed runs of 32-bit integers. The text of a special token gives that token."""
        start = 0
        for special in self.special.finditer(text):
            yield from self._ordinary(text[start : special.start()])
            yield array("i", [self.special_ids[special[0]]]).tobytes()
            start = special.end()
        yield from self._ordinary(text[start:])

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        packed = [
            b"".join(self.encode_stream(text or "")) for text in texts.to_pylist()
        ]
        return list_array(
            [len(ids) // 4 for ids in packed], np.frombuffer(b"".join(packed), np.int32)
        )

    def decode_all(self, lists: pa.ListArray) -> list[str]:
        ids = lists.flatten().fill_null(-1).to_numpy()
        known = self.is_token[ids.clip(-1, len(self.is_token) - 1)]
        counts = np.bincount(
            lists.value_parent_indices().to_numpy()[known], minlength=len(lists)
        )
        tokens = list_array(counts, self.token_bytes.take(ids[known]))
        return [
            "".join(
                decode_stream(
                    data[at : at + _BATCH_BYTES]
                    for at in range(0, len(data), _BATCH_BYTES)
                )
            )
            for data in pc.binary_join(
                tokens, pa.scalar(self.gap, pa.large_binary())
            ).to_pylist()
        ]


def encode(
    docs: DataFrame, tokenizer: BytePairTokenizer, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and the token ``ids`` of ``text`` for every row, without any shuffle.

    A null or empty text has no ids. Texts and words of any length are encoded whole; nothing is added, padded or cut.
    Repeated rows stay repeated, nulls in kept columns pass through, and a kept column with a result's name is replaced.
    No rows give no rows.
    """
    shared = share(docs.sparkSession, tokenizer)
    return map_column(
        docs,
        F.col("text"),
        lambda texts: [shared.value.encode_all(texts)],
        "ids array<int>",
        keep,
    )


def decode(
    rows: DataFrame, tokenizer: BytePairTokenizer, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and the text ``decoded`` from ``ids``, treating rows as :func:`encode` does.

    A null list gives the empty text, null and unknown ids are skipped, and bytes that aren't UTF-8 give U+FFFD.
    """
    shared = share(rows.sparkSession, tokenizer)
    return map_column(
        rows,
        F.col("ids"),
        lambda ids: [shared.value.decode_all(ids)],
        "decoded string",
        keep,
    )


def encode_and_decode(
    docs: DataFrame, tokenizer: BytePairTokenizer, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Both ``ids`` and ``decoded``, the text as a model will see it, in one pass. Rows fare as in :func:`encode`."""
    shared = share(docs.sparkSession, tokenizer)

    def both_ways(texts: pa.Array) -> list:
        ids = shared.value.encode_all(texts)
        return [ids, shared.value.decode_all(ids)]

    return map_column(
        docs, F.col("text"), both_ways, "ids array<int>, decoded string", keep
    )
