"""Exact, cached encoding with a tokenizer file, for use inside Spark tasks.

Both supported kinds of BPE tokenizer split a text before white space that follows
something else, whatever stands around that point. So a text is encoded as its
white-space-led words one by one, and a worker encodes each distinct word only once.
Many texts are encoded by column: their distinct words together, where the tokenizer
allows it, and then the ids are dealt back to the texts.
"""

from __future__ import annotations

import functools
import re
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

# White space as the tokenizers' patterns see it (the Unicode property White_Space).
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
# Both tokenizers also split where punctuation follows a letter (an apostrophe may begin
# an ending such as 's, and special tokens are written with <|>).
MARKS = re.escape("".join(c for c in string.punctuation if c not in "'<|>"))
PUNCTUATED = re.compile(rf"(.*[^\W\d_])([{MARKS}]+)", re.DOTALL)

# Letters whose lower case and composition are the same everywhere.
LATIN = "[A-Za-zÀ-ÖØ-öø-ÿ]"
LETTERS = re.compile(f"{LATIN}+")
# Characters that Python's ``split`` takes for white space and the tokenizers do not.
SEPARATORS = "\x1c\x1d\x1e\x1f"
# The space as byte-level vocabularies write it.
SPACE = "\u0120"

# A worker's cache is emptied when it holds this many words (about 35 MB).
CACHED_WORDS = 200_000
LONGEST_CACHED = 64
# Words of letters and the punctuation that may follow them (as Arrow writes patterns).
MARKED_LETTERS = f"^{LATIN}+[{MARKS}]*$"
# White space beyond ASCII.
WIDE_SPACE = "[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
# Texts are encoded together up to so many words (some 100 MB with their ids), and so many
# distinct runs in one call. So many bytes of runs, about half a million, are kept for later
# texts (with their ids some 20 MB).
WORDS_AT_ONCE = 4_000_000
RUNS_A_CALL = 100_000
KEPT_BYTES = 8 << 20
# Texts that are parted into words at a time.
TEXTS_AT_ONCE = 100


class WordEncoder(dict):
    """Token ids (little-endian unsigned 32-bit) of words, encoded on first use."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Where white space leaves no trace in the ids, it only parts the words. Such a
        # tokenizer also lower-cases and then looks at each run of letters by itself.
        self.drops_space = not self.tokenizer.encode(" \n\t", add_special_tokens=False).ids
        self.model = self.tokenizer.model
        self.characters = {b: c for c, b in byte_alphabet().items() if c != SPACE}
        # The same, as a table from bytes to UTF-16. Spaces stay, to part the runs.
        self.code_points = np.zeros(256, "<u2")
        self.code_points[list(byte_alphabet().values())] = [ord(c) for c in byte_alphabet()]
        self.code_points[ord(" ")] = ord(" ")
        # The model alone, for many runs of letters parted by spaces. Where the last token of
        # a run is always marked, the ids can be dealt back to the runs.
        self.letters = Tokenizer(self.model)
        self.letters.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.runs, self.run_ids = pa.array([], pa.string()), pa.array([], pa.list_(pa.uint32()))
        self.ends_run = np.zeros(self.tokenizer.get_vocab_size(), bool)
        vocabulary, suffix = self.tokenizer.get_vocab(), self.drops_space and self.model.end_of_word_suffix
        if suffix and all(c + suffix in vocabulary for c in byte_alphabet()):
            self.ends_run[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def __missing__(self, word: str) -> bytes:
        if self.drops_space and LETTERS.fullmatch(word):
            # The rest of the tokenizer takes four times as long as the model alone.
            encoded = b"".join(token.id.to_bytes(4, "little") for token in self.model.tokenize(self._known(word)))
        elif parts := PUNCTUATED.fullmatch(word):
            encoded = self[parts[1]] + self[parts[2]]
        else:
            encoded = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        if len(word) <= LONGEST_CACHED:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = encoded
        return encoded

    def _known(self, letters: str) -> str:
        """Runs of letters as the model's vocabulary writes them."""
        lower = letters.lower()
        return lower if lower.isascii() else lower.encode().decode("latin-1").translate(self.characters)

    def _words(self, text: str) -> list[str]:
        apart = self.drops_space and not any(c in text for c in SEPARATORS)
        return text.split() if apart else WORD.findall(text)

    def _encode_runs(self, runs: pa.StringArray) -> pa.ListArray:
        """The ids of runs of lower-case letters or of punctuation, encoded in one call."""
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(runs)], runs), " ")[0].as_buffer()
        known = self.code_points[np.frombuffer(joined, np.uint8)].tobytes().decode("utf-16-le")
        [encoding] = self.letters.encode_batch_fast([known], add_special_tokens=False)
        ids = np.array(encoding.ids, "<u4")
        ends = np.concatenate([[0], np.flatnonzero(self.ends_run[ids]) + 1])
        filled = np.cumsum(pc.binary_length(runs).to_numpy() > 0)
        return pa.ListArray.from_arrays(pa.array([0, *ends[filled]], pa.int32()), pa.array(ids, pa.uint32()))

    def _places_of(self, runs: pa.StringArray) -> pa.Int32Array:
        """Where in ``run_ids`` the ids of distinct runs are, encoding those not yet there."""
        places = pc.index_in(runs, self.runs)
        new = runs.filter(pc.is_null(places))
        if self.runs.nbytes + new.nbytes > KEPT_BYTES:
            self.runs, self.run_ids, new = self.runs[:0], self.run_ids[:0], runs
            places = pa.nulls(len(runs), pa.int32())
        first = len(self.runs)
        calls = range(0, len(new), RUNS_A_CALL)
        self.runs = pa.concat_arrays([self.runs, new])
        self.run_ids = pa.concat_arrays([self.run_ids, *(self._encode_runs(new.slice(i, RUNS_A_CALL)) for i in calls)])
        return pc.replace_with_mask(places, pc.is_null(places), pa.array(np.arange(first, len(self.runs), dtype="i4")))

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """The ids of each word. Letters are encoded apart from punctuation after them, so
        that each run of either is encoded once."""
        plain = pc.and_(pc.match_substring_regex(words, MARKED_LETTERS), bool(self.ends_run.any()))
        lower, others = pc.utf8_lower(words.filter(plain)), words.filter(pc.invert(plain))
        letters = pc.utf8_rtrim(lower, string.punctuation)
        marks = pc.replace_substring_regex(lower, f"^{LATIN}+", "")
        runs = pa.concat_arrays([letters, marks]).dictionary_encode()
        places = self._places_of(runs.dictionary).take(runs.indices).to_numpy()
        both = self.run_ids.take(pa.array(places.reshape(2, -1).T.ravel()))
        encoded = pa.concat_arrays([
            pa.ListArray.from_arrays(pa.array(both.offsets.to_numpy()[::2]), both.values),
            pa.array([np.frombuffer(self[word], "<u4") for word in others.to_pylist()], pa.list_(pa.uint32())),
        ])
        places = np.argsort(np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable"))
        return encoded.take(pa.array(places))

    def encode_all(self, texts: pa.StringArray | Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text, in order; none for a null or empty text."""
        texts = texts.cast(pa.string()) if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        if not self.drops_space:
            yield from map(self.encode, texts.to_pylist())
            return
        texts = pc.fill_null(texts, "")
        parted = (
            pc.ascii_split_whitespace(pc.replace_substring_regex(texts.slice(i, TEXTS_AT_ONCE), WIDE_SPACE, " "))
            for i in range(0, len(texts), TEXTS_AT_ONCE)
        )
        while some := list(_up_to(parted, WORDS_AT_ONCE)):
            words = pa.concat_arrays([part.flatten() for part in some]).dictionary_encode()
            ids = self._encode_words(words.dictionary).take(words.indices)
            counts = np.concatenate([pc.list_value_length(part).to_numpy() for part in some])
            ends = ids.offsets.to_numpy()[np.cumsum(counts)]
            yield from np.split(ids.values.to_numpy(), ends[:-1])

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of ``text``; none for a null or empty text."""
        return np.frombuffer(b"".join(map(self.__getitem__, self._words(text or ""))), "<u4")


def _up_to(parted: Iterator[pa.ListArray], most: int) -> Iterator[pa.ListArray]:
    """The next parted texts, until they have ``most`` words together."""
    size = 0
    while size < most and (part := next(parted, None)) is not None:
        size += len(part.flatten())
        yield part


@functools.cache
def word_encoder(path: str) -> WordEncoder:
    """This process's encoder for a tokenizer file."""
    return WordEncoder(path)


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable
    Latin-1 characters stand for themselves, the other bytes for 256 and on, in order."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    moved = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}


@functools.cache
def token_bytes(path: str) -> list[bytes]:
    """The bytes that each id of a byte-level tokenizer decodes to."""
    tokenizer, alphabet = Tokenizer.from_file(path), byte_alphabet()
    special = {i: t.content.encode() for i, t in tokenizer.get_added_tokens_decoder().items()}
    table = [b""] * tokenizer.get_vocab_size(with_added_tokens=True)
    for token, i in tokenizer.get_vocab(with_added_tokens=True).items():
        table[i] = special[i] if i in special else bytes(alphabet[c] for c in token)
    return table
