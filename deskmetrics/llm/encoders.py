"""Fast exact encoders for tokenizer files, one per Python worker."""

from __future__ import annotations

import functools
import heapq
import json
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np

from deskmetrics.llm.piece_cache import PieceCache, pair_cuts, word_cuts


def default_tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _plain_words(tokenizer) -> Callable[[str], str]:
    """Maps a piece that is one plain word to what the tokenizer's merge model
    gets for it, and any other piece to nothing.  The mapping is read off the
    tokenizer itself, for the letters of Latin scripts."""
    first = 0x250
    seen = {c: [w for w, _ in tokenizer.pre_tokenizer.pre_tokenize_str(
                tokenizer.normalizer.normalize_str(chr(c)) if tokenizer.normalizer else chr(c))]
            for c in range(0x41, first) if chr(c).isalpha()}
    letters = {c: w[0] for c, w in seen.items() if len(w) == 1}
    blank = "".join(w for w, _ in tokenizer.pre_tokenizer.pre_tokenize_str(" a"))[:-1]

    def as_word(piece: str) -> str:
        word = piece[1:] if piece[0] == " " else piece
        if not word.isalpha() or max(word) >= chr(first) or len(word) > 60:
            return ""
        mapped = "".join([letters.get(ord(c), "\0") for c in word]) if not word.isascii() or blank == "" else word
        return "" if "\0" in mapped else blank + mapped if len(word) < len(piece) else mapped
    return as_word


@functools.cache
def bpe_encoder(path: str) -> Callable[[list[str]], Iterator[np.ndarray]]:
    """Token ids as the tokenizers library gives them, without added tokens.

    For byte-level and word-end BPE files, whose words never span a change
    between letters, numbers, signs and spaces.  Texts that hold a special
    token's string go to the library whole.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        special = [t["content"] for t in json.load(f)["added_tokens"]]
    library = lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    as_word = _plain_words(tokenizer)

    def encode_pieces(pieces: list[str]) -> list[list[int]]:
        words = list(map(as_word, pieces))
        rest = iter(library([p for p, w in zip(pieces, words) if not w]))
        merge = tokenizer.model.tokenize
        return [[t.id for t in merge(w)] if w else next(rest) for w in words]

    cache = PieceCache(word_cuts, encode_pieces)

    def encode(texts: list[str]) -> Iterator[np.ndarray]:
        whole = {i for i, t in enumerate(texts) if any(s in t for s in special)}
        plain = cache([t for i, t in enumerate(texts) if i not in whole])
        for i, t in enumerate(texts):
            yield np.array(library([t])[0], np.uint32) if i in whole else next(plain)
    return encode


@functools.cache
def highest_id(path: str) -> int:
    """The largest token id of a tokenizers file."""
    with open(path, encoding="utf-8") as f:
        found = json.load(f)
    return max([*found["model"]["vocab"].values(), *[t["id"] for t in found["added_tokens"]]])


def merge_count(symbols: Iterable[str], ranks: dict[str, float]) -> list[str]:
    """Byte-pair merging with a heap over a linked list.

    Repeatedly joins the adjacent pair of lowest rank, leftmost first, until
    no pair is in ``ranks``; returns what is left.
    """
    parts: list = list(symbols)
    n = len(parts)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = []
    for i in range(n - 1):
        rank = ranks.get(parts[i] + parts[i + 1])
        if rank is not None:
            heap.append((rank, i, parts[i], parts[i + 1]))
    heapq.heapify(heap)
    while heap:
        _, i, left, right = heapq.heappop(heap)
        j = after[i]
        if parts[i] is not left or j >= n or parts[j] is not right:
            continue  # one side was merged meanwhile
        parts[i], parts[j] = left + right, None
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            if (rank := ranks.get(parts[i] + parts[k])) is not None:
                heapq.heappush(heap, (rank, i, parts[i], parts[k]))
        h = before[i]
        if h >= 0 and (rank := ranks.get(parts[h] + parts[i])) is not None:
            heapq.heappush(heap, (rank, h, parts[h], parts[i]))
    return [p for p in parts if p is not None]


@functools.cache
def piece_counter(path: str) -> Callable[[list[str]], Iterator[int]]:
    """Number of tokens per text under a sentencepiece BPE model with byte
    fallback: symbols less merges, where an unknown character counts its
    UTF-8 bytes."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    usable = [i for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    ranks = {model.id_to_piece(i): -model.get_score(i) for i in usable}

    def count(pieces: list[str]) -> list[int]:
        return [sum(1 if p in ranks else len(p.encode()) for p in merge_count(piece, ranks)) for piece in pieces]

    cache = PieceCache(pair_cuts(ranks), count, count=True)
    return lambda texts: cache(["▁" + t.replace(" ", "▁") if t else "" for t in texts])
