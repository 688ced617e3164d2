"""Exact token counts of whole texts, with huge texts encoded in overlapping chunks.

A tokenizer's memory and time per call grow with the text, so a huge text is cut
into chunks that overlap. Both neighbours encode the overlap; where both have a
token that begins right after the same white space, what follows depends on
nothing before it, so one chunk's tokens up to there and the next one's from
there on are the tokens of the whole text. If an overlap has no such place, it is
widened until one is found or the text ends.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txnlens.llm.textmap import map_texts
from txnlens.sources.tables import read_table

#: Unicode white space, as tokenizer files mean it with \\s.
WHITE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = re.compile(f"[^{WHITE}]+")


def stable_starts(text: str, offsets: list[tuple[int, int]], base: int) -> dict[int, int]:
    """Places in ``text`` where a token begins right after white space, and that token's number.

    ``base`` is where the encoded chunk begins. The tokenizer must split at white
    space and drop it, so no token and no merge reaches across it.
    """
    found: dict[int, int] = {}
    for number, (start, _) in enumerate(offsets):
        at = base + start
        if at and text[at - 1] in WHITE and at not in found:
            found[at] = number
    return found


def spliced_count(tokenizer: Tokenizer, text: str, chunk: int, overlap: int) -> int:
    """Tokens of ``text``, encoded ``chunk`` characters at a time."""
    encode = lambda a, b: tokenizer.encode(text[a:b], add_special_tokens=False).offsets
    total, begin, end = 0, 0, min(chunk, len(text))
    offsets = encode(begin, end)
    while end < len(text):
        width = overlap
        while True:
            following = max(begin + 1, end - width)
            next_end = min(len(text), following + max(chunk, 2 * width))
            after = encode(following, next_end)
            ours, theirs = stable_starts(text, offsets, begin), stable_starts(text, after, following)
            # The last piece of this chunk may be cut short, so splice before its end.
            common = [at for at in ours.keys() & theirs.keys() if at < end]
            if common:
                break
            if following == begin + 1:  # no white space at all so far: encode a longer chunk instead
                end = min(len(text), begin + 2 * (end - begin))
                offsets, width = encode(begin, end), overlap
                if end == len(text):
                    return total + len(offsets)
                continue
            width *= 2
        at = min(common)
        total += ours[at]
        begin, end, offsets = at, next_end, after[theirs[at] :]
        offsets = [(a + following - at, b + following - at) for a, b in offsets]
    return total + len(offsets)


def piece_counter(tokenizer: Tokenizer, remembered: int) -> Callable[[str], int]:
    """Tokens of a text as the sum over its pieces between white space, with the counts of recent pieces kept."""
    known: dict[str, int] = {}

    def count(text: str) -> int:
        total, new = 0, []
        for piece in PIECE.findall(text):
            n = known.get(piece)
            if n is None:
                new.append(piece)
            else:
                total += n
        if new:
            if len(known) + len(new) > remembered:
                known.clear()
            counts = [len(e) for e in tokenizer.encode_batch_fast(new, add_special_tokens=False)]
            known.update(zip(new, counts))
            total += sum(counts)
        return total

    return count


#: One counter per tokenizer file and worker process, so pieces stay known from task to task.
COUNTERS: dict[tuple[str, int], tuple[Tokenizer, Callable[[str], int]]] = {}


def counter(tokenizer_file: str, remembered: int) -> tuple[Tokenizer, Callable[[str], int]]:
    if (tokenizer_file, remembered) not in COUNTERS:
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        COUNTERS[tokenizer_file, remembered] = tokenizer, piece_counter(tokenizer, remembered)
    return COUNTERS[tokenizer_file, remembered]


def count_tokens(docs: DataFrame, tokenizer_file: str, chunk: int = 32_768, overlap: int = 256, remembered: int = 1_000_000) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text, as the tokenizer in ``tokenizer_file`` counts it.

    No begin, end or padding tokens are added and nothing is cut off. The tokenizer must
    split at white space and drop it, and its file must be readable at that path on
    every executor. Texts of over ``chunk`` characters are encoded in chunks that share at
    least ``overlap`` characters; shorter ones reuse the counts of up to ``remembered``
    pieces seen before. Null and empty texts have 0 tokens; repeated rows each get their own count.
    """

    def start() -> Callable[[str | None], tuple]:
        tokenizer, count_pieces = counter(tokenizer_file, remembered)

        def count(text: str | None) -> tuple:
            text = text or ""
            huge = len(text) > chunk
            return len(text.encode()), spliced_count(tokenizer, text, chunk, overlap) if huge else count_pieces(text)

        return count

    return map_texts(docs, start, {"n_bytes": "long", "n_tokens": "long"})


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, limit: int = 2048) -> DataFrame:
    """How many tokens does each document have, and does it exceed a context of ``limit`` tokens?

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; by default it is the folder that TOKENIZER_DIR names.
    """
    docs = read_table(spark, data_dir, "documents")
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(docs, file).withColumn("over_limit", F.col("n_tokens") > limit)
