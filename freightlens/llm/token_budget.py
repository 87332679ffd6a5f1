"""Exact token counts of text prefixes, and what fits a token budget.

No piece of the model reaches over the start of a word (a space after another
character), so the tokens of a text are those of its words.  The running sum
over words holds the exact count at each word's end.  Inside a word a dynamic
programme finds the count of every prefix: the last token of a prefix is the
one piece that the model leaves apart from the last token of what stands before
it.  Budget and truncation questions are answered from these counts, without
encoding any prefix again.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightlens.llm.byte_bpe import vocabulary_file
from freightlens.llm.texts import map_texts, text_table
from freightlens.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
# Distinct words whose counts a task remembers before it starts afresh.
CACHE_SIZE = 800_000

_WORD = re.compile(r" *[^ ]+| +")
# Appended to a serialised model, this sets its normaliser's add_dummy_prefix to false.
_NO_FIRST_SPACE = b"\x1a\x02\x18\x00"


class PrefixCounts(dict):
    """Token counts of words (with the spaces before them), found when first asked for."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        self.model = SentencePieceProcessor(model_proto=model + _NO_FIRST_SPACE)
        self.longest = max(map(len, map(self.model.id_to_piece, range(self.model.get_piece_size()))))

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHE_SIZE:
            self.clear()
        count = self[word] = len(self.model.encode(word))
        return count

    def words(self, text: str) -> list[str]:
        """The text as words; the model puts a space before the first and reads U+2581 as a space."""
        return _WORD.findall(" " + text.replace("▁", " ")) if text else []

    def inside(self, word: str) -> list[int]:
        """Token counts of all prefixes of a word, from the empty one to the whole."""
        encode, counts, last = self.model.encode, [0], [""]
        alone: dict[str, list[int]] = {}
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - self.longest), end):
                piece, before = word[start:end], last[start]
                ids = alone[piece] if piece in alone else alone.setdefault(piece, encode(piece))
                whole = len(ids) == 1 or end - start == 1  # a character without a piece is spelled in bytes
                if whole and (not start or encode(before + piece) == alone[before] + ids):
                    counts.append(counts[start] + len(ids))
                    last.append(piece)
                    break
        return counts

    def fitting(self, text: str, limit: int) -> tuple[int, int]:
        """Tokens of the text, and the code points of its longest prefix with at most ``limit`` tokens."""
        import numpy as np

        words = self.words(text)
        ends = np.cumsum(np.fromiter(map(self.__getitem__, words), "int64", len(words)))
        total = int(ends[-1]) if words else 0
        if total <= limit:
            return total, len(text)
        full = int(np.searchsorted(ends, limit, side="right"))
        left = limit - (int(ends[full - 1]) if full else 0)
        within = max(i for i, n in enumerate(self.inside(words[full])) if n <= left)
        return total, max(0, sum(map(len, words[:full])) + within - 1)  # without the added space


def token_budget(
    docs: DataFrame, model_file: str, limit: int = TOKEN_LIMIT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``fitting_chars``: the longest prefix within ``limit`` tokens.

    Every input row gives one row.  A NULL text counts as an empty one: no
    bytes, no tokens.  Repeated rows are counted like any other; other columns
    are ignored.  ``model_file`` is read once, where the job starts.
    """
    with open(model_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary: about a megabyte

    def start() -> Callable[[str | None], tuple]:
        counts = PrefixCounts(shared.value)

        def one(text: str | None) -> tuple:
            text = text or ""
            return len(text.encode()), *counts.fitting(text, limit)

        return one

    fields = [T.StructField(n, T.LongType()) for n in ("n_bytes", "n_tokens", "fitting_chars")]
    return map_texts(text_table(docs, id_col, text_col), fields, start)


def token_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, whether it is over the limit, and how much of it would fit."""
    counted = token_budget(read_table(spark, data_dir, "documents"), vocabulary_file(MODEL_FILE))
    over = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counted.select("doc_id", "n_bytes", "n_tokens", over, "fitting_chars")
