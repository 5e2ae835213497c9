"""Token counts without tokenizing common words.

Which vocabulary strings encode alone as exactly one token is proved once,
before the scan. A pre-token that equals one of them counts as one; only the
rest is merged by the tokenizer, each distinct piece once per worker.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm.tokenizing import PieceMemo, read_definition, worker_memo


def whole_tokens(definition: str) -> list[str]:
    """The words of the vocabulary that encode alone as one token."""
    model = json.loads(definition)["model"]
    suffix = model.get("end_of_word_suffix") or ""
    tokenizer = Tokenizer.from_str(definition)
    words = [w[:len(w) - len(suffix)] for w in model["vocab"] if w.isascii() and w.endswith(suffix)]
    words = [w for w in words if w and not any(c.isspace() for c in w)]
    encoded = tokenizer.encode_batch_fast(words, add_special_tokens=False)
    return [w for w, e in zip(words, encoded) if len(e.ids) == 1]


class _WholeTokenMemo(PieceMemo):
    """Counts tokens of words; a whole token needs no merging."""

    def __init__(self, shared: tuple[str, tuple[str, ...]]):
        definition, whole = shared
        super().__init__(definition, len, sum)
        self.whole = frozenset(whole)
        self.update((w.encode(), 1) for w in whole)

    def merge(self, pre_token: str) -> int:
        return 1 if pre_token in self.whole else super().merge(pre_token)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every text, with whether they exceed ``limit``.

    ``tokenizer_file`` names a tokenizer that drops white space between words,
    so a text's count is the sum over its words. Returns doc_id, n_bytes,
    n_tokens and over_limit per row; a null text counts as empty (0 tokens).
    """
    definition = read_definition(tokenizer_file)
    shared = docs.sparkSession.sparkContext.broadcast(
        (definition, tuple(whole_tokens(definition))))

    @F.pandas_udf("n_bytes bigint, n_tokens bigint")
    def measure(texts: pd.Series) -> pd.DataFrame:
        tokens = worker_memo(_WholeTokenMemo, shared.value).__getitem__
        encoded = [(t or "").encode() for t in texts]
        return pd.DataFrame({"n_bytes": [len(t) for t in encoded],
                             "n_tokens": [sum(map(tokens, t.split())) for t in encoded]})

    return (docs.select("doc_id", measure("text").alias("_m"))
            .select("doc_id", "_m.n_bytes", "_m.n_tokens",
                    (F.col("_m.n_tokens") > limit).alias("over_limit")))
