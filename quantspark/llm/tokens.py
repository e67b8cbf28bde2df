"""What the token-counting and packing jobs share: an encoder and its tokens' lengths."""

from __future__ import annotations

import os

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

from quantspark.llm.byte_bpe import SPLIT_PATTERN, read_ranks


def shared_ranks(spark: SparkSession, tokenizer_dir: str | None = None) -> Broadcast:
    """The vocabulary, read once and sent to all tasks."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return spark.sparkContext.broadcast(read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken")))


class Encoder:
    """Encodes whole texts; ``lengths`` holds the number of bytes of each token."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("texts", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)

    def __call__(self, text: str | None) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(text or ""), np.uint32)
