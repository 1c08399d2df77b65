"""Packing of texts of different lengths into padded batches with little padding.

The number of texts of each length, over all texts, is gathered by Spark. A
dynamic program over these counts finds the bucket boundaries with the least
padding in total. Inside a bucket every text is padded to the bucket's length,
and consecutive texts form batches that fill a token budget.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderledger.llm.texts import map_texts
from orderledger.llm.tokens import text_encoder
from orderledger.operators.positions import with_global_position


def best_boundaries(counts: dict[int, int], buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` length ranges with the least total padding.

    ``counts`` holds the number of texts by length. Padding lengths ``i+1..j``
    to the ``j``-th costs ``length[j] * texts - tokens`` over the range, so for
    each ``j`` the best start minimises a line in ``length[j]``; the lines are
    kept as a lower envelope, which makes each bucket's pass linear.
    """
    lengths = sorted(counts)
    texts = [0, *accumulate(counts[n] for n in lengths)]
    tokens = [0, *accumulate(counts[n] * n for n in lengths)]
    best = [0] + [None] * len(lengths)
    choices: list[list[int]] = []
    for _ in range(min(buckets, len(lengths))):
        envelope: list[tuple[int, int, int]] = []  # slope, intercept, start
        at, after, choice = 0, [None] * len(best), [0] * len(best)
        for j, length in enumerate(lengths, 1):
            if best[j - 1] is not None:
                slope, height = -texts[j - 1], best[j - 1] + tokens[j - 1]
                while len(envelope) > at + 1:
                    (s1, h1, _), (s2, h2, _) = envelope[-2:]
                    if (height - h1) * (s1 - s2) > (h2 - h1) * (s1 - slope):
                        break
                    envelope.pop()
                envelope.append((slope, height, j - 1))
            while at + 1 < len(envelope) and envelope[at + 1][0] * length + envelope[at + 1][1] <= envelope[at][0] * length + envelope[at][1]:
                at += 1
            if envelope:
                slope, height, start = envelope[at]
                after[j], choice[j] = length * texts[j] - tokens[j] + slope * length + height, start
        choices.append(choice)
        best = after
    # With as many buckets as lengths or fewer, using all of them is never worse.
    bounds, j = [], len(lengths)
    for choice in reversed(choices):
        bounds.append(lengths[j - 1])
        j = choice[j]
    return bounds[::-1]


def count_tokens(df: DataFrame, tokenizer: str, keep: list[str], text: str = "text") -> DataFrame:
    """Add ``n_tokens``, the number of ids of each text and one end id, to the columns ``keep``."""
    def lengths(texts: list[str | None]) -> list[list[int]]:
        encoder = text_encoder(tokenizer)
        return [[len(encoder.encode(t)) // 4 + 1 for t in texts]]

    return map_texts(df, keep, text, "n_tokens bigint", lambda: lengths)


def pack(lengths: DataFrame, key: str = "doc_id", buckets: int = 16, budget: int = 65_536) -> DataFrame:
    """Assign each row of ``lengths`` (``key``, ``n_tokens``) to a batch of one bucket.

    Adds ``bucket``, ``padded_length``, ``batch`` (from 0 in each bucket) and
    ``slot``. A batch holds as many texts as fit the budget once padded, and at
    least one, so a text longer than the budget has a batch of its own. Texts
    with a null length count as empty; repeated keys are packed as often as
    they occur. The order inside a bucket is by length, then key. Only counts
    by length reach the driver: one for each distinct length.
    """
    rows = lengths.withColumn("n_tokens", F.coalesce("n_tokens", F.lit(0).cast("bigint")))
    placed = with_global_position(rows, [F.col("n_tokens"), F.col(key), F.xxhash64(*rows.columns)], "_position")
    counts = {r["n_tokens"]: r["n"] for r in placed.groupBy("n_tokens").agg(F.count("*").alias("n")).collect()}
    bounds = best_boundaries(counts, buckets)
    bucket, before, padded = F.lit(0), F.lit(0).cast("bigint"), F.lit(bounds[0] if bounds else 0).cast("bigint")
    for i, (low, high) in enumerate(zip(bounds, bounds[1:], strict=False), 1):
        above = F.col("n_tokens") > low
        bucket, padded = F.when(above, i).otherwise(bucket), F.when(above, F.lit(high).cast("bigint")).otherwise(padded)
        before = F.when(above, F.lit(sum(c for n, c in counts.items() if n <= low)).cast("bigint")).otherwise(before)
    rank, size = F.col("_position") - 1 - F.col("_before"), F.greatest(F.lit(1), F.expr(f"{budget} div greatest(padded_length, 1)"))
    return (placed.withColumns({"bucket": bucket, "padded_length": padded, "_before": before})
            .withColumns({"batch": F.floor(rank / size).cast("bigint"), "slot": (rank % size).cast("int")})
            .drop("_position", "_before"))
