"""Unsupervised word segmentation for unspaced Han topics.

A word occurs next to many different characters, while a word fragment is always adjacent to the
rest of the word. An n-gram's *variety* is its effective number of neighbours on its less diverse
side: the exponential of its branching entropy (Jin and Tanaka-Ishii, 2006). Topics are then
segmented into the most likely sequence of high-variety n-grams.

N-grams of any length are candidates. Each level doubles the maximum length and extends only the
n-grams that occur in multiple topics, so the search ends after a few levels.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendstream.functions import text
from trendstream.operators.counts import count_views_per_topic
from trendstream.operators.joins import lookup
from trendstream.operators.ranking import top_per_group
from trendstream.operators.reuse import materialize
from trendstream.plans.trends.charts import daily_topic_views

MIN_VARIETY = 1.9

# An n-gram is a phrase, not a word, if it splits into two words and its frequency relative to each
# is below the first threshold, or if that relative to a prefix or suffix word is below the second.
MIN_COHESION = 0.5
MIN_ONE_SIDED_COHESION = 0.2

_SHORTEST_WORD = 2
_INITIAL_MAX_NGRAM_LENGTH = 4

# Longer runs, such as pasted text, are down-weighted to the total weight of a run of this length.
_MAX_TYPED_LENGTH = 32

# Sentinel code point that marks the start and end of a run of Han characters.
_BOUNDARY_CODE = 0

# Costs are negative log probabilities. Out-of-vocabulary text is penalized per word and per
# character, so a span between known words (usually a name seen only once) stays a single token.
_UNKNOWN_WORD_COST = 10.0
_UNKNOWN_CHARACTER_COST = 8.0


def segment_topics(views: DataFrame) -> DataFrame:
    """Return each topic with its `views` and ordered `words`. Non-Han words are not split."""
    topics = materialize(
        count_views_per_topic(views).withColumns(
            {
                "id": F.monotonically_increasing_id(),
                "pieces": text.pieces(F.col("topic")),
            }
        ),
        "topics",
    )
    candidates, total_variety = _find_candidate_words(_han_runs(topics))
    cost = F.log(total_variety / F.col("variety")).alias("cost")
    occurrence = F.struct("piece", "at", "size", "uses", cost)
    topic_candidates = candidates.groupBy("id").agg(
        F.collect_list(occurrence).alias("known")
    )
    words = _min_cost_segmentation(F.col("pieces"), F.coalesce("known", F.array()))
    return topics.join(topic_candidates, "id", "left").select(
        "topic", "views", words.alias("words")
    )


def daily_word_chart(views: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the `top_n` words per day, summing views over all topics that contain each word."""
    words = materialize(segment_topics(views).drop("views"), "topic-words")
    counts = (
        daily_topic_views(views)
        .join(words, "topic")
        .withColumn("word", F.explode(F.array_distinct("words")))
        .groupBy("view_date", "word")
        .agg(F.sum("views").alias("views"), F.count("*").alias("topics"))
    )
    ranked = top_per_group(counts, ["view_date"], [F.desc("views"), "word"], top_n)
    return ranked.select("view_date", "place", "word", "views", "topics")


def _han_runs(topics: DataFrame) -> DataFrame:
    """Encode each Han `piece` as code points (`codes`), with a boundary marker at both ends."""
    codes = F.transform(
        F.regexp_extract_all("run", F.lit("."), 0), lambda char: F.ascii(char)
    )
    padded_codes = F.concat(
        F.lit([_BOUNDARY_CODE]), codes, F.lit([_BOUNDARY_CODE])
    ).alias("codes")
    runs = topics.select("id", "views", F.posexplode("pieces").alias("piece", "run"))
    han_runs = runs.where(text.is_han(F.col("run")))
    return materialize(
        han_runs.select("id", "piece", "views", padded_codes), "han-runs"
    )


def _find_candidate_words(runs: DataFrame) -> tuple[DataFrame, float]:
    """Return candidate word occurrences with `uses` and `variety`, and the words' total variety."""
    is_candidate = F.col("variety") >= MIN_VARIETY
    level_stats, level_occurrences = [], []
    active_runs = runs.withColumn("starts", F.sequence(F.lit(0), F.size("codes") - 3))
    min_length = _SHORTEST_WORD
    max_length = _INITIAL_MAX_NGRAM_LENGTH
    while True:
        ngrams = _extract_ngrams(active_runs, min_length, max_length)
        stats = _ngram_variety_stats(ngrams, max_length).where(
            is_candidate | F.col("grows")
        )
        level_stats.append(materialize(stats, "varieties"))
        occurrences = ngrams.select("id", "piece", "at", "size", "word")
        level_occurrences.append(
            materialize(
                lookup(occurrences, level_stats[-1], ["word"], spread_by=["id"]),
                "places",
            )
        )
        if level_stats[-1].where("grows").isEmpty():
            break
        active_runs = runs.join(
            _next_starts(level_occurrences[-1], max_length), ["id", "piece"]
        )
        min_length = max_length + 1
        max_length = 2 * max_length
    (total_variety,) = (
        reduce(DataFrame.union, level_stats)
        .where(is_candidate)
        .agg(F.sum("variety"))
        .first()
    )
    return (
        reduce(DataFrame.union, level_occurrences).where(is_candidate),
        total_variety or 0.0,
    )


def _extract_ngrams(runs: DataFrame, min_length: int, max_length: int) -> DataFrame:
    """Extract the n-grams at `starts`, each with its hash (`word`) and `left`/`right` neighbours."""
    offset = F.col("at")
    size = F.col("size")
    codes = F.col("codes")
    remaining = F.size(codes) - 2 - offset
    return (
        runs.withColumn("at", F.explode("starts"))
        .where(remaining >= min_length)
        .withColumn(
            "size",
            F.explode(
                F.sequence(F.lit(min_length), F.least(remaining, F.lit(max_length)))
            ),
        )
        .withColumn("word", F.xxhash64(F.slice(codes, offset + 2, size)))
        .withColumns({"left": codes[offset], "right": codes[offset + size + 1]})
        .withColumn("say", F.least(_MAX_TYPED_LENGTH / (F.size(codes) - 2), F.lit(1.0)))
        .drop("codes", "starts")
    )


def _ngram_variety_stats(ngrams: DataFrame, max_length: int) -> DataFrame:
    """Compute each n-gram's frequency (`uses`), `variety`, and whether to extend it (`grows`).

    Topics are weighted by the square root of their views, so typos of a popular topic do not
    inflate its fragments' variety. Run boundaries are user-entered, so they count as maximally
    diverse. An n-gram always preceded by the same character cannot start a high-variety n-gram.
    """
    sides = F.posexplode(F.array("left", "right")).alias("side", "neighbour")
    neighbours = (
        ngrams.select("word", "size", "id", "views", "say", sides)
        .groupBy("word", "size", "side", "neighbour")
        .agg(
            F.sum(F.col("say") * F.sqrt("views")).alias("weight"),
            F.sum("say").alias("uses"),
            F.min("id").alias("first_topic"),
            F.max("id").alias("last_topic"),
        )
    )
    is_boundary = F.col("neighbour") == _BOUNDARY_CODE
    is_left = F.col("side") == 0

    def compute_variety(side_filter: Column) -> Column:
        weight = F.when(side_filter, F.col("weight"))
        weighted_log_sum = F.sum(
            weight * F.when(is_boundary, 0).otherwise(F.log(weight))
        )
        return F.sum(weight) / F.exp(weighted_log_sum / F.sum(weight))

    in_multiple_topics = F.min("first_topic") < F.max("last_topic")
    can_start_word = (F.count_if(is_left) > 1) | F.bool_or(is_left & is_boundary)
    stats = neighbours.groupBy("word", "size").agg(
        (F.sum("uses") / 2).alias("uses"),
        F.least(compute_variety(is_left), compute_variety(~is_left)).alias("variety"),
        ((F.col("size") == max_length) & in_multiple_topics & can_start_word).alias(
            "grows"
        ),
        in_multiple_topics.alias("recurs"),
    )
    # A short standalone run counts as a word; a long one must also occur in another topic.
    return stats.where(
        (F.col("size") <= _INITIAL_MAX_NGRAM_LENGTH) | F.col("recurs")
    ).drop("size", "recurs")


def _next_starts(occurrences: DataFrame, size: int) -> DataFrame:
    """Return the `starts` of each piece's n-grams to extend. A self-overlapping one counts once."""
    offsets = F.col("ats")
    non_overlapping = F.filter(
        offsets,
        lambda offset, i: F.coalesce(
            offset - F.get(offsets, i - 1) >= size, F.lit(True)
        ),
    )
    return (
        occurrences.where("grows")
        .groupBy("id", "piece", "word")
        .agg(F.sort_array(F.collect_list("at")).alias("ats"))
        .groupBy("id", "piece")
        .agg(F.flatten(F.collect_list(non_overlapping)).alias("starts"))
    )


def _min_cost_segmentation(pieces: Column, candidates: Column) -> Column:
    """Segment each piece into the lowest-cost word sequence, given the topic's `candidates`."""

    def is_phrase(ngram: str, frequencies: dict[str, float]) -> bool:
        for size in {
            len(part)
            for part in frequencies
            if len(part) <= len(ngram) - _SHORTEST_WORD
        }:
            for split_at in (size, len(ngram) - size):
                part_frequencies = frequencies.get(
                    ngram[:split_at], 0
                ), frequencies.get(ngram[split_at:], 0)
                one_sided_threshold = (
                    MIN_ONE_SIDED_COHESION
                    * max(part_frequencies)
                    * (len(ngram) > _INITIAL_MAX_NGRAM_LENGTH)
                )
                if frequencies[ngram] < max(
                    MIN_COHESION * min(part_frequencies), one_sided_threshold
                ):
                    return True
        return False

    def segment_run(run: str, costs: dict[str, float]) -> list[str]:
        sizes = set(map(len, costs))
        # best[end] holds the minimum cost of run[:end] and the start offset of its last word.
        best, best_unknown = [(0.0, 0)], (math.inf, 0)
        for end in range(1, len(run) + 1):
            cost, start = min(best_unknown, (best[-1][0] + _UNKNOWN_WORD_COST, end - 1))
            best_unknown = (cost + _UNKNOWN_CHARACTER_COST, start)
            starts = (end - size for size in sizes if size <= end)
            known_paths = [
                (best[i][0] + costs.get(run[i:end], math.inf), i) for i in starts
            ]
            best.append(min([best_unknown, *known_paths]))
        words, end = [], len(run)
        while end:
            words.append(run[best[end][1] : end])
            end = best[end][1]
        return words[::-1]

    def segment_topic(texts: list[str], occurrences: list[dict]) -> Iterator[str]:
        ngrams = {
            texts[occ["piece"]][occ["at"] : occ["at"] + occ["size"]]: occ
            for occ in occurrences
        }
        frequencies = {ngram: occ["uses"] for ngram, occ in ngrams.items()}
        costs = {
            ngram: occ["cost"]
            for ngram, occ in ngrams.items()
            if not is_phrase(ngram, frequencies)
        }
        matched_pieces = {occ["piece"] for occ in occurrences}
        for i, piece in enumerate(texts):
            yield from segment_run(piece, costs) if i in matched_pieces else [piece]

    @F.pandas_udf("array<string>")
    def segment_topics_udf(texts: pd.Series, occurrences: pd.Series) -> pd.Series:
        return pd.Series(
            [list(words) for words in map(segment_topic, texts, occurrences)],
            dtype=object,
        )

    return segment_topics_udf(pieces, candidates)
