"""Weakly supervised quality: rules vote for or against a text, and EM learns how far to trust each.

A fixed base check fails texts that are very short or mostly repeat themselves.
The rules come in families that look at one kind of fault in different ways.
How often the rules of a family agree tells how accurate each of them is, so a
fault that only one rule sees can be outvoted, and slight ones that several see
add up.  Everything per text runs as built-in column functions; only the number
of texts for each combination of votes reaches the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabtrail.llm.arrow import quoted
from cabtrail.llm.components import stored
from cabtrail.llm.expressions import count_of, let, words_of

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 5
# The prior belief in each rule counts as much as this many texts of either kind.
PRIOR_TEXTS = 5.0
# Chance of each vote for a good text before any text is seen; a bad one has it the other way round.
PRIOR_VOTES = {"+": 0.9, "~": 0.07, "-": 0.03}


def repeated_words(words: Column) -> Column:
    """Words that lie in a five-word window found at least twice in the text.

    Each window becomes one number: its hash, with the lowest bits replaced by
    its position.  Sorting brings equal windows together in time ``n log n``.
    """

    def covered(places: Column) -> Column:
        gaps = F.transform(places, lambda x, k: F.least(F.lit(REPEAT_WINDOW).cast("long"), F.coalesce(F.get(places, k + 1) - x, F.lit(1 << 40))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def repeats(size: Column) -> Column:
        def code(word: Column, at: Column) -> Column:
            window = F.xxhash64(word, *(F.get(words, at + k) for k in range(1, REPEAT_WINDOW)))
            return window.bitwiseAND(-size).bitwiseOR(at.cast("long"))

        def places(codes: Column) -> Column:
            same = lambda x, y: F.coalesce(x.bitwiseAND(-size) == y.bitwiseAND(-size), F.lit(False))
            found = F.filter(codes, lambda x, k: same(x, F.get(codes, k - 1)) | same(x, F.get(codes, k + 1)))
            return F.sort_array(F.transform(found, lambda x: x.bitwiseAND(size - 1)))

        starts = F.slice(words, F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
        return let(let(F.sort_array(F.transform(starts, code)), places), covered)

    power = F.pow(F.lit(2.0), F.ceil(F.log2(F.size(words).cast("double")))).cast("long")
    return F.when(F.size(words) > REPEAT_WINDOW, let(power, repeats)).otherwise(F.lit(0).cast("long"))


def text_metrics(text: Column) -> Column:
    """Struct of the counts that the rules read; a null text counts as empty."""

    def counts(words: Column) -> Column:
        joined = F.array_join(words, "")
        lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\x0c\r")) != "")
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(joined).cast("long").alias("word_chars"),
            count_of(joined, SYMBOLS).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            F.size(lines).cast("long").alias("n_lines"),
            repeated_words(words).alias("n_repeat_words"),
            count_of(joined, "[A-Z]").cast("long").alias("n_capitals"),
            count_of(joined, "!").cast("long").alias("n_exclamations"),
            F.size(F.array_distinct(words)).cast("long").alias("n_distinct"),
            count_of(joined, SYMBOLS + "+").cast("long").alias("n_symbol_runs"),
            count_of(joined, r"[^\p{L}\p{M}\p{N}]").cast("long").alias("n_marks"),
            F.size(F.filter(words, lambda word, k: word == F.get(words, k - 1))).cast("long").alias("n_stutters"),
        )

    body = F.coalesce(text, F.lit(""))
    return let(words_of(body), counts)


def rule_votes() -> dict[str, dict[str, Column]]:
    """Votes on the columns of ``text_metrics``, by kind of fault and rule.

    ``-`` stands for a clear fault, ``~`` for a figure at most a quarter past its
    limit, ``+`` for one far from it, and ``0`` for an abstention.
    """
    n = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))

    def vote(figure: Column, limit: Column) -> Column:
        return F.when(figure > 1.25 * limit, "-").when(figure > limit, "~").when(2 * figure <= limit, "+").otherwise("0")

    return {
        "markup": {
            "symbols": vote(F.col("n_symbols"), 0.2 * n),
            "marked_words": vote(F.col("n_symbol_runs"), 0.15 * n),
            "marks": vote(F.col("n_marks"), 0.12 * chars),
        },
        "repetition": {
            "repeats": vote(F.col("n_repeat_words"), 0.2 * n),
            "stutters": vote(F.col("n_stutters"), 0.1 * n),
            # The number of different words grows more slowly than the text.
            "variety": vote(F.pow(n.cast("double"), F.lit(0.75)), F.col("n_distinct")),
            # One or two repeated lines are no fault, even in a text of a few lines.
            "lines": F.when(F.col("n_dup_lines") > 2, vote(F.col("n_dup_lines"), 0.3 * F.col("n_lines"))).otherwise("+"),
        },
        "shape": {
            "capitals": vote(F.col("n_capitals"), 0.3 * chars),
            "shouting": vote(F.col("n_exclamations"), 0.2 * n),
            "word_length": F.when((chars > 15 * n) | (chars < 2 * n), "-").when(chars.between(3 * n, 10 * n), "+").otherwise("0"),
        },
    }


def posterior_by_votes(counts: dict[str, int], rounds: int = 200) -> dict[str, float]:
    """Probability that a text lacks one kind of fault for each combination of its rules' votes, by EM.

    Texts that no rule votes against are good and anchor the estimate.  Each rule has
    its own chance of every vote for good and for bad texts; an abstention says
    nothing.  No rule is taken to be worse than chance: a vote
    for a text never lowers its score, and a clear fault never counts less than a slight one.
    """
    good = {votes: 0.02 if "-" in votes else 0.5 if "~" in votes else 1.0 for votes in counts}
    for _ in range(rounds):
        n_good = 1 + sum(n * good[votes] for votes, n in counts.items())
        n_bad = 1 + sum(n * (1 - good[votes]) for votes, n in counts.items())
        evidence = []
        for rule in range(max(map(len, counts), default=0)):
            cast = {True: {}, False: {}}
            for is_good, prior in ((True, "+~-"), (False, "-~+")):
                cast[is_good] = {vote: PRIOR_TEXTS * PRIOR_VOTES[as_if] for vote, as_if in zip("+~-", prior, strict=True)}
            for votes, n in counts.items():
                if votes[rule] != "0":
                    cast[True][votes[rule]] += n * good[votes]
                    cast[False][votes[rule]] += n * (1 - good[votes])
            totals = math.log((n_good + PRIOR_TEXTS) / (n_bad + PRIOR_TEXTS))
            odds = {vote: math.log(cast[True][vote] / cast[False][vote]) - totals for vote in "+~-"}
            slight = min(0.0, odds["~"])
            evidence.append({"+": max(0.0, odds["+"]), "0": 0.0, "~": slight, "-": min(slight, odds["-"])})
        before, good = good, {}
        for votes in counts:
            if not set(votes) & set("~-"):
                good[votes] = 1.0
                continue
            odds = math.log(n_good / n_bad) + sum(rule[vote] for rule, vote in zip(evidence, votes, strict=True))
            good[votes] = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
        if max((abs(good[v] - before[v]) for v in counts), default=0.0) < 1e-6:
            break
    return good


def quality_by_votes(counts: dict[str, int], sizes: list[int]) -> dict[str, float]:
    """Probability of good quality, free of every kind of fault, for each combination of all rules' votes.

    ``sizes`` holds the number of rules of each family, in the order of their votes.
    """
    quality = dict.fromkeys(counts, 1.0)
    start = 0
    for size in sizes:
        family: dict[str, int] = {}
        for votes, n in counts.items():
            part = votes[start : start + size]
            family[part] = family.get(part, 0) + n
        free = posterior_by_votes(family)
        quality = {votes: q * free[votes[start : start + size]] for votes, q in quality.items()}
        start += size
    return quality


def judge_quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, the metrics, ``base_failed``, ``quality`` and ``kept``.

    ``quality`` is the posterior probability of a good text.  Texts that pass the base
    check with a probability of at least one half are kept.  Null and empty texts fail
    the base check.  Rows with a repeated or null id are each judged by their own text.
    """
    measured = docs.select(F.col(quoted(doc_id)), text_metrics(F.col(quoted(text)).cast("string")).alias("m"))
    measured = measured.select(F.col(quoted(doc_id)), "m.*")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    families = list(rule_votes().values())
    voted = stored(measured.withColumns({"base_failed": failed, "votes": F.concat(*(vote for family in families for vote in family.values()))}), "votes")
    # Each rule has four answers at most, so the combinations are bounded.
    counts = {row.votes: row["count"] for row in voted.groupBy("votes").count().collect()}
    verdicts = docs.sparkSession.createDataFrame(list(quality_by_votes(counts, list(map(len, families))).items()), "votes string, quality double")
    judged = voted.join(F.broadcast(verdicts), "votes")
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
