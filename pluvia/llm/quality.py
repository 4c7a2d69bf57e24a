"""Quality rules whose cutoffs carry a guarantee against rejecting good documents.

Each rule rejects documents in which a measure exceeds a cutoff.  Cutoffs are used only if
the labelled good documents prove, by an exact binomial test, that they reject at most a set
share of good documents; this is done for each stratum (a language, say), and the level of the
tests is divided by the number of strata.  Where labels are too few to prove anything, no rule
applies.
Everything is done by Spark's own expressions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pluvia.llm.expressions import SPACE, let, words

# Cutoffs that are tried for each measure, the strictest first.  Measures are tried in this order.
CUTOFFS = {
    "symbols_per_word": (0.1, 0.25, 0.5, 1.0),
    "exclamations_per_word": (0.25, 0.5, 1.0),
    "uppercase_share": (0.4, 0.6, 0.8),
    "repeated_share": (0.1, 0.15),
}


def repeated_words(w: Column, size: int = 5) -> Column:
    """How many words lie in a window of ``size`` words that the array holds at least twice."""

    def covered(hashes: Column) -> Column:
        pairs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = lambda s, x, j: F.get(s, j)["h"].eqNullSafe(x["h"])
        twice = let(pairs, lambda s: F.filter(s, lambda x, j: same(s, x, j - 1) | same(s, x, j + 1)))
        places = F.array_sort(F.transform(twice, lambda x: x["i"]))
        steps = let(places, lambda p: F.transform(p, lambda x, j: F.coalesce(F.least(F.lit(size), x - F.get(p, j - 1)), F.lit(size))))
        return F.aggregate(steps, F.lit(0), lambda s, x: s + x)

    starts = F.sequence(F.lit(0), F.size(w) - size)
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(size)]))
    count = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    return F.when(F.size(w) < size, 0).otherwise(count).cast("long")


def text_measures(text: Column) -> Column:
    """A struct of counts and ratios of a text; null counts as empty, and ratios of nothing are 0."""

    def measure(t: Column) -> Column:
        kept = lambda pattern: F.length(F.regexp_replace(t, pattern, "")).cast("long")
        lines = F.filter(F.split(t, "\n"), lambda x: x.rlike(f"[^{SPACE}]"))
        counts = lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            kept(r"[^#*$%&|<>]+").alias("n_symbols"),
            F.when(F.contains(t, F.lit("\n")), let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))).otherwise(0).cast("long").alias("n_dup_lines"),
            repeated_words(w).alias("n_repeat_words"),
            kept(r"[^!?]+").alias("n_exclamations"),
            kept(r"\P{Lu}+").alias("n_upper"),
        )
        return let(words(t), counts)

    def ratios(m: Column) -> Column:
        per = lambda part, whole: F.coalesce(m[part] / F.nullif(m[whole], F.lit(0)), F.lit(0.0))
        return F.struct(
            *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
            per("n_symbols", "n_words").alias("symbols_per_word"),
            per("n_exclamations", "n_words").alias("exclamations_per_word"),
            per("n_upper", "word_chars").alias("uppercase_share"),
            per("n_repeat_words", "n_words").alias("repeated_share"),
        )

    return let(let(F.coalesce(text.cast("string"), F.lit("")), measure), ratios)


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """The probability of at most ``k`` successes in ``n`` trials of chance ``p``; 1 from the mean on.

    Exact but for rounding: terms are added as logarithms, each from the one before.
    """
    odds = math.log(p / (1 - p))
    first = F.struct((n * math.log(1 - p)).alias("term"), (n * math.log(1 - p)).alias("sum"))

    def add(s: Column, i: Column) -> Column:
        term = s["term"] + F.log((n - i + 1) / i) + odds
        top = F.greatest(s["sum"], term)
        return F.struct(term.alias("term"), (top + F.log1p(F.exp(F.least(s["sum"], term) - top))).alias("sum"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<long>"))
    return F.when(k >= n * p, 1.0).otherwise(F.exp(F.aggregate(steps, first, add, lambda s: s["sum"])))


def nested_cutoffs() -> list[dict[str, float]]:
    """All measures' cutoffs, measure by measure from the loosest to the strictest, each step with all before it."""
    steps: list[dict[str, float]] = [{}]
    for name, cuts in CUTOFFS.items():
        steps += [steps[-1] | {name: cut} for cut in reversed(cuts)]
    return steps[1:]


def controlled_cutoffs(good: DataFrame, limit: float = 0.02, risk: float = 0.05) -> dict[str | None, dict[str, float]]:
    """For each stratum the strictest proven cutoffs.

    ``good`` has the columns ``stratum`` and ``m`` (measures) of good documents held out for
    this test.  With probability 1 - ``risk`` all cutoffs together reject at most the share
    ``limit`` of the good documents of every stratum.

    Nested cutoffs are tested from the loosest to the strictest up to the first that isn't
    proven, so their number doesn't lower the level of the tests.  Half of a stratum's risk
    goes to the joint rejection by all measures, which needs some hundred good documents.
    The other half goes to each measure by itself, with its part of the limit: this needs
    some thousand, but a measure that is common in good documents doesn't hold up the others.
    The stricter outcome of the two counts.  Strata too small to prove anything are left out
    beforehand, so the result is far smaller than the labels.
    """
    alone = [[{name: cut} for cut in reversed(cuts)] for name, cuts in CUTOFFS.items()]
    chains = [(nested_cutoffs(), limit, risk / 2)] + [(steps, limit / len(alone), risk / 2 / len(alone)) for steps in alone]
    exceeds = lambda step: reduce(Column.__or__, [F.col("m")[name] > cut for name, cut in step.items()])
    hits = [F.count_if(exceeds(step)).alias(f"t{i}_{j}") for i, (steps, _, _) in enumerate(chains) for j, step in enumerate(steps)]
    tested = good.groupBy("stratum").agg(F.count("*").alias("n"), *hits).filter(F.col("n") * math.log(1 - limit) <= math.log(risk))
    strata = max(1, tested.count())
    proven = [
        F.array(*[binomial_tail(F.col(f"t{i}_{j}"), F.col("n"), share) <= level / strata for j in range(len(steps))])
        for i, (steps, share, level) in enumerate(chains)
    ]
    out: dict = {}
    for stratum, *passed in tested.select("stratum", *proven).collect():
        last = [([{}] + steps)[(ok + [False]).index(False)] for (steps, _, _), ok in zip(chains, passed)]
        single = {name: cut for step in last[1:] for name, cut in step.items()}
        strictness = lambda step: sum(len(CUTOFFS[name]) - CUTOFFS[name].index(cut) for name, cut in step.items())
        if best := max(last[0], single, key=strictness):
            out[stratum] = best
    return out


def base_failed(m: Column) -> Column:
    """Fewer than ten words, or over a fifth of them in repeated windows."""
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def exceeds_cutoffs(m: Column, stratum: Column, cutoffs: dict[str | None, dict[str, float]]) -> Column:
    """Whether any measure exceeds its stratum's cutoff; false in a stratum without cutoffs."""
    out = F.lit(False)
    for name in CUTOFFS:
        known = {s: c[name] for s, c in cutoffs.items() if name in c}
        if pairs := [F.lit(x) for s, c in known.items() if s is not None for x in (s, c)]:
            out = out | F.coalesce(m[name] > F.create_map(*pairs)[stratum], F.lit(False))
        if None in known:
            out = out | (stratum.isNull() & (m[name] > known[None]))
    return out


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang", with_row: bool = False) -> DataFrame:
    """``doc_id, stratum, m``: the measures of every document; with ``with_row`` also its columns, as ``row``."""
    whole = [F.struct("*").alias("row")] * with_row
    key = [F.col(id_col).cast("long").alias("doc_id"), F.col(stratum_col).cast("string").alias("stratum")]
    return docs.select(*key, text_measures(F.col(text_col)).alias("m"), *whole)


def cutoffs_from_labels(rows: DataFrame, labels: DataFrame, limit: float = 0.02, risk: float = 0.05) -> dict[str | None, dict[str, float]]:
    """Cutoffs proven by the documents labelled good (``quality`` 1) that pass the base rules."""
    good = labels.filter("quality = 1").select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    return controlled_cutoffs(rows.join(good, "doc_id", "left_semi").filter(~base_failed(F.col("m"))), limit, risk)


def judge(rows: DataFrame, cutoffs: dict[str | None, dict[str, float]]) -> DataFrame:
    """``doc_id``, the counts, ``base_failed`` and ``kept`` of measured documents.

    A null or empty text has no words and fails.  Rows with repeated or null ids are judged
    one by one, and none is merged or dropped.
    """
    m = F.col("m")
    failed = base_failed(m)
    counts = [m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return rows.select("doc_id", *counts, failed.alias("base_failed"), (~failed & ~exceeds_cutoffs(m, F.col("stratum"), cutoffs)).alias("kept"))


def keep_good(rows: DataFrame, cutoffs: dict[str | None, dict[str, float]]) -> DataFrame:
    """The documents that pass, with all their columns, from rows measured with ``with_row``."""
    return rows.filter(~base_failed(F.col("m")) & ~exceeds_cutoffs(F.col("m"), F.col("stratum"), cutoffs)).select("row.*")
