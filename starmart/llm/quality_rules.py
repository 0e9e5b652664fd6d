"""Quality of documents by weak supervision.

Rules look at simple signals of a text and vote good, vote bad or abstain. No
single rule decides. Expectation-maximisation estimates how often each rule is
right on good and on bad documents, without labels, and the votes together give
each document's probability of being good.

Documents with the same votes are alike to the model, so the fit runs on counts
by vote pattern: at most three to the power of the number of rules, however
large the corpus is.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import bind, whole, words, written

# Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "with", "on",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "sich", "ein",
    "le", "la", "les", "des", "et", "un", "une", "du", "est", "pour",
    "el", "los", "las", "de", "que", "y", "en", "por", "con", "se",
)

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
           "n_lines", "n_capitals", "n_marks", "n_function_words")


def _window_keys(tokens: Column) -> Column:
    """A key for each three-word window: a hash of its words, and its place."""
    return bind(tokens, lambda w: F.slice(
        F.transform(w, lambda x, i: F.struct(
            F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("hash"), i.alias("place"))),
        1, F.greatest(F.size(w) - 2, F.lit(0))))


def _covered_words(keys: Column) -> Column:
    """Words that lie in a window found twice or more, the first place included.

    ``keys`` are sorted, which brings equal windows together. In order of place,
    each repeated window then adds the words that the one before it didn't cover.
    """
    def places(s: Column) -> Column:
        return F.transform(
            F.filter(s, lambda x, k: x["hash"].eqNullSafe(F.get(s, k - 1)["hash"])
                     | x["hash"].eqNullSafe(F.get(s, k + 1)["hash"])),
            lambda x: x["place"])

    return bind(F.sort_array(bind(keys, places)), lambda p: F.aggregate(
        F.transform(p, lambda i, k: F.least(F.lit(3), i - F.coalesce(F.get(p, k - 1), F.lit(-3)))),
        F.lit(0).cast("long"), lambda total, n: total + n))


def with_signals(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``_signals`` of counts over the whole text; NULL counts as empty."""
    content = whole(text)
    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    # The counted characters are few: they are drawn out once, then counted by kind.
    marks = F.regexp_replace(content, r"[^\p{Lu}.!?#*$%&|<>]+", "")

    def signals(t: Column) -> Column:
        def count(value: Column, name: str) -> Column:
            return value.cast("long").alias(name)

        return F.struct(
            count(F.size(t["words"]), "n_words"),
            count(F.char_length(F.array_join(t["words"], "")), "word_chars"),
            count(F.regexp_count(t["marks"], F.lit("[#*$%&|<>]")), "n_symbols"),
            count(F.size(t["lines"]) - F.size(F.array_distinct(t["lines"])), "n_dup_lines"),
            count(_covered_words(F.sort_array(_window_keys(t["words"]))), "n_repeat_words"),
            count(F.size(t["lines"]), "n_lines"),
            count(F.regexp_count(t["marks"], F.lit(r"\p{Lu}")), "n_capitals"),
            count(F.regexp_count(t["marks"], F.lit("[.!?]")), "n_marks"),
            count(F.size(F.array_intersect(t["words"], F.array(*map(F.lit, FUNCTION_WORDS)))), "n_function_words"))

    return docs.withColumn("_signals", bind(F.struct(
        words(content).alias("words"), lines.alias("lines"), marks.alias("marks")), signals))


def base_failed(signals: str = "_signals") -> Column:
    """True for texts under 50 words and for those with over half their words in repeated windows."""
    s = F.col(signals)
    return (s["n_words"] < 50) | (100 * s["n_repeat_words"] > 50 * s["n_words"])


def votes(signals: str = "_signals") -> dict[str, Column]:
    """Each rule's vote: true for good, false for bad, NULL to abstain."""
    s = F.col(signals)
    n = F.greatest(s["n_words"], F.lit(1))

    def rule(value: Column, good: tuple[float, float], fair: tuple[float, float]) -> Column:
        """Good inside the first range, bad outside the second, else no vote."""
        return (F.when(value.between(*good), True)
                .when(~value.between(*fair), False))

    return {
        "length": rule(s["n_words"], (80, math.inf), (50, math.inf)),
        "word_length": rule(s["word_chars"] / n, (3, 9), (2.5, 12)),
        "symbols": rule(s["n_symbols"] / n, (0, 0.02), (0, 0.1)),
        "lines": rule(s["n_dup_lines"] / F.greatest(s["n_lines"], F.lit(1)), (0, 0.1), (0, 0.3)),
        "phrases": rule(s["n_repeat_words"] / n, (0, 0.15), (0, 0.3)),
        "capitals": rule(s["n_capitals"] / F.greatest(s["word_chars"], F.lit(1)), (0, 0.1), (0, 0.25)),
        "sentences": rule(s["n_marks"] / n, (0.02, 0.35), (0.005, 0.6)),
        "function_words": rule(s["n_function_words"], (3, math.inf), (1, math.inf)),
    }


@dataclass(frozen=True)
class RuleModel:
    """Share of good documents, and each rule's accuracy on good and on bad documents."""

    share: float
    accuracy: dict[str, tuple[float, float]]

    def probability(self, vote: dict[str, Column]) -> Column:
        """Posterior probability of being good, given the votes."""
        odds = F.lit(math.log(self.share / (1 - self.share)))
        for name, (on_good, on_bad) in self.accuracy.items():
            odds = odds + (F.when(vote[name], F.lit(math.log(on_good / (1 - on_bad))))
                           .when(~vote[name], F.lit(math.log((1 - on_good) / on_bad)))
                           .otherwise(F.lit(0.0)))
        return 1 / (1 + F.exp(-odds))


def fit(signals: DataFrame, rounds: int = 200, belief: float = 20.0) -> RuleModel:
    """Estimate the model from the votes on all rows of ``signals`` (column ``_signals``).

    The first guess takes a rule as rarely wrong on good documents and as seeing
    three in ten bad ones. A prior worth ``belief`` votes holds to that guess, and
    a good vote may never speak against a document: this keeps "good" and "bad"
    from changing places. An empty table gives the first guess.

    All rounds run as one fold over the counted vote patterns, in a single row.
    """
    names = list(votes())
    on_good, on_bad = 0.99, 0.3
    counted = signals.select(F.array(*[
        F.when(v, 1).when(~v, -1).otherwise(0) for v in votes().values()]).alias("v")).groupBy("v").agg(
        F.count(F.lit(1)).cast("double").alias("n"))

    def probability(model: Column, pattern: Column) -> Column:
        weights = F.zip_with(pattern["v"], model["rules"], lambda v, r: (
            F.when(v > 0, F.log(r["good"] / (1 - r["bad"]))).when(v < 0, F.log((1 - r["good"]) / r["bad"]))
            .otherwise(F.lit(0.0))))
        return 1 / (1 + F.exp(-F.aggregate(weights, F.log(model["share"] / (1 - model["share"])), lambda a, b: a + b)))

    def total(patterns: Column, value: Callable[[Column], Column]) -> Column:
        return F.aggregate(patterns, F.lit(0.0), lambda a, x: a + value(x))

    def improve(model: Column, patterns: Column) -> Column:
        def rule(r: Column, j: Column, x: Column) -> Column:
            def right(weight: str, vote: int) -> Column:
                return total(x, lambda p: F.when(F.get(p["v"], j) == vote, p[weight]).otherwise(F.lit(0.0)))

            def share(weight: str, vote: int, prior: float) -> Column:
                hits = right(weight, vote)
                return (hits + prior * belief) / (hits + right(weight, -vote) + belief)

            good = F.least(share("good", 1, on_good), F.lit(0.9999))
            return F.struct(good.alias("good"), F.least(F.greatest(
                share("bad", -1, on_bad), 1 - good), F.lit(0.9999)).alias("bad"))

        weighed = F.transform(patterns, lambda p: bind(probability(model, p), lambda q: F.struct(
            p["v"].alias("v"), (p["n"] * q).alias("good"), (p["n"] * (1 - q)).alias("bad"))))
        return bind(weighed, lambda x: F.struct(
            ((total(x, lambda p: p["good"]) + 0.8 * belief)
             / (total(x, lambda p: p["good"] + p["bad"]) + belief)).alias("share"),
            F.transform(model["rules"], lambda r, j: rule(r, j, x)).alias("rules")))

    first = F.struct(F.lit(0.8).alias("share"), F.array(*[
        F.struct(F.lit(on_good).alias("good"), F.lit(on_bad).alias("bad")) for _ in names]).alias("rules"))
    patterns = counted.agg(F.sort_array(F.collect_list(F.struct("v", "n"))).alias("patterns"))
    model = patterns.select(F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), first, lambda m, _: improve(
        m, F.col("patterns"))).alias("m")).first()["m"]
    return RuleModel(model["share"], {k: (r["good"], r["bad"]) for k, r in zip(names, model["rules"])})


def judged(signals: DataFrame, model: RuleModel, threshold: float = 0.5) -> DataFrame:
    """Add ``base_failed``, ``quality`` (the probability of being good) and ``kept``.

    A document is kept if it passes the base checks and its probability reaches
    ``threshold``. Empty and NULL texts fail the base checks.
    """
    return (signals.withColumn("base_failed", base_failed())
            .withColumn("quality", model.probability(votes()))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold)))


def keep_good(docs: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with the columns of ``docs``.

    The documents are written once with their signals, in the shared folder, so
    that no text is read twice or shuffled. Rows with equal texts share one
    fate; an empty table stays empty.
    """
    inner = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"),
                        F.col(text).alias("_text"))
    measured = written(with_signals(inner, "_text").drop("_text"), "quality_rules")
    return judged(measured, fit(measured), threshold).where("kept").select("_doc.*")
