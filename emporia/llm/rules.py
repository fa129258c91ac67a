"""Quality rules combined by weak supervision.

No single rule decides over a text.  Each votes good or bad, or abstains where its measure says
little.  How often the rules are right is not given: expectation-maximisation estimates it from how they agree
over the whole corpus, without any label.  A text's votes then give the probability that it is good.

Documents are reduced to the patterns of their votes, at most three to the power of the number of rules, so
each step of the estimation is an aggregate over a small table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from math import log

from pyspark.sql import Column, DataFrame, functions as F

from emporia.llm.frames import stored, unused, without

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = "[#*$%&|<>]"
#: Consecutive words that count as repeated text when they occur twice.
WINDOW_WORDS = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals")


@dataclass(frozen=True)
class Rule:
    """Conditions on the ``MEASURES``; a text that meets neither gets no vote."""

    good: str
    bad: str


#: A rule may miss many bad texts, but should hardly ever accuse a good one.
RULES = {
    "word_length": Rule("word_chars between 3 * n_words and 10 * n_words", "word_chars not between 2 * n_words and 15 * n_words"),
    "symbols": Rule("100 * n_symbols < 2 * n_words", "100 * n_symbols > 10 * n_words"),
    "lines": Rule("n_dup_lines = 0", "10 * n_dup_lines > n_words"),
    "repetition": Rule("100 * n_repeat_words < 5 * n_words", "100 * n_repeat_words > 20 * n_words"),
    "capitals": Rule("100 * n_capitals < 10 * word_chars", "100 * n_capitals > 30 * word_chars"),
}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def _window_hashes(words: Column) -> Column:
    """A hash of every window of ``WINDOW_WORDS`` words, in order: hashes of words are joined two by two, then those
    of pairs, and so on."""
    def joined(hashes: Column, step: int) -> Column:
        return _let(hashes, lambda h: F.zip_with(h, F.slice(h, F.lit(step + 1), F.size(h)), lambda a, b: F.xxhash64(a, b)))

    hashes, width = F.transform(words, lambda w: F.xxhash64(w)), 1
    while width < WINDOW_WORDS:
        hashes, width = joined(hashes, width), 2 * width
    return F.slice(hashes, F.lit(1), F.greatest(F.size(words) - WINDOW_WORDS + 1, F.lit(0)))


def _covered_by_repeats(hashes: Column) -> Column:
    """Words in windows whose hash occurs more than once; ``hashes`` holds every window's, in order."""
    def repeated(ordered: Column) -> Column:
        same = lambda x, other: F.coalesce(x["hash"] == F.get(ordered, other)["hash"], F.lit(False))
        return F.filter(ordered, lambda x, k: same(x, k - 1) | same(x, k + 1))

    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    starts = F.sort_array(F.transform(_let(placed, repeated), lambda x: x["at"]))
    none = F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).alias("words"))
    return F.aggregate(starts, none, lambda done, at: F.struct(
        at.alias("last"), (done["words"] + F.least(at - done["last"], F.lit(WINDOW_WORDS))).alias("words")), lambda done: done["words"])


def with_measures(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the ``MEASURES`` of each whole text, all long; a null text has no words.

    ``word_chars`` counts the code points of words, ``n_symbols`` signs that prose seldom uses, ``n_dup_lines`` lines
    with a word that equal an earlier line, ``n_repeat_words`` words in windows of ``WINDOW_WORDS`` words that occur
    twice or more in the text (windows are compared by 64-bit hashes) and ``n_capitals`` capital letters.  White
    space is ASCII's.
    """
    text, words, hashes, lines = unused(docs, "whole_text", "words", "window_hashes", "lines")
    whole = F.col(text)
    split = docs.withColumn(text, F.coalesce(F.col(text_column), F.lit(""))).withColumns({
        words: F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)),
        lines: F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD)),
    }).withColumn(hashes, _window_hashes(F.col(words)))
    measures = {
        "n_words": F.size(words),
        "word_chars": F.char_length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(whole, F.lit(SYMBOL)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _covered_by_repeats(F.col(hashes))).otherwise(0),
        "n_capitals": F.regexp_count(whole, F.lit(r"\p{Lu}")),
    }
    kept = [c for c in docs.columns if c.lower() not in MEASURES]
    return split.select(*kept, *(c.cast("long").alias(name) for name, c in measures.items()))


@dataclass(frozen=True)
class RuleModel:
    """The share of good texts and, for each rule that votes, how often it is right on good and on bad texts."""

    prior: float
    right: dict[str, tuple[float, float]]
    rules: dict[str, Rule] = field(default_factory=lambda: RULES)

    def probability(self, votes: dict[str, Column]) -> Column:
        """The probability that a text with these votes is good."""
        odds = F.lit(log(self.prior / (1 - self.prior)))
        for name, vote in votes.items():
            good, bad = self.right[name]
            odds += F.when(vote == 1, log(good / (1 - bad))).when(vote == 0, log((1 - good) / bad)).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def _votes(rules: dict[str, Rule]) -> dict[str, Column]:
    return {name: F.when(F.expr(rule.good), 1).when(F.expr(rule.bad), 0) for name, rule in rules.items()}


#: What rules are taken for before any text is seen: seldom wrong on good texts, blind to many bad ones.
FIRST_PRIOR, FIRST_RIGHT = 0.8, (0.995, 0.4)
#: The weight of those assumptions, as a share of all documents, so that they count alike at every size.
ASSUMED_SHARE = 0.02
#: A rule accuses good texts this seldom.  Without that bound, estimation would take a kind of bad texts that only
#: one rule knows for that rule's mistakes.
LEAST_RIGHT_ON_GOOD = 0.995


def fit(measured: DataFrame, rules: dict[str, Rule] = RULES, tolerance: float = 1e-3, most_steps: int = 50) -> RuleModel:
    """The model that explains best how the rules vote on all documents of ``measured`` (with ``MEASURES``).

    Steps end when no estimate moves by more than ``tolerance``.  An empty table leaves the first assumptions.
    """
    votes = _votes(rules)
    patterns = stored(measured.groupBy(*(v.alias(name) for name, v in votes.items())).agg(F.count("*").alias("documents")), "vote-patterns")
    total = patterns.agg(F.sum("documents")).first()[0] or 0
    model, assumed = RuleModel(FIRST_PRIOR, {name: FIRST_RIGHT for name in rules}, rules), ASSUMED_SHARE * total

    def share(part: float, whole: float, first: float) -> float:
        return (part + assumed * first) / (whole + assumed)

    for _ in range(most_steps if total else 0):
        good = F.col("documents") * model.probability({name: F.col(name) for name in rules})
        weights = {"good": good, "bad": F.col("documents") - good}
        sums = [F.sum(good).alias("good")]
        for name in rules:
            for right, (kind, weight) in zip((1, 0), weights.items()):
                sums += [F.sum(F.when(F.col(name) == right, weight).otherwise(0.0)).alias(f"{name}_{kind}_right"),
                         F.sum(F.when(F.col(name).isNotNull(), weight).otherwise(0.0)).alias(f"{name}_{kind}_votes")]
        found, last = patterns.agg(*sums).first(), model
        right = {name: [share(found[f"{name}_{kind}_right"], found[f"{name}_{kind}_votes"], first)
                        for kind, first in zip(weights, FIRST_RIGHT)] for name in rules}
        model = RuleModel(share(found["good"], total, FIRST_PRIOR),
                          {name: (max(on_good, LEAST_RIGHT_ON_GOOD), on_bad) for name, (on_good, on_bad) in right.items()}, rules)
        moves = [abs(a - b) for name in rules for a, b in zip(last.right[name], model.right[name])]
        if max(abs(last.prior - model.prior), *moves) <= tolerance:
            break
    return model


def judge(measured: DataFrame, rules: dict[str, Rule] = RULES, least: float = 0.5) -> DataFrame:
    """``measured`` (with ``MEASURES``) with ``good_probability`` (double) and ``kept``: whether that is ``least`` or more.

    All rows take part in the estimates, repeated ones each time.  They are read twice, so store measures first.
    """
    model = fit(measured, rules)
    judged = without(measured, ["good_probability", "kept"]).withColumn("good_probability", model.probability(_votes(rules)))
    return judged.withColumn("kept", F.col("good_probability") >= least)
