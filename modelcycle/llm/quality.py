"""Which documents are good enough to train on, by rules that vote.

Each rule looks at one property of a text and votes for it, against it, or not at all.  Expectation-maximisation finds out
how far each rule can be trusted from how the rules agree over all documents.  A document's votes, weighed by that, give the
probability that it is good, so that one odd property alone doesn't reject a document.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelcycle.llm.corpus import read
from modelcycle.session import materialize

#: The white space between words.
SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Steps of expectation-maximisation, at most.
STEPS = 30

#: When each rule votes for a document, and when against it.  Strict bounds make all of them abstain on an empty text.
RULES = {
    "long_enough": ("n_words > 100", "n_words between 1 and 49"),
    "word_length": ("word_chars > 3 * n_words and word_chars < 10 * n_words", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    "few_symbols": ("50 * n_symbols < n_words", "10 * n_symbols > n_words"),
    "letters": ("n_letters > 0.85 * word_chars", "n_letters < 0.75 * word_chars"),
    "spelt_words": ("n_spelt > 0.95 * n_words", "n_spelt < 0.8 * n_words"),
    "new_lines": ("n_lines > 2 and 10 * n_dup_lines < n_lines", "10 * n_dup_lines > 3 * n_lines"),
    "new_words": ("10 * n_repeat_words < n_words", "10 * n_repeat_words > 3 * n_words"),
    "lower_case": ("5 * n_capitals < word_chars", "2 * n_capitals > word_chars"),
    "sentences": ("n_words > 3 * n_stops and n_words < 60 * n_stops", "n_words < 2 * n_stops or n_words > 200 * n_stops"),
}


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, with ``value`` computed once however often ``then`` names it."""
    return F.transform(F.array(value), then)[0]


def words(text: Column) -> Column:
    """What stands between white space; an empty array if there is nothing."""
    bare = F.btrim(text, F.lit(SPACE))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[ \t-\r]+"))


def repeated_words(found: Column) -> Column:
    """How many words lie in a window of three that the array ``found`` holds twice or more.

    Windows are compared by 64-bit hashes.  If any are equal, sorting makes them neighbours.
    """
    windows = let(found, lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(w[i], w[i + 1], w[i + 2])))
    none = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        twice = let(placed, lambda s: F.filter(s, lambda x, i: (
            x["hash"] == F.get(s, i + 1)["hash"]) | (x["hash"] == F.get(s, i - 1)["hash"])))
        starts = F.sort_array(F.transform(twice, lambda x: x["at"]))
        return F.aggregate(starts, none, lambda done, at: F.struct(
            (at + 3).alias("end"), (done["words"] + at + 3 - F.greatest(done["end"], at)).alias("words")), lambda done: done["words"])

    return F.when(F.size(found) < 3, 0).otherwise(
        let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))))


def measures(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts that the rules use, one row for each document; a missing text counts as empty."""
    # Most of a text is lower-case letters; the rest is short and has all that is counted one by one.
    rest = F.regexp_replace("text", r"[\p{L}&&[^\p{Lu}]]+", "")
    count = lambda text, characters: F.length(text) - F.length(F.translate(text, characters, ""))
    capitals = lambda text: F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", ""))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    has_letter = lambda word: F.rlike(word, F.lit(r"\p{L}"))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = texts.select(
        "doc_id", F.length("text").alias("length"),
        let(words(F.col("text")), lambda w: F.array(F.size(w), repeated_words(w), F.size(F.filter(w, has_letter)))).alias("words"),
        let(lines, lambda x: F.array(F.size(x), F.size(x) - F.size(F.array_distinct(x)))).alias("lines"),
        let(rest, lambda x: F.array(F.length(x), count(x, SPACE), count(x, SYMBOLS), count(x, ".!?:;"), capitals(x))).alias("rest"))
    of = lambda name, i: F.col(name)[i]
    found = {
        "n_words": of("words", 0), "word_chars": F.col("length") - of("rest", 1), "n_symbols": of("rest", 2),
        "n_dup_lines": of("lines", 1), "n_repeat_words": of("words", 1), "n_lines": of("lines", 0), "n_stops": of("rest", 3),
        "n_capitals": of("rest", 4), "n_letters": F.col("length") - of("rest", 0) + of("rest", 4), "n_spelt": of("words", 2)}
    return rows.select("doc_id", *(value.cast("long").alias(name) for name, value in found.items()))


@dataclass(frozen=True)
class Trust:
    """How far a rule's votes can be trusted: the share of its votes that are right, on good and on bad documents."""

    good: float = 0.95
    bad: float = 0.25

    def evidence(self, vote: str) -> Column:
        """What a vote adds to the log odds that a document is good; an abstention adds nothing."""
        return (F.when(F.col(vote) > 0, log(self.good / (1 - self.bad)))
                .when(F.col(vote) < 0, log((1 - self.good) / self.bad)).otherwise(0.0))


def votes(rows: DataFrame, rules: Mapping[str, tuple[str, str]] = RULES) -> DataFrame:
    """``rows`` with a column for each rule: 1 for the document, -1 against it, 0 if the rule abstains."""
    return rows.withColumns({name: F.when(F.expr(bad), -1).when(F.expr(good), 1).otherwise(0) for name, (good, bad) in rules.items()})


def good_probability(share: float, trust: Mapping[str, Trust]) -> Column:
    """The probability that a document with these votes is good, if a ``share`` of all documents is."""
    odds = sum((t.evidence(name) for name, t in trust.items()), F.lit(log(share / (1 - share))))
    return 1 / (1 + F.exp(-odds))


def _trust(good_for: float, good_against: float, bad_against: float, bad_for: float) -> Trust:
    good = min((good_for + 9) / (good_for + good_against + 10), 0.99)
    bad = min((bad_against + 5) / (bad_against + bad_for + 10), 0.99)
    return Trust(good, max(bad, 1 - good))


def learn_trust(voted: DataFrame, rules: Mapping[str, tuple[str, str]] = RULES) -> tuple[float, dict[str, Trust]]:
    """The share of good documents and the trust in each rule that explain all votes best.

    Documents with the same votes are counted first, so each step reads at most three to the power of the number of rules
    rows.  A rule that sees one kind of fault only votes for many bad documents, but it votes against a bad document
    at least as often as against a good one.  Ten imagined votes for each rule keep rare votes from
    being trusted blindly; without any documents, they are all there is.
    """
    patterns = materialize(voted.groupBy(*rules).agg(F.count("*").alias("n")).coalesce(1))
    share, trust = 0.5, {name: Trust() for name in rules}
    for _ in range(STEPS):
        good = F.col("n") * F.col("p")
        bad = F.col("n") - good
        sums = {f"{kind} {name} {vote}": F.sum(F.when(F.col(name) == vote, weight))
                for kind, weight in (("good", good), ("bad", bad)) for name in rules for vote in (1, -1)}
        seen = patterns.withColumn("p", good_probability(share, trust)).agg(
            F.sum(good).alias("good"), F.sum(bad).alias("bad"), *(value.alias(name) for name, value in sums.items())).first().asDict()
        seen = {name: value or 0.0 for name, value in seen.items()}
        new = {name: _trust(*(seen[f"{kind} {name} {vote}"] for kind, vote in (("good", 1), ("good", -1), ("bad", -1), ("bad", 1))))
               for name in rules}
        change = max((abs(new[r].good - trust[r].good) + abs(new[r].bad - trust[r].bad) for r in rules), default=0.0)
        share, trust = (seen["good"] + 5) / (seen["good"] + seen["bad"] + 10), new
        if change < 1e-4:
            break
    return share, trust


def judged(docs: DataFrame, *, rules: Mapping[str, tuple[str, str]] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """:func:`measures` of every document, each rule's vote, and ``good``, the probability that the document is good.

    A missing or empty text has no words, and no rule votes on it.  Repeated rows are judged each time.  Other columns of
    ``docs`` are ignored.
    """
    rows = votes(materialize(measures(docs, id_col=id_col, text_col=text_col)), rules)
    return rows.withColumn("good", good_probability(*learn_trust(rows, rules)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether to keep it: long enough, not repetitive, and rather good than bad by its votes."""
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.col("good") >= 0.5)).alias("kept"), "good")
