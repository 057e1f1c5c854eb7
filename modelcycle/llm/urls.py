"""Which urls to keep: rules for hosts and paths, and boosted trees for the urls that no rule fits.

The rules label the urls they fit.  The trees learn from these labels how blocked urls look, by lengths, digits,
entropy, parameters and how often a host's suffix is blocked.
"""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelcycle.llm.corpus import read, sample_of
from modelcycle.session import materialize

#: Urls that the trees are fitted on, if there are more.
SAMPLE = 20_000

#: Host and path prefix of each rule, and its verdict.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

_FEATURES = ["length", "host_length", "depth", "digits", "entropy", "parameters", "hyphens", "suffix_blocked", "suffix_seen"]


def host(url: str | Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def path(url: str | Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: Mapping[str, str]) -> Column:
    """The longest rule that fits the columns ``host`` and ``path``, else null.

    A rule fits its host and all subdomains of it, if the path starts with the rule's path.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        of_host = (F.col("host") == name) | F.col("host").endswith(f".{name}")
        fits.append(F.when(of_host & F.col("path").startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def lexical(url: Column) -> dict[str, Column]:
    """Features of a url's text; a missing url counts as empty."""
    url = F.coalesce(url, F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    # Each distinct character adds its share times the logarithm of it.
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size
    entropy = F.aggregate(F.array_distinct(F.filter(F.split(url, ""), lambda c: c != "")), F.lit(0.0), lambda x, c: x - share(c) * F.log2(share(c)))
    return {
        "length": F.length(url).cast("double"), "host_length": F.length("host").cast("double"), "depth": count(F.col("path"), "/[^/]"),
        "digits": count(url, "[0-9]") / size, "entropy": entropy, "parameters": count(url, "[?&][^=&#]+="), "hyphens": count(F.col("host"), "-"),
    }


def judge_urls(pages: DataFrame, rules: Mapping[str, str] = RULES, *, labels: DataFrame | None = None, sample: int = SAMPLE,
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Judge every row of ``pages`` by the longest rule that fits, or else by boosted trees.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` (allow or block) and ``risk``, the trees'
    estimate of a block where they judged.  The trees learn from ``labels`` with the columns ``url`` and ``blocked`` (0 or
    1), or else from the urls of ``pages`` that rules fit, about ``sample`` distinct ones.  If these hold one kind only, all
    other urls get that verdict, and allow if there are none.  Missing urls have an empty host and path and no rule.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
    rows = rows.withColumns({"host": host("url"), "path": path("url")}).withColumn("rule", fitting_rule(rules))
    rows = rows.withColumn("ruled", F.create_map(*(F.lit(x) for rule in rules.items() for x in rule))[F.col("rule")] if rules else F.lit(None).cast("string"))
    if labels is None:
        labels = rows.where("ruled is not null").select("url", (F.col("ruled") == "block").cast("double").alias("blocked"))
    labels = labels.where("url is not null and blocked is not null").groupBy("url").agg(F.max("blocked").cast("double").alias("blocked"))
    known = materialize(sample_of(labels, "url", sample).coalesce(4).withColumns({"host": host("url"), "path": path("url")})
                        .withColumns({"suffix": F.substring_index("host", ".", -1), **lexical(F.col("url"))}))
    kinds = {r["blocked"]: r["count"] for r in known.groupBy("blocked").count().collect()}
    if len(kinds) < 2:
        return rows.select("page_id", "host", "path", "rule", F.coalesce("ruled", F.lit("block" if kinds.get(1.0) else "allow")).alias("verdict"),
                           F.lit(None).cast("double").alias("risk"))
    usual = kinds[1.0] / sum(kinds.values())
    # One row for each suffix of the sample at most; rare suffixes are drawn to the usual share.
    suffixes = materialize(known.groupBy("suffix").agg(((F.sum("blocked") + 10 * usual) / (F.count("*") + 10)).alias("suffix_blocked"),
                                                       F.log1p(F.count("*")).alias("suffix_seen")))
    assemble = VectorAssembler(inputCols=_FEATURES, outputCol="features")

    def with_features(urls: DataFrame) -> DataFrame:
        return assemble.transform(urls.join(F.broadcast(suffixes), "suffix", "left").fillna({"suffix_blocked": usual, "suffix_seen": 0.0}))

    trees = GBTClassifier(labelCol="blocked", maxDepth=4, maxIter=20, seed=1).fit(materialize(with_features(known).select("features", "blocked")))
    open_rows = with_features(rows.withColumns({"suffix": F.substring_index("host", ".", -1), **lexical(F.col("url"))}))
    judged = trees.transform(open_rows).withColumn("risk", F.when(F.col("ruled").isNull(), F.element_at(vector_to_array("probability"), 2)))
    return judged.select("page_id", "host", "path", "rule",
                         F.coalesce("ruled", F.when(F.col("risk") > 0.5, "block").otherwise("allow")).alias("verdict"), "risk")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each page, by its url."""
    return judge_urls(read(spark, data_dir, "pages"))
