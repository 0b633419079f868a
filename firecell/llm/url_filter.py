"""Judge web addresses by rules, and the rest by a small linear model.

The model is a logistic regression on hashed character n-grams of host and
path, trained from a small table of labelled addresses.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# So many that addresses unlike the labelled ones rarely share a feature with them by chance.
FEATURES = 1 << 18
GRAMS = (3, 4)


def host_of(url: Column) -> Column:
    """What follows the first ``://``, to the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, to the next ``?`` or ``#``; empty without a host part."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _grams(text: Column, mark: str) -> Column:
    """Character n-grams of a text with its ends marked, tagged by where they come from."""
    ended = F.concat(F.lit("^"), text, F.lit("$"))

    def of_length(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(ended) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substr(ended, i, F.lit(n))))

    return F.concat(*map(of_length, GRAMS))


def _features(rows: DataFrame) -> DataFrame:
    grams = F.concat(_grams(F.col("host"), "h"), _grams(F.col("path"), "p"))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(
        rows.withColumn("grams", grams))


def _rule_for(rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, null where none fits."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for action, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(path))
        name, verdict = F.when(fits, host + path).otherwise(name), F.when(fits, action).otherwise(verdict)
    return name, verdict


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], labelled: DataFrame) -> DataFrame:
    """Allow or block each address.

    Reads ``page_id`` and ``url``; repeated rows are judged alike, each by
    itself.  The model learns from ``labelled``, a table of some thousand
    addresses at most with ``url`` and ``label`` (1 for those to keep out).  ``rules`` is a short list of (``allow`` or
    ``block``, host, path prefix); a rule covers subdomains, and the longest
    fitting one decides.  Other addresses are blocked when the model finds
    them more likely bad than not.  A null address, or one without ``://``,
    has an empty host and path and is judged by the model like any other.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits),
    ``bad_score`` and ``verdict``.
    """
    examples = labelled.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), F.col("label").cast("double").alias("label"))
    model = LogisticRegression(regParam=0.002, maxIter=50).fit(_features(examples.coalesce(1)))
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rule, ruled = _rule_for(rules)
    scored = model.transform(_features(parts)).withColumn("bad_score", vector_to_array("probability")[1])
    return scored.select("page_id", "host", "path", rule.alias("rule"), "bad_score",
                         F.coalesce(ruled, F.when(F.col("bad_score") > 0.5, "block").otherwise("allow")).alias("verdict"))
