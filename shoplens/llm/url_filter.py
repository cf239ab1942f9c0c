"""Allow or block URLs: by host and path rules first, else by a trained model.

The model is a logistic regression on hashed character n-grams of the host and
of the path, fitted on a small labelled URL table.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Rule:
    """Verdict for a host with its subdomains, where the path starts with `path`."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


def url_host(url: F.Column) -> F.Column:
    """What stands between the first :// and the next / ? or #, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, UPPER.lower()), F.lit(""))


def url_path(url: F.Column) -> F.Column:
    """What follows the host up to ? or #."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: F.Column, path: F.Column, rules: Iterable[Rule]) -> F.Column:
    """The longest rule that fits, as struct(text, verdict), else null; of equally long ones the first given."""
    found = F.lit(None).cast("struct<text:string,verdict:string>")
    for rule in sorted(reversed(list(rules)), key=lambda r: len(r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("text"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _grams(part: F.Column, mark: str, n: int) -> F.Column:
    """Character n-grams of `part` with its ends marked; `mark` keeps host and path apart."""
    marked = F.concat(F.lit("^"), part, F.lit("$"))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.char_length(marked) - (n - 1)))
    return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(marked, i, F.lit(n))))


def url_features(urls: DataFrame, buckets: int = 1 << 15) -> DataFrame:
    """Add `features`: hashed counts of 3- and 4-grams of the columns host and path."""
    grams = F.concat(*[_grams(F.col(part), part[0], n) for part in ("host", "path") for n in (3, 4)])
    tf = HashingTF(inputCol="_grams", outputCol="features", numFeatures=buckets)
    return tf.transform(urls.withColumn("_grams", grams)).drop("_grams")


def train(labelled: DataFrame, *, max_rows: int = 20_000, reg: float = 1e-4) -> LogisticRegressionModel | None:
    """Fit the model on rows of (host, path, blocked 0/1).

    Uses at most `max_rows` distinct labelled rows, in hash order, so that a
    large table costs no more than a small one. Returns None unless both
    labels occur.
    """
    known = labelled.where(F.col("blocked").isNotNull()).select("host", "path", "blocked").distinct()
    bounded = known.orderBy(F.xxhash64("host", "path"), "host", "path", "blocked").limit(max_rows)
    data = url_features(bounded).select("features", F.col("blocked").cast("double").alias("label")).persist()
    try:
        if data.select("label").distinct().count() < 2:
            return None
        return LogisticRegression(maxIter=50, regParam=reg).fit(data)
    finally:
        data.unpersist()


def judge(urls: DataFrame, rules: Iterable[Rule], model: LogisticRegressionModel | None, *,
          url_col: str = "url", threshold: float = 0.5) -> DataFrame:
    """Add host, path, rule, verdict and score (the model's probability of block).

    A rule's verdict wins over the model's. A null URL or one without :// has
    an empty host and path and is judged by the model like any other. Without a
    model, what no rule covers is allowed. Columns of these names, and of the
    names that Spark's classifiers add, are replaced.
    """
    made = ("host", "path", "rule", "verdict", "score", "features", "rawPrediction", "probability", "prediction")
    kept = urls.withColumnRenamed(url_col, "_url").drop(*made)
    parsed = kept.withColumns({"host": url_host(F.col("_url")), "path": url_path(F.col("_url"))})
    parsed = parsed.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    if model is None:
        scored = parsed.withColumn("score", F.lit(0.0))
    else:
        scored = model.transform(url_features(parsed)).withColumn("score", vector_to_array("probability")[1])
        scored = scored.drop("features", "rawPrediction", "probability", "prediction")
    by_model = F.when(F.col("score") >= threshold, "block").otherwise("allow")
    return scored.withColumns({
        "rule": F.col("_rule.text"),
        "verdict": F.coalesce(F.col("_rule.verdict"), by_model),
    }).drop("_rule").withColumnRenamed("_url", url_col)
